"""Histories and as-of views of records, on hand-made rows and against plain SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import record_history as H
from crashlens.plans import vehicles as V
from crashlens.sources import tables as TB
from support import assert_same_rows, data_folder, duck_for


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour)


def person(crash: int, ts: dt.datetime, age: int | None, label: str | None = None) -> dict:
    return {"CRASH_ID": crash, "UNIT_NBR": 1, "PRSN_NBR": 1, "PRSN_AGE": age, "PRSN_TYPE_ID": label, "RPT_TS": ts}


def rows_of(spark, table: str, rows: list[dict]):
    schema = TB.schema_of(table)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_person_history(spark):
    # Made-up reports: a repeat, one without change, a contradiction within one report, and a return to an old value.
    rows = [person(1, day(1), 30), person(1, day(1), 30), person(1, day(2), 30), person(1, day(3), 31), person(1, day(3), None, "DRIVER"), person(1, day(5), 30), person(2, day(4), None)]
    history = H.person_version_history(rows_of(spark, TB.PERSONS, rows))
    got = {(r.CRASH_ID, r.valid_from, r.valid_to, r.PRSN_AGE, r.PRSN_TYPE_ID) for r in history.collect()}
    assert got == {(1, day(1), day(3), 30, None), (1, day(3), day(5), 31, "DRIVER"), (1, day(5), None, 30, None), (2, day(4), None, None, None)}
    known = lambda at: {(r.CRASH_ID, r.PRSN_AGE) for r in H.persons_as_known(history, at).collect()}
    assert known(day(1, 0) - dt.timedelta(seconds=1)) == set()
    assert known(day(3)) == {(1, 31)} and known(day(2, 23)) == {(1, 30)} and known(day(9)) == {(1, 30), (2, None)}


def test_charges_take_the_vehicle_known_at_their_time(spark):
    unit = lambda ts, vin, make=None: {"CRASH_ID": 1, "UNIT_NBR": 1, "VIN": vin, "VEH_MAKE_ID": make, "RPT_TS": ts}
    units = rows_of(spark, TB.UNITS, [unit(day(2), "A"), unit(day(2), None, "OAK"), unit(day(4), "C"), unit(day(4), "C")])
    charge = lambda ts, n=1: {"CRASH_ID": 1, "UNIT_NBR": n, "PRSN_NBR": 1, "CHARGE": "made up", "RPT_TS": ts}
    charges = rows_of(spark, TB.CHARGES, [charge(day(1)), charge(day(2)), charge(day(3)), charge(day(3)), charge(day(9)), charge(day(9), 2)])
    got = sorted((r.filed_ts, r.UNIT_NBR, r.vehicle_rpt_ts, r.VIN, r.VEH_MAKE_ID) for r in H.charges_as_filed(charges, units).collect())
    first = (day(2), "A", "OAK")
    assert got == [(day(1), 1, None, None, None), (day(2), 1, *first), (day(3), 1, *first), (day(3), 1, *first), (day(9), 1, day(4), "C", None), (day(9), 2, None, None, None)]


def test_bursts_end_after_thirty_days(spark):
    start = dt.datetime(2024, 3, 1, 12)
    at = {1: start, 2: start + dt.timedelta(days=30), 3: start + dt.timedelta(days=60, minutes=1), 4: start + dt.timedelta(days=61), 5: start + dt.timedelta(days=61)}
    records = spark.createDataFrame(list(at.items()), "CRASH_ID long, CRASH_TS timestamp_ntz")
    units = rows_of(spark, TB.UNITS, [{"CRASH_ID": c, "VIN": v} for c, v in [(1, "A"), (2, "A"), (2, "A"), (3, "A"), (5, "A"), (4, "A"), (1, "B"), (3, "B"), (9, "B"), (4, None), (5, None)]])
    got = [tuple(r) for r in V.vehicle_crash_bursts(units, records).orderBy("first_crash_ts").collect()]
    assert got == [("A", at[1], at[2], 2, [1, 2]), ("A", at[3], at[5], 3, [3, 4, 5])]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (H.person_version_history_from_folder, H.PERSON_VERSION_HISTORY_SQL),
        (H.charges_as_filed_from_folder, H.CHARGES_AS_FILED_SQL),
        (V.vehicle_crash_bursts_from_folder, V.VEHICLE_CRASH_BURSTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_query_matches_sql(spark, name, query, sql):
    folder = data_folder(name)
    con = duck_for(folder)
    con.execute(f"CREATE VIEW crash_records AS SELECT * FROM read_parquet('{os.path.join(folder, 'crash_records')}.parquet')")
    assert_same_rows(query(spark, folder), con.execute(sql).fetchall())


def test_vehicles_of_any_days_from_daily_sketches(spark):
    start = dt.date(2023, 11, 10)
    units = spark.range(30_000).select((F.col("id") % 7000).cast("string").alias("VIN"), (F.col("id") % 3000).alias("CRASH_ID"))
    records = spark.range(3000).select(F.col("id").alias("CRASH_ID"), (F.lit(start) + (F.col("id") / 25).cast("int")).cast("timestamp_ntz").alias("CRASH_TS"))
    sketches = V.daily_vehicle_sketches(units, records)
    asked = [(dt.date(2023, 11, 10), dt.date(2024, 3, 8)), (dt.date(2023, 11, 20), dt.date(2024, 2, 3)), (dt.date(2023, 12, 1), dt.date(2023, 12, 31)), (dt.date(2024, 1, 5), dt.date(2024, 1, 5)), (dt.date(2022, 1, 1), dt.date(2022, 5, 5)), (dt.date(2024, 1, 30), dt.date(2024, 2, 2))]
    periods = spark.createDataFrame(asked, "first_day date, last_day date")
    got = {(r.first_day, r.last_day): r.vehicles for r in V.vehicles_between(sketches, periods).collect()}
    crashed = [(start + dt.timedelta(days=i % 3000 // 25), i % 7000) for i in range(30_000)]
    for first, last in asked:
        exact = len({v for d, v in crashed if first <= d <= last})
        assert abs(got[first, last] - exact) <= 0.05 * exact, (first, last)


def test_vehicle_estimates_for_months(spark):
    folder = data_folder("sf0.01")
    con = duck_for(folder)
    con.execute(f"CREATE VIEW crash_records AS SELECT * FROM read_parquet('{os.path.join(folder, 'crash_records')}.parquet')")
    con.execute("CREATE TABLE crashed AS SELECT DISTINCT VIN, date_trunc('month', CRASH_TS)::DATE AS m FROM crash_units JOIN crash_records USING (CRASH_ID) WHERE VIN IS NOT NULL")
    got = V.distinct_vehicles_by_period_from_folder(spark, folder).collect()
    assert len(got) == 24 * 25 / 2
    for r in got[::7]:
        exact = con.execute("SELECT COUNT(DISTINCT VIN) FROM crashed WHERE m BETWEEN ? AND ?", [r.from_month, r.to_month]).fetchone()[0]
        assert abs(r.vehicles - exact) <= 0.05 * exact

"""Hotspots, secondary crashes, case files and the fatal-crash risk."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from support import assert_same_rows, data_folder
from crashlens.plans import case_files, crash_places, fatal_risk

RECORD = "CRASH_ID long, CRASH_TS timestamp_ntz, EAST_M int, NORTH_M int, CRASH_SEV_ID string"
NOON = dt.datetime(2024, 3, 10, 12)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (crash_places.secondary_crashes_from_folder, crash_places.SECONDARY_CRASHES_SQL),
        (crash_places.crash_hotspots_from_folder, crash_places.CRASH_HOTSPOTS_SQL),
        (crash_places.nearest_earlier_crashes_from_folder, crash_places.NEAREST_EARLIER_CRASHES_SQL),
    ],
    ids=["secondary", "hotspots", "nearest"],
)
def test_query_matches_sql(spark, name, query, sql):
    folder = data_folder(name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW crash_records AS SELECT * FROM read_parquet('{os.path.join(folder, 'crash_records.parquet')}')")
    assert_same_rows(query(spark, folder), con.execute(sql).fetchall())


def test_few_copies_of_a_crash_look_for_the_one_it_followed(spark):
    crashes = spark.range(3000).selectExpr("id * 7919 % 500000 AS east", "id * 104729 % 500000 AS north", "id * 2220000000 AS at", "id * 2220000000 - 7200000000 AS _since")
    assert crash_places._reached(crashes, 1600, 4800, 14_400_000_000).count() < 5 * 3000


def test_secondary_limits_are_inclusive(spark):
    def at(minutes):
        return NOON + dt.timedelta(minutes=minutes)

    rows = [
        (1, at(0), -5, 0, None),
        (2, at(120), 1595, 0, None),  # exactly 120 minutes and 1,600 metres after 1
        (3, at(241), 1595, 0, None),  # too late for 2
        (4, at(241), 1595, 0, None),  # at the same time as 3
        (5, at(250), 1595, 3, None),  # 3 and 4 are equally late and near
        (6, at(251), None, 3, None),
    ]
    got = crash_places.secondary_crashes(spark.createDataFrame(rows, RECORD))
    assert_same_rows(got, [(2, 1, 120.0, 1600.0), (5, 3, 9.0, 3.0)])


def test_nearest_earlier_crashes_at_any_distance(spark):
    at = lambda hours: NOON + dt.timedelta(hours=hours)
    rows = [
        (1, at(0), 0, 0, "KILLED"),  # has none before it
        (2, at(0), 900_000, 0, None),
        (3, at(1), 0, 3, None),
        (4, at(2), 4, 3, None),
        (5, at(3), 0, -3, "KILLED"),
        (6, at(3), 0, 0, None),  # at the same time as 5
        (7, at(4), None, 0, "KILLED"),
        (8, at(5), 0, 0, "KILLED"),
        (9, at(9), 0, 0, None),
    ]
    got = crash_places.nearest_earlier_crashes(spark.createDataFrame(rows, RECORD), places=4)
    want = [(5, 1, 1, 3.0), (5, 2, 3, 6.0), (5, 3, 4, math.sqrt(52)), (5, 4, 2, math.hypot(900_000, 3)), (8, 1, 6, 0.0), (8, 2, 1, 0.0), (8, 3, 5, 3.0), (8, 4, 3, 3.0)]
    assert_same_rows(got, want)
    assert crash_places.nearest_earlier_crashes(spark.createDataFrame([], RECORD)).isEmpty()


def test_hotspot_is_a_chain_of_any_length(spark):
    # Ten crashes at every 100th metre of a line, one point too far away, and nine that are too few.
    line = [(100 * i + j, NOON, 100 * i - 3000, 7, "KILLED" if j == 0 else None) for i in range(60) for j in range(10)]
    apart = [(7000 + j, NOON, 3001, 7, "NOT INJURED") for j in range(10)]
    few = [(8000 + j, NOON, 9000 + j, 7, "KILLED") for j in range(9)]
    got = crash_places.crash_hotspots(spark.createDataFrame(line + apart + few, RECORD))
    assert_same_rows(got, [(0, 600, 60, -50.0, 7.0), (7000, 10, 0, 3001.0, 7.0)])


def test_places_of_no_crashes(spark):
    none = spark.createDataFrame([], RECORD)
    assert crash_places.crash_hotspots(none).isEmpty()
    assert crash_places.secondary_crashes(none).isEmpty()


def test_case_files(spark):
    early, late = NOON, NOON + dt.timedelta(hours=1)
    records = spark.createDataFrame([(1, NOON, "A", "KILLED"), (2, NOON, None, None)], "CRASH_ID long, CRASH_TS timestamp_ntz, CNTY_ID string, CRASH_SEV_ID string")
    keys = "CRASH_ID long, UNIT_NBR int, "
    units = spark.createDataFrame(
        [(1, 2, early, "OLD", "OLD"), (1, 2, late, "KIA", None), (1, 2, late, None, "VAN"), (9, 1, late, "X", "X")],
        keys + "RPT_TS timestamp_ntz, VEH_MAKE_ID string, VEH_BODY_STYL_ID string",
    )
    persons = spark.createDataFrame([(1, 2, 1, late, "DRIVER", None), (9, 1, 1, late, "X", "X")], keys + "PRSN_NBR int, RPT_TS timestamp_ntz, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string")
    charges = spark.createDataFrame([(1, 2, 1, "b"), (1, 2, 1, "B"), (1, 2, 1, "b"), (1, 1, 3, None)], keys + "PRSN_NBR int, CHARGE string")
    damages = spark.createDataFrame([(1, "tree"), (1, "Fence "), (1, None), (1, "tree"), (9, "X")], "CRASH_ID long, DAMAGED_PROPERTY string")
    first, second = case_files.crash_case_files(records, units, persons, charges, damages).orderBy("CRASH_ID").collect()
    assert first.units == [(1, None, None, [(3, None, None, [])]), (2, "KIA", "VAN", [(1, "DRIVER", None, ["B", "b"])])]
    assert first.damages == ["Fence ", "tree"]
    assert (second.units, second.damages) == ([], [])


def test_fatal_risk_beats_the_overall_share(spark):
    folder = data_folder("sf0.01")
    rows = fatal_risk.fatal_crash_risk_from_folder(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/crash_records.parquet").count()
    assert all(0 < r.fatal_risk < 1 for r in rows)
    fatal = [r.fatal_risk for r in rows if r.is_fatal]
    other = [r.fatal_risk for r in rows if r.is_fatal is False]
    share = len(fatal) / (len(fatal) + len(other))
    loss = sum(-math.log(p) for p in fatal) + sum(-math.log(1 - p) for p in other)
    assert loss < -len(fatal) * math.log(share) - len(other) * math.log(1 - share)
    assert sum((a > b) + (a == b) / 2 for a in fatal for b in other) >= 0.6 * len(fatal) * len(other)


def test_fatal_risk_without_fatal_crashes(spark):
    folder = data_folder("odd")
    records = spark.read.parquet(f"{folder}/crash_records.parquet").where("CRASH_SEV_ID != 'KILLED'")
    checks = spark.read.parquet(f"{folder}/crash_driver_checks.parquet")
    assert fatal_risk.fatal_crash_risk(records, checks).where("fatal_risk > 0 AND fatal_risk < 0.01").count() == records.count()
    assert fatal_risk.fatal_crash_risk(records.limit(0), checks).isEmpty()

"""Row checks, the anonymous release of casualty figures, and ambulance bases."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from support import assert_same_rows, data_folder, duck_for, normalise
from crashlens.plans import ambulance_bases, casualty_release, row_checks
from crashlens.sources import tables as TB

RECORD = "CRASH_ID long, CRASH_TS timestamp_ntz, CNTY_ID string, EAST_M int, NORTH_M int, CRASH_SEV_ID string"
DAY = dt.datetime(2024, 3, 10, 12)


def duck_with_records(folder):
    con = duck_for(folder)
    con.execute(f"CREATE VIEW crash_records AS SELECT * FROM read_parquet('{os.path.join(folder, 'crash_records.parquet')}')")
    return con


# Row checks ---------------------------------------------------------------------------------

@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_rejected_rows_match_sql(spark, name):
    folder = data_folder(name)
    listed = lambda rows: [(*row[:-1], ",".join(row[-1])) for row in rows]
    got = row_checks.crash_row_quarantine_from_folder(spark, folder).collect()
    want = duck_with_records(folder).execute(row_checks.CRASH_ROW_QUARANTINE_SQL).fetchall()
    assert normalise(listed(got)) == normalise(listed(want))


def test_accepted_and_rejected_rows_are_the_delivered_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(row_checks, "COPIES_PER_TASK", 3)
    empty = {name: spark.createDataFrame([], TB.SCHEMAS[name]) for name in row_checks.REFERENCES}
    row = lambda name, **values: tuple(values.get(c) for c in TB.SCHEMAS[name].fieldNames())
    units = [row(TB.UNITS, CRASH_ID=1, UNIT_NBR=1, VEH_MOD_YEAR=9999), row(TB.UNITS, CRASH_ID=2, UNIT_NBR=1)]
    persons = [row(TB.PERSONS, CRASH_ID=1, UNIT_NBR=1, PRSN_NBR=1)] * 8 + [row(TB.PERSONS, CRASH_ID=1, UNIT_NBR=None, PRSN_NBR=2, PRSN_AGE=999)]
    tables = {**empty, TB.UNITS: spark.createDataFrame(units, TB.SCHEMAS[TB.UNITS]), TB.PERSONS: spark.createDataFrame(persons, TB.SCHEMAS[TB.PERSONS])}
    records = spark.createDataFrame([(1, DAY, None, 0, 0, None)], RECORD)
    found = row_checks.quarantine_rows(records, tables, scratch_dir + "/out")
    assert sorted((r.table_name, r.CRASH_ID, r.PRSN_NBR or 0, *r.reasons) for r in found.collect()) == [
        *[("crash_persons", 1, 1, "repeat")] * 7,
        ("crash_persons", 1, 2, "junk value"),
        ("crash_units", 1, 0, "junk value"),
        ("crash_units", 2, 0, "no crash"),
    ]
    for name, delivered in tables.items():
        parts = [spark.read.parquet(f"{scratch_dir}/out/{kind}/{name}").select(*delivered.columns) for kind in ("accepted", "rejected")]
        assert_same_rows(parts[0].unionByName(parts[1]), [tuple(r) for r in delivered.collect()])


# Anonymous release --------------------------------------------------------------------------

PERSONS_SQL = """
SELECT upper(trim(CNTY_ID)), upper(trim(last.gender)), last.age, CAST(CRASH_TS AS DATE)
FROM (SELECT CRASH_ID, max_by({'gender': PRSN_GNDR_ID, 'age': PRSN_AGE}, RPT_TS) AS last
      FROM crash_persons GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR) JOIN crash_records USING (CRASH_ID)
WHERE last.age BETWEEN 0 AND 120
"""


def test_every_person_is_in_one_group_that_cannot_be_cut(spark):
    folder = data_folder("sf0.01")
    groups = casualty_release.anonymous_casualty_release_from_folder(spark, folder).collect()
    people: dict[tuple, list] = {}
    for county, gender, age, day in duck_with_records(folder).execute(PERSONS_SQL).fetchall():
        people.setdefault((county, gender), []).append((age, day))
    assert sum(g.persons for g in groups) == sum(len(p) for p in people.values() if len(p) >= 10)
    for g in groups:
        inside = [p for p in people[g.county, g.gender] if g.age_from <= p[0] <= g.age_to and g.date_from <= p[1] <= g.date_to]
        assert len(inside) == g.persons >= 10 and 0 <= g.killed <= g.persons
        for values in zip(*inside):
            assert all(min(sum(v <= cut for v in values), sum(v > cut for v in values)) < 10 for cut in set(values))


def test_release_leaves_small_groups_and_unknown_persons_out(spark):
    records = spark.createDataFrame([(1, DAY, " travis", 0, 0, None), (2, DAY + dt.timedelta(1), "TRAVIS", 0, 0, None)], RECORD)
    fields = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_GNDR_ID string, PRSN_AGE int, PRSN_INJRY_SEV_ID string, RPT_TS timestamp_ntz"
    rows = [(1 + n % 2, 1, n, None, 30, "KILLED" if n < 3 else None, DAY) for n in range(12)]
    rows += [(1, 1, 0, None, 31, None, DAY + dt.timedelta(1))]  # a correction: not killed, one year older
    rows += [(1, 2, n, "MALE", 30, None, DAY) for n in range(9)]  # too few
    rows += [(3, 1, n, "MALE", 30, None, DAY) for n in range(30)]  # no crash record
    rows += [(2, 3, n, "MALE", 999, None, DAY) for n in range(30)]  # no age
    got = casualty_release.anonymous_casualty_release(spark.createDataFrame(rows, fields), records)
    assert [tuple(r) for r in got.collect()] == [("TRAVIS", None, 30, 31, DAY.date(), DAY.date() + dt.timedelta(1), 12, 2)]
    assert casualty_release.anonymous_casualty_release(spark.createDataFrame([], fields), records).count() == 0


# Ambulance bases ----------------------------------------------------------------------------

def best_single_move(places: np.ndarray, bases: np.ndarray) -> float:
    """The largest share of all ways that moving one base to any other place saves, tried one by one."""
    ways = np.hypot(*(places[:, None] - bases[None]).transpose(2, 0, 1))
    total, best = ways.min(axis=1).sum(), 0.0
    for base in range(len(bases)):
        others = np.delete(ways, base, axis=1).min(axis=1)
        for low in range(0, len(places), 256):
            moved = np.hypot(*(places[low : low + 256, None] - places[None]).transpose(2, 0, 1))
            best = max(best, 1 - np.minimum(moved, others).sum(axis=1).min() / total)
    return best


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_no_single_move_shortens_the_ways_much(spark, name):
    folder = data_folder(name)
    got = ambulance_bases.ambulance_bases_from_folder(spark, folder).toPandas()
    con = duck_with_records(folder)
    served = f"FROM crash_records WHERE CRASH_SEV_ID IN {ambulance_bases.INJURED} AND EAST_M + NORTH_M IS NOT NULL"
    places = np.column_stack(list(con.execute(f"SELECT EAST_M, NORTH_M {served}").fetchnumpy().values())).astype(float)
    bases = got[["east_m", "north_m"]].to_numpy(float)
    assert len(got) == len(np.unique(bases, axis=0)) == min(20, len(np.unique(places, axis=0)))
    first = {(e, n): i for e, n, i in con.execute(f"SELECT EAST_M, NORTH_M, MIN(CRASH_ID) {served} GROUP BY ALL").fetchall()}
    assert [first[b] for b in zip(got.east_m, got.north_m)] == got.base_id.tolist()
    assert got.crashes.sum() == len(places)
    ways = np.hypot(*(places[:, None] - bases[None]).transpose(2, 0, 1)).min(axis=1)
    assert np.isclose((got.crashes * got.mean_distance_m).sum(), ways.sum())
    assert best_single_move(places, bases) <= 0.005


def test_few_places_are_all_bases(spark):
    rows = [(1, DAY, None, 0, 0, "KILLED"), (2, DAY, None, 0, 0, "KILLED"), (3, DAY, None, 10, 0, "POSSIBLE INJURY"), (4, DAY, None, 5, 0, None), (5, DAY, None, None, 0, "KILLED")]
    got = ambulance_bases.ambulance_bases(spark.createDataFrame(rows, RECORD))
    assert_same_rows(got, [(1, 0, 0, 2, 0.0), (3, 10, 0, 1, 0.0)])
    assert ambulance_bases.ambulance_bases(spark.createDataFrame([], RECORD)).count() == 0


def test_crowded_places_far_from_one_another(spark):
    # Thirty places within a few metres, and one a thousand kilometres away.
    rows = [(i, DAY, None, i % 6, i // 6, "KILLED") for i in range(30)] + [(99, DAY, None, 1_000_000, 0, "KILLED")]
    got = ambulance_bases.ambulance_bases(spark.createDataFrame(rows, RECORD)).toPandas()
    assert len(got) == 20 and got.crashes.sum() == 31 and 99 in got.base_id.tolist()

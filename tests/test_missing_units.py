"""Warnings about missing units stay right whatever the order of arrival, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from crashlens.sources import tables as TB
from crashlens.streaming import changes, missing_units
from support import assert_same_rows, data_folder, duck_for

START = dt.datetime(2024, 1, 1)


class Landing:
    """Two folders that made-up persons and units arrive in."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder

    def arrive(self, table: str, *rows: tuple) -> None:
        schema = TB.schema_of(table)
        full = [{"CRASH_ID": c, "UNIT_NBR": u, "PRSN_NBR": p, "RPT_TS": START + dt.timedelta(hours=h)} for c, u, p, h in rows]
        self.spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in full], schema).write.mode("append").parquet(f"{self.folder}/{table}")

    def alerts(self) -> dict:
        places = [f"{self.folder}/{t}" for t in (TB.PERSONS, TB.UNITS)]
        missing_units.start_missing_units(self.spark, *places, f"{self.folder}/work", max_files_per_trigger=1).awaitTermination()
        return {(r.CRASH_ID, r.UNIT_NBR): (r.first_unit_ts and (r.first_unit_ts - START).days, r.persons) for r in missing_units.current_alerts(self.spark, f"{self.folder}/work").collect()}


def test_late_rows_raise_change_and_withdraw_alerts(spark, scratch_dir):
    landing = Landing(spark, scratch_dir)
    landing.arrive(TB.PERSONS, (1, 1, 1, 0), (1, 1, 1, 0), (1, 1, 2, 5), (2, 1, 1, 0))
    landing.arrive(TB.UNITS, (3, 1, None, 168), (2, 1, None, 168))
    assert landing.alerts() == {}  # a week has passed, but not more
    landing.arrive(TB.UNITS, (3, 1, None, 169))
    assert landing.alerts() == {(1, 1): (None, 2)}
    landing.arrive(TB.UNITS, (1, 1, None, 240))
    landing.arrive(TB.PERSONS, (1, 1, 3, 300), (2, 1, 1, -1))
    assert landing.alerts() == {(1, 1): (10, 3), (2, 1): (7, 1)}
    landing.arrive(TB.UNITS, (1, 1, None, 1), (2, 1, None, 2))
    assert landing.alerts() == {}
    assert landing.alerts() == {}  # a run without new rows


def test_changes_read_from_the_last_whole_table(spark, scratch_dir):
    store = changes.store_changes(scratch_dir, ["k"], whole_every=2)
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, None)], [(3, "d")]]
    for i, rows in enumerate(batches):
        for _ in range(2):  # as after a stop between storing a batch and noting it
            store(spark.createDataFrame(rows, "k int, v string"), i)
    assert sorted(map(tuple, changes.read_current(spark, scratch_dir, ["k"]).collect())) == [(1, None), (2, "b"), (3, "d")]
    assert sorted(os.listdir(f"{scratch_dir}/whole"))[-1] == "batch=3"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name):
    folder = data_folder(name)
    assert_same_rows(missing_units.missing_unit_alerts_from_folder(spark, folder), duck_for(folder).execute(missing_units.MISSING_UNIT_ALERTS_SQL).fetchall())

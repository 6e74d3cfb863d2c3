"""Analyses of the crash-level records agree with their plain-SQL statements."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_folder, duck_for
from crashlens.plans import crash_facts as C

CASES = [
    (C.restriction_violations_from_folder, C.RESTRICTION_VIOLATIONS_SQL),
    (C.county_daily_casualties_from_folder, C.COUNTY_DAILY_CASUALTIES_SQL),
    (C.death_toll_revisions_from_folder, C.DEATH_TOLL_REVISIONS_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_query_matches_sql(spark, name, query, sql):
    folder = data_folder(name)
    con = duck_for(folder)
    for table in ("crash_records", "crash_driver_checks"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    assert_same_rows(query(spark, folder), con.execute(sql).fetchall())


def test_empty_tables(spark):
    persons = spark.read.parquet(data_folder("odd") + "/crash_persons.parquet").limit(0)
    records = spark.read.parquet(data_folder("odd") + "/crash_records.parquet").limit(0)
    assert C.county_daily_casualties(records, persons).isEmpty()
    assert C.death_toll_revisions(persons, records).isEmpty()

"""Plans stay on the JVM, avoid cartesian products, read few columns and run no job early."""

from __future__ import annotations

import pytest

from support import data_folder
from crashlens.plans import analyses, breakdowns, estimates, operator_uses, quality, variants

# Jobs that write tables when called are covered by their own tests.
WRITING = {"unit_latest_versions_from_folder", "person_latest_versions_from_folder", "csv_sink_from_folder"}

QUERIES = [
    getattr(module, name)
    for module in (analyses, variants, breakdowns, quality, estimates, operator_uses)
    for name in sorted(dir(module))
    if name.endswith("_from_folder") and name not in WRITING and callable(getattr(module, name))
]

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_or_cartesian(spark, query):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = query(spark, data_folder("sf0.001"))
    assert set(tracker.getJobIdsForGroup(None)) == before, "building the query ran a Spark job"
    text = plan_text(df)
    for word in FORBIDDEN:
        assert word not in text


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = analyses.male_fatality_crashes_from_folder(spark, data_folder("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_GNDR_ID:string,DEATH_CNT:int>" in text
    assert "EqualTo(PRSN_GNDR_ID,MALE)" in text


def test_same_crash_counts_never_join_raw_rows(spark):
    df = analyses.speeding_makes_from_folder(spark, data_folder("sf0.001"))
    text = plan_text(df)
    # Every join input is an aggregate of per-crash counts, so partial aggregation
    # happens before each exchange feeding a join.
    assert text.count("partial_count") >= 3

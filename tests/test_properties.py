"""Property checks of the counting operators against brute force on generated tables."""

from __future__ import annotations

from collections import Counter
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.joins import pair_counts
from crashlens.operators.versions import latest_versions

HOT = 99999999
keys = st.sampled_from([1, 2, 3, HOT])
labels = st.sampled_from(["A", "B", "NA", None])
side = st.lists(st.tuples(keys, labels), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=side, right=side)
def test_pair_counts_is_the_join_size(spark, left, right):
    l_df = spark.createDataFrame(left, "CRASH_ID long, a string")
    r_df = spark.createDataFrame(right, "CRASH_ID long, b string")
    got = {(r.a, r.b): r.n for r in pair_counts([(l_df, "a"), (r_df, "b")], name="n").collect()}
    want = Counter((a, b) for (k1, a), (k2, b) in product(left, right) if k1 == k2)
    assert got == dict(want)


versions = st.lists(
    st.tuples(st.sampled_from([1, HOT]), st.integers(1, 3), st.integers(0, 5), st.sampled_from(["FORD", "KIA", None])),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions)
def test_latest_version_has_the_greatest_report_time(spark, rows):
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, RPT_TS int, VEH_MAKE_ID string")
    got = {(r.CRASH_ID, r.UNIT_NBR): (r.RPT_TS, r.VEH_MAKE_ID) for r in latest_versions(df, ["CRASH_ID", "UNIT_NBR"]).collect()}
    latest = {}
    for crash, unit, ts, make in rows:
        latest[(crash, unit)] = max(latest.get((crash, unit), ts), ts)
    assert {k: v[0] for k, v in got.items()} == latest
    for key, (ts, make) in got.items():
        assert (key[0], key[1], ts, make) in rows

"""Operators on small hand-built tables, including NULLs, placeholders, ties and repeats."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from support import normalise, spark_rows
from crashlens.functions import predicates as P
from crashlens.operators import aggregates as A
from crashlens.operators import filters as FL
from crashlens.operators import joins as J
from crashlens.operators import ranking as R
from crashlens.operators.setops import except_distinct
from crashlens.operators.versions import distinct_versions, latest_versions


def labels(spark, values, name="v"):
    return spark.createDataFrame([(x,) for x in values], f"{name} string")


def test_not_equals_and_not_in_drop_null(spark):
    df = labels(spark, ["FEMALE", "MALE", None, "female", "NA"])
    assert sorted(r.v for r in FL.filter_not_equals(df, "v", "FEMALE").collect()) == ["MALE", "NA", "female"]
    assert sorted(r.v for r in FL.filter_not_in_list(df, "v", ["NA", "MALE"]).collect()) == ["FEMALE", "female"]
    assert FL.filter_not_null(df, "v").count() == 4
    assert FL.drop_null_rows(df, ["v"]).count() == 4


def test_like_and_contains_are_case_sensitive(spark):
    df = labels(spark, ["POLICE MOTORCYCLE", "motorcycle", "DIRT BIKE", "MOTOR SCOOTER", None, "PICKUP"])
    assert FL.filter_like_any(df, "v", ["%MOTORCYCLE%", "%SCOOTER%", "%BIKE%"]).count() == 3
    assert df.where(P.contains_any("v", P.TWO_WHEELER_WORDS)).count() == 3


def test_first_number(spark):
    df = labels(spark, ["DAMAGED 2 OF 7", "DAMAGED 7 HIGHEST", "NO DAMAGE", "", None, "INVALID VALUE", "99999999999 X", "x05"])
    got = [r.n for r in df.select(P.first_number("v").alias("n")).collect()]
    assert got == [2, 7, None, None, None, None, None, 5]


def test_lower_contains(spark):
    df = labels(spark, ["Insurance binder", "CERTIFICATE OF SELF-INSURANCE", "SURETY BOND", None])
    assert df.where(P.lower_contains("v", "insurance")).count() == 2


def test_count_rows_and_group_sum_on_empty_and_null(spark):
    empty = spark.createDataFrame([], "k string, a int")
    assert A.count_rows(empty, "n").collect()[0].n == 0
    df = spark.createDataFrame([("x", None), ("x", None), ("y", 1), (None, 2)], "k string, a int")
    got = {r.k: r.s for r in A.group_sum(df, "k", {"s": "a"}).collect()}
    assert got == {"x": None, "y": 1, None: 2}
    assert A.count_distinct(df, "k", "d").collect()[0].d == 2


def test_group_having(spark):
    df = spark.createDataFrame([(1, 2), (1, 1), (2, 3), (3, None)], "k long, d int")
    got = sorted(r.k for r in A.group_having(df, "k", F.sum("d"), "s", 2).collect())
    assert got == [1, 2]


def _random_sides(spark, seed):
    rng = random.Random(seed)
    hot = 99999999
    left = [(rng.choice([1, 2, 3, hot, hot, hot]), rng.choice(["A", "B", None])) for _ in range(120)]
    right = [(rng.choice([1, 2, 4, hot]), rng.choice(["X", "Y", "NA", None])) for _ in range(80)]
    third = [(rng.choice([1, 3, hot]),) for _ in range(30)]
    return (
        spark.createDataFrame(left, "CRASH_ID long, a string"),
        spark.createDataFrame(right, "CRASH_ID long, b string"),
        spark.createDataFrame(third, "CRASH_ID long"),
    )


def test_pair_counts_equal_plain_join(spark):
    for seed in range(3):
        left, right, third = _random_sides(spark, seed)
        fast = J.pair_counts([(left, "a"), (right, "b"), (third, ())], name="n")
        plain = J.join_three_way(left, right, third, "CRASH_ID").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
        assert normalise(spark_rows(fast.select("a", "b", "n"))) == normalise(spark_rows(plain))
        total = J.pair_counts([(left, ()), (right, ())], name="n").collect()[0].n
        assert total == J.join_inner(left, right, "CRASH_ID").count()


def test_pair_counts_empty_is_zero(spark):
    empty = spark.createDataFrame([], "CRASH_ID long")
    other = spark.createDataFrame([(1,)], "CRASH_ID long")
    assert J.pair_counts([(empty, ()), (other, ())], name="n").collect()[0].n == 0


def test_filter_top_n_members_null_takes_a_place(spark):
    # NULL is the most frequent value: it takes one of the two places but matches no row.
    df = labels(spark, [None, None, None, "A", "A", "B", "C"])
    kept = J.filter_top_n_members(df, "v", 2)
    assert sorted(r.v for r in kept.collect()) == ["A", "A"]


def test_top_k_tie_rule_and_short_input(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), (None, 3), ("c", 5), ("d", None)], "k string, n long")
    assert [r.k for r in R.top_k(df, "k", "n", 3).collect()] == ["c", "a", "b"]
    assert len(R.top_k(df, "k", "n", 10).collect()) == 5
    assert [r.k for r in R.top_one(df, "k", "n").collect()] == ["c"]
    assert R.top_one(df.limit(0), "k", "n").count() == 0


def test_rank_slice_matches_difference_of_limits(spark):
    df = spark.createDataFrame([(f"m{i}", i % 4) for i in range(9)] + [("z", None)], "k string, n long")
    sliced = {r.k for r in R.rank_slice(df, "k", "n", 3, 5).collect()}
    ordered = [r.k for r in R.sort_descending(df, "n", "k").collect()]
    assert sliced == set(ordered[2:5])
    top5 = R.top_k(df, "k", "n", 5)
    top2 = R.top_k(df, "k", "n", 2)
    assert sliced == {r.k for r in except_distinct(top5, top2).collect()}


def test_most_frequent_per_group_one_row_each(spark):
    df = spark.createDataFrame(
        [("CAR", "WHITE", 2), ("CAR", "ASIAN", 2), ("BUS", "HISPANIC", 1), ("BUS", None, 1), (None, "X", 4)],
        "g string, v string, n long",
    )
    got = {r.g: r.v for r in R.most_frequent_per_group(df, "g", "v", "n").collect()}
    assert got == {"CAR": "ASIAN", "BUS": "HISPANIC", None: "X"}


def test_except_distinct_null_equal(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, n int")
    right = spark.createDataFrame([("a", None)], "k string, n int")
    assert [tuple(r) for r in except_distinct(left, right).collect()] == [("b", 1)]


def test_latest_versions_laws(spark):
    t0 = dt.datetime(2023, 1, 1)
    rows = [
        (1, 1, "FORD", t0),
        (1, 1, "FORD", t0),
        (1, 1, "TOYOTA", t0 + dt.timedelta(days=40)),
        (1, 2, None, t0),
        (1, 2, "NA", t0),
        (99999999, 7, "KIA", t0 + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, VEH_MAKE_ID string, RPT_TS timestamp_ntz")
    latest = latest_versions(df, ["CRASH_ID", "UNIT_NBR"])
    assert latest.columns == df.columns
    got = {(r.CRASH_ID, r.UNIT_NBR): r.VEH_MAKE_ID for r in latest.collect()}
    assert got == {(1, 1): "TOYOTA", (1, 2): "NA", (99999999, 7): "KIA"}
    again = latest_versions(latest, ["CRASH_ID", "UNIT_NBR"])
    assert normalise(spark_rows(again)) == normalise(spark_rows(latest))
    assert latest.subtract(df).count() == 0
    versions = {(r.CRASH_ID, r.UNIT_NBR): r.versions for r in distinct_versions(df, ["CRASH_ID", "UNIT_NBR"]).collect()}
    assert versions == {(1, 1): 2, (1, 2): 2, (99999999, 7): 1}


def test_join_per_key_split_hot_equals_plain_join(spark):
    rng = random.Random(7)
    hot = 99999999
    rows = spark.createDataFrame(
        [(hot if rng.random() < 0.35 else rng.randint(1, 40), rng.randint(0, 9)) for _ in range(400)],
        "CRASH_ID long, v int",
    )
    per_key = rows.groupBy("CRASH_ID").agg(F.min("v").alias("_min"), F.count(F.lit(1)).alias("_rows"))
    for hot_keys in (1, 3, 1000):
        split = J.join_per_key_split_hot(rows, per_key, "CRASH_ID", "_rows", hot_keys=hot_keys)
        plain = rows.join(per_key, "CRASH_ID")
        assert normalise(spark_rows(split.select("CRASH_ID", "v", "_min", "_rows"))) == normalise(
            spark_rows(plain.select("CRASH_ID", "v", "_min", "_rows"))
        )
    plan = J.join_per_key_split_hot(rows, per_key, "CRASH_ID", "_rows", hot_keys=1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_checked_bigint_fails_instead_of_wrapping(spark):
    import pytest

    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            df = spark.createDataFrame([("99999999999999999999",)], "v string")
            big = F.col("v").cast("decimal(38,0)")
            with pytest.raises(Exception, match="bigint range"):
                df.select(A.checked_bigint(big, "pairs")).collect()
            ok = spark.createDataFrame([("12",)], "v string").select(A.checked_bigint(F.col("v").cast("decimal(38,0)"), "pairs"))
            assert ok.collect()[0][0] == 12
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")

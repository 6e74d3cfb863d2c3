"""Estimates with stated error bounds, for questions where exact answers cost more.

Distinct counts use HyperLogLog sketches and quantiles the Greenwald-Khanna summary of
``percentile_approx``; both are mergeable aggregates, so each task builds a small sketch
and only sketches cross the shuffle, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k
from crashlens.sources.tables import CrashTables

# Binary logarithm of the distinct-count sketch's size. At 14 the standard error is below 1%,
# and small groups are counted almost exactly because their values are listed.
DISTINCT_SKETCH_SIZE = 14

# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_crashes_by_state(persons: DataFrame, sketch_size: int = DISTINCT_SKETCH_SIZE) -> DataFrame:
    """Per driver licence state: exact person rows and an estimate of distinct crashes."""
    return persons.groupBy("DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("person_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("CRASH_ID", sketch_size)).cast("double").alias("approx_crashes"),
    )


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent makes with their unit counts.

    Make is a low-cardinality label, so counts per make come from an ordinary grouped
    count (partial aggregation leaves one row per make per task before the shuffle). The
    counts are exact, which is within any stated error of the true counts.
    """
    counts = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_rows"))
    return top_k(counts, "VEH_MAKE_ID", "_rows", k).select(
        "VEH_MAKE_ID", F.col("_rows").cast("double").alias("approx_unit_rows")
    )


def approx_age_quantiles_by_severity(persons: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per injury severity: rows with an age, and approximate median and 90th-percentile age."""
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], accuracy)
    out = (
        persons.where(F.col("PRSN_AGE").isNotNull())
        .groupBy("PRSN_INJRY_SEV_ID")
        .agg(F.count(F.lit(1)).alias("person_rows"), q.alias("_q"))
    )
    return out.select(
        "PRSN_INJRY_SEV_ID",
        "person_rows",
        F.col("_q")[0].cast("int").alias("age_p50"),
        F.col("_q")[1].cast("int").alias("age_p90"),
    )


def approx_distinct_crashes_by_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_crashes_by_state(CrashTables(spark, folder).persons)


def approx_top_makes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_makes(CrashTables(spark, folder).units)


def approx_age_quantiles_by_severity_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return approx_age_quantiles_by_severity(CrashTables(spark, folder).persons)

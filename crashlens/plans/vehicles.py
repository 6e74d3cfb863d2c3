"""Vehicles, known by their VIN, across crashes: bursts of crashes, and how many crashed in any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import CrashTables


def _crashes_of_vehicles(units: DataFrame, records: DataFrame) -> DataFrame:
    """``VIN``, ``CRASH_ID`` and ``CRASH_TS``, once for every vehicle of a recorded crash."""
    known = units.where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct()
    return known.join(records.select("CRASH_ID", "CRASH_TS"), "CRASH_ID")


def vehicle_crash_bursts(units: DataFrame, records: DataFrame, days: int = 30) -> DataFrame:
    """Runs of two or more crashes of one vehicle, each at most ``days`` after the one before."""
    in_time = Window.partitionBy("VIN").orderBy("CRASH_TS", "CRASH_ID")
    starts = F.coalesce(F.col("CRASH_TS") > F.lag("CRASH_TS").over(in_time) + F.expr(f"INTERVAL {days} DAYS"), F.lit(True))
    crashes = _crashes_of_vehicles(units, records).withColumn("_starts", starts.cast("long"))
    bursts = crashes.withColumn("_burst", F.sum("_starts").over(in_time)).groupBy("VIN", "_burst")
    found = bursts.agg(
        F.min("CRASH_TS").alias("first_crash_ts"),
        F.max("CRASH_TS").alias("last_crash_ts"),
        F.count(F.lit(1)).alias("crashes"),
        F.sort_array(F.collect_list(F.struct("CRASH_TS", "CRASH_ID"))).alias("_in_order"),
    )
    return found.where("crashes > 1").select("VIN", "first_crash_ts", "last_crash_ts", "crashes", F.col("_in_order.CRASH_ID").alias("crash_ids"))


VEHICLE_CRASH_BURSTS_SQL = """
WITH crashes AS (SELECT DISTINCT VIN, CRASH_ID, CRASH_TS FROM crash_units JOIN crash_records USING (CRASH_ID) WHERE VIN IS NOT NULL),
marked AS (
    SELECT *, COALESCE(CRASH_TS - LAG(CRASH_TS) OVER (PARTITION BY VIN ORDER BY CRASH_TS, CRASH_ID) > INTERVAL 30 DAY, true) AS starts FROM crashes),
dealt AS (SELECT *, COUNT(*) FILTER (WHERE starts) OVER (PARTITION BY VIN ORDER BY CRASH_TS, CRASH_ID) AS burst FROM marked)
SELECT VIN, MIN(CRASH_TS) AS first_crash_ts, MAX(CRASH_TS) AS last_crash_ts, COUNT(*) AS crashes,
       LIST(CRASH_ID ORDER BY CRASH_TS, CRASH_ID) AS crash_ids
FROM dealt GROUP BY VIN, burst HAVING COUNT(*) > 1
"""


def vehicle_crash_bursts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_crash_bursts(CrashTables(spark, folder).units, spark.read.parquet(f"{folder}/crash_records.parquet"))


# Distinct vehicles of any period -------------------------------------------------------------

def daily_vehicle_sketches(units: DataFrame, records: DataFrame, log2_size: int = 14) -> DataFrame:
    """``crash_date`` and a ``sketch`` of the vehicles that crashed on it, for every day with one.

    A sketch never takes more than about 2^``log2_size`` bytes. Sketches of several days can be merged,
    and a vehicle in more than one of them still counts once.
    """
    crashed = _crashes_of_vehicles(units, records).select("VIN", F.to_date("CRASH_TS").alias("crash_date"))
    return crashed.groupBy("crash_date").agg(F.hll_sketch_agg("VIN", F.lit(log2_size)).alias("sketch"))


def vehicles_between(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """The estimated number of different ``vehicles`` in each of the ``periods`` (``first_day`` to ``last_day``).

    Whole months are merged once; a period takes those it covers, and single days only at its ends.
    """
    month = F.trunc("crash_date", "month")
    months = sketches.groupBy(month.alias("at")).agg(F.hll_union_agg("sketch").alias("sketch")).withColumn("whole", F.lit(True))
    parts = months.unionByName(sketches.select(F.col("crash_date").alias("at"), "sketch", F.lit(False).alias("whole")))
    first, last = F.col("first_day"), F.col("last_day")
    next_month = lambda day: F.add_months(F.trunc(day, "month"), 1)
    from_month = F.when(first == F.trunc(first, "month"), first).otherwise(next_month(first))
    to_month = F.trunc(F.date_add(last, 1), "month")  # the first that is not covered
    has_months = from_month < to_month
    days = lambda a, b: F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))
    covered = F.when(has_months, F.sequence(from_month, F.add_months(to_month, -1), F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    single = F.when(has_months, F.concat(days(first, F.date_sub(from_month, 1)), days(to_month, last))).otherwise(days(first, last))
    asked = periods.select("first_day", "last_day").distinct()
    needed = asked.select("first_day", "last_day", F.explode(F.concat(F.transform(covered, lambda d: F.struct(d.alias("at"), F.lit(True).alias("whole"))), F.transform(single, lambda d: F.struct(d.alias("at"), F.lit(False).alias("whole"))))).alias("_part"))
    merged = needed.select("first_day", "last_day", "_part.*").join(parts, ["at", "whole"]).groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("_n"))
    return periods.join(merged, ["first_day", "last_day"], "left").withColumn("vehicles", F.coalesce(F.col("_n").cast("double"), F.lit(0.0))).drop("_n")


def month_ranges(records: DataFrame) -> DataFrame:
    """Every range of whole calendar months from the first crash to the last."""
    ends = records.agg(F.trunc(F.min("CRASH_TS"), "month").alias("low"), F.trunc(F.max("CRASH_TS"), "month").alias("high")).where("low IS NOT NULL")
    step = F.expr("INTERVAL 1 MONTH")
    first = ends.select("high", F.explode(F.sequence("low", "high", step)).alias("from_month"))
    return first.select("from_month", F.explode(F.sequence("from_month", "high", step)).alias("to_month"))


def distinct_vehicles_by_period_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per day, and answer every range of months from the sketches alone."""
    records = spark.read.parquet(f"{folder}/crash_records.parquet")
    to = f"{new_run_folder(spark, 'daily_vehicles')}/sketches"
    daily_vehicle_sketches(CrashTables(spark, folder).units, records).write.parquet(to)
    periods = month_ranges(records).select("*", F.col("from_month").alias("first_day"), F.last_day("to_month").alias("last_day"))
    return vehicles_between(spark.read.parquet(to), periods).select("from_month", "to_month", "vehicles")

"""Analyses of the crash-level records: when and where a crash happened, and the drivers' checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import CrashTables

PERSON = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/crash_records.parquet")


def latest_killed(persons: DataFrame, *keys) -> DataFrame:
    """``killed`` (0 or 1) per group: whether a row with the latest report says the person was killed."""
    killed = F.coalesce(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.lit(False)).cast("int")
    latest = persons.groupBy(*keys).agg(F.max(F.struct("RPT_TS", killed.alias("killed"))).alias("_last"))
    return latest.withColumn("killed", F.col("_last.killed")).drop("_last")


# Licence restrictions -----------------------------------------------------------------------

def restriction_violations(restrictions: DataFrame, records: DataFrame, checks: DataFrame) -> DataFrame:
    """Licence restrictions that the recorded facts of the crash conflict with, each once.

    Of several checks of a unit, one that breaks the restriction is enough; a missing fact
    breaks nothing.
    """
    facts = checks.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.max(F.col("LENSES_WORN_FL") == "N").alias("_no_lenses"),
        F.max(F.col("TRAVEL_SPEED_MPH") > 45).alias("_fast"),
        F.max(F.col("VEH_TRANSM_ID") == "MANUAL").alias("_manual"),
    )
    label = F.col("DRVR_LIC_RESTRIC_ID")
    broken = (
        F.when(label == "A - WITH CORRECTIVE LENSES", F.col("_no_lenses"))
        .when(label == "C - DAYTIME ONLY", F.col("LGHT_COND_ID").startswith("DARK"))
        .when(label == "D - NOT TO EXCEED 45 MPH", F.col("_fast"))
        .when(label == "E - NO MANUAL TRANSMISSION", F.col("_manual"))
    )
    listed = restrictions.select("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID").distinct()
    joined = listed.join(facts, ["CRASH_ID", "UNIT_NBR"], "left").join(records.select("CRASH_ID", "CRASH_TS", "LGHT_COND_ID"), "CRASH_ID", "left")
    return joined.where(broken).select("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID", "CRASH_TS")


RESTRICTION_VIOLATIONS_SQL = """
SELECT DISTINCT r.CRASH_ID, r.UNIT_NBR, r.DRVR_LIC_RESTRIC_ID, c.CRASH_TS
FROM crash_restrictions r
LEFT JOIN crash_records c ON c.CRASH_ID = r.CRASH_ID
LEFT JOIN crash_driver_checks d ON d.CRASH_ID = r.CRASH_ID AND d.UNIT_NBR = r.UNIT_NBR
WHERE (r.DRVR_LIC_RESTRIC_ID = 'A - WITH CORRECTIVE LENSES' AND d.LENSES_WORN_FL = 'N')
   OR (r.DRVR_LIC_RESTRIC_ID = 'C - DAYTIME ONLY' AND c.LGHT_COND_ID LIKE 'DARK%')
   OR (r.DRVR_LIC_RESTRIC_ID = 'D - NOT TO EXCEED 45 MPH' AND d.TRAVEL_SPEED_MPH > 45)
   OR (r.DRVR_LIC_RESTRIC_ID = 'E - NO MANUAL TRANSMISSION' AND d.VEH_TRANSM_ID = 'MANUAL')
"""


def restriction_violations_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    checks = spark.read.parquet(f"{folder}/crash_driver_checks.parquet")
    return restriction_violations(CrashTables(spark, folder).restrictions, _records(spark, folder), checks)


# Daily casualties ---------------------------------------------------------------------------

def county_daily_casualties(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, deaths and the year's deaths to date per county and day, days without crashes included.

    Deaths are summed per crash before they meet the crash records, so a crash with very many
    persons reaches the join as one row.
    """
    deaths = latest_killed(persons, *PERSON).groupBy("CRASH_ID").agg(F.sum("killed").alias("deaths"))
    county, day = F.upper(F.trim("CNTY_ID")).alias("county"), F.to_date("CRASH_TS").alias("crash_date")
    crashes = records.select("CRASH_ID", county, day).join(deaths, "CRASH_ID", "left")
    daily = crashes.groupBy("county", "crash_date").agg(F.count(F.lit(1)).alias("crashes"), F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"))
    first, last = records.agg(F.min(day), F.max(day)).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("crash_date")
    empty = records.select(county).distinct().select("county", days, F.lit(0).cast("long").alias("crashes"), F.lit(0).cast("long").alias("deaths"))
    filled = daily.union(empty).groupBy("county", "crash_date").agg(F.sum("crashes").alias("crashes"), F.sum("deaths").alias("deaths"))
    year = Window.partitionBy("county", F.year("crash_date")).orderBy("crash_date")
    return filled.withColumn("deaths_year_to_date", F.sum("deaths").over(year))


_KILLED_SQL = """
SELECT CRASH_ID, bool_or(RPT_TS = last AND PRSN_INJRY_SEV_ID IS NOT DISTINCT FROM 'KILLED') AS killed
FROM (SELECT *, MAX(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR) AS last FROM crash_persons)
GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
"""

COUNTY_DAILY_CASUALTIES_SQL = f"""
WITH r AS (SELECT CRASH_ID, upper(trim(CNTY_ID)) AS county, CAST(CRASH_TS AS DATE) AS crash_date FROM crash_records),
k AS (SELECT county, crash_date, COUNT(*) AS deaths FROM ({_KILLED_SQL}) JOIN r USING (CRASH_ID) WHERE killed GROUP BY ALL),
c AS (SELECT county, crash_date, COUNT(*) AS crashes FROM r GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(MIN(crash_date), MAX(crash_date), INTERVAL 1 DAY)) AS DATE) AS crash_date FROM r),
grid AS (SELECT * FROM (SELECT DISTINCT county FROM r), days)
SELECT g.county, g.crash_date, COALESCE(crashes, 0) AS crashes, COALESCE(deaths, 0) AS deaths,
       CAST(SUM(COALESCE(deaths, 0)) OVER (PARTITION BY g.county, year(g.crash_date) ORDER BY g.crash_date) AS BIGINT) AS deaths_year_to_date
FROM grid g
LEFT JOIN c ON c.county IS NOT DISTINCT FROM g.county AND c.crash_date = g.crash_date
LEFT JOIN k ON k.county IS NOT DISTINCT FROM g.county AND k.crash_date = g.crash_date
"""


def county_daily_casualties_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return county_daily_casualties(_records(spark, folder), CrashTables(spark, folder).persons)


# Revisions of the death toll ----------------------------------------------------------------

def death_toll_revisions(persons: DataFrame, records: DataFrame) -> DataFrame:
    """Deaths of each crash month as they were known at the end of each later month.

    A person changes the toll only in months whose last report differs from the one before.
    Those changes are summed per crash and month before they meet the crash records.
    """

    def month(column: str):
        return F.trunc(F.to_date(column), "month")

    known = latest_killed(persons, *PERSON, month("RPT_TS").alias("report_month"))
    before = F.lag("killed", 1, 0).over(Window.partitionBy(*PERSON).orderBy("report_month"))
    changes = known.withColumn("change", F.col("killed") - before).where("change != 0")
    changes = changes.groupBy("CRASH_ID", "report_month").agg(F.sum("change").alias("change"))
    crashes = records.select("CRASH_ID", month("CRASH_TS").alias("crash_month"))
    # What was reported before the crash's own month is known by the end of that month.
    changed = changes.join(crashes, "CRASH_ID").select("crash_month", F.greatest("crash_month", "report_month").alias("report_month"), "change")
    last = F.lit(persons.agg(F.max(month("RPT_TS"))).first()[0]).cast("date")
    months = F.explode(F.sequence("crash_month", last, F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    every = crashes.select("crash_month").distinct().where(F.col("crash_month") <= last).select("crash_month", months, F.lit(0).cast("long").alias("change"))
    summed = changed.where(F.col("report_month") <= last).union(every).groupBy("crash_month", "report_month").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("crash_month").orderBy("report_month")
    return summed.select("crash_month", "report_month", F.sum("change").over(so_far).alias("deaths"))


DEATH_TOLL_REVISIONS_SQL = """
WITH months AS (
    SELECT CAST(unnest(generate_series((SELECT MIN(date_trunc('month', CRASH_TS)) FROM crash_records),
           (SELECT MAX(date_trunc('month', RPT_TS)) FROM crash_persons), INTERVAL 1 MONTH)) AS DATE) AS report_month),
versions AS (
    SELECT m.report_month, CAST(date_trunc('month', r.CRASH_TS) AS DATE) AS crash_month, p.*,
           MAX(RPT_TS) OVER (PARTITION BY m.report_month, p.CRASH_ID, UNIT_NBR, PRSN_NBR) AS last
    FROM months m JOIN crash_persons p ON p.RPT_TS < m.report_month + INTERVAL 1 MONTH JOIN crash_records r ON r.CRASH_ID = p.CRASH_ID),
killed AS (
    SELECT DISTINCT crash_month, report_month, CRASH_ID, UNIT_NBR, PRSN_NBR FROM versions
    WHERE RPT_TS = last AND PRSN_INJRY_SEV_ID = 'KILLED')
SELECT c.crash_month, m.report_month, COUNT(k.CRASH_ID) AS deaths
FROM (SELECT DISTINCT CAST(date_trunc('month', CRASH_TS) AS DATE) AS crash_month FROM crash_records) c
JOIN months m ON m.report_month >= c.crash_month
LEFT JOIN killed k ON k.crash_month = c.crash_month AND k.report_month = m.report_month
GROUP BY ALL
"""


def death_toll_revisions_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return death_toll_revisions(CrashTables(spark, folder).persons, _records(spark, folder))

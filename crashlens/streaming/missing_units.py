"""Warnings about persons whose vehicle record has not followed in time, while both arrive as streams.

The stream keeps one row per person, and one per unit, with the first and last time it was reported.
Rows may arrive in any order and however late: each counts by its time of report, so a late one can
raise, change or withdraw a warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.streaming.changes import read_current, store_changes
from crashlens.streaming.sources import read_rows_stream, start, table_source

KEYS = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def first_reports(persons: DataFrame, units: DataFrame) -> DataFrame:
    """``first_ts`` and ``last_ts`` of every person and, with a NULL person number, of every unit."""
    reports = persons.select(*KEYS, "RPT_TS").unionByName(units.select("CRASH_ID", "UNIT_NBR", F.lit(None).cast("int").alias("PRSN_NBR"), "RPT_TS"))
    return reports.groupBy(*KEYS).agg(F.min("RPT_TS").alias("first_ts"), F.max("RPT_TS").alias("last_ts"))


def missing_units(reports: DataFrame, hours: int = 168) -> DataFrame:
    """Units whose first record came more than ``hours`` after their first person, or is missing for longer.

    ``reports`` are those of :func:`first_reports`. Time has passed as far as the latest report in them.
    """
    person = F.col("PRSN_NBR").isNotNull()
    units = reports.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.min(F.when(person, F.col("first_ts"))).alias("first_person_ts"),
        F.min(F.when(~person, F.col("first_ts"))).alias("first_unit_ts"),
        F.count_if(person).alias("persons"),
    )
    now = reports.agg(F.max("last_ts")).scalar()
    late = F.coalesce(F.col("first_unit_ts"), now) > F.col("first_person_ts") + F.expr(f"INTERVAL {hours} HOURS")
    return units.where(late).select("CRASH_ID", "UNIT_NBR", "first_person_ts", "first_unit_ts", "persons")


MISSING_UNIT_ALERTS_SQL = """
WITH persons AS (
    SELECT CRASH_ID, UNIT_NBR, MIN(RPT_TS) AS first_person_ts, COUNT(DISTINCT PRSN_NBR) AS persons FROM crash_persons GROUP BY ALL),
units AS (SELECT CRASH_ID, UNIT_NBR, MIN(RPT_TS) AS first_unit_ts FROM crash_units GROUP BY ALL)
SELECT CRASH_ID, UNIT_NBR, first_person_ts, first_unit_ts, persons FROM persons LEFT JOIN units USING (CRASH_ID, UNIT_NBR)
WHERE COALESCE(first_unit_ts, (SELECT MAX(RPT_TS) FROM (SELECT RPT_TS FROM crash_persons UNION ALL SELECT RPT_TS FROM crash_units)))
      > first_person_ts + INTERVAL 168 HOUR
"""


def start_missing_units(
    spark: SparkSession,
    persons: str,
    units: str,
    work: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start following the persons and units that arrive in two folders; :func:`current_alerts` tells what is overdue."""
    arriving = [read_rows_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger) for folder, table in ((persons, TB.PERSONS), (units, TB.UNITS))]
    sink = store_changes(f"{work}/reports", KEYS)
    return start(first_reports(*arriving), sink, f"{work}/checkpoint", "update", available_now=available_now, processing_time=processing_time)


def current_alerts(spark: SparkSession, work: str, hours: int = 168) -> DataFrame:
    """The units that are overdue after the last batch."""
    return missing_units(read_current(spark, f"{work}/reports", KEYS), hours)


def missing_unit_alerts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the persons and units of ``folder`` and return the warnings that remain at the end."""
    work = new_run_folder(spark, "missing_units")
    start_missing_units(spark, table_source(folder, TB.PERSONS), table_source(folder, TB.UNITS), work).awaitTermination()
    return current_alerts(spark, work)

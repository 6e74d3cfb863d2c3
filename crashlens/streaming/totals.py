"""Running totals over streamed rows: casualties per plate state, deaths per report day.

Both are streaming aggregations without a watermark: every arriving row counts in its
group however late it arrives, and the per-group state (one row per state or per day) is
saved with each checkpoint, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.aggregates import count_where, sum_or_null
from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.streaming.sources import read_rows_stream, replace_table, start, table_source


def casualty_totals_by_state(units: DataFrame) -> DataFrame:
    """Per plate state: unit rows, injuries and deaths (batch or streaming input)."""
    return units.groupBy("VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        sum_or_null("TOT_INJRY_CNT").alias("injuries"),
        sum_or_null("DEATH_CNT").alias("deaths"),
    )


def daily_reported_deaths(persons: DataFrame) -> DataFrame:
    """Per calendar day of ``RPT_TS``: person rows, killed persons and deaths reported."""
    return persons.groupBy(F.to_date("RPT_TS").alias("report_date")).agg(
        F.count(F.lit(1)).alias("person_rows"),
        count_where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed_rows"),
        sum_or_null("DEATH_CNT").alias("deaths"),
    )


def start_totals(
    spark: SparkSession,
    source: str,
    table: str,
    totals_out: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running totals of ``table`` (units: per state; persons: per day)."""
    rows = read_rows_stream(spark, source, table, file_glob, max_files_per_trigger)
    result = casualty_totals_by_state(rows) if table == TB.UNITS else daily_reported_deaths(rows)
    return start(result, replace_table(totals_out), checkpoint, available_now=available_now, processing_time=processing_time)


def _run(spark: SparkSession, folder: str, table: str, job: str) -> DataFrame:
    run = new_run_folder(spark, job)
    query = start_totals(spark, table_source(folder, table), table, f"{run}/totals", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/totals")


def stream_casualty_totals_by_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the unit rows of ``folder`` into per-state casualty totals and return them."""
    return _run(spark, folder, TB.UNITS, "casualty_totals_stream")


def stream_daily_reported_deaths_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the person rows of ``folder`` into per-day death figures and return them."""
    return _run(spark, folder, TB.PERSONS, "daily_deaths_stream")


CASUALTY_TOTALS_BY_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM crash_units GROUP BY VEH_LIC_STATE_ID
"""

DAILY_REPORTED_DEATHS_SQL = """
SELECT CAST(RPT_TS AS DATE) AS report_date, CAST(COUNT(*) AS BIGINT) AS person_rows,
       CAST(COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed_rows,
       CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM crash_persons GROUP BY report_date
"""

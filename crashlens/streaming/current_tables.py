"""Current-state tables kept up to date from streamed versions of units and persons.

The streaming aggregation ``max(struct(RPT_TS, ...))`` per natural key is the upsert
rule: an older version or an exact repeat leaves the kept row unchanged, and a later
version replaces it. Spark keeps one row per key in its state store, partitioned by key
across executors and saved with every checkpoint, so a restart continues from the last
committed batch: no row is lost or applied twice. Each batch writes the whole current
table (complete output mode); a replayed batch writes the same content again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.versions import latest_versions
from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.streaming.sources import read_rows_stream, replace_table, start, table_source


def current_versions(rows: DataFrame, table: str) -> DataFrame:
    """The streaming current-state table of ``table`` over arriving ``rows``."""
    return latest_versions(rows, TB.KEYS[table])


def start_current_table(
    spark: SparkSession,
    source: str,
    table: str,
    table_out: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the current ``table`` at ``table_out`` from files in ``source``."""
    rows = read_rows_stream(spark, source, table, file_glob, max_files_per_trigger)
    return start(
        current_versions(rows, table),
        replace_table(table_out),
        checkpoint,
        available_now=available_now,
        processing_time=processing_time,
    )


def _run(spark: SparkSession, folder: str, table: str, job: str) -> DataFrame:
    run = new_run_folder(spark, job)
    query = start_current_table(spark, table_source(folder, table), table, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/table")


def units_stream_upsert_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the unit rows of ``folder`` into a current-units table and return it."""
    return _run(spark, folder, TB.UNITS, "current_units_stream")


def persons_stream_upsert_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the person rows of ``folder`` into a current-persons table and return it."""
    return _run(spark, folder, TB.PERSONS, "current_persons_stream")

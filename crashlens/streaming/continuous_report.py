"""The ten analyses kept current while person, unit, charge and damage rows stream in.

One streaming query reads the four tables as four file sources and unions them into a
single stream in which each row carries its table's record in the column named after the
table. A single query means a single checkpoint: the files of all four tables that one
micro-batch took are recorded together, so a restart resumes all four consistently.

Each micro-batch appends its rows of every table to an arrived-rows table, in a folder
named after the batch id (a replayed batch rewrites the same folder with the same rows),
and then recomputes, over everything that has arrived, the analyses that read a table the
batch brought rows for, and rewrites their result folders. The analyses need whole-table
rankings and same-crash joins across tables, so they are recomputed from the arrived
tables rather than patched; their pre-aggregated plans keep each refresh to a few grouped
scans.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.analyses import ANALYSES
from crashlens.plans.report import analysis_results, write_results
from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.streaming.sources import read_rows_stream, start, table_source

STREAMED_TABLES = (TB.PERSONS, TB.UNITS, TB.CHARGES, TB.DAMAGES)


def tagged_stream(
    spark: SparkSession,
    folders: dict[str, str],
    file_globs: dict[str, str | None] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One stream of the four tables: per row, one non-NULL struct column named after
    the row's table."""
    parts = []
    for table in STREAMED_TABLES:
        glob = (file_globs or {}).get(table)
        rows = read_rows_stream(spark, folders[table], table, glob, max_files_per_trigger)
        parts.append(
            rows.select(
                *[
                    F.struct(*[F.col(c) for c in rows.columns]).alias(t)
                    if t == table
                    else F.lit(None).cast(TB.schema_of(t)).alias(t)
                    for t in STREAMED_TABLES
                ]
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Table each analysis input (as named in ``ANALYSES``) is read from.
_INPUT_TABLES = {"persons": TB.PERSONS, "units": TB.UNITS, "charges": TB.CHARGES, "damages": TB.DAMAGES}


def analyses_reading(tables: set[str]) -> set[str]:
    """Names of the analyses that read at least one of ``tables``."""
    return {name for name, _, inputs in ANALYSES if any(_INPUT_TABLES[i] in tables for i in inputs)}


def refresh_results(
    spark: SparkSession, arrived: str, results: str, summary: str, changed: set[str] | None = None
) -> DataFrame:
    """Recompute analyses over the arrived tables and rewrite their result folders.

    Only analyses reading a table in ``changed`` are recomputed (all of them when
    ``changed`` is None); the others keep their folders and their summary rows. The
    summary is rewritten as a whole, so it always lists all ten results.
    """
    redo = analyses_reading(changed) if changed is not None else {name for name, _, _ in ANALYSES}
    fresh = [(name, df) for name, df in analysis_results(TB.CrashTables(spark, arrived)) if name in redo]
    written = write_results(spark, fresh, results)
    if len(redo) < len(ANALYSES):
        kept = spark.read.parquet(summary).where(~F.col("analysis").isin(*redo))
        written = written.unionByName(kept)
    # Collected first: the summary is a handful of rows, and the folder being replaced may
    # be the one it was read from.
    rows = written.collect()
    out = spark.createDataFrame(rows, written.schema)
    out.write.mode("overwrite").parquet(summary)
    return out


def summary_is_whole(spark: SparkSession, summary: str) -> bool:
    """Whether the summary lists all results; a stop while it was replaced leaves it missing or short."""
    try:
        return spark.read.parquet(summary).count() == len(ANALYSES)
    except AnalysisException:
        return False


def apply_batch(spark: SparkSession, arrived: str, results: str, summary: str):
    """The ``foreachBatch`` function: store the batch's rows, then refresh the results
    that depend on the tables the batch brought rows for (all results on the first batch, and
    after a stop that left no whole summary)."""

    incoming = f"{arrived}/incoming/{uuid.uuid4().hex}"  # no earlier run used it; every batch replaces the last

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored once as Parquet, where a table's rows are read alone. Kept in memory, the rows of all
        # tables would be read anew for each, many times as large as the files they came from.
        batch.write.mode("overwrite").parquet(incoming)
        stored = spark.read.schema(batch.schema).parquet(incoming)
        present = stored.agg(*[F.count(F.col(t)).alias(t) for t in STREAMED_TABLES]).first()
        for table in STREAMED_TABLES:
            rows = stored.where(F.col(table).isNotNull()).select(f"{table}.*")
            rows.write.mode("overwrite").parquet(f"{TB.table_path(arrived, table)}/batch_id={batch_id}")
        changed = {t for t in STREAMED_TABLES if present[t] > 0}
        known = batch_id > 0 and summary_is_whole(spark, summary)
        refresh_results(spark, arrived, results, summary, changed if known else None)

    return apply


def start_continuous_report(
    spark: SparkSession,
    folders: dict[str, str],
    work: str,
    file_globs: dict[str, str | None] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the ten results current under ``<work>/results``.

    ``folders`` maps each streamed table to the folder its files arrive in. Arrived rows
    go to ``<work>/arrived``, the query checkpoint to ``<work>/checkpoint`` and the rows
    written per result to ``<work>/summary``.
    """
    stream = tagged_stream(spark, folders, file_globs, max_files_per_trigger)
    sink = apply_batch(spark, f"{work}/arrived", f"{work}/results", f"{work}/summary")
    return start(
        stream,
        sink,
        f"{work}/checkpoint",
        output_mode="append",
        available_now=available_now,
        processing_time=processing_time,
    )


def continuous_crash_report_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the four tables of ``folder`` through the continuous report; return the
    rows written per result once everything has arrived."""
    work = new_run_folder(spark, "continuous_report")
    query = start_continuous_report(
        spark,
        {t: table_source(folder, t) for t in STREAMED_TABLES},
        work,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/summary")

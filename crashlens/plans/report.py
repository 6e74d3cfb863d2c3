"""Batch jobs: load the CSV extracts, run the analyses, write one CSV folder per result.

``load_extracts`` parses each CSV extract once, with declared types, and stores it as a
typed Parquet table; the analyses then read only the columns they need from those tables
instead of re-parsing text for every analysis. Each result is written to its own folder,
replacing any earlier content, so rerunning after a stop rewrites every result. Any error
propagates and fails the run.

Run as an application::

    spark-submit crashlens/plans/report.py --input <extracts> --output <results> [--format csv|parquet] [--variants]
    spark-submit crashlens/plans/report.py --input <extracts> --output <tables> --load-only

Input and output may also come from a JSON file (``--config``) or from the Spark settings
``spark.crashlens.input`` and ``spark.crashlens.output``. The JSON file may instead give every
extract and every result a path of its own, see :func:`run_configured_report`.
"""

from __future__ import annotations

import argparse
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans.analyses import ANALYSES
from crashlens.plans.variants import VARIANTS
from crashlens.sources.csv_io import files_by_header, read_csv_text, read_csv_typed, write_csv
from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import (
    CHARGES,
    DAMAGES,
    ENDORSEMENTS,
    PERSONS,
    RESTRICTIONS,
    TABLE_NAMES,
    UNITS,
    CrashTables,
    table_path,
)

# Independent jobs (one per table or result) submitted at the same time. Small jobs then
# share the executors instead of queueing; large ones are scheduled by Spark as usual.
PARALLEL_JOBS = 4

# What a configuration calls the extracts.
EXTRACT_KEYS = {
    "Charges": CHARGES,
    "Damages": DAMAGES,
    "Endorse": ENDORSEMENTS,
    "Primary_Person": PERSONS,
    "Restrict": RESTRICTIONS,
    "Units": UNITS,
}

log = logging.getLogger(__name__)

T_ = TypeVar("T_")
R_ = TypeVar("R_")


def run_concurrently(fn: Callable[[T_], R_], items: Sequence[T_], parallel_jobs: int = PARALLEL_JOBS) -> list[R_]:
    """Apply ``fn`` to every item from a small thread pool, keeping the items' order.

    Each call submits its own Spark jobs; Spark schedules jobs from several threads of
    one application side by side. The first exception is raised once all calls end.
    """
    if parallel_jobs <= 1 or len(items) <= 1:
        return [fn(item) for item in items]
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        return list(pool.map(fn, items))


LOAD_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("rows_loaded", T.LongType(), False)]
)
REPORT_SCHEMA = T.StructType(
    [T.StructField("analysis", T.StringType(), False), T.StructField("rows_written", T.LongType(), False)]
)


def extract_path(folder: str, table: str) -> str:
    """Location of a table's CSV extract: ``<folder>/<table>.csv`` (a file or a folder)."""
    return f"{folder.rstrip('/')}/{table}.csv"


def load_extracts(
    spark: SparkSession,
    extracts: str,
    tables_out: str,
    tables: Sequence[str] = TABLE_NAMES,
    parallel_jobs: int = PARALLEL_JOBS,
    multi_line: bool = True,
) -> DataFrame:
    """Parse each CSV extract with its declared types and store it as a Parquet table.

    Returns one row per table with the number of rows stored, which equals the number of
    data rows in its extract because no row is dropped. The tables load as concurrent
    Spark jobs.

    Every file is split across tasks. Where that fails because a field holds a line break or part
    files order their columns differently, the extract is read again, with a task per file and
    group by group of equal headers. ``multi_line`` set to False or True allows only the one or the
    other.
    """
    paths = {name: extract_path(extracts, name) for name in tables}
    return store_extracts(spark, paths, tables_out, parallel_jobs, multi_line)


def store_extracts(
    spark: SparkSession,
    paths: Mapping[str, str],
    tables_out: str,
    parallel_jobs: int = PARALLEL_JOBS,
    multi_line: bool | None = None,
) -> DataFrame:
    """As :func:`load_extracts`, for extracts that each have a path of their own (``paths``, by table)."""

    def store(name: str, typed: DataFrame) -> tuple[str, int]:
        seen = Observation(f"rows_loaded_{name}_{uuid.uuid4().hex}")
        typed.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            table_path(tables_out, name)
        )
        return name, int(seen.get["rows"])

    def load(name: str) -> tuple[str, int]:
        if not multi_line:
            try:
                return store(name, read_csv_typed(spark, paths[name], name, multi_line=False))
            except Exception as e:
                if multi_line is False:
                    raise
                log.info("%s: reading %s with a task per file, since splitting it failed: %s", name, paths[name], e)
        parts = [read_csv_typed(spark, files, name) for files in files_by_header(spark, paths[name])]
        return store(name, reduce(DataFrame.unionByName, parts))

    return spark.createDataFrame(run_concurrently(load, list(paths), parallel_jobs), LOAD_SCHEMA)


def write_results(
    spark: SparkSession,
    results: Sequence[tuple[str, DataFrame]],
    output: str | Mapping[str, str],
    parallel_jobs: int = PARALLEL_JOBS,
) -> DataFrame:
    """Write each named result to ``<output>/<name>``, or to its own path, and report the rows written.

    A result is a handful of rows (a count, a top-k list, one row per label), so it is
    gathered into one part file after its own parallel computation. The rows written are
    counted by an observation on the write itself, with no second pass over the output.
    Results are computed as concurrent Spark jobs; any failure fails the whole call.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        folder = f"{output.rstrip('/')}/{name}" if isinstance(output, str) else output[name]
        seen = Observation(f"rows_written_{name}_{uuid.uuid4().hex}")
        write_csv(df.repartition(1).observe(seen, F.count(F.lit(1)).alias("rows")), folder)
        return name, int(seen.get["rows"])

    return spark.createDataFrame(run_concurrently(write, list(results), parallel_jobs), REPORT_SCHEMA)


def _inputs(tables: CrashTables, names: Sequence[str]) -> list[DataFrame]:
    return [getattr(tables, n) for n in names]


def analysis_results(tables: CrashTables) -> list[tuple[str, DataFrame]]:
    """The ten analyses over ``tables``, named ``analytics_result_1`` to ``_10``."""
    return [(name, fn(*_inputs(tables, inputs))) for name, fn, inputs in ANALYSES]


def variant_results(tables: CrashTables) -> list[tuple[str, DataFrame]]:
    """The seven corrected readings over ``tables``, named after each reading."""
    return [(name, fn(*_inputs(tables, inputs))) for name, fn, inputs in VARIANTS]


def run_report(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "csv",
    staging: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """The whole report run: load the six extracts, compute the ten analyses, write them.

    ``source`` holds CSV extracts (``source_format="csv"``, stored first as typed tables
    under ``staging``) or Parquet tables (``"parquet"``).
    """
    if source_format == "csv":
        staging = staging or new_run_folder(spark, "typed_extracts")
        load_extracts(spark, source, staging, multi_line=multi_line)
        tables = CrashTables(spark, staging)
    elif source_format == "parquet":
        tables = CrashTables(spark, source)
    else:
        raise ValueError(f"unknown source format {source_format!r}")
    return write_results(spark, analysis_results(tables), output)


def configured_paths(config: Mapping, section: str, keys: Sequence[str]) -> dict[str, str]:
    """The path of every key in a section of the configuration; a missing or empty one is an error."""
    paths = config.get(section) or {}
    for key in keys:
        if not isinstance(paths.get(key), str) or not paths[key].strip():
            raise ValueError(f"the configuration gives no path for {section}.{key}")
    return {key: paths[key] for key in keys}


def run_configured_report(spark: SparkSession, config: Mapping, multi_line: bool | None = None) -> DataFrame:
    """The whole report run with a path of its own for every extract and every result.

    ``config["input_data_paths"]`` gives the CSV extracts ``Charges``, ``Damages``, ``Endorse``,
    ``Primary_Person``, ``Restrict`` and ``Units``; ``config["output_data_paths"]`` the results
    ``analytics_result_1`` to ``_10``. All paths are checked before anything is read.
    """
    inputs = configured_paths(config, "input_data_paths", list(EXTRACT_KEYS))
    outputs = configured_paths(config, "output_data_paths", [name for name, _, _ in ANALYSES])
    staging = new_run_folder(spark, "typed_extracts")
    store_extracts(spark, {EXTRACT_KEYS[key]: path for key, path in inputs.items()}, staging, multi_line=multi_line)
    return write_results(spark, analysis_results(CrashTables(spark, staging)), outputs)


def read_results(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Every row of the written results: ``analysis``, its first column as text and its second, if it has one.

    Results are written with all fields quoted, so an empty field is a NULL and ``NA`` is a label.
    """

    def rows(name: str) -> DataFrame:
        written = read_csv_text(spark, paths[name])
        first, second = [F.nullif(F.col(f"`{c}`"), F.lit("")) for c in written.columns[:2]] + [F.lit(None).cast("string")] * (len(written.columns) < 2)
        return written.select(F.lit(name).alias("analysis"), first.alias("value"), second.alias("second_value"))

    return reduce(DataFrame.unionByName, map(rows, paths))


def run_variant_report(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Compute the seven corrected readings over the tables of ``folder`` and write them."""
    return write_results(spark, variant_results(CrashTables(spark, folder)), output)


def crash_variant_report_batch_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected-readings report over ``folder``, written to a new run folder."""
    return run_variant_report(spark, folder, new_run_folder(spark, "variant_report"))


def read_config(path: str) -> dict:
    """Job settings from a JSON file: ``input``, ``output`` and optionally ``format``, or a path for everything.

    Command-line arguments take precedence over the file, and the file over the Spark
    settings ``spark.crashlens.input`` and ``spark.crashlens.output``.
    """
    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    unknown = set(config) - {"input", "output", "format", "input_data_paths", "output_data_paths"}
    if unknown:
        raise ValueError(f"unknown settings in {path}: {sorted(unknown)}")
    return config


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Crash safety report: ten analyses written as CSV folders.")
    parser.add_argument("--input", help="folder of extracts (or Parquet tables)")
    parser.add_argument("--output", help="folder receiving one result folder per analysis")
    parser.add_argument("--format", default=None, choices=["csv", "parquet"], help="input format (default csv)")
    parser.add_argument("--variants", action="store_true", help="write the seven corrected readings instead")
    parser.add_argument(
        "--load-only", action="store_true", help="only store the CSV extracts as typed Parquet tables under --output"
    )
    parser.add_argument(
        "--single-line", action="store_true", help="extracts hold no line breaks inside fields: fail on one instead of reading again"
    )
    parser.add_argument("--config", help='JSON file with "input", "output" and optionally "format"')
    args = parser.parse_args(argv)
    config = read_config(args.config) if args.config else {}
    spark = SparkSession.builder.appName("crash-report").getOrCreate()
    if "input_data_paths" in config or "output_data_paths" in config:
        if args.input or args.output or args.format or args.variants or args.load_only:
            raise SystemExit("a configuration with a path for every table and result takes no other locations or modes")
        run_configured_report(spark, config, multi_line=False if args.single_line else None).show(truncate=False)
        return
    source = args.input or config.get("input") or spark.conf.get("spark.crashlens.input", None)
    output = args.output or config.get("output") or spark.conf.get("spark.crashlens.output", None)
    source_format = args.format or config.get("format") or "csv"
    if not source or not output:
        raise SystemExit("input and output locations are required (--input/--output, --config or spark.crashlens.*)")
    if args.load_only:
        summary = load_extracts(spark, source, output, multi_line=False if args.single_line else None)
    elif args.variants:
        summary = run_variant_report(spark, source, output)
    else:
        summary = run_report(spark, source, output, source_format, multi_line=False if args.single_line else None)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()

"""Command-line entry for the streaming jobs.

Examples::

    spark-submit crashlens/streaming/jobs.py current-units \\
        --source /landing/crash_units --output /tables/current_units \\
        --checkpoint /checkpoints/current_units --trigger "1 minute"

    spark-submit crashlens/streaming/jobs.py continuous-report \\
        --persons /landing/crash_persons --units /landing/crash_units \\
        --charges /landing/crash_charges --damages /landing/crash_damages \\
        --work /reports/continuous

Without ``--trigger`` a job processes every file available and stops; with it, the job
keeps running and picks up new files at that interval. Progress is kept in the checkpoint
folder, so the same command resumes after a stop.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crashlens.sources import tables as TB
from crashlens.streaming.continuous_report import start_continuous_report
from crashlens.streaming.current_tables import start_current_table
from crashlens.streaming.missing_units import start_missing_units
from crashlens.streaming.totals import start_totals

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SINGLE_TABLE_JOBS = {
    "current-units": (start_current_table, TB.UNITS),
    "current-persons": (start_current_table, TB.PERSONS),
    "casualty-totals": (start_totals, TB.UNITS),
    "daily-deaths": (start_totals, TB.PERSONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Streaming crash-record jobs.")
    parser.add_argument("job", choices=[*SINGLE_TABLE_JOBS, "continuous-report", "missing-units"])
    parser.add_argument("--source", help="folder the table's Parquet files arrive in")
    parser.add_argument("--output", help="folder of the maintained table")
    parser.add_argument("--checkpoint", help="checkpoint folder of the query")
    for table in ("persons", "units", "charges", "damages"):
        parser.add_argument(f"--{table}", help=f"folder the {table} files arrive in (continuous-report, missing-units)")
    parser.add_argument("--work", help="working folder of the continuous report or the missing units")
    parser.add_argument("--trigger", help="processing interval such as '1 minute'; default: run once")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crash-{args.job}").getOrCreate()
    if not spark.conf.get(STATE_STORE_SETTING, None):
        # Per-key state (one row per unit or person for the current tables) lives in
        # RocksDB on local disk rather than on the JVM heap; the same command always
        # picks the same provider, as a restart from its checkpoint requires.
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    once = args.trigger is None
    if args.job == "continuous-report":
        folders = {
            TB.PERSONS: args.persons,
            TB.UNITS: args.units,
            TB.CHARGES: args.charges,
            TB.DAMAGES: args.damages,
        }
        if not all(folders.values()) or not args.work:
            parser.error("continuous-report needs --persons, --units, --charges, --damages and --work")
        query = start_continuous_report(
            spark, folders, args.work, max_files_per_trigger=args.max_files_per_trigger,
            available_now=once, processing_time=args.trigger,
        )
    elif args.job == "missing-units":
        if not (args.persons and args.units and args.work):
            parser.error("missing-units needs --persons, --units and --work")
        query = start_missing_units(
            spark, args.persons, args.units, args.work,
            max_files_per_trigger=args.max_files_per_trigger, available_now=once, processing_time=args.trigger,
        )
    else:
        if not (args.source and args.output and args.checkpoint):
            parser.error(f"{args.job} needs --source, --output and --checkpoint")
        start, table = SINGLE_TABLE_JOBS[args.job]
        query = start(
            spark, args.source, table, args.output, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger, available_now=once, processing_time=args.trigger,
        )
    query.awaitTermination()


if __name__ == "__main__":
    main()

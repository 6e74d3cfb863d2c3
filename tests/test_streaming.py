"""Streaming jobs: results after stops and restarts equal the batch results."""

from __future__ import annotations

import os
import shutil
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from support import data_folder, normalise, spark_rows
from crashlens.plans import analyses
from crashlens.plans.report import analysis_results
from crashlens.plans.quality import person_latest_versions, unit_latest_versions
from crashlens.sources import tables as TB
from crashlens.sources.csv_io import READ_OPTIONS
from crashlens.streaming.continuous_report import STREAMED_TABLES, apply_batch, start_continuous_report
from crashlens.streaming.current_tables import start_current_table
from crashlens.streaming.totals import casualty_totals_by_state, daily_reported_deaths, start_totals

SOURCE = "sf0.001"


def split_table(spark, table, parts, folder):
    """Write ``table`` of the test folder as ``parts`` shuffled Parquet files; return them."""
    df = TB.read_table(spark, data_folder(SOURCE), table)
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def arrive(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def test_units_upsert_survives_restart(spark, scratch_dir):
    files = split_table(spark, TB.UNITS, 4, f"{scratch_dir}/parts")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/current", f"{scratch_dir}/ckpt"
    arrive(files[:2], landing)
    start_current_table(spark, landing, TB.UNITS, out, ckpt, max_files_per_trigger=1).awaitTermination()
    arrive(files[2:], landing)
    start_current_table(spark, landing, TB.UNITS, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A run with nothing new applies nothing twice.
    start_current_table(spark, landing, TB.UNITS, out, ckpt).awaitTermination()
    want = unit_latest_versions(TB.read_table(spark, data_folder(SOURCE), TB.UNITS))
    got = spark.read.parquet(out)
    assert got.columns == want.columns
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))


def test_persons_upsert_in_one_run(spark, scratch_dir):
    files = split_table(spark, TB.PERSONS, 3, f"{scratch_dir}/parts")
    landing = f"{scratch_dir}/landing"
    arrive(files, landing)
    start_current_table(
        spark, landing, TB.PERSONS, f"{scratch_dir}/current", f"{scratch_dir}/ckpt", max_files_per_trigger=2
    ).awaitTermination()
    want = person_latest_versions(TB.read_table(spark, data_folder(SOURCE), TB.PERSONS))
    assert normalise(spark_rows(spark.read.parquet(f"{scratch_dir}/current"))) == normalise(spark_rows(want))


def test_running_totals_survive_restart(spark, scratch_dir):
    for table, batch in ((TB.UNITS, casualty_totals_by_state), (TB.PERSONS, daily_reported_deaths)):
        base = f"{scratch_dir}/{table}"
        files = split_table(spark, table, 3, f"{base}/parts")
        landing, out, ckpt = f"{base}/landing", f"{base}/totals", f"{base}/ckpt"
        arrive(files[:1], landing)
        start_totals(spark, landing, table, out, ckpt, max_files_per_trigger=1).awaitTermination()
        arrive(files[1:], landing)
        start_totals(spark, landing, table, out, ckpt, max_files_per_trigger=1).awaitTermination()
        want = batch(TB.read_table(spark, data_folder(SOURCE), table))
        assert normalise(spark_rows(spark.read.parquet(out))) == normalise(spark_rows(want))


def test_continuous_report_matches_batch(spark, scratch_dir):
    pending = {}
    for table in STREAMED_TABLES:
        pending[table] = split_table(spark, table, 2, f"{scratch_dir}/parts/{table}")
    landing = {t: f"{scratch_dir}/landing/{t}" for t in STREAMED_TABLES}
    work = f"{scratch_dir}/work"
    for t in STREAMED_TABLES:
        arrive(pending[t][:1], landing[t])
    start_continuous_report(spark, landing, work, max_files_per_trigger=1).awaitTermination()
    for t in STREAMED_TABLES:
        arrive(pending[t][1:], landing[t])
    start_continuous_report(spark, landing, work, max_files_per_trigger=1).awaitTermination()

    batch = analysis_results(TB.CrashTables(spark, data_folder(SOURCE)))
    summary = {r.analysis: r.rows_written for r in spark.read.parquet(f"{work}/summary").collect()}
    assert set(summary) == {name for name, _ in batch}
    for name, df in batch:
        want = [tuple(None if v is None else str(v) for v in row) for row in spark_rows(df)]
        written = spark.read.options(**{**READ_OPTIONS, "emptyValue": ""}).csv(f"{work}/results/{name}")
        assert written.columns == df.columns
        assert normalise(spark_rows(written)) == normalise(want), name
        assert summary[name] == len(want)


def test_registered_stream_jobs_read_whole_tables(spark):
    from crashlens.streaming.totals import stream_casualty_totals_by_state_from_folder

    got = stream_casualty_totals_by_state_from_folder(spark, data_folder(SOURCE))
    units = TB.read_table(spark, data_folder(SOURCE), TB.UNITS)
    assert sum(r.unit_rows for r in got.collect()) == units.count()
    assert analyses.two_wheeler_count(units).collect()[0][0] >= 0


def test_command_line_job_runs_once(spark, scratch_dir):
    from crashlens.streaming.jobs import main

    files = split_table(spark, TB.UNITS, 2, f"{scratch_dir}/parts")
    arrive(files, f"{scratch_dir}/landing")
    main(["casualty-totals", "--source", f"{scratch_dir}/landing", "--output", f"{scratch_dir}/totals",
          "--checkpoint", f"{scratch_dir}/ckpt"])
    want = casualty_totals_by_state(TB.read_table(spark, data_folder(SOURCE), TB.UNITS))
    assert normalise(spark_rows(spark.read.parquet(f"{scratch_dir}/totals"))) == normalise(spark_rows(want))


def test_continuous_report_when_a_table_arrives_late(spark, scratch_dir):
    pending = {t: split_table(spark, t, 1, f"{scratch_dir}/parts/{t}") for t in STREAMED_TABLES}
    landing = {t: f"{scratch_dir}/landing/{t}" for t in STREAMED_TABLES}
    for t in STREAMED_TABLES:
        os.makedirs(landing[t], exist_ok=True)
    work = f"{scratch_dir}/work"
    arrive(pending[TB.PERSONS], landing[TB.PERSONS])
    start_continuous_report(spark, landing, work).awaitTermination()
    first = {r.analysis: r.rows_written for r in spark.read.parquet(f"{work}/summary").collect()}
    assert first["analytics_result_2"] == 1 and first["analytics_result_3"] == 0
    for t in (TB.UNITS, TB.CHARGES, TB.DAMAGES):
        arrive(pending[t], landing[t])
    start_continuous_report(spark, landing, work).awaitTermination()
    batch = analysis_results(TB.CrashTables(spark, data_folder(SOURCE)))
    summary = {r.analysis: r.rows_written for r in spark.read.parquet(f"{work}/summary").collect()}
    assert summary == {name: df.count() for name, df in batch}


def test_arriving_rows_are_not_held_in_memory(spark, scratch_dir, monkeypatch):
    tables = {t: spark.createDataFrame([(i, *[None] * (len(TB.schema_of(t)) - 1)) for i in range(3)], TB.schema_of(t)) for t in STREAMED_TABLES}
    parts = [
        rows.select(*[F.struct(*rows.columns).alias(t) if t == table else F.lit(None).cast(TB.schema_of(t)).alias(t) for t in STREAMED_TABLES])
        for table, rows in tables.items()
    ]
    batch = reduce(DataFrame.unionByName, parts)

    def held(self, *_):
        raise AssertionError("the batch is kept in memory")

    monkeypatch.setattr(type(batch), "persist", held)
    apply_batch(spark, f"{scratch_dir}/arrived", f"{scratch_dir}/results", f"{scratch_dir}/summary")(batch, 0)
    for table in STREAMED_TABLES:
        assert spark.read.parquet(TB.table_path(f"{scratch_dir}/arrived", table)).count() == 3


def test_analyses_reading():
    from crashlens.streaming.continuous_report import analyses_reading

    assert analyses_reading({TB.DAMAGES}) == {"analytics_result_9"}
    assert analyses_reading({TB.CHARGES}) == {"analytics_result_10"}
    assert len(analyses_reading({TB.UNITS})) == 8


def test_upsert_stopped_while_running_then_resumed(spark, scratch_dir):
    import time

    files = split_table(spark, TB.UNITS, 4, f"{scratch_dir}/parts")
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/current", f"{scratch_dir}/ckpt"
    arrive(files, landing)
    running = start_current_table(
        spark, landing, TB.UNITS, out, ckpt, max_files_per_trigger=1, available_now=False, processing_time="1 second"
    )
    deadline = time.time() + 120
    while (running.lastProgress is None or running.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.5)
    running.stop()
    start_current_table(spark, landing, TB.UNITS, out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = unit_latest_versions(TB.read_table(spark, data_folder(SOURCE), TB.UNITS))
    assert normalise(spark_rows(spark.read.parquet(out))) == normalise(spark_rows(want))

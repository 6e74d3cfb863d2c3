"""Cases that once gave a wrong answer or none: large counts, odd CSV files, folders of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.operators.joins import pair_counts
from crashlens.operators.setops import except_distinct
from crashlens.plans import estimates, quality
from crashlens.sources.csv_io import read_csv_inferred, read_csv_text
from crashlens.streaming import continuous_report, current_tables
from support import data_folder


def test_pair_counts_beyond_bigint_still_rank(spark):
    rows = spark.range(1).select(F.lit(1).alias("CRASH_ID"), F.lit("FORD").alias("make"))
    many = rows.withColumn("CRASH_ID", F.explode(F.array_repeat("CRASH_ID", 3000)))
    sides = [(many.select("CRASH_ID"), ())] * 6 + [(many, "make")]
    (row,) = pair_counts(sides, name="n", exact=True).collect()
    assert row.n == 3000**7 > 2**63
    with pytest.raises(Exception, match="bigint range"):
        pair_counts(sides, name="n").collect()


def test_part_files_with_other_headers_fail(spark, scratch_dir):
    for name, text in (("a.csv", "ID,NAME\n1,OAK\n"), ("b.csv", "NAME,ID\nTREE,9\n")):
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(text)
    with pytest.raises(Exception):
        read_csv_text(spark, scratch_dir).collect()


def test_quoted_text_stays_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes.csv")
    with open(path, "w") as out:
        out.write('ID,NOTE\n1,"said ""no"", then left"\n2,"two\nlines"\n')
    assert [r.NOTE for r in read_csv_inferred(spark, path).orderBy("ID").collect()] == ['said "no", then left', "two\nlines"]
    with pytest.raises(Exception):
        read_csv_text(spark, path, multi_line=False).collect()


def test_small_groups_are_estimated_within_five_percent(spark):
    rows = spark.range(30000).select((F.col("id") % 2000).cast("string").alias("DRVR_LIC_STATE_ID"), F.col("id").alias("CRASH_ID"))
    off = estimates.approx_distinct_crashes_by_state(rows).where(F.abs(F.col("approx_crashes") - 15) > 0.75)
    assert off.count() == 0


def test_charge_classes_match_whole_words(spark):
    rows = spark.createDataFrame([("STOLE CONDUIT",), ("Dui",), ("DWI - 2ND",), ("ATE SANDWICH",)], "CHARGE string")
    assert [r[0] for r in rows.select(quality.charge_class()).collect()] == ["other", "alcohol", "alcohol", "other"]


def test_set_difference_of_repeated_rows(spark):
    left = spark.createDataFrame([(1,), (1,), (None,), (2,), (3,)], "x int")
    assert sorted(r.x for r in except_distinct(left, spark.createDataFrame([(None,), (2,)], "x int")).collect()) == [1, 3]


def test_a_stream_reads_a_table_of_part_files(spark, scratch_dir):
    units = spark.read.parquet(f"{data_folder('sf0.001')}/crash_units.parquet")
    units.repartition(3).write.parquet(f"{scratch_dir}/crash_units.parquet")
    want = current_tables.units_stream_upsert_from_folder(spark, data_folder("sf0.001"))
    got = current_tables.units_stream_upsert_from_folder(spark, scratch_dir)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_a_missing_summary_is_not_whole(spark, scratch_dir):
    assert not continuous_report.summary_is_whole(spark, f"{scratch_dir}/summary")

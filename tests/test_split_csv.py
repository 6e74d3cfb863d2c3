"""Large CSV extracts are read by many tasks, and awkward ones still load right."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans.report import load_extracts
from crashlens.sources import tables as TB
from crashlens.sources.csv_io import read_csv_inferred, read_csv_text

# Made-up property notes: quotes, commas, an empty text, a NULL and one far longer than usual.
NOTES = ['said ""no""', "a, b", "", None, 'x""' * 30_000]


def write_notes(folder: str, lines: int, last: str = "") -> str:
    path = os.path.join(folder, "crash_damages.csv")
    with open(path, "w", newline="") as out:
        out.write("DAMAGED_PROPERTY,RPT_TS,CRASH_ID\n")
        for i in range(lines):
            note = NOTES[i % len(NOTES)] if i < 50 else "fence"
            out.write(f'{"" if note is None else chr(34) + note + chr(34)},2024-01-01 00:00:00,{i}\n')
        out.write(last)
    return path


def loaded(spark, folder: str) -> dict:
    (row,) = load_extracts(spark, folder, f"{folder}/tables", [TB.DAMAGES]).collect()
    table = TB.read_table(spark, f"{folder}/tables", TB.DAMAGES)
    assert row.rows_loaded == table.count()
    return {r.CRASH_ID: r.DAMAGED_PROPERTY for r in table.collect()}


def test_one_file_is_read_by_many_tasks(spark, scratch_dir):
    path = write_notes(scratch_dir, 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        text = read_csv_text(spark, path, multi_line=False)
        assert text.select(F.spark_partition_id()).distinct().count() > 4
        got = loaded(spark, scratch_dir)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 200_000
    assert [got[i] for i in range(5)] == ['said "no"', "a, b", "", None, 'x"' * 30_000]


# In the first the text after the break has as many commas as a record.
@pytest.mark.parametrize("broken", ['"2024-01-01 00:00:00,7\nold, oak, tree",2024-01-01 00:00:00,-1\n', '"two\r\nlines",,-1\n'])
def test_line_breaks_in_fields_load_right(spark, scratch_dir, broken):
    path = write_notes(scratch_dir, 60, broken)
    got = loaded(spark, scratch_dir)
    assert len(got) == 61 and got[-1] == broken.split('"')[1]
    with pytest.raises(Exception, match="spans lines"):
        read_csv_text(spark, path, multi_line=False).collect()


def test_a_broken_last_field_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "labels.csv")
    with open(path, "w") as out:
        out.write('A,B\n1,"x\ny,z"\n')
    with pytest.raises(Exception, match="spans lines"):
        read_csv_text(spark, path, multi_line=False).collect()


def test_part_files_bind_columns_by_their_own_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "crash_damages.csv")
    os.mkdir(folder)
    for name, text in (("a b.csv", "CRASH_ID,DAMAGED_PROPERTY,RPT_TS\n1,OAK,\n"), ("c.csv", "DAMAGED_PROPERTY,MORE,CRASH_ID,RPT_TS\n9,x,2,\n")):
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    assert loaded(spark, scratch_dir) == {1: "OAK", 2: "9"}


def test_types_from_a_sample_or_given(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbers.csv")
    with open(path, "w") as out:
        out.write("ID,NOTE\n" + "".join(f"{i},{i}\n" for i in range(2000)))
    for multi_line in (True, False):
        got = read_csv_inferred(spark, path, sampling_ratio=0.2, multi_line=multi_line)
        assert got.schema["ID"].dataType == T.IntegerType() and got.agg(F.sum("ID")).first()[0] == 1999000
        given = T.StructType([T.StructField("ID", T.LongType()), T.StructField("NOTE", T.StringType())])
        assert read_csv_inferred(spark, path, given, multi_line=multi_line).schema == given
        with open(path, "a") as out:
            out.write("oak,1\n")
        with pytest.raises(Exception):
            read_csv_inferred(spark, path, given, multi_line=multi_line).collect()
        with open(path, "w") as out:
            out.write("ID,NOTE\n" + "".join(f"{i},{i}\n" for i in range(2000)))

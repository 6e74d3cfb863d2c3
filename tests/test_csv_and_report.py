"""CSV extracts load exactly; the report jobs write every result and fail loudly."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from support import data_folder, normalise, spark_rows
from crashlens.plans.report import (
    extract_path,
    load_extracts,
    run_report,
    run_variant_report,
    write_results,
)
from crashlens.sources import tables as TB
from crashlens.sources.csv_io import (
    EXTRACT_WRITE_OPTIONS,
    read_csv_inferred,
    read_csv_typed,
    write_csv,
)

TS = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)

# Made-up charge rows with awkward text: quotes, commas, line breaks, padding, accents.
ODD_CHARGES = [
    (1, 1, 1, 'SPEEDING - 12 MPH OVER', "C1", TS),
    (1, 1, 2, ' Speeding in school zone ', "C1", TS),
    (2, 3, 1, 'said "no", then, ran\nline two', None, None),
    (99999999, 120, 40, "Fail to control speed – wet road ñ", "", TS),
    (3, None, 1, None, "NA", TS),
]


def test_extract_round_trip_keeps_text(spark, scratch_dir):
    df = spark.createDataFrame(ODD_CHARGES, TB.schema_of(TB.CHARGES))
    write_csv(df, extract_path(scratch_dir, TB.CHARGES), options=EXTRACT_WRITE_OPTIONS)
    back = read_csv_typed(spark, extract_path(scratch_dir, TB.CHARGES), TB.CHARGES)
    assert back.schema == df.schema
    assert normalise(spark_rows(back)) == normalise(ODD_CHARGES)


def test_typed_load_binds_by_name_and_nulls_bad_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "crash_damages.csv")
    with open(path, "w") as f:
        f.write("RPT_TS,EXTRA,DAMAGED_PROPERTY,CRASH_ID\n")
        f.write("2023-01-02 03:04:05.000006,x,07001 FENCE ,12\n")
        f.write("not a time,y,\"NO DAMAGE, SEE PHOTOS\",abc\n")
        f.write(",z,,13\n")
    got = spark_rows(read_csv_typed(spark, path, TB.DAMAGES))
    assert normalise(got) == normalise(
        [
            (12, "07001 FENCE ", dt.datetime(2023, 1, 2, 3, 4, 5, 6)),
            (None, "NO DAMAGE, SEE PHOTOS", None),
            (13, None, None),
        ]
    )


def test_typed_load_fails_on_missing_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "crash_damages.csv")
    with open(path, "w") as f:
        f.write("CRASH_ID,RPT_TS\n1,2023-01-01 00:00:00\n")
    with pytest.raises(ValueError, match="DAMAGED_PROPERTY"):
        read_csv_typed(spark, path, TB.DAMAGES)


def test_inferred_load_turns_zip_codes_into_numbers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "zips.csv")
    with open(path, "w") as f:
        f.write("DRVR_ZIP\n07001\n78521\n")
    assert sorted(r.DRVR_ZIP for r in read_csv_inferred(spark, path).collect()) == [7001, 78521]


def test_results_keep_null_rows_in_one_column(spark, scratch_dir):
    result = spark.createDataFrame([(None,), ("NA",), (" TX ",)], "label string")
    summary = write_results(spark, [("one", result)], scratch_dir)
    assert summary.collect()[0].rows_written == 3
    text = "".join(open(os.path.join(scratch_dir, "one", f)).read() for f in os.listdir(f"{scratch_dir}/one") if f.endswith(".csv"))
    assert text.splitlines() == ['"label"', '""', '"NA"', '" TX "']


def test_load_extracts_equals_source_tables(spark, scratch_dir):
    src = data_folder("odd")
    for name in TB.TABLE_NAMES:
        write_csv(TB.read_table(spark, src, name), extract_path(f"{scratch_dir}/x", name), options=EXTRACT_WRITE_OPTIONS)
    loaded = {r.table_name: r.rows_loaded for r in load_extracts(spark, f"{scratch_dir}/x", f"{scratch_dir}/t").collect()}
    for name in TB.TABLE_NAMES:
        source = TB.read_table(spark, src, name)
        stored = TB.read_table(spark, f"{scratch_dir}/t", name)
        assert loaded[name] == source.count()
        assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_report_writes_ten_results(spark, scratch_dir):
    summary = run_report(spark, data_folder("sf0.001"), f"{scratch_dir}/out", source_format="parquet")
    rows = {r.analysis: r.rows_written for r in summary.collect()}
    assert sorted(rows) == sorted(f"analytics_result_{i}" for i in range(1, 11))
    assert rows["analytics_result_1"] == 1 and rows["analytics_result_3"] <= 5
    for name in rows:
        assert os.path.isdir(f"{scratch_dir}/out/{name}")
    again = {r.analysis: r.rows_written for r in run_report(spark, data_folder("sf0.001"), f"{scratch_dir}/out", source_format="parquet").collect()}
    assert again == rows


def test_variant_report_writes_seven_results(spark, scratch_dir):
    rows = {r.analysis: r.rows_written for r in run_variant_report(spark, data_folder("sf0.001"), scratch_dir).collect()}
    assert len(rows) == 7 and rows["licensed_hit_and_run_vehicles"] == 1


def test_report_fails_on_missing_input(spark, scratch_dir):
    with pytest.raises(Exception):
        run_report(spark, f"{scratch_dir}/nothing", f"{scratch_dir}/out", source_format="csv", staging=f"{scratch_dir}/s")


def test_command_line_load_only(spark, scratch_dir):
    from crashlens.plans.report import main

    src = data_folder("sf0.001")
    for name in TB.TABLE_NAMES:
        write_csv(TB.read_table(spark, src, name), extract_path(f"{scratch_dir}/x", name), options=EXTRACT_WRITE_OPTIONS)
    main(["--input", f"{scratch_dir}/x", "--output", f"{scratch_dir}/t", "--load-only"])
    for name in TB.TABLE_NAMES:
        assert TB.read_table(spark, f"{scratch_dir}/t", name).count() == TB.read_table(spark, src, name).count()


def test_single_line_reading_matches_for_extracts_without_line_breaks(spark, scratch_dir):
    src = data_folder("odd")
    write_csv(TB.read_table(spark, src, TB.UNITS), extract_path(scratch_dir, TB.UNITS), options=EXTRACT_WRITE_OPTIONS)
    multi = read_csv_typed(spark, extract_path(scratch_dir, TB.UNITS), TB.UNITS)
    single = read_csv_typed(spark, extract_path(scratch_dir, TB.UNITS), TB.UNITS, multi_line=False)
    assert multi.exceptAll(single).count() == 0 and single.exceptAll(multi).count() == 0


def test_empty_result_keeps_its_header(spark, scratch_dir):
    empty = spark.createDataFrame([], "top_5_vehicle_makes string")
    assert write_results(spark, [("empty", empty)], scratch_dir).collect()[0].rows_written == 0
    parts = [f for f in os.listdir(f"{scratch_dir}/empty") if f.endswith(".csv")]
    assert [open(f"{scratch_dir}/empty/{f}").read() for f in parts] == ['"top_5_vehicle_makes"\n']


def test_command_line_reads_a_config_file(spark, scratch_dir):
    import json

    from crashlens.plans.report import main

    config = os.path.join(scratch_dir, "report.json")
    with open(config, "w") as f:
        json.dump({"input": data_folder("sf0.001"), "output": f"{scratch_dir}/out", "format": "parquet"}, f)
    main(["--config", config])
    assert sorted(os.listdir(f"{scratch_dir}/out")) == sorted(f"analytics_result_{i}" for i in range(1, 11))


def test_config_file_rejects_unknown_settings(scratch_dir):
    import json

    from crashlens.plans.report import read_config

    path = os.path.join(scratch_dir, "bad.json")
    with open(path, "w") as f:
        json.dump({"input": "a", "output": "b", "outptu": "c"}, f)
    with pytest.raises(ValueError, match="outptu"):
        read_config(path)

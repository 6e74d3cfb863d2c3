"""The report with a path of its own for every extract and result."""

from __future__ import annotations

import pytest

from support import data_folder
from crashlens.plans import report
from crashlens.sources.csv_io import EXTRACT_WRITE_OPTIONS, write_csv
from crashlens.sources.tables import CrashTables, read_table


def test_differently_named_files_give_the_same_results(spark, scratch_dir):
    folder = data_folder("sf0.001")
    inputs = {key: f"{scratch_dir}/{i}/{key}_use.csv" for i, key in enumerate(report.EXTRACT_KEYS)}
    outputs = {f"analytics_result_{i}": f"{scratch_dir}/answers/of {i}" for i in range(1, 11)}
    for key, path in inputs.items():
        write_csv(read_table(spark, folder, report.EXTRACT_KEYS[key]), path, options=EXTRACT_WRITE_OPTIONS)
    report.run_configured_report(spark, {"input_data_paths": inputs, "output_data_paths": outputs})
    got = {}
    for row in report.read_results(spark, outputs).collect():
        got.setdefault(row.analysis, set()).add((row.value, row.second_value))
    for name, result in report.analysis_results(CrashTables(spark, folder)):
        want = {tuple(None if v is None else str(v) for v in (*row, None)[:2]) for row in result.collect()}
        assert got.get(name, set()) == want, name


@pytest.mark.parametrize("path", [None, "", " "])
def test_missing_path_names_the_key(spark, path):
    inputs = {key: "somewhere" for key in report.EXTRACT_KEYS} | {"Units": path}
    with pytest.raises(ValueError, match="input_data_paths.Units"):
        report.run_configured_report(spark, {"input_data_paths": inputs, "output_data_paths": {}})

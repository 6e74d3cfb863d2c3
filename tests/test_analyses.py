"""The ten analyses agree with their plain-SQL statements over the test tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_folder, duck_for
from crashlens.plans import analyses as A

CASES = [
    (A.male_fatality_crashes_from_folder, A.MALE_FATALITY_CRASHES_SQL),
    (A.two_wheeler_count_from_folder, A.TWO_WHEELER_COUNT_SQL),
    (A.fatal_no_airbag_makes_from_folder, A.FATAL_NO_AIRBAG_MAKES_SQL),
    (A.licensed_hit_and_run_from_folder, A.LICENSED_HIT_AND_RUN_SQL),
    (A.top_state_non_female_from_folder, A.TOP_STATE_NON_FEMALE_SQL),
    (A.casualty_makes_3_to_5_from_folder, A.CASUALTY_MAKES_3_TO_5_SQL),
    (A.top_ethnicity_by_body_style_from_folder, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (A.alcohol_zip_codes_from_folder, A.ALCOHOL_ZIP_CODES_SQL),
    (A.severe_insured_no_damage_from_folder, A.SEVERE_INSURED_NO_DAMAGE_SQL),
    (A.severe_insured_no_damage_crash_ids_from_folder, A.SEVERE_INSURED_NO_DAMAGE_CRASH_IDS_SQL),
    (A.speeding_makes_from_folder, A.SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())


@pytest.mark.parametrize("parts", [1, 7])
def test_results_survive_repartitioning(spark, parts):
    from support import normalise, spark_rows
    from crashlens.plans.report import analysis_results, variant_results
    from crashlens.sources.tables import CrashTables

    tables = CrashTables(spark, data_folder("odd"))

    class Repartitioned:
        def __getattr__(self, name):
            return getattr(tables, name).repartition(parts)

    shuffled = Repartitioned()
    for build in (analysis_results, variant_results):
        for (name, plain), (_, moved) in zip(build(tables), build(shuffled)):
            assert normalise(spark_rows(plain)) == normalise(spark_rows(moved)), name

"""Breakdowns and data-quality checks agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_folder, duck_for
from crashlens.plans import breakdowns as B
from crashlens.plans import quality as Q

CASES = [
    (B.crash_casualty_summary_from_folder, B.CRASH_CASUALTY_SUMMARY_SQL),
    (B.crash_fanout_top_from_folder, B.CRASH_FANOUT_TOP_SQL),
    (B.death_count_reconciliation_from_folder, B.DEATH_COUNT_RECONCILIATION_SQL),
    (B.male_death_histogram_from_folder, B.MALE_DEATH_HISTOGRAM_SQL),
    (B.make_casualty_ranking_from_folder, B.MAKE_CASUALTY_RANKING_SQL),
    (B.two_wheeler_casualties_by_make_from_folder, B.TWO_WHEELER_CASUALTIES_BY_MAKE_SQL),
    (B.speeding_charges_by_make_from_folder, B.SPEEDING_CHARGES_BY_MAKE_SQL),
    (B.ethnicity_counts_by_body_style_from_folder, B.ETHNICITY_COUNTS_BY_BODY_STYLE_SQL),
    (B.casualties_by_body_style_from_folder, B.CASUALTIES_BY_BODY_STYLE_SQL),
    (B.alcohol_units_by_body_style_from_folder, B.ALCOHOL_UNITS_BY_BODY_STYLE_SQL),
    (B.top_make_per_vehicle_state_from_folder, B.TOP_MAKE_PER_VEHICLE_STATE_SQL),
    (B.hit_and_run_by_vehicle_state_from_folder, B.HIT_AND_RUN_BY_VEHICLE_STATE_SQL),
    (B.licensed_driver_share_by_state_from_folder, B.LICENSED_DRIVER_SHARE_BY_STATE_SQL),
    (B.top_colors_and_states_from_folder, B.TOP_COLORS_AND_STATES_SQL),
    (B.airbag_severity_counts_from_folder, B.AIRBAG_SEVERITY_COUNTS_SQL),
    (B.repeat_vin_crashes_from_folder, B.REPEAT_VIN_CRASHES_SQL),
    (Q.duplicate_row_report_from_folder, Q.DUPLICATE_ROW_REPORT_SQL),
    (Q.conflicting_unit_versions_from_folder, Q.CONFLICTING_UNIT_VERSIONS_SQL),
    (Q.unit_latest_versions_from_folder, Q.UNIT_LATEST_VERSIONS_SQL),
    (Q.person_latest_versions_from_folder, Q.PERSON_LATEST_VERSIONS_SQL),
    (Q.orphan_person_crashes_from_folder, Q.ORPHAN_PERSON_CRASHES_SQL),
    (Q.orphan_person_units_from_folder, Q.ORPHAN_PERSON_UNITS_SQL),
    (Q.orphan_charges_from_folder, Q.ORPHAN_CHARGES_SQL),
    (Q.placeholder_profile_from_folder, Q.PLACEHOLDER_PROFILE_SQL),
    (Q.zip_code_profile_from_folder, Q.ZIP_CODE_PROFILE_SQL),
    (Q.damage_scale_profile_from_folder, Q.DAMAGE_SCALE_PROFILE_SQL),
    (Q.license_condition_counts_from_folder, Q.LICENSE_CONDITION_COUNTS_SQL),
    (Q.late_reports_by_table_from_folder, Q.LATE_REPORTS_BY_TABLE_SQL),
    (Q.placeholder_crash_share_from_folder, Q.PLACEHOLDER_CRASH_SHARE_SQL),
    (Q.charge_text_profile_from_folder, Q.CHARGE_TEXT_PROFILE_SQL),
    (B.license_condition_severity_from_folder, B.LICENSE_CONDITION_SEVERITY_SQL),
    (B.hit_and_run_by_vehicle_age_from_folder, B.HIT_AND_RUN_BY_VEHICLE_AGE_SQL),
    (B.repeat_vin_speeding_from_folder, B.REPEAT_VIN_SPEEDING_SQL),
    (B.unlicensed_driver_outcomes_from_folder, B.UNLICENSED_DRIVER_OUTCOMES_SQL),
    (B.endorsement_body_styles_from_folder, B.ENDORSEMENT_BODY_STYLES_SQL),
    (B.injury_severity_by_age_band_from_folder, B.INJURY_SEVERITY_BY_AGE_BAND_SQL),
    (B.vehicle_age_profile_from_folder, B.VEHICLE_AGE_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())


def test_reports_list_empty_tables(spark, scratch_dir):
    from crashlens.sources import tables as TB

    for name in TB.TABLE_NAMES:
        TB.read_table(spark, data_folder("sf0.001"), name).limit(0).write.parquet(TB.table_path(scratch_dir, name))
    late = {r.table_name: (r.total_rows, r.late_rows) for r in Q.late_reports_by_table_from_folder(spark, scratch_dir).collect()}
    assert late == {t: (0, 0) for t in (TB.PERSONS, TB.UNITS, TB.CHARGES, TB.DAMAGES)}
    profile = Q.placeholder_profile_from_folder(spark, scratch_dir).collect()
    assert len(profile) == 21 and all(r.total_rows == 0 and r.distinct_values == 0 for r in profile)
    repeats = Q.duplicate_row_report_from_folder(spark, scratch_dir).collect()
    assert len(repeats) == 6 and all(r.total_rows == 0 for r in repeats)

"""The corrected readings agree with their plain-SQL statements."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_folder, duck_for
from crashlens.plans import variants as V

CASES = [
    (V.fatal_no_airbag_makes_per_car_from_folder, V.FATAL_NO_AIRBAG_MAKES_PER_CAR_SQL),
    (V.licensed_hit_and_run_vehicles_from_folder, V.LICENSED_HIT_AND_RUN_VEHICLES_SQL),
    (V.no_female_crashes_by_state_from_folder, V.NO_FEMALE_CRASHES_BY_STATE_SQL),
    (V.top_state_no_female_crashes_from_folder, V.TOP_STATE_NO_FEMALE_CRASHES_SQL),
    (V.top_ethnicity_by_own_vehicle_from_folder, V.TOP_ETHNICITY_BY_OWN_VEHICLE_SQL),
    (V.alcohol_zip_codes_by_crash_from_folder, V.ALCOHOL_ZIP_CODES_BY_CRASH_SQL),
    (V.severe_insured_no_damage_recorded_from_folder, V.SEVERE_INSURED_NO_DAMAGE_RECORDED_SQL),
    (V.speeding_makes_by_offence_from_folder, V.SPEEDING_MAKES_BY_OFFENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), duck_for(path).execute(sql).fetchall())

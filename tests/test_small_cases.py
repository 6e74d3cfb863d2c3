"""Ten analyses and seven corrected readings on a tiny table checked by hand.

The rows are made up for the test. They pin the edge cases: repeated drivers doubling
pairs, placeholders and NULLs, a make whose casualty total is NULL, labels without digits,
leading zeros in ZIP codes and ties broken by label.
"""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import variants as V
from crashlens.sources import tables as TB

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_INJRY_SEV_ID,DEATH_CNT,PRSN_AIRBAG_ID,PRSN_ETHNICITY_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,DRIVER,MALE,KILLED,1,NOT DEPLOYED,WHITE,DRIVER LICENSE,Texas,76010
1,2,DRIVER,MALE,KILLED,1,NOT DEPLOYED,HISPANIC,COMMERCIAL DRIVER LIC.,Texas,76010
1,3,PASSENGER,MALE,KILLED,1,NA,NA,DRIVER LICENSE,Texas,
1,4,DRIVER,FEMALE,NOT INJURED,0,NA,UNKNOWN,UNLICENSED,Texas,76010
2,1,DRIVER,MALE,KILLED,1,NOT DEPLOYED,WHITE,DRIVER LICENSE,Ohio,07001
2,2,DRIVER,MALE,KILLED,1,DEPLOYED,,UNLICENSED,Texas,78521
3,1,DRIVER,,NOT INJURED,0,NA,WHITE,DRIVER LICENSE,Ohio,07001
4,1,DRIVER,UNKNOWN,NOT INJURED,0,NA,HISPANIC,DRIVER LICENSE,Ohio,75067
"""

UNITS = """CRASH_ID,UNIT_NBR,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,1,"PASSENGER CAR, 4-DOOR",FORD,RED,TX,Y,5,1,ALCOHOL,NA,DAMAGED 5,NA,LIABILITY INSURANCE
1,2,POLICE CAR/TRUCK,DODGE,RED,TX,N,3,1,NA,NA,DAMAGED 7,NA,Insurance binder
1,3,POLICE MOTORCYCLE,HONDA,,TX,N,2,1,NA,NA,NA,NA,NA
1,4,NA,NA,BLU,TX,Y,9,0,NA,NA,NA,NA,NA
2,1,PICKUP,TOYOTA,BLU,OH,N,1,1,,ALCOHOL,NO DAMAGE,DAMAGED 6,LIABILITY INSURANCE
2,2,"PASSENGER CAR, 2-DOOR",AUDI,RED,,N,1,1,NA,NA,DAMAGED 4,,LIABILITY INSURANCE
3,1,"PASSENGER CAR, 4-DOOR",CADILLAC,RED,OH,N,20,,ALCOHOL,,DAMAGED 6,NA,LIABILITY INSURANCE
4,1,,FORD,BLU,OH,Y,0,0,alcohol,NA,DAMAGED 5,NA,LIABILITY INSURANCE
5,1,DIRT BIKE,KIA,BLU,OH,N,0,0,NA,NA,DAMAGED 4,DAMAGED 2 OF 7,LIABILITY INSURANCE
"""

CHARGES = """CRASH_ID,UNIT_NBR,CHARGE
1,1,SPEEDING
2,1,Speeding in school zone
2,1,SPEEDING
3,1,FAIL TO CONTROL SPEED
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NO DAMAGE
2,"Pole, no damage"
2,FENCE
3,
5,NO DAMAGE
"""


def table(spark, name, text):
    """Rows from CSV text (an empty field is NULL), other declared columns NULL."""
    schema = TB.schema_of(name)
    rows = []
    for rec in csv.DictReader(io.StringIO(text)):
        row = []
        for field in schema.fields:
            value = rec.get(field.name) or None
            if value is not None and field.dataType.typeName() in ("integer", "long"):
                value = int(value)
            row.append(value)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def t(spark):
    return {
        "persons": table(spark, TB.PERSONS, PERSONS),
        "units": table(spark, TB.UNITS, UNITS),
        "charges": table(spark, TB.CHARGES, CHARGES),
        "damages": table(spark, TB.DAMAGES, DAMAGES),
    }


def values(df):
    return [r[0] for r in df.collect()]


def test_counts(t):
    assert values(A.male_fatality_crashes(t["persons"])) == [1]
    assert values(A.two_wheeler_count(t["units"])) == [2]
    assert values(A.licensed_hit_and_run(t["persons"], t["units"])) == [4]
    assert values(A.severe_insured_no_damage(t["units"], t["damages"])) == [2]
    assert values(V.licensed_hit_and_run_vehicles(t["persons"], t["units"])) == [1]
    assert values(V.severe_insured_no_damage_recorded(t["units"], t["damages"])) == [3]


def test_rankings_with_measures(t):
    pairs = A.fatal_no_airbag_make_pairs(t["persons"], t["units"])
    assert {r.VEH_MAKE_ID: r.pairs for r in pairs.collect()} == {"DODGE": 2, "FORD": 2, "AUDI": 1}
    assert values(A.fatal_no_airbag_makes(t["persons"], t["units"])) == ["DODGE", "FORD", "AUDI"]
    assert values(A.top_state_non_female(t["persons"])) == ["Texas"]
    assert sorted(values(A.casualty_makes_3_to_5(t["units"]))) == ["AUDI", "HONDA", "TOYOTA"]
    zips = A.alcohol_zip_pairs(t["persons"], t["units"])
    assert {r.DRVR_ZIP: r.pairs for r in zips.collect()} == {"76010": 3, "07001": 2, "78521": 1}
    assert values(A.alcohol_zip_codes(t["persons"], t["units"])) == ["76010", "07001", "78521"]
    triples = A.speeding_make_triples(t["persons"], t["units"], t["charges"])
    assert {r.VEH_MAKE_ID: r.triples for r in triples.collect()} == {"DODGE": 3, "FORD": 3, "NA": 3, "TOYOTA": 2}


def test_casualty_total_null_ranks_last(t):
    totals = {r.VEH_MAKE_ID: r.total_casualties for r in A.make_casualty_totals(t["units"]).collect()}
    assert totals["CADILLAC"] is None and "NA" not in totals


def test_top_ethnicity(t):
    got = {r.VEH_BODY_STYL_ID: r.PRSN_ETHNICITY_ID for r in A.top_ethnicity_by_body_style(t["persons"], t["units"]).collect()}
    assert got == {
        "PASSENGER CAR, 2-DOOR": "WHITE",
        "PASSENGER CAR, 4-DOOR": "WHITE",
        "PICKUP": "WHITE",
        "POLICE CAR/TRUCK": "HISPANIC",
        "POLICE MOTORCYCLE": "HISPANIC",
    }
    own = {r.VEH_BODY_STYL_ID: r.PRSN_ETHNICITY_ID for r in V.top_ethnicity_by_own_vehicle(t["persons"], t["units"]).collect()}
    assert own == {"PASSENGER CAR, 4-DOOR": "WHITE", "PICKUP": "WHITE", "POLICE CAR/TRUCK": "HISPANIC"}


def test_variant_rankings(t):
    assert values(V.fatal_no_airbag_makes_per_car(t["persons"], t["units"])) == ["AUDI", "DODGE", "FORD"]
    crashes = {r.DRVR_LIC_STATE_ID: r.crash_count for r in V.no_female_crashes_by_state(t["persons"]).collect()}
    assert crashes["Ohio"] == 3
    assert values(V.top_state_no_female_crashes(t["persons"])) == ["Ohio"]
    assert values(V.alcohol_zip_codes_by_crash(t["persons"], t["units"])) == ["07001", "76010"]
    assert values(V.speeding_makes_by_offence(t["persons"], t["units"], t["charges"])) == ["FORD", "TOYOTA"]


def test_empty_inputs(t):
    empty = {k: v.limit(0) for k, v in t.items()}
    assert values(A.male_fatality_crashes(empty["persons"])) == [0]
    assert values(A.licensed_hit_and_run(empty["persons"], empty["units"])) == [0]
    assert values(A.severe_insured_no_damage(empty["units"], empty["damages"])) == [0]
    assert A.top_state_non_female(empty["persons"]).count() == 0
    assert A.speeding_makes(empty["persons"], empty["units"], empty["charges"]).count() == 0
    assert A.male_deaths_per_crash(empty["persons"]).where(F.col("male_deaths") > 0).count() == 0

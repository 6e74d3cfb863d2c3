"""Corrected readings of seven of the ten questions.

The coded analyses join on the crash key only, so every person is credited to every
vehicle of the crash, and some count joined rows where the question asks for vehicles or
crashes. These variants answer the questions as asked: they match a person to their own
unit through ``(CRASH_ID, UNIT_NBR)``, count each unit or crash once, and test existence
with semi- and anti-joins instead of multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.aggregates import count_rows
from crashlens.operators.joins import (
    distinct_keys,
    filter_top_n_members,
    keyed_counts,
    pair_counts,
    rows_with_match,
    rows_without_match,
)
from crashlens.operators.ranking import most_frequent_per_group, top_k, top_one
from crashlens.plans.analyses import severe_insured_crashes
from crashlens.sources.tables import CrashTables

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]

_LICENSED = "('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"

# fatal_no_airbag_makes, each car once ------------------------------------------------


def fatal_no_airbag_makes_per_car(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes of cars in crashes where a driver died without airbag deployment,
    each car row counted once however many such drivers its crash has."""
    crashes = persons.where(P.is_killed_driver_without_airbag())
    # Car rows are counted per (crash, make) before the semi-join, so a crash holding a
    # large share of all units reaches the join as one row per make.
    cars = keyed_counts(units.where(P.is_car()), "CRASH_ID", "VEH_MAKE_ID", name="_cars")
    kept = rows_with_match(cars, crashes, "CRASH_ID")
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("_cars").cast("long").alias("car_rows"))
    return top_k(counts, "VEH_MAKE_ID", "car_rows", k).select(F.col("VEH_MAKE_ID").alias("top_5_vehicle_makes"))


FATAL_NO_AIRBAG_MAKES_PER_CAR_SQL = """
WITH q AS (SELECT DISTINCT CRASH_ID FROM crash_persons
           WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED'
             AND PRSN_AIRBAG_ID = 'NOT DEPLOYED')
SELECT VEH_MAKE_ID AS top_5_vehicle_makes
FROM crash_units
WHERE VEH_BODY_STYL_ID LIKE '%CAR%' AND CRASH_ID IN (SELECT CRASH_ID FROM q)
GROUP BY VEH_MAKE_ID
ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

# licensed_hit_and_run, own driver --------------------------------------------------


def licensed_hit_and_run_vehicles(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Hit-and-run unit rows (with a body style) whose own driver holds a valid licence."""
    hit_and_run = keyed_counts(
        units.where(P.is_hit_and_run() & F.col("VEH_BODY_STYL_ID").isNotNull()), UNIT_KEY, name="_units"
    )
    own_driver = persons.where(P.is_licensed_driver())
    kept = rows_with_match(hit_and_run, own_driver, UNIT_KEY)
    return kept.agg(F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("valid_license_hit_and_run_count"))


LICENSED_HIT_AND_RUN_VEHICLES_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS valid_license_hit_and_run_count
FROM crash_units u
WHERE VEH_HNR_FL = 'Y' AND VEH_BODY_STYL_ID IS NOT NULL
  AND EXISTS (SELECT 1 FROM crash_persons p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_TYPE_ID IN {_LICENSED})
"""

# top_state_non_female, crashes without a female person ----------------------------


def no_female_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Per licence state: distinct crashes without any ``FEMALE`` person row.

    Person rows are first reduced to distinct (state, crash) pairs, so a crash with many
    rows reaches the anti-join as one row per state; crashes with a female row are then
    removed and the remaining pairs counted per state.
    """
    female_crashes = persons.where(P.is_female())
    pairs = distinct_keys(persons, ["DRVR_LIC_STATE_ID", "CRASH_ID"])
    kept = rows_without_match(pairs, female_crashes, "CRASH_ID")
    return kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crash_count"))


def top_state_no_female_crashes(persons: DataFrame) -> DataFrame:
    """The licence state with most crashes that involve no female person."""
    return top_one(no_female_crashes_by_state(persons), "DRVR_LIC_STATE_ID", "crash_count").select(
        F.col("DRVR_LIC_STATE_ID").alias("top_state_highest_number_accident")
    )


NO_FEMALE_CRASHES_BY_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_persons f
                  WHERE f.CRASH_ID = p.CRASH_ID AND f.PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID
"""

TOP_STATE_NO_FEMALE_CRASHES_SQL = f"""
SELECT DRVR_LIC_STATE_ID AS top_state_highest_number_accident
FROM ({NO_FEMALE_CRASHES_BY_STATE_SQL}) AS t
ORDER BY crash_count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""

# top_ethnicity_by_body_style, own vehicle ------------------------------------------


def top_ethnicity_by_own_vehicle(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each informative body style, the ethnicity most frequent among persons of that
    very unit (pairs on ``(CRASH_ID, UNIT_NBR)``)."""
    styles = units.where(P.is_informative_body_style())
    people = persons.where(P.is_informative_ethnicity())
    pairs = pair_counts([(styles, "VEH_BODY_STYL_ID"), (people, "PRSN_ETHNICITY_ID")], key=UNIT_KEY, name="pair_count")
    return most_frequent_per_group(pairs, "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "pair_count").select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"
    )


TOP_ETHNICITY_BY_OWN_VEHICLE_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM crash_units
           WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED',
                                          'OTHER  (EXPLAIN IN NARRATIVE)')),
     p AS (SELECT CRASH_ID, UNIT_NBR, PRSN_ETHNICITY_ID FROM crash_persons
           WHERE PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')),
     c AS (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, COUNT(*) AS n
           FROM u JOIN p USING (CRASH_ID, UNIT_NBR)
           GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID
                                        ORDER BY n DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
           FROM c)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM r WHERE rn = 1
"""

# alcohol_zip_codes, own drivers of alcohol cars, by crash ---------------------------


def alcohol_zip_codes_by_crash(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` ZIP codes of the own drivers of alcohol-related cars, by distinct crashes."""
    alcohol_cars = units.where(P.is_car() & P.is_alcohol_related())
    drivers = distinct_keys(persons.where(P.is_driver() & F.col("DRVR_ZIP").isNotNull()), UNIT_KEY + ["DRVR_ZIP"])
    own = rows_with_match(drivers, alcohol_cars, UNIT_KEY)
    counts = distinct_keys(own, ["DRVR_ZIP", "CRASH_ID"]).groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    return top_k(counts, "DRVR_ZIP", "crashes", k).select(F.col("DRVR_ZIP").alias("top_5_zip_codes"))


ALCOHOL_ZIP_CODES_BY_CRASH_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR FROM crash_units
           WHERE VEH_BODY_STYL_ID LIKE '%CAR%'
             AND (CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'))
SELECT DRVR_ZIP AS top_5_zip_codes
FROM crash_persons p
WHERE PRSN_TYPE_ID = 'DRIVER' AND DRVR_ZIP IS NOT NULL
  AND EXISTS (SELECT 1 FROM u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY DRVR_ZIP
ORDER BY COUNT(DISTINCT CRASH_ID) DESC, DRVR_ZIP ASC NULLS LAST
LIMIT 5
"""

# severe_insured_no_damage, no damage recorded --------------------------------------


def severe_insured_no_damage_recorded(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with a severe insured unit and no recorded property damage: no
    damage row whose non-NULL text lacks ``no damage``."""
    real_damage = damages.where(F.col("DAMAGED_PROPERTY").isNotNull() & ~P.says_no_damage()).select("CRASH_ID")
    return count_rows(rows_without_match(severe_insured_crashes(units), real_damage, "CRASH_ID"), "distinct_crash_count")


SEVERE_INSURED_NO_DAMAGE_RECORDED_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID FROM crash_units
           WHERE (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS INTEGER) > 4
               OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '([0-9]+)', 1) AS INTEGER) > 4)
             AND contains(lower(FIN_RESP_TYPE_ID), 'insurance')),
     r AS (SELECT DISTINCT CRASH_ID FROM crash_damages
           WHERE DAMAGED_PROPERTY IS NOT NULL
             AND NOT contains(lower(DAMAGED_PROPERTY), 'no damage'))
SELECT CAST(COUNT(*) AS BIGINT) AS distinct_crash_count
FROM u WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.CRASH_ID = u.CRASH_ID)
"""

# speeding_makes, own driver and own charge -----------------------------------------


def offence_states(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per plate state: pairs of a unit row and a charge row of any kind on that unit."""
    return pair_counts([(units, "VEH_LIC_STATE_ID"), (charges, ())], key=UNIT_KEY, name="offences")


def speeding_makes_by_offence(
    persons: DataFrame, units: DataFrame, charges: DataFrame, k: int = 5, colors: int = 10, states: int = 25
) -> DataFrame:
    """Top ``k`` makes of units with their own licensed driver and own speeding charge,
    whose colour is among the most frequent and whose plate state among those with most
    offences."""
    top_states = top_k(offence_states(units, charges), "VEH_LIC_STATE_ID", "offences", states).select(
        F.col("VEH_LIC_STATE_ID").alias("_state")
    )
    kept = filter_top_n_members(units, "VEH_COLOR_ID", colors, ranked_over=units)
    # At most ``states`` rows, so broadcasting the list is safe at any scale.
    kept = kept.join(F.broadcast(top_states), F.col("VEH_LIC_STATE_ID") == F.col("_state"), "left_semi")
    kept = keyed_counts(kept, UNIT_KEY, "VEH_MAKE_ID", name="_units")
    kept = rows_with_match(kept, persons.where(P.is_licensed_driver()), UNIT_KEY)
    kept = rows_with_match(kept, charges.where(P.is_speeding_charge()), UNIT_KEY)
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("_units").cast("long").alias("units"))
    return top_k(counts, "VEH_MAKE_ID", "units", k).select(
        F.col("VEH_MAKE_ID").alias("top_5_vehicle_makes_driver_charged")
    )


SPEEDING_MAKES_BY_OFFENCE_SQL = f"""
WITH colors AS (SELECT VEH_COLOR_ID AS v FROM crash_units GROUP BY VEH_COLOR_ID
                ORDER BY COUNT(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10),
     states AS (SELECT u.VEH_LIC_STATE_ID AS v
                FROM crash_units u JOIN crash_charges c
                  ON u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR
                GROUP BY u.VEH_LIC_STATE_ID
                ORDER BY COUNT(*) DESC, u.VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25),
     u AS (SELECT * FROM crash_units
           WHERE VEH_COLOR_ID IN (SELECT v FROM colors)
             AND VEH_LIC_STATE_ID IN (SELECT v FROM states))
SELECT VEH_MAKE_ID AS top_5_vehicle_makes_driver_charged
FROM u
WHERE EXISTS (SELECT 1 FROM crash_persons p
              WHERE p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
                AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_TYPE_ID IN {_LICENSED})
  AND EXISTS (SELECT 1 FROM crash_charges c
              WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
                AND contains(lower(c.CHARGE), 'speeding'))
GROUP BY VEH_MAKE_ID
ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

# The seven corrected readings, with the tables each reads.
VARIANTS = (
    ("fatal_no_airbag_makes_per_car", fatal_no_airbag_makes_per_car, ("persons", "units")),
    ("licensed_hit_and_run_vehicles", licensed_hit_and_run_vehicles, ("persons", "units")),
    ("top_state_no_female_crashes", top_state_no_female_crashes, ("persons",)),
    ("top_ethnicity_by_own_vehicle", top_ethnicity_by_own_vehicle, ("persons", "units")),
    ("alcohol_zip_codes_by_crash", alcohol_zip_codes_by_crash, ("persons", "units")),
    ("severe_insured_no_damage_recorded", severe_insured_no_damage_recorded, ("units", "damages")),
    ("speeding_makes_by_offence", speeding_makes_by_offence, ("persons", "units", "charges")),
)


# Entry points over a folder of tables --------------------------------------------------


def fatal_no_airbag_makes_per_car_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return fatal_no_airbag_makes_per_car(t.persons, t.units)


def licensed_hit_and_run_vehicles_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return licensed_hit_and_run_vehicles(t.persons, t.units)


def no_female_crashes_by_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return no_female_crashes_by_state(CrashTables(spark, folder).persons)


def top_state_no_female_crashes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return top_state_no_female_crashes(CrashTables(spark, folder).persons)


def top_ethnicity_by_own_vehicle_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return top_ethnicity_by_own_vehicle(t.persons, t.units)


def alcohol_zip_codes_by_crash_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return alcohol_zip_codes_by_crash(t.persons, t.units)


def severe_insured_no_damage_recorded_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return severe_insured_no_damage_recorded(t.units, t.damages)


def speeding_makes_by_offence_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return speeding_makes_by_offence(t.persons, t.units, t.charges)

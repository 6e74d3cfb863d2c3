"""The ten safety analyses, each defined by a fixed reading of its question.

Each analysis is a function of DataFrames returning a DataFrame with its published output
column. Several analyses pair rows of two tables that share ``CRASH_ID`` and count those
pairs; the counts are obtained with :func:`~crashlens.operators.joins.pair_counts`, which
never materialises the many-to-many join. Rankings use the package-wide tie rule
(measure descending, label ascending, NULL last).

Each ``*_SQL`` constant states the same result in plain SQL over tables registered under
their extract names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.aggregates import count_rows
from crashlens.operators.joins import filter_top_n_members, pair_counts
from crashlens.operators.ranking import rank_slice, top_k, top_one, most_frequent_per_group
from crashlens.sources.tables import CrashTables

# 1 -------------------------------------------------------------------------------------


def male_deaths_per_crash(persons: DataFrame) -> DataFrame:
    """Per crash with a ``MALE`` person row: the sum of ``DEATH_CNT`` over those rows."""
    return (
        persons.where(P.is_male())
        .groupBy("CRASH_ID")
        .agg(F.sum("DEATH_CNT").cast("long").alias("male_deaths"))
    )


def male_fatality_crashes(persons: DataFrame, more_than: int = 2) -> DataFrame:
    """Number of crashes whose male persons' recorded deaths sum to more than ``more_than``."""
    per_crash = male_deaths_per_crash(persons)
    return count_rows(per_crash.where(F.col("male_deaths") > more_than), "crash_count")


MALE_FATALITY_CRASHES_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS crash_count
FROM (SELECT CRASH_ID, SUM(DEATH_CNT) AS male_deaths
      FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID) AS t
WHERE male_deaths > 2
"""

# 2 -------------------------------------------------------------------------------------


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Unit rows whose body style names a motorcycle, scooter or bike."""
    return count_rows(units.where(P.is_two_wheeler()), "two_wheeler_count")


TWO_WHEELER_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS two_wheeler_count
FROM crash_units
WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%' OR VEH_BODY_STYL_ID LIKE '%SCOOTER%'
   OR VEH_BODY_STYL_ID LIKE '%BIKE%'
"""

# 3 -------------------------------------------------------------------------------------


def fatal_no_airbag_make_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make: same-crash pairs of a killed driver without airbag and a car."""
    killed = persons.where(P.is_killed_driver_without_airbag())
    cars = units.where(P.is_car())
    return pair_counts([(killed, ()), (cars, "VEH_MAKE_ID")], name="pairs", exact=True)


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` car makes by pairs with killed drivers whose airbag did not deploy."""
    ranked = top_k(fatal_no_airbag_make_pairs(persons, units), "VEH_MAKE_ID", "pairs", k)
    return ranked.select(F.col("VEH_MAKE_ID").alias("top_5_vehicle_makes"))


FATAL_NO_AIRBAG_MAKES_SQL = """
WITH p AS (SELECT CRASH_ID FROM crash_persons
           WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED'
             AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'),
     u AS (SELECT CRASH_ID, VEH_MAKE_ID FROM crash_units WHERE VEH_BODY_STYL_ID LIKE '%CAR%')
SELECT VEH_MAKE_ID AS top_5_vehicle_makes
FROM p JOIN u USING (CRASH_ID)
GROUP BY VEH_MAKE_ID
ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

# 4 -------------------------------------------------------------------------------------


def licensed_hit_and_run(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Same-crash pairs of a licensed driver and a hit-and-run unit with a body style."""
    drivers = persons.where(P.is_licensed_driver())
    hit_and_run = units.where(P.is_hit_and_run() & F.col("VEH_BODY_STYL_ID").isNotNull())
    return pair_counts([(drivers, ()), (hit_and_run, ())], name="valid_license_hit_and_run_count")


LICENSED_HIT_AND_RUN_SQL = """
WITH p AS (SELECT CRASH_ID FROM crash_persons
           WHERE PRSN_TYPE_ID = 'DRIVER'
             AND DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')),
     u AS (SELECT CRASH_ID FROM crash_units
           WHERE VEH_HNR_FL = 'Y' AND VEH_BODY_STYL_ID IS NOT NULL)
SELECT CAST(COUNT(*) AS BIGINT) AS valid_license_hit_and_run_count
FROM p JOIN u USING (CRASH_ID)
"""

# 5 -------------------------------------------------------------------------------------


def top_state_non_female(persons: DataFrame) -> DataFrame:
    """Licence state with most person rows whose gender is recorded and not ``FEMALE``."""
    kept = persons.where(F.col("PRSN_GNDR_ID").isNotNull() & (F.col("PRSN_GNDR_ID") != P.FEMALE))
    counts = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    return top_one(counts, "DRVR_LIC_STATE_ID", "person_rows").select(
        F.col("DRVR_LIC_STATE_ID").alias("top_state_highest_number_accident")
    )


TOP_STATE_NON_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID AS top_state_highest_number_accident
FROM crash_persons
WHERE PRSN_GNDR_ID IS NOT NULL AND PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY COUNT(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""

# 6 -------------------------------------------------------------------------------------


def make_casualty_totals(units: DataFrame) -> DataFrame:
    """Per make other than NULL and ``NA``: injury, death and casualty totals.

    ``total_casualties`` is the sum of the two sums, so it is NULL when either is NULL.
    """
    return (
        units.where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy("VEH_MAKE_ID")
        .agg(
            F.sum("TOT_INJRY_CNT").cast("long").alias("total_injuries"),
            F.sum("DEATH_CNT").cast("long").alias("total_deaths"),
        )
        .withColumn("total_casualties", F.col("total_injuries") + F.col("total_deaths"))
    )


def casualty_makes_3_to_5(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at places ``first`` to ``last`` by injuries plus deaths on their units."""
    ranked = rank_slice(make_casualty_totals(units), "VEH_MAKE_ID", "total_casualties", first, last)
    return ranked.select(F.col("VEH_MAKE_ID").alias("top_3rd_to_5th_VEH_MAKE_ID"))


CASUALTY_MAKES_3_TO_5_SQL = """
WITH t AS (SELECT VEH_MAKE_ID, SUM(TOT_INJRY_CNT) + SUM(DEATH_CNT) AS total
           FROM crash_units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID)
SELECT VEH_MAKE_ID AS top_3rd_to_5th_VEH_MAKE_ID
FROM t
ORDER BY total DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST
LIMIT 3 OFFSET 2
"""

# 7 -------------------------------------------------------------------------------------


def ethnicity_body_style_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Same-crash pairs of informative body styles and ethnicities, per combination."""
    styles = units.where(P.is_informative_body_style())
    people = persons.where(P.is_informative_ethnicity())
    return pair_counts([(styles, "VEH_BODY_STYL_ID"), (people, "PRSN_ETHNICITY_ID")], name="pair_count", exact=True)


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each informative body style, the ethnicity most often in the same crash."""
    best = most_frequent_per_group(
        ethnicity_body_style_pairs(persons, units), "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "pair_count"
    )
    return best.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT CRASH_ID, VEH_BODY_STYL_ID FROM crash_units
           WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED',
                                          'OTHER  (EXPLAIN IN NARRATIVE)')),
     p AS (SELECT CRASH_ID, PRSN_ETHNICITY_ID FROM crash_persons
           WHERE PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')),
     c AS (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, COUNT(*) AS n
           FROM u JOIN p USING (CRASH_ID) GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID
                                        ORDER BY n DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS rn
           FROM c)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM r WHERE rn = 1
"""

# 8 -------------------------------------------------------------------------------------


def alcohol_zip_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per ZIP code: same-crash pairs of persons with that ZIP and alcohol-related units."""
    zips = persons.where(F.col("DRVR_ZIP").isNotNull())
    alcohol = units.where(P.is_alcohol_related())
    return pair_counts([(zips, "DRVR_ZIP"), (alcohol, ())], name="pairs", exact=True)


def alcohol_zip_codes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` driver ZIP codes by pairs with alcohol-related units of the same crash."""
    ranked = top_k(alcohol_zip_pairs(persons, units), "DRVR_ZIP", "pairs", k)
    return ranked.select(F.col("DRVR_ZIP").alias("top_5_zip_codes"))


ALCOHOL_ZIP_CODES_SQL = """
WITH p AS (SELECT CRASH_ID, DRVR_ZIP FROM crash_persons WHERE DRVR_ZIP IS NOT NULL),
     u AS (SELECT CRASH_ID FROM crash_units
           WHERE CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
SELECT DRVR_ZIP AS top_5_zip_codes
FROM p JOIN u USING (CRASH_ID)
GROUP BY DRVR_ZIP
ORDER BY COUNT(*) DESC, DRVR_ZIP ASC NULLS LAST
LIMIT 5
"""

# 9 -------------------------------------------------------------------------------------


def severe_insured_crashes(units: DataFrame) -> DataFrame:
    """Distinct crashes with an insured unit whose damage level exceeds 4."""
    return units.where(P.is_severe_insured_unit()).select("CRASH_ID").distinct()


def no_damage_note_crashes(damages: DataFrame) -> DataFrame:
    """Distinct crashes with a property note saying ``no damage`` in any case."""
    return damages.where(P.says_no_damage()).select("CRASH_ID").distinct()


def severe_insured_no_damage_crash_ids(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes having both a severe insured unit and a ``no damage`` property note.

    Both sides are reduced to distinct crash ids first; they come out hash-partitioned by
    ``CRASH_ID``, so the join adds no further shuffle.
    """
    return severe_insured_crashes(units).join(no_damage_note_crashes(damages), "CRASH_ID", "inner")


def severe_insured_no_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Number of distinct crashes counted by :func:`severe_insured_no_damage_crash_ids`."""
    return count_rows(severe_insured_no_damage_crash_ids(units, damages), "distinct_crash_count")


_SEVERE_INSURED_UNITS_SQL = """
SELECT DISTINCT CRASH_ID FROM crash_units
WHERE (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS INTEGER) > 4
    OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '([0-9]+)', 1) AS INTEGER) > 4)
  AND contains(lower(FIN_RESP_TYPE_ID), 'insurance')
"""

SEVERE_INSURED_NO_DAMAGE_CRASH_IDS_SQL = f"""
WITH u AS ({_SEVERE_INSURED_UNITS_SQL}),
     d AS (SELECT DISTINCT CRASH_ID FROM crash_damages
           WHERE contains(lower(DAMAGED_PROPERTY), 'no damage'))
SELECT CRASH_ID FROM u JOIN d USING (CRASH_ID)
"""

SEVERE_INSURED_NO_DAMAGE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS distinct_crash_count
FROM ({SEVERE_INSURED_NO_DAMAGE_CRASH_IDS_SQL}) AS t
"""

# 10 ------------------------------------------------------------------------------------


def top_color_units(units: DataFrame, colors: int = 10, states: int = 25) -> DataFrame:
    """Units whose colour is among the ``colors`` most frequent and plate state among the
    ``states`` most frequent, both ranked over all units. NULL never qualifies."""
    kept = filter_top_n_members(units, "VEH_COLOR_ID", colors, ranked_over=units)
    return filter_top_n_members(kept, "VEH_LIC_STATE_ID", states, ranked_over=units)


def speeding_make_triples(persons: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per make: same-crash triples of a licensed person, a speeding charge and a unit
    with a top colour and a top plate state."""
    licensed = persons.where(P.has_valid_license())
    speeding = charges.where(P.is_speeding_charge())
    return pair_counts([(licensed, ()), (speeding, ()), (top_color_units(units), "VEH_MAKE_ID")], name="triples", exact=True)


def speeding_makes(persons: DataFrame, units: DataFrame, charges: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` makes by triples of licensed persons, speeding charges and common units."""
    ranked = top_k(speeding_make_triples(persons, units, charges), "VEH_MAKE_ID", "triples", k)
    return ranked.select(F.col("VEH_MAKE_ID").alias("top_5_vehicle_makes_driver_charged"))


SPEEDING_MAKES_SQL = """
WITH colors AS (SELECT VEH_COLOR_ID AS v FROM crash_units GROUP BY VEH_COLOR_ID
                ORDER BY COUNT(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10),
     states AS (SELECT VEH_LIC_STATE_ID AS v FROM crash_units GROUP BY VEH_LIC_STATE_ID
                ORDER BY COUNT(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25),
     u AS (SELECT CRASH_ID, VEH_MAKE_ID FROM crash_units
           WHERE VEH_COLOR_ID IN (SELECT v FROM colors)
             AND VEH_LIC_STATE_ID IN (SELECT v FROM states)),
     p AS (SELECT CRASH_ID FROM crash_persons
           WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')),
     c AS (SELECT CRASH_ID FROM crash_charges WHERE contains(lower(CHARGE), 'speeding'))
SELECT VEH_MAKE_ID AS top_5_vehicle_makes_driver_charged
FROM p JOIN c USING (CRASH_ID) JOIN u USING (CRASH_ID)
GROUP BY VEH_MAKE_ID
ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

# The ten analyses in their published order, with the tables each reads.
ANALYSES = (
    ("analytics_result_1", male_fatality_crashes, ("persons",)),
    ("analytics_result_2", two_wheeler_count, ("units",)),
    ("analytics_result_3", fatal_no_airbag_makes, ("persons", "units")),
    ("analytics_result_4", licensed_hit_and_run, ("persons", "units")),
    ("analytics_result_5", top_state_non_female, ("persons",)),
    ("analytics_result_6", casualty_makes_3_to_5, ("units",)),
    ("analytics_result_7", top_ethnicity_by_body_style, ("persons", "units")),
    ("analytics_result_8", alcohol_zip_codes, ("persons", "units")),
    ("analytics_result_9", severe_insured_no_damage, ("units", "damages")),
    ("analytics_result_10", speeding_makes, ("persons", "units", "charges")),
)


# Entry points over a folder of tables --------------------------------------------------


def male_fatality_crashes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return male_fatality_crashes(CrashTables(spark, folder).persons)


def two_wheeler_count_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return two_wheeler_count(CrashTables(spark, folder).units)


def fatal_no_airbag_makes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return fatal_no_airbag_makes(t.persons, t.units)


def licensed_hit_and_run_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return licensed_hit_and_run(t.persons, t.units)


def top_state_non_female_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return top_state_non_female(CrashTables(spark, folder).persons)


def casualty_makes_3_to_5_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return casualty_makes_3_to_5(CrashTables(spark, folder).units)


def top_ethnicity_by_body_style_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return top_ethnicity_by_body_style(t.persons, t.units)


def alcohol_zip_codes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return alcohol_zip_codes(t.persons, t.units)


def severe_insured_no_damage_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return severe_insured_no_damage(t.units, t.damages)


def severe_insured_no_damage_crash_ids_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return severe_insured_no_damage_crash_ids(t.units, t.damages)


def speeding_makes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return speeding_makes(t.persons, t.units, t.charges)

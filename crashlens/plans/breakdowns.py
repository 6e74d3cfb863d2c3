"""Breakdowns behind the analyses: per-crash summaries, per-label totals and full tables.

These answer the follow-up questions a safety analyst asks after a top-k answer: what
were the counts behind it, how did the other labels fare, which crashes dominate the
joins. All are grouped aggregates over the full tables; counts that span several tables
are combined with a union and one aggregation rather than joins of the tables to each
other, so no row is ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.aggregates import checked_bigint, count_where, sum_or_null
from crashlens.operators import joins as J
from crashlens.operators.joins import pair_counts
from crashlens.operators.ranking import most_frequent_per_group, top_k, top_k_by_count
from crashlens.plans.analyses import (
    ethnicity_body_style_pairs,
    make_casualty_totals,
    male_deaths_per_crash,
)
from crashlens.sources.tables import CrashTables

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
_LICENSED = "('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"


# Per crash ------------------------------------------------------------------------------


def _pair_rows():
    """person_rows x unit_rows, checked: for a hot crash it can leave the bigint range."""
    product = F.col("person_rows").cast("decimal(38,0)") * F.col("unit_rows").cast("decimal(38,0)")
    return checked_bigint(product, "pair_rows")


def _null_int():
    return F.lit(None).cast("int")


def crash_casualty_summary(persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One row per crash: rows in each table, person deaths, unit injuries and the size of
    the crash's person-unit join.

    The four tables are projected to a common shape, unioned and aggregated once by
    ``CRASH_ID``; partial aggregation runs before the single shuffle.
    """

    def shape(df: DataFrame, table: int, deaths=None, injuries=None) -> DataFrame:
        return df.select(
            "CRASH_ID",
            *[F.lit(1 if table == i else 0).alias(f"_t{i}") for i in range(4)],
            (deaths if deaths is not None else _null_int()).alias("_deaths"),
            (injuries if injuries is not None else _null_int()).alias("_injuries"),
        )

    rows = (
        shape(persons, 0, deaths=F.col("DEATH_CNT"))
        .unionByName(shape(units, 1, injuries=F.col("TOT_INJRY_CNT")))
        .unionByName(shape(charges, 2))
        .unionByName(shape(damages, 3))
    )
    out = rows.groupBy("CRASH_ID").agg(
        F.sum("_t0").cast("long").alias("person_rows"),
        F.sum("_t1").cast("long").alias("unit_rows"),
        F.sum("_t2").cast("long").alias("charge_rows"),
        F.sum("_t3").cast("long").alias("damage_rows"),
        sum_or_null("_deaths").alias("person_deaths"),
        sum_or_null("_injuries").alias("unit_injuries"),
    )
    return out.withColumn("pair_rows", _pair_rows())


CRASH_CASUALTY_SUMMARY_SQL = """
WITH r AS (
  SELECT CRASH_ID, 1 AS p, 0 AS u, 0 AS c, 0 AS d, DEATH_CNT AS deaths, NULL::INTEGER AS inj FROM crash_persons
  UNION ALL SELECT CRASH_ID, 0, 1, 0, 0, NULL, TOT_INJRY_CNT FROM crash_units
  UNION ALL SELECT CRASH_ID, 0, 0, 1, 0, NULL, NULL FROM crash_charges
  UNION ALL SELECT CRASH_ID, 0, 0, 0, 1, NULL, NULL FROM crash_damages)
SELECT CRASH_ID,
       CAST(SUM(p) AS BIGINT) AS person_rows, CAST(SUM(u) AS BIGINT) AS unit_rows,
       CAST(SUM(c) AS BIGINT) AS charge_rows, CAST(SUM(d) AS BIGINT) AS damage_rows,
       CAST(SUM(deaths) AS BIGINT) AS person_deaths, CAST(SUM(inj) AS BIGINT) AS unit_injuries,
       CAST(SUM(p) * SUM(u) AS BIGINT) AS pair_rows
FROM r GROUP BY CRASH_ID
"""


def person_unit_fanout(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per crash in either table: person rows, unit rows and their product."""
    rows = persons.select("CRASH_ID", F.lit(1).alias("_p"), F.lit(0).alias("_u")).unionByName(
        units.select("CRASH_ID", F.lit(0).alias("_p"), F.lit(1).alias("_u"))
    )
    out = rows.groupBy("CRASH_ID").agg(
        F.sum("_p").cast("long").alias("person_rows"), F.sum("_u").cast("long").alias("unit_rows")
    )
    return out.withColumn("pair_rows", _pair_rows())


def crash_fanout_top(persons: DataFrame, units: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` crashes whose person and unit rows multiply most in a same-crash join."""
    fanout = person_unit_fanout(persons, units).where(F.col("pair_rows") > 0)
    return top_k(fanout, "CRASH_ID", "pair_rows", k)


CRASH_FANOUT_TOP_SQL = """
WITH p AS (SELECT CRASH_ID, COUNT(*) AS person_rows FROM crash_persons GROUP BY CRASH_ID),
     u AS (SELECT CRASH_ID, COUNT(*) AS unit_rows FROM crash_units GROUP BY CRASH_ID)
SELECT CRASH_ID, CAST(person_rows AS BIGINT) AS person_rows, CAST(unit_rows AS BIGINT) AS unit_rows,
       CAST(person_rows * unit_rows AS BIGINT) AS pair_rows
FROM p JOIN u USING (CRASH_ID)
ORDER BY pair_rows DESC, CRASH_ID ASC
LIMIT 20
"""


def death_count_reconciliation(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes whose deaths on person rows differ from the deaths on unit rows.

    A NULL sum against a number is a difference; NULL against NULL is agreement.
    """
    rows = persons.select("CRASH_ID", F.col("DEATH_CNT").alias("_p"), _null_int().alias("_u")).unionByName(
        units.select("CRASH_ID", _null_int().alias("_p"), F.col("DEATH_CNT").alias("_u"))
    )
    sums = rows.groupBy("CRASH_ID").agg(sum_or_null("_p").alias("person_deaths"), sum_or_null("_u").alias("unit_deaths"))
    return sums.where(~F.col("person_deaths").eqNullSafe(F.col("unit_deaths")))


DEATH_COUNT_RECONCILIATION_SQL = """
WITH r AS (SELECT CRASH_ID, DEATH_CNT AS p, NULL::INTEGER AS u FROM crash_persons
           UNION ALL SELECT CRASH_ID, NULL, DEATH_CNT FROM crash_units),
     s AS (SELECT CRASH_ID, CAST(SUM(p) AS BIGINT) AS person_deaths,
                  CAST(SUM(u) AS BIGINT) AS unit_deaths
           FROM r GROUP BY CRASH_ID)
SELECT * FROM s WHERE person_deaths IS DISTINCT FROM unit_deaths
"""


def male_death_histogram(persons: DataFrame) -> DataFrame:
    """How many crashes have each total of male deaths (NULL being one total)."""
    return male_deaths_per_crash(persons).groupBy("male_deaths").agg(F.count(F.lit(1)).alias("crash_count"))


MALE_DEATH_HISTOGRAM_SQL = """
SELECT male_deaths, CAST(COUNT(*) AS BIGINT) AS crash_count
FROM (SELECT CRASH_ID, CAST(SUM(DEATH_CNT) AS BIGINT) AS male_deaths
      FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID) AS t
GROUP BY male_deaths
"""


# Per make --------------------------------------------------------------------------------


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make (not NULL or ``NA``) with injury, death and casualty totals and its rank.

    ``casualty_rank`` is one more than the number of makes with a greater total; makes
    with a NULL total share the rank after all numbered makes. The ranking window runs
    over the per-make totals, one row per make, never over unit rows.
    """
    totals = make_casualty_totals(units)
    w = Window.orderBy(F.col("total_casualties").desc_nulls_last())
    return totals.withColumn("casualty_rank", F.rank().over(w).cast("long")).select(
        "VEH_MAKE_ID", "total_injuries", "total_deaths", "total_casualties", "casualty_rank"
    )


MAKE_CASUALTY_RANKING_SQL = """
WITH t AS (SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS total_injuries,
                  CAST(SUM(DEATH_CNT) AS BIGINT) AS total_deaths
           FROM crash_units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID)
SELECT VEH_MAKE_ID, total_injuries, total_deaths, total_injuries + total_deaths AS total_casualties,
       CAST(RANK() OVER (ORDER BY total_injuries + total_deaths DESC NULLS LAST) AS BIGINT) AS casualty_rank
FROM t
"""


def two_wheeler_casualties_by_make(units: DataFrame) -> DataFrame:
    """Unit rows, injuries and deaths of motorcycles, scooters and bikes per make."""
    return (
        units.where(P.is_two_wheeler())
        .groupBy("VEH_MAKE_ID")
        .agg(
            F.count(F.lit(1)).alias("unit_rows"),
            sum_or_null("TOT_INJRY_CNT").alias("injuries"),
            sum_or_null("DEATH_CNT").alias("deaths"),
        )
    )


TWO_WHEELER_CASUALTIES_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM crash_units
WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%' OR VEH_BODY_STYL_ID LIKE '%SCOOTER%'
   OR VEH_BODY_STYL_ID LIKE '%BIKE%'
GROUP BY VEH_MAKE_ID
"""


def speeding_charges_by_make(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Per make: speeding charges paired with unit rows of their own unit, and the
    distinct units involved."""
    return pair_counts(
        [(charges.where(P.is_speeding_charge()), ()), (units, "VEH_MAKE_ID")],
        key=UNIT_KEY,
        name="charge_pairs",
        keys_name="units",
    )


SPEEDING_CHARGES_BY_MAKE_SQL = """
SELECT u.VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS charge_pairs,
       CAST(COUNT(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS BIGINT) AS units
FROM crash_charges c JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE contains(lower(c.CHARGE), 'speeding')
GROUP BY u.VEH_MAKE_ID
"""


# Per body style ---------------------------------------------------------------------------


def ethnicity_counts_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Same-crash pair counts of every informative body style and ethnicity."""
    pairs = ethnicity_body_style_pairs(persons, units)
    return pairs.withColumn("pair_count", checked_bigint(F.col("pair_count"), "pair_count"))


ETHNICITY_COUNTS_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT CRASH_ID, VEH_BODY_STYL_ID FROM crash_units
           WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED',
                                          'OTHER  (EXPLAIN IN NARRATIVE)')),
     p AS (SELECT CRASH_ID, PRSN_ETHNICITY_ID FROM crash_persons
           WHERE PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN'))
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, CAST(COUNT(*) AS BIGINT) AS pair_count
FROM u JOIN p USING (CRASH_ID)
GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""


def casualties_by_body_style(units: DataFrame) -> DataFrame:
    """Unit rows, injuries and deaths per body style as recorded."""
    return units.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        sum_or_null("TOT_INJRY_CNT").alias("injuries"),
        sum_or_null("DEATH_CNT").alias("deaths"),
    )


CASUALTIES_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM crash_units GROUP BY VEH_BODY_STYL_ID
"""


def alcohol_units_by_body_style(units: DataFrame) -> DataFrame:
    """Per body style: unit rows and those with alcohol as a contributing factor."""
    return units.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"), count_where(P.is_alcohol_related()).alias("alcohol_rows")
    )


ALCOHOL_UNITS_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(COUNT(*) FILTER (WHERE CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%'
                                OR CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%') AS BIGINT) AS alcohol_rows
FROM crash_units GROUP BY VEH_BODY_STYL_ID
"""


# Per state -------------------------------------------------------------------------------


def top_make_per_vehicle_state(units: DataFrame) -> DataFrame:
    """For each plate state, the most frequent non-NULL make and its unit rows."""
    counts = (
        units.where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("unit_rows"))
    )
    return most_frequent_per_group(counts, "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "unit_rows")


TOP_MAKE_PER_VEHICLE_STATE_SQL = """
WITH c AS (SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, COUNT(*) AS unit_rows FROM crash_units
           WHERE VEH_MAKE_ID IS NOT NULL GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_LIC_STATE_ID
                                        ORDER BY unit_rows DESC, VEH_MAKE_ID ASC NULLS LAST) AS rn
           FROM c)
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(unit_rows AS BIGINT) AS unit_rows FROM r WHERE rn = 1
"""


def hit_and_run_by_vehicle_state(units: DataFrame) -> DataFrame:
    """Per plate state: unit rows, hit-and-run rows and their share."""
    out = units.groupBy("VEH_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"), count_where(P.is_hit_and_run()).alias("hit_and_run_rows")
    )
    return out.withColumn("hit_and_run_share", F.col("hit_and_run_rows").cast("double") / F.col("unit_rows"))


HIT_AND_RUN_BY_VEHICLE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS BIGINT) AS hit_and_run_rows,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / COUNT(*) AS hit_and_run_share
FROM crash_units GROUP BY VEH_LIC_STATE_ID
"""


def licensed_driver_share_by_state(persons: DataFrame) -> DataFrame:
    """Per driver licence state: drivers, licensed drivers and their share."""
    out = (
        persons.where(P.is_driver())
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("driver_rows"), count_where(P.has_valid_license()).alias("licensed_rows"))
    )
    return out.withColumn("licensed_share", F.col("licensed_rows").cast("double") / F.col("driver_rows"))


LICENSED_DRIVER_SHARE_BY_STATE_SQL = f"""
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS driver_rows,
       CAST(COUNT(*) FILTER (WHERE DRVR_LIC_TYPE_ID IN {_LICENSED}) AS BIGINT) AS licensed_rows,
       CAST(COUNT(*) FILTER (WHERE DRVR_LIC_TYPE_ID IN {_LICENSED}) AS DOUBLE) / COUNT(*) AS licensed_share
FROM crash_persons WHERE PRSN_TYPE_ID = 'DRIVER' GROUP BY DRVR_LIC_STATE_ID
"""


def top_colors_and_states(units: DataFrame, colors: int = 10, states: int = 25) -> DataFrame:
    """The most frequent colours and plate states with their unit rows, as two lists."""

    def listed(column: str, n: int, list_name: str) -> DataFrame:
        return top_k_by_count(units, column, n, "unit_rows").select(
            F.lit(list_name).alias("list_name"), F.col(column).alias("label"), "unit_rows"
        )

    return listed("VEH_COLOR_ID", colors, "color").unionByName(listed("VEH_LIC_STATE_ID", states, "state"))


TOP_COLORS_AND_STATES_SQL = """
(SELECT 'color' AS list_name, VEH_COLOR_ID AS label, CAST(COUNT(*) AS BIGINT) AS unit_rows
 FROM crash_units GROUP BY VEH_COLOR_ID
 ORDER BY COUNT(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
UNION ALL
(SELECT 'state', VEH_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT)
 FROM crash_units GROUP BY VEH_LIC_STATE_ID
 ORDER BY COUNT(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
"""


# Per person attribute ----------------------------------------------------------------------


def airbag_severity_counts(persons: DataFrame) -> DataFrame:
    """Drivers counted by airbag outcome and injury severity."""
    return (
        persons.where(P.is_driver())
        .groupBy("PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID")
        .agg(F.count(F.lit(1)).alias("driver_rows"))
    )


AIRBAG_SEVERITY_COUNTS_SQL = """
SELECT PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID, CAST(COUNT(*) AS BIGINT) AS driver_rows
FROM crash_persons WHERE PRSN_TYPE_ID = 'DRIVER'
GROUP BY PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID
"""


# Per vehicle --------------------------------------------------------------------------------


def repeat_vin_crashes(units: DataFrame) -> DataFrame:
    """VINs that occur in more than one crash, with their crashes and unit rows.

    Rows are first counted per (VIN, crash), then per VIN, so the distinct count never
    needs all rows of one VIN in one place.
    """
    per_crash = (
        units.where(F.col("VIN").isNotNull()).groupBy("VIN", "CRASH_ID").agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_vin = per_crash.groupBy("VIN").agg(
        F.count(F.lit(1)).alias("crash_count"), F.sum("_rows").cast("long").alias("unit_rows")
    )
    return per_vin.where(F.col("crash_count") > 1)


REPEAT_VIN_CRASHES_SQL = """
SELECT VIN, CAST(COUNT(DISTINCT CRASH_ID) AS BIGINT) AS crash_count, CAST(COUNT(*) AS BIGINT) AS unit_rows
FROM crash_units WHERE VIN IS NOT NULL
GROUP BY VIN HAVING COUNT(DISTINCT CRASH_ID) > 1
"""


# Entry points over a folder of tables --------------------------------------------------


def crash_casualty_summary_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return crash_casualty_summary(t.persons, t.units, t.charges, t.damages)


def crash_fanout_top_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return crash_fanout_top(t.persons, t.units)


def death_count_reconciliation_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return death_count_reconciliation(t.persons, t.units)


def male_death_histogram_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return male_death_histogram(CrashTables(spark, folder).persons)


def make_casualty_ranking_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return make_casualty_ranking(CrashTables(spark, folder).units)


def two_wheeler_casualties_by_make_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return two_wheeler_casualties_by_make(CrashTables(spark, folder).units)


def speeding_charges_by_make_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return speeding_charges_by_make(t.charges, t.units)


def ethnicity_counts_by_body_style_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return ethnicity_counts_by_body_style(t.persons, t.units)


def casualties_by_body_style_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return casualties_by_body_style(CrashTables(spark, folder).units)


def alcohol_units_by_body_style_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return alcohol_units_by_body_style(CrashTables(spark, folder).units)


def top_make_per_vehicle_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return top_make_per_vehicle_state(CrashTables(spark, folder).units)


def hit_and_run_by_vehicle_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return hit_and_run_by_vehicle_state(CrashTables(spark, folder).units)


def licensed_driver_share_by_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return licensed_driver_share_by_state(CrashTables(spark, folder).persons)


def top_colors_and_states_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return top_colors_and_states(CrashTables(spark, folder).units)


def airbag_severity_counts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return airbag_severity_counts(CrashTables(spark, folder).persons)


def repeat_vin_crashes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_vin_crashes(CrashTables(spark, folder).units)


# Age ----------------------------------------------------------------------------------------

# Lower bounds of the person age bands; ages above MAX_PERSON_AGE (such as the junk 999)
# and below 0 are reported as 'invalid', a missing age as 'unknown'.
AGE_BAND_STARTS = (0, 15, 25, 35, 45, 55, 65, 75)
MAX_PERSON_AGE = 120


def age_band() -> F.Column:
    """Band of ``PRSN_AGE``: '0-14', ..., '75+', 'invalid' or 'unknown'."""
    age = F.col("PRSN_AGE")
    expr = F.when(age.isNull(), F.lit("unknown")).when((age < 0) | (age > MAX_PERSON_AGE), F.lit("invalid"))
    bounds = list(AGE_BAND_STARTS) + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        label = f"{lo}-{hi - 1}" if hi is not None else f"{lo}+"
        expr = expr.when(age < hi, F.lit(label)) if hi is not None else expr.otherwise(F.lit(label))
    return expr


def injury_severity_by_age_band(persons: DataFrame) -> DataFrame:
    """Person rows and recorded deaths per age band and injury severity."""
    return persons.groupBy(age_band().alias("age_band"), "PRSN_INJRY_SEV_ID").agg(
        F.count(F.lit(1)).alias("person_rows"), sum_or_null("DEATH_CNT").alias("deaths")
    )


def _age_band_sql() -> str:
    cases = ["WHEN PRSN_AGE IS NULL THEN 'unknown'", f"WHEN PRSN_AGE < 0 OR PRSN_AGE > {MAX_PERSON_AGE} THEN 'invalid'"]
    starts = list(AGE_BAND_STARTS)
    for lo, hi in zip(starts, starts[1:]):
        cases.append(f"WHEN PRSN_AGE < {hi} THEN '{lo}-{hi - 1}'")
    return "CASE " + " ".join(cases) + f" ELSE '{starts[-1]}+' END"


INJURY_SEVERITY_BY_AGE_BAND_SQL = f"""
SELECT {_age_band_sql()} AS age_band, PRSN_INJRY_SEV_ID,
       CAST(COUNT(*) AS BIGINT) AS person_rows, CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM crash_persons GROUP BY age_band, PRSN_INJRY_SEV_ID
"""


# Model years outside [EARLIEST_MODEL_YEAR, report year + 1] (such as 0 and 9999) are junk.
EARLIEST_MODEL_YEAR = 1900


def vehicle_age() -> F.Column:
    """Years from model year to the year of the report; NULL for junk model years."""
    year = F.col("VEH_MOD_YEAR")
    report_year = F.year("RPT_TS")
    valid = (year >= EARLIEST_MODEL_YEAR) & (year <= report_year + 1)
    return F.when(valid, report_year - year)


def vehicle_age_profile(units: DataFrame) -> DataFrame:
    """Unit rows, injuries and deaths per vehicle age at report (NULL: junk model year)."""
    return units.groupBy(vehicle_age().alias("vehicle_age")).agg(
        F.count(F.lit(1)).alias("unit_rows"),
        sum_or_null("TOT_INJRY_CNT").alias("injuries"),
        sum_or_null("DEATH_CNT").alias("deaths"),
    )


VEHICLE_AGE_PROFILE_SQL = f"""
SELECT CASE WHEN VEH_MOD_YEAR >= {EARLIEST_MODEL_YEAR} AND VEH_MOD_YEAR <= year(RPT_TS) + 1
            THEN CAST(year(RPT_TS) - VEH_MOD_YEAR AS INTEGER) END AS vehicle_age,
       CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM crash_units GROUP BY vehicle_age
"""


def injury_severity_by_age_band_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return injury_severity_by_age_band(CrashTables(spark, folder).persons)


def vehicle_age_profile_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_age_profile(CrashTables(spark, folder).units)


# Licence conditions -------------------------------------------------------------------------


def license_condition_severity(persons: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Driver rows paired with their own unit's licence endorsements and restrictions, per
    condition label and injury severity: do drivers under a condition fare differently?

    Drivers and conditions meet on ``(CRASH_ID, UNIT_NBR)``; pairs are counted with
    :func:`~crashlens.operators.joins.pair_counts`, so repeated rows multiply as in a join
    but no pair is materialised.
    """
    drivers = persons.where(P.is_driver())
    parts = []
    for table, df, label in (
        ("crash_endorsements", endorsements, "DRVR_LIC_ENDORS_ID"),
        ("crash_restrictions", restrictions, "DRVR_LIC_RESTRIC_ID"),
    ):
        conditions = df.withColumnRenamed(label, "label")
        pairs = pair_counts(
            [(conditions, "label"), (drivers, "PRSN_INJRY_SEV_ID")], key=UNIT_KEY, name="driver_pairs"
        )
        parts.append(pairs.select(F.lit(table).alias("table_name"), "label", "PRSN_INJRY_SEV_ID", "driver_pairs"))
    return parts[0].unionByName(parts[1])


LICENSE_CONDITION_SEVERITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, c.{label} AS label, p.PRSN_INJRY_SEV_ID, CAST(COUNT(*) AS BIGINT) AS driver_pairs"
    f" FROM {table} c JOIN crash_persons p ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR"
    f" WHERE p.PRSN_TYPE_ID = 'DRIVER' GROUP BY c.{label}, p.PRSN_INJRY_SEV_ID"
    for table, label in (("crash_endorsements", "DRVR_LIC_ENDORS_ID"), ("crash_restrictions", "DRVR_LIC_RESTRIC_ID"))
)


def license_condition_severity_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return license_condition_severity(t.persons, t.endorsements, t.restrictions)


def hit_and_run_by_vehicle_age(units: DataFrame) -> DataFrame:
    """Per vehicle age at report (NULL: junk model year): unit rows, hit-and-run rows and
    their share, to see whether older vehicles leave the scene more often."""
    out = units.groupBy(vehicle_age().alias("vehicle_age")).agg(
        F.count(F.lit(1)).alias("unit_rows"), count_where(P.is_hit_and_run()).alias("hit_and_run_rows")
    )
    return out.withColumn("hit_and_run_share", F.col("hit_and_run_rows").cast("double") / F.col("unit_rows"))


HIT_AND_RUN_BY_VEHICLE_AGE_SQL = f"""
SELECT CASE WHEN VEH_MOD_YEAR >= {EARLIEST_MODEL_YEAR} AND VEH_MOD_YEAR <= year(RPT_TS) + 1
            THEN CAST(year(RPT_TS) - VEH_MOD_YEAR AS INTEGER) END AS vehicle_age,
       CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS BIGINT) AS hit_and_run_rows,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / COUNT(*) AS hit_and_run_share
FROM crash_units GROUP BY vehicle_age
"""


def repeat_vin_speeding(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Vehicles (by VIN) whose own unit drew a speeding charge in more than one crash.

    Speeding charges and unit rows carrying a VIN meet on ``(CRASH_ID, UNIT_NBR)``. Per
    VIN: crash_count, the distinct crashes with such a pair, and charge_pairs, the pairs
    (repeated rows multiply, as in a join). Both sides are counted per unit first.
    """
    speeding = J.keyed_counts(charges.where(P.is_speeding_charge()), UNIT_KEY, name="_charges")
    vins = J.keyed_counts(units.where(F.col("VIN").isNotNull()), UNIT_KEY, "VIN", name="_units")
    pairs = speeding.join(vins, UNIT_KEY).select(
        "VIN", "CRASH_ID", (F.col("_charges").cast("decimal(38,0)") * F.col("_units")).alias("_pairs")
    )
    per_crash = pairs.groupBy("VIN", "CRASH_ID").agg(F.sum("_pairs").alias("_pairs"))
    per_vin = per_crash.groupBy("VIN").agg(
        F.count(F.lit(1)).alias("crash_count"), F.sum("_pairs").alias("charge_pairs")
    )
    return per_vin.where(F.col("crash_count") > 1).select(
        "VIN", "crash_count", checked_bigint(F.col("charge_pairs"), "charge_pairs").alias("charge_pairs")
    )


REPEAT_VIN_SPEEDING_SQL = """
SELECT u.VIN, CAST(COUNT(DISTINCT u.CRASH_ID) AS BIGINT) AS crash_count, CAST(COUNT(*) AS BIGINT) AS charge_pairs
FROM crash_charges c JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE contains(lower(c.CHARGE), 'speeding') AND u.VIN IS NOT NULL
GROUP BY u.VIN HAVING COUNT(DISTINCT u.CRASH_ID) > 1
"""


def hit_and_run_by_vehicle_age_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return hit_and_run_by_vehicle_age(CrashTables(spark, folder).units)


def repeat_vin_speeding_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return repeat_vin_speeding(t.charges, t.units)


def unlicensed_driver_outcomes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style of the driver's own vehicle and licence status: driver-vehicle pairs,
    pairs with a killed driver, and the killed share.

    ``licensed`` is true for a valid licence type and false otherwise (including a missing
    one). Drivers and unit rows meet on ``(CRASH_ID, UNIT_NBR)``; pairs are counted with
    :func:`~crashlens.operators.joins.pair_counts`, so repeated rows multiply as in a join.
    """
    drivers = persons.where(P.is_driver()).select(
        *UNIT_KEY,
        F.coalesce(P.has_valid_license(), F.lit(False)).alias("licensed"),
        F.coalesce(F.col("PRSN_INJRY_SEV_ID") == P.KILLED, F.lit(False)).alias("_killed"),
    )
    pairs = pair_counts([(drivers, ["licensed", "_killed"]), (units, "VEH_BODY_STYL_ID")], key=UNIT_KEY, name="_pairs")
    out = pairs.groupBy("VEH_BODY_STYL_ID", "licensed").agg(
        F.sum("_pairs").cast("long").alias("driver_pairs"),
        F.coalesce(F.sum(F.when(F.col("_killed"), F.col("_pairs"))), F.lit(0)).cast("long").alias("killed_pairs"),
    )
    return out.withColumn("killed_share", F.col("killed_pairs").cast("double") / F.col("driver_pairs"))


UNLICENSED_DRIVER_OUTCOMES_SQL = f"""
SELECT u.VEH_BODY_STYL_ID, COALESCE(p.DRVR_LIC_TYPE_ID IN {_LICENSED}, FALSE) AS licensed,
       CAST(COUNT(*) AS BIGINT) AS driver_pairs,
       CAST(COUNT(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed_pairs,
       CAST(COUNT(*) FILTER (WHERE p.PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS killed_share
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER'
GROUP BY u.VEH_BODY_STYL_ID, licensed
"""


def unlicensed_driver_outcomes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return unlicensed_driver_outcomes(t.persons, t.units)


def endorsement_body_styles(endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Per licence endorsement and body style of the endorsed driver's own unit: the pairs
    of endorsement rows and unit rows, and the distinct units behind them, to check
    endorsements (hazardous materials, motorcycle, ...) against the vehicles driven."""
    return pair_counts(
        [(endorsements, "DRVR_LIC_ENDORS_ID"), (units, "VEH_BODY_STYL_ID")],
        key=UNIT_KEY,
        name="pairs",
        keys_name="units",
    )


ENDORSEMENT_BODY_STYLES_SQL = """
SELECT e.DRVR_LIC_ENDORS_ID, u.VEH_BODY_STYL_ID, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(COUNT(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS BIGINT) AS units
FROM crash_endorsements e JOIN crash_units u ON e.CRASH_ID = u.CRASH_ID AND e.UNIT_NBR = u.UNIT_NBR
GROUP BY e.DRVR_LIC_ENDORS_ID, u.VEH_BODY_STYL_ID
"""


def endorsement_body_styles_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return endorsement_body_styles(t.endorsements, t.units)

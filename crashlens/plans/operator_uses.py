"""Each operator applied to the crash tables the way the analyses apply it.

These small jobs document the building blocks by example and check them against SQL:
every function reads whole tables from a folder and returns the operator's result. Joins
are shown on shapes that never emit all pairs of one crash: a many-to-one join against
one row per crash, and the per-crash counts that the analyses multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators import aggregates as A
from crashlens.operators import filters as FL
from crashlens.operators import joins as J
from crashlens.operators import ranking as R
from crashlens.operators.setops import except_distinct
from crashlens.sources import tables as TB
from crashlens.sources.csv_io import EXTRACT_WRITE_OPTIONS, read_csv_typed, write_csv
from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import CrashTables

_PLACEHOLDERS = "('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')"
_LICENSED = "('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"


def _t(spark: SparkSession, folder: str) -> CrashTables:
    return CrashTables(spark, folder)


# Sources and sinks -------------------------------------------------------------------------


def csv_sink_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the units table as a CSV extract in a new run folder and read it back typed."""
    path = new_run_folder(spark, "csv_sink") + "/crash_units.csv"
    write_csv(_t(spark, folder).units, path, options=EXTRACT_WRITE_OPTIONS)
    return read_csv_typed(spark, path, TB.UNITS)


CSV_SINK_SQL = "SELECT * FROM crash_units"

# Filters and projections ---------------------------------------------------------------------


def filter_equals_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows of male persons."""
    return FL.filter_equals(_t(spark, folder).persons, "PRSN_GNDR_ID", P.MALE)


FILTER_EQUALS_SQL = "SELECT * FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE'"


def filter_not_equals_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose gender is recorded and is not ``FEMALE``."""
    return FL.filter_not_equals(_t(spark, folder).persons, "PRSN_GNDR_ID", P.FEMALE)


FILTER_NOT_EQUALS_SQL = "SELECT * FROM crash_persons WHERE PRSN_GNDR_ID <> 'FEMALE'"


def filter_greater_than_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows whose first damage scale reads above level 4."""
    return FL.filter_greater_than(_t(spark, folder).units, P.first_number("VEH_DMAG_SCL_1_ID"), 4)


FILTER_GREATER_THAN_SQL = (
    "SELECT * FROM crash_units WHERE TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS INTEGER) > 4"
)


def filter_in_list_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows holding a valid licence type."""
    return FL.filter_in_list(_t(spark, folder).persons, "DRVR_LIC_TYPE_ID", P.VALID_LICENSE_TYPES)


FILTER_IN_LIST_SQL = f"SELECT * FROM crash_persons WHERE DRVR_LIC_TYPE_ID IN {_LICENSED}"


def filter_not_in_list_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows with an informative body style (not NULL, not a placeholder)."""
    return FL.filter_not_in_list(_t(spark, folder).units, "VEH_BODY_STYL_ID", P.PLACEHOLDER_LABELS)


FILTER_NOT_IN_LIST_SQL = f"SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID NOT IN {_PLACEHOLDERS}"


def filter_like_any_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows whose body style matches ``%MOTORCYCLE%``, ``%SCOOTER%`` or ``%BIKE%``."""
    patterns = [f"%{w}%" for w in P.TWO_WHEELER_WORDS]
    return FL.filter_like_any(_t(spark, folder).units, "VEH_BODY_STYL_ID", patterns)


FILTER_LIKE_ANY_SQL = (
    "SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'"
    " OR VEH_BODY_STYL_ID LIKE '%SCOOTER%' OR VEH_BODY_STYL_ID LIKE '%BIKE%'"
)


def filter_contains_any_column_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows naming alcohol in either contributing factor."""
    return FL.filter_contains_any_column(
        _t(spark, folder).units, ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"], P.ALCOHOL_WORD
    )


FILTER_CONTAINS_ANY_COLUMN_SQL = (
    "SELECT * FROM crash_units WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')"
)


def filter_not_null_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows with a body style; placeholder labels pass."""
    return FL.filter_not_null(_t(spark, folder).units, "VEH_BODY_STYL_ID")


FILTER_NOT_NULL_SQL = "SELECT * FROM crash_units WHERE VEH_BODY_STYL_ID IS NOT NULL"


def drop_null_rows_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows with a driver ZIP code."""
    return FL.drop_null_rows(_t(spark, folder).persons, ["DRVR_ZIP"])


DROP_NULL_ROWS_SQL = "SELECT * FROM crash_persons WHERE DRVR_ZIP IS NOT NULL"


def filter_boolean_logic_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Insured unit rows damaged above level 4 on either scale, but not parked."""
    predicate = P.is_severe_insured_unit() & ~(F.col("VEH_PARKED_FL") == "Y")
    return FL.filter_boolean_logic(_t(spark, folder).units, predicate)


FILTER_BOOLEAN_LOGIC_SQL = """
SELECT * FROM crash_units
WHERE (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS INTEGER) > 4
    OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '([0-9]+)', 1) AS INTEGER) > 4)
  AND contains(lower(FIN_RESP_TYPE_ID), 'insurance') AND NOT (VEH_PARKED_FL = 'Y')
"""


def project_rename_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Persons projected to crash, state and ZIP under short names."""
    return FL.project_rename(
        _t(spark, folder).persons, {"CRASH_ID": "crash_id", "DRVR_LIC_STATE_ID": "state", "DRVR_ZIP": "zip"}
    )


PROJECT_RENAME_SQL = "SELECT CRASH_ID AS crash_id, DRVR_LIC_STATE_ID AS state, DRVR_ZIP AS zip FROM crash_persons"


def derive_column_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Units with a casualty column: injuries plus deaths, NULL if either is NULL."""
    units = _t(spark, folder).units.select("CRASH_ID", "UNIT_NBR", "TOT_INJRY_CNT", "DEATH_CNT")
    return FL.derive_column(units, "casualties", F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT"))


DERIVE_COLUMN_SQL = (
    "SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, DEATH_CNT, TOT_INJRY_CNT + DEATH_CNT AS casualties FROM crash_units"
)

# Joins ----------------------------------------------------------------------------------


def join_inner_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Car rows per (crash, make) joined to the count of killed drivers without airbag of
    the same crash; both sides hold one row per key, so no crash is a hot join key."""
    t = _t(spark, folder)
    killed = J.keyed_counts(t.persons.where(P.is_killed_driver_without_airbag()), "CRASH_ID", name="killed_drivers")
    cars = J.keyed_counts(t.units.where(P.is_car()), "CRASH_ID", "VEH_MAKE_ID", name="car_rows")
    return J.join_inner(cars, killed, "CRASH_ID")


JOIN_INNER_SQL = """
WITH k AS (SELECT CRASH_ID, COUNT(*) AS killed_drivers FROM crash_persons
           WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
           GROUP BY CRASH_ID),
     c AS (SELECT CRASH_ID, VEH_MAKE_ID, COUNT(*) AS car_rows FROM crash_units
           WHERE VEH_BODY_STYL_ID LIKE '%CAR%' GROUP BY CRASH_ID, VEH_MAKE_ID)
SELECT CRASH_ID, VEH_MAKE_ID, CAST(car_rows AS BIGINT) AS car_rows, CAST(killed_drivers AS BIGINT) AS killed_drivers
FROM c JOIN k USING (CRASH_ID)
"""


def join_three_way_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Per crash: licensed persons, speeding charges and units, and the size of their
    three-way same-crash join (the product)."""
    t = _t(spark, folder)
    persons = J.keyed_counts(t.persons.where(P.has_valid_license()), "CRASH_ID", name="licensed_persons")
    charges = J.keyed_counts(t.charges.where(P.is_speeding_charge()), "CRASH_ID", name="speeding_charges")
    units = J.keyed_counts(t.units, "CRASH_ID", name="units")
    joined = J.join_three_way(persons, charges, units, "CRASH_ID")
    triples = F.col("licensed_persons").cast("decimal(38,0)") * F.col("speeding_charges") * F.col("units")
    return joined.withColumn("triples", triples.cast("decimal(38,0)"))


JOIN_THREE_WAY_SQL = f"""
WITH p AS (SELECT CRASH_ID, COUNT(*) AS licensed_persons FROM crash_persons
           WHERE DRVR_LIC_TYPE_ID IN {_LICENSED} GROUP BY CRASH_ID),
     c AS (SELECT CRASH_ID, COUNT(*) AS speeding_charges FROM crash_charges
           WHERE contains(lower(CHARGE), 'speeding') GROUP BY CRASH_ID),
     u AS (SELECT CRASH_ID, COUNT(*) AS units FROM crash_units GROUP BY CRASH_ID)
SELECT CRASH_ID, licensed_persons, speeding_charges, units,
       CAST(licensed_persons * speeding_charges * units AS BIGINT) AS triples
FROM p JOIN c USING (CRASH_ID) JOIN u USING (CRASH_ID)
"""


def filter_top_n_members_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows whose colour is among the ten most frequent colours."""
    return J.filter_top_n_members(_t(spark, folder).units, "VEH_COLOR_ID", 10)


FILTER_TOP_N_MEMBERS_SQL = """
SELECT * FROM crash_units WHERE VEH_COLOR_ID IN
  (SELECT VEH_COLOR_ID FROM crash_units GROUP BY VEH_COLOR_ID
   ORDER BY COUNT(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10)
"""

# Aggregations -----------------------------------------------------------------------------


def count_rows_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unit rows."""
    return A.count_rows(_t(spark, folder).units, "unit_rows")


COUNT_ROWS_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS unit_rows FROM crash_units"


def group_count_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows per driver licence state."""
    return A.group_count(_t(spark, folder).persons, "DRVR_LIC_STATE_ID", "person_rows")


GROUP_COUNT_SQL = (
    "SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS person_rows FROM crash_persons GROUP BY DRVR_LIC_STATE_ID"
)


def group_count_multi_key_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Unit rows per body style and make."""
    return A.group_count_multi_key(_t(spark, folder).units, ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"], "unit_rows")


GROUP_COUNT_MULTI_KEY_SQL = (
    "SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows"
    " FROM crash_units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID"
)


def group_sum_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Injuries and deaths recorded on units, per make."""
    return A.group_sum(_t(spark, folder).units, "VEH_MAKE_ID", {"injuries": "TOT_INJRY_CNT", "deaths": "DEATH_CNT"})


GROUP_SUM_SQL = (
    "SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths"
    " FROM crash_units GROUP BY VEH_MAKE_ID"
)


def group_having_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes whose male persons' deaths sum to more than two, with that sum."""
    males = _t(spark, folder).persons.where(P.is_male())
    return A.group_having(males, "CRASH_ID", F.sum("DEATH_CNT").cast("long"), "male_deaths", 2)


GROUP_HAVING_SQL = (
    "SELECT CRASH_ID, CAST(SUM(DEATH_CNT) AS BIGINT) AS male_deaths FROM crash_persons"
    " WHERE PRSN_GNDR_ID = 'MALE' GROUP BY CRASH_ID HAVING SUM(DEATH_CNT) > 2"
)


def count_distinct_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct crashes among unit rows."""
    return A.count_distinct(_t(spark, folder).units, "CRASH_ID", "crashes")


COUNT_DISTINCT_SQL = "SELECT CAST(COUNT(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM crash_units"

# Windows, sorts and top-k ----------------------------------------------------------------------


def _make_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.group_count(_t(spark, folder).units, "VEH_MAKE_ID", "unit_rows")


def window_row_number_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Makes numbered from 1 within each plate state by unit rows (ties by make)."""
    counts = A.group_count(_t(spark, folder).units, ["VEH_LIC_STATE_ID", "VEH_MAKE_ID"], "unit_rows")
    return R.window_row_number(counts, "VEH_LIC_STATE_ID", "unit_rows", "VEH_MAKE_ID", name="make_rank")


WINDOW_ROW_NUMBER_SQL = """
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY VEH_LIC_STATE_ID
                               ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST) AS BIGINT) AS make_rank
FROM crash_units GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID
"""


def most_frequent_per_group_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent make of each body style, with its unit rows."""
    counts = A.group_count(_t(spark, folder).units, ["VEH_BODY_STYL_ID", "VEH_MAKE_ID"], "unit_rows")
    return R.most_frequent_per_group(counts, "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "unit_rows")


MOST_FREQUENT_PER_GROUP_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(unit_rows AS BIGINT) AS unit_rows FROM (
  SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, COUNT(*) AS unit_rows,
         ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY COUNT(*) DESC, VEH_MAKE_ID ASC NULLS LAST) AS rn
  FROM crash_units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID) WHERE rn = 1
"""


def sort_descending_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every make with its unit rows, most frequent first."""
    return R.sort_descending(_make_counts(spark, folder), "unit_rows", "VEH_MAKE_ID")


SORT_DESCENDING_SQL = (
    "SELECT VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows FROM crash_units GROUP BY VEH_MAKE_ID"
    " ORDER BY unit_rows DESC, VEH_MAKE_ID ASC NULLS LAST"
)


def top_k_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The five makes with most unit rows."""
    return R.top_k(_make_counts(spark, folder), "VEH_MAKE_ID", "unit_rows", 5)


TOP_K_SQL = SORT_DESCENDING_SQL + " LIMIT 5"


def top_one_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The driver licence state with most person rows."""
    return R.top_one(A.group_count(_t(spark, folder).persons, "DRVR_LIC_STATE_ID", "person_rows"), "DRVR_LIC_STATE_ID", "person_rows")


TOP_ONE_SQL = (
    "SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS person_rows FROM crash_persons GROUP BY DRVR_LIC_STATE_ID"
    " ORDER BY person_rows DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1"
)


def rank_slice_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The makes at places 3 to 5 by unit rows."""
    return R.rank_slice(_make_counts(spark, folder), "VEH_MAKE_ID", "unit_rows", 3, 5)


RANK_SLICE_SQL = SORT_DESCENDING_SQL + " LIMIT 3 OFFSET 2"

# Set operations -----------------------------------------------------------------------------


def except_distinct_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Makes seen on cars but never on a two-wheeler (distinct, NULL equal to NULL)."""
    units = _t(spark, folder).units
    return except_distinct(
        units.where(P.is_car()).select("VEH_MAKE_ID"), units.where(P.is_two_wheeler()).select("VEH_MAKE_ID")
    )


EXCEPT_DISTINCT_SQL = """
SELECT VEH_MAKE_ID FROM crash_units WHERE VEH_BODY_STYL_ID LIKE '%CAR%'
EXCEPT
SELECT VEH_MAKE_ID FROM crash_units
WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%' OR VEH_BODY_STYL_ID LIKE '%SCOOTER%' OR VEH_BODY_STYL_ID LIKE '%BIKE%'
"""

# Scalar functions ---------------------------------------------------------------------------


def lowercase_match_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Charge rows whose text mentions speeding in any case."""
    return _t(spark, folder).charges.where(P.lower_contains("CHARGE", P.SPEEDING_WORD))


LOWERCASE_MATCH_SQL = "SELECT * FROM crash_charges WHERE contains(lower(CHARGE), 'speeding')"


def _damage_labels(spark: SparkSession, folder: str) -> DataFrame:
    return A.group_count(_t(spark, folder).units, "VEH_DMAG_SCL_1_ID", "unit_rows")


def regex_extract_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Per first damage-scale label: its first run of digits as text ('' if none)."""
    labels = _damage_labels(spark, folder)
    return labels.select("VEH_DMAG_SCL_1_ID", F.regexp_extract("VEH_DMAG_SCL_1_ID", "([0-9]+)", 1).alias("digits"), "unit_rows")


REGEX_EXTRACT_SQL = (
    "SELECT VEH_DMAG_SCL_1_ID, regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS digits,"
    " CAST(COUNT(*) AS BIGINT) AS unit_rows FROM crash_units GROUP BY VEH_DMAG_SCL_1_ID"
)


def cast_to_int_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Per first damage-scale label: the digits as an integer, NULL where there are none."""
    labels = _damage_labels(spark, folder)
    return labels.select("VEH_DMAG_SCL_1_ID", P.first_number("VEH_DMAG_SCL_1_ID").alias("damage_level"), "unit_rows")


CAST_TO_INT_SQL = (
    "SELECT VEH_DMAG_SCL_1_ID, TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '([0-9]+)', 1) AS INTEGER) AS damage_level,"
    " CAST(COUNT(*) AS BIGINT) AS unit_rows FROM crash_units GROUP BY VEH_DMAG_SCL_1_ID"
)


def add_measures_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Per make: the sum of injuries plus the sum of deaths (NULL if either is NULL)."""
    sums = A.group_sum(_t(spark, folder).units, "VEH_MAKE_ID", {"injuries": "TOT_INJRY_CNT", "deaths": "DEATH_CNT"})
    return sums.select("VEH_MAKE_ID", (F.col("injuries") + F.col("deaths")).alias("casualties"))


ADD_MEASURES_SQL = (
    "SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT) + SUM(DEATH_CNT) AS BIGINT) AS casualties"
    " FROM crash_units GROUP BY VEH_MAKE_ID"
)

"""Data-quality checks of the extracts and their current-state tables.

The extracts arrive undeduplicated, with corrected re-submissions, unlinked records and
placeholder labels. These jobs measure that dirt (repeats, conflicting versions, orphans,
placeholder use, malformed codes, late reports) and build the current-state tables that
keep only the latest version of each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators.aggregates import count_where
from crashlens.operators.joins import join_per_key_split_hot, rows_without_match
from crashlens.operators.versions import distinct_versions, latest_versions
from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import CrashTables

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def with_all_keys(spark: SparkSession, df: DataFrame, keys: list[str], expected: list[tuple], counts: list[str]) -> DataFrame:
    """``df`` with a row for every expected key, counts 0 where ``df`` has none.

    Reports that promise one row per table or column use it so that an empty table still
    shows up. ``expected`` is the fixed list of such keys (tables, columns), not data.
    """
    key_rows = spark.createDataFrame(expected, ", ".join(f"{k} string" for k in keys))
    out = F.broadcast(key_rows).join(df, on=keys, how="left")
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


# Repeats and versions ---------------------------------------------------------------------


def repeat_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Total rows, distinct whole rows (NULL equal to NULL) and exact repeats of a table."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def duplicate_row_report(tables: CrashTables) -> DataFrame:
    """Per extract table: total rows, distinct rows and exact repeats."""
    parts = [repeat_counts(tables.table(name), name) for name in TB.TABLE_NAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,"
    f" (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,"
    f" CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated_rows"
    f" FROM {name}"
    for name in TB.TABLE_NAMES
)


def conflicting_unit_versions(units: DataFrame) -> DataFrame:
    """Unit keys reported with more than one distinct content, and their report span."""
    return distinct_versions(units, UNIT_KEY).where(F.col("versions") > 1)


CONFLICTING_UNIT_VERSIONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(COUNT(*) AS BIGINT) AS versions,
       MIN(RPT_TS) AS first_rpt_ts, MAX(RPT_TS) AS last_rpt_ts
FROM (SELECT DISTINCT * FROM crash_units) AS d
GROUP BY CRASH_ID, UNIT_NBR HAVING COUNT(*) > 1
"""


def _latest_sql(table: str) -> str:
    keys = TB.KEYS[table]
    others = [c for c in TB.SCHEMAS[table].fieldNames() if c not in keys and c != "RPT_TS"]
    order = ", ".join(["RPT_TS DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in others])
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, ROW_NUMBER() OVER "
        f"(PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1"
    )


def unit_latest_versions(units: DataFrame) -> DataFrame:
    """Current state of every unit: its latest reported version, repeats collapsed."""
    return latest_versions(units, TB.KEYS[TB.UNITS])


def person_latest_versions(persons: DataFrame) -> DataFrame:
    """Current state of every person record: its latest reported version."""
    return latest_versions(persons, TB.KEYS[TB.PERSONS])


# Among equal report times the greatest content wins, compared column by column.
UNIT_LATEST_VERSIONS_SQL = _latest_sql(TB.UNITS)
PERSON_LATEST_VERSIONS_SQL = _latest_sql(TB.PERSONS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Orphans ----------------------------------------------------------------------------------


def orphan_person_crashes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes with person rows but no unit row at all, with their person rows."""
    per_crash = persons.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    return rows_without_match(per_crash, units.select("CRASH_ID"), "CRASH_ID")


ORPHAN_PERSON_CRASHES_SQL = """
SELECT CRASH_ID, CAST(COUNT(*) AS BIGINT) AS person_rows FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID)
GROUP BY CRASH_ID
"""


def orphan_person_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person unit keys without a unit row, with their person rows."""
    per_unit = persons.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("person_rows"))
    return rows_without_match(per_unit, units, UNIT_KEY)


ORPHAN_PERSON_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(COUNT(*) AS BIGINT) AS person_rows FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR
"""


def orphan_charges(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Charge unit keys without a unit row, with their charge rows."""
    per_unit = charges.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("charge_rows"))
    return rows_without_match(per_unit, units, UNIT_KEY)


ORPHAN_CHARGES_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(COUNT(*) AS BIGINT) AS charge_rows FROM crash_charges c
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = c.CRASH_ID AND u.UNIT_NBR = c.UNIT_NBR)
GROUP BY CRASH_ID, UNIT_NBR
"""


# Label profiles ---------------------------------------------------------------------------


def _melt(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column): the column name and the value, in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns])
    return df.select(F.explode(pairs).alias("_kv")).select(f"_kv.{name}", f"_kv.{value}")


def string_column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per text column: rows, NULLs, placeholder labels and distinct non-NULL values.

    Values are counted per (column, value) first, with partial aggregation before the
    shuffle; the per-column figures are then sums and counts over those value counts.
    """
    per_value = (
        _melt(df, TB.string_columns(table_name)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    )
    out = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(P.is_placeholder("value"), F.col("_n"))), F.lit(0)).cast("long").alias("placeholder_rows"),
        F.count("value").alias("distinct_values"),
    )
    return out.select(F.lit(table_name).alias("table_name"), "*")


def placeholder_profile(persons: DataFrame, units: DataFrame) -> DataFrame:
    """NULLs, placeholder labels and distinct values of every text column of persons and units."""
    profile = string_column_profile(persons, TB.PERSONS).unionByName(string_column_profile(units, TB.UNITS))
    columns = [(t, c) for t in (TB.PERSONS, TB.UNITS) for c in TB.string_columns(t)]
    counts = ["total_rows", "null_rows", "placeholder_rows", "distinct_values"]
    return with_all_keys(persons.sparkSession, profile, ["table_name", "column_name"], columns, counts)


_PLACEHOLDER_LIST = ", ".join(f"'{v}'" for v in P.PLACEHOLDER_LABELS)

PLACEHOLDER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS total_rows,"
    f" CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows,"
    f" CAST(COUNT(*) FILTER (WHERE {c} IN ({_PLACEHOLDER_LIST})) AS BIGINT) AS placeholder_rows,"
    f" CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table}"
    for table in (TB.PERSONS, TB.UNITS)
    for c in TB.string_columns(table)
)


def zip_class() -> F.Column:
    """Form of ``DRVR_ZIP`` as stored: null, five_digit, zip_plus_four or other."""
    z = F.col("DRVR_ZIP")
    return (
        F.when(z.isNull(), F.lit("null"))
        .when(z.rlike(r"^[0-9]{5}\z"), F.lit("five_digit"))
        .when(z.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.lit("zip_plus_four"))
        .otherwise(F.lit("other"))
    )


def zip_code_profile(persons: DataFrame) -> DataFrame:
    """Person rows per form of driver ZIP code."""
    return persons.groupBy(zip_class().alias("zip_class")).agg(F.count(F.lit(1)).alias("person_rows"))


ZIP_CODE_PROFILE_SQL = r"""
SELECT CASE WHEN DRVR_ZIP IS NULL THEN 'null'
            WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') THEN 'five_digit'
            WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus_four'
            ELSE 'other' END AS zip_class,
       CAST(COUNT(*) AS BIGINT) AS person_rows
FROM crash_persons GROUP BY zip_class
"""


def damage_scale_profile(units: DataFrame) -> DataFrame:
    """Per damage-scale column and label: the numeric level read from it and its rows."""
    labels = _melt(units, ["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], value="label")
    counts = labels.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("unit_rows"))
    return counts.select("column_name", "label", P.first_number("label").alias("damage_level"), "unit_rows")


DAMAGE_SCALE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS label,"
    f" TRY_CAST(regexp_extract({c}, '([0-9]+)', 1) AS INTEGER) AS damage_level,"
    f" CAST(COUNT(*) AS BIGINT) AS unit_rows FROM crash_units GROUP BY {c}"
    for c in ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
)


def condition_counts(df: DataFrame, label_column: str, table_name: str) -> DataFrame:
    """Per label: rows and distinct units holding it."""
    per_unit = df.groupBy(label_column, *UNIT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    out = per_unit.groupBy(label_column).agg(
        F.sum("_n").cast("long").alias("condition_rows"), F.count(F.lit(1)).alias("units")
    )
    return out.select(F.lit(table_name).alias("table_name"), F.col(label_column).alias("label"), "condition_rows", "units")


def license_condition_counts(endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """How often each licence endorsement and restriction occurs, by rows and by units."""
    return condition_counts(endorsements, "DRVR_LIC_ENDORS_ID", TB.ENDORSEMENTS).unionByName(
        condition_counts(restrictions, "DRVR_LIC_RESTRIC_ID", TB.RESTRICTIONS)
    )


LICENSE_CONDITION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {c} AS label, CAST(COUNT(*) AS BIGINT) AS condition_rows,"
    f" CAST(COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS units FROM {table} GROUP BY {c}"
    for table, c in ((TB.ENDORSEMENTS, "DRVR_LIC_ENDORS_ID"), (TB.RESTRICTIONS, "DRVR_LIC_RESTRIC_ID"))
)


# Late reports -----------------------------------------------------------------------------

_REPORTED_TABLES = (TB.PERSONS, TB.UNITS, TB.CHARGES, TB.DAMAGES)


def late_reports_by_table(tables: CrashTables, lateness_days: int = 30) -> DataFrame:
    """Per table: rows, and rows reported more than ``lateness_days`` after the first
    report of their crash in any of the four reported tables.

    Report stamps cannot be reduced per crash before they meet their crash's first
    report, so the join routes the crashes with most rows through a bounded broadcast and
    only the others through a shuffle (see ``join_per_key_split_hot``).
    """
    stamps = None
    for name in _REPORTED_TABLES:
        part = tables.table(name, ["CRASH_ID", "RPT_TS"]).select(F.lit(name).alias("table_name"), "CRASH_ID", "RPT_TS")
        stamps = part if stamps is None else stamps.unionByName(part)
    first = stamps.groupBy("CRASH_ID").agg(F.min("RPT_TS").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    late = F.col("RPT_TS") > F.col("_first") + F.make_dt_interval(days=F.lit(lateness_days))
    counts = (
        join_per_key_split_hot(stamps, first, "CRASH_ID", "_rows")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("total_rows"), count_where(late).alias("late_rows"))
    )
    return with_all_keys(tables.spark, counts, ["table_name"], [(n,) for n in _REPORTED_TABLES], ["total_rows", "late_rows"])


LATE_REPORTS_BY_TABLE_SQL = """
WITH s AS (SELECT 'crash_persons' AS table_name, CRASH_ID, RPT_TS FROM crash_persons
           UNION ALL SELECT 'crash_units', CRASH_ID, RPT_TS FROM crash_units
           UNION ALL SELECT 'crash_charges', CRASH_ID, RPT_TS FROM crash_charges
           UNION ALL SELECT 'crash_damages', CRASH_ID, RPT_TS FROM crash_damages),
     f AS (SELECT CRASH_ID, MIN(RPT_TS) AS first_ts FROM s GROUP BY CRASH_ID)
SELECT table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE RPT_TS > first_ts + INTERVAL 30 DAY) AS BIGINT) AS late_rows
FROM s JOIN f USING (CRASH_ID) GROUP BY table_name
"""


# Entry points over a folder of tables --------------------------------------------------


def duplicate_row_report_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_row_report(CrashTables(spark, folder))


def conflicting_unit_versions_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_unit_versions(CrashTables(spark, folder).units)


def unit_latest_versions_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current-units table, store it in a new run folder and return it."""
    current = unit_latest_versions(CrashTables(spark, folder).units)
    return write_table(current, new_run_folder(spark, "current_units") + "/table")


def person_latest_versions_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current-persons table, store it in a new run folder and return it."""
    current = person_latest_versions(CrashTables(spark, folder).persons)
    return write_table(current, new_run_folder(spark, "current_persons") + "/table")


def orphan_person_crashes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return orphan_person_crashes(t.persons, t.units)


def orphan_person_units_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return orphan_person_units(t.persons, t.units)


def orphan_charges_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return orphan_charges(t.charges, t.units)


def placeholder_profile_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return placeholder_profile(t.persons, t.units)


def zip_code_profile_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return zip_code_profile(CrashTables(spark, folder).persons)


def damage_scale_profile_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return damage_scale_profile(CrashTables(spark, folder).units)


def license_condition_counts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = CrashTables(spark, folder)
    return license_condition_counts(t.endorsements, t.restrictions)


def late_reports_by_table_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return late_reports_by_table(CrashTables(spark, folder))


# Unlinked records --------------------------------------------------------------------------

# Crash id the extracts use for records that could not be linked to a crash.
PLACEHOLDER_CRASH_ID = 99999999


def placeholder_crash_share(tables: CrashTables, placeholder: int = PLACEHOLDER_CRASH_ID) -> DataFrame:
    """Per extract table: rows, rows filed under the unlinked-record placeholder crash and
    their share. The placeholder is the hottest join and grouping key, so this sizes the
    skew every crash-keyed job has to absorb."""
    parts = []
    for name in TB.TABLE_NAMES:
        df = tables.table(name, ["CRASH_ID"])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                count_where(F.col("CRASH_ID") == placeholder).alias("placeholder_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "placeholder_rows",
                F.try_divide(F.col("placeholder_rows").cast("double"), F.col("total_rows")).alias("placeholder_share"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


PLACEHOLDER_CRASH_SHARE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,"
    f" CAST(COUNT(*) FILTER (WHERE CRASH_ID = {PLACEHOLDER_CRASH_ID}) AS BIGINT) AS placeholder_rows,"
    f" CAST(COUNT(*) FILTER (WHERE CRASH_ID = {PLACEHOLDER_CRASH_ID}) AS DOUBLE) / NULLIF(COUNT(*), 0) AS placeholder_share"
    f" FROM {name}"
    for name in TB.TABLE_NAMES
)


def placeholder_crash_share_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return placeholder_crash_share(CrashTables(spark, folder))


# Charge text --------------------------------------------------------------------------------

# Patterns of charge text, tested in this order on the lower-cased text; the first match wins.
CHARGE_CLASSES: tuple[tuple[str, str], ...] = (
    ("speeding", "speeding"),
    ("other_speed", "speed"),
    ("seat_belt", "seat ?belt"),
    ("alcohol", r"intoxicated|alcohol|\b(dwi|dui)\b"),
    ("license", "licen[sc]e"),
)

# Charge texts longer than this many characters are narratives rather than charge labels.
NARRATIVE_CHARS = 200


def charge_class() -> F.Column:
    """Class of ``CHARGE``: null, one of :data:`CHARGE_CLASSES`, narrative or other."""
    text = F.lower(F.col("CHARGE"))
    expr = F.when(F.col("CHARGE").isNull(), F.lit("null"))
    for name, pattern in CHARGE_CLASSES:
        expr = expr.when(text.rlike(pattern), F.lit(name))
    return expr.when(F.length("CHARGE") > NARRATIVE_CHARS, F.lit("narrative")).otherwise(F.lit("other"))


def charge_text_profile(charges: DataFrame) -> DataFrame:
    """Charge rows per class of charge text, with distinct texts and the longest text.

    Shows what the speeding test catches and what it leaves out (other speed offences,
    narratives). Texts are counted per (class, text) first, so a very common text is
    reduced per task before the shuffle.
    """
    per_text = charges.groupBy(charge_class().alias("charge_class"), "CHARGE").agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy("charge_class").agg(
        F.sum("_n").cast("long").alias("charge_rows"),
        F.count("CHARGE").alias("distinct_texts"),
        F.max(F.length("CHARGE")).alias("longest_text"),
    )


def _charge_class_sql() -> str:
    cases = ["WHEN CHARGE IS NULL THEN 'null'"]
    for name, pattern in CHARGE_CLASSES:
        cases.append(f"WHEN regexp_matches(lower(CHARGE), '{pattern}') THEN '{name}'")
    cases.append(f"WHEN length(CHARGE) > {NARRATIVE_CHARS} THEN 'narrative'")
    return "CASE " + " ".join(cases) + " ELSE 'other' END"


CHARGE_TEXT_PROFILE_SQL = f"""
SELECT {_charge_class_sql()} AS charge_class, CAST(COUNT(*) AS BIGINT) AS charge_rows,
       CAST(COUNT(DISTINCT CHARGE) AS BIGINT) AS distinct_texts, CAST(MAX(length(CHARGE)) AS INTEGER) AS longest_text
FROM crash_charges GROUP BY charge_class
"""


def charge_text_profile_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return charge_text_profile(CrashTables(spark, folder).charges)

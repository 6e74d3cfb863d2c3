"""Checks of delivered rows: sound ones are passed on, bad ones set aside with the reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import distinct_keys
from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import CrashTables

CRASH, UNIT, PERSON = ["CRASH_ID"], ["CRASH_ID", "UNIT_NBR"], ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
# What a table's rows must refer to.
REFERENCES = {
    TB.PERSONS: {"no crash": CRASH, "no unit": UNIT},
    TB.UNITS: {"no crash": CRASH},
    TB.CHARGES: {"no crash": CRASH, "no person": PERSON, "no unit": UNIT},
    TB.DAMAGES: {"no crash": CRASH},
}
JUNK = {"PRSN_AGE": (999,), "VEH_MOD_YEAR": (0, 9999)}
# Copies of one row that a single task writes out.
COPIES_PER_TASK = 100_000
# Parts into which the rows of one crash are dealt when they meet the missing crashes.
PARTS = 64


def _unmatched_keys(known: DataFrame, referring: list[DataFrame], key: list[str]) -> DataFrame:
    """Keys without NULLs that rows refer to and ``known`` lacks."""
    used = reduce(DataFrame.unionByName, [distinct_keys(rows, key) for rows in referring]).distinct()
    return used.dropna().join(distinct_keys(known, key), key, "left_anti")


def _junk(rows: DataFrame) -> Column:
    found = [F.col(c).isin(*values) for c, values in JUNK.items() if c in rows.columns]
    return reduce(Column.__or__, found, F.lit(False))


def quarantine_rows(records: DataFrame, tables: dict[str, DataFrame], to: str) -> DataFrame:
    """Write every table's rows to ``to``/accepted/<table> or, with their ``reasons``, to ``to``/rejected/<table>.

    Reasons are a crash, unit or person that no delivered row describes, a junk value, and being
    a repeat of another row. Tables are compared as delivered, so a rejected row still describes its unit or person.
    Returns the key columns and reasons of all rejected rows.

    The missing keys are stored first. They are few, so Spark mostly joins them by broadcast. Where they are many, the rows
    of one crash are still dealt to several tasks, as the crash that collects unlinked records holds a large share.
    Equal rows travel as one row and their number.
    """
    spark = records.sparkSession
    known = {"no crash": (records, CRASH), "no unit": (tables[TB.UNITS], UNIT), "no person": (tables[TB.PERSONS], PERSON)}
    for reason, (rows, key) in known.items():
        referring = [tables[name] for name, needs in REFERENCES.items() if reason in needs]
        _unmatched_keys(rows, referring, key).write.parquet(f"{to}/missing/{reason.replace(' ', '_')}")

    rejected = []
    for name, needs in REFERENCES.items():
        columns = tables[name].columns
        rows = tables[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        tests = {"junk value": _junk(rows)}
        rows = rows.withColumn("_part", F.pmod(F.hash(*columns), F.lit(PARTS)))
        for reason, key in needs.items():
            flag = f"_{reason.replace(' ', '_')}"
            missing = spark.read.parquet(f"{to}/missing/{flag[1:]}").withColumn(flag, F.lit(True))
            if key == CRASH:
                missing, key = missing.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), [*key, "_part"]
            rows = rows.join(missing, key, "left")
            tests[reason] = F.col(flag)
        reasons = F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in sorted(tests.items())]))
        rows.select(*columns, "_copies", reasons.alias("reasons")).write.parquet(f"{to}/checked/{name}")
        checked = spark.read.parquet(f"{to}/checked/{name}")

        sound = F.size("reasons") == 0
        checked.where(sound).select(*columns).write.parquet(f"{to}/accepted/{name}")
        # Copy 0 of a row is no repeat. Many copies of one row are spread over tasks in blocks.
        bad = checked.where(~sound | (F.col("_copies") > 1))
        blocks = bad.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_TASK)))).repartition(F.col("_from"), F.hash(*columns))
        upto = F.least(F.col("_copies"), F.col("_from") + COPIES_PER_TASK) - 1
        copies = blocks.withColumn("_copy", F.explode(F.sequence("_from", upto))).where(~sound | (F.col("_copy") > 0))
        marked = F.when(F.col("_copy") > 0, F.array_append("reasons", F.lit("repeat"))).otherwise(F.col("reasons"))
        copies.select(*columns, marked.alias("reasons")).write.parquet(f"{to}/rejected/{name}")
        rejected.append(spark.read.parquet(f"{to}/rejected/{name}").withColumn("table_name", F.lit(name)))

    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [r.select("table_name", *[c for c in (*PERSON, "RPT_TS") if c in r.columns], "reasons") for r in rejected])
    return every.select("table_name", *PERSON, "RPT_TS", "reasons")


def _rejected_sql(name: str) -> str:
    columns = TB.SCHEMAS[name].fieldNames()
    known = {"no crash": "crash_records", "no unit": TB.UNITS, "no person": TB.PERSONS}
    tests = {
        reason: f"NOT EXISTS (SELECT 1 FROM {known[reason]} k WHERE {' AND '.join(f'k.{c} = t.{c}' for c in key)})"
        for reason, key in REFERENCES[name].items()
    }
    junk = [f"{c} IN ({', '.join(map(str, values))})" for c, values in JUNK.items() if c in columns]
    tests["junk value"] = " OR ".join(junk) or "FALSE"
    tests["repeat"] = f"ROW_NUMBER() OVER (PARTITION BY {', '.join(columns)}) > 1"
    reasons = ", ".join(f"CASE WHEN {test} THEN '{reason}' END" for reason, test in sorted(tests.items()))
    shown = ", ".join(c if c in columns else f"NULL AS {c}" for c in (*PERSON, "RPT_TS"))
    return f"SELECT '{name}' AS table_name, {shown}, list_filter([{reasons}], lambda r: r IS NOT NULL) AS reasons FROM {name} t"


CRASH_ROW_QUARANTINE_SQL = f"SELECT * FROM ({' UNION ALL '.join(map(_rejected_sql, REFERENCES))}) WHERE len(reasons) > 0"


def crash_row_quarantine_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four main extracts of ``folder``; accepted and rejected rows go to a new run folder."""
    tables = CrashTables(spark, folder)
    records = spark.read.parquet(f"{folder}/crash_records.parquet")
    return quarantine_rows(records, {name: tables.table(name) for name in REFERENCES}, new_run_folder(spark, "row_quarantine"))

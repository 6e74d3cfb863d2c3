"""One nested case file per crash: its units, their persons, the charges against them, the damage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import CrashTables

PERSON_FIELDS = ("PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID")
UNIT_FIELDS = ("VEH_MAKE_ID", "VEH_BODY_STYL_ID")


def _latest(field: str) -> Column:
    """The field's greatest value among the rows with the latest report, NULL being least."""
    return F.max(F.struct("RPT_TS", field))[field].alias(field)


def _of_recorded(rows: DataFrame, records: DataFrame, heaviest: int = 1000) -> DataFrame:
    """``rows`` without the heaviest crashes that have no record.

    All rows without a record fall away in the end. Those of a crash that collects very many,
    as the placeholder crash does, must not reach a single list first.
    """
    counts = rows.groupBy("CRASH_ID").count().join(records.select("CRASH_ID"), "CRASH_ID", "left_anti")
    heavy = counts.orderBy(F.desc("count")).limit(heaviest).select("CRASH_ID")
    return rows.join(F.broadcast(heavy), "CRASH_ID", "left_anti")


def crash_case_files(records: DataFrame, units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """Every crash record with its ``units`` (each with its ``persons`` and their ``charges``) and ``damages``.

    A unit or person that only another table mentions is listed with NULL fields. Lists are
    sorted and free of repeats; a list without entries is empty.
    """
    units, persons, charges, damages = (_of_recorded(t, records) for t in (units, persons, charges, damages))
    keys = ["CRASH_ID", "UNIT_NBR"]
    mentions = persons.select(*keys, "PRSN_NBR", "RPT_TS", *PERSON_FIELDS).unionByName(charges.select(*keys, "PRSN_NBR", "CHARGE"), allowMissingColumns=True)
    people = mentions.groupBy(*keys, "PRSN_NBR").agg(*map(_latest, PERSON_FIELDS), F.sort_array(F.collect_set("CHARGE")).alias("charges"))
    people = people.select(*keys, F.struct("PRSN_NBR", *PERSON_FIELDS, "charges").alias("person"))
    vehicles = units.select(*keys, "RPT_TS", *UNIT_FIELDS).unionByName(people, allowMissingColumns=True)
    vehicles = vehicles.groupBy(*keys).agg(*map(_latest, UNIT_FIELDS), F.sort_array(F.collect_list("person")).alias("persons"))
    vehicles = vehicles.select("CRASH_ID", F.struct("UNIT_NBR", *UNIT_FIELDS, "persons").alias("unit"))
    parts = vehicles.unionByName(damages.select("CRASH_ID", "DAMAGED_PROPERTY"), allowMissingColumns=True)
    files = parts.groupBy("CRASH_ID").agg(
        F.sort_array(F.collect_list("unit")).alias("units"), F.sort_array(F.collect_set("DAMAGED_PROPERTY")).alias("damages")
    )
    crashes = records.select("CRASH_ID", "CRASH_TS", "CNTY_ID", "CRASH_SEV_ID").join(files, "CRASH_ID", "left")
    filled = {c: F.coalesce(c, F.array().cast(files.schema[c].dataType)) for c in ("units", "damages")}
    return crashes.withColumns(filled)


def crash_case_files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    tables = CrashTables(spark, folder)
    records = spark.read.parquet(f"{folder}/crash_records.parquet")
    return crash_case_files(records, tables.units, tables.persons, tables.charges, tables.damages)

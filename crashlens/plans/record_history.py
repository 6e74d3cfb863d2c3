"""What was known when: the history of every person record, and charges beside the vehicle as it was on file.

Every row of the extracts is a version of its record, reported at ``RPT_TS``. Rows of one record
and one time that differ are one version with the greatest value of each column, NULL being least.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources import tables as TB
from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import CrashTables


def reported_versions(rows: DataFrame, keys: tuple[str, ...], columns: list[str]) -> DataFrame:
    """One row per record and time of report, with the greatest value of each of ``columns``."""
    return rows.groupBy(*keys, "RPT_TS").agg(*[F.max(c).alias(c) for c in columns])


def person_version_history(persons: DataFrame) -> DataFrame:
    """Every version of every person that differs from the one before, with the time it was valid.

    A version holds from ``valid_from`` until just before ``valid_to``, which is NULL for the last one.
    """
    keys = TB.KEYS[TB.PERSONS]
    content = [c for c in persons.columns if c not in (*keys, "RPT_TS")]
    one_person = Window.partitionBy(*keys).orderBy("RPT_TS")
    now, before = F.struct(*content), F.lag(F.struct(*content)).over(one_person)
    versions = reported_versions(persons, keys, content).withColumn("_same", now.eqNullSafe(before)).where("NOT _same")
    return versions.select(*keys, *content, F.col("RPT_TS").alias("valid_from"), F.lead("RPT_TS").over(one_person).alias("valid_to"))


def persons_as_known(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The persons table as it was known at a time, one row per person reported by then."""
    at = F.lit(at.isoformat(" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


PERSON_VERSION_HISTORY_SQL = """
WITH versions AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS, MAX(COLUMNS(* EXCLUDE (CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS)))
    FROM crash_persons GROUP BY ALL),
changed AS (
    SELECT * FROM (SELECT *, hash((SELECT v FROM (SELECT versions.* EXCLUDE (RPT_TS)) v))::VARCHAR AS content FROM versions)
    QUALIFY content IS DISTINCT FROM LAG(content) OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS))
SELECT * EXCLUDE (RPT_TS, content), RPT_TS AS valid_from,
       LEAD(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS) AS valid_to
FROM changed
"""


def person_version_history_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history of all persons and return it."""
    to = f"{new_run_folder(spark, 'person_history')}/persons"
    person_version_history(CrashTables(spark, folder).persons).write.parquet(to)
    return spark.read.parquet(to)


VEHICLE_COLUMNS = ("VIN", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID")


def charges_as_filed(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Every charge with its vehicle as last reported by the time the charge was filed.

    Versions and charges of a unit are put in order of time, and each charge takes the last
    version before it: one pass over sorted rows, however many there are of either.
    """
    keys = ["CRASH_ID", "UNIT_NBR"]
    own = ["PRSN_NBR", "CHARGE", "CITATION_NBR"]
    version = F.struct(F.col("RPT_TS").alias("vehicle_rpt_ts"), *VEHICLE_COLUMNS)
    versions = reported_versions(units, tuple(keys), list(VEHICLE_COLUMNS)).select(*keys, "RPT_TS", F.lit(False).alias("_charge"), version.alias("_version"))
    filed = charges.select(*keys, "RPT_TS", F.lit(True).alias("_charge"), *own)
    # A version reported at the very time of the charge counts: false sorts first.
    so_far = Window.partitionBy(*keys).orderBy("RPT_TS", "_charge").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = versions.unionByName(filed, allowMissingColumns=True).withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
    return known.where("_charge").select(*keys, *own, F.col("RPT_TS").alias("filed_ts"), "_version.*")


CHARGES_AS_FILED_SQL = """
WITH versions AS (
    SELECT CRASH_ID, UNIT_NBR, RPT_TS, MAX(VIN) AS VIN, MAX(VEH_MAKE_ID) AS VEH_MAKE_ID,
           MAX(VEH_BODY_STYL_ID) AS VEH_BODY_STYL_ID, MAX(VEH_DMAG_SCL_1_ID) AS VEH_DMAG_SCL_1_ID
    FROM crash_units GROUP BY CRASH_ID, UNIT_NBR, RPT_TS)
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, c.CITATION_NBR, c.RPT_TS AS filed_ts,
       v.RPT_TS AS vehicle_rpt_ts, v.VIN, v.VEH_MAKE_ID, v.VEH_BODY_STYL_ID, v.VEH_DMAG_SCL_1_ID
FROM crash_charges c ASOF LEFT JOIN versions v
  ON c.CRASH_ID = v.CRASH_ID AND c.UNIT_NBR = v.UNIT_NBR AND c.RPT_TS >= v.RPT_TS
"""


def charges_as_filed_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    tables = CrashTables(spark, folder)
    return charges_as_filed(tables.charges, tables.units)

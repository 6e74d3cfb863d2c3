"""Combinations of circumstances that are frequent in fatal crashes."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import KILLED, PLACEHOLDER_LABELS
from crashlens.sources.locations import new_run_folder
from crashlens.sources.tables import CrashTables

CONDITIONS = ("LGHT_COND_ID", "WTHR_COND_ID", "SURF_COND_ID")
VEHICLE_LABELS = {"VEH_BODY_STYL_ID": "VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID": "CONTRIB_FACTR", "CONTRIB_FACTR_2_ID": "CONTRIB_FACTR"}


def _named(name: str, column: str) -> Column:
    """``name=LABEL``, or NULL where the label is missing or a placeholder."""
    label = F.upper(F.trim(column))
    return F.when(~label.isin(*PLACEHOLDER_LABELS), F.concat(F.lit(f"{name}="), label))


def circumstances(records: DataFrame, units: DataFrame) -> DataFrame:
    """``CRASH_ID``, ``fatal`` and the distinct ``items`` known of every recorded crash and its vehicles."""
    limit = F.when(F.col("CRASH_SPEED_LIMIT") >= 1, F.concat(F.lit("CRASH_SPEED_LIMIT="), F.col("CRASH_SPEED_LIMIT").cast("string")))
    items = F.array(*[_named(name, column) for column, name in VEHICLE_LABELS.items()])
    vehicles = units.select("CRASH_ID", F.explode(items).alias("item")).where("item IS NOT NULL").distinct()
    vehicles = vehicles.groupBy("CRASH_ID").agg(F.collect_list("item").alias("_vehicles"))
    own = F.array_compact(F.array(limit, *[_named(c, c) for c in CONDITIONS]))
    everything = F.concat(own, F.coalesce("_vehicles", F.array().cast("array<string>")))
    fatal = F.coalesce(F.col("CRASH_SEV_ID") == KILLED, F.lit(False))
    return records.join(vehicles, "CRASH_ID", "left").select("CRASH_ID", fatal.alias("fatal"), everything.alias("items"))


def fatal_crash_patterns(records: DataFrame, units: DataFrame, share: float = 0.05, least: int = 3) -> DataFrame:
    """Sets of circumstances in at least ``share`` of the fatal crashes and at least ``least`` of them.

    Returns the ``circumstances`` joined by `` & ``, ``fatal_crashes`` and ``crashes`` with all of
    them, and ``lift``: how much more frequent the set is in fatal crashes than in all. Frequent sets
    are grown from the fatal crashes alone. All crashes are then reduced to what such sets can hold
    and counted per distinct combination, and a set meets only the combinations with its rarest item.
    """
    spark = records.sparkSession
    to = new_run_folder(spark, "crash_patterns")
    circumstances(records, units).write.parquet(f"{to}/crashes")
    crashes = spark.read.parquet(f"{to}/crashes")
    totals = crashes.agg(F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("fatal")).first()
    needed = max(least, -int(-share * totals.fatal // 1)) if totals.fatal else least
    # Slightly less than needed, so that rounding loses none; the filter is exact.
    grown = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(1, totals.fatal)), minConfidence=1.0)
    sets = grown.fit(crashes.where("fatal")).freqItemsets.where((F.col("freq") >= needed) & (F.col("freq") >= share * totals.fatal - 1e-9))
    sets.select(F.array_sort("items").alias("items"), "freq").write.parquet(f"{to}/sets")
    sets = spark.read.parquet(f"{to}/sets")

    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"))
    known = crashes.select("CRASH_ID", F.explode("items").alias("item")).join(single, "item")
    combinations = known.groupBy("CRASH_ID").agg(F.array_sort(F.collect_list("item")).alias("held")).groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    by_item = combinations.select("held", "n", F.explode("held").alias("item"))
    rarity = by_item.groupBy("item").agg(F.sum("n").alias("_n"))
    rarest = sets.select("items", "freq", F.explode("items").alias("item")).join(rarity, "item").groupBy("items", "freq").agg(F.min(F.struct("_n", "item")).alias("_rarest"))
    met = rarest.select("items", "freq", F.col("_rarest.item").alias("item")).join(by_item, "item").where(F.size(F.array_except("items", "held")) == 0)
    counted = met.groupBy("items", "freq").agg(F.sum("n").alias("crashes"))
    lift = (F.col("freq") / F.lit(totals.fatal)) / (F.col("crashes") / F.lit(totals.n))
    return counted.select(F.array_join("items", " & ").alias("circumstances"), F.col("freq").alias("fatal_crashes"), "crashes", lift.alias("lift"))


def fatal_crash_patterns_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return fatal_crash_patterns(spark.read.parquet(f"{folder}/crash_records.parquet"), CrashTables(spark, folder).units)

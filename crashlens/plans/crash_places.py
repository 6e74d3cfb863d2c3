"""Where and when crashes gather: hotspots, crashes that follow one another, and the nearest earlier ones.

Places are metres on a flat grid. Nearby crashes are found by the grid squares they lie in, so
a crash meets only those of its own and the surrounding squares. Crashes without a place are
left out.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.sources.locations import new_run_folder, work_root


def _located(records: DataFrame, *columns) -> DataFrame:
    found = records.where(F.col("EAST_M").isNotNull() & F.col("NORTH_M").isNotNull())
    return found.select("CRASH_ID", F.col("EAST_M").cast("long").alias("east"), F.col("NORTH_M").cast("long").alias("north"), *columns)


def _cell(column: str, side: int) -> Column:
    return F.floor(F.col(column) / side)


def _beside(rows: DataFrame, keys: list[str], steps: list[tuple[int, ...]]) -> DataFrame:
    """Each row once per step, with its ``keys`` moved by that step."""
    moved = [F.struct(*[(F.col(k) + s).alias(k) for k, s in zip(keys, step)]) for step in steps]
    return rows.withColumn("_to", F.explode(F.array(*moved))).drop(*keys).select("*", "_to.*").drop("_to")


def _squared_distance() -> Column:
    east, north = F.col("east") - F.col("_east"), F.col("north") - F.col("_north")
    return east * east + north * north


# Secondary crashes --------------------------------------------------------------------------

def _micros(column: str) -> Column:
    """Microseconds since 1970 as the clock shows them, whatever the session's time zone."""
    days = F.date_diff(F.to_date(column), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(column)) * 60 + F.minute(column)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), F.col(column)) * 1_000_000).cast("long")


def _reached(crashes: DataFrame, metres: int, side: int, slot: int) -> DataFrame:
    """Each crash once per square (``x``, ``y``) and ``slot`` of time that may hold one it followed."""
    span = lambda column: F.sequence(F.floor((F.col(column) - metres) / side), F.floor((F.col(column) + metres) / side))
    crashes = crashes.withColumn("x", F.explode(span("east"))).withColumn("y", F.explode(span("north")))
    return crashes.withColumn("slot", F.explode(F.sequence(_cell("_since", slot), F.floor((F.col("at") - 1) / slot))))


def secondary_crashes(records: DataFrame, minutes: int = 120, metres: int = 1600) -> DataFrame:
    """Crashes that happened soon after and close to another, each with the latest such crash before it.

    Of equally late ones the nearest counts, then the one of least id. Where a crash has an
    earlier one in its own small square, none before that one can be the latest, so busy places
    bring few pairs. Crashes meet in squares and spans of time wider than the limits, so that most
    lie in one or two of them and few copies are shuffled.
    """
    span, small = minutes * 60_000_000, max(1, int(metres / math.sqrt(2)))
    crashes = _located(records, _micros("CRASH_TS").alias("at"))
    earlier = Window.partitionBy(_cell("east", small), _cell("north", small), _cell("at", span)).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    later = crashes.withColumn("_since", F.coalesce(F.max("at").over(earlier), F.col("at") - span))
    side, slot = 3 * metres, 2 * span
    later = _reached(later, metres, side, slot)
    # Crashes at one place and time differ only by their ids.
    first = crashes.groupBy("at", "east", "north").agg(F.min("CRASH_ID").alias("_id"))
    first = first.select("*", _cell("east", side).alias("x"), _cell("north", side).alias("y"), _cell("at", slot).alias("slot"))
    first = first.withColumnsRenamed({"at": "_at", "east": "_east", "north": "_north"})
    pairs = later.join(first, ["x", "y", "slot"]).withColumn("_apart", _squared_distance())
    pairs = pairs.where((F.col("_at") < F.col("at")) & (F.col("_at") >= F.col("_since")) & (F.col("_apart") <= metres**2))
    best = pairs.groupBy("CRASH_ID", "at").agg(F.max(F.struct("_at", (-F.col("_apart")).alias("near"), (-F.col("_id")).alias("id"))).alias("_best"))
    return best.select(
        "CRASH_ID",
        (-F.col("_best.id")).alias("primary_crash_id"),
        ((F.col("at") - F.col("_best._at")) / 60_000_000).alias("minutes_after"),
        F.sqrt(-F.col("_best.near")).alias("distance_m"),
    )


SECONDARY_CRASHES_SQL = """
SELECT b.CRASH_ID, a.CRASH_ID AS primary_crash_id,
       epoch_us(b.CRASH_TS - a.CRASH_TS) / 60000000 AS minutes_after,
       sqrt((b.EAST_M - a.EAST_M) ** 2 + (b.NORTH_M - a.NORTH_M) ** 2) AS distance_m
FROM crash_records a JOIN crash_records b
  ON b.CRASH_TS > a.CRASH_TS AND b.CRASH_TS <= a.CRASH_TS + INTERVAL 120 MINUTE
 AND (b.EAST_M - a.EAST_M) ** 2 + (b.NORTH_M - a.NORTH_M) ** 2 <= 1600 ** 2
QUALIFY ROW_NUMBER() OVER (PARTITION BY b.CRASH_ID ORDER BY a.CRASH_TS DESC, distance_m, a.CRASH_ID) = 1
"""


def secondary_crashes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return secondary_crashes(spark.read.parquet(f"{folder}/crash_records.parquet"))


# Hotspots -----------------------------------------------------------------------------------

def crash_hotspots(records: DataFrame, metres: int = 100, least: int = 10) -> DataFrame:
    """Clusters of dense crashes: those with at least ``least`` crashes, themselves included, within ``metres``.

    Dense crashes within ``metres`` of each other share a hotspot, through chains of any length.
    Squares are so small that all their crashes are within reach of each other: a square with
    enough crashes is dense as a whole, and all dense crashes of a square share a hotspot.
    Crashes at one point are counted first, so a square holds a bounded number of points.
    """
    work_root(records.sparkSession)
    side = max(1, int(metres / math.sqrt(2)))
    reach = range(-(metres // side) - 1, metres // side + 2)
    crashes = _located(records, F.coalesce(F.col("CRASH_SEV_ID") == "KILLED", F.lit(False)).cast("long").alias("fatal"))
    points = crashes.groupBy("east", "north").agg(F.count(F.lit(1)).alias("n"), F.sum("fatal").alias("fatal"), F.min("CRASH_ID").alias("first"))
    points = points.select("*", _cell("east", side).alias("x"), _cell("north", side).alias("y")).checkpoint()
    filled = points.withColumn("_in_cell", F.sum("n").over(Window.partitionBy("x", "y")))

    others = points.select("x", "y", F.col("east").alias("_east"), F.col("north").alias("_north"), F.col("n").alias("_n"))
    sparse = _beside(filled.where(F.col("_in_cell") < least).select("east", "north", "x", "y"), ["x", "y"], list(product(reach, reach)))
    sparse = sparse.join(others, ["x", "y"]).where(_squared_distance() <= metres**2)
    sparse = sparse.groupBy("east", "north").agg(F.sum("_n").alias("_near")).where(F.col("_near") >= least)
    dense = filled.where(F.col("_in_cell") >= least).drop("_in_cell").unionByName(points.join(sparse.drop("_near"), ["east", "north"])).checkpoint()

    # The closest points of two squares are among the outermost of their rows and columns.
    rows = dense.groupBy("x", "y", "north").agg(F.min("east").alias("_low"), F.max("east").alias("_high"))
    columns = dense.groupBy("x", "y", "east").agg(F.min("north").alias("_low"), F.max("north").alias("_high"))
    ends = F.explode(F.array("_low", "_high"))
    outline = rows.select("x", "y", ends.alias("east"), "north").unionByName(columns.select("x", "y", "east", ends.alias("north"))).distinct()
    outline = outline.withColumn("a", F.shiftleft("x", 32) + F.col("y"))
    facing = outline.select("x", "y", F.col("east").alias("_east"), F.col("north").alias("_north"), F.col("a").alias("b"))
    steps = [step for step in product(reach, reach) if step > (0, 0)]
    links = _beside(outline, ["x", "y"], steps).join(facing, ["x", "y"]).where(_squared_distance() <= metres**2).select("a", "b").distinct()

    placed = dense.withColumn("id", F.shiftleft("x", 32) + F.col("y")).join(connected_components(links), "id", "left")
    return placed.groupBy(F.coalesce("component", "id").alias("_spot")).agg(
        F.min("first").alias("hotspot_id"),
        F.sum("n").alias("crash_count"),
        F.sum("fatal").alias("fatal_crashes"),
        (F.sum(F.col("east") * F.col("n")) / F.sum("n")).alias("center_east_m"),
        (F.sum(F.col("north") * F.col("n")) / F.sum("n")).alias("center_north_m"),
    ).drop("_spot")


CRASH_HOTSPOTS_SQL = """
WITH RECURSIVE near AS (
    SELECT a.CRASH_ID AS a, b.CRASH_ID AS b FROM crash_records a JOIN crash_records b
      ON (b.EAST_M - a.EAST_M) ** 2 + (b.NORTH_M - a.NORTH_M) ** 2 <= 100 ** 2),
dense AS (SELECT a AS id FROM near GROUP BY a HAVING COUNT(*) >= 10),
links AS (SELECT a, b FROM near WHERE a IN (FROM dense) AND b IN (FROM dense)),
reached AS (
    SELECT id, id AS low FROM dense
    UNION SELECT l.b, r.low FROM reached r JOIN links l ON l.a = r.id WHERE r.low < l.b),
spots AS (SELECT id, MIN(low) AS hotspot_id FROM reached GROUP BY id)
SELECT hotspot_id, COUNT(*) AS crash_count, COUNT(*) FILTER (CRASH_SEV_ID = 'KILLED') AS fatal_crashes,
       AVG(EAST_M) AS center_east_m, AVG(NORTH_M) AS center_north_m
FROM spots JOIN crash_records ON CRASH_ID = id GROUP BY hotspot_id
"""


def crash_hotspots_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return crash_hotspots(spark.read.parquet(f"{folder}/crash_records.parquet"))


# Nearest earlier crashes --------------------------------------------------------------------

def nearest_earlier_crashes(records: DataFrame, places: int = 5, metres: int = 2000) -> DataFrame:
    """The ``places`` nearest crashes before each fatal one, whatever their distance.

    Among equally near ones the latest comes first, then the one of least id. A fatal crash first
    looks at the crashes of its own and the surrounding grid squares. If fewer than ``places``
    earlier ones lie within a square's side, it looks again with squares three times as wide, so
    that only crashes with few earlier ones around them ever meet many others.
    """
    spark = records.sparkSession
    to = new_run_folder(spark, "nearest_crashes")
    fatal = F.coalesce(F.col("CRASH_SEV_ID") == "KILLED", F.lit(False)).alias("fatal")
    _located(records.where(F.col("CRASH_TS").isNotNull()), F.col("CRASH_TS").alias("at"), fatal).write.parquet(f"{to}/crashes")
    crashes = spark.read.parquet(f"{to}/crashes")
    extent = crashes.agg(F.max("east") - F.min("east"), F.max("north") - F.min("north")).first()
    others = crashes.select(F.col("CRASH_ID").alias("_id"), F.col("at").alias("_at"), F.col("east").alias("_east"), F.col("north").alias("_north"))
    nearest_first = Window.partitionBy("CRASH_ID").orderBy("_apart", F.desc("_at"), "_id")
    waiting, found, steps = crashes.where("fatal").drop("fatal"), [], list(product((-1, 0, 1), repeat=2))
    for i in count():
        side = metres * 3**i
        last = side > math.hypot(*(x or 0 for x in extent))
        around = _beside(waiting.select("*", _cell("east", side).alias("x"), _cell("north", side).alias("y")), ["x", "y"], steps)
        pairs = around.join(others.select("*", _cell("_east", side).alias("x"), _cell("_north", side).alias("y")), ["x", "y"])
        pairs = pairs.withColumn("_apart", _squared_distance()).where((F.col("_at") < F.col("at")) & (F.col("_apart") <= side**2))
        ranked = pairs.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= places)
        ranked.select("CRASH_ID", "place", F.col("_id").alias("earlier_crash_id"), F.sqrt("_apart").alias("distance_m")).write.parquet(f"{to}/{i}")
        ranked = spark.read.parquet(f"{to}/{i}")
        if last:
            return reduce(DataFrame.unionByName, found, ranked)
        done = ranked.where(F.col("place") == places).select("CRASH_ID")
        found.append(ranked.join(done, "CRASH_ID", "left_semi"))
        waiting.join(done, "CRASH_ID", "left_anti").write.parquet(f"{to}/waiting-{i}")
        waiting = spark.read.parquet(f"{to}/waiting-{i}")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, found)


NEAREST_EARLIER_CRASHES_SQL = """
SELECT a.CRASH_ID,
       ROW_NUMBER() OVER (
           PARTITION BY a.CRASH_ID
           ORDER BY (a.EAST_M - b.EAST_M) ** 2 + (a.NORTH_M - b.NORTH_M) ** 2, b.CRASH_TS DESC, b.CRASH_ID) AS place,
       b.CRASH_ID AS earlier_crash_id, sqrt((a.EAST_M - b.EAST_M) ** 2 + (a.NORTH_M - b.NORTH_M) ** 2) AS distance_m
FROM crash_records a JOIN crash_records b ON b.CRASH_TS < a.CRASH_TS
WHERE a.CRASH_SEV_ID = 'KILLED' AND a.EAST_M + a.NORTH_M IS NOT NULL AND b.EAST_M + b.NORTH_M IS NOT NULL
QUALIFY place <= 5
"""


def nearest_earlier_crashes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_earlier_crashes(spark.read.parquet(f"{folder}/crash_records.parquet"))

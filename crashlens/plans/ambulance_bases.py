"""Where to station ambulances so that the way to injured people is short on average."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.locations import new_run_folder

INJURED = ("POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY", "KILLED")
# Crashes are summed up in grid squares; a square's side is at most this share of the way to the nearest base.
DETAIL = 0.2
# A base moves if that shortens all ways together by more than this share.
WORTHWHILE = 0.0005


def _distances(places: np.ndarray, bases: np.ndarray) -> np.ndarray:
    return np.hypot(places[:, None, 0] - bases[None, :, 0], places[:, None, 1] - bases[None, :, 1])


def _gains(candidates: np.ndarray, places: np.ndarray, crashes: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """How much shorter all ways get for each candidate (row) that takes the place of each base (column)."""
    ways = _distances(places, bases)
    nearest = ways.argmin(axis=1)
    first = ways.min(axis=1)
    ways[np.arange(len(places)), nearest] = np.inf
    second = ways.min(axis=1)
    order = np.argsort(nearest, kind="stable")
    places, crashes, first, second = places[order], crashes[order], first[order], second[order]
    served, starts = np.unique(nearest[order], return_index=True)
    gains = np.zeros((len(candidates), len(bases)))
    for low in range(0, len(candidates), 64):
        some = slice(low, low + 64)
        way = _distances(candidates[some], places)
        kept = np.minimum(way, first)
        lost = (np.minimum(way, second) - kept) * crashes
        gains[some] = ((first - kept) @ crashes)[:, None]
        gains[some, served] -= np.add.reduceat(lost, starts, axis=1)
    return gains


def _improved(bases: np.ndarray, candidates: np.ndarray, places: np.ndarray, crashes: np.ndarray, number: int) -> np.ndarray:
    """Add bases up to ``number``, then move single ones while that is worthwhile."""
    if not len(bases):
        bases = candidates[[crashes.argmax()]]
    while len(bases) < number:
        nearest = _distances(places, bases).min(axis=1)
        saved = np.concatenate([np.maximum(nearest - _distances(candidates[i : i + 64], places), 0) @ crashes for i in range(0, len(candidates), 64)])
        saved[(_distances(candidates, bases) == 0).any(axis=1)] = -1
        if saved.max() < 0:
            return bases
        bases = np.vstack([bases, candidates[saved.argmax()]])
    while True:
        # One look at all candidates brings the best ones; these are tried until none of them helps.
        promising = candidates[np.argsort(-_gains(candidates, places, crashes, bases).max(axis=1))[:200]]
        moved = False
        while True:
            total = _distances(places, bases).min(axis=1) @ crashes
            gains = _gains(promising, places, crashes, bases)
            gains[(_distances(promising, bases) == 0).any(axis=1)] = 0
            best, base = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best, base] <= WORTHWHILE * total:
                break
            bases, moved = bases.copy(), True
            bases[base] = promising[best]
        if not moved:
            return bases


def _squared_way(east: float, north: float) -> Column:
    return (F.col("east") - int(east)) * (F.col("east") - int(east)) + (F.col("north") - int(north)) * (F.col("north") - int(north))


def ambulance_bases(records: DataFrame, number: int = 20, rounds: int = 12) -> DataFrame:
    """``number`` bases at places of crashes with injured people, with the crashes each serves and their mean distance.

    Crashes are summed up in grid squares, each with its centre of gravity, number and one real place. The squares are
    small near a base and grow with the distance, so they are some ten thousand at most, however many crashes there are.
    Bases move between the squares' real places while that shortens the ways. Then the squares are drawn anew
    around the new bases, until no move is worthwhile. The last count is over all crashes.
    """
    spark = records.sparkSession
    to = new_run_folder(spark, "ambulance_bases")
    served = records.where(F.col("CRASH_SEV_ID").isin(*INJURED) & F.col("EAST_M").isNotNull() & F.col("NORTH_M").isNotNull())
    points = served.groupBy(F.col("EAST_M").cast("long").alias("east"), F.col("NORTH_M").cast("long").alias("north"))
    points.agg(F.count(F.lit(1)).alias("crashes"), F.min("CRASH_ID").alias("first")).write.parquet(to)
    points = spark.read.parquet(to)

    few = points.limit(number + 1).select("east", "north").collect()
    bases = np.array(few, float).reshape(-1, 2)
    if len(few) > number:
        extent = points.agg(F.greatest(F.max("east") - F.min("east"), F.max("north") - F.min("north"))).first()[0]
        bases, side = np.empty((0, 2)), F.lit(max(1, extent // 64))
        for _ in range(rounds):
            cells = points.withColumn("_side", side).groupBy("_side", F.floor(F.col("east") / F.col("_side")), F.floor(F.col("north") / F.col("_side")))
            weight = F.sum("crashes")
            cells = cells.agg(
                (F.sum(F.col("east") * F.col("crashes")) / weight).alias("x"),
                (F.sum(F.col("north") * F.col("crashes")) / weight).alias("y"),
                weight.cast("double").alias("crashes"),
                F.max(F.struct("crashes", "east", "north")).alias("place"),
            ).select("x", "y", "crashes", F.col("place.east").cast("double").alias("east"), F.col("place.north").cast("double").alias("north"))
            x, y, crashes, east, north = cells.toPandas().to_numpy().T
            places = np.column_stack([x, y])
            before, bases = bases, _improved(bases, np.column_stack([east, north]), places, crashes, number)
            if len(bases) == number and np.array_equal(before, bases):
                break
            mean = _distances(places, bases).min(axis=1) @ crashes / crashes.sum()
            way = F.sqrt(F.least(*[_squared_way(*b) for b in bases], F.lit(1 << 62)))
            side = F.greatest(F.lit(1), F.pow(2, F.floor(F.log2(DETAIL * F.greatest(way, F.lit(max(mean, 1.0) * DETAIL)))))).cast("long")

    chosen = spark.createDataFrame([(int(e), int(n)) for e, n in bases], "east long, north long")
    sites = points.join(F.broadcast(chosen), ["east", "north"]).select("first", "east", "north").collect()
    if not sites:
        return points.select(F.col("first").alias("base_id"), F.col("east").cast("int").alias("east_m"), F.col("north").cast("int").alias("north_m"), "crashes", F.lit(0.0).alias("mean_distance_m"))
    options = [F.struct(_squared_way(s.east, s.north).alias("way"), F.lit(s["first"]).alias("base_id"), F.lit(s.east).cast("int").alias("east_m"), F.lit(s.north).cast("int").alias("north_m")) for s in sites]
    assigned = points.select("crashes", F.array_min(F.array(*options)).alias("base")).select("crashes", "base.*")
    mean = F.sum(F.sqrt("way") * F.col("crashes")) / F.sum("crashes")
    return assigned.groupBy("base_id", "east_m", "north_m").agg(F.sum("crashes").alias("crashes"), mean.alias("mean_distance_m"))


def ambulance_bases_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return ambulance_bases(spark.read.parquet(f"{folder}/crash_records.parquet"))

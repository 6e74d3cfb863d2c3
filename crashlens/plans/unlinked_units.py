"""Find the crash that unlinked unit records belong to, from the vehicle and the circumstances alone.

Unit records that the source could not link to a crash are compared with the linked ones. Only
records that share the VIN, or one of a few combinations of labels within some months, are
compared. For each column, how often records of different units agree by chance follows from how
common its values are. How often records of one unit agree, in spite of corrections, is learned from
the compared pairs without knowing any true link, by expectation maximisation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.sources.locations import new_run_folder

LABELS = (
    "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL", "VEH_LIC_STATE_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
    "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT", "DEATH_CNT",
)
# Each leaves out columns that another holds, so a few corrected labels do not hide a record.
COMBINATIONS = (
    ("VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID", "CONTRIB_FACTR_1_ID", "FIN_RESP_TYPE_ID"),
    ("VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_DMAG_SCL_1_ID", "CONTRIB_FACTR_1_ID"),
    ("VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_2_ID", "FIN_RESP_TYPE_ID", "TOT_INJRY_CNT"),
)


def coded(rows: DataFrame, key: str) -> DataFrame:
    """The distinct records of ``key`` in few bytes: a hash of the VIN, and of every label, two to a number.

    Every record is shuffled once per search key, so its width decides what the search costs.
    """
    code = lambda i: F.hash(LABELS[i]).cast("long").bitwiseAND(0xFFFFFFFF)
    pairs = [F.shiftleft(code(i), 32).bitwiseOR(code(i + 1) if i + 1 < len(LABELS) else F.lit(0)).alias(f"labels_{i // 2}") for i in range(0, len(LABELS), 2)]
    return rows.select(key, F.when(F.col("VIN").isNotNull(), F.xxhash64("VIN")).alias("vin"), "RPT_TS", *pairs).distinct()


def label(name: str, record: str = "") -> Column:
    """The code of a label in a record from :func:`coded`."""
    i = LABELS.index(name)
    both = F.col(f"{record}labels_{i // 2}")
    return both.bitwiseAND(0xFFFFFFFF) if i % 2 else F.shiftrightunsigned(both, 32)


def search_keys(rows: DataFrame, days: int, around: int) -> DataFrame:
    """Every coded row once per ``key`` under which it is looked for, in ``around`` periods before and after its own.

    ``way`` tells which key it is: 0 for the VIN, then the combinations, from 1.
    """
    keys = [F.struct(F.when(F.col("vin").isNotNull(), F.xxhash64(F.lit(-1), "vin")).alias("key"), F.lit(0).alias("way"), F.lit(0).alias("step"))]
    for i, columns in enumerate(COMBINATIONS):
        codes = [label(c) for c in columns]
        keys += [F.struct(F.xxhash64(F.lit(i), F.col("at") + step, *codes).alias("key"), F.lit(i + 1).alias("way"), F.lit(step).alias("step")) for step in range(-around, around + 1)]
    return rows.withColumn("at", period("RPT_TS", days)).drop("RPT_TS").select("*", F.inline(F.array(*keys))).where("key IS NOT NULL")


def period(ts: str, days: int) -> Column:
    return F.floor(F.date_diff(F.to_date(ts), F.lit("2000-01-01").cast("date")) / days)


def agreement() -> Column:
    """A bit per way in which the records ``a`` and ``b`` agree: VIN, no VIN on either, time of report, and every label."""
    near = F.abs(F.col("a.at") - F.col("b.at")) <= 1
    same = [F.col("a.vin") == F.col("b.vin"), F.col("a.vin").isNull() & F.col("b.vin").isNull(), near, *(label(c, "a.") == label(c, "b.") for c in LABELS)]
    return reduce(lambda x, y: x.bitwiseOR(y), [F.when(s, 1 << i).otherwise(0) for i, s in enumerate(same)])


def way_bit(way: Column | int, step: Column | int) -> Column:
    """The bit of a search key among those of its record."""
    return F.call_function("shiftleft", F.lit(1), (F.lit(way) * 3 + F.lit(step) + 1).cast("int"))


def met_before() -> Column:
    """Whether the records ``a`` and ``b`` also share a key of an earlier way, and are compared there."""
    found = (F.col("pattern").bitwiseAND(1) != 0) & (F.col("searched").bitwiseAND(way_bit(0, 0)) != 0) & (F.col("way") > 0)
    for i, columns in enumerate(COMBINATIONS[:-1]):
        bits = sum(1 << (3 + LABELS.index(c)) for c in columns)
        found |= (F.col("way") > i + 1) & (F.col("pattern").bitwiseAND(bits) == bits) & (F.col("searched").bitwiseAND(way_bit(i + 1, F.col("step"))) != 0)
    return found


def chance_agreement(linked: DataFrame, days: int) -> np.ndarray:
    """For each bit of :func:`agreement`, the share of pairs of linked records that have it."""
    n = max(2, linked.count())
    values = [F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(("VIN", *LABELS))]
    counts = linked.select(F.inline(F.array(*values))).groupBy("i", "value").count()
    squares = F.sum((F.col("count") / n) ** 2)
    found = {(r.i, r.missing): r.share for r in counts.groupBy("i", F.col("value").isNull().alias("missing")).agg(squares.alias("share")).collect()}
    both = lambda i: found.get((i, False), 0.0) + found.get((i, True), 0.0)
    reports = {r.at: r["count"] / n for r in linked.groupBy(period("RPT_TS", days).alias("at")).count().where("at IS NOT NULL").collect()}
    near = sum(share * reports.get(at + step, 0.0) for at, share in reports.items() for step in (-1, 0, 1))
    return np.clip([found.get((0, False), 0.0), found.get((0, True), 0.0), near, *(both(i + 1) for i in range(len(LABELS)))], 1 / n**2, 1 - 1e-6)


def log_odds(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, linked: int, rounds: int = 50) -> np.ndarray:
    """For each pattern of agreement, the log odds that a pair with it is of one unit.

    Before the comparison, each of the ``linked`` records is equally likely to be the one sought.
    """
    bits = (patterns[:, None] >> np.arange(len(chance))) & 1
    # A column per outcome: the VIN has three, every other comparison two.
    outcomes = np.hstack([bits, 1 - bits[:, :1] - bits[:, 1:2], 1 - bits[:, 2:]])
    apart = np.concatenate([chance, [1 - chance[0] - chance[1]], 1 - chance[2:]])
    one = np.concatenate([[0.8, 0.1], np.full(len(chance) - 2, 0.9), [0.1], np.full(len(chance) - 2, 0.1)])
    for _ in range(rounds):
        odds = outcomes @ np.log(one / apart) - np.log(linked)
        right = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        one = (right @ outcomes + 0.5) / (right.sum() + 1.5)
    return odds


def compared_pairs(unlinked: DataFrame, linked: DataFrame, key: str, common: int, days: int) -> DataFrame:
    """``key``, ``CRASH_ID`` and ``pattern`` of agreement of every two records that share a search key, each pair once."""
    sought = search_keys(coded(unlinked, key), days, 1)
    known = search_keys(coded(linked, "CRASH_ID"), days, 0).drop("way", "step")
    telling = known.select("key").join(sought.select("key").distinct(), "key", "left_semi").groupBy("key").count().where(F.col("count") <= common)
    sought = sought.join(telling.select("key"), "key")
    # Records that share several keys are compared under the first, so no pair has to be shuffled.
    record = [c for c in sought.columns if c not in ("key", "way", "step")]
    ways = F.collect_list(F.struct("key", "way", "step"))
    sought = sought.groupBy(*record).agg(F.bit_or(way_bit(F.col("way"), F.col("step"))).alias("searched"), ways.alias("_ways")).select(*record, "searched", F.inline("_ways"))
    pairs = known.alias("b").join(sought.alias("a").hint("shuffle_hash"), F.col("a.key") == F.col("b.key"))
    pairs = pairs.select(F.col(f"a.{key}").alias(key), "b.CRASH_ID", agreement().alias("pattern"), "way", "step", "searched")
    return pairs.where(~met_before()).select(key, "CRASH_ID", "pattern")


def link_units(unlinked: DataFrame, linked: DataFrame, key: str = "unit", likely: float = 0.5, days: int = 60, common: int = 1000) -> DataFrame:
    """The most probable crash of every unlinked unit.

    ``unlinked`` has the columns of the units table, except that ``key`` stands for its crash and unit
    number; ``linked`` has them with ``CRASH_ID``. Returns ``key``, ``linked_crash_id`` (NULL if no crash
    reaches the probability ``likely``) and ``link_probability``. A VIN or combination of labels that
    more than ``common`` linked records share, such as those of pedestrians, tells too little to
    search by; a unit with no other has no link.
    """
    spark = unlinked.sparkSession
    to = new_run_folder(spark, "unlinked_units")
    compared_pairs(unlinked, linked, key, common, days).write.parquet(to)
    pairs = spark.read.parquet(to)

    units = unlinked.select(key).distinct()
    seen = pairs.groupBy("pattern").count().collect()  # at most two to the number of comparisons
    if not seen:
        return units.select(key, F.lit(None).cast("long").alias("linked_crash_id"), F.lit(None).cast("double").alias("link_probability"))
    patterns = np.array([r.pattern for r in seen], np.int64)
    odds = log_odds(patterns, np.array([r["count"] for r in seen], float), chance_agreement(linked, days), max(2, linked.count()))
    scores = spark.createDataFrame(list(zip(patterns.tolist(), np.exp(np.clip(odds, -500, 500)).tolist())), "pattern int, odds double")
    # All the pairs left out here together change no probability by more than a hundred-millionth.
    scored = pairs.join(F.broadcast(scores.where(F.col("odds") > 1e-8 / (common * (1 + 3 * len(COMBINATIONS))))), "pattern")
    crashes = scored.groupBy(key, "CRASH_ID").agg(F.max("odds").alias("odds"))
    best = crashes.groupBy(key).agg(F.max(F.struct("odds", (-F.col("CRASH_ID")).alias("id"))).alias("best"), F.sum("odds").alias("all"))
    probability = F.col("best.odds") / (1 + F.col("all"))
    likely_ones = best.select(key, (-F.col("best.id")).alias("linked_crash_id"), probability.alias("link_probability")).where(F.col("link_probability") >= likely)
    return units.join(likely_ones, key, "left")

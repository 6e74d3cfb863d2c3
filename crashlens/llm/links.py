"""From links between items to groups: connected components, and links among items that share a key.

Nothing here collects items, links or groups to one place; intermediate tables are
checkpointed in the session's shared folder, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.sources.locations import new_run_folder


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept as Parquet in the session's shared folder."""
    to = new_run_folder(rows.sparkSession, "intermediate")
    rows.write.parquet(to)
    return rows.sparkSession.read.schema(rows.schema).parquet(to)


def linked_components(
    members: DataFrame,
    load: Callable[[DataFrame], DataFrame],
    verify: Callable[[DataFrame], DataFrame],
    candidates: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Components of the items (``id``) that share a ``key`` and that ``verify`` confirms as similar.

    ``load`` takes the ids that share a key and returns their ``text``. ``verify`` takes
    candidate pairs (``a`` < ``b``) with both texts (``_left``, ``_right``) and returns those
    that are links. First every item is compared with the central item of each of its keys: the one that shares keys
    with most others, as the original of a family of near copies does. That joins a family
    with a number of pairs in proportion to its size. Only keys whose items then still belong
    to different components can hide further links; ``candidates`` names the pairs to compare
    from those keys' rows (``key``, ``id``, ``component``) and the texts. No link between components is lost.
    """
    by_key = Window.partitionBy("key")
    shared = members.select("key", "id", F.count(F.lit(1)).over(by_key).alias("_n"))
    shared = stored(shared.where("_n > 1").groupBy("key", "id").agg(F.max("_n").alias("_n")))
    weight = shared.groupBy("id").agg(F.sum("_n").alias("_weight"))
    centres = shared.join(weight, "id").groupBy("key").agg(F.max(F.struct("_weight", "id")).alias("_centre"), F.count(F.lit(1)).alias("_items"))
    centres = stored(centres.where("_items > 1").select("key", F.col("_centre.id").alias("_centre"), "_items"))
    texts = stored(load(shared.join(centres.select("key"), "key").select("id").distinct()))

    def links(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("_left"))
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("_right"))
        return verify(pairs.join(left, "a").join(right, "b").select("a", "b", "_left", "_right")).checkpoint()

    starred = shared.join(centres, "key").where("id != _centre")
    first = links(starred.select(F.least("id", "_centre").alias("a"), F.greatest("id", "_centre").alias("b")).distinct())
    groups = connected_components(first)

    placed = shared.join(centres.where("_items > 2").select("key"), "key").join(groups, "id", "left")
    placed = placed.select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low != _high")
    left = stored(placed.join(mixed.select("key"), "key"))
    if left.isEmpty():
        return groups
    more = links(candidates(left, texts))
    return groups if more.isEmpty() else connected_components(first.union(more))

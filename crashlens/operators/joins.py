"""Joins on the crash key, and counting their results without building them.

The extracts have no crash table and are never deduplicated, so a join on ``CRASH_ID``
is many-to-many: a crash with *p* person rows and *u* unit rows yields *p × u* pairs. The
placeholder crash that collects unlinked records makes this quadratic in the data size.

:func:`pair_counts` gives the number of such pairs (per label) without forming them:
each side is first counted per key and label, which Spark does with a partial aggregate
in every task before the shuffle, and only those counts are joined and multiplied. A hot
crash key thus shrinks to one row per label on each side before any exchange, and the
join output is bounded by the number of (crash, label) combinations, not by the product of
row counts. Join strategy is left to Spark's adaptive execution, which broadcasts a side
only after measuring it below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.aggregates import checked_bigint
from crashlens.operators.ranking import top_k, top_k_by_count


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def join_inner(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join on shared column(s), each emitted once; NULL keys never match."""
    return left.join(right, on=_names(key), how="inner")


def join_three_way(a: DataFrame, b: DataFrame, c: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Chained inner joins of three tables on the same key: *a × b × c* rows per key."""
    return join_inner(join_inner(a, b, key), c, key)


def distinct_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value of ``df``; partial aggregation collapses hot keys per task."""
    keys = _names(key)
    return df.select(*keys).distinct()


def rows_with_match(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` having at least one row of ``other`` with equal key (left semi-join).

    ``other`` is reduced to its distinct keys first, so a hot key on that side arrives
    at the join as one row. Callers reduce ``df`` to counts per key and label first where
    a hot key may hold many of its rows.
    """
    keys = _names(key)
    return df.join(distinct_keys(other, keys), on=keys, how="left_semi")


def rows_without_match(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` having no row of ``other`` with equal key (left anti-join); ``other``
    is reduced to distinct keys first, as in :func:`rows_with_match`."""
    keys = _names(key)
    return df.join(distinct_keys(other, keys), on=keys, how="left_anti")


def join_per_key_split_hot(
    rows: DataFrame, per_key: DataFrame, key: str | Sequence[str], weight: str, hot_keys: int = 1000
) -> DataFrame:
    """Inner join of ``rows`` to ``per_key`` (one row per key), splitting off hot keys.

    Rows whose key is among the ``hot_keys`` keys with the largest ``weight`` (a row count
    carried by ``per_key``) meet their partner through a broadcast of those at most
    ``hot_keys`` rows, so they are never shuffled; all other rows take an ordinary shuffle
    join. A key holding a third of all rows thus never lands in a single task. Use it where
    ``rows`` cannot be reduced per key before the join.
    """
    keys = _names(key)
    hot = top_k(per_key, keys, weight, hot_keys)
    hot_rows = rows.join(F.broadcast(hot), on=keys, how="inner")
    cold_rows = rows.join(F.broadcast(hot.select(*keys)), on=keys, how="left_anti").join(per_key, on=keys, how="inner")
    return hot_rows.unionByName(cold_rows)


def filter_top_n_members(
    df: DataFrame, column: str, n: int, ranked_over: DataFrame | None = None
) -> DataFrame:
    """Rows whose ``column`` value is among the ``n`` most frequent values.

    Frequencies are taken over ``ranked_over`` (default ``df``). A NULL group can take a
    place in the ranking but matches no row, because membership is tested by equality.
    The member list holds at most ``n`` rows, so broadcasting it is safe at any scale.
    """
    members = top_k_by_count(ranked_over if ranked_over is not None else df, column, n).select(
        F.col(column).alias("_member")
    )
    return df.join(F.broadcast(members), on=F.col(column) == F.col("_member"), how="left_semi")


def keyed_counts(df: DataFrame, key: str | Sequence[str], labels: str | Sequence[str] = (), name: str = "n") -> DataFrame:
    """Rows per key and labels; the building block of :func:`pair_counts`."""
    return df.groupBy(*_names(key), *_names(labels)).agg(F.count(F.lit(1)).alias(name))


def pair_counts(
    sides: Sequence[tuple[DataFrame, str | Sequence[str]]],
    key: str | Sequence[str] = "CRASH_ID",
    name: str = "pairs",
    keys_name: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Size of the inner join of all ``sides`` on ``key``, grouped by the sides' labels.

    ``sides`` is a list of ``(df, labels)``; the result has one row per combination of
    labels that the join would produce, with ``name`` holding how many joined rows carry
    it. This equals ``join(...).groupBy(labels).count()`` over the plain join but costs
    only the per-key counts. Label columns must be distinct across sides. With no labels
    at all the result is one row, 0 when the join would be empty. With ``keys_name`` the
    result also counts the distinct keys behind each combination. ``exact`` keeps ``name`` a
    ``decimal(38,0)``, for rankings that only compare the counts and never return them.
    """
    if len(sides) < 2:
        raise ValueError("pair_counts needs at least two sides")
    keys = _names(key)
    counted = []
    labels: list[str] = []
    for i, (df, side_labels) in enumerate(sides):
        lbl = _names(side_labels)
        labels.extend(lbl)
        counted.append(keyed_counts(df, keys, lbl, name=f"_n{i}"))
    if len(set(labels)) != len(labels):
        raise ValueError("label columns must differ between sides")
    joined = reduce(lambda a, b: a.join(b, on=keys, how="inner"), counted)
    # Products and their sum are taken in DECIMAL(38,0) and checked before the cast to
    # bigint: a hot key makes the count grow with the square of its rows, and a count
    # beyond the bigint range then fails the query rather than wrapping around.
    product = reduce(lambda a, b: a * b, [F.col(f"_n{i}").cast("decimal(38,0)") for i in range(len(sides))])
    extra = [F.count(F.lit(1)).alias(keys_name)] if keys_name else []
    if labels:
        out = joined.groupBy(*labels).agg(F.sum(product).alias(name), *extra)
    else:
        out = joined.agg(F.coalesce(F.sum(product), F.lit(0)).alias(name), *extra)
    return out if exact else out.withColumn(name, checked_bigint(F.col(name), name))

"""Grouped and global aggregates.

Every aggregate here is decomposable, so Spark computes a partial aggregate in each task
before the shuffle: a key holding a third of all rows is reduced to one row per task
before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import col


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Row count as a one-row table; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_multi_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per combination of keys."""
    return group_count(df, keys, name)


def group_sum(df: DataFrame, key: str | Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """One or several sums per key, ``{output: input}``.

    Sums skip NULL and are NULL for a group without any non-NULL value. Integer sums are
    returned as bigint.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.sum(F.col(src)).cast("long").alias(out) for out, src in sums.items()])


def group_having(df: DataFrame, key: str | Sequence[str], aggregate: Column, name: str, threshold) -> DataFrame:
    """Groups whose aggregate is strictly above ``threshold``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(aggregate.alias(name)).where(F.col(name) > F.lit(threshold))


def count_distinct(df: DataFrame, column: str | Column, name: str = "distinct_count") -> DataFrame:
    """Exact number of distinct non-NULL values, as a one-row table."""
    return df.agg(F.count_distinct(col(column)).alias(name))


def sum_or_null(c: str | Column) -> Column:
    """Sum skipping NULLs, as bigint; NULL when no value is present."""
    return F.sum(col(c)).cast("long")


def count_where(predicate: Column) -> Column:
    """Number of rows for which ``predicate`` is true."""
    return F.count(F.when(predicate, F.lit(1)))


LONG_MAX = 2**63 - 1


def checked_bigint(c: Column, what: str) -> Column:
    """``c`` (an exact decimal) as bigint, failing the query when it does not fit.

    The check is explicit, so the query fails whatever ``spark.sql.ansi.enabled`` says;
    without it, a non-ANSI cast would wrap around silently.
    """
    too_big = (c > F.lit(LONG_MAX)) | (c < F.lit(-LONG_MAX - 1))
    return F.when(too_big, F.raise_error(F.lit(f"{what} exceeds the bigint range"))).otherwise(c).cast("long")

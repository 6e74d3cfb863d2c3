"""Deterministic ranking: sorts, top-k, rank slices and the top row per group.

One tie rule is used everywhere: the measure descending with NULL last, then the label
ascending with NULL last. Ties therefore resolve the same way on every run and in every
engine that spells the rule out. Top-k over a sort is planned by Spark as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.aggregates import group_count


def _names(labels: str | Sequence[str]) -> list[str]:
    return [labels] if isinstance(labels, str) else list(labels)


def rank_order(measure: str, labels: str | Sequence[str]) -> list[Column]:
    """Sort keys of the tie rule: measure descending, then labels ascending, NULL last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _names(labels)]


def sort_descending(df: DataFrame, measure: str, labels: str | Sequence[str] = ()) -> DataFrame:
    """All rows ordered by ``measure`` descending with NULL last, ties by label."""
    return df.orderBy(*rank_order(measure, labels))


def top_k(df: DataFrame, labels: str | Sequence[str], measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest measure, or all rows if there are fewer."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*rank_order(measure, labels)).limit(k)


def top_one(df: DataFrame, labels: str | Sequence[str], measure: str) -> DataFrame:
    """The single row with the largest measure; no row for empty input."""
    return top_k(df, labels, measure, 1)


def top_k_by_count(df: DataFrame, label: str, k: int, measure: str = "row_count") -> DataFrame:
    """The ``k`` most frequent values of ``label`` with their row counts; NULL is a value."""
    return top_k(group_count(df, label, measure), label, measure, k)


def rank_slice(df: DataFrame, labels: str | Sequence[str], measure: str, first: int, last: int) -> DataFrame:
    """Rows at positions ``first`` to ``last`` (one-based, inclusive) of the ranking."""
    if first < 1 or last < first:
        raise ValueError("positions must satisfy 1 <= first <= last")
    return df.orderBy(*rank_order(measure, labels)).offset(first - 1).limit(last - first + 1)


def window_row_number(
    df: DataFrame, partition: str | Sequence[str], measure: str, labels: str | Sequence[str] = (), name: str = "rn"
) -> DataFrame:
    """Number rows from 1 within each partition, by the tie rule."""
    w = Window.partitionBy(*_names(partition)).orderBy(*rank_order(measure, labels))
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def most_frequent_per_group(df: DataFrame, group: str | Sequence[str], value: str, measure: str) -> DataFrame:
    """Exactly one row per group: the value with the largest measure, ties by value.

    ``df`` holds one row per (group, value) with its measure, usually a count. Spark plans
    the ``row_number() = 1`` filter as a window group limit, which drops losing rows before
    the window sorts them.
    """
    ranked = window_row_number(df, group, measure, value, name="_rank")
    return ranked.where(F.col("_rank") == 1).drop("_rank")

"""Row filters and projections.

A filter keeps a row only when its predicate is true, so a predicate that evaluates to
NULL drops the row: ``filter_not_equals`` and ``filter_not_in_list`` also drop NULLs.
All filters are plain ``where`` clauses that Catalyst pushes towards the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import any_column_contains, col, like_any


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value equals the literal, case-sensitive."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value differs from the literal; NULL values are dropped too."""
    return df.where(F.col(column) != F.lit(value))


def filter_greater_than(df: DataFrame, expr: str | Column, threshold) -> DataFrame:
    """Rows whose value is strictly above ``threshold``."""
    return df.where(col(expr) > F.lit(threshold))


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is one of ``values``."""
    return df.where(F.col(column).isin(*values))


def filter_not_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is none of ``values``; NULL values are dropped too."""
    return df.where(~F.col(column).isin(*values))


def filter_like_any(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Rows matching at least one ``LIKE`` pattern such as ``%BIKE%``; case-sensitive."""
    return df.where(like_any(column, patterns))


def filter_contains_any_column(df: DataFrame, columns: Sequence[str], text: str) -> DataFrame:
    """Rows where at least one of ``columns`` contains ``text``."""
    return df.where(any_column_contains(columns, text))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is present; placeholder strings such as ``NA`` pass."""
    return df.where(F.col(column).isNotNull())


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with no NULL (or NaN) in any of ``subset``."""
    return df.dropna(subset=list(subset))


def filter_boolean_logic(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which a composed predicate (``&``, ``|``, ``~``) is true."""
    return df.where(predicate)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns, renamed, in mapping order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append (or replace) a computed column."""
    return df.withColumn(name, expr)

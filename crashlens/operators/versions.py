"""Reported versions of keyed records: the latest version per key, distinct versions.

Corrected re-submissions repeat a natural key with a later ``RPT_TS``. The latest version
is chosen with an aggregate, ``max(struct(RPT_TS, ...))``, rather than a window: the
aggregate is computed partially in every task before the shuffle, so a key with a huge
number of versions never has all of its rows gathered in one task. Comparing whole
structs also makes the choice among equal report times deterministic (the greatest
content wins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], ts: str = "RPT_TS") -> DataFrame:
    """One row per key: the row with the greatest ``ts``, all columns as stored.

    Exact repeats collapse into one. Rows with a NULL ``ts`` lose to any dated row. The
    output has the input's columns in the input's order.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != ts]
    latest = df.groupBy(*keys).agg(F.max(F.struct(F.col(ts), *[F.col(c) for c in others])).alias("_v"))
    return latest.select(*[F.col(k) if k in keys else F.col(f"_v.{k}").alias(k) for k in df.columns])


def distinct_versions(df: DataFrame, keys: Sequence[str], ts: str = "RPT_TS") -> DataFrame:
    """Per key: the number of distinct whole rows and the span of their report times.

    Distinct rows are found with a grouping on all columns (NULL equals NULL) and then
    counted per key; both steps aggregate partially before their shuffle.
    """
    keys = list(keys)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(ts).alias(f"first_{ts.lower()}"),
        F.max(ts).alias(f"last_{ts.lower()}"),
    )

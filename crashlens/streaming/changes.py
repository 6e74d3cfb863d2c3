"""Keyed tables kept current by storing only what each micro-batch changed.

A streaming aggregation in update mode emits the keys that a batch touched, each with its whole new
row. Every batch is added below ``<path>/changes`` with its number, and the current table is the
newest row per key. A batch that is replayed after a stop adds the same rows again, which changes
nothing. From time to time a batch also stores the whole table as it then stands, and readers start
from the last of these; folders of earlier batches are then no longer read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key below ``path``. A stream that has not stored a batch yet is an error."""
    changes = spark.read.parquet(f"{path}/changes")
    try:
        last = spark.read.parquet(f"{path}/whole").agg(F.max("batch")).first()[0]
        rows = spark.read.parquet(f"{path}/tables").where(F.col("batch") == last).unionByName(changes.where(F.col("batch") > last))
    except AnalysisException:  # no table has been stored whole so far
        rows = changes
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *others)).alias("_row"))
    return newest.select(*keys, *[f"_row.{c}" for c in others])


def store_changes(path: str, keys: Sequence[str], whole_every: int = 100) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's changed rows, and every so often the whole table."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").parquet(f"{path}/changes/batch={batch_id}")
        if batch_id % whole_every == whole_every - 1:
            read_current(spark, path, keys).write.mode("append").parquet(f"{path}/tables/batch={batch_id}")
            # Written last, so that a table that was stored in part is never read.
            spark.range(1).write.mode("append").parquet(f"{path}/whole/batch={batch_id}")

    return store

"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of new documents is reduced to one row per
digest, the digests for which the index already has a text as good are taken out by a sort-merge
anti-join that reads the index bucket by bucket without shuffling it, and the rest is appended. A
batch never rewrites the index: of several rows with one digest, the best one counts.

Texts are equal when they are equal after removal of white space (space, tab, line feed,
vertical tab, form feed, carriage return). NULL counts as the empty text, and all empty
texts are copies of each other. Of equal texts the longest original stays, then the one with the
smallest id, whichever batch it came with. A row that occurs twice counts twice and stays twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.links import stored
from crashlens.operators.joins import join_per_key_split_hot


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of code points and the digest of the text without white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.char_length(text).cast("long").alias("n_points"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
    )


def best_text(n_points: Column, doc_id: Column) -> Column:
    """Greater for the text that stays."""
    return F.struct(n_points.alias("n_points"), (-doc_id).alias("less"))


class DigestIndex:
    """A digest table under ``name`` in the session's catalog; created by the first batch.

    Unless ``buckets`` is given, the first batch sets their number, one for every two million digests.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None):
        self.spark, self.name, self.buckets = spark, name, buckets

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and tell, per document, which document holds its text; see :meth:`holders`."""
        digests = text_digests(docs).checkpoint()
        self.append(digests)
        return self.holders(digests)

    def append(self, digests: DataFrame) -> None:
        """Add the digests (of :func:`text_digests`) that are new or have a better text than before."""
        best = digests.groupBy("digest").agg(F.max(best_text(F.col("n_points"), F.col("doc_id"))).alias("best"))
        if self.spark.catalog.tableExists(self.name):
            known = self.spark.table(self.name).withColumnsRenamed({"digest": "_digest", "best": "_best"}).hint("merge")
            best = best.join(known, (F.col("digest") == F.col("_digest")) & (F.col("_best") >= F.col("best")), "left_anti")
        best = best.checkpoint()
        self.buckets = self.buckets or max(8, best.count() // 2_000_000)
        best.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.name)

    def holders(self, digests: DataFrame) -> DataFrame:
        """``doc_id``, ``keep_id``, ``group_size`` (equal texts among these), ``kept`` and ``digest``, one row per given row."""
        groups = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
        held = self.spark.table(self.name).groupBy("digest").agg(F.max("best").alias("best")).join(groups.hint("merge"), "digest")
        held = held.select("digest", (-F.col("best.less")).alias("keep_id"), "group_size").checkpoint()
        return join_per_key_split_hot(digests, held, "digest", "group_size").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def exact_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Index all documents in a digest table of their own, batch by batch, and list every document with the one that stays."""
    index = DigestIndex(docs.sparkSession, f"text_digests_{uuid.uuid4().hex}")
    digests = stored(text_digests(docs))
    for k in range(batches):
        index.append(digests.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
    found = stored(index.holders(digests))
    index.drop()
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with the one that holds its text."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))

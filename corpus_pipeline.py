"""Turn raw documents into training batches, one stage after another.

Each stage takes the documents the stage before it kept. All stages but the last return
documents with the columns they came with; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import benchmark_leaks, ngram_join, packing, quality, repeated_lines
from crashlens.sources.locations import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, quality.training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return quality.keep_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that stand in an earlier document; whole copies go with all their lines."""
    return repeated_lines.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the texts into pieces and assign them to training batches."""
    return packing.packed_batches(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    to = new_run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{to}/{i}")
        docs = spark.read.parquet(f"{to}/{i}")
    return docs

"""Quality classifier: character n-gram indicators, log-count ratios and a linear hinge-loss model.

Markup debris, shouting and tables of words differ from prose in their characters rather
than in their words, so the n-grams are runs of one to three characters, with capitals,
digits and letters beyond ASCII each taken as one sign.

Labelled rows for fitting are a bounded sample (``max_rows``, those with the smallest hash
of their id); every text is scored. A NULL text counts as empty, and an empty text gets the
score of the model's bias. Rows with a NULL label or id are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import linear_models
from crashlens.llm.text_spans import row_slices

# Signs 0-25: a-z; 26 capital, 27 digit, 28 line break, 29 other control, 30 beyond ASCII; 31-63: the rest of ASCII.
_SIGN = np.full(256, 30, np.int32)
_SIGN[:32] = 29
_SIGN[10] = 28
_SIGN[127] = 29
_SIGN[48:58] = 27
_SIGN[65:91] = 26
_SIGN[97:123] = np.arange(26)
_rest = [c for c in range(32, 127) if not chr(c).isalnum()]
_SIGN[_rest] = 31 + np.arange(len(_rest))


def character_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per document, the distinct runs of one to three signs as codes below ``FEATURES``.

    A document's end is marked by sign 29, so runs never join two documents.
    """
    for a, b in zip(offsets[:-1], offsets[1:]):
        if a == b:
            yield np.empty(0, np.int64)
            continue
        signs = np.full(b - a + 2, 29, np.int32)
        signs[:-2] = _SIGN[data[a:b]]
        codes = (signs[:-2] << 12) | (signs[1:-1] << 6) | signs[2:]
        yield next(linear_models.indicator_sets(codes, np.array([0, len(codes)])))


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether the checksum of the id, written as text, falls into the fold kept for testing."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sets(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Indicator sets and labels of at most ``max_rows`` labelled documents."""
    wanted = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch):
                sets = pa.array([s.astype(np.int32) for s in character_sets(data, at)], pa.list_(pa.int32()))
                yield pa.record_batch([rows.column("_label"), sets], names=["label", "features"])

    found = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("_label", "text")
    table = found.mapInArrow(features, "label int, features array<int>").toArrow()
    return [np.asarray(x.values) for x in table["features"]], np.asarray(table["label"], int)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8000) -> linear_models.LinearModel:
    """Learn label 1 against label 0 from ``labels`` (``doc_id`` and the label column)."""
    sets, known = labelled_sets(docs, labels, label, max_rows)
    return linear_models.fit(sets, known)[0]


def score_quality(docs: DataFrame, model: linear_models.LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch):
                yield pa.record_batch(
                    [rows.column("doc_id"), pa.array([shared.value.probability(s) for s in character_sets(data, at)], pa.float64())],
                    names=["doc_id", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: linear_models.LinearModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def passing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch):
                yield rows.filter(pa.array([shared.value.probability(s) >= threshold for s in character_sets(data, at)], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """The label rows outside the fold kept for testing."""
    return labels.where(~held_out(F.col("doc_id")))


def quality_scores_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labelled ones is kept out of the fitting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

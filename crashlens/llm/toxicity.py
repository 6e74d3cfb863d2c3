"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of the text and
the probabilities of the categories before it, so a later category can lean on an earlier
one. In fitting, those probabilities come from models that did not see the row (out of
fold); otherwise later models would trust them more than they deserve.

Words are runs of ASCII letters and bytes beyond ASCII, lower-cased; besides each whole word
its first four to seven bytes are indicators, so inflected and compound forms count too.

Where only toxicity as a whole is labelled, narrower kinds come from the data: toxic rows are
grouped by the words that set them apart from other rows.

NULL texts count as empty and get the probabilities of a text without words. Labelled rows
are a bounded sample (``max_rows``, smallest hash of the id first); every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import linear_models
from crashlens.llm.text_spans import LOWER, find_words, row_slices, running_hash, span_hash

_BREAKS = np.ones(256, bool)
_BREAKS[128:] = False
_BREAKS[65:91] = _BREAKS[97:123] = False
PREFIXES = (4, 5, 6, 7)


def word_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per document, the distinct hashed words and word beginnings."""
    data = LOWER[data]
    words = find_words(data, offsets, _BREAKS)
    sums = running_hash(data)
    kinds = [span_hash(sums, words.starts, words.ends)]
    kinds += [span_hash(sums, words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in PREFIXES]
    codes = (np.stack(kinds, axis=1) >> np.uint64(46)).astype(np.int64)
    return linear_models.indicator_sets(codes.reshape(-1), words.bounds * len(kinds))


def _labelled_sets(docs: DataFrame, labels: DataFrame, columns: Sequence[str], max_rows: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, labels (one column each) and word sets of at most ``max_rows`` fully labelled documents, by id."""
    known = labels.dropna(subset=["doc_id", *columns]).groupBy("doc_id").agg(*[F.max(c).cast("int").alias(f"_y{i}") for i, c in enumerate(columns)])
    wanted = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    targets = [f"_y{i}" for i in range(len(columns))]

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch):
                sets = pa.array([s.astype(np.int32) for s in word_sets(data, at)], pa.list_(pa.int32()))
                yield pa.record_batch([rows.column("doc_id"), *(rows.column(t) for t in targets), sets], names=["doc_id", *targets, "features"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(wanted), "doc_id").select("doc_id", *targets, "text")
    table = found.mapInArrow(features, "doc_id long, " + ", ".join(f"{t} int" for t in targets) + ", features array<int>").toArrow().sort_by("doc_id")
    return np.asarray(table["doc_id"]), np.column_stack([np.asarray(table[t], int) for t in targets]), [np.asarray(x.values) for x in table["features"]]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int = 8000) -> list[linear_models.LinearModel]:
    """One model per category, in order; ``labels`` has ``doc_id`` and a 0/1 column per category.

    Rows with a NULL label in any category are left out.
    """
    _, targets, sets = _labelled_sets(docs, labels, categories, max_rows)
    models, earlier = [], np.zeros((len(sets), 0))
    for target in targets.T:
        model, unseen = linear_models.fit(sets, target, earlier)
        models.append(model)
        earlier = np.column_stack([earlier, unseen])
    return models


def score_chain(docs: DataFrame, models: Sequence[linear_models.LinearModel], categories: Sequence[str]) -> DataFrame:
    """``doc_id`` and a probability per category for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(list(models))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch):
                found = np.zeros((rows.num_rows, len(shared.value)))
                for i, features in enumerate(word_sets(data, at)):
                    for k, model in enumerate(shared.value):
                        found[i, k] = model.probability(features, found[i, :k])
                yield pa.record_batch([rows.column("doc_id"), *(pa.array(c) for c in found.T)], names=["doc_id", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, " + ", ".join(f"`{c}` double" for c in categories))


def group_toxic(sets: Sequence[np.ndarray], toxic: np.ndarray, kinds: int, words: int = 500) -> np.ndarray:
    """The kind of every toxic row, from 0; -1 for other rows and toxic ones without a telling word.

    Rows are unit vectors over the ``words`` indicators that speak most for toxicity. Each starting centre is
    the row that brings all rows closest to their centres; then rows and centres settle by turns.
    """
    ratio, own = linear_models.log_count_ratio(sets, toxic), np.flatnonzero(toxic)
    counts = np.bincount(np.concatenate([np.empty(0, int), *(sets[i] for i in own)]).astype(int), minlength=len(ratio))
    telling = np.argsort(-counts * ratio, kind="stable")[:words]
    telling = telling[(counts * ratio)[telling] > 0]
    place = np.full(len(ratio), -1)
    place[telling] = np.arange(len(telling))
    rows = np.zeros((len(own), len(telling)))
    for row, i in zip(rows, own):
        found = sets[i][place[sets[i]] >= 0]
        row[place[found]] = ratio[found]
    has = rows.any(axis=1)
    rows = rows[has] / np.linalg.norm(rows[has], axis=1, keepdims=True)
    kind = np.full(len(sets), -1)
    if not len(rows):
        return kind
    options = rows[:: -(-len(rows) // 500)]
    close, centres, near = rows @ options.T, [], np.zeros(len(rows))
    for _ in range(kinds):
        best = np.maximum(close, near[:, None]).sum(axis=0).argmax()
        centres.append(options[best])
        near = np.maximum(near, close[:, best])
    centres = np.array(centres)
    for _ in range(20):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(kinds)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    kind[own[has]] = (rows @ centres.T).argmax(axis=1)
    return kind


def kind_labels(docs: DataFrame, labels: DataFrame, names: Sequence[str], max_rows: int = 8000) -> DataFrame:
    """``doc_id``, a 0/1 column for each of the ``names`` (kinds of toxic rows found in the data), and ``toxic``.

    Covers the ``max_rows`` labelled ids with the smallest hash, the rows that a chain is fitted on.
    """
    ids, toxic, sets = _labelled_sets(docs, labels, ["toxic"], max_rows)
    kind = group_toxic(sets, toxic[:, 0], len(names))
    columns = [pa.array(ids, pa.int64()), *(pa.array((kind == k).astype(np.int32)) for k in range(len(names))), pa.array(toxic[:, 0].astype(np.int32))]
    schema = "doc_id long, " + ", ".join(f"`{n}` int" for n in names) + ", toxic int"
    return docs.sparkSession.createDataFrame(pa.table(columns, names=["doc_id", *names, "toxic"]).to_pandas(), schema)


def toxicity_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Three kinds of toxic wording and overall toxicity of every document; ``toxic`` from a probability of one half."""
    docs, kinds = spark.read.parquet(f"{folder}/documents.parquet"), ["kind_1", "kind_2", "kind_3"]
    labels = kind_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"), kinds)
    categories = [*kinds, "toxic"]
    found = score_chain(docs, fit_chain(docs, labels, categories), categories)
    return found.select("doc_id", *kinds, F.col("toxic").alias("score"), (F.col("toxic") >= 0.5).alias("toxic"))

"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

The probability of a word is that of its class given the words before it, times its share of
the class. A word's class is a hash of its last two bytes, so words with the same ending
share one; the end of a text has a class of its own. Classes lie in groups: one softmax chooses the
group and another the class within it, so that a token costs two small softmaxes instead of a large
one. Both are log-linear models over hashed features: the word before, the pair before, and the
word two back alone (a skip feature); there are more features for more tokens. Each task updates
the weights on its own texts by gradient steps; the tasks' weights are averaged and sent out again
for the next round. Each class keeps a place for words never seen, so that the probabilities of all
words add up to one.

Word counts are exact for every word of the training texts. The most frequent words (a
bounded list) are counted in arrays; all other words are shuffled, one row per word and
document, so counts gathered from the corpus grow with it and no single word is a hot key.

NULL texts count as empty; an empty text consists of the end alone. Words are runs of
characters other than white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.text_spans import LOWER, Texts, find_words, mix, running_hash, span_hash, text_slices

GROUPS = 8
PER_GROUP = 8
CLASSES = GROUPS * PER_GROUP
END = np.uint64(0x656E64)


class Tokens(NamedTuple):
    """Hash, class and document of every token of a slice; each text's last token is its end."""

    hashes: np.ndarray
    classes: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray


class Counts(NamedTuple):
    """Training counts: the frequent words and their counts, all tokens, distinct words, and both per class."""

    frequent: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    class_mass: np.ndarray


def tokens_of(texts: Texts) -> Tokens:
    data = LOWER[texts.data]
    words = find_words(data, texts.offsets)
    sums = running_hash(data)
    own = np.diff(words.bounds)
    bounds = words.bounds + np.arange(len(words.bounds))
    place = np.arange(len(words.starts)) + np.repeat(np.arange(len(own)), own)
    hashes, classes = np.full(bounds[-1], END), np.full(bounds[-1], CLASSES - 1)
    hashes[place] = span_hash(sums, words.starts, words.ends)
    endings = span_hash(sums, np.maximum(words.starts, words.ends - 2), words.ends)
    classes[place] = (endings % np.uint64(CLASSES - 1)).astype(np.int64)
    return Tokens(hashes, classes, np.repeat(np.arange(len(own)), own + 1), bounds)


def feature_slots(tokens: int) -> int:
    """How many numbers features are hashed to: more for more training tokens, 2^14 to 2^18."""
    return 1 << min(18, max(14, (tokens >> 13).bit_length()))


def features_of(tokens: Tokens, slots: int) -> np.ndarray:
    """Feature numbers of each token: the word before, the two before, the one two back."""
    n = len(tokens.hashes)
    place = np.arange(n) - tokens.bounds[:-1][tokens.doc]
    one, two = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    one[1:], two[2:] = tokens.hashes[:-1], tokens.hashes[:-2]
    one[place < 1] = 0
    two[place < 2] = 0
    kinds = (one + np.uint64(1), one * np.uint64(3) + mix(two) + np.uint64(2), two + np.uint64(3))
    return np.stack([(mix(k) % np.uint64(slots)).astype(np.int32) for k in kinds])


def choices(classes: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The softmaxes that tokens of these classes take part in: rows of the weights, tokens, and the row each chose."""
    group = classes // PER_GROUP
    yield slice(0, GROUPS), np.arange(len(classes)), group
    for g in range(GROUPS):
        some = np.flatnonzero(group == g)
        if len(some):
            yield slice(GROUPS + g * PER_GROUP, GROUPS + (g + 1) * PER_GROUP), some, classes[some] % PER_GROUP


def summed_weights(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Per row and token, the sum of its features' weights, less the greatest of the token."""
    # Feature numbers are all in range; "clip" only spares numpy a buffered copy.
    logits, more = np.empty((2, len(weights), features.shape[1]), weights.dtype)
    weights.take(features[0], axis=1, out=logits, mode="clip")
    for kind in features[1:]:
        logits += weights.take(kind, axis=1, out=more, mode="clip")
    logits -= logits.max(axis=0)
    return logits


def class_logs(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The log-probability of each token's class."""
    out = np.zeros(len(classes))
    for low in range(0, len(classes), 1 << 15):
        part = features[:, low : low + (1 << 15)]
        for rows, some, chosen in choices(classes[low : low + (1 << 15)]):
            logits = summed_weights(weights[rows], part[:, some])
            out[low + some] += logits[chosen, np.arange(len(some))] - np.log(np.exp(logits).sum(axis=0))
    return out


def gradient_steps(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One pass of adaptive gradient steps over the tokens, in place."""
    slots = weights.shape[1]
    step = max(1 << 15, 2 * slots)
    for low in range(0, len(classes), step):
        part = features[:, low : low + step]
        for rows, some, chosen in choices(classes[low : low + step]):
            own = part[:, some]
            error = summed_weights(weights[rows], own)
            np.exp(error, out=error)
            error /= error.sum(axis=0)
            error[chosen, np.arange(len(some))] -= 1
            # Features that do not occur get 0, which changes nothing.
            total = np.stack([sum(np.bincount(kind, e, slots) for kind in own) for e in error]).astype(np.float32)
            squares[rows] += total**2
            weights[rows] -= rate * total / np.sqrt(squares[rows] + 1e-6)


def held_out(doc_id: Column) -> Column:
    """Whether the checksum of the id, written as text, leaves 2 when divided by 7."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def _frequent_words(training: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` words among those that some task sees eight times or more, the most frequent first chosen."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for texts in text_slices(batches):
            new, n = np.unique(tokens_of(texts).hashes, return_counts=True)
            words, at = np.unique(np.concatenate([words, new[n > 1]]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n[n > 1]]), len(words)).astype(np.int64)
        some = counts >= 8
        yield pa.record_batch([pa.array(words[some].view(np.int64)), pa.array(counts[some])], names=["word", "n"])

    found = training.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return np.union1d(found.toArrow()["word"].to_numpy().view(np.uint64), np.array([END]))


def _places(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted list, or -1."""
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, -1)


def count_words(docs: DataFrame, most_frequent: int = 1 << 16) -> tuple[Counts, DataFrame]:
    """Exact training counts, and per document what its less frequent words add to the base score.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. The second result has ``doc_id``,
    ``rare_log`` (sum of log10(count + 1)) and ``rare_known``.
    """
    training = docs.where("NOT held_out")
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(_frequent_words(training, most_frequent))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, classes = np.zeros(len(frequent.value), np.int64), np.zeros(CLASSES, np.int64)
        kinds = np.zeros(len(frequent.value), np.int64)
        for texts in text_slices(batches):
            tokens = tokens_of(texts)
            at = _places(frequent.value, tokens.hashes)
            words += np.bincount(at[at >= 0], minlength=len(words))
            kinds[at[at >= 0]] = tokens.classes[at >= 0] + 1
            classes += np.bincount(tokens.classes, minlength=CLASSES)
        some = np.flatnonzero(words)
        places = np.concatenate([some, -1 - np.arange(CLASSES)])
        columns = [places, np.concatenate([words[some], classes]), np.concatenate([kinds[some] - 1, np.arange(CLASSES)])]
        yield pa.record_batch([pa.array(c) for c in columns], names=["place", "n", "class"])

    summed = training.select("doc_id", "text").mapInArrow(count, "place long, n long, class long")
    table = summed.groupBy("place").agg(F.sum("n").alias("n"), F.max("class").alias("class")).toArrow()
    place, n, kind = (table[c].to_numpy() for c in ("place", "n", "class"))
    counts, mass = np.zeros(len(frequent.value), np.int64), np.zeros(CLASSES)
    counts[place[place >= 0]] = n[place >= 0]
    mass[-1 - place[place < 0]] = n[place < 0]
    tokens = int(mass.sum())
    np.add.at(mass, kind[place >= 0], 1)

    def others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                learn = dict(zip(part.column("doc_id").to_pylist(), part.column("held_out").to_pylist()))
                for texts in text_slices([part]):
                    tokens = tokens_of(texts)
                    rare = np.flatnonzero(_places(frequent.value, tokens.hashes) < 0)
                    order = rare[np.lexsort((tokens.hashes[rare], tokens.doc[rare]))]
                    words, doc = tokens.hashes[order], tokens.doc[order]
                    edge = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])])) if len(words) else order
                    ids, n = texts.ids[doc[edge]], np.diff(np.concatenate([edge, [len(words)]]))
                    trained = np.array([not learn[i] for i in texts.ids.tolist()], bool)[doc[edge]]
                    # One number for the count in the text, the class, and whether the text is learnt from.
                    packed = (n << 7) | (tokens.classes[order[edge]] << 1) | trained
                    yield pa.record_batch([pa.array(words[edge].view(np.int64)), pa.array(ids), pa.array(packed.astype(np.int64))], names=["word", "doc_id", "packed"])

    by_word = Window.partitionBy("word")
    n = F.shiftright("packed", 7)
    learnt = F.col("packed").bitwiseAND(F.lit(1)) == 1
    rows = docs.mapInArrow(others, "word long, doc_id long, packed long").withColumn("_n", n)
    rows = rows.withColumns({"count": F.coalesce(F.sum(F.when(learnt, F.col("_n"))).over(by_word), F.lit(0)), "_first": F.row_number().over(by_word.orderBy("doc_id")) == 1})
    new_class = F.when(F.col("_first") & (F.col("count") > 0), F.shiftright("packed", 1).bitwiseAND(F.lit(CLASSES - 1)).cast("tinyint"))
    rare = rows.groupBy("doc_id").agg(
        F.sum(F.col("_n") * F.log10(F.col("count") + 1)).alias("rare_log"),
        F.sum(F.when(F.col("count") > 0, F.col("_n")).otherwise(0)).alias("rare_known"),
        F.collect_list(new_class).alias("new_classes"),
    )
    rare = rare.checkpoint()
    distinct = int((counts > 0).sum())
    for row in rare.select(F.explode("new_classes").alias("class")).groupBy("class").count().collect():
        mass[row["class"]] += row["count"]
        distinct += row["count"]
    mass[:-1] += 1  # the place of words never seen
    return Counts(frequent.value, counts, tokens, distinct, np.maximum(mass, 1)), rare.drop("new_classes")


def first_weights(class_mass: np.ndarray, slots: int) -> np.ndarray:
    """Weights by which all features together give every group and class its overall share."""
    mass = class_mass.reshape(GROUPS, PER_GROUP)
    shares = np.concatenate([mass.sum(axis=1) / mass.sum(), (mass / mass.sum(axis=1, keepdims=True)).ravel()])
    return np.repeat((np.log(shares) / 3).astype(np.float32)[:, None], slots, axis=1)


def train(training: DataFrame, counts: Counts, rounds: int = 2, rate: float = 0.3) -> np.ndarray:
    """Feature weights per group and class, from ``rounds`` rounds of gradient updates over all texts.

    They start at the classes' overall shares, which features never seen then still give.
    """
    weights = first_weights(counts.class_mass, feature_slots(counts.tokens))
    rows, slots = weights.shape
    for _ in range(rounds):
        shared = training.sparkSession.sparkContext.broadcast(weights)

        def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, seen = shared.value.copy(), np.full((rows, slots), 10, np.float32), 0
            for texts in text_slices(batches):
                tokens = tokens_of(texts)
                gradient_steps(own, squares, features_of(tokens, slots), tokens.classes, rate)
                seen += len(tokens.hashes)
            if seen:
                parts = [part.tobytes() for part in own.reshape(16, -1)]
                yield pa.record_batch([pa.array(range(16), pa.int32()), pa.array([seen] * 16, pa.int64()), pa.array(parts, pa.binary())], names=["block", "seen", "part"])

        def average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen, number = np.zeros(rows * slots // 16), 0, 0
            for batch in parts:
                for number, n, part in zip(*(batch.column(c).to_pylist() for c in ("block", "seen", "part"))):
                    total += n * np.frombuffer(part, np.float32)
                    seen += n
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary())], names=["block", "part"])

        updated = training.select("doc_id", "text").mapInArrow(update, "block int, seen long, part binary")
        weights = weights.copy()
        for row in updated.groupBy("block").applyInArrow(average, "block int, part binary").collect():
            weights.reshape(16, -1)[row.block] = np.frombuffer(row.part, np.float32)
    return weights


def score(docs: DataFrame, counts: Counts, rare: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, ``base_score`` (single words) and ``score`` (the model) per document."""
    shared = docs.sparkSession.sparkContext.broadcast((counts, weights))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights = shared.value
        logs = np.log10(counts.counts + 1.0)
        for texts in text_slices(batches):
            tokens = tokens_of(texts)
            chosen = class_logs(weights, features_of(tokens, weights.shape[1]), tokens.classes)
            at = _places(counts.frequent, tokens.hashes)
            first = tokens.bounds[:-1]
            columns = {
                "n_tokens": np.diff(tokens.bounds),
                "known": np.add.reduceat(((at >= 0) & (counts.counts[at] > 0)).astype(np.int64), first),
                "logs": np.add.reduceat(np.where(at >= 0, logs[at], 0.0), first),
                "classes": np.add.reduceat(chosen / np.log(10) - np.log10(counts.class_mass)[tokens.classes], first),
            }
            yield pa.record_batch([pa.array(texts.ids), *map(pa.array, columns.values())], names=["doc_id", *columns])

    plain = docs.select("doc_id", "text").mapInArrow(sums, "doc_id long, n_tokens long, known long, logs double, classes double")
    logs = F.col("logs") + F.coalesce("rare_log", F.lit(0.0))
    return plain.join(rare, "doc_id", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(counts.tokens + counts.distinct + 1))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def lm_scores_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; about a seventh is kept out of counting and training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    counts, rare = count_words(docs)
    return score(docs, counts, rare, train(docs.where("NOT held_out"), counts))

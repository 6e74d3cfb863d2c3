"""Benchmark passages inside documents, copied or paraphrased, by latent semantic retrieval.

1. Word weights: the inverse document frequency of hashed words over the whole corpus. Every
   word keeps some weight: a passage copied into most documents makes its own words common.
2. Latent space: the benchmark's weighted word vectors are reduced by a randomised singular
   value decomposition. A first pass over the benchmark sums a random sketch, whose basis holds the
   leading directions; a second pass finds these within the basis. A benchmark too large to be sent to
   every task is searched for in blocks, each with a space of its own.
3. Search: every document is read in overlapping windows of words. A window near a benchmark
   item in the latent space (cosine) is a candidate. Short items and large benchmarks escape
   that search, so two kinds of clues make it complete. A window around most of an item's
   words has several of its rarest ones, however few may be missing of all; a window around
   a verbatim answer of three words or more has the last three.
4. Decision: the longest common subsequence of words between item and window. An item is
   leaked when it holds most of the item, or half of it together with the item's answer,
   taken to be its last sentence, word for word.

Upper and lower case count as equal in every script. NULL and empty documents or items match
nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.text_spans import hashed_words, mix, text_slices
from crashlens.sources.locations import work_root

SLOTS = 1 << 16
WINDOW, STEP = 64, 32


class Item(NamedTuple):
    """A benchmark passage as word hashes; ``answer`` is how many of them its last sentence has."""

    item_id: int
    words: list[int]
    answer: int


class Space(NamedTuple):
    """Word weights per slot, the latent axes of the slots that occur in the benchmark, times their weights, and the items on them."""

    weights: np.ndarray
    rows: np.ndarray
    axes: np.ndarray
    items: np.ndarray


class Clues(NamedTuple):
    """Hashes (sorted) that point to items; a leak of an item has ``needed`` of the item's hashes around one window."""

    hashes: np.ndarray
    items: np.ndarray
    needed: np.ndarray
    sizes: np.ndarray


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per slot, from all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS + 1, np.int64)
        for texts in text_slices(batches):
            words, hashes = hashed_words(texts)
            slots, bounds = slot_of(hashes), words.bounds.tolist()
            for a, b in zip(bounds[:-1], bounds[1:]):
                found[slots[a:b]] += 1  # once per slot, however often it is listed
            found[SLOTS] += len(texts.ids)
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(some), pa.array(found[some])], names=["slot", "n"])

    counts = np.zeros(SLOTS + 1)
    per_slot = docs.select("doc_id", "text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[per_slot["slot"].to_numpy()] = per_slot["n"].to_numpy()
    total = max(1.0, counts[SLOTS])
    return np.maximum(0.01, np.log((total + 1) / (counts[:SLOTS] + 1))).astype(np.float32)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, hashed ``words`` and the number of words in the ``answer`` of every item with text."""
    text = F.trim(F.regexp_replace("text", r"\s+", " "))
    answer = F.regexp_extract(F.col("text"), r"([^.!?]+[.!?]*)$", 1)
    rows = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", "text", F.when(F.trim(answer) != "", F.size(F.split(F.trim(answer), " "))).otherwise(0).alias("answer"))

    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, hashes = next((w for t in text_slices([batch.slice(row, 1)]) for w in [hashed_words(t)]))
                if len(hashes):
                    one = batch.slice(row, 1)
                    words = pa.array([hashes.view(np.int64)], pa.list_(pa.int64()))
                    yield pa.record_batch([one.column("doc_id"), words, one.column("answer")], names=["item_id", "words", "answer"])

    return rows.mapInArrow(hash_words, "item_id long, words array<long>, answer int")


def word_vector(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots of an item's words and its weighted counts there, of length one."""
    slots, counts = np.unique(slot_of(words.view(np.uint64)), return_counts=True)
    values = counts * weights[slots]
    return slots, values / max(1e-9, float(np.sqrt((values**2).sum())))


def summed_matrix(items: DataFrame, part: Callable[[int, np.ndarray], Iterator[tuple[int, np.ndarray]]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the numbered rows of ``width`` numbers that ``part`` gives for each item: the row numbers and the rows."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for item_id, words in zip(batch.column("item_id").to_pylist(), batch.column("words")):
                for row, values in part(item_id, np.asarray(words.values)):
                    total[row] = total.get(row, 0) + values
        for row, values in total.items():
            yield pa.record_batch([pa.array([row] * width), pa.array(np.arange(width)), pa.array(values)], names=["row", "column", "value"])

    parts = items.select("item_id", "words").mapInArrow(sums, "row long, column long, value double")
    found = parts.groupBy("row", "column").agg(F.sum("value").alias("value")).orderBy("row", "column").toArrow()
    return np.unique(found["row"].to_numpy()), found["value"].to_numpy().reshape(-1, width)


def latent_space(items: DataFrame, weights: np.ndarray, rank: int, spare: int = 32) -> Space:
    """The ``rank`` leading axes of the benchmark's weighted word vectors, and the items on them.

    Each item adds its vector, times ``rank + spare`` random numbers drawn from its id, to a sketch with
    a row per word slot, of which there are at most ``SLOTS``.
    """
    width = rank + spare

    def sketch(item_id: int, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        draw = np.random.default_rng(abs(item_id)).standard_normal(width)
        return ((int(slot), value * draw) for slot, value in zip(*word_vector(words, weights)))

    used, table = summed_matrix(items, sketch, width)
    rows = np.full(SLOTS, -1)
    rows[used] = np.arange(len(used))
    if not len(used):
        return Space(weights, rows, np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    basis, size, _ = np.linalg.svd(table, full_matrices=False)
    basis = basis[:, size > 1e-6 * size.max()]

    def on_basis(words: np.ndarray) -> np.ndarray:
        slots, values = word_vector(words, weights)
        return values @ basis[rows[slots]]

    def products(_: int, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        at = on_basis(words)
        return ((i, x * at) for i, x in enumerate(at))

    _, squares = summed_matrix(items, products, basis.shape[1])
    _, turn = np.linalg.eigh(squares)
    turn = turn[:, ::-1][:, :rank]
    latent = np.array([on_basis(np.asarray(words.values)) for words in items.orderBy("item_id").select("words").toArrow()["words"]]) @ turn
    latent /= np.maximum(1e-9, np.linalg.norm(latent, axis=1, keepdims=True))
    return Space(weights, rows, (basis @ turn * weights[used, None]).astype(np.float32), latent.astype(np.float32))


def common_subsequence(a: Sequence[int], b: Sequence[int]) -> int:
    """Length of the longest common subsequence, one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if x in places:
            match = row & places[x]
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def near_windows(hashes: np.ndarray, bounds: np.ndarray, space: Space, cosine: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Document, first and last word, and near items of each window; windows start every ``STEP`` words."""
    if not len(hashes) or not len(space.items):
        return
    slots = slot_of(hashes)
    weights, rows = space.weights[slots], space.rows[slots]
    # Steps of up to STEP words that end with their document; a window is two steps in a row.
    counts = np.diff(bounds)
    steps = -(-counts // STEP)
    doc = np.repeat(np.arange(len(counts)), steps)
    first = bounds[:-1][doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(steps) - steps, steps)) * STEP
    squares = np.add.reduceat(weights.astype(np.float64) ** 2, first)
    known = np.flatnonzero(rows >= 0)
    of = np.searchsorted(first, known, "right") - 1
    sums = np.zeros((len(first) + 1, space.axes.shape[1]), np.float32)
    for low in range(0, len(known), 1000):
        part, at = known[low : low + 1000], of[low : low + 1000]
        edge = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        sums[at[edge]] += np.add.reduceat(space.axes[rows[part]], edge)
    follows = np.concatenate([doc[1:] == doc[:-1], [False]])
    sums[:-1] += np.where(follows[:, None], sums[1:], 0)
    squares = squares + np.where(follows, np.concatenate([squares[1:], [0]]), 0)
    near = sums[:-1] @ space.items.T >= (cosine * np.sqrt(np.maximum(squares, 1e-9)))[:, None]
    for w in np.flatnonzero(near.any(axis=1)):
        yield int(doc[w]), int(first[w]), int(min(first[w] + WINDOW, bounds[doc[w] + 1])), np.flatnonzero(near[w])


def runs_of_three(hashes: np.ndarray) -> np.ndarray:
    """A hash for each word and the two after it."""
    return mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:])))


def clues(listed: Sequence[Item], chosen: Sequence[np.ndarray], needed: Sequence[int]) -> Clues:
    """The index of each item's ``chosen`` hashes."""
    hashes = np.concatenate([np.empty(0, np.uint64), *chosen])
    order = np.argsort(hashes, kind="stable")
    items = np.repeat(np.arange(len(listed)), [len(c) for c in chosen])
    return Clues(hashes[order], items[order], np.array(needed, np.int64), np.array([len(i.words) for i in listed], np.int64))


def last_words(listed: Sequence[Item]) -> Clues:
    """The last three words of each item."""
    return clues(listed, [runs_of_three(np.array(i.words[-3:], np.int64).view(np.uint64)) for i in listed], [1] * len(listed))


def rare_words(listed: Sequence[Item], weights: np.ndarray, share: float) -> Clues:
    """The rarest words of each item: twice as many as a leak with ``share`` of the words can lack, so half of them are in it."""
    chosen, needed = [], []
    for item in listed:
        words = np.array(item.words, np.int64).view(np.uint64)
        least = max(1, math.ceil(share * len(words) - 1e-9))
        lacking = len(words) - least
        needed.append(min(least, max(1, lacking)))
        chosen.append(np.unique(words[np.argsort(-weights[slot_of(words)], kind="stable")[: lacking + needed[-1]]]))
    return clues(listed, chosen, needed)


def clued_windows(hashes: np.ndarray, bounds: np.ndarray, clues: Clues) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Like :func:`near_windows`, the windows that have the needed clues of an item no further away than the item is long."""
    if not len(hashes) or not len(clues.hashes):
        return
    listed = np.zeros(SLOTS, bool)
    listed[slot_of(clues.hashes)] = True
    at = np.flatnonzero(listed[slot_of(hashes)])
    low = np.searchsorted(clues.hashes, hashes[at])
    counts = np.searchsorted(clues.hashes, hashes[at], "right") - low
    at, item = np.repeat(at, counts), clues.items[spread(low, counts)]
    order = np.argsort(item * len(hashes) + at)
    at, item = at[order], item[order]
    doc = np.searchsorted(bounds, at, "right") - 1
    # The needed clues are this one and those that follow it.
    ahead = np.arange(len(at)) + clues.needed[item] - 1
    full = np.flatnonzero(ahead < len(at))
    full = full[(item[ahead[full]] == item[full]) & (doc[ahead[full]] == doc[full])]
    first, last, item, doc = at[full], at[ahead[full]], item[full], doc[full]
    start, size = bounds[doc], clues.sizes[item]
    low = np.maximum(0, -((start + WINDOW + size - last - 1) // STEP))
    high = np.minimum((first + size - start) // STEP, (bounds[doc + 1] - start - 1) // STEP)
    counts = np.maximum(0, high - low + 1)
    windows = np.repeat(start, counts) + spread(low, counts) * STEP
    for d, w, k in np.unique(np.stack([np.repeat(doc, counts), windows, np.repeat(item, counts)]), axis=1).T.tolist():
        yield d, w, int(min(w + WINDOW, bounds[d + 1])), np.array([k])


def spread(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``low[i]`` on, for every ``i``."""
    return np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 128,
    cosine: float = 0.3,
    share: float = 0.75,
    with_answer: float = 0.5,
    with_clues: bool = True,
    block_words: int = 2_000_000,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``common`` (share of the item's words found in order) and ``has_answer`` per leak.

    The benchmark is the query side. It is sent to every task in blocks of about ``block_words``
    words, for each of which the whole corpus is searched. Without ``with_clues`` only the latent
    search names candidates. Items and documents that occur twice with one id give one leak, or one
    for each time that their rows stand apart.
    """
    docs, benchmark = (t.withColumn("text", F.lower("text")) for t in (docs, benchmark))
    work_root(docs.sparkSession)
    items, weights = benchmark_items(benchmark).checkpoint(), word_weights(docs)
    blocks = max(1, math.ceil((items.agg(F.sum(F.size("words"))).first()[0] or 0) / block_words))
    dealt = [items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k) for k in range(blocks)]
    return reduce(DataFrame.union, [leaks_of_block(docs, block, weights, rank, cosine, share, with_answer, with_clues) for block in dealt])


def leaks_of_block(docs: DataFrame, items: DataFrame, weights: np.ndarray, rank: int, cosine: float, share: float, with_answer: float, with_clues: bool) -> DataFrame:
    """:func:`leaked_items` for hashed items that every task can hold."""
    space = latent_space(items, weights, rank)
    listed = [Item(r.item_id, list(r.words), r.answer) for r in items.orderBy("item_id").collect()]
    clued = listed if with_clues else []
    shared = docs.sparkSession.sparkContext.broadcast((space, listed, rare_words(clued, weights, share), last_words(clued)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, listed, rare, ends = shared.value
        for texts in text_slices(batches, 1 << 20):
            words, hashes = hashed_words(texts)
            found: dict[tuple[int, int], tuple[float, bool]] = {}
            plain = hashes.view(np.int64)
            clued = (clued_windows(hashes, words.bounds, rare), clued_windows(runs_of_three(hashes), words.bounds, ends))
            for doc, first, last, near in chain(near_windows(hashes, words.bounds, space, cosine), *clued):
                for k in near:
                    item = listed[k]
                    around = plain[max(words.bounds[doc], first - len(item.words)) : min(words.bounds[doc + 1], last + len(item.words))].tolist()
                    common = common_subsequence(item.words, around) / len(item.words)
                    answer = item.words[len(item.words) - item.answer :] if item.answer else []
                    has = bool(answer) and any(around[i : i + len(answer)] == answer for i in range(len(around) - len(answer) + 1) if around[i] == answer[0])
                    if common >= share or common >= with_answer and has and len(answer) >= 3:
                        found[doc, k] = max(found.get((doc, k), (0.0, False)), (common, has))
            rows = [(int(texts.ids[d]), listed[k].item_id, *v) for (d, k), v in found.items()]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "item_id", "common", "has_answer"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, common double, has_answer boolean")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return leaked_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

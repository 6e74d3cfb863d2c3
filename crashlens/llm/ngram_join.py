"""Jaccard self-join of documents on word n-grams, without comparing all pairs.

A document is the set of its distinct runs of ``words`` words. Two documents are linked when
their sets overlap in at least ``percent`` hundredths of their union. Candidates come from
hashed subsets that similar sets are bound to share:

* Small sets: two similar sets share all but ``d`` of their elements, ``d`` being small. All
  subsets that leave out at most one element are enumerated.
* Large sets: enumerating subsets would cost too much, so the elements are dealt by hash into
  more parts than two similar sets of that size can differ in. Some part is then equal in
  both, and the inverted list of that part holds both documents. Parts without elements are not
  listed, so medium-sized sets, whose only equal parts might be empty, are dealt several times over:
  of two similar sets of any size, fewer than one pair in a billion shares no part.

The boundary lies where enumeration stops being the cheaper way: at the largest size for
which leaving out one element is enough, so that ``n + 1`` subsets cover every partner.
Sets near the boundary or near the edge of a size class are indexed on both sides of it.

Documents with equal sets count as one set throughout, however many there are. Exact overlap
of the sets decides every candidate pair.

NULL, empty and blank texts have no set and are linked with nothing; a text with fewer words
than ``words`` has its whole word sequence as its one element. Words are runs of characters
other than white space, with A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.links import linked_components, stored
from crashlens.llm.text_spans import Texts, bytes_and_offsets, hashed_words, mix, shingle_hashes, text_slices
from crashlens.operators.joins import join_per_key_split_hot


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted and end to end, and the bounds of each text's."""
    found, hashes = hashed_words(texts)
    shingles, bounds = shingle_hashes(found, hashes, words)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate(sets) if sets else shingles, np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def set_ids(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(mix(elements ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).astype(np.int64)


class Subsets:
    """Which hashed subsets a set is indexed under, for a similarity of ``percent`` hundredths.

    Sets of up to ``medium`` elements are dealt to parts ``deals`` times.
    """

    def __init__(self, percent: int, medium: int = 80, deals: int = 4):
        self.percent, self.medium, self.deals = percent, medium, deals
        # A partner of a set of n may lack n - ceil(n * percent / 100) of its elements.
        self.boundary = max(n for n in range(1, 200) if n - math.ceil(n * percent / 100) <= 1)

    def small(self, elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and keys of all subsets that leave out no or one element."""
        sizes = np.diff(bounds)
        rows = np.flatnonzero((sizes > 0) & (sizes <= self.boundary))
        numbers, keys = [], []
        for r in rows:
            own = mix(elements[bounds[r] : bounds[r + 1]])
            total = own.sum(dtype=np.uint64)
            subsets = np.concatenate([[total], total - own])
            subsets[0] += np.uint64(len(own))
            subsets[1:] += np.uint64(len(own) - 1)
            keys.append(subsets if len(own) > 1 else subsets[:1])
            numbers.append(np.full(len(keys[-1]), r))
        if not keys:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        return np.concatenate(numbers), mix(np.concatenate(keys))

    def large(self, elements: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and keys of the parts, for the set's own size class and the next."""
        sizes = np.diff(bounds)
        rows = np.flatnonzero(sizes * 100 >= self.percent * (self.boundary + 1))
        numbers, keys = [], []
        if len(rows):
            own = np.repeat(np.isin(np.arange(len(sizes)), rows), sizes)
            values = mix(elements[own])
            level = np.floor(np.log(sizes[rows]) / math.log(100 / self.percent) + 1e-9)
            for step, deal in product((0, 1), range(self.deals)):
                top = (100 / self.percent) ** (level + step + 1)
                parts = np.floor(2 * top * (100 - self.percent) / (100 + self.percent) + 1e-9).astype(np.int64) + 1
                if deal:
                    # Both sets of a pair are dealt alike, as the class has one greatest size.
                    parts[top > self.medium] = 0
                first = np.concatenate([[0], np.cumsum(parts)])
                count = np.repeat(parts, sizes[rows]).astype(np.uint64)
                some, count = values[count > 0], count[count > 0]
                spots = mix(some + np.uint64(deal)) if deal else some
                at = np.repeat(first[:-1], np.where(parts > 0, sizes[rows], 0)) + ((spots >> np.uint64(20)) % count).astype(np.int64)
                sums, filled = np.zeros(first[-1], np.uint64), np.zeros(first[-1], bool)
                np.add.at(sums, at, some)
                filled[at] = True
                part = (np.arange(first[-1]) - np.repeat(first[:-1], parts)).astype(np.uint64)
                kind = np.repeat((level + step).astype(np.uint64), parts)
                key = mix(sums + mix(part * np.uint64(1 << 20) + kind + np.uint64(deal << 16) + np.uint64(1 << 60)))
                numbers.append(np.repeat(rows, parts)[filled])
                keys.append(key[filled])
        if not keys:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        return np.concatenate(numbers), np.concatenate(keys)


def parity_sketch(elements: np.ndarray) -> bytes:
    """Which of 2^k hash buckets hold an odd number of elements, about two buckets per element.

    Two sketches differ in at most as many buckets as the sets have elements not in common.
    """
    buckets = 1 << max(6, int(2 * len(elements) - 1).bit_length())
    odd = np.bincount((mix(elements) & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and parity ``sketch`` of every document."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            elements, bounds = shingle_sets(texts, words)
            sketches = pa.array([parity_sketch(elements[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            columns = [pa.array(texts.ids), pa.array(np.diff(bounds)), pa.array(set_ids(elements, bounds)), sketches]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long, sketch binary")


def possible_pairs(rows: DataFrame, sketches: DataFrame, percent: int, block: int = 2048) -> DataFrame:
    """Pairs across components, within a key, whose sketches do not rule out a link.

    The items of a key are dealt to blocks of about ``block``, and each pair of blocks is
    compared on its own, so a large key is spread over tasks that each hold two blocks.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    dealt = rows.join(sizes, "key").join(sketches, "id").withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.select("key", F.least("_own", "_with").alias("low"), F.greatest("_own", "_with").alias("high"), "id", "component", "n_shingles", "sketch", "_own")

    def compare(keys: tuple, table: pa.Table) -> pa.Table:
        ids, component, size, own = (table.column(c).to_numpy() for c in ("id", "component", "n_shingles", "_own"))
        sketch = table.column("sketch").to_pylist()
        shortest = min(map(len, sketch))
        bits = np.empty((len(ids), shortest // 8), np.uint64)
        for i, s in enumerate(sketch):
            bits[i] = np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, shortest // 8), axis=0)
        found: list[np.ndarray] = [np.empty((0, 2), np.int64)]
        for i in range(len(ids)):
            to = (component != component[i]) & (ids > ids[i])
            if keys[1].as_py() != keys[2].as_py():
                to &= own != own[i]
            to = np.flatnonzero(to & (np.minimum(size, size[i]) * 100 >= percent * np.maximum(size, size[i])))
            apart = np.bitwise_count(bits[to] ^ bits[i]).sum(axis=1, dtype=np.int64)
            to = to[apart * (100 + percent) <= (100 - percent) * (size[to] + size[i])]
            found.append(np.stack([np.full(len(to), ids[i]), ids[to]], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def subset_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``key`` and ``id`` (the set's) for every subset a document's set is indexed under."""
    subsets = Subsets(percent)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            elements, bounds = shingle_sets(texts, words)
            ids = set_ids(elements, bounds)
            # Equal sets of a slice are indexed once.
            _, one = np.unique(ids, return_index=True)
            again = np.ones(len(ids), bool)
            again[one] = False
            for rows, keys in (subsets.small(elements, bounds), subsets.large(elements, bounds)):
                new = ~again[rows]
                yield pa.record_batch([pa.array(keys[new].view(np.int64)), pa.array(ids[rows[new]])], names=["key", "id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, "key long, id long")


def verified(pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose texts' sets overlap enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                (left, a), (right, b) = (
                    shingle_sets(Texts(np.empty(0), *bytes_and_offsets(some.column(c))), words) for c in ("_left", "_right")
                )
                linked = []
                for i in range(some.num_rows):
                    x, y = left[a[i] : a[i + 1]], right[b[i] : b[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield some.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(compare, "a long, b long")


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest document reachable by links) of every document."""
    described = stored(document_sets(docs, words))
    sets = described.drop("sketch")
    per_set = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("_doc"), F.count(F.lit(1)).alias("_copies"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    per_set = stored(per_set)

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = per_set.join(ids.withColumnRenamed("id", "set_id"), "set_id").select(F.col("_doc").alias("doc_id"), F.col("set_id").alias("id"))
        return docs.select("doc_id", "text").join(wanted, "doc_id").select("id", "text")

    sketches = per_set.select(F.col("set_id").alias("id"), "n_shingles", "sketch")
    groups = linked_components(
        subset_keys(docs, words, percent),
        texts_of,
        lambda pairs: verified(pairs, words, percent),
        lambda rows, _: possible_pairs(rows, sketches, percent),
    )
    placed = per_set.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("_doc").alias("component_id"))
    named = placed.join(smallest, "component").select("set_id", "_copies", "component_id").checkpoint()
    linked = join_per_key_split_hot(sets.where("n_shingles > 0"), named, "set_id", "_copies").select("doc_id", "n_shingles", "component_id")
    return linked.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies of smaller id, with all their columns."""
    groups = ngram_components(docs, words, percent)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def ngram_components_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 85% of their four-word shingles."""
    return ngram_components(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)

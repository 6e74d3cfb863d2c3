"""Removal of byte strings that also stand earlier in the corpus.

A byte goes when some ``length``-byte string that covers it also starts earlier: in a document
of smaller id, or earlier in the same one. The repeats are found as the internal nodes of an
enhanced suffix array (the tree of common-prefix intervals). Sorting every suffix of a large
corpus would move many times its size, so the suffixes are first thinned out and bucketed:

1. Each ``length``-byte window picks its smallest ``GRAM``-byte hash as its anchor. Equal
   windows pick equal anchors, wherever they stand. Consecutive windows with one anchor form
   a run; only its hashes are shuffled. A run seen before repeats as a whole. A run that
   shares just its anchor with a different run may repeat in part and goes to step 2.
2. The bytes of those runs are bucketed by the core that their windows have in common. Each
   bucket's suffixes are sorted, neighbours' common prefixes measured, and a stack scan over
   them yields the intervals. An interval whose suffixes are preceded by different bytes is a
   maximal repeat; all its occurrences but the earliest are removed.

NULL and empty texts have no bytes. Texts shorter than ``length`` bytes lose nothing.
Matches never cross documents, and repeats are judged on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.text_spans import mix, row_slices, running_hash, span_hash, text_slices

GRAM = 32
# Windows of a run are bucketed in steps of so many starts; their common core is longer the fewer there are.
STEP = 23
# Bytes of a text handled at once; the low bits of a hash that hold a position must have room for them.
_PART = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document, first start, number of windows, anchor's distance, anchor hash, run hash.

    A text longer than 4 MB is taken in parts that overlap, which only splits some runs.
    """
    found = []
    for low in range(0, max(1, len(data) - length + 1), _PART):
        part = data[low : low + _PART + length - 1]
        if len(part) < length:
            continue
        sums = running_hash(part)
        at = np.arange(len(part) - GRAM + 1)
        grams = span_hash(sums, at, at + GRAM)
        chosen = _smallest((grams & ~_PLACE) | at.astype(np.uint64), length - GRAM + 1)
        whole = np.ones(len(chosen), bool)
        ends = offsets[1:-1] - low
        ends = ends[(ends > 0) & (ends < len(part))]
        crossing = (ends[:, None] - np.arange(1, length)).ravel()
        whole[crossing[(crossing >= 0) & (crossing < len(whole))]] = False
        edge = np.ones(len(chosen) + 1, bool)
        edge[1:-1] = (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1])
        edge = np.flatnonzero(edge)
        first, last = edge[:-1], edge[1:]
        own = whole[first]
        first, last = first[own], last[own]
        place = (chosen[first] & _PLACE).astype(np.int64)
        doc = np.searchsorted(offsets, first + low, "right") - 1
        lead = place - first
        run = span_hash(sums, first, last - 1 + length) + lead.astype(np.uint64)
        found.append((doc, first + low - offsets[doc], last - first, lead, grams[place], run))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _packed(start: np.ndarray, count: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """A run in one number: start, then 10 bits each for its windows and the anchor's distance."""
    return (start << 20) | (count << 10) | lead


def _unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return spans >> 20, (spans >> 10) & 1023, spans & 1023


def document_runs(docs: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``run``, ``doc_id`` and the packed ``span`` of every run.

    Of equal runs in a slice of the texts only the earliest keeps its anchor. The others are
    known to be ``repeated`` and get a number of their own instead, so text that repeats one
    phrase over and over does not send all its runs to one task.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            doc, start, count, lead, anchor, run = anchored_runs(texts.data, texts.offsets, length)
            ids = texts.ids[doc]
            order = np.lexsort((start, ids, run))
            repeated = np.zeros(len(run), bool)
            repeated[order[1:]] = run[order[1:]] == run[order[:-1]]
            own = mix(ids.astype(np.uint64) * np.uint64(1 << 24) + start.astype(np.uint64))
            anchor = np.where(repeated, own, anchor)
            columns = [anchor.view(np.int64), run.view(np.int64), ids, _packed(start, count, lead), repeated]
            yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "run", "doc_id", "span", "repeated"])

    return docs.mapInArrow(runs, "anchor long, run long, doc_id long, span long, repeated boolean")


def judged_runs(runs: DataFrame) -> DataFrame:
    """Per document the runs seen earlier (``seen``) and those to compare byte by byte (``open``)."""
    same_anchor = Window.partitionBy("anchor")
    same_run = Window.partitionBy("anchor", "run").orderBy("doc_id", "span")
    judged = (
        runs.repartition("anchor")
        .withColumn("_again", F.col("repeated") | (F.row_number().over(same_run) > 1))
        .withColumn("_shared", F.min("run").over(same_anchor) != F.max("run").over(same_anchor))
        .where("_again OR _shared")
    )
    return judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("_again"), F.col("span"))).alias("seen"), F.collect_list(F.when(~F.col("_again"), F.col("span"))).alias("open")
    )


def open_strings(texts: DataFrame, length: int) -> DataFrame:
    """Bytes of the open runs in pieces of at most ``STEP`` windows: ``core``, ``doc_id``, ``start``, ``piece``."""

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch, max_bytes=1 << 20):
                sums, raw = running_hash(data), data.tobytes()
                spans = rows.column("open")
                each = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
                start, count, lead = _unpacked(np.asarray(spans.flatten(), np.int64))
                doc = np.repeat(np.arange(rows.num_rows), each)
                anchor = at[:-1][doc] + start + lead
                ids = rows.column("doc_id").to_numpy()
                for step in range(0, length - GRAM + 1, STEP):
                    # Window starts lie ``step`` to ``step + STEP - 1`` bytes before the anchor.
                    first = np.maximum(anchor - lead, anchor - step - STEP + 1)
                    last = np.minimum(anchor - lead + count - 1, anchor - step)
                    has = np.flatnonzero(first <= last)
                    core = span_hash(sums, anchor[has] - step, anchor[has] - step - STEP + 1 + length) + np.uint64(step)
                    first, last, own = first[has], last[has] + length, doc[has]
                    yield pa.record_batch(
                        [
                            pa.array(core.view(np.int64)),
                            pa.array(ids[own]),
                            pa.array(first - at[:-1][own]),
                            pa.array([raw[a:b] for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                        ],
                        names=["core", "doc_id", "start", "piece"],
                    )

    return texts.select("doc_id", "text", "open").mapInArrow(pieces, "core long, doc_id long, start long, piece binary")


def repeat_intervals(common: list[int], before: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """Maximal repeats among sorted suffixes: common prefix, first and last rank.

    ``common[i]`` is the prefix that suffixes ``i`` and ``i + 1`` share; ``before[i]`` is the
    byte in front of suffix ``i``, negative and unique where it is unknown. The stack holds the
    open intervals; each carries the one byte in front of all its suffixes, or None.
    """
    stack: list[list] = []
    for i, shared in enumerate([*common, 0]):
        left, byte = i, before[i]
        while stack and stack[-1][0] > shared:
            depth, left, inner = stack.pop()
            byte = inner if inner == before[i] else None
            if byte is None and depth >= length:
                yield depth, left, i
            if stack and stack[-1][0] >= shared:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
        if shared >= length:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == byte else None
            else:
                stack.append([shared, left, byte])


def repeats_in(group: np.ndarray, pieces: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Maximal repeats among pieces of one group: rows and offsets of all occurrences, the bytes repeated, and which is earliest.

    Rows are in the order of the corpus, so the earliest occurrence has the smallest row, then
    the smallest offset.
    """
    width = length + STEP
    sizes = np.array([len(p) for p in pieces])
    table = np.zeros((len(pieces), width + STEP), np.uint8)
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(pieces), np.uint8)
    windows = sizes - length + 1
    row = np.repeat(np.arange(len(pieces)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffixes = np.zeros((len(row), width + 4), np.uint8)
    suffixes[:, :4] = group[row].astype(">u4").view(np.uint8).reshape(-1, 4)
    for o in range(STEP):
        own = offset == o
        suffixes[own, 4:] = table[row[own], o : o + width]
    order = np.argsort(suffixes.view(f"S{width + 4}").ravel(), kind="stable")
    row, offset, suffixes = row[order], offset[order], suffixes[order]
    left = sizes[row] - offset
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1) - 4, width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    before = np.where(offset > 0, table[row, offset - 1].astype(np.int64), -1 - np.arange(len(row)))
    # Blocks of suffixes with a long common prefix; those with one byte in front of all are implied by the suffixes one byte earlier.
    edges = np.flatnonzero(np.concatenate([[True], common < length, [True]]))
    first, last = edges[:-1], edges[1:]
    varied = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    for a, b in zip(first, last):
        if b - a > 1 and varied[b - 1] != varied[a]:
            for shared, low, high in repeat_intervals(common[a : b - 1].tolist(), before[a:b].tolist(), length):
                rows, offsets = row[a + low : a + high + 1], offset[a + low : a + high + 1]
                yield rows, offsets, shared, int(np.lexsort((offsets, rows))[0])


def repeated_spans(strings: DataFrame, length: int, chunk: int = 4096) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of every later occurrence of a maximal repeat.

    A bucket larger than ``chunk`` pieces is scanned in chunks; each next chunk starts with the
    pieces of the last one that held a window not seen before in the bucket.
    """

    def scan(core: np.ndarray, ids: np.ndarray, starts: np.ndarray, pieces: list[bytes], old: int) -> tuple[pa.RecordBatch, np.ndarray]:
        change = np.concatenate([[0], np.cumsum(core[1:] != core[:-1])])
        many = np.bincount(change)[change] > 1
        rows = np.flatnonzero(many)
        fresh = np.ones(len(core), bool)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(rows):
            covered = np.zeros((len(rows), STEP), bool)
            for row, offset, shared, first in repeats_in(change[rows], [pieces[i] for i in rows], length):
                later = np.ones(len(row), bool)
                later[first] = False
                row, offset = row[later], offset[later]
                for o in range(shared - length + 1):
                    covered[row, np.minimum(offset + o, STEP - 1)] = True
                new = rows[row] >= old
                out.append((ids[rows[row[new]]], starts[rows[row[new]]] + offset[new], np.full(new.sum(), shared)))
            windows = np.array([len(pieces[i]) - length + 1 for i in rows])
            fresh[rows] = covered.sum(axis=1) < windows
        columns = [np.concatenate(c) if out else np.empty(0, np.int64) for c in (zip(*out) if out else ((), (), ()))]
        return pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["doc_id", "start", "size"]), fresh

    def repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        texts: list[bytes] = []
        old = 0
        for batch in batches:
            for low in range(0, batch.num_rows, chunk):
                some = batch.slice(low, chunk)
                held = [np.concatenate([h, some.column(c).to_numpy()]) for h, c in zip(held, ("core", "doc_id", "start"))]
                texts += some.column("piece").to_pylist()
                last = int(np.searchsorted(held[0], held[0][-1]))
                if last == 0 and len(texts) - old < chunk:
                    continue
                found, fresh = scan(*held, texts, old)
                yield found
                # Of the last bucket, which may go on, keep what later pieces can repeat.
                keep = last + np.flatnonzero(fresh[last:])
                held, texts = [h[keep] for h in held], [texts[i] for i in keep]
                old = len(texts)
        if len(texts) > old:
            yield scan(*held, texts, old)[0]

    ordered = strings.repartition("core").sortWithinPartitions("core", "doc_id", "start")
    return ordered.mapInArrow(repeats, "doc_id long, start long, size long")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes), ``kept`` (bytes) per document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    judged = judged_runs(document_runs(texts, length)).checkpoint()
    # Both joins take all texts by document, so Spark shuffles the texts once and reads them twice.
    strings = open_strings(texts.join(judged.select("doc_id", "open"), "doc_id", "left"), length)
    partly = repeated_spans(strings, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("partly"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in row_slices(batch):
                seen, partly = rows.column("seen").to_pylist(), rows.column("partly").to_pylist()
                found: list[tuple] = []
                for i in range(rows.num_rows):
                    text = data[at[i] : at[i + 1]]
                    start, count, _ = _unpacked(np.array(seen[i] or [], np.int64))
                    more = np.array([(p["start"], p["start"] + p["size"]) for p in partly[i] or []], np.int64).reshape(-1, 2)
                    depth = np.zeros(len(text) + 1, np.int32)
                    np.add.at(depth, np.concatenate([start, more[:, 0]]), 1)
                    np.add.at(depth, np.concatenate([start + count - 1 + length, more[:, 1]]), -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    found.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = texts.join(judged.select("doc_id", "seen"), "doc_id", "left").join(partly, "doc_id", "left")
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_removal_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 100-byte strings from all documents and tell what is left of each."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

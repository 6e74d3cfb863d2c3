"""Removal of lines that repeat, exactly or within a few edits, anywhere in the corpus.

Two lines are alike when at most ``edits`` bytes have to be inserted, deleted or replaced to
turn one into the other. A line is cut into ``edits + 1`` segments; whatever the edits are,
one segment of the shorter line stays whole and stands in the longer one, moved by no more
than the edits before it. So each line is indexed under its own segments and probes for those
of lines up to ``edits`` bytes shorter, at the few places where they can still lie. Where many
lines share a segment but differ elsewhere, as edited copies of a long line do, they are
indexed once more, under all that is left of a line without ``edits`` of its six parts.
Candidate pairs are decided by a banded bit-parallel edit distance.

Lines alike, directly or through others, form a class; its earliest occurrence stays
(smallest document id, then line). Lines are compared without white space at their ends.
Lines shorter than ``min_bytes`` are alike only when they are equal: many of them differ by a
few bytes and mean something else. Blank lines do not count and stay. NULL and empty texts have
no lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.links import linked_components, stored
from crashlens.llm.text_spans import Texts, Words, find_words, mix, row_slices, running_hash, span_hash, text_slices

_BREAK = np.zeros(256, bool)
_BREAK[10] = True


def long_lines(texts: Texts, min_bytes: int) -> Words:
    """Trimmed spans of the lines with at least ``min_bytes`` bytes."""
    words = find_words(texts.data, texts.offsets)
    lines = find_words(texts.data, texts.offsets, _BREAK)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends) - 1
    full = first <= last
    starts, ends = words.starts[first[full]], words.ends[last[full]]
    long = ends - starts >= min_bytes
    starts = starts[long]
    return Words(starts, ends[long], np.searchsorted(starts, texts.offsets))


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """Keys of each line's own segments and of its probes, one column each; 0 where a probe has no room."""
    size, parts = ends - starts, edits + 1
    columns = []
    for shorter in range(edits + 1):
        indexed = size - shorter
        short = indexed // parts
        for part in range(parts):
            # The last ``indexed % parts`` segments are one byte longer.
            at = part * short + np.maximum(0, part - (parts - indexed % parts))
            width = short + (part >= parts - indexed % parts)
            kind = mix((indexed * 16 + part).astype(np.uint64))
            low, high = max(-part, shorter - (edits - part)), min(part, shorter + (edits - part))
            for shift in range(low, high + 1):
                fits = (at + shift >= 0) & (at + shift + width <= size) & (width > 0)
                first = starts + np.where(fits, at + shift, 0)
                key = mix(span_hash(sums, first, first + np.where(fits, width, 0)) + kind)
                columns.append(np.where(fits, key, np.uint64(0)))
    return np.stack(columns, axis=1)


def remainder_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int, parts: int = 6) -> tuple[np.ndarray, int]:
    """Keys of what is left of each line without ``edits`` of its parts, one column each, and how many are its own.

    All edits between two lines fall into ``edits`` parts of the shorter one. What stands
    between those parts is in the other line too, moved by the edits before it. The first
    columns are a line's own keys, the others its probes for lines that are shorter or have
    moved parts.
    """
    size, columns = ends - starts, []
    for shorter in range(edits + 1):
        cuts = [(size - shorter) * part // parts for part in range(parts + 1)]
        moves = [(0, *m, shorter) for m in product(range(-edits, edits + 1), repeat=edits - 1)] if edits else [(0,)]
        # Of two lines of one length, one sees the other's first moved part further right.
        moves = [m for m in moves if np.abs(np.diff(m)).sum() <= edits and (shorter or next(filter(None, m), 0) >= 0)]
        for move in sorted(moves, key=lambda m: np.abs(m).sum()):
            for number, out in enumerate(combinations(range(parts), edits)):
                key, low = mix(((size - shorter) * 1024 + number).astype(np.uint64)), 0
                for shift, part in zip(move, (*out, parts)):
                    a, b = (starts + np.clip(at + shift, 0, size) for at in (low, cuts[part]))
                    key = mix(key + span_hash(sums, a, b))
                    low = cuts[min(part + 1, parts)]
                columns.append(key)
    return np.stack(columns, axis=1), len(list(combinations(range(parts), edits)))


def pair_parities(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per line, which of 64 hash buckets hold an odd number of its pairs of neighbouring bytes.

    An edit changes at most four of these bits.
    """
    pairs = mix(data[:-1].astype(np.uint64) * np.uint64(256) + data[1:])
    odd = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.uint64(1) << (pairs & np.uint64(63)))])
    return odd[np.maximum(ends - 1, starts)] ^ odd[starts]


def close_pairs(rows: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of lines of different components that are equal but for ``edits`` of their parts.

    Pairs that differ in more pairs of neighbouring bytes than ``edits`` can change are left out.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, data, at in row_slices(batch):
                keys, own = remainder_keys(running_hash(data), at[:-1], at[1:], edits)
                order = np.argsort(keys, axis=1, kind="stable")
                ordered = np.take_along_axis(keys, order, axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
                line, column = np.nonzero(new)
                ids, components = (some.column(c).to_numpy()[line] for c in ("id", "component"))
                parities = pair_parities(data, at[:-1], at[1:]).view(np.int64)[line]
                columns = {"key": ordered[new].view(np.int64), "id": ids, "component": components, "own": order[line, column] < own, "odd": parities}
                yield pa.record_batch([pa.array(c) for c in columns.values()], names=list(columns))

    lines = texts.join(rows.select("id", "component").distinct(), "id").select("id", "component", F.col("text").cast("string"))
    keys = stored(lines.mapInArrow(index, "key long, id long, component long, own boolean, odd long"))
    own = keys.where("own").select("key", F.col("id").alias("_id"), F.col("component").alias("_component"), F.col("odd").alias("_odd"))
    near = F.bit_count(F.col("odd").bitwiseXOR(F.col("_odd"))) <= 4 * edits
    met = keys.join(own, "key").where("component != _component AND (NOT own OR id < _id)").where(near)
    return met.select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b")).distinct()


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether the edit distance is at most ``edits`` (up to 31), looking only at a 64-bit band of diagonals.

    Bits of ``up`` and ``down`` say where the distance grows or shrinks down the current
    column of the band, which moves one row down with each byte of the shorter text.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    if a == b:
        return True
    if len(b) <= edits:
        # A common beginning does not change the distance and gives the band its room.
        a, b = bytes(edits + 1) + a, bytes(edits + 1) + b
    full = (1 << 64) - 1
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full << (63 - edits) & full, 0, edits
    edge, most = 1 << 62, 2 * edits + len(b) - len(a)
    for i, c in enumerate(b):
        shift = i + edits - 63
        match = places.get(c, 0)
        match = (match >> shift if shift >= 0 else match << -shift) & full
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        right_up = down | ~(diagonal | up) & full
        right_down = diagonal & up
        if i < len(a) - edits:
            distance += not diagonal >> 63
        else:
            distance += bool(right_up & edge) - bool(right_down & edge)
            edge >>= 1
        if distance > most:
            return False
        up = right_down | ~((diagonal >> 1) | right_up) & full
        down = (diagonal >> 1) & right_up
    return distance <= edits


def line_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the hashes of its lines in order, without blank ones."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches):
            lines = long_lines(texts, 1)
            ids = span_hash(running_hash(texts.data), lines.starts, lines.ends).view(np.int64)
            yield pa.record_batch([pa.array(texts.ids), pa.ListArray.from_arrays(pa.array(lines.bounds.astype(np.int32)), pa.array(ids))], names=["doc_id", "lines"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, lines array<long>")


def _once(texts: Texts, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hash sums, and id, start and end of each distinct long line of a slice."""
    sums, lines = running_hash(texts.data), long_lines(texts, min_bytes)
    ids, one = np.unique(span_hash(sums, lines.starts, lines.ends).view(np.int64), return_index=True)
    return sums, ids, lines.starts[one], lines.ends[one]


def line_classes(docs: DataFrame, edits: int, min_bytes: int) -> DataFrame:
    """``id`` and ``component`` of every line that has others alike."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in text_slices(batches):
            sums, ids, starts, ends = _once(slice_, min_bytes)
            keys = segment_keys(sums, starts, ends, edits)
            filled = keys != 0
            yield pa.record_batch([pa.array(keys[filled].view(np.int64)), pa.array(np.repeat(ids, filled.sum(axis=1)))], names=["key", "id"])

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in text_slices(batches):
            _, ids, starts, ends = _once(slice_, min_bytes)
            raw = slice_.data.tobytes()
            yield pa.record_batch([pa.array(ids), pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], names=["id", "text"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [within_edits(x.as_py(), y.as_py(), edits) for x, y in zip(batch.column("_left"), batch.column("_right"))]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return linked_components(
        texts.mapInArrow(index, "key long, id long"),
        lambda ids: texts.mapInArrow(spell, "id long, text binary").join(ids, "id").groupBy("id").agg(F.min("text").alias("text")),
        lambda pairs: pairs.mapInArrow(compare, "a long, b long"),
        lambda rows, texts: close_pairs(rows, texts, edits),
    )


def kept_lines(docs: DataFrame, edits: int = 2, min_bytes: int = 32) -> DataFrame:
    """``doc_id``, ``n_lines`` (without blank ones) and ``kept`` (their numbers, from 0, that stay) per document."""
    ids = line_ids(docs).checkpoint()
    first = ids.select("doc_id", F.posexplode("lines").alias("line", "id")).groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    classes = first.join(line_classes(docs, edits, min_bytes), "id", "left").groupBy(F.coalesce("component", "id").alias("class"))
    kept = classes.agg(F.min("first").alias("first")).select("first.*").groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("kept"))
    none = F.array().cast("array<int>")
    return ids.select("doc_id", F.size("lines").alias("n_lines")).join(kept, "doc_id", "left").withColumn("kept", F.coalesce("kept", none))


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_bytes: int = 32) -> DataFrame:
    """The documents, with all their columns, after removal of repeated lines from ``text``.

    Documents of which nothing but blank lines would be left go.
    Where there is a column ``n_chars`` it is set to the new length.
    """
    marks = kept_lines(docs, edits, min_bytes).where("n_lines = 0 OR size(kept) > 0")
    names = docs.columns
    mark = f"{max(names, key=len)}_kept"  # longer than any name there is
    changed = marks.select("doc_id", F.when(F.size("kept") < F.col("n_lines"), F.col("kept")).alias(mark))
    joined = docs.join(changed, "doc_id").select(*names, mark)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, kept in zip(batch.column("text").to_pylist(), batch.column(mark).to_pylist()):
                if kept is not None:
                    stay, number, out = set(kept), 0, []
                    for line in text.split("\n"):
                        if not line.strip(" \t\n\v\f\r"):
                            out.append(line)
                        else:
                            if number in stay:
                                out.append(line)
                            number += 1
                    text = "\n".join(out)
                texts.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(names)

    out = joined.mapInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else out


def line_removal_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has, how many repeat earlier ones, and the numbers of those that stay."""
    marks = kept_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return marks.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_removed"), "kept")

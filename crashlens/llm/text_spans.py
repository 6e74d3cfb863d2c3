"""Words, shingles and hashes of many texts at once, on the bytes Arrow hands to a task.

Texts are treated as UTF-8 bytes. A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return. Every function works on a slice of
documents whose bytes lie end to end, so the cost per document is a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """A slice of documents: their ids, bytes end to end, and where each begins and ends."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words; document ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the offsets of its rows; NULL is empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def row_slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows of a batch with at most ``max_bytes`` of text, or one longer text alone."""
    data, at = bytes_and_offsets(batch.column(text))
    first, rows = 0, batch.num_rows
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[Texts]:
    """Documents (``doc_id``, ``text``) in slices of bounded size."""
    for batch in batches:
        for rows, data, at in row_slices(batch, max_bytes=max_bytes):
            yield Texts(rows.column("doc_id").to_numpy(zero_copy_only=False), data, at)


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> Words:
    """Runs of bytes that are not ``breaks``; no run crosses from one document to the next."""
    inside = ~breaks[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit sways every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 << 20:
            _powers[base] = have
    return have


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def shingle_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each document's runs.

    A document with fewer words, but at least one, has its whole sequence as its only run.
    """
    n = len(hashes)
    factor = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(size)]
    runs = np.zeros(max(0, n - size + 1), np.uint64)
    for i in range(size):
        runs += hashes[i : i + len(runs)] * factor[i]
    runs = mix(runs)
    counts = np.diff(words.bounds)
    kept = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    sizes = kept.copy()
    sizes[short] = 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(bounds[-1], np.uint64)
    if kept.any():
        within = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)
        out[np.repeat(bounds[:-1], kept) + within] = runs[np.repeat(words.bounds[:-1], kept) + within]
    for d in short:
        a, b = words.bounds[d], words.bounds[d + 1]
        whole = np.uint64(b - a)
        for i, h in enumerate(hashes[a:b]):
            whole = np.uint64((int(whole) + int(h) * int(factor[i])) & 0xFFFFFFFFFFFFFFFF)
        out[bounds[d]] = mix(np.array([whole], np.uint64))[0]
    return out, bounds


def hashed_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Words of the lower-cased (A-Z only) texts and their hashes."""
    data = LOWER[texts.data]
    words = find_words(data, texts.offsets)
    return words, span_hash(running_hash(data), words.starts, words.ends)

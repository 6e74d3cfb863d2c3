"""Spelling variants: words of a corpus that differ by one character from a far more frequent word.

A word is a run of Latin letters, A-Z lower-cased. Two words are near if one inserted, deleted or
replaced character turns one into the other. The shorter of two near words is cut in half: one edit
leaves the other word's first or last part equal to one of the halves. So words that share a half
are brought together, ordered by what they have besides it, and compared by walking down that
ordered list with the rows of the edit matrix: a row is kept for as long as the next word
begins with the same characters, and once a row has no cell below two, all words that begin alike
are skipped.

Only distinct words with their counts are shuffled, however often one occurs. Rows of ``docs`` that
occur twice count twice; a NULL or empty text has no words; a text may be of any length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.links import stored
from crashlens.llm.text_spans import LOWER, row_slices

LETTERS = re.compile("[a-zÀ-ÿ]+")
# Sorts after every text that begins with what stands before it.
LAST = "\U0010ffff"


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for _, data, at in row_slices(batch):
                lower = LOWER[data].tobytes()
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    counts.update(LETTERS.findall(lower[a:b].decode()))
                if len(counts) > 500_000:
                    yield taken()
        yield taken()

    parts = docs.select("text").mapInArrow(count, "word string, n long").where(F.char_length("word") >= min_length)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def shared_halves(counts: DataFrame) -> DataFrame:
    """Every word under each half through which it can meet a near one.

    Words of ``length`` characters are ``own`` rows: their first or last half is the key. Words with
    one character more come as guests. ``rest`` is the word without the half, read away from it.
    """
    size = F.char_length("word")

    def rows(own: bool):
        length = size if own else size - 1
        first = F.floor(length / 2).cast("int")
        last = length - first
        head = (F.lit(True), F.substring("word", F.lit(1), first), F.substring("word", first + 1, size))
        tail = (F.lit(False), F.substring("word", size - last + 1, last), F.reverse(F.substring("word", F.lit(1), size - last)))
        return [F.struct(F.lit(own).alias("own"), length.cast("int").alias("length"), *[c.alias(n) for c, n in zip(x, ("is_head", "half", "rest"))]) for x in (head, tail)]

    return counts.select("n", F.inline(F.array(*rows(True), *rows(False))))


def one_edit_apart(words: Sequence[str], word: str) -> Iterator[int]:
    """Places of those among the ordered distinct ``words`` that one edit turns into ``word``.

    ``rows[i]`` has the edits between the first ``i`` characters of the current word and the first
    ``i - 1``, ``i`` and ``i + 1`` of ``word``; no other cell can be below two.
    """
    padded, size = f"{word}\0\0", len(word)
    rows = [(2, 0, 1)]
    at, before = 0, ""
    while at < len(words):
        now = words[at]
        depth, most = 0, min(len(rows) - 1, len(now))
        while depth < most and now[depth] == before[depth]:
            depth += 1
        del rows[depth + 1 :]
        left, middle, right = rows[depth]
        while depth < len(now) and depth <= size:
            c = now[depth]
            new_left = min(left + (depth == 0 or padded[depth - 1] != c), middle + 1)
            new_middle = min(middle + (padded[depth] != c), right + 1, new_left + 1)
            right = min(right + (padded[depth + 1] != c), new_middle + 1)
            left, middle = new_left, new_middle
            depth += 1
            rows.append((left, middle, right))
            if left > 1 and middle > 1 and right > 1:
                break
        before = now
        if depth < len(now):  # too far already, or too long: so are all that begin alike
            at = bisect_left(words, now[:depth] + LAST, at + 1)
            continue
        if {size + 1: left, size: middle, size - 1: right}.get(len(now)) == 1:
            yield at
        at += 1


def near_words(counts: DataFrame) -> DataFrame:
    """Per word its count ``n``, ``n_near`` (how many words are near) and ``best``, the most frequent of them.

    ``best`` has ``less`` (minus its count) and ``word``; among equally frequent words the first in
    code-point order is taken.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["is_head", "length", "half", "rest", "own", "n"]
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in columns)))
        out: list[tuple] = []
        for (is_head, length, half), group in groupby(rows, lambda r: r[:3]):
            rests, own, ns = zip(*(r[3:] for r in group))
            whole = [half + r if is_head else r[::-1] + half for r in rests]
            near: list[int] = [0] * len(rests)
            best: list[tuple[int, str] | None] = [None] * len(rests)
            for i, rest in enumerate(rests):
                if not own[i]:
                    continue
                for j in one_edit_apart(rests, rest):
                    # Two own words meet twice, and words that share both halves meet under the first.
                    if own[j] and j < i or not is_head and whole[i][: length // 2] == whole[j][: length // 2]:
                        continue
                    for a, b in ((i, j), (j, i)):
                        near[a] += 1
                        best[a] = min(best[a] or (0, ""), (-ns[b], whole[b]))
            out += [(whole[i], ns[i], near[i], best[i] and {"less": best[i][0], "word": best[i][1]}) for i in range(len(rests)) if near[i] or own[i] and is_head]
            if len(out) > 20_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.struct([("less", pa.int64()), ("word", pa.string())])]
        return pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], names=["word", "n", "n_near", "best"])

    key = ["is_head", "length", "half"]
    together = shared_halves(counts).repartition(*key).sortWithinPartitions(*key, "rest")
    found = together.mapInArrow(compare, "word string, n long, n_near long, best struct<less: long, word: string>")
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each ``form`` to the last one: ``word`` and ``root`` of every word that has a form.

    Each round doubles the steps taken. Forms grow in frequency, so no way leads back.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = stored(roots.join(ahead, "root", "left"))
        roots = stepped.select("word", F.coalesce("_next", "root").alias("root"))
        if stepped.where("_next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of at least ``min_length`` characters and ``min_count`` occurrences, with its usual form.

    Returns ``word``, ``form`` (its most frequent near word if that occurs at least ``ratio`` times
    as often, else NULL), ``root`` (the last word reached from form to form, the word itself without
    one), ``n``, ``n_near`` and ``form_n``.
    """
    words = near_words(word_counts(docs, min_length, min_count))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    words = stored(words.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

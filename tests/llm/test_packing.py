"""Packing: tokens against the published split pattern, and every rule of a batch."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import regex

from crashlens.llm import packing

# Byte-level vocabularies of this kind split texts by this pattern.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MERGES = [b"th", b"he", b"  ", b" t", b" th", b"\n\n", b"ed", b"    ", "é".encode(), b"'s"]
RANKS = {t: i for i, t in enumerate([*(bytes([i]) for i in range(256)), *MERGES])}


def merged(part: bytes) -> list[int]:
    """Join the pair of neighbours with the lowest rank until none is left."""
    pieces = [part[i : i + 1] for i in range(len(part))]
    while True:
        ranks = [(RANKS[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in RANKS]
        if not ranks:
            return [RANKS[p] for p in pieces]
        _, i = min(ranks)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]


def test_tokens():
    tokenizer, draw = packing.Tokenizer(RANKS), random.Random(1)
    for _ in range(2000):
        # Made-up texts with much white space of several kinds.
        text = "".join(draw.choice(["the", "heed", " ", " ", "\n", "\t", " ", " ", "\x1c", "12", "é's", "..", ""]) for _ in range(draw.randint(0, 12)))
        assert tokenizer.tokens(text) == [t for part in SPLIT.findall(text) for t in merged(part.encode())]


def test_pieces_and_batches(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["the", "heed", "x"]) for _ in range(draw.choice([1, 4, 30, 200]))) for _ in range(400)] + [None, "", "  \n", "the end"]
    rows = [*enumerate(texts), (len(texts) - 1, "the end")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, piece int, tokens string")
    got = packing.pack(docs, RANKS, max_tokens=50, buckets=4, token_budget=400).collect()
    tokenizer, found, batches = packing.Tokenizer(RANKS), defaultdict(list), defaultdict(list)
    for r in got:
        assert r.n_tokens == len(r.tokens) <= 50
        found[r.doc_id].append((r.piece, r.tokens))
        batches[r.batch_id].append(r)
    for i, text in enumerate(texts[:-1]):
        own = sorted(found[i])
        assert [p for p, _ in own] == list(range(len(own))) and all(len(t) == 50 for _, t in own[:-1])
        assert [t for _, tokens in own for t in tokens] == tokenizer.tokens(text or "")
    assert len(found[len(texts) - 1]) == 2
    lengths = sorted({r.bucket_tokens for r in got})
    assert all(r.bucket_tokens == min(n for n in lengths if n >= r.n_tokens) for r in got)
    open_batches = defaultdict(int)
    for batch in batches.values():
        (size,) = {r.bucket_tokens for r in batch}
        assert len(batch) <= 400 // size
        open_batches[size] += len(batch) < 400 // size
    assert set(open_batches.values()) <= {0, 1}


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 1_000_000 + "the end", "t" * 300_000])
def test_very_long_runs(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert sum(r.n_tokens for r in packing.pack(docs, RANKS).select("n_tokens").collect()) == len(packing.Tokenizer(RANKS).tokens(text)) > 0

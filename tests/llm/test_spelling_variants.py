"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from crashlens.llm import spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slip(draw: random.Random, word: str) -> str:
    i = draw.randrange(len(word))
    return draw.choice([word[:i] + word[i + 1 :], word[:i] + draw.choice("abé") + word[i:], word[:i] + draw.choice("abé") + word[i + 1 :]])


def test_one_edit_apart():
    draw = random.Random(2)
    for _ in range(300):
        words = sorted({"".join(draw.choice("ab") for _ in range(draw.randint(0, 6))) for _ in range(40)})
        for word in [*words[:5], "", "abba"]:
            assert [words[i] for i in spelling_variants.one_edit_apart(words, word)] == [w for w in words if near(w, word)]


def test_variants(spark):
    draw = random.Random(4)
    # Made-up words from few letters, with slips of the pen and slips of these.
    words = ["".join(draw.choice("abcé") for _ in range(draw.randint(4, 13))) for _ in range(60)]
    for _ in range(2):
        words += [slip(draw, draw.choice(words)) for _ in range(150)]
    frequent = {w: draw.choice([1, 4, 5, 30, 160]) for w in words}
    running = [w.upper().replace("É", "é") if draw.random() < 0.2 else w for w, n in frequent.items() for _ in range(n)]
    draw.shuffle(running)
    texts = ["\n1 ".join(running[i : i + 97]) for i in range(0, len(running), 97)] + [None, "", "§ 12", "Ébéébé " * 3000]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")

    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    want = {}
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(v, w))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        want[w] = (form, n, len(others), form and counts[form])

    def root(word: str) -> str:
        return root(want[word][0]) if want[word][0] else word

    got = {r.word: r for r in spelling_variants.spelling_variants(docs).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    assert {w: r.root for w, r in got.items()} == {w: root(w) for w in want}
    assert any(root(w) != f for w, (f, *_) in want.items() if f)


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0

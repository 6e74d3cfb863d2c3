"""The corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import benchmark_leaks, digest_index, linear_models, maxent_lm, ngram_join, packing, quality, repeated_lines, repeated_passages, toxicity, warc

SPACES = " \t\n\v\f\r"
WORDS = "amber basin cedar delta ember fjord grove heron inlet jetty knoll larch marsh north otter pines quail ridge stone tidal".split()


def texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Made-up documents: fresh text, edited copies, repeated rows, one long periodic text, empty and NULL."""
    draw = random.Random(seed)
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        if rows and draw.random() < 0.4:
            words = draw.choice(rows)[1].split(" ")
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
        else:
            words = [draw.choice(WORDS) + draw.choice(["", "s", "\n", "."]) for _ in range(draw.choice([1, 3, 12, 60, 200]))]
        rows.append((i, " ".join(words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n "), (n + 3, "tidal " * 900), (n + 4, rows[3][1])]


def frame(spark, rows):
    """Documents with a column more, named as one of the results."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def components(n: int, links) -> list[int]:
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    rows, seen, want = texts(seed), set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                gone[s : s + 100] = b"x" * 100
            seen.add(raw[s : s + 100])
        want[i] = (len(raw), sum(map(bool, gone)), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(raw, gone) if not g))
    got = repeated_passages.without_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_exact_copies_and_a_second_batch(spark):
    rows = texts(3)
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    index = digest_index.DigestIndex(spark, f"digests_{random.randrange(10**9)}", buckets=4)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in index.add(frame(spark, rows)).collect()}
    assert got == {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    later = {r.doc_id: r.kept for r in index.add(frame(spark, [(900, rows[3][1]), (901, "not seen before")])).collect()}
    assert later == {900: False, 901: True}
    # A better text of a later batch takes over; the anti-join reads the index without shuffling it.
    longer = {r.doc_id: (r.keep_id, r.kept) for r in index.add(frame(spark, [(902, f"{rows[3][1]} \n "), (903, "notseenbefore")])).collect()}
    assert longer == {902: (902, True), 903: (901, False)}
    index.drop()


def test_exact_copies_in_batches_leave_no_table(spark):
    rows = texts(17)
    tables = len(spark.catalog.listTables())
    want: dict[str, list] = {}
    for i, text in rows:
        want.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in digest_index.exact_copies(frame(spark, rows), batches=3).collect()}
    assert got == {i: (min(g)[1], len(g), min(g)[1] == i) for g in want.values() for _, i in g}
    assert len(spark.catalog.listTables()) == tables
    assert digest_index.exact_copies(frame(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_ngram_components(spark, words, percent):
    rows = texts(4)
    sets = []
    for _, text in rows:
        own = words_of(text)
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    links = [(a, b) for b in range(len(rows)) for a in range(b) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(frame(spark, rows), words, percent).collect()}
    assert got == {i: (len(sets[i]), c) for i, c in enumerate(components(len(rows), links))}


@pytest.mark.parametrize("percent", [80, 85])
def test_barely_similar_sets_share_a_subset(percent):
    subsets, draw = ngram_join.Subsets(percent), np.random.default_rng(5)
    for size in range(1, 61):
        for lacking in range(size):
            # Pairs of sets, the second without some elements of the first and with as many others as may be.
            common = size - lacking
            added = common * 100 // percent - size
            if added < 0:
                break
            elements = draw.integers(0, 1 << 63, (200, size + added), np.uint64)
            pairs = [half for row in elements for half in (row[:size], row[lacking:])]
            data, bounds = np.concatenate([np.sort(p) for p in pairs]), np.concatenate([[0], np.cumsum([len(p) for p in pairs])])
            rows, keys = map(np.concatenate, zip(subsets.small(data, bounds), subsets.large(data, bounds)))
            either = np.unique(np.stack([keys, rows.astype(np.uint64)], axis=1), axis=0)
            shared = (either[1:, 0] == either[:-1, 0]) & (either[1:, 1] // 2 == either[:-1, 1] // 2)
            assert len(np.unique(either[1:, 1][shared] // 2)) == 200, (size, lacking, added)


def distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines(spark):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdefgh ") for _ in range(50)) for _ in range(12)]
    rows = []
    for i in range(40):
        lines = []
        for _ in range(draw.randint(0, 4)):
            line = list(draw.choice(base))
            for _ in range(draw.choice([0, 1, 2, 4])):
                line[draw.randrange(len(line))] = draw.choice(["x", "yz", ""])
            lines.append("".join(line))
        rows.append((i, "\n".join([*lines, " ", draw.choice(["short", "shore", " short "])])))
    rows.append((40, None))
    found = [(i, n, x.encode()) for i, t in rows for n, x in enumerate(y for y in (z.strip(SPACES) for z in (t or "").split("\n")) if y)]
    links = [(a, b) for b in range(len(found)) for a in range(b) if found[a][2] == found[b][2] or min(len(found[a][2]), len(found[b][2])) >= 32 and distance(found[a][2], found[b][2]) <= 2]
    want: dict[int, list[int]] = {i: [] for i, _ in rows}
    for k, c in enumerate(components(len(found), links)):
        if c == k:
            want[found[k][0]].append(found[k][1])
    docs = frame(spark, rows)
    assert {r.doc_id: r.kept for r in repeated_lines.kept_lines(docs).collect()} == want
    named = docs.withColumnRenamed("score", "_kept")
    assert repeated_lines.without_repeated_lines(named).schema == named.schema
    assert repeated_lines.without_repeated_lines(named).count() == repeated_lines.without_repeated_lines(docs).count()


def test_documents_keep_their_own_short_lines(spark):
    footer = "Shared under the terms of the common licence."
    rows = [(1, f"first\n{footer}"), (2, f"a list\n\nof its own\n{footer}"), (3, f"first\n \n{footer}"), (4, footer), (5, ""), (6, None)]
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "a list\n\nof its own", 5: "", 6: None}


def test_lines_within_edits_share_what_is_left():
    draw = random.Random(8)
    for edits in (0, 1, 2, 3):
        for _ in range(150):
            one = [draw.choice("abcdefgh ") for _ in range(draw.randint(32, 70))]
            two = list(one)
            for _ in range(edits):
                two[draw.randrange(len(two))] += draw.choice(["x", ""])
                two[draw.randrange(len(two))] = draw.choice(["", "y"])
            lines = ["".join(one).encode(), "".join(two).encode()]
            if distance(*lines) > edits:
                continue
            at = np.cumsum([0, *map(len, lines)])
            data = np.frombuffer(b"".join(lines), np.uint8)
            one_odd, two_odd = repeated_lines.pair_parities(data, at[:-1], at[1:]).tolist()
            assert (one_odd ^ two_odd).bit_count() <= 4 * edits
            sums = repeated_lines.running_hash(data)
            keys, own = repeated_lines.remainder_keys(sums, at[:-1], at[1:], edits)
            assert set(keys[0, :own]) & set(keys[1]) or set(keys[1, :own]) & set(keys[0])


def test_language_model_counts(spark):
    rows = texts(6)
    docs = frame(spark, rows).select("doc_id", "text").withColumn("held_out", maxent_lm.held_out(maxent_lm.F.col("doc_id")))
    counts, rare = maxent_lm.count_words(docs, most_frequent=4)
    weights = maxent_lm.train(docs.where("NOT held_out"), counts)
    got = maxent_lm.score(docs, counts, rare, weights).collect()
    known = Counter(w for r in got if not r.held_out for w in [*words_of(dict(rows)[r.doc_id]), None])
    assert len(got) == len(rows)
    for r in got:
        own = [*words_of(dict(rows)[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(known[w] > 0 for w in own), sum(known.values()))
        assert math.isclose(r.base_score, sum(math.log10((known[w] + 1) / (sum(known.values()) + len(known) + 1)) for w in own), rel_tol=1e-9)

    # After any words, the probabilities of all known words, the end, and a new word of each class add up to one.
    def tokens_and_features(text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        tokens = maxent_lm.tokens_of(maxent_lm.Texts(np.array([0]), data, np.array([0, len(data)])))
        return tokens, maxent_lm.features_of(tokens, weights.shape[1])

    classes, every = np.arange(maxent_lm.CLASSES), {}
    for before in ("", "amber ", "grove tidal "):
        at = len(before.split())
        features = np.repeat(tokens_and_features(f"{before}x")[1][:, at : at + 1], len(classes), axis=1)
        of_class = np.exp(maxent_lm.class_logs(weights, features, classes))
        assert math.isclose(of_class.sum(), 1, rel_tol=1e-5)
        every = {w: int(tokens_and_features(w or "")[0].classes[0]) for w in known}
        total = sum(of_class[c] * (known[w] + 1) / counts.class_mass[c] for w, c in every.items()) + (of_class / counts.class_mass)[:-1].sum()
        assert math.isclose(total, 1, rel_tol=1e-5)

    # The score of a text is the sum over its tokens.
    for r in got[::7]:
        tokens, features = tokens_and_features(dict(rows)[r.doc_id] or "")
        shares = [(known[w] + 1) / counts.class_mass[c] for w, c in zip([*words_of(dict(rows)[r.doc_id]), None], tokens.classes)]
        want = (maxent_lm.class_logs(weights, features, tokens.classes).sum() + np.log(shares).sum()) / math.log(10)
        assert math.isclose(r.score, want, rel_tol=1e-6)


def test_bucket_lengths_pad_least():
    draw = random.Random(7)
    sizes = {draw.randint(1, 40): draw.randint(1, 9) for _ in range(9)}
    from itertools import combinations

    def padding(cuts) -> int:
        return sum(n * (min(c for c in cuts if c >= s) - s) for s, n in sizes.items())

    best = min(padding([*c, max(sizes)]) for k in range(3) for c in combinations(sizes, k))
    assert padding(packing.bucket_lengths(sizes, 3)) == best
    assert packing.bucket_lengths({}, 3) == []


def test_page_archives(spark, scratch_dir):
    # Made-up pages; two share a payload, one has neither address nor text.
    pages = [(1, "http://a.example/x y", "<p>one</p>" * 50), (2, None, None), (3, "http://b.example", "<p>one</p>" * 50), (4, "http://c.example", "é" * 300000)]
    marked = warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    manifest = warc.write_archives(marked, scratch_dir, warc.build_dictionary(marked))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(manifest, scratch_dir).collect()}
    assert got == {i: (len((h or "").encode()), warc.payload_digest((h or "").encode()), "revisit" if i == 1 else "response", 3 if i == 1 else None) for i, _, h in pages}
    # Digests of the empty text and of "abc", as published with SHA-1.
    assert warc.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and warc.payload_digest(b"abc") == "VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


def test_revisits_of_payloads_that_many_pages_share(spark):
    draw = random.Random(12)
    # Made-up pages: half share one payload, one row is given twice.
    pages = [(i, None, "same" if i % 2 else draw.choice(["", None, "a", "b", f"only {i}"])) for i in range(400)]
    latest = {h or "": i for i, _, h in pages}
    frame_of = lambda rows: spark.createDataFrame(rows, "page_id long, url string, html string")
    want = sorted((i, None if latest[h or ""] == i else latest[h or ""]) for i, _, h in [*pages, pages[1]])
    assert sorted((r.page_id, r.refers_to) for r in warc.with_revisits(frame_of([*pages, pages[1]])).collect()) == want
    assert {r.refers_to for r in warc.with_revisits(frame_of(pages), min_bytes=5).collect()} == {None}


def test_benchmark_leaks(spark):
    rows, draw = texts(8), random.Random(9)
    # Made-up benchmark items; one is copied into a document, one is paraphrased, one is absent.
    items = [" ".join("".join(draw.choice("bcdfglmnrst") + draw.choice("aeiou") for _ in range(3)) for _ in range(20)) + "." for _ in range(3)]
    near = items[1].split()
    near[3] = near[9] = "other"
    items.append(" ".join(w + "é" for w in items[2].split()[:12]))
    rows += [(502, f"{rows[4][1]} {items[3].upper()}"), (500, f"{rows[5][1]} {items[0]} {rows[6][1]}"), (501, " ".join(near))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(frame(spark, rows), benchmark).collect()}
    assert got == {(500, 0), (501, 1), (502, 3)}


def made_up_passages(seed: int, n: int, words: int, known: int = 4000) -> list[str]:
    """Made-up benchmark items from one vocabulary."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("bcdfglmnrst") + draw.choice("aeiou") for _ in range(4)) for _ in range(known)]
    return [" ".join(draw.choice(vocabulary) for _ in range(words)) + "." for _ in range(n)]


def test_verbatim_leaks_of_a_large_benchmark(spark):
    items = made_up_passages(11, 3000, 25)
    around = made_up_passages(11, 3200, 25)[3000:]
    rows = [(i, f"{around[i]} {items[i * 15]} {around[-i - 1]}") for i in range(100)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(frame(spark, rows), benchmark).collect()}
    assert got == {(i, i * 15) for i in range(100)}


def test_leaks_of_a_passage_in_most_documents(spark):
    item, *around = made_up_passages(12, 61, 30)
    # The item's last words are changed, so that only its other words can lead to it.
    near = " ".join([*item.split()[:-2], "other", "end"])
    docs = frame(spark, [(i, f"{t} {near}" if i < 40 else t) for i, t in enumerate(around)])
    assert benchmark_leaks.word_weights(docs).min() > 0
    got = {r.doc_id for r in benchmark_leaks.leaked_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert got == set(range(40))


def test_paraphrases_of_short_items(spark):
    draw = random.Random(13)
    items = [t for n in (6, 9, 14, 20, 40) for t in made_up_passages(n, 12, n, known=300)]
    items = [" ".join([*t.split()[:-4], draw.choice(["so.", "so"]), *t.split()[-4:]]) for t in items]
    rows = []
    for i in range(150):
        # Made-up paraphrases: words replaced, left out or put between, and sometimes the end kept.
        words, kept = draw.choice(items).split(), draw.choice([0, 4])
        words = [draw.choice([w, w, w, "other", "", f"{w} and"]) if k < len(words) - kept else w for k, w in enumerate(words)]
        rows.append((i, " ".join([*made_up_passages(100 + i, 1, draw.randint(1, 150), known=300), *words, *made_up_passages(300 + i, 1, 70, known=300)])))
    want = set()
    for i, text in rows:
        own = words_of(text)
        for k, item in enumerate(map(words_of, items)):
            answer = words_of(re.search(r"[^.]+\.?$", items[k])[0])
            for first in range(0, len(own), 32):
                around = own[max(0, first - len(item)) : first + 64 + len(item)]
                common = benchmark_leaks.common_subsequence(item, around) / len(item)
                if common >= 0.75 or common >= 0.5 and f" {' '.join(answer)} " in f" {' '.join(around)} ":
                    want.add((i, k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(frame(spark, rows), benchmark).collect()}
    assert len(want) > 70 and got == want


def test_the_latent_search_finds_paraphrases(spark):
    items, around, draw = made_up_passages(14, 300, 40), made_up_passages(15, 400, 30), random.Random(16)
    # Made-up paraphrases: a tenth of the words replaced and some put between, in other text.
    near = [" ".join(draw.choice([*[w] * 8, f"{w} and", "other"]) for w in items[i * 2].split()) for i in range(150)]
    docs = frame(spark, [(i, f"{around[i]} {t} {around[-i - 1]}") for i, t in enumerate(near)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    every = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(docs, benchmark, block_words=7000).collect()}
    latent = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(docs, benchmark, with_clues=False).collect()}
    assert len(every) > 120 and latent <= every and len(latent) >= 0.9 * len(every)


def test_classifiers_on_rows_they_did_not_see(spark):
    draw = random.Random(10)
    # Made-up rows: odd ids shout and insult.
    rows = [(i, " ".join(draw.choice(WORDS) for _ in range(30))) for i in range(300)]
    rows = [(i, t.upper() + " idiot!!" if i % 2 else t) for i, t in rows] + [(300, None), (301, "")]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, (i + 1) % 2, i % 2) for i in range(200)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300)]) > 0.95
    # Half of the toxic rows (made up, too) use another insult.
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 1, F.replace("text", F.lit("idiot"), F.lit("crétin"))).otherwise(F.col("text")))
    names = ["kind_1", "kind_2", "toxic"]
    marked = toxicity.kind_labels(docs, labels, names[:2])
    kinds = {r.doc_id: (r.kind_1, r.kind_2) for r in marked.collect()}
    assert {kinds[i] for i in range(0, 200, 2)} == {(0, 0)}
    assert len({kinds[i] for i in range(1, 200, 4)}) == len({kinds[i] for i in range(3, 200, 4)}) == 1 and sum(kinds[1]) == sum(kinds[3]) == 1 and kinds[1] != kinds[3]
    found = {r.doc_id: r for r in toxicity.score_chain(docs, toxicity.fit_chain(docs, marked, names), names).collect()}
    assert np.mean([(found[i].toxic >= 0.5) == (i % 2 == 1) for i in range(200, 300)]) > 0.95
    assert np.mean([(found[i].kind_1 >= 0.5, found[i].kind_2 >= 0.5) == kinds[i % 4] for i in range(200, 300)]) > 0.95


def test_one_sided_labels_give_a_constant():
    model, unseen = linear_models.fit([np.array([1, 2])] * 5, np.ones(5))
    assert model.probability(np.array([1])) == pytest.approx(6 / 7) and len(unseen) == 5


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).where("doc_id = 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeated_passages.without_repeats(docs),
        ngram_join.ngram_components(docs),
        repeated_lines.kept_lines(docs),
        benchmark_leaks.leaked_items(docs, benchmark),
        packing.pack(docs, {bytes([i]): i for i in range(256)}),
    ):
        assert result.count() == 0

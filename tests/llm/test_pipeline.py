"""The corpus pipeline from start to end, on made-up documents that each stage has something to do with."""

from __future__ import annotations

import base64
import random

import corpus_pipeline

WORDS = ["".join(a + b for a, b in zip(x, "aeiou" * 2)) for x in ("bcd", "fgh", "jkl", "mnp", "rst", "vwz", "tkm", "lrs", "dfn", "gpb", "cht", "nvl", "zrk", "pdm", "sbj", "wfg", "klt", "rnd", "mgh", "tzc")]


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_pipeline(spark, scratch_dir, monkeypatch):
    draw = random.Random(3)
    item, line = prose(draw, 30), "This made-up line stands below every other document of the test."
    texts = {i: prose(draw, 80) + (f"\n{line}" if i % 2 else "") for i in range(120)}
    junk = {i: "<td>$$$ 99 || ##</td> BUY NOW!!! " * draw.randint(5, 30) for i in range(200, 260)}
    near = {300: " ".join([*texts[0].split()[:-1], "other"])}
    leaked = {400: f"{prose(draw, 40)} {item} {prose(draw, 40)}"}
    everything = texts | junk | near | leaked | {500: texts[2]}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in everything.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in everything], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    with open(f"{scratch_dir}/byte_bpe_50k.tiktoken", "wb") as out:
        out.writelines(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", scratch_dir)

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    text_of = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        text_of[r.doc_id] = text_of.get(r.doc_id, "") + bytes(r.tokens).decode()
    assert set(text_of) == set(texts)
    assert sum(line in t for t in text_of.values()) == 1
    assert all(t == texts[i] or t == texts[i].replace(f"\n{line}", "") for i, t in text_of.items())

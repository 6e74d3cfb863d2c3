"""Length buckets for training batches, with boundaries that waste the fewest padding tokens.

Every text is cut into pieces of at most ``max_tokens`` tokens. A histogram of piece lengths
over the whole corpus is small (at most ``max_tokens`` rows), and dynamic programming over it
finds the bucket lengths with the least padding. Inside a bucket every batch holds as many
pieces as the token budget allows, each padded to the bucket's length.

NULL and empty texts have no tokens and yield no piece; a row that occurs twice is packed twice. A
text may be of any length and may consist of white space. Pieces are dealt to groups by a hash
of document and piece, so no bucket has to be ordered in one task; each group ends with at
most one batch that is not full.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.links import stored
from crashlens.llm.text_spans import row_slices

# How texts are split before byte pairs are merged, but for runs of white space; no token spans two parts.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


class Tokenizer:
    """Byte-pair tokens of texts.

    A run of white space is one part without its last character, which begins the next part, or
    whole at the end of a text. Such runs are cut out first: a pattern that looks ahead for them is
    slower and fails on runs of some 100,000 characters.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.parts = tiktoken.Encoding("parts", pat_str=PARTS, mergeable_ranks=dict(ranks), special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=dict(ranks), special_tokens={})

    def tokens(self, text: str) -> list[int]:
        out, start = [], 0
        for run in SPACES.finditer(text):
            end = run.end() - (run.end() < len(text))
            out += self.parts.encode_ordinary(text[start : run.start()])
            out += self.whole.encode_ordinary(text[run.start() : end])
            start = end
        rest = self.parts.encode_ordinary(text[start:] if start else text)
        return out + rest if out else rest


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The byte-pair ranks of a vocabulary file: a base64 token and its rank on each line."""
    lines = (r.value.split() for r in spark.read.text(path).collect())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def token_pieces(docs: DataFrame, ranks: Mapping[bytes, int], max_tokens: int) -> DataFrame:
    """Every text in pieces of at most ``max_tokens`` tokens: ``doc_id``, ``piece`` (from 0), ``n_tokens`` and ``tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            for rows, _, _ in row_slices(batch):
                own, piece, tokens = [], [], []
                for i, text in enumerate(rows.column("text").to_pylist()):
                    ids = tokenizer.tokens(text or "")
                    for k, first in enumerate(range(0, len(ids), max_tokens)):
                        own.append(i)
                        piece.append(k)
                        tokens.append(ids[first : first + max_tokens])
                sizes = pa.array([len(t) for t in tokens], pa.int32())
                columns = [rows.column("doc_id").take(pa.array(own, pa.int64())), pa.array(piece, pa.int32()), sizes, pa.array(tokens, pa.list_(pa.int32()))]
                yield pa.record_batch(columns, names=["doc_id", "piece", "n_tokens", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, piece int, n_tokens int, tokens array<int>")


def bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, the longest included, that pad the pieces with the fewest tokens in total."""
    sizes = np.array(sorted(histogram), np.int64)
    if not len(sizes):
        return []
    counts = np.array([histogram[int(s)] for s in sizes], np.int64)
    pieces, tokens = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * sizes)])
    n = len(sizes)
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        now[0] = 0
        for j in range(1, n + 1):
            cost = best[:j] + sizes[j - 1] * (pieces[j] - pieces[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(np.argmin(cost))
            now[j] = cost[cut[j]]
        cuts.append(cut)
        best = now
    found, j = [], n
    for cut in reversed(cuts):
        if j:
            found.append(int(sizes[j - 1]))
            j = int(cut[j])
    return found[::-1]


def batch_pieces(pieces: DataFrame, lengths: Sequence[int], counts: Sequence[int], token_budget: int, group_batches: int = 32) -> DataFrame:
    """Assign every piece its ``bucket_tokens`` and ``batch_id``.

    ``counts`` has the number of pieces in each bucket; a bucket is dealt to groups of about
    ``group_batches`` batches.
    """
    if not lengths:
        return pieces.withColumns({"bucket_tokens": F.lit(0), "batch_id": F.lit(0).cast("long")})
    bucket = sum(((F.col("n_tokens") > n).cast("int") for n in lengths[:-1]), F.lit(0))
    each = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("_bucket") + 1)
    fit = [max(1, token_budget // n) for n in lengths]
    dealt = pieces.withColumn("_bucket", bucket).withColumns(
        {
            "bucket_tokens": each(lengths),
            "_group": F.pmod(F.xxhash64("doc_id", "piece"), each([max(1, round(n / group_batches / f)) for n, f in zip(counts, fit)])),
            "_fit": each(fit),
        }
    )
    place = F.row_number().over(Window.partitionBy("_bucket", "_group").orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")) - 1
    # 8 bits for the bucket, 32 for the group, 23 for the batch within the group.
    batch = F.shiftleft(F.col("_bucket").cast("long"), 55) + F.shiftleft(F.col("_group").cast("long"), 23) + F.floor(place / F.col("_fit"))
    return dealt.select(*pieces.columns, "bucket_tokens", batch.alias("batch_id"))


def pack(
    docs: DataFrame, ranks: Mapping[bytes, int], max_tokens: int = 4096, buckets: int = 12, token_budget: int = 65536
) -> DataFrame:
    """Pieces of all documents with their tokens, and the bucket and the batch each belongs to."""
    pieces = stored(token_pieces(docs, ranks, max_tokens))
    histogram = {r.n_tokens: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    lengths = bucket_lengths(histogram, buckets)
    per_bucket = [sum(n for size, n in histogram.items() if low < size <= high) for low, high in zip([0, *lengths], lengths)]
    return batch_pieces(pieces, lengths, per_bucket, token_budget)


def packed_batches(spark: SparkSession, docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pack with the byte-level vocabulary ``byte_bpe_50k.tiktoken`` of a tokenizer folder."""
    return pack(docs, read_ranks(spark, f"{tokenizer_dir}/byte_bpe_50k.tiktoken"))


def packed_batches_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents; the vocabulary is read from the folder named in ``TOKENIZER_DIR``."""
    return packed_batches(spark, spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])

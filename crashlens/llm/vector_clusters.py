"""Centroid clustering of embeddings on bit planes, with exact integer distances.

Every component becomes the whole number ``floor(1024 * x)``. Bit ``i`` of all 64 components
of a vector is packed into one 64-bit word, its *plane* ``i``; the top plane carries the sign.
The dot product of a vector and a centroid is then the sum, over pairs of their planes, of
the planes' weights times the number of bits set in both, which a few AND and popcount
instructions give without rounding. A vector takes a word per plane instead of 64 numbers.

The packed vectors are stored once; every round is a pass over them that returns one sum per
cluster and component, whatever the number of vectors.

Vectors that are NULL, do not have exactly 64 components, or hold a component that is NULL or not
finite are left out. Rows that occur twice count twice. With fewer vectors than clusters every
vector starts one; an empty table gives an empty result. A component beyond 2^17 fails the job, as
squared distances would leave 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.links import stored

COMPONENTS = 64
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """Centroids, and per cluster its vectors, their summed distance and their summed components."""

    centroids: np.ndarray
    sizes: list[int]
    inertia: list[int]
    sums: list[list[int]]


def plane_weights(planes: int) -> np.ndarray:
    """The value of a set bit in each plane; the last one is the sign of a two's complement."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1:] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers as rows of ``planes`` words."""
    out = np.empty((len(values), planes), np.uint64)
    for i in range(planes):
        out[:, i] = np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The 64 whole numbers of every row."""
    bits = np.unpackbits(packed[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, plane_weights(packed.shape[1]))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of packed rows, pair by pair along broadcast leading dimensions."""
    total = np.zeros(np.broadcast_shapes(left.shape[:-1], right.shape[:-1]), np.int64)
    weights = plane_weights(left.shape[-1])
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            total += a * b * np.bitwise_count(left[..., i] & right[..., j]).astype(np.int64)
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every packed vector (the first at a tie) and the squared distance to it."""
    own = dot_products(vectors, vectors)[:, None] + dot_products(centroids, centroids)[None, :]
    distances = own - 2 * dot_products(vectors[:, None], centroids[None])
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def whole_numbers(column: pa.Array) -> np.ndarray:
    """``floor(1024 * x)`` of every component, a row per vector."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 1024)
    if (np.abs(values) > LARGEST).any():
        raise ValueError(f"an embedding has a component beyond {LARGEST // 1024}")
    return values.astype(np.int64).reshape(-1, COMPONENTS)


def packed_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``planes`` of every usable vector, stored; all have the same number of planes."""
    component = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.select("vec_id", "embedding").where((F.size("embedding") == COMPONENTS) & F.forall("embedding", component))
    farthest = usable.agg(F.max(F.greatest(F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))))).first()[0]
    planes = int(np.ceil(min(abs(farthest or 0.0) * 1024, LARGEST))).bit_length() + 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = to_planes(whole_numbers(batch.column("embedding")), planes).view(np.int64)
            at = pa.array(np.arange(len(words) + 1, dtype=np.int32) * planes)
            yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(at, pa.array(words.ravel()))], names=["vec_id", "planes"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return stored(usable.mapInArrow(pack, f"vec_id {kind}, planes array<long>"))


def packed_rows(batch: pa.RecordBatch) -> np.ndarray:
    """The planes of a batch of packed vectors, a row per vector."""
    words = batch.column("planes").flatten().to_numpy(zero_copy_only=False)
    return words.view(np.uint64).reshape(batch.num_rows, -1)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose id, written after the seed, has the smallest digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "planes").limit(clusters).collect()
    return from_planes(np.array([r.planes for r in rows], np.int64).view(np.uint64)) if rows else np.empty((0, COMPONENTS), np.int64)


def summarise(vectors: DataFrame, centroids: np.ndarray, planes: int) -> Clusters:
    """Assign every vector to its nearest centroid and add up each cluster."""
    packed = to_planes(centroids, planes)

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per cluster: how many vectors, their distances, then how often each bit is set.
        sums = np.zeros((len(packed), 2 + COMPONENTS), np.int64)
        for batch in batches:
            rows = packed_rows(batch)
            cluster, distance = nearest(rows, packed)
            values = from_planes(rows)
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += np.concatenate([[own.sum(), distance[own].sum()], values[own].sum(axis=0)])
        c, part = np.nonzero(sums)
        yield pa.record_batch([pa.array(c, pa.int32()), pa.array(part, pa.int32()), pa.array(sums[c, part])], names=["cluster", "part", "total"])

    parts = vectors.mapInArrow(totals, "cluster int, part int, total long")
    out = [[0] * (2 + COMPONENTS) for _ in packed]
    for r in parts.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        out[r.cluster][r.part] = int(r.total)
    return Clusters(centroids, [r[0] for r in out], [r[1] for r in out], [r[2:] for r in out])


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the final centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all vectors)
    and ``centroid_sha256``, a digest of the centroid's components written with commas between.
    A centroid moves to its vectors' mean, each component rounded down; one without vectors stays.
    """
    vectors = packed_vectors(embeddings)
    centroids = first_centroids(vectors, clusters, seed)
    planes = len((vectors.select("planes").first() or [[0]])[0])
    for _ in range(rounds if len(centroids) else 0):
        found = summarise(vectors, centroids, planes)
        moved = [[x // n for x in sums] if n else list(old) for n, sums, old in zip(found.sizes, found.sums, centroids.tolist())]
        if moved == centroids.tolist():
            break
        centroids = np.array(moved, np.int64)
    inertia = summarise(vectors, centroids, planes).inertia if len(centroids) else []
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    packed = to_planes(centroids, planes)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(packed_rows(batch), packed)
            each = [cluster.astype(np.int32), distance, np.array(inertia)[cluster], np.full(len(cluster), sum(inertia))]
            yield pa.record_batch([batch.column("vec_id"), *map(pa.array, each), pa.array(digests).take(pa.array(cluster))], names=names)

    names = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def vector_clusters_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of a folder."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Centroid clustering on bit planes against plain whole-number arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from crashlens.llm import vector_clusters


def plain_clusters(rows, clusters, rounds, seed):
    """The same rounds with Python's whole numbers, one vector at a time."""
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        found = {}
        for i, v in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        own = assign()
        for k in range(len(centroids)):
            members = [vectors[i] for i, (c, _) in own.items() if c == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    own = assign()
    inertia = [sum(d for c, d in own.values() if c == k) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in own.items()}


@pytest.mark.parametrize("scale", [0.3, 40.0])
def test_clusters(spark, scale):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(draw.choice([-1, 1]) * (i % 3), 1) * scale for _ in range(64)]) for i in range(90)]
    rows += [(90 + i, rows[0][1]) for i in range(5)] + [(95, [0.0] * 64), (96, [-1 / 1024] * 64)]
    odd = [(200, None), (201, []), (202, [0.5] * 63), (203, [float("nan")] * 64), (204, [float("-inf")] * 64), (205, [None] + [0.5] * 63)]
    # The further columns have names of the result's.
    embeddings = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string, planes int")
    got = {r[0]: tuple(r)[1:] for r in vector_clusters.cluster_vectors(embeddings, clusters=5, rounds=4).collect()}
    assert got == plain_clusters(rows, 5, 4, 3)


def test_planes_hold_any_whole_number():
    values = np.random.default_rng(1).integers(-(1 << 27), 1 << 27, (20, 64))
    packed = vector_clusters.to_planes(values, 29)
    assert (vector_clusters.from_planes(packed) == values).all()
    assert (vector_clusters.dot_products(packed[:10], packed[10:]) == (values[:10] * values[10:]).sum(axis=1)).all()


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.25] * 64), (1, [0.25] * 64), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    got = vector_clusters.cluster_vectors(table).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0}
    assert vector_clusters.cluster_vectors(table.where("vec_id = 3")).count() == 0


def test_components_too_large_for_exact_distances_fail(spark):
    table = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component beyond"):
        vector_clusters.cluster_vectors(table)

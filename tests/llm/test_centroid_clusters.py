"""Bit-plane distances and clusters against plain integer arithmetic on small random vectors."""

import hashlib

import numpy as np
import pytest

from riskframe.llm.centroid_clusters import cluster_vectors, from_planes, inner_products, to_planes


def test_planes_give_exact_products():
    values = np.random.default_rng(1).integers(-128, 128, (30, 64))
    planes = to_planes(values, 8)
    assert (from_planes(planes) == values).all()
    assert (inner_products(planes, planes[:5]) == values @ values[:5].T).all()


def plain(rows, clusters, rounds):
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    starts = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in starts]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        centroids = [[sum(column) // len(column) for column in zip(*members)] if (members := [v for (_, v), k in zip(kept, own) if k == n]) else c
                     for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {k: sum(d for _, own, d in found if own == k) for k in range(clusters)}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, k, d in found)


@pytest.mark.parametrize("clusters", [4, 16])
def test_same_as_plain_version(spark, clusters):
    random = np.random.default_rng(clusters)
    rows = [(i, (random.normal(0, .2, 64) + i % 3).tolist()) for i in range(60)]
    rows += [(5, rows[5][1]), (70, rows[6][1]), (71, [0.0] * 64), (72, [0.0] * 64)]  # a repeated row and equal vectors
    odd = [(80, None), (81, []), (82, [1.0] * 63), (83, [None] + [1.0] * 63), (84, [float("nan")] * 64), (85, [float("inf")] * 64)]
    vectors = spark.createDataFrame([(*r, 9) for r in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(3)
    exact = [(i, np.float32(v).astype(float)) for i, v in rows]
    assert sorted(map(tuple, cluster_vectors(vectors, clusters).collect())) == plain(exact, clusters, 3)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 64)], "vec_id long, embedding array<double>")
    assert cluster_vectors(vectors).select("vec_id", "cluster", "distance").collect() == [(1, 0, 0)]
    assert cluster_vectors(vectors.limit(0)).count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], vectors.schema))

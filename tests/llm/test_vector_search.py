"""Exact search against comparing everything."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import vector_search


@pytest.mark.parametrize("block", [16384, 100])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", max(5, block // 10))
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    vectors = (centres[draw.integers(0, 6, 700)] + draw.normal(scale=0.05, size=(700, 8))).round(2)
    vectors[50:90] = vectors[49]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, []), (1020, [None] * 8), (1030, [float("nan")] * 8), (1040, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in vector_search.nearest(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for query in range(0, 700, 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == expected


def test_few_candidates_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024**2)]
    assert vector_search.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_walk_skips_far_groups():
    draw = np.random.default_rng(1)
    far = np.concatenate([draw.normal(size=(2000, 4)) + [500, 0, 0, 0], draw.normal(size=(2000, 4)) - [500, 0, 0, 0]]).round()
    search = vector_search.DualTreeSearch(np.array([0]), far[:1], np.arange(4000), far, 10)
    seen, compare = [], search._compare
    search._compare = lambda queries, points: (seen.append(len(points)), compare(queries, points))
    search.run()
    assert sum(seen) <= 2500

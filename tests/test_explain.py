"""TreeSHAP against brute-force Shapley values of the same path-dependent expectation."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from riskframe.operators import explain


def _cond(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.weight * tree.value[j]
    d = tree.feature[j]
    if d in subset:
        nxt = tree.left[j] if x[d] <= tree.threshold[j] else tree.right[j]
        return _cond(tree, x, subset, nxt)
    lc, rc = tree.left[j], tree.right[j]
    return (tree.cover[lc] * _cond(tree, x, subset, lc)
            + tree.cover[rc] * _cond(tree, x, subset, rc)) / tree.cover[j]


def _brute(trees, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                with_i = sum(_cond(t, x, set(s) | {i}) for t in trees)
                without = sum(_cond(t, x, set(s)) for t in trees)
                phi[i] += w * (with_i - without)
    return phi


def test_tree_shap_matches_brute_force(spark):
    rng = np.random.RandomState(0)
    # Made-up training rows with three features and a noisy rule.
    rows = []
    for _ in range(300):
        x = rng.rand(3)
        y = float(x[0] + 0.5 * x[1] * (x[2] > 0.5) + 0.2 * rng.rand() > 0.8)
        rows.append((Vectors.dense(x.tolist()), y, float(1 + (y > 0))))
    df = spark.createDataFrame(rows, ["features", "label", "w"])
    model = GBTClassifier(maxIter=4, maxDepth=3, seed=1, weightCol="w").fit(df)
    trees = explain.load_trees(spark, model, tempfile.mkdtemp(prefix="trees-") + "/m")
    base = sum(t.expected() for t in trees)
    x = np.array([vec.toArray() for vec, _, _ in rows[:15]])
    contributions, margin = explain.shap_values([leaf for t in trees for leaf in explain.leaves(t)], x)
    assert np.allclose(base + contributions.sum(axis=1), margin, atol=1e-12)
    assert np.allclose(contributions, [_brute(trees, row, 3) for row in x], atol=1e-12)
    probs = model.transform(spark.createDataFrame(rows[:15], df.schema)).select("probability").collect()
    assert [p[0][1] for p in probs] == pytest.approx((1 / (1 + np.exp(-2 * margin))).tolist(), abs=1e-12)

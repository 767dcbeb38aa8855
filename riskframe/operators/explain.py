"""Per-row explanations of boosted-tree scores with path-dependent TreeSHAP.

The tree ensemble is read from the model's saved form (node splits, children,
leaf values and training cover) and each batch of rows is explained at once, leaf by
leaf. Contributions are in margin (log-odds) space: ``base_value + sum(contributions)
= margin`` for every row, and Spark's probability is ``1 / (1 + exp(-2 * margin))``.

The values are those of Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018). For one leaf, a feature of its path that is
known multiplies the leaf's weight by 1 or 0, as the row follows the path or not, and
one that is unknown by its share of the training rows. The Shapley weights of all
subsets then add up to an integral over the chance t that a feature is known, which
Gauss-Legendre points give exactly, as its integrand is a polynomial.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected(self) -> float:
        leaves = self.left < 0
        return float(self.weight * (self.value[leaves] * self.cover[leaves]).sum()
                     / self.cover[0])


@dataclass
class Leaf:
    """A leaf's value and, for each feature of its path, the range that leads there and its share of rows."""
    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray


def leaves(tree: Tree) -> list[Leaf]:
    found, open_nodes = [], [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if tree.left[node] < 0:
            limits = np.array(list(path.values())).reshape(-1, 3)
            found.append(Leaf(tree.weight * tree.value[node], np.array(list(path), dtype=np.int64), *limits.T))
            continue
        feature, threshold = int(tree.feature[node]), tree.threshold[node]
        above, up_to, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, limits in ((tree.left[node], (above, min(up_to, threshold))), (tree.right[node], (max(above, threshold), up_to))):
            open_nodes.append((child, path | {feature: (*limits, share * tree.cover[child] / tree.cover[node])}))
    return found


def shap_values(ensemble: list[Leaf], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contribution of every feature, and the margin, of each row of ``x``."""
    contributions, margin = np.zeros(x.shape), np.zeros(len(x))
    for leaf in ensemble:
        own = x[:, leaf.features]
        follows = ((own > leaf.above) & (own <= leaf.up_to)).astype(float)
        margin += leaf.value * follows.all(axis=1)
        if not len(leaf.features):
            continue
        points, weights = np.polynomial.legendre.leggauss(len(leaf.features) // 2 + 1)
        known = (points + 1) / 2
        factors = (1 - known) * leaf.share[:, None] + known * follows[:, :, None]
        others = (factors.prod(axis=1, keepdims=True) / factors) @ (weights / 2)
        contributions[:, leaf.features] += leaf.value * (follows - leaf.share) * others
    return contributions, margin


def load_trees(spark: SparkSession, model: GBTClassificationModel, folder: str) -> list[Tree]:
    """Read the ensemble's nodes from a saved copy of the model (continuous splits)."""
    model.write().overwrite().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").toPandas()
    weights = list(model.treeWeights)
    trees = []
    for tid, grp in nodes.groupby("treeID"):
        grp = grp.sort_values("id")
        n = int(grp["id"].max()) + 1
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feat = np.zeros(n, dtype=np.int64)
        thr = np.zeros(n)
        val = np.zeros(n)
        cov = np.zeros(n)
        for r in grp.itertuples(index=False):
            i = int(r.id)
            left[i], right[i] = int(r.leftChild), int(r.rightChild)
            feat[i] = max(int(r.featureIndex), 0)
            t = r.leftCategoriesOrThreshold
            thr[i] = float(t[0]) if t is not None and len(t) else 0.0
            val[i] = float(r.prediction)
            cov[i] = float(r.impurityStats[0])
        trees.append(Tree(left, right, feat, thr, val, cov, float(weights[int(tid)])))
    return trees


def explain_frame(features: DataFrame, key: str, vector_col: str, trees: list[Tree],
                  names: list[str]) -> DataFrame:
    """One row per input row and feature: contribution, base value and margin."""
    ensemble = [leaf for tree in trees for leaf in leaves(tree)]
    base = float(sum(t.expected() for t in trees))
    schema = T.StructType([
        T.StructField(key, T.LongType()), T.StructField("feature", T.StringType()),
        T.StructField("contribution", T.DoubleType()), T.StructField("base_value", T.DoubleType()),
        T.StructField("margin", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            for first in range(0, len(pdf), 256):
                part = pdf.iloc[first:first + 256]
                contributions, margin = shap_values(ensemble, np.array(part["_x"].tolist(), dtype=float))
                yield pd.DataFrame({
                    key: np.repeat(part[key].to_numpy(), len(names)), "feature": names * len(part),
                    "contribution": contributions.ravel(), "base_value": base, "margin": np.repeat(margin, len(names))})

    rows = features.select(F.col(key).cast("long").alias(key),
                           vector_to_array(F.col(vector_col)).alias("_x"))
    return rows.mapInPandas(run, schema)

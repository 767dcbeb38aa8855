"""Exact search for the vectors with the highest inner product, by a dual-tree walk.

Queries and vectors are each put into a cover tree: every node knows a centre
and a radius that covers all points below it, and each level halves the radius.
The score of any pair under two nodes is bounded by their centres and radii, so
a pair of nodes is skipped when even the bound can't beat the worst of the
current k-th scores of its queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table

#: Trees hold at most about this many vectors and queries; larger tables are searched in blocks.
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 4096
LEAF_VECTORS, LEAF_QUERIES = 512, 64


@dataclass
class Node:
    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray, leaf: int) -> Node:
    """Split points by centres that lie at least half the radius apart, until ``leaf`` remain.

    Where halving the radius would leave nearly every point on its own, as for
    evenly spread vectors, the points stay one leaf.
    """
    own = vectors[points]
    centre = own[0]
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(points, centre, float(distance.max()))
    if len(points) <= leaf or node.radius == 0:
        return node
    left, groups = np.arange(len(points)), []
    while len(left) and len(groups) * leaf <= 4 * len(points):
        near = np.sqrt(((own[left] - own[left[0]]) ** 2).sum(axis=1)) <= node.radius / 2
        groups.append(points[left[near]])
        left = left[~near]
    if not len(left):
        node.children = [cover_tree(vectors, group, leaf) for group in groups]
    return node


def _exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is exact below 2**53 and much faster."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class DualTreeSearch:
    """Best ``k`` vectors per query, ties to the smaller id, never the query's own id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids, vectors, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in query_ids]  # (-score, id), ascending
        self.worst = np.full(len(query_ids), -np.inf)

    def run(self) -> None:
        self._visit(cover_tree(self.queries, np.arange(len(self.queries)), LEAF_QUERIES),
                    cover_tree(self.vectors, np.arange(len(self.vectors)), LEAF_VECTORS))

    @staticmethod
    def _bound(query: Node, data: Node) -> float:
        norms = np.sqrt([(query.centre**2).sum(), (data.centre**2).sum()])
        bound = (query.centre @ data.centre + norms[0] * data.radius + norms[1] * query.radius
                 + query.radius * data.radius)
        return float(bound + 1e-9 * (norms[0] + query.radius) * (norms[1] + data.radius) + 1e-6)

    def _visit(self, query: Node, data: Node) -> None:
        if self._bound(query, data) < self.worst[query.points].min():
            return
        if data.children and (not query.children or data.radius >= query.radius):
            for child in sorted(data.children, key=lambda c: -self._bound(query, c)):
                self._visit(query, child)
        elif query.children:
            for child in query.children:
                self._visit(child, data)
        else:
            for first in range(0, len(data.points), LEAF_VECTORS * 8):
                self._compare(query.points, data.points[first:first + LEAF_VECTORS * 8])

    def _compare(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = _exact_product(self.queries[queries], self.vectors[points])
        ids = self.ids[points]
        for query, row in zip(queries, scores):
            own = ids != self.query_ids[query]
            row, others = row[own], ids[own]
            least = self.worst[query]
            if len(row) > self.k:
                least = max(least, np.partition(row, len(row) - self.k)[len(row) - self.k])
            kept = row >= least
            found = self.best[query] + list(zip((-row[kept]).tolist(), others[kept].tolist()))
            self.best[query] = sorted(found)[:self.k]
            if len(self.best[query]) == self.k:
                self.worst[query] = -self.best[query][-1][0]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest scores of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``. A component x counts as
    ``floor(scale * x)``; the score is the inner product of these integers, so
    it doesn't depend on the order of summation. Null vectors and those with a
    null, NaN or infinite component take no part, and only vectors of one length
    are compared. Rows that repeat a ``vec_id`` count once, with the smallest
    vector. A query with fewer candidates returns all of them.
    """
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(
                  ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
              .groupBy("vec_id").agg(F.min("vector").alias("vector"))
              .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
              .withColumn("width", F.size("vector")))
    queries = usable.where(is_query)
    count, asked = usable.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, -(-count // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))

    def block(salt: str, number: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(number))

    data = usable.select("*", block("data", blocks).alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))
    asked_for = queries.select("*", block("query", query_blocks).alias("query_block"),
                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    keys = ["width", "block", "query_block"]

    def search(asked: pa.Table, own: pa.Table) -> pa.Table:
        result = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(own):
            width = asked["width"][0].as_py()
            found = DualTreeSearch(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width),
                                   own["vec_id"].to_numpy(), _matrix(own["vector"], width), k)
            found.run()
            for query, best in zip(found.query_ids.tolist(), found.best):
                for score, vec_id in best:
                    result["query_id"].append(query)
                    result["vec_id"].append(vec_id)
                    result["score"].append(-score)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in result.items()})

    merged = (asked_for.groupBy(*keys).cogroup(data.groupBy(*keys))
              .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

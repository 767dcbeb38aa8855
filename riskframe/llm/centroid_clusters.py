"""K-means over integer vectors, with distances from AND and popcount of bit planes.

Plane j of a vector is one unsigned 64-bit word that holds bit j of each of its 64
components, in two's complement. An inner product is then a weighted sum of
popcounts, one for each pair of planes of vector and centroid, so distances are exact
integers and equal on every run. Spark holds the planes; each round sends only the
centroids out and brings one sum per cluster back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.hashing import list_column
from riskframe.llm.tables import read_table, written

WIDTH = 64
#: Components need to stay below this size for squared distances to fit a long.
LARGEST = 2**27
_SLICE_ROWS = 4096


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """``(rows, 64)`` integers as ``(rows, planes)`` words; the last plane holds the signs."""
    bits = ((values[:, None, :] >> np.arange(planes)[None, :, None]) & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def from_planes(words: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1, bitorder="little")
    return np.einsum("rpc,p->rc", bits.reshape(len(words), words.shape[1], WIDTH), plane_weights(words.shape[1]), dtype=np.int64)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows of two plane tables."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for i, own in enumerate(weights):
        for j, other in enumerate(weights):
            total += own * other * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
    return total


def nearest_centroid(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(cluster, squared distance)`` of each row; ties go to the smaller number."""
    norms = np.einsum("ij,ij->i", values := from_planes(words), values)
    centres = from_planes(centroids)
    distances = norms[:, None] + np.einsum("ij,ij->i", centres, centres) - 2 * inner_products(words, centroids)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(words)), cluster]


def _batches(batch: pa.RecordBatch, planes: int) -> Iterator[tuple[int, np.ndarray]]:
    column = batch.column("planes")
    for first in range(0, len(batch), _SLICE_ROWS):
        part = column.slice(first, _SLICE_ROWS)
        yield first, part.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, planes)


def _packed(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
              .where((F.size("vector") == WIDTH) & F.forall("vector", lambda x: F.coalesce(
                  ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))))
    largest = usable.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()[0] or 0.0
    if largest * scale >= LARGEST:
        raise ValueError(f"a component of {largest} is too large for squared distances in 64 bits at scale {scale}")
    planes = int(np.ceil(largest * scale)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _SLICE_ROWS):
                part = batch.slice(first, _SLICE_ROWS)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
                words = to_planes(np.floor(values * scale).astype(np.int64), planes)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), list_column(list(words))], ["vec_id", "planes"])

    return written(usable.mapInArrow(pack, "vec_id long, planes array<long>"), "bit-planes"), planes


def _totals(packed: DataFrame, centroids: np.ndarray, planes: int) -> dict[int, tuple[int, int, list[int]]]:
    """Rows, summed distance and summed components of each non-empty cluster."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, inertia = np.zeros((2, len(centroids)), dtype=np.int64)
        sums = np.zeros((len(centroids), WIDTH), dtype=np.int64)
        for batch in batches:
            for _, words in _batches(batch, planes):
                cluster, distance = nearest_centroid(words, centroids)
                np.add.at(rows, cluster, 1)
                np.add.at(inertia, cluster, distance)
                np.add.at(sums, cluster, from_planes(words))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(rows[used]), pa.array(inertia[used]), list_column(list(sums[used]))],
                                         ["cluster", "rows", "inertia", "sums"])

    exact = lambda column: F.sum(F.col(column).cast("decimal(38,0)"))
    parts = packed.mapInArrow(assign, "cluster long, rows long, inertia long, sums array<long>")
    sums = F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(WIDTH)))
    found = parts.groupBy("cluster").agg(exact("rows").alias("rows"), exact("inertia").alias("inertia"), sums.alias("sums"))
    return {row.cluster: (int(row.rows), int(row.inertia), list(map(int, row.sums))) for row in found.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Group vectors of 64 components around centroids and return each with its distance.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored. A component x
    counts as ``floor(scale * x)``. Vectors of another length, null ones and those with
    a null, NaN or infinite component take no part; rows that repeat an id are vectors
    of their own. The centroids start as the ``clusters`` vectors whose seeded id has
    the smallest sha256, fewer if there are fewer vectors. Each of the ``rounds``
    assigns every vector to the nearest centroid, ties to the smaller number, and then
    moves each centroid that has vectors to the rounded-down mean of these. A last
    assignment gives the result: ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (summed distances of the cluster and of all),
    ``centroid`` (its components).

    Only ``clusters`` rows of 64 numbers reach the driver in each round.
    """
    packed, planes = _packed(vectors, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = packed.orderBy(order, "planes").limit(clusters).select("planes").collect()
    centroids = np.array([row.planes for row in starts], dtype=np.int64).view(np.uint64).reshape(-1, planes)
    for _ in range(rounds if starts else 0):
        values = from_planes(centroids)
        for cluster, (rows, _, sums) in _totals(packed, centroids, planes).items():
            values[cluster] = [total // rows for total in sums]
        centroids = to_planes(values, planes)
    inertias = {cluster: inertia for cluster, (_, inertia, _) in _totals(packed, centroids, planes).items()} if starts else {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in _batches(batch, planes):
                cluster, distance = nearest_centroid(words, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(first, len(words)), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])

    summary = packed.sparkSession.createDataFrame(
        [(cluster, inertia, sum(inertias.values()), from_planes(centroids)[cluster].tolist()) for cluster, inertia in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster.
    return packed.mapInArrow(assign, "vec_id long, cluster int, distance long").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen groups of similar embeddings; a centroid is told by the digest of its components."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")

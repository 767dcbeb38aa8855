"""Seeded, partitioning-independent splits, stratified folds, systematic samples and weights.

An applicant's split and fold depend only on its key and the seed: a 64-bit
hash of (seed, key) is turned into a uniform number in [0, 1). Adding rows never
moves existing applicants, and no row order or partition layout is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordering import global_positions, quantile_bucket

_TWO_53 = float(2 ** 53)


def uniform_hash(key: Column, seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) from the key and seed (53 bits of xxhash64)."""
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def assign_split(df: DataFrame, key: str, seed: int = 1,
                 shares: Sequence[tuple[str, float]] = (("train", 0.5), ("valid", 0.2),
                                                        ("test", 0.3))) -> DataFrame:
    """Add a ``split`` column by cutting the key's uniform hash at cumulative shares."""
    u = uniform_hash(F.col(key), seed, "split")
    expr = None
    edge = 0.0
    for name, share in shares[:-1]:
        edge += share
        expr = (F.when(u < F.lit(edge), F.lit(name)) if expr is None
                else expr.when(u < F.lit(edge), F.lit(name)))
    expr = expr.otherwise(F.lit(shares[-1][0])) if expr is not None else F.lit(shares[-1][0])
    return df.withColumn("split", expr)


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 1,
                     buckets: int = 1024) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that, within each label, fold sizes differ by at most one.

    Rows are ordered by a seeded hash of the key within each label and dealt
    round-robin. The global order positions come from hash-range buckets, so
    the numbering runs in parallel even when one label holds most rows.
    """
    u = uniform_hash(F.col(key), seed, "fold")
    with_u = df.withColumn("_u", u)
    bucket = F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int")
    pos = global_positions(with_u, [label], [F.col("_u"), F.col(key)], bucket, "_pos")
    return pos.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop(
        "_u", "_pos")


def systematic_sample(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Rows whose 1-based position in ``order_col`` order is divisible by n, with ``position``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    bucket = quantile_bucket(df, order_col)
    pos = global_positions(df, [], [F.col(order_col)], bucket, "position")
    return pos.where(F.pmod(F.col("position"), F.lit(n)) == 0)


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Weight n / (k * rows) per label value over non-null labels (k = number of labels)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    # One row per label value.
    return counts.select(label, F.col("rows").cast("long"),
                         (F.sum("rows").over(every)
                          / (F.count(F.lit(1)).over(every) * F.col("rows"))).alias("weight"))

"""Running totals and global positions without an unpartitioned window.

A window with no (or a very coarse) partition key runs in a single task. These
helpers cut the order key into range buckets, run the window inside each bucket
(many tasks), and add per-bucket offsets computed on the tiny table of bucket
totals. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rf_bucket"
_BOUNDS = "_rf_bounds"


def _bucket_by_quantiles(df: DataFrame, group_cols: Sequence[str], order_col: str,
                         buckets: int) -> DataFrame:
    """Add a bucket index that never decreases as ``order_col`` rises within a group."""
    fracs = [i / buckets for i in range(1, buckets)]
    keys = list(group_cols) or None
    if keys:
        bounds = df.groupBy(*keys).agg(
            F.percentile_approx(F.col(order_col), fracs, 1000).alias(_BOUNDS))
        # One row per group holding ``buckets - 1`` numbers: bounded per group.
        joined = df.join(F.broadcast(bounds), keys)
    else:
        bounds = df.agg(F.percentile_approx(F.col(order_col), fracs, 1000).alias(_BOUNDS))
        # A single summary row, attached through a constant key.
        joined = df.withColumn("_rf_one", F.lit(1)).join(
            F.broadcast(bounds.withColumn("_rf_one", F.lit(1))), "_rf_one").drop("_rf_one")
    v = F.col(order_col)
    return joined.withColumn(
        _BUCKET, F.size(F.filter(F.col(_BOUNDS), lambda b: b < v))).drop(_BOUNDS)


def cumulative_sums(df: DataFrame, group_cols: Sequence[str], order_col: str,
                    sum_cols: Sequence[str], descending: bool = True,
                    buckets: int = 64, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along ``order_col`` within each group.

    ``order_col`` must be unique within a group (aggregate ties first). Adds a
    ``<col><suffix>`` column per summed column.
    """
    g = list(group_cols)
    b = _bucket_by_quantiles(df, g, order_col, buckets)
    totals = b.groupBy(*g, _BUCKET).agg(*[F.sum(c).alias(f"_rf_t_{c}") for c in sum_cols])
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    before = Window.partitionBy(*g).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, _BUCKET,
        *[F.coalesce(F.sum(f"_rf_t_{c}").over(before), F.lit(0)).alias(f"_rf_o_{c}")
          for c in sum_cols])
    # Bucket totals are tiny: one row per group and bucket.
    b = b.join(F.broadcast(offsets), g + [_BUCKET])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy(*g, _BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    out = b.select(
        *df.columns,
        *[(F.col(f"_rf_o_{c}") + F.sum(c).over(inside)).alias(f"{c}{suffix}") for c in sum_cols])
    return out


def global_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                     bucket: Column, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order.

    ``bucket`` must be an integer expression that never decreases along the
    order; rows are numbered inside each bucket in parallel, then shifted by the
    sizes of the earlier buckets.
    """
    g = list(group_cols)
    b = df.withColumn(_BUCKET, bucket)
    counts = b.groupBy(*g, _BUCKET).count()
    before = Window.partitionBy(*g).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, _BUCKET,
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_rf_off"))
    b = b.join(F.broadcast(offsets), g + [_BUCKET])
    inside = Window.partitionBy(*g, _BUCKET).orderBy(*order_cols)
    return b.select(*df.columns,
                    (F.col("_rf_off") + F.row_number().over(inside)).cast("long").alias(name))


def quantile_bucket(df: DataFrame, order_col: str, buckets: int = 256) -> Column:
    """A bucket expression for :func:`global_positions` from approximate quantiles.

    The boundaries are ``buckets - 1`` numbers fitted on the data (a small
    fitted statistic); the bucket is the count of boundaries below the value.
    """
    fracs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(order_col), fracs, 10000).alias("b")).first()
    bounds = sorted(set(row["b"] or []))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(x) for x in bounds])
    v = F.col(order_col)
    return F.size(F.filter(arr, lambda x: x < v))

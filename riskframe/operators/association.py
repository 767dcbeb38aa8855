"""Association between columns: contingency tables, chi-square, Cramér's V and Pearson r.

* Categorical pairs are counted in one job: each row emits its (column pair,
  value pair) cells, and the counts are aggregated with map-side combining.
  Chi-square uses ``n * (sum(O^2 / (row total * column total)) - 1)``, which
  needs only the observed cells.
* Numeric correlation uses centred, masked Gram matrices: every partition
  reduces its rows to a few p x p matrices with numpy, and Spark sums them by
  matrix cell. The result is pairwise-complete Pearson r, with the cost of one
  scan and a shuffle of p² numbers per partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import profiling as prof


# ------------------------------------------------------------------ categorical

def modes(long: DataFrame) -> DataFrame:
    """Most frequent non-null value per column (ties to the smallest; numbers by value)."""
    counts = prof.value_counts(long).where(F.col("value").isNotNull())
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("num").alias("n"),
                       F.col("value").alias("v"))).alias("_m"))
    return best.select("column_name", F.col("_m.v").alias("mode"))


def impute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in each column by its most frequent value (as text)."""
    m = {r["column_name"]: r["mode"] for r in modes(prof.melt(df, columns)).collect()}
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(m.get(c))).alias(c)
                       for c in columns])


def pair_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Joint counts ``(col_a, col_b, value_a, value_b, rows)`` for the given column pairs."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("string").alias("value_a"),
                 F.col(b).cast("string").alias("value_b"))
        for a, b in pairs]))
    return (df.select(cells.alias("c")).select("c.*")
            .groupBy("col_a", "col_b", "value_a", "value_b")
            .agg(F.count(F.lit(1)).alias("rows")))


def chi_square_stats(counts: DataFrame) -> DataFrame:
    """Per column pair: n, levels on each side, chi-square and Cramér's V."""
    pair = ["col_a", "col_b"]
    by_a = Window.partitionBy("col_a", "col_b", "value_a")
    by_b = Window.partitionBy("col_a", "col_b", "value_b")
    with_margins = counts.select(
        *pair, "value_a", "value_b", "rows",
        F.sum("rows").over(by_a).alias("_ra"), F.sum("rows").over(by_b).alias("_cb"))
    agg = with_margins.groupBy(*pair).agg(
        F.sum("rows").alias("n"),
        F.count_distinct("value_a").alias("r"), F.count_distinct("value_b").alias("c"),
        F.sum(F.col("rows").cast("double") * F.col("rows")
              / (F.col("_ra").cast("double") * F.col("_cb"))).alias("_s"))
    chi = F.greatest(F.col("n") * (F.col("_s") - 1), F.lit(0.0))
    k = F.least("r", "c")
    return agg.select(*pair, F.col("n").cast("long").alias("n"),
                      F.col("r").cast("long").alias("r"), F.col("c").cast("long").alias("c"),
                      chi.alias("chi_square"),
                      F.when(k > 1, F.sqrt(chi / F.col("n") / (k - 1))).alias("cramers_v"))


def cramers_v_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cramér's V for every ordered pair, computed once per unordered pair and mirrored."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    stats = chi_square_stats(pair_counts(impute_modes(df, cols), pairs))
    mirrored = stats.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "cramers_v")
    return stats.select("col_a", "col_b", "cramers_v").unionByName(mirrored)


def contingency_counts(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Counts for every pair of observed levels of two columns, zero-count pairs included."""
    rows = df.where(F.col(col_a).isNotNull() & F.col(col_b).isNotNull()).select(
        F.col(col_a).cast("string").alias("value_a"), F.col(col_b).cast("string").alias("value_b"))
    counts = rows.groupBy("value_a", "value_b").agg(F.count(F.lit(1)).alias("rows"))
    levels_b = counts.agg(F.collect_set("value_b").alias("_lb"))
    levels_a = counts.select("value_a").distinct()
    # One row holding the levels of b, attached through a constant key.
    grid = (levels_a.withColumn("_one", F.lit(1))
            .join(F.broadcast(levels_b.withColumn("_one", F.lit(1))), "_one")
            .select("value_a", F.explode("_lb").alias("value_b")))
    return grid.join(counts, ["value_a", "value_b"], "left").select(
        "value_a", "value_b", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


# ------------------------------------------------------------------ numeric

_GRAM_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("sa", T.DoubleType()),
    T.StructField("sb", T.DoubleType()), T.StructField("saa", T.DoubleType()),
    T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
])


def _gram_partials(columns: list[str], shift: np.ndarray):
    """Per-partition masked Gram matrices, emitted as one row per matrix cell (i, j)."""
    p = len(columns)
    ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            m = np.isfinite(x)
            z = np.where(m, x - shift, 0.0)
            mf = m.astype(float)
            part = (mf.T @ mf, z.T @ mf, (z * z).T @ mf, z.T @ z)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, s, ss, sab = acc
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel(), "sa": s.ravel(), "sb": s.T.ravel(),
            "saa": ss.ravel(), "sbb": ss.T.ravel(), "sab": sab.ravel()})
    return run


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of columns.

    Only rows where both values are finite count; r is NULL with fewer than two
    such rows or when either side is constant there. Columns are shifted by
    their means before summing to keep the sums well conditioned.
    """
    cols = list(columns)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    finite = {c: F.when(~F.isnan(F.col(c)) & (F.abs(F.col(c)) != float("inf")), F.col(c))
              for c in cols}
    means = data.agg(*[F.avg(finite[c]).alias(c) for c in cols]).first()
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in cols], dtype=float)
    partials = data.mapInPandas(_gram_partials(cols, shift), _GRAM_SCHEMA)
    sums = partials.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                            ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    # Relative tolerance for treating a sum of squares as zero spread.
    tiny_a = F.lit(1e-12) * n * F.col("saa")
    tiny_b = F.lit(1e-12) * n * F.col("sbb")
    r = F.when((n >= 2) & (va > tiny_a) & (vb > tiny_b),
               F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"),
                       F.col("i").alias("ordinal_a"), F.col("j").alias("ordinal_b"),
                       n.cast("long").alias("n"), r.alias("r"))


# ------------------------------------------------------------------ p-values

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
          + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_two_sided_p(r: float | None, n: int | None) -> float | None:
    """Two-sided p-value of Pearson r over n rows: Student t with n - 2 degrees of freedom."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)):
        return None
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2
    if df <= 0:
        return None
    t2 = r * r * df / (1.0 - r * r)
    return regularized_beta(df / 2.0, 0.5, df / (df + t2))


def _p_values(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([student_two_sided_p(None if pd.isna(a) else float(a),
                                          None if pd.isna(b) else int(b))
                      for a, b in zip(r, n)], dtype=float)


p_value_udf = F.pandas_udf(_p_values, T.DoubleType())

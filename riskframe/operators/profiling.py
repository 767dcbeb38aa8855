"""Column profiling with a fixed number of scans whatever the column count.

Wide tables are turned into long ``(column_name, value)`` rows once; value
counts, distinct counts, top values and exact quantiles are then ordinary
grouped aggregations over the long table, distributed by column and value.
Plain moments (count, mean, std, min, max, skewness) come from one aggregation
over the wide table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import cumulative_sums

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                 T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per input row and column with ``column_name``, ``value`` (text)
    and ``num`` (the value as a double for numeric columns, else NULL)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for c in columns:
        num = F.col(c).cast("double") if is_numeric(types[c]) else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(c).alias("column_name"),
                              F.col(c).cast("string").alias("value"), num.alias("num")))
    return df.select(*keep, F.explode(F.array(*cells)).alias("_cell")).select(
        *keep, "_cell.column_name", "_cell.value", "_cell.num")


def value_counts(long: DataFrame, group_cols: Sequence[str] = ("column_name",)) -> DataFrame:
    """Rows per group and value (NULL values included as one value)."""
    return long.groupBy(*group_cols, "value").agg(
        F.count(F.lit(1)).alias("rows"), F.first("num", ignorenulls=True).alias("num"))


def top_values(counts: DataFrame, k: int, group_cols: Sequence[str] = ("column_name",),
               numeric_order: bool = True) -> DataFrame:
    """The k most frequent non-null values per group: count descending, then value ascending.

    ``row_number`` with a rank filter lets Spark limit each partition to k rows
    per group before the shuffle.
    """
    order = [F.col("rows").desc()]
    if numeric_order:
        order.append(F.col("num").asc_nulls_last())
    order.append(F.col("value").asc())
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (counts.where(F.col("value").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def exact_quantiles(long: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], prefix: str = "q") -> DataFrame:
    """Exact quantiles by linear interpolation at position ``(n - 1) * p`` (from 0).

    Values are counted per group, running counts come from bucketed windows
    (no single task holds a whole column), and only the one or two rows around
    each position are kept. Output: ``group_cols`` plus ``<prefix><i>`` per prob.
    """
    g = list(group_cols)
    counts = (long.where(F.col(value_col).isNotNull())
              .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n")))
    cum = cumulative_sums(counts, g, value_col, ["_n"], descending=False)
    totals = counts.groupBy(*g).agg(F.sum("_n").alias("_total"))
    cum = cum.join(totals, g)
    start = F.col("_n_cum") - F.col("_n")
    end = F.col("_n_cum") - 1
    aggs = []
    names = []
    for i, p in enumerate(probs):
        pos = (F.col("_total") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        name = f"{prefix}{i}"
        names.append((name, pos, lo))
        aggs.append(F.max(F.when((start <= lo) & (lo <= end), F.col(value_col))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when((start <= hi) & (hi <= end), F.col(value_col))).alias(f"{name}_hi"))
        aggs.append(F.first(pos).alias(f"{name}_pos"))
    keep = F.lit(False)
    for p in probs:
        pos = (F.col("_total") - 1) * F.lit(float(p))
        keep = keep | ((start <= F.ceil(pos)) & (F.floor(pos) <= end))
    picked = cum.where(keep).groupBy(*g).agg(*aggs)
    out = [*g]
    for name, _, _ in names:
        lo_v, hi_v, pos = F.col(f"{name}_lo"), F.col(f"{name}_hi"), F.col(f"{name}_pos")
        frac = pos - F.floor(pos)
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*out)


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, max per column, from one aggregation, as long rows."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"),
                 F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)]))
    return wide.select(rows.alias("r")).select("r.*")


def sample_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-adjusted sample skewness per column: 0 for a constant column, NULL below 3 values."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g{i}"),
                 F.var_pop(v).alias(f"v{i}")]
    wide = df.agg(*aggs)
    cells = []
    for i, c in enumerate(columns):
        n = F.col(f"n{i}").cast("double")
        adj = F.sqrt(n * (n - 1)) / (n - 2)
        skew = (F.when(F.col(f"n{i}") < 3, F.lit(None).cast("double"))
                .when(F.col(f"v{i}") == 0, F.lit(0.0))
                .otherwise(F.col(f"g{i}") * adj))
        cells.append(F.struct(F.lit(c).alias("column_name"), skew.alias("skewness")))
    return wide.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows and nulls per column (a double NaN counts as null), from one aggregation."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        return cond

    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(missing(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.col(f"n{i}").cast("long").alias("nulls"))
        for i, c in enumerate(columns)]))
    return wide.select(F.col("_rows").cast("long").alias("rows"), cells.alias("r")).select(
        "rows", "r.*")


def _python_repr(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        else:
            out.append(repr(float(v)))
    return pd.Series(out, dtype=object)


python_float_text = F.pandas_udf(_python_repr, T.StringType())
python_float_text.__doc__ = "Shortest round-trip text of a double, e.g. 10000000.0 or 1e-05."


def value_text(value: Column, num: Column, dtype: T.DataType) -> Column:
    """Text of a value: integers without decimals, doubles in shortest round-trip form."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return python_float_text(num)
    return value


def histogram(df: DataFrame, measures: dict[str, tuple[Column, int]]) -> DataFrame:
    """Equal-width histograms; the last bin is closed. One row per measure and bin."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("v"),
                 F.lit(bins).alias("bins"))
        for name, (expr, bins) in measures.items()]))
    long = df.select(cells.alias("c")).select("c.*").where(F.col("v").isNotNull())
    rng = long.groupBy("measure", "bins").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    # Tiny: one row per measure.
    with_rng = long.join(F.broadcast(rng), ["measure", "bins"])
    guess = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.col("bins") - 1)
    # Settle floating-point edges so that lower <= v < upper holds for the chosen bin.

    def lower_of(i: Column) -> Column:
        return F.col("lo") + i * width

    idx = (F.when(F.col("hi") == F.col("lo"), F.lit(0))
           .when(F.col("v") < lower_of(guess), guess - 1)
           .when((guess < F.col("bins") - 1) & (F.col("v") >= lower_of(guess + 1)), guess + 1)
           .otherwise(guess))
    counts = with_rng.select("measure", idx.cast("int").alias("bin")).groupBy(
        "measure", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select("measure", "lo", "hi", "bins",
                      F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin",
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def kernel_density(long: DataFrame, group_cols: Sequence[str], value_col: str = "v",
                   points: int = 200) -> DataFrame:
    """Gaussian kernel density curves per group at ``points`` evenly spaced positions.

    Bandwidth ``h = s * n^(-1/5)``; the grid runs from ``min - 3h`` to ``max + 3h``.
    Values are counted first, and each distinct value only visits the grid
    points where its kernel is not exactly 0 in double precision (within about
    38.6 bandwidths), so the work is bounded by distinct values times a
    constant. Groups with fewer than two values or zero spread have no rows.
    """
    g = list(group_cols)
    vals = long.where(F.col(value_col).isNotNull())
    stats = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"),
                                 F.stddev_samp(value_col).alias("_s"),
                                 F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        *g, "_n", h.alias("_h"), (F.col("_lo") - 3 * h).alias("_x0"),
        ((F.col("_hi") - F.col("_lo") + 6 * h) / (points - 1)).alias("_dx"))
    counts = vals.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c"))
    # One row per group.
    joined = counts.join(F.broadcast(stats), g)
    reach = F.lit(38.6) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col(value_col) - reach - F.col("_x0")) / F.col("_dx")))
    last = F.least(F.lit(points - 1),
                   F.floor((F.col(value_col) + reach - F.col("_x0")) / F.col("_dx")))
    span = F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))).otherwise(
        F.array().cast("array<int>"))
    contrib = joined.select(*g, "_n", "_h", "_x0", "_dx", value_col, "_c",
                            F.explode(span).alias("point"))
    x = F.col("_x0") + F.col("point") * F.col("_dx")
    z = (x - F.col(value_col)) / F.col("_h")
    sums = contrib.groupBy(*g, "point").agg(
        F.sum(F.col("_c") * F.exp(-z * z / 2)).alias("_k"))
    grid = stats.select(*g, "_n", "_h", "_x0", "_dx",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, g + ["point"], "left").select(
        *g, F.col("point").cast("int").alias("point"),
        (F.col("_x0") + F.col("point") * F.col("_dx")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"))

"""Data-quality and exploratory reports over the credit tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Reports over
many columns use a fixed number of scans: one wide aggregation for moments and
null counts, and one long (column, value) table for value counts, distinct
counts, top values and exact quantiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import profiling as prof
from riskframe.operators.cleaning import age_bin_labels, age_years, right_closed_bin
from riskframe.session import scratch_dir
from riskframe.sources.tables import (APPLICATIONS, BUREAU_RECORDS, COLUMN_CATALOG,
                                      CREDIT_TABLES, INSTALMENT_PAYMENTS, KEY, LABEL,
                                      MODEL_SCORES, PRIOR_APPLICATIONS, nan_to_null,
                                      read_table)

HISTORY_TABLES = (PRIOR_APPLICATIONS, BUREAU_RECORDS, INSTALMENT_PAYMENTS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS).where(F.col(LABEL).isNotNull())


# ------------------------------------------------------------ label summaries

def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per label (unlabelled as one row) with shares of all and of labelled rows."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    counts = apps.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    labelled = F.sum(F.when(F.col(LABEL).isNotNull(), F.col("rows"))).over(every)
    # A handful of rows: one per label value.
    return counts.select(
        LABEL, "rows", (F.col("rows") / F.sum("rows").over(every)).alias("share"),
        F.when(F.col(LABEL).isNotNull(), F.col("rows") / labelled).alias("labelled_share"))


def exposure_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit issued per label, the labelled total and each label's percentage."""
    credit = _labelled(spark, data_dir).groupBy(LABEL).agg(F.sum("AMT_CREDIT").alias("credit"))
    total = F.sum("credit").over(Window.partitionBy())
    return credit.select(LABEL, "credit", total.alias("total_credit")).select(
        LABEL, "credit", "total_credit",
        F.when(F.col("total_credit") != 0, 100 * F.col("credit") / F.col("total_credit"))
        .alias("credit_pct"))


def age_bin_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per five-year age band; all ten bands shown, empty ones with a NULL rate."""
    apps = _labelled(spark, data_dir)
    binned = apps.select(right_closed_bin(age_years(F.col("DAYS_BIRTH"))).alias("age_binned"),
                         LABEL).where(F.col("age_binned").isNotNull())
    rates = binned.groupBy("age_binned").agg(F.count(F.lit(1)).alias("applicants"),
                                             F.avg(LABEL).alias("default_rate"))
    bands = apps.sparkSession.createDataFrame([(b,) for b in age_bin_labels()], "age_binned string")
    return bands.join(rates, "age_binned", "left").select(
        "age_binned", F.coalesce(F.col("applicants"), F.lit(0)).cast("long").alias("applicants"),
        "default_rate")


# ------------------------------------------------------------ column reports

def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each application column: numeric, binary text or high-cardinality text."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    types = {f.name: f.dataType for f in apps.schema.fields}
    cols = [c for c in apps.columns if c not in (KEY, LABEL)]
    distinct = (prof.melt(apps, cols).where(F.col("value").isNotNull())
                .groupBy("column_name").agg(F.count_distinct("value").alias("distinct_count")))
    kinds = apps.sparkSession.createDataFrame(
        [(c, prof.is_numeric(types[c])) for c in cols], "column_name string, numeric boolean")
    return kinds.join(distinct, "column_name", "left").select(
        "column_name",
        F.when(F.col("numeric"), F.lit("numeric"))
        .when(F.coalesce(F.col("distinct_count"), F.lit(0)) <= 2, F.lit("binary"))
        .otherwise(F.lit("high_cardinality")).alias("role"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"))


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with nulls in each credit table, ranked by share missing."""
    parts = []
    for t in CREDIT_TABLES:
        df = read_table(spark, data_dir, t, clean=False)
        nc = prof.null_counts(df, df.columns).where(F.col("nulls") > 0)
        parts.append(nc.select(F.lit(t).alias("table_name"), "column_name", "nulls",
                               (100 * F.col("nulls") / F.col("rows")).alias("null_pct")))
    w = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc(), "column_name")
    return _union(parts).withColumn("rank", F.row_number().over(w))


def _summary(df: DataFrame, columns: list[str], transform=None) -> DataFrame:
    """count, mean, std, min, quartiles and max per column (exact quantiles)."""
    if transform is not None:
        df = df.select(*[transform(F.col(c)).alias(c) for c in columns])
    moments = prof.moments(df, columns)
    long = prof.melt(df.select(*columns), columns).select("column_name", F.col("num").alias("v"))
    qs = prof.exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75])
    return moments.join(qs, "column_name", "left").select(
        "column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric application column."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    return _summary(apps, prof.numeric_columns(apps))


def days_columns_in_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary for every DAYS_ application column converted to years (days / -365)."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    days = [c for c in apps.columns if c.startswith("DAYS_")]
    return _summary(apps, days, transform=lambda c: c.cast("double") / F.lit(-365.0))


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample skewness of each non-flag numeric application column, ranked, with a marker."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    cols = [c for c in prof.numeric_columns(apps) if "FLAG" not in c]
    sk = prof.sample_skewness(apps, cols)
    w = Window.partitionBy().orderBy(F.col("skewness").desc_nulls_last(), "column_name")
    # One row per column: a window over a few dozen rows.
    return sk.select("column_name", "skewness", F.row_number().over(w).alias("rank"),
                     F.coalesce(F.abs("skewness") > 1, F.lit(False)).alias("strongly_skewed"))


def most_skewed_columns(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The k most right-skewed and k most left-skewed numeric application columns."""
    sk = skewness_report(spark, data_dir).where(F.col("skewness").isNotNull())
    top_w = Window.partitionBy().orderBy(F.col("skewness").desc(), "column_name")
    bottom_w = Window.partitionBy().orderBy(F.col("skewness").asc(), F.col("column_name").desc())
    top = sk.select(F.lit("top").alias("end"), F.row_number().over(top_w).alias("position"),
                    "column_name", "skewness").where(F.col("position") <= k)
    bottom = sk.select(F.lit("bottom").alias("end"),
                       F.row_number().over(bottom_w).alias("position"),
                       "column_name", "skewness").where(F.col("position") <= k)
    return top.unionByName(bottom)


def top_category_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent levels of each text column of applications, as % of all rows."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    cols = prof.string_columns(apps)
    counts = prof.value_counts(prof.melt(apps, cols))
    top = prof.top_values(counts, k, numeric_order=False)
    total = apps.agg(F.count(F.lit(1)).alias("_total"))
    # A single-row total attached by a constant key.
    return (top.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                    F.col("rows").cast("long").alias("rows"),
                    (100 * F.col("rows") / F.col("_total")).alias("pct")))


def table_profile_report(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Per column of each credit table: type, null share, distinct count, range, mean, spread
    and the most frequent values with counts and shares of all rows."""
    parts = []
    for t in CREDIT_TABLES:
        df = read_table(spark, data_dir, t, clean=False)
        types = {f.name: f.dataType for f in df.schema.fields}
        num_cols = prof.numeric_columns(df)
        nulls = prof.null_counts(df, df.columns)
        moments = prof.moments(df, num_cols).select(
            "column_name", "min", "mean", "max", "std") if num_cols else None
        counts = prof.value_counts(prof.melt(df, df.columns))
        distinct = counts.where(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_count"))
        top = prof.top_values(counts, top_n)
        double_cols = [c for c in df.columns if isinstance(types[c], (T.DoubleType, T.FloatType))]
        text = F.when(F.col("column_name").isin(double_cols),
                      prof.python_float_text(F.col("num"))).otherwise(F.col("value")) \
            if double_cols else F.col("value")
        tops = top.select("column_name", "rank", text.alias("tv"), "rows").groupBy(
            "column_name").agg(F.sort_array(F.collect_list(F.struct("rank", "tv", "rows")))
                               .alias("_top"))
        dtypes = df.sparkSession.createDataFrame(
            [(c, types[c].typeName()) for c in df.columns], "column_name string, dtype string")
        rep = (nulls.join(dtypes, "column_name")
               .join(distinct, "column_name", "left")
               .join(tops, "column_name", "left"))
        if moments is not None:
            rep = rep.join(moments, "column_name", "left")
        else:
            rep = rep.select("*", *[F.lit(None).cast("double").alias(c)
                                    for c in ("min", "mean", "max", "std")])
        top_arr = F.coalesce(F.col("_top"), F.array().cast(
            "array<struct<rank:int,tv:string,rows:bigint>>"))
        parts.append(rep.select(
            F.lit(t).alias("table_name"), "column_name", F.col("ordinal").cast("int"),
            "dtype", F.col("rows").alias("table_rows"),
            (100 * F.col("nulls") / F.col("rows")).alias("null_pct"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            "min", "mean", "max", "std",
            F.transform(top_arr, lambda s: s["tv"]).alias("top_values"),
            F.transform(top_arr, lambda s: s["rows"].cast("long")).alias("top_counts"),
            F.transform(top_arr, lambda s: F.bround(s["rows"] / F.col("rows"), 2))
            .alias("top_ratios")))
    return _union(parts)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap profile: exact rows and nulls, approximate distinct counts and medians.

    The table is read once in long (column, value) form and grouped by column,
    so each column's sketches (HyperLogLog++ and a quantile summary) have a
    fixed size whatever the row count.
    """
    parts = []
    for t in CREDIT_TABLES:
        df = nan_to_null(read_table(spark, data_dir, t, clean=False))
        types = {f.name: f.dataType for f in df.schema.fields}
        numeric = [c for c in df.columns if prof.is_numeric(types[c])]
        long = prof.melt(df, df.columns)
        agg = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.approx_count_distinct("value", 0.01).alias("approx_distinct"),
            F.percentile_approx("num", 0.5, 1000).alias("_median"))
        parts.append(agg.select(
            F.lit(t).alias("table_name"), "column_name", F.col("rows").cast("long"),
            F.col("nulls").cast("long"), F.col("approx_distinct").cast("long"),
            F.when(F.col("column_name").isin(numeric), F.col("_median")).alias("approx_median")))
    return _union(parts)


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value per column of each credit table: median of numeric columns, most frequent
    value of text columns (ties to the smallest). Timestamp columns are left out.

    The table is written to the shared scratch folder, and the written rows are returned."""
    parts = []
    for t in CREDIT_TABLES:
        df = read_table(spark, data_dir, t)
        nums = prof.numeric_columns(df)
        strs = prof.string_columns(df)
        cols = nums + strs
        long = prof.melt(df, cols)
        med = prof.exact_quantiles(long.select("column_name", F.col("num").alias("v")),
                                   ["column_name"], "v", [0.5])
        counts = prof.value_counts(long.where(F.col("column_name").isin(strs)))
        mode = counts.where(F.col("value").isNotNull()).groupBy("column_name").agg(
            F.min(F.struct((-F.col("rows")).alias("r"), F.col("value").alias("v"))).alias("_m"))
        names = df.sparkSession.createDataFrame([(c, c in nums) for c in cols],
                                                "column_name string, numeric boolean")
        parts.append(names.join(med, "column_name", "left").join(mode, "column_name", "left")
                     .select(F.lit(t).alias("table_name"), "column_name",
                             F.when(F.col("numeric"), F.col("q0")).alias("median_value"),
                             F.when(~F.col("numeric"), F.col("_m.v")).alias("mode_value")))
    path = scratch_dir(spark, "column-defaults")
    _union(parts).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per table (nulls compare equal)."""
    parts = []
    for t in (*CREDIT_TABLES, MODEL_SCORES):
        df = read_table(spark, data_dir, t, clean=False)
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(t).alias("table_name"),
                             F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                             F.col("distinct_rows").cast("long"),
                             (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows"))
                             .cast("long").alias("duplicate_rows")))
    return _union(parts)


def history_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history table: clients covered, applicants missed, unknown clients, shared columns."""
    apps = read_table(spark, data_dir, APPLICATIONS, clean=False)
    app_keys = apps.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    n_apps = app_keys.agg(F.count(F.lit(1)).alias("applicants"))
    parts = []
    for t in HISTORY_TABLES:
        hist = read_table(spark, data_dir, t, clean=False)
        keys = hist.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        flagged = app_keys.withColumn("_a", F.lit(1)).join(
            keys.withColumn("_h", F.lit(1)), KEY, "full_outer")
        shared = len([c for c in hist.columns if c in apps.columns])
        stats = flagged.agg(
            F.count_if(F.col("_h").isNotNull()).alias("history_clients"),
            F.count_if(F.col("_a").isNotNull() & F.col("_h").isNull())
            .alias("applicants_without_history"),
            F.count_if(F.col("_a").isNull()).alias("orphan_clients"))
        # Two single-row summaries side by side.
        parts.append(stats.withColumn("_one", F.lit(1)).join(
            n_apps.withColumn("_one", F.lit(1)), "_one").select(
            F.lit(t).alias("table_name"), F.col("history_clients").cast("long"),
            F.col("applicants").cast("long"),
            F.col("applicants_without_history").cast("long"),
            F.col("orphan_clients").cast("long"),
            F.lit(shared).cast("long").alias("shared_columns"),
            F.lit(len(hist.columns) - shared).cast("long").alias("extra_columns")))
    return _union(parts)


def catalog_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog problems: undocumented columns, documented columns that do not exist, and
    columns with conflicting entries. Names match after trimming, ignoring case."""
    catalog = read_table(spark, data_dir, COLUMN_CATALOG, clean=False).select(
        F.col("Table").alias("table_name"), F.regexp_replace("Row", r"^\s+|\s+$", "").alias("entry_row"))
    actual_rows = []
    for t in CREDIT_TABLES:
        cols = read_table(spark, data_dir, t, clean=False).columns
        actual_rows += [(t, c) for c in cols]
    actual = spark.createDataFrame(actual_rows, "table_name string, column_name string")
    entries = catalog.where(F.col("table_name").isin(*CREDIT_TABLES)).withColumn(
        "_k", F.lower("entry_row"))
    matched = actual.withColumn("_k", F.lower("column_name")).join(
        entries.groupBy("table_name", "_k").agg(F.count(F.lit(1)).alias("entries")),
        ["table_name", "_k"], "left")
    undocumented = matched.where(F.col("entries").isNull()).select(
        F.lit("undocumented").alias("problem"), "table_name", "column_name",
        F.lit(0).cast("long").alias("entries"))
    conflict = matched.where(F.col("entries") >= 2).select(
        F.lit("conflict").alias("problem"), "table_name", "column_name",
        F.col("entries").cast("long"))
    missing = (entries.join(actual.withColumn("_k", F.lower("column_name")),
                            ["table_name", "_k"], "left_anti")
               .groupBy("table_name", "entry_row").agg(F.count(F.lit(1)).alias("entries"))
               .select(F.lit("missing").alias("problem"), "table_name",
                       F.col("entry_row").alias("column_name"), F.col("entries").cast("long")))
    return undocumented.unionByName(missing).unionByName(conflict)


def data_dictionary_lookup(spark: SparkSession, data_dir: str,
                           table: str = INSTALMENT_PAYMENTS) -> DataFrame:
    """Catalog entries documenting the columns of one table, byte for byte."""
    catalog = read_table(spark, data_dir, COLUMN_CATALOG, clean=False)
    return catalog.where(F.col("Table") == F.lit(table)).select(
        "ENTRY_NO", "Row", "Description", "Special")


def sentinel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of positive values in day-offset columns, which should never be positive."""
    parts = []
    for t in (APPLICATIONS, PRIOR_APPLICATIONS):
        df = read_table(spark, data_dir, t)
        days = [c for c in df.columns if c.startswith("DAYS_")]
        long = prof.melt(df, days).where(F.col("num") > 0)
        parts.append(long.groupBy("column_name", "num").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(t).alias("table_name"), "column_name",
                             F.col("num").alias("value"), F.col("rows").cast("long")))
    return _union(parts)


def category_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column, the levels found only among labelled or only among unlabelled rows."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    cols = prof.string_columns(apps)
    long = prof.melt(apps.withColumn("_lab", F.col(LABEL).isNotNull()), cols, keep=["_lab"])
    sides = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.max(F.col("_lab").cast("int")).alias("_any_lab"),
        F.min(F.col("_lab").cast("int")).alias("_all_lab"))
    one_sided = sides.where(F.col("_any_lab") == F.col("_all_lab"))
    lists = one_sided.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.when(F.col("_any_lab") == 1, F.col("value"))))
        .alias("only_labelled"),
        F.sort_array(F.collect_list(F.when(F.col("_any_lab") == 0, F.col("value"))))
        .alias("only_unlabelled"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    empty = F.array().cast("array<string>")
    out = names.join(lists, "column_name", "left").select(
        "column_name", F.coalesce("only_labelled", empty).alias("only_labelled"),
        F.coalesce("only_unlabelled", empty).alias("only_unlabelled"))
    return out.select("column_name",
                      ((F.size("only_labelled") == 0) & (F.size("only_unlabelled") == 0))
                      .alias("same"), "only_labelled", "only_unlabelled")


# ------------------------------------------------------------ distributions

def value_histograms(spark: SparkSession, data_dir: str,
                     measures: dict | None = None) -> DataFrame:
    """Equal-width histograms; by default building-age share in 1000 bins and age in 20."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    if measures is None:
        measures = {"YEARS_BEGINEXPLUATATION_MEDI": (F.col("YEARS_BEGINEXPLUATATION_MEDI"), 1000),
                    "age": (age_years(F.col("DAYS_BIRTH")), 20)}
    return prof.histogram(apps, measures)


def density_curves(spark: SparkSession, data_dir: str, table: str = BUREAU_RECORDS,
                   columns: list[str] | None = None) -> DataFrame:
    """Gaussian kernel density curves of numeric columns of a history table."""
    df = read_table(spark, data_dir, table)
    if columns is None:
        columns = prof.numeric_columns(df, exclude=(KEY, "SK_ID_BUREAU", "SK_ID_PREV"))
    long = prof.melt(df, columns).select("column_name", F.col("num").alias("v"))
    return prof.kernel_density(long, ["column_name"], "v")


def age_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age density curves of defaulters and non-defaulters, each normalised on its own."""
    apps = _labelled(spark, data_dir).where(F.col("DAYS_BIRTH").isNotNull())
    long = apps.select(LABEL, age_years(F.col("DAYS_BIRTH")).cast("double").alias("v"))
    return prof.kernel_density(long, [LABEL], "v")


# ------------------------------------------------------------------ the same results in SQL

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _names(schema: T.StructType, pred) -> list[str]:
    return [f.name for f in schema.fields if pred(f)]


def _schemas():
    from riskframe.sources.tables import SCHEMAS
    return SCHEMAS


_APP = _schemas()[APPLICATIONS]
_APP_NUMERIC = _names(_APP, lambda f: prof.is_numeric(f.dataType))
_APP_STRINGS = _names(_APP, lambda f: isinstance(f.dataType, T.StringType))
_APP_DAYS = [c for c in _APP.fieldNames() if c.startswith("DAYS_")]

CLASS_BALANCE_SQL = """
SELECT TARGET, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER () AS share,
       CASE WHEN TARGET IS NOT NULL THEN
         count(*) / sum(CASE WHEN TARGET IS NOT NULL THEN count(*) END) OVER () END AS labelled_share
FROM applications GROUP BY TARGET
"""

EXPOSURE_BY_CLASS_SQL = """
SELECT TARGET, sum(AMT_CREDIT) AS credit, sum(sum(AMT_CREDIT)) OVER () AS total_credit,
       CASE WHEN sum(sum(AMT_CREDIT)) OVER () <> 0
            THEN 100 * sum(AMT_CREDIT) / sum(sum(AMT_CREDIT)) OVER () END AS credit_pct
FROM applications WHERE TARGET IS NOT NULL GROUP BY TARGET
"""

AGE_BIN_DEFAULT_RATE_SQL = """
WITH bands AS (
  SELECT '(' || CAST(lo AS VARCHAR) || ', ' || CAST(lo + 5 AS VARCHAR) || ']' AS age_binned,
         lo FROM range(20, 70, 5) t(lo)),
ages AS (
  SELECT floor(-DAYS_BIRTH / 365.0) AS age, TARGET FROM applications WHERE TARGET IS NOT NULL)
SELECT b.age_binned, CAST(count(a.age) AS BIGINT) AS applicants, avg(a.TARGET) AS default_rate
FROM bands b LEFT JOIN ages a ON a.age > b.lo AND a.age <= b.lo + 5
GROUP BY b.age_binned
"""

FEATURE_ROLES_SQL = _sql_union([
    f"SELECT '{f.name}' AS column_name, "
    + ("'numeric'" if prof.is_numeric(f.dataType) else
       f"CASE WHEN count(DISTINCT \"{f.name}\") <= 2 THEN 'binary' ELSE 'high_cardinality' END")
    + f" AS role, CAST(count(DISTINCT \"{f.name}\") AS BIGINT) AS distinct_count FROM applications"
    for f in _APP.fields if f.name not in (KEY, LABEL)])


def _missing_sql(table: str) -> str:
    cols = _schemas()[table].fieldNames()
    return _sql_union([
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
        f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct FROM {table}"
        for c in cols])


MISSINGNESS_REPORT_SQL = (
    "SELECT table_name, column_name, nulls, null_pct, CAST(row_number() OVER (PARTITION BY "
    "table_name ORDER BY null_pct DESC, column_name) AS INTEGER) AS rank FROM ("
    + _sql_union([_missing_sql(t) for t in CREDIT_TABLES]) + ") m WHERE nulls > 0")


def _summary_sql(columns: list[str], expr) -> str:
    return _sql_union([
        f"SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, "
        f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
        f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
        f"quantile_cont(v, 0.75) AS q75, max(v) AS max "
        f"FROM (SELECT {expr(c)} AS v FROM applications) t"
        for c in columns])


NUMERIC_SUMMARY_SQL = _summary_sql(_APP_NUMERIC, lambda c: f'CAST("{c}" AS DOUBLE)')
DAYS_COLUMNS_IN_YEARS_SQL = _summary_sql(_APP_DAYS, lambda c: f'CAST("{c}" AS DOUBLE) / -365.0')

_SKEW_SQL = _sql_union([
    f"SELECT '{c}' AS column_name, CASE WHEN count(v) < 3 THEN NULL WHEN var_pop(v) = 0 THEN 0.0 "
    f"ELSE skewness(v) END AS skewness FROM (SELECT CAST(\"{c}\" AS DOUBLE) AS v FROM applications) t"
    for c in _APP_NUMERIC if "FLAG" not in c])

SKEWNESS_REPORT_SQL = f"""
SELECT column_name, skewness,
       CAST(row_number() OVER (ORDER BY skewness DESC NULLS LAST, column_name) AS INTEGER) AS rank,
       coalesce(abs(skewness) > 1, false) AS strongly_skewed
FROM ({_SKEW_SQL}) s
"""

MOST_SKEWED_COLUMNS_SQL = f"""
WITH s AS (SELECT * FROM ({_SKEW_SQL}) x WHERE skewness IS NOT NULL)
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY skewness DESC, column_name) AS INTEGER)
         AS position, column_name, skewness FROM s) a WHERE position <= 15
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS "end", CAST(row_number() OVER (ORDER BY skewness ASC, column_name DESC)
         AS INTEGER) AS position, column_name, skewness FROM s) b WHERE position <= 15
"""

TOP_CATEGORY_VALUES_SQL = "SELECT column_name, rank, value, rows, pct FROM (" + _sql_union([
    f"SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, \"{c}\") "
    f"AS INTEGER) AS rank, \"{c}\" AS value, CAST(count(*) AS BIGINT) AS rows, "
    f"100.0 * count(*) / (SELECT count(*) FROM applications) AS pct "
    f"FROM applications WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\""
    for c in _APP_STRINGS]) + ") t WHERE rank <= 10"

DUPLICATE_ROW_REPORT_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS BIGINT) AS duplicate_rows"
    for t in (*CREDIT_TABLES, MODEL_SCORES)])

HISTORY_COVERAGE_REPORT_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, "
    f"CAST((SELECT count(DISTINCT SK_ID_CURR) FROM {t}) AS BIGINT) AS history_clients, "
    f"CAST((SELECT count(DISTINCT SK_ID_CURR) FROM applications) AS BIGINT) AS applicants, "
    f"CAST((SELECT count(DISTINCT SK_ID_CURR) FROM applications a WHERE SK_ID_CURR IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {t} h WHERE h.SK_ID_CURR = a.SK_ID_CURR)) AS BIGINT) "
    f"AS applicants_without_history, "
    f"CAST((SELECT count(DISTINCT SK_ID_CURR) FROM {t} h WHERE SK_ID_CURR IS NOT NULL AND NOT "
    f"EXISTS (SELECT 1 FROM applications a WHERE a.SK_ID_CURR = h.SK_ID_CURR)) AS BIGINT) "
    f"AS orphan_clients, "
    f"CAST({len([c for c in _schemas()[t].fieldNames() if c in _APP.fieldNames()])} AS BIGINT) "
    f"AS shared_columns, "
    f"CAST({len([c for c in _schemas()[t].fieldNames() if c not in _APP.fieldNames()])} AS BIGINT)"
    f" AS extra_columns"
    for t in HISTORY_TABLES])

_ACTUAL_COLUMNS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name"
    for t in CREDIT_TABLES for c in _schemas()[t].fieldNames()])

CATALOG_COVERAGE_CHECK_SQL = f"""
WITH actual AS ({_ACTUAL_COLUMNS_SQL}),
entries AS (
  SELECT "Table" AS table_name, trim("Row") AS entry_row FROM column_catalog
  WHERE "Table" IN ({", ".join(f"'{t}'" for t in CREDIT_TABLES)})),
matched AS (
  SELECT a.table_name, a.column_name, count(e.entry_row) AS entries
  FROM actual a LEFT JOIN entries e
    ON e.table_name = a.table_name AND lower(e.entry_row) = lower(a.column_name)
  GROUP BY a.table_name, a.column_name)
SELECT 'undocumented' AS problem, table_name, column_name, CAST(0 AS BIGINT) AS entries
FROM matched WHERE entries = 0
UNION ALL
SELECT 'missing', e.table_name, e.entry_row, CAST(count(*) AS BIGINT)
FROM entries e WHERE NOT EXISTS (
  SELECT 1 FROM actual a WHERE a.table_name = e.table_name
                           AND lower(a.column_name) = lower(e.entry_row))
GROUP BY e.table_name, e.entry_row
UNION ALL
SELECT 'conflict', table_name, column_name, CAST(entries AS BIGINT) FROM matched WHERE entries >= 2
"""

DATA_DICTIONARY_LOOKUP_SQL = """
SELECT ENTRY_NO, "Row", Description, Special FROM column_catalog
WHERE "Table" = 'instalment_payments'
"""


def _sentinel_sql(table: str) -> str:
    days = [c for c in _schemas()[table].fieldNames() if c.startswith("DAYS_")]
    return _sql_union([
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) AS value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {table} WHERE \"{c}\" > 0 GROUP BY \"{c}\""
        for c in days])


SENTINEL_VALUE_COUNTS_SQL = _sql_union([_sentinel_sql(APPLICATIONS),
                                        _sentinel_sql(PRIOR_APPLICATIONS)])

CATEGORY_LEVEL_DRIFT_SQL = _sql_union([
    f"""SELECT '{c}' AS column_name,
  (coalesce(len(l.only_labelled), 0) = 0 AND coalesce(len(u.only_unlabelled), 0) = 0) AS same,
  coalesce(l.only_labelled, []::VARCHAR[]) AS only_labelled,
  coalesce(u.only_unlabelled, []::VARCHAR[]) AS only_unlabelled
FROM (SELECT list(v ORDER BY v) AS only_labelled FROM (
        SELECT DISTINCT "{c}" AS v FROM applications WHERE TARGET IS NOT NULL AND "{c}" IS NOT NULL
        EXCEPT SELECT DISTINCT "{c}" FROM applications WHERE TARGET IS NULL)) l,
     (SELECT list(v ORDER BY v) AS only_unlabelled FROM (
        SELECT DISTINCT "{c}" AS v FROM applications WHERE TARGET IS NULL AND "{c}" IS NOT NULL
        EXCEPT SELECT DISTINCT "{c}" FROM applications WHERE TARGET IS NOT NULL)) u"""
    for c in _APP_STRINGS])

VALUE_HISTOGRAMS_SQL = """
WITH vals AS (
  SELECT 'YEARS_BEGINEXPLUATATION_MEDI' AS measure, 1000 AS bins,
         YEARS_BEGINEXPLUATATION_MEDI AS v FROM applications
  WHERE YEARS_BEGINEXPLUATATION_MEDI IS NOT NULL
  UNION ALL
  SELECT 'age', 20, floor(-DAYS_BIRTH / 365.0) FROM applications WHERE DAYS_BIRTH IS NOT NULL),
rng AS (SELECT measure, bins, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / bins AS w
        FROM vals GROUP BY measure, bins),
guess AS (
  SELECT v.measure, v.v, r.lo, r.hi, r.w, r.bins,
         least(floor((v.v - r.lo) / r.w), r.bins - 1) AS g
  FROM vals v JOIN rng r USING (measure)),
binned AS (
  SELECT measure, CASE WHEN hi = lo THEN 0
                       WHEN v < lo + g * w THEN g - 1
                       WHEN g < bins - 1 AND v >= lo + (g + 1) * w THEN g + 1
                       ELSE g END AS bin
  FROM guess),
grid AS (SELECT r.measure, r.lo, r.hi, r.w, r.bins, b.bin FROM rng r,
         LATERAL (SELECT range AS bin FROM range(0, r.bins)) b)
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.w AS lower,
       CASE WHEN g.bin = g.bins - 1 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS upper,
       CAST(count(b.bin) AS BIGINT) AS rows
FROM grid g LEFT JOIN binned b ON b.measure = g.measure AND b.bin = g.bin
GROUP BY g.measure, g.bin, g.lo, g.hi, g.w, g.bins
"""


def _defaults_sql(table: str) -> str:
    parts = []
    for f in _schemas()[table].fields:
        c = f.name
        if prof.is_numeric(f.dataType):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"quantile_cont(CAST(\"{c}\" AS DOUBLE), 0.5) AS median_value, "
                         f"CAST(NULL AS VARCHAR) AS mode_value FROM {table}")
        elif isinstance(f.dataType, T.StringType):
            parts.append(f"SELECT '{table}', '{c}', CAST(NULL AS DOUBLE), (SELECT \"{c}\" FROM "
                         f"{table} WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\" ORDER BY count(*) "
                         f"DESC, \"{c}\" LIMIT 1)")
    return _sql_union(parts)


COLUMN_DEFAULTS_SQL = _sql_union([_defaults_sql(t) for t in CREDIT_TABLES])

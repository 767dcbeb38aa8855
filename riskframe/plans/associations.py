"""Association studies over labelled applications: which columns move with default.

Categorical columns are string columns, numeric columns whose name contains
``FLAG``, and the label; nulls are filled with the column's most frequent
value. Numeric columns are bigint and double columns without ``FLAG`` in the
name; nulls are filled with the column's median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators import association as assoc
from riskframe.operators import profiling as prof
from riskframe.sources.tables import APPLICATIONS, LABEL, SCHEMAS, read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS).where(F.col(LABEL).isNotNull())


def categorical_columns(df: DataFrame) -> list[str]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) or (
                prof.is_numeric(f.dataType) and ("FLAG" in f.name or f.name == LABEL)):
            out.append(f.name)
    return out


def numeric_study_columns(df: DataFrame) -> list[str]:
    return [c for c in prof.numeric_columns(df) if "FLAG" not in c]


def median_imputed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Numeric columns as doubles with nulls replaced by the column median (exact)."""
    long = prof.melt(df, columns).select("column_name", F.col("num").alias("v"))
    med = {r["column_name"]: r["q0"] for r in
           prof.exact_quantiles(long, ["column_name"], "v", [0.5]).collect()}
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(med.get(c)).cast("double"))
                       .alias(c) for c in columns])


def contingency_counts(spark: SparkSession, data_dir: str, col_a: str = "CODE_GENDER",
                       col_b: str = LABEL) -> DataFrame:
    """Joint counts of two categorical application columns over labelled rows."""
    return assoc.contingency_counts(_labelled(spark, data_dir), col_a, col_b)


def chi_square_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramér's V of every categorical column against the label."""
    df = _labelled(spark, data_dir)
    cols = categorical_columns(df)
    pairs = [(c, LABEL) for c in cols if c != LABEL]
    stats = assoc.chi_square_stats(assoc.pair_counts(assoc.impute_modes(df, cols), pairs))
    return stats.select(F.col("col_a").alias("column_name"), F.col("r").alias("levels"),
                        ((F.col("r") - 1) * (F.col("c") - 1)).cast("long").alias("dof"),
                        "chi_square", "cramers_v")


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V for every ordered pair of categorical columns, label included."""
    df = _labelled(spark, data_dir)
    return assoc.cramers_v_matrix(df, categorical_columns(df))


def _numeric_pearson(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    df = _labelled(spark, data_dir)
    cols = numeric_study_columns(df)
    return assoc.pairwise_pearson(median_imputed(df, cols), cols), cols


def numeric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of median-imputed numeric columns (label excluded)."""
    r, _ = _numeric_pearson(spark, data_dir)
    return r.where((F.col("col_a") != LABEL) & (F.col("col_b") != LABEL)).select(
        "col_a", "col_b", "r")


def point_biserial_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each median-imputed numeric column with the label, and its p-value."""
    r, _ = _numeric_pearson(spark, data_dir)
    with_label = r.where((F.col("col_b") == LABEL) & (F.col("col_a") != LABEL))
    return with_label.select(F.col("col_a").alias("column_name"), "r",
                             assoc.p_value_udf(F.col("r"), F.col("n")).alias("p_value"))


def association_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square correlation matrix, one row per column, with the label's row and column.

    Cells come from the same pairwise computation as the two long reports; the
    pivot runs over a p x p table, so its size depends on columns, not rows.
    """
    r, cols = _numeric_pearson(spark, data_dir)
    names = [c for c in cols if c != LABEL] + [LABEL]
    last = F.when(F.col("col_a") == LABEL, F.lit(len(cols))).otherwise(F.col("ordinal_a"))
    cells = r.select(F.col("col_a").alias("row_name"), "col_b", last.alias("ordinal_a"),
                     F.when((F.col("col_a") == LABEL) & (F.col("col_b") == LABEL), F.lit(1.0))
                     .otherwise(F.col("r")).alias("r"))
    wide = cells.groupBy("row_name", "ordinal_a").pivot("col_b", names).agg(F.first("r"))
    return wide.orderBy("ordinal_a").select("row_name", *[F.col(c).cast("double") for c in names])


# ------------------------------------------------------------------ the same results in SQL

_APP = SCHEMAS[APPLICATIONS]
_CAT = [f.name for f in _APP.fields if isinstance(f.dataType, T.StringType)
        or (prof.is_numeric(f.dataType) and ("FLAG" in f.name or f.name == LABEL))]
_NUM = [f.name for f in _APP.fields if prof.is_numeric(f.dataType) and "FLAG" not in f.name]


def _mode_sql(c: str) -> str:
    order = f'CAST("{c}" AS DOUBLE)' if _is_num(c) else f'"{c}"'
    return (f"(SELECT CAST(\"{c}\" AS VARCHAR) FROM applications WHERE TARGET IS NOT NULL "
            f"AND \"{c}\" IS NOT NULL GROUP BY \"{c}\" ORDER BY count(*) DESC, {order} LIMIT 1)")


def _is_num(c: str) -> bool:
    return prof.is_numeric(_APP[c].dataType)


_CAT_IMPUTED_CTE = ("WITH imp AS (SELECT " + ", ".join(
    f"coalesce(CAST(\"{c}\" AS VARCHAR), {_mode_sql(c)}) AS \"{c}\"" for c in _CAT)
    + " FROM applications WHERE TARGET IS NOT NULL)")


def _chi_sql(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b, n, r, c,
  greatest(n * (s - 1), 0.0) AS chi_square,
  CASE WHEN least(r, c) > 1 THEN sqrt(greatest(n * (s - 1), 0.0) / n / (least(r, c) - 1)) END
    AS cramers_v
FROM (SELECT sum(o) AS n, count(DISTINCT va) AS r, count(DISTINCT vb) AS c,
             sum(CAST(o AS DOUBLE) * o / (CAST(ra AS DOUBLE) * cb)) AS s
      FROM (SELECT va, vb, o, sum(o) OVER (PARTITION BY va) AS ra,
                   sum(o) OVER (PARTITION BY vb) AS cb
            FROM (SELECT "{a}" AS va, "{b}" AS vb, count(*) AS o FROM imp GROUP BY 1, 2) x) y) z"""


CHI_SQUARE_VS_TARGET_SQL = _CAT_IMPUTED_CTE + """
SELECT col_a AS column_name, CAST(r AS BIGINT) AS levels, CAST((r - 1) * (c - 1) AS BIGINT) AS dof,
       chi_square, cramers_v FROM (
""" + "\nUNION ALL\n".join(_chi_sql(c, LABEL) for c in _CAT if c != LABEL) + ") t"

CRAMERS_V_MATRIX_SQL = _CAT_IMPUTED_CTE + """
SELECT col_a, col_b, cramers_v FROM (
""" + "\nUNION ALL\n".join(_chi_sql(a, b) for a in _CAT for b in _CAT) + ") t"

CONTINGENCY_COUNTS_SQL = """
WITH rows AS (
  SELECT CAST(CODE_GENDER AS VARCHAR) AS value_a, CAST(TARGET AS VARCHAR) AS value_b
  FROM applications WHERE TARGET IS NOT NULL AND CODE_GENDER IS NOT NULL),
c AS (SELECT value_a, value_b, count(*) AS rows FROM rows GROUP BY 1, 2)
SELECT a.value_a, b.value_b, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (SELECT DISTINCT value_a FROM c) a CROSS JOIN (SELECT DISTINCT value_b FROM c) b
LEFT JOIN c ON c.value_a = a.value_a AND c.value_b = b.value_b
"""

_NUM_IMPUTED_CTE = ("WITH lab AS (SELECT * FROM applications WHERE TARGET IS NOT NULL), "
                    "imp AS (SELECT " + ", ".join(
                        f"coalesce(CAST(\"{c}\" AS DOUBLE), (SELECT quantile_cont(CAST(\"{c}\" AS "
                        f"DOUBLE), 0.5) FROM lab)) AS \"{c}\"" for c in _NUM) + " FROM lab)")


def _corr_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop(\"{a}\") > 0 AND "
            f"var_pop(\"{b}\") > 0 THEN greatest(least(corr(\"{a}\", \"{b}\"), 1.0), -1.0) END "
            f"AS r FROM imp")


NUMERIC_CORRELATION_MATRIX_SQL = _NUM_IMPUTED_CTE + "\n" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in _NUM if a != LABEL for b in _NUM if b != LABEL)

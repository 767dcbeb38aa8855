"""Preparing applications for modelling: splits, folds, samples, weights and fitted encodings.

Every encoding is fitted on the labelled applications (or on the training split
in the modelling jobs) and then applied unchanged to every row, so scoring rows
never feed back into the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import sanitize_name_col
from riskframe.operators import preprocessing as pp
from riskframe.operators import splitting
from riskframe.operators.profiling import numeric_columns, string_columns
from riskframe.operators.training import finite_doubles
from riskframe.plans.features import client_feature_table
from riskframe.session import stored
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL, read_table


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS)


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def train_valid_test_split(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Each labelled applicant's split (50 / 20 / 30) from a seeded hash of its key."""
    return splitting.assign_split(_labelled(_apps(spark, data_dir)).select(KEY), KEY, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Five label-balanced cross-validation folds over the training split."""
    train = splitting.assign_split(_labelled(_apps(spark, data_dir)).select(KEY, LABEL), KEY,
                                   seed).where(F.col("split") == "train").drop("split")
    return splitting.stratified_folds(train, KEY, LABEL, k, seed).select(KEY, LABEL, "fold")


def systematic_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Every n-th application in key order, with its position."""
    apps = _apps(spark, data_dir)
    sample = splitting.systematic_sample(apps, KEY, n)
    return sample.select("position", *apps.columns)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced training weight per label value."""
    return splitting.balanced_class_weights(_apps(spark, data_dir), LABEL)


def _feature_columns(apps: DataFrame) -> tuple[list[str], list[str]]:
    nums = numeric_columns(apps, exclude=(KEY, LABEL))
    return nums, string_columns(apps)


def median_mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with numeric nulls filled by the labelled median and text nulls by
    the labelled mode."""
    apps = _apps(spark, data_dir)
    nums, strs = _feature_columns(apps)
    model = pp.MedianModeImputer(inputCols=nums + strs).fit(_labelled(apps))
    return model.transform(apps).select(KEY, LABEL, *nums, *strs)


def robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric application columns centred on the labelled median and scaled by the IQR."""
    apps = _apps(spark, data_dir)
    nums, _ = _feature_columns(apps)
    model = pp.RobustScaler(inputCols=nums).fit(_labelled(apps))
    return model.transform(apps).select(KEY, *[f"num__{c}" for c in nums])


def _roles(apps: DataFrame) -> dict[str, list[str]]:
    return pp.feature_roles(_labelled(apps), exclude=(KEY, LABEL))


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary text columns coded by their labelled levels; unseen levels are -1."""
    apps = _apps(spark, data_dir)
    binary = _roles(apps)["binary"]
    model = pp.OrdinalEncoder(inputCols=binary).fit(_labelled(apps))
    return model.transform(apps).select(KEY, *[f"bin__{c}" for c in binary])


def _rare(apps: DataFrame):
    high = _roles(apps)["high_cardinality"]
    return high, pp.RareLevelGrouper(inputCols=high).fit(_labelled(apps))


def rare_level_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-cardinality text columns with levels under 2% of labelled rows turned into 'Rare'."""
    apps = _apps(spark, data_dir)
    high, model = _rare(apps)
    return model.transform(apps).select(KEY, *high)


def _one_hot(apps: DataFrame):
    high, rare = _rare(apps)
    grouped = rare.transform(apps)
    model = pp.OneHotLevels(inputCols=high).fit(_labelled(grouped))
    return high, grouped, model


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant and high-cardinality column, the one indicator set by its value."""
    apps = _apps(spark, data_dir)
    high, grouped, model = _one_hot(apps)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), model.hot_column(c).alias("hot_column"))
        for c in high]))
    return grouped.select(KEY, cells.alias("c")).select(KEY, "c.column_name", "c.hot_column")


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature names made safe for model tooling, with case-insensitive collisions."""
    apps = _apps(spark, data_dir)
    nums, _ = _feature_columns(apps)
    binary = _roles(apps)["binary"]
    _, _, onehot = _one_hot(apps)
    names = ([f"num__{c}" for c in nums] + [f"bin__{c}" for c in binary]
             + onehot.indicator_names())
    df = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    df = df.withColumn("sanitized", sanitize_name_col(F.col("name")))
    clashes = df.groupBy(F.lower("sanitized").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(clashes, F.lower(df["sanitized"]) == clashes["_k"]).select(
        "name", "sanitized", (F.col("_n") > 1).alias("collides"))


def preprocess_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """All applications with their prior-application, instalment and bureau features, encoded by
    the combined encoder fitted on labelled rows."""
    # Fitting reads some columns at a time; stored by column, the roll-ups are computed once and read in part.
    clients = stored(finite_doubles(client_feature_table(spark, data_dir)), "client-features")
    model = pp.FeatureEncoder(passthrough=[KEY, LABEL]).fit(_labelled(clients))
    return model.transform(clients)


# ------------------------------------------------------------------ the same results in SQL

_APP_NUMS = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
             "REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION",
             "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE",
             "FLAG_PHONE", "FLAG_EMAIL", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT",
             "HOUR_APPR_PROCESS_START", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
             "BASEMENTAREA_AVG", "BASEMENTAREA_MODE", "YEARS_BEGINEXPLUATATION_MEDI",
             "DAYS_LAST_PHONE_CHANGE", "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_12",
             "AMT_REQ_CREDIT_BUREAU_YEAR"]
_APP_STRS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
             "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
             "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
             "ORGANIZATION_TYPE"]

BALANCED_CLASS_WEIGHTS_SQL = """
SELECT TARGET, CAST(count(*) AS BIGINT) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM applications WHERE TARGET IS NOT NULL GROUP BY TARGET
"""

SYSTEMATIC_SAMPLE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY SK_ID_CURR) AS BIGINT) AS position, *
  FROM applications) t
WHERE position % 10 = 0
"""

MEDIAN_MODE_IMPUTATION_SQL = (
    "WITH lab AS (SELECT * FROM applications WHERE TARGET IS NOT NULL) SELECT SK_ID_CURR, TARGET, "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) "
                f"FROM lab)) AS {c}" for c in _APP_NUMS)
    + ", "
    + ", ".join(f"coalesce({c}, (SELECT {c} FROM lab WHERE {c} IS NOT NULL GROUP BY {c} "
                f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}" for c in _APP_STRS)
    + " FROM applications")

ROBUST_SCALING_SQL = (
    "WITH lab AS (SELECT * FROM applications WHERE TARGET IS NOT NULL), q AS (SELECT "
    + ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS {c}_q1, "
                f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}_q2, "
                f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS {c}_q3" for c in _APP_NUMS)
    + " FROM lab) SELECT SK_ID_CURR, "
    + ", ".join(f"(CAST({c} AS DOUBLE) - {c}_q2) / CASE WHEN {c}_q3 = {c}_q1 THEN 1 "
                f"ELSE {c}_q3 - {c}_q1 END AS num__{c}" for c in _APP_NUMS)
    + " FROM applications, q")

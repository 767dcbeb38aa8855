"""Declared schemas of the credit tables and their readers.

Tables are stored as Parquet, one folder or file per table under a data
directory. Readers project the declared schema so that downstream jobs never
depend on inference, and turn double NaN into SQL NULL at the boundary: Spark
counts NaN as a value, ranks it above every number and averages it to NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "SK_ID_CURR"
LABEL = "TARGET"

APPLICATIONS = "applications"
PRIOR_APPLICATIONS = "prior_applications"
BUREAU_RECORDS = "bureau_records"
INSTALMENT_PAYMENTS = "instalment_payments"
MODEL_SCORES = "model_scores"
COLUMN_CATALOG = "column_catalog"

#: The four tables profiled, checked and rolled up by the reports.
CREDIT_TABLES = (APPLICATIONS, PRIOR_APPLICATIONS, INSTALMENT_PAYMENTS, BUREAU_RECORDS)

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATIONS_SCHEMA = _schema([
    ("SK_ID_CURR", _L), ("TARGET", _L), ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S),
    ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S), ("CNT_CHILDREN", _L),
    ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D),
    ("NAME_TYPE_SUITE", _S), ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S),
    ("NAME_FAMILY_STATUS", _S), ("NAME_HOUSING_TYPE", _S), ("REGION_POPULATION_RELATIVE", _D),
    ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L), ("DAYS_REGISTRATION", _D), ("DAYS_ID_PUBLISH", _L),
    ("OWN_CAR_AGE", _D), ("FLAG_MOBIL", _L), ("FLAG_EMP_PHONE", _L), ("FLAG_WORK_PHONE", _L),
    ("FLAG_PHONE", _L), ("FLAG_EMAIL", _L), ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _D),
    ("REGION_RATING_CLIENT", _L), ("WEEKDAY_APPR_PROCESS_START", _S),
    ("HOUR_APPR_PROCESS_START", _L), ("ORGANIZATION_TYPE", _S), ("EXT_SOURCE_1", _D),
    ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D), ("BASEMENTAREA_AVG", _D), ("BASEMENTAREA_MODE", _D),
    ("YEARS_BEGINEXPLUATATION_MEDI", _D), ("DAYS_LAST_PHONE_CHANGE", _D), ("FLAG_DOCUMENT_3", _L),
    ("FLAG_DOCUMENT_12", _L), ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
])

PRIOR_APPLICATIONS_SCHEMA = _schema([
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S), ("AMT_ANNUITY", _D),
    ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D), ("AMT_DOWN_PAYMENT", _D), ("AMT_GOODS_PRICE", _D),
    ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _L), ("RATE_DOWN_PAYMENT", _D),
    ("RATE_INTEREST_PRIMARY", _D), ("NAME_CASH_LOAN_PURPOSE", _S), ("NAME_CONTRACT_STATUS", _S),
    ("DAYS_DECISION", _L), ("NAME_PAYMENT_TYPE", _S), ("CODE_REJECT_REASON", _S),
    ("NAME_CLIENT_TYPE", _S), ("CHANNEL_TYPE", _S), ("CNT_PAYMENT", _D), ("NAME_YIELD_GROUP", _S),
    ("DAYS_FIRST_DUE", _D), ("DAYS_LAST_DUE", _D), ("DAYS_TERMINATION", _D),
    ("NFLAG_INSURED_ON_APPROVAL", _D),
])

BUREAU_RECORDS_SCHEMA = _schema([
    ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
    ("DAYS_CREDIT", _L), ("CREDIT_DAY_OVERDUE", _L), ("DAYS_CREDIT_ENDDATE", _D),
    ("DAYS_ENDDATE_FACT", _D), ("AMT_CREDIT_MAX_OVERDUE", _D), ("CNT_CREDIT_PROLONG", _L),
    ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_LIMIT", _D),
    ("AMT_CREDIT_SUM_OVERDUE", _D), ("CREDIT_TYPE", _S), ("DAYS_CREDIT_UPDATE", _L),
    ("AMT_ANNUITY", _D),
])

INSTALMENT_PAYMENTS_SCHEMA = _schema([
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NUM_INSTALMENT_VERSION", _D),
    ("NUM_INSTALMENT_NUMBER", _L), ("DAYS_INSTALMENT", _D), ("DAYS_ENTRY_PAYMENT", _D),
    ("AMT_INSTALMENT", _D), ("AMT_PAYMENT", _D), ("RECORDED_AT", T.TimestampType()),
])

MODEL_SCORES_SCHEMA = _schema([
    ("SK_ID_CURR", _L), ("MODEL_NAME", _S), ("SCORE", _D), ("SCORED_AT", T.TimestampType()),
])

COLUMN_CATALOG_SCHEMA = _schema([
    ("ENTRY_NO", _L), ("Table", _S), ("Row", _S), ("Description", _S), ("Special", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    APPLICATIONS: APPLICATIONS_SCHEMA,
    PRIOR_APPLICATIONS: PRIOR_APPLICATIONS_SCHEMA,
    BUREAU_RECORDS: BUREAU_RECORDS_SCHEMA,
    INSTALMENT_PAYMENTS: INSTALMENT_PAYMENTS_SCHEMA,
    MODEL_SCORES: MODEL_SCORES_SCHEMA,
    COLUMN_CATALOG: COLUMN_CATALOG_SCHEMA,
}

#: Unique row key of each table, where it has one.
UNIQUE_KEYS = {
    APPLICATIONS: "SK_ID_CURR",
    PRIOR_APPLICATIONS: "SK_ID_PREV",
    BUREAU_RECORDS: "SK_ID_BUREAU",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in every double column by NULL, in one projection."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast a frame to a declared schema, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, clean: bool = True) -> DataFrame:
    """Read one table; with ``clean`` the declared schema is applied and NaN nulled."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if clean and schema is not None:
        df = nan_to_null(conform(df, schema))
    return df


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table exactly as stored."""
    return spark.read.parquet(table_path(data_dir, name))

"""Feature jobs: per-payment features, per-client roll-ups, application features and the
joined client feature table used for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, rollups
from riskframe.sources.tables import (APPLICATIONS, BUREAU_RECORDS, INSTALMENT_PAYMENTS, KEY,
                                      PRIOR_APPLICATIONS, read_table)


def payment_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instalment payment with its ratio, day difference and two flags; rows are kept as-is."""
    rows = rollups.payment_row_features(read_table(spark, data_dir, INSTALMENT_PAYMENTS))
    return rows.select("SK_ID_PREV", KEY, "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                       "RECORDED_AT", "amt_payment_installment_ratio", "paid_less_flag",
                       "delayed_days", "delayed_payment_flag")


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment history rolled up to one row per client."""
    return rollups.installment_features(read_table(spark, data_dir, INSTALMENT_PAYMENTS))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications rolled up to one row per client."""
    return rollups.previous_application_features(read_table(spark, data_dir, PRIOR_APPLICATIONS))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-bureau records rolled up to one row per client."""
    return rollups.bureau_features(read_table(spark, data_dir, BUREAU_RECORDS))


def application_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned day offsets plus external-score, money-ratio, age and employment features."""
    apps = read_table(spark, data_dir, APPLICATIONS)
    derived = cleaning.application_derived_features(apps, group_organizations=False)
    return derived.select(*cleaning.APPLICATION_DERIVED_COLUMNS)


def organization_type_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw employer text with the canonical group it maps to."""
    return cleaning.organization_type_grouping(read_table(spark, data_dir, APPLICATIONS))


def client_feature_table(spark: SparkSession, data_dir: str, with_bureau: bool = True,
                         with_history: bool = True) -> DataFrame:
    """One row per application: cleaned and derived application columns left-joined with the
    prior-application, instalment and (optionally) bureau roll-ups.

    Each history table is aggregated before the join, so every join is
    one-to-one on SK_ID_CURR; applicants without history get NULLs.
    """
    apps = cleaning.application_derived_features(read_table(spark, data_dir, APPLICATIONS))
    out = apps
    if with_history:
        out = out.join(previous_application_features(spark, data_dir), KEY, "left")
        out = out.join(installment_features(spark, data_dir), KEY, "left")
    if with_bureau:
        out = out.join(bureau_features(spark, data_dir), KEY, "left")
    return out


# ------------------------------------------------------------------ the same results in SQL

INSTALLMENT_FEATURES_SQL = """
WITH r AS (
  SELECT SK_ID_CURR, DAYS_ENTRY_PAYMENT,
         CASE WHEN AMT_INSTALMENT <> 0 AND isfinite(AMT_PAYMENT / AMT_INSTALMENT)
              THEN AMT_PAYMENT / AMT_INSTALMENT END AS ratio,
         DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT AS dd
  FROM instalment_payments WHERE SK_ID_CURR IS NOT NULL),
f AS (
  SELECT *, CASE WHEN ratio < 0.95 THEN 1 ELSE 0 END AS pl,
         CASE WHEN dd > 0 THEN 1 ELSE 0 END AS dl,
         CASE WHEN DAYS_ENTRY_PAYMENT >= -365 THEN dd END AS dd365
  FROM r)
SELECT SK_ID_CURR,
  median(ratio) AS INST_amt_payment_installment_ratio_median,
  avg(ratio) AS INST_amt_payment_installment_ratio_mean,
  max(ratio) AS INST_amt_payment_installment_ratio_max,
  min(ratio) AS INST_amt_payment_installment_ratio_min,
  CAST(CASE WHEN 2 * sum(pl) >= count(*) THEN 1 ELSE 0 END AS INTEGER) AS INST_paid_less_flag_mode,
  CAST(max(pl) AS INTEGER) AS INST_paid_less_flag_any,
  median(dd) AS INST_delayed_days_median, avg(dd) AS INST_delayed_days_mean,
  max(dd) AS INST_delayed_days_max, min(dd) AS INST_delayed_days_min,
  CAST(CASE WHEN 2 * sum(dl) >= count(*) THEN 1 ELSE 0 END AS INTEGER) AS INST_delayed_payment_flag_mode,
  CAST(max(dl) AS INTEGER) AS INST_delayed_payment_flag_any,
  median(dd365) AS INST_delayed_days_365_median, avg(dd365) AS INST_delayed_days_365_mean,
  max(dd365) AS INST_delayed_days_365_max, min(dd365) AS INST_delayed_days_365_min
FROM f GROUP BY SK_ID_CURR
"""

PAYMENT_ROW_FEATURES_SQL = """
WITH r AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, RECORDED_AT,
         CASE WHEN AMT_INSTALMENT <> 0 AND isfinite(AMT_PAYMENT / AMT_INSTALMENT)
              THEN AMT_PAYMENT / AMT_INSTALMENT END AS amt_payment_installment_ratio,
         DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT AS delayed_days
  FROM instalment_payments)
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, RECORDED_AT,
       amt_payment_installment_ratio,
       CAST(CASE WHEN amt_payment_installment_ratio < 0.95 THEN 1 ELSE 0 END AS INTEGER) AS paid_less_flag,
       delayed_days,
       CAST(CASE WHEN delayed_days > 0 THEN 1 ELSE 0 END AS INTEGER) AS delayed_payment_flag
FROM r
"""

_PREV_DOUBLES = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT",
                 "AMT_GOODS_PRICE", "RATE_DOWN_PAYMENT", "RATE_INTEREST_PRIMARY", "CNT_PAYMENT",
                 "DAYS_FIRST_DUE", "DAYS_LAST_DUE", "DAYS_TERMINATION",
                 "NFLAG_INSURED_ON_APPROVAL"]
_PREV_STATUSES = ["Approved", "Canceled", "Refused", "Unused offer"]

PREVIOUS_APPLICATION_FEATURES_SQL = (
    "SELECT SK_ID_CURR, CAST(count(*) AS BIGINT) AS PREV_previous_loan_counts, "
    + ", ".join(
        f"CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = '{s}' THEN 1 END) AS BIGINT) AS "
        f"PREV_name_contract_{s.lower().replace(' ', '_')}" for s in _PREV_STATUSES)
    + ", "
    + ", ".join(
        f"median({c}) AS PREV_{c.lower()}_median, avg({c}) AS PREV_{c.lower()}_mean, "
        f"max({c}) AS PREV_{c.lower()}_max, min({c}) AS PREV_{c.lower()}_min"
        for c in _PREV_DOUBLES)
    + " FROM prior_applications WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"
)

_RATIO_SQL = {
    "income": "AMT_INCOME_TOTAL", "credit": "AMT_CREDIT", "annuity": "AMT_ANNUITY",
    "goods_price": "AMT_GOODS_PRICE", "children": "(CNT_CHILDREN + 1)",
    "family_members": "CNT_FAM_MEMBERS",
}


def _signed_div_sql(n: str, d: str) -> str:
    return (f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL "
            f"WHEN {d} = 0 THEN CASE WHEN {n} > 0 THEN 'inf'::DOUBLE "
            f"WHEN {n} < 0 THEN '-inf'::DOUBLE END "
            f"ELSE CAST({n} AS DOUBLE) / {d} END")


APPLICATION_DERIVED_FEATURES_SQL = (
    """
WITH c AS (
  SELECT SK_ID_CURR, nullif(YEARS_BEGINEXPLUATATION_MEDI, 0) AS YEARS_BEGINEXPLUATATION_MEDI,
         -DAYS_BIRTH AS DAYS_BIRTH, -DAYS_EMPLOYED AS DAYS_EMPLOYED_NEG,
         -DAYS_REGISTRATION AS DAYS_REGISTRATION, -DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH,
         -DAYS_LAST_PHONE_CHANGE AS DAYS_LAST_PHONE_CHANGE,
         EXT_SOURCE_1 AS e1, EXT_SOURCE_2 AS e2, EXT_SOURCE_3 AS e3,
         AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, CNT_CHILDREN, CNT_FAM_MEMBERS
  FROM applications),
d AS (
  SELECT *, CASE WHEN DAYS_EMPLOYED_NEG >= 0 THEN DAYS_EMPLOYED_NEG END AS DAYS_EMPLOYED,
         CAST(CASE WHEN DAYS_EMPLOYED_NEG < 0 THEN 1 ELSE 0 END AS INTEGER) AS DAYS_EMPLOYED_anom,
         (e1 IS NOT NULL)::INT + (e2 IS NOT NULL)::INT + (e3 IS NOT NULL)::INT AS ne
  FROM c)
SELECT SK_ID_CURR, YEARS_BEGINEXPLUATATION_MEDI, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION,
       DAYS_ID_PUBLISH, DAYS_LAST_PHONE_CHANGE, DAYS_EMPLOYED_anom,
       coalesce(e1, 1) * coalesce(e2, 1) * coalesce(e3, 1) AS EXT_SOURCES_prod,
       coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0) AS EXT_SOURCES_sum,
       CASE WHEN ne > 0 THEN (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0)) / ne END
         AS EXT_SOURCES_mean,
       CASE WHEN e1 IS NOT NULL AND e2 IS NOT NULL THEN (e1 + e2) / 2 ELSE coalesce(e1, e2) END
         AS EXT_SOURCE_1_2_mean,
       CASE WHEN e2 IS NOT NULL AND e3 IS NOT NULL THEN (e2 + e3) / 2 ELSE coalesce(e2, e3) END
         AS EXT_SOURCE_2_3_mean,
       CASE WHEN e1 IS NOT NULL AND e3 IS NOT NULL THEN (e1 + e3) / 2 ELSE coalesce(e1, e3) END
         AS EXT_SOURCE_1_3_mean,
"""
    + ",\n".join(f"       {_signed_div_sql(_RATIO_SQL[n], _RATIO_SQL[d])} AS amt_{n}_{d}_ratio"
                 for d, ns in cleaning.RATIO_LAYOUT for n in ns)
    + """,
       CAST(floor(DAYS_BIRTH / 365.0) AS BIGINT) AS age,
       CAST(floor(DAYS_EMPLOYED / 365.0) AS BIGINT) AS years_worked,
       CASE WHEN floor(DAYS_BIRTH / 365.0) > 20 AND floor(DAYS_BIRTH / 365.0) <= 70 THEN
         '(' || CAST(CAST(5 * ceil(floor(DAYS_BIRTH / 365.0) / 5.0) - 5 AS BIGINT) AS VARCHAR)
         || ', ' || CAST(CAST(5 * ceil(floor(DAYS_BIRTH / 365.0) / 5.0) AS BIGINT) AS VARCHAR)
         || ']' END AS age_binned,
       """ + _signed_div_sql("DAYS_EMPLOYED", "DAYS_BIRTH") + """ AS days_employed_percent
FROM d
"""
)


def applicant_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each applicant, how they repaid earlier instalments: the applications left-joined
    with the per-client instalment roll-up (NULLs for applicants without payments)."""
    apps = read_table(spark, data_dir, APPLICATIONS).select(KEY, "TARGET", "AMT_CREDIT")
    return apps.join(installment_features(spark, data_dir), KEY, "left")


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000
                           ) -> DataFrame:
    """Approximate quartiles of payment day differences per client.

    ``percentile_approx`` keeps a fixed-size quantile summary per client and merges
    partial summaries across tasks, so a client holding a large share of all
    payments costs the same memory as any other (rank error about 1 / accuracy).
    """
    rows = rollups.payment_row_features(read_table(spark, data_dir, INSTALMENT_PAYMENTS))
    q = F.percentile_approx("delayed_days", [0.25, 0.5, 0.75], accuracy)
    agg = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count("delayed_days").alias("payments"), q.alias("_q"))
    return agg.select(KEY, F.col("payments").cast("long"),
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))

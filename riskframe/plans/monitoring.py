"""Jobs that watch the external models: weekly monitoring, fairness of decisions, expected losses.

Each job takes ``(spark, data_dir)``. Jobs that write tables take ``out_dir`` and replace
what an earlier run wrote there. The SQL constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import monitoring
from riskframe.operators.cleaning import age_years, right_closed_bin
from riskframe.plans.scores import LATEST_MODEL_SCORES_SQL, latest_model_scores
from riskframe.session import scratch_dir
from riskframe.sources.tables import APPLICATIONS, KEY, LABEL, MODEL_SCORES, read_table

ATTRIBUTES = ("CODE_GENDER", "NAME_FAMILY_STATUS", "age_binned")


def model_monitoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per model and week: scoring volume and failures, ranking power and drift. Writes the table."""
    path = f"{out_dir or scratch_dir(spark, 'monitoring')}/weekly"
    weekly = monitoring.weekly_monitoring(read_table(spark, data_dir, MODEL_SCORES), read_table(spark, data_dir, APPLICATIONS))
    weekly.write.mode("overwrite").parquet(path)
    return spark.read.schema(weekly.schema).parquet(path)


def decision_fairness_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accepted and wrongly refused applicants per gender, family status and age band."""
    applicants = (read_table(spark, data_dir, APPLICATIONS).where(F.col(LABEL).isNotNull())
                  .withColumn("age_binned", right_closed_bin(age_years(F.col("DAYS_BIRTH"))))
                  .select(KEY, F.col(LABEL).alias("y"), *ATTRIBUTES))
    return monitoring.decision_rates(latest_model_scores(spark, data_dir).join(applicants, KEY), ATTRIBUTES, threshold)


def expected_loss_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Credit that loans of unknown outcome are expected to lose, by default rates learned from known ones.

    Writes ``calibration`` (default probability by score, per model) and ``forecast``.
    """
    out = out_dir or scratch_dir(spark, "expected-loss")
    loans = read_table(spark, data_dir, APPLICATIONS).select(KEY, F.col(LABEL).alias("y"), "AMT_CREDIT")
    scored = latest_model_scores(spark, data_dir).join(loans, KEY)
    monitoring.calibration_table(scored).write.mode("overwrite").parquet(f"{out}/calibration")
    forecast = monitoring.calibrated(scored.where(F.col("y").isNull()), spark.read.parquet(f"{out}/calibration")).select(
        "MODEL_NAME", KEY, "SCORE", "default_probability",
        (F.col("default_probability") * F.col("AMT_CREDIT")).alias("expected_loss"))
    forecast.write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.schema(forecast.schema).parquet(f"{out}/forecast")


# ------------------------------------------------------------------ the same results in SQL

MODEL_MONITORING_RUN_SQL = """
WITH s AS (
  SELECT *, CAST(date_trunc('week', timezone('UTC', SCORED_AT)) AS DATE) AS week
  FROM (SELECT DISTINCT * FROM model_scores)),
weeks AS (
  SELECT MODEL_NAME, week, count(SCORE) AS scored, count(*) - count(SCORE) AS failed, avg(SCORE) AS mean_score
  FROM s GROUP BY ALL),
first AS (SELECT MODEL_NAME, min(week) AS first_week FROM weeks WHERE scored > 0 GROUP BY ALL),
bands AS (
  SELECT w.MODEL_NAME, w.week, b.range AS band, (count(s.SCORE) + 0.5) / (any_value(w.scored) + 5) AS share
  FROM weeks w CROSS JOIN range(0, 10) b LEFT JOIN s ON s.MODEL_NAME = w.MODEL_NAME AND s.week = w.week
       AND (s.SCORE >= b.range / 10.0 OR b.range = 0) AND (s.SCORE < (b.range + 1) / 10.0 OR b.range = 9)
  WHERE w.scored > 0 GROUP BY ALL),
drift AS (
  SELECT p.MODEL_NAME, p.week, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
  FROM bands p JOIN first f ON f.MODEL_NAME = p.MODEL_NAME
  JOIN bands q ON q.MODEL_NAME = p.MODEL_NAME AND q.week = f.first_week AND q.band = p.band GROUP BY ALL),
labelled AS (
  SELECT s.MODEL_NAME, s.week, s.SCORE, a.TARGET AS y,
         rank() OVER (PARTITION BY s.MODEL_NAME, s.week ORDER BY s.SCORE)
           + (count(*) OVER (PARTITION BY s.MODEL_NAME, s.week, s.SCORE) - 1) / 2.0 AS place
  FROM s JOIN applications a ON a.SK_ID_CURR = s.SK_ID_CURR WHERE s.SCORE IS NOT NULL AND a.TARGET IS NOT NULL),
ranked AS (
  SELECT MODEL_NAME, week, sum(place) FILTER (WHERE y = 1) AS places, CAST(sum(y) AS DOUBLE) AS bad, count(*) - sum(y) AS good
  FROM labelled GROUP BY ALL)
SELECT w.MODEL_NAME, w.week, w.scored, w.failed, w.mean_score,
       CASE WHEN bad > 0 AND good > 0 THEN (places - bad * (bad + 1) / 2) / (bad * good) END AS auc, d.psi
FROM weeks w LEFT JOIN ranked r ON r.MODEL_NAME = w.MODEL_NAME AND r.week = w.week
LEFT JOIN drift d ON d.MODEL_NAME = w.MODEL_NAME AND d.week = w.week
"""

DECISION_FAIRNESS_REPORT_SQL = f"""
WITH a AS (
  SELECT *, CAST(floor(-DAYS_BIRTH / 365.0) AS BIGINT) AS age FROM applications WHERE TARGET IS NOT NULL),
s AS (
  SELECT l.MODEL_NAME, a.TARGET AS y, CASE WHEN l.SCORE >= 0.5 THEN 1.0 ELSE 0.0 END AS refused, a.CODE_GENDER,
         a.NAME_FAMILY_STATUS, CASE WHEN age > 20 AND age <= 70 THEN '(' || CAST(20 + 5 * ((age - 21) // 5) AS VARCHAR) || ', '
           || CAST(25 + 5 * ((age - 21) // 5) AS VARCHAR) || ']' END AS age_binned
  FROM ({LATEST_MODEL_SCORES_SQL}) l JOIN a ON a.SK_ID_CURR = l.SK_ID_CURR),
g AS (
  SELECT MODEL_NAME, 'CODE_GENDER' AS attribute, CODE_GENDER AS group_value, y, refused FROM s
  UNION ALL SELECT MODEL_NAME, 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS, y, refused FROM s
  UNION ALL SELECT MODEL_NAME, 'age_binned', age_binned, y, refused FROM s),
r AS (
  SELECT MODEL_NAME, attribute, group_value, count(*) AS applicants, avg(1 - refused) AS accept_rate,
         avg(refused) FILTER (WHERE y = 0) AS good_reject_rate, avg(refused) FILTER (WHERE y = 1) AS bad_reject_rate
  FROM g GROUP BY ALL)
SELECT *, accept_rate / nullif(max(accept_rate) OVER (PARTITION BY MODEL_NAME, attribute), 0) AS accept_ratio FROM r
"""

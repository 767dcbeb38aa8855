"""Jobs over the external model score log: latest scores, curves, thresholds, decisions.

The scored set of a model is its latest non-null score per applicant joined to
the labelled applications. Each job below takes ``(spark, data_dir)`` and returns
a lazy DataFrame. The SQL constants state the same results in plain SQL over
tables registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.sources.tables import APPLICATIONS, KEY, MODEL_SCORES, read_table

MODEL = "MODEL_NAME"
GROUP = [MODEL]


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null score per model and applicant (redeliveries and rescoring removed)."""
    return ev.latest_scores(read_table(spark, data_dir, MODEL_SCORES))


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores joined to labelled applications: MODEL_NAME, SK_ID_CURR, SCORE, y, AMT_CREDIT."""
    apps = (read_table(spark, data_dir, APPLICATIONS)
            .where(F.col("TARGET").isNotNull())
            .select(KEY, F.col("TARGET").alias("y"), "AMT_CREDIT"))
    return latest_model_scores(spark, data_dir).join(apps, KEY).select(
        MODEL, KEY, "SCORE", "y", "AMT_CREDIT")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(scored_set(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(scored_set(spark, data_dir), GROUP)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_roc_auc(scored_set(spark, data_dir), GROUP)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_recall_curve(scored_set(spark, data_dir), GROUP)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_f1_threshold(precision_recall_curve(spark, data_dir), GROUP)


def threshold_for_recall(spark: SparkSession, data_dir: str, target_recall: float = 0.70
                         ) -> DataFrame:
    return ev.threshold_for_recall(precision_recall_curve(spark, data_dir), GROUP, target_recall)


def apply_threshold(spark: SparkSession, data_dir: str, model_name: str = "boost_v2",
                    threshold: float = 0.5) -> DataFrame:
    """Accept (0) or reject (1) decisions for one model's latest scores, labelled or not."""
    latest = latest_model_scores(spark, data_dir).where(F.col(MODEL) == F.lit(model_name))
    return latest.select(KEY, "SCORE", ev.decide("SCORE", threshold).alias("prediction"))


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5
                           ) -> DataFrame:
    return ev.classification_metrics(scored_set(spark, data_dir), GROUP, threshold)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.confusion_matrix(scored_set(spark, data_dir), GROUP, threshold)


def credit_outcome_value(spark: SparkSession, data_dir: str, threshold: float = 0.5
                         ) -> DataFrame:
    return ev.credit_outcome_value(scored_set(spark, data_dir), GROUP, threshold)


def credit_value_by_threshold(spark: SparkSession, data_dir: str, steps: int = 100
                              ) -> DataFrame:
    return ev.credit_value_by_threshold(scored_set(spark, data_dir), GROUP, steps)


def model_comparison_metrics(spark: SparkSession, data_dir: str, target_recall: float = 0.70,
                             cutoff: float = 0.5) -> DataFrame:
    """One row per model: AUC, best-F1 threshold, threshold for the target recall, F1 and
    recall at the cut-off. The scored set is cached once and shared by the four parts."""
    scored = scored_set(spark, data_dir)
    pr = ev.precision_recall_curve(scored, GROUP)
    auc = ev.roc_auc(scored, GROUP)
    best = ev.best_f1_threshold(pr, GROUP).select(
        MODEL, F.col("f1").alias("best_f1"), F.col("threshold").alias("best_f1_threshold"))
    rec = ev.threshold_for_recall(pr, GROUP, target_recall).select(
        MODEL, F.col("threshold").alias("recall_70_threshold"),
        F.col("precision").alias("recall_70_precision"))
    cm = ev.classification_metrics(scored, GROUP, cutoff).select(
        MODEL, F.col("f1").alias("f1_at_half"), F.col("recall").alias("recall_at_half"))
    return (auc.join(best, MODEL, "left").join(rec, MODEL, "left").join(cm, MODEL, "left")
            .select(MODEL, "positives", "negatives", "roc_auc", "best_f1", "best_f1_threshold",
                    "recall_70_threshold", "recall_70_precision", "f1_at_half",
                    "recall_at_half"))


# ------------------------------------------------------------------ the same results in SQL

LATEST_MODEL_SCORES_SQL = """
SELECT MODEL_NAME, SK_ID_CURR, SCORE, SCORED_AT FROM (
  SELECT MODEL_NAME, SK_ID_CURR, SCORE, SCORED_AT,
         row_number() OVER (PARTITION BY MODEL_NAME, SK_ID_CURR
                            ORDER BY SCORED_AT DESC, SCORE DESC) AS rn
  FROM model_scores WHERE SCORE IS NOT NULL) t
WHERE rn = 1
"""

_SCORED_SET_CTE = f"""
WITH latest AS ({LATEST_MODEL_SCORES_SQL}),
scored AS (
  SELECT l.MODEL_NAME, l.SK_ID_CURR, l.SCORE, a.TARGET AS y, a.AMT_CREDIT
  FROM latest l JOIN applications a ON l.SK_ID_CURR = a.SK_ID_CURR
  WHERE a.TARGET IS NOT NULL),
pts AS (
  SELECT MODEL_NAME, SCORE AS threshold,
         CAST(sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos,
         CAST(sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS neg
  FROM scored GROUP BY MODEL_NAME, SCORE),
cum AS (
  SELECT MODEL_NAME, threshold, pos, neg,
         CAST(sum(pos) OVER (PARTITION BY MODEL_NAME ORDER BY threshold DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tp,
         CAST(sum(neg) OVER (PARTITION BY MODEL_NAME ORDER BY threshold DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fp,
         CAST(sum(pos) OVER (PARTITION BY MODEL_NAME) AS BIGINT) AS P,
         CAST(sum(neg) OVER (PARTITION BY MODEL_NAME) AS BIGINT) AS N
  FROM pts),
pr AS (
  SELECT MODEL_NAME, threshold, tp, fp, P - tp AS fn,
         CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
         CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P END AS recall
  FROM cum),
prf AS (
  SELECT *, CASE WHEN precision IS NOT NULL AND recall IS NOT NULL AND precision + recall <> 0
                 THEN 2 * precision * recall / (precision + recall) END AS f1
  FROM pr)
"""

ROC_CURVE_SQL = _SCORED_SET_CTE + """
SELECT MODEL_NAME, threshold, tp, fp,
       CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P END AS tpr,
       CASE WHEN N > 0 THEN CAST(fp AS DOUBLE) / N END AS fpr
FROM cum
"""

ROC_AUC_SQL = _SCORED_SET_CTE + """
SELECT MODEL_NAME, CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN
         sum(CAST(pos AS DOUBLE) * ((N - fp) + neg / 2.0)) / (CAST(max(P) AS DOUBLE) * max(N))
       END AS roc_auc
FROM cum GROUP BY MODEL_NAME
"""

PRECISION_RECALL_CURVE_SQL = _SCORED_SET_CTE + """
SELECT MODEL_NAME, threshold, tp, fp, fn, precision, recall, f1 FROM prf
"""

BEST_F1_THRESHOLD_SQL = _SCORED_SET_CTE + """
, ranked AS (
  SELECT MODEL_NAME, threshold, precision, recall, f1,
         row_number() OVER (PARTITION BY MODEL_NAME ORDER BY f1 DESC, threshold ASC) AS rn
  FROM prf WHERE f1 IS NOT NULL)
SELECT m.MODEL_NAME, r.threshold, r.precision, r.recall, r.f1
FROM (SELECT DISTINCT MODEL_NAME FROM prf) m
LEFT JOIN ranked r ON r.MODEL_NAME = m.MODEL_NAME AND r.rn = 1
"""

THRESHOLD_FOR_RECALL_SQL = _SCORED_SET_CTE + """
, ranked AS (
  SELECT MODEL_NAME, threshold, precision, recall,
         row_number() OVER (PARTITION BY MODEL_NAME
                            ORDER BY abs(recall - 0.70) ASC, threshold ASC) AS rn
  FROM prf WHERE recall IS NOT NULL)
SELECT m.MODEL_NAME, 0.70::DOUBLE AS target_recall, r.threshold, r.precision, r.recall
FROM (SELECT DISTINCT MODEL_NAME FROM prf) m
LEFT JOIN ranked r ON r.MODEL_NAME = m.MODEL_NAME AND r.rn = 1
"""

APPLY_THRESHOLD_SQL = f"""
SELECT SK_ID_CURR, SCORE, CAST(CASE WHEN SCORE >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ({LATEST_MODEL_SCORES_SQL}) l WHERE MODEL_NAME = 'boost_v2'
"""

CLASSIFICATION_METRICS_SQL = _SCORED_SET_CTE + """
, c AS (
  SELECT MODEL_NAME,
         CAST(count(*) FILTER (WHERE y = 1 AND SCORE >= 0.5) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE y = 0 AND SCORE >= 0.5) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE y = 1 AND SCORE < 0.5) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE y = 0 AND SCORE < 0.5) AS BIGINT) AS tn
  FROM scored GROUP BY MODEL_NAME)
SELECT MODEL_NAME, 0.5::DOUBLE AS threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

CONFUSION_MATRIX_SQL = _SCORED_SET_CTE + """
, cells AS (
  SELECT m.MODEL_NAME, a.y, b.y_hat
  FROM (SELECT DISTINCT MODEL_NAME FROM scored) m,
       (SELECT 0 AS y UNION ALL SELECT 1) a, (SELECT 0 AS y_hat UNION ALL SELECT 1) b),
counts AS (
  SELECT MODEL_NAME, CAST(y AS INTEGER) AS y,
         CASE WHEN SCORE >= 0.5 THEN 1 ELSE 0 END AS y_hat, count(*) AS n
  FROM scored GROUP BY ALL)
SELECT c.MODEL_NAME, CAST(c.y AS INTEGER) AS y, CAST(c.y_hat AS INTEGER) AS y_hat,
       CAST(coalesce(n.n, 0) AS BIGINT) AS applicants,
       CAST(coalesce(n.n, 0) AS DOUBLE)
         / nullif(sum(coalesce(n.n, 0)) OVER (PARTITION BY c.MODEL_NAME, c.y), 0) AS share_of_true
FROM cells c LEFT JOIN counts n ON n.MODEL_NAME = c.MODEL_NAME AND n.y = c.y AND n.y_hat = c.y_hat
"""

CREDIT_OUTCOME_VALUE_SQL = _SCORED_SET_CTE + """
, v AS (
  SELECT MODEL_NAME,
         sum(coalesce(AMT_CREDIT, 0)) AS total_credit,
         coalesce(sum(coalesce(AMT_CREDIT, 0)) FILTER (WHERE y = 0 AND SCORE < 0.5), 0) AS good_issued,
         coalesce(sum(coalesce(AMT_CREDIT, 0)) FILTER (WHERE y = 0 AND SCORE >= 0.5), 0) AS good_rejected,
         coalesce(sum(coalesce(AMT_CREDIT, 0)) FILTER (WHERE y = 1 AND SCORE < 0.5), 0) AS bad_issued,
         coalesce(sum(coalesce(AMT_CREDIT, 0)) FILTER (WHERE y = 1 AND SCORE >= 0.5), 0) AS bad_rejected
  FROM scored GROUP BY MODEL_NAME)
SELECT MODEL_NAME, 0.5::DOUBLE AS threshold, total_credit, good_issued, good_rejected,
       bad_issued, bad_rejected, good_issued + bad_rejected AS gained,
       good_rejected + bad_issued AS lost
FROM v
"""

CREDIT_VALUE_BY_THRESHOLD_SQL = _SCORED_SET_CTE + """
, grid AS (SELECT range AS k, range / 100.0 AS t FROM range(0, 101))
SELECT s.MODEL_NAME, g.t AS threshold,
       CAST(count(*) FILTER (WHERE s.SCORE >= g.t) AS BIGINT) AS rejected,
       CASE WHEN count(*) FILTER (WHERE s.y = 1) > 0 THEN
         CAST(count(*) FILTER (WHERE s.y = 1 AND s.SCORE >= g.t) AS DOUBLE)
           / count(*) FILTER (WHERE s.y = 1) END AS recall,
       coalesce(sum(coalesce(s.AMT_CREDIT, 0)) FILTER (WHERE (s.y = 0 AND s.SCORE < g.t)
                                                   OR (s.y = 1 AND s.SCORE >= g.t)), 0) AS gained,
       coalesce(sum(coalesce(s.AMT_CREDIT, 0)) FILTER (WHERE (s.y = 0 AND s.SCORE >= g.t)
                                                   OR (s.y = 1 AND s.SCORE < g.t)), 0) AS lost
FROM scored s, grid g
GROUP BY s.MODEL_NAME, g.t
"""

MODEL_COMPARISON_METRICS_SQL = f"""
SELECT a.MODEL_NAME, a.positives, a.negatives, a.roc_auc, b.f1 AS best_f1,
       b.threshold AS best_f1_threshold, r.threshold AS recall_70_threshold,
       r.precision AS recall_70_precision, c.f1 AS f1_at_half, c.recall AS recall_at_half
FROM ({ROC_AUC_SQL}) a
LEFT JOIN ({BEST_F1_THRESHOLD_SQL}) b ON a.MODEL_NAME = b.MODEL_NAME
LEFT JOIN ({THRESHOLD_FOR_RECALL_SQL}) r ON a.MODEL_NAME = r.MODEL_NAME
LEFT JOIN ({CLASSIFICATION_METRICS_SQL}) c ON a.MODEL_NAME = c.MODEL_NAME
"""

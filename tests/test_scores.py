"""Score-log jobs against their SQL statements, plus hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.plans import scores as q
from tests.oracle import assert_same

CASES = [
    (q.latest_model_scores, q.LATEST_MODEL_SCORES_SQL),
    (q.roc_curve, q.ROC_CURVE_SQL),
    (q.roc_auc, q.ROC_AUC_SQL),
    (q.precision_recall_curve, q.PRECISION_RECALL_CURVE_SQL),
    (q.best_f1_threshold, q.BEST_F1_THRESHOLD_SQL),
    (q.threshold_for_recall, q.THRESHOLD_FOR_RECALL_SQL),
    (q.apply_threshold, q.APPLY_THRESHOLD_SQL),
    (q.classification_metrics, q.CLASSIFICATION_METRICS_SQL),
    (q.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    (q.credit_outcome_value, q.CREDIT_OUTCOME_VALUE_SQL),
    (q.credit_value_by_threshold, q.CREDIT_VALUE_BY_THRESHOLD_SQL),
    (q.model_comparison_metrics, q.MODEL_COMPARISON_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _toy(spark):
    rows = [("m", 1, 0, 0.2, 10.0), ("m", 2, 1, 0.5, 20.0), ("m", 3, 0, 0.5, None),
            ("m", 4, 1, 0.9, 40.0)]
    return spark.createDataFrame(rows, "MODEL_NAME string, SK_ID_CURR long, y long, "
                                       "SCORE double, AMT_CREDIT double")


def test_auc_and_best_f1_example(spark):
    toy = _toy(spark)
    auc = ev.roc_auc(toy, ["MODEL_NAME"]).first()
    assert auc["roc_auc"] == pytest.approx(0.875)
    pr = ev.precision_recall_curve(toy, ["MODEL_NAME"])
    best = ev.best_f1_threshold(pr, ["MODEL_NAME"]).first()
    assert best["threshold"] == 0.5 and best["f1"] == pytest.approx(0.8)
    rec = ev.threshold_for_recall(pr, ["MODEL_NAME"], 1.0).first()
    assert rec["threshold"] == 0.2


def test_auc_invariant_under_monotone_map(spark):
    toy = _toy(spark)
    a = ev.roc_auc(toy, ["MODEL_NAME"]).first()["roc_auc"]
    b = ev.roc_auc(toy.withColumn("SCORE", F.exp(F.col("SCORE") * 3)), ["MODEL_NAME"]).first()
    assert a == pytest.approx(b["roc_auc"])


def test_approx_auc_close(spark, sf001):
    exact = {r["MODEL_NAME"]: r["roc_auc"] for r in q.roc_auc(spark, sf001).collect()}
    for r in q.approx_roc_auc(spark, sf001).collect():
        assert abs(r["approx_auc"] - exact[r["MODEL_NAME"]]) <= 0.002


def test_value_sweep_laws(spark):
    toy = _toy(spark)
    rows = ev.credit_value_by_threshold(toy, ["MODEL_NAME"]).orderBy("threshold").collect()
    assert len(rows) == 101
    assert len({r["gained"] + r["lost"] for r in rows}) == 1
    assert all(a["rejected"] >= b["rejected"] for a, b in zip(rows, rows[1:]))
    at_half = [r for r in rows if r["threshold"] == 0.5][0]
    assert at_half["rejected"] == 3

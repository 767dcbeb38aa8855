"""Weekly monitoring, fairness of decisions and expected losses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import monitoring
from riskframe.plans import monitoring as q
from tests.oracle import assert_same


def test_monitoring_matches_sql(spark, sf001):
    assert_same(q.model_monitoring_run(spark, sf001), q.MODEL_MONITORING_RUN_SQL, sf001, key=["MODEL_NAME", "week"])


def test_fairness_matches_sql(spark, sf001):
    assert_same(q.decision_fairness_report(spark, sf001), q.DECISION_FAIRNESS_REPORT_SQL, sf001,
                key=["MODEL_NAME", "attribute", "group_value"])


def test_weeks_start_on_monday_and_bands_hold_their_lower_edge(spark):
    rows = [(1, "m", 0.3, "2026-01-04 23:59:59"), (2, "m", None, "2026-01-05 00:00:00"), (3, "m", 0.35, "2026-01-12 00:00:00"),
            (3, "m", 0.35, "2026-01-12 00:00:00")]
    scores = spark.createDataFrame(rows, "SK_ID_CURR long, MODEL_NAME string, SCORE double, at string").select(
        "SK_ID_CURR", "MODEL_NAME", "SCORE", F.to_timestamp("at").alias("SCORED_AT"))
    labels = spark.createDataFrame([(1, 1), (3, None)], "SK_ID_CURR long, TARGET long")
    got = [tuple(map(str, r)) for r in monitoring.weekly_monitoring(scores, labels).orderBy("week").collect()]
    assert got == [("m", "2025-12-29", "1", "0", "0.3", "None", "0.0"), ("m", "2026-01-05", "0", "1", "None", "None", "None"),
                   ("m", "2026-01-12", "1", "0", "0.35", "None", "0.0")]


def _scored(spark):
    """Made-up scores: four known outcomes, four open ones, and a model without known outcomes."""
    rows = [("m", 0.1, 0), ("m", 0.2, 1), ("m", 0.3, 0), ("m", 0.4, 1), ("m", 0.05, None), ("m", 0.25, None),
            ("m", 0.39, None), ("m", 0.9, None), ("new", 0.5, None)]
    return spark.createDataFrame(rows, "MODEL_NAME string, SCORE double, y long")


@pytest.mark.parametrize("change", [lambda s: s, lambda s: F.exp(s * 5)])
def test_default_rates_depend_on_the_order_of_scores_only(spark, change):
    scored = _scored(spark).withColumn("SCORE", change(F.col("SCORE")))
    table = monitoring.calibration_table(scored)
    got = monitoring.calibrated(scored, table).orderBy("MODEL_NAME", "SCORE").collect()
    assert [r["default_probability"] for r in got] == [0, 0, 0.5, 0.5, 0.5, 0.5, 1, 1, None]


def test_forecast_covers_open_loans(spark, sf001):
    got = q.expected_loss_forecast(spark, sf001)
    assert got.columns == ["MODEL_NAME", "SK_ID_CURR", "SCORE", "default_probability", "expected_loss"]
    assert got.count() > 0 and got.where("default_probability IS NULL OR default_probability NOT BETWEEN 0 AND 1").count() == 0

"""Model jobs on the smallest tables: laws that hold whatever the fitted values."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from riskframe.plans import modelling as q
from tests.oracle import duck


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return q.ModelRun(spark, sf0001)


def test_boosted_scores_in_range_and_repeatable(spark, sf0001, run):
    a = {r[0]: r[1] for r in q.boosted_tree_model(spark, sf0001, run=run).collect()}
    assert a and all(0.0 <= v <= 1.0 for v in a.values())
    run._boosted.clear()
    b = {r[0]: r[1] for r in q.boosted_tree_model(spark, sf0001, run=run).collect()}
    assert a == b


def test_tree_scores_take_few_values(spark, sf0001, run):
    rows = q.decision_tree_model(spark, sf0001, depth=3, min_leaf=5, run=run).collect()
    assert len({r["score"] for r in rows}) <= 2 ** 3


def test_important_collinear_feature_is_kept(spark, sf0001, run, monkeypatch):
    twin = min(run.collinear)
    other = q.ModelRun(spark, sf0001)
    for name in ("candidates", "sparse", "collinear"):
        monkeypatch.setitem(other.__dict__, name, getattr(run, name))
    monkeypatch.setitem(other.__dict__, "first_importances", {twin: 0.5})
    monkeypatch.setattr(other, "_importances", lambda features: {c: 1.0 for c in features})
    reasons = {r["feature"]: r["reason"] for r in other.manifest.collect()}
    assert reasons[twin] is None and all(reasons[c] == "collinear" for c in run.collinear - {twin})


def test_persistence_and_scoring(spark, sf0001, run):
    rows = q.model_persistence_roundtrip(spark, sf0001, run).collect()
    assert rows and all(r["score_before"] == r["score_after"] for r in rows)
    scored = q.score_applications(spark, sf0001, run=run)
    n = duck(sf0001).execute("SELECT count(*) FROM applications").fetchone()[0]
    assert scored.count() == n
    assert scored.where((F.col("probability") >= 0.5) != (F.col("prediction") == 1)).count() == 0


def test_explanations_add_up(spark, sf0001, run):
    rows = q.score_explanations(spark, sf0001, run).groupBy("SK_ID_CURR").agg(
        F.sum("contribution").alias("s"), F.first("base_value").alias("b"),
        F.first("margin").alias("m")).collect()
    scores = {r[0]: r[1] for r in q.boosted_tree_model(spark, sf0001, run=run).collect()}
    assert rows
    for r in rows:
        assert r["b"] + r["s"] == pytest.approx(r["m"], abs=1e-6)
        assert scores[r["SK_ID_CURR"]] == pytest.approx(1 / (1 + math.exp(-2 * r["m"])), abs=1e-9)


def test_sparse_flags(spark, sf0001):
    rows = {r["column_name"]: r for r in q.sparse_feature_flags(spark, sf0001).collect()}
    apps = duck(sf0001).execute("SELECT 100.0 * avg((OWN_CAR_AGE IS NULL)::int) FROM applications").fetchone()[0]
    assert rows["OWN_CAR_AGE"]["null_pct"] == pytest.approx(apps)
    assert all(r["sparse"] == (r["null_pct"] >= 75) for r in rows.values())


def test_collinear_flags_compute_features_once(spark, sf0001, monkeypatch):
    seen, pearson = [], q.assoc.pairwise_pearson
    monkeypatch.setattr(q.assoc, "pairwise_pearson", lambda df, columns: seen.extend(df.inputFiles()) or pearson(df, columns))
    q.collinear_feature_flags(spark, sf0001)
    assert seen and all("/client-features-" in path for path in seen)

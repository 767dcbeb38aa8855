"""Splits, folds, samples and fitted encodings: SQL checks, laws and hand-worked cases."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel

from riskframe.operators import preprocessing as pp
from riskframe.operators import splitting
from riskframe.operators.profiling import numeric_columns
from riskframe.plans import features
from riskframe.plans import preparation as q
from tests.oracle import assert_same, duck

CASES = [
    (q.balanced_class_weights, q.BALANCED_CLASS_WEIGHTS_SQL),
    (q.systematic_sample, q.SYSTEMATIC_SAMPLE_SQL),
    (q.median_mode_imputation, q.MEDIAN_MODE_IMPUTATION_SQL),
    (q.robust_scaling, q.ROBUST_SCALING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-9, abs_=1e-9)


def test_split_laws(spark, sf001):
    rows = q.train_valid_test_split(spark, sf001).collect()
    n = duck(sf001).execute("SELECT count(*) FROM applications WHERE TARGET IS NOT NULL"
                            ).fetchone()[0]
    assert len(rows) == n and len({r[0] for r in rows}) == n
    for name, share in [("train", 0.5), ("valid", 0.2), ("test", 0.3)]:
        k = sum(1 for r in rows if r["split"] == name)
        assert abs(k - share * n) <= 2 * math.sqrt(n) + 1
    # The split of an applicant depends only on its key and the seed.
    small = spark.createDataFrame([(r[0],) for r in rows[:50]], "SK_ID_CURR long").repartition(7)
    again = {r[0]: r[1] for r in splitting.assign_split(small, "SK_ID_CURR", 1).collect()}
    assert all(again[r[0]] == r[1] for r in rows[:50])


def test_fold_laws(spark, sf001):
    rows = q.stratified_folds(spark, sf001).collect()
    assert len({r[0] for r in rows}) == len(rows)
    for label in (0, 1):
        sizes = [sum(1 for r in rows if r["TARGET"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert rows and {r["fold"] for r in rows} == set(range(5))
    again = {r[0]: r[2] for r in q.stratified_folds(spark, sf001).collect()}
    assert all(again[r[0]] == r[2] for r in rows)


def test_systematic_sample_small(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 7, 3, 2, 6, 4]], "k long")
    got = splitting.systematic_sample(df, "k", 3).orderBy("position").collect()
    assert [(r["position"], r["k"]) for r in got] == [(3, 3), (6, 6)]
    assert splitting.systematic_sample(df, "k", 1).count() == 7


def test_robust_scale_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    model = pp.RobustScaler(inputCols=["x"]).fit(df)
    got = [r[0] for r in model.transform(df).select("num__x").collect()]
    want = [-0.5, -1 / 6, 1 / 6, 2.5, None]
    assert all((a is None and b is None) or a == pytest.approx(b) for a, b in zip(got, want))


def test_ordinal_and_rare_examples(spark):
    fit = spark.createDataFrame([("N",), ("Y",)], "c string")
    apply = spark.createDataFrame([("Y",), ("Z",), (None,)], "c string")
    model = pp.OrdinalEncoder(inputCols=["c"]).fit(fit)
    assert [r[0] for r in model.transform(apply).select("bin__c").collect()] == [1.0, -1.0, -1.0]
    levels = [("a",)] * 97 + [("b",)] * 2 + [("c",)] + [(None,)]
    rare = pp.RareLevelGrouper(inputCols=["c"]).fit(spark.createDataFrame(levels, "c string"))
    test = spark.createDataFrame([("a",), ("b",), ("c",), ("new",), (None,)], "c string")
    assert [r[0] for r in rare.transform(test).collect()] == ["a", "b", "Rare", "Rare", None]


def test_one_hot_levels(spark):
    fit = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    model = pp.OneHotLevels(inputCols=["c"]).fit(fit)
    assert model.indicator_names() == ["cat__c_nan", "cat__c_x", "cat__c_y"]
    test = spark.createDataFrame([("y",), (None,), ("z",)], "c string")
    got = [r[0] for r in test.select(model.hot_column("c")).collect()]
    assert got == ["cat__c_y", "cat__c_nan", None]


def test_one_hot_report_and_names(spark, sf001):
    rows = q.one_hot_levels(spark, sf001).collect()
    n = duck(sf001).execute("SELECT count(*) FROM applications").fetchone()[0]
    cols = {r["column_name"] for r in rows}
    assert len(rows) == n * len(cols)
    names = q.sanitize_feature_names(spark, sf001).collect()
    assert all(r["sanitized"] == __import__("re").sub(r"[^A-Za-z0-9_]+", "_", r["name"])
               for r in names)
    hot = {r["hot_column"] for r in rows if r["hot_column"] is not None}
    assert hot <= {r["name"] for r in names}


def test_encoder_saves_and_loads(spark, sf001):
    out = q.preprocess_encode(spark, sf001)
    assert out.columns[:2] == ["SK_ID_CURR", "TARGET"]
    assert all(c.startswith(("num__", "bin__", "cat__")) for c in out.columns[2:])
    apps = spark.read.parquet(os.path.join(sf001, "applications.parquet"))
    model = PipelineModel(stages=[pp.FeatureEncoder(passthrough=["SK_ID_CURR"]).fit(
        apps.where("TARGET IS NOT NULL"))])
    path = os.path.join(tempfile.mkdtemp(prefix="riskframe-enc-"), "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(apps).orderBy("SK_ID_CURR").collect()
    b = loaded.transform(apps).orderBy("SK_ID_CURR").collect()
    assert a == b


def test_encoded_table_has_features_of_all_histories(spark, sf0001):
    out = q.preprocess_encode(spark, sf0001)
    for rolled_up in (features.previous_application_features, features.installment_features, features.bureau_features):
        names = numeric_columns(rolled_up(spark, sf0001), exclude=("SK_ID_CURR",))
        assert names and {f"num__{c}" for c in names} <= set(out.columns)
    assert "num__AMT_CREDIT" in out.columns
    assert out.count() == spark.read.parquet(os.path.join(sf0001, "applications.parquet")).count()


def test_encoder_numbers_names_that_clash(spark):
    frame = spark.createDataFrame([(i, ["a b", "A-b", "c"][i % 3]) for i in range(30)], "id int, level string")
    model = pp.FeatureEncoder(passthrough=["id"]).fit(frame)
    out = model.transform(frame)
    names = model.feature_names()
    assert out.columns == ["id", *names] and len({n.lower() for n in names}) == len(names) == 3
    assert all(sum(row[n] for n in names) == 1 for row in out.collect())


def test_combined_encoder_reads_stored_features(spark, sf0001):
    paths = q.preprocess_encode(spark, sf0001).inputFiles()
    assert paths and all("/client-features-" in path for path in paths)

"""Feature jobs against SQL statements and hand-worked edge cases."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import cleaning, rollups
from riskframe.plans import features as q
from tests.oracle import assert_same

CASES = [
    (q.installment_features, q.INSTALLMENT_FEATURES_SQL),
    (q.payment_row_features, q.PAYMENT_ROW_FEATURES_SQL),
    (q.previous_application_features, q.PREVIOUS_APPLICATION_FEATURES_SQL),
    (q.application_derived_features, q.APPLICATION_DERIVED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_installment_edge_cases(spark):
    rows = [
        (1, 50.0, 100.0, -30.0, -35.0),   # ratio 0.5, early by 5 days
        (1, 10.0, 0.0, -30.0, -30.0),     # zero divisor: ratio null, flag 0
        (2, 95.0, 100.0, -400.0, -366.0),  # not paid less; outside the last year
        (2, None, 100.0, -10.0, None),    # missing payment
    ]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, AMT_PAYMENT double, AMT_INSTALMENT double,"
                                     " DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    out = {r["SK_ID_CURR"]: r for r in rollups.installment_features(df).collect()}
    one = out[1]
    assert one["INST_amt_payment_installment_ratio_median"] == 0.5
    assert one["INST_paid_less_flag_mode"] == 1 and one["INST_paid_less_flag_any"] == 1
    assert one["INST_delayed_days_max"] == 5.0 and one["INST_delayed_payment_flag_mode"] == 1
    two = out[2]
    assert two["INST_paid_less_flag_any"] == 0
    assert two["INST_delayed_days_365_median"] is None
    assert two["INST_delayed_days_median"] == -34.0


def test_bureau_ratio_infinities(spark):
    # Ratios 1/1, 2/1, 3/0 and 0/0 for one client.
    rows = [(1, 1, "Active", 1.0, 1.0), (1, 2, "Active", 2.0, 1.0), (1, 3, "Closed", 3.0, 0.0),
            (1, 4, "Closed", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, "
                                     "AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM double")
    for c in ["AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE",
              "AMT_ANNUITY"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("CNT_CREDIT_PROLONG", F.lit(0).cast("long")).withColumn(
        "DAYS_CREDIT_UPDATE", F.lit(-1).cast("long"))
    r = rollups.bureau_features(df).first()
    assert r["BU_credit_sum_limit_ratio_median"] == 2.0
    assert r["BU_credit_sum_limit_ratio_min"] == 1.0
    assert r["BU_credit_sum_limit_ratio_mean"] is None
    assert r["BU_credit_sum_limit_ratio_max"] is None
    assert r["BU_application_counts"] == 4
    assert r["BU_credit_active_active"] == 2


def test_status_counts_null_when_absent(spark):
    rows = [(1, 10, "Approved"), (1, 11, "Approved"), (2, 12, "Refused"), (2, 13, None)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_PREV long, NAME_CONTRACT_STATUS string")
    out = {r["SK_ID_CURR"]: r for r in rollups.previous_application_features(df).collect()}
    assert out[1]["PREV_name_contract_approved"] == 2
    assert out[1]["PREV_name_contract_refused"] is None
    assert out[2]["PREV_previous_loan_counts"] == 2


def test_application_edge_cases(spark):
    rows = [(1, -100, 0.5, None, 0.25, -8000), (2, 365000, None, None, None, -7301)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, DAYS_EMPLOYED long, EXT_SOURCE_1 double, "
                                     "EXT_SOURCE_2 double, EXT_SOURCE_3 double, DAYS_BIRTH long")
    for c in ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
              "CNT_FAM_MEMBERS"]:
        df = df.withColumn(c, F.lit(1.0))
    df = df.withColumn("CNT_CHILDREN", F.lit(0).cast("long"))
    out = {r["SK_ID_CURR"]: r for r in
           cleaning.application_derived_features(df, group_organizations=False).collect()}
    assert out[1]["DAYS_EMPLOYED"] == 100 and out[1]["DAYS_EMPLOYED_anom"] == 0
    assert out[2]["DAYS_EMPLOYED"] is None and out[2]["DAYS_EMPLOYED_anom"] == 1
    assert out[1]["EXT_SOURCES_prod"] == pytest.approx(0.125)
    assert out[1]["EXT_SOURCES_mean"] == pytest.approx(0.375)
    assert out[2]["EXT_SOURCES_prod"] == 1.0 and out[2]["EXT_SOURCES_sum"] == 0.0
    assert out[2]["EXT_SOURCES_mean"] is None
    assert out[1]["age_binned"] == "(20, 25]" and out[2]["age_binned"] is None


def test_age_bins(spark):
    df = spark.createDataFrame([(a,) for a in [20, 21, 25, 26, 70, 71]], "age long")
    got = [r[0] for r in df.select(cleaning.right_closed_bin(F.col("age"))).collect()]
    assert got == [None, "(20, 25]", "(20, 25]", "(25, 30]", "(65, 70]", None]


def _brute_score(v: str, k: str) -> float:
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]
    short, long_ = (v, k) if len(v) <= len(k) else (k, v)
    m = len(short)
    d = min(lev(short, long_[i:i + m]) for i in range(len(long_) - m + 1))
    return 100.0 * (m - d) / m


def _brute_group(raw):
    if raw is None:
        return "Other"
    v = raw.lower().strip().replace("-", " ").replace("_", " ")
    if not v:
        return "Other"
    best, out = -1.0, "Other"
    for key, group in cleaning.ORGANIZATION_GROUPS:
        s = _brute_score(v, key)
        if s > best:
            best, out = s, group
    return out if best >= 70 else "Other"


def test_organization_grouping_matches_brute_force(spark, sf001):
    got = q.organization_type_grouping(spark, sf001).collect()
    assert len({r[0] for r in got}) == len(got)
    for raw, grouped in got:
        assert grouped == _brute_group(raw), raw
    # Made-up spellings for the test, including odd white space and a null.
    extra = spark.createDataFrame([(" Self_employed ",), ("Goverment",), ("\tTrade: type 7",),
                                   ("",), (None,), ("Zoo",)], "ORGANIZATION_TYPE string")
    for raw, grouped in cleaning.organization_type_grouping(extra).collect():
        assert grouped == _brute_group(raw), raw
    assert not math.isnan(_brute_score("bank", "bank"))


def test_approx_delay_quantiles_within_rank_error(spark, sf001):
    import duckdb
    import os
    got = {r["SK_ID_CURR"]: r for r in q.approx_delay_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    path = os.path.join(sf001, "instalment_payments.parquet")
    vals = {}
    for k, v in con.execute(f"SELECT SK_ID_CURR, DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT FROM "
                            f"read_parquet('{path}') WHERE SK_ID_CURR IS NOT NULL").fetchall():
        vals.setdefault(k, [])
        if v is not None:
            vals[k].append(v)
    assert set(got) == set(vals)
    for k, vs in vals.items():
        r = got[k]
        assert r["payments"] == len(vs)
        if not vs:
            assert r["q50"] is None
            continue
        s = sorted(vs)
        n = len(s)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, x in enumerate(s) if x == r[name]]
            assert ranks and min(abs(j - p * n) for j in ranks) <= 0.01 * n + 1, (k, name)


def test_exact_medians_with_one_large_client(spark):
    # Made-up values: one client holds a tenth of all rows; repeats, infinities, nulls and even counts occur.
    rng = random.Random(2)
    value = lambda: rng.choice([None, 0.0, -0.0, float("inf"), float("-inf"), rng.gauss(0, 1), float(rng.randint(-9, 9)), 1e300 * rng.random()])
    rows = [(0 if i % 10 == 0 else rng.randint(1, 900), value(), value()) for i in range(20_000)] + [(1000, None, 1.0)]
    data = spark.createDataFrame(rows, "SK_ID_CURR long, a double, b double").repartition(5)
    expected = data.groupBy("SK_ID_CURR").agg(F.median("a").alias("a"), F.median("b").alias("b"))
    same = lambda df: sorted(str([v if v is None else v + 0.0 for v in row]) for row in df.collect())  # -0.0 counts as 0.0
    assert same(rollups.client_medians(data, ["a", "b"])) == same(expected)


def test_client_stats_agree_for_few_and_many_rows(spark, monkeypatch):
    # Made-up values: small clients, a large one, repeats, infinities and nulls.
    rng = random.Random(3)
    value = lambda: rng.choice([None, 0.0, -0.0, float("inf"), rng.gauss(0, 1), float(rng.randint(-9, 9))])
    rows = [(0 if i % 10 == 0 else rng.randint(1, 200), value()) for i in range(2000)] + [(1000, None)]
    data = spark.createDataFrame(rows, "SK_ID_CURR long, a double").repartition(3)
    expected = data.groupBy("SK_ID_CURR").agg(F.median("a").alias("x_median"), F.max("a").alias("x_max"), F.min("a").alias("x_min"))
    same = lambda df: sorted(str([v if v is None else v + 0.0 for v in row]) for row in df.collect())  # -0.0 counts as 0.0
    for most in (0, 50, 1000):
        monkeypatch.setattr(rollups, "MANY_ROWS", most)
        assert same(rollups.with_client_stats(data, [("x", "a")]).drop("x_mean")) == same(expected)


def test_small_clients_are_not_counted_value_by_value(spark):
    # Made-up rows of small clients only.
    data = spark.range(100).selectExpr("id % 7 AS SK_ID_CURR", "CAST(id AS double) AS a")
    stats = rollups.with_client_stats(data, [("x", "a")])
    stats.collect()
    final = stats._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "posexplode" not in final


def test_grouped_employers_equal_scoring_every_row(spark, sf001):
    apps = spark.read.parquet(os.path.join(sf001, "applications.parquet"))
    apps = apps.unionByName(apps.limit(3).withColumn("ORGANIZATION_TYPE", F.lit(None).cast("string")))
    got = cleaning.application_derived_features(apps).select("SK_ID_CURR", "ORGANIZATION_TYPE_Grouped")
    expected = cleaning.clean_application(apps).select(
        "SK_ID_CURR", cleaning.organization_group(F.col("ORGANIZATION_TYPE")).alias("ORGANIZATION_TYPE_Grouped"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

"""Settled instalments, arrears, vintages, history without hindsight and implied interest rates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe import session
from riskframe.functions.finance import implied_monthly_rate
from riskframe.operators import repayment
from riskframe.plans import repayment as q
from riskframe.sources.tables import INSTALMENT_PAYMENTS_SCHEMA
from tests.oracle import assert_same

CASES = [
    (q.instalment_ledger, q.INSTALMENT_LEDGER_SQL, repayment.INSTALMENT),
    (q.repayment_vintage_run, q.REPAYMENT_VINTAGE_RUN_SQL, ["vintage", "NUM_INSTALMENT_NUMBER"]),
    (q.delinquency_roll_rates, q.DELINQUENCY_ROLL_RATES_SQL, ["from_state", "to_state"]),
    (q.history_at_decision, q.HISTORY_AT_DECISION_SQL, ["SK_ID_PREV"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key=key, abs_=1e-6)


def _payments(spark, rows):
    """Made-up payments: (loan, number, due day, paid day, due, paid)."""
    full = [(loan, 1, 1.0, number, due_day, day, due, paid, None) for loan, number, due_day, day, due, paid in rows]
    return spark.createDataFrame(full, INSTALMENT_PAYMENTS_SCHEMA)


def test_partial_payments_refunds_and_copies(spark):
    rows = [(1, 1, -50.0, -55.0, 100.0, 60.0), (1, 1, -50.0, -45.0, 100.0, 40.0),
            (1, 1, -50.0, -45.0, 100.0, 40.0),       # delivered twice
            (1, 1, -50.0, -40.0, 100.0, -40.0),      # refund after settling
            (1, 2, -20.0, None, 100.0, None),        # never paid
            (1, 3, -10.0, -10.0, 0.0, 0.0)]
    got = {r["NUM_INSTALMENT_NUMBER"]: r for r in repayment.instalment_ledger(_payments(spark, rows)).collect()}
    assert (got[1]["settled_day"], got[1]["days_late"], got[1]["payments"], got[1]["amount_paid"]) == (-45, 5, 3, 60)
    assert (got[2]["settled_day"], got[2]["days_late"], got[2]["payments"], got[2]["amount_paid"]) == (None, 20, 0, 0)
    assert (got[3]["settled_day"], got[3]["days_late"]) == (-10, 0)


def test_tasks_follow_the_number_of_payments(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    few, many = [_payments(spark, [(loan, 1, -50.0, -50.0, 10.0, 10.0) for loan in range(n)]) for n in (20, 400)]
    assert [repayment.instalment_ledger(p).rdd.getNumPartitions() for p in (few, many)] == [2, 40]
    assert repayment.instalment_ledger(many).count() == 400


def test_arrears_follow_the_oldest_open_instalment(spark):
    rows = [(1, 1, -95.0, -25.0, 10.0, 10.0), (1, 2, -65.0, -65.0, 10.0, 10.0),
            (2, 1, -30.0, -30.0, 10.0, 10.0), (3, 1, 5.0, None, 10.0, None)]
    states = repayment.arrears_states(repayment.instalment_ledger(_payments(spark, rows)))
    got = {(r["SK_ID_PREV"], r["reporting_day"]): r["state"] for r in states.collect()}
    assert got == {(1, -90): "1-30", (1, -60): "31-60", (1, -30): "61-90", (1, 0): "settled",
                   (2, -30): "settled", (2, 0): "settled"}
    moves = {(r["from_state"], r["to_state"]): (r["moves"], r["share_pct"]) for r in repayment.roll_rates(states).collect()}
    assert moves == {("1-30", "31-60"): (1, 100), ("31-60", "61-90"): (1, 100), ("61-90", "settled"): (1, 100)}


def test_vintages_are_replaced_on_rerun(spark, sf0001, tmp_path):
    first = q.repayment_vintage_run(spark, sf0001, str(tmp_path)).collect()
    assert sorted(first) == sorted(q.repayment_vintage_run(spark, sf0001, str(tmp_path)).collect())
    by_vintage = {}
    for r in sorted(first, key=lambda r: (r["vintage"], r["NUM_INSTALMENT_NUMBER"])):
        assert r["ever_late_pct"] >= by_vintage.get(r["vintage"], 0)
        by_vintage[r["vintage"]] = r["ever_late_pct"]


def test_implied_rate_gives_back_the_credit(spark):
    rates = [-0.9, -0.2, -1e-4, 0.0, 1e-7, 1e-3, 0.03, 0.5, 40.0]
    rows = [(r, n, sum((1 + r) ** -k for k in range(1, n + 1))) for r in rates for n in (1, 2, 12, 60, 360)
            if -n * math.log1p(r) < 600]
    df = spark.createDataFrame(rows, "rate double, n long, credit double")
    for r in df.withColumn("got", implied_monthly_rate(F.col("credit"), F.lit(1.0), F.col("n"))).collect():
        assert r["got"] == pytest.approx(r["rate"], rel=1e-6, abs=1e-9), r


def test_implied_rate_needs_whole_terms_and_positive_amounts(spark):
    rows = [(1000.0, 100.0, 12.0), (0.0, 1.0, 12.0), (1.0, -1.0, 12.0), (1.0, 1.0, 0.0), (1.0, 1.0, 1.5), (None, 1.0, 2.0),
            (1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "c double, a double, n double")
    got = [r[0] for r in df.select(implied_monthly_rate(F.col("c"), F.col("a"), F.col("n"))).collect()]
    assert got[0] == pytest.approx(0.0292285, abs=1e-7) and got[1:] == [None] * 6

"""Association studies against SQL, brute-force statistics and hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskframe.operators import association as assoc
from riskframe.plans import associations as q
from tests.oracle import assert_same, duck

CASES = [
    (q.contingency_counts, q.CONTINGENCY_COUNTS_SQL),
    (q.chi_square_vs_target, q.CHI_SQUARE_VS_TARGET_SQL),
    (q.cramers_v_matrix, q.CRAMERS_V_MATRIX_SQL),
    (q.numeric_correlation_matrix, q.NUMERIC_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-7, abs_=1e-9)


def test_chi_square_hand_case(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "p"), ("y", "q"), ("y", "q"), ("z", None)],
                               "a string, b string")
    counts = assoc.pair_counts(df.where("b IS NOT NULL"), [("a", "b")])
    r = assoc.chi_square_stats(counts).first()
    assert r["chi_square"] == pytest.approx(4.0) and r["cramers_v"] == pytest.approx(1.0)
    const = spark.createDataFrame([("x", "p"), ("x", "q")], "a string, b string")
    r2 = assoc.chi_square_stats(assoc.pair_counts(const, [("a", "b")])).first()
    assert r2["cramers_v"] is None


def test_pairwise_complete_pearson(spark):
    # Made-up columns with gaps, an infinity and a constant column.
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 6.5, 5.0), (4.0, 8.0, 5.0),
            (None, 1.0, 5.0), (5.0, float("inf"), 5.0), (6.0, 13.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in assoc.pairwise_pearson(
        df, ["a", "b", "c"]).collect()}
    pairs = [(a, b) for a, b, _ in rows if a is not None and b is not None and math.isfinite(b)]
    want = np.corrcoef(np.array(pairs).T)[0, 1]
    assert got[("a", "b")] == pytest.approx(want) and got[("b", "a")] == pytest.approx(want)
    assert got[("a", "c")] is None and got[("a", "a")] == pytest.approx(1.0)


def _p_brute(r: float, n: int) -> float:
    df = n - 2
    t = abs(r) * math.sqrt(df / (1 - r * r))
    xs = np.linspace(t, t + 200, 400001)
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    ys = c * (1 + xs ** 2 / df) ** (-(df + 1) / 2)
    return 2 * float(np.trapezoid(ys, xs))


def test_point_biserial_p_values(spark, sf001):
    got = q.point_biserial_vs_target(spark, sf001).collect()
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM applications WHERE TARGET IS NOT NULL").fetchone()[0]
    corr = {r["col_a"]: r["r"] for r in q.numeric_correlation_matrix(spark, sf001).collect()
            if r["col_b"] == "SK_ID_CURR"}
    assert corr
    for row in got:
        if row["r"] is None:
            assert row["p_value"] is None
            continue
        assert row["p_value"] == pytest.approx(_p_brute(row["r"], n), rel=1e-4, abs=1e-12)
    assert assoc.student_two_sided_p(1.0, 10) == 0.0


def test_wide_matrix_shape(spark, sf001):
    wide = q.association_matrix_wide(spark, sf001)
    rows = wide.collect()
    assert wide.columns[0] == "row_name" and wide.columns[-1] == "TARGET"
    assert [r["row_name"] for r in rows][-1] == "TARGET"
    assert len(rows) == len(wide.columns) - 1
    last = rows[-1]
    assert last["TARGET"] == 1.0
    pb = {r["column_name"]: r["r"] for r in q.point_biserial_vs_target(spark, sf001).collect()}
    for name, r in pb.items():
        if r is not None:
            assert last[name] == pytest.approx(r)

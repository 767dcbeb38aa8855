"""Report jobs against their SQL statements, brute-force checks and edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskframe.operators import profiling as prof
from riskframe.plans import reports as q
from tests.oracle import assert_same, duck

CASES = [
    (q.class_balance, q.CLASS_BALANCE_SQL),
    (q.exposure_by_class, q.EXPOSURE_BY_CLASS_SQL),
    (q.age_bin_default_rate, q.AGE_BIN_DEFAULT_RATE_SQL),
    (q.feature_roles, q.FEATURE_ROLES_SQL),
    (q.missingness_report, q.MISSINGNESS_REPORT_SQL),
    (q.numeric_summary, q.NUMERIC_SUMMARY_SQL),
    (q.days_columns_in_years, q.DAYS_COLUMNS_IN_YEARS_SQL),
    (q.skewness_report, q.SKEWNESS_REPORT_SQL),
    (q.most_skewed_columns, q.MOST_SKEWED_COLUMNS_SQL),
    (q.top_category_values, q.TOP_CATEGORY_VALUES_SQL),
    (q.duplicate_row_report, q.DUPLICATE_ROW_REPORT_SQL),
    (q.history_coverage_report, q.HISTORY_COVERAGE_REPORT_SQL),
    (q.catalog_coverage_check, q.CATALOG_COVERAGE_CHECK_SQL),
    (q.data_dictionary_lookup, q.DATA_DICTIONARY_LOOKUP_SQL),
    (q.sentinel_value_counts, q.SENTINEL_VALUE_COUNTS_SQL),
    (q.category_level_drift, q.CATEGORY_LEVEL_DRIFT_SQL),
    (q.value_histograms, q.VALUE_HISTOGRAMS_SQL),
    (q.column_defaults, q.COLUMN_DEFAULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, rel=1e-9, abs_=1e-9)


def test_skewness_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = prof.sample_skewness(df, ["x"]).first()
    assert r["skewness"] == pytest.approx(1.763633, abs=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    assert prof.sample_skewness(const, ["x"]).first()["skewness"] == 0.0


def test_exact_quantiles_match_numpy(spark):
    # Made-up values with repeats and nulls.
    vals = [1.0, 2.0, 3.0, 10.0, None, 2.0, 7.5, -4.0, 2.0]
    df = spark.createDataFrame([("a", v) for v in vals], "column_name string, v double")
    got = prof.exact_quantiles(df, ["column_name"], "v", [0.25, 0.5, 0.75]).first()
    clean = np.array([v for v in vals if v is not None])
    for i, p in enumerate([0.25, 0.5, 0.75]):
        assert got[f"q{i}"] == pytest.approx(np.quantile(clean, p))


def test_density_matches_brute_force(spark, sf001):
    got = q.density_curves(spark, sf001).toPandas()
    con = duck(sf001)
    for col, grp in got.groupby("column_name"):
        v = np.array([r[0] for r in con.execute(
            f'SELECT "{col}" FROM bureau_records WHERE "{col}" IS NOT NULL').fetchall()], float)
        n, s = len(v), v.std(ddof=1)
        h = s * n ** (-0.2)
        grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-((grid[:, None] - v[None, :]) / h) ** 2 / 2).sum(1) / (
            n * h * math.sqrt(2 * math.pi))
        grp = grp.sort_values("point")
        assert len(grp) == 200
        assert np.allclose(grp["x"].to_numpy(), grid, rtol=1e-9, atol=1e-6 * abs(h))
        assert np.allclose(grp["density"].to_numpy(), dens, rtol=1e-6, atol=1e-300)
        assert abs(dens.sum() * (grid[1] - grid[0]) - 1) < 0.05


def test_approx_profile_within_bounds(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r for r in
           q.approx_column_profile(spark, sf001).collect()}
    con = duck(sf001)
    for (t, c), r in got.items():
        exact = con.execute(f'SELECT count(DISTINCT "{c}") FROM {t}').fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact + 1, (t, c)
        if r["approx_median"] is not None:
            vals = sorted(x[0] for x in con.execute(
                f'SELECT CAST("{c}" AS DOUBLE) FROM {t} WHERE "{c}" IS NOT NULL').fetchall())
            n = len(vals)
            ranks = [i + 1 for i, x in enumerate(vals) if x == r["approx_median"]]
            assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1, (t, c)


def test_profile_top_values(spark, sf001):
    rows = {(r["table_name"], r["column_name"]): r for r in
            q.table_profile_report(spark, sf001).collect()}
    con = duck(sf001)
    r = rows[("applications", "CODE_GENDER")]
    want = con.execute("SELECT CODE_GENDER, count(*) FROM applications WHERE CODE_GENDER IS NOT NULL"
                       " GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5").fetchall()
    assert r["top_values"] == [w[0] for w in want]
    assert r["top_counts"] == [w[1] for w in want]
    amt = rows[("applications", "AMT_CREDIT")]
    assert all(isinstance(v, str) and "E" not in v for v in amt["top_values"])
    assert amt["dtype"] == "double" and rows[("applications", "SK_ID_CURR")]["ordinal"] == 1

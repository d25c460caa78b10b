"""Drift and quality jobs against plain SQL, NumPy brute force and known answers."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions import stats
from churnlens.operators import drift
from churnlens.plans import drift as d

from conftest import assert_matches_oracle

ORACLE_CASES = [
    (d.quantile_histogram, d.QUANTILE_HISTOGRAM_SQL),
    (d.psi, d.PSI_SQL),
    (d.ks_statistic, d.KS_STATISTIC_SQL),
    (d.feature_means, d.FEATURE_MEANS_SQL),
    (d.correlation_change, d.CORRELATION_CHANGE_SQL),
    (d.range_outliers, d.RANGE_OUTLIERS_SQL),
    (d.refresh_drift_baseline, d.REFRESH_DRIFT_BASELINE_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_plain_sql(spark, sf001, query, sql):
    assert_matches_oracle(query(spark, sf001), sql, sf001)


def _long(spark, values, feature="x"):
    return spark.createDataFrame([(feature, float(v)) for v in values], "feature string, value double")


def _psi_of(spark, base, cur):
    return drift.psi(_long(spark, base), _long(spark, cur)).first()


def test_psi_known_answers(spark):
    r = _psi_of(spark, range(0, 101), range(20, 121))
    assert r.psi == pytest.approx(2.321491, abs=1e-6) and r.n_out_of_range == 20
    assert _psi_of(spark, range(0, 101), range(200, 301)).psi == pytest.approx(11.513240, abs=1e-6)
    assert _psi_of(spark, [5, 5, 5], [1, 2, 3]).psi == 0.0


def numpy_psi(base, cur):
    base, cur = np.asarray(base, float), np.asarray(cur, float)
    edges = np.unique(np.quantile(base, np.linspace(0, 1, 11)))
    if len(edges) < 2:
        return 0.0
    e = np.histogram(base, bins=edges)[0]
    a = np.histogram(cur, bins=edges)[0]
    e = np.clip(e / (e.sum() + 1e-12), 1e-6, 1)
    a = np.clip(a / (a.sum() + 1e-12), 1e-6, 1)
    return float(np.sum((a - e) * np.log(a / e)))


def test_psi_matches_numpy_on_random_data(spark):
    rng = np.random.default_rng(7)
    for _ in range(3):
        base = np.round(rng.normal(50, 10, 400), 1)
        cur = np.round(rng.normal(53, 12, 300), 1)
        assert _psi_of(spark, base, cur).psi == pytest.approx(numpy_psi(base, cur), abs=1e-9)


def brute_ks(a, b):
    a, b = np.sort(np.asarray(a, float)), np.sort(np.asarray(b, float))
    vals = np.union1d(a, b)
    fa = np.searchsorted(a, vals, side="right") / len(a)
    fb = np.searchsorted(b, vals, side="right") / len(b)
    fbm = np.searchsorted(b, vals, side="left") / len(b)
    return float(np.max(np.abs(fa - fb))), float(max(np.max(np.abs(fa - fb)), np.max(np.abs(fa - fbm))))


@pytest.mark.parametrize("a,b,textbook,stepwise", [
    ([1, 2, 3, 4], [1, 2, 3, 4], 0.0, 0.25),
    ([1, 1], [1, 1], 0.0, 1.0),
    ([1, 3, 5, 7], [2, 4, 6, 8], 0.25, 0.25),
    ([1, 2], [3, 4], 1.0, 1.0),
])
def test_ks_known_answers(spark, a, b, textbook, stepwise):
    r = drift.ks(_long(spark, a), _long(spark, b)).first()
    assert (r.d_stat, r.d_stat_stepwise) == pytest.approx((textbook, stepwise))
    g = drift.grouped_ks(_long(spark, a), _long(spark, b).withColumn("request_id", F.lit(1)), ["request_id"]).first()
    assert (g.d_stat, g.d_stat_stepwise) == pytest.approx((textbook, stepwise))


def test_grouped_ks_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 30, 200).astype(float)
    groups = {g: rng.integers(5, 40, int(rng.integers(1, 25))).astype(float) for g in range(12)}
    cur = spark.createDataFrame([(g, "x", float(v)) for g, vs in groups.items() for v in vs],
                                "request_id long, feature string, value double")
    got = {r.request_id: (r.d_stat, r.d_stat_stepwise, r.n) for r in
           drift.grouped_ks(_long(spark, base), cur, ["request_id"]).collect()}
    for g, vs in groups.items():
        t, s = brute_ks(base, vs)
        assert got[g][:2] == pytest.approx((t, s)), g
        assert got[g][2] == len(vs)


def test_ks_exact_pvalue_matches_permutation_count():
    a, b = [1.0, 2.0, 5.0], [3.0, 4.0, 6.0, 7.0]
    pooled = a + b
    d_obs = brute_ks(a, b)[0]
    count = total = 0
    for idx in itertools.combinations(range(7), 3):
        x = [pooled[i] for i in idx]
        y = [pooled[i] for i in range(7) if i not in idx]
        total += 1
        count += brute_ks(x, y)[0] >= d_obs - 1e-12
    assert stats.ks_2samp_pvalue(d_obs, 3, 4) == pytest.approx(count / total)


def test_chi_square_and_z_pvalues():
    assert stats.chi_square_pvalue([10, 10, 10], [10, 10, 10]) == pytest.approx(1.0)
    # chi-square with 2 dof: sf(x) = exp(-x/2)
    assert stats.chi_square_pvalue([20, 10, 0], [10, 10, 10]) == pytest.approx(math.exp(-10))
    assert stats.two_proportion_z_pvalue(0.5, 100, 0.5, 100) == pytest.approx(1.0)
    assert stats.js_distance([1, 0], [0, 1]) == pytest.approx(1.0)


def test_psi_drift_report_and_monitoring(spark, sf001):
    r = d.psi_drift_report(spark, sf001).first()
    assert r.status == "completed" and r.numeric_columns == sorted(d.FEATURES)
    assert r.is_drift == (r.max_psi >= 0.2)
    m = d.monitoring_report(spark, sf001).first()
    assert m.drift_status == "completed" and m.n_columns == 4 and m.current_columns == 18


def test_drifted_columns_small_sample_uses_p_values(spark, sf0001):
    rows = {r.column: r for r in d.drifted_columns(spark, sf0001).collect()}
    assert rows["PaperlessBilling"].test == "z" and rows["tenure"].test == "ks"
    assert all(0.0 <= r.statistic <= 1.0 for r in rows.values())


def test_daily_psi_and_batch_ks_shapes(spark, sf001):
    daily = d.daily_psi_trend(spark, sf001)
    assert daily.select("day").distinct().count() * 3 == daily.count()
    bk = d.batch_ks_drift(spark, sf001)
    assert bk.where("d_stat > d_stat_stepwise + 1e-12").count() == 0


def test_value_block_running_sums_match_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from churnlens.functions.ranking import running_sum_by_value
    rng = np.random.default_rng(9)
    rows = [("a", float(v), int(n)) for v, n in zip(np.unique(rng.normal(size=500).round(4)), rng.integers(1, 5, 500))]
    rows += [("b", float(v), 1) for v in range(40)]
    df = spark.createDataFrame(rows, "feature string, value double, n long")
    split = running_sum_by_value(df, ["feature"], "value", ["n"], n_blocks=8)
    one = Window.partitionBy("feature").orderBy("value")
    whole = df.withColumn("cum_n", F.sum("n").over(one.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("next_value", F.lead("value").over(one))
    key = lambda r: (r.feature, r.value)
    a = sorted(((r.feature, r.value, r.cum_n, r.next_value) for r in split.collect()), key=repr)
    b = sorted(((r.feature, r.value, r.cum_n, r.next_value) for r in whole.collect()), key=repr)
    assert a == b


def test_large_logs_give_the_same_distances(spark, monkeypatch):
    base = _long(spark, [1.0, 2.0, 2.0, 5.0])
    current = spark.createDataFrame([(r, "x", v) for r in range(6) for v in (2.0, 2.0, float(r))], "request_id long, feature string, value double")
    base = base.withColumn("feature", F.lit("x"))
    expected = sorted(drift.grouped_ks(base, current, ["request_id"]).collect())
    monkeypatch.setattr(drift, "COMMON_VALUE", 4)
    monkeypatch.setattr(drift, "TASK_VALUES", 1)
    assert sorted(drift.grouped_ks(base, current, ["request_id"]).collect()) == expected and len(expected) == 6

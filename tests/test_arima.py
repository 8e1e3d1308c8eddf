"""Autoregressive order search: KPSS, order choice and forecasts against plain loops and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.operators import arima
from weekcast.plans import jobs
from weekcast.plans.models import SeriesPlan


def loop_kpss(y):
    """KPSS statistic written with explicit loops (Bartlett weights, short lag rule)."""
    n = len(y)
    mean = sum(y) / n
    e = [v - mean for v in y]
    partial, eta = 0.0, 0.0
    for v in e:
        partial += v
        eta += partial * partial
    lags = int(math.floor(4 * (n / 100.0) ** 0.25))
    lrv = sum(v * v for v in e)
    for lag in range(1, lags + 1):
        w = 1.0 - lag / (lags + 1.0)
        lrv += 2 * w * sum(e[t] * e[t - lag] for t in range(lag, n))
    return eta / (n * n) / (lrv / n)


def normal_equation_aicc(z, p, top, intercept):
    """AICc of AR(p) on z[top:] solved by the normal equations (X'X) b = X'y."""
    target = np.asarray(z[top:], dtype=float)
    cols = ([np.ones(len(target))] if intercept else []) + [
        np.asarray(z[top - i:len(z) - i], dtype=float) for i in range(1, p + 1)]
    x = np.column_stack(cols)
    b = np.linalg.solve(x.T @ x, x.T @ target)
    sse = float(((target - x @ b) ** 2).sum())
    n, k = len(target), x.shape[1] + 1
    return n * math.log(max(sse / n, 1e-12)) + 2 * k + 2 * k * (k + 1) / (n - k - 1), b


def ar_series(phi, n, seed, level=10.0):
    rng = np.random.default_rng(seed)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = phi * y[t - 1] + rng.normal()
    return y + level


def test_kpss_matches_loop_version():
    for y in (ar_series(0.5, 60, 3), np.cumsum(ar_series(0.0, 80, 4, 0.0)), [1.0, 4, 2, 8, 5, 7, 3, 9]):
        assert arima.kpss_statistic(np.asarray(y, dtype=float)) == pytest.approx(loop_kpss(list(y)), rel=1e-9)
    assert arima.kpss_statistic(np.full(30, 4.0)) is None


def test_differencing_order():
    assert arima.differencing_order(ar_series(0.3, 120, 5)) == 0
    walk = np.cumsum(np.random.default_rng(6).normal(size=150)) + 50
    assert arima.differencing_order(walk) >= 1
    assert arima.differencing_order(2.0 + 3.0 * np.arange(40)) == 1


def test_order_choice_equals_brute_force_minimum():
    z = ar_series(0.7, 90, 7)
    p, coefs, score = arima.fit_order(z, intercept=True)
    top = arima.MAX_P
    scored = [normal_equation_aicc(z, q, top, True) for q in range(top + 1)]
    best = min(range(top + 1), key=lambda q: scored[q][0])
    assert p == best and score == pytest.approx(scored[best][0])
    assert np.allclose(coefs, scored[best][1])
    assert p >= 1 and coefs[1] == pytest.approx(0.7, abs=0.15)


def test_forecasts_continue_line_and_constant():
    line = 2.0 + 3.0 * np.arange(40)
    p, d, coefs, _, total = arima.auto_ar(line, 12)
    assert (p, d) == (0, 1) and coefs[0] == pytest.approx(3.0)
    assert total == pytest.approx(sum(2.0 + 3.0 * t for t in range(40, 52)))
    assert arima.auto_ar(np.full(30, 5.0), 12)[4] == pytest.approx(60.0)


def test_forecast_levels_recursion_with_differencing():
    y = np.array([1.0, 3.0, 4.0, 8.0, 9.0, 13.0])
    coefs = np.array([0.5, 0.4])          # intercept, phi_1 on the differenced series
    got = arima.forecast_levels(y, 1, 1, coefs, True, 3)
    diffs, level, want = [4.0], 13.0, []
    for _ in range(3):
        diffs.append(0.5 + 0.4 * diffs[-1])
        level += diffs[-1]
        want.append(level)
    assert np.allclose(got, want)


def test_spark_fits_equal_python_fits_with_odd_rows(spark):
    rows = [("ar", [float(v) for v in ar_series(0.6, 60, 8)]),
            ("line", [float(v) for v in 2.0 + 3.0 * np.arange(30)]),
            ("flat", [5.0] * 26),
            ("sparse", [0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 1.0] * 3),
            ("short", [1.0, 2.0]),
            ("empty", [])]
    df = spark.createDataFrame(rows, "vpn string, ys array<double>").repartition(3)
    got = {r["vpn"]: r for r in arima.auto_ar_forecast(df, 12).collect()}
    assert set(got) == {v for v, _ in rows}
    for vpn, ys in rows:
        p, d, coefs, _, total = arima.auto_ar(np.asarray(ys), 12)
        assert (got[vpn]["p"], got[vpn]["d"]) == (p, d), vpn
        assert np.allclose(got[vpn]["coefs"], coefs), vpn
        if math.isnan(total):
            assert got[vpn]["predicted_qty"] is None
        else:
            assert got[vpn]["predicted_qty"] == pytest.approx(total), vpn


def test_arima_experiment_covers_every_vpn_and_fits_long_series(spark, sf001, tmp_path):
    report = jobs.arima_experiment(spark, sf001, out_dir=str(tmp_path / "arima"))
    plan = SeriesPlan.from_tables(spark, sf001)
    assert report.count() == report.select("vpn").distinct().count() == plan.weekly.select("vpn").distinct().count()
    fitted = {r["vpn"] for r in report.where(F.col("model_pred").isNotNull()).select("vpn").collect()}
    long_series = {r["vpn"] for r in plan.arrays(plan.split.train_end, valid_only=False)
                   .where(F.col("n") > 24).select("vpn").collect()}
    assert fitted == long_series
    bad = report.where(F.col("model_pred").isNotNull() & ~(F.col("p").between(0, 3) & F.col("d").between(0, 2)))
    assert bad.count() == 0


def test_stored_models_forecast_without_the_series(spark):
    rows = [("ar", [float(v) for v in ar_series(0.7, 80, 9)]),
            ("walk", [float(v) for v in np.cumsum(ar_series(0.6, 90, 10, 0.0)) + 50]),
            ("line", [float(v) for v in 2.0 + 3.0 * np.arange(30)]),
            ("flat", [5.0] * 26),
            ("empty", [])]
    df = spark.createDataFrame(rows, "vpn string, ys array<double>")
    fitted = arima.auto_ar_forecast(df, 12)
    stored = fitted.select("vpn", "p", "d", "coefs", "tail")
    again = {r["vpn"]: r["predicted_qty"] for r in arima.forecast_from_models(stored, 12).collect()}
    lengths = {vpn: len(ys) for vpn, ys in rows}
    for r in fitted.collect():
        assert len(r["tail"]) == (r["p"] + r["d"] if lengths[r["vpn"]] else 0)
        if r["predicted_qty"] is None:
            assert again[r["vpn"]] is None
        else:
            assert again[r["vpn"]] == pytest.approx(r["predicted_qty"]), r["vpn"]
    assert {r["p"] for r in fitted.collect()} - {0}

"""Forecaster folds against worked examples and plain-Python versions on small series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from weekcast.operators import forecast as fc

SERIES = {
    "example": [4.0, 0.0, 0.0, 2.0],
    "single": [7.0],
    "two": [3.0, 5.0],
    "zeros": [0.0, 0.0, 0.0],
    "empty": [],
    "smooth": [5.0, 6.0, 5.0, 7.0, 6.0, 5.0, 6.0, 8.0],
    "lumpy": [0.0, 0.0, 9.0, 0.0, 0.0, 0.0, 1.0, 0.0, 12.0, 0.0, 0.0, 3.0],
    "trend": [float(i) for i in range(1, 30)],
    "constant": [4.0] * 26,
    "long": [float((i * 7) % 5) for i in range(40)],
}


def py_croston(ys, h=12, a=0.1):
    q = p = None
    gap = 1.0
    for y in ys:
        if y > 0:
            q = y if q is None else a * y + (1 - a) * q
            p = gap if p is None else a * gap + (1 - a) * p
            gap = 1.0
        else:
            gap += 1
    return 0.0 if q is None else h * q / p


def py_tsb(ys, h=12, ad=0.2, ap=0.2):
    z = p = None
    for y in ys:
        hit = 1.0 if y > 0 else 0.0
        if y > 0:
            z = y if z is None else ad * y + (1 - ad) * z
        p = hit if p is None else ap * hit + (1 - ap) * p
    return 0.0 if z is None else h * z * p


def py_ses(ys, a=0.1):
    if not ys:
        return None, 0.0
    lvl, sse = ys[0], 0.0
    for y in ys[1:]:
        e = y - lvl
        sse += e * e
        lvl += a * e
    return lvl, sse


def py_trend(ys, a, b, phi, h=12):
    if len(ys) < 2:
        return None
    lvl, tr, sse = ys[0], ys[1] - ys[0], 0.0
    for y in ys[2:]:
        e = y - (lvl + phi * tr)
        lvl, tr = lvl + phi * tr + a * e, phi * tr + a * b * e
        sse += e * e
    steps = sum(sum(phi ** i for i in range(1, j + 1)) for j in range(1, h + 1))
    return h * lvl + tr * steps, sse


def py_ar1(ys, h=12):
    x, y = ys[:-1], ys[1:]
    m = len(x)
    sx, sy = sum(x), sum(y)
    sxx, sxy = sum(v * v for v in x), sum(u * v for u, v in zip(x, y))
    den = m * sxx - sx * sx
    if den == 0:
        return h * sum(ys) / len(ys)
    b = (m * sxy - sx * sy) / den
    a = (sy - b * sx) / m
    prev, total = ys[-1], 0.0
    for _ in range(h):
        prev = a + b * prev
        total += prev
    return total


def py_adida_rate(ys, level):
    skip = len(ys) % level
    buckets = [sum(ys[skip + j * level: skip + (j + 1) * level]) for j in range(len(ys) // level)]
    best = None
    for a in fc.ADIDA_ALPHAS:
        lvl, sse = py_ses(buckets, a)
        if best is None or sse < best[0]:
            best = (sse, lvl)
    return best[1] / level


def py_level(ys):
    k = sum(1 for y in ys if y > 0)
    if k == 0:
        return None
    return max(round(len(ys) / k), 1)


def py_adida(ys, h=12):
    level = py_level(ys)
    return 0.0 if level is None else h * py_adida_rate(ys, level)


def py_imapa(ys, h=12):
    level = py_level(ys)
    if level is None:
        return 0.0
    rates = [py_adida_rate(ys, lv) for lv in range(1, level + 1)]
    return h * sum(rates) / len(rates)


@pytest.fixture(scope="module")
def series_df(spark):
    rows = [(k, v) for k, v in SERIES.items()]
    return spark.createDataFrame(rows, "vpn string, ys array<double>")


def _collect(df, expr):
    return {r["vpn"]: r["v"] for r in df.select("vpn", expr.alias("v")).collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_croston_worked_example(series_df):
    got = _collect(series_df, fc.croston_state(F.col("ys")))
    assert got["example"]["q"] == pytest.approx(3.8)
    assert got["example"]["p"] == pytest.approx(1.2)
    assert _collect(series_df, fc.croston_forecast(F.col("ys")))["example"] == pytest.approx(38.0)


def test_tsb_worked_example(series_df):
    assert _collect(series_df, fc.tsb_forecast(F.col("ys")))["example"] == pytest.approx(30.7584)


@pytest.mark.parametrize("name, expr, ref", [
    ("croston", lambda c: fc.croston_forecast(c), py_croston),
    ("tsb", lambda c: fc.tsb_forecast(c), py_tsb),
    ("ar1", lambda c: fc.ar1_forecast(c), lambda ys: py_ar1(ys) if len(ys) >= 2 else None),
    ("adida", lambda c: fc.adida_forecast(c), py_adida),
    ("imapa", lambda c: fc.imapa_forecast(c), py_imapa),
])
def test_fold_matches_plain_python(series_df, name, expr, ref):
    got = _collect(series_df, expr(F.col("ys")))
    for key, ys in SERIES.items():
        if name == "ar1" and len(ys) < 2:
            continue
        assert _close(got[key], ref(ys)), (name, key, got[key], ref(ys))


def test_ses_and_trend_match_plain_python(series_df):
    ses = _collect(series_df, fc.ses_state(F.col("ys"), 0.1))
    holt = _collect(series_df, fc.holt_forecast(F.col("ys")))
    damped = _collect(series_df, fc.damped_forecast(F.col("ys")))
    for key, ys in SERIES.items():
        lvl, sse = py_ses(ys, 0.1)
        if ys:
            assert _close(ses[key]["l"], lvl) and _close(ses[key]["sse"], sse)
        ref_h, ref_d = py_trend(ys, 0.3, 0.1, 1.0), py_trend(ys, 0.3, 0.1, 0.9)
        assert _close(holt[key], ref_h[0] if ref_h else None)
        assert _close(damped[key], ref_d[0] if ref_d else None)


def test_holt_steps_equal_78():
    assert fc.damped_steps(1.0, 12) == 78


def test_ets_choice_picks_minimum_aicc_and_short_series_fallback(series_df):
    got = {r["vpn"]: r["e"] for r in series_df.select("vpn", fc.ets_auto(F.col("ys")).alias("e")).collect()}
    assert got["example"]["model"] == "ses" and got["example"]["alpha"] == pytest.approx(0.1)
    for key in ("smooth", "trend", "long"):
        ys = SERIES[key]
        n = len(ys)
        cands = []
        for a in fc.SES_ALPHAS:
            sse = py_ses(ys, a)[1]
            cands.append(("ses", a, sse, 3))
        for a in fc.TREND_ALPHAS:
            for b in fc.TREND_BETAS:
                cands.append(("holt", a, py_trend(ys, a, b, 1.0)[1], 5))
        for a in fc.TREND_ALPHAS:
            for b in fc.TREND_BETAS:
                for p in fc.DAMPED_PHIS:
                    cands.append(("damped", a, py_trend(ys, a, b, p)[1], 6))

        def aicc(sse, k):
            if n - k - 1 <= 0:
                return math.inf
            return n * math.log(max(sse / n, 1e-12)) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
        scores = [aicc(s, k) for _, _, s, k in cands]
        best = scores.index(min(scores))
        assert got[key]["model"] == cands[best][0], key
        assert got[key]["aicc"] == pytest.approx(scores[best])
    assert got["trend"]["predicted_qty"] > got["trend"]["sse"] * 0


def test_ets_stored_state_reproduces_forecast(series_df):
    """Forecasting from the chosen fit's level, trend and phi gives the fit's own forecast."""
    rows = series_df.select("vpn", "ys", fc.ets_auto(F.col("ys")).alias("e")).select(
        "vpn", "ys", "e.*", fc.ets_from_state(F.col("e.level"), F.col("e.trend"), F.col("e.phi"), 12).alias("again"))
    for r in rows.collect():
        if r["model"] is None:
            continue
        assert _close(r["again"], r["predicted_qty"]), r["vpn"]
        ys = list(r["ys"])
        if r["model"] == "ses":
            assert r["trend"] == 0.0 and _close(r["level"], py_ses(ys, r["alpha"])[0]), r["vpn"]
        else:
            phi = r["phi"]
            expected, _ = py_trend(ys, r["alpha"], r["beta"], phi)
            assert _close(r["again"], expected), r["vpn"]


def test_aggregation_level_rounds_half_to_even(series_df):
    got = _collect(series_df, fc.aggregation_level(F.col("ys")))
    assert got["example"] == 2          # 4 weeks / 2 demand weeks
    assert got["lumpy"] == 3            # 12 / 4
    assert got["zeros"] is None and got["empty"] is None

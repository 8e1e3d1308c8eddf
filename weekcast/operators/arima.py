"""Non-seasonal autoregressive order search per weekly series.

For each dense weekly series:

* the differencing order d (0, 1 or 2) is the number of differences taken
  until a KPSS level-stationarity test (Kwiatkowski et al. 1992, Bartlett
  weights, lag truncation floor(4 (n/100)^(1/4))) no longer rejects at 5 %;
* the autoregressive order p (0 to 3) is chosen by AICc among least-squares
  fits on the differenced series, all scored on the same observations; an
  intercept is fitted when d < 2;
* the chosen model forecasts h weeks recursively and the forecasts are
  integrated back to weekly levels; the result is their total.

Moving-average terms are not searched. The series arrays already hold one row
per vpn, so the fits run through ``mapInPandas`` on Arrow batches of those rows
(numpy per series, partitions in parallel, no further shuffle).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# 5 % critical value of the KPSS statistic for level stationarity.
KPSS_CRITICAL_5PCT = 0.463
MAX_D = 2
MAX_P = 3

OUTPUT_SCHEMA = ("vpn string, p int, d int, coefs array<double>, tail array<double>, aicc double, "
                 "predicted_qty double")
FORECAST_SCHEMA = "vpn string, predicted_qty double"


def kpss_statistic(y: np.ndarray) -> float | None:
    """KPSS level-stationarity statistic; None for a constant or too short series."""
    n = len(y)
    if n < 3:
        return None
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(np.floor(4 * (n / 100.0) ** 0.25))
    lrv = float(e @ e)
    for lag in range(1, min(lags, n - 1) + 1):
        lrv += 2.0 * (1.0 - lag / (lags + 1.0)) * float(e[lag:] @ e[:-lag])
    lrv /= n
    if lrv <= 1e-12:
        return None
    return float(s @ s) / (n * n * lrv)


def differencing_order(y: np.ndarray, max_d: int = MAX_D) -> int:
    """Differences needed until KPSS no longer rejects level stationarity at 5 %."""
    d, z = 0, y
    while d < max_d:
        stat = kpss_statistic(z)
        if stat is None or stat <= KPSS_CRITICAL_5PCT:
            break
        z = np.diff(z)
        d += 1
    return d


def _lagged(z: np.ndarray, p: int, start: int, intercept: bool) -> np.ndarray:
    """Design matrix of rows t = start..len(z)-1: [1,] z[t-1], ..., z[t-p]."""
    rows = len(z) - start
    cols = [np.ones(rows)] if intercept else []
    cols += [z[start - i:len(z) - i] for i in range(1, p + 1)]
    return np.column_stack(cols) if cols else np.empty((rows, 0))


def _aicc(sse: float, n: int, k: int) -> float:
    if n - k - 1 <= 0:
        return float("inf")
    return n * np.log(max(sse / n, 1e-12)) + 2 * k + 2 * k * (k + 1) / (n - k - 1)


def fit_order(z: np.ndarray, intercept: bool, max_p: int = MAX_P) -> tuple[int, np.ndarray, float]:
    """(p, coefficients, AICc) of the best AR(p) fit on z, p = 0..max_p, on common observations.

    Coefficients are [intercept,] phi_1..phi_p. An order needs at least p + 2
    observations after the lags; orders with fewer are skipped.
    """
    top = max(0, min(max_p, (len(z) - 3) // 2))
    target = z[top:]
    best = (0, np.zeros(1 if intercept else 0), float("inf"))
    for p in range(top + 1):
        x = _lagged(z, p, top, intercept)
        if x.shape[1] == 0:
            coefs, resid = np.zeros(0), target
        else:
            coefs = np.linalg.lstsq(x, target, rcond=None)[0]
            resid = target - x @ coefs
        score = _aicc(float(resid @ resid), len(target), x.shape[1] + 1)
        if score < best[2]:
            best = (p, coefs, score)
    return best


def forecast_levels(y: np.ndarray, d: int, p: int, coefs: np.ndarray, intercept: bool, h: int) -> np.ndarray:
    """h future weekly levels from an AR(p) fit on the d-times differenced series."""
    z = np.diff(y, n=d) if d else y.astype(float)
    c = coefs[0] if intercept else 0.0
    phi = coefs[1:] if intercept else coefs
    history = list(z[-p:]) if p else []
    steps = []
    for _ in range(h):
        nxt = c + sum(phi[i] * history[-1 - i] for i in range(p))
        steps.append(nxt)
        if p:
            history.append(nxt)
    out = np.asarray(steps, dtype=float)
    # Integrate back: each difference order adds the last known value of the level below it.
    for level in range(d, 0, -1):
        last = np.diff(y, n=level - 1)[-1] if level > 1 else y[-1]
        out = last + np.cumsum(out)
    return out


def auto_ar(y: np.ndarray, h: int = 12) -> tuple[int, int, np.ndarray, float, float]:
    """(p, d, coefficients, AICc, h-week total) of the chosen non-seasonal AR model."""
    y = np.asarray(y, dtype=float)
    if len(y) == 0:
        return 0, 0, np.zeros(0), float("inf"), float("nan")
    d = differencing_order(y)
    intercept = d < 2
    z = np.diff(y, n=d) if d else y
    p, coefs, score = fit_order(z, intercept)
    return p, d, coefs, score, float(forecast_levels(y, d, p, coefs, intercept, h).sum())


def auto_ar_forecast(arrays: DataFrame, h: int = 12) -> DataFrame:
    """Chosen AR order, differencing, coefficients, AICc and h-week total per row of (vpn, ys).

    ``tail`` keeps the last p + d weekly values, all a stored model needs to
    forecast again (``forecast_from_models``).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            series = [np.asarray(ys, dtype=float) for ys in pdf["ys"]]
            fits = [auto_ar(ys, h) for ys in series]
            yield pd.DataFrame({
                "vpn": pdf["vpn"],
                "p": [f[0] for f in fits], "d": [f[1] for f in fits],
                "coefs": [[float(c) for c in f[2]] for f in fits],
                "tail": [[float(v) for v in ys[len(ys) - f[0] - f[1]:]] if len(ys) else [] for ys, f in zip(series, fits)],
                "aicc": [f[3] if np.isfinite(f[3]) else None for f in fits],
                "predicted_qty": [f[4] if np.isfinite(f[4]) else None for f in fits]})

    return arrays.select("vpn", "ys").mapInPandas(run, OUTPUT_SCHEMA)


def forecast_from_models(models: DataFrame, h: int = 12) -> DataFrame:
    """h-week total per stored AR model (vpn, p, d, coefs, tail), without refitting."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            totals = []
            for p, d, coefs, tail in zip(pdf["p"], pdf["d"], pdf["coefs"], pdf["tail"]):
                p, d = int(p), int(d)
                tail, coefs = np.asarray(tail, dtype=float), np.asarray(coefs, dtype=float)
                intercept = d < 2
                if (intercept and len(coefs) == 0) or len(tail) < p + d:
                    totals.append(None)            # a model of an empty series
                elif p + d == 0:
                    totals.append(float(h * coefs[0]))   # the mean model needs no past values
                else:
                    totals.append(float(forecast_levels(tail, d, p, coefs, intercept, h).sum()))
            yield pd.DataFrame({"vpn": pdf["vpn"], "predicted_qty": totals})

    return models.select("vpn", "p", "d", "coefs", "tail").mapInPandas(run, FORECAST_SCHEMA)

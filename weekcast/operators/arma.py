"""Autoregressive moving-average models, fitted to many weekly series at once.

Shocks can't be observed, so they are estimated first, as what a long
autoregression leaves over. A second regression then explains each week by past
weeks and past shocks, and is repeated with the shocks of its own model. All
series of equal length go through these steps as one stack of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from weekcast.operators.arima import differencing_order

#: Largest modulus of a root, so that models are stationary and invertible with room to spare.
INSIDE = 0.98
PASSES = 4
MODEL_SCHEMA = "vpn string, n long, d int, intercept double, ar array<double>, ma array<double>, sse double, last_levels array<double>, last_values array<double>, last_shocks array<double>"


def shocks(z: np.ndarray, intercept: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """What the models did not foresee in each week of the series (one a row); 0 in the first weeks, which lack a past."""
    p, q = ar.shape[1], ma.shape[1]
    found = np.zeros((len(z), q + z.shape[1]))  # q zeros in front stand for the time before
    for t in range(p, z.shape[1]):
        expected = intercept + (ar * z[:, t - p:t][:, ::-1]).sum(1) + (ma * found[:, t:t + q][:, ::-1]).sum(1)
        found[:, q + t] = z[:, t] - expected
    return found[:, q:]


def _lags(x: np.ndarray, count: int, start: int) -> list[np.ndarray]:
    return [x[:, start - i:x.shape[1] - i] for i in range(1, count + 1)]


def _regress(target: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """Least-squares coefficients of each series, the mean first; a trace of shrinkage keeps constant columns harmless."""
    x = np.stack([np.ones_like(target), *columns], 2)
    squares = x.transpose(0, 2, 1) @ x
    size = np.trace(squares, axis1=1, axis2=2)[:, None, None]
    return np.linalg.solve(squares + 1e-9 * size * np.eye(x.shape[2]), (x * target[:, :, None]).sum(1)[:, :, None])[:, :, 0]


def _stable(coefficients: np.ndarray) -> np.ndarray:
    """True where the recursion with these coefficients dies out."""
    count = coefficients.shape[1]
    if not count:
        return np.ones(len(coefficients), bool)
    companion = np.zeros((len(coefficients), count, count))
    companion[:, 0] = coefficients
    companion[:, range(1, count), range(count - 1)] = 1
    return np.abs(np.linalg.eigvals(companion)).max(1) < INSIDE


def fit_stack(z: np.ndarray, max_p: int, max_q: int) -> list[tuple[float, np.ndarray, np.ndarray, float, np.ndarray]]:
    """(intercept, ar, ma, sse, shocks) of the best model of each series; all series have equal length.

    Orders are chosen by AICc. A model has to be stationary and invertible and
    at least as close as the mean of the weeks it explains; the mean alone
    always qualifies.
    """
    n = z.shape[1]
    none = np.zeros((len(z), 0))
    mean = z.mean(1)
    rest = shocks(z, mean, none, none)
    sse = (rest**2).sum(1)
    best = [(mean[i], none[i], none[i], sse[i], rest[i]) for i in range(len(z))]
    floor = 1e-12 * (z**2).sum(1) + 1e-300

    def score(errors: np.ndarray, used: int, k: int) -> np.ndarray:
        return n * np.log((errors + floor) / used) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
    scores = np.where(sse > floor, score(sse, n, 2), -np.inf)  # nothing is left to explain in a constant series
    long = max(2, int(n**0.5))
    first = _regress(z[:, long:], _lags(z, long, long))
    estimated = shocks(z, first[:, 0], first[:, 1:], none)
    for p, q in ((p, q) for p in range(max_p + 1) for q in range(max_q + 1) if 0 < p + q < n / 4 - 1):
        known = estimated
        for step in range(PASSES if q else 1):
            start = p + q + (long if step == 0 and q else 0)
            found = _regress(z[:, start:], _lags(z, p, start) + _lags(known, q, start))
            intercept, ar, ma = found[:, 0], found[:, 1:p + 1], found[:, p + 1:]
            stable = _stable(ar) & _stable(-ma)
            safe = stable[:, None]
            rest = shocks(z, np.where(stable, intercept, mean), np.where(safe, ar, 0), np.where(safe, ma, 0))
            sse, known = (rest**2).sum(1), np.where(safe, rest, known)
            around_mean = ((z[:, p:] - z[:, p:].mean(1, keepdims=True))**2).sum(1)
            now = score(sse, n - p, p + q + 2)
            for i in np.flatnonzero(stable & (sse <= around_mean) & (now < scores)):
                best[i], scores[i] = (intercept[i], ar[i], ma[i], sse[i], rest[i]), now[i]
    return best


def fit_models(arrays: DataFrame, max_p: int = 3, max_q: int = 2, max_d: int = 1) -> DataFrame:
    """One model per series of ``arrays`` (vpn, ys), with all it needs to forecast without the series.

    Columns: vpn, n (weeks), d (differences taken), intercept, ar, ma, sse, and
    the last levels, values and shocks that the recursion starts from.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = [np.asarray(ys, float) for ys in batch["ys"]]
            orders = [differencing_order(ys, max_d) for ys in levels]
            values = [np.diff(ys, n=d) for ys, d in zip(levels, orders)]
            lengths = np.array([len(z) for z in values])
            rows = [None] * len(levels)
            for length in np.unique(lengths):
                alike = np.flatnonzero(lengths == length)
                for i, (intercept, ar, ma, sse, rest) in zip(alike, fit_stack(np.stack([values[i] for i in alike]), max_p, max_q)):
                    ends = [np.diff(levels[i], n=k)[-1] for k in range(orders[i])]
                    rows[i] = (len(levels[i]), orders[i], intercept, list(ar), list(ma), sse, ends,
                               list(values[i][length - len(ar):]), list(rest[length - len(ma):]))
            names = ["n", "d", "intercept", "ar", "ma", "sse", "last_levels", "last_values", "last_shocks"]
            yield pd.DataFrame(rows, columns=names).assign(vpn=batch["vpn"].to_numpy())[["vpn", *names]]
    return arrays.select("vpn", "ys").where("size(ys) > 8").mapInPandas(fit, MODEL_SCHEMA)


def forecast_total(model, h: int) -> float:
    """The quantity of the ``h`` weeks after a stored model's last one, future shocks being 0."""
    values, rest, ahead = list(model.last_values), list(model.last_shocks), []
    for _ in range(h):
        expected = model.intercept + sum(a * v for a, v in zip(model.ar, reversed(values))) + sum(m * e for m, e in zip(model.ma, reversed(rest)))
        values.append(expected)
        rest.append(0.0)
        ahead.append(expected)
    levels = np.array(ahead)
    for last in reversed(model.last_levels):
        levels = last + np.cumsum(levels)
    return float(levels.sum())


def forecast_models(models: DataFrame, h: int) -> DataFrame:
    """vpn, predicted_qty of each stored model."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vpn": batch["vpn"], "predicted_qty": [forecast_total(row, h) for row in batch.itertuples()]})
    return models.select("vpn", "intercept", "ar", "ma", "last_levels", "last_values", "last_shocks").mapInPandas(run, "vpn string, predicted_qty double")

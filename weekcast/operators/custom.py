"""Plug-in point for user-supplied per-series models.

A model is a plain Python function ``fit_forecast(ys, h) -> float`` taking the
dense weekly series (a numpy array in week order) and returning the total
forecast over ``h`` weeks. The training arrays already hold one row per vpn,
so the function runs through ``mapInPandas`` on Arrow batches of those rows:
no second shuffle, partitions processed in parallel. Built-in models should
stay native expressions (``operators.forecast``); this is for models that
cannot be written as folds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

OUTPUT_SCHEMA = "vpn string, predicted_qty double, model string"


def forecast_with(arrays: DataFrame, fit_forecast: Callable[[np.ndarray, int], float], h: int = 12,
                  name: str = "custom") -> DataFrame:
    """Apply ``fit_forecast`` to every series of ``arrays`` (columns vpn, ys)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = [float(fit_forecast(np.asarray(ys, dtype=float), h)) for ys in pdf["ys"]]
            yield pd.DataFrame({"vpn": pdf["vpn"], "predicted_qty": values, "model": name})

    return arrays.select("vpn", "ys").mapInPandas(run, OUTPUT_SCHEMA)

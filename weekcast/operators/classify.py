"""Demand-pattern and history-length classification of weekly series.

The average demand interval (ADI) and the squared coefficient of variation
(CV²) place a series in the Syntetos-Boylan quadrants: smooth, irregular,
intermittent or lumpy; a series without demand is ``zero_ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.series import series_stats

# Syntetos-Boylan cut-off values for ADI and CV².
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49

# History classes by number of weeks: at least 24, 12 to 23, fewer than 12.
LONG_HISTORY_WEEKS = 24
MEDIUM_HISTORY_WEEKS = 12
HISTORY_LONG = "history>=6months"
HISTORY_MEDIUM = "3months<=history<6months"
HISTORY_SHORT = "history<3months"


def adi_cv(weekly: DataFrame, end: dt.date, nonzero_only: bool = False) -> DataFrame:
    """n, k, ADI and CV² per vpn of its dense series cut to weeks <= end.

    adi = n / k, -1 when no week has demand. cv2 = (population std / mean)²
    over all n weeks, zeros included, computed as (n·Σy² − (Σy)²) / (Σy)² so
    that whole quantities give an exact numerator; NULL when n = 0 or mean <= 0.
    With ``nonzero_only`` the CV² is taken over the k demand weeks only (the
    textbook definition): zeros add nothing to the sums, so k replaces n.
    """
    s = series_stats(weekly, end)
    n, k, total, sumsq = (F.col(c) for c in ("n", "k", "total", "sumsq"))
    weeks = k if nonzero_only else n
    adi = F.when(k > 0, n / k).otherwise(F.lit(-1.0))
    cv2 = F.when((weeks > 0) & (total > 0),
                 F.greatest(weeks * sumsq - total * total, F.lit(0.0)) / (total * total))
    return s.select("vpn", n.cast("long").alias("n"), k.cast("long").alias("k"),
                    adi.cast("double").alias("adi"), cv2.cast("double").alias("cv2"))


def trend_class(adi, cv2):
    a, c = F.col(adi), F.col(cv2)
    return (F.when(a == -1, "zero_ts")
            .when((a < ADI_CUTOFF) & (c < CV2_CUTOFF), "smooth")
            .when(a < ADI_CUTOFF, "irregular")
            .when(c < CV2_CUTOFF, "intermittent")
            .otherwise("lumpy"))


def history_class(n):
    c = F.col(n)
    return (F.when(c >= LONG_HISTORY_WEEKS, HISTORY_LONG)
            .when(c >= MEDIUM_HISTORY_WEEKS, HISTORY_MEDIUM)
            .otherwise(HISTORY_SHORT))


def trend_classification(weekly: DataFrame, train_end: dt.date, nonzero_only: bool = False) -> DataFrame:
    """vpn, trend_class, history, train_end for every vpn of ``weekly`` (CV² as in ``adi_cv``)."""
    return (adi_cv(weekly, train_end, nonzero_only)
            .select("vpn", trend_class("adi", "cv2").alias("trend_class"),
                    history_class("n").alias("history"),
                    F.lit(train_end).cast("date").alias("train_end")))


def history_flag(weekly: DataFrame, train_end: dt.date) -> DataFrame:
    """vpn, history, train_end for every vpn of ``weekly``."""
    return (series_stats(weekly, train_end)
            .select("vpn", history_class("n").alias("history"),
                    F.lit(train_end).cast("date").alias("train_end")))


def class_counts(classified: DataFrame) -> DataFrame:
    """Number of vpns per trend class and per history class: (kind, label, n).

    One scan: each row emits its two (kind, label) pairs, then one grouped count.
    """
    pairs = F.array(F.struct(F.lit("trend_class").alias("kind"), F.col("trend_class").alias("label")),
                    F.struct(F.lit("history").alias("kind"), F.col("history").alias("label")))
    return (classified.select(F.explode(pairs).alias("p"))
            .groupBy("p.kind", "p.label").agg(F.count(F.lit(1)).alias("n")))

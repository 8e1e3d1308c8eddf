"""Weekly series per vpn: bounds, dense spines, training arrays and summary statistics.

Input is the sparse weekly table ``(vpn, order_week, qty)``: one row per vpn
and Monday with sales. Missing weeks inside a series mean zero demand.

Statistics that only need sums (length, demand weeks, mean, variance) are
computed straight from the sparse rows with one grouped aggregation; zeros
add nothing to sums, and the dense length follows from the first week and the
cut. Dense arrays are built only for the recursive forecasters. A series has
at most one row per week of the sales history (53 for the trailing year), so
the per-vpn array is bounded by the history window, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date, weeks_between



def empty_doubles() -> Column:
    return F.array().cast("array<double>")


def series_bounds(weekly: DataFrame) -> DataFrame:
    """Per vpn: first and last sales week and the number of weekly rows."""
    return weekly.groupBy("vpn").agg(F.min("order_week").alias("first_week"),
                                     F.max("order_week").alias("last_week"),
                                     F.count(F.lit(1)).alias("n_rows"))


def series_stats(weekly: DataFrame, end: dt.date) -> DataFrame:
    """Per vpn of ``weekly``: dense length and demand statistics of its series cut to weeks <= end.

    Columns: vpn, first_week, last_week, n_rows (all rows), n (dense weeks kept),
    k (weeks with qty > 0), total (sum of qty), sumsq (sum of qty squared).
    Every vpn gets a row, also when its cut series is empty (n = 0).
    """
    kept = F.col("order_week") <= lit_date(end)
    g = weekly.groupBy("vpn").agg(
        F.min("order_week").alias("first_week"),
        F.max("order_week").alias("last_week"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(kept & (F.col("qty") > 0), True)).alias("k"),
        F.coalesce(F.sum(F.when(kept, F.col("qty"))), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(kept, F.col("qty") * F.col("qty"))), F.lit(0.0)).alias("sumsq"))
    n = weeks_between(F.col("first_week"), F.least(F.col("last_week"), lit_date(end)))
    return g.withColumn("n", n)


def valid_series(weekly: DataFrame, first_week_limit: dt.date, min_rows: int = 3) -> DataFrame:
    """vpns whose first week is on or before the limit and with more than ``min_rows`` weekly rows."""
    return (series_bounds(weekly)
            .where((F.col("first_week") <= lit_date(first_week_limit)) & (F.col("n_rows") > min_rows))
            .select("vpn", "first_week", "n_rows"))


def _dense_values(first: Column, n: Column, lookup: Column) -> Column:
    """Array of n weekly values from ``first`` on; weeks missing from the map are 0."""
    values = F.transform(F.sequence(F.lit(0), n - 1),
                         lambda i: F.coalesce(F.element_at(lookup, F.date_add(first, i * 7)), F.lit(0.0)))
    return F.when(n > 0, values).otherwise(empty_doubles())


def series_profile(weekly: DataFrame) -> DataFrame:
    """One row per vpn: first and last sales week, number of weekly rows and the week -> qty map.

    This is the only shuffle of the forecasting plans (on vpn); every dense
    series, window total and model is then a projection of this row. The map
    has at most one entry per week of the sales history.
    """
    return weekly.groupBy("vpn").agg(
        F.min("order_week").alias("first_week"),
        F.max("order_week").alias("last_week"),
        F.count(F.lit(1)).alias("n_rows"),
        F.map_from_entries(F.collect_list(F.struct("order_week", F.col("qty").cast("double")))).alias("weeks"))


def dense_length(end: dt.date, pad_to_end: bool = False) -> Column:
    """Weeks of a profile row's dense series cut to weeks <= end (0 when it starts later).

    The series ends at the vpn's last sales week; with ``pad_to_end`` it runs
    on to the last Monday on or before ``end``, the weeks after the last sale
    counting as 0.
    """
    last = lit_date(end) if pad_to_end else F.least(F.col("last_week"), lit_date(end))
    return weeks_between(F.col("first_week"), last).cast("int")


def dense_upto(end: dt.date, pad_to_end: bool = False) -> Column:
    """A profile row's dense series from its first week, cut to weeks <= end, in week order."""
    return _dense_values(F.col("first_week"), dense_length(end, pad_to_end), F.col("weeks"))


def weeks_total(lo: dt.date | None, hi: dt.date) -> Column:
    """Sum of a profile row's weekly qty over weeks in [lo, hi] (lo None: no lower bound); 0 if none."""
    def inside(week):
        cond = week <= lit_date(hi)
        return cond if lo is None else cond & (week >= lit_date(lo))
    return F.aggregate(F.map_entries(F.col("weeks")), F.lit(0.0),
                       lambda acc, e: acc + F.when(inside(e["key"]), e["value"]).otherwise(F.lit(0.0)))


def training_arrays(weekly: DataFrame, end: dt.date) -> DataFrame:
    """Dense series per vpn from its first sales week, cut to weeks <= end.

    Columns: vpn, first_week, last_week, n_rows, n, ys (array<double> in week order).
    """
    return (series_profile(weekly)
            .select("vpn", "first_week", "last_week", "n_rows", dense_length(end).alias("n"),
                    dense_upto(end).alias("ys")))


def spine_dynamic(weekly: DataFrame, end: dt.date) -> DataFrame:
    """Long-form dense series: each vpn from its first to its last sales week, weeks <= end.

    Nothing is padded after the last sales week; a vpn whose first week is
    after ``end`` has no rows.
    """
    arrays = training_arrays(weekly, end)
    return (arrays.select("vpn", "first_week", F.posexplode("ys").alias("pos", "qty"))
            .select("vpn", F.date_add("first_week", F.col("pos") * 7).alias("week"), "qty"))


def spine_fixed(weekly: DataFrame, end: dt.date, start: dt.date | None = None) -> DataFrame:
    """Long-form dense series over one shared window for every vpn.

    The shared weeks are all Mondays from the first to the last week of the
    whole table (scalar subqueries, evaluated once), kept within [start, end].
    """
    if end is None:
        raise ValueError("spine_fixed needs an end date")
    g_first = weekly.select(F.min("order_week")).scalar()
    g_last = weekly.select(F.max("order_week")).scalar()
    lo = g_first if start is None else F.greatest(
        g_first, F.date_add(g_first, F.ceil(F.datediff(lit_date(start), g_first) / 7).cast("int") * 7))
    hi = F.least(g_last, lit_date(end))
    per_vpn = (weekly.groupBy("vpn").agg(
        F.map_from_entries(F.collect_list(F.struct("order_week", F.col("qty").cast("double")))).alias("_m"))
        .withColumn("_lo", lo).withColumn("_n", weeks_between(lo, hi).cast("int")))
    return (per_vpn.select("vpn", "_lo", F.posexplode(_dense_values(F.col("_lo"), F.col("_n"), F.col("_m")))
                           .alias("pos", "qty"))
            .select("vpn", F.date_add("_lo", F.col("pos") * 7).alias("week"), "qty"))


def window_total(weekly: DataFrame, start: dt.date, end: dt.date, name: str = "gt") -> DataFrame:
    """Per vpn of ``weekly``: sum of qty over weeks in [start, end], 0 when there is none."""
    inside = F.col("order_week").between(lit_date(start), lit_date(end))
    return weekly.groupBy("vpn").agg(
        F.coalesce(F.sum(F.when(inside, F.col("qty"))), F.lit(0.0)).cast("double").alias(name))

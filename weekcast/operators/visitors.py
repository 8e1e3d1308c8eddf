"""Daily visitors per store by weekday, season and public holidays.

A store's days are first summed by weekday, month and holiday, at most 168 rows
however long its history. Each effect is the mean of what the ones before it
leave over, shrunk towards none where few days speak for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date
from weekcast.functions.holidays import general_holidays

#: Each effect is fitted as if so many further days had shown none.
PRIOR_DAYS = {"weekday": 2, "month": 14, "holiday": 2}


def is_holiday(day: Column, years: Iterable[int]) -> Column:
    """1 on general holidays of the years, else 0; the list is bounded by the calendar."""
    return day.isin([lit_date(holiday) for year in years for holiday in general_holidays(year)]).cast("int")


def daily_visitors(store_traffic: DataFrame, end: dt.date) -> DataFrame:
    """Counted visitors per store and day up to ``end``: loc_code, traffic_date, visitors. Days without a count have no row."""
    return (store_traffic.where((F.col("traffic_date") <= lit_date(end)) & F.col("no_of_traffic").isNotNull())
            .groupBy("loc_code", "traffic_date").agg(F.sum("no_of_traffic").cast("double").alias("visitors")))


def fit_visitors(days: DataFrame) -> DataFrame:
    """One row per store: loc_code, level, and its effects as the maps weekday, month and holiday.

    ``days``: loc_code, traffic_date, holiday, visitors.
    """
    parts = days.groupBy("loc_code", F.weekday("traffic_date").alias("weekday"), F.month("traffic_date").alias("month"), "holiday").agg(
        F.count("*").alias("n"), F.sum("visitors").alias("rest"))
    store = Window.partitionBy("loc_code")
    parts = parts.withColumn("level", F.sum("rest").over(store) / F.sum("n").over(store)).withColumn("rest", F.col("rest") - F.col("n") * F.col("level"))
    for name, prior in PRIOR_DAYS.items():
        alike = Window.partitionBy("loc_code", name)
        parts = parts.withColumn(f"{name}_effect", F.sum("rest").over(alike) / (F.sum("n").over(alike) + prior))
        if name == "holiday":  # other days are the rule, not an effect
            parts = parts.withColumn("holiday_effect", F.col("holiday") * F.col("holiday_effect"))
        parts = parts.withColumn("rest", F.col("rest") - F.col("n") * F.col(f"{name}_effect"))
    effects = (F.map_from_entries(F.collect_set(F.struct(name, f"{name}_effect"))).alias(name) for name in PRIOR_DAYS)
    return parts.groupBy("loc_code").agg(F.first("level").alias("level"), *effects)


def forecast_visitors(fitted: DataFrame, first: dt.date, days: int, years: Iterable[int]) -> DataFrame:
    """The ``days`` from ``first`` on for each store: loc_code, traffic_date, holiday, visitors (never negative)."""
    dates = F.sequence(lit_date(first), lit_date(first + dt.timedelta(days=days - 1)))
    rows = fitted.select("*", F.explode(dates).alias("traffic_date")).withColumn("day_off", is_holiday(F.col("traffic_date"), years))
    keys = {"weekday": F.weekday("traffic_date"), "month": F.month("traffic_date"), "holiday": F.col("day_off")}
    expected = F.col("level")
    for name, key in keys.items():
        expected = expected + F.coalesce(F.element_at(name, key), F.lit(0.0))
    return rows.select("loc_code", "traffic_date", F.col("day_off").alias("holiday"), F.greatest(expected, F.lit(0.0)).alias("visitors"))

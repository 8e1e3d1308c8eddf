"""Outside regressors: store traffic, calendar tags and weekly feed prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.calendar import month_one_hot, sales_period
from weekcast.functions.dates import lit_date, monday, parse_ymd, ymd_text
from weekcast.operators.series import dense_length, series_profile


def traffic_by_week(store_traffic: DataFrame) -> DataFrame:
    """Door count per Monday week over all counters and stores, repeated readings included (unordered)."""
    return (store_traffic.groupBy(monday("traffic_date").alias("week_start_date"))
            .agg(F.sum("no_of_traffic").alias("no_of_traffic")))


def weekly_traffic(store_traffic: DataFrame) -> DataFrame:
    """Door count per Monday week, ordered by week (a report; joins use ``traffic_by_week``)."""
    return traffic_by_week(store_traffic).orderBy("week_start_date")


def daily_traffic(store_traffic: DataFrame) -> DataFrame:
    """Door count per day, repeated readings included."""
    return (store_traffic.groupBy("traffic_date")
            .agg(F.sum("no_of_traffic").alias("no_of_traffic")))


def traffic_month_indicators(store_traffic: DataFrame) -> DataFrame:
    """Weekly traffic with twelve month indicator columns of the week start."""
    weeks = weekly_traffic(store_traffic).select("week_start_date")
    return month_one_hot(weeks, "week_start_date")


def holiday_weeks(weeks: DataFrame, holidays: DataFrame, week_col: str = "week_start_date") -> DataFrame:
    """Tag each week (a Monday) with 1 when a holiday falls in it, else 0; NULL in years without listed holidays.

    Holidays are reduced to their distinct Mondays first (bounded by the holiday
    list), then left-joined to the weeks.
    """
    tagged = holidays.select(monday("holiday").alias("_week")).distinct().withColumn("_h", F.lit(1))
    listed = holidays.select(F.year("holiday").alias("_year")).distinct()
    return (weeks.join(tagged, weeks[week_col] == tagged["_week"], "left")
            .join(F.broadcast(listed), F.year(weeks[week_col]) == F.col("_year"), "left")
            .withColumn("holiday", F.coalesce("_h", F.when(F.col("_year").isNotNull(), 0)))
            .drop("_week", "_h", "_year"))


def weekly_prices(product_feed: DataFrame, vpn_map: DataFrame, region: str,
                  start: dt.date, end: dt.date) -> DataFrame:
    """Mean non-null feed price per vpn and Monday week for one region and date range.

    All series are priced in one grouped query instead of one query per style.
    Daily feed rows are first reduced to a price sum and count per (style,
    week), combined per task before any shuffle, so the join to the vpn map
    sees one row per style-week however many snapshots a style has; the mean
    per vpn-week is then the summed prices over the summed counts.
    """
    day = parse_ymd("load_date")
    feed = (product_feed
            .where((F.col("region") == region) & F.col("load_date").between(ymd_text(start), ymd_text(end))
                   & day.between(lit_date(start), lit_date(end)))
            .groupBy(F.col("lc_style_code").alias("item"), monday(day).alias("week"))
            .agg(F.sum("price").alias("_s"), F.count("price").alias("_c")))
    return (feed.join(vpn_map, "item")
            .groupBy("vpn", "week").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
            .where(F.col("_c") > 0)
            .select("vpn", "week", (F.col("_s") / F.col("_c")).alias("price")))


def series_regressors(weekly: DataFrame, end: dt.date, prices: DataFrame, traffic: DataFrame,
                      holidays: DataFrame) -> DataFrame:
    """Each (vpn, week, qty) row of the dense weekly series, cut at ``end``, with the week's regressors.

    The series are those of ``spine_dynamic``: each vpn from its first to its
    last sales week, missing weeks 0. Regressors:

    * price: the vpn's mean feed price of the week; a week without one carries
      the latest earlier price of the vpn (NULL before its first price);
    * traffic: door count of the week over all stores (NULL without readings),
      from ``traffic_by_week``;
    * holiday: 1 when a public holiday falls in the week;
    * sales_period and month_1..month_12 from the week's date.

    Prices are gathered per vpn into a week -> price map (one row per vpn,
    at most one entry per priced week) and joined to the per-vpn series
    profile on vpn: both sides are grouped by vpn, so the join moves neither
    again, and the carried price is a lookup inside the row, not a window.
    Weekly traffic has one row per calendar week and the holiday weeks one per
    listed holiday, so both are broadcast: their size is bounded by the
    calendar, not by the sales.
    """
    profile = series_profile(weekly)
    price_maps = prices.groupBy("vpn").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "price"))).alias("_prices"))
    n = dense_length(end)

    def week_row(i):
        week = F.date_add(F.col("first_week"), i * 7)
        priced = F.filter(F.map_keys(F.col("_prices")), lambda k: k <= week)
        return F.struct(week.alias("week"),
                        F.coalesce(F.element_at(F.col("weeks"), week), F.lit(0.0)).alias("qty"),
                        F.element_at(F.col("_prices"), F.array_max(priced)).alias("price"))

    dense = (profile.join(price_maps, "vpn", "left")
             .where(n > 0)
             .select("vpn", F.explode(F.transform(F.sequence(F.lit(0), n - 1), week_row)).alias("r"))
             .select("vpn", "r.week", "r.qty", "r.price"))
    weekly_traffic_ = traffic.select(F.col("week_start_date").alias("week"),
                                     F.col("no_of_traffic").cast("double").alias("traffic"))
    hol = holidays.select(monday("holiday").alias("week")).distinct().withColumn("holiday", F.lit(1))
    rows = (dense.join(F.broadcast(weekly_traffic_), "week", "left")
            .join(F.broadcast(hol), "week", "left")
            .select("vpn", "week", "qty", "price", "traffic", F.coalesce("holiday", F.lit(0)).alias("holiday"),
                    sales_period("week").alias("sales_period")))
    return month_one_hot(rows, "week")

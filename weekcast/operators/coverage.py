"""Stock coverage: average weekly sales and weeks of stock per recently selling vpn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.metrics import safe_ratio
from weekcast.params import week_start

COVERAGE_COLUMNS = ["supplier", "category", "class", "subclass", "vpn", "style", "lc_color",
                    "color_desc", "style_desc", "phase", "currency", "cost", "cost_hkd",
                    "retail_hkd", "weekly_sales", "po_qty", "stock_level", "weeks_coverage"]


def avg_weekly_sales(vpn_sales: DataFrame, as_of: dt.date, days: int = 90, divisor: float = 12.0) -> DataFrame:
    """Quantity of the weeks starting on or after (Monday of as_of) - days, divided by ``divisor``.

    With the default 90 days the window spans 13 week buckets while the divisor
    stays 12, as the business report defines it.
    """
    since = week_start(as_of) - dt.timedelta(days=days)
    return (vpn_sales.where(F.col("order_week") >= F.lit(since))
            .groupBy("vpn").agg((F.sum("qty") / divisor).alias("weekly_sales")))


def one_info_row_per_vpn(info_detail: DataFrame) -> DataFrame:
    """For vpns with several brand rows keep the one with the lowest brand code, NULLs last."""
    cols = [c for c in info_detail.columns if c != "vpn"]
    key = F.struct(F.col("brand_code").isNull().alias("null_last"), F.col("brand_code").alias("code"),
                   F.col("brand_name").isNull().alias("null_name"), F.col("brand_name").alias("name"))
    return (info_detail.groupBy("vpn").agg(F.min_by(F.struct(*cols), key).alias("i"))
            .select("vpn", "i.*"))


def week_coverage(weekly: DataFrame, po: DataFrame, stock: DataFrame, info_detail: DataFrame,
                  latest: DataFrame, per_brand: bool = False) -> DataFrame:
    """One row per vpn of ``weekly`` with purchase, stock, attributes and latest order costs.

    Attributes come from the vpn's lowest brand code; with ``per_brand`` a vpn
    sold under several brands gets one row per brand row of ``info_detail``,
    as a plain join to the attribute table gives.
    """
    info = (info_detail if per_brand else one_info_row_per_vpn(info_detail)).drop("brand_code", "brand_name")
    joined = (weekly.join(po, "vpn", "left").join(stock, "vpn", "left")
              .join(info, "vpn", "left").join(latest, "vpn", "left")
              .withColumn("weeks_coverage", safe_ratio("stock_level", "weekly_sales")))
    return joined.select(*COVERAGE_COLUMNS)

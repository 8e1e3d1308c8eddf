"""Why till lines count in the weekly demand mart, or do not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date, parse_ymd
from weekcast.params import CORE_STORES, HISTORY_DAYS

IN_MART = "in_mart"


def style_reasons(item_master: DataFrame, basic: DataFrame, in_stock: DataFrame, vpn_map: DataFrame) -> DataFrame:
    """One row per style of the item master, with the first reason that keeps its sales out: style, style_reason."""
    styles = item_master.select(F.explode(F.array("item", "item_parent")).alias("style")).where("style IS NOT NULL").distinct()
    for name, members in (("not_basic", basic.select("style")), ("not_in_stock", in_stock.select("style")),
                          ("no_vpn", vpn_map.select(F.col("item").alias("style")))):
        styles = styles.join(members.distinct().withColumn(name, F.lit(False)), "style", "left")
    first = F.coalesce(*(F.when(F.col(name).isNull(), F.lit(name)) for name in ("not_basic", "not_in_stock", "no_vpn")), F.lit(IN_MART))
    return styles.select("style", first.alias("style_reason"))


def with_reasons(sales_detail: DataFrame, styles: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every till line with the first ``reason`` that fits; ``styles`` comes from ``style_reasons``.

    A style's lines may be a large share of all: its one row is broadcast with
    the others if they are few, else the join splits large partitions.
    """
    day = parse_ymd("order_date")
    own = (F.when(day.isNull(), "bad_date")
           .when(~day.between(lit_date(cutoff - dt.timedelta(days=HISTORY_DAYS)), lit_date(cutoff)), "outside_window")
           .when(~F.coalesce(F.col("loc_code").isin(*CORE_STORES), F.lit(False)), "other_store")
           .when(~F.coalesce(F.col("dtl_qty") > 0, F.lit(False)), "return_or_zero"))
    return sales_detail.join(styles, "style", "left").select(
        *(sales_detail[c] for c in sales_detail.columns), F.coalesce(own, "style_reason", F.lit("unknown_style")).alias("reason"))


def reason_totals(lines: DataFrame) -> DataFrame:
    """Per reason: its lines, those beyond the first of each line id, quantity and amount.

    Lines are first summed by line id, so that a reason with most of the lines
    is spread over all tasks.
    """
    by_line = lines.groupBy("reason", "dtl_id").agg(
        F.count("*").alias("n"), F.sum("dtl_qty").alias("qty"), F.sum("amt_hkd").alias("amt"))
    return by_line.groupBy("reason").agg(
        F.sum("n").alias("n_lines"), F.sum(F.col("n") - 1).alias("n_copies"), F.sum("qty").alias("qty"), F.sum("amt").alias("amt"))

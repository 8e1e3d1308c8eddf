"""Purchase orders: latest order line per vpn and received quantities per style."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.metrics import safe_ratio
from weekcast.params import HOME_VAT_REGION


def latest_po(order_line: DataFrame, order_head: DataFrame, partners: DataFrame,
              vpn_map: DataFrame, vat_region: int = HOME_VAT_REGION) -> DataFrame:
    """Latest home-warehouse order line per vpn with supplier, currency and costs.

    Lines join their header, a home-region warehouse, the supplier and the vpn
    map. Per vpn the line with the highest order number wins, ties broken by
    lowest item, location, unit cost and unit retail. The pick is a grouped
    ``min_by`` over a sort key, so it is combined per task before the shuffle
    instead of sorting every line of a vpn. Being a minimum, it is taken per
    item first and then per vpn over those rows: the join to the vpn map sees
    one row per item, however many lines a busy item has.
    """
    warehouses = (partners.where((F.col("partner_type") == "WH") & (F.col("vat_region") == vat_region))
                  .select(F.col("partner_id").alias("location")).distinct())
    suppliers = (partners.where(F.col("partner_type") == "SUPPLIER")
                 .select(F.col("partner_id").alias("supplier"), F.col("partner_name").alias("supplier_name")))
    lines = (order_line
             .join(order_head.select("order_no", "supplier", "currency_code", "exchange_rate"), "order_no")
             .join(warehouses, "location", "left_semi")
             .join(suppliers, "supplier"))
    sort_key = F.struct((-F.col("order_no")).alias("k1"), F.col("item").alias("k2"),
                        F.col("location").alias("k3"), F.col("unit_cost").alias("k4"),
                        F.col("unit_retail").alias("k5"))
    picked = F.struct(
        F.col("supplier_name").alias("supplier"),
        F.col("currency_code").alias("currency"),
        F.col("unit_cost").alias("cost"),
        safe_ratio("unit_cost", "exchange_rate").alias("cost_hkd"),
        F.col("unit_retail").alias("retail_hkd"))
    per_item = (lines.groupBy("item")
                .agg(F.min_by(F.struct(sort_key.alias("k"), picked.alias("v")), sort_key).alias("best"))
                .select("item", "best.k", "best.v"))
    return (per_item.join(vpn_map, "item")
            .groupBy("vpn").agg(F.min_by(F.col("v"), F.col("k")).alias("p"))
            .select("vpn", "p.supplier", "p.currency", "p.cost", "p.cost_hkd", "p.retail_hkd"))


def received_lines(order_line: DataFrame, as_of: dt.date, min_days: int = 90, max_days: int = 180) -> DataFrame:
    """Received order lines whose estimated in-stock date is between as_of - max_days and as_of - min_days."""
    lo = as_of - dt.timedelta(days=max_days)
    hi = as_of - dt.timedelta(days=min_days)
    return (order_line
            .where(F.col("qty_received").isNotNull()
                   & F.col("estimated_instock_date").between(F.lit(lo), F.lit(hi)))
            .select("item", "qty_received"))


def item_match_keys(item_master: DataFrame, per_row: bool) -> DataFrame:
    """(match_item, style) for matching order lines to items by item or parent item.

    An item row is reached by an order line for its own code or for its parent's
    code, and leads to the row's style. This turns the OR condition of the match
    into an equi-join key. With ``per_row`` every matching item row is one hit;
    otherwise each (line item, style) pair is one hit.
    """
    keyed = item_master.select(
        F.explode(F.array_distinct(F.array(F.col("item"), F.col("item_parent")))).alias("match_item"),
        F.coalesce("item_parent", "item").alias("style"))
    keyed = keyed.where(F.col("match_item").isNotNull())
    return keyed if per_row else keyed.distinct()


def style_po(order_line: DataFrame, item_master: DataFrame, basic: DataFrame, as_of: dt.date,
             per_item_row: bool = False) -> DataFrame:
    """Received quantity per basic style from lines landed 90 to 180 days before ``as_of``.

    By default a line counts once per distinct style it reaches; with
    ``per_item_row`` once per matching item row (a parent's line then counts for
    the parent and again for each child).
    """
    keys = item_match_keys(item_master, per_row=per_item_row)
    # Sum per item first: the join then sees one row per item, however many
    # lines a busy item has, and the per-task partial sums run before any shuffle.
    lines = received_lines(order_line, as_of).groupBy("item").agg(F.sum("qty_received").alias("qty_received"))
    return (lines.join(keys, lines["item"] == keys["match_item"])
            .join(basic.select("style"), "style", "left_semi")
            .groupBy("style").agg(F.sum("qty_received").alias("po_qty")))


def vpn_po(style_po_df: DataFrame, vpn_map: DataFrame) -> DataFrame:
    m = vpn_map.select(F.col("item").alias("style"), "vpn")
    return (style_po_df.join(m, "style").groupBy("vpn")
            .agg(F.sum("po_qty").cast("double").alias("po_qty")))

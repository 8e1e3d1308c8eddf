"""What to order and when stock runs out, from stored sales and predictions, stock in hand and open purchase orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date, monday
from weekcast.operators import publish as pb
from weekcast.params import DEFAULT_CUTOFF, HORIZON_WEEKS, as_date
from weekcast.plans.jobs import open_store, stored_prediction
from weekcast.plans.mart import VPN_STOCK_SQL, MartPlan
from weekcast.plans.models import ROUTED_PREDICTION_SQL
from weekcast.plans.outside import DISPLAY_QTY_SQL


def open_orders(order_line: DataFrame, vpn_map: DataFrame) -> DataFrame:
    """Ordered quantities that have not been received, by vpn and expected date: vpn, expected, on_order_qty.

    Every open line counts, at any location and also when it is repeated, but
    once for each vpn of its item, however often the map lists the pair.
    """
    by_item = (order_line.where(F.col("qty_received").isNull())
               .groupBy("item", F.col("estimated_instock_date").alias("expected")).agg(F.sum("qty_ordered").alias("qty")))
    return by_item.join(vpn_map.distinct(), "item").groupBy("vpn", "expected").agg(F.sum("qty").alias("on_order_qty"))


def reorder_proposal(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, predict_dir=None, mart_dir=None) -> DataFrame:
    """Quantity to order per selling vpn.

    The predicted demand over the order lead time (over the whole horizon where
    that is unknown) and the shelf displays, less stock and open orders; never
    negative. A vpn with several business-list lines takes the greatest lead
    time and display quantity. For ``predict_dir`` and ``mart_dir`` see
    ``jobs.stored_prediction``.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "reorder")
    prediction = stored_prediction(spark, data_dir, cutoff, store, predict_dir, mart_dir)[0]
    mart = MartPlan(spark, data_dir, cutoff)
    display = pb.display_qty(mart.tables.business_list).groupBy("vpn").agg(
        F.max("total_display_qty").alias("total_display_qty"), F.max("lead_weeks").alias("lead_weeks"))
    ordered = open_orders(mart.tables.order_line, mart.item_vpn_map).groupBy("vpn").agg(F.sum("on_order_qty").alias("on_order_qty"))
    known = prediction.join(display, "vpn", "left").join(mart.vpn_stock, "vpn", "left").join(ordered, "vpn", "left")
    known = known.fillna(0, ["total_display_qty", "stock_level", "on_order_qty"]).withColumn(
        "demand_qty", F.coalesce(F.col("predicted_qty") / HORIZON_WEEKS * F.col("lead_weeks"), "predicted_qty"))
    needed = F.col("demand_qty") + F.col("total_display_qty") - F.col("stock_level") - F.col("on_order_qty")
    return store.write("order_proposal", known.select(
        "vpn", "predicted_qty", "lead_weeks", "demand_qty", "total_display_qty", "stock_level", "on_order_qty",
        F.greatest(needed, F.lit(0.0)).alias("order_qty")), keys=["vpn"])


def stock_projection(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, predict_dir=None, mart_dir=None) -> DataFrame:
    """Stock and shortage of each selling vpn at the end of every week of the horizon.

    Demand is the predicted quantity in equal weekly parts. Open orders arrive
    in the week of their expected date, overdue ones in the first; orders without
    a date never do. What can't be sold for want of stock is not made up later.
    For ``predict_dir`` and ``mart_dir`` see ``jobs.stored_prediction``.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "projection")
    prediction = stored_prediction(spark, data_dir, cutoff, store, predict_dir, mart_dir)[0]
    mart = MartPlan(spark, data_dir, cutoff)
    first = cutoff + dt.timedelta(days=7 - cutoff.weekday())
    arriving = (open_orders(mart.tables.order_line, mart.item_vpn_map).where(F.col("expected") < lit_date(first + dt.timedelta(weeks=HORIZON_WEEKS)))
                .groupBy("vpn", F.greatest(monday("expected"), lit_date(first)).alias("week")).agg(F.sum("on_order_qty").alias("qty"))
                .groupBy("vpn").agg(F.map_from_entries(F.collect_list(F.struct("week", "qty"))).alias("arriving")))
    known = (prediction.withColumn("demand_qty", F.col("predicted_qty") / HORIZON_WEEKS)
             .join(mart.vpn_stock, "vpn", "left").join(arriving, "vpn", "left"))
    none = "array<struct<week:date,demand_qty:double,arriving_qty:double,stock_qty:double,short_qty:double>>"

    def next_week(weeks, i):
        """The weeks so far and one more, which starts with the stock of the last."""
        week = F.date_add(lit_date(first), i * 7)
        arrives = F.coalesce(F.element_at("arriving", week), F.lit(0.0))
        before = F.when(i == 0, F.coalesce("stock_level", F.lit(0.0))).otherwise(F.get(weeks, i - 1)["stock_qty"])
        rest = before + arrives - F.col("demand_qty")
        return F.array_append(weeks, F.struct(
            week.alias("week"), F.col("demand_qty"), arrives.alias("arriving_qty"), F.greatest(rest, F.lit(0.0)).alias("stock_qty"),
            F.greatest(-rest, F.lit(0.0)).alias("short_qty"))).cast(none)
    weeks = F.aggregate(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1)), F.array().cast(none), next_week)
    return store.write("stock_projection", known.select("vpn", F.inline(weeks)), keys=["vpn", "week"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OPEN_ORDERS_SQL = """
SELECT v.vpn, l.estimated_instock_date AS expected, l.qty_ordered AS qty FROM order_line l
JOIN (SELECT DISTINCT item, vpn FROM item_supplier WHERE vpn IS NOT NULL AND vpn <> '') v ON l.item = v.item
WHERE l.qty_received IS NULL"""

REORDER_PROPOSAL_SQL = f"""
WITH routed AS ({ROUTED_PREDICTION_SQL}),
display AS (SELECT vpn, max(total_display_qty) AS total_display_qty, max(lead_weeks) AS lead_weeks FROM ({DISPLAY_QTY_SQL}) GROUP BY 1),
stock AS ({VPN_STOCK_SQL}),
ordered AS (SELECT vpn, sum(qty) AS qty FROM ({_OPEN_ORDERS_SQL}) GROUP BY 1),
demand AS (
  SELECT r.vpn, r.predicted_qty, d.lead_weeks, coalesce(r.predicted_qty / 12 * d.lead_weeks, r.predicted_qty) AS demand_qty,
         coalesce(d.total_display_qty, 0) AS total_display_qty, coalesce(s.stock_level, 0) AS stock_level, coalesce(o.qty, 0) AS on_order_qty
  FROM routed r LEFT JOIN display d ON r.vpn = d.vpn LEFT JOIN stock s ON r.vpn = s.vpn LEFT JOIN ordered o ON r.vpn = o.vpn)
SELECT *, greatest(0, demand_qty + total_display_qty - stock_level - on_order_qty) AS order_qty FROM demand"""

_FIRST_WEEK_SQL = f"DATE '{(DEFAULT_CUTOFF + dt.timedelta(days=7 - DEFAULT_CUTOFF.weekday())).isoformat()}'"

# Without carried shortage, stock after week n is the sum of all changes less the lowest sum so far, where that is below 0.
STOCK_PROJECTION_SQL = f"""
WITH routed AS ({ROUTED_PREDICTION_SQL}),
stock AS ({VPN_STOCK_SQL}),
weeks AS (SELECT i, CAST({_FIRST_WEEK_SQL} + 7 * i AS DATE) AS week FROM (SELECT CAST(unnest(range(0, 12)) AS INTEGER) AS i)),
arriving AS (SELECT vpn, greatest(0, date_diff('day', {_FIRST_WEEK_SQL}, expected) // 7) AS i, sum(qty) AS qty
             FROM ({_OPEN_ORDERS_SQL}) WHERE expected IS NOT NULL GROUP BY 1, 2),
changes AS (
  SELECT r.vpn, w.i, w.week, r.predicted_qty / 12 AS demand_qty, coalesce(a.qty, 0) AS arriving_qty,
         coalesce(s.stock_level, 0) AS start_qty
  FROM routed r CROSS JOIN weeks w LEFT JOIN arriving a ON a.vpn = r.vpn AND a.i = w.i LEFT JOIN stock s ON s.vpn = r.vpn),
sums AS (SELECT *, start_qty + sum(arriving_qty - demand_qty) OVER (PARTITION BY vpn ORDER BY i) AS total FROM changes),
lows AS (SELECT *, least(0, min(total) OVER (PARTITION BY vpn ORDER BY i)) AS low FROM sums)
SELECT vpn, week, demand_qty, arriving_qty, total - low AS stock_qty,
       coalesce(lag(low) OVER (PARTITION BY vpn ORDER BY i), 0) - low AS short_qty
FROM lows"""

"""The mart kept up to date load by load, and the till lines that it leaves out."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date
from weekcast.operators import mart as m
from weekcast.operators import reconcile as rc
from weekcast.params import DEFAULT_CUTOFF, as_date
from weekcast.plans.jobs import open_store
from weekcast.plans.mart import MART_CTES_SQL, SALES_WINDOW_SQL, MartPlan
from weekcast.session import run_dir, temporary_folders
from weekcast.sources.parts import PartedTable

#: Times (UTC) at which a new load of till lines begins.
LOADS = ("2025-04-01", "2025-05-01", "2025-06-01")


def mart_reconciliation(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None) -> DataFrame:
    """Account for every till line: counted in the mart, or left out and why.

    Writes the lines that are left out with their reason (``left_out_lines``,
    one folder for each reason) and returns the totals of every reason.
    """
    store = open_store(spark, out_dir, "reconciliation")
    mart = MartPlan(spark, data_dir, cutoff)
    styles = store.write("style_reasons", rc.style_reasons(
        mart.tables.item_master, mart.basic_style_keys, mart.in_stock_latest, mart.item_vpn_map), keys=["style"])
    lines = rc.with_reasons(mart.tables.sales_detail, styles, mart.cutoff)
    store.write("left_out_lines", lines.where(F.col("reason") != rc.IN_MART), partition_by=["reason"])
    return store.write("reconciliation", rc.reason_totals(lines), keys=["reason"])


def refresh_mart(sales: PartedTable, mart: MartPlan, lines: DataFrame, loads: Iterable[int], keep: int) -> None:
    """Add newly loaded till lines to the stored weekly sales, one version for each load; only weeks that it counts in are rewritten.

    The column ``load`` of ``lines`` tells each line's load. One pass over the
    lines and the other tables sums all loads. Sums over disjoint lines add up,
    so a load's totals and the stored totals of their weeks make its version. A
    change of the item master or of the stock concerns all weeks and needs a new build.
    """
    counted = m.basic_style_weekly_sales(m.style_weekly_sales(lines, mart.cutoff, by=["load"]), mart.basic_style_keys, mart.in_stock_latest)
    store = open_store(mart.spark, None, "load")
    new = store.write("new_sales", m.vpn_weekly_sales(counted, mart.item_vpn_map, by=["load"]))
    touched = new.select("load", "order_week").distinct().collect()  # for each load, at most the weeks of a year
    for load in loads:
        added = new.where(F.col("load") == load).drop("load")
        old = sales.read(parts=[row["order_week"] for row in touched if row["load"] == load])
        both = added if old is None else added.unionByName(old)
        sales.write(both.groupBy("vpn", "order_week").agg(F.sum("qty").alias("qty"), F.sum("amt").alias("amt")), keys=["vpn", "order_week"])
        sales.keep_latest(keep)


def mart_refresh(spark, data_dir, cutoff=DEFAULT_CUTOFF, loads: Sequence[str] = LOADS, keep: int = 2, mart_dir=None) -> DataFrame:
    """Bring the stored mart up to date, one version for each load of till lines, and keep the latest versions.

    Lines belong to loads by the time they came in: before the first of
    ``loads``, from each up to the next, and from the last on. Loads that the
    mart in ``mart_dir`` has already are passed over. Returns, for each week of
    each kept version, its vpns, quantity and whether the load rewrote it.
    """
    mart = MartPlan(spark, data_dir, as_date(cutoff))
    sales = PartedTable(spark, mart_dir or run_dir(spark, "mart"), "order_week")
    came = F.coalesce("ingested_at", F.to_timestamp(F.lit("1970-01-01T00:00:00Z")))  # unknown: the first load
    bounds = [F.to_timestamp(F.lit(f"{day}T00:00:00Z")) for day in loads]
    missing = range(sales.version, len(bounds) + 1)
    if missing:
        since = came >= bounds[missing[0] - 1] if missing[0] else F.lit(True)
        load = sum(((came >= bound).cast("int") for bound in bounds), F.lit(0))
        with temporary_folders(spark):
            refresh_mart(sales, mart, mart.tables.sales_detail.where(since).withColumn("load", load), missing, keep)
    kept = []
    for version in sorted(sales.parts)[-keep:]:
        rewritten = [lit_date(week) for week in sales.rewritten(version)]
        rows = sales.read(version)
        if rows is not None:
            kept.append(rows.groupBy("order_week").agg(F.count("*").alias("n_vpns"), F.sum("qty").alias("qty")).select(
                F.lit(version).alias("version"), "order_week", "n_vpns", "qty", F.col("order_week").isin(rewritten).cast("int").alias("rewritten")))
    return reduce(DataFrame.unionByName, kept, spark.createDataFrame([], "version int, order_week date, n_vpns long, qty double, rewritten int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MART_RECONCILIATION_SQL = f"""
WITH {MART_CTES_SQL},
dated AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{{8}}') THEN CAST(try_strptime(order_date, '%Y%m%d') AS DATE) END AS d
  FROM sales_detail),
reasons AS (
  SELECT *, CASE
    WHEN d IS NULL THEN 'bad_date'
    WHEN NOT {SALES_WINDOW_SQL.replace("d BETWEEN", "(d BETWEEN")}) THEN 'outside_window'
    WHEN loc_code NOT IN ('148', '168', '188', '210', '228') THEN 'other_store'
    WHEN dtl_qty <= 0 THEN 'return_or_zero'
    WHEN NOT EXISTS (SELECT 1 FROM item_master m WHERE m.item = style)
         AND NOT EXISTS (SELECT 1 FROM item_master m WHERE m.item_parent = style) THEN 'unknown_style'
    WHEN NOT EXISTS (SELECT 1 FROM basic_styles b WHERE b.style = dated.style) THEN 'not_basic'
    WHEN NOT EXISTS (SELECT 1 FROM in_stock_latest i WHERE i.style = dated.style) THEN 'not_in_stock'
    WHEN NOT EXISTS (SELECT 1 FROM item_vpn_map v WHERE v.item = dated.style) THEN 'no_vpn'
    ELSE 'in_mart' END AS reason
  FROM dated)
SELECT reason, count(*) AS n_lines, count(*) - count(DISTINCT dtl_id) AS n_copies, sum(dtl_qty) AS qty, sum(amt_hkd) AS amt
FROM reasons GROUP BY 1"""

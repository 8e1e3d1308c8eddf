"""Queries of the weekly demand mart over a folder of input tables.

Each query function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame. ``MartPlan`` wires the operators together once per
(data folder, cutoff, as-of date), so a job that needs several mart outputs
plans the shared pieces once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import coverage as cov
from weekcast.operators import mart as m
from weekcast.operators import purchase as po
from weekcast.params import DEFAULT_CUTOFF, as_date, shift_months
from weekcast.sources.tables import Tables


class MartPlan:
    """All mart DataFrames for one input folder and cutoff (lazy, planned once)."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, as_of=None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.cutoff = as_date(cutoff)
        self.as_of = as_date(as_of) if as_of is not None else self.cutoff

    @cached_property
    def basic_styles(self) -> DataFrame:
        t = self.tables
        return m.basic_styles(t.item_master, t.item_flag, t.merch_codes)

    @cached_property
    def basic_style_keys(self) -> DataFrame:
        t = self.tables
        return m.basic_style_keys(m.basic_items(t.item_master, t.item_flag, t.merch_codes))

    @cached_property
    def item_vpn_map(self) -> DataFrame:
        return m.item_vpn_map(self.tables.item_supplier)

    @cached_property
    def in_stock_latest(self) -> DataFrame:
        return m.in_stock_latest(self.tables.product_feed)

    @cached_property
    def in_stock_recent_full(self) -> DataFrame:
        return m.in_stock_recent_full(self.tables.product_feed, self.as_of)

    @cached_property
    def style_weekly_sales(self) -> DataFrame:
        return m.style_weekly_sales(self.tables.sales_detail, self.cutoff)

    @cached_property
    def basic_style_weekly_sales(self) -> DataFrame:
        return m.basic_style_weekly_sales(self.style_weekly_sales, self.basic_style_keys, self.in_stock_latest)

    @cached_property
    def basic_style_sales_fanout(self) -> DataFrame:
        return m.basic_style_sales_fanout(self.style_weekly_sales, self.basic_styles, self.in_stock_latest)

    @cached_property
    def basic_style_stock(self) -> DataFrame:
        return m.basic_style_stock(self.in_stock_latest, self.basic_style_keys)

    @cached_property
    def vpn_weekly_sales(self) -> DataFrame:
        return m.vpn_weekly_sales(self.basic_style_weekly_sales, self.item_vpn_map)

    @cached_property
    def vpn_stock(self) -> DataFrame:
        return m.vpn_stock(self.basic_style_stock, self.item_vpn_map)

    @cached_property
    def vpn_style_map(self) -> DataFrame:
        return m.vpn_style_map(self.basic_style_weekly_sales, self.item_vpn_map)

    @cached_property
    def vpn_info(self) -> DataFrame:
        t = self.tables
        return m.vpn_info(self.item_vpn_map, t.item_master, t.item_seasons, t.merch_codes)

    @cached_property
    def vpn_info_detail(self) -> DataFrame:
        return m.vpn_info_detail(self.vpn_info, self.tables.merch_codes)

    @cached_property
    def latest_po(self) -> DataFrame:
        t = self.tables
        return po.latest_po(t.order_line, t.order_head, t.partners, self.item_vpn_map)

    def style_po(self, per_item_row: bool = False) -> DataFrame:
        t = self.tables
        return po.style_po(t.order_line, t.item_master, self.basic_style_keys, self.as_of, per_item_row)

    @cached_property
    def vpn_po(self) -> DataFrame:
        return po.vpn_po(self.style_po(), self.item_vpn_map)

    @cached_property
    def avg_weekly_sales(self) -> DataFrame:
        return cov.avg_weekly_sales(self.vpn_weekly_sales, self.as_of)

    @cached_property
    def week_coverage(self) -> DataFrame:
        return cov.week_coverage(self.avg_weekly_sales, self.vpn_po, self.vpn_stock,
                                 self.vpn_info_detail, self.latest_po)


# ---------------------------------------------------------------- queries

def basic_styles(spark, data_dir):
    """Basic lifestyle styles with brand, department, class and description."""
    return MartPlan(spark, data_dir).basic_styles


def item_vpn_map(spark, data_dir):
    """Items mapped to vendor product numbers, missing and empty numbers dropped."""
    return MartPlan(spark, data_dir).item_vpn_map


def in_stock_latest(spark, data_dir):
    """Home-region styles in stock on the latest feed snapshot."""
    return MartPlan(spark, data_dir).in_stock_latest


def in_stock_recent_full(spark, data_dir, as_of=DEFAULT_CUTOFF):
    """Styles in stock in the past month, full-joined with latest stock (missing = 0)."""
    return MartPlan(spark, data_dir, as_of=as_of).in_stock_recent_full


def style_weekly_sales(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Weekly quantity and amount per style over the trailing year in the core stores."""
    return MartPlan(spark, data_dir, cutoff).style_weekly_sales


def basic_style_weekly_sales(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Weekly sales of basic styles that are in stock now."""
    return MartPlan(spark, data_dir, cutoff).basic_style_weekly_sales


def basic_style_sales_fanout(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Weekly style sales repeated per matching basic row and stock row (inner-join counting)."""
    return MartPlan(spark, data_dir, cutoff).basic_style_sales_fanout


def basic_style_stock(spark, data_dir):
    """Latest home-region stock rows of basic styles."""
    return MartPlan(spark, data_dir).basic_style_stock


def vpn_weekly_sales(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Weekly sales per vendor product number of basic in-stock styles."""
    return MartPlan(spark, data_dir, cutoff).vpn_weekly_sales


def vpn_stock(spark, data_dir):
    """Latest home-region stock per vendor product number of basic styles."""
    return MartPlan(spark, data_dir).vpn_stock


def vpn_style_map(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Distinct (vpn, style) pairs among selling basic in-stock styles."""
    return MartPlan(spark, data_dir, cutoff).vpn_style_map


def vpn_main_style(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """The one style that stands for each vpn, the lowest of its styles by character code."""
    return MartPlan(spark, data_dir, cutoff).vpn_style_map.groupBy("vpn").agg(F.min("style").alias("style"))


def vpn_info(spark, data_dir):
    """Attributes per (vpn, brand) from the item master and lookups."""
    return MartPlan(spark, data_dir).vpn_info


def vpn_info_detail(spark, data_dir):
    """vpn attributes with department, class and subclass labels."""
    return MartPlan(spark, data_dir).vpn_info_detail


def latest_po(spark, data_dir):
    """Latest home-warehouse purchase order line per vpn with supplier, currency and costs."""
    return MartPlan(spark, data_dir).latest_po


def style_po(spark, data_dir, as_of=DEFAULT_CUTOFF):
    """Received purchase quantity per basic style, lines landed 90 to 180 days ago."""
    return MartPlan(spark, data_dir, as_of=as_of).style_po()


def style_po_fanout(spark, data_dir, as_of=DEFAULT_CUTOFF):
    """As style_po, counting one hit per matching item row."""
    return MartPlan(spark, data_dir, as_of=as_of).style_po(per_item_row=True)


def vpn_po(spark, data_dir, as_of=DEFAULT_CUTOFF):
    """Received purchase quantity per vpn of basic styles."""
    return MartPlan(spark, data_dir, as_of=as_of).vpn_po


def brand_vpn_count(spark, data_dir):
    """Distinct vpns per brand and category (department)."""
    return m.brand_vpn_count(MartPlan(spark, data_dir).vpn_info)


def approx_brand_vpn_count(spark, data_dir):
    """Approximate distinct vpns per brand and category (HyperLogLog++, 2% standard error)."""
    return m.brand_vpn_count(MartPlan(spark, data_dir).vpn_info, approximate=True)


def avg_weekly_sales(spark, data_dir, cutoff=DEFAULT_CUTOFF, as_of=None):
    """Average weekly quantity per vpn over the last 90 days (sum / 12)."""
    return MartPlan(spark, data_dir, cutoff, as_of).avg_weekly_sales


def week_coverage(spark, data_dir, cutoff=DEFAULT_CUTOFF, as_of=None):
    """Stock coverage report per recently selling vpn."""
    return MartPlan(spark, data_dir, cutoff, as_of).week_coverage


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations of the same results over the input tables registered
# as views under their names, at the default cutoff; tests compare them with the
# Spark queries.

_C = DEFAULT_CUTOFF
_C_SQL = f"DATE '{_C.isoformat()}'"
_START_SQL = f"DATE '{(_C - dt.timedelta(days=365)).isoformat()}'"
_PO_LO = f"DATE '{(_C - dt.timedelta(days=180)).isoformat()}'"
_PO_HI = f"DATE '{(_C - dt.timedelta(days=90)).isoformat()}'"
_RECENT = f"DATE '{(_C - dt.timedelta(days=_C.weekday()) - dt.timedelta(days=90)).isoformat()}'"

# The trailing year of sales days that the mart counts.
SALES_WINDOW_SQL = f"d BETWEEN {_START_SQL} AND {_C_SQL}"

MART_CTES_SQL = f"""
brand AS (SELECT DISTINCT code AS brand_code, name AS brand_name FROM merch_codes WHERE code_type = 'BRAND'),
basic_items AS (
  SELECT * FROM item_master
  WHERE item IN (SELECT item FROM item_flag WHERE uda_id = 221 AND uda_value = 3)
    AND CAST(CAST(floor(dept / 100) * 100 AS INTEGER) AS VARCHAR) IN
        (SELECT code FROM merch_codes WHERE code_type = 'GROUP' AND name = 'Lifestyle')),
basic_styles AS (
  SELECT coalesce(i.item_parent, i.item) AS style, i.brand_name AS brand_code, b.brand_name,
         i.dept, i.class, arg_min(i.desc_up, i.item) AS item_desc
  FROM basic_items i LEFT JOIN brand b ON i.brand_name = b.brand_code
  GROUP BY 1, 2, 3, 4, 5),
item_vpn_map AS (SELECT item, vpn FROM item_supplier WHERE vpn IS NOT NULL AND vpn <> ''),
in_stock_latest AS (
  SELECT lc_style_code AS style, stock_level FROM product_feed
  WHERE load_date = (SELECT max(load_date) FROM product_feed) AND region = 'hk' AND stock_level >= 1),
sales_lines AS (
  SELECT style, CAST(try_strptime(order_date, '%Y%m%d') AS DATE) AS d, dtl_qty, amt_hkd
  FROM sales_detail
  WHERE regexp_full_match(order_date, '[0-9]{{8}}')
    AND loc_code IN ('148', '168', '188', '210', '228') AND dtl_qty > 0),
style_weekly_sales AS (
  SELECT style, CAST(date_trunc('week', d) AS DATE) AS order_week, sum(dtl_qty) AS qty, sum(amt_hkd) AS amt
  FROM sales_lines WHERE {SALES_WINDOW_SQL} GROUP BY 1, 2),
basic_style_weekly_sales AS (
  SELECT * FROM style_weekly_sales
  WHERE style IN (SELECT style FROM basic_styles) AND style IN (SELECT style FROM in_stock_latest)),
basic_style_stock AS (SELECT * FROM in_stock_latest WHERE style IN (SELECT style FROM basic_styles)),
vpn_weekly_sales AS (
  SELECT mp.vpn, s.order_week, sum(s.qty) AS qty, sum(s.amt) AS amt
  FROM basic_style_weekly_sales s JOIN item_vpn_map mp ON s.style = mp.item GROUP BY 1, 2),
vpn_stock AS (
  SELECT mp.vpn, CAST(sum(s.stock_level) AS DOUBLE) AS stock_level
  FROM basic_style_stock s JOIN item_vpn_map mp ON s.style = mp.item GROUP BY 1),
colours AS (SELECT code AS lc_color, min(name) AS color_desc FROM merch_codes
            WHERE code_type = 'DIFF' AND kind = 'COLOUR' GROUP BY 1),
phases AS (SELECT code, parent_code, min(name) AS name FROM merch_codes WHERE code_type = 'PHASE' GROUP BY 1, 2),
first_season AS (
  SELECT item, season_id, phase_id FROM (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY season_id, phase_id) AS rn FROM item_seasons)
  WHERE rn = 1),
phase_names AS (
  SELECT f.item, p.name AS phase FROM first_season f JOIN phases p
    ON CAST(f.phase_id AS VARCHAR) = p.code AND CAST(f.season_id AS VARCHAR) = p.parent_code),
master AS (
  SELECT m.*, c.lc_color, c.color_desc, pn.phase FROM item_master m
  LEFT JOIN colours c ON m.diff_1 = c.lc_color LEFT JOIN phase_names pn ON m.item = pn.item),
vpn_info_raw AS (
  SELECT v.vpn, mm.brand_name AS brand_code, b.brand_name,
         arg_min({{'style': coalesce(mm.item_parent, mm.item), 'item_desc': mm.desc_up, 'category': mm.dept,
                   'class': mm.class, 'subclass': mm.subclass, 'lc_color': mm.lc_color,
                   'color_desc': mm.color_desc, 'phase': mm.phase}}, v.item) AS a
  FROM item_vpn_map v LEFT JOIN master mm ON v.item = mm.item
  LEFT JOIN brand b ON mm.brand_name = b.brand_code
  GROUP BY 1, 2, 3),
vpn_info AS (
  SELECT vpn, brand_code, brand_name, a.style AS style, a.item_desc AS item_desc, a.category AS category,
         a.class AS class, a.subclass AS subclass, a.lc_color AS lc_color, a.color_desc AS color_desc,
         a.phase AS phase FROM vpn_info_raw),
dept_names AS (SELECT code, min(name) AS name FROM merch_codes WHERE code_type = 'DEPT' GROUP BY 1),
class_names AS (SELECT code, parent_code, min(name) AS name FROM merch_codes WHERE code_type = 'CLASS' GROUP BY 1, 2),
sub_names AS (SELECT code, parent_code, grand_code, min(name) AS name FROM merch_codes
              WHERE code_type = 'SUBCLASS' GROUP BY 1, 2, 3),
vpn_info_detail AS (
  SELECT v.vpn, v.brand_code, v.brand_name,
         CAST(v.category AS VARCHAR) || '- ' || d.name AS category,
         v.class || '- ' || c.name AS class,
         v.subclass || '- ' || s.name AS subclass,
         v.style, v.item_desc AS style_desc, v.lc_color, v.color_desc, v.phase
  FROM vpn_info v
  LEFT JOIN dept_names d ON CAST(v.category AS VARCHAR) = d.code
  LEFT JOIN class_names c ON v.class = c.code AND CAST(v.category AS VARCHAR) = c.parent_code
  LEFT JOIN sub_names s ON v.subclass = s.code AND v.class = s.parent_code
                        AND CAST(v.category AS VARCHAR) = s.grand_code),
latest_po AS (
  SELECT vpn, supplier, currency, cost, cost_hkd, retail_hkd FROM (
    SELECT mp.vpn, s.partner_name AS supplier, h.currency_code AS currency, l.unit_cost AS cost,
           l.unit_cost / nullif(h.exchange_rate, 0) AS cost_hkd, l.unit_retail AS retail_hkd,
           row_number() OVER (PARTITION BY mp.vpn
                              ORDER BY l.order_no DESC, l.item, l.location, l.unit_cost, l.unit_retail) AS rn
    FROM order_line l JOIN order_head h ON l.order_no = h.order_no
    JOIN (SELECT DISTINCT partner_id FROM partners WHERE partner_type = 'WH' AND vat_region = 10) w
      ON l.location = w.partner_id
    JOIN partners s ON s.partner_type = 'SUPPLIER' AND s.partner_id = h.supplier
    JOIN item_vpn_map mp ON l.item = mp.item)
  WHERE rn = 1),
po_lines AS (
  SELECT row_number() OVER () AS lid, item, qty_received FROM order_line
  WHERE qty_received IS NOT NULL AND estimated_instock_date BETWEEN {_PO_LO} AND {_PO_HI}),
po_hits_per_row AS (
  SELECT l.lid, l.qty_received, coalesce(m.item_parent, m.item) AS style
  FROM po_lines l JOIN item_master m ON l.item = m.item OR l.item = m.item_parent),
po_hits AS (SELECT DISTINCT lid, qty_received, style FROM po_hits_per_row),
style_po AS (
  SELECT style, sum(qty_received) AS po_qty FROM po_hits
  WHERE style IN (SELECT style FROM basic_styles) GROUP BY 1),
style_po_fanout AS (
  SELECT style, sum(qty_received) AS po_qty FROM po_hits_per_row
  WHERE style IN (SELECT style FROM basic_styles) GROUP BY 1),
vpn_po AS (
  SELECT mp.vpn, CAST(sum(p.po_qty) AS DOUBLE) AS po_qty
  FROM style_po p JOIN item_vpn_map mp ON p.style = mp.item GROUP BY 1),
avg_weekly_sales AS (
  SELECT vpn, sum(qty) / 12 AS weekly_sales FROM vpn_weekly_sales WHERE order_week >= {_RECENT} GROUP BY 1),
info_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vpn ORDER BY brand_code NULLS LAST, brand_name NULLS LAST) AS rn
    FROM vpn_info_detail) WHERE rn = 1),
week_coverage AS (
  SELECT lp.supplier, i.category, i.class, i.subclass, a.vpn, i.style, i.lc_color, i.color_desc,
         i.style_desc, i.phase, lp.currency, lp.cost, lp.cost_hkd, lp.retail_hkd, a.weekly_sales,
         p.po_qty, s.stock_level, s.stock_level / nullif(a.weekly_sales, 0) AS weeks_coverage
  FROM avg_weekly_sales a LEFT JOIN vpn_po p ON a.vpn = p.vpn LEFT JOIN vpn_stock s ON a.vpn = s.vpn
  LEFT JOIN info_one i ON a.vpn = i.vpn LEFT JOIN latest_po lp ON a.vpn = lp.vpn)
"""


def _from_mart(select: str) -> str:
    return f"WITH {MART_CTES_SQL}\n{select}"


BASIC_STYLES_SQL = _from_mart("SELECT * FROM basic_styles")
ITEM_VPN_MAP_SQL = _from_mart("SELECT * FROM item_vpn_map")
IN_STOCK_LATEST_SQL = _from_mart("SELECT * FROM in_stock_latest")
IN_STOCK_RECENT_FULL_SQL = f"""
WITH recent AS (
  SELECT DISTINCT lc_style_code AS style FROM product_feed
  WHERE region = 'hk' AND stock_level >= 1 AND regexp_full_match(load_date, '[0-9]{{8}}')
    AND CAST(try_strptime(load_date, '%Y%m%d') AS DATE) >= DATE '{shift_months(_C, -1).isoformat()}'),
latest AS (
  SELECT lc_style_code AS style, stock_level FROM product_feed
  WHERE load_date = (SELECT max(load_date) FROM product_feed) AND region = 'hk' AND stock_level >= 1)
SELECT coalesce(r.style, l.style) AS style, coalesce(l.stock_level, 0) AS stock_level
FROM recent r FULL OUTER JOIN latest l ON r.style = l.style
"""
STYLE_WEEKLY_SALES_SQL = _from_mart("SELECT * FROM style_weekly_sales")
BASIC_STYLE_WEEKLY_SALES_SQL = _from_mart("SELECT * FROM basic_style_weekly_sales")
BASIC_STYLE_SALES_FANOUT_SQL = _from_mart("""
SELECT s.style, s.order_week, s.qty, s.amt FROM style_weekly_sales s
JOIN basic_styles b ON s.style = b.style JOIN in_stock_latest i ON s.style = i.style""")
BASIC_STYLE_STOCK_SQL = _from_mart("SELECT style, stock_level FROM basic_style_stock")
VPN_WEEKLY_SALES_SQL = _from_mart("SELECT * FROM vpn_weekly_sales")
VPN_STOCK_SQL = _from_mart("SELECT * FROM vpn_stock")
VPN_STYLE_MAP_SQL = _from_mart("""
SELECT DISTINCT mp.vpn, s.style FROM basic_style_weekly_sales s JOIN item_vpn_map mp ON s.style = mp.item""")
VPN_MAIN_STYLE_SQL = f"SELECT vpn, min(style) AS style FROM ({VPN_STYLE_MAP_SQL}) GROUP BY 1"
VPN_INFO_SQL = _from_mart("SELECT * FROM vpn_info")
VPN_INFO_DETAIL_SQL = _from_mart("SELECT * FROM vpn_info_detail")
LATEST_PO_SQL = _from_mart("SELECT * FROM latest_po")
STYLE_PO_SQL = _from_mart("SELECT * FROM style_po")
STYLE_PO_FANOUT_SQL = _from_mart("SELECT * FROM style_po_fanout")
VPN_PO_SQL = _from_mart("SELECT * FROM vpn_po")
BRAND_VPN_COUNT_SQL = _from_mart("""
SELECT brand_code, brand_name, category, count(DISTINCT vpn) AS vpn_count FROM vpn_info GROUP BY 1, 2, 3""")
AVG_WEEKLY_SALES_SQL = _from_mart("SELECT * FROM avg_weekly_sales")
WEEK_COVERAGE_SQL = _from_mart("SELECT * FROM week_coverage")

BRAND_REVIEW_LIST_SQL = _from_mart("""
SELECT brand_code, brand_name, category, count(DISTINCT vpn) AS vpn_count FROM vpn_info_detail
WHERE vpn IN (SELECT vpn FROM vpn_weekly_sales) GROUP BY 1, 2, 3""")

STYLE_WEEKLY_SALES_WITH_LINES_SQL = _from_mart(f"""
SELECT style, CAST(date_trunc('week', d) AS DATE) AS order_week, sum(dtl_qty) AS qty, sum(amt_hkd) AS amt,
       count(*) AS n_lines
FROM sales_lines WHERE d BETWEEN {_START_SQL} AND {_C_SQL} GROUP BY 1, 2""")

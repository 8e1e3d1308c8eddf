"""Weekly demand mart: basic styles, stock, weekly sales and vpn attributes.

Every function maps DataFrames to a DataFrame and leaves physical planning to
Catalyst. Joins that only test membership are semi joins, so a style that
matches several lookup rows is counted once; lookups are de-duplicated before
they are joined. Small fixed lookups (merch codes) are left to Spark's
size-checked broadcast planning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date, monday, parse_ymd, ymd_text
from weekcast.params import (BASIC_ATTRIBUTE, CORE_STORES, HISTORY_DAYS, HOME_REGION,
                             LIFESTYLE_GROUP, shift_months)


# ---------------------------------------------------------------- lookups

def codes(merch_codes: DataFrame, code_type: str) -> DataFrame:
    """Rows of one code type.

    Repeats are left to the caller, which groups, semi-joins or de-duplicates
    after picking its columns, so the scan reads only those columns.
    """
    return merch_codes.where(F.col("code_type") == code_type).drop("code_type")


def brand_names(merch_codes: DataFrame) -> DataFrame:
    """(brand_code, brand_name): one row per distinct name of a brand code."""
    return codes(merch_codes, "BRAND").select(F.col("code").alias("brand_code"),
                                              F.col("name").alias("brand_name")).distinct()


def one_name_per_key(lookup: DataFrame, keys: list[str], name_col: str = "name") -> DataFrame:
    """Collapse a lookup to one name per key (the smallest non-null name)."""
    return lookup.groupBy(*keys).agg(F.min(name_col).alias(name_col))


# ---------------------------------------------------------------- styles

def basic_items(item_master: DataFrame, item_flag: DataFrame, merch_codes: DataFrame,
                group_name: str = LIFESTYLE_GROUP, attribute=BASIC_ATTRIBUTE) -> DataFrame:
    """Items that carry the basic attribute and whose department is in the named group.

    The department is in scope when its bucket floor(dept/100)*100 is the code
    of a GROUP lookup with the given name. Repeated flag or lookup rows do not
    repeat items (semi joins).
    """
    uda_id, uda_value = attribute
    flagged = item_flag.where((F.col("uda_id") == uda_id) & (F.col("uda_value") == uda_value)).select("item")
    groups = codes(merch_codes, "GROUP").where(F.col("name") == group_name).select("code")
    bucket = (F.floor(F.col("dept") / 100) * 100).cast("int").cast("string")
    return (item_master
            .join(flagged, "item", "left_semi")
            .join(groups, bucket == groups["code"], "left_semi"))


def basic_style_keys(items: DataFrame) -> DataFrame:
    """Distinct styles of basic items: all a membership test needs."""
    return items.select(F.coalesce("item_parent", "item").alias("style")).distinct()


def basic_styles(item_master: DataFrame, item_flag: DataFrame, merch_codes: DataFrame,
                 group_name: str = LIFESTYLE_GROUP, attribute=BASIC_ATTRIBUTE) -> DataFrame:
    """Basic items of in-scope departments, grouped to styles.

    style = parent item, or the item itself. One row per (style, brand code,
    brand name, dept, class); a brand code with two names gives a row per name.
    item_desc comes from the lowest item code of the group.
    """
    items = basic_items(item_master, item_flag, merch_codes, group_name, attribute)
    brands = brand_names(merch_codes).withColumnRenamed("brand_name", "brand_label")
    joined = items.join(brands, items["brand_name"] == brands["brand_code"], "left")
    return (joined
            .groupBy(F.coalesce(items["item_parent"], items["item"]).alias("style"),
                     items["brand_name"].alias("brand_code"),
                     F.col("brand_label").alias("brand_name"),
                     items["dept"], items["class"])
            .agg(F.min_by(items["desc_up"], items["item"]).alias("item_desc")))


def item_vpn_map(item_supplier: DataFrame) -> DataFrame:
    """Item to vendor product number, without missing or empty numbers."""
    return (item_supplier
            .where(F.col("vpn").isNotNull() & (F.col("vpn") != ""))
            .select("item", "vpn"))


# ---------------------------------------------------------------- stock

def in_stock_latest(product_feed: DataFrame, region: str = HOME_REGION) -> DataFrame:
    """Feed rows of the latest load date (over all regions) in the region with stock >= 1.

    The latest date is a scalar subquery, evaluated once and used as a filter.
    """
    latest = product_feed.select(F.max("load_date")).scalar()
    return (product_feed
            .where((F.col("load_date") == latest) & (F.col("region") == region)
                   & (F.col("stock_level") >= 1))
            .select(F.col("lc_style_code").alias("style"), "stock_level"))


def in_stock_recent_full(product_feed: DataFrame, as_of: dt.date, region: str = HOME_REGION) -> DataFrame:
    """Styles in stock during the month before ``as_of``, full-joined with the latest stock.

    Missing latest stock counts as 0.
    """
    since = shift_months(as_of, -1)
    recent = (product_feed
              .where((F.col("region") == region) & (F.col("stock_level") >= 1)
                     & (F.col("load_date") >= ymd_text(since))
                     & (parse_ymd("load_date") >= lit_date(since)))
              .select(F.col("lc_style_code").alias("style")).distinct())
    latest = in_stock_latest(product_feed, region).withColumnRenamed("style", "latest_style")
    joined = recent.join(latest, recent["style"] == latest["latest_style"], "full")
    return joined.select(F.coalesce("style", "latest_style").alias("style"),
                         F.coalesce("stock_level", F.lit(0).cast("long")).alias("stock_level"))


# ---------------------------------------------------------------- sales

def core_sales_lines(sales_detail: DataFrame, stores=CORE_STORES) -> DataFrame:
    """Till lines of any date that can count: valid date (as ``order_day``), core store, qty > 0."""
    return (sales_detail
            .where(F.col("loc_code").isin(*stores) & (F.col("dtl_qty") > 0))
            .withColumn("order_day", parse_ymd("order_date"))
            .where(F.col("order_day").isNotNull()))


def counted_sales_lines(sales_detail: DataFrame, cutoff: dt.date,
                        stores=CORE_STORES, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Till lines that count: valid date in [cutoff - history_days, cutoff], core store, qty > 0.

    The raw-text range on order_date is order-preserving for eight-digit dates
    and pushes down to the Parquet scan; the parsed date then drops bad text.
    """
    start = cutoff - dt.timedelta(days=history_days)
    dated = sales_detail.where(F.col("order_date").between(ymd_text(start), ymd_text(cutoff)))
    return core_sales_lines(dated, stores).where(F.col("order_day").between(lit_date(start), lit_date(cutoff)))


def style_weekly_sales(sales_detail: DataFrame, cutoff: dt.date, with_lines: bool = False, by=()) -> DataFrame:
    """Weekly quantity and amount per style over the trailing year in the core stores.

    Lines that differ in the columns ``by`` are summed apart, and the rows keep these columns.

    The aggregation is partial per task before the shuffle, so a style holding a
    large share of all lines still moves only one row per week per task.
    """
    aggs = [F.sum("dtl_qty").alias("qty"), F.sum("amt_hkd").alias("amt")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    return (counted_sales_lines(sales_detail, cutoff)
            .groupBy(*by, "style", monday("order_day").alias("order_week"))
            .agg(*aggs))


def style_weekly_sales_by_cutoff(sales_detail: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Weekly quantity per style as ``style_weekly_sales`` counts it at each cutoff, from one scan.

    Columns: cutoff, style, order_week, qty. Every cutoff has its own trailing
    year; the lines are summed once, with one total per cutoff.
    """
    last = max(cutoffs)
    lines = counted_sales_lines(sales_detail, last, history_days=HISTORY_DAYS + (last - min(cutoffs)).days)

    def total(cutoff):
        counts = F.col("order_day").between(lit_date(cutoff - dt.timedelta(days=HISTORY_DAYS)), lit_date(cutoff))
        return F.struct(lit_date(cutoff).alias("cutoff"), F.sum(F.when(counts, F.col("dtl_qty"))).alias("qty"))

    return (lines.groupBy("style", monday("order_day").alias("order_week"))
            .agg(F.array(*[total(c) for c in cutoffs]).alias("totals"))
            .select("style", "order_week", F.inline("totals"))
            .where(F.col("qty").isNotNull()))


def add_weekly_totals(old: DataFrame, delta: DataFrame, keys=("style", "order_week")) -> DataFrame:
    """Per key of ``delta``: the old table's totals plus the delta's (qty, amt, n_lines).

    Sums are additive over disjoint sets of lines, so the totals of a key over
    all its lines are its old totals plus those of the new lines; a side without
    the key or with a NULL amount adds nothing (NULL only when both are NULL).
    """
    keys = list(keys)
    measures = ["qty", "amt", "n_lines"]
    prior = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in measures])

    def plus(c):
        a, b = F.col(c), F.col(f"_old_{c}")
        return F.when(b.isNull(), a).when(a.isNull(), b).otherwise(a + b).alias(c)

    return delta.join(prior, keys, "left").select(*keys, *[plus(c) for c in measures])


def basic_style_weekly_sales(style_sales: DataFrame, basic: DataFrame, in_stock: DataFrame) -> DataFrame:
    """Style-week rows whose style is basic and in stock now, each row once."""
    return (style_sales
            .join(basic.select("style"), "style", "left_semi")
            .join(in_stock.select("style"), "style", "left_semi"))


def basic_style_sales_fanout(style_sales: DataFrame, basic: DataFrame, in_stock: DataFrame) -> DataFrame:
    """Style-week rows repeated once per (basic row, stock row) pair of the style.

    Instead of joining the two many-row sides, each side is counted per style
    (one row per style), and every sales row is repeated by the product.
    """
    nb = basic.groupBy("style").agg(F.count(F.lit(1)).alias("nb"))
    ns = in_stock.groupBy("style").agg(F.count(F.lit(1)).alias("ns"))
    return (style_sales.join(nb, "style").join(ns, "style")
            .withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("nb") * F.col("ns"))))
            .select("style", "order_week", "qty", "amt"))


def basic_style_stock(in_stock: DataFrame, basic: DataFrame) -> DataFrame:
    """Latest stock rows of basic styles, each once."""
    return in_stock.join(basic.select("style"), "style", "left_semi").select("style", "stock_level")


def vpn_weekly_sales(basic_sales: DataFrame, vpn_map: DataFrame, by=()) -> DataFrame:
    """Style-week sales re-aggregated to vpn-week through the item to vpn map, apart for each value of the columns ``by``."""
    m = vpn_map.select(F.col("item").alias("style"), "vpn")
    return (basic_sales.join(m, "style")
            .groupBy(*by, "vpn", "order_week")
            .agg(F.sum("qty").alias("qty"), F.sum("amt").alias("amt")))


def vpn_stock(basic_stock: DataFrame, vpn_map: DataFrame) -> DataFrame:
    m = vpn_map.select(F.col("item").alias("style"), "vpn")
    return (basic_stock.join(m, "style").groupBy("vpn")
            .agg(F.sum("stock_level").cast("double").alias("stock_level")))


def vpn_style_map(basic_sales: DataFrame, vpn_map: DataFrame) -> DataFrame:
    m = vpn_map.select(F.col("item").alias("style"), "vpn")
    return basic_sales.select("style").join(m, "style").select("vpn", "style").distinct()


# ---------------------------------------------------------------- vpn attributes

def vpn_info(vpn_map: DataFrame, item_master: DataFrame, item_seasons: DataFrame,
             merch_codes: DataFrame) -> DataFrame:
    """One row per (vpn, brand code, brand name) with attributes of its lowest item code.

    Colour is the item's diff code when a DIFF lookup of kind COLOUR has it;
    phase is the PHASE name of the item's lowest (season, phase) row.
    """
    colours = one_name_per_key(codes(merch_codes, "DIFF").where(F.col("kind") == "COLOUR"), ["code"])
    colours = colours.select(F.col("code").alias("lc_color"), F.col("name").alias("color_desc"))
    phases = one_name_per_key(codes(merch_codes, "PHASE"), ["code", "parent_code"])
    first_season = (item_seasons.groupBy("item")
                    .agg(F.min(F.struct("season_id", "phase_id")).alias("sp"))
                    .select("item", F.col("sp.season_id").cast("string").alias("season_code"),
                            F.col("sp.phase_id").cast("string").alias("phase_code")))
    phase_names = (first_season
                   .join(phases, (first_season["phase_code"] == phases["code"])
                         & (first_season["season_code"] == phases["parent_code"]))
                   .select("item", F.col("name").alias("phase")))
    master = (item_master.alias("m")
              .join(colours, F.col("m.diff_1") == colours["lc_color"], "left")
              .join(phase_names, "item", "left")
              .select("item", "item_parent", "brand_name", "dept", "class", "subclass", "desc_up",
                      "lc_color", "color_desc", "phase"))
    brands = brand_names(merch_codes).withColumnRenamed("brand_name", "brand_label")
    rows = (vpn_map.alias("v")
            .join(master.alias("mm"), F.col("v.item") == F.col("mm.item"), "left")
            .join(brands, F.col("mm.brand_name") == brands["brand_code"], "left"))
    attrs = F.struct(
        F.coalesce(F.col("mm.item_parent"), F.col("mm.item")).alias("style"),
        F.col("mm.desc_up").alias("item_desc"),
        F.col("mm.dept").alias("category"),
        F.col("mm.class").alias("class"),
        F.col("mm.subclass").alias("subclass"),
        F.col("lc_color"), F.col("color_desc"), F.col("phase"))
    return (rows.groupBy(F.col("v.vpn").alias("vpn"),
                         F.col("mm.brand_name").alias("brand_code"),
                         F.col("brand_label").alias("brand_name"))
            .agg(F.min_by(attrs, F.col("v.item")).alias("a"))
            .select("vpn", "brand_code", "brand_name", "a.style", "a.item_desc", "a.category",
                    "a.class", "a.subclass", "a.lc_color", "a.color_desc", "a.phase"))


def vpn_info_detail(info: DataFrame, merch_codes: DataFrame) -> DataFrame:
    """vpn attributes with department, class and subclass labels ``code- name``.

    A label is NULL when its code or name is NULL or no lookup row exists.
    """
    dept_names = one_name_per_key(codes(merch_codes, "DEPT"), ["code"]).select(
        F.col("code").alias("d_code"), F.col("name").alias("dept_name"))
    class_names = one_name_per_key(codes(merch_codes, "CLASS"), ["code", "parent_code"]).select(
        F.col("code").alias("c_code"), F.col("parent_code").alias("c_dept"), F.col("name").alias("class_name"))
    sub_names = one_name_per_key(codes(merch_codes, "SUBCLASS"), ["code", "parent_code", "grand_code"]).select(
        F.col("code").alias("s_code"), F.col("parent_code").alias("s_class"),
        F.col("grand_code").alias("s_dept"), F.col("name").alias("sub_name"))
    dept_text = F.col("category").cast("string")
    joined = (info
              .join(dept_names, dept_text == F.col("d_code"), "left")
              .join(class_names, (F.col("class") == F.col("c_code")) & (dept_text == F.col("c_dept")), "left")
              .join(sub_names, (F.col("subclass") == F.col("s_code")) & (F.col("class") == F.col("s_class"))
                    & (dept_text == F.col("s_dept")), "left"))
    return joined.select(
        "vpn", "brand_code", "brand_name",
        F.concat(dept_text, F.lit("- "), F.col("dept_name")).alias("category"),
        F.concat(F.col("class"), F.lit("- "), F.col("class_name")).alias("class"),
        F.concat(F.col("subclass"), F.lit("- "), F.col("sub_name")).alias("subclass"),
        "style", F.col("item_desc").alias("style_desc"), "lc_color", "color_desc", "phase")


def brand_vpn_count(info: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct vpns per (brand code, brand name, category); NULLs form their own groups."""
    count = (F.hll_sketch_estimate(F.hll_sketch_agg("vpn", F.lit(14))) if approximate else F.count_distinct("vpn"))
    return (info.groupBy("brand_code", "brand_name", "category")
            .agg(count.cast("long").alias("vpn_count")))

"""Readers for the raw input tables, one Parquet dataset per table.

Every table is read with a declared schema (no inference), so text codes
such as digit-only vpns with leading zeros stay text. Column pruning and
predicate pushdown are left to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.DoubleType(), T.DateType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sales_detail": _schema(("dtl_id", L), ("style", S), ("order_date", S), ("dtl_qty", D),
                            ("amt_hkd", D), ("loc_code", S), ("ingested_at", TS)),
    "product_feed": _schema(("lc_style_code", S), ("load_date", S), ("region", S),
                            ("stock_level", L), ("price", D)),
    "item_master": _schema(("item", S), ("item_parent", S), ("brand_name", S), ("dept", I),
                           ("class", S), ("subclass", S), ("desc_up", S), ("diff_1", S)),
    "item_flag": _schema(("item", S), ("uda_id", I), ("uda_value", I)),
    "item_supplier": _schema(("item", S), ("supplier", L), ("vpn", S), ("primary_ind", S)),
    "item_seasons": _schema(("item", S), ("season_id", I), ("phase_id", I)),
    "order_head": _schema(("order_no", L), ("supplier", L), ("currency_code", S),
                          ("exchange_rate", D), ("written_date", DT), ("status", S)),
    "order_line": _schema(("order_no", L), ("item", S), ("location", L), ("unit_cost", D),
                          ("unit_retail", D), ("qty_ordered", D), ("qty_received", D),
                          ("estimated_instock_date", DT)),
    "store_traffic": _schema(("counter_id", L), ("loc_code", S), ("traffic_date", DT),
                             ("no_of_traffic", L)),
    "business_list": _schema(("vpn", S), ("min_display", S), ("stores", S), ("lead_weeks", D)),
    "merch_codes": _schema(("code_type", S), ("code", S), ("parent_code", S),
                           ("grand_code", S), ("name", S), ("kind", S)),
    "partners": _schema(("partner_id", L), ("partner_type", S), ("partner_name", S),
                        ("vat_region", I)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan one input table with its declared schema, optionally projecting columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, root).sales_detail``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

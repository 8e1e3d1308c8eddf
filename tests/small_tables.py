"""Input tables with a few rows that a test makes up, the rest empty."""

from __future__ import annotations

import datetime as dt

from weekcast.sources.tables import SCHEMAS, table_path

LOADED = dt.datetime(2025, 1, 1)


def write_tables(spark, folder, **tables) -> str:
    """Write every input table to ``folder``; a table's rows are dicts of the columns that matter."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(column) for column in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)


def basic_world(styles: dict[str, str | None], stock: int = 5) -> dict[str, list[dict]]:
    """Tables in which each style is basic, in stock and sold under the given vpn."""
    return {
        "item_master": [{"item": s, "brand_name": "B", "dept": 105, "class": "1", "subclass": "2", "desc_up": s} for s in styles],
        "item_flag": [{"item": s, "uda_id": 221, "uda_value": 3} for s in styles],
        "merch_codes": [{"code_type": "GROUP", "code": "100", "name": "Lifestyle"}],
        "product_feed": [{"lc_style_code": s, "load_date": "20250630", "region": "hk", "stock_level": stock, "price": 10.0} for s in styles],
        "item_supplier": [{"item": s, "supplier": 1, "vpn": v, "primary_ind": "Y"} for s, v in styles.items()]}


def sale(number: int, style: str, day: dt.date | str, qty: float = 1.0, **other) -> dict:
    day = day if isinstance(day, str) else day.strftime("%Y%m%d")
    return {"dtl_id": number, "style": style, "order_date": day, "dtl_qty": float(qty), "amt_hkd": 10.0 * qty, "loc_code": "148", "ingested_at": LOADED} | other


def weekly_sales(style: str, first: dt.date, quantities, start: int = 0) -> list[dict]:
    """One sale in each week from ``first`` on; a quantity of 0 is no sale."""
    return [sale(start + i, style, first + dt.timedelta(weeks=i), q) for i, q in enumerate(quantities) if q]

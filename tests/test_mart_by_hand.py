"""Mart queries on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from small_tables import sale, write_tables
from weekcast.plans import mart


def code(code_type, value, name, parent=None, grand=None, **other):
    return {"code_type": code_type, "code": value, "name": name, "parent_code": parent, "grand_code": grand} | other


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """P1 has children C1 and C2; A, a lone item, has two vpns; X is no basic item; Z is unknown to the master."""
    def item(name, parent=None, dept=105, **other):
        return {"item": name, "item_parent": parent, "brand_name": "B", "dept": dept, "class": "1", "subclass": "2", "desc_up": f"desc {name}"} | other
    day = dt.date(2025, 6, 2)
    return write_tables(
        spark, tmp_path_factory.mktemp("shop"),
        item_master=[item("P1"), item("C2", "P1"), item("C1", "P1", diff_1="RED"), item("A", brand_name="N", diff_1="XL"), item("X"), item("D", dept=205)],
        item_flag=[{"item": i, "uda_id": 221, "uda_value": 3} for i in ("C1", "C1", "C2", "A", "D")] + [{"item": "X", "uda_id": 221, "uda_value": 1}],
        merch_codes=[code("GROUP", "100", "Lifestyle"), code("GROUP", "200", "lifestyle"), code("BRAND", "B", "Brand "), code("BRAND", "B", "Brand "),
                     code("DEPT", "105", "Home"), code("CLASS", "1", "Cups", "105"), code("CLASS", "1", "Else", "205"), code("SUBCLASS", "2", None, "1", "105"),
                     code("DIFF", "RED", "Red", kind="COLOUR"), code("DIFF", "XL", "Large", kind="SIZE"), code("PHASE", "7", "Spring", "3"), code("PHASE", "7", "Autumn", "4")],
        item_seasons=[{"item": "C1", "season_id": 4, "phase_id": 7}, {"item": "C1", "season_id": 3, "phase_id": 7}],
        item_supplier=[{"item": i, "supplier": 1, "vpn": v, "primary_ind": "Y"} for i, v in (("P1", "007"), ("C1", "007"), ("A", "V2"), ("A", "V3"), ("X", "VX"), ("Z", "VZ"), ("D", ""))],
        product_feed=[{"lc_style_code": s, "load_date": d, "region": r, "stock_level": n} for s, d, r, n in (
            ("P1", "20250630", "hk", 4), ("P1", "20250630", "hk", 2), ("P1", "20250601", "hk", 1), ("A", "20250630", "cn", 9), ("A", "20250530", "hk", 3),
            ("X", "20250630", "hk", 5), ("OLD", "20250529", "hk", 8), ("EMPTY", "20250630", "hk", 0), ("BAD", "2025063", "hk", 1))],
        sales_detail=[sale(1, "P1", day, 3), sale(2, "A", day, 2), sale(3, "X", day, 2)],
        order_head=[{"order_no": n, "supplier": 1, "currency_code": "EUR", "exchange_rate": rate} for n, rate in ((1, 0.5), (2, 0.0), (3, 2.0))],
        order_line=[{"order_no": n, "item": i, "location": place, "unit_cost": cost, "unit_retail": 9.0} for n, i, place, cost in (
            (1, "C1", 10, 4.0), (2, "C1", 10, 6.0), (2, "P1", 10, 5.0), (3, "C1", 11, 1.0), (4, "C1", 10, 1.0), (1, "A", 10, 4.0))],
        partners=[{"partner_id": 10, "partner_type": "WH", "partner_name": "w", "vat_region": 10}, {"partner_id": 11, "partner_type": "WH", "partner_name": "far", "vat_region": 20},
                  {"partner_id": 1, "partner_type": "SUPPLIER", "partner_name": "Maker"}],
        store_traffic=[{"counter_id": 1, "loc_code": "148", "traffic_date": day, "no_of_traffic": n} for n in (5, 5, None)]
        + [{"counter_id": 1, "loc_code": "148", "traffic_date": dt.date(2025, 6, 3)}])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_basic_styles(spark, shop):
    assert rows(mart.basic_styles(spark, shop)) == [("A", "N", None, 105, "1", "desc A"), ("P1", "B", "Brand ", 105, "1", "desc C1")]


def test_stock(spark, shop):
    assert rows(mart.vpn_stock(spark, shop)) == [("007", 6.0)]
    assert rows(mart.in_stock_recent_full(spark, shop)) == [("A", 0), ("P1", 2), ("P1", 4), ("X", 5)]


def test_vpn_attributes(spark, shop):
    info = {r["vpn"]: tuple(r)[1:] for r in mart.vpn_info(spark, shop).collect()}
    assert info == {"007": ("B", "Brand ", "P1", "desc C1", 105, "1", "2", "RED", "Red", "Spring"), "V2": ("N", None, "A", "desc A", 105, "1", "2", None, None, None),
                    "V3": ("N", None, "A", "desc A", 105, "1", "2", None, None, None), "VX": ("B", "Brand ", "X", "desc X", 105, "1", "2", None, None, None),
                    "VZ": (None,) * 10}
    detail = {r["vpn"]: (r["category"], r["class"], r["subclass"], r["style_desc"]) for r in mart.vpn_info_detail(spark, shop).collect()}
    assert detail["007"] == ("105- Home", "1- Cups", None, "desc C1") and detail["VZ"] == (None,) * 4


def test_latest_purchase_order(spark, shop):
    # Order 3 went to another region and order 4 has no header; of order 2 the lowest item counts, at a rate of 0.
    assert rows(mart.latest_po(spark, shop)) == [("007", "Maker", "EUR", 6.0, None, 9.0), ("V2", "Maker", "EUR", 4.0, 8.0, 9.0), ("V3", "Maker", "EUR", 4.0, 8.0, 9.0)]

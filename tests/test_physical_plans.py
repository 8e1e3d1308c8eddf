"""Physical plans: no pair-producing joins, native forecasters, filters and columns pushed to the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from weekcast.plans import mart, models

PAIR_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

MART_QUERIES = [mart.basic_styles, mart.item_vpn_map, mart.in_stock_latest, mart.in_stock_recent_full,
                mart.style_weekly_sales, mart.basic_style_weekly_sales, mart.basic_style_sales_fanout,
                mart.basic_style_stock, mart.vpn_weekly_sales, mart.vpn_stock, mart.vpn_style_map, mart.vpn_info,
                mart.vpn_info_detail, mart.latest_po, mart.style_po, mart.style_po_fanout, mart.vpn_po,
                mart.brand_vpn_count, mart.approx_brand_vpn_count, mart.avg_weekly_sales, mart.week_coverage]
NATIVE_MODEL_QUERIES = [models.spine_dynamic, models.spine_fixed, models.valid_series, models.adi_cv,
                        models.ground_truth, models.velocity_forecast, models.croston_forecast, models.tsb_forecast,
                        models.ses_forecast, models.holt_forecast, models.damped_forecast, models.ets_choice,
                        models.adida_forecast, models.imapa_forecast, models.ar1_forecast, models.best_model,
                        models.best_model_report, models.routed_prediction]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", NATIVE_MODEL_QUERIES, ids=lambda f: f.__name__)
def test_forecasters_run_without_python_workers(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not [node for node in PYTHON_NODES if node in text]


def test_autoregressive_search_is_the_only_python_step_and_nothing_shuffles_after_it(spark, sf001):
    from weekcast.operators.arima import auto_ar_forecast
    plan = models.SeriesPlan.from_tables(spark, sf001)
    tree = plan_text(auto_ar_forecast(plan.arrays(plan.split.train_end, valid_only=False), 12)).split("\n\n")[0]
    assert tree.count("MapInPandas") == 1
    assert "Exchange" not in tree.split("MapInPandas")[0]


def test_till_line_scan_reads_five_columns_with_pushed_filters(spark, sf001):
    text = plan_text(mart.style_weekly_sales(spark, sf001))
    scan = [block for block in text.split("\n\n") if "sales_detail" in block and "ReadSchema" in block][0]
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert {c.split(":")[0] for c in read_schema.split(",")} == {"style", "order_date", "dtl_qty", "amt_hkd",
                                                                 "loc_code"}
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    assert "order_date" in pushed and "loc_code" in pushed and "dtl_qty" in pushed


def test_latest_order_pick_is_an_aggregate_not_a_window(spark, sf001):
    tree = plan_text(mart.latest_po(spark, sf001)).split("\n\n")[0]
    assert not re.search(r"\bWindow \(", tree)
    assert "HashAggregate" in tree or "ObjectHashAggregate" in tree

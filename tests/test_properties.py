"""Properties over generated weekly series and item tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import diff_rows, spark_rows
from weekcast.operators import classify as cl
from weekcast.operators import purchase as po
from weekcast.operators import series as se
from weekcast.operators.mart import style_weekly_sales
from weekcast.params import DEFAULT_CUTOFF
from weekcast.plans import jobs
from weekcast.plans.models import SeriesPlan
from weekcast.sources.tables import read_table

QUICK = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])

VPNS = ["a", "b", "c", "d"]
ITEMS = ["I1", "I2", "I3", "I4", "I5"]


def monday(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=7 * i)


# vpn -> {week index -> quantity sold}
series_strategy = st.dictionaries(
    st.sampled_from(VPNS), st.dictionaries(st.integers(0, 40), st.integers(1, 20), min_size=1, max_size=15),
    min_size=1, max_size=4)


def weekly_df(spark, series):
    rows = [(v, monday(w), float(q)) for v, weeks in series.items() for w, q in weeks.items()]
    return spark.createDataFrame(rows, "vpn string, order_week date, qty double")


@QUICK
@given(series=series_strategy, end_week=st.integers(0, 45))
def test_spine_has_no_gaps_and_keeps_the_total(spark, series, end_week):
    end = monday(end_week) + dt.timedelta(days=3)
    got = defaultdict(list)
    for r in se.spine_dynamic(weekly_df(spark, series), end).collect():
        got[r["vpn"]].append((r["week"], r["qty"]))
    for vpn, weeks in series.items():
        first, last = min(weeks), min(max(weeks), end_week)
        expected = [monday(i) for i in range(first, last + 1)]
        assert sorted(w for w, _ in got[vpn]) == expected
        assert sum(q for _, q in got[vpn]) == pytest.approx(sum(q for w, q in weeks.items() if w <= end_week))


@QUICK
@given(series=series_strategy, scale=st.sampled_from([0.5, 2.0, 3.7, 10.0]))
def test_demand_classes_do_not_depend_on_scale(spark, series, scale):
    end = monday(45)
    base = {r["vpn"]: r["trend_class"] for r in cl.trend_classification(weekly_df(spark, series), end).collect()}
    scaled = {v: {w: q * scale for w, q in weeks.items()} for v, weeks in series.items()}
    again = {r["vpn"]: r["trend_class"] for r in cl.trend_classification(weekly_df(spark, scaled), end).collect()}
    assert base == again


@QUICK
@given(series=series_strategy)
def test_ground_truth_totals_the_test_window(spark, series):
    cutoff = monday(40)
    plan = SeriesPlan(weekly_df(spark, series), cutoff)
    lo, hi = plan.split.test_start, plan.split.test_end
    got = sum(r["gt"] for r in plan.ground_truth.collect())
    assert got == pytest.approx(sum(q for weeks in series.values() for w, q in weeks.items()
                                    if lo <= monday(w) <= hi))


@SLOW
@given(series=series_strategy)
def test_routed_prediction_covers_every_series_once_rounded_and_non_negative(spark, series):
    rows = SeriesPlan(weekly_df(spark, series), monday(44)).routed_prediction().collect()
    assert sorted(r["vpn"] for r in rows) == sorted(series)
    for r in rows:
        assert r["predicted_qty"] is not None and r["predicted_qty"] >= 0
        assert r["predicted_qty"] == round(r["predicted_qty"])


# item rows (item, parent or None), order lines (item, received quantity), basic styles
items_strategy = st.lists(st.tuples(st.sampled_from(ITEMS), st.one_of(st.none(), st.sampled_from(ITEMS))),
                          min_size=1, max_size=6, unique_by=lambda t: t[0])
lines_strategy = st.lists(st.tuples(st.sampled_from(ITEMS + ["Z"]), st.integers(1, 9)), max_size=10)


@QUICK
@given(items=items_strategy, lines=lines_strategy, basic=st.sets(st.sampled_from(ITEMS)), per_row=st.booleans())
def test_item_or_parent_match_equals_the_or_join(spark, items, lines, basic, per_row):
    as_of = dt.date(2025, 6, 30)
    landed = as_of - dt.timedelta(days=100)
    item_df = spark.createDataFrame(items, "item string, item_parent string")
    line_df = spark.createDataFrame([(i, float(q), landed) for i, q in lines],
                                    "item string, qty_received double, estimated_instock_date date")
    basic_df = spark.createDataFrame([(s,) for s in sorted(basic)], "style string")
    got = {r["style"]: r["po_qty"] for r in po.style_po(line_df, item_df, basic_df, as_of, per_row).collect()}
    want = defaultdict(float)
    for line_item, qty in lines:
        matched = [(item, parent) for item, parent in items if line_item in (item, parent)]
        styles = [parent or item for item, parent in matched]
        for style in (styles if per_row else set(styles)):
            if style in basic:
                want[style] += qty
    assert got == pytest.approx(dict(want))


@SLOW
@given(hours=st.integers(0, 28 * 30 * 24))
def test_upsert_equals_a_full_rebuild_for_any_split_time(spark, sf001, tmp_path_factory, hours):
    split = dt.datetime(2023, 5, 1) + dt.timedelta(hours=hours)      # from before the first line to after the last
    merged = jobs.sales_upsert_merge(spark, sf001, split_time=split.strftime("%Y-%m-%dT%H:%M:%SZ"),
                                     out_dir=str(tmp_path_factory.mktemp("upsert")))
    rebuild = style_weekly_sales(read_table(spark, sf001, "sales_detail"), DEFAULT_CUTOFF, with_lines=True)
    cols = merged.columns
    assert diff_rows(spark_rows(merged, cols), spark_rows(rebuild.select(*cols), cols)) is None

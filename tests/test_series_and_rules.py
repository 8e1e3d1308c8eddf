"""Hand fixtures for spines, classification, best-model choice, rounding, display and key rules."""

from __future__ import annotations

import datetime as dt

import pytest

from weekcast.functions.calendar import holiday_table
from weekcast.functions.metrics import publish_round
from weekcast.operators import classify as cl
from weekcast.operators import evaluate as ev
from weekcast.operators import keys as ky
from weekcast.operators import publish as pb
from weekcast.operators import purchase as po
from weekcast.operators import series as se
from weekcast.operators import traffic as tr
from weekcast.params import Split, shift_months

D = dt.date


def weekly(spark, rows):
    return spark.createDataFrame(rows, "vpn string, order_week date, qty double")


def monday(i):
    return D(2024, 1, 1) + dt.timedelta(days=7 * i)


def series_rows(vpn, values):
    return [(vpn, monday(i), float(v)) for i, v in enumerate(values) if v != 0]


def test_shift_months_clamps_to_month_end():
    assert shift_months(D(2025, 6, 30), -3) == D(2025, 3, 30)
    assert shift_months(D(2024, 5, 31), -3) == D(2024, 2, 29)
    s = Split.from_cutoff(D(2024, 6, 30))
    assert (s.train_end, s.valid_first_week_limit, s.predict_end) == (D(2024, 3, 30), D(2023, 12, 30), D(2024, 9, 30))


def test_spine_dynamic_and_fixed(spark):
    w = weekly(spark, [("A", D(2024, 1, 1), 4.0), ("A", D(2024, 1, 22), 2.0), ("B", D(2024, 1, 8), 3.0)])

    def dyn(end):
        out = {}
        for r in se.spine_dynamic(w, end).orderBy("vpn", "week").collect():
            out.setdefault(r["vpn"], []).append(r["qty"])
        return out
    assert dyn(D(2024, 1, 31)) == {"A": [4, 0, 0, 2], "B": [3]}
    assert dyn(D(2024, 1, 15)) == {"A": [4, 0, 0], "B": [3]}
    assert dyn(D(2024, 1, 5)) == {"A": [4]}
    fixed = {}
    for r in se.spine_fixed(w, D(2024, 1, 22), D(2024, 1, 8)).orderBy("vpn", "week").collect():
        fixed.setdefault(r["vpn"], []).append(r["qty"])
    assert fixed == {"A": [0, 0, 2], "B": [3, 0, 0]}
    with pytest.raises(ValueError):
        se.spine_fixed(w, None)


CLASS_CASES = {
    "s1": ([5, 5, 5, 5], "smooth"),
    "s2": ([7], "smooth"),
    "irr": ([1, 1, 1, 17], "irregular"),
    "int": ([1, 1, 0, 1, 1, 0, 1], "intermittent"),
    "lumpy": ([0, 0, 0, 8], "lumpy"),
}


def test_demand_classes_and_scale_invariance(spark):
    rows = []
    for vpn, (vals, _) in CLASS_CASES.items():
        rows += series_rows(vpn, vals)
    # a vpn whose only sale is after the training end: its cut series is empty
    rows.append(("late", D(2024, 6, 3), 5.0))
    end = D(2024, 3, 1)
    got = {r["vpn"]: r["trend_class"] for r in cl.trend_classification(weekly(spark, rows), end).collect()}
    # leading zeros are not sales rows, so "lumpy" starts at its first sale: one week of 8 -> smooth
    expected = {k: v for k, (_, v) in CLASS_CASES.items()}
    expected["lumpy"] = "smooth"
    expected["late"] = "zero_ts"
    assert got == expected
    scaled = [(v, w, q * 3.5) for v, w, q in rows]
    got2 = {r["vpn"]: r["trend_class"] for r in cl.trend_classification(weekly(spark, scaled), end).collect()}
    assert got2 == got
    stats = {r["vpn"]: r for r in cl.adi_cv(weekly(spark, rows), end).collect()}
    assert stats["int"]["adi"] == pytest.approx(1.4) and stats["int"]["cv2"] == pytest.approx(0.4)
    assert stats["irr"]["cv2"] == pytest.approx(1.92)
    assert stats["late"]["n"] == 0 and stats["late"]["adi"] == -1 and stats["late"]["cv2"] is None


def test_history_classes(spark):
    rows = []
    for vpn, n in {"h24": 24, "h23": 23, "h12": 12, "h11": 11}.items():
        rows += series_rows(vpn, [1] * n)
    got = {r["vpn"]: r["history"] for r in cl.history_flag(weekly(spark, rows), D(2025, 1, 1)).collect()}
    assert got == {"h24": cl.HISTORY_LONG, "h23": cl.HISTORY_MEDIUM, "h12": cl.HISTORY_MEDIUM, "h11": cl.HISTORY_SHORT}


def test_valid_series_rule(spark):
    def weeks(vpn, first, n):
        return [(vpn, first + dt.timedelta(days=7 * i), 1.0) for i in range(n)]
    rows = weeks("x", D(2023, 12, 25), 4) + weeks("y", D(2023, 12, 25), 3) + weeks("z", D(2024, 1, 1), 10)
    limit = Split.from_cutoff(D(2024, 6, 30)).valid_first_week_limit
    got = {r["vpn"] for r in se.valid_series(weekly(spark, rows), limit).collect()}
    assert got == {"x"}


@pytest.mark.parametrize("vel, ets, cro, best", [
    (5, 3, 4, "ets"), (5, 3, 3, "ets"), (5, 5, 5, "sales_vel"),
    (None, 1, 1, "sales_vel"), (5, None, 7, "sales_vel"), (5, None, 2, "croston"),
])
def test_best_model_rule(spark, vel, ets, cro, best):
    row = tuple(None if x is None else float(x) for x in (vel, ets, cro))
    df = spark.createDataFrame([row], "v double, e double, c double")
    assert df.select(ev.best_model_column("v", "e", "c").alias("b")).first()["b"] == best


def test_round_half_even_and_clamp(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-3.2,), (None,), (float("nan"),)], "x double")
    assert [r["y"] for r in df.select(publish_round("x").alias("y")).collect()] == [0, 2, 2, 0, 0, 0]


def test_ape_and_velocity(spark):
    from weekcast.functions.metrics import ape
    df = spark.createDataFrame([(12.0, 10.0), (12.0, 0.0)], "p double, a double")
    assert [r["e"] for r in df.select(ape("p", "a").alias("e")).collect()] == [pytest.approx(20.0), None]
    w = weekly(spark, series_rows("A", [4, 0, 0, 2]))
    vel = ev.velocity(se.series_stats(w, D(2024, 12, 31)), 12).first()
    assert vel["weekly_sales"] == pytest.approx(1.5) and vel["sales_vel_pred"] == pytest.approx(18.0)


def test_display_qty_and_lead_time(spark):
    # made-up business-list lines for the test
    bl = spark.createDataFrame(
        [("v1", "Online", "4", 6.0), ("v2", " 3 ", "4", None), ("v3", None, "2", 1.0), ("v4", "2.5", "2", 1.0),
         ("v5", "3", None, 2.0), ("v5", "1", "1", 3.0)],
        "vpn string, min_display string, stores string, lead_weeks double")
    got = sorted(((r["vpn"], r["total_display_qty"]) for r in pb.display_qty(bl).collect()),
                 key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert got == [("v1", 0), ("v2", 12), ("v4", None), ("v5", None), ("v5", 1)]
    preds = spark.createDataFrame([("v1", 24.0), ("v2", 24.0)], "vpn string, predicted_qty double")
    hist = spark.createDataFrame([], "vpn string, history string, train_end date")
    out = {r["vpn"]: r["adjusted_predicted_qty"] for r in pb.lead_time_adjust(preds, hist, pb.display_qty(bl)).collect()}
    assert out == {"v1": 12.0, "v2": 24.0}


def test_key_check_and_upsert(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    got = {(r["k"], r["n_rows"], r["problem"]) for r in ky.key_violations(df, ["k"]).collect()}
    assert got == {(1, 2, "repeated"), (None, 1, "null")}
    with pytest.raises(ky.KeyViolation):
        ky.require_valid_keys(df, ["k"])
    old = spark.createDataFrame([("a", 1), ("b", 2)], "key string, val long")
    new = spark.createDataFrame([("b", 3), ("c", 4)], "key string, val long")
    merged = ky.upsert(old, new, ["key"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 3), ("c", 4)]
    assert sorted(map(tuple, ky.upsert(merged, new, ["key"]).collect())) == [("a", 1), ("b", 3), ("c", 4)]
    with pytest.raises(ky.KeyViolation):
        ky.upsert(old, new.unionByName(new), ["key"])


def test_or_join_rewrite_counts(spark):
    items = spark.createDataFrame(
        [("A", None), ("A1", "A"), ("A2", "A"), ("B", None), ("C", None)], "item string, item_parent string")
    lines = spark.createDataFrame(
        [("A", 10.0), ("A1", 5.0), ("B", 7.0), ("C", 1.0), ("Z", 9.0)], "item string, qty_received double")
    basic = spark.createDataFrame([("A",), ("B",), ("C",)], "style string")

    def run(per_row):
        keys = po.item_match_keys(items, per_row=per_row)
        hits = lines.join(keys, lines["item"] == keys["match_item"]).join(basic, "style", "left_semi")
        return sorted((r["style"], r["qty_received"]) for r in hits.collect())
    assert run(False) == [("A", 5.0), ("A", 10.0), ("B", 7.0), ("C", 1.0)]
    assert run(True) == [("A", 5.0), ("A", 10.0), ("A", 10.0), ("A", 10.0), ("B", 7.0), ("C", 1.0)]


def test_holiday_weeks(spark):
    weeks = spark.createDataFrame([(D(2024, 12, 23),), (D(2024, 12, 30),), (D(2025, 1, 6),)], "week_start_date date")
    got = {r["week_start_date"]: r["holiday"] for r in tr.holiday_weeks(weeks, holiday_table(spark)).collect()}
    assert got == {D(2024, 12, 23): 1, D(2024, 12, 30): 1, D(2025, 1, 6): 0}


def test_add_weekly_totals_adds_and_keeps_null_amounts(spark):
    from weekcast.operators.mart import add_weekly_totals
    w = dt.date(2025, 6, 2)
    schema = "style string, order_week date, qty double, amt double, n_lines long"
    old = spark.createDataFrame([("A", w, 2.0, 20.0, 2), ("B", w, 1.0, None, 1), ("C", w, 5.0, 50.0, 3)], schema)
    delta = spark.createDataFrame([("A", w, 1.0, None, 1), ("B", w, 3.0, None, 2), ("D", w, 4.0, 8.0, 1)], schema)
    got = {r["style"]: (r["qty"], r["amt"], r["n_lines"]) for r in add_weekly_totals(old, delta).collect()}
    assert got == {"A": (3.0, 20.0, 3), "B": (4.0, None, 3), "D": (4.0, 8.0, 1)}


def test_cv2_over_demand_weeks_only(spark):
    rows = series_rows("v", [2, 0, 4])         # dense weeks 2, 0, 4: n = 3, k = 2, sum 6, sum of squares 20
    end = monday(10)
    every = cl.adi_cv(weekly(spark, rows), end).first()
    demand = cl.adi_cv(weekly(spark, rows), end, nonzero_only=True).first()
    assert every["cv2"] == pytest.approx((3 * 20 - 36) / 36)
    assert demand["cv2"] == pytest.approx((2 * 20 - 36) / 36)
    assert every["adi"] == demand["adi"] == pytest.approx(1.5)


def test_lead_time_can_be_left_unapplied(spark):
    display = spark.createDataFrame([("v1", 4, 6.0)], "vpn string, total_display_qty int, lead_weeks double")
    preds = spark.createDataFrame([("v1", 24.0)], "vpn string, predicted_qty double")
    hist = spark.createDataFrame([], "vpn string, history string, train_end date")
    on = pb.lead_time_adjust(preds, hist, display).first()["adjusted_predicted_qty"]
    off = pb.lead_time_adjust(preds, hist, display, apply_lead_time=False).first()["adjusted_predicted_qty"]
    assert (on, off) == (12.0, 24.0)


def test_model_steps_shorten_model_forecasts_only(spark):
    from weekcast.plans.models import SeriesPlan
    rows = series_rows("a", [3, 0, 2, 5, 0, 0, 4, 1, 0, 2, 3, 0, 1, 4, 2, 0, 3, 1, 0, 2] * 2)
    cutoff = monday(40) + dt.timedelta(days=90)
    full = SeriesPlan(weekly(spark, rows), cutoff).best_model_report.first()
    short = SeriesPlan(weekly(spark, rows), cutoff, model_steps=11).best_model_report.first()
    assert short["sales_vel_pred"] == pytest.approx(full["sales_vel_pred"])
    assert short["croston_predicted_qty"] == pytest.approx(full["croston_predicted_qty"] * 11 / 12)
    assert short["ets_predicted_qty"] != pytest.approx(full["ets_predicted_qty"])


def test_padded_series_and_test_gap(spark):
    from weekcast.plans.models import SeriesPlan
    rows = series_rows("v", [2] * 10)             # weeks 0..9 sell 2, nothing afterwards
    profile = se.series_profile(weekly(spark, rows))
    end = monday(19)
    got = profile.select(se.dense_length(end).alias("own"), se.dense_length(end, pad_to_end=True).alias("pad")).first()
    assert (got["own"], got["pad"]) == (10, 20)
    cutoff = D(2024, 8, 31)                       # train end 2024-05-31, after the last sale
    plain = SeriesPlan(weekly(spark, rows), cutoff).velocity_report.first()["sales_vel_pred"]
    padded = SeriesPlan(weekly(spark, rows), cutoff, pad_to_end=True).velocity_report.first()["sales_vel_pred"]
    weeks_to_train_end = (D(2024, 5, 27) - monday(0)).days // 7 + 1
    assert plain == pytest.approx(24.0) and padded == pytest.approx(12 * 20 / weeks_to_train_end)
    split = Split.from_cutoff(D(2025, 6, 30), gap_days=1)
    assert split.test_start == split.train_end + dt.timedelta(days=1)
    assert Split.from_cutoff(D(2025, 6, 30)).test_start == split.train_end


def test_coverage_per_brand_repeats_multi_brand_vpns(spark):
    from weekcast.operators import coverage as cov
    sales = spark.createDataFrame([("v1", 4.0), ("v2", 2.0)], "vpn string, weekly_sales double")
    po = spark.createDataFrame([("v1", 10.0)], "vpn string, po_qty double")
    stock = spark.createDataFrame([("v1", 8.0), ("v2", 1.0)], "vpn string, stock_level double")
    info_cols = [c for c in cov.COVERAGE_COLUMNS if c not in
                 ("vpn", "supplier", "currency", "cost", "cost_hkd", "retail_hkd", "weekly_sales", "po_qty",
                  "stock_level", "weeks_coverage")]
    schema = ", ".join(["vpn string", "brand_code string", "brand_name string"] + [f"`{c}` string" for c in info_cols])
    info = spark.createDataFrame([("v1", "B2", "b2") + ("x",) * len(info_cols),
                                  ("v1", "B1", "b1") + ("y",) * len(info_cols),
                                  ("v2", "B3", "b3") + ("z",) * len(info_cols)], schema)
    latest = spark.createDataFrame([], "vpn string, supplier string, currency string, cost double, "
                                       "cost_hkd double, retail_hkd double")
    one = cov.week_coverage(sales, po, stock, info, latest).collect()
    every = cov.week_coverage(sales, po, stock, info, latest, per_brand=True).collect()
    assert sorted((r["vpn"], r["style"]) for r in one) == [("v1", "y"), ("v2", "z")]
    assert sorted((r["vpn"], r["style"]) for r in every) == [("v1", "x"), ("v1", "y"), ("v2", "z")]
    assert {r["vpn"]: r["weeks_coverage"] for r in one} == {"v1": 2.0, "v2": 0.5}

"""Forecast, ordering and refresh jobs on rows made for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from small_tables import basic_world, sale, weekly_sales, write_tables
from weekcast.functions.calendar import HK_GENERAL_HOLIDAYS
from weekcast.functions.holidays import general_holidays, lunar_months
from weekcast.operators import arma, newcomers
from weekcast.operators import forecast as fc
from weekcast.operators import regression as rg
from weekcast.operators.publish import CoverageError
from weekcast.operators.series import series_profile
from weekcast.params import DEFAULT_CUTOFF, shift_months
from weekcast.plans import forecasts, jobs, mart, models, ordering, refresh
from weekcast.sources.parts import PartedTable
from weekcast.sources.store import TableStore

YEAR_AGO = dt.date(2024, 7, 1)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


# ---------------------------------------------------------------- regression

def regress(spark, series: dict[str, list[float]], first=YEAR_AGO, end=DEFAULT_CUTOFF, prices=()):
    rows = [(v, first + dt.timedelta(weeks=i), float(q)) for v, ys in series.items() for i, q in enumerate(ys) if q]
    weekly = spark.createDataFrame(rows, "vpn string, order_week date, qty double")
    table = rg.regressor_rows(series_profile(weekly), spark.createDataFrame(list(prices), "vpn string, week date, price double"), end, 12)
    found = rg.forecast_rows(table.where(F.col("week") > F.lit(end)), rg.fit_regressions(table))
    return {v: [r for r in sorted(found.collect(), key=lambda r: r["week"]) if r["vpn"] == v] for v in series}


def test_equal_weeks_are_forecast_at_their_quantity_whatever_the_length(spark):
    prices = [("year", YEAR_AGO + dt.timedelta(weeks=i), 10.0 + i) for i in range(40, 52)]
    found = regress(spark, {"year": [7] * 52, "three": [4.5] * 3, "one": [2]}, prices=prices)
    assert [len(rows) for rows in found.values()] == [12, 12, 12]
    for vpn, qty in (("year", 7), ("three", 4.5), ("one", 2)):
        assert [r["predicted_qty"] for r in found[vpn]] == pytest.approx([qty] * 12)
    assert found["year"][0]["price"] == 61.0 and found["one"][0]["price"] is None
    assert found["year"][0]["week"] == dt.date(2025, 7, 7)


def test_forecasts_follow_the_scale_of_a_series_and_are_higher_in_sale_periods(spark):
    weeks = [YEAR_AGO + dt.timedelta(weeks=i) for i in range(48)]
    sale_weeks = [10 if w.month in (6, 12) else 2 for w in weeks]
    falling = list(range(48, 0, -1))
    found = regress(spark, {"sales": sale_weeks, "falling": falling, "tripled": [3 * q for q in falling]}, end=dt.date(2025, 5, 31),
                    prices=[(v, w, 5.0 + w.month) for v in ("falling", "tripled") for w in weeks])
    inside = [r["predicted_qty"] for r in found["sales"] if r["sales_period"]]
    outside = [r["predicted_qty"] for r in found["sales"] if not r["sales_period"]]
    assert len(inside) == 5 and min(inside) > max(outside)
    assert [r["predicted_qty"] for r in found["tripled"]] == pytest.approx([3 * r["predicted_qty"] for r in found["falling"]])
    assert all(r["predicted_qty"] >= 0 for rows in found.values() for r in rows)


def test_regression_equals_penalised_least_squares(spark):
    pick = np.random.default_rng(5)
    qty, price = pick.integers(1, 20, 50).astype(float), pick.integers(8, 12, 50).astype(float)
    weeks = [YEAR_AGO + dt.timedelta(weeks=i) for i in range(50)]
    table = spark.createDataFrame([("v", w, w.month, int(w.month in (6, 12)), float(p), float(q)) for w, p, q in zip(weeks, price, qty)],
                                  "vpn string, week date, month int, sales_period int, price double, qty double")
    fitted = rg.fit_regressions(table).first()
    x = np.stack([[float(w.month in (6, 12)) for w in weeks], price / price.mean() - 1], 1)
    x -= x.mean(0)
    effects = np.linalg.solve(x.T @ x + np.diag([rg.SALE_PRIOR, rg.PRICE_PRIOR]), x.T @ (qty - qty.mean()))
    assert (fitted["sale_effect"], fitted["price_effect"]) == pytest.approx(tuple(effects))
    july = np.array([w.month == 7 for w in weeks])
    assert fitted["month_effects"][7] == pytest.approx((qty - qty.mean() - x @ effects)[july].sum() / (july.sum() + rg.MONTH_PRIOR))


def test_regression_job_writes_regressors_and_holdout_errors(spark, sf001, tmp_path):
    found = forecasts.regression_forecast(spark, sf001, out_dir=str(tmp_path))
    vpns = mart.vpn_weekly_sales(spark, sf001).select("vpn").distinct().count()
    assert found.count() == 12 * vpns and found.where("predicted_qty IS NULL OR predicted_qty < 0").count() == 0
    store = TableStore(spark, str(tmp_path))
    assert store.read("regression_holdout").count() == vpns
    dense = models.spine_dynamic(spark, sf001, end=DEFAULT_CUTOFF)
    past = store.read("regressor_rows").where("qty IS NOT NULL").select("vpn", "week", "qty")
    assert diff_rows(spark_rows(past, past.columns), spark_rows(dense, past.columns)) is None


# ---------------------------------------------------------------- moving averages

def generated(seed: int, ar=(), ma=(), n=2000) -> np.ndarray:
    e = np.random.default_rng(seed).normal(size=n + 50)
    z = np.zeros(n + 50)
    for t in range(5, n + 50):
        z[t] = 5 + e[t] + sum(a * (z[t - i] - 5) for i, a in enumerate(ar, 1)) + sum(m * e[t - j] for j, m in enumerate(ma, 1))
    return z[50:]


def test_generated_series_give_back_their_coefficients():
    stack = np.stack([generated(s, ma=(0.6,)) for s in range(4)])
    for intercept, ar, ma, sse, _ in arma.fit_stack(stack, 0, 1):
        assert len(ar) == 0 and ma[0] == pytest.approx(0.6, abs=0.1) and intercept == pytest.approx(5, abs=0.2)
        assert sse == pytest.approx(2000, rel=0.1)
    for _, ar, ma, _, _ in arma.fit_stack(np.stack([generated(9, ar=(0.7,), ma=(0.4,))]), 1, 1):
        assert (ar[0], ma[0]) == pytest.approx((0.7, 0.4), abs=0.1)


def test_models_are_stable_closer_than_the_mean_and_forecast_from_their_rows(spark):
    pick = np.random.default_rng(3)
    series = {f"v{i}": np.abs(np.round(generated(i, ar=(0.5,), n=n) * 3 + pick.normal(size=n))) for i, n in enumerate([25, 25, 30, 52, 52, 52])}
    series |= {"constant": np.full(40, 7.0), "rising": np.arange(50.0), "zero": np.zeros(30), "spike": np.eye(1, 30, 20)[0]}
    table = spark.createDataFrame([(v, ys.tolist()) for v, ys in series.items()], "vpn string, ys array<double>")
    fitted = by(arma.fit_models(table), "vpn")
    assert set(fitted) == set(series)
    for vpn, r in fitted.items():
        z = np.diff(series[vpn], n=r["d"])
        e = [0.0] * len(z)
        for t in range(len(r["ar"]), len(z)):  # the definition, term by term
            e[t] = z[t] - r["intercept"] - sum(a * z[t - i] for i, a in enumerate(r["ar"], 1)) - sum(m * e[t - j] for j, m in enumerate(r["ma"], 1) if t >= j)
        assert r["sse"] == pytest.approx(sum(x * x for x in e), abs=1e-6)
        kept = z[len(r["ar"]):]
        assert r["sse"] <= ((kept - kept.mean())**2).sum() + 1e-9
        for coefficients in (r["ar"], [-m for m in r["ma"]]):
            assert all(abs(root) < 1 for root in np.roots([1, *(-c for c in coefficients)]))
    totals = {r["vpn"]: r["predicted_qty"] for r in arma.forecast_models(arma.fit_models(table), 12).collect()}
    assert totals["constant"] == pytest.approx(84) and totals["zero"] == pytest.approx(0) and totals["rising"] == pytest.approx(sum(range(50, 62)))


# ---------------------------------------------------------------- fitted smoothing

def test_fitted_parameters_beat_the_grid_and_reproduce_their_error(spark):
    pick = np.random.default_rng(8)
    series = {"one": [4.0], "two": [4.0, 6.0], "flat": [3.0] * 20, "noisy": (20 + pick.normal(0, 4, 45)).tolist(),
              "growing": (np.arange(40) * 2 + pick.normal(0, 3, 40)).tolist(), "level": np.repeat([5.0, 30.0, 12.0], 12).tolist()}
    table = spark.createDataFrame([*series.items()], "vpn string, ys array<double>")
    found = by(table.select("vpn", fc.ets_fitted(F.col("ys")).alias("f")).select("vpn", "f.*"), "vpn")
    assert all(r["sse"] <= r["grid_sse"] + 1e-9 for r in found.values())
    assert sum(r["sse"] < 0.999 * r["grid_sse"] for r in found.values()) >= 2
    for vpn, r in found.items():
        ys, error = series[vpn], 0.0
        level, trend, first = (ys[0], 0.0, 1) if r["model"] == "ses" else (ys[0], ys[1] - ys[0], 2)
        beta, phi = r["beta"] or 0.0, r["phi"] or 1.0
        for y in ys[first:]:
            step = phi * trend
            e = y - level - step
            level, trend, error = level + step + r["alpha"] * e, step + r["alpha"] * beta * e, error + e * e
            trend = 0.0 if r["model"] == "ses" else trend
        assert r["sse"] == pytest.approx(error)
        assert r["predicted_qty"] == pytest.approx(sum(level + trend * sum(phi**i for i in range(1, j + 1)) for j in range(1, 13)))


# ---------------------------------------------------------------- new products

def test_new_products_follow_the_course_of_their_peers(spark):
    peers = {"fades": [8.0] * 4 + [2.0] * 12, "steady": [5.0] * 20, "other": [3.0] * 9, "bare": [1.0] * 9}
    new = {"n1": [4.0] * 4, "n2": [40.0] * 4, "n3": [6.0, 0.0], "n4": [2.0] * 30, "n5": [1.0]}
    groups = [("fades", 1, "a"), ("steady", 2, "b"), ("other", 3, "c"), ("n1", 1, "a"), ("n2", 1, "a"), ("n3", 2, "x"), ("n4", 1, "a"), ("n5", None, "a"), ("bare", None, "a")]
    def table(series): return spark.createDataFrame([*series.items()], "vpn string, ys array<double>")
    named = spark.createDataFrame(groups, "vpn string, category int, class string")
    found = by(newcomers.forecast_newcomers(table(new), table(peers), named, 12), "vpn")
    # After four weeks at 8, the peer went on at 2: a quarter of the pace.
    assert {v: (r["peer_level"], r["n_peers"]) for v, r in found.items()} == {
        "n1": ("class", 1), "n2": ("class", 1), "n3": ("category", 1), "n4": ("class", 1), "n5": ("all", 4)}
    assert found["n1"]["predicted_qty"] == pytest.approx(12) and found["n2"]["predicted_qty"] == pytest.approx(120)
    assert found["n3"]["predicted_qty"] == pytest.approx(36) and (found["n3"]["n_weeks"], found["n3"]["weekly_qty"]) == (2, 3)
    assert found["n4"]["predicted_qty"] == pytest.approx(24)  # no peer has sold for longer
    alone = by(newcomers.forecast_newcomers(table(new), table(peers).limit(0), named, 12), "vpn")
    assert {(r["peer_level"], r["n_peers"]) for r in alone.values()} == {("all", 0)} and alone["n1"]["predicted_qty"] == 48


def test_new_and_modelled_products_make_up_the_mart(spark, sf001, tmp_path):
    found = {r["vpn"] for r in forecasts.new_item_forecast(spark, sf001, out_dir=str(tmp_path)).collect()}
    valid, all_vpns = ({r["vpn"] for r in df.select("vpn").distinct().collect()} for df in (models.valid_series(spark, sf001), mart.vpn_weekly_sales(spark, sf001)))
    assert found == all_vpns - valid and found


# ---------------------------------------------------------------- visitors

def test_holidays_follow_their_rules_in_any_year():
    assert [d.isoformat() for year in (2023, 2024, 2025) for d in general_holidays(year)] == list(HK_GENERAL_HOLIDAYS)
    assert [d.strftime("%m%d") for d in general_holidays(2026)] == (
        "0101 0217 0218 0219 0403 0404 0406 0407 0501 0525 0619 0701 0926 1001 1019 1225 1226".split())
    assert [d.strftime("%m%d") for d in general_holidays(2022)] == (
        "0101 0201 0202 0203 0405 0415 0416 0418 0502 0509 0603 0701 0912 1001 1004 1226 1227".split())
    assert lunar_months(2033)[9].isoformat() == "2033-09-23" and lunar_months(2034)[1].isoformat() == "2034-02-19"  # around a leap month 11


def test_visitors_are_forecast_by_weekday_and_holiday(spark, tmp_path):
    days = [dt.date(2024, 7, 1) + dt.timedelta(days=i) for i in range(365)]
    def counts(store, number): return [{"counter_id": 1, "loc_code": store, "traffic_date": d, "no_of_traffic": number(d)} for d in days]
    off = {d for y in (2024, 2025) for d in general_holidays(y)}
    table = (counts("even", lambda d: 50) + counts("weekend", lambda d: 200 if d.weekday() > 4 else 100) + counts("tripled", lambda d: 600 if d.weekday() > 4 else 300)
             + counts("closed", lambda d: 0 if d in off else 100) + [{"counter_id": 2, "loc_code": "silent", "traffic_date": days[0]}]
             + [{"counter_id": 1, "loc_code": "late", "traffic_date": dt.date(2025, 7, 1), "no_of_traffic": 5}])
    table += [table[0] | {"no_of_traffic": None}, {"counter_id": 1, "loc_code": "even", "traffic_date": dt.date(2025, 7, 2), "no_of_traffic": 9999}]
    data = write_tables(spark, tmp_path / "in", store_traffic=table)
    found = forecasts.traffic_forecast(spark, data, out_dir=str(tmp_path / "out"))
    rows = by(found, "loc_code", "traffic_date")
    assert len(rows) == 4 * 365 and {r["loc_code"] for r in rows.values()} == {"even", "weekend", "tripled", "closed"}
    ahead = sorted({day for _, day in rows})
    assert ahead[0] == dt.date(2025, 7, 1) and rows["even", dt.date(2026, 4, 7)]["holiday"] == 1
    for day in ahead:
        assert rows["even", day]["visitors"] == pytest.approx(50)
        assert rows["tripled", day]["visitors"] == pytest.approx(3 * rows["weekend", day]["visitors"])
    plain = [d for d in ahead if not rows["even", d]["holiday"]]
    assert min(rows["weekend", d]["visitors"] for d in plain if d.weekday() > 4) > max(rows["weekend", d]["visitors"] for d in plain if d.weekday() < 5)
    assert max(rows["closed", d]["visitors"] for d in ahead if d not in plain) < 40
    weekly = by(TableStore(spark, str(tmp_path / "out")).read("weekly_visitors"), "loc_code", "week")
    assert weekly["even", dt.date(2025, 6, 30)]["visitors"] == pytest.approx(350) and weekly["even", dt.date(2025, 6, 30)]["forecast_days"] == 6
    errors = by(TableStore(spark, str(tmp_path / "out")).read("visitors_holdout"), "loc_code")
    assert errors["even"]["error"] == pytest.approx(0) and errors["weekend"]["n_days"] == 91


# ---------------------------------------------------------------- models of the user's own

def test_any_function_can_win_and_then_forecasts(spark, tmp_path):
    # Steady sales, but for the hold-out, which only the "seer" foresees.
    quantities = [4] * 39 + [40] * 13
    world = basic_world({"S1": "V1", "S2": "V2", "S3": "V3"})
    lines = weekly_sales("S1", YEAR_AGO, quantities) + weekly_sales("S2", YEAR_AGO, [3] * 52, 100) + weekly_sales("S3", dt.date(2025, 6, 2), [9], 200)
    data = write_tables(spark, tmp_path / "in", sales_detail=lines, **world)
    own = {"seer": lambda history, horizon: 40.0 * horizon, "broken": lambda history, horizon: float("nan")}
    found = by(forecasts.user_model_selection(spark, data, models=own, out_dir=str(tmp_path / "out")), "vpn")
    assert found["V1"]["best_model"] == "seer" and found["V1"]["predicted_qty"] == 480
    assert found["V2"]["best_model"] == "sales_vel" and found["V2"]["predicted_qty"] == 36  # equal errors: the first model
    assert found["V3"]["best_model"] == "sales_vel" and found["V3"]["seer_ape"] is None and found["V3"]["predicted_qty"] == 108
    assert found["V1"]["broken_ape"] is None
    assert {"seer_predicted_qty", "seer_mape"} <= set(TableStore(spark, str(tmp_path / "out")).read("model_report").columns)


def test_selection_with_the_recent_mean_agrees_with_the_built_in_reports(spark, sf001):
    found, report = by(forecasts.user_model_selection(spark, sf001), "vpn"), by(models.best_model_report(spark, sf001), "vpn")
    routed = by(models.routed_prediction(spark, sf001), "vpn")
    assert set(found) == set(report)
    for vpn, r in found.items():
        assert (r["actual"], r["vel_ape"], r["ets_ape"], r["croston_ape"]) == tuple(report[vpn][c] for c in ("gt", "vel_mape", "ets_mape", "croston_mape"))
        if r["best_model"] != "user":
            assert (r["best_model"], r["predicted_qty"]) == (report[vpn]["best_model"], routed[vpn]["predicted_qty"])
        else:
            assert r["user_ape"] < min(r[c] for c in ("vel_ape", "ets_ape", "croston_ape") if r[c] is not None)
    assert any(r["best_model"] == "user" for r in found.values())


# ---------------------------------------------------------------- history of forecasts

def test_history_scores_each_quarter_from_stored_tables(spark, sf001, tmp_path):
    together = forecasts.forecast_tracking(spark, sf001, quarters=2, history_dir=str(tmp_path / "one"))
    cutoffs = [shift_months(DEFAULT_CUTOFF, -3 * i) for i in range(3)]
    for cutoff in reversed(cutoffs):  # as separate sessions would, one of them twice
        forecasts.record_forecasts(spark, sf001, [cutoff], str(tmp_path / "apart"))
    forecasts.record_forecasts(spark, sf001, [cutoffs[1]], str(tmp_path / "apart"))
    rows = spark_rows(together, together.columns)
    assert diff_rows(rows, spark_rows(forecasts.score_history(spark, str(tmp_path / "apart")), together.columns)) is None
    assert {r[0] for r in rows} == set(cutoffs[1:])
    for cutoff, later in zip(cutoffs[1:], cutoffs):
        routed = by(models.routed_prediction(spark, sf001, cutoff), "vpn")
        sold = mart.vpn_weekly_sales(spark, sf001, later).where(F.col("order_week").between(F.lit(cutoff), F.lit(later)))
        sold = by(sold.groupBy("vpn").agg(F.sum("qty").alias("qty")), "vpn")
        scored = {r[1]: r for r in rows if r[0] == cutoff}
        assert set(scored) == set(routed)
        for vpn, (_, _, predicted, actual, error) in scored.items():
            assert predicted == routed[vpn]["predicted_qty"] and actual == (sold[vpn]["qty"] if vpn in sold else 0)
            assert error == (pytest.approx(abs(predicted / actual - 1) * 100) if actual else None)


# ---------------------------------------------------------------- orders

def test_reorder_quantity_worked_by_hand(spark, tmp_path):
    world = basic_world({"S1": "V1", "S2": "V2"})
    world["item_supplier"] += [{"item": "S1", "supplier": 2, "vpn": "V1", "primary_ind": "N"}]  # the pair twice
    lines = weekly_sales("S2", YEAR_AGO, [1] * 52)
    orders = [{"order_no": 1, "item": "S1", "qty_ordered": 2.0}, {"order_no": 2, "item": "S1", "qty_ordered": 1.0, "location": 5},
              {"order_no": 3, "item": "S1", "qty_ordered": 50.0, "qty_received": 50.0}, {"order_no": 4, "item": " S1", "qty_ordered": 70.0}]
    shelves = [{"vpn": "V1", "min_display": "2", "stores": "2", "lead_weeks": 6.0}, {"vpn": "V1", "min_display": "Online", "stores": "9"}]
    data = write_tables(spark, tmp_path / "in", sales_detail=lines, order_line=orders, business_list=shelves, **world)
    stored = TableStore(spark, str(tmp_path / "predicted"))
    stored.write("prediction", spark.createDataFrame([("V1", 24.0), ("V2", 3.0)], "vpn string, predicted_qty double"))
    stored.write("sales", spark.createDataFrame([("V1",), ("V2",)], "vpn string"))
    found = by(ordering.reorder_proposal(spark, data, predict_dir=stored.root), "vpn")
    # 24 in 12 weeks is 12 in 6; 4 on display, 5 in stock (once for each map row, so 10), 3 on order.
    assert found["V1"]["demand_qty"] == 12 and found["V1"]["total_display_qty"] == 4 and found["V1"]["on_order_qty"] == 3
    assert found["V1"]["order_qty"] == 12 + 4 - found["V1"]["stock_level"] - 3
    assert found["V2"].asDict() == {"vpn": "V2", "predicted_qty": 3, "lead_weeks": None, "demand_qty": 3, "total_display_qty": 0,
                                    "stock_level": 5, "on_order_qty": 0, "order_qty": 0}
    stored.write("sales", spark.createDataFrame([("V1",), ("V3",)], "vpn string"))
    with pytest.raises(CoverageError):
        ordering.reorder_proposal(spark, data, predict_dir=stored.root)


def test_stock_runs_out_and_recovers_without_making_up_for_it(spark, tmp_path):
    first = dt.date(2025, 7, 7)
    orders = [{"item": "S1", "qty_ordered": 3.0, "estimated_instock_date": first + dt.timedelta(days=27)},  # Sunday of week 4
              {"item": "S1", "qty_ordered": 9.0}, {"item": "S1", "qty_ordered": 9.0, "estimated_instock_date": first + dt.timedelta(weeks=12)},
              {"item": "S2", "qty_ordered": 4.0, "estimated_instock_date": dt.date(2025, 1, 1)}]
    data = write_tables(spark, tmp_path / "in", order_line=orders, **basic_world({"S1": "V1", "S2": "V2"}))
    stored = TableStore(spark, str(tmp_path / "predicted"))
    stored.write("prediction", spark.createDataFrame([("V1", 24.0), ("V2", 0.0)], "vpn string, predicted_qty double"))
    stored.write("sales", spark.createDataFrame([("V1",), ("V2",)], "vpn string"))
    rows = sorted(ordering.stock_projection(spark, data, predict_dir=stored.root).collect())
    assert [r["week"] for r in rows[:12]] == [first + dt.timedelta(weeks=i) for i in range(12)]
    assert [r["stock_qty"] for r in rows[:6]] == [3, 1, 0, 1, 0, 0] and [r["short_qty"] for r in rows[:6]] == [0, 0, 1, 0, 1, 2]
    assert {r["stock_qty"] for r in rows[12:]} == {9} and rows[12]["arriving_qty"] == 4


# ---------------------------------------------------------------- what the mart counts

def test_every_till_line_gets_the_first_reason_that_fits(spark, tmp_path):
    world = basic_world({"S1": "V1", "S2": None, "S3": "V3", "S4": "V4"})
    world["item_flag"] = [r for r in world["item_flag"] if r["item"] != "S3"]
    world["product_feed"] = [r for r in world["product_feed"] if r["lc_style_code"] != "S4"]
    day = "20250601"
    lines = [sale(1, "S1", day, 2), sale(1, "S1", day, 2), sale(2, "S1", "20250230"), sale(3, "S1", ""), sale(4, "S1", "20230601"), sale(5, "S1", "20250701"),
             sale(6, "S1", day, loc_code="9"), sale(7, "S1", day, -1), sale(8, "S1", day, 0), sale(9, " S1", day), sale(10, "S3", day), sale(11, "S4", day),
             sale(12, "S2", day, amt_hkd=None)]
    data = write_tables(spark, tmp_path / "in", sales_detail=lines, **world)
    found = {r["reason"]: (r["n_lines"], r["n_copies"], r["qty"], r["amt"]) for r in refresh.mart_reconciliation(spark, data, out_dir=str(tmp_path / "out")).collect()}
    assert found == {"in_mart": (2, 1, 4, 40), "bad_date": (2, 0, 2, 20), "outside_window": (2, 0, 2, 20), "other_store": (1, 0, 1, 10),
                     "return_or_zero": (2, 0, -1, -10), "unknown_style": (1, 0, 1, 10), "not_basic": (1, 0, 1, 10), "not_in_stock": (1, 0, 1, 10),
                     "no_vpn": (1, 0, 1, None)}
    left_out = TableStore(spark, str(tmp_path / "out")).read("left_out_lines")
    assert sorted(r["dtl_id"] for r in left_out.collect()) == list(range(2, 13))


def test_refreshed_mart_equals_a_full_build_and_shares_untouched_weeks(spark, sf001, tmp_path):
    folder = str(tmp_path / "mart")
    found = refresh.mart_refresh(spark, sf001, mart_dir=folder)
    full = jobs.mart_build(spark, sf001).select("vpn", "order_week", "qty", "amt")
    stored = PartedTable(spark, folder, "order_week")
    assert sorted(stored.parts) == [3, 4]
    assert diff_rows(spark_rows(stored.read(), full.columns), spark_rows(full, full.columns)) is None
    rows = by(found, "version", "order_week")
    shared = [week for (version, week), r in rows.items() if version == 4 and not r["rewritten"]]
    assert shared and all(rows[3, week]["qty"] == rows[4, week]["qty"] for week in shared)
    again = refresh.mart_refresh(spark, sf001, mart_dir=folder)
    assert diff_rows(spark_rows(found, found.columns), spark_rows(again, found.columns)) is None


def test_loads_are_summed_in_one_pass_over_the_till_lines(spark, tmp_path, monkeypatch):
    may, june = dt.date(2025, 5, 5), dt.date(2025, 6, 2)
    def came(*when): return {"ingested_at": dt.datetime(*when, tzinfo=dt.timezone.utc)}
    lines = [sale(1, "S1", may, 1, ingested_at=None), sale(2, "S1", may, 2, **came(2025, 3, 31, 23, 59)), sale(3, "S2", june, 4, **came(2025, 4, 1)),
             sale(3, "S2", june, 4, **came(2025, 4, 1)), sale(4, "S1", june, 0, **came(2025, 5, 2)),  # the third load has no line that counts
             sale(5, "S1", may, 16, amt_hkd=None, **came(2025, 6, 1)), sale(6, "S3", may, 32, **came(2025, 6, 1)), sale(7, "S9", may, 64, **came(2025, 6, 1))]
    data = write_tables(spark, tmp_path / "in", sales_detail=lines, **basic_world({"S1": "V1", "S2": "V1", "S3": "V3"}))
    read, write = [], TableStore.write

    def noted(store, name, rows, *args, **kwargs):
        read.extend(file for file in rows.inputFiles() if "sales_detail" in file)
        return write(store, name, rows, *args, **kwargs)
    monkeypatch.setattr(TableStore, "write", noted)

    def refreshed(loads, folder="mart"):
        found = refresh.mart_refresh(spark, data, loads=loads, keep=4, mart_dir=str(tmp_path / folder))
        return sorted((r["version"], r["order_week"], r["n_vpns"], r["qty"], r["rewritten"]) for r in found.collect())
    expected = [(1, may, 1, 3, 1), (2, may, 1, 3, 0), (2, june, 1, 8, 1), (3, may, 1, 3, 0), (3, june, 1, 8, 0), (4, may, 2, 51, 1), (4, june, 1, 8, 0)]
    assert refreshed(refresh.LOADS) == expected
    assert len(read) == 1
    stored = PartedTable(spark, str(tmp_path / "mart"), "order_week").read()
    assert {(r["vpn"], r["order_week"]): r["amt"] for r in stored.collect()} == {("V1", may): 30, ("V1", june): 80, ("V3", may): 320}
    assert refreshed(refresh.LOADS) == expected and len(read) == 1  # nothing new, nothing read


def test_refresh_without_any_line_that_counts_still_makes_its_versions(spark, tmp_path):
    data = write_tables(spark, tmp_path / "in", **basic_world({"S1": "V1"}))
    assert refresh.mart_refresh(spark, data, mart_dir=str(tmp_path / "mart")).count() == 0
    assert sorted(PartedTable(spark, str(tmp_path / "mart"), "order_week").parts) == [3, 4]


def test_parted_table_keeps_what_kept_versions_need(spark, tmp_path):
    a, b = dt.date(2025, 1, 6), dt.date(2025, 1, 13)
    def rows(*values): return spark.createDataFrame(list(values), "part date, x int")
    table = PartedTable(spark, str(tmp_path / "t"), "part")
    assert table.version == 0 and table.read() is None
    table.write(rows((a, 1), (b, 2)))
    table.write(rows((b, 3)))
    reader = PartedTable(spark, str(tmp_path / "t"), "part").read()  # opened before the older version goes
    table.write(rows(), replaced=[a])
    table.keep_latest(2)
    assert sorted(r["x"] for r in reader.collect()) == [1, 3]
    assert table.rewritten(2) == {b} and table.rewritten(3) == set()
    later = PartedTable(spark, str(tmp_path / "t"), "part")
    assert sorted(later.parts) == [2, 3] and [r["x"] for r in later.read().collect()] == [3]
    later.write(rows((a, 9)))
    later.keep_latest(1)  # of the others' versions it removes none
    assert sorted(PartedTable(spark, str(tmp_path / "t"), "part").parts) == [2, 3, 4]
    assert not list((tmp_path / "t" / "data").glob("write=1-*/part=2025-01-13")) and list((tmp_path / "t" / "data").glob("write=1-*/part=2025-01-06"))


def test_main_style_is_the_lowest_by_character_code(spark, tmp_path):
    styles = {"b": "V", "B1": "V", "é": "V", "a": "v", "S": None}
    day = dt.date(2025, 6, 2)
    data = write_tables(spark, tmp_path, sales_detail=[sale(i, s, day) for i, s in enumerate(styles)], **basic_world(styles))
    assert {r["vpn"]: r["style"] for r in mart.vpn_main_style(spark, data).collect()} == {"V": "B1", "v": "a"}

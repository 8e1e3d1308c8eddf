"""Forecasts beyond the routed one: regression, models of the user's own, and the record of past forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.dates import lit_date, monday
from weekcast.functions.metrics import ape, publish_round
from weekcast.operators import arma as am
from weekcast.operators import evaluate as ev
from weekcast.operators import forecast as fc
from weekcast.operators import mart as m
from weekcast.operators import newcomers as nc
from weekcast.operators import regression as rg
from weekcast.operators import series as se
from weekcast.operators import traffic as tr
from weekcast.operators import visitors as vs
from weekcast.operators.custom import forecast_with
from weekcast.params import DEFAULT_CUTOFF, HISTORY_DAYS, HOLDOUT_MONTHS, HOME_REGION, as_date, shift_months
from weekcast.plans.jobs import mart_sales_table, open_store
from weekcast.plans.mart import MartPlan
from weekcast.plans.models import SeriesPlan
from weekcast.session import run_dir
from weekcast.sources.parts import PartedTable
from weekcast.sources.tables import Tables

# ---------------------------------------------------------------- regression

#: Before any feed date, so that a price range starts with the feed.
FIRST_DAY = dt.date(1900, 1, 1)


def regression_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, mart_dir=None) -> DataFrame:
    """Weekly forecasts of the horizon after the cutoff for every mart vpn, by price, month and sale period.

    Writes the regressor rows of past and coming weeks (``regressor_rows``), the
    coefficients (``regression_models``) and, from a second fit that ends with
    the training window, each vpn's hold-out error beside that of velocity
    (``regression_holdout``). ``mart_dir``: the folder of an earlier
    ``mart_build`` for this cutoff, whose sales are then used.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "regression")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    tables = Tables(spark, data_dir)
    prices = tr.weekly_prices(tables.product_feed, m.item_vpn_map(tables.item_supplier), HOME_REGION, FIRST_DAY, cutoff)
    rows = store.write("regressor_rows", rg.regressor_rows(plan.profile, prices, cutoff, plan.h), keys=["vpn", "week"])

    split = plan.split
    known = rg.fit_regressions(rows.withColumn("qty", F.when(F.col("week") <= lit_date(split.train_end), F.col("qty"))))
    tested = rg.forecast_rows(rows.where(F.col("week").between(lit_date(split.test_start), lit_date(split.test_end))), known)
    # A series may end before the hold-out does: its mean forecast then stands for the weeks that are left.
    days = (split.test_start + dt.timedelta(days=i) for i in range((split.test_end - split.test_start).days + 1))
    n_weeks = sum(day.weekday() == 0 for day in days)
    predicted = tested.groupBy("vpn").agg((F.avg("predicted_qty") * n_weeks).alias("predicted"))
    holdout = plan.velocity_report.join(predicted, "vpn", "left").select(
        "vpn", F.col("gt").alias("actual"), "predicted", ape("predicted", "gt").alias("ape"), "vel_mape")
    store.write("regression_holdout", holdout, keys=["vpn"])

    models = store.write("regression_models", rg.fit_regressions(rows), keys=["vpn"])
    forecast = rg.forecast_rows(rows.where(F.col("week") > lit_date(cutoff)), models)
    return store.write("regression_forecast", forecast.drop("qty"), keys=["vpn", "week"])


# ---------------------------------------------------------------- moving averages

MIN_WEEKS = 24


def arima_model_table(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, mart_dir=None) -> DataFrame:
    """Autoregressive moving-average models of all vpns with more than 24 training weeks.

    Writes the models (``arima_models``), reloads them, forecasts from the
    stored rows alone and reports the hold-out error beside that of velocity
    (``arima_holdout``). Returns models and forecasts.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "arima-models")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    series = plan.arrays(plan.split.train_end, valid_only=False).where(F.col("n") > MIN_WEEKS)
    models = store.write("arima_models", am.fit_models(series).withColumn("trained_to", lit_date(plan.split.train_end)), keys=["vpn"])
    predicted = store.write("arima_predictions", am.forecast_models(models, plan.h), keys=["vpn"])
    store.write("arima_holdout", predicted.join(plan.velocity_report, "vpn").select(
        "vpn", F.col("gt").alias("actual"), F.col("predicted_qty").alias("predicted"), ape("predicted_qty", "gt").alias("ape"), "vel_mape"), keys=["vpn"])
    return models.join(predicted, "vpn").select("vpn", "n", "trained_to", "d", "intercept", "ar", "ma", "sse", "predicted_qty")


# ---------------------------------------------------------------- fitted smoothing

def smoothing_fit_report(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, mart_dir=None) -> DataFrame:
    """What fitting the smoothing parameters of each series brings over choosing them from the grid.

    One row per valid vpn: model and fitted parameters, squared error of both
    fits on the training weeks, and both hold-out forecasts with their errors.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "smoothing")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    chosen = plan.ets_choice().select("vpn", F.col("predicted_qty").alias("grid_predicted"))
    fitted = plan.train_arrays.select("vpn", fc.ets_fitted(F.col("ys"), plan.h).alias("f")).select("vpn", "f.*")
    report = fitted.join(chosen, "vpn").join(plan.ground_truth, "vpn").withColumnsRenamed({"predicted_qty": "predicted", "gt": "actual"})
    return store.write("smoothing_fit_report", report.select(
        "*", ape("predicted", "actual").alias("ape"), ape("grid_predicted", "actual").alias("grid_ape")), keys=["vpn"])


# ---------------------------------------------------------------- new products

def _newcomers(plan: SeriesPlan, groups: DataFrame) -> DataFrame:
    series = plan.arrays(plan.split.cutoff, valid_only=False).join(plan.valid.select("vpn", F.lit(True).alias("valid")), "vpn", "left")
    return nc.forecast_newcomers(series.where("valid IS NULL").select("vpn", "ys"), series.where("valid").select("vpn", "ys"), groups, plan.h)


def new_item_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, mart_dir=None) -> DataFrame:
    """Forecast the mart vpns that have too little history for a model from the course of comparable ones.

    Writes the forecast and, for the vpns that were new at the end of the
    training window, the error of their forecast from then beside that of
    velocity (``new_item_holdout``).
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "new-items")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    groups = store.write("product_groups", nc.product_group(MartPlan(spark, data_dir, cutoff).vpn_info), keys=["vpn"])
    end = plan.split.train_end
    then = _newcomers(SeriesPlan(plan.weekly.where(F.col("order_week") <= lit_date(end)), end), groups)
    store.write("new_item_holdout", then.join(plan.velocity_report, "vpn").select(
        "vpn", F.col("gt").alias("actual"), F.col("predicted_qty").alias("predicted"), ape("predicted_qty", "gt").alias("ape"), "vel_mape"), keys=["vpn"])
    return store.write("new_item_forecast", _newcomers(plan, groups), keys=["vpn"])


# ---------------------------------------------------------------- visitors

HELD_OUT_DAYS = 91


def traffic_forecast(spark, data_dir, cutoff=DEFAULT_CUTOFF, days: int = 365, out_dir=None) -> DataFrame:
    """Visitors of each store on each of the days after the cutoff, with the public holidays among them.

    Writes the weekly totals of past and coming weeks (``weekly_visitors``; the
    week of the cutoff has both), and how far a forecast of the last quarter
    from the days before it was off, per store (``visitors_holdout``: held-out
    days, their visitors, the absolute errors' sum and its percentage).
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "visitors")
    counted = vs.daily_visitors(Tables(spark, data_dir).store_traffic, cutoff)
    earliest = counted.agg(F.min("traffic_date")).first()[0] or cutoff
    years = range(earliest.year, (cutoff + dt.timedelta(days=days)).year + 1)
    known = store.write("daily_visitors", counted.withColumn("holiday", vs.is_holiday(F.col("traffic_date"), years)), keys=["loc_code", "traffic_date"])
    split = cutoff - dt.timedelta(days=HELD_OUT_DAYS)
    tried = vs.forecast_visitors(vs.fit_visitors(known.where(F.col("traffic_date") <= lit_date(split))), split + dt.timedelta(days=1), HELD_OUT_DAYS, years)
    errors = known.select("loc_code", "traffic_date", F.col("visitors").alias("actual")).join(tried, ["loc_code", "traffic_date"])
    store.write("visitors_holdout", errors.groupBy("loc_code").agg(
        F.count("*").alias("n_days"), F.sum("actual").alias("actual"), F.sum(F.abs(F.col("visitors") - F.col("actual"))).alias("error"))
        .withColumn("error_percent", F.try_divide("error", F.nullif("actual", F.lit(0.0))) * 100), keys=["loc_code"])
    forecast = store.write("traffic_forecast", vs.forecast_visitors(vs.fit_visitors(known), cutoff + dt.timedelta(days=1), days, years),
                           keys=["loc_code", "traffic_date"])
    both = known.select("loc_code", "traffic_date", "visitors", F.lit(False).alias("ahead")).union(
        forecast.select("loc_code", "traffic_date", "visitors", F.lit(True)))
    store.write("weekly_visitors", both.groupBy("loc_code", monday("traffic_date").alias("week")).agg(
        F.sum("visitors").alias("visitors"), F.count_if("ahead").alias("forecast_days")), keys=["loc_code", "week"])
    return forecast


# ---------------------------------------------------------------- models of the user's own

Model = Callable[[np.ndarray, int], float]


def recent_mean(history: np.ndarray, horizon: int) -> float:
    """The mean of the last twelve weeks, for every week of the horizon."""
    return horizon * float(history[-12:].mean())


def user_model_selection(spark, data_dir, cutoff=DEFAULT_CUTOFF, models: dict[str, Model] | None = None,
                         out_dir=None, mart_dir=None) -> DataFrame:
    """Score further models beside the built-in ones and forecast each vpn with the best of all.

    ``models`` maps names to functions ``(weekly history, horizon) -> quantity``,
    by default ``{"user": recent_mean}``. They take part wherever a series is
    long enough for a model. A result that is NaN never wins; on equal errors the
    built-in models come first, then the others in their order.
    Writes the report with every model's hold-out forecast and error
    (``model_report``) and returns errors, choice and prediction per vpn.
    """
    models = {"user": recent_mean} if models is None else models
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "selection")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    report = plan.best_model_report.drop("best_model")
    for name, model in models.items():
        found = forecast_with(plan.train_arrays, model, plan.h, name)
        found = found.select("vpn", F.nanvl("predicted_qty", F.lit(None).cast("double")).alias(f"{name}_predicted_qty"))
        report = report.join(found, "vpn", "left").withColumn(f"{name}_mape", ape(f"{name}_predicted_qty", "gt"))
    errors = {"sales_vel": "vel_mape", "ets": "ets_mape", "croston": "croston_mape"} | {name: f"{name}_mape" for name in models}
    report = store.write("model_report", report.withColumn("best_model", ev.lowest_error(errors)), keys=["vpn"])

    chosen = report.select("vpn", "best_model")
    predicted = plan.routed_prediction(chosen).select("vpn", "predicted_qty")
    for name, model in models.items():
        series = plan.full_arrays.join(chosen.where(F.col("best_model") == name), "vpn", "left_semi")
        own = forecast_with(series, model, plan.h, name).select("vpn", publish_round("predicted_qty").alias("own"))
        predicted = predicted.join(own, "vpn", "left").select("vpn", F.coalesce("own", "predicted_qty").alias("predicted_qty"))
    columns = [F.col(error).alias(f"{name.replace('sales_vel', 'vel')}_ape") for name, error in errors.items()]
    result = report.join(predicted, "vpn").select("vpn", F.col("gt").alias("actual"), *columns, "best_model", "predicted_qty")
    return store.write("selected_prediction", result, keys=["vpn"])


# ---------------------------------------------------------------- record of past forecasts

def forecast_history(spark: SparkSession, folder: str) -> tuple[PartedTable, PartedTable]:
    """The stored weekly sales and forecasts of every cutoff recorded in ``folder``."""
    return PartedTable(spark, f"{folder}/sales", "cutoff"), PartedTable(spark, f"{folder}/predictions", "cutoff")


def record_forecasts(spark, data_dir, cutoffs: Iterable[dt.date], folder: str) -> None:
    """Add the routed predictions of the cutoffs, and the sales they were made from, to the history in ``folder``.

    A cutoff that is there already has its own rows replaced and no others. One
    scan of the till lines serves all cutoffs of a call; each sees only its
    trailing year.
    """
    cutoffs = [as_date(c) for c in cutoffs]
    sales, predictions = forecast_history(spark, folder)
    mart = MartPlan(spark, data_dir, max(cutoffs))
    weekly = m.basic_style_weekly_sales(m.style_weekly_sales_by_cutoff(mart.tables.sales_detail, cutoffs),
                                        mart.basic_style_keys, mart.in_stock_latest)
    weekly = (weekly.join(mart.item_vpn_map.withColumnRenamed("item", "style"), "style")
              .groupBy("cutoff", "vpn", "order_week").agg(F.sum("qty").alias("qty")))
    sales.write(weekly, replaced=cutoffs, keys=["cutoff", "vpn", "order_week"])
    routed = [SeriesPlan(part, c).routed_prediction().withColumn("cutoff", lit_date(c))
              for c in cutoffs if (part := sales.read(parts=[c])) is not None]
    none = spark.createDataFrame([], "vpn string, predicted_qty double, model string, cutoff date")
    predictions.write(reduce(DataFrame.unionByName, routed, none), replaced=cutoffs, keys=["cutoff", "vpn"])


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded forecast whose quarter is over, with what was sold: cutoff, vpn, predicted_qty, actual_qty, ape.

    A quarter is over once sales up to a cutoff three months later or more are
    recorded; the earliest such record counts. Nothing is trained again.
    """
    sales, predictions = forecast_history(spark, folder)
    scored = []
    for cutoff in sorted(predictions.parts.get(predictions.version, {})):
        later = [c for c in sales.parts.get(sales.version, {}) if c >= shift_months(cutoff, HOLDOUT_MONTHS)]
        if not later:
            continue
        sold = se.window_total(sales.read(parts=[min(later)]), cutoff, min(later), "actual_qty")
        scored.append(predictions.read(parts=[cutoff]).join(sold, "vpn", "left").select(
            "cutoff", "vpn", "predicted_qty", F.coalesce("actual_qty", F.lit(0.0)).alias("actual_qty")))
    none = spark.createDataFrame([], "cutoff date, vpn string, predicted_qty double, actual_qty double")
    return reduce(DataFrame.unionByName, scored, none).withColumn("ape", ape("predicted_qty", "actual_qty"))


def forecast_tracking(spark, data_dir, cutoff=DEFAULT_CUTOFF, quarters: int = 4, history_dir=None) -> DataFrame:
    """Record the forecasts of the cutoff and of the quarters before it, and score those whose quarter is over."""
    folder = history_dir or run_dir(spark, "forecast-history")
    record_forecasts(spark, data_dir, [shift_months(as_date(cutoff), -HOLDOUT_MONTHS * i) for i in range(quarters + 1)], folder)
    return score_history(spark, folder)

"""End-to-end jobs that write their outputs: mart build, classification, train, predict, publish.

Each job takes ``(spark, data_dir)`` and keyword parameters, writes into
``out_dir`` (default: a new folder under the session's shared checkpoint
folder) and returns its main result read back from what it wrote. Writing the
weekly mart once and reading it back cuts the lineage, so every later step of
a job plans from the stored table instead of from the raw tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.operators import classify as cl
from weekcast.operators import coverage as cov
from weekcast.operators import evaluate as ev
from weekcast.operators import forecast as fc
from weekcast.operators import keys as ky
from weekcast.operators import mart as m
from weekcast.operators import publish as pb
from weekcast.operators.arima import auto_ar_forecast
from weekcast.functions.metrics import ape
from weekcast.params import DEFAULT_CUTOFF, HORIZON_WEEKS, as_date, shift_months
from weekcast.plans.mart import MartPlan
from weekcast.plans.models import SeriesPlan, prediction_consistency
from weekcast.session import run_dir
from weekcast.sources.store import TableStore, read_report, write_csv_folder, write_report
from weekcast.sources.tables import Tables

log = logging.getLogger(__name__)

# Months whose cutoff triggers the half-yearly brand review list.
REVIEW_MONTHS = (6, 12)

# Folder name prefix of the published prediction CSV, followed by the cutoff date.
PUBLISHED_PREFIX = "prediction_"

VELOCITY_REPORT_SCHEMA = T.StructType([
    T.StructField("vpn", T.StringType()), T.StructField("gt", T.DoubleType()),
    T.StructField("sales_vel_pred", T.DoubleType()), T.StructField("vel_mape", T.DoubleType())])


def open_store(spark: SparkSession, out_dir: str | None, purpose: str) -> TableStore:
    """The table store of a run's output folder, by default a new one."""
    return TableStore(spark, out_dir or run_dir(spark, purpose))


# ---------------------------------------------------------------- mart

def brand_review_list(mart_sales: DataFrame, info_detail: DataFrame, cutoff: dt.date) -> DataFrame | None:
    """Distinct mart vpns per (brand code, brand name, category label); None unless June/December."""
    if cutoff.month not in REVIEW_MONTHS:
        return None
    rows = info_detail.join(mart_sales.select("vpn").distinct(), "vpn", "left_semi")
    return (rows.groupBy("brand_code", "brand_name", "category")
            .agg(F.count_distinct("vpn").alias("vpn_count")))


def build_mart(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, store: TableStore | None = None,
               as_of=None) -> dict[str, DataFrame]:
    """Build and write the four mart tables (and the review list in June/December).

    Inputs shared by several mart tables are written first and read back in
    their place: the latest in-stock set (the only read of the daily feed)
    and the basic style keys (unique by construction). The style-week sales
    of basic in-stock styles (the one stage that reads the raw till lines)
    come next; the vpn sales and the vpn-style map are both read from that
    table. Neither large input is scanned twice, and a lost executor only
    repeats work after the last written table. The item to vpn map, a filter
    of one dimension table, is cheaper to recompute than to write.
    """
    cutoff = as_date(cutoff)
    store = store or open_store(spark, None, "mart")
    plan = MartPlan(spark, data_dir, cutoff, as_of)
    plan.in_stock_latest = store.write("in_stock_latest", plan.in_stock_latest)
    plan.basic_style_keys = store.write("basic_style_keys", plan.basic_style_keys)
    # Intermediate tables are unique by construction (grouped or distinct);
    # the declared-key checks guard the mart's output tables.
    basic_sales = store.write("basic_style_sales", plan.basic_style_weekly_sales)
    out = {"in_stock_latest": plan.in_stock_latest, "basic_style_keys": plan.basic_style_keys,
           "basic_style_sales": basic_sales,
           "sales": store.write("sales", m.vpn_weekly_sales(basic_sales, plan.item_vpn_map),
                                keys=["vpn", "order_week"])}
    out["vpn_style_map"] = store.write("vpn_style_map", m.vpn_style_map(basic_sales, plan.item_vpn_map),
                                       keys=["vpn", "style"])
    out["vpn_info"] = store.write("vpn_info", plan.vpn_info_detail, keys=["vpn", "brand_code", "brand_name"], nullable=["brand_code", "brand_name"])
    coverage = cov.week_coverage(cov.avg_weekly_sales(out["sales"], plan.as_of), plan.vpn_po, plan.vpn_stock,
                                 out["vpn_info"], plan.latest_po)
    out["week_coverage"] = store.write("week_coverage", coverage, keys=["vpn"])
    review = brand_review_list(out["sales"], out["vpn_info"], cutoff)
    if review is not None:
        out["review_list"] = store.write("review_list", review)
        write_csv_folder(out["review_list"], f"{store.root}/brand_review_{cutoff.isoformat()}")
    return out


def mart_build(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None):
    """Build the weekly demand mart, write its tables, return the written sales table."""
    return build_mart(spark, data_dir, cutoff, open_store(spark, out_dir, "mart"))["sales"]


def week_coverage_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, as_of=None, out_dir=None):
    """Write the stock coverage report per recently selling vpn and return the written table."""
    return open_store(spark, out_dir, "coverage").write("week_coverage", MartPlan(spark, data_dir, cutoff, as_of).week_coverage, keys=["vpn"])


def brand_review(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None):
    """Half-yearly brand review list: distinct mart vpns per brand and category.

    Written only for June or December cutoffs; otherwise an empty result and no file.
    """
    cutoff = as_date(cutoff)
    plan = MartPlan(spark, data_dir, cutoff)
    review = brand_review_list(plan.vpn_weekly_sales, plan.vpn_info_detail, cutoff)
    if review is None:
        return spark.createDataFrame([], "brand_code string, brand_name string, category string, vpn_count bigint")
    store = open_store(spark, out_dir, "review")
    written = store.write("review_list", review)
    write_csv_folder(written, f"{store.root}/brand_review_{cutoff.isoformat()}")
    return written


def mart_sales_table(spark, data_dir, cutoff, store: TableStore, mart_dir: str | None = None) -> DataFrame:
    """The mart's sales: those that ``mart_build`` wrote to ``mart_dir`` for this cutoff, or built anew."""
    if mart_dir:
        return TableStore(spark, mart_dir).read("sales")
    return store.write("sales", MartPlan(spark, data_dir, cutoff).vpn_weekly_sales, keys=["vpn", "order_week"])


def spine_fixed_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, end=None, start=None, out_dir=None, mart_dir=None):
    """Dense weekly series for every vpn over one shared window; ``end`` defaults to the train end.

    The window's bounds and the series are both read from the stored sales.
    """
    store = open_store(spark, out_dir, "spine")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    return plan.spine_fixed(end or plan.split.train_end, start)


# ---------------------------------------------------------------- classification

def trend_classification_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, train_end=None, out_dir=None, mart_dir=None):
    """Classify every mart vpn by demand pattern and history length; write the table and counts."""
    store = open_store(spark, out_dir, "trend")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff, train_end)
    table = store.write("trend_classification", plan.trend_classification, keys=["vpn"])
    counts = store.write("trend_class_counts", cl.class_counts(table))
    log.info("trend classification counts: %s", [r.asDict() for r in counts.collect()])
    return table


def history_flag_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, train_end=None, out_dir=None, mart_dir=None):
    """Flag every mart vpn by history length up to the training end; write the table and counts."""
    store = open_store(spark, out_dir, "history")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff, train_end)
    table = store.write("history_flag", plan.history_flag, keys=["vpn"])
    counts = store.write("history_counts", table.groupBy("history").agg(F.count(F.lit(1)).alias("n")))
    log.info("history flag counts: %s", [r.asDict() for r in counts.collect()])
    return table


# ---------------------------------------------------------------- train / predict / publish

def train(spark, data_dir, cutoff=DEFAULT_CUTOFF, store: TableStore | None = None,
          mart_dir: str | None = None) -> dict[str, DataFrame]:
    """Fit velocity, automatic smoothing and Croston on the training window, score, pick the best.

    Writes one report per model under mode 'train' and the best-model report.
    """
    cutoff = as_date(cutoff)
    store = store or open_store(spark, None, "train")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    best = store.write("best_model_report", plan.best_model_report, keys=["vpn"])
    vel = best.select("vpn", "gt", "sales_vel_pred", "vel_mape")
    reports = f"{store.root}/reports"
    write_report(vel, reports, "train", cutoff, "sales_vel")
    for model in ("ets", "croston"):
        fitted = best.where(F.col(f"{model}_predicted_qty").isNotNull()).select(
            "vpn", F.col("gt").alias("actual"), F.col(f"{model}_predicted_qty").alias("predicted"),
            F.col(f"{model}_mape").alias("ape"))
        write_report(fitted, reports, "train", cutoff, f"{model}_models")
    write_report(best, reports, "train", cutoff, "best_model")
    return {"best_model_report": best, "velocity_report": vel, "sales": plan.weekly}


def train_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, mart_dir=None):
    """Train job: returns the best-model report per vpn."""
    return train(spark, data_dir, cutoff, open_store(spark, out_dir, "train"), mart_dir)["best_model_report"]


def publish_csv(table: DataFrame, store: TableStore, cutoff: dt.date, model: str) -> None:
    """Write a prediction as header CSV in two places, both named by the cutoff: among the reports and as published.

    A repeated run replaces its report; what has been published stays, and the
    new file gets the next number.
    """
    write_report(table, f"{store.root}/reports", "predict", cutoff, model)
    write_csv_folder(table, f"{store.root}/published/{PUBLISHED_PREFIX}{cutoff.isoformat()}", numbered=True)


def predict(spark, data_dir, cutoff=DEFAULT_CUTOFF, store: TableStore | None = None,
            best: DataFrame | None = None, mart_dir: str | None = None) -> DataFrame:
    """Refit each valid vpn's chosen model to the cutoff, forecast, fall back to velocity, round and clamp.

    ``best`` (vpn, best_model) is the choice of an earlier train run; without
    it that run is made first. ``mart_dir``: see ``mart_sales_table``. The
    prediction is written as a table and as CSV (``publish_csv``).
    """
    cutoff = as_date(cutoff)
    store = store or open_store(spark, None, "predict")
    if best is None:
        best = train(spark, data_dir, cutoff, store, mart_dir)["best_model_report"]
    known = "sales" in store.versions and not mart_dir
    plan = SeriesPlan(store.read("sales") if known else mart_sales_table(spark, data_dir, cutoff, store, mart_dir), cutoff)
    routed = store.write("prediction", plan.routed_prediction(best.select("vpn", "best_model")), keys=["vpn"])
    publish_csv(routed.select("vpn", "predicted_qty"), store, cutoff, "routed")
    return routed


def predict_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, train_dir=None, mart_dir=None):
    """Predict job: the routed, rounded and clamped 12-week prediction per vpn.

    ``train_dir`` and ``mart_dir`` are the output folders of earlier train and
    ``mart_build`` runs for this cutoff; what is not given is made first.
    """
    best = TableStore(spark, train_dir).read("best_model_report") if train_dir else None
    return predict(spark, data_dir, cutoff, open_store(spark, out_dir, "predict"), best, mart_dir)


def stored_prediction(spark, data_dir, cutoff: dt.date, store: TableStore, predict_dir: str | None = None,
                      mart_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored prediction (vpn, predicted_qty) and the weekly sales it belongs to.

    ``predict_dir`` is the output folder of an earlier predict run for this
    cutoff, ``mart_dir`` that of the mart it started from, if it did not build
    one itself. Without ``predict_dir`` that run is made first, into ``store``.
    Raises ``CoverageError`` when predictions and sales cover different vpns.
    """
    source = TableStore(spark, predict_dir) if predict_dir else store
    if not predict_dir:
        predict(spark, data_dir, cutoff, store, mart_dir=mart_dir)
    prediction = source.read("prediction").select("vpn", "predicted_qty")
    sales = (TableStore(spark, mart_dir) if mart_dir else source).read("sales")
    pb.require_same_vpns(prediction_consistency(prediction, sales))
    return prediction, sales


def publish_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, predict_dir=None, mart_dir=None, history_dir=None):
    """Check predictions cover exactly the mart vpns, then add history, display and lead-time quantities.

    For ``predict_dir`` and ``mart_dir`` see ``stored_prediction``;
    ``history_dir`` is the output folder of an earlier history flag run.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "publish")
    prediction, sales = stored_prediction(spark, data_dir, cutoff, store, predict_dir, mart_dir)
    history = (TableStore(spark, history_dir).read("history_flag") if history_dir
               else store.write("history_flag", SeriesPlan(sales, cutoff).history_flag, keys=["vpn"]))
    display = pb.display_qty(Tables(spark, data_dir).business_list)
    return store.write("business_output", pb.lead_time_adjust(prediction, history, display, HORIZON_WEEKS))


# ---------------------------------------------------------------- experiments

def backtest_summary(spark, data_dir, cutoff=DEFAULT_CUTOFF, origins: int = 4, out_dir=None):
    """Train-mode scoring repeated at rolling cutoffs, summarised per cutoff and model.

    The cutoffs are the given one and 1 .. origins-1 calendar months before it
    (same day of the month, clamped to the month's length). At each, the series
    of its own trailing year are split, velocity, automatic smoothing and
    Croston are scored on that cutoff's hold-out and the best is chosen, exactly
    as the train job does; the per-vpn reports of all cutoffs are written as one
    table keyed by (cutoff, vpn), and the summary (vpns scored, mean and median
    error, times chosen) is written and returned. It shows whether a model's
    lead holds across origins. One scan of the till lines gives the weekly sales
    of all cutoffs, written by cutoff, so each report reads only its own.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "backtest")
    cutoffs = [shift_months(cutoff, -k) for k in range(origins)]
    mart = MartPlan(spark, data_dir, cutoff)
    by_cutoff = m.basic_style_weekly_sales(m.style_weekly_sales_by_cutoff(mart.tables.sales_detail, cutoffs),
                                           mart.basic_style_keys, mart.in_stock_latest)
    weekly = store.write("sales_by_cutoff", by_cutoff.join(mart.item_vpn_map.withColumnRenamed("item", "style"), "style")
                         .groupBy("cutoff", "vpn", "order_week").agg(F.sum("qty").alias("qty")), partition_by=["cutoff"])
    reports = [SeriesPlan(weekly.where(F.col("cutoff") == F.lit(c)), c).best_model_report.withColumn("cutoff", F.lit(c))
               for c in cutoffs]
    per_vpn = functools.reduce(DataFrame.unionByName, reports)
    table = store.write("backtest_reports", per_vpn, keys=["cutoff", "vpn"])
    return store.write("backtest_summary", ev.backtest_summary(table), keys=["cutoff", "model"])


def intermittent_experiment(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """ADIDA, Croston, IMAPA and TSB on every valid vpn, each scored against the hold-out actuals."""
    plan = SeriesPlan.from_tables(spark, data_dir, cutoff)
    ys = F.col("ys")
    fits = plan.train_arrays.select(
        "vpn", fc.adida_forecast(ys, plan.h).alias("adida"), fc.croston_forecast(ys, plan.h).alias("croston"),
        fc.imapa_forecast(ys, plan.h).alias("imapa"), fc.tsb_forecast(ys, plan.h).alias("tsb"))
    joined = fits.join(plan.ground_truth, "vpn", "left")
    models = ["adida", "croston", "imapa", "tsb"]
    return joined.select("vpn", "gt", *models, *[ape(c, "gt").alias(f"{c}_ape") for c in models])


def arima_experiment(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, min_weeks=24):
    """Non-seasonal AR order search for vpns with more than ``min_weeks`` training weeks, against velocity.

    Each long enough training series gets its differencing and AR order chosen
    (``operators.arima``); the fitted models are saved as one table keyed by
    vpn (order, coefficients, the last p + d weekly values, AICc, 12-week
    total), enough to forecast again without the series
    (``arima.forecast_from_models``). The report has a row per
    mart vpn: hold-out actual, velocity forecast and error, and the AR forecast
    and error where a model was fitted.
    """
    store = open_store(spark, out_dir, "arima")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store), cutoff)
    long_series = plan.arrays(plan.split.train_end, valid_only=False).where(F.col("n") > min_weeks)
    fitted = store.write("arima_models", auto_ar_forecast(long_series, plan.h), keys=["vpn"])
    report = (plan.velocity_report
              .join(fitted.select("vpn", F.col("predicted_qty").alias("model_pred"), "p", "d"), "vpn", "left")
              .select("vpn", "gt", "sales_vel_pred", "vel_mape", "model_pred",
                      ape("model_pred", "gt").alias("model_mape"), "p", "d"))
    return store.write("arima_report", report, keys=["vpn"])


# ---------------------------------------------------------------- model table, reports, upsert

def croston_model_table(spark, data_dir, cutoff=DEFAULT_CUTOFF, alpha=0.1, out_dir=None, horizon=12):
    """Fit Croston per valid vpn, save the states as one model table, reload and forecast from it.

    The forecast is computed from the reloaded table alone (no refit) and
    written next to it; the reloaded model table is returned.
    """
    store = open_store(spark, out_dir, "models")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store), cutoff)
    table = (plan.train_arrays.select("vpn", "n", fc.croston_state(F.col("ys"), alpha).alias("st"))
             .select("vpn", F.lit("croston").alias("model"), F.lit(float(alpha)).alias("alpha"),
                     F.col("st.q").alias("q"), F.col("st.p").alias("p"), F.col("n").cast("long").alias("n"),
                     F.lit(plan.split.train_end).alias("trained_to")))
    stored = store.write("croston_models", table, keys=["vpn"])
    store.write("croston_predictions", forecast_from_model_table(stored, horizon), keys=["vpn"])
    return stored


def forecast_from_model_table(models: DataFrame, horizon: int) -> DataFrame:
    """h-week Croston forecast from stored states, without refitting."""
    return models.select("vpn", fc.croston_from_state(F.col("q"), F.col("p"), horizon).alias("predicted_qty"))


def ets_model_table(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, horizon=12):
    """Fit automatic smoothing per valid vpn, save the chosen models as one table, reload and forecast.

    Each row keeps the chosen family and parameters with the fit's final level
    and trend, so the forecast is computed from the reloaded table alone (no
    refit) and written next to it; the reloaded model table is returned.
    """
    store = open_store(spark, out_dir, "models")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store), cutoff)
    table = (plan.train_arrays.select("vpn", "n", fc.ets_auto(F.col("ys"), plan.h).alias("e"))
             .select("vpn", "e.model", "e.alpha", "e.beta", "e.phi", "e.level", "e.trend", "e.aicc",
                     F.col("n").cast("long").alias("n"), F.lit(plan.split.train_end).alias("trained_to")))
    stored = store.write("ets_models", table, keys=["vpn"])
    store.write("ets_predictions", ets_forecast_from_model_table(stored, horizon), keys=["vpn"])
    return stored


def ets_forecast_from_model_table(models: DataFrame, horizon: int) -> DataFrame:
    """h-week smoothing forecast from stored level, trend and damping, without refitting."""
    return models.select("vpn", fc.ets_from_state(F.col("level"), F.col("trend"), F.col("phi"),
                                                  horizon).alias("predicted_qty"))


def report_csv_roundtrip(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, mode="train"):
    """Write the velocity report as header CSV under mode/cutoff/model and read it back typed."""
    cutoff = as_date(cutoff)
    root = out_dir or run_dir(spark, "reports")
    report = SeriesPlan.from_tables(spark, data_dir, cutoff).velocity_report
    write_report(report, root, mode, cutoff, "sales_vel")
    return read_report(spark, root, VELOCITY_REPORT_SCHEMA, mode, cutoff, "sales_vel")


def sales_upsert_merge(spark, data_dir, cutoff=DEFAULT_CUTOFF, split_time="2025-06-01T00:00:00Z",
                       out_dir=None, rounds: int = 1):
    """Upsert late and new style-week totals into the style-week table built before ``split_time``.

    The old table holds totals of lines ingested before the split; the batch
    holds, for each (style, week) touched by a later line, the totals over all
    of its lines: the old totals plus those of the later lines, so only the
    later lines are read again, never the whole history. The merged version
    equals a full rebuild; repeating the upsert (``rounds`` > 1) leaves it
    unchanged.
    """
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "upsert")
    sales = Tables(spark, data_dir).sales_detail
    split = F.to_timestamp(F.lit(split_time))
    keys = ["style", "order_week"]
    old = store.write("style_weekly_sales",
                      m.style_weekly_sales(sales.where(F.col("ingested_at") < split), cutoff, with_lines=True),
                      keys=keys)
    delta = m.style_weekly_sales(sales.where(F.col("ingested_at") >= split), cutoff, with_lines=True)
    # Written once: the key check, the search for replaced rows and the merge then read it.
    batch = store.write("late_sales", m.add_weekly_totals(old, delta, keys))
    current = old
    for _ in range(max(rounds, 1)):
        current = store.write("style_weekly_sales", ky.upsert(current, batch, keys), keys=keys)
    return current


# ---------------------------------------------------------------- reports and checked writes

MODEL_REPORT_SCHEMA = T.StructType([
    T.StructField("vpn", T.StringType()), T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()), T.StructField("ape", T.DoubleType())])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("vpn", T.StringType()), T.StructField("predicted_qty", T.DoubleType())])


def velocity_report_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None):
    """Velocity hold-out report written as CSV under train/<cutoff>/sales_vel and read back typed."""
    return report_csv_roundtrip(spark, data_dir, cutoff, out_dir, "train")


def croston_report_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None):
    """Croston hold-out report written as CSV under train/<cutoff>/croston_models and read back typed."""
    cutoff = as_date(cutoff)
    root = out_dir or run_dir(spark, "reports")
    plan = SeriesPlan.from_tables(spark, data_dir, cutoff)
    write_report(plan.report(plan.croston()), root, "train", cutoff, "croston_models")
    return read_report(spark, root, MODEL_REPORT_SCHEMA, "train", cutoff, "croston_models")


def ets_report_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None):
    """Automatic smoothing hold-out report written as CSV under train/<cutoff>/ets_models and read back typed."""
    cutoff = as_date(cutoff)
    root = out_dir or run_dir(spark, "reports")
    plan = SeriesPlan.from_tables(spark, data_dir, cutoff)
    write_report(plan.report(plan.ets_choice().select("vpn", "predicted_qty")), root, "train", cutoff, "ets_models")
    return read_report(spark, root, MODEL_REPORT_SCHEMA, "train", cutoff, "ets_models")


def velocity_prediction_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None):
    """Published velocity prediction, written as a table and as CSV (``publish_csv``); returns the written table."""
    cutoff = as_date(cutoff)
    store = open_store(spark, out_dir, "velocity-prediction")
    plan = SeriesPlan(mart_sales_table(spark, data_dir, cutoff, store), cutoff)
    table = store.write("prediction", plan.velocity_prediction(), keys=["vpn"])
    publish_csv(table, store, cutoff, "sales_vel")
    return table


def prediction_consistency_job(spark, data_dir, cutoff=DEFAULT_CUTOFF, out_dir=None, predict_dir=None):
    """Compare the vpns of a stored prediction with those of the stored sales; any difference raises ``CoverageError``.

    ``predict_dir`` is the output folder of an earlier predict or velocity
    prediction run; without it the latter is made first. Returns the
    differences, so an empty table.
    """
    if not predict_dir:
        predict_dir = out_dir or run_dir(spark, "consistency")
        velocity_prediction_job(spark, data_dir, cutoff, predict_dir)
    source = TableStore(spark, predict_dir)
    mismatch = prediction_consistency(source.read("prediction"), source.read("sales"))
    pb.require_same_vpns(mismatch)
    return mismatch


def checked_write(spark, df: DataFrame, name: str, keys: list[str], out_dir=None) -> DataFrame:
    """Key violations of ``df``; the table is written only when there are none.

    The violations are themselves written (``<name>_key_violations``) and read
    back, so the check runs once, nothing stays cached, and the result is
    returned (empty when the write went ahead).
    """
    store = open_store(spark, out_dir, "checked")
    bad = store.write(f"{name}_key_violations", ky.key_violations(df, keys))
    if bad.isEmpty():
        store.write(name, df)
    else:
        log.warning("write of %s refused: key %s has NULL or repeated values", name, keys)
    return bad


def key_check_job(spark, data_dir, table="sales_detail", keys=("dtl_id",), out_dir=None):
    """Key violations of an input table; the table is copied to the store only when there are none."""
    return checked_write(spark, Tables(spark, data_dir).get(table), table, list(keys), out_dir)

"""Hold-out evaluation, model choice and routed prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.metrics import ape, publish_round

# Model names in tie-break order: on equal error the earlier one wins.
MODEL_ORDER = ("sales_vel", "ets", "croston")

BEST_REPORT_COLUMNS = ["vpn", "gt", "sales_vel_pred", "vel_mape", "ets_predicted_qty", "ets_mape",
                       "croston_predicted_qty", "croston_mape", "best_model"]


def velocity(stats: DataFrame, h: int = 12) -> DataFrame:
    """Mean weekly demand of the dense series (zeros included) and h times it.

    ``stats`` is the per-vpn output of ``series_stats`` for the chosen end week;
    weekly_sales is NULL when the cut series is empty.
    """
    weekly = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return stats.select("vpn", weekly.cast("double").alias("weekly_sales"),
                        (F.lit(float(h)) * weekly).cast("double").alias("sales_vel_pred"))


def velocity_report(gt: DataFrame, vel: DataFrame) -> DataFrame:
    """vpn, gt, sales_vel_pred, vel_mape for every vpn of ``gt``."""
    return (gt.join(vel.select("vpn", "sales_vel_pred"), "vpn", "left")
            .select("vpn", "gt", "sales_vel_pred", ape("sales_vel_pred", "gt").alias("vel_mape")))


def model_report(forecasts: DataFrame, gt: DataFrame) -> DataFrame:
    """vpn, actual, predicted, ape for every vpn of ``forecasts`` (column predicted_qty)."""
    return (forecasts.select("vpn", F.col("predicted_qty").alias("predicted"))
            .join(gt.select("vpn", F.col("gt").alias("actual")), "vpn", "left")
            .select("vpn", F.coalesce("actual", F.lit(0.0)).alias("actual"), "predicted",
                    ape("predicted", F.coalesce("actual", F.lit(0.0))).alias("ape")))


def lowest_error(models: dict[str, str]):
    """Name of the model with the lowest error; ``models`` maps each name to its error column.

    The first model is the fallback: where its error is undefined, it is
    chosen. Undefined errors of the others are skipped; ties go to the earlier
    model.
    """
    cands = F.array(*[F.struct(F.col(c).alias("ape"), F.lit(i).alias("ord"), F.lit(name).alias("name"))
                      for i, (name, c) in enumerate(models.items())])
    defined = F.filter(cands, lambda x: x["ape"].isNotNull())
    fallback, error = next(iter(models.items()))
    return F.when(F.col(error).isNull(), F.lit(fallback)).otherwise(F.array_min(defined)["name"])


def best_model_column(vel_ape: str, ets_ape: str, croston_ape: str):
    """Name of the built-in model with the lowest error, ``sales_vel`` being the fallback."""
    return lowest_error(dict(zip(MODEL_ORDER, (vel_ape, ets_ape, croston_ape))))


def best_model_report(vel_report: DataFrame, ets_report: DataFrame, croston_report: DataFrame) -> DataFrame:
    """Wide report per vpn: actuals, the three forecasts, their errors and the chosen model."""
    ets = ets_report.select("vpn", F.col("predicted").alias("ets_predicted_qty"), F.col("ape").alias("ets_mape"))
    cro = croston_report.select("vpn", F.col("predicted").alias("croston_predicted_qty"),
                                F.col("ape").alias("croston_mape"))
    wide = vel_report.join(ets, "vpn", "left").join(cro, "vpn", "left")
    return wide.withColumn("best_model", best_model_column("vel_mape", "ets_mape", "croston_mape")).select(
        *BEST_REPORT_COLUMNS)


def route_predictions(best: DataFrame, model_forecasts: DataFrame, vel: DataFrame) -> DataFrame:
    """Each vpn's chosen-model forecast, velocity for the rest; rounded half-even and clamped at 0.

    ``best``: vpn, best_model. ``model_forecasts``: vpn, model, predicted_qty for the
    refitted models. ``vel``: vpn, sales_vel_pred for every vpn.
    """
    chosen = (model_forecasts.join(best.select("vpn", F.col("best_model").alias("model")), ["vpn", "model"]))
    rest = (vel.join(chosen.select("vpn"), "vpn", "left_anti")
            .select("vpn", F.lit("sales_vel").alias("model"), F.col("sales_vel_pred").alias("predicted_qty")))
    routed = chosen.select("vpn", "model", "predicted_qty").unionByName(rest)
    return routed.select("vpn", publish_round("predicted_qty").alias("predicted_qty"), "model")


# Models of the best-model report and their error columns, in report order.
REPORT_MODELS = (("sales_vel", "vel_mape"), ("ets", "ets_mape"), ("croston", "croston_mape"))


def backtest_summary(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (cutoff, model) over best-model reports of several cutoffs: vpns scored, error summary, wins.

    ``reports`` holds best-model report rows with a ``cutoff`` column. Each
    row is split into one row per model; vpns = rows with a defined error,
    mean_ape and median_ape over those (the median from a bounded sketch,
    ``percentile_approx``, exact while a group has fewer values than
    ``accuracy``), chosen = vpns whose chosen model it is. Every group is
    combined per task before the shuffle, so group size does not matter.
    """
    per_model = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("ape"))
                                    for m, c in REPORT_MODELS]))
    long = (reports.select("cutoff", "best_model", per_model.alias("s"))
            .select("cutoff", "s.model", "s.ape", (F.col("s.model") == F.col("best_model")).alias("won")))
    return (long.groupBy("cutoff", "model")
            .agg(F.count("ape").alias("vpns"), F.avg("ape").alias("mean_ape"),
                 F.percentile_approx("ape", 0.5, accuracy).alias("median_ape"),
                 F.count_if("won").alias("chosen")))

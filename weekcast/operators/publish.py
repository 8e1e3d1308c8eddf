"""Business output: display quantities, lead-time adjustment and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.metrics import whole_number

# Sentinel in the display column for lines sold online only (no shelf display).
ONLINE = "Online"


def display_qty(business_list: DataFrame) -> DataFrame:
    """Total minimum display quantity per business-list line: per-store quantity x stores.

    Lines without a display quantity are dropped; ``Online`` counts as 0. Both
    numbers are whole numbers after trimming spaces, else the total is NULL, as
    it is where the product exceeds an integer.
    """
    per_store = F.when(F.col("min_display") == ONLINE, F.lit(0)).otherwise(whole_number("min_display"))
    return (business_list.where(F.col("min_display").isNotNull())
            .select("vpn", F.try_multiply(per_store, whole_number("stores")).alias("total_display_qty"),
                    "lead_weeks"))


def lead_time_adjust(predictions: DataFrame, history: DataFrame | None, display: DataFrame,
                     horizon_weeks: int = 12, apply_lead_time: bool = True) -> DataFrame:
    """Predictions with history flag, display quantity and the lead-time adjusted quantity.

    adjusted = predicted / horizon x lead weeks when the lead time is known, else
    the prediction itself. A vpn with several display lines gets one row per line.
    ``history`` may be None where the predictions carry history and train_end themselves.
    ``apply_lead_time=False`` keeps the prediction everywhere, which is what a
    test of the lead time against NaN by inequality does in practice.
    """
    known = predictions if history is None else predictions.join(history.select("vpn", "history", "train_end"), "vpn", "left")
    joined = known.join(display, "vpn", "left")
    timed = F.col("lead_weeks").isNotNull() & F.lit(apply_lead_time)
    adjusted = F.when(timed, F.col("predicted_qty") / horizon_weeks * F.col("lead_weeks")).otherwise(
        F.col("predicted_qty"))
    return joined.select("vpn", "predicted_qty", "history", "train_end", "total_display_qty", "lead_weeks",
                         adjusted.alias("adjusted_predicted_qty"))


class CoverageError(ValueError):
    """Raised when published predictions and input series cover different vpns."""


def require_same_vpns(mismatch: DataFrame) -> None:
    """Raise when the symmetric difference of two vpn sets has any row."""
    if not mismatch.isEmpty():
        sample = [r.asDict() for r in mismatch.limit(5).collect()]
        raise CoverageError(f"predictions and sales cover different vpns, e.g. {sample}")

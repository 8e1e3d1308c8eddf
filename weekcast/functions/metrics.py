"""Scalar expressions for errors, rounding and business quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ape(predicted, actual) -> Column:
    """Absolute percentage error |p / a - 1| * 100; NULL when a is 0 or either side is NULL."""
    return F.abs(F.try_divide(_c(predicted), F.nullif(_c(actual), F.lit(0.0))) - 1) * 100


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_c(num), F.nullif(_c(den), F.lit(0)))


def publish_round(col) -> Column:
    """Round half to even to a whole number, then 0 for negative, NULL or NaN."""
    r = F.bround(_c(col), 0)
    return F.when(r.isNull() | F.isnan(r) | (r < 0), F.lit(0.0)).otherwise(r)


def whole_number(col) -> Column:
    """Text read as a whole number after trimming spaces; NULL when it is not one."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def key_base64(col) -> Column:
    """Standard padded base64 of the UTF-8 bytes of a text key (path-safe model folder name)."""
    return F.base64(F.encode(_c(col), "UTF-8"))

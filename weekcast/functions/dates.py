"""Date expressions on columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ymd(col) -> Column:
    """Parse ``yyyyMMdd`` text to a date; anything that is not such a date gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def ymd_text(day: dt.date) -> str:
    """A date as ``yyyyMMdd`` text, for range filters on raw text that push down to Parquet."""
    return day.strftime("%Y%m%d")


def monday(col) -> Column:
    """Monday on or before a date (ISO week start), computed on dates only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def lit_date(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def weeks_between(start: Column, end: Column) -> Column:
    """Number of Mondays from start to end inclusive, both Mondays; 0 when end < start."""
    return F.greatest(F.floor(F.datediff(end, start) / 7) + 1, F.lit(0)).cast("long")

"""Calendar attributes of weeks: sale months, month indicators and holidays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.holidays import general_holidays

# Sale months of the business calendar (June and December).
SALE_MONTHS = (6, 12)

# Years whose holidays are known by rule, unless a caller has a list.
HOLIDAY_YEARS = range(2012, 2062)

# Hong Kong general holidays 2023-2025 as gazetted, including substitute days.
HK_GENERAL_HOLIDAYS = (
    "2023-01-02", "2023-01-23", "2023-01-24", "2023-01-25", "2023-04-05", "2023-04-07",
    "2023-04-08", "2023-04-10", "2023-05-01", "2023-05-26", "2023-06-22", "2023-07-01",
    "2023-09-30", "2023-10-02", "2023-10-23", "2023-12-25", "2023-12-26",
    "2024-01-01", "2024-02-10", "2024-02-12", "2024-02-13", "2024-03-29", "2024-03-30",
    "2024-04-01", "2024-04-04", "2024-05-01", "2024-05-15", "2024-06-10", "2024-07-01",
    "2024-09-18", "2024-10-01", "2024-10-11", "2024-12-25", "2024-12-26",
    "2025-01-01", "2025-01-29", "2025-01-30", "2025-01-31", "2025-04-04", "2025-04-18",
    "2025-04-19", "2025-04-21", "2025-05-01", "2025-05-05", "2025-05-31", "2025-07-01",
    "2025-10-01", "2025-10-07", "2025-10-29", "2025-12-25", "2025-12-26",
)


def sales_period(col) -> Column:
    """1 when the date falls in a sale month (June or December), else 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.month(c).isin(*SALE_MONTHS).cast("int")


def month_one_hot(df: DataFrame, date_col: str, prefix: str = "month_") -> DataFrame:
    """Add twelve 0/1 month indicator columns; same-named input columns are replaced.

    The set of months is fixed, so this is a single projection (no pivot, no shuffle).
    """
    names = [f"{prefix}{i}" for i in range(1, 13)]
    kept = [c for c in df.columns if c not in names]
    month = F.month(F.col(date_col))
    return df.select(*kept, *[(month == i).cast("int").alias(n) for i, n in zip(range(1, 13), names)])


def holiday_table(spark: SparkSession, dates=None) -> DataFrame:
    """A one-column ``holiday DATE`` table from a list of dates, by default the general holidays of half a century."""
    if dates is None:
        dates = [day for year in HOLIDAY_YEARS for day in general_holidays(year)]
    rows = [(dt.date.fromisoformat(d) if isinstance(d, str) else d,) for d in dates]
    return spark.createDataFrame(rows, "holiday date")

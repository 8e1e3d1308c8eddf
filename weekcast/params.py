"""Run parameters: cutoff date, train/test windows and fixed business settings."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

# Default cutoff (last day of known sales) when a caller gives none.
DEFAULT_CUTOFF = dt.date(2025, 6, 30)

# Forecast horizon in weeks and the hold-out length in calendar months.
HORIZON_WEEKS = 12
HOLDOUT_MONTHS = 3

# Sales history kept per run: trailing days up to the cutoff, both ends included.
HISTORY_DAYS = 365

# Core stores whose till lines feed the mart (store codes as text).
CORE_STORES = ("148", "168", "188", "210", "228")

# Home region of the product feed and home VAT region of warehouses.
HOME_REGION = "hk"
HOME_VAT_REGION = 10

# Item attribute marking a basic (always stocked) item: attribute id, value.
BASIC_ATTRIBUTE = (221, 3)

# Business unit group whose departments are in scope.
LIFESTYLE_GROUP = "Lifestyle"


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift, clamped to the end of the target month.

    2025-05-31 shifted by -3 gives 2025-02-28, like Spark's add_months.
    """
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def week_start(day: dt.date) -> dt.date:
    """Monday on or before the day."""
    return day - dt.timedelta(days=day.weekday())


@dataclass(frozen=True)
class Split:
    """Train, test and prediction windows derived from one cutoff.

    train_end is the cutoff minus the hold-out months; the test window is
    [train_end, cutoff], both inclusive, so a Monday train_end lies in both.
    Series are valid for model fitting when their first week is on or before
    ``valid_first_week_limit`` (three more months back).
    """

    cutoff: dt.date
    train_end: dt.date
    test_start: dt.date
    test_end: dt.date
    predict_end: dt.date
    valid_first_week_limit: dt.date

    @classmethod
    def from_cutoff(cls, cutoff=DEFAULT_CUTOFF, train_end=None, gap_days: int = 0) -> "Split":
        """Windows of ``cutoff``; ``gap_days`` > 0 starts the test window that many days after train_end."""
        c = as_date(cutoff)
        t = as_date(train_end) if train_end is not None else shift_months(c, -HOLDOUT_MONTHS)
        return cls(
            cutoff=c,
            train_end=t,
            test_start=t + dt.timedelta(days=gap_days),
            test_end=c,
            predict_end=shift_months(c, HOLDOUT_MONTHS),
            valid_first_week_limit=shift_months(t, -HOLDOUT_MONTHS),
        )

"""Calendar features. Weeks start on Sunday throughout."""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period of the seasonal cycle; not adjusted for leap years.
_DAYS_PER_CYCLE = 365.0


def date_literal(date: datetime.date | None) -> Column:
    """Return `date` as a literal. Unlike `lit`, this gives a typed null and accepts years before 1000 (from typos)."""
    return F.lit(date and date.isoformat()).cast("date")


def week_start(date: Column) -> Column:
    """Return the Sunday on or before `date`."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def calendar_features(date: Column) -> dict[str, Column]:
    """Return the calendar features of `date`, keyed by column name.

    `dow` ranges from 1 (Sunday) to 7. `week` ranges from 0 to 53: unlike ISO weeks, the days before
    the year's first Sunday are week 0.
    """
    weekday = F.dayofweek(date)
    day_of_year = F.dayofyear(date)
    angle = day_of_year * math.tau / _DAYS_PER_CYCLE
    return {
        "dow": weekday.cast("bigint"),
        "week": F.floor((day_of_year + 7 - weekday) / 7),
        "month": F.month(date).cast("bigint"),
        "quarter": F.quarter(date).cast("bigint"),
        "year": F.year(date).cast("bigint"),
        "sin_doy": F.sin(angle),
        "cos_doy": F.cos(angle),
    }

"""Chronological train, calibration and test splits that prevent leakage of future data."""

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal

TRAIN, CAL, TEST = SPLITS = ("train", "cal", "test")

# Fractions of the dates used for training and calibration; the remainder is used for testing.
SPLIT_FRACTIONS = (0.70, 0.15)
# With fewer dates than this, calibration and test get one date each.
_SMALL_DATE_COUNT = 10


@dataclass(frozen=True)
class DateSplit:
    """Inclusive end dates of the train and calibration splits; all later dates are in the test split."""

    train_end: datetime.date
    cal_end: datetime.date

    def holds(self, split: str) -> Column:
        """Return a predicate for the rows in `split`, as a plain date range that can be pushed down to the scan."""
        date = F.col("date")
        train_end = date_literal(self.train_end)
        cal_end = date_literal(self.cal_end)
        if split == TRAIN:
            return date <= train_end
        return (
            (date > train_end) & (date <= cal_end) if split == CAL else date > cal_end
        )

    def name(self) -> Column:
        """Return a column with the name of each row's split."""
        return (
            F.when(self.holds(TRAIN), TRAIN).when(self.holds(TEST), TEST).otherwise(CAL)
        )

    def sizes(self, rows_per_date: dict[datetime.date, int]) -> dict[str, int]:
        """Return the row count of each split as `n_train`, `n_cal` and `n_test`."""
        n_train = sum(
            count for date, count in rows_per_date.items() if date <= self.train_end
        )
        n_test = sum(
            count for date, count in rows_per_date.items() if date > self.cal_end
        )
        return {
            "n_train": n_train,
            "n_cal": sum(rows_per_date.values()) - n_train - n_test,
            "n_test": n_test,
        }


def count_by_date(df: DataFrame) -> dict[datetime.date, int]:
    """Return row counts in date order. Only one row per date is collected, regardless of table size."""
    return dict(sorted(df.groupBy("date").count().collect()))


def split_dates(
    dates: list[datetime.date], fractions: tuple[float, float] = SPLIT_FRACTIONS
) -> DateSplit:
    """Split sorted distinct dates by the given fractions; every split gets at least one date."""
    if not dates:
        raise ValueError("The feature table is empty.")
    if len(dates) < len(SPLITS):
        raise ValueError(
            f"The calibration or test split would be empty: 3 dates are needed, found {len(dates)}."
        )
    n_train = len(dates) - 2
    n_before_test = len(dates) - 1
    if len(dates) >= _SMALL_DATE_COUNT:
        train_fraction, cal_fraction = fractions
        n_train = min(n_train, max(1, math.floor(len(dates) * train_fraction)))
        n_before_test = min(
            n_before_test,
            max(n_train + 1, math.floor(len(dates) * (train_fraction + cal_fraction))),
        )
    return DateSplit(dates[n_train - 1], dates[n_before_test - 1])


def default_date_split(features: DataFrame) -> DateSplit:
    """Split a feature table's dates using the default fractions."""
    return split_dates(list(count_by_date(features)))


def summarize_splits(features: DataFrame, split: DateSplit) -> DataFrame:
    """Return the first date, last date, date count and row count of each split."""
    daily_counts = features.groupBy("date").count()
    return daily_counts.groupBy(split.name().alias("split")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_dates"),
        F.sum("count").alias("n_rows"),
    )

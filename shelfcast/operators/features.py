"""Calendar, lag and rolling features. To avoid target leakage, a day's features exclude its own demand."""

import datetime
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_features, date_literal
from shelfcast.operators.cleaning import load_day
from shelfcast.operators.history import (
    build_daily_history,
    history_as_of,
    filter_warmed_up,
    with_history_features,
)
from shelfcast.operators.series import (
    series_window,
    daily_totals,
    fill_missing_days,
    clean_sales,
)
from shelfcast.schema import (
    FEATURE_COLUMNS,
    HISTORY_DAYS,
    LAG_DAYS,
    ROLLING_MEAN_DAYS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    ROLLING_STD_FEATURE,
)

# Absolute tolerance for comparing feature values.
TOLERANCE = 1e-6


def to_feature_rows(history_df: DataFrame) -> DataFrame:
    """Convert rows with `y` and a full `history` to the feature table schema."""
    return (
        with_history_features(history_df)
        .withColumns(calendar_features(F.col("date")))
        .selectExpr(*FEATURE_COLUMNS)
    )


def feature_rows(
    sales: DataFrame, clustered: bool = False, expected_rows: int = 0
) -> DataFrame:
    """Build the feature table: one row per series and day with a full history, partitioned by `build_daily_history`."""
    return to_feature_rows(
        build_daily_history(sales, HISTORY_DAYS, clustered, expected_rows)
    )


def feature_rows_since(sales: DataFrame, start_date: Column) -> DataFrame:
    """Build feature rows from `start_date` onwards, which may vary by series, without computing earlier rows.

    Sales before the lookback window only establish that the series already existed. They become
    zeros on the window's first day, so partial aggregation combines them before the shuffle.
    """
    lookback_start = F.date_sub(start_date, HISTORY_DAYS)
    demand = F.when(F.col("date") >= lookback_start, F.col("y")).otherwise(0.0)
    return feature_rows(
        sales.withColumns({"date": F.greatest("date", lookback_start), "y": demand})
    )


def feature_rows_between(
    sales: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Build feature rows from `start_date` to `end_date`. Later sales are clamped to the next day and pre-aggregated."""
    clamped_df = sales.withColumn(
        "date", F.least("date", F.date_add(date_literal(end_date), 1))
    )
    return feature_rows_since(clamped_df, date_literal(start_date)).filter(
        F.col("date") <= date_literal(end_date)
    )


def next_day_history(sales: DataFrame, today: datetime.date | None) -> DataFrame:
    """Return the `history` of each warmed-up series as of the day after `today`, including long-inactive series."""
    return filter_warmed_up(history_as_of(sales, F.date_add(date_literal(today), 1)))


def next_day_rows(sales: DataFrame, today: datetime.date | None) -> DataFrame:
    """Return the unlabelled feature rows for the day after `today`."""
    return to_feature_rows(next_day_history(sales, today)).drop("y")


def features_as_known(raw_df: DataFrame) -> DataFrame:
    """Return the monitored features with their point-in-time values, based on lines loaded before each row's date.

    Each day's sales are totalled as of the start of each of the next seven days. Lag k then reads
    the total that was available after k days, which avoids an as-of join.
    """
    lag_days, window = range(1, 8), series_window()
    sales = clean_sales(raw_df, F.datediff(load_day(), "date").alias("delay"))
    dense_df = fill_missing_days(
        daily_totals(
            sales,
            *(F.expr(f"sum(if(delay < {k}, y, 0)) as after_{k}") for k in lag_days),
        )
    )
    known_lags = {
        f"known_lag_{k}": F.lag(f"after_{k}", k).over(window) for k in lag_days
    }
    final_features = {
        "lag_1": F.lag("y", 1).over(window),
        "lag_7": F.lag("y", 7).over(window),
        "roll_mean_7": F.sum("y").over(window.rowsBetween(-7, -1)) / 7,
    }
    df = dense_df.withColumns(
        {**final_features, **known_lags, "day_no": F.row_number().over(window)}
    )
    known_mean = (reduce(add, map(F.col, known_lags)) / 7).alias("known_roll_mean_7")
    return df.filter(f"day_no > {HISTORY_DAYS}").select(
        *SERIES_DAY_KEY, *final_features, "known_lag_1", "known_lag_7", known_mean
    )


def any_mismatch(expected: dict[str, Column]) -> Column:
    """Return whether any column differs from its expected value by more than `TOLERANCE`. Nulls are not compared."""
    return reduce(
        or_,
        (F.abs(F.col(name) - value) > TOLERANCE for name, value in expected.items()),
    )


def audit_feature_table(features: DataFrame) -> DataFrame:
    """Count, per series, the missing days and the rows whose features are inconsistent with the table's dates and labels.

    Windows span calendar days rather than rows, and a value is checked only if every day in its window is present.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("date"))

    def over_complete_window(statistic: Column, days: int) -> Column:
        is_complete = F.datediff("date", F.lag("date", days).over(window)) == days
        return F.when(is_complete, statistic.over(window.rowsBetween(-days, -1)))

    expected_lags = {
        f"lag_{days}": F.first("y").over(window.rangeBetween(-days, -days))
        for days in LAG_DAYS
    }
    expected_rolling = {
        f"roll_mean_{days}": over_complete_window(F.avg("y"), days)
        for days in ROLLING_MEAN_DAYS
    }
    expected_rolling[ROLLING_STD_FEATURE] = over_complete_window(
        F.stddev_samp("y"), HISTORY_DAYS
    )
    mismatch_flags = {
        "n_bad_calendar": any_mismatch(calendar_features(F.col("date"))),
        "n_bad_lag": any_mismatch(expected_lags),
        "n_bad_rolling": any_mismatch(expected_rolling),
    }
    counts = (
        features.withColumns(mismatch_flags)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            (F.datediff(F.max("date"), F.min("date")) + 1 - F.count("*")).alias(
                "n_missing_days"
            ),
            *(F.count_if(name).alias(name) for name in mismatch_flags),
        )
    )
    return counts.withColumn("ok", F.greatest("n_missing_days", *mismatch_flags) == 0)

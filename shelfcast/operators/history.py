"""Build the `history` array for each series and day: the demand on the preceding days, most recent first.

All lag and rolling features are computed from this short array, whether for the feature table,
the next-day forecast or streaming state. The input is always *sales*: rows of `date`,
`store_id`, `item_id` and `y`, which need not be aggregated by day.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.layout import with_pushdown_barrier
from shelfcast.schema import (
    HISTORY_DAYS,
    LAG_DAYS,
    ROLLING_MEAN_DAYS,
    ROLLING_FEATURES,
    SERIES_KEY,
    ROLLING_STD_FEATURE,
)
from shelfcast.session import TASK_ROWS, checkpoint, get_limit, get_shuffle_partitions

_LOOKBACK_WEEKS = HISTORY_DAYS // 7
# Daily rows, including features, that a task can sort in memory, as a multiple of the `TASK_ROWS` limit.
_GROUPS_PER_SORT = 2
# Minimum daily rows to justify a separate task, since each task writes its own file per date.
_SMALL_INPUT_DAYS = 50_000


def build_daily_history(
    sales: DataFrame, warm_up: int = 0, clustered: bool = False, expected_rows: int = 0
) -> DataFrame:
    """Return `y` and `history` for every day from `warm_up` days after a series' first date to its last date.

    Days without sales are zero-filled, and series less than 28 days old have a shorter history.
    A sliding window frame would re-aggregate 28 rows for every day. Instead, each series is shuffled,
    gap-filled and lagged as one row per week, and exploded into days only at the end.

    If `clustered`, partitions that share a date hold non-overlapping ranges of series, and the weekly
    rows are computed eagerly. The `expected_rows` estimate bounds the weekly rows per window task.
    """
    lagged_weeks = [
        F.coalesce(F.lag("days", offset).over(_weekly_window()), F.array())
        for offset in range(1, _LOOKBACK_WEEKS + 1)
    ]
    spark = sales.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil(expected_rows / 7 / get_limit(spark, TASK_ROWS)),
    )
    weekly_df = _fill_missing_weeks(
        _group_sales_by_week(sales), n_partitions
    ).withColumn("recent", F.concat("days", *lagged_weeks))
    if clustered:
        warmed_up_df = weekly_df.filter(f"week_end >= first_day + {warm_up}").drop(
            "days"
        )
        weekly_df = _range_partition_weeks(warmed_up_df).withColumn(
            "days", F.slice("recent", 1, 7)
        )
    daily_df = weekly_df.select("*", F.posexplode("days").alias("age", "y")).withColumn(
        "day", F.expr("week_end - age")
    )
    return daily_df.filter(
        f"day between first_day + {warm_up} and coalesce(last_day, day)"
    ).selectExpr(
        "date_from_unix_date(day) as date",
        *SERIES_KEY,
        "y",
        f"slice(recent, age + 2, least(day - first_day, {HISTORY_DAYS})) as history",
    )


def history_as_of(sales: DataFrame, as_of: Column, *aggregates: Column) -> DataFrame:
    """Return each series' `first_date`, its `y` and 28-day `history` on the `as_of` date, and any extra `aggregates`."""
    sales_with_age = sales.withColumns(
        {"as_of": as_of, "age": F.datediff(as_of, "date")}
    )
    history_df = sales_with_age.groupBy("as_of", *SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        F.expr("sum(if(age = 0, y, 0))").alias("y"),
        _daily_totals_by_age(range(1, HISTORY_DAYS + 1)).alias("history"),
        *aggregates,
    )
    return history_df.withColumnRenamed("as_of", "date")


def filter_warmed_up(history_df: DataFrame) -> DataFrame:
    """Filter the output of `history_as_of` to series old enough to have a full history."""
    return history_df.filter(F.datediff("date", "first_date") >= HISTORY_DAYS)


def with_history_features(df: DataFrame) -> DataFrame:
    """Replace `history` with lag and rolling features. Statistics over a short history use the available days."""
    # Unroll the sums so they benefit from code generation; `aggregate` is interpreted.
    history_values = [f"get(history, {index})" for index in range(HISTORY_DAYS)]
    lags = [f"{history_values[days - 1]} as lag_{days}" for days in LAG_DAYS]
    totals = {
        days: " + ".join(f"coalesce({y}, 0)" for y in history_values[:days])
        for days in ROLLING_MEAN_DAYS
    }
    means = [
        f"try_divide({totals[days]}, least(size(history), {days})) as roll_mean_{days}"
        for days in ROLLING_MEAN_DAYS
    ]
    deviations = [
        f"coalesce({y} - roll_mean_{HISTORY_DAYS}, 0)" for y in history_values
    ]
    sum_of_squares = " + ".join(
        f"{deviation} * {deviation}" for deviation in deviations
    )
    stddev = f"sqrt(try_divide({sum_of_squares}, greatest(size(history) - 1, 0))) as {ROLLING_STD_FEATURE}"
    features = df.selectExpr("*", *lags, *means).selectExpr("*", stddev).drop("history")
    return with_pushdown_barrier(features, ROLLING_FEATURES)


def _group_sales_by_week(sales: DataFrame) -> DataFrame:
    """Aggregate sales by series and week into a `days` array indexed by days before `week_end`. Dates are epoch days."""
    epoch_day_df = sales.selectExpr(
        *SERIES_KEY, "y", "unix_date(date) as day", "pmod(-unix_date(date), 7) as age"
    )
    return epoch_day_df.groupBy(*SERIES_KEY, F.expr("day + age").alias("week_end")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        _daily_totals_by_age(range(7)).alias("days"),
    )


def _fill_missing_weeks(weekly_df: DataFrame, n_partitions: int) -> DataFrame:
    """Zero-fill weeks without sales. The series' `first_day` is set on every week, and `last_day` only on the final one."""
    spans = weekly_df.repartition(n_partitions, *SERIES_KEY).withColumns(
        {
            "first_day": F.first("first_day").over(_weekly_window()),
            "next_end": F.lead("week_end").over(_weekly_window()),
        }
    )
    return spans.selectExpr(
        "*", "explode(sequence(0, coalesce(next_end - week_end - 7, 0), 7)) as gap"
    ).selectExpr(
        *SERIES_KEY,
        "week_end + gap as week_end",
        "if(gap = 0, days, array_repeat(0d, 7)) as days",
        "first_day",
        "if(next_end is null, last_day, null) as last_day",
    )


def _range_partition_weeks(weekly_df: DataFrame) -> DataFrame:
    """Range-partition by week and series, using enough partitions to bound the daily rows in each."""
    # Checkpoint first, because sampling for the range bounds would otherwise recompute the input.
    spark = weekly_df.sparkSession
    weekly_df = checkpoint(weekly_df)
    n_days = 7 * weekly_df.count()
    min_partitions = math.ceil(
        n_days / (_GROUPS_PER_SORT * get_limit(spark, TASK_ROWS))
    )
    preferred_partitions = min(
        get_shuffle_partitions(spark), n_days // _SMALL_INPUT_DAYS + 1
    )
    return weekly_df.repartitionByRange(
        max(min_partitions, preferred_partitions), "week_end", *SERIES_KEY
    )


def _weekly_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("week_end")


def _daily_totals_by_age(ages: range) -> Column:
    totals = [f"sum(if(age = {age}, y, 0))" for age in ages]
    return F.expr(f"array({', '.join(totals)})")

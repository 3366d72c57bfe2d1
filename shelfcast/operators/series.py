"""Daily demand series.

Order lines are aggregated by day before any grouping by series. Each series then has at most one
row per calendar day regardless of its order volume, so high-volume series cannot cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.operators.cleaning import clean_order_lines
from shelfcast.operators.grouping import bounded_group_by
from shelfcast.schema import HISTORY_DAYS, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.session import get_shuffle_partitions

# Standard cutoffs for demand pattern classification (Syntetos, Boylan and Croston, 2005).
_MAX_STEADY_INTERVAL = 1.32
_MAX_STEADY_SIZE_CV2 = 0.49


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def clean_sales(raw_df: DataFrame, *carry: Column | str) -> DataFrame:
    """Clean order lines and replace `qty` with `y`, the units sold, using 0 for unparseable quantities."""
    return (
        clean_order_lines(raw_df, *carry)
        .withColumn("y", F.coalesce("qty", F.lit(0.0)))
        .drop("qty")
    )


def daily_totals(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum `y` and compute any additional `aggregates` per series and day."""
    return bounded_group_by(sales, SERIES_DAY_KEY, F.sum("y").alias("y"), *aggregates)


def aggregate_daily_demand(
    raw_df: DataFrame, *aggregates: Column, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Clean raw order lines and sum them per series and day. Additional `aggregates` may use the `carry` columns."""
    return bounded_group_by(
        raw_df,
        SERIES_DAY_KEY,
        F.sum("y").alias("y"),
        *aggregates,
        prepare=lambda df: clean_sales(df, *carry)
    )


def summarize_series(daily: DataFrame) -> DataFrame:
    """Return each series' date range, number of selling days, total demand and number of feature rows."""
    n_days = _life_span_days()
    return daily.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        n_days.alias("n_days"),
        F.count_if(F.col("y") > 0).alias("n_selling_days"),
        F.sum("y").alias("total_y"),
        F.greatest(n_days - HISTORY_DAYS, F.lit(0)).alias("n_feature_rows"),
    )


def classify_demand_patterns(daily: DataFrame) -> DataFrame:
    """Classify each series' demand `pattern` by demand frequency and demand size variability.

    `mean_interval` is the average demand interval (days spanned divided by selling days), and
    `size_cv2` is the squared coefficient of variation of demand on selling days.
    """
    demand_size = F.when(F.col("y") > 0, F.col("y"))
    stats = daily.groupBy(*SERIES_KEY).agg(
        F.count(demand_size).alias("n_selling_days"),
        F.try_divide(_life_span_days(), F.count(demand_size)).alias("mean_interval"),
        F.try_divide(F.var_pop(demand_size), F.avg(demand_size) ** 2).alias("size_cv2"),
    )
    is_intermittent = F.col("mean_interval") > _MAX_STEADY_INTERVAL
    is_erratic = F.round("size_cv2", 9) > _MAX_STEADY_SIZE_CV2
    pattern = F.when(F.col("n_selling_days") == 0, "no_sales").when(
        is_intermittent & is_erratic, "lumpy"
    )
    return stats.withColumn(
        "pattern",
        pattern.when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth"),
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Fill the date gaps between each series' first and last date, flagging the new rows as `filled`.

    All non-key columns are 0 on filled rows. Each row is exploded into the dates up to the next row,
    which avoids a calendar join and lets downstream series windows reuse the same shuffle.
    """
    measures = [name for name in daily.columns if name not in SERIES_DAY_KEY]
    last_day = F.coalesce(F.date_sub(F.lead("date").over(series_window()), 1), "date")
    spans = daily.repartition(
        get_shuffle_partitions(daily.sparkSession), *SERIES_KEY
    ).withColumn("last_day", last_day)
    exploded = spans.select(
        *SERIES_KEY,
        *measures,
        F.posexplode(F.sequence("date", "last_day")).alias("step", "date")
    )
    is_filled = F.col("step") > 0
    values = [
        F.when(is_filled, 0.0).otherwise(F.col(name)).alias(name) for name in measures
    ]
    return exploded.select(*SERIES_DAY_KEY, *values, is_filled.alias("filled"))


def aggregate_weekly_demand(sales: DataFrame) -> DataFrame:
    """Return weekly demand and its week-over-week change per store, per item and overall."""
    weekly = sales.groupBy(
        week_start(F.col("date")).alias("week_start"), *SERIES_KEY
    ).agg(F.sum("y").alias("y"))
    levels = [
        F.col("store_id").alias("store"),
        F.col("item_id").alias("item"),
        F.lit("ALL").alias("all"),
    ]
    totals = (
        weekly.unpivot(["week_start", "y"], levels, "level", "id")
        .groupBy("level", "id", "week_start")
        .agg(F.sum("y").alias("total_y"), F.count("*").alias("n_series"))
    )
    previous_week = (
        Window.partitionBy("level", "id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return totals.withColumn(
        "change_y",
        F.col("total_y") - F.coalesce(F.sum("total_y").over(previous_week), F.lit(0.0)),
    )


def _life_span_days() -> Column:
    return (F.datediff(F.max("date"), F.min("date")) + 1).cast("bigint")

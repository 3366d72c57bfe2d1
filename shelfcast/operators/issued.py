"""Validate, deduplicate and evaluate the forecasts issued to planners, and derive stock levels from them."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.functions.dates import date_literal
from shelfcast.functions.parsing import finite_or_null
from shelfcast.operators.cleaning import last_sale_date
from shelfcast.operators.joins import salted_join
from shelfcast.operators.series import daily_totals, clean_sales
from shelfcast.schema import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.session import checkpoint, run_concurrently

_FORECAST_VALUE_COLUMNS = ["y_pred", "y_lo", "y_hi"]


def get_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a non-null series key and a finite `y_pred`. Non-finite bounds become null."""
    return forecasts.filter(_rejection_reason().isNull()).withColumns(
        {name: finite_or_null(F.col(name)) for name in _FORECAST_VALUE_COLUMNS}
    )


def get_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts that fail validation, as logged, with a rejection `reason`."""
    return forecasts.withColumn("reason", _rejection_reason()).filter(
        "reason is not null"
    )


def get_latest_forecasts(valid_forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued forecast and the version count for each day and series."""
    latest_forecast = F.max_by(
        F.struct("forecast_id", *_FORECAST_VALUE_COLUMNS),
        F.struct("issued_at", "forecast_id"),
    )
    latest_df = valid_forecasts.groupBy(*SERIES_DAY_KEY).agg(
        latest_forecast.alias("newest"), F.count("*").alias("n_versions")
    )
    return latest_df.select(*SERIES_DAY_KEY, "newest.*", "n_versions")


def with_actuals(
    valid_forecasts: DataFrame, daily_sales: DataFrame, last_sale: datetime.date | None
) -> DataFrame:
    """Return the forecasts dated up to `last_sale` with actual demand as `y_true`, which is 0 on days without sales."""
    past_forecasts = valid_forecasts.filter(F.col("date") <= date_literal(last_sale))
    joined_df = salted_join(
        past_forecasts, daily_sales.select(*SERIES_DAY_KEY, "y"), SERIES_DAY_KEY, "left"
    )
    return joined_df.select(
        *valid_forecasts.columns, F.coalesce("y", F.lit(0.0)).alias("y_true")
    )


def join_with_sales(forecasts: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Apply `with_actuals` using raw order lines. Sales before the earliest forecast date are not aggregated."""
    forecasts, last_sale = run_concurrently(
        raw_df.sparkSession,
        lambda: checkpoint(forecasts),
        lambda: last_sale_date(raw_df),
    )
    first_forecast_date = date_literal(forecasts.agg(F.min("date")).first()[0])
    return with_actuals(
        forecasts,
        daily_totals(clean_sales(raw_df).filter(F.col("date") >= first_forecast_date)),
        last_sale,
    )


def outcomes(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Return the absolute error of each forecast from `with_actuals` and whether its interval covered the actual."""
    metrics = accuracy.absolute_error().alias(
        "abs_error"
    ), accuracy.in_interval().alias("covered")
    return forecasts_with_actuals.select(
        "forecast_id", *SERIES_DAY_KEY, "y_pred", "y_true", *metrics
    )


def accuracy_by_horizon(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute error, bias and coverage of the `with_actuals` output by horizon (days from issue to target date)."""
    return forecasts_with_actuals.groupBy(
        F.datediff("date", F.col("issued_at").cast("date")).alias("horizon")
    ).agg(
        F.count("*").alias("n"),
        accuracy.mae(),
        accuracy.rmse(),
        accuracy.bias(),
        F.count(accuracy.in_interval()).alias("n_intervals"),
        accuracy.coverage(),
    )


def compute_stock_levels(forecast_log: DataFrame, days: int = 7) -> DataFrame:
    """Compute each series' expected demand plus safety stock over the `days` after the latest issue date.

    Safety stock is the sum of the daily margins between the forecast and its upper bound. A series
    is `complete` if every day has a forecast with an upper bound.
    """
    latest_issue_date = date_literal(
        forecast_log.agg(F.max("issued_at").cast("date")).first()[0]
    )
    upcoming_forecasts = forecast_log.filter(
        F.col("date").between(
            F.date_add(latest_issue_date, 1), F.date_add(latest_issue_date, days)
        )
    )
    expected_demand = F.sum(F.greatest("y_pred", F.lit(0.0)))
    safety_stock = F.sum(F.greatest(F.col("y_hi") - F.col("y_pred"), F.lit(0.0)))
    return (
        get_latest_forecasts(get_valid_forecasts(upcoming_forecasts.distinct()))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_days"),
            expected_demand.alias("expected_demand"),
            safety_stock.alias("safety_stock"),
            (expected_demand + safety_stock).alias("stock_level"),
            (F.count("y_hi") == days).alias("complete"),
        )
    )


def compute_service_levels(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute per-store service levels from the `with_actuals` output, stocking each day's upper bound in whole units.

    Falls back to the point forecast if there is no upper bound. `fill_rate` is null for stores without demand.
    """
    stock = F.greatest(F.ceil(F.coalesce("y_hi", "y_pred")), F.lit(0.0))
    demand = F.greatest("y_true", F.lit(0.0))
    fulfilled = F.least(stock, demand)
    return forecasts_with_actuals.groupBy("store_id").agg(
        F.count("*").alias("n"),
        F.count_if(demand > stock).alias("n_stockouts"),
        F.try_divide(F.sum(fulfilled), F.sum(demand)).alias("fill_rate"),
        F.sum(demand - fulfilled).alias("units_short"),
        F.sum(stock - fulfilled).alias("units_left"),
    )


def _rejection_reason() -> Column:
    is_missing_key = F.col("store_id").isNull() | F.col("item_id").isNull()
    return F.when(is_missing_key, "no_series").when(
        finite_or_null(F.col("y_pred")).isNull(), "no_forecast"
    )

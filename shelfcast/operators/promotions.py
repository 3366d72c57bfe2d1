"""Promotion uplift: units sold during a promotion compared with a pre-promotion baseline forecast."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.operators.forecasting import recursive_forecast
from shelfcast.operators.history import history_as_of, filter_warmed_up
from shelfcast.operators.joins import Sized
from shelfcast.operators.trees import TreeModel
from shelfcast.schema import SERIES_KEY
from shelfcast.session import checkpoint


def estimate_promotion_impact(
    sales: DataFrame,
    model: TreeModel,
    id_codes: Sized,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Return `actual` units, `expected` units and uplift over an inclusive date range, per store, per item and overall.

    Only series with a full history on `start_date` are included. They are forecast recursively
    from pre-promotion sales only; a series with an all-zero history has zero expected units.
    """
    if start_date > end_date:
        raise ValueError(
            f"The first date, {start_date}, lies after the last, {end_date}."
        )
    in_promotion = F.col("date").between(
        date_literal(start_date), date_literal(end_date)
    )
    actual = F.sum(F.when(in_promotion, F.col("y")).otherwise(0.0)).alias("actual")
    series = checkpoint(
        filter_warmed_up(history_as_of(sales, date_literal(start_date), actual))
    )
    active_series = series.filter(F.exists("history", lambda y: y != 0))
    forecasts = recursive_forecast(
        active_series, model, id_codes, (end_date - start_date).days + 1
    ).select(*SERIES_KEY, "y_pred")

    combined = series.select(*SERIES_KEY, "actual").unionByName(
        forecasts, allowMissingColumns=True
    )
    levels = [
        F.col("store_id").alias("store"),
        F.col("item_id").alias("item"),
        F.lit("ALL").alias("all"),
    ]
    totals = (
        combined.unpivot(["actual", "y_pred"], levels, "level", "id")
        .groupBy("level", "id")
        .agg(
            F.count("actual").alias("n_series"),
            F.sum("actual").alias("actual"),
            F.coalesce(F.sum("y_pred"), F.lit(0.0)).alias("expected"),
        )
    )
    return totals.selectExpr(
        "*",
        "actual - expected as uplift",
        "try_divide(uplift, expected) as relative_uplift",
    )

import math

from shelfcast.operators import issued
from tests.helpers import assert_same_rows, day, make_df, noon, make_sale


def forecast(
    forecast_id: int, target_day: int, y_pred, y_hi, store="north", issued_on: int = 0
) -> tuple:
    return (
        forecast_id,
        noon(issued_on),
        day(target_day),
        store,
        "cap",
        y_pred,
        0.0,
        y_hi,
    )


def match_forecasts(spark, forecast_rows: list[tuple], sales_rows: list[tuple]):
    forecasts_df = issued.get_valid_forecasts(
        make_df(spark, forecast_rows, "forecast_log").distinct()
    )
    return issued.join_with_sales(
        forecasts_df, make_df(spark, sales_rows, "raw_demand")
    )


def test_accuracy_by_horizon_with_skewed_join_key(spark, either_size):
    hot_key_rows = [forecast(forecast_id, 1, 3.0, 4.0) for forecast_id in range(100)]
    no_sales = forecast(100, 2, 1.0, math.nan)
    negative_horizon = forecast(101, 1, 0.0, 1.0, issued_on=4)
    not_due = forecast(102, 9, 1.0, 2.0)
    invalid = forecast(103, 1, math.inf, 2.0)
    outcomes_df = match_forecasts(
        spark,
        [*hot_key_rows, *hot_key_rows, no_sales, negative_horizon, not_due, invalid],
        [make_sale(1), make_sale(1), make_sale(5)],
    )
    expected = [
        (1, 100, 1.0, 1.0, 1.0, 100, 1.0),
        (2, 1, 1.0, 1.0, 1.0, 0, None),
        (-3, 1, 2.0, 2.0, -2.0, 1, 0.0),
    ]
    assert_same_rows(issued.accuracy_by_horizon(outcomes_df), expected)


def test_join_with_sales_is_empty_without_valid_sale_dates(spark):
    assert match_forecasts(
        spark, [forecast(1, 1, 1.0, 2.0)], [(1, None, "north", "cap", "1", noon(5))]
    ).isEmpty()


def test_stock_levels_cover_week_after_latest_issue_date(spark):
    full_coverage = [forecast(offset, offset, 2.0, 3.5) for offset in range(12)]
    superseded = forecast(20, 3, 9.0, 9.0, "south")
    partial_coverage = [
        forecast(21, 3, -1.0, 1.0, "south", issued_on=2),
        forecast(22, 4, 2.0, None, "south"),
    ]
    levels_df = issued.compute_stock_levels(
        make_df(
            spark,
            [*full_coverage, *full_coverage, superseded, *partial_coverage],
            "forecast_log",
        )
    )
    assert_same_rows(
        levels_df.drop("item_id"),
        [("north", 7, 14.0, 10.5, 24.5, True), ("south", 2, 2.0, 2.0, 4.0, False)],
    )


def test_service_levels_round_stock_up_to_whole_units(spark):
    forecast_rows = [
        forecast(1, 1, 1.0, 2.1),
        forecast(2, 2, 0.5, None),
        forecast(3, 2, -3.0, -1.0, "south"),
    ]
    levels_df = issued.compute_service_levels(
        match_forecasts(
            spark,
            forecast_rows,
            [make_sale(1, 1), make_sale(2, 3), make_sale(2, -1, "south")],
        )
    )
    assert_same_rows(
        levels_df, [("north", 2, 1, 0.5, 2.0, 2.0), ("south", 1, 0, None, 0.0, 0.0)]
    )

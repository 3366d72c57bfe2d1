"""Incrementally updated tables must match a full rebuild."""

import math
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfcast.plans import totals
from shelfcast.plans.forecast_book import (
    CURRENT_FORECASTS,
    QUARANTINED_FORECASTS,
    update_current_forecasts,
)
from shelfcast.sources.outputs import Output
from tests import brute_force
from tests.helpers import assert_same_rows, day, make_df, noon, physical_plan, make_sale

HEADER = "Date,ship-state,SKU,Qty"
# Synthetic lines with missing IDs, a missing date or an invalid quantity, each duplicated, and their cleaned equivalents.
DIRTY_LINES = [
    make_sale(0, 2, None, None),
    make_sale(40, "x", " ", None),
    (None, None, "north", "cap", None, noon(3)),
] * 2
DIRTY_LINES_CLEANED = [
    make_sale(0, 4, "UNKNOWN", "UNKNOWN"),
    make_sale(40, 0, "UNKNOWN", "UNKNOWN"),
]


def expected_features(raw_rows: list[tuple]) -> list[tuple]:
    return brute_force.feature_table(brute_force.demand_by_series(raw_rows))


def assert_features_computed_after_last_shuffle(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert 0 <= plan.find("posexplode") < plan.index("Exchange")


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames saved through `DataFrameWriter.save`, keyed by table name."""
    original_save = DataFrameWriter.save
    dfs_by_table = {}

    def record_and_save(writer, path, *args, **options):
        dfs_by_table.setdefault(Path(path).parent.name, []).append(writer._df)
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    return dfs_by_table


def test_merge_interrupted_before_commit_resumes_without_loss_or_double_counting(
    spark, location, monkeypatch
):
    raw_df = make_df(
        spark,
        [
            make_sale(sale_day, loaded=load_day)
            for load_day in range(20, 25)
            for sale_day in (1, load_day)
        ],
        "raw_demand",
    )
    original_commit = Output.commit
    allowed_commits = iter(range(2))

    def fail_after_two_commits(output, **metadata):
        next(allowed_commits)
        return original_commit(output, **metadata)

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Output, "commit", fail_after_two_commits)
        totals.merge_daily_batches(raw_df, location, days=3)
    expected = [
        (day(1), 5.0, 5, day(24)),
        *((day(sale_day), 1.0, 1, day(sale_day)) for sale_day in range(20, 25)),
    ]
    for _ in range(2):
        totals_df = totals.merge_daily_batches(raw_df, location, days=3).read(
            totals.DAILY_TOTALS
        )
        assert_same_rows(totals_df.drop("store_id", "item_id"), expected)


def test_merge_includes_later_load_from_same_day(spark, location):
    evening_row = (*make_sale(0, 5)[:-1], noon(0).replace(hour=20))
    totals.merge_loads(make_df(spark, [make_sale(0)], "raw_demand"), location)
    output = totals.merge_loads(
        make_df(spark, [make_sale(0), evening_row], "raw_demand"), location
    )
    assert_same_rows(
        output.read(totals.DAILY_TOTALS).select("y", "n_lines"), [(6.0, 2)]
    )


def test_late_duplicate_and_invalid_forecasts_do_not_overwrite_current_forecast(
    spark, location
):
    def make_forecast(
        forecast_id: int, issued_on: int, y_pred, y_hi=9.0, store="north"
    ) -> tuple:
        return forecast_id, noon(issued_on), day(20), store, "cap", y_pred, 0.0, y_hi

    latest = make_forecast(2, 5, 2.0, y_hi=math.inf)
    first_batch = [latest, latest, make_forecast(3, 6, math.nan)]
    second_batch = [
        latest,
        make_forecast(1, 5, 1.0),
        make_forecast(9, 4, 7.0),
        make_forecast(4, 7, 4.0, store=None),
    ]
    for batch in (first_batch, second_batch):
        output = update_current_forecasts(
            make_df(spark, batch, "forecast_log"), location
        )
    assert_same_rows(
        output.read(CURRENT_FORECASTS),
        [(day(20), "north", "cap", 2, 2.0, 0.0, None, 3)],
    )
    assert_same_rows(
        output.read(QUARANTINED_FORECASTS).select("forecast_id", "reason"),
        [(3, "no_forecast"), (4, "no_series")],
    )

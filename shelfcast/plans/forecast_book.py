"""Tables for the history of issued forecasts and the current forecast per date and series."""

from pyspark.sql import DataFrame

from shelfcast.operators.grouping import count_duplicates
from shelfcast.operators.issued import (
    get_latest_forecasts,
    get_invalid_forecasts,
    get_valid_forecasts,
)
from shelfcast.schema import SERIES_DAY_KEY, SERIES_DAY_SCHEMA
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import INPUT_SCHEMAS
from shelfcast.sources.outputs import BY_WEEK, Output, Table

ISSUED_FORECASTS = Table(
    "issued", INPUT_SCHEMAS["forecast_log"], ["forecast_id"], BY_WEEK
)
QUARANTINED_FORECASTS = Table(
    "quarantine",
    f"{INPUT_SCHEMAS['forecast_log']}, reason string",
    ["forecast_id"],
    BY_WEEK,
)
CURRENT_FORECASTS = Table(
    "current",
    f"{SERIES_DAY_SCHEMA}, forecast_id bigint, y_pred double, y_lo double, y_hi double, n_versions bigint",
    SERIES_DAY_KEY,
    BY_WEEK,
)


def record_forecasts(output: Output, forecast_log: DataFrame) -> set[str]:
    """Deduplicate `forecast_log`, upsert valid forecasts and quarantine invalid ones.

    Returns the week partitions that contain the valid forecasts.
    """
    deduplicated = count_duplicates(forecast_log).drop("copies")
    affected_weeks, _ = run_concurrently(
        output.spark,
        lambda: output.upsert(ISSUED_FORECASTS, get_valid_forecasts(deduplicated)),
        lambda: output.upsert(
            QUARANTINED_FORECASTS, get_invalid_forecasts(deduplicated)
        ),
    )
    return affected_weeks


def update_current_forecasts(forecast_log: DataFrame, location: str) -> Output:
    """Incrementally update the forecast tables from any subset of the forecast log.

    The current forecast is selected from the full recorded history, so late-arriving or
    duplicate rows cannot overwrite a newer forecast or be counted twice.
    """
    output = Output(forecast_log.sparkSession, location)
    affected_weeks = record_forecasts(output, forecast_log)
    output.replace(
        CURRENT_FORECASTS,
        get_latest_forecasts(output.read(ISSUED_FORECASTS, affected_weeks)),
        affected_weeks,
    )
    return output.commit()

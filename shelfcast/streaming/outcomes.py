"""Join streaming forecasts with streaming order lines, regardless of which side arrives first."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.issued import outcomes, with_actuals
from shelfcast.plans.forecast_book import ISSUED_FORECASTS, record_forecasts
from shelfcast.plans.totals import DAILY_TOTALS, upsert_totals, compute_daily_totals
from shelfcast.schema import SERIES_DAY_SCHEMA
from shelfcast.session import run_concurrently
from shelfcast.sources.outputs import BY_WEEK, Output, Table
from shelfcast.streaming.sink import start_incremental_sink

OUTCOMES = Table(
    "outcomes",
    f"forecast_id bigint, {SERIES_DAY_SCHEMA}, y_pred double, y_true double, abs_error double, covered boolean",
    ["forecast_id"],
    BY_WEEK,
)


def maintain_outcomes(
    forecasts: DataFrame, raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the actual demand and error of every forecast dated on or before the latest sale date."""

    def process_batch(output: Output, batch_df: DataFrame) -> None:
        forecasts_df = batch_df.filter("forecast_id is not null")
        sales_df = batch_df.filter("forecast_id is null")
        _update_outcomes(
            output, forecasts_df.select(forecasts.columns), sales_df.select(raw.columns)
        )

    # Read both sources in one query, so that a single batch ID tracks the progress of both.
    return start_incremental_sink(
        forecasts.unionByName(raw, allowMissingColumns=True),
        location,
        process_batch,
        every,
    )


def _update_outcomes(output: Output, forecasts: DataFrame, raw: DataFrame) -> None:
    """Store a batch of each source, then recompute weeks that have new rows or are newly covered by sales data."""
    forecast_weeks, sales_weeks = run_concurrently(
        output.spark,
        lambda: record_forecasts(output, forecasts),
        lambda: upsert_totals(output, compute_daily_totals(raw)),
    )
    weeks = forecast_weeks | sales_weeks
    prev_last_sale = datetime.date.fromisoformat(
        output.notes.get("last_sale", datetime.date.min.isoformat())
    )
    max_sale_date = (
        output.read(DAILY_TOTALS, sorted(sales_weeks)[-1:])
        .agg(F.max("date"))
        .first()[0]
    )
    last_sale = max(prev_last_sale, max_sale_date or prev_last_sale)
    if last_sale > prev_last_sale:
        week_starts = map(
            datetime.date.fromisoformat, output.partitions(ISSUED_FORECASTS)
        )
        weeks |= {
            start.isoformat()
            for start in week_starts
            if (prev_last_sale - start).days < 7 and start <= last_sale
        }
    weeks &= output.partitions(ISSUED_FORECASTS)
    joined_df = with_actuals(
        output.read(ISSUED_FORECASTS, weeks),
        output.read(DAILY_TOTALS, weeks),
        last_sale,
    )
    output.replace(OUTCOMES, outcomes(joined_df), weeks)
    output.notes["last_sale"] = last_sale.isoformat()

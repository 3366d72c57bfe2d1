"""Demand tables updated incrementally from streams of order lines or delivered files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.features import to_feature_rows
from shelfcast.operators.history import history_as_of, filter_warmed_up
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.series import aggregate_daily_demand, clean_sales
from shelfcast.plans.ingest import stage_load
from shelfcast.plans.totals import upsert_totals, compute_daily_totals
from shelfcast.schema import (
    FEATURE_SCHEMA,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_DAY_SCHEMA,
)
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.outputs import BY_WEEK, Output, Table
from shelfcast.streaming.sink import start_incremental_sink

_TOTALS_SCHEMA = f"{SERIES_DAY_SCHEMA}, y double, n_lines bigint"

FILE_TOTALS = Table("daily_totals", _TOTALS_SCHEMA, SERIES_DAY_KEY, BY_WEEK)
TOTALS_PER_FILE = Table(
    "totals_per_file", f"file_name string, {_TOTALS_SCHEMA}", SERIES_DAY_KEY, BY_WEEK
)
LATEST_FEATURES = Table("latest_features", FEATURE_SCHEMA, SERIES_KEY)
# Fixed-size state per series, holding everything needed to compute its latest feature row.
SERIES_STATE = Table(
    "series_state",
    f"{SERIES_DAY_SCHEMA}, first_date date, y double, history array<double>",
    SERIES_KEY,
)


def maintain_daily_totals(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Add streaming order lines to the stored daily totals, no matter how late they arrive."""
    return start_incremental_sink(raw, location, add_order_lines, every)


def maintain_file_totals(
    deliveries: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals from streaming deliveries, retracting rows superseded by a corrected file."""
    return start_incremental_sink(deliveries, location, add_deliveries, every)


def maintain_latest_features(
    raw: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the feature row for each series' latest date, updating it when late order lines arrive."""
    return start_incremental_sink(raw, location, advance_series, every)


def add_order_lines(output: Output, raw: DataFrame) -> None:
    """Process one micro-batch of `maintain_daily_totals`."""
    upsert_totals(output, compute_daily_totals(raw))


def add_deliveries(output: Output, deliveries: DataFrame) -> None:
    """Process one micro-batch of `maintain_file_totals`.

    Affected weeks are re-aggregated from the per-file totals. Subtracting a retracted file instead
    would leave floating-point error that grows with the magnitude of the incorrect quantity.
    """
    staged_load = stage_load(output, deliveries)
    sales_by_file = clean_sales(staged_load.added, "file_name").groupBy(
        "file_name", *SERIES_DAY_KEY
    )
    new_totals_df = checkpoint(
        sales_by_file.agg(F.sum("y").alias("y"), F.count("*").alias("n_lines"))
    )
    weeks = FILE_TOTALS.partitions_of(
        new_totals_df.select("date").union(
            clean_sales(staged_load.withdrawn).select("date")
        )
    )

    retained_df = lookup_join(
        output.read(TOTALS_PER_FILE, weeks), staged_load.files, ["file_name"], "anti"
    )
    output.replace(TOTALS_PER_FILE, retained_df.unionByName(new_totals_df), weeks)
    agg_exprs = F.sum("y").alias("y"), F.sum("n_lines").alias("n_lines")
    output.replace(
        FILE_TOTALS,
        output.read(TOTALS_PER_FILE, weeks).groupBy(*SERIES_DAY_KEY).agg(*agg_exprs),
        weeks,
    )


def advance_series(output: Output, raw: DataFrame) -> None:
    """Process one micro-batch of `maintain_latest_features`, writing only the series present in the batch."""
    new_sales = materialize_with_size(aggregate_daily_demand(raw))
    state_df = output.read(SERIES_STATE).join(new_sales.join_side(), SERIES_KEY, "semi")
    sales_df = _state_to_daily_sales(state_df).unionByName(new_sales.rows)
    sales_df = sales_df.withColumn(
        "last", F.max("date").over(Window.partitionBy(*SERIES_KEY))
    )
    updated_state_df = checkpoint(history_as_of(sales_df, F.col("last")))
    run_concurrently(
        output.spark,
        lambda: output.upsert(SERIES_STATE, updated_state_df),
        lambda: output.upsert(
            LATEST_FEATURES, to_feature_rows(filter_warmed_up(updated_state_df))
        ),
    )


def _state_to_daily_sales(state_df: DataFrame) -> DataFrame:
    """Return the minimal set of daily sales rows needed to reconstruct each series' state."""
    exploded_df = state_df.select(
        "*", F.posexplode(F.array_prepend("history", F.col("y"))).alias("age", "sold")
    )
    recent_df = exploded_df.filter("age = 0 or sold != 0").selectExpr(
        "date_sub(date, age) as date", *SERIES_KEY, "sold as y"
    )
    return recent_df.unionByName(
        state_df.selectExpr("first_date as date", *SERIES_KEY, "0d as y")
    )

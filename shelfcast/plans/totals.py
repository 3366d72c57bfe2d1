"""The daily totals table, updated incrementally from each load.

A load is the set of lines with the same `loaded_at`. Loads become visible atomically and in order,
so a single watermark, committed with the table, tracks which of them have been applied.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import load_day
from shelfcast.operators.grouping import bounded_group_by
from shelfcast.operators.series import aggregate_daily_demand, clean_sales
from shelfcast.schema import SERIES_DAY_KEY, SERIES_DAY_SCHEMA
from shelfcast.session import checkpoint
from shelfcast.sources.outputs import BY_WEEK, Output, Table

# Late-arriving lines spread every load across past weeks, so finer partitions would not reduce rewrites.
DAILY_TOTALS = Table(
    "daily_totals",
    f"{SERIES_DAY_SCHEMA}, y double, n_lines bigint, last_load_day date",
    SERIES_DAY_KEY,
    BY_WEEK,
)


def compute_daily_totals(raw: DataFrame) -> DataFrame:
    """Aggregate raw order lines into rows of `DAILY_TOTALS`."""
    last_load_day = F.max("loaded_at").cast("date").alias("last_load_day")
    return aggregate_daily_demand(
        raw, F.count("*").alias("n_lines"), last_load_day, carry=["loaded_at"]
    )


def upsert_totals(
    output: Output, totals: DataFrame, weeks: set[str] | None = None
) -> set[str]:
    """Add `totals` to the stored totals, without committing, and return the week partitions that changed."""

    def sum_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        aggs = (
            F.sum("y").alias("y"),
            F.sum("n_lines").alias("n_lines"),
            F.max("last_load_day").alias("last_load_day"),
        )
        return bounded_group_by(stored.unionByName(incoming), SERIES_DAY_KEY, *aggs)

    return output.merge(DAILY_TOTALS, totals, sum_totals, weeks)


def get_load_cutoff(raw: DataFrame) -> datetime.datetime | None:
    """Return the timestamp just after the latest load, or `None` for an empty table."""
    if "loaded_at" not in raw.columns:
        raise ValueError(
            "Loads can be merged only from a raw table that is appended to and has `loaded_at`."
        )
    max_loaded_at = raw.agg(F.max("loaded_at").cast("timestamp_ntz")).first()[0]
    return max_loaded_at and max_loaded_at + datetime.timedelta.resolution


def get_lookback_start(end: datetime.datetime, days: int) -> datetime.datetime:
    """Return midnight at the start of the last `days` calendar days before `end`. The final day may be partial."""
    last_day = (end - datetime.timedelta.resolution).date()
    return datetime.datetime.combine(
        last_day - datetime.timedelta(days - 1), datetime.time()
    )


def applied_until(output: Output) -> datetime.datetime:
    """Return the watermark: all loads before this timestamp have been merged into the totals."""
    return datetime.datetime.fromisoformat(
        output.notes.get("applied_until", datetime.datetime.min.isoformat())
    )


def stage_loads(
    output: Output, raw: DataFrame, until: datetime.datetime | None
) -> bool:
    """Stage the unapplied loads before `until`, without committing, and return whether the watermark advanced."""
    if until is None or until <= applied_until(output):
        return False
    upsert_totals(
        output,
        compute_daily_totals(raw.filter(_loaded_between(applied_until(output), until))),
    )
    output.notes["applied_until"] = until.isoformat()
    return True


def merge_loads(
    raw: DataFrame, location: str, until: datetime.datetime | None = None
) -> Output:
    """Merge the loads before `until` (all loads by default) into the totals as one batch.

    The merge is idempotent, and a failure at any point neither loses nor double-counts a load.
    """
    output = Output(raw.sparkSession, location)
    return (
        output.commit()
        if stage_loads(output, raw, until or get_load_cutoff(raw))
        else output
    )


def merge_daily_batches(raw: DataFrame, location: str, days: int = 7) -> Output:
    """Update the totals with one batch for each of the last `days` load days and one batch for all earlier loads.

    The raw lines for the daily batches are read and aggregated only once.
    """
    cutoff = get_load_cutoff(raw)
    if cutoff is None:
        return Output(raw.sparkSession, location)
    output = merge_loads(raw, location, get_lookback_start(cutoff, days))
    sales = clean_sales(
        raw.filter(_loaded_between(applied_until(output), cutoff)),
        load_day().alias("last_load_day"),
    )
    totals = sales.groupBy(*SERIES_DAY_KEY, "last_load_day").agg(
        F.sum("y").alias("y"), F.count("*").alias("n_lines")
    )
    totals = checkpoint(totals)
    batches = totals.groupBy("last_load_day").agg(
        F.collect_set(BY_WEEK.value().cast("string"))
    )
    for day, weeks in sorted(batches.collect()):
        upsert_totals(output, totals.filter(F.col("last_load_day") == day), set(weeks))
        next_midnight = datetime.datetime.combine(
            day + datetime.timedelta(1), datetime.time()
        )
        output.commit(applied_until=min(next_midnight, cutoff).isoformat())
    return output


def _loaded_between(start: datetime.datetime, end: datetime.datetime) -> Column:
    start_ts, end_ts = (
        F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    return (F.col("loaded_at") >= start_ts) & (F.col("loaded_at") < end_ts)

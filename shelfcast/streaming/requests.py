"""Scoring and drift alerts for streaming requests. Late and duplicate requests are counted exactly once."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.drift import MONITORED, Baseline
from shelfcast.operators.requests import (
    distinct_requests,
    instance_rows,
    parse_named,
    refused_requests,
    request_day,
)
from shelfcast.operators.trees import TreeModel
from shelfcast.plans.monitoring import DRIFT_ALERTS
from shelfcast.plans.scoring import REJECTED_REQUESTS
from shelfcast.schema import ddl
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.outputs import BY_DAY, Output, Table
from shelfcast.streaming.sink import start_incremental_sink

SEEN_REQUESTS = Table(
    "seen_requests", "request_id bigint, day date", ["request_id"], BY_DAY
)
QUARANTINE = replace(REJECTED_REQUESTS, partitioning=BY_DAY)
PREDICTION_LOG = Table(
    "prediction_log",
    f"request_id bigint, instance_no int, day date, model_version bigint, {ddl(['prediction', *MONITORED], 'double')}",
    ["request_id", "instance_no"],
    BY_DAY,
)
DAILY_HISTOGRAMS = Table(
    "histograms", "day date, feature string, n bigint, counts array<bigint>"
)


def maintain_prediction_log(
    requests: DataFrame, model: TreeModel, location: str, every: str | None = None
) -> StreamingQuery:
    """Score streaming requests into a prediction log, and quarantine rejected requests."""

    def process_batch(output: Output, batch_df: DataFrame) -> None:
        parsed_df, _ = _parse_new_requests(output, batch_df)
        score_cols = {
            "model_version": F.lit(model.version).cast("bigint"),
            "prediction": model.prediction(),
        }
        run_concurrently(
            output.spark,
            lambda: output.append(
                PREDICTION_LOG, instance_rows(parsed_df).withColumns(score_cols)
            ),
            lambda: output.append(QUARANTINE, refused_requests(parsed_df)),
            lambda: output.append(SEEN_REQUESTS, parsed_df),
        )

    return start_incremental_sink(requests, location, process_batch, every)


def maintain_drift_alerts(
    requests: DataFrame, baseline: Baseline, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each day and feature that currently shows drift. Later requests may clear an alert."""

    def merge_histograms(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        counts = F.array(
            *(
                F.sum(F.col("counts")[bin_index])
                for bin_index in range(baseline.config.bins)
            )
        )
        return (
            existing_df.unionByName(updates_df)
            .groupBy("day", "feature")
            .agg(F.sum("n").alias("n"), counts.alias("counts"))
        )

    def update_alerts(output: Output, parsed_df: DataFrame, days: set[str]) -> None:
        output.merge(
            DAILY_HISTOGRAMS,
            baseline.histograms(instance_rows(parsed_df), ["day"]).drop("mean"),
            merge_histograms,
        )
        drift_df = baseline.assess(
            output.read(DAILY_HISTOGRAMS).filter(F.col("day").isin(*days))
        )
        output.replace(DRIFT_ALERTS, drift_df.filter("drifted"), days)

    def process_batch(output: Output, batch_df: DataFrame) -> None:
        parsed_df, days = _parse_new_requests(output, batch_df)
        run_concurrently(
            output.spark,
            lambda: update_alerts(output, parsed_df, days),
            lambda: output.append(SEEN_REQUESTS, parsed_df),
        )

    return start_incremental_sink(requests, location, process_batch, every)


def _parse_new_requests(
    output: Output, batch_df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Return the parsed requests not seen in earlier batches, and the batch's day partitions.

    A duplicate has the same day as its original, so deduplication only needs to scan those partitions.
    """
    days = SEEN_REQUESTS.partitions_of(batch_df.select(request_day()))
    new_requests_df = distinct_requests(batch_df).join(
        output.read(SEEN_REQUESTS, days), "request_id", "anti"
    )
    return checkpoint(parse_named(new_requests_df)), days

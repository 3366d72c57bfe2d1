"""Predictions and metrics of past training runs, published under `<prefix>/runs/<run_id>/train`."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.evaluation import forecast_metrics
from shelfcast.operators.run_metrics import SECTIONS
from shelfcast.plans.training import METRICS_FILE, PREDICTIONS, PREDICTIONS_FILE
from shelfcast.schema import SERIES_KEY, ddl
from shelfcast.sources.addresses import put_text, take_address
from shelfcast.sources.files import temp_path_for
from shelfcast.sources.outputs import empty_dataframe

_METRIC_NAMES = [*SECTIONS["metrics"]]
_SUMMARY_SCHEMA = (
    "run_id bigint, predictions_path string, metrics_path string, n_rows bigint, n_series bigint, "
    f"{ddl(['total_y_pred', *_METRIC_NAMES], 'double')}"
)


def publish_runs(predictions: DataFrame, prefix: str) -> list[int]:
    """Publish `predictions.csv` and `metrics.json` for each run in `predictions` and return the sorted run IDs.

    Existing outputs of those runs are overwritten; other runs are unaffected. A single partitioned
    write covers all runs, and only one row of metrics per run is collected to the driver.
    """
    spark = predictions.sparkSession
    staging_path = temp_path_for(f"{prefix}/runs")
    prediction_rows = predictions.select("run_id", *PREDICTIONS.columns)
    prediction_rows.write.save(
        staging_path, "csv", partitionBy="run_id", **PREDICTIONS.options
    )
    metrics = forecast_metrics(predictions, ["run_id"]).collect()
    for run in metrics:
        run_dir = f"{prefix}/runs/{run.run_id}/train"
        payload = {"metrics": {name: run[name] for name in _METRIC_NAMES}}
        take_address(
            spark,
            f"{staging_path}/run_id={run.run_id}",
            f"{run_dir}/{PREDICTIONS_FILE}",
        )
        put_text(spark, json.dumps(payload), f"{run_dir}/{METRICS_FILE}")
    return sorted(run.run_id for run in metrics)


def summarize_published_runs(
    spark: SparkSession, prefix: str, run_ids: list[int]
) -> DataFrame:
    """Return each run's two output paths and a summary of their contents, read with plain CSV and JSON readers."""
    if not run_ids:
        return empty_dataframe(spark, _SUMMARY_SCHEMA)
    run_dirs = [f"{prefix}/runs/{run_id}/train" for run_id in run_ids]
    predictions = PREDICTIONS.read(
        spark, *(f"{run_dir}/{PREDICTIONS_FILE}" for run_dir in run_dirs)
    )
    metrics = spark.read.json(
        [f"{run_dir}/{METRICS_FILE}" for run_dir in run_dirs],
        f"metrics struct<{ddl(_METRIC_NAMES, 'double')}>",
    )
    prediction_stats = (
        predictions.withColumn("run_id", _run_id_from_path())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*SERIES_KEY).alias("n_series"),
            F.sum("y_pred").alias("total_y_pred"),
        )
    )
    file_names = {"predictions_path": PREDICTIONS_FILE, "metrics_path": METRICS_FILE}
    path_cols = [
        F.format_string(f"runs/%d/train/{file}", "run_id").alias(name)
        for name, file in file_names.items()
    ]
    summary = prediction_stats.join(
        metrics.select(_run_id_from_path().alias("run_id"), "metrics.*"), "run_id"
    )
    return summary.select("run_id", *path_cols, *summary.columns[1:])


def _run_id_from_path() -> Column:
    return F.regexp_extract("_metadata.file_path", r".*/runs/(-?\d+)/train/", 1).cast(
        "bigint"
    )

"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.drift import Baseline
from shelfcast.operators.trees import load_serving_model
from shelfcast.plans.monitoring import DRIFT_ALERTS
from shelfcast.plans.totals import DAILY_TOTALS
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history, read_input, stream_input
from shelfcast.sources.outputs import Output
from shelfcast.streaming import demand, outcomes, requests


def stream_file_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand from incoming CSV files, retracting rows superseded by a corrected file."""
    output_path = new_scratch_path(spark, "file-totals")
    demand.maintain_file_totals(
        stream_input(spark, data_dir, "demand_files"), output_path
    ).awaitTermination()
    return Output(spark, output_path).read(demand.FILE_TOTALS)


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming order lines into daily totals per store and item, including late-arriving data."""
    output_path = new_scratch_path(spark, "totals")
    demand.maintain_daily_totals(
        stream_input(spark, data_dir, "raw_demand"), output_path
    ).awaitTermination()
    return Output(spark, output_path).read(DAILY_TOTALS).drop("last_load_day")


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest feature row for each series from streaming order lines."""
    output_path = new_scratch_path(spark, "latest-features")
    demand.maintain_latest_features(
        stream_input(spark, data_dir, "raw_demand"), output_path
    ).awaitTermination()
    return Output(spark, output_path).read(demand.LATEST_FEATURES)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests and log each prediction exactly once."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    output_path = new_scratch_path(spark, "predictions")
    request_stream = stream_input(spark, data_dir, "predict_requests")
    requests.maintain_prediction_log(
        request_stream, model, output_path
    ).awaitTermination()
    return Output(spark, output_path).read(requests.PREDICTION_LOG)


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and features for which streaming requests drifted from the training baseline."""
    baseline = Baseline.of(read_feature_history(spark, data_dir))
    output_path = new_scratch_path(spark, "alerts")
    request_stream = stream_input(spark, data_dir, "predict_requests")
    requests.maintain_drift_alerts(
        request_stream, baseline, output_path
    ).awaitTermination()
    return Output(spark, output_path).read(DRIFT_ALERTS)


def stream_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual demand and error for each streaming forecast, updating them as order lines arrive."""
    output_path = new_scratch_path(spark, "outcomes")
    forecast_stream = stream_input(spark, data_dir, "forecast_log")
    raw_stream = stream_input(spark, data_dir, "raw_demand")
    outcomes.maintain_outcomes(
        forecast_stream, raw_stream, output_path
    ).awaitTermination()
    return Output(spark, output_path).read(outcomes.OUTCOMES)

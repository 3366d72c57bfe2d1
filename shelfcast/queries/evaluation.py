"""Evaluation queries for training runs and for the forecasts issued to planners."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation, issued
from shelfcast.operators.run_metrics import run_history
from shelfcast.operators.splitting import default_date_split
from shelfcast.plans.forecast_book import CURRENT_FORECASTS, update_current_forecasts
from shelfcast.plans.run_outputs import publish_runs, summarize_published_runs
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history, read_input


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's MAE, RMSE, sMAPE, coverage and interval width."""
    return evaluation.forecast_metrics(
        read_input(spark, data_dir, "run_predictions"), ["run_id"]
    )


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of naive baseline forecasts per split, as a benchmark for trained models."""
    history = read_feature_history(spark, data_dir)
    return evaluation.simple_forecast_errors(history, default_date_split(history))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's metrics by store, item, weekday, and zero versus nonzero demand."""
    return evaluation.segment_metrics(read_input(spark, data_dir, "run_predictions"))


def weekly_rollup_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's weekly accuracy at the levels planners order at: series, store, item and overall."""
    return evaluation.weekly_rollup_accuracy(
        read_input(spark, data_dir, "run_predictions")
    )


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 series with the largest total absolute error in each run."""
    return evaluation.worst_series(read_input(spark, data_dir, "run_predictions"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of training runs on the dates and series that both predicted."""
    return evaluation.compare_runs(read_input(spark, data_dir, "run_predictions"))


def publish_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's predictions and metrics to fixed paths twice, to exercise idempotency, and summarize them."""
    predictions = read_input(spark, data_dir, "run_predictions")
    prefix = new_scratch_path(spark, "published")
    publish_runs(predictions, prefix)
    return summarize_published_runs(spark, prefix, publish_runs(predictions, prefix))


def scrape_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training job's metrics JSON from the logs into a run history table."""
    return run_history(read_input(spark, data_dir, "trainer_logs"))


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest forecast per date and series from a log with reissued, late and duplicate rows."""
    forecast_log = read_input(spark, data_dir, "forecast_log")
    return update_current_forecasts(
        forecast_log, new_scratch_path(spark, "forecasts")
    ).read(CURRENT_FORECASTS)


def live_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join issued forecasts with actual demand and report accuracy by forecast horizon in days."""
    raw = read_input(spark, data_dir, "raw_demand")
    forecast_log = read_input(spark, data_dir, "forecast_log")
    return issued.accuracy_by_horizon(
        issued.join_with_sales(issued.get_valid_forecasts(forecast_log.distinct()), raw)
    )


def safety_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next week's demand and safety stock per series from the current forecasts and their upper bounds."""
    return issued.compute_stock_levels(read_input(spark, data_dir, "forecast_log"))


def stock_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate stocking to the current forecasts' upper bounds and report stockouts and excess stock per store."""
    raw = read_input(spark, data_dir, "raw_demand")
    forecast_log = read_input(spark, data_dir, "forecast_log")
    current_forecasts = issued.get_latest_forecasts(
        issued.get_valid_forecasts(forecast_log.distinct())
    )
    return issued.compute_service_levels(issued.join_with_sales(current_forecasts, raw))

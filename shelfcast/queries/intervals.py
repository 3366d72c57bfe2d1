"""Queries that calibrate conformal prediction intervals and measure their empirical coverage."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import conformal, recalibration
from shelfcast.plans.training import PREDICTIONS, Source, run_yardstick
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history, read_input, table_path


def baseline_conformal_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, calibrate and publish using the 28-day rolling mean forecast, as a baseline for trained models."""
    history_df = read_feature_history(spark, data_dir)
    source = Source("parquet", table_path(data_dir, "feature_history"))
    return run_yardstick(
        history_df, new_scratch_path(spark, "yardstick"), source=source
    ).read(PREDICTIONS)


def conformal_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact 90% interval half-width, with and without the finite-sample correction."""
    return conformal.corrected_half_widths(
        read_input(spark, data_dir, "run_predictions"), ["run_id"]
    )


def approx_conformal_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's 90% half-width with a single-pass quantile sketch, and report its empirical coverage."""
    return conformal.approximate_half_widths(
        read_input(spark, data_dir, "run_predictions"), ["run_id"]
    )


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each run on its earlier dates and compute prediction intervals for its later forecasts."""
    return recalibration.recalibrated_intervals(
        read_input(spark, data_dir, "run_predictions")
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's interval half-width and empirical coverage at several nominal levels."""
    return recalibration.calibration_curve(
        read_input(spark, data_dir, "run_predictions")
    )


def conformal_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a half-width per store and compare its coverage with that of the pooled half-width."""
    return recalibration.store_half_widths(
        read_input(spark, data_dir, "run_predictions")
    )


def scaled_conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction intervals whose width scales with each series' volatility."""
    predictions_df = read_input(spark, data_dir, "run_predictions")
    return recalibration.scaled_intervals(
        predictions_df, read_feature_history(spark, data_dir)
    )


def rolling_conformal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate daily on a trailing 14-day window and compare coverage with that of the fixed interval."""
    return recalibration.rolling_coverage(
        read_input(spark, data_dir, "run_predictions")
    )


def adaptive_conformal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each series' interval width daily to target 90% coverage."""
    return recalibration.adaptive_intervals(
        read_input(spark, data_dir, "run_predictions")
    )

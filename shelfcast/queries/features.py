"""Queries that build, refresh, validate and export the feature table."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features, profiling
from shelfcast.operators.cleaning import last_sale_date
from shelfcast.operators.dataset import sample_series
from shelfcast.operators.history import build_daily_history, with_history_features
from shelfcast.operators.series import clean_sales
from shelfcast.plans import exports, feature_table, warehouse
from shelfcast.plans.ingest import ingest_files
from shelfcast.plans.totals import get_load_cutoff, get_lookback_start
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history, read_input
from shelfcast.sources.outputs import Output


def features_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table from raw order lines: daily totals with calendar, lag and rolling features."""
    raw_df = read_input(spark, data_dir, "raw_demand")
    return feature_table.build_feature_table(
        raw_df, new_scratch_path(spark, "features")
    ).read(feature_table.FEATURES)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features for every series and day, including the warm-up period of new items."""
    return with_history_features(
        build_daily_history(clean_sales(read_input(spark, data_dir, "raw_demand")))
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a week-old feature table and return the inserted and updated rows."""
    raw_df = read_input(spark, data_dir, "raw_demand")
    output_path = new_scratch_path(spark, "features")
    if cutoff := get_load_cutoff(raw_df):
        feature_table.refresh_features(
            raw_df, output_path, get_lookback_start(cutoff, 7)
        )
    return feature_table.refresh_features(raw_df, output_path, cutoff).read(
        feature_table.FEATURE_CHANGES
    )


def incremental_refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table from two batches of files and return the rows changed by each batch."""
    raw_path = new_scratch_path(spark, "raw")
    features_path = new_scratch_path(spark, "features")
    feature_table.refresh_features(
        read_input(spark, data_dir, "raw_demand"), features_path, datetime.datetime.max
    )

    def ingest_and_refresh(refresh_no: int, table_name: str) -> DataFrame:
        ingested = ingest_files(read_input(spark, data_dir, table_name), raw_path)
        return feature_table.refresh_from_files(ingested, features_path).selectExpr(
            f"{refresh_no} as refresh_no", "*"
        )

    return ingest_and_refresh(1, "demand_files").union(
        ingest_and_refresh(2, "file_corrections")
    )


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines and source files into the warehouse's raw and feature tables, and reconcile them by date."""
    raw_df, files_df = (
        read_input(spark, data_dir, name) for name in ("raw_demand", "demand_files")
    )
    database = f"shelfcast_{uuid.uuid4().hex}"
    warehouse.load_warehouse(
        raw_df, files_df, database, new_scratch_path(spark, "warehouse")
    )
    tables = (
        spark.table(f"{database}.{name}")
        for name in (warehouse.RAW_TABLE, warehouse.FEATURE_TABLE)
    )
    return warehouse.reconcile(*tables)


def backfill_feature_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table for the calendar month preceding the month of the last sale."""
    raw_df = read_input(spark, data_dir, "raw_demand")
    output_path = new_scratch_path(spark, "features")
    max_sale_date = last_sale_date(raw_df)
    if max_sale_date is None:
        return Output(spark, output_path).read(feature_table.FEATURES)
    month_end = max_sale_date.replace(day=1) - datetime.timedelta(days=1)
    return feature_table.backfill_features(
        raw_df, output_path, month_end.replace(day=1), month_end
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features with their values as of the start of each day, to detect leakage from late-arriving data."""
    return features.features_as_known(read_input(spark, data_dir, "raw_demand"))


def next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-day feature row used to score each series that has enough history."""
    raw_df = read_input(spark, data_dir, "raw_demand")
    return features.next_day_rows(clean_sales(raw_df), last_sale_date(raw_df))


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-series data quality checks on the stored feature table before training."""
    return features.audit_feature_table(read_feature_history(spark, data_dir))


def export_feature_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as Parquet shards for training, and summarize the exported data by date."""
    export_path = exports.export_shards(
        read_feature_history(spark, data_dir), new_scratch_path(spark, "export")
    )
    return profiling.contents_by_date(
        feature_table.read_feature_table(spark, export_path)
    )


def dev_series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of the series, each with its full history, as a small feature table for development."""
    sample_df = sample_series(read_feature_history(spark, data_dir))
    return feature_table.read_feature_table(
        spark, exports.export_shards(sample_df, new_scratch_path(spark, "sample"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of demand and its lag and rolling features."""
    return profiling.monthly_quantiles(read_feature_history(spark, data_dir))

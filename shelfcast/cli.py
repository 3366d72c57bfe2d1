"""Command-line interface with one subcommand per job. Run with `python -m shelfcast` or `spark-submit`."""

import argparse
import datetime
import json
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import BoostingSettings
from shelfcast.operators.conformal import ALPHA
from shelfcast.operators.dataset import sample_series
from shelfcast.operators.drift import Baseline, DriftConfig
from shelfcast.operators.promotions import estimate_promotion_impact
from shelfcast.operators.requests import parse_named, parse_positional
from shelfcast.operators.series import clean_sales
from shelfcast.operators.trees import TreeModel, load_serving_model
from shelfcast.plans import (
    exports,
    feature_table,
    monitoring,
    runs,
    scoring,
    totals,
    training,
    warehouse,
)
from shelfcast.plans.challenger import DECISION_DOCUMENT, train_challenger
from shelfcast.plans.forecast_book import update_current_forecasts
from shelfcast.plans.ingest import ingest_files, is_ingested, read_raw_table
from shelfcast.plans.registry import Registry, run_in_service
from shelfcast.plans.run_outputs import publish_runs
from shelfcast.queries import catalog
from shelfcast.session import build_session
from shelfcast.sources import files, inputs
from shelfcast.sources.outputs import Output
from shelfcast.streaming import demand, outcomes, requests

_REPORTS_HELP = "\n".join(
    f"{name}: {report.__doc__}" for name, report in catalog().items()
).replace("%", "%%")
_OPTIONS = {
    "output": {"required": True, "help": "folder that the job publishes to"},
    "raw": {"required": True, "help": "raw order lines, or the output of `ingest`"},
    "features": {
        "required": True,
        "help": "a feature table, or the output of `features`",
    },
    "format": {
        "default": "parquet",
        "help": "format of the input: parquet, csv, json, orc, or table for the catalog",
    },
    "landing": {"required": True, "help": "folder of delivered CSV files"},
    "deliveries": {
        "required": True,
        "help": "Parquet table with one row per delivered file",
    },
    "requests": {
        "required": True,
        "help": "request log, or with --format json a folder of one request per file",
    },
    "forecasts": {"required": True, "help": "log of issued forecasts"},
    "model": {
        "required": True,
        "help": "output of `train`, `run` or `retrain`; for requests also a table of trees",
    },
    "baseline": {"required": True, "help": "output of `baseline`, `run` or `retrain`"},
    "registry": {
        "required": True,
        "help": "folder of model versions; it also serves as --model and --baseline",
    },
    "predictions": {
        "required": True,
        "help": "predictions of training runs, with their run_id",
    },
    "database": {
        "required": True,
        "help": "catalog database; a new one is created at --output",
    },
    "raw-table": {
        "default": warehouse.RAW_TABLE,
        "help": "name of the table of order lines",
    },
    "feature-table": {
        "default": warehouse.FEATURE_TABLE,
        "help": "name of the feature table",
    },
    "monitor": {"required": True, "help": "output of `monitor`"},
    "config": {"help": 'JSON file like {"thresholds": {"lag_1": 0.05}, "bins": 10}'},
    "first": {
        "required": True,
        "type": datetime.date.fromisoformat,
        "help": "first date, as YYYY-MM-DD",
    },
    "last": {
        "required": True,
        "type": datetime.date.fromisoformat,
        "help": "last date, as YYYY-MM-DD",
    },
    "since": {
        "type": datetime.date.fromisoformat,
        "help": "first day to check, as YYYY-MM-DD; by default all",
    },
    "alpha": {
        "type": float,
        "default": ALPHA,
        "help": "intervals aim at a coverage of 1 - alpha",
    },
    "limit": {
        "type": int,
        "default": 0,
        "help": "train on this many earliest rows; 0 for all",
    },
    "max-trees": {
        "type": int,
        "default": BoostingSettings.max_trees,
        "help": "most trees to fit",
    },
    "max-depth": {
        "type": int,
        "default": BoostingSettings.max_depth,
        "help": "most splits from root to leaf",
    },
    "learning-rate": {
        "type": float,
        "default": BoostingSettings.learning_rate,
        "help": "step size of boosting",
    },
    "run-name": {
        "required": True,
        "help": "name of the run's folder; a name used before resumes that run",
    },
    "share": {"type": float, "default": 0.1, "help": "share of the series to keep"},
    "seed": {"type": int, "default": 42, "help": "seed of the draw"},
    "positional": {
        "action": "store_true",
        "help": "instances are arrays of the inputs in training order",
    },
    "every": {
        "help": "keep running with a batch per interval, such as '10 minutes', instead of catching up once"
    },
    "name": {
        "required": True,
        "choices": sorted(catalog()),
        "metavar": "NAME",
        "help": _REPORTS_HELP,
    },
    "data": {"required": True, "help": "folder of the input tables"},
    "save-to": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
}
_TRAINING_OPTIONS = ("alpha", "limit", "max-trees", "max-depth", "learning-rate")
_COMMANDS = {}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Daily demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.formatter_class = argparse.RawTextHelpFormatter
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.job(build_session(), args)


def command(*options: str):
    """Register a `(spark, args)` function as a subcommand of the same name that accepts `options`."""

    def decorator(job):
        _COMMANDS[job] = options
        return job

    return decorator


@command("landing", "output")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files into the raw table."""
    ingest_files(inputs.read_delivered_files(spark, args.landing), args.output)


@command("raw", "format", "output")
def daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge new loads into the daily totals table."""
    totals.merge_loads(_read_raw(spark, args), args.output)


@command("raw", "format", "output")
def features(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the feature table."""
    feature_table.build_feature_table(_read_raw(spark, args), args.output)


@command("raw", "format", "output")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the feature table from new loads, or from new and corrected ingested files."""
    if args.format == "parquet" and is_ingested(spark, args.raw):
        feature_table.refresh_from_files(Output(spark, args.raw), args.output)
    else:
        feature_table.refresh_features(_read_raw(spark, args), args.output)


@command("raw", "format", "landing", "database", "raw-table", "feature-table", "output")
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the catalog tables for all order lines and their features."""
    raw_df = _read_raw(spark, args)
    deliveries_df = inputs.read_delivered_files(spark, args.landing)
    warehouse.load_warehouse(
        raw_df,
        deliveries_df,
        args.database,
        args.output,
        args.raw_table,
        args.feature_table,
    )


@command("raw", "format", "output", "first", "last")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of dates in the feature table."""
    feature_table.backfill_features(
        _read_raw(spark, args), args.output, args.first, args.last
    )


@command("features", "format", "output")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the feature table as Parquet shards, and print their folder."""
    print(exports.export_shards(_read_features(spark, args), args.output))


@command("features", "format", "output", "share", "seed")
def sample(spark: SparkSession, args: Namespace) -> None:
    """Export a sample of the series for development, and print the folder."""
    print(
        exports.export_shards(
            sample_series(_read_features(spark, args), args.share, args.seed),
            args.output,
        )
    )


@command("features", "format", "output")
def baseline(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the feature table as the baseline for drift checks."""
    exports.export_baseline(_read_features(spark, args), args.output)


@command("features", "format", "output", *_TRAINING_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train and calibrate a forecaster; publish model, metrics and test predictions."""
    training.train(
        _read_features(spark, args),
        args.output,
        _build_training_options(args),
        training.Source(args.format, args.features),
    )


@command("features", "format", "output", "run-name", *_TRAINING_OPTIONS)
def export_and_train(spark: SparkSession, args: Namespace) -> None:
    """Export the feature table, then train on the export and write the results to the run's folder."""
    runs.export_and_train(
        _read_features(spark, args),
        args.output,
        args.run_name,
        _build_training_options(args),
    )


@command("raw", "format", "output", *_TRAINING_OPTIONS)
def run(spark: SparkSession, args: Namespace) -> None:
    """Build features, drift baseline, model, metrics and test predictions from raw order lines."""
    runs.forecast_from_raw(
        _read_raw(spark, args), args.output, _build_training_options(args)
    )


@command("requests", "format", "positional", "model", "output")
def score_requests(spark: SparkSession, args: Namespace) -> None:
    """Write one JSON response per request, and quarantine those that cannot be scored."""
    requests_df = inputs.read_requests(spark, args.requests, args.format)
    model = _model(spark, args)
    scoring.answer_requests(
        requests_df,
        model,
        args.output,
        parse_positional if args.positional else parse_named,
    )


@command("features", "format", "model", "output")
def score_features(spark: SparkSession, args: Namespace) -> None:
    """Write a prediction for every row of a feature table."""
    forecaster = _load_forecaster(spark, args)
    scoring.score_features(
        _read_features(spark, args), forecaster.model, args.output, forecaster.codes
    )


@command("raw", "format", "model", "output")
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Write the next-day forecast and prediction interval for every series."""
    scoring.forecast_next_day(
        _read_raw(spark, args), _load_forecaster(spark, args), args.output
    )


@command("forecasts", "format", "output")
def current_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Merge logged forecasts, keeping the current one for each day and series."""
    update_current_forecasts(
        inputs.read_source(spark, args.forecasts, args.format), args.output
    )


@command("requests", "format", "since", "baseline", "config", "output")
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Check each day of a request log for drift; write the report and the alerts."""
    requests_df = inputs.read_requests(spark, args.requests, args.format)
    requests_df = (
        requests_df.filter(requests_df["received_at"] >= args.since)
        if args.since
        else requests_df
    )
    monitoring.check_drift(
        requests_df,
        _resolve_baseline_run(spark, args),
        args.output,
        _load_drift_config(spark, args),
    )


@command("monitor", "raw", "format", "model", "output", *_TRAINING_OPTIONS)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a new model version if the latest day has drifted, and show the decision."""
    monitor_output = Output(spark, args.monitor)
    trees_df = _read_model_trees(spark, args)
    monitoring.retrain_if_drifted(
        monitor_output,
        _read_raw(spark, args),
        trees_df,
        args.output,
        _build_training_options(args),
    ).show(truncate=False)


@command("data", "registry")
def register(spark: SparkSession, args: Namespace) -> None:
    """Add the versions in the tables model_trees, model_id_codes and model_releases to a registry."""
    model_tables = (
        inputs.read_input(spark, args.data, name)
        for name in ("model_trees", "model_id_codes", "model_releases")
    )
    Registry(spark, args.registry).register(*model_tables)


@command("raw", "format", "registry", *_TRAINING_OPTIONS)
def promote(spark: SparkSession, args: Namespace) -> None:
    """Train a challenger, promote it if it outperforms the production model, and print the decision."""
    challenger_output = train_challenger(
        _read_raw(spark, args),
        Registry(spark, args.registry),
        _build_training_options(args),
    )
    print(json.dumps(challenger_output.read_document(DECISION_DOCUMENT), indent=2))


@command("requests", "format", "positional", "registry", "output")
def replay_requests(spark: SparkSession, args: Namespace) -> None:
    """Score each logged request with the model version that was in production when it was received."""
    requests_df = inputs.read_requests(spark, args.requests, args.format)
    registry = Registry(spark, args.registry)
    scoring.score_requests_point_in_time(
        requests_df,
        registry,
        args.output,
        parse_positional if args.positional else parse_named,
    )


@command("predictions", "format", "output")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Write each run's predictions.csv and metrics.json to runs/RUN_ID/train."""
    publish_runs(inputs.read_source(spark, args.predictions, args.format), args.output)


@command("raw", "format", "model", "first", "last", "save-to")
def uplift(spark: SparkSession, args: Namespace) -> None:
    """Compare sales during a promotion with the model's pre-promotion forecast."""
    sales_df = clean_sales(_read_raw(spark, args))
    forecaster = _load_forecaster(spark, args)
    _write_or_show(
        estimate_promotion_impact(
            sales_df, forecaster.model, forecaster.codes, args.first, args.last
        ),
        args,
    )


@command("raw", "output", "every")
def stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily totals from a stream of order-line Parquet files."""
    raw_stream = inputs.stream_files(spark, args.raw, "raw_demand")
    demand.maintain_daily_totals(raw_stream, args.output, args.every).awaitTermination()


@command("deliveries", "output", "every")
def stream_file_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily totals from a stream of deliveries, retracting replaced files."""
    deliveries_stream = inputs.stream_files(spark, args.deliveries, "demand_files")
    demand.maintain_file_totals(
        deliveries_stream, args.output, args.every
    ).awaitTermination()


@command("raw", "output", "every")
def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest feature row per series from a stream of order-line Parquet files."""
    raw_stream = inputs.stream_files(spark, args.raw, "raw_demand")
    demand.maintain_latest_features(
        raw_stream, args.output, args.every
    ).awaitTermination()


@command("requests", "model", "output", "every")
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of logged requests and write the results to a prediction log."""
    requests_stream = inputs.stream_files(spark, args.requests, "predict_requests")
    model = _model(spark, args)
    requests.maintain_prediction_log(
        requests_stream, model, args.output, args.every
    ).awaitTermination()


@command("requests", "baseline", "config", "output", "every")
def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain drift alerts from a stream of logged requests."""
    requests_stream = inputs.stream_files(spark, args.requests, "predict_requests")
    baseline_profile = Baseline.of(
        exports.read_baseline(spark, _resolve_baseline_run(spark, args)),
        _load_drift_config(spark, args),
    )
    requests.maintain_drift_alerts(
        requests_stream, baseline_profile, args.output, args.every
    ).awaitTermination()


@command("forecasts", "raw", "output", "every")
def stream_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Maintain each issued forecast's actual demand and error from the forecast and order-line streams."""
    forecasts_stream = inputs.stream_files(spark, args.forecasts, "forecast_log")
    raw_stream = inputs.stream_files(spark, args.raw, "raw_demand")
    outcomes.maintain_outcomes(
        forecasts_stream, raw_stream, args.output, args.every
    ).awaitTermination()


@command("name", "data", "save-to")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report on a folder of input tables."""
    _write_or_show(catalog()[args.name](spark, args.data), args)


@command("output")
def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the current folders of each table in an output, and the superseded ones."""
    output = Output(spark, args.output)
    print(
        json.dumps(
            {
                "current": output.current_folders(),
                "superseded": output.superseded_folders(),
            },
            indent=2,
        )
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        df.show(truncate=False)


def _read_raw(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_raw_table(spark, args.raw, args.format)


def _read_features(spark: SparkSession, args: Namespace) -> DataFrame:
    return feature_table.read_feature_table(spark, args.features, args.format)


def _read_model_trees(spark: SparkSession, args: Namespace) -> DataFrame:
    return training.read_model_trees(spark, run_in_service(spark, args.model))


def _model(spark: SparkSession, args: Namespace) -> TreeModel:
    return load_serving_model(
        _read_model_trees(spark, args), run_in_service(spark, args.model)
    )


def _load_forecaster(spark: SparkSession, args: Namespace) -> training.Forecaster:
    return training.Forecaster.load(spark, run_in_service(spark, args.model))


def _resolve_baseline_run(spark: SparkSession, args: Namespace) -> str:
    return run_in_service(spark, args.baseline)


def _build_training_options(args: Namespace) -> training.TrainingOptions:
    boosting = BoostingSettings(
        learning_rate=args.learning_rate,
        max_depth=args.max_depth,
        max_trees=args.max_trees,
    )
    return training.TrainingOptions(
        alpha=args.alpha, limit=args.limit, boosting=boosting
    )


def _load_drift_config(spark: SparkSession, args: Namespace) -> DriftConfig:
    return (
        DriftConfig.from_json(files.read_text(spark, args.config))
        if args.config
        else DriftConfig()
    )

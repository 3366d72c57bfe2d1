"""Queries that forecast with the saved models and evaluate them."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import forecasting, inspection, promotions
from shelfcast.operators.cleaning import last_sale_date
from shelfcast.operators.dataset import prepare_dataset
from shelfcast.operators.encoding import build_id_codes
from shelfcast.operators.features import next_day_history
from shelfcast.operators.joins import materialize_with_size
from shelfcast.operators.requests import OK
from shelfcast.operators.series import clean_sales
from shelfcast.operators.trees import iter_models, load_serving_model
from shelfcast.plans import scoring
from shelfcast.plans.challenger import COMPARISON, train_challenger
from shelfcast.plans.registry import Registry
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history, read_input


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature table with the serving model and write the predictions."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    history_df = read_feature_history(spark, data_dir)
    return scoring.score_features(
        history_df, model, new_scratch_path(spark, "scores")
    ).read(scoring.SCORES)


def batch_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' next-day forecast and 90% interval, using raw order lines and the serving model."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    forecaster = scoring.calibrate(model, read_feature_history(spark, data_dir))
    raw_df = read_input(spark, data_dir, "raw_demand")
    return scoring.forecast_next_day(
        raw_df, forecaster, new_scratch_path(spark, "forecasts")
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days ahead with the one-step model by feeding each day's forecast back into the lag features."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    raw_df = read_input(spark, data_dir, "raw_demand")
    history_df = next_day_history(clean_sales(raw_df), last_sale_date(raw_df))
    return forecasting.recursive_forecast(
        history_df,
        model,
        materialize_with_size(build_id_codes(read_feature_history(spark, data_dir))),
    )


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and evaluate every saved model version on the same held-out dates, and flag the best one."""
    models = iter_models(read_input(spark, data_dir, "model_trees"))
    return inspection.compare_models(
        prepare_dataset(read_feature_history(spark, data_dir)), models
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's error after each boosting iteration, to help choose the number of trees."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    return inspection.error_curve(
        prepare_dataset(read_feature_history(spark, data_dir)), model
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the increase in the serving model's test error when each is permuted."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    return inspection.permutation_importance(
        prepare_dataset(read_feature_history(spark, data_dir)), model
    )


def promotion_impact(
    spark: SparkSession,
    data_dir: str,
    first: datetime.date = datetime.date(2024, 11, 22),
    last: datetime.date = datetime.date(2024, 11, 26),
) -> DataFrame:
    """Estimate a promotion's uplift over the serving model's pre-promotion forecast, per store, per item and overall."""
    model = load_serving_model(read_input(spark, data_dir, "model_trees"))
    id_codes = materialize_with_size(
        read_input(spark, data_dir, "model_id_codes").filter(
            F.col("model_version") == model.version
        )
    )
    return promotions.estimate_promotion_impact(
        clean_sales(read_input(spark, data_dir, "raw_demand")),
        model,
        id_codes,
        first,
        last,
    )


def promote_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on the current order lines and promote it only if it outperforms the serving model."""
    return train_challenger(
        read_input(spark, data_dir, "raw_demand"), _build_registry(spark, data_dir)
    ).read(COMPARISON)


def serve_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged request with the model version serving at request time, and report that model's path."""
    registry = _build_registry(spark, data_dir)
    requests_df = read_input(spark, data_dir, "predict_requests")
    output = scoring.score_requests_point_in_time(
        requests_df, registry, new_scratch_path(spark, "responses")
    )
    relative_model_path = F.substring_index("model_path", "/", -2).alias("model_path")
    scored_df = output.read(scoring.RESPONSES).withColumn("status", F.lit(OK))
    rejected_df = output.read(scoring.REJECTED_REQUESTS).selectExpr(
        "request_id", "reason as status"
    )
    scored_df = scored_df.select(
        "request_id", "status", "model_version", "predictions", relative_model_path
    )
    return scored_df.unionByName(rejected_df, allowMissingColumns=True)


def _build_registry(spark: SparkSession, data_dir: str) -> Registry:
    model_tables = (
        read_input(spark, data_dir, name)
        for name in ("model_trees", "model_id_codes", "model_releases")
    )
    return Registry(spark, new_scratch_path(spark, "registry")).register(*model_tables)

"""Queries that validate, flatten, build and score prediction requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.dataset import prepare_dataset
from shelfcast.operators.inspection import shadow_scores
from shelfcast.operators.requests import (
    distinct_requests,
    instance_rows,
    parse_named,
    parse_positional,
)
from shelfcast.operators.splitting import TEST
from shelfcast.operators.trees import iter_models, load_serving_model
from shelfcast.plans.scoring import RESPONSES, answer_requests, write_requests
from shelfcast.session import new_scratch_path
from shelfcast.sources.inputs import read_feature_history, read_input, table_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged request and return its status, which gives the reason if it cannot be scored."""
    parsed_df = parse_named(
        distinct_requests(read_input(spark, data_dir, "predict_requests"))
    )
    return parsed_df.select("request_id", "n_deliveries", "status", "n_instances")


def parse_request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid logged requests into one typed row per instance."""
    return instance_rows(
        parse_named(distinct_requests(read_input(spark, data_dir, "predict_requests")))
    )


def build_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the test split's feature rows as JSON requests, one per date and store, and write them."""
    test_df = prepare_dataset(read_feature_history(spark, data_dir)).part(TEST)
    return write_requests(test_df, new_scratch_path(spark, "requests"))


def score_named_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests whose instances are keyed by feature name, using the serving model."""
    return _score_request_log(spark, data_dir, "predict_requests", parse_named)


def score_positional_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests whose instances are positional arrays, using the serving model."""
    return _score_request_log(
        spark, data_dir, "positional_requests", parse_positional
    ).drop("model_version")


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shadow-score the logged requests with every saved model version, to show the daily impact of a rollback."""
    trees_df = read_input(spark, data_dir, "model_trees")
    return shadow_scores(
        parse_request_instances(spark, data_dir),
        load_serving_model(trees_df),
        iter_models(trees_df),
    )


def _score_request_log(
    spark: SparkSession,
    data_dir: str,
    log_table: str,
    parser: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    model = load_serving_model(
        read_input(spark, data_dir, "model_trees"), table_path(data_dir, "model_trees")
    )
    output = answer_requests(
        read_input(spark, data_dir, log_table),
        model,
        new_scratch_path(spark, "responses"),
        parser,
    )
    predictions_df = output.read(RESPONSES).select(
        "*", F.posexplode("predictions").alias("instance_no", "prediction")
    )
    return predictions_df.select(
        "request_id", "instance_no", "model_version", "prediction"
    )

"""Batch scoring with a saved model, for logged requests, feature tables and next-day forecasts."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import last_sale_date
from shelfcast.operators.conformal import ALPHA, global_half_width
from shelfcast.operators.dataset import build_model_inputs, prepare_dataset
from shelfcast.operators.features import next_day_rows
from shelfcast.operators.joins import Sized
from shelfcast.operators.requests import (
    OK,
    distinct_requests,
    pack_requests,
    parse_named,
    refused_requests,
)
from shelfcast.operators.series import clean_sales
from shelfcast.operators.splitting import CAL
from shelfcast.operators.trees import TreeModel
from shelfcast.plans.registry import Registry
from shelfcast.plans.training import Forecaster
from shelfcast.schema import SERIES_DAY_KEY, SERIES_DAY_SCHEMA
from shelfcast.session import checkpoint, run_concurrently, materialize_to_parquet
from shelfcast.sources.outputs import BY_DATE, Output, Table, empty_dataframe

NO_MODEL = "no_model"
RESPONSES = Table(
    "responses",
    "request_id bigint, predictions array<double>, model_version bigint, model_path string",
    format="json",
)
REJECTED_REQUESTS = Table(
    "quarantine", "request_id bigint, day date, reason string, body string"
)
REQUEST_DOCUMENTS = Table("requests", "body string", format="text")
SCORES = Table(
    "scores",
    f"{SERIES_DAY_SCHEMA}, model_version bigint, y_true double, y_pred double",
    format="csv",
)
FORECASTS = Table(
    "forecasts",
    f"{SERIES_DAY_SCHEMA}, y_pred double, y_lo double, y_hi double, unseen boolean",
    SERIES_DAY_KEY,
    BY_DATE,
)


def with_predictions(parsed: DataFrame, model: TreeModel) -> DataFrame:
    """Return the valid requests with their `predictions`, in instance order, and the model's version and path."""
    model_cols = {
        "model_version": F.lit(model.version).cast("bigint"),
        "model_path": F.lit(model.location),
    }
    return parsed.filter(F.col("status") == OK).withColumns(
        {"predictions": model.predictions("instances"), **model_cols}
    )


def answer_requests(
    request_log: DataFrame,
    model: TreeModel,
    location: str,
    parse: Callable[[DataFrame], DataFrame] = parse_named,
) -> Output:
    """Write one JSON response per valid request, and quarantine invalid requests with a reason."""
    output = Output(request_log.sparkSession, location)
    parsed = checkpoint(parse(distinct_requests(request_log)))
    run_concurrently(
        output.spark,
        lambda: output.replace(RESPONSES, with_predictions(parsed, model)),
        lambda: output.replace(REJECTED_REQUESTS, refused_requests(parsed)),
    )
    return output.commit()


def score_requests_point_in_time(
    request_log: DataFrame,
    registry: Registry,
    location: str,
    parse: Callable[[DataFrame], DataFrame] = parse_named,
) -> Output:
    """Like `answer_requests`, but score each request with the model version deployed when it was received.

    Requests are parsed once and partitioned by version, so each model is loaded separately and
    scores only its own partition.
    """
    output = Output(request_log.sparkSession, location)
    version_col = F.col("model_version")
    parsed = parse(distinct_requests(request_log)).withColumn(
        "model_version", registry.version_at(F.col("received_at"))
    )
    status = F.when((F.col("status") == OK) & version_col.isNull(), NO_MODEL).otherwise(
        F.col("status")
    )
    parsed = materialize_to_parquet(
        parsed.withColumn("status", status), "requests", partition_by="model_version"
    )
    output.replace(REJECTED_REQUESTS, refused_requests(parsed))
    output.replace(RESPONSES, empty_dataframe(output.spark, RESPONSES.schema))
    for version in registry.versions:
        output.append(
            RESPONSES,
            with_predictions(
                parsed.filter(version_col == version), registry.load(version).model
            ),
        )
    return output.commit()


def write_requests(model_inputs: DataFrame, location: str) -> DataFrame:
    """Write model inputs as JSON requests, one per line, and return the requests with their metadata."""
    output = Output(model_inputs.sparkSession, location)
    requests = checkpoint(pack_requests(model_inputs))
    output.replace(REQUEST_DOCUMENTS, requests)
    output.commit()
    return requests


def score_features(
    features: DataFrame, model: TreeModel, location: str, id_codes: Sized | None = None
) -> Output:
    """Write a prediction for every feature row as CSV.

    If `id_codes` is omitted, `features` is assumed to be the data the model was trained on.
    """
    output = Output(features.sparkSession, location)
    score_cols = {
        "model_version": F.lit(model.version).cast("bigint"),
        "y_pred": model.prediction(),
    }
    output.replace(
        SCORES, build_model_inputs(features, id_codes).withColumns(score_cols)
    )
    return output.commit()


def calibrate(
    model: TreeModel, training_features: DataFrame, alpha: float = ALPHA
) -> Forecaster:
    """Build a `Forecaster` from `model`, deriving the ID codes and conformal half-width from its training features."""
    dataset = prepare_dataset(training_features)
    cal_predictions = checkpoint(
        dataset.part(CAL).select("y_true", model.prediction().alias("y_pred"))
    )
    return Forecaster(model, dataset.codes, global_half_width(cal_predictions, alpha))


def forecast_next_day(
    raw: DataFrame, forecaster: Forecaster, location: str
) -> DataFrame:
    """Forecast the day after the last sale for every series with enough history.

    Overwrites only that date's partition and returns its committed rows.
    """
    output = Output(raw.sparkSession, location)
    as_of_date = last_sale_date(raw)
    partitions = (
        {(as_of_date + datetime.timedelta(1)).isoformat()} if as_of_date else set()
    )
    output.replace(
        FORECASTS,
        forecaster.forecast(next_day_rows(clean_sales(raw), as_of_date)),
        partitions,
    )
    return output.commit().read(FORECASTS, partitions)

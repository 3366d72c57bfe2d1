"""Champion/challenger training: a new model is promoted only if it outperforms the serving model."""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.evaluation import forecast_metrics
from shelfcast.plans.exports import TRAINING_FEATURES
from shelfcast.plans.registry import Registry
from shelfcast.plans.runs import stage_run
from shelfcast.plans.training import (
    METRICS_DOCUMENT,
    MODEL_CODES,
    MODEL_TREES,
    PREDICTIONS,
    Forecaster,
    TrainingOptions,
    TrainingRun,
    stage_model,
)
from shelfcast.schema import (
    ORDER_FILE_HEADER_MAP,
    SERIES_DAY_KEY,
    SERIES_DAY_SCHEMA,
    ddl,
)
from shelfcast.session import checkpoint, new_scratch_path
from shelfcast.sources.outputs import Output, Table

COMPARISON = Table(
    "comparison",
    f"{SERIES_DAY_SCHEMA}, {ddl(['y_true', 'champion_pred', 'challenger_pred'], 'double')}, "
    "champion_q double, challenger_q double, promoted boolean, serving_version bigint",
)
DECISION_DOCUMENT = "decision"


def train_challenger(
    raw_df: DataFrame, registry: Registry, options: TrainingOptions = TrainingOptions()
) -> Output:
    """Train a challenger on `raw_df` and release it as the next version if its test RMSE is below the champion's.

    Each model scores the same test rows with its own ID encoding. Both forecasts and the promotion
    decision are written to a directory under `<registry>/contests`, which is returned. The job is
    idempotent: rerunning it with the same order lines and options does not add a version.
    """
    spark = raw_df.sparkSession
    champion = registry.load()
    fingerprint = _input_fingerprint(raw_df, options)
    comparison_output = Output(spark, f"{registry.output.path}/contests/{fingerprint}")
    processed_fingerprints = registry.output.notes.get("contests", [])
    if fingerprint in processed_fingerprints:
        return comparison_output

    version = registry.next_version()
    run = stage_run(
        Output(spark, new_scratch_path(spark, "challenger")),
        raw_df,
        replace(options, version=version),
    )
    promoted = _stage_promotion_decision(comparison_output, champion, run, version)
    comparison_output.commit()
    if promoted:
        model_output = Output(spark, registry.folder(version))
        stage_model(
            model_output,
            run.output.read(MODEL_TREES),
            run.output.read(MODEL_CODES),
            run.q,
        )
        model_output.replace(TRAINING_FEATURES, run.output.read(TRAINING_FEATURES))
        model_output.write_document(
            METRICS_DOCUMENT, run.output.read_document(METRICS_DOCUMENT)
        )
        model_output.commit()
        registry.release(version)
    registry.output.commit(contests=[*processed_fingerprints, fingerprint])
    return comparison_output


def _stage_promotion_decision(
    comparison_output: Output, champion: Forecaster, run: TrainingRun, version: int
) -> bool:
    test_df = run.output.read(TRAINING_FEATURES).filter(run.dataset.split.holds("test"))
    forecasts = {
        "champion": checkpoint(champion.forecast(test_df).select(*PREDICTIONS.columns)),
        "challenger": run.output.read(PREDICTIONS),
    }
    metrics = {
        role: forecast_metrics(df).first().asDict() for role, df in forecasts.items()
    }
    promoted = metrics["challenger"]["rmse"] < metrics["champion"]["rmse"]
    decision = {
        "champion_q": champion.q,
        "challenger_q": run.q,
        "promoted": promoted,
        "serving_version": version if promoted else champion.model.version,
    }
    comparison_output.write_document(DECISION_DOCUMENT, {**decision, **metrics})

    challenger_df = forecasts["challenger"].select(
        *SERIES_DAY_KEY, F.col("y_pred").alias("challenger_pred")
    )
    comparison_df = (
        forecasts["champion"]
        .withColumnRenamed("y_pred", "champion_pred")
        .join(challenger_df, SERIES_DAY_KEY)
    )
    dtypes = dict(comparison_output.read(COMPARISON).dtypes)
    decision_cols = {
        name: F.lit(value).cast(dtypes[name]) for name, value in decision.items()
    }
    comparison_output.replace(COMPARISON, comparison_df.withColumns(decision_cols))
    return promoted


def _input_fingerprint(raw_df: DataFrame, options: TrainingOptions) -> str:
    """Return a hash of the options and order lines that is independent of row order."""
    count_and_checksum = raw_df.agg(
        F.count("*"),
        F.sum(F.xxhash64(*ORDER_FILE_HEADER_MAP.values()).cast("decimal(20)")),
    ).first()
    return hashlib.sha256(repr((*count_and_checksum, options)).encode()).hexdigest()[
        :16
    ]

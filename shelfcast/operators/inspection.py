"""Diagnostics for saved models: version comparison, shadow scoring, error curves and feature importance."""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.operators.conformal import ALPHA, global_half_width, is_covered
from shelfcast.operators.dataset import Dataset
from shelfcast.operators.ranking import flag_first_row
from shelfcast.operators.splitting import CAL, SPLITS, TEST, TRAIN
from shelfcast.operators.trees import TreeModel
from shelfcast.schema import MODEL_INPUTS, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.session import checkpoint, get_shuffle_partitions

_ROWS_PER_SHUFFLE_GROUP = 2_000


def compare_models(
    dataset: Dataset, models: Iterable[TreeModel], alpha: float = ALPHA
) -> DataFrame:
    """Return each model version's calibrated half-width and test metrics, flagging the lowest RMSE as `best`."""
    holdout_df = checkpoint(
        dataset.rows.filter(~dataset.split.holds(TRAIN)).drop(*SERIES_KEY)
    )

    def evaluate_model(model: TreeModel) -> DataFrame:
        scored_df = checkpoint(
            holdout_df.select("date", "y_true", model.prediction().alias("y_pred"))
        )
        q = global_half_width(scored_df.filter(dataset.split.holds(CAL)), alpha)
        metadata = _bigint_literal(model.version, "model_version"), _bigint_literal(
            len(model.trees), "n_trees"
        )
        metrics = (
            accuracy.mae(),
            accuracy.rmse(),
            accuracy.smape(),
            accuracy.share(is_covered()).alias("coverage"),
        )
        test_df = scored_df.filter(dataset.split.holds(TEST)).withColumn("q", F.lit(q))
        return test_df.agg(
            *metadata, F.count("*").alias("n_test"), F.max("q").alias("q"), *metrics
        )

    metrics_df = reduce(DataFrame.union, map(evaluate_model, models))
    return flag_first_row(
        metrics_df, ["model_version"], ["rmse", F.desc("model_version")], "best"
    )


def shadow_scores(
    instances: DataFrame, serving_model: TreeModel, models: Iterable[TreeModel]
) -> DataFrame:
    """Return the mean prediction and the mean and max absolute difference from `serving_model`, per day and version."""
    served_df = checkpoint(
        instances.select(
            "day", *MODEL_INPUTS, serving_model.prediction().alias("served")
        )
    )
    abs_diff = F.abs(F.col("y_pred") - F.col("served"))

    def summarize_by_day(model: TreeModel) -> DataFrame:
        scored_df = served_df.select(
            "day", "served", model.prediction().alias("y_pred")
        )
        return scored_df.groupBy("day").agg(
            _bigint_literal(model.version, "model_version"),
            F.count("*").alias("n"),
            F.avg("y_pred").alias("mean_prediction"),
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )

    return reduce(
        DataFrame.union, (checkpoint(summarize_by_day(model)) for model in models)
    )


def error_curve(dataset: Dataset, model: TreeModel) -> DataFrame:
    """Return each split's RMSE after each boosting iteration, flagging the lowest calibration RMSE as `best`."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch["split"].dictionary_encode()
            split_index = np.asarray(splits.indices)
            errors = -np.asarray(batch["y_true"])
            totals = []
            for output in model.tree_outputs(
                [np.asarray(batch[name]) for name in MODEL_INPUTS]
            ):
                errors += output
                totals.append(np.bincount(split_index, errors * errors))
            columns = [
                splits.dictionary,
                np.bincount(split_index),
                np.transpose(totals).tolist(),
            ]
            yield pa.record_batch(columns, ["split", "n", "totals"])

    df = dataset.rows.select(
        dataset.split.name().alias("split"), "y_true", *MODEL_INPUTS
    )
    batch_totals = df.mapInArrow(
        sum_squared_errors, "split string, n bigint, totals array<double>"
    )
    totals_by_tree = F.map_from_arrays(
        F.expr(f"array({', '.join(f'{tree_no}L' for tree_no in model.trees)})"),
        "totals",
    )
    staged_errors = batch_totals.select(
        "split", "n", F.explode(totals_by_tree).alias("tree_no", "total")
    )
    curve = (
        staged_errors.groupBy("tree_no")
        .pivot("split", SPLITS)
        .agg(F.sqrt(F.sum("total") / F.sum("n")))
    )
    curve = curve.withColumnsRenamed({split: f"{split}_rmse" for split in SPLITS})
    return flag_first_row(curve, ["tree_no"], ["cal_rmse", "tree_no"], "best")


def permutation_importance(
    dataset: Dataset, model: TreeModel, seed: int = 42
) -> DataFrame:
    """Return the increase in test RMSE when each feature's values are permuted across the test rows.

    All trees are evaluated once; for each feature, only the trees that split on it are re-evaluated.
    """
    submodels = [model.trees_using(index) for index in range(len(MODEL_INPUTS))]

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [np.asarray(batch[name]) for name in MODEL_INPUTS]
            outputs = dict(zip(model.trees, model.tree_outputs(inputs), strict=True))
            errors = sum(outputs.values()) - np.asarray(batch["y_true"])
            totals = []
            for index, (submodel, permuted_values) in enumerate(
                zip(submodels, batch["shuffled"].flatten(), strict=True)
            ):
                permuted_outputs = submodel.tree_outputs(
                    [*inputs[:index], np.asarray(permuted_values), *inputs[index + 1 :]]
                )
                delta = sum(
                    output - outputs[tree_no]
                    for tree_no, output in zip(
                        submodel.trees, permuted_outputs, strict=True
                    )
                )
                totals.append(np.square(errors + delta).sum())
            yield pa.record_batch(
                {
                    "n": [len(batch)],
                    "base": [np.square(errors).sum()],
                    "totals": [totals],
                }
            )

    df = with_shuffled_inputs(dataset.part(TEST), dataset.sizes()["n_test"], seed).drop(
        *SERIES_DAY_KEY
    )
    totals_by_feature = F.explode(
        F.map_from_arrays(F.lit(MODEL_INPUTS), "totals")
    ).alias("feature", "total")
    batch_totals = df.mapInArrow(
        sum_squared_errors, "n bigint, base double, totals array<double>"
    ).select("n", "base", totals_by_feature)
    base_rmse, shuffled_rmse = (
        F.sqrt(F.sum(name) / F.sum("n")) for name in ("base", "total")
    )
    n_splits = F.create_map(
        *(F.lit(item) for entry in model.split_counts().items() for item in entry)
    )
    return batch_totals.groupBy("feature").agg(
        n_splits[F.col("feature")].cast("bigint").alias("n_splits"),
        base_rmse.alias("base_rmse"),
        shuffled_rmse.alias("shuffled_rmse"),
        (shuffled_rmse - base_rmse).alias("increase"),
    )


def with_shuffled_inputs(df: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Add `shuffled`, a struct of another row's model inputs. Each row's inputs are used exactly once.

    Rows are hashed into buckets of bounded size, and each takes the inputs of the next row in its
    bucket, wrapping around at the end. This gives a random permutation without a global sort.
    """
    row_hash = F.xxhash64(F.lit(seed), *SERIES_DAY_KEY)
    bucketed_df = df.withColumns(
        {
            "draw": row_hash,
            "ring": F.pmod(
                row_hash, F.lit(math.ceil(n_rows / _ROWS_PER_SHUFFLE_GROUP))
            ),
        }
    )
    bucket_window = Window.partitionBy("ring").orderBy("draw", *SERIES_DAY_KEY)
    inputs = F.struct(*MODEL_INPUTS)
    next_inputs = F.coalesce(
        F.lead(inputs).over(bucket_window), F.first(inputs).over(bucket_window)
    )
    repartitioned_df = bucketed_df.repartition(
        get_shuffle_partitions(df.sparkSession), "ring"
    )
    return repartitioned_df.select(*df.columns, next_inputs.alias("shuffled"))


def _bigint_literal(value: int, name: str) -> Column:
    return F.lit(value).cast("bigint").alias(name)

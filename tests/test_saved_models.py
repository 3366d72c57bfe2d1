import math
import random

import pytest

from shelfcast.operators import trees as tree_models
from shelfcast.operators.dataset import prepare_dataset
from shelfcast.operators.inspection import permutation_importance, with_shuffled_inputs
from shelfcast.operators.joins import materialize_with_size
from shelfcast.operators.trees import load_serving_model
from shelfcast.plans.scoring import forecast_next_day
from shelfcast.schema import FEATURE_SCHEMA, MODEL_INPUTS, ddl
from tests import brute_force
from tests.helpers import assert_same_rows, day, make_df

TREES = brute_force.random_trees(version=7, n_trees=12)
CODES = {
    ("store", "store 0"): 1,
    ("store", "store 1"): 0,
    ("item", "item 0"): 0,
    ("item", "item 4"): 5,
}


@pytest.fixture(scope="module")
def model(spark):
    return load_serving_model(
        make_df(
            spark,
            [*reversed(TREES), *brute_force.random_trees(2, 3, seed=9)],
            "model_trees",
        )
    )


@pytest.fixture(scope="module")
def codes(spark):
    return materialize_with_size(
        make_df(
            spark,
            [(*key, code) for key, code in CODES.items()],
            "kind string, id string, code bigint",
        )
    )


def expected_recursive_forecasts(
    store: str, item: str, demand: dict, origin_day: int, horizon: int
) -> list[float]:
    """Return unclipped forecasts for one series; negatives are clipped to 0 only when fed back as history."""
    demand, forecasts = dict(demand), []
    for date in map(day, range(origin_day + 1, origin_day + 1 + horizon)):
        features = *brute_force.calendar_inputs(date), *brute_force.history_inputs(
            demand, date
        )
        forecasts.append(
            brute_force.prediction(
                TREES,
                [CODES.get(("store", store)), CODES.get(("item", item)), *features],
            )
        )
        demand[date] = max(forecasts[-1], 0.0)
    return forecasts


def test_latest_model_version_matches_reference_tree_traversal(spark, model):
    rng = random.Random(0)
    rows = [
        [rng.choice([None, -1.0, 0.0, 1.0, 2.0, 9.0]) for _ in MODEL_INPUTS]
        for _ in range(500)
    ]
    scored_df = make_df(spark, rows, ddl(MODEL_INPUTS, "double")).withColumn(
        "y_pred", model.prediction()
    )
    assert model.version == 7
    assert_same_rows(
        scored_df,
        [(*features, brute_force.prediction(TREES, features)) for features in rows],
    )


def test_rejects_missing_or_oversized_model(spark, monkeypatch):
    with pytest.raises(ValueError, match="no saved model"):
        load_serving_model(make_df(spark, [], "model_trees"))
    monkeypatch.setattr(tree_models, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        load_serving_model(make_df(spark, TREES, "model_trees"))


def test_permutation_importance_matches_rescoring_the_shuffled_rows(spark, model):
    dataset = prepare_dataset(
        make_df(
            spark, brute_force.weekly_pattern_features({"north": 8}), FEATURE_SCHEMA
        )
    )
    rows = with_shuffled_inputs(
        dataset.part("test"), dataset.sizes()["n_test"], seed=42
    ).collect()
    assert sorted(row.shuffled for row in rows) == sorted(row[4:-1] for row in rows)

    def compute_rmse(shuffled_feature: str | None) -> float:
        feature_vectors = (
            [
                (row.shuffled if name == shuffled_feature else row)[name]
                for name in MODEL_INPUTS
            ]
            for row in rows
        )
        errors = [
            brute_force.prediction(TREES, features) - row.y_true
            for features, row in zip(feature_vectors, rows, strict=True)
        ]
        return math.hypot(*errors) / math.sqrt(len(rows))

    split_features = [node.get("feature") for _, _, nodes in TREES for node in nodes]
    expected = [
        (
            name,
            split_features.count(name),
            compute_rmse(None),
            compute_rmse(name),
            compute_rmse(name) - compute_rmse(None),
        )
        for name in MODEL_INPUTS
    ]
    assert_same_rows(permutation_importance(dataset, model), expected)


def test_scoring_combines_small_arrow_batches_and_preserves_row_order(spark, configure):
    class BatchSizeModel(tree_models.TreeModel):
        def predict(self, inputs):
            return inputs[0] + len(inputs[0])

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    input_df = spark.range(130_000, numPartitions=1).selectExpr(
        "cast(id as double) as number"
    )
    scored_df = input_df.withColumn(
        "y_pred", BatchSizeModel(0, {}).prediction(["number"])
    )
    batch_sizes_df = (
        scored_df.selectExpr("y_pred - number as size").groupBy("size").count()
    )
    assert_same_rows(batch_sizes_df, [(100_000.0, 100_000), (30_000.0, 30_000)])

"""Training on packed rows must produce the same trees as Spark ML and work for every training job."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from shelfcast.operators.trees import TreeModel, predict_leaves, group_rows_by_leaf
from shelfcast.schema import MODEL_INPUTS, SERIES_DAY_SCHEMA, ddl
from shelfcast.session import UNPACKED_ROWS
from tests.helpers import day, make_df


@pytest.fixture(scope="module")
def rows(spark):
    """Random features with cardinalities below and above the bin count, and a noisy label based on three of them."""
    rng = np.random.default_rng(1)
    features = rng.normal(size=(1500, len(MODEL_INPUTS)))
    features[:, ::2] = features[:, ::2].round()
    labels = (
        3 * features[:, 1]
        + features[:, 2] * features[:, 5]
        + 3 * rng.normal(size=len(features))
    )
    records = [
        (day(n % 20), "north", str(n), *values)
        for n, values in enumerate(np.column_stack([labels, features]).tolist())
    ]
    return make_df(
        spark,
        records,
        f"{SERIES_DAY_SCHEMA}, {ddl(['y_true', *MODEL_INPUTS], 'double')}",
    )


@pytest.fixture
def packed(configure):
    configure({UNPACKED_ROWS: "0"})


def test_index_based_traversal_matches_columnwise_prediction():
    rng = np.random.default_rng(2)
    features = np.where(
        rng.random((5, 30_000)) < 0.1, np.nan, rng.normal(size=(5, 30_000)).round(1)
    )
    nodes = [
        (n % 5, round(rng.normal(), 1), n % 3 == 0, 2 * n + 1, 2 * n + 2, None)
        for n in range(255)
    ]
    nodes += [(None, None, None, None, None, float(n)) for n in range(255, 511)]
    expected = predict_leaves(nodes, 0, features)
    assert (TreeModel(0, {0: nodes}).predict(features) == expected).all()
    target_leaves = set(np.unique(expected)[::2].tolist())
    actual = {
        leaf: row_indices.tolist()
        for leaf, row_indices in group_rows_by_leaf(
            nodes, target_leaves, features
        ).items()
    }
    assert actual == {
        leaf: np.flatnonzero(expected == leaf).tolist() for leaf in target_leaves
    }

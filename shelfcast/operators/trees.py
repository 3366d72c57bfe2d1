"""Loading and scoring saved boosted-tree models.

A model table has one row per `model_version` and `tree_no`. `nodes` lists the tree's nodes, root first.
A row goes to `left_child` if its `feature` is at most `threshold`, or is missing and
`missing_left` is set, and to `right_child` otherwise. A prediction is the sum of the
`leaf_value` reached in every tree of a version.
"""

from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.operators.workers import ready_worker
from shelfcast.schema import MODEL_INPUTS

# The model is serialized to every task. This limit is over 30 times the node count of 300 full trees of depth 8.
MAX_NODES = 5_000_000
# When a node has less than this fraction of all rows, row indices are cheaper than a full-length boolean mask.
_LEAST_MASKED_SHARE = 1 / 32
# Above both of these thresholds, `group_rows_by_leaf` is faster than `predict_leaves`.
_FEW_NODES, _FEW_ROWS = 127, 20_000
# Each node costs a few NumPy calls, so Arrow batches are coalesced to this many rows to amortize the overhead.
_SCORED_TOGETHER = 100_000

# (feature index or None for a leaf, threshold, missing_left, left_child, right_child, leaf_value)
Node = tuple[int | None, float, bool, int, int, float]


@dataclass(frozen=True)
class TreeModel:
    """A single model version, with its trees keyed and ordered by `tree_no` and the location it was loaded from."""

    version: int
    trees: dict[int, list[Node]]
    location: str = ""

    def prediction(self, feature_cols: Sequence[Column | str] = MODEL_INPUTS) -> Column:
        """Return a prediction column from double feature columns in training order. Nulls are treated as missing."""

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ready_worker()
            return (
                pa.array(self.predict(to_column_major(batch_group)))
                for batch_group in _coalesce_batches(batches)
            )

        return predict(F.array(*feature_cols).cast("array<double>"))

    def predictions(self, instances: Column | str) -> Column:
        """Return an array with one prediction per instance, where each instance lists its features in training order."""

        @F.arrow_udf("array<double>")
        def predict_all(requests: pa.Array) -> pa.Array:
            matrix = np.asarray(requests.flatten().flatten()).reshape(
                -1, len(MODEL_INPUTS)
            )
            offsets = np.append(0, np.cumsum(requests.value_lengths().fill_null(0)))
            return pa.ListArray.from_arrays(
                offsets, self.predict(np.ascontiguousarray(matrix.T))
            )

        return predict_all(instances)

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Predict from one array per feature, treating NaN as missing. Runs on executors."""
        return sum(self.tree_outputs(features), np.zeros(len(features[0])))

    def tree_outputs(self, features: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield an array of per-row leaf values for each tree. Runs on executors."""
        for nodes in self.trees.values():
            leaf_values = np.array([node[-1] for node in nodes], dtype=float)
            if len(nodes) <= _FEW_NODES or len(features[0]) <= _FEW_ROWS:
                yield leaf_values.take(predict_leaves(nodes, 0, features))
                continue
            outputs = np.empty(len(features[0]))
            for leaf, rows in group_rows_by_leaf(
                nodes, range(len(nodes)), features
            ).items():
                outputs[rows] = leaf_values[leaf]
            yield outputs

    def trees_using(self, feature_index: int) -> "TreeModel":
        """Return a model containing only the trees that split on the given feature."""
        matching_trees = {
            tree_no: nodes
            for tree_no, nodes in self.trees.items()
            if any(node[0] == feature_index for node in nodes)
        }
        return TreeModel(self.version, matching_trees)

    def split_counts(self) -> dict[str, int]:
        """Count the nodes that split on each feature."""
        split_features = [node[0] for nodes in self.trees.values() for node in nodes]
        return {
            name: split_features.count(feature_index)
            for feature_index, name in enumerate(MODEL_INPUTS)
        }


def get_latest_version(model_trees: DataFrame) -> int | None:
    """Return the highest version, which is the serving version, or `None` if there is no model."""
    return model_trees.agg(F.max("model_version")).first()[0]


def list_model_versions(model_trees: DataFrame) -> list[int]:
    """Return the versions in a model table, oldest first."""
    return sorted(
        row[0] for row in model_trees.select("model_version").distinct().collect()
    )


def load_serving_model(model_trees: DataFrame, location: str = "") -> TreeModel:
    """Load the serving version of the model table stored at `location`. Raises `ValueError` if there is none."""
    return load_model(model_trees, get_latest_version(model_trees), location)


def iter_models(model_trees: DataFrame) -> Iterator[TreeModel]:
    """Lazily load every version in a model table, oldest first. Raises `ValueError` if there is none."""
    return (
        load_model(model_trees, version)
        for version in list_model_versions(model_trees) or [None]
    )


def load_model(
    model_trees: DataFrame, version: int | None, location: str = ""
) -> TreeModel:
    """Load one version from a model table. Raises `ValueError` if it is missing or exceeds `MAX_NODES`."""
    version_df = model_trees.filter(F.col("model_version") == version)
    n_nodes = version_df.agg(F.sum(F.size("nodes"))).first()[0]
    if not n_nodes:
        raise ValueError("There is no saved model.")
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"Version {version} has {n_nodes} nodes; at most {MAX_NODES} can be sent to the tasks."
        )
    trees = sorted(version_df.collect(), key=lambda tree: tree["tree_no"])
    return TreeModel(
        version,
        {
            tree["tree_no"]: [_to_node_tuple(node) for node in tree["nodes"]]
            for tree in trees
        },
        location,
    )


def _to_node_tuple(node: Row) -> Node:
    feature_index = None if node.feature is None else MODEL_INPUTS.index(node.feature)
    return (
        feature_index,
        node.threshold,
        node.missing_left,
        node.left_child,
        node.right_child,
        node.leaf_value,
    )


def _coalesce_batches(batches: Iterable[pa.Array]) -> Iterator[list[pa.Array]]:
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _SCORED_TOGETHER:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer


def to_column_major(batches: Sequence[pa.Array]) -> np.ndarray:
    """Transpose batches of equal-length lists of doubles into one array per list position, with NaN for null.

    Spark transfers a single array column to Python much faster than a separate column per value.
    """
    matrices = [
        np.asarray(batch.flatten()).reshape(len(batch), -1).T for batch in batches
    ]
    return np.concatenate(
        matrices, axis=1, out=np.empty((len(matrices[0]), sum(map(len, batches))))
    )


def predict_leaves(
    nodes: list[Node], start: int, features: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index under node `start`. Vectorized small-integer arithmetic is faster than per-row traversal."""
    feature_index, threshold, missing_left, left_child, right_child, _ = nodes[start]
    if feature_index is None:
        return np.min_scalar_type(-len(nodes)).type(start)
    left = predict_leaves(nodes, left_child, features)
    right = predict_leaves(nodes, right_child, features)
    # Both comparisons are false for missing values (NaN). Viewing the result as int8 avoids a NumPy cast.
    if missing_left:
        return left + (features[feature_index] > threshold).view(np.int8) * (
            right - left
        )
    return right + (features[feature_index] <= threshold).view(np.int8) * (left - right)


def group_rows_by_leaf(
    nodes: list[Node], leaves: Container[int], features: Sequence[np.ndarray]
) -> dict[int, np.ndarray]:
    """Map each of `leaves` to the sorted indices of the rows that reach it. Empty leaves may be omitted.

    Most nodes of a deep tree receive few rows. Unlike in `predict_leaves`, such a node processes only those rows.
    """
    return dict(
        _route_rows_to_leaves(
            nodes, 0, np.ones(len(features[0]), bool), leaves, features
        )
    )


def _route_rows_to_leaves(
    nodes: list[Node],
    start: int,
    rows: np.ndarray,
    leaves: Container[int],
    features: Sequence[np.ndarray],
) -> list[tuple[int, np.ndarray]]:
    """Route `rows` from node `start` to the leaves. `rows` is a boolean mask while dense and an index array once sparse."""
    feature_index, threshold, missing_left, left_child, right_child, _ = nodes[start]
    is_mask = rows.dtype.kind == "b"
    if feature_index is None:
        return (
            [(start, rows.nonzero()[0] if is_mask else rows)] if start in leaves else []
        )
    if is_mask and np.count_nonzero(rows) < _LEAST_MASKED_SHARE * len(rows):
        rows, is_mask = rows.nonzero()[0], False
    if not len(rows):
        return []
    values = features[feature_index] if is_mask else features[feature_index][rows]
    # Both comparisons are false for missing values (NaN).
    condition = values > threshold if missing_left else values <= threshold
    true_child, false_child = (
        (right_child, left_child) if missing_left else (left_child, right_child)
    )
    true_rows, false_rows = (
        (rows & condition, rows > condition)
        if is_mask
        else (rows.compress(condition), rows.compress(~condition))
    )
    return _route_rows_to_leaves(
        nodes, true_child, true_rows, leaves, features
    ) + _route_rows_to_leaves(nodes, false_child, false_rows, leaves, features)

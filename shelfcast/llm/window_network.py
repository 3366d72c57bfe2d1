"""A small network that predicts a token from a bidirectional context window, and its per-task training loop.

Each context position has its own embeddings. Their sum passes through tanh into a hierarchical
softmax, which predicts a class, then a slot within the class, then, if several tokens share the slot,
a branch at each internal node of a binary tree. The output is exactly normalised, and the cost per
token is logarithmic in the vocabulary size. Matrices have one column per token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from shelfcast.llm.arrays import aligned_empty, lengths_to_offsets, concat_ranges

# Padding token id for positions beyond either end of a text.
BOUNDARY_ID = 0
_BATCH_SIZE = 4096
# BLAS multiplies this many rows without copying. With more, it first copies the input and zeroes the output.
_TILE_SIZE = 512
_MAX_SAFE_LOGIT = 50


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Slot i is member `i // n_classes` of class `i % n_classes`. `radius` is the context size per side."""

    n_classes: int = 64
    class_size: int = 64
    radius: int = 2
    width: int = 16

    @property
    def n_ids(self) -> int:
        """The number of ids that can have a dedicated slot. Each additional id adds an internal tree node."""
        return self.n_classes * self.class_size


@dataclass(frozen=True)
class Paths:
    """Tree paths: edges `turns[bounds[i]:bounds[i + 1]]` link id i to `slots[i]`. Internal node f has edges 2f and 2f + 1."""

    slots: np.ndarray
    turns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def huffman(cls, weights: np.ndarray, n_slots: int) -> "Paths":
        """Build paths from one Huffman tree per slot, so frequent ids get short paths or a dedicated slot."""
        n_ids = len(weights)
        roots, parent_edges = _build_huffman_forest(weights, n_slots)
        root_by_id = np.arange(n_ids, dtype=np.int32)
        offsets = np.zeros(n_ids + 1, np.int64)

        def walk_to_roots() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids = np.arange(n_ids, dtype=np.int32)
            edges = parent_edges[:n_ids]
            while len(ids := ids[edges >= 0]):
                yield ids, (edges := edges[edges >= 0])
                edges = parent_edges[n_ids + edges // 2]

        for ids, edges in walk_to_roots():
            root_by_id[ids] = n_ids + edges // 2
            offsets[1:][ids] += 1
        path_edges = np.empty(np.cumsum(offsets, out=offsets)[-1], np.int32)
        for height, (ids, edges) in enumerate(walk_to_roots()):
            path_edges[height:][offsets[ids]] = edges
        order = np.argsort(roots).astype(np.int32)
        return cls(
            order[np.searchsorted(roots[order], root_by_id)], path_edges, offsets
        )

    def of(self, ids: np.ndarray) -> "Paths":
        """Return the paths for `ids`, in input order."""
        starts = self.bounds.take(ids)
        depths = self.bounds[1:].take(ids) - starts
        return Paths(
            self.slots.take(ids),
            self.turns.take(concat_ranges(starts, depths)),
            lengths_to_offsets(depths),
        )

    def taken_by(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the paths for `ids`, in input order, into parallel arrays of (index into `ids`, edge)."""
        ends = self.bounds[1:].take(ids)
        output_ends = np.cumsum(ends - self.bounds.take(ids))
        token_indices = np.cumsum(np.bincount(output_ends)[:-1])
        return token_indices, self.turns.take(
            (ends - output_ends).take(token_indices) + np.arange(len(token_indices))
        )

    def narrowed(
        self, shape: NetworkShape, ids: np.ndarray
    ) -> tuple["Paths", np.ndarray, np.ndarray]:
        """Return the subnetwork that training on `ids` can update: its paths, parameter columns and remapped `ids`."""
        id_mask = np.zeros(len(self.slots), bool)
        id_mask[ids] = id_mask[BOUNDARY_ID] = True
        subpaths = self.of(np.flatnonzero(id_mask))
        node_mask = np.bincount(subpaths.turns >> 1) > 0
        edges = 2 * (np.cumsum(node_mask, dtype=np.int32) - 1)[subpaths.turns >> 1] + (
            subpaths.turns & 1
        )
        output_mask = np.ones(shape.n_classes + shape.n_ids, bool)
        columns = np.flatnonzero(
            np.concatenate(
                [np.repeat(id_mask, 2 * shape.radius), output_mask, node_mask]
            )
        )
        return (
            Paths(subpaths.slots, edges, subpaths.bounds),
            columns,
            (np.cumsum(id_mask, dtype=np.int32) - 1)[ids],
        )


class WindowNetwork:
    """A masked-token model with a `parameters` column per (id, context position), class, slot and internal tree node.

    Row 0 holds the biases. If `paths` is omitted, id i maps to slot i.
    """

    def __init__(
        self, shape: NetworkShape, parameters: np.ndarray, paths: Paths | None = None
    ):
        self.shape = shape
        self.paths = paths or Paths.huffman(np.ones(shape.n_ids), shape.n_ids)
        # Columns are accessed randomly, so use column-major order to keep each one contiguous.
        self.parameters = np.asfortranarray(
            parameters.reshape(shape.width, -1), np.float32
        )
        self._classes_from = 2 * shape.radius * len(self.paths.slots)
        self._forks_from = self._classes_from + shape.n_classes + shape.n_ids
        self._classes = (self.paths.slots % shape.n_classes).astype(
            np.min_scalar_type(shape.n_classes)
        )

    @classmethod
    def untrained(cls, shape: NetworkShape, counts: np.ndarray) -> "WindowNetwork":
        """Initialise a network that approximates the unigram distribution of `counts`, for any vocabulary size and context."""
        weights = np.pad(counts, (0, max(shape.n_ids - len(counts), 0))) + 1e-3
        paths = Paths.huffman(weights, shape.n_ids)
        slot_weights = (
            np.bincount(paths.slots, weights)
            .reshape(shape.class_size, shape.n_classes)
            .T
        )
        edge_weights = np.bincount(
            paths.turns, np.repeat(weights, np.diff(paths.bounds))
        )
        class_totals = slot_weights.sum(axis=1)
        priors = [
            class_totals / class_totals.sum(),
            (slot_weights / class_totals[:, None]).ravel(),
            edge_weights[1::2] / edge_weights[::2],
        ]
        biases = np.log(np.concatenate(priors))
        n_columns = 2 * shape.radius * len(weights) + len(biases)
        parameters = (
            np.random.default_rng(0)
            .standard_normal(
                dtype=np.float32, out=aligned_empty((n_columns, shape.width))
            )
            .T
        )
        parameters *= 0.05
        parameters[0, -len(biases) :] = biases
        return cls(shape, parameters, paths)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token when only that token is masked."""
        padded, positions = self._padded(ids, offsets)
        result = np.empty(len(ids), np.float32)
        levels = self._levels()
        for start in range(0, len(ids), _BATCH_SIZE):
            batch = self._by_class(
                ids, np.arange(start, min(start + _BATCH_SIZE, len(ids)))
            )
            hidden = self._hidden(self._neighbours(padded, positions.take(batch)))
            targets = ids.take(batch)
            token_indices, node_columns, signs = self._forks(targets)
            log_odds = signs * np.einsum(
                "ij,ij->j",
                _take_columns(self.parameters, node_columns),
                _take_columns(hidden, token_indices),
            )
            log_probs = np.bincount(
                token_indices,
                np.minimum(log_odds, 0) - np.log1p(np.exp(-np.abs(log_odds))),
                len(batch),
            )
            for level, (slices, target_indices) in zip(
                levels, self._choices(targets), strict=True
            ):
                logits = level.logits(hidden.T, slices)
                log_probs = log_probs + logits.take(target_indices)
                log_probs -= np.log(_row_sums(np.exp(logits, out=logits)))
            result[batch] = log_probs
        return result

    def train(self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float) -> None:
        """Run one epoch of masked-token prediction in shuffled order, with one AdaGrad step size per column."""
        padded, positions = self._padded(ids, offsets)
        accumulators = np.ones(self.parameters.shape[1], np.float32)
        levels = self._levels()
        np.random.default_rng(0).shuffle(positions)
        for start in range(0, len(ids), _BATCH_SIZE):
            batch = self._by_class(padded, positions[start : start + _BATCH_SIZE])
            context_columns, targets = self._neighbours(padded, batch), padded.take(
                batch
            )
            hidden = self._hidden(context_columns)
            hidden_grad, slot_level_grad = (
                level.learn(hidden.T, slices, target_indices, learning_rate).T
                for level, (slices, target_indices) in zip(
                    levels, self._choices(targets), strict=True
                )
            )
            hidden_grad += slot_level_grad

            token_indices, node_columns, signs = self._forks(targets)
            weights = _take_columns(self.parameters, node_columns)
            inputs = _take_columns(hidden, token_indices)
            errors = (np.tanh(np.einsum("ij,ij->j", weights, inputs) / 2) - signs) / 2
            inputs *= errors
            self._descend(accumulators, [node_columns], inputs, learning_rate)
            weights *= errors
            _add_to_columns(hidden_grad, token_indices, weights)
            hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
            self._descend(accumulators, context_columns, hidden_grad, learning_rate)

    def _descend(
        self,
        accumulators: np.ndarray,
        column_groups: Iterable[np.ndarray],
        gradient: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply an AdaGrad update to each group of columns, using the same `gradient` for all groups."""
        mean_squares = _column_mean_squares(gradient)
        for columns in column_groups:
            np.add.at(accumulators, columns, mean_squares)
            _add_to_columns(
                self.parameters,
                columns,
                -learning_rate / np.sqrt(accumulators.take(columns)) * gradient,
            )

    def _padded(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with `BOUNDARY_ID`, and return the padded ids and each token's new position."""
        radius = self.shape.radius
        positions = np.repeat(radius * np.arange(1, len(offsets)), np.diff(offsets))
        positions += np.arange(len(ids))
        padded = np.full(len(ids) + radius * len(offsets), BOUNDARY_ID, ids.dtype)
        padded[positions] = ids
        return padded, positions

    def _by_class(self, ids: np.ndarray, batch: np.ndarray) -> np.ndarray:
        return batch.take(
            np.argsort(self._classes.take(ids.take(batch)), kind="stable")
        )

    def _neighbours(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the embedding column of each context token, excluding the target token."""
        radius = self.shape.radius
        window_starts = positions - radius
        context_size = np.int64(2 * radius)
        return [
            padded[n + (n >= radius) :].take(window_starts) * context_size + n
            for n in range(context_size)
        ]

    def _hidden(self, context_columns: list[np.ndarray]) -> np.ndarray:
        hidden = _take_columns(self.parameters, context_columns[0])
        for columns in context_columns[1:]:
            hidden += _take_columns(self.parameters, columns)
        np.tanh(hidden, out=hidden)[0] = 1
        return hidden

    def _forks(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token index, internal node column and branch direction (-1 or 1) of each path edge."""
        token_indices, edges = self.paths.taken_by(ids)
        return (
            token_indices,
            np.int64(self._forks_from) + (edges >> 1),
            (2 * (edges & 1) - 1).astype(np.float32),
        )

    def _levels(self) -> tuple["_Level", "_Level"]:
        n_classes = self.shape.n_classes
        output_weights = self.parameters.T[self._classes_from : self._forks_from]
        buffer = aligned_empty((_BATCH_SIZE * max(n_classes, self.shape.class_size),))
        return _Level(output_weights[:n_classes], 1, buffer), _Level(
            output_weights[n_classes:], n_classes, buffer
        )

    def _choices(self, ids: np.ndarray) -> list[tuple[list[slice], np.ndarray]]:
        """Return, per level, each softmax's slice of the class-sorted `ids` and the flat indices of the target logits."""
        n_classes = self.shape.n_classes
        classes = self._classes.take(ids)
        rows = np.arange(len(ids))
        class_slices = list(
            starmap(
                slice,
                pairwise(np.searchsorted(classes, np.arange(n_classes + 1)).tolist()),
            )
        )
        member_indices = self.paths.slots.take(ids) // n_classes
        return [
            ([slice(None)], rows * n_classes + classes),
            (class_slices, rows * self.shape.class_size + member_indices),
        ]


class _Level:
    """Equal-sized softmaxes over the rows of `weights`, valid for one pass. Each batch reuses `buffer` for its logits."""

    def __init__(self, weights: np.ndarray, n_softmaxes: int, buffer: np.ndarray):
        self._weights = weights
        self._gradient = aligned_empty(weights.shape)
        self._own_weights = list(weights.reshape(n_softmaxes, -1, weights.shape[1]))
        self._own_gradients = list(
            self._gradient.reshape(n_softmaxes, -1, weights.shape[1])
        )
        self._room = buffer[: _BATCH_SIZE * len(weights) // n_softmaxes].reshape(
            _BATCH_SIZE, -1
        )
        self._squares = np.ones(len(weights), np.float32)
        self._reach = _reach(weights)
        self._multiply = _tiled_matmul if n_softmaxes == 1 else np.ndarray.dot

    def logits(self, inputs: np.ndarray, slices: list[slice]) -> np.ndarray:
        """Compute one row of logits per token, subtracting the row maximum if exp could overflow or underflow."""
        logits = self._room[: len(inputs)]
        for token_slice, weights in zip(slices, self._own_weights, strict=True):
            self._multiply(inputs[token_slice], weights.T, logits[token_slice])
        if self._reach >= _MAX_SAFE_LOGIT and (
            logits.max() > _MAX_SAFE_LOGIT or logits.min() < -_MAX_SAFE_LOGIT
        ):
            logits -= logits.max(axis=1, keepdims=True)
        return logits

    def learn(
        self,
        inputs: np.ndarray,
        slices: list[slice],
        target_indices: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Take an AdaGrad step on the cross-entropy loss, and return the pre-update gradient with respect to `inputs`."""
        errors = self.logits(inputs, slices)
        # Apply the softmax normalisation to the inputs and their gradient, which are narrower than the error matrix.
        normalisers = _row_sums(np.exp(errors, out=errors))
        errors.ravel()[target_indices] -= normalisers
        normalisers = np.repeat(normalisers, inputs.shape[1]).reshape(inputs.shape)
        result = inputs / normalisers
        for token_slice, weights, gradient in zip(
            slices, self._own_weights, self._own_gradients, strict=True
        ):
            slice_errors = errors[token_slice]
            slice_result = result[token_slice]
            slice_errors.T.dot(slice_result, gradient)
            self._multiply(slice_errors, weights, slice_result)
        result /= normalisers
        self._squares += _column_mean_squares(self._gradient.T)
        self._gradient *= (learning_rate / np.sqrt(self._squares))[:, None]
        self._weights -= self._gradient
        # The RMS of an AdaGrad step is below the learning rate, which limits how much the logit bound can grow.
        self._reach += abs(learning_rate) * inputs.shape[1]
        if self._reach >= _MAX_SAFE_LOGIT:
            self._reach = _reach(self._weights)
        return result


def _reach(weights: np.ndarray) -> float:
    """Return an upper bound on the absolute logit of any row of `weights`, given that inputs are in [-1, 1]."""
    return _row_sums(np.abs(weights)).max()


def _tiled_matmul(rows: np.ndarray, matrix: np.ndarray, out: np.ndarray) -> None:
    if len(rows) == _BATCH_SIZE:
        np.matmul(
            rows.reshape(-1, _TILE_SIZE, len(matrix)),
            matrix.copy(),
            out=out.reshape(-1, _TILE_SIZE, matrix.shape[1]),
        )
    else:
        rows.dot(matrix, out)


def _build_huffman_forest(
    weights: np.ndarray, n_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs until `n_trees` remain. Return the roots by descending weight and each node's parent edge, leaves first."""
    n_ids = len(weights)
    n_internal = len(weights) - n_trees
    roots = np.arange(n_ids, dtype=np.int32)
    parent_edges = np.full(n_ids + n_internal, -1, np.int32)
    n_merged = 0
    while n_merged < n_internal:
        order = np.argsort(weights, kind="stable")
        roots, weights = roots[order], weights[order]
        n = min(
            np.searchsorted(weights, weights[0] + weights[1], "right") // 2,
            n_internal - n_merged,
        )
        parent_edges[roots[: 2 * n]] = 2 * n_merged + np.arange(2 * n)
        roots = np.concatenate(
            [roots[2 * n :], n_ids + n_merged + np.arange(n)], dtype=np.int32
        )
        weights = np.concatenate(
            [weights[2 * n :], weights[: 2 * n].reshape(n, 2).sum(axis=1)]
        )
        n_merged = n_merged + n
    return roots[np.argsort(-weights, kind="stable")], parent_edges


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], np.float32)


def _take_columns(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return matrix.T.take(columns, axis=0).T


def _column_mean_squares(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", matrix, matrix) / len(matrix)


def _add_to_columns(
    matrix: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add into `columns` (which may repeat) of a column-major matrix. A complex view adds two floats at a time."""
    view_dtype = np.float32 if len(matrix) % 2 else np.complex64
    values = np.asfortranarray(values, np.float32)
    for row, addends in zip(
        matrix.T.view(view_dtype).T, values.T.view(view_dtype).T, strict=True
    ):
        np.add.at(row, columns, addends)

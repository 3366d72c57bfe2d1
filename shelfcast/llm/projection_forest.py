"""Approximate nearest neighbor search by Euclidean distance, using a random projection forest.

Each node splits its vectors in half with a random hyperplane. A query runs a best-first search
over all trees through one priority queue, always expanding the branch with the lowest margin
penalty, so its leaf budget goes to the most relevant trees. Candidates from those leaves are then
reranked by exact distance.

The trees are fitted on a bounded sample, and every vector is assigned to one leaf per tree.
Vectors are sorted by leaf into balanced shards to colocate neighbors, and a query is routed only
to shards that contain any of its leaves. The number of leaves to probe is tuned to a target recall.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    rows_to_binary_array,
    from_binary_array,
)
from shelfcast.llm.tasks import cache_per_worker
from shelfcast.llm.vectors import (
    Vectors,
    top_k_hits,
    pairwise_distances,
    to_padded_matrix,
    replicate_to_shards,
    search_shards,
)

_TRIAL_QUERIES = 200
_ROUTING_BATCH_SIZE = 256


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in which node n has children 2n + 1 and 2n + 2. Leaf ids are unique across trees."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, leaf_rows: int) -> "Forest":
        """Fit trees by median splits, keeping at least `leaf_rows` of the distinct `sample` vectors per leaf."""
        depth = max(len(sample) // leaf_rows, 1).bit_length() - 1
        normals = np.random.default_rng(0).standard_normal(
            (n_trees, 2**depth - 1, sample.shape[1]), np.float32
        )
        normals /= np.linalg.norm(normals, axis=2, keepdims=True)
        offsets = np.zeros(normals.shape[:2])
        for tree in range(n_trees):
            rows_by_node = [np.arange(len(sample))]
            for node, normal in enumerate(normals[tree]):
                projections = sample[rows_by_node[node]] @ normal
                offsets[tree, node] = np.median(projections)
                rows_by_node += np.array_split(
                    rows_by_node[node][np.argsort(projections)], 2
                )
        return cls(normals, offsets)

    @property
    def n_leaves(self) -> int:
        return self.offsets.size + len(self.offsets)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        n_trees, n_nodes = self.offsets.shape
        nodes = np.zeros((n_trees, len(vectors)), np.int32)
        for tree, node_ids in enumerate(nodes):
            for _ in range(n_nodes.bit_length()):
                node_ids += (
                    node_ids
                    + 1
                    + (
                        np.einsum("ij,ij->i", vectors, self.normals[tree, node_ids])
                        > self.offsets[tree, node_ids]
                    )
                )
            node_ids += tree * (n_nodes + 1) - n_nodes
        return nodes.T

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the sum of squared distances from `query` to the hyperplanes crossed."""
        n_trees, n_nodes = self.offsets.shape
        margins = (self.normals @ query - self.offsets).tolist()
        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            penalty, tree, node = heapq.heappop(queue)
            while node < n_nodes:
                margin = margins[tree][node]
                heapq.heappush(
                    queue,
                    (penalty + margin * margin, tree, 2 * node + 1 + (margin <= 0)),
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (n_nodes + 1) + node - n_nodes

    def leaves_needed(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to probe to reach `recall` at `k`, using brute-force ground truth on `sample`."""
        leaves = self.leaves_of(sample)
        probe_counts = [len(self.offsets)]
        for query_idx in np.random.default_rng(0).permutation(len(sample))[
            :_TRIAL_QUERIES
        ]:
            true_neighbors = np.argsort(
                pairwise_distances(sample[[query_idx]], sample)[0]
            )[1 : k + 1]
            remaining = list(map(set, leaves[true_neighbors].tolist()))
            for n_probed, leaf in enumerate(self.walk(sample[query_idx]), 1):
                probe_counts += [
                    n_probed for neighbor_leaves in remaining if leaf in neighbor_leaves
                ]
                if not (
                    remaining := [
                        neighbor_leaves
                        for neighbor_leaves in remaining
                        if leaf not in neighbor_leaves
                    ]
                ):
                    break
        return max(
            int(np.quantile(probe_counts, recall, method="higher")), len(self.offsets)
        )


@dataclass(frozen=True)
class ForestIndex:
    """Indexed vectors with their leaves and shards, the forest and its training sample, and a leaf-to-zone bitmap."""

    rows: DataFrame
    forest: Forest
    sample: np.ndarray
    directory: np.ndarray
    shards_per_zone: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_trees: int = 32,
        leaf_rows: int = 16,
        sample_size: int = 8192,
        shard_rows: int = 8192,
    ) -> "ForestIndex":
        """Build an index over the valid rows of `embeddings`, as defined by `Vectors.of`.

        The trees are fitted on `sample_size` vectors.
        """
        vectors = Vectors.of(embeddings)
        sample = vectors.sample(sample_size)
        dimensions = vectors.dimensions
        forest = Forest.fit(sample, n_trees, leaf_rows)
        get_forest = cache_per_worker(embeddings.sparkSession, lambda: forest)

        @F.arrow_udf("array<int>")
        def assign_leaves(column: pa.Array) -> pa.Array:
            return to_list_array(
                get_forest().leaves_of(to_padded_matrix(column, dimensions)).ravel(),
                np.arange(len(column) + 1) * n_trees,
            )

        keys_df = vectors.rows.select("vec_id", assign_leaves("vector").alias("leaves"))
        sharded_df, shards_per_zone = vectors.in_shards(keys_df, ["leaves"], shard_rows)
        return cls(
            sharded_df,
            forest,
            sample,
            _build_leaf_zone_bitmap(sharded_df, forest.n_leaves, shards_per_zone),
            shards_per_zone,
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.97) -> DataFrame:
        """Return up to `k` approximate nearest neighbors for each valid query, excluding its own vec_id.

        The output columns are query_id, rank, vec_id and score (the exact distance), with ties
        broken by ascending vec_id. `recall` is calibrated on the sample and is usually higher on
        the full index, where neighbors are closer. The result is empty if the index or `queries`
        is empty.
        """
        dimensions = self.sample.shape[1]
        queries = Vectors.of(queries if len(self.sample) else queries.limit(0)).fitting(
            dimensions
        )
        probes_df = self.routes(
            queries.rows, self.forest.leaves_needed(self.sample, k, recall)
        )

        def rerank_shard(shard: pa.Table, probes: pa.Table) -> pa.Table:
            return _rerank(shard.sort_by("vec_id"), probes, dimensions, k)

        return top_k_hits(
            search_shards(self.rows, probes_df, queries.count, rerank_shard),
            k,
            F.asc("score"),
        )

    def routes(self, queries: DataFrame, n_leaves: int) -> DataFrame:
        """Add the top `leaves` to `queries` (vec_id, vector), with one row per `shard` whose zone has any of them."""
        routing_state = (self.forest, self.directory)
        dimensions = self.sample.shape[1]
        get_routing_state = cache_per_worker(
            queries.sparkSession, lambda: routing_state
        )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            forest, bitmap = get_routing_state()
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                    traversals = map(
                        forest.walk, to_padded_matrix(chunk["vector"], dimensions)
                    )
                    leaves = np.array(
                        [list(islice(traversal, n_leaves)) for traversal in traversals],
                        np.int32,
                    )
                    zone_bits = np.array(
                        [
                            np.bitwise_or.reduce(bitmap[query_leaves])
                            for query_leaves in leaves
                        ],
                        "<i8",
                    )
                    zone_mask = np.unpackbits(
                        zone_bits.view(np.uint8), axis=1, bitorder="little"
                    ).view(bool)
                    zones = to_list_array(
                        np.nonzero(zone_mask)[1],
                        lengths_to_offsets(zone_mask.sum(axis=1)),
                    )
                    yield chunk.append_column(
                        "leaves", rows_to_binary_array(leaves)
                    ).append_column("zone", zones)

        routed_df = queries.mapInArrow(
            route_batches,
            "vec_id bigint, vector array<double>, leaves binary, zone array<bigint>",
        )
        return replicate_to_shards(
            routed_df.withColumn("zone", F.explode("zone")), self.shards_per_zone
        )


def _build_leaf_zone_bitmap(
    sharded_df: DataFrame, n_leaves: int, shards_per_zone: int
) -> np.ndarray:
    """Build one row of 64-bit words per leaf, where bit z is set if zone z contains any of the leaf's vectors."""
    leaf_zones_df = sharded_df.selectExpr(
        "explode(leaves) as leaf", f"shard div {shards_per_zone} as zone"
    )
    bitmap_df = leaf_zones_df.groupBy("leaf", F.expr("zone div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(zone % 64)))")
    )
    leaf_idx, word_idx, bits = (
        column.to_numpy() for column in bitmap_df.toArrow().columns
    )
    bitmap = np.zeros((n_leaves, word_idx.max(initial=0) + 1), np.int64)
    bitmap[leaf_idx, word_idx] = bits
    return bitmap


def _rerank(shard: pa.Table, probes: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbors among the shard's vectors in its probed leaves."""
    row_leaves, (probe_leaves, probe_bounds) = shard[
        "leaves"
    ].combine_chunks(), from_binary_array(probes["leaves"], np.int32)
    leaf_ids = row_leaves.flatten().to_numpy()
    leaf_sizes = np.bincount(leaf_ids, minlength=probe_leaves.max() + 1)
    rows_by_leaf = row_leaves.value_parent_indices().to_numpy()[np.argsort(leaf_ids)]
    leaf_starts = lengths_to_offsets(leaf_sizes)
    ids = shard["vec_id"].to_numpy()
    query_ids = probes["vec_id"].to_numpy()
    vectors, queries = (
        to_padded_matrix(table["vector"], dimensions) for table in (shard, probes)
    )
    hits, scores = [], []
    for query_id, query, leaves in zip(
        query_ids, queries, np.split(probe_leaves, probe_bounds[1:-1]), strict=True
    ):
        is_candidate = np.zeros(len(shard), bool)
        is_candidate[
            rows_by_leaf[concat_ranges(leaf_starts[leaves], leaf_sizes[leaves])]
        ] = True
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        distances = np.linalg.norm(vectors[candidates] - query, axis=1)
        nearest = np.argsort(distances, kind="stable")[:k]
        hits.append(ids[candidates[nearest]])
        scores.append(distances[nearest])
    query_ids = np.repeat(query_ids, list(map(len, hits)))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": np.concatenate(hits),
            "score": np.concatenate(scores),
        }
    )

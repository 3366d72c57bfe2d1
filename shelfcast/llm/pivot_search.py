"""Exact top-k inner product search over an index keyed by nearest pivot and distance to that pivot.

Vectors are sorted by this key, so a contiguous range forms an *annulus* around one pivot. The
triangle inequality gives a lower bound on the distance from a query to any vector in an annulus.
Since q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, this yields an upper bound on the scores in it. Annuli
are scanned in descending order of that bound until the next bound is below the k-th best score.

Pruning happens at two levels. A query first probes the shard with the highest bound, then only
shards whose bound is at least the k-th score found there. Within a shard, it prunes by annulus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import run_start_mask
from shelfcast.llm.vectors import (
    Vectors,
    top_k_hits,
    pairwise_distances,
    to_padded_matrix,
    replicate_to_shards,
    search_shards,
)
from shelfcast.session import checkpoint

_ANNULUS_ROWS = 256
_ROUTING_BATCH_SIZE = 256
# Bounds are padded by this fraction of the squared norms involved, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Per-annulus statistics: pivot index, min and max distance to the pivot, and max vector norm."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def best_scores(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        query_norm = np.linalg.norm(queries, axis=1)[:, None]
        pivot_distance = pairwise_distances(queries, pivots)[:, self.pivot]
        min_distance = np.maximum(
            np.maximum(pivot_distance - self.outer, self.inner - pivot_distance), 0
        )
        distance_bound = (query_norm**2 + self.longest**2 - min_distance**2) / 2
        radius_bound = (queries @ pivots.T)[:, self.pivot] + query_norm * self.outer
        return (
            np.minimum(distance_bound, radius_bound)
            + _ROUNDING_TOLERANCE * (query_norm + self.longest + self.outer) ** 2
        )


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors with their sort keys and shard assignments, plus a directory of each zone's annuli."""

    rows: DataFrame
    pivots: np.ndarray
    directory: Annuli
    zones: np.ndarray
    shards_per_zone: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 64,
        sample_size: int = 8192,
        shard_rows: int = 8192,
    ) -> "PivotIndex":
        """Build an index over the valid rows of `embeddings`, as defined by `Vectors.of`.

        Pivots are k-means centroids fitted on `sample_size` vectors and affect only performance.
        Shards are assigned by rank, which avoids skew when many vectors share a pivot or are identical.
        """
        vectors = Vectors.of(embeddings)
        pivots = _fit_centroids(vectors.sample(sample_size), n_pivots)

        @F.arrow_udf("struct<pivot: bigint, distance: double, length: double>")
        def compute_pivot_key(column: pa.Array) -> pa.Array:
            matrix = to_padded_matrix(column, pivots.shape[1])
            nearest = pairwise_distances(matrix, pivots).argmin(axis=1)
            key_fields = [
                nearest,
                np.linalg.norm(matrix - pivots[nearest], axis=1),
                np.linalg.norm(matrix, axis=1),
            ]
            return pa.StructArray.from_arrays(
                key_fields, ["pivot", "distance", "length"]
            )

        keys_df = vectors.rows.select(
            "vec_id", compute_pivot_key("vector").alias("key")
        ).select("vec_id", "key.*")
        sharded_df, shards_per_zone = vectors.in_shards(
            keys_df, ["pivot", "distance"], shard_rows
        )
        grouped = sharded_df.groupBy(
            F.expr(f"shard div {shards_per_zone} as zone"), "pivot"
        )
        annulus_stats = grouped.agg(
            F.min("distance"), F.max("distance"), F.max("length")
        ).toArrow()
        zones, *annuli = (
            column.to_numpy() for column in annulus_stats.sort_by("zone").columns
        )
        return cls(sharded_df, pivots, Annuli(*annuli), zones, shards_per_zone)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to `k` rows with the highest inner product for each valid query, excluding its own vec_id.

        The output columns are query_id, rank, vec_id and score, with ties broken by ascending
        vec_id. Scores of integer vectors are exact below 2**53. The result is empty if the index
        or `queries` is empty.
        """
        queries = Vectors.of(queries if len(self.zones) else queries.limit(0)).fitting(
            self.pivots.shape[1]
        )
        unbounded_df = queries.rows.withColumn("floor", F.lit(-np.inf))
        first_pass_df = checkpoint(
            top_k_hits(
                self._visit(unbounded_df, queries.count, k, True), k, F.desc("score")
            )
        )
        thresholds_df = first_pass_df.filter(F.col("rank") == k).selectExpr(
            "query_id as vec_id", "score as floor"
        )
        bounded_df = queries.rows.join(thresholds_df, "vec_id", "left").fillna(
            -np.inf, "floor"
        )
        return top_k_hits(
            first_pass_df.drop("rank").union(
                self._visit(bounded_df, queries.count, k, False)
            ),
            k,
            F.desc("score"),
        )

    def routes(self, queries: DataFrame, is_first_pass: bool) -> DataFrame:
        """Route `queries` (vec_id, vector, floor) to shards, returning one row per query and `shard`.

        The first pass selects the zone with the highest score bound. The second selects every
        other zone whose bound is at least the query's score threshold, `floor`.
        """
        pivots = self.pivots
        directory = self.directory
        zone_starts = np.flatnonzero(run_start_mask(self.zones))

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                    annulus_bounds = directory.best_scores(
                        to_padded_matrix(chunk["vector"], pivots.shape[1]), pivots
                    )
                    zone_bounds = np.maximum.reduceat(
                        annulus_bounds, zone_starts, axis=1
                    )
                    is_best = (
                        np.arange(len(zone_starts))
                        == zone_bounds.argmax(axis=1)[:, None]
                    )
                    meets_threshold = zone_bounds >= chunk["floor"].to_numpy()[:, None]
                    query_idx, zone_idx = np.nonzero(
                        is_best if is_first_pass else meets_threshold & ~is_best
                    )
                    yield chunk.take(query_idx).append_column(
                        "zone", pa.array(zone_idx)
                    )

        routed_df = queries.mapInArrow(
            route_batches,
            "vec_id bigint, vector array<double>, floor double, zone bigint",
        )
        return replicate_to_shards(routed_df, self.shards_per_zone)

    def _visit(
        self, queries: DataFrame, n_queries: int, k: int, is_first_pass: bool
    ) -> DataFrame:
        pivots = self.pivots

        def search(shard: pa.Table, probes: pa.Table) -> pa.Table:
            return _search_shard(shard.sort_by("place"), probes, pivots, k)

        return search_shards(
            self.rows, self.routes(queries, is_first_pass), n_queries, search
        )


def _search_shard(
    shard: pa.Table, probes: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top `k` hits within one shard.

    Each query scans annuli in descending order of score bound, doubling the number per step, until
    no remaining bound meets both its threshold and its current k-th score.
    """
    ids, pivot, distance, norm = (
        shard[name].to_numpy() for name in ("vec_id", "pivot", "distance", "length")
    )
    starts = np.flatnonzero(
        run_start_mask(pivot, np.arange(len(shard)) // _ANNULUS_ROWS)
    )
    annuli = Annuli(
        pivot[starts],
        distance[starts],
        *(np.maximum.reduceat(values, starts) for values in (distance, norm)),
    )
    rows_by_annulus = [
        row_idx[np.argsort(ids[row_idx])]
        for row_idx in np.split(np.arange(len(shard)), starts[1:])
    ]
    vectors, queries = (
        to_padded_matrix(table["vector"], pivots.shape[1]) for table in (shard, probes)
    )
    query_ids = probes["vec_id"].to_numpy()
    thresholds = probes["floor"].to_numpy()

    upper_bounds = annuli.best_scores(queries, pivots)
    scan_steps = np.frexp(np.argsort(np.argsort(-upper_bounds)))[1]
    best_scores = np.full((len(probes), k), -np.inf)
    best_ids = np.zeros((len(probes), k), np.int64)
    for step in range(scan_steps.max(initial=0) + 1):
        should_scan = (scan_steps == step) & (
            upper_bounds >= np.maximum(thresholds, best_scores[:, -1])[:, None]
        )
        if not should_scan.any():
            break
        for annulus in np.flatnonzero(should_scan.any(axis=0)):
            query_idx, row_idx = (
                np.flatnonzero(should_scan[:, annulus]),
                rows_by_annulus[annulus],
            )
            scores = np.where(
                query_ids[query_idx, None] == ids[row_idx],
                -np.inf,
                queries[query_idx] @ vectors[row_idx].T,
            )
            can_improve = scores.max(axis=1) >= np.maximum(
                thresholds[query_idx], best_scores[query_idx, -1]
            )
            query_idx = query_idx[can_improve]
            scores = scores[can_improve]
            top_idx = np.argsort(-scores, kind="stable")[:, :k]
            merged_scores = np.hstack(
                [best_scores[query_idx], np.take_along_axis(scores, top_idx, 1)]
            )
            merged_ids = np.hstack([best_ids[query_idx], ids[row_idx][top_idx]])
            order = np.lexsort((merged_ids, -merged_scores))[:, :k]
            best_scores[query_idx] = np.take_along_axis(merged_scores, order, 1)
            best_ids[query_idx] = np.take_along_axis(merged_ids, order, 1)
    is_hit = np.isfinite(best_scores) & (best_scores >= thresholds[:, None])
    return pa.table(
        {
            "query_id": query_ids[is_hit.nonzero()[0]],
            "vec_id": best_ids[is_hit],
            "score": best_scores[is_hit],
        }
    )


def _fit_centroids(
    sample: np.ndarray, n_clusters: int, n_iterations: int = 8
) -> np.ndarray:
    """Fit at most `n_clusters` k-means centroids. Return the origin if the sample is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:n_clusters]]
    for _ in range(n_iterations):
        labels = pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids

"""Shared utilities for both vector indexes: vector cleaning, bounded sampling and batched shard search."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tasks import hash_to_uniform, num_partitions_for
from shelfcast.operators.ranking import with_partitioned_row_number
from shelfcast.session import checkpoint, get_shuffle_partitions, materialize_to_parquet

HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_BLOCK = 4096
# Shards are grouped into at most this many zones, which bounds the size of the query routing table.
_NUM_ZONES = 8192


@dataclass(frozen=True)
class Vectors:
    """Materialized (vec_id, vector) rows, with their row count and maximum vector length."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame) -> "Vectors":
        """Materialize one valid `embedding` per `vec_id`, in double precision. Other columns are ignored.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. For
        duplicate ids, the maximum vector is kept. Shorter vectors are treated as zero-padded.
        """
        vector = F.col("embedding").cast("array<double>")
        is_finite = F.forall(
            vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
        )
        valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
        grouped = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        df = materialize_to_parquet(
            grouped.agg(F.max(vector).alias("vector")), "vectors"
        )
        count, max_dimensions = df.agg(F.count("*"), F.max(F.size("vector"))).first()
        return cls(df, count, max_dimensions or 1)

    def sample(self, size: int) -> np.ndarray:
        """Return up to `size` distinct vectors, sampled deterministically by a hash of vec_id."""
        sample_df = (
            self.rows.filter(hash_to_uniform("vec_id") * self.count < 2 * size)
            .orderBy(hash_to_uniform("vec_id"))
            .limit(size)
        )
        return np.unique(
            to_padded_matrix(sample_df.toArrow()["vector"], self.dimensions), axis=0
        )

    def in_shards(
        self, keys_df: DataFrame, order_by: list[str], rows_per_shard: int
    ) -> tuple[DataFrame, int]:
        """Materialize the vectors joined to `keys_df`, with their sort rank (`place`) and `shard`.

        Returns that DataFrame and the number of shards per zone. Shards are assigned by rank, so
        they stay balanced even when the keys are skewed.
        """
        n_shards = num_partitions_for(self.count, rows_per_shard)
        ranked_df = with_partitioned_row_number(
            checkpoint(keys_df), [*order_by, "vec_id"], "place"
        )
        sharded_df = ranked_df.withColumn(
            "shard", F.expr(f"place div {num_partitions_for(self.count, n_shards)}")
        )
        return materialize_to_parquet(
            self.rows.join(sharded_df, "vec_id"), "vector-index"
        ), num_partitions_for(n_shards, _NUM_ZONES)

    def fitting(self, dimensions: int) -> "Vectors":
        """Validate that these query vectors do not exceed the index's `dimensions`, and return them."""
        if self.dimensions > dimensions:
            raise ValueError(
                f"The queries have {self.dimensions} dimensions, the index only {dimensions}."
            )
        return self


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert Arrow lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between rows of `left` and `right`, accurate to about 1e-8 of their norms."""
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def replicate_to_shards(routed_df: DataFrame, shards_per_zone: int) -> DataFrame:
    """Explode each row into one row per `shard` in its `zone`."""
    first_shard = F.col("zone") * shards_per_zone
    return routed_df.withColumn(
        "shard", F.explode(F.sequence(first_shard, first_shard + shards_per_zone - 1))
    ).drop("zone")


def search_shards(
    index: DataFrame,
    probes: DataFrame,
    n_queries: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run `search_fn(rows, queries)` for each index `shard` and each block of queries probing it; return the hits."""
    block_id = F.pmod(
        F.xxhash64("vec_id"), F.lit(num_partitions_for(n_queries, _QUERIES_PER_BLOCK))
    )
    probes = checkpoint(probes.withColumn("block", block_id))
    probed_index = index.join(
        checkpoint(probes.select("shard", "block").distinct()).toDF("shard", "block"),
        "shard",
    )
    index_groups, query_groups = (
        df.repartition(
            get_shuffle_partitions(index.sparkSession), "shard", "block"
        ).groupBy("shard", "block")
        for df in (probed_index, probes)
    )
    return index_groups.cogroup(query_groups).applyInArrow(search_fn, HIT_SCHEMA)


def top_k_hits(hits: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top `k` hits per query with a 1-based `rank`, breaking ties by ascending vec_id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

"""Exact quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task, regardless of cardinality.
This module sorts each group in a single task only after checking that every group is small.
Otherwise it finds each target rank by iterative histogram refinement: count the values per bucket,
keep the bucket containing the rank, and subdivide it until it is small enough to sort. Only bucket
summaries are shuffled during refinement.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import Sized, lookup_join, materialize_with_size
from shelfcast.operators.layout import with_pushdown_barrier
from shelfcast.session import TASK_ROWS, checkpoint, get_limit

_CELLS_PER_DOUBLING = 32
_SLICES_PER_CELL = 16_384
# Exceeds the absolute value of the binary exponent of any finite double.
_EXPONENT_BOUND = 1100


@dataclass(frozen=True)
class OverlappingGroups:
    """A many-to-many mapping of rows to groups. A *part* is the set of rows sharing the same values
    in the `part` columns. Each row of `members` assigns one part, of `n_rows` rows, to one group.

    Parts are pre-aggregated and only the aggregates are replicated, so input rows are not duplicated per group.
    """

    part: list[str]
    members: Sized


def exact_quantiles(
    df: DataFrame,
    value: Column,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return the non-null count `n` and one linearly interpolated quantile per named level for each non-empty group."""

    def get_ranks(n: Column) -> list[Column]:
        return [
            rank for level in levels.values() for rank in bracketing_ranks(level, n)
        ]

    statistics = order_statistics(df, value, get_ranks, by, overlap)
    return statistics.select(
        *by,
        "n",
        *(interpolate_quantile(level).alias(name) for name, level in levels.items()),
    )


def bracketing_ranks(level: float, n: Column) -> list[Column]:
    """Return the lower and upper ranks that bracket the `level` quantile of `n` values."""
    position = (n - 1) * level
    return [F.floor(position), F.ceil(position)]


def value_at_rank(rank: Column) -> Column:
    """Look up the value at `rank` in an `order_statistics` result, or null if the group is too small."""
    return F.try_element_at(F.col("ranked"), rank)


def interpolate_quantile(level: float) -> Column:
    """Interpolate the `level` quantile from an `order_statistics` result that includes its `bracketing_ranks`."""
    lower, upper = bracketing_ranks(level, F.col("n"))
    return value_at_rank(lower) + (value_at_rank(upper) - value_at_rank(lower)) * (
        (F.col("n") - 1) * level - lower
    )


def order_statistics(
    df: DataFrame,
    value: Column,
    get_ranks: Callable[[Column], list[Column]],
    by: Sequence[str] = (),
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return each group's count `n` and `ranked`, a map from each zero-based rank in `get_ranks(n)` to its value.

    Nulls are ignored. `df` is scanned several times, so checkpoint it if it is expensive to compute.
    """
    max_task_rows = get_limit(df.sparkSession, TASK_ROWS)
    values = df.select(*(overlap.part if overlap else by), value.alias("value")).filter(
        "value is not null"
    )
    target_ranks = F.array_distinct(F.array(*get_ranks(F.col("n"))))
    row_counts = overlap.members.rows if overlap else df.withColumn("n_rows", F.lit(1))
    if (
        row_counts.groupBy(*by)
        .agg(F.sum("n_rows").alias("n"))
        .filter(f"n > {max_task_rows}")
        .isEmpty()
    ):
        return _select_by_sorting(values, target_ranks, by, overlap)
    return _select_by_histogram(values, target_ranks, by, overlap, max_task_rows)


def _select_by_sorting(
    values: DataFrame,
    target_ranks: Column,
    by: Sequence[str],
    overlap: OverlappingGroups | None,
) -> DataFrame:
    groups = values.groupBy(*(overlap.part if overlap else by)).agg(
        F.expr("collect_list(value) as own")
    )
    if overlap:
        groups = (
            lookup_join(groups, overlap.members, overlap.part)
            .groupBy(*by)
            .agg(F.expr("flatten(collect_list(own)) as own"))
        )
    groups = groups.selectExpr(
        *by, "cast(size(own) as bigint) as n", "sort_array(own) as sorted"
    )
    ranked_expr = "map_from_arrays(ranks, transform(ranks, rank -> get(sorted, cast(rank as int)))) as ranked"
    return (
        with_pushdown_barrier(groups, ["n", "sorted"])
        .filter("n > 0")
        .withColumn("ranks", target_ranks)
        .selectExpr(*by, "n", ranked_expr)
    )


def _select_by_histogram(
    values: DataFrame,
    target_ranks: Column,
    by: Sequence[str],
    overlap: OverlappingGroups | None,
    max_task_rows: int,
) -> DataFrame:
    values = values.withColumn("magnitude", _log_scale_cell())
    histogram = _build_histogram(
        values, overlap.part if overlap else by, F.col("magnitude")
    )
    if overlap:
        merge_aggs = (
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        histogram = (
            lookup_join(checkpoint(histogram), overlap.members, overlap.part)
            .groupBy(*by, "magnitude")
            .agg(*merge_aggs)
        )
    histogram = _with_cumulative_counts(histogram, by).withColumn(
        "n", F.sum("size").over(Window.partitionBy(*by))
    )
    target_buckets = _find_cells_containing_ranks(
        histogram.withColumn("rank", F.explode(target_ranks)).withColumn(
            "offset", F.col("rank")
        )
    )

    is_final_pass = False
    rank_key = [*by, "n", "rank", "offset"]
    while not is_final_pass:
        bounds = materialize_with_size(
            lookup_join(target_buckets, overlap.members, [*by])
            if overlap
            else target_buckets
        )
        is_final_pass = bounds.rows.filter(
            f"size > {max_task_rows} and low < high"
        ).isEmpty()
        candidates = lookup_join(
            values, bounds, [*(overlap.part if overlap else by), "magnitude"]
        )
        bucket = F.col("value") if is_final_pass else _equal_width_cell()
        histogram = _build_histogram(
            candidates.filter("value between low and high"), rank_key, bucket
        )
        target_buckets = _find_cells_containing_ranks(
            _with_cumulative_counts(histogram, rank_key)
        )

    return target_buckets.groupBy(*by, "n").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("ranked")
    )


def _log_scale_cell() -> Column:
    """Assign log-scale buckets, so that outliers cannot force all other values into a single bucket."""
    exponent = F.least(F.log2(F.abs("value")), F.lit(_EXPONENT_BOUND))
    return F.signum("value") * F.floor(
        (exponent + _EXPONENT_BOUND) * _CELLS_PER_DOUBLING
    )


def _equal_width_cell() -> Column:
    """Assign equal-width buckets between `low` and `high`; the two bounds always fall in different buckets."""
    return F.floor(
        F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low"))
        * _SLICES_PER_CELL
    )


def _build_histogram(values: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    """Return the count, minimum and maximum of the values in each bucket."""
    grouped = values.groupBy(*by, "magnitude", bucket.alias("cell"))
    return grouped.agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ).drop("cell")


def _with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `before`, the number of values in the group's preceding buckets."""
    return histogram.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy(*by).orderBy("low")) - F.col("size"),
    )


def _find_cells_containing_ranks(histogram: DataFrame) -> DataFrame:
    """Keep the buckets that contain a target rank, and make `offset` relative to the start of the bucket."""
    offset = F.col("offset") - F.col("before")
    return (
        histogram.withColumn("offset", offset)
        .filter("`offset` >= 0 and `offset` < size")
        .drop("before")
    )

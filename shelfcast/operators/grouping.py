"""Aggregation over high-cardinality keys.

A plain `groupBy` partially aggregates all groups of an input split in one task. Splits are limited
by compressed size, so a single split can contain tens of millions of groups.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import TASK_ROWS, get_limit

# Number of maximum-size groups that fit in one task.
_GROUPS_PER_TASK = 4
# Rows sampled per task's worth of input to estimate the partition count and detect hot keys.
_SAMPLES_PER_TASK = 200


def bounded_group_by(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute `prepare(df).groupBy(*keys).agg(*aggregates)` with enough partitions to bound the groups per task.

    Rows are repartitioned before aggregation, except for the few hot keys, which are aggregated
    map-side first. Sampling affects only how rows are routed; the result is exact.
    `prepare` must be a row-wise transformation, because the sample is taken before it to reduce cost.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    max_group_rows = get_limit(spark, TASK_ROWS)
    rows_per_task = max_group_rows * _GROUPS_PER_TASK
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts = (
        prepare(df.sample(fraction, seed=0)).groupBy(key_hash.alias("key")).count()
    )
    hot_key = F.when(F.col("count") > max_group_rows * fraction, F.col("key"))
    n_sampled, hot_hashes = sample_counts.agg(
        F.sum("count"), F.collect_list(hot_key)
    ).first()
    df = prepare(df)
    n_partitions = math.ceil((n_sampled or 0) / fraction / rows_per_task)
    if n_partitions <= 1:
        return df.groupBy(*keys).agg(*aggregates)
    repartitioned_df = df.filter(~key_hash.isin(hot_hashes)).repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )
    return (
        repartitioned_df.groupBy(*keys)
        .agg(*aggregates)
        .union(df.filter(key_hash.isin(hot_hashes)).groupBy(*keys).agg(*aggregates))
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return bounded_group_by(df, df.columns, F.count("*").alias("copies"))

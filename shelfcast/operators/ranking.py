"""Row numbering and top-N selection that avoid sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.session import TASK_ROWS, checkpoint, get_limit, get_shuffle_partitions


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number for each `within` group. `order_by` must not produce ties."""
    materialized = materialize_with_size(df)
    if materialized.n_rows <= get_limit(df.sparkSession, TASK_ROWS):
        row_number = (
            F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)) - 1
        )
        return materialized.rows.withColumn(output_col, row_number.cast("bigint"))
    return with_partitioned_row_number(materialized.rows, order_by, output_col, within)


def with_partitioned_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers like `with_row_number` to an already materialized DataFrame of any size.

    Rows are range-partitioned and numbered within each partition, then offset by the number of
    rows in the preceding partitions.
    """
    sort_cols = [*within, *order_by]
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitioning.
    indexed = checkpoint(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = indexed.groupBy(*within, "_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("size")
    offsets = partition_sizes.select(
        *within, "_range", (preceding_rows - F.col("first")).alias("_shift")
    )
    with_offsets = lookup_join(
        indexed, materialize_with_size(offsets), [*within, "_range"]
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def take_first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in a total order. `limit` ends in a single task, so it is only used for small `n`."""
    if n <= get_limit(df.sparkSession, TASK_ROWS):
        return df.orderBy(*order_by).limit(n)
    return (
        with_row_number(df, order_by, "_position")
        .filter(F.col("_position") < n)
        .drop("_position")
    )


def flag_first_row(
    df: DataFrame,
    key_cols: list[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a boolean column that is true only for the first row in the given order."""
    df = checkpoint(df)
    first_row = (
        df.orderBy(*order_by).limit(1).select(*key_cols, F.lit(True).alias(output_col))
    )
    return df.join(F.broadcast(first_row), key_cols, "left").select(
        *df.columns, F.col(output_col).isNotNull().alias(output_col)
    )

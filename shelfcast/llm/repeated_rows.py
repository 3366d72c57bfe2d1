"""Skew-safe handling of duplicate rows (same id and content), which may be too numerous for a single task.

Hashing on content cannot spread identical rows across partitions. Potential duplicates are detected
from the ids alone, and only those rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.ranking import with_partitioned_row_number
from shelfcast.session import checkpoint


def with_duplicate_index(
    df: DataFrame, id_column: str, *content_columns: str
) -> DataFrame:
    """Add a `repeat` column with each row's zero-based index among rows with the same id and `content_columns`."""
    unique_df, duplicate_df = _split_by_id_uniqueness(df, id_column)
    unique_df = unique_df.withColumn("repeat", F.lit(0).cast("bigint"))
    if duplicate_df is None:
        return unique_df
    temp_columns = {
        "likeness": F.xxhash64(id_column, *content_columns),
        "serial": F.monotonically_increasing_id(),
    }
    numbered_df = with_partitioned_row_number(
        checkpoint(duplicate_df.withColumns(temp_columns)),
        ["serial"],
        "repeat",
        within=["likeness"],
    )
    return unique_df.unionByName(numbered_df.drop(*temp_columns))


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a `draw` column with a per-row hash of doc_id, text and, for duplicates, the duplicate index.

    The hashes for a given text are deterministic across partitionings and task retries.
    """
    base_hash = F.xxhash64("doc_id", "text")
    row_hash = F.when(F.col("repeat") > 0, F.xxhash64(base_hash, "repeat")).otherwise(
        base_hash
    )
    return (
        with_duplicate_index(df, "doc_id", "text")
        .withColumn("draw", row_hash)
        .drop("repeat")
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df`."""
    unique_df, duplicate_df = _split_by_id_uniqueness(df, "doc_id")
    return (
        unique_df
        if duplicate_df is None
        else unique_df.unionByName(duplicate_df.distinct())
    )


def _split_by_id_uniqueness(
    df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with a unique id and rows with a duplicate id (None if empty). Null counts as an id."""
    keyed_df = df.withColumn("id_hash", F.xxhash64(id_column))
    duplicate_ids = materialize_with_size(
        keyed_df.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    if not duplicate_ids.n_rows:
        return df, None
    unique_df, duplicate_df = (
        lookup_join(keyed_df, duplicate_ids, ["id_hash"], how).drop("id_hash")
        for how in ("anti", "semi")
    )
    return unique_df, duplicate_df

"""Skew-resistant joins, using broadcasting or key salting."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from shelfcast.session import BROADCAST_BYTES, TASK_ROWS, checkpoint, get_limit

# Salt at most this many of the most frequent keys; any other key has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_WORD_BYTES = 8


@dataclass(frozen=True)
class Sized:
    """A checkpointed DataFrame with upper bounds on its row count and in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def is_small(self) -> bool:
        """Return whether the DataFrame fits within the broadcast threshold."""
        return self.n_bytes <= get_limit(self.rows.sparkSession, BROADCAST_BYTES)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small. Use only for joins without key skew."""
        return F.broadcast(self.rows) if self.is_small() else self.rows

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a filter or projection, recomputing the size only if the original is too large to broadcast."""
        return (
            replace(self, rows=transform(self.rows))
            if self.is_small()
            else materialize_with_size(transform(self.rows))
        )


def materialize_with_size(df: DataFrame) -> Sized:
    """Checkpoint `df`, count its rows and estimate its size. Supports scalar and numeric array columns."""
    df = checkpoint(df)
    row_bytes = sum(
        map(_estimate_field_bytes, _variable_length_fields(df)),
        F.lit(_WORD_BYTES * (len(df.columns) + 1)),
    )
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return Sized(df, n_rows, n_bytes or 0)


def lookup_join(
    df: DataFrame, lookup: Sized, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using a broadcast join if it is small, else a salted join."""
    return (
        df.join(lookup.join_side(), on, how)
        if lookup.is_small()
        else salted_join(df, lookup.rows, on, how)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join (inner, left, semi or anti), salting the hot keys of `df` to spread them across tasks.

    A hot key gets one salt per `TASK_ROWS` rows, and its `lookup_df` rows are replicated for each
    salt. All other keys join as usual. Keys are counted by hash, so null can also be a hot key,
    and the size of the broadcast hot-key table does not depend on key length.
    """
    max_task_rows = get_limit(df.sparkSession, TASK_ROWS)
    # Cast the join keys because equal values only hash equally if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    salt_counts = df.groupBy(key_hash.alias("_key")).agg(
        F.ceil(F.count("*") / max_task_rows).alias("_salts")
    )
    hot_keys = checkpoint(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, on, how)
    n_salts = F.coalesce("_salts", F.lit(1))
    # The salt ignores row order, so task retries are deterministic; the partition ID spreads exact duplicates.
    salt = F.pmod(F.xxhash64(*_hashable_columns(df), F.spark_partition_id()), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))

    def with_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = side_df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt_expr).drop("_key", "_salts")

    return (
        with_salt(df, salt)
        .join(with_salt(lookup_df, exploded_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns Spark can hash: those with no map or variant at any nesting level."""
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _variable_length_fields(df: DataFrame) -> list[StructField]:
    return [
        field
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType, ArrayType))
    ]


def _estimate_field_bytes(field: StructField) -> Column:
    is_array = isinstance(field.dataType, ArrayType)
    length = (
        _WORD_BYTES * F.array_size(field.name)
        if is_array
        else F.octet_length(field.name)
    )
    return F.coalesce(length, F.lit(0)).cast("bigint") + 2 * _WORD_BYTES

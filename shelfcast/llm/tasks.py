"""Helpers for distributing models and rows to Python tasks."""

import math
import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import get_shuffle_partitions


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for the result of `factory`, which is computed once per Python worker and cached.

    `factory` is broadcast along with everything it references, so its closure must be of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def repartition_round_robin(
    df: DataFrame, group_column: str, n_groups: int
) -> DataFrame:
    """Assign evenly sized groups, numbered from 0, to shuffle partitions round-robin. Hashing would cause skew."""
    return df.repartitionById(
        min(n_groups, get_shuffle_partitions(df.sparkSession)), group_column
    )


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most `partition_size` needed to hold `total_size` (at least 1)."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def hash_to_uniform(*key_columns: Column | str) -> Column:
    """Hash `key_columns` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 11) / float(2**53)


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns of `df` not named in `excluded`, quoted to handle special characters."""
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def quoted(name: str) -> Column:
    """Return the top-level column with this literal name, escaped with backticks."""
    return F.col("`" + name.replace("`", "``") + "`")

"""Spark session setup, library settings, and the shared directory for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Maximum number of rows from one group that a single task may process.
TASK_ROWS = "spark.shelfcast.taskRows"
# Maximum measured size, in bytes, of a table to broadcast.
BROADCAST_BYTES = "spark.shelfcast.broadcastBytes"
# Maximum number of independent Spark jobs to run concurrently.
CONCURRENT_JOBS = "spark.shelfcast.concurrentJobs"
# Maximum number of training rows to keep as JVM objects during a fit; larger sets are packed into binary blocks.
UNPACKED_ROWS = "spark.shelfcast.unpackedRows"

_DEFAULT_LIMITS = {
    TASK_ROWS: 250_000,
    BROADCAST_BYTES: 64 * 2**20,
    CONCURRENT_JOBS: 6,
    UNPACKED_ROWS: 600_000,
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small compressed inputs can still be expensive to process, e.g. parsing JSON or writing hundreds of files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "256k",
    # By default, partition discovery launches one task per date directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A job generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Recording the call site of every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for `TASK_ROWS`, `BROADCAST_BYTES`, `CONCURRENT_JOBS` or `UNPACKED_ROWS`."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages whose cost adaptive execution would underestimate from input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory. Unlike a checkpoint, this allows pruned reads."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently to reduce idle time, and return their results in order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(get_limit(spark, CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

"""Ingestion of delivered CSV files into the raw table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.deliveries import (
    get_latest_deliveries,
    explode_records,
    validate_lines,
)
from shelfcast.operators.joins import Sized, lookup_join, materialize_with_size
from shelfcast.schema import ORDER_FILE_HEADER_MAP
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.inputs import read_source
from shelfcast.sources.outputs import Output, Partitioning, Table

BY_ARRIVAL = Partitioning("arrival_day", lambda: F.col("arrived_at").cast("date"))
_DELIVERY_SCHEMA = "file_name string, arrived_at timestamp_ntz, file_id bigint"

# The latest delivery for each file name.
CURRENT_FILES = Table("current_files", _DELIVERY_SCHEMA, ["file_name"])
RAW_LINES = Table(
    "raw_lines",
    f"{_DELIVERY_SCHEMA}, line_no int, sale_date string, ship_state string, sku string, qty string",
    ["file_name", "line_no"],
    BY_ARRIVAL,
)
# Rejected lines and rejected files (with a null `line`). These rows are retained when a file is redelivered.
QUARANTINE = Table(
    "quarantine",
    f"{_DELIVERY_SCHEMA}, line_no int, line string, reason string",
    ["file_id"],
    BY_ARRIVAL,
)


@dataclass(frozen=True)
class LoadResult:
    """The changes one load made to the raw table: the newly current deliveries and the lines added and removed."""

    files: Sized
    added: DataFrame
    withdrawn: DataFrame


def is_ingested(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an output of `ingest_files`."""
    return Output(spark, location).has(RAW_LINES)


def read_raw_table(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the lines ingested at `location`, or any source with the same columns or the order system's headers."""
    if source_format == "parquet" and is_ingested(spark, location):
        return Output(spark, location).read(RAW_LINES)
    return read_source(spark, location, source_format).withColumnsRenamed(
        ORDER_FILE_HEADER_MAP
    )


def ingest_files(deliveries: DataFrame, location: str) -> Output:
    """Load deliveries into the raw table at `location`. The load is idempotent."""
    output = Output(deliveries.sparkSession, location)
    stage_load(output, deliveries)
    return output.commit()


def stage_load(output: Output, deliveries: DataFrame) -> LoadResult:
    """Stage each delivery that is newer than the stored one with the same file name, without committing.

    A newer delivery replaces all lines of the previous one, even if it is invalid itself. Only the arrival-day
    partitions of replaced files are rewritten; everything else is appended. Files are parsed once.
    """
    new_files, stored_files = materialize_with_size(
        get_latest_deliveries(deliveries)
    ), output.read(CURRENT_FILES)
    if output.has(CURRENT_FILES):
        stored_files = checkpoint(
            stored_files.join(new_files.join_side(), "file_name", "semi")
        )
        new_files = materialize_with_size(
            get_latest_deliveries(stored_files.unionByName(new_files.rows)).join(
                stored_files, "file_id", "anti"
            )
        )

    affected_days = RAW_LINES.partitions_of(
        lookup_join(stored_files, new_files, ["file_name"], "semi")
    )
    stored_lines = output.read(RAW_LINES, affected_days)
    output.replace(
        RAW_LINES,
        lookup_join(stored_lines, new_files, ["file_name"], "anti"),
        affected_days,
    )

    parsed_lines = checkpoint(
        validate_lines(
            explode_records(lookup_join(deliveries, new_files, ["file_id"], "semi"))
        )
    )
    valid_lines = parsed_lines.filter("reason is null")
    run_concurrently(
        output.spark,
        lambda: output.append(RAW_LINES, valid_lines),
        lambda: output.append(QUARANTINE, parsed_lines.filter("reason is not null")),
        lambda: output.upsert(CURRENT_FILES, new_files.rows),
    )
    return LoadResult(
        new_files,
        valid_lines,
        lookup_join(stored_lines, new_files, ["file_name"], "semi"),
    )

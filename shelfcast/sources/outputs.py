"""Output directories with atomic multi-table commits.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write
is an ordinary Spark write to a new subdirectory, and a small commit file then lists the
directories that are current:

    <output>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <output>/_commits/<number>.json

A job that fails before committing leaves the previous state readable and can safely be rerun.
Files are never deleted. An output supports only one writer at a time.
"""

import datetime
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import week_start
from shelfcast.session import TASK_ROWS, checkpoint, get_limit
from shelfcast.sources import files

# Standard CSV that round-trips exactly, including empty strings.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\0",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV is not splittable, so cap each file at roughly the size of one input split.
        "maxRecordsPerFile": "1000000",
    }
}
# A partition is compacted once it exceeds this many appends.
_MAX_APPENDS_PER_PARTITION = 64
# A task that only sorts and writes can spill to disk, so it may process this multiple of `TASK_ROWS`.
_GROUPS_PER_FILE = 8
# A prime, so that regularly spaced dates are distributed evenly across tasks.
_MAX_WRITE_TASKS = 1999

# Row count per partition of a write. Estimates are enough: they only affect how rows are distributed across tasks.
type Sizes = Mapping[datetime.date, int] | None


@dataclass(frozen=True)
class Partitioning:
    """A table's date partition column, either an existing column or one derived from others."""

    name: str
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        return self.derive() if self.derive else F.col(self.name)


BY_DATE = Partitioning("date")
BY_DAY = Partitioning("day")
BY_WEEK = Partitioning("week_start", lambda: week_start(F.col("date")))


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of an output table. Partitioned tables keep their files sorted by `key`.

    In a `clustered` table, the files of a partition also have non-overlapping key ranges, so a key
    lookup can skip all but one. `derived` columns are computed from the key at write time to keep
    them out of the shuffle. In an unpartitioned table with a key, the latest write wins for each
    key. Passing partition `sizes` when writing a clustered table can avoid a checkpoint.
    Set `dealt` if the rows are already distributed across tasks in this layout, to skip the shuffle.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partitioning: Partitioning | None = None
    format: str = "parquet"
    derived: Callable[[], dict[str, Column]] = dict
    clustered: bool = False
    dealt: bool = False

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS.get(self.format, {})

    def read(self, spark: SparkSession, *folders: str, **options: str) -> DataFrame:
        """Read the files in `folders` using this table's schema and format."""
        return spark.read.load(
            [*folders], self.format, self.schema, **self.options, **options
        )

    def write(self, rows: DataFrame, folder: str, sizes: Sizes = None) -> None:
        """Write `rows` in this layout to `folder`, which must not exist yet."""
        rows = rows.selectExpr(*self.columns)
        partition_col = self.partitioning and self.partitioning.name
        if self.partitioning:
            rows = rows.withColumn(partition_col, self.partitioning.value())
            output_cols = rows.columns
            sort_cols = [
                partition_col,
                *(name for name in self.key if name != partition_col),
            ]
            if self.dealt:
                rows = rows.drop(*self.derived())
            elif self.clustered and _can_use_one_task_per_partition(
                rows.sparkSession, sizes
            ):
                # One file per partition needs no range bounds, and the rows reach the sort in long presorted runs.
                num_tasks = min((max(sizes) - min(sizes)).days + 1, _MAX_WRITE_TASKS)
                rows = rows.drop(*self.derived()).repartitionById(
                    num_tasks, F.unix_date(partition_col)
                )
            elif self.clustered:
                # Checkpoint first, since sampling for range bounds would otherwise compute the rows twice.
                rows = checkpoint(rows.drop(*self.derived())).repartitionByRange(
                    *sort_cols
                )
            else:
                # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
                rows = rows.hint("rebalance", partition_col)
            rows = (
                rows.sortWithinPartitions(*sort_cols)
                .withColumns(self.derived())
                .select(*output_cols)
            )
        rows.write.save(folder, self.format, partitionBy=partition_col, **self.options)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows` as ISO dates. At most one per day, so safe to collect."""
        return {
            row[0].isoformat()
            for row in rows.select(self.partitioning.value()).distinct().collect()
        }


class Output:
    """A snapshot of an output directory at its last commit, plus this instance's uncommitted writes.

    `notes` holds metadata that is committed with the tables, such as the last applied batch ID.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("An output location is required.")
        self.spark = spark
        self.path = path.rstrip("/")
        commits = files.list_names(spark, f"{self.path}/_commits")
        state = (
            json.loads(files.read_text(spark, f"{self.path}/_commits/{commits[-1]}"))
            if commits
            else {}
        )
        self._number: int = state.get("number", 0)
        self._folders: dict[str, list[str]] = state.get("folders", {})
        self.notes: dict = state.get("notes", {})

    def commit(self, **notes) -> "Output":
        """Atomically make all pending writes and `notes` visible to other readers."""
        self.notes.update(notes)
        self._number += 1
        state = {"number": self._number, "notes": self.notes, "folders": self._folders}
        files.create_text_atomically(
            self.spark,
            f"{self.path}/_commits/{self._number:012d}.json",
            json.dumps(state),
        )
        return self

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def partitions(self, table: Table) -> set[str]:
        return {
            _parse_partition_value(folder)
            for folder in self._folders.get(table.name, [])
        }

    def folders(self, table: Table) -> list[str]:
        """Return the current data directories of `table`, for tools that read the files directly."""
        return [
            f"{self.path}/{table.name}/{folder}"
            for folder in self._folders.get(table.name, [])
        ]

    def current_folders(self) -> dict[str, list[str]]:
        """Return the current data directories of every table and document, keyed by name."""
        return {
            name: [f"{self.path}/{name}/{folder}" for folder in folders]
            for name, folders in self._folders.items()
        }

    def superseded_folders(self) -> list[str]:
        """Return the write directories that hold no current data. They are safe to delete while no job is running."""
        in_use = {
            (name, folder.partition("/")[0])
            for name, folders in self._folders.items()
            for folder in folders
        }
        return [
            f"{self.path}/{name}/{write_dir}"
            for name in self._folders
            for write_dir in files.list_names(self.spark, f"{self.path}/{name}")
            if (name, write_dir) not in in_use
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read `table`, or only the given `partitions`. The result is empty if the table was never written."""
        folders = self._folders.get(table.name, [])
        return self._load(
            table,
            [
                folder
                for folder in folders
                if partitions is None or _parse_partition_value(folder) in partitions
            ],
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        sizes: Sizes = None,
    ) -> None:
        """Overwrite the whole table with `rows`, or only the given `partitions`, to which the rows must belong."""
        if partitions is None:
            self._folders[table.name] = self._write(table, rows, sizes)
        elif partitions:
            self.append(table, rows, replacing=partitions, sizes=sizes)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str] = (),
        sizes: Sizes = None,
    ) -> None:
        """Append `rows` to the table, dropping the existing data of the partitions in `replacing`."""
        retained_folders = [
            folder
            for folder in self._folders.get(table.name, [])
            if _parse_partition_value(folder) not in replacing
        ]
        self._folders[table.name] = retained_folders + self._write(table, rows, sizes)
        append_counts = Counter(map(_parse_partition_value, self._folders[table.name]))
        if to_compact := {
            partition
            for partition, count in append_counts.items()
            if count > _MAX_APPENDS_PER_PARTITION
        }:
            self.replace(table, self.read(table, to_compact), to_compact)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: set[str] | None = None,
    ) -> set[str]:
        """Rewrite the partitions affected by `rows` as `merge_fn(existing, rows)`, and return their values.

        If `rows` can only match existing keys in known `partitions`, pass them to skip the scan
        for affected partitions. Rows in any other partition are then simply appended.
        """
        if not self.has(table) or not table.partitioning:
            self.replace(
                table, merge_fn(self.read(table), rows) if self.has(table) else rows
            )
            return self.partitions(table)
        if partitions is None:
            rows = checkpoint(rows)
            partitions = table.partitions_of(rows)
        self.append(
            table, merge_fn(self.read(table, partitions), rows), replacing=partitions
        )
        return partitions

    def upsert(
        self, table: Table, rows: DataFrame, partitions: set[str] | None = None
    ) -> set[str]:
        """Upsert `rows`, which must be unique by key, and return the affected partitions.

        Partitioned tables are merged on write. Unpartitioned tables are appended to and
        deduplicated on read until they are compacted.
        """
        if not table.partitioning:
            self.append(table, rows)
            return set()

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, [*table.key], "anti").unionByName(
                updates_df
            )

        return self.merge(
            table, rows.selectExpr(*table.columns), replace_by_key, partitions
        )

    def write_document(self, name: str, document: dict) -> None:
        """Write a JSON document, replacing any previous one with the same name."""
        folder = _new_write_dir()
        files.create_text_atomically(
            self.spark,
            f"{self.path}/{name}/{folder}/{name}.json",
            json.dumps(document, indent=2),
        )
        self._folders[name] = [folder]

    def read_document(self, name: str) -> dict:
        if name not in self._folders:
            raise FileNotFoundError(f"{self.path} holds no {name}.")
        return json.loads(
            files.read_text(
                self.spark, f"{self.path}/{name}/{self._folders[name][0]}/{name}.json"
            )
        )

    def _load(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, table.schema)
        base_path = f"{self.path}/{table.name}"
        df = table.read(
            self.spark,
            *(f"{base_path}/{folder}" for folder in folders),
            basePath=base_path,
        )
        if table.key and not table.partitioning and len(folders) > 1:
            write_order = F.array_position(
                F.lit(folders), F.concat(F.lit("write="), "write")
            )
            values = F.struct(
                *(name for name in table.columns if name not in table.key)
            )
            df = (
                df.groupBy(*table.key)
                .agg(F.max_by(values, write_order).alias("newest"))
                .select("*", "newest.*")
            )
        return df.selectExpr(*table.columns)

    def _write(self, table: Table, rows: DataFrame, sizes: Sizes) -> list[str]:
        folder = _new_write_dir()
        target_path = f"{self.path}/{table.name}/{folder}"
        table.write(rows, target_path, sizes)
        return (
            [f"{folder}/{name}" for name in files.list_names(self.spark, target_path)]
            if table.partitioning
            else [folder]
        )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return spark.sql(f"select inline(cast(null as array<struct<{schema}>>)) limit 0")


def _can_use_one_task_per_partition(spark: SparkSession, sizes: Sizes) -> bool:
    """Return whether every partition fits in one task and none is skewed enough to leave cores idle."""
    if not sizes:
        return False
    rows_per_core = sum(sizes.values()) / spark.sparkContext.defaultParallelism
    return max(sizes.values()) <= min(
        rows_per_core, _GROUPS_PER_FILE * get_limit(spark, TASK_ROWS)
    )


def _new_write_dir() -> str:
    return f"write={uuid.uuid4()}"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].rpartition("=")[2]

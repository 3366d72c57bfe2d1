"""Read and write web pages as sorted, sharded WARC files that are byte-identical across runs.

Pages are range-partitioned and sorted by URL and page_id. Range boundaries come from a hash of the
pages rather than Spark's sampler, so they are independent of input partitioning and of the cluster.
Ties are broken by payload checksum and then by duplicate index, so a boundary can fall between identical
rows. One task writes each range and rolls over to a new file before exceeding the compressed size limit.

Each file is written to a temporary path and, once complete, renamed to a name containing its hash.
Writes are therefore idempotent under task retries and speculative execution. Readers see only the
files listed in the manifest, which is committed after all tasks have succeeded.
"""

import bisect
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.repeated_rows import with_duplicate_index
from shelfcast.llm.tasks import hash_to_uniform, num_partitions_for, cache_per_worker
from shelfcast.llm.warc_records import (
    PageKey,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.ranking import with_row_number
from shelfcast.session import checkpoint, get_shuffle_partitions
from shelfcast.sources import files
from shelfcast.sources.outputs import Output, Table

MANIFEST = Table(
    "manifest",
    "file string, n_pages bigint, n_bytes bigint, sha256 string",
    format="json",
)
RECORD_SCHEMA = (
    "file string, page_id bigint, url string, record_id string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_ARCHIVES_DIR = "archives"
_SORT_COLUMNS = ["url", "page_id", "checksum", "repeat"]
# Cap the shard count to bound the list of boundary keys. Beyond the cap, shards exceed their target size.
_MAX_SHARDS = 100_000
_SAMPLES_PER_SHARD = 256
_HEADER_BYTES = 600
_BATCH_BYTES = 2**23


def write_warc(
    pages: DataFrame,
    location: str,
    date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    shard_bytes: int = 2**26,
    file_bytes: int = 2**24,
) -> DataFrame:
    """Write pages (page_id, url, html) to `location`, overwriting existing output, and return the manifest.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the largest page_id becomes
    a response record and the others become revisits. Shards are about `shard_bytes` uncompressed. Files
    are at most `file_bytes` compressed, unless they contain a single page. All records are stamped with `date`.

    Null html is written as an empty payload, a null URL as `about:blank`, and a null page_id sorts first.
    Every row produces a record. Even among duplicate rows, only one can be the response that the others
    refer to. Other columns are ignored, and empty input produces no files.
    `location` must be on a file system accessible to both Spark and PyArrow.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(
        F.coalesce("url", F.lit("")).alias("url"),
        F.col("page_id").cast("bigint"),
        payload,
    )
    pages = with_duplicate_index(
        pages.withColumn("checksum", F.xxhash64("payload")),
        "page_id",
        "url",
        "checksum",
    )
    index_df = checkpoint(
        pages.withColumns(
            {"sha1": F.sha1("payload"), "size": F.length("payload")}
        ).drop("payload")
    )
    n_shards, shard_col = _assign_shards(index_df, shard_bytes)

    # Attach revisit metadata with a union and aggregation instead of a join, so payloads are shuffled only once.
    key_cols = ["shard", *_SORT_COLUMNS]
    records_df = (
        pages.unionByName(
            _find_revisits(index_df, least_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", shard_col)
        .repartitionById(n_shards, "shard")
        .groupBy(*key_cols)
        .agg(*(F.any_value(name, True).alias(name) for name in ("payload", "original")))
        .sortWithinPartitions(*key_cols)
    )
    archive_dir = files.qualify_path(spark, f"{location}/{_ARCHIVES_DIR}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch.slice(offset, 64).to_pylist()
        )
        for shard_id, shard_rows in groupby(rows, lambda row: row["shard"]):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(shard_rows, archive_dir, shard_id, date, file_bytes))
            )

    output = Output(spark, location)
    output.replace(MANIFEST, records_df.mapInArrow(write_partition, MANIFEST.schema))
    return output.commit().read(MANIFEST)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read one `RECORD_SCHEMA` row per archived page. Revisits have a null payload but keep its size and digest.

    Files are streamed. The read fails if a file does not match its digests or the manifest.
    """
    archive_dir = files.qualify_path(spark, f"{location}/{_ARCHIVES_DIR}")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_archive(archive_dir, entry):
                records.append(record)
                buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return (
        Output(spark, location)
        .read(MANIFEST)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that share a payload with a higher-keyed page, with the highest such key as `original`."""
    content_cols = ["sha1", "checksum", "size"]
    page_key = F.struct(*PageKey._fields)
    grouped = index_df.where(F.col("size") >= min_bytes).groupBy(*content_cols)
    originals_df = grouped.agg(
        F.max(page_key).alias("last"), F.count("*").alias("n")
    ).where("n > 1")
    originals_df = originals_df.selectExpr(
        *content_cols, *(f"last.{name} as last_{name}" for name in PageKey._fields)
    )
    original_key = F.struct(
        *(F.col(f"last_{name}").alias(name) for name in PageKey._fields)
    )
    duplicates_df = lookup_join(
        index_df, materialize_with_size(originals_df), content_cols
    ).where(~page_key.eqNullSafe(original_key))
    return duplicates_df.select(*_SORT_COLUMNS, original_key.alias("original"))


def _assign_shards(index_df: DataFrame, shard_bytes: int) -> tuple[int, Column]:
    """Return the shard count and a shard id column. Range boundaries are quantiles of a size-weighted sample."""
    weight = F.col("size").cast("bigint") + _HEADER_BYTES
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(num_partitions_for(total_bytes, shard_bytes), _MAX_SHARDS)
    n_samples = F.floor(
        weight * (n_shards * _SAMPLES_PER_SHARD / total_bytes)
        + hash_to_uniform(*_SORT_COLUMNS)
    ).cast("int")
    samples_df = index_df.select(
        *_SORT_COLUMNS, F.posexplode(F.array_repeat(F.lit(0), n_samples))
    ).drop("col")
    samples_df = checkpoint(
        with_row_number(samples_df, [*_SORT_COLUMNS, "pos"], "rank")
    )
    step = num_partitions_for(samples_df.count(), n_shards)
    boundaries = sorted(
        _sort_key(*row)
        for row in samples_df.where(f"rank > 0 and rank % {step} = 0")
        .select(_SORT_COLUMNS)
        .collect()
    )
    get_boundaries = cache_per_worker(index_df.sparkSession, lambda: boundaries)

    @F.arrow_udf("int")
    def get_shard_id(
        urls: pa.Array,
        page_ids: pa.Array,
        checksums: pa.Array,
        duplicate_indices: pa.Array,
    ) -> pa.Array:
        keys = map(
            _sort_key,
            *(
                column.to_pylist()
                for column in (urls, page_ids, checksums, duplicate_indices)
            ),
        )
        bounds = get_boundaries()
        return pa.array([bisect.bisect_right(bounds, key) for key in keys], pa.int32())

    return len(boundaries) + 1, get_shard_id(*_SORT_COLUMNS)


def _sort_key(url: str, page_id: int | None, checksum: int, repeat: int) -> tuple:
    return url, page_id is not None, page_id or 0, checksum, repeat


def _write_shard(
    rows: Iterable[dict], archive_dir: str, shard_id: int, date: str, file_bytes: int
) -> Iterator[dict]:
    file_index, archive = 0, None
    for row in rows:
        original = row["original"] and PageKey(**row["original"])
        record = build_page_record(
            PageKey(row["page_id"], row["url"], row["repeat"]),
            row["payload"],
            original,
            date,
        )
        if archive and archive.n_bytes + len(record) > file_bytes:
            yield archive.commit()
            file_index, archive = file_index + 1, None
        if not archive:
            archive = _PendingArchive(
                archive_dir, f"part-{shard_id:05d}-{file_index:05d}"
            )
            archive.add(
                build_warcinfo_record(
                    f"{archive.stem} {hashlib.sha1(record).hexdigest()}", date
                )
            )
        archive.add(record)
    yield archive.commit()


class _PendingArchive:
    """An archive being written to a temporary path. Its first record is the warcinfo, not a page."""

    def __init__(self, archive_dir: str, stem: str):
        self._system, self._folder = FileSystem.from_uri(archive_dir)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(self._path, buffer_size=2**20)
        self._sha256 = hashlib.sha256()
        self.stem = stem
        self.n_bytes = 0
        self._n_records = 0

    def add(self, record: bytes) -> None:
        self._stream.write(record)
        self._sha256.update(record)
        self.n_bytes += len(record)
        self._n_records += 1

    def commit(self) -> dict:
        """Move the file to its final path, unless another task attempt already wrote it, and return its manifest entry."""
        self._stream.close()
        sha256 = self._sha256.hexdigest()
        name = f"{self.stem}-{sha256[:16]}.warc.gz"
        if (
            self._system.get_file_info(f"{self._folder}/{name}").type
            == FileType.NotFound
        ):
            self._system.move(self._path, f"{self._folder}/{name}")
        else:
            self._system.delete_file(self._path)
        return {
            "file": name,
            "n_pages": self._n_records - 1,
            "n_bytes": self.n_bytes,
            "sha256": sha256,
        }


class _HashingReader:
    """A stream wrapper that computes the SHA-256 of all bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.sha256 = hashlib.sha256()

    def read(self, size: int) -> bytes:
        self.sha256.update(content := self._stream.read(size))
        return content


def _read_archive(archive_dir: str, entry: dict) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(f"{archive_dir}/{entry['file']}")
    n_pages = 0
    with fs.open_input_stream(path, compression=None) as raw, gzip.open(
        hashing_reader := _HashingReader(raw)
    ) as stream:
        for page in read_pages(stream):
            n_pages += 1
            yield {"file": entry["file"], **page}
    if (n_pages, hashing_reader.sha256.hexdigest()) != (
        entry["n_pages"],
        entry["sha256"],
    ):
        raise ValueError(
            f"{entry['file']} is not the file that the manifest describes."
        )

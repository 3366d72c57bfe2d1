"""Jaccard similarity self-join of documents on word shingles, using MinHash LSH with Bayesian pruning.

1. Deduplicate documents into distinct shingle *sets*, so exact duplicates add no further work.
2. Assign sets that match on a MinHash signature band to the same LSH *bucket* as candidates.
3. Split buckets into bounded-size *tiles*. Each tile compares candidate signatures incrementally
   and prunes a pair once it is unlikely to reach the threshold.
4. Fetch text only for sets in a remaining candidate pair, and verify those pairs exactly.
5. Emit link counts and spanning edges per tile, then cluster them with connected components.

Pairs are computed inside tasks and stored as bitmaps, never materialized as rows. Each pair is
evaluated once, in the first bucket its sets share. Near-duplicates share most bands, so an extra
bucket is ordered before all others. It is keyed by the set's *hub*, the minimum set ID across all
of its buckets, and resolves a whole group of near-duplicates with a single text fetch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    mix64,
    offsets_to_segment_ids,
    rows_to_binary_array,
    from_binary_array,
)
from shelfcast.llm.components import connected_components, merge_roots
from shelfcast.llm.minhash import MinHashScheme
from shelfcast.llm.repeated_rows import deduplicate_rows
from shelfcast.llm.tasks import columns_except
from shelfcast.llm.text import iter_text_chunks, sanitize_text
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.session import checkpoint, get_shuffle_partitions, materialize_to_parquet

_HUB_BAND = -1
_TILE_KEYS = ["band", "bucket", "low", "high"]
_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, content binary, signature binary"
_CANDIDATE_SCHEMA = (
    "band int, bucket bigint, low bigint, high bigint, set_id bigint, text_hash bigint, copies bigint, "
    "slot bigint, partners binary"
)
# Minimum weight of a set, in shingles, when sizing tiles. Bounds the number of sets per tile.
_MIN_WEIGHT = 512
# Number of pairs, or bitset words, held in memory at once.
_CHUNK_SIZE = 2**18


def jaccard_join(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    shingles_per_part: int = 2**19,
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per doc_id.

    `n_links` is the number of other similar documents, and `class_id` is the minimum doc_id in the
    document's connected component.

    Null or blank text has no shingles and no links. Rows with a null doc_id are dropped. Rows that
    share a doc_id are treated as one document and counted in `n_rows`; if their texts differ, one
    is selected by hash. Other columns are ignored. Each tile holds up to two parts of about
    `shingles_per_part` shingles each.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).filter("doc_id is not null")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize_to_parquet(_compute_sketches(texts, scheme), "sketches")
    shingle_sets = materialize_to_parquet(
        _deduplicate_shingle_sets(sketches), "shingle-sets"
    )
    candidates = materialize_with_size(
        _prune_candidates(
            _assign_tiles(shingle_sets, scheme, shingles_per_part), scheme
        )
    )
    candidate_texts = (
        deduplicate_rows(texts)
        .withColumnRenamed("doc_id", "set_id")
        .join(candidates.join_side(), ["set_id", "text_hash"])
    )
    verified = checkpoint(_verify_candidates(candidate_texts, scheme))

    roots = connected_components(verified.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    link_counts = (
        verified.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "set_id", "left")
    )
    set_classes = shingle_sets.join(link_counts, "set_id", "left").selectExpr(
        "content",
        "coalesce(root, set_id) as class_id",
        "copies - 1 + coalesce(links, 0) as n_links",
    )
    documents = sketches.select("doc_id", "content", "n_rows")
    return lookup_join(
        documents,
        materialize_with_size(set_classes.filter("n_links > 0")),
        ["content"],
        "left",
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) as class_id",
        "coalesce(n_links, 0) as n_links",
        "n_rows",
    )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row of `docs` per `jaccard_join` class, with the minimum doc_id. Rows with a null doc_id are preserved."""
    duplicate_ids = materialize_with_size(
        classes.filter("doc_id != class_id or n_rows > 1").select("doc_id", "class_id")
    )
    deduplicated = docs.join(duplicate_ids.join_side(), "doc_id", "anti")
    repeated_canonical_ids = duplicate_ids.subset(
        lambda df: df.filter("doc_id = class_id")
    )
    if not repeated_canonical_ids.rows.isEmpty():
        repeated_rows = docs.join(repeated_canonical_ids.join_side(), "doc_id", "semi")
        canonical_rows = repeated_rows.groupBy("doc_id").agg(
            F.max_by(F.struct("*"), F.xxhash64(sanitize_text())).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return deduplicated.select(*columns_except(docs))


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Compute the size, 128-bit fingerprint (`content`) and MinHash signature of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_hashes, offsets = scheme.shingles(chunk["text"])
            sizes = np.diff(offsets)
            starts = offsets[:-1][sizes > 0]
            fingerprints = np.zeros((len(chunk), 2), np.uint64)
            signatures = np.zeros((len(chunk), scheme.n_values), "<u2")
            fingerprints[sizes > 0] = np.column_stack(
                [
                    np.add.reduceat(hashes, starts)
                    for hashes in (shingle_hashes, mix64(shingle_hashes))
                ]
            )
            signatures[sizes > 0] = scheme.signatures(shingle_hashes, starts)
            columns = [
                chunk["doc_id"],
                chunk["text_hash"],
                sizes,
                rows_to_binary_array(fingerprints),
                rows_to_binary_array(signatures),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "n_shingles", "content", "signature"]
            )

    max_hash_sketch = F.expr(
        "max(struct(text_hash, n_shingles, content, signature)) as sketch"
    )
    per_document = (
        texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)
        .groupBy("doc_id")
        .agg(max_hash_sketch, F.count("*").alias("n_rows"))
    )
    return per_document.select("doc_id", "n_rows", "sketch.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    representative = F.expr(
        "min(struct(doc_id as set_id, text_hash, n_shingles, signature)) as first"
    )
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("content")
        .agg(representative, F.count("*").alias("copies"))
    )
    return shingle_sets.select("content", "copies", "first.*")


def _assign_tiles(
    shingle_sets: DataFrame, scheme: MinHashScheme, shingles_per_part: int
) -> DataFrame:
    """Return one row per set and tile. Buckets are hash-partitioned into parts, and a tile covers one or two parts."""
    band_bytes = 2 * scheme.band_values
    band_hashes = F.array(
        *(
            F.xxhash64(F.substring("signature", 1 + band * band_bytes, band_bytes))
            for band in range(scheme.n_bands)
        )
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    banded = shingle_sets.select(
        "set_id", weight, F.posexplode(band_hashes).alias("band", "bucket")
    )
    bucket_leaders = banded.groupBy("band", "bucket").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n")
    )
    members = lookup_join(
        banded,
        materialize_with_size(bucket_leaders.filter("n > 1").drop("n")),
        ["band", "bucket"],
    )

    bucket_list = F.collect_list(F.struct("band", "bucket")).alias("buckets")
    with_hubs = members.groupBy("set_id", "weight").agg(
        F.min("leader").alias("hub"), bucket_list
    )
    hub_bucket = F.struct(F.lit(_HUB_BAND).alias("band"), F.col("hub").alias("bucket"))
    members = checkpoint(
        with_hubs.select(
            "set_id", "weight", "hub", F.inline(F.array_append("buckets", hub_bucket))
        )
    )
    # Skip band buckets whose members all share a hub: the hub bucket already covers their pairs.
    bucket_stats = members.groupBy("band", "bucket").agg(
        F.ceil(F.sum("weight") / shingles_per_part).alias("n_parts"),
        F.expr(
            f"if(band = {_HUB_BAND}, count(*) > 1, min(hub) != max(hub)) as has_pairs"
        ),
    )
    candidate_members = lookup_join(
        members,
        materialize_with_size(bucket_stats.filter("has_pairs").drop("has_pairs")),
        ["band", "bucket"],
    )
    return (
        candidate_members.join(
            shingle_sets.select("set_id", "text_hash", "copies", "signature"), "set_id"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(set_id), n_parts) as part",
            "explode(sequence(0, n_parts - 1)) as other",
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(
            *_TILE_KEYS, "set_id", "text_hash", "copies", "part", "hub", "signature"
        )
    )


def _prune_candidates(tiles: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return each tile's sets that still have a candidate pair after pruning. Bit i of `partners` refers to `slot` i."""

    def prune_tile(key: tuple, tile: pa.Table) -> pa.Table:
        band, _, low, high = (value.as_py() for value in key)
        slots = np.arange(len(tile))
        parts = tile["part"].to_numpy()
        hubs = tile["hub"].to_numpy()
        signatures = from_binary_array(tile["signature"], "<u2")[0].reshape(
            len(tile), -1
        )
        prior_bands = signatures.view(f"V{2 * scheme.band_values}").T[: max(band, 0)]
        prior_bucket_ids = [
            np.unique(keys, return_inverse=True)[1].astype(np.int32)
            for keys in [hubs, *prior_bands][: band + 1]
        ]
        adjacency = np.zeros((len(tile), len(tile)), bool)
        for row_slice in _iter_chunk_slices(len(tile), len(tile)):
            is_new_pair = (slots[row_slice, None] < slots) & (
                (parts[row_slice, None] != parts) | (low == high)
            )
            for bucket_ids in prior_bucket_ids:
                is_new_pair &= bucket_ids[row_slice, None] != bucket_ids
            left, right = np.nonzero(is_new_pair)
            adjacency[scheme.prune(signatures, left + row_slice.start, right)] = True
        paired_slots = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        candidates = (
            tile.drop_columns(["part", "hub", "signature"])
            .take(paired_slots)
            .append_column("slot", [paired_slots])
        )
        return candidates.append_column(
            "partners",
            rows_to_binary_array(np.packbits(adjacency[paired_slots], axis=1)),
        )

    return _apply_per_tile(tiles, prune_tile, _CANDIDATE_SCHEMA)


def _verify_candidates(candidate_texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    For each linked set in a tile, return the number of similar documents and the minimum connected
    set ID within that tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        set_ids, first_indices = np.unique(tile["set_id"].to_numpy(), return_index=True)
        tile = tile.take(first_indices)
        slots = tile["slot"].to_numpy()
        doc_counts = tile["copies"].to_numpy()
        packed_adjacency = from_binary_array(tile["partners"])[0].reshape(len(tile), -1)
        shingle_hashes, offsets = scheme.shingles(tile["text"])
        sizes = np.diff(offsets)
        bitsets = _build_shingle_bitsets(shingle_hashes, offsets)
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for row_slice in _iter_chunk_slices(len(tile), 8 * packed_adjacency.shape[1]):
            left, right = np.nonzero(
                np.unpackbits(packed_adjacency[row_slice], axis=1)[:, slots]
            )
            left, intersection = left + row_slice.start, np.zeros(len(left))
            for pair_slice in _iter_chunk_slices(len(left), bitsets.shape[1]):
                intersection[pair_slice] = np.bitwise_count(
                    bitsets[left[pair_slice]] & bitsets[right[pair_slice]]
                ).sum(axis=1)
            is_similar = (
                intersection / (sizes[left] + sizes[right] - intersection)
                >= scheme.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(
                link_counts,
                np.concatenate([left, right]),
                doc_counts[np.concatenate([right, left])],
            )
            roots = merge_roots(roots, left, right)
        return pa.table(
            {"set_id": set_ids, "root": set_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return _apply_per_tile(
        candidate_texts, verify_tile, "set_id bigint, root bigint, links bigint"
    )


def _build_shingle_bitsets(
    shingle_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, shingle_ids, counts = np.unique(
        shingle_hashes, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    word_index, bit_index = np.divmod(
        (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]], 64
    )
    bitsets = np.zeros((len(offsets) - 1, word_index.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        offsets_to_segment_ids(offsets)[is_shared] * bitsets.shape[1] + word_index,
        np.uint64(1) << bit_index.astype(np.uint64),
    )
    return bitsets


def _apply_per_tile(df: DataFrame, func, schema: str) -> DataFrame:
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(func, schema)
    )


def _iter_chunk_slices(n_rows: int, row_size: int) -> Iterator[slice]:
    step = max(1, _CHUNK_SIZE // row_size)
    return (slice(start, start + step) for start in range(0, n_rows, step))

"""Substring deduplication: remove passages that occur in an earlier document, using level-wise doubling.

A window of words can only be a duplicate if all shorter windows within it are. Short windows are
therefore compared first, using small keys, and only those shared by two documents are extended to
twice the length. This repeats until the target length is reached or no candidates remain.

Documents are partitioned once into blocks of a few megabytes. At each level, a block sends one
lookup per distinct candidate to the bucket for its fingerprint and receives one flag in response.
Positions are never shuffled, and even a very frequent passage costs only one key per block.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
    from_binary_array,
)
from shelfcast.llm.repeated_rows import with_row_hash
from shelfcast.llm.tasks import (
    repartition_round_robin,
    columns_except,
    num_partitions_for,
)
from shelfcast.llm.text import Words, doubling_steps, window_fingerprints
from shelfcast.session import checkpoint

# `candidates` is a bitmap of the windows a block looked up; one bucket echoes it back in its response.
_LOOKUP_REQUEST_SCHEMA = "bucket int, block int, keys binary, wide_keys binary, first_docs binary, candidates binary"
_LOOKUP_RESPONSE_SCHEMA = "bucket int, block int, recurs binary, candidates binary"
_COUNT_COLUMNS = ("n_words", "n_removed")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, first_level: int = 4, block_bytes: int = 2**22
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalization. A window is `window`
    consecutive words of the original input. Lengths double from `first_level`, with the last two
    halves overlapping as needed, and the final level compares 96-bit fingerprints.

    All rows and columns are returned, plus `n_words` and `n_removed`, which replace any existing
    columns with those names. Each word is removed with its trailing whitespace; the rest of `text`
    is preserved byte for byte, and null stays null. Rows with the same doc_id are not deduplicated
    against each other, and rows with a null doc_id are neither modified nor matched against.
    """
    if min(window, first_level) < 1:
        raise ValueError("A window has at least one word.")
    corpus = _BlockedCorpus(docs, block_bytes)
    first_level = min(first_level, window)
    *shorter_lengths, _ = accumulate(
        doubling_steps(first_level, window), initial=first_level
    )
    level = responses = None
    for next_level in [
        *map(_Level, shorter_lengths),
        _Level(window, wide=True, earlier_only=True),
    ]:
        level, responses = next_level, corpus.compare(next_level, level, responses)

    def deduplicate_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        removal_mask = _window_coverage_mask(
            block.survivors(level, block_responses), window
        )
        texts = pc.if_else(
            block.rows["text"].is_valid(), block.without(removal_mask), None
        )
        rows = block.rows.drop_columns(["block", "text"]).append_column("text", texts)
        rows = rows.append_column("n_words", [np.diff(block.words.bounds)])
        return rows.append_column(
            "n_removed", [segment_sums(removal_mask, block.words.bounds, np.int64)]
        )

    input_schema = corpus.rows.schema
    output_fields = [
        input_schema["doc_id"],
        input_schema["others"],
        input_schema["text"],
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
    result = (
        corpus.with_answers(responses)
        .applyInArrow(deduplicate_block, StructType(output_fields))
        .select("others.*", "text", *_COUNT_COLUMNS)
    )
    return result.select(*columns_except(docs, *_COUNT_COLUMNS), *_COUNT_COLUMNS)


def find_longest_shared_substrings(
    docs: DataFrame, first_level: int = 4, block_bytes: int = 2**22
) -> DataFrame:
    """Estimate the length of the longest passage each document shares with another, to within a factor of two.

    Lengths double until no candidates remain. Returns one row per doc_id with `shared_words`: the
    largest window length (`first_level` times a power of two) shared with another document, or 0.
    Use it to gauge the impact of a given `window` in `remove_duplicate_substrings`.
    """
    corpus = _BlockedCorpus(docs.select("doc_id", "text"), block_bytes)
    match_lengths = corpus.rows.select(
        "doc_id", F.lit(0).cast("bigint").alias("shared_words")
    )
    level = responses = None
    while True:
        next_level = _Level(2 * level.length if level else first_level, wide=True)
        level, responses = next_level, checkpoint(
            corpus.compare(next_level, level, responses)
        )
        matched_docs = checkpoint(corpus.documents_with_survivors(level, responses))
        if matched_docs.isEmpty():
            return match_lengths.groupBy("doc_id").agg(
                F.max("shared_words").alias("shared_words")
            )
        match_lengths = match_lengths.union(
            matched_docs.select("doc_id", F.lit(level.length))
        )


@dataclass(frozen=True)
class _Level:
    """One comparison pass. Unless `wide`, keys have 32 bits besides their bucket and allow a few false positives."""

    length: int
    wide: bool = False
    earlier_only: bool = False


class _BlockedCorpus:
    """Documents partitioned into blocks. Within a query, all levels reuse the same shuffle files."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        total_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
        self._count = num_partitions_for(docs.agg(total_bytes).first()[0], block_bytes)
        rows = docs.select(
            F.col("doc_id").cast("bigint"),
            F.col("text").cast("string"),
            F.struct(*columns_except(docs, "text", *_COUNT_COLUMNS)).alias("others"),
        )
        block_id = F.pmod("draw", F.lit(self._count)).cast("int").alias("block")
        self.rows = repartition_round_robin(
            with_row_hash(rows).select(block_id, *rows.columns), "block", self._count
        )

    def compare(
        self, level: _Level, previous_level: _Level | None, responses: DataFrame | None
    ) -> DataFrame:
        """Return the lookup responses for `level`, pruning candidates with the `responses` from `previous_level`."""
        n_buckets = num_partitions_for(self._count, 2)

        def build_initial_requests(rows: pa.Table) -> pa.Table:
            block = _DocumentBlock(rows)
            return block.questions(level, block.fitting(level.length), n_buckets)

        def build_pruned_requests(
            rows: pa.Table, block_responses: pa.Table
        ) -> pa.Table:
            block = _DocumentBlock(rows)
            candidate_mask = _rolling_all(
                block.survivors(previous_level, block_responses),
                level.length - previous_level.length + 1,
            )
            return block.questions(
                level, candidate_mask & block.fitting(level.length), n_buckets
            )

        if previous_level is None:
            requests = self.rows.groupBy("block").applyInArrow(
                build_initial_requests, _LOOKUP_REQUEST_SCHEMA
            )
        else:
            requests = self.with_answers(responses).applyInArrow(
                build_pruned_requests, _LOOKUP_REQUEST_SCHEMA
            )
        return (
            repartition_round_robin(requests, "bucket", n_buckets)
            .groupBy("bucket")
            .applyInArrow(_resolve_key_lookups, _LOOKUP_RESPONSE_SCHEMA)
        )

    def with_answers(self, responses: DataFrame):
        return self.rows.groupBy("block").cogroup(
            repartition_round_robin(responses, "block", self._count).groupBy("block")
        )

    def documents_with_survivors(
        self, level: _Level, responses: DataFrame
    ) -> DataFrame:
        def select_matched_doc_ids(
            rows: pa.Table, block_responses: pa.Table
        ) -> pa.Table:
            block = _DocumentBlock(rows)
            n_matches = segment_sums(
                block.survivors(level, block_responses), block.words.bounds
            )
            return block.rows.select(["doc_id"]).filter(n_matches > 0)

        return self.with_answers(responses).applyInArrow(
            select_matched_doc_ids, "doc_id bigint"
        )


class _DocumentBlock:
    """The documents in one block. A set of windows is represented as a boolean mask of their start words."""

    def __init__(self, rows: pa.Table):
        # Row order after a shuffle is nondeterministic, so sort to keep word positions stable across levels.
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words.of(self.rows["text"])

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self.words.fingerprints()

    @cached_property
    def _doc_ids(self) -> np.ndarray:
        return np.repeat(
            self.rows["doc_id"].fill_null(0).to_numpy(), np.diff(self.words.bounds)
        )

    def fitting(self, length: int) -> np.ndarray:
        """Return a mask of the windows that fit within a single document with a non-null doc_id."""
        word_counts = np.diff(self.words.bounds)
        n_windows = (
            np.maximum(word_counts - length + 1, 0)
            * self.rows["doc_id"].is_valid().to_numpy()
        )
        return np.tile([True, False], len(word_counts)).repeat(
            np.column_stack([n_windows, word_counts - n_windows]).ravel()
        )

    def questions(
        self, level: _Level, candidates: np.ndarray, n_buckets: int
    ) -> pa.Table:
        """Build lookup requests for the distinct `candidates`, one row per bucket."""
        starts, is_first, fingerprints = self._sorted(level, candidates)
        bucket_ids = (fingerprints[0][is_first] >> 32) * np.uint64(n_buckets) >> 32
        offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
        block_id = self.rows["block"][0].as_py()
        n_rows = len(offsets) - 1
        wide_keys = min_doc_ids = pa.nulls(n_rows, pa.binary())
        if level.wide:
            wide_keys = to_binary_array(fingerprints[1][is_first], offsets)
        if level.earlier_only:
            min_doc_ids = to_binary_array(
                np.minimum.reduceat(self._doc_ids[starts], np.flatnonzero(is_first)),
                offsets,
            )
        bitmaps = [
            np.packbits(candidates).tobytes() if i == block_id % n_rows else None
            for i in range(n_rows)
        ]
        return pa.table(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                "block": np.full(n_rows, block_id, np.int32),
                "keys": to_binary_array(
                    fingerprints[0][is_first].astype(np.uint32), offsets
                ),
                "wide_keys": wide_keys,
                "first_docs": min_doc_ids,
                "candidates": pa.array(bitmaps, pa.binary()),
            }
        )

    def survivors(self, level: _Level, responses: pa.Table) -> np.ndarray:
        """Return a mask of the candidates found in another document, in this block or (per `responses`) any other."""
        match_mask = np.zeros(len(self.words.starts), bool)
        if not len(responses):
            return match_mask
        candidates = np.unpackbits(
            from_binary_array(responses["candidates"])[0], count=len(match_mask)
        ).view(bool)
        starts, is_first, _ = self._sorted(level, candidates)
        group_ids = np.cumsum(is_first) - 1
        doc_ids = self._doc_ids[starts]
        is_duplicate = from_binary_array(responses.sort_by("bucket")["recurs"], bool)[
            0
        ].copy()
        if level.earlier_only:
            min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
            match_mask[starts] = is_duplicate[group_ids] | (
                doc_ids > min_doc_ids[group_ids]
            )
        else:
            is_duplicate[group_ids[run_start_mask(doc_ids) & ~is_first]] = True
            match_mask[starts] = is_duplicate[group_ids]
        return match_mask

    def without(self, removal_mask: np.ndarray) -> pa.Array:
        """Return the texts without the words in `removal_mask` and their trailing whitespace."""
        words = self.words
        word_indices = np.flatnonzero(removal_mask)
        row_indices = offsets_to_segment_ids(words.bounds)[word_indices]
        starts = words.starts[word_indices]
        ends = np.minimum(
            np.append(words.starts, len(words.data))[word_indices + 1],
            words.text_bounds[row_indices + 1],
        )
        coverage_deltas = np.zeros(len(words.data) + 1, np.int8)
        coverage_deltas[starts] += 1
        coverage_deltas[ends] -= 1
        removed_byte_counts = np.bincount(
            row_indices, ends - starts, len(self.rows)
        ).astype(np.int64)
        remaining_data = words.data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
        return to_binary_array(
            remaining_data, words.text_bounds - lengths_to_offsets(removed_byte_counts)
        ).view(pa.string())

    def _sorted(
        self, level: _Level, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Sort the candidates by fingerprint and return their starts, a first-occurrence mask and the fingerprints."""
        starts = np.flatnonzero(candidates)
        fingerprints = [
            window_fingerprints(self._hashes, level.length, seed)[starts]
            for seed in range(1 + level.wide)
        ]
        order = (
            np.lexsort(fingerprints[::-1])
            if level.wide
            else np.argsort(fingerprints[0])
        )
        fingerprints = [column[order] for column in fingerprints]
        return starts[order], run_start_mask(*fingerprints), fingerprints


def _resolve_key_lookups(questions: pa.Table) -> pa.Table:
    """Flag each key in a bucket that also occurs in another block (in an earlier document, if `first_docs` is set)."""
    keys, offsets = from_binary_array(questions["keys"], np.uint32)
    wide_keys = from_binary_array(questions["wide_keys"], np.uint64)[0]
    first_docs = from_binary_array(questions["first_docs"], np.int64)[0]
    key_columns = [keys, wide_keys] if len(wide_keys) else [keys]
    order = np.lexsort(key_columns) if len(wide_keys) else np.argsort(keys)
    is_first = run_start_mask(*(column[order] for column in key_columns))
    is_duplicate = np.empty(len(keys), bool)
    if len(first_docs):
        min_doc_ids = np.minimum.reduceat(first_docs[order], np.flatnonzero(is_first))
        is_duplicate[order] = first_docs[order] > min_doc_ids[np.cumsum(is_first) - 1]
    else:
        is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    responses = questions.select(["bucket", "block"]).append_column(
        "recurs", to_binary_array(is_duplicate, offsets)
    )
    return responses.append_column("candidates", questions["candidates"])


def _rolling_all(mask: np.ndarray, length: int) -> np.ndarray:
    """Return whether the `length` consecutive values starting at each position are all true."""
    for step in doubling_steps(1, length):
        mask = mask & np.concatenate(
            [mask[step:], np.zeros(min(step, len(mask)), bool)]
        )
    return mask


def _window_coverage_mask(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the words covered by at least one window."""
    covered = start_mask.copy()
    for step in doubling_steps(1, length):
        covered[step:] |= covered[:-step]
    return covered

"""Score documents by pseudo-log-likelihood under a masked language model trained on the same corpus.

Each token is predicted from its left and right context, and a document's score is the sum of these
conditional log-probabilities. Fluent text scores high per token; shuffled text and noise score low.

Tokens are lowercase words and runs of punctuation. Every token that meets a minimum count gets its
own ID, with no cap on vocabulary size. Rare tokens are split into three-byte subword pieces, and
rare pieces fall back to single bytes. Pieces are treated like tokens, both as targets and as context.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    add_to_rows,
    aligned_empty,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    from_binary_array,
)
from shelfcast.llm.repeated_rows import with_row_hash
from shelfcast.llm.shared_items import SharedItemStore
from shelfcast.llm.tasks import (
    repartition_round_robin,
    num_partitions_for,
    cache_per_worker,
)
from shelfcast.llm.text import ASCII_WHITESPACE, Words, iter_text_chunks, sanitize_text
from shelfcast.llm.window_network import NetworkShape, WindowNetwork
from shelfcast.operators.workers import ready_worker
from shelfcast.session import materialize_to_parquet

SCORE_TYPE = "struct<n_tokens: bigint, log_likelihood: double, perplexity: double>"

_TOKEN_CLASSES = bytes(
    0 if byte in ASCII_WHITESPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)
_PIECE_SIZES = (3, 1)
# Continuation marker for all but a token's last piece. Tokens contain no spaces, so their piece sequences never collide.
_GOES_ON = b" "
_SINGLE_BYTES = pa.array(
    [
        bytes([byte]) + suffix
        for byte in range(256)
        if byte not in ASCII_WHITESPACE
        for suffix in (b"", _GOES_ON)
    ]
)
_COUNT_SCHEMA = "text binary, n bigint"
# Growth factor of the shard count between rounds, and the maximum number of weight deltas averaged per task.
_GROWTH, _FAN_IN = 4, 32
# Maximum shards per bundle, whose deltas are combined within the task, and parameter columns per emitted block.
_BUNDLE, _BLOCK = 8, 2**16
_SENT_AS = np.float16
_CHANGE_SCHEMA = (
    "bundle bigint, block int, n_tokens bigint, columns binary, change binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted token and piece fingerprints, their IDs, and the frequency of each ID. ID 0 is the boundary token."""

    keys: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame, min_count: int) -> "Vocabulary":
        """Build a vocabulary of the tokens and pieces that occur at least `min_count` times, plus all single bytes."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ready_worker()
            for chunk in iter_text_chunks(batches, 2**22):
                yield pa.record_batch(
                    pc.value_counts(_tokenize(chunk["text"]).spellings()).flatten(),
                    ["text", "n"],
                )

        def split_rare_tokens(
            size: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                counts = chunk["n"].to_numpy()
                pieces, offsets = _split_into_pieces(
                    chunk["text"].filter(counts < min_count), size
                )
                yield pa.record_batch({"text": chunk["text"], "n": counts}).filter(
                    counts >= min_count
                )
                yield pa.record_batch(
                    {
                        "text": pieces,
                        "n": np.repeat(counts[counts < min_count], np.diff(offsets)),
                    }
                )

        def aggregate_counts(df: DataFrame, count_fn) -> DataFrame:
            return (
                df.mapInArrow(count_fn, _COUNT_SCHEMA)
                .groupBy("text")
                .agg(F.sum("n").alias("n"))
            )

        token_counts = aggregate_counts(texts, count_tokens)
        for size in _PIECE_SIZES:
            token_counts = aggregate_counts(
                token_counts, partial(split_rare_tokens, size)
            )
        sorted_counts = token_counts.toArrow().sort_by(
            [("n", "descending"), ("text", "ascending")]
        )
        token_bytes = sorted_counts["text"].combine_chunks().cast(pa.binary())
        unseen_bytes = _SINGLE_BYTES.filter(
            pc.invert(pc.is_in(_SINGLE_BYTES, token_bytes))
        )
        keys = _to_words(pa.concat_arrays([token_bytes, unseen_bytes])).fingerprints()
        order = np.argsort(keys)
        return cls(
            keys[order],
            (order + 1).astype(np.int32),
            np.pad(sorted_counts["n"].to_numpy(), (1, len(unseen_bytes))),
        )

    def encode(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenize `texts` and return the tokens, their vocabulary IDs, and per-text offsets into the IDs."""
        tokens = _tokenize(texts)
        ids, offsets = self._spell(tokens, _PIECE_SIZES)
        return tokens, ids, offsets[tokens.bounds]

    def _spell(
        self, words: Words, sizes: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and per-word offsets, falling back to piece IDs for out-of-vocabulary words."""
        ids = self._look_up(words.fingerprints())
        lengths = np.ones(len(ids), np.int64)
        if len(oov_indices := np.flatnonzero(ids < 0)):
            oov_words = replace(
                words, starts=words.starts[oov_indices], ends=words.ends[oov_indices]
            ).spellings()
            pieces, word_offsets = _split_into_pieces(oov_words, sizes[0])
            piece_ids, piece_offsets = self._spell(_to_words(pieces), sizes[1:])
            lengths[oov_indices] = np.diff(piece_offsets[word_offsets])
            ids = np.repeat(ids, lengths)
            ids[ids < 0] = piece_ids
        return ids, lengths_to_offsets(lengths)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each fingerprint's ID, or -1. Only the few keys past a bucket's first two entries need a binary search."""
        shift, bucket_offsets = self._buckets
        positions = bucket_offsets.take((keys >> shift).view(np.int64)).astype(np.int64)
        positions += self.keys.take(positions, mode="clip") < keys
        unresolved = np.flatnonzero(self.keys.take(positions, mode="clip") < keys)
        positions[unresolved] = np.searchsorted(self.keys, keys[unresolved])
        return np.where(
            self.keys.take(positions, mode="clip") == keys,
            self.ids.take(positions, mode="clip"),
            -1,
        )

    @cached_property
    def _buckets(self) -> tuple[int, np.ndarray]:
        """The right shift that maps a key to its bucket, and the bucket offsets. There are two to four buckets per key."""
        n_bits = len(self.keys).bit_length() + 1
        sizes = np.bincount(
            (self.keys >> 64 - n_bits).view(np.int64), minlength=2**n_bits
        )
        return 64 - n_bits, lengths_to_offsets(sizes).astype(np.int32)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary and a network. Both grow with the corpus and are held on the driver and on every worker."""

    vocabulary: Vocabulary
    network: WindowNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        shard_tokens: int = 2**21,
        learning_rate: float = 0.2,
        min_count: int = 5,
    ) -> "MaskedLanguageModel":
        """Train on all tokens in `docs`, including duplicate rows, using iterative parameter mixing.

        Rows are hash-partitioned into shards of about `shard_tokens` tokens. Each round trains its
        shards independently from the current weights and averages the results. Rounds grow fourfold,
        which keeps their number small, and each shard is used once. Empty input yields an untrained
        model. Tokens that occur fewer than `min_count` times are learned as subword pieces.
        """
        sc = docs.sparkSession.sparkContext
        texts = with_row_hash(docs.select("doc_id", "text")).select(
            sanitize_text().alias("text"), "draw"
        )
        vocabulary = Vocabulary.count(texts.select("text"), min_count)
        pa.default_memory_pool().release_unused()
        broadcast_vocabulary = sc.broadcast(vocabulary)
        n_shards = num_partitions_for(int(vocabulary.counts.sum()), shard_tokens)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ready_worker()
            for chunk in iter_text_chunks(batches):
                _, ids, offsets = broadcast_vocabulary.value.encode(chunk["text"])
                yield pa.record_batch(
                    {"draw": chunk["draw"], "ids": to_binary_array(ids, offsets)}
                )

        shard_col = F.pmod("draw", F.lit(n_shards)).cast("int")
        round_col = F.when(
            shard_col > 0, F.length(F.conv(shard_col.cast("string"), 10, _GROWTH))
        ).otherwise(0)
        encoded = texts.mapInArrow(
            encode_batches, "draw bigint, ids binary"
        ).withColumns({"shard": shard_col, "round": round_col})
        encoded = materialize_to_parquet(encoded, "tokens", partition_by="round")
        network = WindowNetwork.untrained(shape, vocabulary.counts)
        broadcast_paths = sc.broadcast(network.paths)
        round_index = start_shard = 0
        while start_shard < n_shards:
            end_shard = min(_GROWTH**round_index, n_shards)
            shards = encoded.filter(F.col("round") == round_index).withColumn(
                "shard", F.col("shard") - start_shard
            )
            _run_parameter_mixing_round(
                network, broadcast_paths, shards, end_shard - start_shard, learning_rate
            )
            round_index = round_index + 1
            start_shard = end_shard
        broadcast_vocabulary.destroy()
        broadcast_paths.destroy()
        return cls(vocabulary, network)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the full text's `n_tokens`, total `log_likelihood` (natural log) and per-token pseudo-`perplexity`.

        Null text or text without tokens yields 0 tokens, a log-likelihood of 0 and a null perplexity.
        """
        model_store = SharedItemStore(spark, [self])
        get_model = cache_per_worker(spark, lambda: next(iter(model_store)))

        @F.arrow_udf(SCORE_TYPE)
        def pseudo_likelihood(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ready_worker()
            return map(get_model()._score, iter_text_chunks(batches))

        return pseudo_likelihood(sanitize_text(text))

    def _score(self, texts: pa.Array) -> pa.StructArray:
        tokens, ids, offsets = self.vocabulary.encode(texts)
        token_counts = np.diff(tokens.bounds)
        log_likelihoods = segment_sums(
            self.network.log_probabilities(ids, offsets), offsets
        )
        # Clamp the exponent, since a single very long word could overflow float64.
        perplexity = np.exp(
            np.minimum(-log_likelihoods / np.maximum(token_counts, 1), 700)
        )
        columns = [
            pa.array(token_counts),
            pa.array(log_likelihoods),
            pa.array(perplexity, mask=token_counts == 0),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "log_likelihood", "perplexity"]
        )


def _run_parameter_mixing_round(
    network: WindowNetwork,
    broadcast_paths: Broadcast,
    shards: DataFrame,
    n_shards: int,
    learning_rate: float,
) -> None:
    """Train each shard independently and add the token-weighted mean of the deltas to `network` in place.

    Only the parameter columns that a shard uses are trained. Deltas are transferred in half
    precision, while weights and accumulators stay in single precision.
    """
    shape = network.shape
    n_columns = network.parameters.shape[1]
    block_splits = np.arange(_BLOCK, n_columns, _BLOCK)
    initial_blocks = SharedItemStore(
        shards.sparkSession, np.split(network.parameters.T, block_splits)
    )

    def train_shard(
        shard: pa.Table, delta_sum: np.ndarray, weight_buffer: np.ndarray
    ) -> int:
        ids, offsets = from_binary_array(shard["ids"], np.int32)
        local_paths, columns, ids = broadcast_paths.value.narrowed(shape, ids)
        local_splits = np.searchsorted(columns, block_splits)
        weights = weight_buffer[: len(columns)]
        block_indices = np.split(columns % _BLOCK, local_splits)
        local_blocks = np.split(weights, local_splits)
        for block, indices, values in zip(
            initial_blocks, block_indices, local_blocks, strict=True
        ):
            block.take(indices, axis=0, out=values, mode="clip")
        WindowNetwork(shape, weights.T, local_paths).train(ids, offsets, learning_rate)
        for block, indices, values, block_sum in zip(
            initial_blocks,
            block_indices,
            local_blocks,
            np.split(delta_sum, block_splits),
            strict=True,
        ):
            values -= block.take(indices, axis=0)
            values *= len(ids)
            add_to_rows(block_sum, indices, values)
        return len(ids)

    def serialize_mean_delta(
        bundle_id: int, block_id: int, n_tokens: int, delta_sum: np.ndarray
    ) -> pa.RecordBatch:
        columns = np.flatnonzero(delta_sum.any(axis=1)).astype(np.uint16)
        delta = (delta_sum.take(columns, axis=0) / max(n_tokens, 1)).astype(_SENT_AS)
        payload = {
            "n_tokens": [n_tokens],
            "columns": [columns.tobytes()],
            "change": [delta.tobytes()],
        }
        return pa.record_batch(
            {
                "bundle": [bundle_id],
                "block": pa.array([block_id], pa.int32()),
                **payload,
            }
        )

    def apply_delta(block: np.ndarray, row: Row | dict, weight: int) -> None:
        columns = np.frombuffer(row["columns"], np.uint16)
        delta = np.frombuffer(row["change"], _SENT_AS)
        add_to_rows(block, columns, np.float32(weight) * delta.reshape(-1, shape.width))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready_worker()
        # Reuse one weight buffer across shards. Pages that are never written use no physical memory.
        weight_buffer = aligned_empty((n_columns, shape.width))
        for bundle_id, bundle_shards in groupby(
            _iter_shards(batches), lambda shard: shard["bundle"][0].as_py()
        ):
            delta_sum = np.zeros((n_columns, shape.width), np.float32)
            n_tokens = sum(
                train_shard(shard, delta_sum, weight_buffer) for shard in bundle_shards
            )
            for block_id, block in enumerate(np.split(delta_sum, block_splits)):
                yield serialize_mean_delta(bundle_id, block_id, n_tokens, block)

    def average_deltas(key: tuple, deltas: pa.Table) -> pa.Table:
        delta_sum = np.zeros((_BLOCK, shape.width), np.float32)
        for row in deltas.sort_by("bundle").to_pylist():
            apply_delta(delta_sum, row, row["n_tokens"])
        return pa.table(
            serialize_mean_delta(
                key[1].as_py(),
                key[0].as_py(),
                pc.sum(deltas["n_tokens"]).as_py(),
                delta_sum,
            )
        )

    n_bundles = num_partitions_for(n_shards, min(math.isqrt(n_shards), _BUNDLE))
    bundles = repartition_round_robin(
        shards.withColumn("bundle", F.col("shard") % n_bundles), "bundle", n_bundles
    )
    mean_deltas = bundles.sortWithinPartitions("bundle", "shard", "draw").mapInArrow(
        train_partition, _CHANGE_SCHEMA
    )
    while n_bundles > _FAN_IN:
        n_bundles = num_partitions_for(n_bundles, _FAN_IN)
        by_parent = mean_deltas.withColumn(
            "parent", F.col("bundle") % n_bundles
        ).groupBy("block", "parent")
        mean_deltas = by_parent.applyInArrow(average_deltas, _CHANGE_SCHEMA)
    # Use one partition per block so the driver fetches only one or two blocks at a time.
    by_block = mean_deltas.withColumn("parent", F.lit(0)).repartitionById(
        len(block_splits) + 1, "block"
    )
    mean_deltas = by_block.groupBy("block", "parent").applyInArrow(
        average_deltas, _CHANGE_SCHEMA
    )
    for row in mean_deltas.toLocalIterator(prefetchPartitions=True):
        apply_delta(network.parameters.T[row.block * _BLOCK :], row, 1)
    # Remove the shuffle files now; Spark would otherwise keep them until a later garbage collection.
    mean_deltas.rdd.cleanShuffleDependencies(blocking=True)
    initial_blocks.discard()


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard. Each shard's rows must be contiguous in `batches`."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist(),
                len(batch),
            ]
        )
    )
    return (
        pa.Table.from_batches(shard_runs)
        for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py())
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _TOKEN_CLASSES)


def _to_words(token_bytes: pa.Array) -> Words:
    """Wrap each element of `token_bytes` as a single word, without splitting on whitespace."""
    data, offsets = from_binary_array(token_bytes)
    return Words(data, offsets, offsets[:-1], offsets[1:], np.arange(len(offsets)))


def _split_into_pieces(
    token_bytes: pa.Array, size: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return pieces of up to `size` bytes and per-token offsets. Splitting from the end keeps suffixes consistent."""
    data, offsets = from_binary_array(token_bytes)
    ends = offsets[1:] - (data[offsets[1:] - 1] == ord(_GOES_ON))
    n_splits = (ends - offsets[:-1] - 1) // size
    split_points = np.repeat(ends, n_splits) + size * concat_ranges(-n_splits, n_splits)
    piece_offsets = np.sort(
        np.concatenate(
            [
                offsets + lengths_to_offsets(n_splits),
                split_points + np.arange(len(split_points)) + 1,
            ]
        )
    )
    return to_binary_array(
        np.insert(data, split_points, ord(_GOES_ON)), piece_offsets
    ), lengths_to_offsets(n_splits + 1)

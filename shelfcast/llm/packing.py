"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths when no token attends across a document boundary. Pieces are placed
longest first. Of the sequences that can take a piece under all three constraints, the one that
it fits most tightly gets it.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from shelfcast.llm.tasks import (
    repartition_round_robin,
    columns_except,
    num_partitions_for,
    cache_per_worker,
)
from shelfcast.llm.text import ASCII_WHITESPACE, Words, iter_text_chunks, sanitize_text
from shelfcast.llm.word_cache import WordCache
from shelfcast.operators.ranking import with_row_number
from shelfcast.session import materialize_to_parquet

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """What one sequence may hold, and how a tight fit is told from a loose one.

    `attention` defaults to the cost of one piece that fills the sequence. `weights` go with
    tokens, documents and attention, each taken as a share of its capacity. The rule `norm` picks
    the sequence with the least weighted squared norm of what would be left; `dot` the one with
    the least weighted dot product of what is left and what the piece needs.
    """

    tokens: int = 2048
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if (
            self.limits().min() < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                "Capacities must be positive, weights not negative, and the rule norm or dot."
            )

    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def demand(self, length: int) -> np.ndarray:
        """What a piece takes. One that exceeds a capacity by itself takes all of it, and so stays alone."""
        return np.minimum([length, 1, length * length], self.limits())

    def slack(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """How loosely a piece fits each sequence; `residuals` has one column per sequence."""
        scale = (self.weights / self.limits().astype(float) ** 2)[:, None]
        terms = (
            (residuals - demand[:, None]) ** 2.0
            if self.rule == "norm"
            else 1.0 * residuals * demand[:, None]
        )
        return (scale * terms).sum(axis=0)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Each document's ids followed by `end_id`, cut into pieces only where there are over `max_tokens`.

    Returns `PIECE_SCHEMA`: `start` counts the document's ids before the piece, and `ids` holds
    little-endian 32-bit integers. A null or empty text is the end id alone. Every row counts as
    a document, whether its doc_id is null or repeated. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = cache_per_worker(docs.sparkSession, lambda: _TextEncoder(definition))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 2**22):
            ids, bounds = encoder().encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            n_pieces = -(-sizes // max_tokens)
            doc = np.repeat(np.arange(len(sizes)), n_pieces)
            piece = concat_ranges(np.zeros_like(sizes), n_pieces)
            lengths = np.minimum(sizes[doc] - piece * max_tokens, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc),
                    "piece": piece.astype(np.int32),
                    "start": piece * max_tokens,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.astype("<u4"), lengths_to_offsets(lengths)
                    ),
                }
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 20_000,
) -> DataFrame:
    """`pieces` (doc_id, piece, length, and any others) with the `sequence_id` and `offset` of each.

    Pieces are dealt in order of length over shards of at most `shard_pieces`, so that all shards
    have the same mix of lengths, and each shard is packed in one task. Only lengths go there;
    the other columns are joined back. A null length counts as 0, repeated rows are each placed,
    and columns named like the two new ones are replaced. Equal input gives equal sequences.
    """
    payload = F.struct(*columns_except(pieces, "sequence_id", "offset")).alias(
        "payload"
    )
    rows = materialize_to_parquet(
        pieces.select(payload, F.monotonically_increasing_id().alias("row")), "pieces"
    )
    n_shards = num_partitions_for(rows.count(), shard_pieces)
    sizes = rows.selectExpr(
        "row",
        "payload.doc_id",
        "payload.piece",
        "greatest(payload.length, 0) as length",
    )
    ranked = with_row_number(sizes, ["length", "doc_id", "piece", "row"], "rank")
    dealt = ranked.select(
        "row", "rank", "length", (F.col("rank") % n_shards).cast("int").alias("shard")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("rank", "descending")])
        sequences, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shards = repartition_round_robin(dealt, "shard", n_shards).groupBy("shard")
    places = shards.applyInArrow(
        pack_shard, "row bigint, sequence_id bigint, offset bigint"
    )
    return rows.join(places, "row").select("payload.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence of packed `token_pieces`: its ids, and the document and length of each piece in it."""
    in_order = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    joined = F.aggregate(
        "pieces.ids", F.lit(b""), lambda so_far, ids: F.concat(so_far, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(in_order.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            joined,
        )
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each of `lengths`, which must not increase. Ties go to the older sequence.

    The tightest sequence only gets tighter by taking a piece, so it also wins the next piece of
    that length while it has room. All pieces of one length can therefore be placed in one step.
    """
    limits = capacity.limits()
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    filled = np.zeros(len(lengths), np.int64)
    n_open = 0
    chosen = [filled[:0]]
    offsets = [filled[:0]]
    distinct, counts = np.unique(lengths, return_counts=True)
    for length, count in zip(
        distinct[::-1].tolist(), counts[::-1].tolist(), strict=True
    ):
        demand = capacity.demand(length)
        feasible = np.flatnonzero(
            (residuals[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        tightest = feasible[
            np.argsort(capacity.slack(residuals[:, feasible], demand), kind="stable")
        ]
        queue = np.concatenate([tightest, n_open + np.arange(count)])[:count]
        room = (residuals[:, queue][demand > 0] // demand[demand > 0, None]).min(axis=0)
        taken = np.diff(np.minimum(lengths_to_offsets(room), count))

        chosen.append(np.repeat(queue, taken))
        offsets.append(
            filled[chosen[-1]] + length * concat_ranges(np.zeros_like(queue), taken)
        )
        residuals[:, queue] -= demand[:, None] * taken
        filled[queue] += length * taken
        n_open = max(n_open, chosen[-1].max() + 1)
    return np.concatenate(chosen), np.concatenate(offsets)


class _TextEncoder:
    """A `tokenizers` tokenizer, run word by word through a cache if it drops blanks, else on whole texts."""

    def __init__(self, definition: str):
        # A task has one core; the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        first, second, *spaced = self._ids(
            ["a", "b", *(f"a{chr(blank)}b{chr(blank)}" for blank in ASCII_WHITESPACE)]
        )
        self._cache = (
            WordCache(self._ids)
            if all(ids == first + second for ids in spaced)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache is None:
            encoded = pa.array(self._ids(texts.to_pylist()), pa.large_list(pa.int32()))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = Words.of(texts)
        ids, by_word = self._cache.encode(words.spellings())
        return ids, by_word[words.bounds]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

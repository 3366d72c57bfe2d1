"""Vectorized word splitting and fingerprinting over the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    GOLDEN,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    from_binary_array,
)

ASCII_WHITESPACE = b" \t\n\v\f\r"
# Maps each byte to a character class. A word is a maximal run of bytes of the same nonzero class.
_NON_WHITESPACE_TABLE = bytes(byte not in ASCII_WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_chunks[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], chunk_bytes: int = 2**19
) -> Iterator[T]:
    """Yield texts, or rows with a `text` column, in chunks of about `chunk_bytes`, never splitting a text.

    A chunk's intermediate arrays are many times its size, so chunking is what bounds task memory.
    Unused Arrow pool memory is released after each batch because workers are reused across tasks.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        offsets = lengths_to_offsets(
            pc.binary_length(texts).fill_null(0).to_numpy() + 16
        )[:-1]
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(offsets // chunk_bytes)).tolist(),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts: word i is `data[starts[i]:ends[i]]`, and `bounds` groups words by text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        class_table: bytes = _NON_WHITESPACE_TABLE,
    ) -> "Words":
        """Split `texts` into words, by default on the six ASCII whitespace characters."""
        data, text_bounds = from_binary_array(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        in_word = byte_classes != 0
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        offsets = np.concatenate(
            [np.column_stack([self.starts, self.ends]).ravel(), [len(self.data)]]
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes


def window_fingerprints(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `length` values, built from two half-length window hashes."""
    if seed:
        hashes = mix64(hashes + np.uint64(seed))
    for step in doubling_steps(1, length):
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
    return hashes


def doubling_steps(length: int, target: int) -> Iterator[int]:
    """Yield the increments that double `length` up to `target`. The last may be smaller, so its two halves overlap."""
    while length < target:
        yield (step := min(length, target - length))
        length += step

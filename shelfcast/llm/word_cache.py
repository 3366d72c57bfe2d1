"""Cache tokenizer output so that it runs once per distinct word instead of once per occurrence."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array

_WORDS_PER_CALL = 4096


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


class WordCache:
    """A per-worker cache of token ids by word, limited by `max_bytes`. Caching does not affect results.

    When the cache is full, the newest half is evicted, because frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], list[list[int]]],
        max_bytes: int = 48 * 2**20,
    ):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._words = self._ids = pa.chunked_array([], pa.binary())

    def encode(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the offsets of each word."""
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hit_mask = dict_indices >= 0
        miss_mask = np.ones(len(dict_encoded.dictionary), bool)
        miss_mask[dict_indices[hit_mask]] = False
        new_words = dict_encoded.dictionary.filter(miss_mask)
        new_ids = self._encode_each(new_words)

        ids = pa.concat_arrays([*self._ids.filter(hit_mask).chunks, new_ids])
        order = np.argsort(
            np.concatenate([dict_indices[hit_mask], np.flatnonzero(miss_mask)])
        )
        self._remember(new_words, new_ids)
        return from_binary_array(ids.take(order).take(dict_encoded.indices), np.int32)

    def _encode_each(self, words: pa.BinaryArray) -> pa.BinaryArray:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids = self._encode(
                words.slice(start, _WORDS_PER_CALL).view(pa.string()).to_pylist()
            )
            chunks.append(
                to_binary_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(chunks)

    def _remember(self, words: pa.BinaryArray, ids: pa.BinaryArray) -> None:
        n_retained_chunks = self._words.num_chunks
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            n_retained_chunks //= 2
        if len(words):
            self._words = pa.chunked_array(
                [*self._words.chunks[:n_retained_chunks], words]
            )
            self._ids = pa.chunked_array([*self._ids.chunks[:n_retained_chunks], ids])

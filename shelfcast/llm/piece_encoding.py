"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalized here, by longest-prefix matching against the model's compiled character map, to
track the source offset of every normalized byte. The `sentencepiece` library then only performs
segmentation, and each piece's position in the normalized text is mapped back through that alignment.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    from_binary_array,
)
from shelfcast.llm.piece_normalizer import SPACE_MARK, Aligned, PieceModel, find_all
from shelfcast.llm.tasks import cache_per_worker
from shelfcast.llm.text import iter_text_chunks, sanitize_text
from shelfcast.llm.word_cache import WordCache

_ENCODING_FIELDS = "ids: array<int>, starts: array<int>, ends: array<int>"


class PieceCodec:
    """Column functions for a SentencePiece model. Rows are processed independently, so no shuffle is needed."""

    def __init__(self, spark: SparkSession, model_path: str):
        model_proto = Path(model_path).read_bytes()
        self._coder = cache_per_worker(spark, lambda: _BatchCodec(model_proto))

    def encode(
        self, text: Column | str, add_end: bool = True, with_decoded: bool = False
    ) -> Column:
        """Encode `text` to the same token ids as `sentencepiece`, with a UTF-8 byte span for each token.

        Each span extends to the start of the next, or to the end of the text, so it includes any
        following bytes removed by normalization. When one character produces several pieces, the
        last one spans the character and the others have empty spans, as does the EOS token. Null
        is treated as an empty string. `with_decoded` adds a `decoded` text field, avoiding the
        second Python worker that a separate `decode` call would need.
        """
        get_codec = self._coder

        @F.arrow_udf(f"struct<{_ENCODING_FIELDS}{', decoded: string' * with_decoded}>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches, 2**21):
                yield get_codec().encode(texts, add_end, with_decoded)

        return encode_pieces(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids with `sentencepiece`. A null array decodes to an empty string."""
        get_codec = self._coder

        @F.arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(get_codec().decode, batches)

        return decode_pieces(ids)


class _BatchCodec:
    def __init__(self, model_proto: bytes):
        self._model = PieceModel(model_proto)
        self._decoder = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=self._model.without_normalizer
        )
        pieces = [
            piece.encode()
            for piece in segmenter.id_to_piece(list(range(segmenter.vocab_size())))
        ]
        self._piece_bytes = np.array(
            [
                1 if segmenter.is_byte(i) else len(piece)
                for i, piece in enumerate(pieces)
            ]
        )
        # BPE merges cannot cross word boundaries unless some piece has a space marker after another character.
        self._by_word = self._model.is_bpe and not any(
            "▁" in piece.decode().lstrip("▁") for piece in pieces
        )
        self._by_word &= not segmenter.is_unknown(segmenter.piece_to_id("▁"))
        self._cache = WordCache(lambda words: segmenter.encode(words, num_threads=1))

    def encode(
        self, texts: pa.Array, add_end: bool, with_decoded: bool
    ) -> pa.StructArray:
        data, text_bounds = from_binary_array(texts)
        normalized = self._model.normalize(data, text_bounds)
        split_points = self._cuts(normalized)
        ids, token_offsets = self._cache.encode(
            to_binary_array(normalized.data, split_points)
        )
        bounds = token_offsets[np.searchsorted(split_points, normalized.bounds)]

        text_lengths = np.diff(text_bounds)
        token_counts = np.diff(bounds)
        starts = _align_to_char_starts(
            data,
            normalized.source[
                lengths_to_offsets(self._sizes_of(ids, bounds, normalized))[:-1]
            ],
        )
        starts -= np.repeat(text_bounds[:-1].astype(np.int32), token_counts)
        ends = np.roll(starts, -1)
        ends[bounds[1:][token_counts > 0] - 1] = text_lengths[token_counts > 0]
        if add_end:
            ids = np.insert(ids, bounds[1:], self._decoder.eos_id())
            starts = np.insert(starts, bounds[1:], text_lengths)
            ends = np.insert(ends, bounds[1:], text_lengths)
            bounds = lengths_to_offsets(token_counts + 1)
        fields = {
            "ids": to_list_array(ids, bounds),
            "starts": to_list_array(starts, bounds),
            "ends": to_list_array(ends, bounds),
        }
        if with_decoded:
            fields["decoded"] = self.decode(fields["ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.flatten().to_numpy()
        bounds = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = (
            self._decoder.decode(values[start:end]) if end > start else ""
            for start, end in pairwise(bounds)
        )
        return pa.array(texts, pa.string())

    def _cuts(self, text: Aligned) -> np.ndarray:
        """Return the boundaries of spans that can be segmented independently: words if possible, else whole texts."""
        is_boundary = np.zeros(len(text.data) + 1, bool)
        if self._by_word:
            marker_offsets = find_all(text.data, SPACE_MARK)
            is_boundary[marker_offsets] = True
            is_boundary[marker_offsets + len(SPACE_MARK)] = False
        is_boundary[text.bounds] = True
        return np.flatnonzero(is_boundary)

    def _sizes_of(
        self, ids: np.ndarray, bounds: np.ndarray, text: Aligned
    ) -> np.ndarray:
        """Return each token's length in normalized bytes.

        Rows with unknown tokens are segmented again, since their lengths cannot be derived from the id.
        """
        sizes = self._piece_bytes[ids]
        unknown_idx = np.flatnonzero(ids == self._segmenter.unk_id())
        for row in np.unique(np.searchsorted(bounds, unknown_idx, "right") - 1):
            normalized = (
                text.data[text.bounds[row] : text.bounds[row + 1]].tobytes().decode()
            )
            pieces = self._segmenter.encode(normalized, out_type=str)
            sizes[bounds[row] : bounds[row + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        return sizes


def _align_to_char_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Move offsets that fall inside a UTF-8 character back to its first byte. Modifies `offsets` in place."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    misaligned = np.flatnonzero(is_continuation[offsets])
    while len(misaligned):
        offsets[misaligned] -= 1
        misaligned = misaligned[is_continuation[offsets[misaligned]]]
    return offsets

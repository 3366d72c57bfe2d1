"""SentencePiece text normalization that tracks the source offset of each output byte."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# SentencePiece's space marker, U+2581.
SPACE_MARK = "▁".encode()
_SPACE = ord(" ")
# Protobuf field numbers in the model file, for the model, its trainer spec and its normalizer spec.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_SPACE, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5
_PIECE, _PIECE_TEXT, _PIECE_TYPE = 1, 1, 3
_BPE, _USER_DEFINED = 2, 4


@dataclass(frozen=True)
class Aligned:
    """Concatenated text bytes and their boundaries. `source` maps each byte to its offset in the original buffer."""

    data: np.ndarray
    bounds: np.ndarray
    source: np.ndarray

    def repeat(self, repeats: np.ndarray) -> "Aligned":
        """Repeat each byte by its count in `repeats`. A count of 0 drops the byte."""
        return Aligned(
            np.repeat(self.data, repeats),
            lengths_to_offsets(repeats)[self.bounds],
            np.repeat(self.source, repeats),
        )


class PieceModel:
    """Normalization settings parsed from a SentencePiece model file."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = (dict(_fields(value)) for number, value in fields if number == _PIECE)
        symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self._character_map = (
            CharacterMap(normalizer_spec[_CHARACTER_MAP], symbols)
            if normalizer_spec.get(_CHARACTER_MAP)
            else None
        )
        self._space_as_suffix = trainer_spec.get(_SPACE_AS_SUFFIX, False)
        self._dummy_space, self._squeeze_spaces, self._mark_spaces = (
            normalizer_spec.get(number, True)
            for number in (_DUMMY_SPACE, _SQUEEZE_SPACES, _MARK_SPACES)
        )
        # Protobuf keeps the last value of a field, so these overrides give a model that leaves normalized text unchanged.
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
        )
        self.without_normalizer = (
            model_proto + bytes([_NORMALIZER_SPEC << 3 | 2, len(overrides)]) + overrides
        )

    def normalize(self, data: np.ndarray, bounds: np.ndarray) -> Aligned:
        """Normalize the texts into the form the model's segmenter expects."""
        text = Aligned(data, bounds, np.arange(len(data), dtype=np.int32))
        is_space = data == _SPACE
        if self._character_map:
            text, is_space = self._character_map.rewrite(text)
        starts, ends = bounds[:-1], bounds[1:]
        if self._squeeze_spaces:
            non_space_offsets = np.flatnonzero(np.append(~is_space, True))
            text = _collapse_repeated_spaces(text)
            starts = non_space_offsets[np.searchsorted(non_space_offsets, starts)]
        is_non_empty = starts < ends
        if self._dummy_space and not self._space_as_suffix:
            text = _insert_spaces(text, is_non_empty, text.bounds[:-1], starts)
        if self._squeeze_spaces:
            text, ends = _strip_trailing_spaces(text, ends, self._mark_spaces)
        if self._dummy_space and self._space_as_suffix:
            text = _insert_spaces(text, is_non_empty, text.bounds[1:], ends)
        return _escape_spaces(text) if self._mark_spaces else text


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie over UTF-8 bytes, followed by the replacements.

    Trie traversal is vectorized over all start positions and advances one byte per step. `symbols`
    are the model's user-defined pieces, which are never rewritten.
    """

    def __init__(self, charsmap: bytes, symbols: list[bytes]):
        (trie_bytes,) = struct.unpack_from("<I", charsmap)
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._ends_key = (units >> 8 & 1).astype(bool)
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._symbols = sorted(symbols, key=len)

    def rewrite(self, text: Aligned) -> tuple[Aligned, np.ndarray]:
        """Replace the longest matching key at each position, from left to right.

        Returns the rewritten text and a mask of the input bytes that are spaces or map to a single space.
        """
        lengths, values = self._longest_keys(text)
        selected_starts, prev_end = [], 0
        match_starts = np.flatnonzero(lengths)
        for start, length in zip(
            match_starts.tolist(), lengths[match_starts].tolist(), strict=True
        ):
            if start >= prev_end:
                selected_starts.append(start)
                prev_end = start + length
        starts = np.array(selected_starts, np.int64)
        starts = starts[values[starts] >= 0]
        new_lengths = (
            self._terminators[np.searchsorted(self._terminators, values[starts])]
            - values[starts]
        )

        repeats = np.ones(len(text.data), np.int64)
        repeats[concat_ranges(starts, lengths[starts])] = 0
        repeats[starts] = new_lengths
        result = text.repeat(repeats)
        replacement = self._replacements[concat_ranges(values[starts], new_lengths)]
        result.data[concat_ranges(lengths_to_offsets(repeats)[starts], new_lengths)] = (
            replacement
        )
        is_space = text.data == _SPACE
        space_starts = starts[
            (new_lengths == 1) & (self._replacements[values[starts]] == _SPACE)
        ]
        is_space[concat_ranges(space_starts, lengths[space_starts])] = True
        return result, is_space

    def _longest_keys(self, text: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest match at each position.

        The length is 0 where nothing matches, and the offset is -1 for a user-defined symbol.
        """
        lengths, values = np.zeros((2, len(text.data)), np.int64)
        bytes_left = text.bounds[1:][offsets_to_segment_ids(text.bounds)] - np.arange(
            len(text.data)
        )
        starts = np.flatnonzero(text.data & 0xC0 != 0x80)
        nodes, depth = np.zeros_like(starts), 0
        while len(starts):
            byte = text.data[starts + depth]
            nodes = self._children[nodes] ^ byte
            depth = depth + 1
            is_prefix = (self._label.take(nodes, mode="clip") == byte) & (byte != 0)
            starts = starts[is_prefix]
            nodes = nodes[is_prefix]
            is_terminal = self._ends_key[nodes]
            lengths[starts[is_terminal]], values[starts[is_terminal]] = (
                depth,
                self._value[self._children[nodes[is_terminal]]],
            )
            starts, nodes = (
                starts[bytes_left[starts] > depth],
                nodes[bytes_left[starts] > depth],
            )
        for symbol in self._symbols:
            starts = find_all(text.data, symbol)
            starts = starts[bytes_left[starts] >= len(symbol)]
            lengths[starts], values[starts] = len(symbol), -1
        return lengths, values


def find_all(data: np.ndarray, pattern: bytes) -> np.ndarray:
    """Return the start offset of every occurrence of `pattern` in `data`."""
    matches = np.flatnonzero(data[: max(len(data) - len(pattern) + 1, 0)] == pattern[0])
    for i, byte in enumerate(pattern[1:], 1):
        matches = matches[data[matches + i] == byte]
    return matches


def _collapse_repeated_spaces(text: Aligned) -> Aligned:
    is_space = text.data == _SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[text.bounds] = True
    return text.repeat(1 - (is_space & follows_space[:-1]))


def _strip_trailing_spaces(
    text: Aligned, ends: np.ndarray, strip_markers: bool
) -> tuple[Aligned, np.ndarray]:
    """Return the texts without trailing spaces, and their updated end offsets in the source."""
    is_non_space = text.data != _SPACE
    if strip_markers:
        is_non_space[
            find_all(text.data, SPACE_MARK)[:, None] + np.arange(len(SPACE_MARK))
        ] = False
    non_space_cumsum = lengths_to_offsets(is_non_space)
    stripped = text.repeat(
        1
        * (
            non_space_cumsum[:-1]
            < non_space_cumsum[text.bounds[1:]][offsets_to_segment_ids(text.bounds)]
        )
    )
    stripped_ends = text.bounds[:-1] + np.diff(stripped.bounds)
    return stripped, np.where(
        stripped_ends < text.bounds[1:], np.append(text.source, 0)[stripped_ends], ends
    )


def _insert_spaces(
    text: Aligned, mask: np.ndarray, positions: np.ndarray, source_offsets: np.ndarray
) -> Aligned:
    return Aligned(
        np.insert(text.data, positions[mask], _SPACE),
        text.bounds + lengths_to_offsets(mask),
        np.insert(text.source, positions[mask], source_offsets[mask]),
    )


def _escape_spaces(text: Aligned) -> Aligned:
    is_space = text.data == _SPACE
    extra_bytes = len(SPACE_MARK) - 1
    return Aligned(
        np.frombuffer(text.data.tobytes().replace(b" ", SPACE_MARK), np.uint8),
        text.bounds
        + extra_bytes * np.searchsorted(np.flatnonzero(is_space), text.bounds),
        np.repeat(text.source, 1 + extra_bytes * is_space.view(np.uint8)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield number, message[position - size : position]

"""Decoders that remove one layer of encoding from a text and map each character back to its source span.

Bytes are represented as code points 0 to 255 (Latin-1), so that binary layers can be searched like text.
"""

import base64
import bisect
import bz2
import contextlib
import functools
import html
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote_plus

import zstandard

# Decompressor factories keyed by magic bytes: gzip, zlib at its four levels, bzip2, xz and Zstandard.
_DECOMPRESSORS = {
    "\x1f\x8b\x08": lambda: zlib.decompressobj(31),
    **{f"x{level}": zlib.decompressobj for level in "\x01\x5e\x9c\xda"},
    "BZh": bz2.BZ2Decompressor,
    "\xfd7zXZ": lzma.LZMADecompressor,
    "(\xb5/\xfd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Decompress in small chunks to cap the output of a single step at tens of megabytes.
_CHUNK_BYTES = 64
_BYTE_CHUNK_PATTERN = re.compile(rf"[\x00-\xff]{{1,{_CHUNK_BYTES}}}")
_LINE_BREAK_PATTERN = re.compile("[\r\n]")
# Match the rest of a word and up to four more on the same line, since spaces may separate
# a secret's key, assignment operator and value.
_CONTEXT_PATTERN = re.compile(r"([^ \n]*)(?: +[^ \n]*){0,4}")
_FULL_WIDTH_OFFSET = ord("！") - ord("!")
# The soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"


@dataclass(frozen=True)
class Unwrapped:
    """Decoded text with a source map. `source(i)` returns the half-open span of character i in the encoded text."""

    text: str
    source: Callable[[int], tuple[int, int]]


@dataclass(frozen=True)
class Decoder:
    """A named decoder. `unwrap(pattern, text, limit)` decodes matches of `pattern` and may stop after `limit` characters."""

    name: str
    pattern: re.Pattern
    unwrap: Callable[[re.Pattern, str, int], Iterator[Unwrapped]]


def _make_escape_decoder(
    unescape: Callable[[str], str],
) -> Callable[[re.Pattern, str, int], Iterator[Unwrapped]]:
    """Build a decoder for escapes and their surrounding words, because a secret may be only partially escaped."""

    def decode(pattern: re.Pattern, text: str, limit: int) -> Iterator[Unwrapped]:
        for start, end in _find_context_spans(pattern, text):
            yield _substitute_escapes(pattern, unescape, text[start:end], start)

    return decode


def _find_context_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each escape with its context on both sides, merging adjacent or overlapping spans."""
    start = end = position = 0
    while match := pattern.search(text, position):
        context_start = (
            match.start()
            - _CONTEXT_PATTERN.match(text[end : match.start()][::-1]).end()
        )
        if context_start > end:
            if end:
                yield start, end
            start = context_start
        trailing_context = _CONTEXT_PATTERN.match(text, match.end())
        position = trailing_context.end(1)
        end = trailing_context.end()
    if end:
        yield start, end


def _substitute_escapes(
    pattern: re.Pattern, unescape: Callable[[str], str], line: str, offset: int
) -> Unwrapped:
    @functools.cache
    def get_segment_starts() -> tuple[list[int], list[int]]:
        """Return the start offsets of the alternating literal and escape segments in the decoded text and in `line`."""
        decoded_starts, encoded_starts = [0], [0]
        for escape in pattern.finditer(line):
            start = decoded_starts[-1] + escape.start() - encoded_starts[-1]
            decoded_starts += [start, start + len(unescape(escape[0]))]
            encoded_starts += escape.span()
        return decoded_starts, encoded_starts

    def get_source_span(index: int) -> tuple[int, int]:
        decoded_starts, encoded_starts = get_segment_starts()
        segment = bisect.bisect_right(decoded_starts, index) - 1
        if segment % 2:
            return (
                offset + encoded_starts[segment],
                offset + encoded_starts[segment + 1],
            )
        start = offset + encoded_starts[segment] + index - decoded_starts[segment]
        return start, start + 1

    return Unwrapped(
        pattern.sub(lambda escape: unescape(escape[0]), line), get_source_span
    )


def _decode_numeric_escape(escape: str) -> str:
    code_point = int(escape.strip("%\\uUx{}"), 16)
    return chr(code_point) if code_point < 0x110000 else "\ufffd"


def _decode_url_escape(escape: str) -> str:
    return unquote_plus(escape, "latin-1")


def _decode_backslash_escape(escape: str) -> str:
    return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])


def _normalize_unicode_char(escape: str) -> str:
    if escape[0] == "\\":
        return _decode_numeric_escape(escape)
    if escape[0] == "&":
        return html.unescape(escape)
    character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
    return (
        ""
        if character in _INVISIBLE_CHARS
        else chr(ord(character) - _FULL_WIDTH_OFFSET)
    )


def _decode_wide_chars(
    pattern: re.Pattern, text: str, limit: int
) -> Iterator[Unwrapped]:
    for run in pattern.finditer(text):
        yield Unwrapped(run[0][::2], functools.partial(_wide_char_source_span, run))


def _wide_char_source_span(run: re.Match, index: int) -> tuple[int, int]:
    return run.start() + 2 * index, min(run.start() + 2 * index + 2, run.end())


def _decode_base64(pattern: re.Pattern, text: str, limit: int) -> Iterator[Unwrapped]:
    """Decode each match at all four alignments, since a payload may follow other base64 characters, as in a URL path."""
    for run in pattern.finditer(text):
        digits = _LINE_BREAK_PATTERN.sub("", run[0])
        digits_before_breaks = [
            line_break.start() - i
            for i, line_break in enumerate(_LINE_BREAK_PATTERN.finditer(run[0]))
        ]
        for phase in range(4):
            payload = digits[phase : len(digits) - ((len(digits) - phase) % 4 == 1)]
            content = base64.urlsafe_b64decode(payload + "==").decode("latin-1")
            yield Unwrapped(
                content,
                functools.partial(
                    _base64_source_span, run.start(), digits_before_breaks, phase
                ),
            )


def _base64_source_span(
    offset: int, digits_before_breaks: list[int], phase: int, index: int
) -> tuple[int, int]:
    first_digit = phase + index * 4 // 3
    start, last = (
        offset + digit + bisect.bisect_right(digits_before_breaks, digit)
        for digit in (first_digit, first_digit + 1)
    )
    return start, last + 1


def _decompress(pattern: re.Pattern, text: str, limit: int) -> Iterator[Unwrapped]:
    for magic in pattern.finditer(text):
        yield _decompress_stream(_DECOMPRESSORS[magic[0]](), text, magic.start(), limit)


def _unzip(pattern: re.Pattern, text: str, limit: int) -> Iterator[Unwrapped]:
    """Inflate each ZIP entry, skipping the file name and extra field, whose lengths end the local file header."""
    for header in pattern.finditer(text):
        start = header.end() + sum(
            struct.unpack("<HH", header[0][-4:].encode("latin-1"))
        )
        yield _decompress_stream(
            zlib.decompressobj(-zlib.MAX_WBITS), text, start, limit
        )


def _decompress_stream(decompressor, text: str, start: int, limit: int) -> Unwrapped:
    """Decompress the stream at `start`, returning partial output if it is truncated or corrupt.

    Every decoded character maps to the span of the whole stream.
    """
    content, end = bytearray(), start
    with contextlib.suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        while (
            not decompressor.eof
            and len(content) <= limit
            and (chunk := _BYTE_CHUNK_PATTERN.match(text, end))
        ):
            end = chunk.end()
            content += decompressor.decompress(chunk[0].encode("latin-1"))
        end -= len(decompressor.unused_data)
    return Unwrapped(content.decode("latin-1"), lambda _: (start, end))


_HEX_CHAR = "[0-9A-Fa-f]"
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_UNICODE_ESCAPES = [
    rf"\\u{_HEX_CHAR}{{4}}|\\U{_HEX_CHAR}{{8}}|\\u\{{{_HEX_CHAR}{{1,6}}\}}|\\x{_HEX_CHAR}{{2}}",
    rf"&#[0-9]{{1,7}};|&#[xX]{_HEX_CHAR}{{1,6}};|&(?:amp|quot|apos|equals|colon|lowbar|plus|sol|period);",
    f"[！-～{_INVISIBLE_CHARS}]",
    # The same characters as UTF-8 bytes, as produced by decoding a URL, base64 or compressed layer.
    r"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]",
    *(character.encode().decode("latin-1") for character in _INVISIBLE_CHARS),
]

DECODERS = (
    Decoder(
        "url",
        re.compile(f"%{_HEX_CHAR}{{2}}|%u{_HEX_CHAR}{{4}}"),
        _make_escape_decoder(_decode_numeric_escape),
    ),
    # Form encoding represents a space as a plus sign, and a string nested in a JSON string has escaped quotes.
    Decoder(
        "form",
        re.compile(rf"\+{{1,16}}%{_HEX_CHAR}{{2}}\+*|%{_HEX_CHAR}{{2}}\+\+*"),
        _make_escape_decoder(_decode_url_escape),
    ),
    Decoder(
        "quoted",
        re.compile(r"""\\["'/\\nrt]"""),
        _make_escape_decoder(_decode_backslash_escape),
    ),
    Decoder(
        "unicode",
        re.compile("|".join(_UNICODE_ESCAPES)),
        _make_escape_decoder(_normalize_unicode_char),
    ),
    Decoder("utf16", re.compile(r"(?:[\t-~]\x00){15,}[ -~]?"), _decode_wide_chars),
    # The shortest secret encodes to 22 characters. Lines of 60 or more characters may wrap, as in MIME.
    Decoder(
        "base64",
        re.compile(
            rf"(?:{_BASE64_CHAR}{{60,}}\r?\n)+{_BASE64_CHAR}*|{_BASE64_CHAR}{{22,}}"
        ),
        _decode_base64,
    ),
    Decoder(
        "compressed", re.compile("|".join(map(re.escape, _DECOMPRESSORS))), _decompress
    ),
    # Match the local file header of a deflated ZIP entry. Stored (uncompressed) entries need no decoder.
    Decoder(
        "zip", re.compile(r"PK\x03\x04[\x00-\xff]{4}\x08\x00[\x00-\xff]{20}"), _unzip
    ),
)

"""Secret scanner tests. All credentials in this file are fake."""

import base64
import bz2
import gzip
import hashlib
import io
import json
import lzma
import re
import zipfile
import zlib
from urllib.parse import quote, quote_plus, unquote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import secret_scan
from shelfcast.llm.decoders import Decoder, Unwrapped
from shelfcast.llm.queries import scan_secrets
from shelfcast.llm.secret_scan import OPAQUE, SecretScanner
from tests.helpers import assert_same_rows, write_parquet
from tests.llm import corpora

SECRET_VALUE = "Made-Up_Value.123"
ASSIGNMENT = f'password = "{SECRET_VALUE}"'
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
SCAN = SecretScanner().scan


def reference_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(), 0, "assign")
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), 1, "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (*m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return [
        (kind, start, end)
        for start, end, _, kind in sorted(spans, key=lambda span: (span[0], span[2]))
    ]


def in_base64(content):
    return base64.b64encode(
        content if isinstance(content, bytes) else content.encode()
    ).decode()


def make_zip(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, member in enumerate(members):
            archive.writestr(
                zipfile.ZipInfo(f"{index}.txt"), member, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04X}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "form": lambda text: quote_plus(f"( {text} )"),
    "json": json.dumps,
    "base64": in_base64,
    "mail": lambda text: base64.encodebytes(f"{'.' * 49} {text}".encode())
    .decode()
    .strip(),
    "utf16": lambda text: in_base64(text.encode("utf-16-le")),
    "zip": lambda text: in_base64(make_zip("nothing here", f"{text}{' ' * 99}")),
    **{
        module.__name__: lambda text, module=module: in_base64(
            module.compress(f"{text}{' ' * 99}".encode())
        )
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
}


def test_report_matches_regex_reference(spark, data_dir, tmp_path):
    texts = [
        row["text"] for row in corpora.given(data_dir, "documents")
    ] + corpora.EDGE_CASE_TEXTS
    texts += [
        f"🧪 é {ASSIGNMENT} and TOKEN:{ACCESS_KEY} ApiKey'  =  '{'0f' * 10}",
        f"token=token: {SECRET_VALUE} secret=elevenchars ſecret={SECRET_VALUE} toKen={SECRET_VALUE}",
        f"{ACCESS_KEY[:17]} {'a' * 15} {'a' * 16} {'A' * 16}",
        "word " * 400_000 + ASSIGNMENT,
    ]
    write_parquet(tmp_path / "documents.parquet", enumerate(texts), corpora.DOCS_SCHEMA)
    expected = []
    for doc_id, text in enumerate(texts):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_same_rows(scan_secrets(spark, str(tmp_path)), expected)


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = [
        f"é token: '{'0f' * 8}'",
        "password = elevenchars",
        f"token%3D{SECRET_VALUE}",
    ]
    write_parquet(tmp_path / "documents.parquet", enumerate(texts), corpora.DOCS_SCHEMA)
    expected = [(0, 1, "assign:2:26,hex:10:26"), (1, 0, ""), (2, 0, "assign:0:25")]
    assert_same_rows(
        scan_secrets(spark, str(tmp_path)).select("doc_id", "n_assign", "spans"),
        expected,
    )


@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
@settings(deadline=None, database=None, max_examples=150)
def test_detects_secret_in_nested_encodings_and_maps_span_to_source(encoder_names):
    encoded = ASSIGNMENT
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    findings = SCAN(f"é🧪 see {encoded} and so on")
    assert any(finding.kind == "assign" and finding.layers for finding in findings)
    assert all(
        7 <= finding.start < finding.end <= 7 + len(encoded) for finding in findings
    )


def test_spans_cover_exactly_the_encoded_secret():
    double_encoded = f"go ?next={quote(quote(ASSIGNMENT))}&x"
    assert [
        (double_encoded[f.start : f.end], f.layers) for f in SCAN(double_encoded)
    ] == [(SECRET_VALUE, ("url", "url"))]
    url = f"https://example.org/dl/{in_base64(f'id {ACCESS_KEY}0 ok')}"
    assert [url[f.start : f.end] for f in SCAN(url)] == [in_base64(f"{ACCESS_KEY}0")]
    mime_body = base64.encodebytes(f"{'.' * 105}{ACCESS_KEY}0 ok".encode()).decode()
    assert [mime_body[f.start : f.end].replace("\n", "") for f in SCAN(mime_body)] == [
        in_base64(f"{ACCESS_KEY}0")
    ]
    obfuscated = f"ＡＫ\u200b{ACCESS_KEY[2:]}"
    assert SCAN(f"{obfuscated} x") == [("access", 0, len(obfuscated), ("unicode",))]


@pytest.mark.parametrize("name", sorted(ENCODERS.keys() - {"utf16"}))
def test_detects_unicode_obfuscated_secret_inside_another_encoding(name):
    obfuscated = f"ｐａｓｓ\u00adword＝{SECRET_VALUE[:5]}\u200b{SECRET_VALUE[5:10]}\ufeff{SECRET_VALUE[10:]}"
    assert "assign" in {finding.kind for finding in SCAN(ENCODERS[name](obfuscated))}
    assert (
        SCAN(ENCODERS[name]("ｐｌａｉｎ wo\u00adrds, nothing\u200b more to see")) == []
    )


def test_secret_in_archive_maps_to_containing_member():
    archive = make_zip(
        corpora.random_text(0, 50),
        f"{ACCESS_KEY}{' ' * 99}",
        corpora.random_text(1, 50),
    )
    (finding,) = SCAN(archive.decode("latin-1"))
    assert (
        zlib.decompress(archive[finding.start : finding.end], -zlib.MAX_WBITS).strip()
        == ACCESS_KEY.encode()
    )


def test_nested_escapes_in_long_line_produce_no_findings():
    filler = " word " * 200_000
    assert SCAN(f"{filler}a%{'25' * 6}41 b&{'amp;' * 6}c{filler}") == []


@given(
    st.lists(st.sampled_from(["word", "a%2Cb", "&amp;", "\n", "  "]), max_size=12),
    st.integers(0, 29),
)
@settings(deadline=None, database=None, max_examples=150)
def test_detects_partially_escaped_secret_in_any_context(words, position):
    escaped = (
        ASSIGNMENT[:position]
        + ENCODERS["url"](ASSIGNMENT[position])
        + ASSIGNMENT[position + 1 :]
    )
    text = " ".join([*words, escaped, *words])
    assert SECRET_VALUE in [
        unquote(text[finding.start : finding.end]) for finding in SCAN(text)
    ]


def test_decoding_has_no_fixed_depth_limit():
    encoded = ASSIGNMENT
    for _ in range(25):
        encoded = in_base64(zlib.compress(encoded.encode()))
    assert {finding.kind for finding in SCAN(encoded)} == {"assign"}


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(pattern, text, limit):
        yield Unwrapped(text[::-1], lambda _: (0, len(text)))

    monkeypatch.setattr(
        secret_scan, "DECODERS", [Decoder("mirror", re.compile("."), decode_reversed)]
    )
    assert SCAN(ACCESS_KEY[::-1]) == [("access", 0, len(ACCESS_KEY), ("mirror",))]


def test_reports_decompression_bomb_and_scans_truncated_stream():
    bomb = in_base64(gzip.compress(bytes(50_000_000)))
    findings = SCAN(f"{ASSIGNMENT} {bomb} end")
    assert {finding.kind for finding in findings} == {"assign", OPAQUE}
    assert all(
        finding.start > len(ASSIGNMENT)
        for finding in findings
        if finding.kind == OPAQUE
    )
    truncated = gzip.compress(f"{ASSIGNMENT} {corpora.random_text(0, 300)}".encode())[
        :-200
    ]
    assert [finding.layers for finding in SCAN(in_base64(truncated))] == [
        ("base64", "compressed")
    ]


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    secrets = [
        f"a token={'0f' * 10} b {ACCESS_KEY}",
        f"{ENCODERS['url'](ACCESS_KEY)} c",
        f"ＡＫ{ACCESS_KEY[2:]}",
    ]
    docs = corpora.documents(spark, secrets + corpora.EDGE_CASE_TEXTS)
    expected = [
        "a token=[SECRET] b [SECRET]",
        "[SECRET] c",
        "[SECRET]",
        *corpora.EDGE_CASE_TEXTS,
    ]
    assert_same_rows(
        docs.select("doc_id", SecretScanner().redacted("text")), enumerate(expected)
    )

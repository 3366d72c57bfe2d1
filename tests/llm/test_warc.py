import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfcast.llm.queries import archive_pages
from shelfcast.llm.warc import read_warc, write_warc
from tests.helpers import assert_same_rows, make_df, write_parquet
from tests.llm.corpora import EDGE_CASE_TEXTS, given, random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_SIZE_LIMITS = {"shard_bytes": 60_000, "file_bytes": 8_000}


def make_pages(count=240):
    """Build skewed page rows: one third share a payload and another third share a URL."""
    urls = [
        f"https://example.org/{page_id * 37 % 101 if page_id % 3 != 1 else 'hot'}"
        for page_id in range(count)
    ]
    return [
        (page_id, url, random_text(page_id % 3 and page_id, 60))
        for page_id, url in enumerate(urls)
    ]


def archives(location):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(location, "archives").iterdir())
    }


def test_archive_report_includes_every_page(spark, data_dir, tmp_path):
    htmls = [row["html"] for row in given(data_dir, "pages")] + EDGE_CASE_TEXTS * 2
    htmls += [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "é" * 3_000_000,
        htmls[0],
    ]
    urls = [None, "", "https://example.org/a b\r\nWARC-Type: é", "https://example.org/"]
    rows = [
        (page_id, urls[page_id % 4], html, "clash", 1)
        for page_id, html in enumerate(htmls)
    ]
    write_parquet(
        tmp_path / "pages.parquet",
        rows + rows[:3],
        f"{PAGES_SCHEMA}, payload string, shard int",
    )
    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]
    duplicates = [
        (*row[:3], "revisit", last_id_by_payload[payloads[row[0]]])
        for row in expected[:3]
    ]
    assert_same_rows(archive_pages(spark, str(tmp_path)), expected + duplicates)


def test_files_are_sorted_balanced_size_limited_and_in_manifest(
    spark, location, either_size
):
    pages = make_pages()
    manifest = write_warc(
        make_df(spark, pages, PAGES_SCHEMA), location, **SMALL_SIZE_LIMITS
    )
    files = archives(location)
    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert_same_rows(manifest.drop("n_pages"), expected_manifest)
    assert max(map(len, files.values())) <= SMALL_SIZE_LIMITS["file_bytes"]
    shard_counts = (
        manifest.groupBy(manifest.file.substr(1, 10)).sum("n_pages").collect()
    )
    assert 4 <= len(shard_counts) < len(files)
    assert max(count for _, count in shard_counts) < 1.2 * len(pages) / len(
        shard_counts
    )

    warc_text = gzip.decompress(b"".join(files.values())).decode()
    sorted_ids = [
        page[0] for page in sorted(pages, key=lambda page: (page[1], page[0]))
    ]
    assert list(map(int, re.findall(r"\nPage-ID: (\d+)", warc_text))) == sorted_ids
    response_ids = re.findall(
        r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", warc_text
    )
    assert (
        len(set(re.findall(r"WARC-Refers-To: (\S+)", warc_text)) & set(response_ids))
        == 1
    )


def test_write_is_idempotent_and_independent_of_partitioning(spark, tmp_path):
    pages_df = make_df(spark, make_pages(), PAGES_SCHEMA)
    write_warc(pages_df.coalesce(1), str(tmp_path / "one"), **SMALL_SIZE_LIMITS)
    for _ in range(2):
        write_warc(
            pages_df.repartition(7), str(tmp_path / "other place"), **SMALL_SIZE_LIMITS
        )
    assert archives(tmp_path / "one") == archives(tmp_path / "other place")


def test_duplicate_keys_get_distinct_records_and_balanced_shards(spark, tmp_path):
    duplicate_rows = [(7, "https://example.org/", random_text(0, 60))] * 120
    null_key_rows = [(None, None, random_text(seed, 60)) for seed in range(1, 121)]
    pages_df = make_df(spark, duplicate_rows + null_key_rows, PAGES_SCHEMA)
    manifest = write_warc(
        pages_df.coalesce(1), str(tmp_path / "one"), **SMALL_SIZE_LIMITS
    )
    shard_counts = [
        count
        for _, count in manifest.groupBy(manifest.file.substr(1, 10))
        .sum("n_pages")
        .collect()
    ]
    assert len(shard_counts) >= 4 and max(shard_counts) < 1.2 * 240 / len(shard_counts)

    warc_text = gzip.decompress(b"".join(archives(tmp_path / "one").values())).decode()
    response_ids, revisit_ids = (
        set(re.findall(rf"WARC-Type: {kind}\r\nWARC-Record-ID: (\S+)", warc_text))
        for kind in ("response", "revisit")
    )
    assert (len(response_ids), len(revisit_ids - response_ids), sum(shard_counts)) == (
        121,
        119,
        240,
    )
    (referenced_id,) = set(re.findall(r"WARC-Refers-To: (\S+)", warc_text))
    assert referenced_id in response_ids

    write_warc(pages_df.repartition(7), str(tmp_path / "other"), **SMALL_SIZE_LIMITS)
    assert archives(tmp_path / "one") == archives(tmp_path / "other")


def test_read_returns_only_last_committed_write(spark, location):
    write_warc(make_df(spark, make_pages(9), PAGES_SCHEMA), location)
    pages = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        (None, None, "long enough"),
        (0, "v", "long enough"),
    ]
    write_warc(make_df(spark, pages, PAGES_SCHEMA), location, least_revisit_bytes=5)
    # Simulate a partial file left behind by a failed task.
    Path(location, "archives", "_draft-of-a-lost-task").write_bytes(b"half a record")
    expected = [
        (1, "u", None, b"tiny"),
        (2, "u", None, b"tiny"),
        (0, "v", None, b"long enough"),
    ]
    records_df = read_warc(spark, location).select(
        "page_id", "url", "refers_to", "payload"
    )
    assert_same_rows(records_df, [*expected, (None, "about:blank", 0, None)])


def test_corrupted_payload_fails_digest_check(spark, location):
    write_warc(make_df(spark, [(1, "u", "genuine")], PAGES_SCHEMA), location)
    # Deliberately corrupt the payload.
    (path,) = Path(location, "archives").iterdir()
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"genuine", b"altered")
        )
    )
    with pytest.raises(PythonException, match="digest"):
        read_warc(spark, location).collect()


def test_corrupted_header_fails_manifest_checksum(spark, location):
    write_warc(make_df(spark, [(1, "u", "genuine")], PAGES_SCHEMA), location)
    # Deliberately corrupt the gzip timestamp, which neither the digest nor the length check covers.
    (path,) = Path(location, "archives").iterdir()
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\x01" + content[5:])
    with pytest.raises(PythonException, match="manifest"):
        read_warc(spark, location).collect()

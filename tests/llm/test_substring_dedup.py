import random
import re
from collections import defaultdict

import pytest

from shelfcast.llm.substring_dedup import (
    find_longest_shared_substrings,
    remove_duplicate_substrings,
)
from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, random_text


def words_of(text):
    return re.findall(r"\S+", text or "", re.ASCII)


def doc_ids_by_window(texts, length):
    """For each text, yield one set per word window with the IDs of the documents that contain that window.

    The sets are only complete once the generator is exhausted.
    """
    inverted_index = defaultdict(set)
    for doc_id, words in enumerate(map(words_of, texts)):
        postings = [
            inverted_index[tuple(words[start : start + length])]
            for start in range(len(words) - length + 1)
        ]
        for doc_ids in postings:
            doc_ids.add(doc_id)
        yield postings


def brute_force_dedup(texts, window):
    for doc_id, postings in enumerate(list(doc_ids_by_window(texts, window))):
        removed = {
            start + offset
            for start, doc_ids in enumerate(postings)
            if min(doc_ids) < doc_id
            for offset in range(window)
        }
        words = words_of(texts[doc_id])
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def overlapping_texts():
    """Generate texts with few distinct words, so windows of every length repeat.

    About a third of the texts contain part of a shared passage.
    """
    rng = random.Random(0)
    passage = random_text(0, 70).split()
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80)]
    texts += [
        f"{random_text(n, n % 9)} {' '.join(passage[n % 5 : n])}\n{random_text(-n, n % 4)}"
        for n in range(10, 70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text(100, 20)} " * 3,
        "same " * 500,
        random_text(101, 20_000),
        random_text(101, 15_000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("window", "first_level", "block_bytes"),
    [(13, 4, 40_000), (8, 1, 2**22), (2, 4, 99_000)],
)
def test_dedup_matches_brute_force(spark, window, first_level, block_bytes):
    texts = overlapping_texts()
    rows = remove_duplicate_substrings(
        documents(spark, texts), window, first_level, block_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in rows
    ]
    assert_same_rows(actual, brute_force_dedup(texts, window))
    assert all(row.text == texts[row.doc_id] for row in rows if not row.n_removed)


def test_handles_whitespace_extra_columns_duplicate_rows_and_null_ids(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (None, "a b c x y z"),
        (2, " é\ta  b\nc\n\nx y z "),
        (3, "a b c"),
        (4, None),
    ]
    schema = f"block string, {DOCS_SCHEMA}, n_words string, others array<int>"
    docs = make_df(spark, [("b", *row, "n", [1]) for row in rows], schema)
    result = remove_duplicate_substrings(docs, window=3, first_level=1, block_bytes=50)
    assert result.columns == [
        "block",
        "doc_id",
        "text",
        "others",
        "n_words",
        "n_removed",
    ]
    expected = [
        ("a b c", 3, 0),
        ("a b c", 3, 0),
        ("a b c x y z", 6, 0),
        (" é\tx y z ", 7, 3),
        ("", 3, 3),
        (None, 0, 0),
    ]
    assert_same_rows(
        result,
        [
            ("b", row[0], text, [1], *counts)
            for row, (text, *counts) in zip(rows, expected)
        ],
    )


def test_all_levels_reuse_one_text_shuffle(spark, data_dir):
    result = remove_duplicate_substrings(
        spark.read.parquet(f"{data_dir}/documents.parquet"), block_bytes=2**20
    )
    result.collect()
    plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("hashpartitioning"),
    ) == (1, 3, 0)


def test_window_length_doubles_until_no_candidates_remain(spark):
    texts = [text for text in overlapping_texts() if len(text or "") < 9000]
    longest_by_doc = dict.fromkeys(range(len(texts)), 0)
    for length in (8, 16, 32, 64, 128):
        for doc_id, postings in enumerate(list(doc_ids_by_window(texts, length))):
            if any(len(doc_ids) > 1 for doc_ids in postings):
                longest_by_doc[doc_id] = length
    assert max(longest_by_doc.values()) == 64
    assert_same_rows(
        find_longest_shared_substrings(documents(spark, texts), 8, block_bytes=9000),
        longest_by_doc.items(),
    )

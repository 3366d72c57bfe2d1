from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.repeated_rows import deduplicate_rows, with_row_hash
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_same_rows, make_df, physical_plan, collect_rows
from tests.llm.corpora import DOCS_SCHEMA, replace_words, random_text

ROWS = (
    [(1, "hot")] * 200
    + [(None, None)] * 200
    + [(1, "other"), (None, "hot")]
    + [(n, "hot") for n in range(2, 200)]
)


def test_duplicate_rows_get_uniform_hashes_independent_of_partitioning(
    spark, either_size
):
    df = make_df(spark, ROWS, DOCS_SCHEMA)
    hashed_rows = collect_rows(with_row_hash(df.coalesce(1)))
    assert_same_rows([row[:2] for row in hashed_rows], ROWS)
    assert len({row_hash for *_, row_hash in hashed_rows}) == len(ROWS)
    assert max(
        Counter(row_hash % 10 for *_, row_hash in hashed_rows).values()
    ) < 0.15 * len(ROWS)
    assert_same_rows(with_row_hash(df.repartition(5)), hashed_rows)


def test_deduplicate_rows_removes_only_exact_duplicates(spark, either_size):
    assert_same_rows(deduplicate_rows(make_df(spark, ROWS, DOCS_SCHEMA)), set(ROWS))


def test_rows_with_unique_ids_are_not_shuffled(spark):
    df = make_df(spark, ROWS[-10:], DOCS_SCHEMA)
    assert "Exchange" not in physical_plan(deduplicate_rows(with_row_hash(df)))


def test_substring_dedup_does_not_match_duplicate_rows_across_blocks(
    spark, as_if_large
):
    rows = [(1, "a b c d")] * 60 + [(2, "x b c d y")] * 60 + [(None, "a b c d")] * 60
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumn(
        "draw", F.create_map("text", "doc_id")
    )
    result = remove_duplicate_substrings(docs, window=3, first_level=1, block_bytes=300)
    actual = collect_rows(result.select("doc_id", "text", F.spark_partition_id()))
    assert_same_rows(
        [row[:2] for row in actual],
        [(1, "a b c d"), (2, "x y"), (None, "a b c d")] * 60,
    )
    assert len({partition_id for doc_id, _, partition_id in actual if doc_id == 1}) > 4


def test_jaccard_join_treats_duplicate_rows_as_one_document(spark):
    text = random_text(0, 200)
    docs = make_df(
        spark, [(1, text)] * 50 + [(2, replace_words(text, 1, 0))], DOCS_SCHEMA
    )
    assert_same_rows(jaccard_join(docs), [(1, 1, 1, 50), (2, 1, 1, 1)])

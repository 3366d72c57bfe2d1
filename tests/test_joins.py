import pytest
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, salted_join, materialize_with_size
from tests.helpers import assert_same_rows, make_df, physical_plan


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 300 + ["hot and unknown"] * 50 + ["cold", "unknown", None]
    return make_df(spark, list(enumerate(keys)), "number int, key string")


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(rows, table, as_if_large, how):
    assert_same_rows(
        salted_join(rows, table, ["key"], how), rows.join(table, ["key"], how)
    )


def test_salted_join_supports_map_columns(rows, table, as_if_large):
    tagged_df = rows.withColumn("tags", F.struct(F.create_map("number", "key")))
    assert salted_join(tagged_df, table, ["key"], "semi").count() == 301


def test_salted_join_spreads_hot_key_across_partitions(
    rows, table, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_ids = [
        row[0]
        for row in salted_join(rows, table, ["key"], "semi")
        .select(F.spark_partition_id())
        .collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_lookup_join_broadcasts_only_within_size_threshold(
    rows, table, as_if_large, configure
):
    sized_table = materialize_with_size(table)
    assert sized_table.n_rows == 5
    assert "SortMergeJoin" in physical_plan(lookup_join(rows, sized_table, ["key"]))
    configure({"spark.shelfcast.broadcastBytes": str(sized_table.n_bytes)})
    assert "SortMergeJoin" not in physical_plan(lookup_join(rows, sized_table, ["key"]))


def test_size_estimate_includes_string_bytes(spark):
    assert (
        materialize_with_size(make_df(spark, [("é" * 5000,)], "key string")).n_bytes
        > 10_000
    )


def test_lookup_join_salts_null_and_hot_keys_with_mismatched_key_types(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines = [([None, 1, i][i % 3], i) for i in range(1200)]
    lookup_df = make_df(
        spark,
        [(None, "none"), (1, "hot"), (2, "cold"), (2**40, "absent")],
        "code bigint, name string",
    )
    joined_df = lookup_join(
        make_df(spark, lines, "code int, line int"),
        materialize_with_size(lookup_df),
        ["code"],
        "left",
    )
    actual = joined_df.select("*", F.spark_partition_id().alias("task")).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*line, {1: "hot", 2: "cold"}.get(line[0])) for line in lines],
    )
    for code in (None, 1):
        assert len({row.task for row in actual if row.code == code}) > 4

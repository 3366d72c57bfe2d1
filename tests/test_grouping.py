"""Aggregations must use more partitions as the number of groups grows, regardless of input partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import summarize_load_quality
from shelfcast.operators.grouping import count_duplicates
from shelfcast.plans.totals import compute_daily_totals
from tests.helpers import assert_same_rows, make_df, physical_plan, make_sale

# Includes a hot key, some duplicated rows and a row with nulls.
LINES = [make_sale(0, item=f"item {i % 900}") for i in range(1000)] + [
    make_sale(0)
] * 200
LINES += [(None, None, None, None, None, LINES[0][-1])] * 2


@pytest.fixture
def one_split(spark, as_if_large):
    return make_df(spark, LINES, "raw_demand").coalesce(1)


def max_partition_rows(df) -> int:
    return max(
        Counter(
            df.select(F.spark_partition_id(), *df.columns).toArrow()[0].to_pylist()
        ).values()
    )


def test_count_duplicates_is_exact_with_bounded_partition_size(one_split):
    counts_df = count_duplicates(one_split)
    assert_same_rows(
        counts_df, [(*line, count) for line, count in Counter(LINES).items()]
    )
    assert max_partition_rows(counts_df) < 100
    assert count_duplicates(one_split.limit(0)).isEmpty()


def test_quality_report_repartitions_before_counting_duplicates(one_split):
    report_df = summarize_load_quality(one_split)
    assert "REPARTITION_BY_NUM" in physical_plan(report_df)
    assert_same_rows(
        report_df.select("n_rows", "n_null_date", "n_repeats"),
        [(1202, 2, len(LINES) - len(set(LINES)))],
    )


def test_daily_totals_are_aggregated_with_bounded_partition_size(one_split):
    totals_df = compute_daily_totals(one_split)
    line_counts = Counter(line[3] for line in LINES if line[1])
    assert_same_rows(
        totals_df.select("item_id", "y", "n_lines"),
        [(item, float(n), n) for item, n in line_counts.items()],
    )
    assert max_partition_rows(totals_df) < 110

"""Tests for parsing and cleaning order lines. The malformed dates, IDs and quantities are synthetic."""

import datetime

from pyspark.sql import functions as F

from shelfcast.functions import parsing
from shelfcast.operators.cleaning import (
    clean_order_lines,
    last_sale_date,
    summarize_load_delays,
    summarize_load_quality,
    find_id_case_variants,
)
from shelfcast.operators.series import aggregate_daily_demand
from tests.helpers import assert_same_rows, day, make_df, noon, apply_parser, make_sale

MARCH_5 = datetime.date(2024, 3, 5)


def test_date_parser_accepts_only_iso_and_us_formats(spark):
    valid = dict.fromkeys(["2024-03-05", "2024-3-5", "3/5/2024", "03/05/2024"], MARCH_5)
    valid |= {
        "2/29/2024": datetime.date(2024, 2, 29),
        "0999-12-31": datetime.date(999, 12, 31),
    }
    invalid = [
        None,
        "",
        "soon",
        "2024",
        "2024-03",
        "2024-03-05T10",
        "2024-03-05 10:00",
        " 2024-03-05",
    ]
    invalid += [
        "2024-03-05\n",
        "3/5/24",
        "2/30/2024",
        "2023-02-29",
        "13/1/2024",
        "2024/03/05",
        "٢٠٢٤-٠٣-٠٥",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_parser(spark, parsing.sale_date, expected) == expected


def test_id_parser_trims_only_unicode_whitespace(spark):
    expected = dict.fromkeys([None, "", "  ", "\t\xa0\u3000\n"], "UNKNOWN")
    expected |= {
        "A": "A",
        "\tA ": "A",
        "\xa0a  b\u2003": "a  b",
        "É": "É",
        " Вé": "Вé",
        "à": "à",
        "\u200bA": "\u200bA",
    }
    assert apply_parser(spark, parsing.series_id, expected) == expected


def test_quantity_parser_accepts_only_finite_decimals(spark):
    expected = {
        "1": 1,
        "-1": -1,
        "+1": 1,
        ".5": 0.5,
        "2.": 2,
        "1e1": 10,
        " 12\xa0": 12,
        "1" + "0" * 30: 1e30,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "x",
            "1d",
            "1f",
            "1,000",
            "NaN",
            "inf",
            "1e999",
            "0x10",
            "1 2",
            ".",
            "٣",
        ]
    )
    assert apply_parser(spark, parsing.decimal_number, expected) == expected


def test_daily_demand_counts_duplicates_and_keeps_zero_total_days(spark):
    invalid_date_row = (1, "soon", "north", "cap", "9", noon(0))
    raw_rows = [
        make_sale(0),
        make_sale(0),
        make_sale(1, 1),
        make_sale(1, -1),
        make_sale(2, "x", store=" "),
        invalid_date_row,
    ]
    expected = [
        (day(0), "north", "cap", 2.0),
        (day(1), "north", "cap", 0.0),
        (day(2), "UNKNOWN", "cap", 0.0),
    ]
    assert_same_rows(
        aggregate_daily_demand(make_df(spark, raw_rows, "raw_demand")), expected
    )
    assert last_sale_date(make_df(spark, raw_rows, "raw_demand")) == day(2)


def test_typed_columns_are_cleaned_like_string_columns(spark):
    end_of_day = datetime.datetime(2024, 3, 5, 23, 59)
    rows = [
        (end_of_day, 7, 12.0, 2.5),
        (end_of_day, None, 1.5, float("nan")),
        (None, 7, 12.0, 1.0),
    ]
    typed_df = make_df(
        spark,
        rows,
        "sale_date timestamp_ntz, ship_state bigint, sku double, qty double",
    )
    expected = [(MARCH_5, "7", "12", 2.5), (MARCH_5, "UNKNOWN", "1.5", None)]
    assert_same_rows(clean_order_lines(typed_df), expected)
    assert_same_rows(
        clean_order_lines(typed_df.withColumn("sale_date", F.to_date("sale_date"))),
        expected,
    )


def test_load_quality_accounts_for_every_line(spark):
    null_date_row = (None, None, None, None, None, noon(3))
    invalid_date_row = (1, "soon", "", "", "x", noon(3))
    raw_rows = [
        null_date_row,
        null_date_row,
        invalid_date_row,
        make_sale(0, loaded=3),
        make_sale(1, "x", "\t", None, loaded=3),
        make_sale(3, store="UNKNOWN"),
    ]
    assert_same_rows(
        summarize_load_quality(make_df(spark, raw_rows, "raw_demand")),
        [(day(3), 6, 2, 1, 3, 1, 1, 1, 1, 1)],
    )


def test_load_delay_shares_are_cumulative_per_sale_month(spark):
    raw_rows = [
        make_sale(0),
        make_sale(0),
        make_sale(5, loaded=4),
        make_sale(30, loaded=40),
        make_sale(31),
    ]
    expected = [
        (day(0), -1, 1, 0.25),
        (day(0), 0, 2, 0.75),
        (day(0), 10, 1, 1.0),
        (day(31), 0, 1, 1.0),
    ]
    assert_same_rows(
        summarize_load_delays(make_df(spark, raw_rows, "raw_demand")), expected
    )


def test_id_case_variants_map_to_most_frequent_variant(spark, either_size):
    raw_rows = [
        make_sale(0, store=store, item=item)
        for store, item in [("été", "b"), ("été", "B"), ("ÉTÉ", "c"), ("b", "c")]
    ]
    expected = [("store", "été", "été", "été", 2), ("store", "ÉTÉ", "été", "été", 1)]
    expected += [("item", "b", "b", "B", 1), ("item", "B", "b", "B", 1)]
    assert_same_rows(
        find_id_case_variants(
            clean_order_lines(make_df(spark, raw_rows, "raw_demand"))
        ),
        expected,
    )

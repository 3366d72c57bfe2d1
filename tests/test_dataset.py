import math
import random

import pytest

from shelfcast.operators.dataset import limit_rows, prepare_dataset, sample_series
from shelfcast.operators.encoding import build_id_codes
from shelfcast.operators.splitting import SPLITS, DateSplit, split_dates
from shelfcast.plans.id_codes import CODE_TABLE, extend_code_table
from shelfcast.schema import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    MODEL_INPUTS,
    SERIES_DAY_SCHEMA,
)
from shelfcast.sources.inputs import select_feature_columns
from tests.brute_force import weekly_pattern_features
from tests.helpers import assert_same_rows, day, make_df, collect_rows


def random_keys(count: int) -> list[tuple]:
    rng = random.Random(5)
    stores = ["a", "B", "é", "\uffee", "\U0001f600", ""]
    return list(
        {
            (day(rng.randrange(5)), rng.choice(stores), f"item {rng.randrange(90)}")
            for _ in range(count)
        }
    )


@pytest.mark.parametrize(
    ("n_dates", "train_end", "cal_end"),
    [
        (3, 0, 1),
        (9, 6, 7),
        (10, 6, 7),
        (11, 6, 8),
        (20, 13, 16),
        (100, 69, 84),
        (180, 124, 152),
        (2471, 1728, 2099),
    ],
)
def test_dates_are_split_by_position(n_dates, train_end, cal_end):
    assert split_dates([day(2 * i) for i in range(n_dates)]) == DateSplit(
        day(2 * train_end), day(2 * cal_end)
    )


def test_extreme_fractions_keep_every_split_non_empty():
    dates = [day(offset) for offset in range(20)]
    assert split_dates(dates, (0.99, 0.01)) == DateSplit(day(17), day(18))
    assert split_dates(dates, (0.0, 0.0)) == DateSplit(day(0), day(1))


@pytest.mark.parametrize(
    ("n_dates", "message"), [(0, "is empty"), (2, "3 dates are needed")]
)
def test_prepare_dataset_rejects_too_few_dates(spark, n_dates, message):
    with pytest.raises(ValueError, match=message):
        prepare_dataset(
            make_df(
                spark, weekly_pattern_features({"north": 1}, n_dates), FEATURE_SCHEMA
            )
        )


def test_splits_cover_all_rows_regardless_of_column_order(spark):
    features_df = make_df(
        spark, weekly_pattern_features({"north": 2}, 20), FEATURE_SCHEMA
    )
    dataset = prepare_dataset(
        select_feature_columns(features_df.select(*reversed(FEATURE_COLUMNS)))
    )
    assert dataset.rows.dtypes[4:] == [(name, "double") for name in MODEL_INPUTS]
    assert (
        [dataset.part(split).count() for split in SPLITS]
        == [*dataset.sizes().values()]
        == [28, 6, 6]
    )
    with pytest.raises(ValueError, match="lag_7"):
        select_feature_columns(features_df.drop("lag_7"))


def test_id_codes_are_ordered_by_first_date_then_code_point(spark, either_size):
    keys, expected = random_keys(300), []
    for kind, col_index in (("store", 1), ("item", 2)):
        first_dates = {key[col_index]: key[0] for key in sorted(keys, reverse=True)}
        sorted_ids = sorted((date, name) for name, date in first_dates.items())
        expected += [
            (kind, name, date, code) for code, (date, name) in enumerate(sorted_ids)
        ]
    assert_same_rows(build_id_codes(make_df(spark, keys, SERIES_DAY_SCHEMA)), expected)


def test_new_ids_do_not_change_existing_codes(spark, location):
    train_df = make_df(
        spark, [(day(5), "south", "hat"), (day(6), "north", "hat")], SERIES_DAY_SCHEMA
    )
    sales_rows = [
        (day(0), "west", "hat"),
        (day(1), "east", "Hat"),
        (day(0), "north", "hat"),
    ]
    sales_df = make_df(spark, sales_rows, SERIES_DAY_SCHEMA)
    expected = [
        ("store", "south", 0, False),
        ("store", "north", 1, False),
        ("item", "hat", 0, False),
    ]
    expected += [
        ("store", "west", 2, True),
        ("store", "east", 3, True),
        ("item", "Hat", 1, True),
    ]
    for _ in range(2):
        assert_same_rows(
            extend_code_table(train_df, sales_df, location).read(CODE_TABLE), expected
        )


def test_limit_rows_keeps_earliest_rows(spark, either_size):
    keys = random_keys(200)
    df = make_df(spark, keys, SERIES_DAY_SCHEMA)
    assert_same_rows(limit_rows(df, 70), sorted(keys)[:70])
    assert_same_rows(limit_rows(df, 0), keys)
    with pytest.raises(ValueError, match="empty"):
        limit_rows(df.limit(0), 70)


def test_sample_keeps_complete_series_and_is_stable_as_table_grows(spark):
    keys = [
        (day(offset), "north", f"item {item}")
        for item in range(2000)
        for offset in range(2)
    ]
    sampled_rows = collect_rows(sample_series(make_df(spark, keys, SERIES_DAY_SCHEMA)))
    items = {item for _, _, item in sampled_rows}
    assert len(sampled_rows) == 2 * len(items)
    assert abs(len(items) - 200) < 1.2 * math.sqrt(2000)
    assert_same_rows(
        sample_series(make_df(spark, keys[:999], SERIES_DAY_SCHEMA)),
        set(sampled_rows) & set(keys[:999]),
    )
    assert set(
        collect_rows(sample_series(make_df(spark, keys, SERIES_DAY_SCHEMA), seed=7))
    ) != set(sampled_rows)
    assert (
        sample_series(make_df(spark, keys[:6], SERIES_DAY_SCHEMA), share=1e-9).count()
        == 2
    )

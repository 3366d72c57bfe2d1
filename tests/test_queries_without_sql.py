"""Test queries with no reference SQL, using their default settings on small edge-case tables."""

import json

import numpy as np
import pandas as pd
import pytest

from shelfcast.queries import features, models, requests
from shelfcast.schema import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    MODEL_INPUTS,
    SERIES_DAY_KEY,
)
from tests import brute_force
from tests.helpers import (
    QUERIES,
    assert_same_rows,
    day,
    noon,
    request,
    running_ahead,
    make_sale,
    get_reference_sql,
    write_parquet,
)

# Synthetic data: IDs that differ only in case or need CSV escaping, date gaps, and malformed records.
FULL_HISTORY = brute_force.weekly_pattern_features(
    {'É, "north"\n': 12, 'é, "north"\n': 2, "": 2}, n_dates=70
)
HISTORY = [row for row in FULL_HISTORY if row[1:3] != ("", "item 1") or row[0].day % 9]
LINES = [
    make_sale((date - day(0)).days, y, store.strip() or "UNKNOWN", item)
    for date, store, item, y, *_ in FULL_HISTORY
]
DIRTY_LINES = [
    (None, None, None, None, None, noon(0)),
    (1, "2/30/2024", " ", "cap", "NaN", noon(0)),
]
TREES = brute_force.random_trees(version=3, n_trees=6)


class DateSplit:
    """A chronological train/validation/test split of a feature table in pandas."""

    def __init__(self, rows: list[tuple]):
        features_pdf = pd.DataFrame(rows, columns=FEATURE_COLUMNS)
        dates = sorted(set(features_pdf.date))
        self.train = features_pdf[features_pdf.date < dates[int(len(dates) * 0.7)]]
        self.test = features_pdf[features_pdf.date >= dates[int(len(dates) * 0.85)]]
        self.sizes = (
            len(self.train),
            len(features_pdf) - len(self.train) - len(self.test),
            len(self.test),
        )
        self.constant_rmse = rmse(self.test.y - self.train.y.mean())


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


STORED = DateSplit(HISTORY)
BUILT = DateSplit(brute_force.feature_table(brute_force.demand_by_series(LINES)))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    drifted_request = request(1, 99, [{"lag_7": 1e6}, {}])
    tables = {
        "raw_demand": LINES + DIRTY_LINES,
        "model_trees": TREES,
        "predict_requests": [drifted_request, drifted_request, (2, noon(100), None)],
        "run_predictions": [
            (1, *row[:4], row[-2], row[-2], row[-2]) for row in HISTORY
        ],
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, name)
    write_parquet(data_dir / "feature_history.parquet", HISTORY, FEATURE_SCHEMA)
    registry_queries = (
        models.promote_challenger,
        models.promotion_impact,
        models.serve_registered_models,
    )
    queries = [
        query
        for name, query in reversed(QUERIES.items())
        if not get_reference_sql(name) and query not in registry_queries
    ]
    with running_ahead(
        spark, str(data_dir), [*queries, models.batch_forecast_next_day]
    ) as get_result:
        yield lambda query: get_result(query).to_pandas()


def assert_forecasts_match_test_split(
    forecasts: pd.DataFrame, test_split: pd.DataFrame
) -> None:
    assert_same_rows(
        forecasts[[*SERIES_DAY_KEY, "y_true"]].values,
        test_split[[*SERIES_DAY_KEY, "y"]].values,
    )
    assert (
        0.8 <= forecasts.y_true.between(forecasts.y_lo, forecasts.y_hi).mean() <= 0.99
    )


def test_recursive_forecast_starts_from_the_next_day_forecast(run):
    recursive_pdf = run(models.recursive_forecast)
    next_day_pdf = run(models.batch_forecast_next_day)
    columns = [*SERIES_DAY_KEY, "y_pred"]
    assert len(recursive_pdf) == 14 * len(next_day_pdf) == 14 * 16
    clipped_pdf = next_day_pdf.assign(y_pred=next_day_pdf.y_pred.clip(lower=0))
    assert_same_rows(
        recursive_pdf[recursive_pdf.horizon == 1][columns].values,
        clipped_pdf[columns].values,
    )


def test_permutation_importance_is_zero_for_a_feature_without_splits(run):
    importance_pdf = run(models.permutation_importance).set_index("feature")
    assert sorted(importance_pdf.index) == sorted(MODEL_INPUTS)
    assert (importance_pdf.n_splits["year"], importance_pdf.increase["year"]) == (
        0,
        pytest.approx(0),
    )
    assert importance_pdf.increase.abs().max() > 0


def test_build_score_requests(run):
    requests_pdf = run(requests.build_score_requests).sort_values(["date", "store_id"])
    instances_pdf = pd.DataFrame(
        instance
        for body in requests_pdf.body
        for instance in json.loads(body)["instances"]
    )
    assert (
        instances_pdf[MODEL_INPUTS[2:]].values
        == STORED.test.sort_values(SERIES_DAY_KEY)[MODEL_INPUTS[2:]].values
    ).all()


def test_dev_series_sample(run):
    sample_pdf = run(features.dev_series_sample)
    sampled_keys = set(zip(sample_pdf.store_id, sample_pdf.item_id, strict=True))
    assert 1 <= len(sampled_keys) <= 7
    assert_same_rows(
        sample_pdf.values, [row for row in HISTORY if row[1:3] in sampled_keys]
    )

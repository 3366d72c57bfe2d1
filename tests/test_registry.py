import json
from pathlib import Path

import pytest
from shelfcast.plans.challenger import COMPARISON, train_challenger
from shelfcast.plans.scoring import RESPONSES, score_requests_point_in_time
from shelfcast.queries.models import (
    promote_challenger,
    promotion_impact,
    serve_registered_models,
)
from shelfcast.schema import MODEL_INPUTS, SERIES_DAY_KEY
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    noon,
    random_sales,
    request,
    make_sale,
    write_parquet,
)

TREES = {
    version: brute_force.random_trees(version, n_trees=4, seed=version)
    for version in (1, 2, 3, 5)
}
CODES = {("store", "store 0"): 4, ("store", "store 1"): 0, ("item", "item 0"): 2}
SAVED_MODEL_TABLES = {
    "model_trees": sum(TREES.values(), []),
    "model_id_codes": [(5, *key, code) for key, code in CODES.items()]
    + [(1, "store", "store 2", 9)],
    "model_releases": [(1, noon(10), 0.5), (2, noon(20), 1.0), (5, noon(30), 1.5)],
}
RAW = random_sales(seed=2, n_series=20)


@pytest.fixture
def tables(tmp_path):
    def write_tables(**overrides) -> str:
        for name, rows in (SAVED_MODEL_TABLES | overrides).items():
            write_parquet(tmp_path / "tables" / f"{name}.parquet", rows, name)
        return str(tmp_path / "tables")

    return write_tables


def expected_forecast(trees, store, item, *features) -> float:
    return brute_force.prediction(
        trees, [CODES.get(("store", store)), CODES.get(("item", item)), *features]
    )


def test_requests_are_scored_by_the_model_version_active_at_request_time(spark, tables):
    instances = [{"lag_1": 3, "dow": 1}, {}]
    request_log = [
        request(received_day, received_day, instances)
        for received_day in (9, 10, 19, 25, 30, 30)
    ] + [request(0, 0, [])]
    expected = [(9, "no_model", None, None, None), (0, "empty", None, None, None)]
    for request_id, version in ((10, 1), (19, 1), (25, 2), (30, 5)):
        predictions = [
            brute_force.prediction(TREES[version], [*map(instance.get, MODEL_INPUTS)])
            for instance in instances
        ]
        expected.append(
            (
                request_id,
                "ok",
                version,
                pytest.approx(predictions),
                f"versions/{version}",
            )
        )
    assert sorted(
        serve_registered_models(spark, tables(predict_requests=request_log)).collect()
    ) == sorted(expected)


def test_champion_is_retained_unless_outperformed_and_uses_its_own_id_encoding(
    spark, tables
):
    split_node = {
        "feature": "store_id_enc",
        "threshold": 2.0,
        "missing_left": True,
        "left_child": 1,
        "right_child": 2,
    }
    trees = [(5, 0, [split_node, {"leaf_value": 3.0}, {"leaf_value": 7.0}])]
    last_day_demand = {"store 0": 7.0, "store 1": 3.0, "store 2": 3.0}
    # Demand jumps on the last day to exactly match the champion's constant forecast for each store.
    sales = [
        make_sale(sale_day, quantity if sale_day == 31 else 1, store)
        for store, quantity in last_day_demand.items()
        for sale_day in range(32)
    ]
    result_df = promote_challenger(
        spark, tables(raw_demand=sales, model_trees=trees, model_releases=[])
    )
    assert_same_rows(
        result_df,
        [
            (day(31), store, "cap", y, y, 1.0, None, 0.0, False, 5)
            for store, y in last_day_demand.items()
        ],
    )


def test_promotion_impact_compares_actuals_with_a_baseline_from_pre_promotion_sales_only(
    spark, tables
):
    promotion_dates = [day(offset) for offset in range(70, 75)]
    totals_by_group = {}
    for (store, item), demand in brute_force.demand_by_series(RAW).items():
        if min(demand) > day(70 - 28):
            continue
        baseline = {date: y for date, y in demand.items() if date < promotion_dates[0]}
        is_inactive = not any(
            baseline.get(day(offset)) for offset in range(70 - 28, 70)
        )
        for date in promotion_dates:
            features = *brute_force.calendar_inputs(date), *brute_force.history_inputs(
                baseline, date
            )
            baseline[date] = (
                0.0
                if is_inactive
                else max(expected_forecast(TREES[5], store, item, *features), 0.0)
            )
        for key in (("store", store), ("item", item), ("all", "ALL")):
            totals_by_group.setdefault(key, []).append(
                [
                    sum(series.get(date, 0.0) for date in promotion_dates)
                    for series in (demand, baseline)
                ]
            )
    expected = []
    for key, series_totals in totals_by_group.items():
        actual_total, baseline_total = map(sum, zip(*series_totals, strict=True))
        uplift = actual_total - baseline_total
        expected.append(
            (
                *key,
                len(series_totals),
                actual_total,
                baseline_total,
                uplift,
                uplift / baseline_total if baseline_total else None,
            )
        )
    assert {row[-1] is None for row in expected} == {True, False}
    assert_same_rows(
        promotion_impact(
            spark, tables(raw_demand=RAW), promotion_dates[0], promotion_dates[-1]
        ),
        expected,
    )

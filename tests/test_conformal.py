import random

import numpy as np
import pytest

from shelfcast.operators import conformal, recalibration
from shelfcast.schema import FEATURE_SCHEMA
from tests.brute_force import weekly_pattern_features
from tests.helpers import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    get_reference_sql,
    write_parquet,
)

SCORED_SCHEMA = "run_id bigint, y_true double, y_pred double"


def edge_case_runs() -> list[tuple]:
    """Build `run_predictions` rows covering a single-date run, date gaps, zero error and a late-starting store."""
    rng = random.Random(2)
    day_offsets_by_run = {1: range(21), 2: [5], 3: [3, 4, 40], 4: range(10, 14)}
    rows = []
    for run_id, offsets in day_offsets_by_run.items():
        for offset in offsets:
            for store, n_items in {
                "north": 5,
                "North": 1,
                "late": int(offset > 12),
            }.items():
                for item in range(n_items):
                    y = float(rng.randrange(4))
                    forecast = (
                        y if run_id == 4 else rng.choice([0.0, 1.0, rng.gauss(1, 1)])
                    )
                    rows.append(
                        (
                            run_id,
                            day(25 + offset),
                            store,
                            f"item {item}",
                            y,
                            forecast,
                            forecast - 1,
                            forecast + 1,
                        )
                    )
    return rows


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory, spark):
    runs_dir = tmp_path_factory.mktemp("runs")
    write_parquet(
        runs_dir / "run_predictions.parquet", edge_case_runs(), "run_predictions"
    )
    write_parquet(
        runs_dir / "feature_history.parquet",
        weekly_pattern_features({"north": 3}, 15),
        FEATURE_SCHEMA,
    )
    return str(runs_dir)


def test_half_widths_with_and_without_finite_sample_correction(spark):
    rows = [(1, 0.0, error) for error in (1.0, -2.0, 4.0, 8.0)] + [
        (2, float(error), 0.0) for error in range(1, 20)
    ]
    widths_df = conformal.corrected_half_widths(
        make_df(spark, rows, SCORED_SCHEMA), ["run_id"]
    )
    assert_same_rows(widths_df, [(1, 4, 6.8, None), (2, 19, 17.2, 18.0)])


def test_calibration_rejects_empty_input_and_invalid_alpha(spark):
    with pytest.raises(ValueError, match="no rows"):
        conformal.global_half_width(make_df(spark, [], SCORED_SCHEMA))
    with pytest.raises(ValueError, match="alpha"):
        conformal.global_half_width(
            make_df(spark, [(1, 1.0, 2.0)], SCORED_SCHEMA), alpha=1
        )


def test_approximate_half_width_is_within_rank_error(spark):
    errors = {
        1: np.random.default_rng(0).exponential(size=50_000),
        2: np.array([3.0]),
        3: np.zeros(40),
    }
    scored_df = make_df(
        spark,
        [
            (run_id, error, 0.0)
            for run_id, run_errors in errors.items()
            for error in run_errors
        ],
        SCORED_SCHEMA,
    )
    actual = conformal.approximate_half_widths(
        scored_df.repartition(7), ["run_id"]
    ).collect()
    assert len(actual) == len(errors)
    for run_id, n, q, coverage in actual:
        assert n == len(errors[run_id])
        assert (
            np.quantile(errors[run_id], 0.899, method="lower")
            <= q
            <= np.quantile(errors[run_id], 0.901, method="higher")
        )
        assert coverage == pytest.approx(np.mean(errors[run_id] <= q))


def test_adaptive_intervals_update_daily_per_series(spark):
    rows = edge_case_runs()
    half_widths = {}
    expected = []
    for run_id, date, store, item, y, forecast, lower, upper in sorted(rows):
        q = half_widths.get((run_id, store, item), (upper - lower) / 2)
        covered = abs(y - forecast) <= q + 1e-9
        half_widths[run_id, store, item] = max(q - 0.6, 0.0) if covered else q + 0.18
        expected.append(
            (run_id, date, store, item, q, forecast - q, forecast + q, covered)
        )
    assert_same_rows(
        recalibration.adaptive_intervals(
            make_df(spark, rows, "run_predictions"), narrow_by=0.6
        ),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["conformal_intervals", "calibration_curve", "scaled_conformal_intervals"]
)
def test_recalibration_matches_sql_on_edge_case_runs(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir).toArrow(),
        get_reference_sql(name),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "name", ["conformal_quantile", "conformal_by_store", "rolling_conformal_coverage"]
)
def test_recalibration_matches_sql_on_runs_too_large_for_one_task(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir).toArrow(),
        get_reference_sql(name),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "name",
    ["metrics_by_segment", "weekly_rollup_accuracy", "worst_series", "run_comparison"],
)
def test_evaluation_matches_sql_on_edge_case_runs(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir).toArrow(),
        get_reference_sql(name),
        awkward_dir,
    )

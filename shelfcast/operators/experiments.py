"""Forecasting experiments: backtesting, hyperparameter tuning, and alternative lead times and prediction intervals."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import accuracy
from shelfcast.functions.dates import date_literal
from shelfcast.operators import boosting
from shelfcast.operators.boosting import BoostingSettings
from shelfcast.operators.conformal import (
    ALPHA,
    calibration_quantile,
    conformalize,
    group_half_widths,
    with_interval,
)
from shelfcast.operators.dataset import Dataset
from shelfcast.operators.group_boosting import fit_predict_per_group
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.ranking import flag_first_row
from shelfcast.operators.splitting import CAL, TEST, TRAIN, DateSplit
from shelfcast.schema import PREDICTION_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from shelfcast.session import checkpoint, run_concurrently
from shelfcast.sources.outputs import empty_dataframe

# Baseline forecast that trained models are compared against.
NAIVE_FORECAST = "roll_mean_28"

_BACKTEST_SCHEMA = (
    "fold int, test_start date, n_train bigint, n_cal bigint, n_test bigint, "
    "q double, rmse double, coverage double, naive_rmse double"
)
_TUNING_SCHEMA = "max_depth int, rate_pct int, n_fit bigint, n_valid bigint, valid_rmse double, naive_rmse double, chosen boolean"


def fit_calibrated_forecasts(
    df: DataFrame,
    split: DateSplit,
    settings: BoostingSettings = BoostingSettings(),
    alpha: float = ALPHA,
) -> tuple[DataFrame, float]:
    """Fit on the train split, calibrate on the cal split, and return the test rows with intervals and half-width `q`."""
    train_df, cal_df, test_df = (
        df.filter(split.holds(split_name)) for split_name in (TRAIN, CAL, TEST)
    )
    model = boosting.fit_boosted_trees(train_df, settings)
    return conformalize(
        checkpoint(model.score(cal_df).select("y_true", "y_pred")),
        model.score(test_df),
        alpha,
    )


def backtest(
    dataset: Dataset,
    folds: int = 3,
    period: int = 14,
    settings: BoostingSettings = BoostingSettings(),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a rolling-origin backtest in which the final fold tests on the last `period` dates.

    Each fold calibrates on the `period` dates before its test dates and trains on all earlier
    ones. Folds without training dates are skipped.
    """
    spark = dataset.rows.sparkSession
    dates = list(dataset.rows_per_date)
    test_starts = {
        fold: len(dates) - period * (folds - fold + 1) for fold in range(1, folds + 1)
    }

    def run_fold(fold: int) -> DataFrame:
        start = test_starts[fold]
        fold_dates = dates[: start + period]
        split = DateSplit(dates[start - period - 1], dates[start - 1])
        fold_df = dataset.rows.filter(F.col("date") <= date_literal(fold_dates[-1]))
        test_df, q = fit_calibrated_forecasts(fold_df, split, settings, alpha)
        sizes = split.sizes({date: dataset.rows_per_date[date] for date in fold_dates})
        metrics_df = test_df.agg(
            accuracy.rmse(),
            accuracy.coverage(),
            accuracy.rmse(NAIVE_FORECAST, "naive_rmse"),
        )
        count_columns = [
            F.lit(count).cast("bigint").alias(name) for name, count in sizes.items()
        ]
        fold_columns = F.lit(fold).alias("fold"), date_literal(dates[start]).alias(
            "test_start"
        )
        return metrics_df.select(
            *fold_columns, *count_columns, F.lit(q).alias("q"), "*"
        )

    results = run_concurrently(
        spark,
        *(
            partial(run_fold, fold)
            for fold, start in test_starts.items()
            if start > period
        )
    )
    return (
        reduce(DataFrame.union, results)
        if results
        else empty_dataframe(spark, _BACKTEST_SCHEMA)
    )


def tune_hyperparameters(
    dataset: Dataset,
    depths: Sequence[int] = (4, 8),
    rates_pct: Sequence[int] = (4, 8, 16),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Grid search over tree depth and learning rate, validating on the last 20% of the training dates."""
    spark = dataset.rows.sparkSession
    dates = list(dataset.train_rows_per_date())
    fit_dates = dates[: -math.ceil(len(dates) / 5)]
    if not fit_dates:
        return empty_dataframe(spark, _TUNING_SCHEMA)
    train_df = dataset.part(TRAIN)
    is_fit_date = F.col("date") <= date_literal(fit_dates[-1])
    rows_per_date = {date: dataset.rows_per_date[date] for date in fit_dates}
    prepared = boosting.prepare_for_boosting(
        train_df.filter(is_fit_date), settings, rows_per_date
    )
    grid = [(depth, rate_pct) for depth in depths for rate_pct in rates_pct]
    candidates = [
        replace(settings, max_depth=depth, learning_rate=rate_pct / 100)
        for depth, rate_pct in grid
    ]

    def evaluate_candidate(
        depth: int, rate_pct: int, model: boosting.FittedTrees
    ) -> DataFrame:
        return model.score(train_df.filter(~is_fit_date)).agg(
            F.lit(depth).alias("max_depth"),
            F.lit(rate_pct).alias("rate_pct"),
            F.lit(sum(rows_per_date.values())).cast("bigint").alias("n_fit"),
            F.count("*").alias("n_valid"),
            accuracy.rmse(name="valid_rmse"),
            accuracy.rmse(NAIVE_FORECAST, "naive_rmse"),
        )

    models = boosting.fit_candidates(spark, prepared, candidates)
    results = reduce(
        DataFrame.union,
        (evaluate_candidate(*params, model) for params, model in zip(grid, models)),
    )
    return flag_first_row(
        results,
        ["max_depth", "rate_pct"],
        ["valid_rmse", "max_depth", "rate_pct"],
        "chosen",
    )


def per_store_forecasts(
    dataset: Dataset,
    min_train_rows: int = 500,
    min_cal_rows: int = 30,
    settings: BoostingSettings = BoostingSettings(),
    alpha: float = ALPHA,
) -> DataFrame:
    """Forecast the test split with per-store models and half-widths, falling back to global ones for short histories."""
    store_key, split = ["store_id"], dataset.split
    n_train, n_cal, n_test = (
        F.count_if(split.holds(split_name)) for split_name in (TRAIN, CAL, TEST)
    )
    has_history = ((n_train >= min_train_rows) & (n_cal >= min_cal_rows)).alias(
        "own_model"
    )
    stores = materialize_with_size(
        dataset.rows.groupBy(*store_key)
        .agg(has_history, (n_test > 0).alias("tested"))
        .filter("tested")
    )
    df = lookup_join(dataset.rows, stores, store_key)
    columns = [*SERIES_DAY_KEY, "own_model", "y_true", "y_pred"]

    def forecast_with_store_models() -> DataFrame:
        scored_df = fit_predict_per_group(
            df.filter("own_model"), "store_id", split.holds(TRAIN), settings
        )
        scored_df = checkpoint(scored_df.select(*columns))
        half_widths = materialize_with_size(
            group_half_widths(scored_df.filter(split.holds(CAL)), store_key, alpha)
        )
        return with_interval(
            lookup_join(scored_df.filter(split.holds(TEST)), half_widths, store_key),
            F.col("q"),
        )

    def forecast_with_global_model() -> DataFrame:
        test_df, _ = fit_calibrated_forecasts(dataset.rows, split, settings, alpha)
        return lookup_join(test_df, stores, store_key).filter("not own_model")

    jobs = (
        [forecast_with_store_models]
        if stores.rows.filter("not own_model").isEmpty()
        else [forecast_with_store_models, forecast_with_global_model]
    )
    results = run_concurrently(df.sparkSession, *jobs)
    return reduce(
        DataFrame.union, (result.select(*columns, "y_lo", "y_hi") for result in results)
    )


def with_lead_label(df: DataFrame, days: int) -> DataFrame:
    """Pair each row's features with its series' date and label `days` calendar days later, dropping rows without one."""
    lead_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(days, days)
    )
    shifted_df = df.withColumns(
        {
            "y_true": F.first("y_true").over(lead_window),
            "date": F.date_add("date", days),
        }
    )
    return shifted_df.filter("y_true is not null")


def lead_time_forecasts(
    dataset: Dataset,
    days: int = 7,
    settings: BoostingSettings = BoostingSettings(),
    alpha: float = ALPHA,
) -> DataFrame:
    """Forecast the test split using only the features from `days` days before each target date."""
    test_df, _ = fit_calibrated_forecasts(
        checkpoint(with_lead_label(dataset.rows, days)), dataset.split, settings, alpha
    )
    return test_df.select(*PREDICTION_COLUMNS)


def quantile_forecasts(
    dataset: Dataset,
    alpha: float = ALPHA,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return adaptive-width prediction intervals for the test split using conformalised quantile regression.

    A regression tree groups the training rows into leaves with similar demand. Each leaf's
    `alpha / 2` and `1 - alpha / 2` quantiles are the raw bounds for the rows assigned to it. Both
    bounds are then widened by the calibration quantile of the nonconformity scores, if positive.
    """
    regressor = DecisionTreeRegressor(
        featuresCol="inputs",
        labelCol="y_true",
        leafCol="leaf",
        maxDepth=settings.max_depth,
        # Each leaf needs a few rows in both tails for its quantile estimates to be reliable.
        minInstancesPerNode=max(settings.min_leaf_rows, math.ceil(6 / alpha)),
        maxBins=settings.bins,
        seed=settings.seed,
    )
    tree = regressor.fit(
        boosting.laid_out_for_fitting(dataset.part(TRAIN), dataset.sizes()["n_train"])
    )
    leaf_df = checkpoint(
        tree.transform(boosting.with_input_vector(dataset.rows)).select(
            *SERIES_DAY_KEY, "y_true", "leaf"
        )
    )
    levels = {"raw_lo": alpha / 2, "raw_hi": 1 - alpha / 2}
    bounds = exact_quantiles(
        leaf_df.filter(dataset.split.holds(TRAIN)), F.col("y_true"), levels, ["leaf"]
    )
    df = lookup_join(leaf_df, materialize_with_size(bounds), ["leaf"]).select(
        *SERIES_DAY_KEY, "y_true", *levels
    )
    nonconformity = F.greatest(
        F.col("raw_lo") - F.col("y_true"), F.col("y_true") - F.col("raw_hi")
    )
    q = max(
        calibration_quantile(df.filter(dataset.split.holds(CAL)), nonconformity, alpha),
        0.0,
    )
    return df.filter(dataset.split.holds(TEST)).withColumns(
        {"y_lo": F.col("raw_lo") - q, "y_hi": F.col("raw_hi") + q}
    )

"""Alternative interval calibration methods, evaluated on the stored predictions of earlier runs (`run_id`)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import in_interval, absolute_error, share
from shelfcast.operators.conformal import (
    ALPHA,
    COVERAGE_TOLERANCE,
    group_half_widths,
    is_covered,
    nominal_coverage,
    with_interval,
)
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.quantiles import OverlappingGroups, exact_quantiles
from shelfcast.schema import (
    PREDICTION_COLUMNS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    ROLLING_STD_FEATURE,
)
from shelfcast.session import checkpoint

RUN_KEY = ["run_id"]
LEVELS_PCT = (50, 70, 80, 90, 95, 99)


def split_runs_in_half(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each run by date into an earlier calibration half and a later test half, dropping single-date runs."""
    df = lookup_join(
        predictions, materialize_with_size(_get_test_start_dates(predictions)), RUN_KEY
    )
    return df.filter("date < test_start").drop("test_start"), df.filter(
        "date >= test_start"
    ).drop("test_start")


def recalibrated_intervals(predictions: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return each run's test half with intervals fitted on its calibration half and a `covered` flag."""
    cal_df, test_df = split_runs_in_half(predictions)
    df = with_interval(
        lookup_join(
            test_df,
            materialize_with_size(group_half_widths(cal_df, RUN_KEY, alpha)),
            RUN_KEY,
        ),
        F.col("q"),
    )
    return df.select(*RUN_KEY, *PREDICTION_COLUMNS, is_covered().alias("covered"))


def calibration_curve(
    predictions: DataFrame, levels_pct: Sequence[int] = LEVELS_PCT
) -> DataFrame:
    """Return the calibrated half-width and its test coverage for each run and nominal level."""
    cal_df, test_df = split_runs_in_half(predictions)
    widths = exact_quantiles(
        cal_df, absolute_error(), {str(pct): pct / 100 for pct in levels_pct}, RUN_KEY
    )
    widths_by_level = materialize_with_size(
        widths.unpivot([*RUN_KEY, "n"], None, "level_pct", "q")
    )
    return (
        lookup_join(test_df, widths_by_level, RUN_KEY)
        .groupBy(
            *RUN_KEY,
            F.col("level_pct").cast("int").alias("level_pct"),
            F.col("n").alias("n_cal")
        )
        .agg(
            F.count("*").alias("n_test"),
            F.max("q").alias("q"),
            share(is_covered()).alias("coverage"),
        )
    )


def store_half_widths(
    predictions: DataFrame, alpha: float = ALPHA, min_rows: int = 30
) -> DataFrame:
    """Compare the coverage of store-level and run-level half-widths for each run and store.

    A store with fewer than `min_rows` calibration rows falls back to the run's half-width and is flagged `pooled`.
    """
    store_key = [*RUN_KEY, "store_id"]
    daily_counts = checkpoint(
        predictions.groupBy(*store_key, "date").agg(F.count("*").alias("n_rows"))
    )
    test_starts = materialize_with_size(_get_test_start_dates(daily_counts))
    # Each store's calibration days belong to both the store-level pool and the run-level pool.
    pools_expr = "inline(array(struct(false as whole_run, store_id as pool), (true as whole_run, '' as pool)))"
    members = (
        lookup_join(daily_counts, test_starts, RUN_KEY)
        .filter("date < test_start")
        .selectExpr(*daily_counts.columns, pools_expr)
    )
    pools = OverlappingGroups([*store_key, "date"], materialize_with_size(members))
    widths = materialize_with_size(
        group_half_widths(predictions, [*RUN_KEY, "whole_run", "pool"], alpha, pools)
    )
    run_widths = widths.subset(
        lambda df: df.filter("whole_run").selectExpr(*RUN_KEY, "q as run_q")
    )
    store_widths = widths.subset(
        lambda df: df.filter("not whole_run").selectExpr(
            *RUN_KEY, "pool as store_id", "n", "q"
        )
    )
    test_df = lookup_join(predictions, test_starts, RUN_KEY).filter(
        "date >= test_start"
    )
    joined = lookup_join(
        lookup_join(test_df, run_widths, RUN_KEY), store_widths, store_key, "left"
    )
    n_cal = F.coalesce("n", F.lit(0))
    joined = joined.withColumns(
        {
            "n_cal": n_cal,
            "q": F.when(n_cal < min_rows, F.col("run_q")).otherwise(F.col("q")),
        }
    )
    return joined.groupBy(*store_key, "n_cal").agg(
        F.count("*").alias("n_test"),
        F.max("q").alias("q"),
        (F.col("n_cal") < min_rows).alias("pooled"),
        share(is_covered()).alias("coverage"),
        share(is_covered("run_q")).alias("pooled_coverage"),
    )


def scaled_intervals(
    predictions: DataFrame, features: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Return each run's test half with intervals proportional to `scale`, 1 plus the rolling standard deviation."""
    # This join cannot be skewed: each key has one feature row and one prediction per run.
    with_std = predictions.join(
        features.select(*SERIES_DAY_KEY, ROLLING_STD_FEATURE), SERIES_DAY_KEY, "left"
    )
    columns = [*RUN_KEY, *SERIES_DAY_KEY, "y_true", "y_pred"]
    scale = 1 + F.coalesce(F.abs(ROLLING_STD_FEATURE), F.lit(0.0))
    cal_df, test_df = split_runs_in_half(
        checkpoint(with_std.select(*columns, scale.alias("scale")))
    )
    widths = materialize_with_size(
        exact_quantiles(
            cal_df,
            absolute_error() / F.col("scale"),
            {"q": nominal_coverage(alpha)},
            RUN_KEY,
        )
    )
    df = with_interval(
        lookup_join(test_df, widths, RUN_KEY), F.col("q") * F.col("scale")
    )
    return df.select(*columns, "scale", "y_lo", "y_hi")


def rolling_coverage(
    predictions: DataFrame, alpha: float = ALPHA, window_days: int = 14
) -> DataFrame:
    """Compare the coverage of a trailing-window half-width and of the stored interval for each run and date."""
    day_key = [*RUN_KEY, "date"]
    target_dates = F.explode(
        F.sequence(F.date_add("date", 1), F.date_add("date", window_days))
    )
    members = (
        predictions.groupBy(*day_key)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("later_day", target_dates)
    )
    widths = group_half_widths(
        predictions,
        [*RUN_KEY, "later_day"],
        alpha,
        OverlappingGroups(day_key, materialize_with_size(members)),
    )
    widths = materialize_with_size(widths.withColumnRenamed("later_day", "date"))
    return (
        lookup_join(predictions, widths, day_key, "left")
        .groupBy(*day_key)
        .agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("n_cal"),
            F.count("*").alias("n_rows"),
            F.max("q").alias("q"),
            share(is_covered()).alias("coverage"),
            share(in_interval()).alias("fixed_coverage"),
        )
    )


def adaptive_intervals(
    predictions: DataFrame, narrow_by: float = 0.02, widen_by: float = 0.18
) -> DataFrame:
    """Update the half-width per run and series in date order, narrowing after a covered day and widening after a miss.

    Coverage converges to `widen_by / (narrow_by + widen_by)`. Each step depends on the previous
    outcome, so each series is collected into an array and folded. The array has at most one element per date.
    """

    def append_next_width(widths: Column, day: Column) -> Column:
        q = F.element_at(widths, -1)
        covered = F.abs(day.y_pred - day.y_true) <= q + COVERAGE_TOLERANCE
        return F.array_append(
            widths,
            F.when(covered, F.greatest(q - narrow_by, F.lit(0.0))).otherwise(
                q + widen_by
            ),
        )

    days = F.sort_array(
        F.collect_list(
            F.struct("date", "y_true", "y_pred", F.expr("(y_hi - y_lo) / 2 as opening"))
        )
    )
    series = (
        predictions.repartition(*RUN_KEY, *SERIES_KEY)
        .groupBy(*RUN_KEY, *SERIES_KEY)
        .agg(days.alias("days"))
    )
    all_but_last = F.slice("days", 1, F.size("days") - 1)
    with_widths = series.withColumn(
        "q", F.aggregate(all_but_last, F.slice("days.opening", 1, 1), append_next_width)
    )
    df = with_widths.select(
        *RUN_KEY, *SERIES_KEY, F.inline(F.arrays_zip("days", "q"))
    ).select(*RUN_KEY, *SERIES_KEY, "days.*", "q")
    df = with_interval(df, F.col("q"))
    return df.select(
        *RUN_KEY, *SERIES_DAY_KEY, "q", "y_lo", "y_hi", is_covered().alias("covered")
    )


def _get_test_start_dates(df: DataFrame) -> DataFrame:
    """Return the first date of the test half for each run with at least two dates."""
    run_window = Window.partitionBy(*RUN_KEY)
    dates = df.select(*RUN_KEY, "date").distinct()
    date_index = F.row_number().over(run_window.orderBy("date")) - 1
    dates = dates.withColumns(
        {"earlier_dates": date_index, "n_dates": F.count("*").over(run_window)}
    )
    return dates.filter("n_dates > 1 and earlier_dates = n_dates div 2").selectExpr(
        *RUN_KEY, "date as test_start"
    )

"""Split-conformal prediction intervals.

The half-width `q` of an interval is the `1 - alpha` quantile of the absolute errors on a
held-out calibration set. Calibration rows must have `y_true` and `y_pred` columns.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import absolute_error, share
from shelfcast.operators.joins import lookup_join, materialize_with_size
from shelfcast.operators.quantiles import (
    OverlappingGroups,
    interpolate_quantile,
    order_statistics,
    exact_quantiles,
    bracketing_ranks,
    value_at_rank,
)

ALPHA = 0.1
# An error that equals the half-width up to floating-point rounding counts as covered.
COVERAGE_TOLERANCE = 1e-9


def nominal_coverage(alpha: float) -> float:
    """Validate `alpha` and return the target coverage, `1 - alpha`."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}.")
    return 1 - alpha


def calibration_quantile(
    cal_df: DataFrame, score: Column, alpha: float = ALPHA
) -> float:
    """Return the `1 - alpha` quantile of a nonconformity `score` over all of `cal_df`."""
    row = exact_quantiles(cal_df, score, {"q": nominal_coverage(alpha)}).first()
    if row is None:
        raise ValueError("There are no rows to calibrate on.")
    return row["q"]


def global_half_width(cal_df: DataFrame, alpha: float = ALPHA) -> float:
    """Compute a single half-width over all calibration rows."""
    return calibration_quantile(cal_df, absolute_error(), alpha)


def group_half_widths(
    cal_df: DataFrame,
    group_cols: Sequence[str],
    alpha: float = ALPHA,
    overlapping_groups: OverlappingGroups | None = None,
) -> DataFrame:
    """Compute the row count `n` and half-width `q` for each group."""
    return exact_quantiles(
        cal_df,
        absolute_error(),
        {"q": nominal_coverage(alpha)},
        group_cols,
        overlapping_groups,
    )


def corrected_half_widths(
    cal_df: DataFrame, group_cols: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Compute `group_half_widths` plus `q_corrected`, which guarantees finite-sample coverage.

    `q_corrected` is the `ceil((n + 1) * (1 - alpha))`-th smallest error, or null if the group has too few rows.
    """
    coverage = nominal_coverage(alpha)
    numerator, denominator = Fraction(coverage).limit_denominator().as_integer_ratio()

    def corrected_rank(n: Column) -> Column:
        return F.call_function("div", (n + 1) * numerator - 1, F.lit(denominator))

    order_stats_df = order_statistics(
        cal_df,
        absolute_error(),
        lambda n: [*bracketing_ranks(coverage, n), corrected_rank(n)],
        group_cols,
    )
    q_corrected = value_at_rank(corrected_rank(F.col("n")))
    return order_stats_df.select(
        *group_cols,
        "n",
        interpolate_quantile(coverage).alias("q"),
        q_corrected.alias("q_corrected"),
    )


def approximate_half_widths(
    cal_df: DataFrame,
    group_cols: list[str],
    alpha: float = ALPHA,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute, per group, `n`, a half-width from a bounded-size quantile sketch, and its exact empirical coverage."""
    approx_quantile = F.percentile_approx(
        absolute_error(), nominal_coverage(alpha), round(1 / rank_error)
    )
    half_widths = materialize_with_size(
        cal_df.groupBy(*group_cols).agg(approx_quantile.alias("q"))
    )
    return (
        lookup_join(cal_df, half_widths, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.max("q").alias("q"),
            share(absolute_error() <= F.col("q")).alias("cal_coverage"),
        )
    )


def with_interval(forecasts_df: DataFrame, q: Column | float) -> DataFrame:
    """Set `y_lo` and `y_hi` to `q` below and above `y_pred`. The bounds are not clipped at 0."""
    return forecasts_df.withColumns(
        {"y_lo": F.col("y_pred") - q, "y_hi": F.col("y_pred") + q}
    )


def conformalize(
    cal_df: DataFrame, forecasts_df: DataFrame, alpha: float = ALPHA
) -> tuple[DataFrame, float]:
    """Return `forecasts_df` with intervals calibrated on `cal_df`, and the half-width used."""
    q = global_half_width(cal_df, alpha)
    return with_interval(forecasts_df, q), q


def is_covered(half_width_col: str = "q") -> Column:
    """Return whether the row's absolute error is within the half-width in `half_width_col`."""
    return absolute_error() <= F.col(half_width_col) + COVERAGE_TOLERANCE

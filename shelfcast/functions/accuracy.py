"""Forecast accuracy metrics over the columns `y_true`, `y_pred`, `y_lo` and `y_hi`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound on the sMAPE denominator, so that a zero forecast for zero demand has zero error.
_SMAPE_EPSILON = 1e-8


def forecast_error(forecast_col: str = "y_pred") -> Column:
    """Return forecast minus actual. Positive values indicate an over-forecast."""
    return F.col(forecast_col) - F.col("y_true")


def absolute_error() -> Column:
    """Return the absolute forecast error."""
    return F.abs(forecast_error())


def in_interval() -> Column:
    """Check whether the actual is within the prediction interval (inclusive); null if either bound is null."""
    has_bounds = F.col("y_lo").isNotNull() & F.col("y_hi").isNotNull()
    return F.when(has_bounds, F.col("y_true").between(F.col("y_lo"), F.col("y_hi")))


def share(condition: Column) -> Column:
    """Aggregate: fraction of rows (0 to 1) where `condition` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))


def mae() -> Column:
    """Aggregate: mean absolute error."""
    return F.avg(absolute_error()).alias("mae")


def rmse(forecast_col: str = "y_pred", name: str = "rmse") -> Column:
    """Aggregate: root mean squared error of `forecast_col`."""
    return F.sqrt(
        F.avg(forecast_error(forecast_col) * forecast_error(forecast_col))
    ).alias(name)


def smape() -> Column:
    """Aggregate: symmetric mean absolute percentage error, on a scale of 0 to 2, not in percent."""
    denominator = F.greatest(F.abs("y_true") + F.abs("y_pred"), F.lit(_SMAPE_EPSILON))
    return F.avg(2 * absolute_error() / denominator).alias("smape")


def bias() -> Column:
    """Aggregate: mean error."""
    return F.avg(forecast_error()).alias("bias")


def coverage() -> Column:
    """Aggregate: fraction of prediction intervals that contain the actual value."""
    return share(in_interval()).alias("coverage")


def mean_interval_width() -> Column:
    """Aggregate: mean prediction interval width."""
    return F.avg(F.col("y_hi") - F.col("y_lo")).alias("avg_interval_width")

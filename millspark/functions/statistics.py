"""Weighted moments, usable as aggregates or as window functions."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, greatest, lit


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def weighted_mean(
    value: Column, weight: Column, window: WindowSpec | None = None
) -> Column:
    return _apply_window(F.sum(weight * value), window) / _apply_window(
        F.sum(weight), window
    )


def weighted_sum_of_squares(
    value: Column, weight: Column, window: WindowSpec | None = None
) -> Column:
    """Compute the weighted sum of squared deviations from the weighted mean in a single pass.

    Subtracting the squared mean from the mean square causes catastrophic cancellation when the
    spread is small relative to the mean, as it is for most sensors. With k rows and weighted mean
    m, the equivalent form k * (cov(w*x, x) - m * cov(w, x)) is more numerically stable because
    Spark computes covariances from centred values.
    """
    cov_wx_x = _apply_window(covar_pop(weight * value, value), window)
    cov_w_x = _apply_window(covar_pop(weight, value), window)
    per_row = cov_wx_x - weighted_mean(value, weight, window) * cov_w_x
    return greatest(_apply_window(count(value), window) * per_row, lit(0.0))

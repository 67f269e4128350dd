"""Mergeable summary statistics, stored as structs of ``n``, ``mean`` and ``squares``.

``squares`` is the sum of squared deviations from the mean (M2). Unlike a raw sum of squares it is numerically
stable when the variance is small relative to the mean, and it is exactly zero for constant values.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def moments(column: str, window: WindowSpec | None = None) -> Column:
    """Compute the moments of a column's non-null values over a group or a window frame."""
    aggregates = [F.count(column), F.avg(column), F.var_pop(column), F.min(column)]
    n, mean, variance, min_value = (
        agg if window is None else agg.over(window) for agg in aggregates
    )
    # Averaging identical values can introduce floating-point error, which a merge would treat as variance.
    exact_mean = F.when(variance == 0, min_value).otherwise(mean)
    return F.struct(
        n.alias("n"), exact_mean.alias("mean"), (variance * n).alias("squares")
    )


def merge_moments(partials_col: str) -> Column:
    """Merge an array column of partial moments computed over disjoint sets.

    Uses the pairwise update of Chan, Golub and LeVeque (1979). Null and empty partials are skipped.
    """
    return F.expr(
        f"""
        aggregate(
            filter({partials_col}, one -> one.n > 0),
            named_struct('n', 0L, 'mean', 0D, 'squares', 0D),
            (total, one) -> named_struct(
                'n', total.n + one.n,
                'mean', total.mean + (one.mean - total.mean) * (one.n / (total.n + one.n)),
                'squares', total.squares + one.squares
                    + pow(one.mean - total.mean, 2) * total.n * (one.n / (total.n + one.n))))"""
    )

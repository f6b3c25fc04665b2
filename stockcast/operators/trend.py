"""Least-squares trend over each part's yearly totals, and the demand bounds.

With y_k the total of the k-th year (k = 1..n):

    Sx = n(n+1)/2     Sx2 = n(n+1)(2n+1)/6     A = n*Sx2 - Sx^2
    B  = n*sum(k*y_k) - Sx*Sy                  C = n*sum(y_k^2) - Sy^2
    slope     = B / A
    intercept = (Sy - slope*Sx) / n
    sse       = max(0, (A*C - B^2) / (n*A))    (the residual sum of squares)
    sst       = C / n                          (the total sum of squares)
    se        = sqrt(sse / (n-2)) / sqrt(A/n)  (standard error of the slope)
    r2        = 1 - sse/sst = B^2 / (A*C), NULL for a flat series

The integer moments B and C are formed exactly (38-digit decimals) and only
then divided, so the results do not depend on the order in which floating
point sums happen to be taken.

The bounds are the application's own, not textbook prediction intervals:
both use the standard error of the slope.

    next-year bounds  (n+1)*(slope +/- t_trend*se) + intercept
    mean bounds       round(Sy/n, 2) +/- t_mean*se

Everything here is a column expression over one row per part, so every part
is fitted in parallel inside one projection, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.config import ForecastConfig
from stockcast.functions.columns import EXACT, ratio_round


def _constants(n: int) -> tuple[int, int, int]:
    """Sx, Sx2 and A for x = 1..n."""
    sx = n * (n + 1) // 2
    sx2 = n * (n + 1) * (2 * n + 1) // 6
    return sx, sx2, n * sx2 - sx * sx


def _exact(v) -> Column:
    return (F.lit(v) if not isinstance(v, Column) else v).cast(EXACT)


def trend_columns(ys: list[Column]) -> dict[str, Column]:
    """Fit statistics for the series ``ys`` (oldest year first), as
    self-contained expressions (for use in a single projection)."""
    n = len(ys)
    sx, _, a = _constants(n)
    exact = [_exact(y) for y in ys]
    sy = exact[0]
    sxy = exact[0]
    sy2 = exact[0] * exact[0]
    for k, y in enumerate(exact[1:], start=2):
        sy, sxy, sy2 = sy + y, sxy + _exact(k) * y, sy2 + y * y
    b = (_exact(n) * sxy - _exact(sx) * sy).cast(EXACT)
    c = (_exact(n) * sy2 - sy * sy).cast(EXACT)
    return _fit_from_moments(n, sy.cast(EXACT), b, c)


def _fit_from_moments(n: int, sy: Column, b: Column, c: Column) -> dict[str, Column]:
    sx, _, a = _constants(n)
    a_lit = _exact(a)
    slope = b.cast("double") / F.lit(float(a))
    return {
        "slope": slope,
        "intercept": (sy.cast("double") - slope * F.lit(float(sx))) / F.lit(float(n)),
        "sse": F.greatest(F.lit(0.0), (a_lit * c - b * b).cast("double") / F.lit(float(n * a))),
        "sst": c.cast("double") / F.lit(float(n)),
        "r2": F.when(c == 0, F.lit(None).cast("double")).otherwise(ratio_round(b * b, a_lit * c, 4)),
        "mean_annual": ratio_round(sy, F.lit(n), 2),
    }


def with_trend(df: DataFrame, value_cols: list[str], cfg: ForecastConfig) -> DataFrame:
    """Add the fit and bound columns for the yearly columns ``value_cols``:
    slope, intercept, sse, sst, r2, mean_annual, se (unrounded), std_error,
    up_next, low_next, up_mean, low_mean.

    The exact moments Sy, B and C are computed once per row as intermediate
    columns; every statistic is then a short expression over them.
    """
    n = len(value_cols)
    if n != cfg.n_years:
        raise ValueError("one value column per forecast year is needed")
    sx, _, a = _constants(n)
    ys = [_exact(F.col(c)) for c in value_cols]
    moments = df.withColumns({
        "_sy": sum(ys[1:], ys[0]).cast(EXACT),
        "_sxy": sum((_exact(k) * y for k, y in enumerate(ys[1:], start=2)), ys[0]).cast(EXACT),
        "_sy2": sum((y * y for y in ys[1:]), ys[0] * ys[0]).cast(EXACT),
    })
    moments = moments.withColumns({
        "_b": (_exact(n) * F.col("_sxy") - _exact(sx) * F.col("_sy")).cast(EXACT),
        "_c": (_exact(n) * F.col("_sy2") - F.col("_sy") * F.col("_sy")).cast(EXACT),
    })
    fitted = moments.withColumns(_fit_from_moments(n, F.col("_sy"), F.col("_b"), F.col("_c")))
    fitted = fitted.withColumn("se", F.sqrt(F.col("sse") / F.lit((n - 2) * a / n)))
    steps = F.lit(float(n + 1))
    slope, se, mean = F.col("slope"), F.col("se"), F.col("mean_annual")
    return fitted.withColumns({
        "std_error": F.round(se, 2),
        "up_next": F.round(steps * (slope + F.lit(cfg.t_trend) * se) + F.col("intercept"), 2),
        "low_next": F.round(steps * (slope - F.lit(cfg.t_trend) * se) + F.col("intercept"), 2),
        "up_mean": F.round(mean + F.lit(cfg.t_mean) * se, 2),
        "low_mean": F.round(mean - F.lit(cfg.t_mean) * se, 2),
    }).drop("_sy", "_sxy", "_sy2", "_b", "_c")

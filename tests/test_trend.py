"""Golden vectors of the trend, bounds and days of cover, computed by hand
with exact arithmetic from the formulas in stockcast.operators.trend."""

from __future__ import annotations

import pytest

from stockcast.config import DEFAULT_CONFIG
from stockcast.operators.stock import days_of_cover_col
from stockcast.operators.trend import with_trend

# (yearly demand, quantity, mean, slope, intercept, r2, std_error,
#  (up_annual, low_annual), (up_avg, low_avg), (up_days, low_days))
GOLDEN = [
    ((10, 20, 30, 40, 50), 120, 30, 10, 0, 1.0, 0.0, (60.0, 60.0), (30.0, 30.0), (730, 730)),
    ((12, 15, 11, 19, 23), 100, 16, 2.6, 8.2, 0.676, 1.04, (29.90, 17.70), (17.70, 14.30), (1221, 2062)),
    ((7, 7, 7, 7, 7), 14, 7, 0, 7, None, 0.0, (7.0, 7.0), (7.0, 7.0), (730, 730)),
    ((50, 40, 30, 20, 10), 30, 30, -10, 60, 1.0, 0.0, (0.0, 0.0), (30.0, 30.0), (None, None)),
    ((0, 0, 0, 0, 10), 5, 2, 2, -4, 0.5, 1.15, (14.78, 1.22), (3.89, 0.11), (123, 1496)),
    ((40, 25, 20, 5, 0), 60, 18, -10, 48, 0.9709, 1.0, (-6.13, -17.87), (19.64, 16.36), (-3573, -1226)),
    ((5, -5, 0, 0, 0), 10, 0, -0.5, 1.5, 0.05, 1.26, (5.88, -8.88), (2.06, -2.06), (621, -411)),
]


@pytest.fixture(scope="module")
def fitted(spark):
    cols = [f"sale_{y}" for y in DEFAULT_CONFIG.years]
    rows = [(i, *g[0], g[1]) for i, g in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "i int, " + ", ".join(f"{c} bigint" for c in cols) + ", quantity bigint")
    out = with_trend(df, cols, DEFAULT_CONFIG)
    out = out.withColumn("up_days", days_of_cover_col("quantity", "up_next", 365)) \
             .withColumn("low_days", days_of_cover_col("quantity", "low_next", 365))
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(GOLDEN)))
def test_golden_vector(fitted, i):
    _, _, mean, slope, intercept, r2, se, annual, avg, days = GOLDEN[i]
    r = fitted[i]
    assert r["mean_annual"] == pytest.approx(mean)
    assert r["slope"] == pytest.approx(slope, abs=1e-12)
    assert r["intercept"] == pytest.approx(intercept, abs=1e-12)
    assert (r["r2"] is None) if r2 is None else r["r2"] == pytest.approx(r2)
    assert r["std_error"] == pytest.approx(se)
    assert (r["up_next"], r["low_next"]) == pytest.approx(annual)
    assert (r["up_mean"], r["low_mean"]) == pytest.approx(avg)
    assert (r["up_days"], r["low_days"]) == (days[0], days[1])


def test_residual_sum_equals_fit_identity(fitted):
    """sse is the residual sum of squares of the fitted line; r2 lies in [0, 1]."""
    for i, g in enumerate(GOLDEN):
        ys = g[0]
        r = fitted[i]
        residual = sum((y - (r["slope"] * k + r["intercept"])) ** 2 for k, y in enumerate(ys, start=1))
        assert r["sse"] == pytest.approx(residual, abs=1e-9)
        if r["r2"] is not None:
            assert 0.0 <= r["r2"] <= 1.0


def test_slope_agrees_with_spark_regression(spark):
    """The exact-moment slope and intercept equal Spark's regr_slope and
    regr_intercept within floating tolerance on random series."""
    import random
    from pyspark.sql import functions as F
    rnd = random.Random(7)
    cols = [f"sale_{y}" for y in DEFAULT_CONFIG.years]
    series = [[rnd.randint(-50, 500) for _ in cols] for _ in range(200)]
    wide = spark.createDataFrame([(i, *s) for i, s in enumerate(series)],
                                 "i int, " + ", ".join(f"{c} bigint" for c in cols))
    ours = with_trend(wide, cols, DEFAULT_CONFIG).select("i", "slope", "intercept")
    long = spark.createDataFrame([(i, k + 1, y) for i, s in enumerate(series) for k, y in enumerate(s)],
                                 "i int, x int, y bigint")
    theirs = long.groupBy("i").agg(F.regr_slope("y", "x").alias("rs"), F.regr_intercept("y", "x").alias("ri"))
    for r in ours.join(theirs, "i").collect():
        assert r["slope"] == pytest.approx(r["rs"], rel=1e-9, abs=1e-9)
        assert r["intercept"] == pytest.approx(r["ri"], rel=1e-9, abs=1e-9)

import numpy as np
from pyspark.sql import functions as F

from quillcast.operators import trend


def _weights(spark, m, degree):
    df = spark.range(m).select(F.col("id").alias("p"))
    w = trend.extrapolation_weight(F.col("p"), F.lit(m), F.lit(m), degree)
    return [r.w for r in df.select(w.alias("w")).orderBy("p").collect()]


def test_extrapolation_weights_window_five(spark):
    assert np.allclose(_weights(spark, 5, 1), [-0.4, -0.1, 0.2, 0.5, 0.8])
    assert np.allclose(_weights(spark, 5, 3), [-0.8, 2.2, -0.8, -2.8, 3.2])


def test_whole_series_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n = 3000
    y = 7 + 1e-4 * np.arange(n) + 0.05 * rng.standard_normal(n)
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(y)], "k string, d int, y double")
    idx = trend.index_series(df, ["k"], "d")
    got = np.array([r.trend for r in trend.fit_trend(idx, ["k"], "y", 3).orderBy("d").collect()])
    u = (np.arange(n) - (n - 1) / 2) / ((n - 1) / 2)
    ref = np.polynomial.polynomial.polyval(u, np.polynomial.polynomial.polyfit(u, y, 3))
    assert np.max(np.abs(got - ref)) < 1e-9


def _indexed(spark, y):
    df = spark.createDataFrame([("s", i, float(v), float(np.exp(v))) for i, v in enumerate(y)],
                               "k string, d int, y double, close double")
    return trend.index_series(df, ["k"], "d")


def test_rolling_origins_and_windows(spark):
    y = np.log(np.array([10, 11, 12.5, 12, 13, 15, 14, 16.0]))
    s = _indexed(spark, y)
    out = trend.rolling_trend_forecasts(s, ["k"], "y", "d", "close", 4,
                                        F.greatest(F.lit(3), F.col("n") - 3), F.col("n") - 2, 3)
    rows = {r.origin: r for r in out.collect()}
    assert sorted(rows) == [5, 6]
    coef = np.polyfit(np.arange(2, 6), y[2:6], 3)
    assert abs(rows[5].prediction - np.exp(np.polyval(coef, 6))) < 1e-8
    assert rows[5].actual == float(np.exp(y[6])) and rows[5].date == 6


def test_changing_later_rows_never_changes_an_origin(spark):
    rng = np.random.default_rng(5)
    y = np.log(100 + np.cumsum(rng.standard_normal(60)))
    y2 = y.copy()
    y2[41:] += 0.5
    args = (["k"], "y", "d", "close", 20, F.lit(10), F.col("n") - 2, 3)
    a = {r.origin: r.prediction for r in trend.rolling_trend_forecasts(_indexed(spark, y), *args).collect()}
    b = {r.origin: r.prediction for r in trend.rolling_trend_forecasts(_indexed(spark, y2), *args).collect()}
    assert all(abs(a[o] - b[o]) < 1e-12 for o in range(10, 40))
    coef = np.polyfit(np.arange(21, 41), y[21:41], 3)
    assert abs(a[40] - np.exp(np.polyval(coef, 41))) < 1e-8


def test_rolling_forecasts_equal_a_fit_of_each_window(spark):
    y = 5 + 0.1 * np.cumsum(np.random.default_rng(6).standard_normal(3000))
    s = _indexed(spark, y)
    for window, degree, first in ((504, 3, 3), (7, 2, 2), (4, 1, 1)):
        out = trend.rolling_trend_forecasts(s, ["k"], "y", "d", "close", window, F.lit(first), F.col("n") - 1, degree)
        rows = {r.origin: r for r in out.collect()}
        assert sorted(rows) == list(range(first, 3000))
        assert rows[2999].date is None and rows[2999].actual is None and rows[2999].origin_date == 2999
        for o in [*range(first, 3 * window, max(1, window // 9)), 2015, 2998]:
            own = y[max(0, o - window + 1):o + 1]
            u = np.arange(len(own)) - len(own)
            want = np.polynomial.Polynomial.fit(u, own, degree)(0)
            assert abs(np.log(rows[o].prediction) - want) < 1e-9
            assert o == 2999 or (rows[o].date, rows[o].actual) == (o + 1, float(np.exp(y[o + 1])))


def test_rolling_forecasts_copy_no_rows(spark):
    out = trend.rolling_trend_forecasts(_indexed(spark, [1.0, 2.0]), ["k"], "y", "d", None, 4, F.lit(1), F.lit(1), 1)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and plan.count("Exchange hashpartitioning") == 1

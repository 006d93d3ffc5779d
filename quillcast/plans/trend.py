"""Polynomial-trend studies: rolling backtests, whole-series fits and next-day forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.calendar import next_business_day
from quillcast.functions.numeric import safe_log
from quillcast.operators import frames, metrics, trend
from quillcast.plans.market import target_series
from quillcast.sources import market as mk
from quillcast.session import shared_path
from quillcast.sources.published import publish, stable_path
from quillcast.sources.sinks import overwrite_table, publish_forecast_csv
from quillcast.sources.tables import read_table

KEYS = ["symbol"]


def log_series(spark: SparkSession, data_dir: str, start: str | None = mk.DEFAULT_START,
               end: str | None = mk.DEFAULT_END) -> DataFrame:
    """Target closes with a positive value, as (symbol, date, close, y = log close, t, n)."""
    series = target_series(spark, data_dir, start, end).withColumn("y", safe_log("close"))
    return trend.index_series(series.filter(F.col("y").isNotNull()), KEYS, "date")


def trend_backtest(spark: SparkSession, data_dir: str, window: int = 504, origins: int = 325,
                   degree: int = 3) -> DataFrame:
    """Refit the trend at each of the newest ``origins`` origins and forecast the next close."""
    s = log_series(spark, data_dir)
    first = F.greatest(F.lit(degree).cast("long"), F.col("n") - origins - 1)
    out = trend.rolling_trend_forecasts(s, KEYS, "y", "date", "close", window, first,
                                        F.col("n") - 2, degree)
    return out.select("symbol", "origin", "date", "actual", "prediction")


def rolling_window_assignment(spark: SparkSession, data_dir: str, window: int = 504,
                              origins: int = 325) -> DataFrame:
    """Every (origin, row) pair where the row lies in the origin's training window."""
    s = trend.index_series(target_series(spark, data_dir), KEYS, "date")
    first = F.greatest(F.lit(0).cast("long"), F.col("n") - origins - 1)
    fan = trend.origin_fanout(s, window, first, F.col("n") - 2)
    dates = s.select("symbol", F.col("t").alias("origin"), F.col("date").alias("origin_date"))
    return fan.join(dates, ["symbol", "origin"]).select("symbol", "origin", "origin_date", "t",
                                                        "date")


def trend_fit_residuals(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Whole-history trend of each target's log close, with the residual per day."""
    s = log_series(spark, data_dir).filter(F.col("n") > degree)
    fit = trend.fit_trend(s, KEYS, "y", degree)
    return fit.select("symbol", "date", "t", F.col("y").alias("log_close"), "trend", "residual")


def trend_next_forecast(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Whole-history trend extrapolated one step, as a price."""
    out = trend.next_step_forecast(log_series(spark, data_dir), KEYS, "y", "date", None, degree)
    return out.select("symbol", "last_date", "next_date", F.col("prediction").alias("forecast"))


def next_day_trend_forecast(spark: SparkSession, data_dir: str, window: int = 504,
                            degree: int = 3) -> DataFrame:
    """Trend of the newest ``window`` rows extrapolated to the next business day."""
    out = trend.next_step_forecast(log_series(spark, data_dir), KEYS, "y", "date", window, degree)
    return out.select("symbol", "last_date", F.col("next_date").alias("date"), "prediction")


def forecast_residuals(spark: SparkSession, data_dir: str, last: int = 252) -> DataFrame:
    """Price-unit errors of the newest ``last`` trend backtest forecasts per symbol."""
    bt = trend_backtest(spark, data_dir)
    newest = frames.tail_rows(bt, KEYS, "date", last)
    return newest.select("symbol", "date", "actual", "prediction",
                         (F.col("actual") - F.col("prediction")).alias("residual"))


def trend_backtest_study(spark: SparkSession, data_dir: str, year: int = 2025,
                         out_dir: str | None = None) -> DataFrame:
    """The baseline study: 325 rolling trend forecasts per target, scored on one year.

    The per-origin forecast table and the newest 252 residuals per symbol are
    written (overwriting) to ``out_dir``, by default a new folder below the
    session's shared folder, and the scores are computed from the written
    forecasts.
    """
    out_dir = out_dir or shared_path(spark, "studies", "trend", unique=True)
    bt = trend_backtest(spark, data_dir).select("symbol", "origin", "date", "actual", "prediction")
    bt = overwrite_table(bt, f"{out_dir}/trend_backtest", spark)
    overwrite_table(frames.tail_rows(bt, KEYS, "date", 252).select(
        "symbol", "date", "actual", "prediction",
        (F.col("actual") - F.col("prediction")).alias("residual")),
        f"{out_dir}/trend_residuals", spark)
    scored = frames.filter_period(bt, "date", year)
    return metrics.score(scored, KEYS, "date", "actual", "prediction").select(
        "symbol", "rows", "mape", "directional_accuracy")


def daily_trend_forecast_refresh(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                                 window: int = 504, origins: int = 10, degree: int = 3,
                                 publish_dir: str | None = None) -> DataFrame:
    """The daily refresh with the trend model: 10 backtest rows plus the next business day.

    Symbols with fewer than ``window + origins`` rows fail validation and are
    left out; they are listed by :func:`failing_trend_symbols` and written to
    ``<publish_dir>/_failing_symbols``.  The table overwrites the published CSV forecasts in ``<publish_dir>/forecasts`` and
    becomes the current version of the published table ``<publish_dir>/table``, which is returned.  The folder is by
    default ``trend_forecasts`` of this data folder, the same in every run.
    """
    s = log_series(spark, data_dir, start=start, end=None)
    s = s.filter(F.col("n") >= window + origins)
    first = F.col("n") - origins - 1
    out = trend.rolling_trend_forecasts(s, KEYS, "y", "date", "close", window, first,
                                        F.col("n") - 1, degree)
    out = out.withColumn("date", F.coalesce("date", next_business_day("origin_date")))
    table = out.select("symbol", "date", "prediction", "actual")
    publish_dir = publish_dir or stable_path(spark, data_dir, "trend_forecasts")
    table = publish(table, f"{publish_dir}/table")
    publish_forecast_csv(table.withColumn("model", F.lit("trend")), f"{publish_dir}/forecasts")
    overwrite_table(failing_trend_symbols(spark, data_dir, start, window + origins),
                    f"{publish_dir}/_failing_symbols", spark)
    return table


def failing_trend_symbols(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                          need: int = 514) -> DataFrame:
    """Target symbols whose clean series from ``start`` is shorter than ``need`` rows."""
    s = log_series(spark, data_dir, start=start, end=None)
    counts = s.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    targets = mk.symbols_with_role(read_table(spark, data_dir, "instruments")).select("symbol")
    return (targets.join(counts, "symbol", "left").fillna(0, ["rows"])
            .filter(F.col("rows") < need))

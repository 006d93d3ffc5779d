"""Jobs whose purpose includes writing: they overwrite their tables and return what they wrote."""

import os

import pytest

from quillcast.plans import market, news, trend
from quillcast.sources.sinks import read_forecast_csv


def test_hard_history_check_fails_the_job(spark, sf001):
    ok = market.history_sufficiency_check(spark, sf001, hard=True)
    assert ok.count() >= 1
    with pytest.raises(Exception):
        market.history_sufficiency_check(spark, sf001, train=100000, hard=True).collect()


def test_trend_study_writes_forecasts_and_residuals(spark, sf001, scratch):
    scores = trend.trend_backtest_study(spark, sf001, out_dir=scratch).collect()
    assert scores and all(r.rows > 0 for r in scores)
    written = spark.read.parquet(f"{scratch}/trend_backtest")
    assert written.count() == trend.trend_backtest(spark, sf001).count()
    resid = spark.read.parquet(f"{scratch}/trend_residuals")
    assert resid.groupBy("symbol").count().collect()[0]["count"] <= 252


def test_daily_trend_refresh_publishes_and_reports(spark, sf001, scratch):
    table = trend.daily_trend_forecast_refresh(spark, sf001, publish_dir=scratch)
    rows = table.collect()
    assert len(rows) % 11 == 0 and sum(r.actual is None for r in rows) == len(rows) // 11
    back = read_forecast_csv(spark, f"{scratch}/forecasts").collect()
    assert sorted((r.symbol, r.date, r.prediction) for r in back) == sorted(
        (r.symbol, r.date, r.prediction) for r in rows)
    assert any(name.startswith("symbol=") for name in os.listdir(f"{scratch}/forecasts"))
    assert spark.read.parquet(f"{scratch}/_failing_symbols").count() == 0


def test_history_rebuild_overwrites_its_table(spark, sf001, scratch):
    first = sorted(map(tuple, news.sentiment_history_rebuild(spark, sf001, out_dir=f"{scratch}/h").collect()))
    again = sorted(map(tuple, news.sentiment_history_rebuild(spark, sf001, out_dir=f"{scratch}/h").collect()))
    assert first == again and len(first) == spark.read.parquet(f"{scratch}/h").count()

"""Every job on the odd tables (nulls, repeats, repeated keys): keys unique, plans distributed."""

import pytest
from pyspark.sql import functions as F
from quillcast.sources.published import read_published
from quillcast.plans import forecasts, market, news, panel, trend


def test_news_merge_rerun_is_idempotent(spark, odd, scratch):
    store = f"{scratch}/history"
    first = news.incremental_sentiment_merge(spark, odd, store=store)
    rows = sorted(map(tuple, first.collect()))
    again = news.merge_sentiment(read_published(spark, store), news.daily_sentiment_index(spark, odd))
    assert sorted(map(tuple, again.collect())) == rows


def test_rows_after_the_cut_match_the_panel_rules(spark, sf001):
    pnl = panel.trading_day_panel(spark, sf001)
    assert pnl.filter(F.col("target").isNull()).count() == 0
    assert pnl.filter(F.col("date") < "2023-01-01").count() == 0
    shapes = {r.stage: r for r in panel.join_shape_profile(spark, sf001).collect()}
    assert shapes["before"].rows == shapes["after"].rows
    assert shapes["after"].columns == shapes["before"].columns + 1


def test_feature_count(spark, sf001):
    assert len(panel.feature_columns(True)) == 48 and len(panel.feature_columns(False)) == 44


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [trend.trend_backtest, market.align_daily_series,
                                 news.daily_sentiment_index, forecasts.published_forecast_scoring,
                                 panel.trading_day_panel])
def test_builtin_plans_have_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_dates(spark, sf001):
    df = market.select_closes(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2004-11-01)" in plan
    assert "open" not in plan.split("ReadSchema:")[1].split("\n")[0]

"""Jobs compared with SQL statements of their expected results, run by DuckDB over the same parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from quillcast.plans import forecasts, market, news, panel

TABLES = ["articles", "page_log", "observations", "bars", "instruments", "sentiment_history",
          "lexicon", "forecast_log"]

CASES = [
    ("select_closes", market.select_closes, market.SELECT_CLOSES_SQL),
    ("latest_bar_corrections", market.latest_bar_corrections, market.CURRENT_BARS_SQL),
    ("select_macro_observations", market.select_macro_observations, market.CURRENT_OBSERVATIONS_SQL),
    ("chart_value_bounds", market.chart_value_bounds, market.CHART_VALUE_BOUNDS_SQL),
    ("time_index", market.time_index, market.TIME_INDEX_SQL),
    ("log_polynomial_terms", market.log_polynomial_terms, market.LOG_POLYNOMIAL_TERMS_SQL),
    ("next_business_day", market.next_business_day, market.NEXT_BUSINESS_DAY_SQL),
    ("every_other_row", market.every_other_row, market.EVERY_OTHER_ROW_SQL),
    ("price_direction", market.price_direction, market.PRICE_DIRECTION_SQL),
    ("latest_rows_per_series", market.latest_rows_per_series, market.LATEST_ROWS_SQL),
    ("first_rows_per_series", market.first_rows_per_series, market.FIRST_ROWS_SQL),
    ("history_sufficiency_check", market.history_sufficiency_check, market.HISTORY_SUFFICIENCY_SQL),
    ("align_daily_series", market.align_daily_series, market.ALIGN_DAILY_SERIES_SQL),
    ("filter_forecast_period", forecasts.filter_forecast_period, forecasts.FORECAST_PERIOD_SQL),
    ("current_forecast_publications", forecasts.current_forecast_publications,
     forecasts.CURRENT_PUBLICATIONS_SQL),
    ("forecast_table_assembly", forecasts.forecast_table_assembly, forecasts.FORECAST_TABLE_SQL),
    ("forecast_mape", forecasts.forecast_mape, forecasts.FORECAST_MAPE_SQL),
    ("directional_accuracy", forecasts.directional_accuracy, forecasts.DIRECTIONAL_ACCURACY_SQL),
    ("published_forecast_scoring", forecasts.published_forecast_scoring, forecasts.PUBLISHED_SCORING_SQL),
    ("forecast_error_summary", forecasts.forecast_error_summary, forecasts.FORECAST_ERROR_SQL),
    ("load_sentiment_history", news.load_sentiment_history, news.LOAD_SENTIMENT_HISTORY_SQL),
    ("union_article_shards", news.union_article_shards, news.UNION_ARTICLE_SHARDS_SQL),
    ("weekend_sentiment_coverage", news.weekend_sentiment_coverage, news.WEEKEND_COVERAGE_SQL),
    ("sentiment_rolling_mean", news.sentiment_rolling_mean, news.SENTIMENT_ROLLING_MEAN_SQL),
    ("month_fetch_ranges", news.month_fetch_ranges, news.MONTH_FETCH_RANGES_SQL),
    ("forward_fill_series", market.forward_fill_series, market.FORWARD_FILL_SQL),
    ("month_end_last_value", market.month_end_last_value, market.MONTH_END_LAST_SQL),
    ("lagged_yoy_growth", market.lagged_yoy_growth, market.LAGGED_YOY_SQL),
    ("attach_sentiment_exact", news.attach_sentiment_exact, news.ATTACH_EXACT_SQL),
    ("attach_sentiment_asof", news.attach_sentiment_asof, news.ATTACH_ASOF_SQL),
    ("ingest_cutoff_date", news.ingest_cutoff_date, news.INGEST_CUTOFF_SQL),
    ("model_comparison", forecasts.model_comparison, forecasts.MODEL_COMPARISON_SQL),
    ("naive_baseline_comparison", forecasts.naive_baseline_comparison, forecasts.NAIVE_BASELINE_SQL),
    ("dashboard_feed", forecasts.dashboard_feed, forecasts.DASHBOARD_FEED_SQL),
    ("flatten_page_responses", news.flatten_page_responses, news.FLATTEN_PAGES_SQL),
    ("complete_fetch_batches", news.complete_fetch_batches, news.MONTH_STATES_SQL),
    ("fetch_resume_point", news.fetch_resume_point, news.RESUME_POINT_SQL),
    ("news_backfill_landing", news.news_backfill_landing, news.LANDING_SQL),
    ("panel_exploration_report", panel.panel_exploration_report, panel.EXPLORATION_CORRELATION_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, duck, data_root, sf, name, job, sql):
    folder = os.path.join(data_root, sf)
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = job(spark, folder)
    got = _rows(df.collect())
    ref = duck.execute(f"SELECT {', '.join(df.columns)} FROM ({sql}) q").fetchall()
    assert _same(got, _rows(ref))

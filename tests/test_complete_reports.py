"""Reports name every target, and publications and stored tables hold what they should."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from quillcast.plans import daily, forecasts, market, news
from quillcast.sources.published import read_published
from quillcast.sources.csv_files import ARTICLE_FIELDS, read_csv_contents
from quillcast.sources.sinks import publish_forecast_csv, read_forecast_csv
from quillcast.sources.tables import read_table


@pytest.fixture()
def with_new_target(spark, sf001, scratch):
    """The small tables plus a target that has no bars and no sentiment yet."""
    for name in ("bars", "sentiment_history", "articles", "lexicon"):
        read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    listed = read_table(spark, sf001, "instruments")
    new = spark.createDataFrame([("AUNEW", "MNEW", "target", None, None, None, "gold mnew")], listed.schema)
    listed.union(new).write.parquet(f"{scratch}/instruments.parquet")
    return scratch


def test_targets_without_rows_are_reported(spark, with_new_target):
    row = {r.symbol: r for r in market.history_sufficiency_check(spark, with_new_target).collect()}["AUNEW"]
    assert (row.rows, row.enough, row.first_kept, row.last_date) == (0, False, None, None)
    with pytest.raises(PySparkException):
        market.history_sufficiency_check(spark, with_new_target, hard=True).collect()
    row = {r.symbol: r for r in news.weekend_sentiment_coverage(spark, with_new_target).collect()}["AUNEW"]
    assert tuple(row)[2:] == (0, 0, 0, 0)
    areas = spark.createDataFrame([("A",), ("B",)], "area string")
    assert [tuple(r) for r in daily.failing_areas(areas.limit(0), areas, 1).orderBy("area").collect()] == [("A", 0), ("B", 0)]


def test_symbols_that_drop_out_are_no_longer_published(spark, scratch):
    schema = "symbol string, model string, date date, prediction double, actual double"
    rows = [(s, "trend", dt.date(2025, 1, 2), 1.25, None) for s in "ab"]
    publish_forecast_csv(spark.createDataFrame(rows, schema), f"{scratch}/out")
    publish_forecast_csv(spark.createDataFrame(rows[1:], schema), f"{scratch}/out")
    assert [tuple(r) for r in read_forecast_csv(spark, f"{scratch}/out").collect()] == rows[1:]


def test_a_result_outlives_a_run_on_other_input(spark, sf001, sf01):
    first = news.news_backfill_landing(spark, sf001)
    count = first.count()
    news.news_backfill_landing(spark, sf01)
    assert first.count() == count
    assert forecasts.publish_forecast_csv_job(spark, sf001).count() > 0


def test_stored_sentiment_keeps_days_of_earlier_runs(spark, with_new_target, scratch):
    store = f"{scratch}/merged"
    days = lambda df: {(r.topic, r.date): r.sentiment for r in df.collect()}
    first = days(news.incremental_sentiment_merge(spark, with_new_target, store))
    arts = read_table(spark, with_new_target, "articles")
    later = f"{scratch}/later"
    for name in ("sentiment_history", "lexicon"):
        read_table(spark, with_new_target, name).write.parquet(f"{later}/{name}.parquet")
    arts.limit(5).write.parquet(f"{later}/articles.parquet")
    second = news.incremental_sentiment_merge(spark, later, store)
    assert days(second).keys() == first.keys() and days(read_published(spark, store)) == days(second)
    assert days(news.incremental_sentiment_merge(spark, later, store)) == days(second)


def test_csv_files_are_read_by_header(spark):
    # made-up files: other column orders, quoted line breaks, doubled quotes, a final backslash
    files = [(1, "p", "articles", "t", 'abstract,_id,extra\n" a,\n\n""b"" \\",x1,9\n"",x2,\n'), (2, "q", "articles", "u", "_id,headline.main,pub_date\n"),
             (3, "r", "articles", "u", "_id,headline.main,pub_date\nx3,H,2024\n"), (4, "s", "sentiment", "u", ",date,sentiment\n0,2024-01-02,\n")]
    table = spark.createDataFrame(files, "file_id long, path string, kind string, topic string, content string")
    got = sorted(tuple(r) for r in read_csv_contents(table, "articles", ARTICLE_FIELDS).collect())
    assert got == [(1, "t", "x1", None, ' a,\n\n"b" \\', None), (1, "t", "x2", None, None, None), (3, "u", "x3", "2024", None, "H")]

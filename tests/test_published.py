"""Published tables: whole replacements, upserts by part, and results that outlive later runs."""

import os

from quillcast.sources.published import publish, read_published, upsert

SCHEMA = "topic string, date date, sentiment double"


def rows(df):
    return sorted((r.topic or "", str(r.date), r.sentiment) for r in df.collect())


def frame(spark, values):
    return spark.createDataFrame(values, "topic string, date string, sentiment double").selectExpr("topic", "cast(date as date) as date", "sentiment")


def files(root):
    return {name for _, _, names in os.walk(f"{root}/data") for name in names if name.endswith(".parquet")}


def test_the_newest_publication_is_read_and_earlier_results_stay(spark, scratch):
    assert read_published(spark, scratch) is None
    first = publish(spark.range(3), scratch)
    second = publish(spark.range(7), scratch)
    assert first.count() == 3 and second.count() == 7 and read_published(spark, scratch).count() == 7
    assert publish(spark.range(0), scratch).count() == 0 and read_published(spark, scratch).columns == ["id"]


def test_an_upsert_writes_only_the_parts_that_change(spark, scratch):
    month = "date_format(date, 'yyyy-MM')"
    start = frame(spark, [("a", "2024-01-05", 0.1), ("a", "2024-02-05", 0.2), ("b", "2024-02-06", None), (None, None, 0.9)])
    fresh = frame(spark, [("a", "2024-02-05", 0.5), ("b", "2024-03-01", 0.6), ("a", "2024-01-05", 0.1)])
    merged = [("", "None", 0.9), ("a", "2024-01-05", 0.1), ("a", "2024-02-05", 0.5), ("b", "2024-02-06", None), ("b", "2024-03-01", 0.6)]
    first = upsert(fresh, scratch, ["topic", "date"], month, initial=start)
    assert rows(first) == merged
    before = files(scratch)
    assert rows(upsert(fresh, scratch, ["topic", "date"], month, initial=start)) == merged and files(scratch) == before
    again = upsert(frame(spark, [("b", "2024-03-01", 0.7), (None, None, 0.9)]), scratch, ["topic", "date"], month)
    assert rows(again) == [*merged[:-1], ("b", "2024-03-01", 0.7)] == rows(read_published(spark, scratch))
    assert len(files(scratch) - before) == 1 and rows(first) == merged


def test_an_upsert_of_nothing_makes_an_empty_table(spark, scratch):
    none = frame(spark, [("a", "2024-01-05", 0.1)]).limit(0)
    assert upsert(none, scratch, ["topic", "date"], "month(date)").count() == 0
    assert read_published(spark, scratch).columns == ["topic", "date", "sentiment"]

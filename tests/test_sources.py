import datetime as dt

import pytest
from pyspark.sql import types as T

from quillcast.plans import forecasts, news
from quillcast.sources.sinks import overwrite_table, publish_forecast_csv, read_forecast_csv, write_csv
from quillcast.sources.tables import read_dated_csv, read_table

SENT = T.StructType([T.StructField("date", T.DateType()), T.StructField("sentiment", T.DoubleType())])


def test_dated_csv_round_trip_with_ordinal(spark, scratch):
    rows = [(0, dt.date(2024, 1, 2), 0.25), (1, dt.date(2024, 1, 3), None), (2, dt.date(2024, 1, 6), -0.1)]
    df = spark.createDataFrame(rows, "_c0 long, date date, sentiment double")
    write_csv(df, f"{scratch}/s")
    back = read_dated_csv(spark, f"{scratch}/s", SENT, ordinal=True)
    assert sorted(map(tuple, back.collect())) == sorted((d, s) for _, d, s in rows)


def test_dated_csv_rejects_bad_values(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("date,sentiment\n2024-01-02,0.5\nnot-a-date,0.1\n")
    with pytest.raises(Exception):
        read_dated_csv(spark, f"{scratch}/bad.csv", SENT).collect()


def test_published_csv_round_trip_is_exact_and_repeatable(spark, sf001, scratch):
    table = forecasts.forecast_table_assembly(spark, sf001).select(
        "symbol", "model", "date", "prediction", "actual")
    out = f"{scratch}/pub"
    publish_forecast_csv(table, out)
    first = sorted(map(tuple, read_forecast_csv(spark, out).collect()))
    publish_forecast_csv(table, out)
    again = sorted(map(tuple, read_forecast_csv(spark, out).collect()))
    assert first == again == sorted(map(tuple, table.collect()))


def test_article_shards_union_by_name(spark, sf001, scratch):
    arts = read_table(spark, sf001, "articles")
    a = arts.filter("shard = 'daily'").select("article_id", "topic", "pub_date", "abstract", "shard")
    b = arts.filter("shard <> 'daily'").select("fetched_at", "shard", "abstract", "pub_date", "topic",
                                               "article_id")
    overwrite_table(a, f"{scratch}/a")
    overwrite_table(b, f"{scratch}/b")
    union = news.union_article_shards(spark, sf001, [f"{scratch}/a", f"{scratch}/b"])
    assert union.count() == arts.count()
    assert union.filter("shard = 'daily' AND fetched_at IS NULL").count() == a.count()

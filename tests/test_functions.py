import datetime as dt

from pyspark.sql import functions as F

from quillcast.functions import calendar as cal
from quillcast.functions.numeric import nan_to_null, safe_log


def test_month_requests_clip_both_ends(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), dt.date(2024, 3, 10))], "s date, e date")
    rows = df.select(F.explode(cal.month_requests("s", "e")).alias("m")).select(
        cal.yyyymmdd("m.begin").alias("b"), cal.yyyymmdd("m.end").alias("e")).collect()
    assert [(r.b, r.e) for r in rows] == [("20240115", "20240131"), ("20240201", "20240229"),
                                          ("20240301", "20240310")]


def test_month_requests_empty_when_reversed(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), dt.date(2024, 1, 1))], "s date, e date")
    assert df.select(F.size(cal.month_requests("s", "e")).alias("n")).first().n == 0


def test_previous_local_day_new_york(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10, 3, 0),)], "ts timestamp")
    assert df.select(cal.previous_local_day("ts").alias("d")).first().d == dt.date(2024, 1, 8)


def test_next_business_day_weekend_goes_to_monday(spark):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.n for r in df.select(cal.next_business_day("d").alias("n")).orderBy("d").collect()]
    assert got == [dt.date(2024, 3, 4)] * 3 + [dt.date(2024, 3, 5)]


def test_event_date_keeps_written_offset_and_rejects_bad_text(spark):
    texts = ["2024-03-05T22:00:00-0500", "2024-03-05T23:30:00+0200", "2024-03-05T01:00:00Z",
             "2025-02-30T10:00:00+0000", "2024-13-01T10:00:00+0000", "yesterday", "", None,
             "2025/02/30", "NaT"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(cal.event_date("t").alias("d")).collect()]
    assert got[:3] == [dt.date(2024, 3, 5)] * 3
    assert got[3:] == [None] * 7


def test_period_bounds():
    assert cal.period_bounds(2025) == ("2025-01-01", "2026-01-01")
    assert cal.period_bounds(2025, 12) == ("2025-12-01", "2026-01-01")


def test_nan_and_log_guards(spark):
    df = spark.createDataFrame([(float("nan"),), (0.0,), (-1.0,), (None,), (2.0,)], "x double")
    got = df.select(nan_to_null("x").alias("a"), safe_log("x").alias("b")).collect()
    assert got[0].a is None and got[1].b is None and got[2].b is None and got[3].a is None
    assert abs(got[4].b - 0.6931471805599453) < 1e-15

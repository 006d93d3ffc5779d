import datetime as dt

from quillcast.operators import align, frames, windows


def test_forward_fill_skips_null_and_nan(spark):
    vals = [None, 1.0, None, float("nan"), 3.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, t int, v double")
    out = windows.forward_fill(df, ["k"], "t", ["v"], suffix="_f").orderBy("t").collect()
    assert [r.v_f for r in out] == [None, 1.0, 1.0, 1.0, 3.0]
    again = windows.forward_fill(windows.forward_fill(df, ["k"], "t", ["v"]), ["k"], "t", ["v"])
    assert [r.v for r in again.orderBy("t").collect()] == [None, 1.0, 1.0, 1.0, 3.0]


def test_rolling_mean_counts_rows_not_days(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 2, 1), dt.date(2024, 6, 1)]
    df = spark.createDataFrame([("a", d, float(i + 1)) for i, d in enumerate(days)],
                               "k string, d date, v double")
    out = windows.rolling_mean(df, ["k"], "d", "v", 3, 1, "m").orderBy("d").collect()
    assert [r.m for r in out] == [1.0, 1.5, 2.0, 3.0]


def test_direction_and_time_index_per_key(spark):
    rows = [("a", 0, 1.0), ("a", 1, 2.0), ("a", 2, 2.0), ("a", 3, 1.0), ("b", 0, 5.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    out = windows.direction(df, ["k"], "t", "v").orderBy("k", "t").collect()
    assert [r.direction for r in out] == [None, 1, 0, -1, None]
    idx = windows.time_index(df, ["k"], "v", "i").orderBy("k", "t").collect()
    assert sorted(r.i for r in idx if r.k == "a") == [0, 1, 2, 3]


def test_lagged_yoy_example(spark):
    months = []
    d = dt.date(2023, 1, 1)
    while d <= dt.date(2024, 2, 1):
        months.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    obs = [("cpi", "A", m, 110.0 if m == dt.date(2024, 1, 1) else 100.0) for m in months]
    df = spark.createDataFrame(obs, "series string, area string, date date, value double")
    monthly = align.month_end_last(df, ["series", "area"], "date", "value")
    out = {r.month_end: r.yoy for r in align.lagged_yoy(monthly, ["series", "area"]).collect()}
    assert out[dt.date(2024, 2, 29)] == 10.0
    assert all(v is None for k, v in out.items() if k < dt.date(2024, 2, 29))


def test_month_end_last_fills_missing_months_with_null(spark):
    rows = [("s", "A", dt.date(2024, 1, 3), 1.0), ("s", "A", dt.date(2024, 1, 20), None),
            ("s", "A", dt.date(2024, 4, 2), 4.0)]
    df = spark.createDataFrame(rows, "series string, area string, date date, value double")
    out = align.month_end_last(df, ["series", "area"]).orderBy("month_end").collect()
    assert [(r.month_end, r.value) for r in out] == [
        (dt.date(2024, 1, 31), 1.0), (dt.date(2024, 2, 29), None), (dt.date(2024, 3, 31), None),
        (dt.date(2024, 4, 30), 4.0)]


def test_exact_and_asof_attach(spark):
    fri, sun, mon = dt.date(2024, 3, 1), dt.date(2024, 3, 3), dt.date(2024, 3, 4)
    days = spark.createDataFrame([("X", fri), ("X", mon)], "k string, date date")
    sent = spark.createDataFrame([("X", fri, 0.1), ("X", sun, 0.9)], "k string, date date, s double")
    exact = {r.date: r.s for r in align.attach_exact(days, sent, ["k"], "date", ["s"]).collect()}
    asof = {r.date: r.s for r in align.attach_asof(days, sent, ["k"], "date", ["s"]).collect()}
    assert exact[mon] == 0.1 and asof[mon] == 0.9
    assert exact[fri] == asof[fri] == 0.1


def test_append_keeps_duplicates_and_upsert_replaces(spark):
    d = dt.date(2024, 1, 2)
    hist = spark.createDataFrame([("t", d, 0.5), ("t", dt.date(2024, 1, 1), 0.2)],
                                 "topic string, date date, sentiment double")
    fresh = spark.createDataFrame([("t", d, -0.3)], "topic string, date date, sentiment double")
    assert frames.append_history(hist, fresh).count() == 3
    merged = frames.upsert_history(hist, fresh, ["topic", "date"])
    rows = {r.date: (r.sentiment, r.source) for r in merged.collect()}
    assert rows[d] == (-0.3, "fresh") and len(rows) == 2
    again = frames.upsert_history(merged.drop("source"), fresh, ["topic", "date"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_tail_and_head_rows(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 0)], "k string, t int")
    tail = frames.tail_rows(df, ["k"], "t", 3).collect()
    assert sorted((r.k, r.t, r.rn) for r in tail) == [("a", 7, 3), ("a", 8, 2), ("a", 9, 1), ("b", 0, 1)]
    head = frames.head_rows(df, ["k"], "t", 2).collect()
    assert sorted((r.k, r.t) for r in head) == [("a", 0), ("a", 1), ("b", 0)]

import datetime as dt
import json

from quillcast.sources import news

SCHEMA = ("fetch_id bigint, run_id bigint, topic string, begin_date date, end_date date, page int, "
          "status int, attempts int, body string, fetched_at timestamp")


def _body(ids):
    # made-up search responses for the test
    return json.dumps({"status": "OK", "response": {"docs": [
        {"_id": i, "abstract": f"text {i}", "pub_date": "2024-01-02T10:00:00+0000",
         "headline": {"main": f"h {i}"}, "web_url": f"u/{i}"} for i in ids], "meta": {}}})


def _log(spark, rows):
    full = [(fid, run, "t", b, e, page, status, 1, body, dt.datetime(2024, 5, 1, 0, 0, fid))
            for fid, run, b, e, page, status, body in rows]
    return spark.createDataFrame(full, SCHEMA)


JAN = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
FEB = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
MAR = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def test_partial_month_kept_and_rate_limit_drops_the_rest(spark):
    rows = [(1, 9, *JAN, 0, 200, _body(["a1", "a2"])), (2, 9, *JAN, 1, 500, "<html>x</html>"),
            (3, 9, *FEB, 0, 200, _body(["b1"])), (4, 9, *FEB, 1, 429, None),
            (5, 9, *MAR, 0, 200, _body(["c1"])), (6, 9, *MAR, 1, 200, _body([])),
            (1, 9, *JAN, 0, 200, _body(["a1", "a2"]))]
    log = _log(spark, rows)
    docs = sorted(r.doc_id for r in news.landed_docs(log).collect())
    assert docs == ["a1", "a2"]
    states = {r.begin_date.month: (r.state, r.kept, r.pages_used, r.docs)
              for r in news.month_decisions(log).collect()}
    assert states == {1: ("partial", True, 1, 2), 2: ("failed", False, 1, 1), 3: ("skipped", False, 1, 1)}


def test_month_ends_at_first_empty_page_and_after_page_four(spark):
    rows = [(10 + p, 7, *JAN, p, 200, _body([f"p{p}"])) for p in range(6)]
    rows += [(30, 7, *FEB, 0, 200, _body(["f0"])), (31, 7, *FEB, 1, 200, '{"status": "OK"}'),
             (32, 7, *FEB, 2, 200, _body(["late"]))]
    got = sorted(r.doc_id for r in news.landed_docs(_log(spark, rows)).collect())
    assert got == ["f0", "p0", "p1", "p2", "p3", "p4"]


def test_escaped_and_raw_unicode_decode_alike(spark):
    raw = '{"response": {"docs": [{"_id": "x", "abstract": "café “q”"}]}}'
    esc = '{"response": {"docs": [{"_id": "x", "abstract": "caf\\u00e9 \\u201cq\\u201d"}]}}'
    log = _log(spark, [(1, 1, *JAN, 0, 200, raw), (2, 1, *JAN, 1, 200, esc), (3, 1, *JAN, 2, 200, "not json")])
    flat = news.response_docs(log).collect()
    assert sorted(r.fetch_id for r in flat) == [1, 2]
    assert len({r.abstract for r in flat}) == 1


def test_complete_articles_rules(spark):
    rows = [(1, "ok", "2024-01-02T10:00:00+0000"), (2, "   ", "2024-01-02T10:00:00+0000"),
            (3, None, "2024-01-02T10:00:00+0000"), (4, "text", "2025-02-30T10:00:00+0000"),
            (5, "text", None), (6, " \t", "2024-01-02T10:00:00Z"), (7, "t", "2024-01-02T10:00:00Z")]
    df = spark.createDataFrame(rows, "article_id bigint, abstract string, pub_date string")
    assert sorted(r.article_id for r in news.complete_articles(df).collect()) == [1, 7]

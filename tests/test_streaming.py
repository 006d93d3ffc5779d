"""Streams fed file by file (late corrections in later files, a stop and a restart)."""

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from quillcast.plans import forecasts, market, news
from quillcast.sources import news as news_src
from quillcast.sources.tables import SCHEMAS, read_table
from quillcast.streaming import jobs


def _split(df, column, folder, parts):
    """Write ``df`` as ``parts`` files ordered by ``column``, one file per arrival."""
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(1, parts + 1)]


def _same(a, b):
    cols = a.columns
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*cols).collect()))


def _land(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(target, f"{os.path.basename(p)}-{name}"))


def test_bar_stream_with_restart_equals_batch(spark, sf001, scratch):
    bars = read_table(spark, sf001, "bars")
    parts = _split(bars, "ingested_at", f"{scratch}/parts", 6)
    src = f"{scratch}/landing"
    _land(parts[:3], src)
    state = f"{scratch}/state"
    jobs.stream_bar_corrections(spark, sf001, state_dir=state, source=src, max_files=1)
    _land(parts[3:], src)
    out = jobs.stream_bar_corrections(spark, sf001, state_dir=state, source=src)
    assert _same(out, market.latest_bar_corrections(spark, sf001))


def test_sentiment_stream_counts_late_copies_once(spark, sf001, scratch):
    arts = read_table(spark, sf001, "articles")
    parts = _split(arts, "fetched_at", f"{scratch}/parts", 4)
    src = f"{scratch}/landing"
    _land(parts[:2], src)
    jobs.stream_daily_sentiment(spark, sf001, state_dir=f"{scratch}/state", source=src)
    _land(parts[2:], src)
    out = jobs.stream_daily_sentiment(spark, sf001, state_dir=f"{scratch}/state", source=src)
    ref = news.daily_sentiment_index(spark, sf001)
    a = {(r.topic, r.date): (round(r.sentiment, 9), r.n_articles) for r in out.collect()}
    b = {(r.topic, r.date): (round(r.sentiment, 9), r.n_articles) for r in ref.collect()}
    assert a == b


def test_sentiment_stream_moves_articles_between_days_without_a_call_per_article(spark, scratch):
    # Articles made up for the test: one is corrected to another day, one comes again unchanged, then in an older version.
    batches = [[(1, "2024-01-01", "good", 10), (2, "2024-01-01", "bad", 10), (3, "2024-01-03", "good", 10)],
               [(1, "2024-01-02", "bad", 12), (2, "2024-01-01", "bad", 10)],
               [(1, "2024-01-05", "good", 11), (3, "2024-01-03", "bad", 13), (3, "2024-01-03", "bad", 13)]]
    spark.createDataFrame([("good", 2.0, "word"), ("bad", -2.0, "word")], SCHEMAS["lexicon"]).write.parquet(f"{scratch}/lexicon.parquet")
    for rows in batches:
        articles = [(i, "gold", f"{day}T12:00:00+0000", text, None, None, None, 1, "a", datetime(2024, 2, hour)) for i, day, text, hour in rows]
        spark.createDataFrame(articles, SCHEMAS["articles"]).coalesce(1).write.mode("append").parquet(f"{scratch}/articles.parquet")
        out = jobs.stream_daily_sentiment(spark, scratch, state_dir=f"{scratch}/state")
    score = 2 / 19 ** 0.5
    assert {(str(r.date), round(r.sentiment, 4), r.n_articles) for r in out.collect()} == {
        (f"2024-01-0{day}", -round(score, 4), 1) for day in (1, 2, 3)}
    with open(f"{scratch}/state/days-checkpoint/state/0/_metadata/metadata") as about:
        assert "stateStoreSave" in about.read()  # Spark's own aggregate


def test_scoring_stream_waits_for_late_closes(spark, sf001, scratch):
    fc = read_table(spark, sf001, "forecast_log")
    bars = read_table(spark, sf001, "bars")
    fparts = _split(fc, "published_at", f"{scratch}/fparts", 3)
    bparts = _split(bars, "ingested_at", f"{scratch}/bparts", 3)
    fsrc, bsrc = f"{scratch}/f", f"{scratch}/b"
    _land(fparts, fsrc)
    _land(bparts[:1], bsrc)
    state = f"{scratch}/state"
    jobs.stream_forecast_scoring(spark, sf001, state, fsrc, bsrc)
    _land(bparts[1:], bsrc)
    out = jobs.stream_forecast_scoring(spark, sf001, state, fsrc, bsrc)
    ref = forecasts.published_forecast_scoring(spark, sf001)
    a = {(r.symbol, r.model): (r.rows, round(r.mape, 9)) for r in out.collect()}
    b = {(r.symbol, r.model): (r.rows, round(r.mape, 9)) for r in ref.collect()}
    assert a == b


def test_page_stream_equals_batch_landing(spark, sf001, scratch):
    log = read_table(spark, sf001, "page_log")
    parts = _split(log, "fetched_at", f"{scratch}/parts", 5)
    src = f"{scratch}/landing"
    _land(parts[:3], src)
    early = jobs.stream_page_landing(spark, sf001, state_dir=f"{scratch}/state", source=src, log_ended=False)
    early = [(r.fetch_id, r.doc_id) for r in early.collect()]
    _land(parts[3:], src)
    out = jobs.stream_page_landing(spark, sf001, state_dir=f"{scratch}/state", source=src)
    assert _same(out, news.news_backfill_landing(spark, sf001))
    assert len(early) == len(set(early)) and set(early) <= {(r.fetch_id, r.doc_id) for r in out.collect()}


def test_landed_months_are_appended_once(spark, sf001, scratch):
    parts = _split(read_table(spark, sf001, "page_log"), "fetched_at", f"{scratch}/parts", 2)
    src, state = f"{scratch}/landing", f"{scratch}/state"
    folders = lambda: set(os.listdir(f"{state}/articles/data"))
    _land(parts[:1], src)
    early = jobs.stream_page_landing(spark, sf001, state_dir=state, source=src, log_ended=False)
    rows, first = early.count(), folders()
    jobs.stream_page_landing(spark, sf001, state_dir=state, source=src, log_ended=False)
    assert folders() == first  # nothing new has arrived
    _land(parts[1:], src)
    out = jobs.stream_page_landing(spark, sf001, state_dir=state, source=src)
    assert early.count() == rows < out.count() and first < folders()
    assert jobs.stream_page_landing(spark, sf001, state_dir=state, source=src).count() == out.count()


def test_macro_stream_equals_batch(spark, sf001, scratch):
    obs = read_table(spark, sf001, "observations")
    parts = _split(obs, "published_at", f"{scratch}/parts", 3)
    src = f"{scratch}/landing"
    _land(parts[:1], src)
    jobs.stream_macro_vintages(spark, sf001, state_dir=f"{scratch}/state", source=src)
    _land(parts[1:], src)
    out = jobs.stream_macro_vintages(spark, sf001, state_dir=f"{scratch}/state", source=src)
    assert _same(out, market.select_macro_observations(spark, sf001))


def test_page_log_is_read_and_parsed_once(spark, sf001):
    """Months and docs start from one stored parse, so the result's plan holds no body and no parser."""
    plan = news_src.landed_docs(read_table(spark, sf001, "page_log"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "body" not in plan and "from_json" not in plan
    parse = news_src.parse_requests(read_table(spark, sf001, "page_log"))._jdf.queryExecution().optimizedPlan().toString()
    assert parse.count("from_json") == 1 and "Aggregate" not in parse

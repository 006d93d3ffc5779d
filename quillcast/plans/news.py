"""News landing and daily sentiment jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillcast.functions import calendar as cal
from quillcast.operators import align, frames, text, windows
from quillcast.sources import market as mk
from quillcast.sources import news
from quillcast.sources.published import extend, publish, read_published, stable_path, upsert
from quillcast.sources.sinks import materialize, overwrite_table
from quillcast.sources.tables import read_table, table_path

SENTIMENT_COLUMNS = ["topic", "date", "sentiment"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- page log -----------------------------------------------------------------

def flatten_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article record of every response body, before any page or status rule."""
    return news.response_docs(_t(spark, data_dir, "page_log")).select(
        "fetch_id", "doc_pos", "doc_id", "abstract", "pub_date", "headline", "section_name")


def news_backfill_landing(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Flat article records of committed months, overwriting the landed article table.

    The written table is returned.  Without ``out_dir`` it becomes the current version of the published table
    ``landed_articles`` of this data folder.
    """
    docs = news.landed_docs(_t(spark, data_dir, "page_log"))
    return overwrite_table(docs, out_dir, spark) if out_dir else publish(docs, stable_path(spark, data_dir, "landed_articles"))


def complete_fetch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit state of each requested month of each fetch run."""
    return news.month_decisions(_t(spark, data_dir, "page_log")).select(
        "run_id", "topic", "begin_date", "end_date", "pages_used", "docs", "state", "kept")


def fetch_resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a stopped fetch run must resume, and its last committed month."""
    dec = news.month_decisions(_t(spark, data_dir, "page_log"))
    committed_before = F.col("kept") & (F.col("first_failed_begin").isNull()
                                        | (F.col("begin_date") < F.col("first_failed_begin")))
    agg = dec.groupBy("run_id", "topic").agg(
        F.min("begin_date").alias("first_begin"),
        F.max(F.when(committed_before, F.col("end_date"))).alias("last_committed_end"),
        F.min("first_failed_begin").alias("_fail"),
        F.max("end_date").alias("_last_end"))
    return agg.select(
        "run_id", "topic", "first_begin", "last_committed_end",
        F.col("_fail").isNotNull().alias("stopped"),
        F.coalesce(F.col("_fail"), F.date_add("_last_end", 1)).alias("resume_from"))


def month_fetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's date range split into calendar-month requests written as yyyyMMdd."""
    runs = _t(spark, data_dir, "page_log").groupBy("run_id").agg(
        F.min("topic").alias("topic"), F.min("begin_date").alias("start"),
        F.max("end_date").alias("end"))
    months = runs.select("run_id", "topic", F.explode(cal.month_requests("start", "end")).alias("m"))
    return months.select("run_id", "topic", F.col("m.month_start").alias("month_start"),
                         cal.yyyymmdd("m.begin").alias("begin_str"),
                         cal.yyyymmdd("m.end").alias("end_str"))


def topic_fetch_gaps(spark: SparkSession, data_dir: str, first: str = "2023-01-01",
                     last: str = "2026-08-21") -> DataFrame:
    """Month requests still needed so that each topic's news is complete from ``first`` to ``last``.

    Days are covered by complete months of any run; partial, failed and skipped months cover nothing.
    """
    log = _t(spark, data_dir, "page_log")
    start, stop = F.lit(first).cast("date"), F.lit(last).cast("date")
    covered = news.month_decisions(log).filter("state = 'complete' AND begin_date <= end_date")
    after = F.date_add(stop, 1)
    ends = log.select("topic").distinct().select("topic", after.alias("begin_date"), after.alias("end_date"))
    earlier = Window.partitionBy("topic").orderBy("begin_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max("end_date").over(earlier), F.date_sub(start, 1)), F.date_sub(start, 1))
    gaps = covered.select("topic", "begin_date", "end_date").union(ends).select(
        "topic", F.date_add(reached, 1).alias("begin"), F.least(F.date_sub("begin_date", 1), stop).alias("end"))
    months = gaps.filter("begin <= end").select("topic", F.explode(cal.month_requests("begin", "end")).alias("m"))
    return months.select("topic", F.col("m.begin").alias("begin_date"), F.col("m.end").alias("end_date"),
                         (F.datediff("m.end", "m.begin") + 1).alias("days"))


def ingest_cutoff_date(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """The news cut-off of each run: yesterday in ``tz`` when the run started."""
    runs = _t(spark, data_dir, "page_log").groupBy("run_id").agg(
        F.min("fetched_at").alias("started_at"))
    return runs.withColumn("cutoff", cal.previous_local_day("started_at", tz))


# --- articles -------------------------------------------------------------------

def article_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication date of each article in the offset written in its timestamp."""
    arts = _t(spark, data_dir, "articles")
    return arts.select("article_id", "pub_date", cal.event_date("pub_date").alias("event_date"))


def drop_incomplete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that have text and a usable publication time."""
    arts = news.complete_articles(_t(spark, data_dir, "articles"))
    return arts.select("article_id", "topic", "pub_date", "abstract", "fetched_at")


def union_article_shards(spark: SparkSession, data_dir: str,
                         paths: Sequence[str] | None = None) -> DataFrame:
    """All article shards as one table by column name, every row kept."""
    return news.read_article_shards(spark, list(paths or [table_path(data_dir, "articles")]))


def lexicon_version(lexicon: DataFrame) -> str:
    """A name for the contents of a lexicon, whatever the order of its rows."""
    rows, total = lexicon.agg(F.count("*"), F.sum(F.xxhash64("token", "valence", "kind").cast("decimal(38,0)"))).first()
    return f"{rows}x{int(total or 0) % 2**64:x}"


def stored_scores(articles: DataFrame, lexicon: DataFrame, store: str) -> DataFrame:
    """Add ``compound`` to ``articles`` with texts, scoring only texts that the table below ``store`` doesn't hold.

    Scores are kept by the text's digest, apart for each version of the lexicon, so a changed lexicon scores all texts again.
    Instead of ``abstract`` the result has its ``digest``; the other columns stay.
    """
    spark, root = articles.sparkSession, f"{store}/{lexicon_version(lexicon)}"
    keyed = articles.withColumn("digest", F.md5("abstract"))
    slim, known = keyed.drop("abstract"), read_published(spark, root)
    if known is None:
        known = extend(text.score_texts(keyed, ["digest"], "abstract", lexicon), root)
        return slim.join(known, "digest")
    found = materialize(slim.join(known, "digest", "left"), spark, "known_scores")
    unseen = found.where("compound IS NULL").select("digest").distinct()
    if not unseen.take(1):
        return found
    extend(text.score_texts(keyed.join(unseen, "digest", "left_semi"), ["digest"], "abstract", lexicon), root)
    return slim.join(read_published(spark, root), "digest")


def score_store(spark: SparkSession, data_dir: str) -> str:
    """Where the scores of this data folder's texts are kept."""
    return stable_path(spark, data_dir, "text_scores")


def scored_articles(articles: DataFrame, lexicon: DataFrame, store: str | None = None) -> DataFrame:
    """Latest complete version of each article with its compound score and event date.

    With ``store``, known texts are not scored again (:func:`stored_scores`).  Scoring happens before the
    per-article reduction, so the shuffle carries only (id, topic, date, score) and never the text.
    """
    complete = news.complete_articles(articles)
    ids = ["article_id", "fetched_at", "shard", "topic", "pub_date"]
    if store is None:
        scored = text.score_texts(complete, ids, "abstract", lexicon)
    else:
        scored = stored_scores(complete.select(*ids, "abstract"), lexicon, store)
    return news.latest_article_versions(news.with_event_date(scored), ["topic", "event_date", "compound"])


def document_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment score of each article abstract."""
    scored = scored_articles(_t(spark, data_dir, "articles"), _t(spark, data_dir, "lexicon"), score_store(spark, data_dir))
    return scored.select("article_id", "topic", "compound")


def article_score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored score of every distinct article text, with the number of articles that carried it and its first arrival.

    Texts are the same only if all characters are.  Texts that an earlier run scored are looked up.
    """
    arts = news.with_text(_t(spark, data_dir, "articles")).select("article_id", "fetched_at", "abstract")
    scored = stored_scores(arts, _t(spark, data_dir, "lexicon"), score_store(spark, data_dir))
    facts = scored.groupBy("digest", "article_id").agg(F.min("fetched_at").alias("first"), F.first("compound").alias("compound"))
    facts = facts.groupBy("digest").agg(F.first("compound").alias("compound"), F.count("*").alias("articles"), F.min("first").alias("first_fetched"))
    texts = arts.groupBy(F.md5("abstract").alias("digest")).agg(F.first("abstract").alias("abstract"))
    return texts.join(facts, "digest").select("abstract", "compound", "articles", "first_fetched")


def sentiment_index(scored: DataFrame) -> DataFrame:
    """Mean compound score per topic and publication date, with the article count."""
    return scored.groupBy("topic", F.col("event_date").alias("date")).agg(
        F.avg("compound").alias("sentiment"), F.count(F.lit(1)).alias("n_articles"))


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment series per topic from the landed articles."""
    return sentiment_index(scored_articles(_t(spark, data_dir, "articles"), _t(spark, data_dir, "lexicon"),
                                           score_store(spark, data_dir)))


# --- sentiment history ----------------------------------------------------------

HISTORY_SCHEMA = T.StructType([
    T.StructField("row_num", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("sentiment", T.DoubleType())])


def read_sentiment_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored daily sentiment read with a declared schema; the ordinal is dropped.

    Parquet files with other column types fail to read; CSV is read in
    ``FAILFAST`` mode, so a value that does not fit is an error, not a null.
    """
    if fmt == "csv":
        df = (spark.read.schema(HISTORY_SCHEMA).option("header", True).option("mode", "FAILFAST")
              .option("dateFormat", "yyyy-MM-dd").csv(path))
    else:
        df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return df.select(*SENTIMENT_COLUMNS)


def load_sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (topic, date, sentiment) rows of the stored history."""
    return read_sentiment_history(spark, table_path(data_dir, "sentiment_history"))


def sentiment_rolling_mean(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """Trailing ``window``-row mean of each topic's stored daily sentiment."""
    hist = _t(spark, data_dir, "sentiment_history").select(*SENTIMENT_COLUMNS)
    return windows.rolling_mean(hist, ["topic"], "date", "sentiment", window, 1,
                                f"rolling_{window}")


def append_sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history followed by fresh daily sentiment, nothing deduplicated."""
    hist = _t(spark, data_dir, "sentiment_history").select(*SENTIMENT_COLUMNS)
    fresh = daily_sentiment_index(spark, data_dir).select(*SENTIMENT_COLUMNS)
    return frames.append_history(hist, fresh)


def merge_sentiment(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh daily sentiment into stored history: one row per topic and date."""
    return frames.upsert_history(history.select(*SENTIMENT_COLUMNS),
                                 fresh.select(*SENTIMENT_COLUMNS), ["topic", "date"])


def incremental_sentiment_merge(spark: SparkSession, data_dir: str,
                                store: str | None = None) -> DataFrame:
    """Fresh daily sentiment merged into history, fresh values winning; safe to rerun.

    The history is a published table below ``store``, by default ``sentiment`` of this data folder.  It starts from
    ``sentiment_history``; later runs merge into what it holds, so days stay after their articles
    have left the input.  Only months in which a value is new or differs are written again.
    """
    fresh = materialize(daily_sentiment_index(spark, data_dir).select(*SENTIMENT_COLUMNS), spark, "fresh_sentiment")
    merged = upsert(fresh, store or stable_path(spark, data_dir, "sentiment"), ["topic", "date"], "date_format(date, 'yyyy-MM')",
                    initial=_t(spark, data_dir, "sentiment_history").select(*SENTIMENT_COLUMNS))
    is_fresh = fresh.select("topic", "date", F.lit("fresh").alias("source"))
    return merged.join(is_fresh, ["topic", "date"], "left").fillna("history", ["source"])


def sentiment_history_rebuild(spark: SparkSession, data_dir: str,
                              paths: Sequence[str] | None = None, out_dir: str | None = None,
                              window: int = 30) -> DataFrame:
    """Daily sentiment history rebuilt from all article shards, with ordinal and rolling mean.

    Without ``out_dir`` it becomes the current version of the published table ``rebuilt_sentiment`` of this data folder.
    """
    arts = news.read_article_shards(spark, list(paths or [table_path(data_dir, "articles")]))
    daily = sentiment_index(scored_articles(arts, _t(spark, data_dir, "lexicon"), score_store(spark, data_dir)))
    daily = windows.time_index(daily, ["topic"], "date", "row_num")
    daily = windows.rolling_mean(daily, ["topic"], "date", "sentiment", window, 1,
                                 f"rolling_{window}")
    out = daily.select("topic", "date", "row_num", "sentiment", f"rolling_{window}")
    return overwrite_table(out, out_dir, spark) if out_dir else publish(out, stable_path(spark, data_dir, "rebuilt_sentiment"))


# --- sentiment on trading days ----------------------------------------------------

def target_sentiment(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Stored sentiment keyed by the target symbols whose news topic it is."""
    hist = history if history is not None else _t(spark, data_dir, "sentiment_history")
    targets = mk.symbols_with_role(_t(spark, data_dir, "instruments"))
    return hist.join(targets.select("symbol", "area", F.col("news_topic").alias("topic")), "topic")


def _trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.target_closes(_t(spark, data_dir, "bars"), _t(spark, data_dir, "instruments")).select(
        "symbol", "date")


def attach_sentiment_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sentiment on each target trading day by exact date, carried over trading days."""
    sent = target_sentiment(spark, data_dir).select("symbol", "date", "sentiment")
    return align.attach_exact(_trading_days(spark, data_dir), sent, ["symbol"], "date",
                              ["sentiment"]).select("symbol", "date", "sentiment")


def attach_sentiment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored sentiment dated on or before each target trading day."""
    sent = target_sentiment(spark, data_dir).select("symbol", "date", "sentiment")
    return align.attach_asof(_trading_days(spark, data_dir), sent, ["symbol"], "date",
                             ["sentiment"]).select("symbol", "date", "sentiment")


def weekend_sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much stored sentiment falls on days an exactly joined panel never sees.

    Every target has a row, with zeros if its topic has no stored sentiment.
    """
    targets = mk.symbols_with_role(_t(spark, data_dir, "instruments")).select(
        "symbol", F.col("news_topic").alias("topic"))
    sent = targets.join(_t(spark, data_dir, "sentiment_history").select("topic", "date"), "topic", "left")
    days = _trading_days(spark, data_dir).withColumn("_trading", F.lit(True))
    joined = sent.join(days, ["symbol", "date"], "left")
    return joined.groupBy("symbol", "topic").agg(
        F.count("date").alias("sentiment_days"),
        F.count(F.when(F.col("_trading"), 1)).alias("matched"),
        F.count(F.when(F.weekday("date") >= 5, 1)).alias("weekend"),
    ).select("symbol", "topic", "sentiment_days", "matched",
             (F.col("sentiment_days") - F.col("matched")).alias("unmatched"), "weekend")



# SQL statements of the expected results (DuckDB, tables registered as views under their names).

LOAD_SENTIMENT_HISTORY_SQL = "SELECT topic, date, sentiment FROM sentiment_history"

UNION_ARTICLE_SHARDS_SQL = "SELECT article_id, topic, pub_date, abstract, shard, fetched_at FROM articles"

WEEKEND_COVERAGE_SQL = """
WITH cur AS (
  SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT symbol, date, close,
               row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, bar_id DESC) AS rn
        FROM bars WHERE date >= DATE '2004-11-01' AND date < DATE '2026-08-22') WHERE rn = 1),
days AS (SELECT DISTINCT symbol, date FROM cur WHERE close IS NOT NULL),
sent AS (SELECT i.symbol, h.topic, h.date FROM sentiment_history h
         JOIN instruments i ON i.news_topic = h.topic AND i.role = 'target')
SELECT s.symbol, s.topic, count(*) AS sentiment_days, count(d.date) AS matched,
       count(*) - count(d.date) AS unmatched, count(*) FILTER (WHERE isodow(s.date) >= 6) AS weekend
FROM sent s LEFT JOIN days d ON d.symbol = s.symbol AND d.date = s.date
GROUP BY s.symbol, s.topic
"""

SENTIMENT_ROLLING_MEAN_SQL = """
SELECT topic, date, sentiment,
       avg(sentiment) OVER (PARTITION BY topic ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
           AS rolling_30
FROM sentiment_history
"""

MONTH_FETCH_RANGES_SQL = """
WITH runs AS (SELECT run_id, min(topic) AS topic, min(begin_date) AS s, max(end_date) AS e
              FROM page_log GROUP BY run_id),
months AS (SELECT run_id, topic, s, e, CAST(m AS DATE) AS month_start
           FROM runs, generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH) AS g(m))
SELECT run_id, topic, month_start,
       strftime(greatest(month_start, s), '%Y%m%d') AS begin_str,
       strftime(least(last_day(month_start), e), '%Y%m%d') AS end_str
FROM months
"""

_TARGET_DAYS_SQL = """
SELECT c.symbol, c.date FROM (
  SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT symbol, date, close,
               row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, bar_id DESC) AS rn
        FROM bars WHERE date >= DATE '2004-11-01' AND date < DATE '2026-08-22') WHERE rn = 1) c
JOIN instruments i ON i.symbol = c.symbol AND i.role = 'target'
WHERE c.close IS NOT NULL
"""

_TARGET_SENTIMENT_SQL = """
SELECT i.symbol, h.date, h.sentiment FROM sentiment_history h
JOIN instruments i ON i.news_topic = h.topic AND i.role = 'target'
"""

ATTACH_EXACT_SQL = f"""
SELECT d.symbol, d.date,
       last_value(s.sentiment IGNORE NULLS) OVER (PARTITION BY d.symbol ORDER BY d.date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sentiment
FROM ({_TARGET_DAYS_SQL}) d LEFT JOIN ({_TARGET_SENTIMENT_SQL}) s ON s.symbol = d.symbol AND s.date = d.date
"""

ATTACH_ASOF_SQL = f"""
SELECT d.symbol, d.date, s.sentiment
FROM ({_TARGET_DAYS_SQL}) d ASOF LEFT JOIN ({_TARGET_SENTIMENT_SQL}) s
  ON d.symbol = s.symbol AND d.date >= s.date
"""

INGEST_CUTOFF_SQL = """
SELECT run_id, min(fetched_at) AS started_at,
       CAST(min(fetched_at) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS DATE) - 1 AS cutoff
FROM page_log GROUP BY run_id
"""

FLATTEN_PAGES_SQL = """
WITH p AS (SELECT DISTINCT fetch_id, body FROM page_log),
j AS (SELECT fetch_id, CAST(json_extract(body, '$.response.docs') AS JSON[]) AS docs
      FROM p WHERE body IS NOT NULL AND json_valid(body)
        AND json_type(json_extract(body, '$.response.docs')) = 'ARRAY')
SELECT fetch_id, CAST(i - 1 AS INTEGER) AS doc_pos, docs[i] ->> '_id' AS doc_id,
       docs[i] ->> 'abstract' AS abstract, docs[i] ->> 'pub_date' AS pub_date,
       docs[i] -> 'headline' ->> 'main' AS headline, docs[i] ->> 'section_name' AS section_name
FROM j, generate_series(1, len(docs)) AS t(i)
"""

MONTH_STATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM page_log),
pp AS (SELECT run_id, topic, begin_date, end_date, page, status,
              CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                   THEN coalesce(json_array_length(json_extract(body, '$.response.docs')), 0)
                   ELSE 0 END AS n
       FROM p WHERE page < 5),
m AS (SELECT *, status = 200 AND n > 0 AS contrib,
             min(CASE WHEN NOT (status = 200 AND n > 0) THEN page END)
                 OVER (PARTITION BY run_id, topic, begin_date, end_date) AS end_page
      FROM pp),
agg AS (SELECT run_id, topic, begin_date, end_date, min(end_page) AS end_page,
               arg_min(status, page) FILTER (WHERE NOT contrib) AS end_status,
               count(*) FILTER (WHERE contrib AND (end_page IS NULL OR page < end_page)) AS pages_used,
               coalesce(sum(n) FILTER (WHERE contrib AND (end_page IS NULL OR page < end_page)), 0) AS docs
        FROM m GROUP BY run_id, topic, begin_date, end_date),
f AS (SELECT *, min(CASE WHEN end_status = 429 THEN begin_date END) OVER (PARTITION BY run_id) AS first_fail
      FROM agg),
s AS (SELECT *, CASE WHEN begin_date > first_fail THEN 'skipped'
                     WHEN end_status = 429 AND begin_date = first_fail THEN 'failed'
                     WHEN end_status IS NOT NULL AND end_status NOT IN (200, 429) THEN 'partial'
                     ELSE 'complete' END AS state
      FROM f)
SELECT run_id, topic, begin_date, end_date, CAST(pages_used AS INTEGER) AS pages_used,
       CAST(docs AS BIGINT) AS docs, state, state IN ('complete', 'partial') AS kept, first_fail, end_page
FROM s
"""

RESUME_POINT_SQL = f"""
WITH s AS ({MONTH_STATES_SQL})
SELECT run_id, topic, min(begin_date) AS first_begin,
       max(end_date) FILTER (WHERE kept AND (first_fail IS NULL OR begin_date < first_fail))
           AS last_committed_end,
       min(first_fail) IS NOT NULL AS stopped,
       coalesce(min(first_fail), max(end_date) + 1) AS resume_from
FROM s GROUP BY run_id, topic
"""

LANDING_SQL = f"""
WITH s AS (SELECT * FROM ({MONTH_STATES_SQL}) WHERE kept),
p AS (SELECT DISTINCT * FROM page_log),
j AS (SELECT run_id, topic, begin_date, end_date, fetch_id, page,
             CAST(json_extract(body, '$.response.docs') AS JSON[]) AS docs
      FROM p WHERE status = 200 AND page < 5 AND body IS NOT NULL AND json_valid(body)
        AND json_type(json_extract(body, '$.response.docs')) = 'ARRAY'),
k AS (SELECT j.* FROM j JOIN s USING (run_id, topic, begin_date, end_date)
      WHERE s.end_page IS NULL OR j.page < s.end_page)
SELECT run_id, topic, fetch_id, page, docs[i] ->> '_id' AS doc_id, docs[i] ->> 'abstract' AS abstract,
       docs[i] ->> 'pub_date' AS pub_date, docs[i] -> 'headline' ->> 'main' AS headline,
       docs[i] ->> 'web_url' AS web_url
FROM k, generate_series(1, len(docs)) AS t(i)
"""

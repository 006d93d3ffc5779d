"""Streaming jobs: current bars, current macro vintages, daily sentiment, page landing, scoring.

Each job reads its landed table(s) as a file stream, keeps its change logs and stream
checkpoints below ``state_dir`` and returns the result table once all available input is
processed.  Rerunning with the same ``state_dir`` resumes where the stream stopped.  Keys
are never closed by a watermark: corrections count however late they arrive.
``max_files`` limits the files that one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.functions.calendar import event_date
from quillcast.operators import text
from quillcast.plans import forecasts as fc_plans
from quillcast.session import shared_path
from quillcast.sources import market as mk
from quillcast.sources import news as news_src
from quillcast.sources.published import extend, read_published
from quillcast.sources.tables import SCHEMAS, read_table, table_path
from quillcast.streaming.changelog import ChangeLog, file_stream


def _state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or shared_path(spark, "streams", name, unique=True)


def stream_bar_corrections(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current bar per (symbol, date) maintained as bars and late corrections stream in."""
    root = _state(spark, "bar_corrections", state_dir)
    bars = file_stream(spark, source or table_path(data_dir, "bars"), SCHEMAS["bars"], max_files)
    current = mk.current_bars(bars)
    log = ChangeLog(spark, f"{root}/changes", current.schema)
    log.follow(current, f"{root}/checkpoint")
    return log.current(["symbol", "date"])


def stream_macro_vintages(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          source: str | None = None, start: str = mk.DEFAULT_START,
                          max_files: int | None = None) -> DataFrame:
    """Latest vintage of every macro observation, maintained as releases and revisions stream in."""
    root = _state(spark, "macro_vintages", state_dir)
    obs = file_stream(spark, source or table_path(data_dir, "observations"), SCHEMAS["observations"], max_files)
    current = mk.current_observations(obs, mk.ALL_MACRO, start)
    log = ChangeLog(spark, f"{root}/changes", current.schema)
    log.follow(current, f"{root}/checkpoint")
    return log.current(["series", "area", "date"])


SCORED = "article_id long, fetched long, shard string, topic string, day string, compound double"
DAY_CHANGE = "topic string, day string, compound double, articles long"
VERSION = ["fetched", "shard", "topic", "day", "compound"]


def _day_changes(articles: DataFrame) -> DataFrame:
    """By how much changed articles move the sums of their days.

    ``articles`` has all ``versions`` of each article, with the time ``seen`` of the micro-batch that brought them.  The
    latest version counts; it replaces the latest one of those that earlier batches brought.
    """
    latest = lambda versions: F.array_max(F.transform(versions, lambda v: F.struct(*[v[c].alias(c) for c in VERSION])))
    now = F.array_max(F.transform("versions", lambda v: v["seen"]))
    earlier = F.filter("versions", lambda v: v["seen"] < F.col("now"))
    moved = articles.withColumn("now", now).select(latest(F.col("versions")).alias("new"), latest(earlier).alias("old"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    sides = moved.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.inline(sides)).where("v IS NOT NULL")
    return _sum_days(sides.select("v.topic", "v.day", (F.col("sign") * F.col("v.compound")).alias("compound"), F.col("sign").alias("articles")))


def stream_daily_sentiment(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily sentiment per topic kept current as articles land, however late they arrive.

    A first stream scores the articles and lands slim rows without text.  A second one
    keeps each article's versions, one for each batch that brought any, as state and logs by how much they change the sums
    of its days, so a repeated row or a later copy never counts twice.
    """
    root = _state(spark, "daily_sentiment", state_dir)
    lexicon = read_table(spark, data_dir, "lexicon")

    def score(batch: DataFrame) -> DataFrame:
        ids = ["article_id", "fetched_at", "shard", "topic", "pub_date"]
        scored = text.score_texts(news_src.complete_articles(batch), ids, "abstract", lexicon)
        fetched = F.coalesce(F.unix_micros("fetched_at"), F.lit(-2**63))
        slim = scored.select("article_id", fetched.alias("fetched"), F.coalesce("shard", F.lit("")).alias("shard"),
                             "topic", event_date("pub_date").cast("string").alias("day"), "compound")
        newest = F.max_by(F.struct(*slim.columns[1:]), F.struct("fetched", "shard")).alias("newest")
        return slim.groupBy("article_id").agg(newest).select("article_id", "newest.*")

    articles = file_stream(spark, source or table_path(data_dir, "articles"), SCHEMAS["articles"], max_files)
    scored = ChangeLog(spark, f"{root}/scored", spark.createDataFrame([], SCORED).schema)
    scored.follow(articles, f"{root}/scored-checkpoint", score)

    # In a stream, the current time is that of the micro-batch and stays the same when the batch is replayed.
    versions = file_stream(spark, scored.root, scored.schema, max_files).withColumn("seen", F.current_timestamp())
    by_article = versions.groupBy("article_id").agg(F.collect_list(F.struct(*VERSION, "seen")).alias("versions"))
    days = ChangeLog(spark, f"{root}/days", spark.createDataFrame([], DAY_CHANGE).schema)
    days.follow(by_article, f"{root}/days-checkpoint", _day_changes)
    return _sum_days(days.rows()).filter("articles > 0").select(
        "topic", F.col("day").cast("date").alias("date"), (F.col("compound") / F.col("articles")).alias("sentiment"),
        F.col("articles").alias("n_articles"))


def _sum_days(changes: DataFrame) -> DataFrame:
    return changes.groupBy("topic", "day").agg(F.sum("compound").alias("compound"), F.sum("articles").alias("articles"))


def stream_page_landing(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        source: str | None = None, log_ended: bool = True,
                        max_files: int | None = None) -> DataFrame:
    """Article records landed from the growing page log, a month only once its outcome is known.

    Each response is parsed once, when it arrives.  A month is known when the page that
    ends it has arrived, all five pages contributed, or a later month of the run has
    started.  With ``log_ended`` no more pages will come, which settles all open months.

    The docs of months that became known are appended to the article table below ``state_dir``, which is returned.  A
    month's docs are committed together and mark the month as landed, so a run that is repeated appends nothing twice.
    """
    root = _state(spark, "page_landing", state_dir)
    requests = news_src.parse_requests(
        file_stream(spark, source or table_path(data_dir, "page_log"), SCHEMAS["page_log"], max_files))
    log = ChangeLog(spark, f"{root}/requests", requests.schema)
    log.follow(requests, f"{root}/checkpoint")
    months = news_src.decide_months(log.rows())
    if not log_ended:
        later = F.max("begin_date").over(Window.partitionBy("run_id"))
        months = months.withColumn("_later", later).filter(
            F.col("end_page").isNotNull() | (F.col("pages_used") >= news_src.MAX_PAGES)
            | (F.col("begin_date") < F.col("_later")))
    table = f"{root}/articles"
    landed = read_published(spark, table)
    fresh = months.filter("kept AND docs > 0")
    if landed is not None:
        fresh = fresh.join(landed.select(*news_src.MONTH).distinct(), news_src.MONTH, "left_anti")
    if landed is None or fresh.take(1):
        landed = extend(news_src.docs_of_kept_pages(log.rows(), fresh, "begin_date", "end_date"), table)
    return landed.select(news_src.LANDED_COLUMNS)


def stream_forecast_scoring(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            forecast_source: str | None = None, bar_source: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Next-day forecast scores kept current as forecasts and closes arrive, in any order.

    One stream keeps each run's current forecast, another the current closes; the scores
    pair what both have, so a forecast waits for its close however late it arrives.
    """
    root = _state(spark, "forecast_scoring", state_dir)
    runs = fc_plans.next_day_forecasts(file_stream(
        spark, forecast_source or table_path(data_dir, "forecast_log"), SCHEMAS["forecast_log"], max_files))
    closes = mk.select_closes(file_stream(
        spark, bar_source or table_path(data_dir, "bars"), SCHEMAS["bars"], max_files))
    run_log = ChangeLog(spark, f"{root}/forecasts", runs.schema)
    close_log = ChangeLog(spark, f"{root}/closes", closes.schema)
    run_log.follow(runs, f"{root}/forecasts-checkpoint")
    close_log.follow(closes, f"{root}/closes-checkpoint")
    return fc_plans.score_next_day(fc_plans.pair_with_closes(
        run_log.current([*fc_plans.SM, "run_date"]), close_log.current(["symbol", "date"])))

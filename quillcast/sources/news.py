"""Landed news: raw search pages, their commit rules, and the flat article table.

A fetch run walks calendar months of one topic and requests pages 0-4 of
each.  A page contributes when its status is 200 and its body holds a
non-empty ``response.docs`` array.  The first page that contributes nothing
ends the month.  If that page is a 429 (retries exhausted) the month failed,
and it and every later month of the run are dropped; any other ending keeps
the contributing pages, even when an error status ended the month.

The month decisions are computed from a slim projection (no bodies) and are
one row per month, so they join back to the parsed docs as a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillcast.functions.calendar import event_date, parse_offset_datetime
from quillcast.operators.frames import union_shards
from quillcast.sources.sinks import materialize

MAX_PAGES = 5
MONTH = ["run_id", "topic", "begin_date", "end_date"]
LANDED_COLUMNS = ["run_id", "topic", "fetch_id", "page", "doc_id", "abstract", "pub_date", "headline", "web_url"]

DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("web_url", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("pub_date", T.StringType()),
    T.StructField("headline", T.StructType([
        T.StructField("main", T.StringType()),
        T.StructField("print_headline", T.StringType()),
    ])),
    T.StructField("section_name", T.StringType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("response", T.StructType([
        T.StructField("docs", T.ArrayType(DOC_SCHEMA)),
    ])),
])

# A character that is not white space in Python's sense (see operators.text).
NON_BLANK = "[^\\s\\p{Z}\\x1c-\\x1f\\x85]"

ARTICLE_COLUMNS = ["article_id", "topic", "pub_date", "abstract", "shard", "fetched_at"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``docs``, the body's ``response.docs`` parsed against a declared schema.

    Bodies that are null, not JSON or without ``response.docs`` give null.
    Escaped and raw non-ASCII text decode to the same strings.
    """
    parsed = F.from_json("body", RESPONSE_SCHEMA, {"mode": "PERMISSIVE"})
    return pages.withColumn("docs", parsed["response"]["docs"])


def explode_docs(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``docs`` with its 0-based position ``doc_pos``."""
    return parsed.select(*keep, F.posexplode("docs").alias("doc_pos", "doc")).select(
        *keep, F.col("doc_pos").cast("int"), F.col("doc._id").alias("doc_id"),
        F.col("doc.abstract").alias("abstract"), F.col("doc.pub_date").alias("pub_date"),
        F.col("doc.headline.main").alias("headline"),
        F.col("doc.section_name").alias("section_name"), F.col("doc.web_url").alias("web_url"))


def response_docs(page_log: DataFrame) -> DataFrame:
    """Every doc of every response, once where a request was logged twice."""
    return explode_docs(parse_pages(page_log), ["fetch_id"]).dropDuplicates(["fetch_id", "doc_pos"])


def parse_requests(page_log: DataFrame) -> DataFrame:
    """Page-log rows with their parsed ``docs`` and the docs' number ``n`` in place of the body."""
    n = F.when(F.col("docs").isNotNull(), F.size("docs")).otherwise(0)
    return parse_pages(page_log).select(*MONTH, "fetch_id", "page", "status", "fetched_at", n.alias("n"), "docs")


def month_decisions(page_log: DataFrame) -> DataFrame:
    """Commit state of every requested month of every run in the page log."""
    return decide_months(parse_requests(page_log))


def decide_months(requests: DataFrame) -> DataFrame:
    """Commit state of every requested month of every run.

    Columns: the month key, ``pages_used`` and ``docs`` (contributing pages
    before the month's end and their docs), ``end_page`` and ``end_status`` of
    the page that ended the month (null when all read pages contributed),
    ``state`` (complete, partial, failed, skipped) and ``kept``.  Requests logged
    twice count once; only their slim columns are shuffled, never docs or bodies.
    """
    slim = (requests.filter(F.col("page") < MAX_PAGES).select(*MONTH, "fetch_id", "page", "status", "n")
            .dropDuplicates(["fetch_id"]))
    contrib = (F.col("status") == 200) & (F.col("n") > 0)
    ending = F.when(~contrib, F.col("page"))
    end_page = F.min(ending).over(Window.partitionBy(*MONTH))
    slim = slim.withColumn("_contrib", contrib).withColumn("_end", end_page)
    used = F.col("_contrib") & (F.col("_end").isNull() | (F.col("page") < F.col("_end")))
    per_month = slim.groupBy(*MONTH).agg(
        F.min("_end").alias("end_page"),
        F.min_by(F.col("status"), F.when(~F.col("_contrib"), F.col("page"))).alias("end_status"),
        F.count(F.when(used, 1)).cast("int").alias("pages_used"),
        F.sum(F.when(used, F.col("n")).otherwise(0)).cast("long").alias("docs"))
    per_month = per_month.withColumn("failed", F.coalesce(F.col("end_status") == 429, F.lit(False)))
    first_fail = F.min(F.when(F.col("failed"), F.col("begin_date"))).over(Window.partitionBy("run_id"))
    per_month = per_month.withColumn("_first_fail", first_fail)
    state = (F.when(F.col("begin_date") > F.col("_first_fail"), "skipped")
             .when(F.col("failed") & (F.col("begin_date") == F.col("_first_fail")), "failed")
             .when(F.col("end_status").isNotNull() & ~F.col("end_status").isin(200, 429), "partial")
             .otherwise("complete"))
    return per_month.withColumn("state", state).withColumn(
        "kept", F.col("state").isin("complete", "partial")).withColumnRenamed("_first_fail", "first_failed_begin")


def docs_of_kept_pages(requests: DataFrame, months: DataFrame, *more: str) -> DataFrame:
    """Docs of the pages before the end of each kept month, once per request and position.

    ``more`` names columns of the requests to return beside those of the docs.
    """
    pages = requests.filter((F.col("status") == 200) & (F.col("page") < MAX_PAGES))
    docs = explode_docs(pages, [*MONTH, "fetch_id", "page", "fetched_at"])
    kept = docs.join(months.filter("kept").select(*MONTH, "end_page"), MONTH)
    kept = kept.filter(F.col("end_page").isNull() | (F.col("page") < F.col("end_page")))
    return kept.dropDuplicates(["fetch_id", "doc_pos"]).select(*LANDED_COLUMNS, *more)


def landed_docs(page_log: DataFrame, *more: str) -> DataFrame:
    """Docs of kept pages: one row per doc, not deduplicated across pages.

    The log is read and its bodies are parsed once; the month decisions and the docs both start from the parsed requests, which
    are written to the shared folder.
    """
    requests = materialize(parse_requests(page_log), page_log.sparkSession, "page-requests")
    return docs_of_kept_pages(requests, decide_months(requests), *more)


def landed_articles(page_log: DataFrame, before: str | None = None) -> DataFrame:
    """Docs of kept pages shaped as articles (id, topic, pub_date, abstract, shard, fetched_at).

    Only requests fetched before ``before`` are considered, as a run at that
    time would have seen them.  The doc id is the article id.
    """
    log = page_log if before is None else page_log.filter(
        F.col("fetched_at") < F.lit(before).cast("timestamp"))
    return landed_docs(log, "fetched_at").select(
        F.col("doc_id").alias("article_id"), "topic", "pub_date", "abstract",
        F.lit("daily").alias("shard"), "fetched_at")


def with_text(articles: DataFrame) -> DataFrame:
    """Articles whose text is neither null nor blank."""
    return articles.filter(F.col("abstract").rlike(NON_BLANK))


def complete_articles(articles: DataFrame) -> DataFrame:
    """Articles with non-blank text and a parseable publication time (repeats kept)."""
    return with_text(articles).filter(parse_offset_datetime("pub_date").isNotNull())


def latest_article_versions(scored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ``article_id``: the latest ``fetched_at``, the greater ``shard`` on ties."""
    pick = F.max_by(F.struct(*cols), F.struct("fetched_at", "shard")).alias("c")
    agg = scored.groupBy("article_id").agg(pick)
    return agg.select("article_id", *[F.col(f"c.{c}").alias(c) for c in cols])


def with_event_date(articles: DataFrame, name: str = "event_date") -> DataFrame:
    return articles.withColumn(name, event_date("pub_date"))


def read_article_shards(spark: SparkSession, paths: Sequence[str],
                        columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """Read article shards written in different batches as one table, by column name.

    Each shard is read on its own (``mergeSchema`` within it), conformed to the
    declared column types it has, and the shards are unioned by name, so a
    column missing from a shard is null there.
    """
    types = {"article_id": "bigint", "topic": "string", "pub_date": "string",
             "abstract": "string", "shard": "string", "fetched_at": "timestamp"}
    frames = []
    for path in paths:
        df = spark.read.option("mergeSchema", "true").parquet(path)
        frames.append(df.select([F.col(c).cast(types.get(c, "string")).alias(c)
                                 for c in columns if c in df.columns]))
    out = union_shards(frames)
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(types.get(c, "string")))
    return out.select(*columns)

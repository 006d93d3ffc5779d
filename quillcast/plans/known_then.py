"""Jobs that use only what was known on a past day.

Bars and observations arrive in versions.  Each version was the current one from the day it landed
until the next version landed, so the state of a past day is a join with these spans of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.functions.calendar import next_business_day
from quillcast.functions.numeric import nan_to_null, safe_log
from quillcast.operators import trend
from quillcast.sources import market as mk
from quillcast.sources.published import extend, read_published, stable_path
from quillcast.sources.sinks import materialize
from quillcast.sources.tables import read_table

LOG_COLUMNS = ["symbol", "run_date", "model", "target_date", "prediction"]
NEVER = dt.date(9999, 12, 31)


def version_spans(rows: DataFrame, keys: list[str], landed: str, row_id: str) -> DataFrame:
    """Add the days ``known_from <= day < known_until`` on which each version was the current one.

    The later ``landed`` wins, the larger ``row_id`` on ties.  Versions replaced on the day they landed, and all
    but one of repeated rows, were never current at a day's end and are left out.
    """
    versions = Window.partitionBy(*keys).orderBy(landed, row_id)
    spans = rows.withColumn("known_from", F.to_date(landed))
    spans = spans.withColumn("known_until", F.coalesce(F.lead("known_from").over(versions), F.lit(NEVER)))
    return spans.filter("known_from < known_until")


def missed_runs(log: DataFrame, targets: DataFrame, model: str) -> DataFrame:
    """``(symbol, run_date)`` of the weekdays in the log's range on which ``model`` has no row of a target."""
    first, last = log.select(F.min("run_date")).scalar(), log.select(F.max("run_date")).scalar()
    due = targets.select("symbol", F.explode(F.sequence(first, last)).alias("run_date")).filter(F.weekday("run_date") < 5)
    return due.join(log.filter(F.col("model") == model), ["symbol", "run_date"], "left_anti")


def missed_run_backfill(spark: SparkSession, data_dir: str, store: str | None = None, start: str = "2023-01-01",
                        window: int = 504, origins: int = 10, degree: int = 3) -> DataFrame:
    """Replay the daily trend forecasts that were never published, with the bars known on their day.

    The replayed rows are added to the published table below ``store``, by default ``replayed_runs`` of this data folder.
    Runs that it holds are not replayed again, so a rerun adds nothing.  All its rows of missed runs are returned, those
    of earlier replays included.  Runs with too few closes give no rows.
    """
    store = store or stable_path(spark, data_dir, "replayed_runs")
    log = read_table(spark, data_dir, "forecast_log").select("symbol", "run_date", "model")
    missed = missed_runs(log, mk.symbols_with_role(read_table(spark, data_dir, "instruments")), "trend")
    known = read_published(spark, store)
    runs = missed if known is None else missed.join(known, ["symbol", "run_date"], "left_anti")

    bars = read_table(spark, data_dir, "bars").select("symbol", "date", "close", "ingested_at", "bar_id")
    bars = version_spans(bars.filter(F.col("date") >= F.lit(start).cast("date")), ["symbol", "date"], "ingested_at", "bar_id")
    bars = bars.withColumn("y", safe_log(nan_to_null("close"))).filter("y IS NOT NULL").select(
        "symbol", "date", "y", "known_from", "known_until")
    seen = bars.join(runs, "symbol").filter("date < run_date AND known_from <= run_date AND run_date < known_until")
    keys = ["symbol", "run_date"]
    series = trend.index_series(seen.select(*keys, "date", "y"), keys, "date").filter(F.col("n") >= window + origins)
    out = trend.rolling_trend_forecasts(series, keys, "y", "date", None, window, F.col("n") - origins - 1, F.col("n") - 1, degree)
    rows = out.select(*keys, F.lit("trend").alias("model"),
                      F.coalesce("date", next_business_day("origin_date")).alias("target_date"), "prediction")
    written = materialize(rows.select(LOG_COLUMNS), spark, "replayed_runs")
    if known is None or written.take(1):
        known = extend(written, store)
    return known.join(missed, ["symbol", "run_date"], "left_semi").select(LOG_COLUMNS)


def _days(first: Column, end: Column) -> Column:
    """The days from ``first`` up to but not including ``end``."""
    return F.when(first < end, F.sequence(first, F.date_sub(end, 1))).otherwise(F.array().cast("array<date>"))


def point_in_time_macro(spark: SparkSession, data_dir: str, start: str = "2023-01-01") -> DataFrame:
    """The macro values known on each trading day, beside what today's revised tables say.

    ``value`` is the newest non-null observation (of ``observed_on``) as published by that day, ``hindsight`` the
    newest non-null one dated by that day as it stands now.  Each version is spread over the days on
    which it can be the newest: until it is replaced, or a later observation is known for good.
    """
    days = mk.target_closes(read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "instruments"), start)
    days = days.select("area", "date").distinct()
    end = F.date_add(days.select(F.max("date")).scalar(), 1)
    series = ["area", "series"]
    obs = read_table(spark, data_dir, "observations").filter(F.col("series").isin(list(mk.ALL_MACRO)))
    spans = version_spans(obs, [*series, "date"], "published_at", "obs_id").withColumn("value", nan_to_null("value"))
    spans = spans.filter("value IS NOT NULL").withColumn("from", F.greatest("known_from", "date"))
    final = F.col("known_until") == F.lit(NEVER)
    later = Window.partitionBy(*series).orderBy(F.datediff("date", F.lit("1970-01-01"))).rangeBetween(1, Window.unboundedFollowing)
    spans = spans.withColumns({"outdated": F.min(F.when(final, F.col("from"))).over(later),
                               "next": F.min(F.when(final, F.col("date"))).over(later)})
    first = F.lit(start).cast("date")
    then = spans.select(*series, "date", "value", F.lit(True).alias("then"), F.explode(_days(
        F.greatest("from", first), F.least("known_until", "outdated", end))).alias("day"))
    now = spans.filter(final).select(*series, "date", "value", F.lit(False).alias("then"), F.explode(_days(
        F.greatest("date", first), F.least("next", end))).alias("day"))
    newest = lambda c, side: F.max_by(c, F.when(side, F.col("date")))
    values = then.union(now).groupBy(*series, F.col("day").alias("date")).agg(
        F.max(F.when(F.col("then"), F.col("date"))).alias("observed_on"),
        newest("value", F.col("then")).alias("value"), newest("value", ~F.col("then")).alias("hindsight"))
    wanted = days.withColumn("series", F.explode(F.array(*[F.lit(s) for s in mk.ALL_MACRO])))
    return wanted.join(values, ["area", "date", "series"], "left").select(
        "area", "date", "series", "observed_on", "value", "hindsight")

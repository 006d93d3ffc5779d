"""The daily forecast refresh: from landed news pages and prices to the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.calendar import next_business_day
from quillcast.operators.boosting import BoostParams
from quillcast.plans import boosted, news, panel
from quillcast.sources import market as mk
from quillcast.sources import news as news_src
from quillcast.sources.published import publish, stable_path
from quillcast.sources.sinks import materialize, overwrite_table, publish_forecast_csv
from quillcast.sources.tables import read_table

AS_OF = "2026-08-22"


def fresh_daily_sentiment(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily sentiment per topic scored from the news pages landed before ``as_of``."""
    arts = news_src.landed_articles(read_table(spark, data_dir, "page_log"), before=as_of)
    return news.sentiment_index(news.scored_articles(arts, read_table(spark, data_dir, "lexicon"), news.score_store(spark, data_dir)))


def daily_area_sentiment(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stored history upserted with the fresh scores, keyed by area through its news topic."""
    hist = read_table(spark, data_dir, "sentiment_history")
    merged = news.merge_sentiment(hist, fresh_daily_sentiment(spark, data_dir, as_of))
    targets = mk.symbols_with_role(read_table(spark, data_dir, "instruments"))
    return merged.join(targets.select("area", F.col("news_topic").alias("topic")), "topic").select(
        "area", "date", "sentiment")


def daily_features(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                   start: str = "2023-01-01") -> DataFrame:
    sent = daily_area_sentiment(spark, data_dir, as_of)
    pnl = panel.build_panel(spark, data_dir, start, True, sent)
    return panel.features_from_panel(pnl, True)


def failing_areas(features: DataFrame, areas: DataFrame, need: int) -> DataFrame:
    """Those of ``areas`` with fewer than ``need`` feature rows, none at all included."""
    counts = features.groupBy("area").agg(F.count(F.lit(1)).alias("rows"))
    return (areas.select("area").distinct().join(counts, "area", "left").fillna(0, ["rows"])
            .filter(F.col("rows") < need))


def daily_forecast_refresh(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                           start: str = "2023-01-01", window: int = 504, origins: int = 10,
                           params: BoostParams = BoostParams(),
                           publish_dir: str | None = None) -> DataFrame:
    """The daily job with boosted trees: 10 backtest rows and the next business day per area.

    Areas with fewer than ``window + origins`` feature rows fail validation;
    they get no rows and are written to ``<publish_dir>/_failing_areas``.  The
    forecast table overwrites the published CSV in ``<publish_dir>/forecasts`` and becomes the current version
    of the published table ``<publish_dir>/table``, which is returned.  The folder is by default
    ``boosted_forecasts`` of this data folder, the same in every run.
    """
    feats = materialize(daily_features(spark, data_dir, as_of, start), spark, "daily_features")
    need = window + origins
    n = F.col("n")
    first = F.when(n >= need, n - origins - 1)
    fits = boosted.rolling_boosted_fits(feats, panel.feature_columns(True), window, first, n - 1,
                                        params, origins=origins + 1)
    fits = fits.withColumn("date", F.coalesce("date", next_business_day("origin_date")))
    targets = mk.symbols_with_role(read_table(spark, data_dir, "instruments")).select("area", "symbol")
    table = fits.join(targets, "area").select("area", "symbol", "date", "prediction", "actual")
    publish_dir = publish_dir or stable_path(spark, data_dir, "boosted_forecasts")
    table = publish(table, f"{publish_dir}/table")
    publish_forecast_csv(table.withColumn("model", F.lit("boosted")), f"{publish_dir}/forecasts")
    overwrite_table(failing_areas(feats, targets, need), f"{publish_dir}/_failing_areas", spark)
    return table

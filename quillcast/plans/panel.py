"""Mixed-frequency trading-day panels, supervised features and panel diagnostics.

A panel row is one trading day of an area's target.  Daily inputs are taken
on their exact date, lagged monthly growth is looked up as of the day, and
sentiment (stored history merged with fresh scores) is joined on the exact
date.  The order matters and is kept: align, cut at the start date, drop days
without the target, then fill forward over the kept days.  A daily value seen
only on a dropped day is lost; monthly values carry from before the cut.

Both the as-of lookup and the forward fill run in one window pass per area
(a tagged union of panel days and monthly rows), so the panel costs one
shuffle by area beyond the inputs' own aggregates.  A key's rows are bounded
by its calendar, whatever the size of the landed tables.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.operators import profile, windows
from quillcast.plans import market, news
from quillcast.sources import market as mk
from quillcast.session import shared_path
from quillcast.sources.sinks import overwrite_table
from quillcast.sources.tables import read_table

DAILY = list(market.DAILY_COLUMNS)
MONTHLY = ["cpi_yoy", "money_yoy"]
MONTHLY_SERIES = {"cpi_index": "cpi_yoy", "money_stock": "money_yoy"}


def value_columns(sentiment: bool) -> list[str]:
    return DAILY + MONTHLY + (["sentiment"] if sentiment else [])


def area_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged daily sentiment (history upserted with fresh scores) keyed by area."""
    hist = read_table(spark, data_dir, "sentiment_history")
    merged = news.merge_sentiment(hist, news.daily_sentiment_index(spark, data_dir))
    targets = mk.symbols_with_role(read_table(spark, data_dir, "instruments"))
    return merged.join(targets.select("area", F.col("news_topic").alias("topic")), "topic").select(
        "area", "date", "sentiment")


def panel_stages(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                 sentiment: bool = True, sentiment_rows: DataFrame | None = None) -> DataFrame:
    """Panel rows with each value column both raw (``<c>_raw``) and filled (``<c>``).

    Raw values are those before the forward fill: daily inputs on their exact
    date, monthly growth as of the day, sentiment on its exact date.
    """
    aligned = market.align_daily_series(spark, data_dir)
    kept = aligned.filter((F.col("date") >= F.lit(start).cast("date")) & F.col("target").isNotNull())
    if sentiment:
        sent = sentiment_rows if sentiment_rows is not None else area_sentiment(spark, data_dir)
        kept = kept.join(sent.select("area", "date", "sentiment"), ["area", "date"], "left")
    yoy = market.lagged_yoy_growth(spark, data_dir)
    monthly = yoy.select("area", F.col("month_end").alias("date"),
                         *[F.when(F.col("series") == s, F.col("yoy")).alias(c)
                           for s, c in MONTHLY_SERIES.items()])
    union = (kept.withColumn("_side", F.lit(1))
             .unionByName(monthly.withColumn("_side", F.lit(0)), allowMissingColumns=True))
    w = Window.partitionBy("area").orderBy("date", "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cols = value_columns(sentiment)
    fill = [c for c in cols if c != "target"]
    staged = union.withColumns({f"{c}_raw": F.col(c) for c in cols if c not in MONTHLY})
    staged = staged.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in fill})
    staged = staged.withColumns({f"{c}_raw": F.col(c) for c in MONTHLY})
    return staged.filter(F.col("_side") == 1).drop("_side")


def build_panel(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                sentiment: bool = True, sentiment_rows: DataFrame | None = None) -> DataFrame:
    """The panel with filled value columns; ``sentiment_rows`` (area, date, sentiment)
    replaces the merged stored and fresh sentiment when given."""
    cols = value_columns(sentiment)
    return panel_stages(spark, data_dir, start, sentiment, sentiment_rows).select("area", "date", *cols)


def trading_day_panel(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                      sentiment: bool = True) -> DataFrame:
    """Each area's panel on its target's trading days (closes, macro, growth, sentiment)."""
    return build_panel(spark, data_dir, start, sentiment)


def feature_lags(sentiment: bool) -> dict[str, list[int]]:
    """Lags 1-6 of the target and 1-3 of every other value column."""
    return {c: list(range(1, 7 if c == "target" else 4)) for c in value_columns(sentiment)}


def features_from_panel(panel: DataFrame, sentiment: bool = True) -> DataFrame:
    """Supervised table: label (next row's target), t, the panel values and their lags.

    Lags and ``t`` come from the whole panel before any trimming; all of them
    share one window spec, so Spark evaluates them in one sort per area.
    """
    cols = value_columns(sentiment)
    lags = feature_lags(sentiment)
    df = windows.time_index(panel, ["area"], "date")
    df = windows.lead_target(df, ["area"], "date", "target", "label")
    df = windows.lag_features(df, ["area"], "date", lags)
    lag_cols = [f"{c}_lag_{k}" for c, ks in lags.items() for k in ks]
    return df.select("area", "date", "label", "t", *cols, *lag_cols)


def feature_columns(sentiment: bool = True) -> list[str]:
    """The model inputs in training order: panel values, t, then the lags (48 or 44)."""
    lags = feature_lags(sentiment)
    return [*value_columns(sentiment), "t", *[f"{c}_lag_{k}" for c, ks in lags.items() for k in ks]]


def supervised_features(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                        sentiment: bool = True) -> DataFrame:
    """The supervised table for one-step forecasting of each area's target."""
    return features_from_panel(build_panel(spark, data_dir, start, sentiment), sentiment)


def panel_null_profile(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                       sentiment: bool = True) -> DataFrame:
    """Missing values per panel column and area, before ('raw') and after ('filled') filling."""
    staged = panel_stages(spark, data_dir, start, sentiment)
    cols = value_columns(sentiment)
    stages = {"raw": {c: f"{c}_raw" for c in cols}, "filled": {c: c for c in cols}}
    return profile.null_profile(staged, ["area"], stages)


def join_shape_profile(spark: SparkSession, data_dir: str, start: str = "2023-01-01") -> DataFrame:
    """Panel shape before and after attaching sentiment: rows, columns and date range."""
    before = build_panel(spark, data_dir, start, sentiment=False)
    after = build_panel(spark, data_dir, start, sentiment=True)
    return profile.frame_profile(before, ["area"], "date", "before").unionByName(
        profile.frame_profile(after, ["area"], "date", "after"))


def panel_correlation_matrix(spark: SparkSession, data_dir: str, start: str = "2023-01-01",
                             sentiment: bool = True) -> DataFrame:
    """Pairwise Pearson correlations of every panel column's levels, per area."""
    cols = value_columns(sentiment)
    return profile.correlation_matrix(build_panel(spark, data_dir, start, sentiment), ["area"], cols)


def panel_exploration_report(spark: SparkSession, data_dir: str, start: str = "2006-01-01",
                             out_dir: str | None = None) -> DataFrame:
    """Correlations of the long exploration panel (from 2006, without sentiment).

    Its missing-value profile before and after filling
    (:func:`panel_exploration_nulls`) is written to ``out_dir/null_profile``,
    by default a new folder below the session's shared folder.
    """
    out_dir = out_dir or shared_path(spark, "reports", "panel_exploration", unique=True)
    overwrite_table(panel_exploration_nulls(spark, data_dir, start), f"{out_dir}/null_profile", spark)
    return panel_correlation_matrix(spark, data_dir, start, sentiment=False)


def panel_exploration_nulls(spark: SparkSession, data_dir: str, start: str = "2006-01-01") -> DataFrame:
    """Null counts per column of the exploration panel before and after filling."""
    return panel_null_profile(spark, data_dir, start, sentiment=False)


# SQL statements of the expected results (DuckDB, tables registered as views under their names): the
# exploration panel (from 2006, without sentiment) and its correlation matrix.

EXPLORATION_PANEL_SQL = f"""
WITH a AS ({market.ALIGN_DAILY_SERIES_SQL}),
k AS (SELECT * FROM a WHERE date >= DATE '2006-01-01' AND target IS NOT NULL),
y AS ({market.LAGGED_YOY_SQL}),
cpi AS (SELECT area, month_end, yoy FROM y WHERE series = 'cpi_index' AND yoy IS NOT NULL),
mon AS (SELECT area, month_end, yoy FROM y WHERE series = 'money_stock' AND yoy IS NOT NULL),
j1 AS (SELECT k.*, c.yoy AS cpi_yoy FROM k ASOF LEFT JOIN cpi c ON k.area = c.area AND k.date >= c.month_end),
j2 AS (SELECT j1.*, m.yoy AS money_yoy FROM j1 ASOF LEFT JOIN mon m
         ON j1.area = m.area AND j1.date >= m.month_end)
SELECT area, date, target,
       {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in
                  ["equity", "volatility", "usd_index", "real_yield_10y", "breakeven_10y",
                   "policy_rate", "crude_spot", "cpi_yoy", "money_yoy"])}
FROM j2 WINDOW w AS (PARTITION BY area ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EXPLORATION_CORRELATION_SQL = f"""
WITH p AS ({EXPLORATION_PANEL_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT area, '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, "
    f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
    f"THEN corr({a}, {b}) END AS corr FROM p GROUP BY area"
    for a, b in combinations(sorted(DAILY + MONTHLY), 2))

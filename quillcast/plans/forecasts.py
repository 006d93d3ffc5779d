"""Jobs over published forecasts: current publications, assembly, scoring and comparison.

A daily run may be published more than once; the publication with the latest
``published_at`` is current.  Exact repeated rows share a ``forecast_id`` and
count once.  Actuals come from the corrected closes of the bars table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.operators import frames, metrics
from quillcast.sources import market as mk
from quillcast.sources.published import stable_path
from quillcast.sources.sinks import materialize, publish_forecast_csv, read_forecast_csv
from quillcast.sources.tables import read_table

SM = ["symbol", "model"]


def distinct_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast log with exact repeats removed (rows equal in ``forecast_id`` are copies)."""
    return read_table(spark, data_dir, "forecast_log").dropDuplicates(["forecast_id"])


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.select_closes(read_table(spark, data_dir, "bars"))


def current_forecast_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the current publication, how many were published and what it holds."""
    fc = distinct_forecasts(spark, data_dir)
    pubs = fc.groupBy(*SM, "run_date", "published_at").agg(
        F.count_distinct("target_date").alias("rows"),
        F.count(F.when(F.col("prediction").isNull(), 1)).alias("nulls"),
        F.max("target_date").alias("next_date"))
    runs = pubs.groupBy(*SM, "run_date").agg(
        F.max_by(F.struct("published_at", "rows", "nulls", "next_date"), "published_at").alias("c"),
        F.count(F.lit(1)).alias("publications"))
    return runs.select(*SM, "run_date", F.col("c.published_at").alias("published_at"),
                       F.col("publications").cast("int"), F.col("c.rows").cast("int").alias("rows"),
                       F.col("c.nulls").cast("int").alias("nulls"),
                       F.col("c.next_date").alias("next_date"))


def _latest_publication(fc: DataFrame) -> DataFrame:
    """Rows of each (symbol, model)'s latest run and, within it, latest publication.

    One aggregate (combined map-side) finds the latest (run_date, published_at)
    per key; joining on it keeps that publication's rows.  No window has to
    gather a key's whole history in one task, however hot the key.
    """
    latest = fc.groupBy(*SM).agg(F.max(F.struct("run_date", "published_at")).alias("_cur"))
    latest = latest.select(*SM, F.col("_cur.run_date").alias("run_date"),
                           F.col("_cur.published_at").alias("published_at"))
    return fc.join(latest, [*SM, "run_date", "published_at"])


def forecast_table_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table per symbol and model: backtest rows with actuals plus the future row."""
    cur = _latest_publication(distinct_forecasts(spark, data_dir))
    rows = cur.groupBy(*SM, F.col("target_date").alias("date")).agg(
        F.first("prediction", ignorenulls=True).alias("prediction"))
    closes = _closes(spark, data_dir).select("symbol", "date", F.col("close").alias("actual"))
    out = rows.join(closes, ["symbol", "date"], "left")
    last = F.max("date").over(Window.partitionBy(*SM))
    return out.select(*SM, "date", "prediction", "actual", (F.col("date") == last).alias("is_future"))


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of each (symbol, model)'s current published table against actual closes."""
    return metrics.mape(forecast_table_assembly(spark, data_dir), SM, "actual", "prediction").select(
        *SM, "rows_used", "mape")


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored days where forecast and actual moved the same way."""
    pairs = forecast_table_assembly(spark, data_dir).filter(F.col("actual").isNotNull())
    return metrics.score(pairs, SM, "date", "actual", "prediction").select(
        *SM, "rows", "hits", "directional_accuracy")


def next_day_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each run's current next-day forecast; repeated rows of the forecast log change nothing."""
    runs = forecasts.groupBy(*SM, "run_date").agg(
        F.max_by(F.struct("target_date", "prediction"),
                 F.struct("published_at", "target_date")).alias("c"))
    return runs.select(*SM, "run_date", F.col("c.target_date").alias("date"),
                       F.col("c.prediction").alias("prediction"))


def pair_with_closes(fx: DataFrame, closes: DataFrame) -> DataFrame:
    """Next-day forecasts paired with the non-null close of their date."""
    actual = closes.filter(F.col("close").isNotNull()).select(
        "symbol", "date", F.col("close").alias("actual"))
    return fx.join(actual, ["symbol", "date"])


def score_next_day(pairs: DataFrame) -> DataFrame:
    """rows, MAPE and directional accuracy per (symbol, model) of next-day pairs."""
    return metrics.score(pairs, SM, ["date", "run_date"], "actual", "prediction").select(
        *SM, "rows", "mape", "directional_accuracy")


def next_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's current next-day forecast paired with the close that arrived for its date."""
    return pair_with_closes(next_day_forecasts(read_table(spark, data_dir, "forecast_log")), _closes(spark, data_dir))


def published_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and directional accuracy of every run's out-of-sample next-day forecast."""
    return score_next_day(next_day_pairs(spark, data_dir))


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and root mean squared error of published next-day forecasts."""
    pairs = next_day_pairs(spark, data_dir).filter(F.col("prediction").isNotNull())
    return metrics.error_summary(pairs, SM, "actual", "prediction")


def model_comparison(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Models compared per symbol on one calendar year; the smallest MAPE is marked best."""
    pairs = frames.filter_period(next_day_pairs(spark, data_dir), "date", year)
    scored = metrics.score(pairs, SM, ["date", "run_date"], "actual", "prediction")
    best = F.min("mape").over(Window.partitionBy("symbol"))
    return scored.select(*SM, "rows", "mape", "directional_accuracy",
                         F.coalesce(F.col("mape") == best, F.lit(False)).alias("best"))


def naive_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published next-day forecasts against the same-as-yesterday forecast on the same days.

    The naive value is the latest non-null close strictly before the pair's
    date, found with a backward as-of window over the symbol's closes.  A pair
    without a prediction counts for neither, so both are measured on the same days.
    """
    pairs = next_day_pairs(spark, data_dir)
    closes = _closes(spark, data_dir).filter(F.col("close").isNotNull())
    tagged = (pairs.withColumn("_side", F.lit(1))
              .unionByName(closes.select("symbol", "date", F.col("close").alias("_close"),
                                         F.lit(0).alias("_side")), allowMissingColumns=True))
    w = Window.partitionBy("symbol").orderBy(F.col("date"), F.col("_side").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    looked = tagged.withColumn("naive", F.last("_close", ignorenulls=True).over(w)).filter(
        F.col("_side") == 1)
    kept = looked.filter(F.col("prediction").isNotNull() & F.col("naive").isNotNull() & (F.col("actual") != 0))
    a = F.col("actual")
    err_m = F.abs((a - F.col("prediction")) / a)
    err_n = F.abs((a - F.col("naive")) / a)
    return kept.groupBy(*SM).agg(
        F.count(F.lit(1)).alias("rows"), (F.avg(err_m) * 100).alias("mape_model"),
        (F.avg(err_n) * 100).alias("mape_naive"),
        F.count(F.when(F.abs(a - F.col("prediction")) < F.abs(a - F.col("naive")), 1)).alias("wins"))


def filter_forecast_period(spark: SparkSession, data_dir: str, year: int = 2026,
                           month: int | None = None) -> DataFrame:
    """Published forecasts whose target date lies in one year (or month)."""
    fc = read_table(spark, data_dir, "forecast_log")
    return frames.filter_period(fc, "target_date", year, month).select(
        "forecast_id", "symbol", "model", "run_date", "target_date", "prediction")


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and model: the current next-day forecast and the chart's value bounds."""
    cur = _latest_publication(distinct_forecasts(spark, data_dir))
    closes = _closes(spark, data_dir).select("symbol", F.col("date").alias("target_date"),
                                             F.col("close").alias("actual"))
    rows = cur.join(closes, ["symbol", "target_date"], "left")
    agg = rows.groupBy(*SM).agg(
        F.max("run_date").alias("run_date"),
        F.max_by(F.struct("target_date", "prediction"), "target_date").alias("nxt"),
        F.min(F.least("prediction", "actual")).alias("_lo"),
        F.max(F.greatest("prediction", "actual")).alias("_hi"))
    return agg.select(*SM, "run_date", F.col("nxt.target_date").alias("next_date"),
                      F.col("nxt.prediction").alias("next_prediction"),
                      (F.col("_lo") * 0.999).alias("lo"), (F.col("_hi") * 1.001).alias("hi"))


def publish_forecast_csv_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the assembled forecast table as CSV folders per symbol and model and read it back.

    The files replace those of the last run in ``out_dir``, by default ``forecast_csv`` of this data folder.  Fails if they
    differ from the table when read back; the equal rows that are returned stay readable after later runs.
    """
    out_dir = out_dir or stable_path(spark, data_dir, "forecast_csv")
    table = materialize(forecast_table_assembly(spark, data_dir).select(*SM, "date", "prediction", "actual"), spark, "forecasts")
    publish_forecast_csv(table, out_dir)
    written = read_forecast_csv(spark, out_dir)
    changed = table.exceptAll(written).union(written.exceptAll(table))
    if changed.take(1):
        raise ValueError(f"the forecasts in {out_dir} differ from those that were to be published")
    return table


# SQL statements of the expected results (DuckDB, tables registered as views under their names).

_CLOSES_SQL = """
SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
FROM (SELECT symbol, date, close,
             row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, bar_id DESC) AS rn
      FROM bars WHERE date >= DATE '2004-11-01' AND date < DATE '2026-08-22')
WHERE rn = 1
"""

FORECAST_PERIOD_SQL = """
SELECT forecast_id, symbol, model, run_date, target_date, prediction FROM forecast_log
WHERE target_date >= DATE '2026-01-01' AND target_date < DATE '2027-01-01'
"""

CURRENT_PUBLICATIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecast_log),
pubs AS (SELECT symbol, model, run_date, published_at, count(DISTINCT target_date) AS n_rows,
                count(*) FILTER (WHERE prediction IS NULL) AS n_nulls, max(target_date) AS next_date
         FROM f GROUP BY symbol, model, run_date, published_at),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, model, run_date ORDER BY published_at DESC) AS rn,
                  count(*) OVER (PARTITION BY symbol, model, run_date) AS n_pubs FROM pubs)
SELECT symbol, model, run_date, published_at, CAST(n_pubs AS INTEGER) AS publications,
       CAST(n_rows AS INTEGER) AS "rows", CAST(n_nulls AS INTEGER) AS nulls, next_date
FROM ranked WHERE rn = 1
"""

FORECAST_TABLE_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM forecast_log),
lr AS (SELECT symbol, model, max(run_date) AS run_date FROM f GROUP BY symbol, model),
lp AS (SELECT f.symbol, f.model, f.run_date, max(f.published_at) AS published_at
       FROM f JOIN lr USING (symbol, model, run_date) GROUP BY f.symbol, f.model, f.run_date),
cur AS (SELECT f.* FROM f JOIN lp USING (symbol, model, run_date, published_at)),
pub AS (SELECT symbol, model, target_date AS date, max(prediction) AS prediction
        FROM cur GROUP BY symbol, model, target_date)
SELECT p.symbol, p.model, p.date, p.prediction, c.close AS actual,
       p.date = max(p.date) OVER (PARTITION BY p.symbol, p.model) AS is_future
FROM pub p LEFT JOIN ({_CLOSES_SQL}) c ON c.symbol = p.symbol AND c.date = p.date
"""

FORECAST_MAPE_SQL = f"""
SELECT symbol, model,
       count(*) FILTER (WHERE prediction IS NOT NULL AND actual IS NOT NULL AND actual <> 0) AS rows_used,
       100 * avg(abs((actual - prediction) / actual))
           FILTER (WHERE prediction IS NOT NULL AND actual IS NOT NULL AND actual <> 0) AS mape
FROM ({FORECAST_TABLE_SQL}) GROUP BY symbol, model
"""

DIRECTIONAL_ACCURACY_SQL = f"""
WITH p AS (SELECT * FROM ({FORECAST_TABLE_SQL}) WHERE actual IS NOT NULL),
d AS (SELECT symbol, model,
             sign(actual - lag(actual) OVER w) AS da, sign(prediction - lag(prediction) OVER w) AS dp
      FROM p WINDOW w AS (PARTITION BY symbol, model ORDER BY date))
SELECT symbol, model, count(*) AS "rows",
       count(*) FILTER (WHERE da IS NOT NULL AND dp IS NOT NULL AND da = dp) AS hits,
       100.0 * count(*) FILTER (WHERE da IS NOT NULL AND dp IS NOT NULL AND da = dp) / count(*)
           AS directional_accuracy
FROM d GROUP BY symbol, model
"""

PUBLISHED_SCORING_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM forecast_log),
cur AS (SELECT symbol, model, run_date, target_date AS date, prediction FROM (
          SELECT *, row_number() OVER (PARTITION BY symbol, model, run_date
                                       ORDER BY published_at DESC, target_date DESC) AS rn FROM f)
        WHERE rn = 1),
pairs AS (SELECT cur.*, c.close AS actual FROM cur JOIN ({_CLOSES_SQL}) c
          ON c.symbol = cur.symbol AND c.date = cur.date WHERE c.close IS NOT NULL),
d AS (SELECT *, sign(actual - lag(actual) OVER w) AS da, sign(prediction - lag(prediction) OVER w) AS dp
      FROM pairs WINDOW w AS (PARTITION BY symbol, model ORDER BY date, run_date))
SELECT symbol, model, count(*) AS "rows",
       100 * avg(abs((actual - prediction) / actual))
           FILTER (WHERE prediction IS NOT NULL AND actual <> 0) AS mape,
       100.0 * count(*) FILTER (WHERE da IS NOT NULL AND dp IS NOT NULL AND da = dp) / count(*)
           AS directional_accuracy
FROM d GROUP BY symbol, model
"""

FORECAST_ERROR_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM forecast_log),
cur AS (SELECT symbol, model, run_date, target_date AS date, prediction FROM (
          SELECT *, row_number() OVER (PARTITION BY symbol, model, run_date
                                       ORDER BY published_at DESC, target_date DESC) AS rn FROM f)
        WHERE rn = 1),
pairs AS (SELECT cur.*, c.close AS actual FROM cur JOIN ({_CLOSES_SQL}) c
          ON c.symbol = cur.symbol AND c.date = cur.date
          WHERE c.close IS NOT NULL AND cur.prediction IS NOT NULL)
SELECT symbol, model, count(*) AS "rows", avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) ^ 2)) AS rmse, avg(prediction - actual) AS bias
FROM pairs GROUP BY symbol, model
"""

NEXT_DAY_PAIRS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM forecast_log),
cur AS (SELECT symbol, model, run_date, target_date AS date, prediction FROM (
          SELECT *, row_number() OVER (PARTITION BY symbol, model, run_date
                                       ORDER BY published_at DESC, target_date DESC) AS rn FROM f)
        WHERE rn = 1)
SELECT cur.*, c.close AS actual FROM cur JOIN ({_CLOSES_SQL}) c
  ON c.symbol = cur.symbol AND c.date = cur.date WHERE c.close IS NOT NULL
"""

MODEL_COMPARISON_SQL = f"""
WITH pairs AS (SELECT * FROM ({NEXT_DAY_PAIRS_SQL})
               WHERE date >= DATE '2026-01-01' AND date < DATE '2027-01-01'),
d AS (SELECT *, sign(actual - lag(actual) OVER w) AS da, sign(prediction - lag(prediction) OVER w) AS dp
      FROM pairs WINDOW w AS (PARTITION BY symbol, model ORDER BY date, run_date)),
s AS (SELECT symbol, model, count(*) AS n_rows,
             100 * avg(abs((actual - prediction) / actual))
                 FILTER (WHERE prediction IS NOT NULL AND actual <> 0) AS mape,
             100.0 * count(*) FILTER (WHERE da IS NOT NULL AND dp IS NOT NULL AND da = dp) / count(*)
                 AS directional_accuracy
      FROM d GROUP BY symbol, model)
SELECT symbol, model, n_rows AS "rows", mape, directional_accuracy,
       coalesce(mape = min(mape) OVER (PARTITION BY symbol), false) AS best
FROM s
"""

NAIVE_BASELINE_SQL = f"""
WITH pairs AS ({NEXT_DAY_PAIRS_SQL}),
nn AS (SELECT symbol, date, close FROM ({_CLOSES_SQL}) WHERE close IS NOT NULL),
j AS (SELECT p.*, c.close AS naive FROM pairs p ASOF LEFT JOIN nn c ON p.symbol = c.symbol AND p.date > c.date),
k AS (SELECT * FROM j WHERE prediction IS NOT NULL AND naive IS NOT NULL AND actual <> 0)
SELECT symbol, model, count(*) AS "rows",
       100 * avg(abs((actual - prediction) / actual)) AS mape_model,
       100 * avg(abs((actual - naive) / actual)) AS mape_naive,
       count(*) FILTER (WHERE abs(actual - prediction) < abs(actual - naive)) AS wins
FROM k GROUP BY symbol, model
"""

DASHBOARD_FEED_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM forecast_log),
lr AS (SELECT symbol, model, max(run_date) AS run_date FROM f GROUP BY symbol, model),
lp AS (SELECT f.symbol, f.model, f.run_date, max(f.published_at) AS published_at
       FROM f JOIN lr USING (symbol, model, run_date) GROUP BY f.symbol, f.model, f.run_date),
cur AS (SELECT f.* FROM f JOIN lp USING (symbol, model, run_date, published_at)),
j AS (SELECT cur.*, c.close AS actual,
             max(cur.target_date) OVER (PARTITION BY cur.symbol, cur.model) AS next_date
      FROM cur LEFT JOIN ({_CLOSES_SQL}) c ON c.symbol = cur.symbol AND c.date = cur.target_date)
SELECT symbol, model, max(run_date) AS run_date, max(next_date) AS next_date,
       max(prediction) FILTER (WHERE target_date = next_date) AS next_prediction,
       min(least(prediction, actual)) * 0.999 AS lo, max(greatest(prediction, actual)) * 1.001 AS hi
FROM j GROUP BY symbol, model
"""

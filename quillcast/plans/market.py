"""Jobs over market bars, macro observations and instruments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions import calendar as cal
from quillcast.functions.numeric import polynomial_terms, safe_log
from quillcast.operators import align, frames, windows
from quillcast.sources import market as mk
from quillcast.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def latest_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bar per symbol and date, with how many versions were landed."""
    return mk.current_bars(_t(spark, data_dir, "bars"))


def select_closes(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None,
                  start: str = mk.DEFAULT_START, end: str = mk.DEFAULT_END) -> DataFrame:
    """Corrected closes of chosen symbols in ``[start, end)``."""
    return mk.select_closes(_t(spark, data_dir, "bars"), symbols, start, end)


def select_macro_observations(spark: SparkSession, data_dir: str,
                              series: Sequence[str] = mk.ALL_MACRO,
                              start: str = mk.DEFAULT_START) -> DataFrame:
    """Latest vintage of named macro series from ``start``."""
    return mk.current_observations(_t(spark, data_dir, "observations"), series, start)


def chart_value_bounds(spark: SparkSession, data_dir: str, lo: float = 0.999,
                       hi: float = 1.001) -> DataFrame:
    """Padded price range of each symbol's chart over all its current bars."""
    bars = mk.current_bars(_t(spark, data_dir, "bars"))
    cols = ["open", "high", "low", "close"]
    return bars.groupBy("symbol").agg(
        (F.min(F.least(*cols)) * lo).alias("lo"), (F.max(F.greatest(*cols)) * hi).alias("hi"))


def first_rows_per_series(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` oldest current bars of every symbol."""
    bars = mk.current_bars(_t(spark, data_dir, "bars")).select("symbol", "date", "close")
    return frames.head_rows(bars, ["symbol"], "date", n).select(
        "symbol", F.col("rn").cast("int"), "date", "close")


def latest_rows_per_series(spark: SparkSession, data_dir: str, n: int = 21) -> DataFrame:
    """The ``n`` newest current bars of every symbol."""
    bars = mk.current_bars(_t(spark, data_dir, "bars")).select("symbol", "date", "close")
    return frames.tail_rows(bars, ["symbol"], "date", n).select(
        "symbol", F.col("rn").cast("int"), "date", "close")


def _nonnull_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.select_closes(_t(spark, data_dir, "bars")).filter(F.col("close").isNotNull())


def every_other_row(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each symbol's close series thinned to every ``n``-th trading day."""
    indexed = windows.time_index(_nonnull_closes(spark, data_dir), ["symbol"], "date")
    return frames.every_nth(indexed, "t", n).select("symbol", "t", "date", "close")


def price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day direction of each symbol's close."""
    return windows.direction(_nonnull_closes(spark, data_dir), ["symbol"], "date", "close")


def target_series(spark: SparkSession, data_dir: str, start: str | None = mk.DEFAULT_START,
                  end: str | None = mk.DEFAULT_END) -> DataFrame:
    """Non-null corrected closes of target symbols with their area."""
    return mk.target_closes(_t(spark, data_dir, "bars"), _t(spark, data_dir, "instruments"),
                            start, end)


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based trading-day ordinal of each target series."""
    series = target_series(spark, data_dir)
    return windows.time_index(series, ["symbol"], "date").select("symbol", "date", "t")


def log_polynomial_terms(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Log close and powers of the time index, the inputs of a trend fit."""
    indexed = windows.time_index(target_series(spark, data_dir), ["symbol"], "date")
    return indexed.select("symbol", "date", "t", safe_log("close").alias("log_close"),
                          *polynomial_terms("t", degree))


def next_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date each target's next forecast is for."""
    last = target_series(spark, data_dir).groupBy("symbol").agg(F.max("date").alias("last_date"))
    return last.withColumn("next_date", cal.next_business_day("last_date"))


def forward_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily macro series with each gap carried forward from the last known value."""
    obs = select_macro_observations(spark, data_dir, mk.DAILY_MACRO)
    out = windows.forward_fill(obs, ["series", "area"], "date", ["value"], suffix="_filled")
    return out.select("series", "area", "date", "value", F.col("value_filled").alias("filled"))


def month_end_last_value(spark: SparkSession, data_dir: str,
                         series: Sequence[str] = mk.MONTHLY_MACRO) -> DataFrame:
    """Monthly series resampled to month ends (last non-null value, null months kept)."""
    obs = select_macro_observations(spark, data_dir, series)
    return align.month_end_last(obs, ["series", "area"], "date", "value").select(
        "series", "area", "month_end", "value")


def lagged_yoy_growth(spark: SparkSession, data_dir: str,
                      series: Sequence[str] = mk.MONTHLY_MACRO) -> DataFrame:
    """Year-over-year growth of monthly series in percent, delayed one month."""
    monthly = month_end_last_value(spark, data_dir, series)
    return align.lagged_yoy(monthly, ["series", "area"]).select("series", "area", "month_end", "yoy")


def _area_last_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_series(spark, data_dir).groupBy("area").agg(F.max("date").alias("end_date"))


def monthly_to_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged monthly growth on every calendar day up to each area's last trading day."""
    yoy = lagged_yoy_growth(spark, data_dir).withColumnRenamed("month_end", "date")
    ends = _area_last_trading_day(spark, data_dir)
    return align.expand_daily(yoy, ["series", "area"], ends, "date", "yoy").select(
        "series", "area", "date", F.col("yoy").alias("value"))


DAILY_COLUMNS = ("target", "equity", "volatility", *mk.DAILY_MACRO)


def daily_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight daily inputs of every area as long (area, date, name, value) rows."""
    insts = mk.symbols_with_role(_t(spark, data_dir, "instruments"),
                                 ("target", "equity", "volatility"))
    closes = mk.select_closes(_t(spark, data_dir, "bars")).join(insts, "symbol").select(
        "area", "date", F.col("role").alias("name"), F.col("close").alias("value"))
    macro = select_macro_observations(spark, data_dir, mk.DAILY_MACRO).select(
        "area", "date", F.col("series").alias("name"), "value")
    return closes.unionByName(macro)


def align_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer alignment on date of each area's three closes and five daily macro series."""
    return align.align_long(daily_long(spark, data_dir), ["area"], "date", DAILY_COLUMNS).select(
        "area", "date", *DAILY_COLUMNS)


def history_sufficiency_check(spark: SparkSession, data_dir: str, train: int = 504,
                              test: int = 10, hard: bool = False) -> DataFrame:
    """Whether each target has ``train + test`` clean closes, and where the kept rows start.

    A target without any clean close has 0 rows.  With ``hard`` the job fails when any target is short; the check runs on the
    executors as part of the query (``raise_error``), not on the driver.
    """
    need = train + test
    series = target_series(spark, data_dir, start=None, end=None)
    newest = frames.tail_rows(series, ["symbol"], "date", need)
    report = newest.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("kept"), F.min("date").alias("first_kept"))
    counts = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"),
                                          F.max("date").alias("last_date"))
    targets = mk.symbols_with_role(_t(spark, data_dir, "instruments")).select("symbol").distinct()
    out = targets.join(counts.join(report, "symbol"), "symbol", "left").fillna(0, ["rows"]).select(
        "symbol", "rows", (F.col("rows") >= need).alias("enough"),
        F.when(F.col("rows") >= need, F.col("first_kept")).alias("first_kept"), "last_date")
    if hard:
        out = out.withColumn("enough", F.when(F.col("enough"), F.col("enough")).otherwise(
            F.raise_error(F.concat(F.lit("not enough history for "), F.col("symbol")))))
    return out


# SQL statements of the expected results of the jobs above with default parameters
# (DuckDB, tables registered as views under their names).

SELECT_CLOSES_SQL = """
SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
FROM (SELECT symbol, date, close,
             row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, bar_id DESC) AS rn
      FROM bars WHERE date >= DATE '2004-11-01' AND date < DATE '2026-08-22')
WHERE rn = 1
"""

CURRENT_BARS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, bar_id DESC) AS rn
  FROM bars),
versions AS (SELECT symbol, date, count(DISTINCT bar_id) AS versions FROM bars GROUP BY symbol, date)
SELECT r.symbol, r.date, r.bar_id,
       CASE WHEN isnan(r.open) THEN NULL ELSE r.open END AS open,
       CASE WHEN isnan(r.high) THEN NULL ELSE r.high END AS high,
       CASE WHEN isnan(r.low) THEN NULL ELSE r.low END AS low,
       CASE WHEN isnan(r.close) THEN NULL ELSE r.close END AS close,
       CASE WHEN r.volume >= 0 THEN r.volume END AS volume,
       r.ingested_at, CAST(v.versions AS INTEGER) AS versions
FROM ranked r JOIN versions v USING (symbol, date) WHERE r.rn = 1
"""

CURRENT_OBSERVATIONS_SQL = """
SELECT series, area, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, published_at
FROM (SELECT *, row_number() OVER (PARTITION BY series, area, date
                                   ORDER BY published_at DESC, obs_id DESC) AS rn
      FROM observations
      WHERE date >= DATE '2004-11-01'
        AND series IN ('usd_index', 'real_yield_10y', 'breakeven_10y', 'crude_spot', 'policy_rate',
                       'cpi_index', 'money_stock'))
WHERE rn = 1
"""

CHART_VALUE_BOUNDS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, min(least(open, high, low, close)) * 0.999 AS lo,
       max(greatest(open, high, low, close)) * 1.001 AS hi
FROM cur GROUP BY symbol
"""

TARGET_CLOSES_SQL = f"""
SELECT c.symbol, i.area, c.date, c.close
FROM ({SELECT_CLOSES_SQL}) c JOIN instruments i ON i.symbol = c.symbol AND i.role = 'target'
WHERE c.close IS NOT NULL
"""

TIME_INDEX_SQL = f"""
SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS t
FROM ({TARGET_CLOSES_SQL})
"""

LOG_POLYNOMIAL_TERMS_SQL = f"""
SELECT symbol, date, t, CASE WHEN close > 0 THEN ln(close) END AS log_close,
       CAST(t AS DOUBLE) AS t_1, CAST(t AS DOUBLE) ^ 2 AS t_2, CAST(t AS DOUBLE) ^ 3 AS t_3
FROM (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS t
      FROM ({TARGET_CLOSES_SQL}))
"""

NEXT_BUSINESS_DAY_SQL = f"""
SELECT symbol, max(date) AS last_date,
       max(date) + CASE isodow(max(date)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS next_date
FROM ({TARGET_CLOSES_SQL}) GROUP BY symbol
"""

EVERY_OTHER_ROW_SQL = f"""
SELECT symbol, t, date, close FROM (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS t
  FROM ({SELECT_CLOSES_SQL}) WHERE close IS NOT NULL)
WHERE t % 2 = 0
"""

PRICE_DIRECTION_SQL = f"""
SELECT symbol, date, close,
       CAST(sign(close - lag(close) OVER (PARTITION BY symbol ORDER BY date)) AS INTEGER) AS direction
FROM ({SELECT_CLOSES_SQL}) WHERE close IS NOT NULL
"""

LATEST_ROWS_SQL = f"""
SELECT symbol, CAST(rn AS INTEGER) AS rn, date, close FROM (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM ({CURRENT_BARS_SQL}))
WHERE rn <= 21
"""

FIRST_ROWS_SQL = f"""
SELECT symbol, CAST(rn AS INTEGER) AS rn, date, close FROM (
  SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM ({CURRENT_BARS_SQL}))
WHERE rn <= 5
"""

HISTORY_SUFFICIENCY_SQL = """
WITH cur AS (
  SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT symbol, date, close,
               row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, bar_id DESC) AS rn
        FROM bars) WHERE rn = 1),
s AS (SELECT c.symbol, c.date, row_number() OVER (PARTITION BY c.symbol ORDER BY c.date DESC) AS back,
             count(*) OVER (PARTITION BY c.symbol) AS n
      FROM cur c JOIN instruments i ON i.symbol = c.symbol AND i.role = 'target'
      WHERE c.close IS NOT NULL)
SELECT symbol, max(n) AS rows, max(n) >= 514 AS enough,
       CASE WHEN max(n) >= 514 THEN min(date) FILTER (WHERE back <= 514) END AS first_kept,
       max(date) AS last_date
FROM s GROUP BY symbol
"""

ALIGN_DAILY_SERIES_SQL = f"""
WITH closes AS (
  SELECT i.area, c.date, i.role AS name, c.close AS value
  FROM ({SELECT_CLOSES_SQL}) c JOIN instruments i ON i.symbol = c.symbol
  WHERE i.role IN ('target', 'equity', 'volatility')),
macro AS (
  SELECT area, date, series AS name, value FROM ({CURRENT_OBSERVATIONS_SQL})
  WHERE series IN ('usd_index', 'real_yield_10y', 'breakeven_10y', 'policy_rate', 'crude_spot')),
long AS (SELECT * FROM closes UNION ALL SELECT * FROM macro)
SELECT area, date,
       max(value) FILTER (WHERE name = 'target') AS target,
       max(value) FILTER (WHERE name = 'equity') AS equity,
       max(value) FILTER (WHERE name = 'volatility') AS volatility,
       max(value) FILTER (WHERE name = 'usd_index') AS usd_index,
       max(value) FILTER (WHERE name = 'real_yield_10y') AS real_yield_10y,
       max(value) FILTER (WHERE name = 'breakeven_10y') AS breakeven_10y,
       max(value) FILTER (WHERE name = 'policy_rate') AS policy_rate,
       max(value) FILTER (WHERE name = 'crude_spot') AS crude_spot
FROM long GROUP BY area, date
"""

FORWARD_FILL_SQL = f"""
SELECT series, area, date, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY series, area ORDER BY date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM ({CURRENT_OBSERVATIONS_SQL})
WHERE series IN ('usd_index', 'real_yield_10y', 'breakeven_10y', 'policy_rate', 'crude_spot')
"""

MONTH_END_LAST_SQL = f"""
WITH obs AS (SELECT * FROM ({CURRENT_OBSERVATIONS_SQL}) WHERE series IN ('cpi_index', 'money_stock')),
m AS (SELECT series, area, CAST(date_trunc('month', date) AS DATE) AS month,
             arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS value
      FROM obs GROUP BY series, area, CAST(date_trunc('month', date) AS DATE)),
span AS (SELECT series, area, min(month) AS lo, max(month) AS hi FROM m GROUP BY series, area),
months AS (SELECT series, area, CAST(g AS DATE) AS month
           FROM span, generate_series(lo, hi, INTERVAL 1 MONTH) AS t(g))
SELECT months.series, months.area, last_day(months.month) AS month_end, m.value
FROM months LEFT JOIN m USING (series, area, month)
"""

LAGGED_YOY_SQL = f"""
WITH me AS ({MONTH_END_LAST_SQL}),
c AS (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY series, area ORDER BY month_end
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v FROM me),
l AS (SELECT *, lag(v, 12) OVER (PARTITION BY series, area ORDER BY month_end) AS v0 FROM c),
g AS (SELECT *, CASE WHEN v0 <> 0 THEN (v - v0) / v0 * 100 END AS growth FROM l)
SELECT series, area, month_end, lag(growth) OVER (PARTITION BY series, area ORDER BY month_end) AS yoy
FROM g
"""

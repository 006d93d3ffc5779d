"""Current versions of landed market bars and macro observations.

Both tables receive late corrections: the same (symbol, date) or
(series, area, date) arrives again with a later ingest or publication time.
The current version is picked with one hash aggregate per key
(``max_by`` over a (time, id) ordering), which partially aggregates before
the shuffle instead of sorting every row as a ranking window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.numeric import nan_to_null, negative_to_null

DEFAULT_START = "2004-11-01"
DEFAULT_END = "2026-08-22"

DAILY_MACRO = ("usd_index", "real_yield_10y", "breakeven_10y", "policy_rate", "crude_spot")
MONTHLY_MACRO = ("cpi_index", "money_stock")
ALL_MACRO = ("usd_index", "real_yield_10y", "breakeven_10y", "crude_spot", "policy_rate",
             "cpi_index", "money_stock")


def current_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (symbol, date) with the number of distinct versions.

    The latest ``ingested_at`` wins, the larger ``bar_id`` on ties; exact
    repeats (same ``bar_id``) are one version.  NaN prices and negative volumes
    become null.
    """
    order = F.struct("ingested_at", "bar_id")
    cur = F.max_by(F.struct("bar_id", "open", "high", "low", "close", "volume", "ingested_at"), order)
    agg = (bars.groupBy("symbol", "date")
           .agg(cur.alias("c"), F.size(F.collect_set("bar_id")).alias("versions")))
    return agg.select(
        "symbol", "date", F.col("c.bar_id").alias("bar_id"),
        *[nan_to_null(F.col(f"c.{p}")).alias(p) for p in ("open", "high", "low", "close")],
        negative_to_null(F.col("c.volume")).alias("volume"),
        F.col("c.ingested_at").alias("ingested_at"), "versions")


def select_closes(bars: DataFrame, symbols: Sequence[str] | None = None,
                  start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """Current close per (symbol, date) with ``start <= date < end``; NaN becomes null.

    The date range and symbol list are applied before the aggregate, so they
    reach the parquet scan as pushed filters.
    """
    df = bars.select("symbol", "date", "close", "ingested_at", "bar_id")
    if start is not None:
        df = df.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("date") < F.lit(end).cast("date"))
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    agg = df.groupBy("symbol", "date").agg(
        F.max_by("close", F.struct("ingested_at", "bar_id")).alias("close"))
    return agg.select("symbol", "date", nan_to_null("close").alias("close"))


def current_observations(obs: DataFrame, series: Sequence[str] | None = None,
                         start: str | None = DEFAULT_START) -> DataFrame:
    """Latest vintage per (series, area, date) on or after ``start``; NaN becomes null.

    The latest ``published_at`` wins, the larger ``obs_id`` on ties.
    """
    df = obs
    if start is not None:
        df = df.filter(F.col("date") >= F.lit(start).cast("date"))
    if series is not None:
        df = df.filter(F.col("series").isin(list(series)))
    agg = df.groupBy("series", "area", "date").agg(
        F.max_by(F.struct("value", "published_at"), F.struct("published_at", "obs_id")).alias("c"))
    return agg.select("series", "area", "date", nan_to_null("c.value").alias("value"),
                      F.col("c.published_at").alias("published_at"))


def symbols_with_role(instruments: DataFrame, roles: Sequence[str] = ("target",)) -> DataFrame:
    """(symbol, area, role, news_topic) of instruments with one of ``roles``."""
    return (instruments.filter(F.col("role").isin(list(roles)))
            .select("symbol", "area", "role", "news_topic"))


def target_closes(bars: DataFrame, instruments: DataFrame, start: str | None = DEFAULT_START,
                  end: str | None = DEFAULT_END) -> DataFrame:
    """Non-null current closes of target symbols: (symbol, area, date, close).

    Instruments hold one row per symbol, so the join is a dimension lookup that
    Spark broadcasts when the table's size is under its threshold.
    """
    closes = select_closes(bars, start=start, end=end).filter(F.col("close").isNotNull())
    targets = symbols_with_role(instruments).select("symbol", "area")
    return closes.join(targets, "symbol")

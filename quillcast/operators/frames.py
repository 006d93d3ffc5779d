"""Row selection, limits per series, unions and history merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.functions.calendar import period_bounds
from quillcast.operators.windows import series_window


def slice_dates(df: DataFrame, time: str, start: str, end: str | None = None) -> DataFrame:
    """Rows with ``start <= time`` (and ``time < end`` when given)."""
    out = df.filter(F.col(time) >= F.lit(start).cast("date"))
    return out.filter(F.col(time) < F.lit(end).cast("date")) if end else out


def filter_period(df: DataFrame, time: str, year: int, month: int | None = None) -> DataFrame:
    """Rows whose ``time`` lies in one calendar year, or one month of it (half-open)."""
    lo, hi = period_bounds(year, month)
    return slice_dates(df, time, lo, hi)


def head_rows(df: DataFrame, keys: Sequence[str], time: str, n: int, name: str = "rn") -> DataFrame:
    """The ``n`` oldest rows of each series; ``rn`` is 1 for the oldest."""
    w = series_window(keys, time)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def tail_rows(df: DataFrame, keys: Sequence[str], time: str, n: int, name: str = "rn") -> DataFrame:
    """The ``n`` newest rows of each series; ``rn`` is 1 for the newest.

    Spark plans a per-key top-k (``WindowGroupLimit``) here, so each task keeps
    at most ``n`` rows per key before the final ranking.
    """
    w = series_window(keys, F.col(time).desc())
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def every_nth(df: DataFrame, index: str, n: int = 2) -> DataFrame:
    """Rows whose zero-based series index is a multiple of ``n`` (the first is always kept)."""
    return df.filter(F.col(index) % n == 0)


def union_shards(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from one input is null there."""
    if not frames:
        raise ValueError("union_shards needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def append_history(history: DataFrame, fresh: DataFrame, source_col: str = "source") -> DataFrame:
    """Stored rows followed by fresh rows, nothing removed, tagged by origin."""
    return union_shards([history.withColumn(source_col, F.lit("history")),
                         fresh.withColumn(source_col, F.lit("fresh"))])


def upsert_history(history: DataFrame, fresh: DataFrame, keys: Sequence[str],
                   source_col: str = "source") -> DataFrame:
    """One row per key found in either input: the fresh row when present, else the stored one.

    Idempotent: upserting the result again with the same fresh rows returns it
    unchanged.  Implemented as an anti join plus a union, so no key is ever
    gathered with all its versions.
    """
    kept = history.join(fresh.select(*keys).distinct(), list(keys), "left_anti")
    return union_shards([kept.withColumn(source_col, F.lit("history")),
                         fresh.withColumn(source_col, F.lit("fresh"))])

"""Aligning series of different frequencies on dates.

All as-of lookups are written as a tagged union plus one running
``last(..., ignorenulls=True)`` window per series key, the DataFrame form of a
backward as-of join: no range join, no cross product, and a key's rows are
bounded by its calendar length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.numeric import safe_ratio
from quillcast.operators.windows import running, series_window


def month_end_last(df: DataFrame, keys: Sequence[str], time: str = "date",
                   value: str = "value") -> DataFrame:
    """Last non-null value per calendar month, labelled with the month's last day.

    Every month from a key's first to its last observed month gets a row; a
    month without a non-null value (or without any row) gives a null value.
    """
    monthly = df.groupBy(*keys, F.trunc(time, "MM").alias("month")).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time))).alias(value))
    monthly = monthly.withColumn("_next", F.lead("month").over(series_window(keys, "month")))
    gap_end = F.coalesce(F.add_months("_next", -1), F.col("month"))
    months = F.sequence(F.col("month"), gap_end, F.expr("INTERVAL 1 MONTH"))
    out = monthly.select(*keys, value, F.posexplode(months).alias("pos", "m"))
    return out.select(*keys, F.last_day("m").alias("month_end"),
                      F.when(F.col("pos") == 0, F.col(value)).alias(value))


def lagged_yoy(monthly: DataFrame, keys: Sequence[str], time: str = "month_end",
               value: str = "value", periods: int = 12, name: str = "yoy") -> DataFrame:
    """Year-over-year growth in percent, delayed one row to avoid look-ahead.

    Values are carried over null months first; growth is
    ``(v / v[-periods] - 1) * 100``, computed as ``(v - v0) / v0 * 100`` (null
    when either is null or the earlier is 0), and the result at a month is the
    previous month's growth.
    """
    w = series_window(keys, time)
    v = F.last(value, ignorenulls=True).over(running(keys, time))
    carried = monthly.withColumn("_v", v)
    prev = F.lag("_v", periods).over(w)
    growth = safe_ratio(F.col("_v") - prev, prev) * 100
    grown = carried.withColumn("_g", growth)
    return grown.withColumn(name, F.lag("_g", 1).over(w)).drop("_v", "_g")


def expand_daily(monthly: DataFrame, keys: Sequence[str], ends: DataFrame, time: str,
                 value: str, end_col: str = "end_date") -> DataFrame:
    """Expand a sparse series to one row per calendar day, carried forward.

    Days run from a key's first row through ``end_col`` (looked up in ``ends``
    by the key columns it shares), extending or truncating the series.  Each
    sparse row covers the days until the next one, so days are generated by
    ``explode(sequence(...))`` directly, without a per-day window.
    """
    w = series_window(keys, time)
    carried = monthly.withColumn("_f", F.last(value, ignorenulls=True).over(running(keys, time)))
    carried = carried.withColumn("_next", F.lead(time).over(w))
    join_keys = [k for k in ends.columns if k in keys]
    bounded = carried.join(ends, join_keys)
    last_day = F.least(F.coalesce(F.date_sub("_next", 1), F.col(end_col)), F.col(end_col))
    days = F.when(F.col(time) <= last_day, F.sequence(F.col(time), last_day))
    out = bounded.select(*keys, F.explode(days).alias("date"), F.col("_f").alias(value))
    return out


def align_long(long_df: DataFrame, keys: Sequence[str], time: str, names: Sequence[str],
               name_col: str = "name", value: str = "value") -> DataFrame:
    """N-way full outer alignment on date of long ``(keys, time, name, value)`` rows.

    One row per ``(keys, time)`` where any input has a row; each named column
    holds that input's value on that exact date.  A pivot with fixed names is a
    single hash aggregate, instead of N-1 chained full outer joins.
    """
    return (long_df.groupBy(*keys, time).pivot(name_col, list(names))
            .agg(F.max(value)))


def attach_exact(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str,
                 cols: Sequence[str]) -> DataFrame:
    """Left join on the exact date, then carry the attached columns forward over left rows.

    Right rows dated on days absent from ``left`` are never used.
    """
    joined = left.join(right.select(*keys, time, *cols), [*keys, time], "left")
    w = running(keys, time)
    return joined.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def attach_asof(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str,
                cols: Sequence[str]) -> DataFrame:
    """Backward as-of join: each left row gets the latest non-null right values on or before it.

    Right rows sort first on equal dates, so a same-day value counts.
    """
    tagged = [left.withColumn("_side", F.lit(1)),
              right.select(*keys, time, *cols).withColumn("_side", F.lit(0))]
    drop_cols = [c for c in cols if c in left.columns]
    base = tagged[0].drop(*drop_cols)
    union = base.unionByName(tagged[1], allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(time, "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = union.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    return filled.filter(F.col("_side") == 1).drop("_side")

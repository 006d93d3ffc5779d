"""Per-series window operators.

Every operator takes ``keys`` (the series key columns, possibly empty) and an
explicit time column, because a DataFrame has no index or implicit row order.
Operators that share one ``Window.partitionBy(keys).orderBy(time)`` spec are
evaluated by Spark over a single shuffle and sort.  ``(keys, time)`` must be
unique for the ordered operators to be deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.numeric import nan_to_null


def series_window(keys: Sequence[str], time: str | Column | Sequence[str | Column]):
    order = [time] if isinstance(time, (str, Column)) else list(time)
    return Window.partitionBy(*keys).orderBy(*order)


def running(keys: Sequence[str], time: str | Sequence[str]):
    return series_window(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def filled(col: str | Column, keys: Sequence[str], time: str | Sequence[str]) -> Column:
    """Last non-null (and non-NaN) value up to this row, without limit; leading nulls stay."""
    return F.last(nan_to_null(col), ignorenulls=True).over(running(keys, time))


def forward_fill(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                 suffix: str | None = None) -> DataFrame:
    """Carry each column's last known value forward; ``suffix`` keeps the originals."""
    out = {(c + suffix if suffix else c): filled(c, keys, time) for c in cols}
    return df.withColumns(out)


def time_index(df: DataFrame, keys: Sequence[str], time: str, name: str = "t") -> DataFrame:
    """Zero-based row ordinal per series, without gaps."""
    return df.withColumn(name, (F.row_number().over(series_window(keys, time)) - 1).cast("long"))


def lag_features(df: DataFrame, keys: Sequence[str], time: str,
                 lags: Mapping[str, Sequence[int]]) -> DataFrame:
    """``<col>_lag_<k>``: the value k rows earlier, null when there is none."""
    w = series_window(keys, time)
    return df.withColumns({f"{c}_lag_{k}": F.lag(c, k).over(w) for c, ks in lags.items() for k in ks})


def lead_target(df: DataFrame, keys: Sequence[str], time: str, col: str, name: str = "label",
                horizon: int = 1) -> DataFrame:
    """The value ``horizon`` rows later as the label; null at the end of the series."""
    return df.withColumn(name, F.lead(col, horizon).over(series_window(keys, time)))


def rolling_mean(df: DataFrame, keys: Sequence[str], time: str, col: str, window: int = 30,
                 min_periods: int = 1, name: str | None = None) -> DataFrame:
    """Trailing mean over ``window`` rows (not days); null until ``min_periods`` values."""
    w = series_window(keys, time).rowsBetween(-(window - 1), Window.currentRow)
    mean = F.avg(col).over(w)
    return df.withColumn(name or f"{col}_rolling_{window}",
                         F.when(F.count(col).over(w) >= min_periods, mean))


def direction(df: DataFrame, keys: Sequence[str], time: str, col: str,
              name: str = "direction") -> DataFrame:
    """Sign of the change from the previous row: 1, -1, 0; null on the first row."""
    prev = F.lag(col, 1).over(series_window(keys, time))
    return df.withColumn(name, F.signum(F.col(col) - prev).cast("int"))

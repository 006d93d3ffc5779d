"""Numeric guards: NaN is converted to null at every input boundary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """Null for NaN (Spark treats NaN as a value that ``ignorenulls`` would keep)."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def negative_to_null(col: str | Column) -> Column:
    c = _c(col)
    return F.when(c >= 0, c)


def safe_log(col: str | Column) -> Column:
    """Natural log, null for non-positive or missing input."""
    c = _c(col)
    return F.when(c > 0, F.log(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(num, F.when(den != 0, den))


def polynomial_terms(col: str | Column, degree: int = 3, prefix: str = "t") -> list[Column]:
    """Columns ``<prefix>_1 .. <prefix>_degree``: powers of ``col`` as doubles."""
    c = _c(col).cast("double")
    return [F.pow(c, float(k)).alias(f"{prefix}_{k}") for k in range(1, degree + 1)]

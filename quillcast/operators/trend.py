"""Least-squares polynomial trends in time, fitted with Spark aggregates.

Raw powers of the row number are badly conditioned (``t`` reaches thousands),
so fits use the discrete orthogonal (Gram) polynomials of a window of ``m``
consecutive rows.  With the centred position ``u = p - (m - 1) / 2``:

    P_0 = 1,  P_1 = u,  P_{k+1} = u P_k - k^2 (m^2 - k^2) / (4 (4k^2 - 1)) P_{k-1}
    S_k = sum P_k^2 = m * prod_{i=1..k} (m^2 - i^2) * (k!)^4 / ((2k)! (2k+1)!)

The coefficient on ``P_k`` is ``sum(P_k(u) y) / S_k``, so the fitted value
at any position ``u*`` is ``sum_j w_j y_j`` with
``w_j = sum_k P_k(u_j) P_k(u*) / S_k``: a weight that depends only on the
window length and the row's place in it.  The forecast from one window is therefore a single
``sum(w * y)`` aggregate, which Spark partially aggregates before shuffling.  Rolling
forecasts get the same sums for every window from running moments of ``y``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import comb, factorial
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.calendar import next_business_day


def _gram_step(m: Column, k: int) -> Column:
    """The factor of ``P_{k-1}`` in the recurrence for ``P_{k+1}``."""
    return (m.cast("double") * m.cast("double") - k * k) * (k * k) / (4.0 * (4 * k * k - 1))


def gram_polynomials(u: Column, m: Column, degree: int) -> list[Column]:
    """``[P_0(u), ..., P_degree(u)]`` for a window of ``m`` rows (``m`` may be a column)."""
    polys: list[Column] = [F.lit(1.0), u]
    for k in range(1, degree):
        polys.append(u * polys[k] - _gram_step(m, k) * polys[k - 1])
    return polys[: degree + 1]


def gram_norms(m: Column, degree: int) -> list[Column]:
    """``[S_0, ..., S_degree]``, computed in doubles (the products overflow longs)."""
    md = m.cast("double")
    norms, prod = [], F.lit(1.0)
    for k in range(degree + 1):
        if k:
            prod = prod * (md * md - k * k)
        const = factorial(k) ** 4 / (factorial(2 * k) * factorial(2 * k + 1))
        norms.append(md * prod * const)
    return norms


def extrapolation_weight(pos: Column, m: Column, target: Column, degree: int) -> Column:
    """Weight of the row at window position ``pos`` (0..m-1) in the fit evaluated at ``target``.

    ``target`` is a window position too: ``m`` is the next row, ``pos`` itself
    gives the fitted value.
    """
    half = (m.cast("double") - 1.0) / 2.0
    pu = gram_polynomials(pos.cast("double") - half, m, degree)
    pt = gram_polynomials(target.cast("double") - half, m, degree)
    norms = gram_norms(m, degree)
    terms = [pu[k] * pt[k] / norms[k] for k in range(degree + 1)]
    out = terms[0]
    for term in terms[1:]:
        out = out + term
    return out


def index_series(df: DataFrame, keys: Sequence[str], time: str, t: str = "t",
                 n: str = "n") -> DataFrame:
    """Add the zero-based row number ``t`` and the series length ``n`` (one shared window)."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumns({t: (F.row_number().over(w) - 1).cast("long"),
                           n: F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("long")})


def fit_trend(indexed: DataFrame, keys: Sequence[str], y: str, degree: int = 3, t: str = "t",
              n: str = "n") -> DataFrame:
    """Whole-series least-squares polynomial in ``t``: adds ``trend`` and ``residual``.

    Coefficients are per-series sums over a window partitioned by ``keys``,
    which reuses the partitioning of ``index_series``; no join is needed.
    Rows with null ``y`` must be removed before indexing.
    """
    whole = Window.partitionBy(*keys)
    m = F.col(n)
    u = F.col(t).cast("double") - (m.cast("double") - 1.0) / 2.0
    polys = gram_polynomials(u, m, degree)
    norms = gram_norms(m, degree)
    trend = None
    for k in range(degree + 1):
        coef = F.sum(polys[k] * F.col(y)).over(whole) / norms[k]
        term = coef * polys[k]
        trend = term if trend is None else trend + term
    return indexed.withColumn("trend", trend).withColumn("residual", F.col(y) - F.col("trend"))


def origin_fanout(indexed: DataFrame, window: int, first_origin: Column, last_origin: Column, t: str = "t") -> DataFrame:
    """Assign each row to every origin whose training window ``[o - window + 1, o]`` holds it.

    Empty ranges give no rows (``sequence`` would count down).
    """
    j = F.col(t).cast("long")
    lo, hi = F.greatest(j, first_origin.cast("long")), F.least(j + (window - 1), last_origin.cast("long"))
    origins = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return indexed.withColumn("origin", F.explode(origins))


def _power(x: Column, k: int) -> Column:
    return reduce(mul, [x] * k, F.lit(1.0))


def rolling_moments(indexed: DataFrame, keys: Sequence[str], y: str, window: int, highest: int, t: str = "t") -> DataFrame:
    """Add ``m`` and ``moments``: the window's length and ``sum(u**k * y)`` for k from 0 to ``highest``.

    The window of a row is the row with the ``window - 1`` rows before it, or as many as there are, and ``u`` a row's distance
    from the window's middle.  Each series is cut into blocks of ``window`` rows.  A window then is the end of one block and
    the beginning of the next, and both sums are running ones, so each row is added up twice and never copied.
    """
    place = F.col(t) % window
    ways = ((F.asc(t), place), (F.desc(t), place - window))  # distances from the row where two blocks meet
    begins, ends = (F.array(*[F.sum(_power(x.cast("double"), k) * F.col(y)).over(
        Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for k in range(highest + 1)]) for order, x in ways)
    rows = indexed.withColumn("_block", F.floor(F.col(t) / window)).withColumns({"_begins": begins, "_ends": ends})
    earlier = F.lag("_ends", window - 1).over(Window.partitionBy(*keys).orderBy(t))
    rows = rows.withColumn("_ends", F.when(place < window - 1, earlier))  # else the block is the window
    rows = rows.withColumn("_sums", F.array(*[F.col("_begins")[k] + F.coalesce(F.col("_ends")[k], F.lit(0.0)) for k in range(highest + 1)]))
    m = F.least(F.col(t) + 1, F.lit(window))
    shift = (m - 1) / 2 - place
    moments = [reduce(add, [comb(k, q) * _power(shift, k - q) * F.col("_sums")[q] for q in range(k + 1)]) for k in range(highest + 1)]
    return rows.withColumns({"m": m, "moments": F.array(*moments)}).drop("_block", "_begins", "_ends", "_sums")


def rolling_trend_forecasts(indexed: DataFrame, keys: Sequence[str], y: str, time: str,
                            actual: str | None, window: int, first_origin: Column,
                            last_origin: Column, degree: int = 3, t: str = "t") -> DataFrame:
    """One-step forecasts ``exp(trend(o + 1))`` refitted at every origin in the range.

    At origin ``o`` the fit uses rows ``max(0, o - window + 1) .. o``.  Output
    per ``(keys, origin)``: ``origin_date`` (row o), ``date`` and ``actual``
    (row o + 1, null for an origin at the series end) and ``prediction``.
    ``y`` is the log of the value, ``actual`` the value itself.
    """
    series = Window.partitionBy(*keys).orderBy(t)
    value = F.col(actual) if actual else F.lit(None).cast("double")
    rows = rolling_moments(indexed, keys, y, window, degree, t).withColumns({
        "_next_date": F.lead(time).over(series), "_next_value": F.lead(value).over(series)})
    rows = rows.filter(F.col(t).between(first_origin, last_origin))
    m = F.col("m")
    # sums[k][p] is the sum of u**p * P_k(u) * y, by the recurrence of the polynomials
    sums = [[F.col("moments")[p] for p in range(degree + 1)]]
    sums.append(sums[0][1:])
    for k in range(1, degree):
        coef = _gram_step(m, k)
        sums.append([high - coef * low for high, low in zip(sums[k][1:], sums[k - 1], strict=False)])
    ahead, norms = gram_polynomials((m + 1) / 2, m, degree), gram_norms(m, degree)
    log_fit = reduce(add, [sums[k][0] * ahead[k] / norms[k] for k in range(degree + 1)])
    return rows.select(*keys, F.col(t).alias("origin"), F.col(time).alias("origin_date"), F.col("_next_date").alias("date"),
                       F.col("_next_value").alias("actual"), F.exp(log_fit).alias("prediction"))


def next_step_forecast(indexed: DataFrame, keys: Sequence[str], y: str, time: str,
                       window: int | None, degree: int = 3, t: str = "t",
                       n: str = "n") -> DataFrame:
    """Fit the newest ``window`` rows (all when None) and forecast the unseen next row.

    Output per series: ``last_date``, ``next_date`` (the next business day) and
    ``prediction`` = ``exp(trend(n))``.  Series with ``n <= degree`` give no row.
    """
    nn = F.col(n)
    m = nn if window is None else F.least(nn, F.lit(window))
    pos = F.col(t) - (nn - m)
    rows = indexed.filter(pos >= 0).filter(nn > degree)
    w = extrapolation_weight(pos, m, m, degree)
    agg = rows.groupBy(*keys).agg(F.sum(w * F.col(y)).alias("log_fit"),
                                  F.max(time).alias("last_date"))
    return agg.select(*keys, "last_date", next_business_day("last_date").alias("next_date"),
                      F.exp("log_fit").alias("prediction"))

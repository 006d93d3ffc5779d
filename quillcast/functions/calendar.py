"""Calendar rules as Spark column expressions (all JVM-side, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a numeric offset (+HHMM / -HHMM) or Z, as news
# search results write publication times.
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXX"
ISO_OFFSET_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{4}|Z)$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_offset_datetime(text: str | Column) -> Column:
    """Instant of an ISO-8601 text with offset, or null when it does not parse.

    Impossible calendar values (month 13, 30 February) give null, not an error.
    """
    t = _c(text)
    return F.when(t.rlike(ISO_OFFSET_SHAPE),
                  F.try_to_timestamp(t, F.lit(ISO_OFFSET_PATTERN)))


def event_date(text: str | Column) -> Column:
    """Calendar date written in the text, in the text's own offset (no shift to UTC)."""
    t = _c(text)
    return F.when(parse_offset_datetime(t).isNotNull(),
                  F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def next_business_day(day: str | Column) -> Column:
    """First Monday-to-Friday date after ``day``; Friday, Saturday and Sunday go to Monday.

    Holidays are ignored.  ``weekday`` is 0 for Monday ... 6 for Sunday.
    """
    d = _c(day)
    wd = F.weekday(d)
    return F.date_add(d, F.when(wd == 4, 3).when(wd == 5, 2).otherwise(1))


def previous_local_day(instant: str | Column, tz: str = "America/New_York") -> Column:
    """Yesterday's date in ``tz`` at a UTC instant: the news ingest cut-off."""
    return F.date_sub(F.to_date(F.from_utc_timestamp(_c(instant), tz)), 1)


def month_start(day: str | Column) -> Column:
    return F.trunc(_c(day), "MM")


def month_requests(start: str | Column, end: str | Column) -> Column:
    """Array of ``struct(month_start, begin, end)`` covering [start, end] month by month.

    Each month is clipped to the range at both ends.  An empty range gives an
    empty array (``sequence`` would otherwise count down).
    """
    s, e = _c(start), _c(end)
    months = F.sequence(F.trunc(s, "MM"), F.trunc(e, "MM"), F.expr("INTERVAL 1 MONTH"))
    return F.when(s <= e, F.transform(months, lambda m: F.struct(
        m.alias("month_start"),
        F.greatest(m, s).alias("begin"),
        F.least(F.last_day(m), e).alias("end"),
    ))).otherwise(F.array().cast("array<struct<month_start:date,begin:date,end:date>>"))


def yyyymmdd(day: str | Column) -> Column:
    return F.date_format(_c(day), "yyyyMMdd")


def period_bounds(year: int, month: int | None = None) -> tuple[str, str]:
    """Half-open [first day, first day of next period) for a year or a month."""
    if month is None:
        return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01", f"{ny:04d}-{nm:02d}-01"

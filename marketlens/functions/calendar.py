"""Calendar keys as native Spark expressions.

Weeks are ISO weeks keyed by their Monday. Labels pair the ISO year with the unpadded week
number (``2026-W1``). A reporting month gives a whole week to the month of 1 January of its ISO
year plus seven days per preceding week, so a week never splits across months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 2, 11)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_start(col: str | Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(_c(col), "week")


def iso_year(col: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _c(col))


def iso_week(col: str | Column) -> Column:
    return F.weekofyear(_c(col))


def week_label(col: str | Column) -> Column:
    """``<ISO year>-W<week>`` without zero padding."""
    return F.concat(iso_year(col).cast("string"), F.lit("-W"), iso_week(col).cast("string"))


def report_month(col: str | Column) -> Column:
    """First day of the reporting month of the ISO week holding the date."""
    first_day = F.make_date(iso_year(col), F.lit(1), F.lit(1))
    return F.trunc(F.date_add(first_day, (iso_week(col) - 1) * 7), "month")


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "month")


def quarter_start(col: str | Column) -> Column:
    return F.trunc(_c(col), "quarter")


def monday_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def lookback(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """The inclusive date range ``[as_of - days, as_of]``."""
    return as_of - dt.timedelta(days=days), as_of


def in_range(col: str | Column, lo: dt.date | None, hi: dt.date | None) -> Column:
    """Inclusive range test on literal bounds, so the filter reaches the Parquet scan."""
    c = _c(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def window_dates(as_of: dt.date, days: int, drop_running_week: bool = False) -> tuple[dt.date, dt.date]:
    """Lookback bounds; dropping the running week ends the range the day before as_of's Monday."""
    lo, hi = lookback(as_of, days)
    if drop_running_week:
        hi = min(hi, monday_of(as_of) - dt.timedelta(days=1))
    return lo, hi


# An ISO week label such as 2026-W6: four-digit ISO year, "-W", week number 1-53 without padding.
WEEK_LABEL_PATTERN = r"^(\d{4})-W([1-9]|[1-4]\d|5[0-3])$"


def week_monday_from_label(col: str | Column) -> Column:
    """Monday of an ISO week label (``2026-W6``); NULL for a malformed label. The ISO week 1 holds
    4 January, so its Monday is the Monday of that date's week."""
    c = _c(col)
    ok = c.rlike(WEEK_LABEL_PATTERN)
    year = F.regexp_extract(c, WEEK_LABEL_PATTERN, 1).try_cast("int")
    week = F.regexp_extract(c, WEEK_LABEL_PATTERN, 2).try_cast("int")
    monday = F.date_add(F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week"), (week - 1) * 7)
    return F.when(ok & (week_label(monday) == c), monday)


def with_calendar(df, col: str, prefix: str = "") -> "DataFrame":
    """Add the ISO week's Monday, Sunday, label and reporting month for a date column or an ISO
    week label column (chosen by the column's type)."""
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    dtype = df.schema[col].dataType
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        monday = week_start(F.to_date(col))
    else:
        monday = week_monday_from_label(col)
    return (
        df.withColumn(f"{prefix}week_start", monday)
        .withColumn(f"{prefix}week_end", F.date_add(F.col(f"{prefix}week_start"), 6))
        .withColumn(f"{prefix}week_label", week_label(F.col(f"{prefix}week_start")))
        .withColumn(f"{prefix}report_month", report_month(F.col(f"{prefix}week_start")))
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` for zone-less timestamps, independent of the session
    time zone (no daylight-saving shifts)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal. (A Python datetime literal would become a zoned timestamp
    and shift with the session time zone when compared with zone-less columns.)"""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

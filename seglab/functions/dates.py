"""Date parsing and calendar differences as built-in column expressions.

Source systems deliver dates as text. Parsing is strict: a value must match the
expected layout exactly and name a real calendar day, otherwise it is null.
The format check is a regular expression so it also guards the parser against
layouts it might accept leniently.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE = r"^[0-9]{8}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_lit(d: date | str | Column) -> Column:
    """A date literal (``as_of`` and similar run parameters); columns pass through."""
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d))


def midnight(d: date | str) -> Column:
    """00:00:00 of a day as a timestamp without zone."""
    return as_date_lit(d).cast("timestamp_ntz")


def compact_text(d: date) -> str:
    """A date as ``yyyyMMdd`` text; such text sorts like the dates."""
    return d.strftime("%Y%m%d")


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; null unless exactly eight digits of a real day."""
    c = _c(c)
    return F.when(c.rlike(COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless exactly that layout and a real day."""
    c = _c(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_local_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` local time to a timestamp without zone, else null.

    The wall-clock value is kept as delivered; no session time zone applies.
    """
    c = _c(c)
    fmt = F.lit(TIMESTAMP_FORMAT)
    valid = c.rlike(LOCAL_TIMESTAMP) & F.try_to_timestamp(c, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, fmt))


def month_index_diff(start: Column, end: Column) -> Column:
    """12 × (year difference) + (month difference), ignoring days."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def recency_months(d: Column | str, as_of: date | Column) -> Column:
    """Months from the latest purchase to ``as_of``, starting at 1 (bigint).

    Calendar month difference, less one when ``as_of``'s day of month is
    smaller than the purchase's unless both days are month ends, plus one.
    """
    d = _c(d)
    a = as_date_lit(as_of)
    both_month_ends = (F.last_day(a) == a) & (F.last_day(d) == d)
    short = (F.dayofmonth(a) < F.dayofmonth(d)) & ~both_month_ends
    return (month_index_diff(d, a) - short.cast("int") + 1).cast("bigint")


def elapsed_months(start: Column | str, end: Column, timestamps: bool = False) -> Column:
    """Largest m with start + m calendar months (clamped to month end) <= end.

    Works for dates and, with ``timestamps=True``, for timestamps; m may be
    negative when start lies after end.
    """
    start = _c(start)
    m = month_index_diff(start, end)
    shifted = F.timestamp_add("MONTH", m, start) if timestamps else F.add_months(start, m)
    return (m - (shifted > end).cast("int")).cast("int")


def elapsed_years(start: Column | str, end: Column) -> Column:
    """Whole years from start to end; 29 February plus a year is 28 February."""
    start = _c(start)
    y = F.year(end) - F.year(start)
    return (y - (F.add_months(start, y * 12) > end).cast("int")).cast("int")


def parse_birth_date(c: Column | str) -> Column:
    """Birth date from ``yyyyMMdd`` text; the placeholder ``00000000`` is null."""
    return parse_compact_date(c)

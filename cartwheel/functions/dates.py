"""Dates in user records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy, yyyy-m or yyyy-m-d, the last optionally followed by a space or T and
# anything; month and day take one or two digits.
DATE_TEXT_PATTERN = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"

# ASCII white space and the full-width space of Chinese text.
WHITE_SPACE = " \t\n\x0b\f\r\u3000"

_MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column | str) -> Column:
    """The date a text names, or NULL.

    The text is trimmed of white space and must be ``yyyy-m-d`` naming a real
    calendar day, optionally followed by a space or ``T`` and anything.  A
    bare ``yyyy`` or ``yyyy-m`` means its first day.  Anything else, such as
    ``2021/03/05``, ``2021年3月5日`` or ``2021-02-30``, gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(DATE_TEXT_PATTERN), trimmed.try_cast("date"))


def days_since(date: Column | str, as_of: str | _dt.date | None = None) -> Column:
    """Whole days from ``date`` to ``as_of`` (today when omitted)."""
    date = F.col(date) if isinstance(date, str) else date
    end = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.datediff(end, date)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def calendar_parts(date: Column | str) -> Column:
    """``struct(month 1-12, quarter 1-4, weekday 1-7 with Sunday = 1)`` of a date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.struct(
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
        F.dayofweek(date).alias("weekday"),
    )

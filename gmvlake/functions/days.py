"""Day handling: landing days, month starts, day spines and folder names."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def landing_day(text: Column | str) -> Column:
    """Date in the first 10 characters of a landing-day string, else NULL.

    Accepts ``YYYY-MM-DD`` and ``YYYY-MM-DD HH:MM:SS``; anything whose first
    10 characters are not a valid calendar day gives NULL instead of failing.
    """
    c = F.col(text) if isinstance(text, str) else text
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def reference_month(day: Column | str) -> Column:
    """First day of the month, as a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def parse_day(value: str | dt.date | dt.datetime) -> dt.date:
    """A date from a date, a datetime, or a string's first 10 characters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def day_spine(start=None, end=None, today: dt.date | None = None) -> list[dt.date]:
    """Days from start to end inclusive; a missing bound is yesterday.

    Raises ValueError when end is before start.
    """
    yesterday = (today or dt.date.today()) - dt.timedelta(days=1)
    first = parse_day(start) if start is not None else yesterday
    last = parse_day(end) if end is not None else yesterday
    if last < first:
        raise ValueError(f"end day {last} is before start day {first}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from first's month to last's month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def partition_fields(day: dt.date) -> tuple[str, str, str]:
    """Zero-padded year, month and day of a landing folder."""
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"


def day_folder(root: str, table: str, day) -> str:
    """``root/table/year=YYYY/month=MM/day=DD`` for one landing day."""
    y, m, d = partition_fields(parse_day(day))
    return f"{root.rstrip('/')}/{table}/year={y}/month={m}/day={d}"


def landing_string_upper_bound(day: dt.date) -> str:
    """Smallest string above every landing string whose day is ``day``.

    ``landing_day(s) <= day`` implies ``s < bound`` for well-formed strings,
    so the bound can be pushed to the Parquet scan as an extra filter.
    """
    return (day + dt.timedelta(days=1)).isoformat()

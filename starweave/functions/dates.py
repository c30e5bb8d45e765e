"""Date and time parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.text import strip_spaces


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, formats: list[str]) -> Column:
    """Try each pattern in turn; the first that reads the text wins.

    Impossible dates (31 February) and other text give null.  The result has no
    time zone.
    """
    s = strip_spaces(c)
    tries = [F.try_to_timestamp(s, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*tries).cast("timestamp_ntz")


def parse_date(c: Column | str, formats: list[str], guards: list[str] | None = None) -> Column:
    """Try each date pattern in turn; an optional regex guard per pattern makes it strict."""
    s = strip_spaces(c)
    tries = []
    for i, fmt in enumerate(formats):
        parsed = F.try_to_date(s, fmt)
        if guards and guards[i]:
            parsed = F.when(s.rlike(guards[i]), parsed)
        tries.append(parsed)
    return F.coalesce(*tries)


def date_key(d: Column | str) -> Column:
    """Calendar key ``yyyymmdd`` as an int."""
    x = _col(d)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def weekday_name(d: Column | str) -> Column:
    """English weekday name in upper case (MONDAY..SUNDAY)."""
    return F.upper(F.date_format(_col(d), "EEEE"))


def month_name(d: Column | str) -> Column:
    """English month name (January..December)."""
    return F.date_format(_col(d), "MMMM")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Year, month and day of a date as int columns."""
    x = _col(d)
    return {"year": F.year(x).cast("int"), "month": F.month(x).cast("int"),
            "day": F.dayofmonth(x).cast("int")}


def _in_utc(ts: Column | str) -> Column:
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_stamp_text(ts: Column | str, zone: str = "Z") -> Column:
    """An instant as ISO-8601 text in UTC, e.g. ``2024-01-31T08:05:00Z``; ``zone`` is how UTC is written."""
    return F.concat(F.date_format(_in_utc(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit(zone))


def run_id(ts: Column | str) -> Column:
    """A compact run identifier from an instant in UTC, e.g. ``20240131T080500``, whatever the session's zone."""
    return F.date_format(_in_utc(ts), "yyyyMMdd'T'HHmmss")

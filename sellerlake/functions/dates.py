"""Date and time helpers.

All timestamps are UTC; the session time zone is pinned to UTC by
:func:`sellerlake.session.configure`.  "Last N days" windows are half-open
``[as_of - N days, as_of)``, with ``as_of`` always an explicit parameter and
never a clock read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def ts_lit(value: _dt.datetime | str) -> Column:
    """A timestamp literal from a ``datetime`` or an ISO string (UTC)."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_lit(value: _dt.date | _dt.datetime | str) -> Column:
    """A date literal; datetimes are reduced to their UTC date."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc)
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_date(value: _dt.date | _dt.datetime | str) -> _dt.date:
    """Python date of a parameter (UTC date for datetimes)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00")) if "T" in value else _dt.date.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc)
        return value.date()
    return value


def as_ts(value: _dt.date | _dt.datetime | str) -> _dt.datetime:
    """Python UTC datetime of a parameter (midnight for dates)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)


def iso_date(col: Column) -> Column:
    """UTC date of an ISO date or date-time string; null when it does not parse.

    Unzoned values are taken as UTC and offsets (``Z``, ``+03:00``) are honoured.
    """
    return F.to_date(col.try_cast("timestamp"))


def strict_date(col: Column) -> Column:
    """Date of a ``yyyy-MM-dd`` string, null unless it is exactly that and valid."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def moscow_to_utc(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall time at UTC+3 as a UTC timestamp."""
    return F.try_to_timestamp(F.concat(F.trim(col), F.lit("+03:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def period(col: Column) -> Column:
    """Month key ``yyyymm`` of a date."""
    return (F.year(col) * 100 + F.month(col)).cast("int")


def period_start(p: Column) -> Column:
    """First day of a ``yyyymm`` period."""
    return F.make_date((p / 100).cast("int"), (p % 100).cast("int"), F.lit(1))


def prev_period(p: Column) -> Column:
    """The calendar month before ``yyyymm`` (December before January)."""
    return F.when(p % 100 == 1, p - 89).otherwise(p - 1).cast("int")


def week_start_sunday(col: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(col, F.dayofweek(col) - 1)

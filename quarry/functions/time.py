"""Date and time functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_GRAINS = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "year": "yyyy"}


def period_key(ts: Column | str, grain: str = "month") -> Column:
    """Calendar period of a timestamp as text: ``yyyy-MM`` for month, ``yyyy-MM-dd`` for day."""
    return F.date_format(_c(ts), _GRAINS[grain])


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_c(seconds) / 86400).cast("int"))


def weekday(d: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(d))


def calendar_features(d: Column | str, holidays: Iterable[str] = ()) -> dict[str, Column]:
    """Weekday (Monday = 0), month, weekend flag, day of year and fixed-date holiday flag.

    ``holidays`` are ``MM-dd`` strings of holidays that fall on the same date every year.
    """
    d = _c(d)
    feats = {
        "dayofweek": F.weekday(d),
        "month": F.month(d),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "dayofyear": F.dayofyear(d),
    }
    holidays = list(holidays)
    feats["is_holiday"] = (F.date_format(d, "MM-dd").isin(holidays) if holidays else F.lit(False)).cast("int")
    return feats


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole seconds between two timestamps divided by 60; negative when end precedes start."""
    return F.timestamp_diff("SECOND", _c(start), _c(end)) / F.lit(60.0)

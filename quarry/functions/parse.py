"""Parsing text into typed values; anything unparsable becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the tills' local time text.
TILL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number in plain or exponent form; casts alone would also take ``NaN``, ``Infinity`` and ``1f``.
NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_count(c: Column | str) -> Column:
    """``10,000+`` -> 10000: drop every ``+`` and comma, read a whole number, else NULL."""
    return F.regexp_replace(_c(c), r"[+,]", "").try_cast("bigint")


def parse_price(c: Column | str) -> Column:
    """``$4.99`` -> 4.99: drop one leading ``$``, read a decimal number, else NULL."""
    return parse_double(F.regexp_replace(_c(c), r"^\$", ""))


# Exact shape of ``yyyy-MM-dd HH:mm:ss`` text.
TILL_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_timestamp(c: Column | str, fmt: str = TILL_TIME_FORMAT) -> Column:
    """Strictly parse text into a zone-less timestamp; anything else is NULL.

    For the till layout the fields are read by position and checked by
    ``try_make_timestamp_ntz`` (so 2024-02-30 is NULL), which involves no time
    zone.  Other layouts use ``try_to_timestamp`` in the session time zone.
    """
    c = _c(c)
    if fmt != TILL_TIME_FORMAT:
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")

    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    F.substring(c, 18, 2).try_cast("decimal(8,6)"))
    return F.when(c.rlike(TILL_TIME_SHAPE), made)


def parse_double(c: Column | str) -> Column:
    """Read text as a double; NULL when it is not a number."""
    return F.when(_c(c).rlike(NUMBER_SHAPE), _c(c).try_cast("double"))


def is_whole(c: Column | str) -> Column:
    """True when a double holds a whole number."""
    return _c(c) % 1 == 0

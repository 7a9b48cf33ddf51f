"""Display formatting of report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shown for a missing figure.
MISSING = "n/a"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_kpi(c: Column | str, kind: str) -> Column:
    """Format a figure as display text.

    kinds: ``percent`` (fraction x 100, one decimal and %), ``count`` (whole
    number with comma thousands separators), ``fixed2`` and ``fixed3`` (two or
    three decimals).  NULL gives ``n/a``.
    """
    c = _c(c)
    if kind == "percent":
        text = F.format_string("%.1f%%", c * 100.0)
    elif kind == "count":
        text = F.format_number(c, 0)
    elif kind == "fixed2":
        text = F.format_string("%.2f", c)
    elif kind == "fixed3":
        text = F.format_string("%.3f", c)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return F.coalesce(F.when(c.isNotNull(), text), F.lit(MISSING))

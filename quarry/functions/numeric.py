"""Exact, order-independent sums and means over double columns.

Floating-point sums depend on the order rows are added, which changes with
partitioning.  Summing in a wide decimal makes the result exact and the same
on every run and cluster size; the value is turned back into a double at the
end.  Non-finite inputs (NaN, infinities) cannot be decimals; when a group
holds one, the plain double sum is returned, which propagates it as usual.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact accumulation of money and measurements.
EXACT = "decimal(38,6)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column, exact when every value is finite; NULL for no values."""
    c = _c(c)
    non_finite = F.max(F.when(c.isNotNull() & ~is_finite(c), F.lit(1)))
    exact = F.sum(F.when(is_finite(c), c).cast(EXACT)).cast("double")
    return F.when(non_finite.isNotNull(), F.sum(c)).otherwise(exact)


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-NULL values of a double column; NULL when there are none."""
    c = _c(c)
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def product(a: Column | str, b: Column | str) -> Column:
    """a x b as a double, NULL when either side is NULL."""
    return _c(a) * _c(b)


def round_clamp(c: Column | str) -> Column:
    """Round half to even to a whole number and floor at zero; NULL stays NULL."""
    c = _c(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(0.0), F.bround(c, 0)))

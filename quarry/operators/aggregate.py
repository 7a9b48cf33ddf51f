"""Grouped and global aggregates used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import EXACT, exact_avg, exact_sum


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Rows per group; NULL is a group."""
    return df.groupBy(key).agg(F.count("*").alias(out))


def sum_by(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Exact sum of a double per group; NULL when the group has no values."""
    return df.groupBy(key).agg(exact_sum(value).alias(out))


def avg_by(df: DataFrame, key: str, value: str, where: Column | None = None, out: str = "avg") -> DataFrame:
    """Mean of a double per group, over rows passing ``where``."""
    src = df.where(where) if where is not None else df
    return src.groupBy(key).agg(exact_avg(value).alias(out))


def group_summary(df: DataFrame, key: str, count_out: str, sum_col: str, sum_out: str,
                  avg_col: str | None = None, avg_out: str | None = None,
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Count, exact sum and mean per group, optionally sorted."""
    aggs = [F.count("*").alias(count_out), exact_sum(sum_col).alias(sum_out)]
    if avg_col:
        aggs.append(exact_avg(avg_col).alias(avg_out))
    out = df.groupBy(key).agg(*aggs)
    return out.orderBy(*order) if order else out


def global_totals(df: DataFrame, value: str, count_out: str = "rows", sum_out: str = "total") -> DataFrame:
    """One row: row count and exact grand total."""
    return df.agg(F.count("*").alias(count_out), exact_sum(value).alias(sum_out))


def share_of(part: Column, total: Column) -> Column:
    """part / total as a double; a zero total divides by 1, a missing part is 0.0."""
    denom = F.when(total == 0, F.lit(1)).otherwise(total).cast("double")
    return F.coalesce(part.cast("double") / denom, F.lit(0.0))


def share_of_total(df: DataFrame, key: str, weight: str | None = None, out: str = "share") -> DataFrame:
    """Each group's fraction of all rows (or of the summed ``weight``).

    The grand total is one global aggregate returned to the driver as a single
    scalar, so the grouped result is never gathered into one task.
    """
    measure = F.count("*") if weight is None else exact_sum(weight)
    groups = df.groupBy(key).agg(measure.alias("_part"))
    total = (df.agg(F.count("*")) if weight is None else df.agg(exact_sum(weight))).first()[0]
    return groups.withColumn(out, share_of(F.col("_part"), F.lit(total))).drop("_part")


def guarded_corr(x: Column | str, y: Column | str, min_pairs: int = 3) -> Column:
    """Pearson correlation over rows where both are finite numbers (an aggregate Column).

    Computed from exact decimal sums of x, y, x*x, y*y and x*y, so the result
    does not depend on partitioning or task order.  NULL with fewer than
    ``min_pairs`` pairs or when either side is constant (zero variance).
    """
    x, y = _c(x), _c(y)
    limit = F.lit(float("inf"))  # NaN sorts above it
    both = (F.abs(x.cast("double")) < limit) & (F.abs(y.cast("double")) < limit)
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(F.when(both, F.lit(1))).cast("double")

    def total(c: Column) -> Column:
        return F.sum(c.cast(EXACT)).cast("double")

    sx, sy, sxx, syy, sxy = total(xs), total(ys), total(xs * xs), total(ys * ys), total(xs * ys)
    num = n * sxy - sx * sy
    den = F.sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when((n >= min_pairs) & varies, F.try_divide(num, den))


def distinct_sorted(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def load_audit(df: DataFrame, outcomes: dict[str, Column]) -> DataFrame:
    """One row of counts: ``attempted`` plus one count per named outcome condition."""
    return df.agg(F.count("*").alias("attempted"),
                  *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in outcomes.items()])

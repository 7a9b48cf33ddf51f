"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations


def exact_total_sql(expr: str, where: str) -> str:
    """Sum of ``expr`` over rows passing ``where``, accumulated as DECIMAL(38,6), as a DOUBLE."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,6))) FILTER (WHERE {where}) AS DOUBLE)"


def pearson_sql(x: str, y: str, where: str, min_pairs: int = 3) -> str:
    """Pearson correlation from exact sums, NULL under ``min_pairs`` pairs or for a constant side."""
    n = f"CAST(COUNT(*) FILTER (WHERE {where}) AS DOUBLE)"
    sx, sy = exact_total_sql(x, where), exact_total_sql(y, where)
    sxx, syy, sxy = (exact_total_sql(f"{a} * {b}", where) for a, b in ((x, x), (y, y), (x, y)))
    varies = " AND ".join(f"min({c}) FILTER (WHERE {where}) < max({c}) FILTER (WHERE {where})" for c in (x, y))
    return (f"CASE WHEN COUNT(*) FILTER (WHERE {where}) >= {min_pairs} AND {varies}\n"
            f"     THEN ({n} * {sxy} - {sx} * {sy})\n"
            f"          / sqrt(({n} * {sxx} - {sx} * {sx}) * ({n} * {syy} - {sy} * {sy})) END")

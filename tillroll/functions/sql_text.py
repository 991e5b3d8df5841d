"""Snippets for the DuckDB statements that state what each query returns.

Every query that can be stated in SQL has a top-level ``*_SQL`` constant
beside its code: one DuckDB statement over the input tables, registered as
views under their own names. The tests run both and compare them. These
helpers keep the exact-rounding formulas identical across those statements.
"""

from __future__ import annotations


def cents_sql(expr: str) -> str:
    """An exact number with at most two decimals as integer hundredths."""
    return f"CAST(round(({expr}) * 100) AS HUGEINT)"


def half_up_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """``num * scale / den`` rounded half away from zero to ``places`` (a DOUBLE).

    ``num`` and ``den`` are exact numbers with at most two decimals.
    """
    n = cents_sql(num)
    d = cents_sql(den)
    factor = scale * 10**places
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * ((2 * abs({n}) * {factor} + {d}) // (2 * {d})) END / {10**places})"
    )


def half_even_sql(num: str, den: str, places: int) -> str:
    """``num / den`` rounded to ``places`` with ties to even (a DOUBLE)."""
    n = f"(abs({cents_sql(num)}) * {10**places})"
    d = cents_sql(den)
    q = f"({n} // {d})"
    r = f"({n} - {q} * {d})"
    up = f"(CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({cents_sql(num)}) * ({q} + {up}) END / {10**places})"
    )

"""Scalar column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation. They are written to be safe under ANSI mode: casts that
could fail use ``try_cast`` and divisions are guarded.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice prefix that marks a cancellation (a return); case-sensitive.
CANCEL_PREFIX = "C"
# Customer id given to guests and to ids that are missing, NaN or zero.
UNKNOWN_CUSTOMER = "UNKNOWN"
# Placeholder for a missing product description.
NO_DESCRIPTION = "No description"
# Stock-code prefixes that look internal but are real products (case-sensitive).
EXEMPT_CODE_PREFIXES = ("DCGS", "gift")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the text starts with one of the prefixes; NULL text gives False."""
    c = _col(c)
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return F.coalesce(test, F.lit(False))


def is_cancellation(invoice: str | Column, prefix: str = CANCEL_PREFIX) -> Column:
    """Invoice number starts with the upper-case cancellation prefix (NULL -> False)."""
    return F.coalesce(_col(invoice).startswith(prefix), F.lit(False))


def return_flag(invoice: str | Column, prefix: str = CANCEL_PREFIX) -> Column:
    """1 for a return line, else 0."""
    return is_cancellation(invoice, prefix).cast("int")


def customer_text(customer_id: str | Column) -> Column:
    """Float customer number -> plain digits; NULL, NaN and 0 -> UNKNOWN.

    The integer part is taken (truncation toward zero) and written without
    '.0' or exponent, so 100200.0 gives '100200'.
    """
    c = _col(customer_id)
    whole = null_if_nan(c).try_cast("long")
    return F.when(whole.isNull() | (whole == 0), F.lit(UNKNOWN_CUSTOMER)).otherwise(
        whole.cast("string")
    )


def cents_half_even(amount: str | Column) -> Column:
    """Round a double to cents with ties to even on the double value.

    ``rint(x * 100) / 100`` is the usual floating-point rounding of
    dataframe libraries (0.125 -> 0.12, 3 x 0.145 -> 0.43). ``rint(x * 100)``
    is an exact whole number of cents, so the decimal is built from that
    integer, with no text conversion per row. NaN, NULL and values outside
    decimal(12, 2) give NULL.
    """
    a = null_if_nan(amount)
    cents = F.rint(a * 100).try_cast("long")
    return (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).try_cast("decimal(12,2)")


def line_revenue_expr(quantity: str | Column, unit_price: str | Column) -> Column:
    """Signed line revenue: quantity x unrounded price, rounded to cents."""
    return cents_half_even(_col(quantity).cast("double") * _col(unit_price))


def stored_price(unit_price: str | Column) -> Column:
    """A double price as stored in a DECIMAL(10,2) column.

    Spark casts a double to decimal through its shortest decimal form and
    rounds half away from zero, which is what a database does with a float
    parameter (1.005 -> 1.01, 0.125 -> 0.13).
    """
    return null_if_nan(unit_price).try_cast("decimal(10,2)")


def date_key(ts: str | Column) -> Column:
    """YYYYMMDD integer key of a wall-clock timestamp or date."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_internal_code(stock_code: str | Column, exempt: Iterable[str] = EXEMPT_CODE_PREFIXES) -> Column:
    """1 when the code does not start with a digit 0-9 and has no exempt prefix."""
    c = _col(stock_code)
    internal = c.rlike("^[^0-9]") & ~starts_with_any(c, exempt)
    return F.coalesce(internal, F.lit(False)).cast("int")


def _pow10(places: int) -> Column:
    return F.lit(Decimal(10) ** places)


def ratio_half_up(num: str | Column, den: str | Column, places: int, scale: int = 1) -> Column:
    """Exact ``num * scale / den`` rounded half away from zero to ``places``.

    Works on exact numbers (integers or decimals) using integer division, so
    no intermediate rounding can move a tie. Returns a decimal with
    ``places`` digits after the point; NULL when ``den`` is NULL or 0.
    """
    n = _col(num).cast("decimal(38,6)") * F.lit(scale)
    d = _col(den).cast("decimal(38,6)")
    a = F.abs(n) * _pow10(places) * 2 + F.abs(d)
    q = F.when(d != 0, F.call_function("div", a, F.abs(d) * 2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return signed.cast("decimal(38,0)") / _pow10(places)


def ratio_half_even(num: str | Column, den: str | Column, places: int) -> Column:
    """Exact ``num / den`` rounded to ``places`` with ties to even."""
    n = _col(num).cast("decimal(38,6)")
    negative = (n < 0) != (_col(den) < 0)
    d = F.abs(_col(den).cast("decimal(38,6)"))
    scaled = F.abs(n) * _pow10(places)
    q = F.when(d != 0, F.call_function("div", scaled, d))
    rem = scaled - q.cast("decimal(38,0)") * d
    up = (rem * 2 > d) | ((rem * 2 == d) & (q % 2 == 1))
    q2 = q + F.when(up, 1).otherwise(0)
    signed = F.when(negative, -q2).otherwise(q2)
    return signed.cast("decimal(38,0)") / _pow10(places)


def full_month_name(d: str | Column) -> Column:
    return F.date_format(_col(d), "MMMM")


def full_day_name(d: str | Column) -> Column:
    return F.date_format(_col(d), "EEEE")


def iso_day_of_week(d: str | Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")

"""Column expressions used across the library."""

from tillroll.functions.expressions import (
    CANCEL_PREFIX,
    EXEMPT_CODE_PREFIXES,
    NO_DESCRIPTION,
    UNKNOWN_CUSTOMER,
    cents_half_even,
    customer_text,
    date_key,
    full_day_name,
    full_month_name,
    is_cancellation,
    is_internal_code,
    iso_day_of_week,
    line_revenue_expr,
    null_if_nan,
    ratio_half_even,
    ratio_half_up,
    return_flag,
    starts_with_any,
    stored_price,
)

__all__ = [
    "CANCEL_PREFIX",
    "EXEMPT_CODE_PREFIXES",
    "NO_DESCRIPTION",
    "UNKNOWN_CUSTOMER",
    "cents_half_even",
    "customer_text",
    "date_key",
    "full_day_name",
    "full_month_name",
    "is_cancellation",
    "is_internal_code",
    "iso_day_of_week",
    "line_revenue_expr",
    "null_if_nan",
    "ratio_half_even",
    "ratio_half_up",
    "return_flag",
    "starts_with_any",
    "stored_price",
]

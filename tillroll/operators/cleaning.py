"""Cleaning of raw invoice lines.

Steps, in order: lower-case the headers, drop stock adjustments, flag
returns, normalise customer ids, fill descriptions, drop sales with an
invalid price, compute line revenue. Duplicate lines are kept on purpose:
identical lines within an invoice are real repeats.

Every step is a narrow projection or filter, so the whole cleaning runs in
one stage fused with the Parquet scan. Predicates are wrapped so that a
NULL test keeps the row, as a dataframe mask would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    CANCEL_PREFIX,
    NO_DESCRIPTION,
    customer_text,
    is_cancellation,
    line_revenue_expr,
    return_flag,
)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order, rows and values."""
    return df.toDF(*[c.lower() for c in df.columns])


def stock_adjustment(quantity: Column, unit_price: Column, invoice: Column) -> Column:
    """Negative quantity at zero price on an invoice that is not a cancellation.

    NULL when a part of the test is unknown; callers keep such rows.
    """
    return (quantity < 0) & (unit_price == 0) & ~is_cancellation(invoice)


def drop_stock_adjustments(lines: DataFrame) -> DataFrame:
    """Remove stock adjustments; description and customer are not looked at."""
    test = stock_adjustment(F.col("quantity"), F.col("unitprice"), F.col("invoiceno"))
    return lines.filter(~F.coalesce(test, F.lit(False)))


def flag_returns(lines: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Add ``is_return`` = 1 when the invoice starts with ``prefix`` (case-sensitive)."""
    return lines.withColumn("is_return", return_flag("invoiceno", prefix))


def normalize_customer_id(lines: DataFrame) -> DataFrame:
    """Customer number as text; guests, NaN and 0 become 'UNKNOWN'."""
    return lines.withColumn("customerid", customer_text("customerid"))


def fill_description(lines: DataFrame) -> DataFrame:
    """Missing descriptions become 'No description'; others are kept as is."""
    return lines.withColumn("description", F.coalesce(F.col("description"), F.lit(NO_DESCRIPTION)))


def invalid_price_sale(is_return: Column, unit_price: Column) -> Column:
    return (is_return == 0) & (unit_price <= 0)


def drop_invalid_prices(lines: DataFrame) -> DataFrame:
    """Drop sales priced at zero or below; returns stay at any price."""
    test = invalid_price_sale(F.col("is_return"), F.col("unitprice"))
    return lines.filter(~F.coalesce(test, F.lit(False)))


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``total_revenue`` = quantity x unit price rounded to cents (signed)."""
    return lines.withColumn("total_revenue", line_revenue_expr("quantity", "unitprice"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """All cleaning steps as one narrow transformation of the raw lines."""
    return (
        raw.transform(lowercase_columns)
        .transform(drop_stock_adjustments)
        .transform(flag_returns)
        .transform(normalize_customer_id)
        .transform(fill_description)
        .transform(drop_invalid_prices)
        .transform(line_revenue)
    )


# --- DuckDB statements stating what the cleaning queries return ------------------

# The raw spreadsheet lines with lower-cased names, as CTE ``raw_lines``.
RAW_LINES_CTE = """raw_lines AS (
    SELECT row_id, InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description,
           Quantity AS quantity, InvoiceDate AS invoicedate, UnitPrice AS unitprice,
           CustomerID AS customerid, Country AS country
    FROM invoice_lines
)"""

# Cleaning of CTE ``raw_lines`` into CTEs ``kept_lines`` and ``clean_lines``.
CLEANING_CTES = """kept_lines AS (
    SELECT *, CASE WHEN coalesce(starts_with(invoiceno, 'C'), false) THEN 1 ELSE 0 END AS is_return
    FROM raw_lines
    WHERE NOT coalesce(quantity < 0 AND unitprice = 0
                       AND NOT coalesce(starts_with(invoiceno, 'C'), false), false)
),
clean_lines AS (
    SELECT row_id, invoiceno, stockcode,
           coalesce(description, 'No description') AS description,
           quantity, invoicedate, unitprice,
           CASE WHEN customerid IS NULL OR isnan(customerid) OR trunc(customerid) = 0 THEN 'UNKNOWN'
                ELSE CAST(CAST(trunc(customerid) AS BIGINT) AS VARCHAR) END AS customerid,
           country, is_return,
           CASE WHEN isnan(quantity * unitprice) THEN NULL
                ELSE CAST(round_even(quantity * unitprice * 100, 0) / 100 AS DECIMAL(12,2)) END
               AS total_revenue
    FROM kept_lines
    WHERE NOT coalesce(is_return = 0 AND unitprice <= 0, false)
)"""

CLEAN_LINES_PRELUDE = "WITH " + RAW_LINES_CTE + ",\n" + CLEANING_CTES + "\n"

LOWERCASE_COLUMNS_SQL = "WITH " + RAW_LINES_CTE + "\nSELECT * FROM raw_lines"

DROP_STOCK_ADJUSTMENTS_SQL = CLEAN_LINES_PRELUDE + """SELECT row_id, invoiceno, stockcode, description,
       quantity, invoicedate, unitprice, customerid, country
FROM kept_lines"""

FLAG_RETURNS_SQL = "WITH " + RAW_LINES_CTE + """
SELECT row_id, invoiceno, quantity,
       CASE WHEN coalesce(starts_with(invoiceno, 'C'), false) THEN 1 ELSE 0 END AS is_return
FROM raw_lines"""

NORMALIZE_CUSTOMER_ID_SQL = "WITH " + RAW_LINES_CTE + """
SELECT row_id,
       CASE WHEN customerid IS NULL OR isnan(customerid) OR trunc(customerid) = 0 THEN 'UNKNOWN'
            ELSE CAST(CAST(trunc(customerid) AS BIGINT) AS VARCHAR) END AS customerid
FROM raw_lines"""

FILL_DESCRIPTION_SQL = "WITH " + RAW_LINES_CTE + """
SELECT row_id, coalesce(description, 'No description') AS description FROM raw_lines"""

DROP_INVALID_PRICES_SQL = CLEAN_LINES_PRELUDE + """SELECT row_id, invoiceno, stockcode, description,
       quantity, invoicedate, unitprice, customerid, country, is_return
FROM kept_lines
WHERE NOT coalesce(is_return = 0 AND unitprice <= 0, false)"""

LINE_REVENUE_SQL = "WITH " + RAW_LINES_CTE + """
SELECT row_id,
       CASE WHEN isnan(quantity * unitprice) THEN NULL
            ELSE CAST(round_even(quantity * unitprice * 100, 0) / 100 AS DECIMAL(12,2)) END
           AS total_revenue
FROM raw_lines"""

CLEAN_LINES_SQL = CLEAN_LINES_PRELUDE + "SELECT * FROM clean_lines"

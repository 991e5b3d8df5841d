"""Readers for the raw inputs: spreadsheet lines, the transactional table and
the dimension tables a warehouse already holds.

Each reader applies an explicit schema, so nothing is inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RAW_SCHEMA, TRANSACTIONS_SCHEMA, conform_columns

INVOICE_LINES = "invoice_lines"
TRANSACTIONS = "oltp_transactions"
STORED_CUSTOMERS = "dw_customers"
STORED_PRODUCTS = "dw_products"


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table in a folder of input tables."""
    return os.path.join(data_dir, f"{table}.parquet")


#: A decimal number as a person or a database writes it; Spark's cast also
#: takes hexadecimal floats, type suffixes, NaN and Infinity.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines with the spreadsheet's mixed-case headers."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_transactions_table(spark: SparkSession, path: str) -> DataFrame:
    """The transactional source table as stored (``id`` ... ``ingested_at``)."""
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(path)


def conform_transactions(tx: DataFrame) -> DataFrame:
    """Conform transactional rows to the raw-line layout.

    ``id`` becomes ``row_id``; the price becomes a double and the quantity a
    long; the customer number is trimmed and read as a number (empty or
    non-numeric text gives NULL). Text is otherwise copied byte for byte and
    ``ingested_at`` is dropped. Rows ingested twice stay two rows.
    """
    customer = F.trim(F.col("customer_id"))
    return tx.select(
        F.col("id").cast("long").alias("row_id"),
        F.col("invoice_no").alias("InvoiceNo"),
        F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"),
        F.col("quantity").cast("long").alias("Quantity"),
        F.col("invoice_date").cast("timestamp_ntz").alias("InvoiceDate"),
        F.col("unit_price").cast("double").alias("UnitPrice"),
        F.when(customer.rlike(PLAIN_NUMBER), customer.try_cast("double")).alias("CustomerID"),
        F.col("country").alias("Country"),
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the transactional table and conform it to raw invoice lines."""
    return conform_transactions(read_transactions_table(spark, path))


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the transactional table (header row, explicit
    schema, nothing inferred) and conform it to raw invoice lines.

    Empty fields are NULL; text keeps its surrounding spaces; timestamps are
    read as written, with no time-zone shift for the wall-clock invoice time.
    """
    tx = (
        spark.read.schema(TRANSACTIONS_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return conform_transactions(tx)


def quoted_name(spark: SparkSession, url: str, name: str) -> str:
    """A column name quoted as the database at ``url`` wants it, and as Spark quotes it in its own statements."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)


def read_in_ranges(
    spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None, partitions: int = 8
) -> DataFrame:
    """A database table, read by parallel range queries on a whole-number key.

    The database itself finds the smallest and the largest key, so no keys
    are sent for it and no partition is left empty by guessed bounds. Column
    names are lower-cased.
    """
    properties = dict(properties or {})
    held = spark.read.jdbc(url, table, properties=properties).columns
    column = quoted_name(spark, url, next(c for c in held if c.lower() == key.lower()))
    bounds = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, bounds, properties=properties).first()
    ranges = {} if lo is None else {"column": key, "lowerBound": int(lo), "upperBound": int(hi) + 1, "numPartitions": max(1, partitions)}
    rows = spark.read.jdbc(url, table, properties=properties, **ranges)
    return rows.toDF(*[c.lower() for c in rows.columns])


def read_transactions_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "transactions",
    properties: dict | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read the transactional table over JDBC and conform it to raw lines.

    The read is split into ``partitions`` parallel range queries on ``id``.
    """
    return conform_transactions(read_in_ranges(spark, url, table, "id", properties, partitions))


def read_stored_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer dimension a warehouse already holds, in the warehouse layout."""
    return conform_columns(spark.read.parquet(path), "dim_customer")


def read_stored_products(spark: SparkSession, path: str) -> DataFrame:
    """The product dimension a warehouse already holds, in the warehouse layout."""
    return conform_columns(spark.read.parquet(path), "dim_product")


# --- DuckDB statements stating what the transactional reader returns --------------

# The transactional table conformed to raw lines (lower-cased names), as CTE ``raw_lines``.
TRANSACTION_LINES_CTE = """raw_lines AS (
    SELECT id AS row_id, invoice_no AS invoiceno, stock_code AS stockcode, description,
           CAST(quantity AS BIGINT) AS quantity, CAST(invoice_date AS TIMESTAMP) AS invoicedate,
           CAST(unit_price AS DOUBLE) AS unitprice,
           CASE WHEN trim(customer_id) = '' THEN NULL
                ELSE TRY_CAST(trim(customer_id) AS DOUBLE) END AS customerid,
           country
    FROM oltp_transactions
)"""

READ_TRANSACTIONS_SQL = "WITH " + TRANSACTION_LINES_CTE + """
SELECT row_id, invoiceno AS InvoiceNo, stockcode AS StockCode, description AS Description,
       quantity AS Quantity, invoicedate AS InvoiceDate, unitprice AS UnitPrice,
       customerid AS CustomerID, country AS Country
FROM raw_lines"""

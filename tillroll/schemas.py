"""Table layouts of the raw inputs and of the star-schema warehouse.

The warehouse column rules (not-null, text length, decimal range) are the
ones a relational target database would enforce; Parquet does not enforce
them, so ``operators.validation.check_columns`` checks them before a load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw invoice lines as decoded from the spreadsheets, headers lower-cased.
RAW_COLUMNS = [
    "row_id",
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
]

# The spreadsheet's own mixed-case header names, in sheet order.
SHEET_HEADERS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CLEAN_COLUMNS = RAW_COLUMNS + ["is_return", "total_revenue"]

# Warehouse tables in load order: dimensions first, the fact last.
TABLE_ORDER = ["dim_date", "dim_geography", "dim_product", "dim_customer", "fact_sales"]

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": T.StructType(
        [
            T.StructField("date_key", T.IntegerType()),
            T.StructField("full_date", T.DateType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("quarter", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("month_name", T.StringType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("day_of_month", T.IntegerType()),
            T.StructField("day_of_week", T.IntegerType()),
            T.StructField("day_name", T.StringType()),
            T.StructField("is_weekend", T.IntegerType()),
            T.StructField("is_holiday", T.IntegerType()),
        ]
    ),
    "dim_geography": T.StructType(
        [
            T.StructField("geography_key", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("iso_code", T.StringType()),
        ]
    ),
    "dim_product": T.StructType(
        [
            T.StructField("product_key", T.LongType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("unit_price_ref", T.DecimalType(10, 2)),
            T.StructField("source", T.StringType()),
            T.StructField("is_internal", T.IntegerType()),
        ]
    ),
    "dim_customer": T.StructType(
        [
            T.StructField("customer_key", T.LongType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("segment", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("first_order_date", T.DateType()),
        ]
    ),
    "fact_sales": T.StructType(
        [
            T.StructField("sale_id", T.LongType()),
            T.StructField("date_key", T.IntegerType()),
            T.StructField("product_key", T.LongType()),
            T.StructField("customer_key", T.LongType()),
            T.StructField("geography_key", T.LongType()),
            T.StructField("invoice_no", T.StringType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("unit_price", T.DecimalType(10, 2)),
            T.StructField("total_revenue", T.DecimalType(12, 2)),
            T.StructField("is_return", T.IntegerType()),
            T.StructField("source", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
}

# Columns the target database declares nullable; every other column is NOT NULL.
NULLABLE_COLUMNS = {
    "dim_geography": {"region", "iso_code"},
    "dim_product": {"description", "category", "unit_price_ref"},
    "dim_customer": {"country", "first_order_date"},
}

# Declared text lengths of the warehouse's VARCHAR/CHAR columns.
TEXT_LENGTHS = {
    "invoice_no": 20,
    "stock_code": 20,
    "customer_id": 20,
    "segment": 20,
    "source": 20,
    "description": 255,
    "country": 100,
    "region": 100,
    "category": 100,
    "iso_code": 2,
    "month_name": 10,
    "day_name": 10,
}

# Declared (precision, scale) of the warehouse's DECIMAL columns.
DECIMAL_RANGES = {
    "unit_price_ref": (10, 2),
    "unit_price": (10, 2),
    "total_revenue": (12, 2),
}

# Ends the name of a flag column: the amount is NULL because it exceeds its range.
OVERSIZED = "_oversized"

# Primary key, then natural keys, per table.
UNIQUE_KEYS = {
    "dim_date": [["date_key"]],
    "dim_geography": [["geography_key"], ["country", "region"]],
    "dim_product": [["product_key"], ["stock_code", "source"]],
    "dim_customer": [["customer_key"], ["customer_id"]],
    "fact_sales": [["sale_id"]],
}

# Fact foreign key -> referenced dimension.
FOREIGN_KEYS = {
    "date_key": "dim_date",
    "product_key": "dim_product",
    "customer_key": "dim_customer",
    "geography_key": "dim_geography",
}

SURROGATE_KEYS = {
    "dim_geography": "geography_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "fact_sales": "sale_id",
}


def conform_columns(df: DataFrame, table: str) -> DataFrame:
    """Select a warehouse table's columns by name and cast them to its declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields])


@dataclass(frozen=True)
class Warehouse:
    """The five star-schema tables as DataFrames."""

    dim_date: DataFrame
    dim_geography: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_ORDER}

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

"""Star-schema modelling: four dimensions and the invoice-line sales fact.

"First" always means smallest ``row_id`` (file order), and every surrogate
key is a dense 1..N sequence assigned by ``ordering``, which stays distributed. Per-key picks ("the line with the highest price", "the
country of the first line") are aggregates (``max`` of a struct, ``min_by``)
rather than windows partitioned by the key, so a hot key is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import (
    EXEMPT_CODE_PREFIXES,
    UNKNOWN_CUSTOMER,
    date_key,
    full_day_name,
    full_month_name,
    is_internal_code,
    iso_day_of_week,
    null_if_nan,
    stored_price,
)
from tillroll.operators.ordering import materialize, number_by_id, number_rows
from tillroll.schemas import OVERSIZED, Warehouse

DEFAULT_SOURCE = "uci"
# Mean quantity per sales line above which a customer is a business buyer.
B2B_MEAN_QUANTITY = 100


def calendar(first: F.Column, last: F.Column, frame: DataFrame) -> DataFrame:
    """Calendar rows for every day between two date columns of a one-row frame."""
    days = frame.select(F.explode(F.sequence(first, last)).alias("full_date"))
    d = F.col("full_date")
    dow = iso_day_of_week(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        full_month_name(d).alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        full_day_name(d).alias("day_name"),
        F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


def dim_date(lines: DataFrame) -> DataFrame:
    """Gap-free daily calendar from the first to the last invoice date.

    Its size is the number of days spanned, not the number of lines.
    """
    span = lines.agg(
        F.to_date(F.min("invoicedate")).alias("lo"), F.to_date(F.max("invoicedate")).alias("hi")
    )
    return calendar(F.col("lo"), F.col("hi"), span)


def dim_geography(lines: DataFrame) -> DataFrame:
    """One row per distinct country text (exact), keyed by first appearance."""
    firsts = lines.groupBy("country").agg(F.min("row_id").alias("first_row"))
    keyed = number_rows(firsts, [F.col("first_row")], "geography_key")
    return keyed.select(
        "geography_key",
        "country",
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("iso_code"),
    )


def flag_internal_codes(
    codes: DataFrame, column: str = "stock_code", exempt: tuple[str, ...] = EXEMPT_CODE_PREFIXES
) -> DataFrame:
    """Add ``is_internal``: fee and adjustment codes rather than real products.

    A code is internal when it does not start with a digit, unless it starts
    with one of the ``exempt`` prefixes (case-sensitive).
    """
    return codes.withColumn("is_internal", is_internal_code(column, exempt))


def product_representatives(lines: DataFrame) -> DataFrame:
    """Per stock code, its highest-priced clean line (ties: smallest row_id).

    NaN prices rank below every real price. Lines alike in code, price and
    description are combined first: that needs no sort, and leaves few rows to pick from.
    """
    alike = lines.groupBy("stockcode", "unitprice", "description").agg(F.min("row_id").alias("row_id"))
    pick = F.max(
        F.struct(
            (~F.isnan("unitprice")).alias("has_price"),
            F.col("unitprice").alias("price"),
            (-F.col("row_id")).alias("neg_row"),
            F.col("description").alias("description"),
        )
    ).alias("rep")
    return alike.groupBy("stockcode").agg(pick, F.min("row_id").alias("first_row"))


def _oversized(value: Column, stored: Column) -> Column:
    """Whether an amount is NULL in the warehouse because it exceeds its column's range."""
    return null_if_nan(value).isNotNull() & stored.isNull()


def dim_product(lines: DataFrame, source: str = DEFAULT_SOURCE, mark_oversized: bool = False) -> DataFrame:
    """One row per stock code (case-sensitive), described by its top-priced line.

    Keys follow that price descending, then that line's row_id. ``mark_oversized``
    adds a flag for reference prices beyond their column's range.
    """
    marks = [_oversized(F.col("rep.price"), stored_price(F.col("rep.price"))).alias("unit_price_ref" + OVERSIZED)] if mark_oversized else []
    reps = product_representatives(lines)
    keyed = number_rows(
        reps,
        [
            F.col("rep.has_price").desc(),
            F.col("rep.price").desc(),
            F.col("rep.neg_row").desc(),
        ],
        "product_key",
    )
    return keyed.select(
        "product_key",
        F.col("stockcode").alias("stock_code"),
        F.col("rep.description").alias("description"),
        F.lit(None).cast("string").alias("category"),
        stored_price(F.col("rep.price")).alias("unit_price_ref"),
        F.lit(source).alias("source"),
        is_internal_code(F.col("stockcode")).alias("is_internal"),
        *marks,
    )


def first_order_date() -> Column:
    """Aggregate: date of a customer's earliest line, returns included."""
    return F.to_date(F.min("invoicedate"))


def mean_sale_quantity() -> Column:
    """Aggregate: mean quantity over a customer's sales lines (NULL without any), from their number and sum by country."""
    return F.try_divide(F.sum("sale_quantity"), F.sum("sales"))


def segment_customers(mean_quantity: Column, threshold: float = B2B_MEAN_QUANTITY) -> Column:
    """'B2B' when the mean quantity per sales line is above ``threshold``, else 'B2C'.

    Exactly the threshold, and customers with only returns, are 'B2C'.
    """
    return F.when(mean_quantity > threshold, F.lit("B2B")).otherwise(F.lit("B2C"))


def unknown_member(customers: DataFrame, id_column: str = "customerid") -> DataFrame:
    """The shared guest member: segment 'unknown', no country, no first order date."""
    unknown = F.col(id_column) == UNKNOWN_CUSTOMER
    return customers.withColumns(
        {
            "segment": F.when(unknown, F.lit("unknown")).otherwise(F.col("segment")),
            "country": F.when(~unknown, F.col("country")),
            "first_order_date": F.when(~unknown, F.col("first_order_date")),
        }
    )


def customer_profiles(lines: DataFrame) -> DataFrame:
    """Per customer id: first row, country of that row, first order date and
    segment, with the guest member's overrides.

    A customer's lines are combined by country first, which needs no sort.
    """
    sold = F.when(F.col("is_return") == 0, F.col("quantity").cast("double"))
    by_country = lines.groupBy("customerid", "country").agg(
        F.min("row_id").alias("row_id"),
        F.min("invoicedate").alias("invoicedate"),
        F.sum(sold).alias("sale_quantity"),
        F.count(sold).alias("sales"),
    )
    agg = by_country.groupBy("customerid").agg(
        F.min("row_id").alias("first_row"),
        F.min_by("country", "row_id").alias("country"),
        first_order_date().alias("first_order_date"),
        mean_sale_quantity().alias("mean_sale_qty"),
    )
    profiles = agg.select(
        "customerid",
        "first_row",
        segment_customers(F.col("mean_sale_qty")).alias("segment"),
        "country",
        "first_order_date",
    )
    return unknown_member(profiles)


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per customer id, keyed by first appearance; guests share UNKNOWN."""
    keyed = number_rows(customer_profiles(lines), [F.col("first_row")], "customer_key")
    return keyed.select(
        "customer_key",
        F.col("customerid").alias("customer_id"),
        "segment",
        "country",
        "first_order_date",
    )


def _fact_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "row_id",
        date_key("invoicedate").alias("date_key"),
        "stockcode",
        "customerid",
        "country",
        F.col("invoiceno").alias("invoice_no"),
        F.col("quantity").cast("long").alias("quantity"),
        stored_price("unitprice").alias("unit_price"),
        "total_revenue",
        "is_return",
        _oversized(F.col("unitprice"), stored_price("unitprice")).alias("unit_price" + OVERSIZED),
        _oversized(F.col("quantity").cast("double") * F.col("unitprice"), F.col("total_revenue")).alias("total_revenue" + OVERSIZED),
    )


_SIZE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_threshold(spark) -> int:
    """The session's broadcast-join threshold in bytes (-1 when disabled)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    digits = text.rstrip("bkmg")
    unit = text[len(digits):] or "b"
    return int(float(digits) * _SIZE_UNITS.get(unit, 1))


def checked_broadcast(lookup: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Mark a lookup table for broadcast only when its measured size fits.

    The size is measured with one aggregate over the (already materialised)
    table: text bytes plus eight bytes per other column and row. Within the
    limit (default: the session's broadcast threshold) the join becomes a
    broadcast hash join and the large side is not shuffled at all; beyond it
    the table is left to a sort-merge join, where adaptive execution splits
    skewed keys.
    """
    limit = broadcast_threshold(lookup.sparkSession) if limit_bytes is None else limit_bytes
    if limit < 0:
        return lookup
    width = F.lit(0)
    for f in lookup.schema.fields:
        if isinstance(f.dataType, T.StringType):
            width = width + F.coalesce(F.length(f.name), F.lit(0)) + 8
        else:
            width = width + 8
    size = lookup.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(lookup) if size <= limit else lookup


def attach_keys(
    facts: DataFrame, products: DataFrame, customers: DataFrame, geographies: DataFrame
) -> DataFrame:
    """Left-join the three looked-up keys; NULL matches NULL.

    The date key is computed, not looked up. Each lookup is broadcast only
    after its size is checked (``checked_broadcast``); a lookup too large to
    broadcast joins by sort-merge, with skewed keys such as the shared
    UNKNOWN customer split by adaptive execution.
    """
    p = checked_broadcast(products.select(F.col("stock_code").alias("_p_code"), "product_key"))
    c = checked_broadcast(customers.select(F.col("customer_id").alias("_c_id"), "customer_key"))
    g = checked_broadcast(geographies.select(F.col("country").alias("_g_country"), "geography_key"))
    return (
        facts.join(p, facts["stockcode"].eqNullSafe(p["_p_code"]), "left")
        .join(c, facts["customerid"].eqNullSafe(c["_c_id"]), "left")
        .join(g, facts["country"].eqNullSafe(g["_g_country"]), "left")
        .drop("_p_code", "_c_id", "_g_country")
    )


def fact_sales(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    geographies: DataFrame,
    source: str = DEFAULT_SOURCE,
    loaded_at: dt.datetime | None = None,
    first_sale_id: int = 1,
    mark_oversized: bool = False,
) -> DataFrame:
    """Sales fact at invoice-line grain; sale_id follows row_id.

    The fact is a plan, not a stored copy: each use reads the lines again.
    ``mark_oversized`` adds a flag for each amount that may exceed its column's range.
    """
    keyed = attach_keys(_fact_lines(lines), products, customers, geographies)
    numbered = number_by_id(keyed, lines.select("row_id"), "sale_id", start=first_sale_id)
    marks = [c for c in numbered.columns if c.endswith(OVERSIZED)] if mark_oversized else []
    return add_lineage(numbered, source, loaded_at, marks)


def add_lineage(fact: DataFrame, source: str = DEFAULT_SOURCE, loaded_at: dt.datetime | None = None, marks: Sequence[str] = ()) -> DataFrame:
    """The fact's lineage columns: the feed it came from and the load time."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return fact.select(
        "sale_id",
        "date_key",
        "product_key",
        "customer_key",
        "geography_key",
        "invoice_no",
        "quantity",
        "unit_price",
        "total_revenue",
        "is_return",
        F.lit(source).alias("source"),
        stamp.alias("loaded_at"),
        *marks,
    )


def build_warehouse(
    lines: DataFrame, source: str = DEFAULT_SOURCE, loaded_at: dt.datetime | None = None, mark_oversized: bool = False
) -> Warehouse:
    """All five tables from clean lines.

    With ``mark_oversized``, ``validation`` can tell money beyond its range from missing money.

    The clean lines are not cached: each dimension re-reads only the columns
    it needs from the columnar source, which is cheaper at scale than
    holding every line. Keyed dimensions are materialised by the numbering
    step, so the fact's joins and the validations reuse them. The fact isn't.
    """
    products = dim_product(lines, source, mark_oversized)
    customers = dim_customer(lines)
    geographies = dim_geography(lines)
    dates = materialize(dim_date(lines))
    fact = fact_sales(lines, products, customers, geographies, source, loaded_at, mark_oversized=mark_oversized)
    return Warehouse(dates, geographies, products, customers, fact)


# --- DuckDB statements stating what the modelling queries return ------------------

# The five warehouse tables built from CTE ``clean_lines``, as CTEs of the same names.
WAREHOUSE_CTES = """calendar_span AS (
    SELECT CAST(min(invoicedate) AS DATE) AS lo, CAST(max(invoicedate) AS DATE) AS hi FROM clean_lines
),
calendar_days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM calendar_span
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
           CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month,
           CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
           CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend, 0 AS is_holiday
    FROM calendar_days
),
geo_first AS (SELECT country, min(row_id) AS first_row FROM clean_lines GROUP BY country),
dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS geography_key, country,
           CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS iso_code
    FROM geo_first
),
product_lines AS (
    SELECT stockcode, description, unitprice, row_id,
           row_number() OVER (PARTITION BY stockcode ORDER BY isnan(unitprice), unitprice DESC, row_id) AS pick
    FROM clean_lines
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY isnan(unitprice), unitprice DESC, row_id) AS BIGINT) AS product_key,
           stockcode AS stock_code, description, CAST(NULL AS VARCHAR) AS category,
           CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(10,2)) AS unit_price_ref, 'uci' AS source,
           CASE WHEN regexp_matches(stockcode, '^[^0-9]')
                     AND NOT (starts_with(stockcode, 'DCGS') OR starts_with(stockcode, 'gift'))
                THEN 1 ELSE 0 END AS is_internal
    FROM product_lines WHERE pick = 1
),
customer_stats AS (
    SELECT customerid, min(row_id) AS first_row, CAST(min(invoicedate) AS DATE) AS first_date,
           avg(CASE WHEN is_return = 0 THEN quantity END) AS mean_sale_qty
    FROM clean_lines GROUP BY customerid
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY s.first_row) AS BIGINT) AS customer_key,
           s.customerid AS customer_id,
           CASE WHEN s.customerid = 'UNKNOWN' THEN 'unknown'
                WHEN s.mean_sale_qty > 100 THEN 'B2B' ELSE 'B2C' END AS segment,
           CASE WHEN s.customerid <> 'UNKNOWN' THEN l.country END AS country,
           CASE WHEN s.customerid <> 'UNKNOWN' THEN s.first_date END AS first_order_date
    FROM customer_stats s JOIN clean_lines l ON l.row_id = s.first_row
),
fact_sales AS (
    SELECT CAST(row_number() OVER (ORDER BY l.row_id) AS BIGINT) AS sale_id,
           CAST(year(l.invoicedate) * 10000 + month(l.invoicedate) * 100 + day(l.invoicedate) AS INTEGER)
               AS date_key,
           p.product_key, c.customer_key, g.geography_key,
           l.invoiceno AS invoice_no, l.quantity,
           CAST(CAST(l.unitprice AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
           l.total_revenue, l.is_return, 'uci' AS source
    FROM clean_lines l
    LEFT JOIN dim_product p ON l.stockcode IS NOT DISTINCT FROM p.stock_code
    LEFT JOIN dim_customer c ON l.customerid IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN dim_geography g ON l.country IS NOT DISTINCT FROM g.country
)"""


def _warehouse_sql(body: str) -> str:
    from tillroll.operators.cleaning import CLEAN_LINES_PRELUDE

    return CLEAN_LINES_PRELUDE.rstrip() + ",\n" + WAREHOUSE_CTES + "\n" + body


DIM_DATE_SQL = _warehouse_sql("SELECT * FROM dim_date")
DIM_GEOGRAPHY_SQL = _warehouse_sql("SELECT * FROM dim_geography")
DIM_PRODUCT_SQL = _warehouse_sql("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = _warehouse_sql("SELECT * FROM dim_customer")
# loaded_at is the load time and is not stated.
FACT_SALES_SQL = _warehouse_sql("SELECT * FROM fact_sales")
FLAG_INTERNAL_CODES_SQL = _warehouse_sql(
    """SELECT stockcode AS stock_code,
       CASE WHEN regexp_matches(stockcode, '^[^0-9]')
                 AND NOT (starts_with(stockcode, 'DCGS') OR starts_with(stockcode, 'gift'))
            THEN 1 ELSE 0 END AS is_internal
FROM (SELECT DISTINCT stockcode FROM clean_lines)"""
)

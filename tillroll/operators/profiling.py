"""Data-quality profiling of raw lines and audits of cleaning and modelling.

Each function returns a DataFrame. Counts over the raw lines are computed
in a single conditional aggregation (one scan, partial aggregation), then
turned into rows with ``unpivot`` when the result is one row per measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import (
    EXEMPT_CODE_PREFIXES,
    UNKNOWN_CUSTOMER,
    is_cancellation,
    ratio_half_up,
    return_flag,
    starts_with_any,
)
from tillroll.operators.cleaning import (
    invalid_price_sale,
    lowercase_columns,
    stock_adjustment,
)


def profile_table(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, Spark type name and non-null count,
    with the table's row and column counts on every row (NaN counts as present)."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("c"), "_rows").select(
        "c.column_name",
        "c.position",
        "c.data_type",
        F.col("c.non_null").cast("long").alias("non_null"),
        F.col("_rows").cast("long").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    )


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, stage: str) -> DataFrame:
    """Missing (NULL, or NaN for floating columns) count and % per column."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(F.lit(f.name.lower()).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("c"), "_rows").select(
        F.lit(stage).alias("stage"),
        "c.column_name",
        F.col("c.missing").cast("long").alias("missing"),
        ratio_half_up("c.missing", "_rows", 2, scale=100).cast("double").alias("missing_pct"),
    )


def null_rates(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Missing values per column before ('raw') and after ('clean') cleaning."""
    return missing_counts(raw, "raw").unionByName(missing_counts(clean, "clean"))


def nonpositive_prices(raw: DataFrame) -> DataFrame:
    """Frequency of each zero or negative unit price, most frequent first."""
    low = lowercase_columns(raw)
    return (
        low.filter(F.col("unitprice") <= 0)
        .groupBy(F.col("unitprice").alias("unit_price"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("unit_price"))
    )


def cancellation_summary(raw: DataFrame) -> DataFrame:
    """Cancellation lines: count, share of all rows, smallest quantity,
    whether all are negative, and the count of all negative lines."""
    low = lowercase_columns(raw)
    cancel = is_cancellation("invoiceno")
    agg = low.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(cancel).alias("cancel_lines"),
        F.min(F.when(cancel, F.col("quantity"))).alias("min_cancel_quantity"),
        F.bool_and(F.when(cancel, F.col("quantity") < 0)).alias("_all_neg"),
        F.count_if(F.col("quantity") < 0).alias("negative_lines"),
    )
    return agg.select(
        F.col("cancel_lines").cast("long"),
        ratio_half_up("cancel_lines", "_rows", 2, scale=100).cast("double").alias("cancel_pct"),
        F.col("min_cancel_quantity").cast("long"),
        F.coalesce(F.col("_all_neg"), F.lit(True)).alias("all_cancel_negative"),
        F.col("negative_lines").cast("long"),
    )


def unexplained_negatives(raw: DataFrame) -> DataFrame:
    """Raw lines with negative quantity whose invoice is not a cancellation."""
    return raw.filter((F.col("Quantity") < 0) & ~is_cancellation("InvoiceNo"))


def invoice_prefixes(raw: DataFrame) -> DataFrame:
    """First character of the invoice number among unexplained negatives."""
    return (
        unexplained_negatives(raw)
        .groupBy(F.substring("InvoiceNo", 1, 1).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unexplained_price_count(raw: DataFrame) -> DataFrame:
    """Number of unexplained negative lines and of their distinct unit prices."""
    return unexplained_negatives(raw).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.col("UnitPrice") + 0.0).alias("distinct_prices"),
    )


def sample_rows(raw: DataFrame, n: int = 5, seed: int | None = None) -> DataFrame:
    """n distinct raw lines without replacement.

    With a seed every row gets a pseudo-random rank from a hash of the seed
    and its row_id; the n lowest are taken, so each row is equally likely,
    and the result does not depend on partitioning. Without a seed, the n
    first rows in file order. Both are distributed top-n selections.
    """
    if seed is None:
        return raw.orderBy("row_id").limit(n)
    rank = F.xxhash64(F.lit(int(seed)), F.col("row_id"))
    return raw.withColumn("_rank", rank).orderBy("_rank", "row_id").limit(n).drop("_rank")


# Cleaning action taken for each raw data-quality issue.
QUALITY_ACTIONS = {
    "null_customer": "assign UNKNOWN customer",
    "null_description": "fill with 'No description'",
    "nonpositive_price": "drop sales at price <= 0; keep returns",
    "cancellation": "flag as return (is_return = 1)",
    "negative_quantity": "keep returns and negative sales; drop stock adjustments",
    "stock_adjustment": "drop",
}


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Each data-quality issue with its row count, share and cleaning action."""
    low = lowercase_columns(raw)
    conditions = {
        "null_customer": F.col("customerid").isNull() | F.isnan("customerid"),
        "null_description": F.col("description").isNull(),
        "nonpositive_price": F.col("unitprice") <= 0,
        "cancellation": is_cancellation("invoiceno"),
        "negative_quantity": F.col("quantity") < 0,
        "stock_adjustment": stock_adjustment(
            F.col("quantity"), F.col("unitprice"), F.col("invoiceno")
        ),
    }
    agg = low.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in conditions.items()],
    )
    rows = [
        F.struct(
            F.lit(k).alias("issue"), F.col(k).alias("count"), F.lit(QUALITY_ACTIONS[k]).alias("action")
        )
        for k in conditions
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r"), "_rows").select(
        "r.issue",
        F.col("r.count").cast("long").alias("count"),
        ratio_half_up("r.count", "_rows", 2, scale=100).cast("double").alias("share_pct"),
        "r.action",
    )


def funnel_counts(raw: DataFrame) -> DataFrame:
    """One-pass counts through the cleaning steps."""
    low = lowercase_columns(raw)
    adjustment = F.coalesce(
        stock_adjustment(F.col("quantity"), F.col("unitprice"), F.col("invoiceno")), F.lit(False)
    )
    flag = return_flag("invoiceno")
    bad_price = F.coalesce(invalid_price_sale(flag, F.col("unitprice")), F.lit(False))
    kept = ~adjustment
    return low.agg(
        F.count(F.lit(1)).cast("long").alias("rows_in"),
        F.count_if(adjustment).cast("long").alias("removed_adjustments"),
        F.count_if(kept & (flag == 0)).cast("long").alias("sales_after_adjustments"),
        F.count_if(kept & (flag == 1)).cast("long").alias("returns_after_adjustments"),
        F.count_if(kept & bad_price).cast("long").alias("removed_invalid_price"),
        F.count_if(kept & ~bad_price).cast("long").alias("rows_out"),
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows in, adjustments removed, sales and returns, invalid prices removed, out."""
    return funnel_counts(raw)


def revenue_range(lines: DataFrame) -> DataFrame:
    """Smallest and largest clean line revenue, and the clean row count."""
    return lines.agg(
        F.min("total_revenue").alias("min_revenue"),
        F.max("total_revenue").alias("max_revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def reversed_transactions(lines: DataFrame, amount=None) -> DataFrame:
    """Clean lines whose revenue is +amount or -amount (default: the largest revenue)."""
    if amount is None:
        target = lines.agg(F.max("total_revenue")).scalar()
    else:
        target = F.lit(amount).cast("decimal(12,2)")
    return lines.filter(F.abs("total_revenue") == F.abs(target)).select(
        "row_id",
        "invoiceno",
        "stockcode",
        "description",
        "quantity",
        "unitprice",
        "customerid",
        "total_revenue",
        "is_return",
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers per segment of the customer dimension."""
    return customers.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def internal_code_audit(products: DataFrame) -> DataFrame:
    """Codes not starting with a digit, whether exempt, and whether still internal."""
    return (
        products.filter(F.coalesce(F.col("stock_code").rlike("^[^0-9]"), F.lit(False)))
        .select(
            "stock_code",
            "description",
            starts_with_any("stock_code", EXEMPT_CODE_PREFIXES).alias("exempt"),
            "is_internal",
        )
        .orderBy(F.col("stock_code").cast("binary"))
    )


def exempt_code_usage(lines: DataFrame) -> DataFrame:
    """Distinct exempt codes (DCGS..., gift...) and distinct customers buying them."""
    return lines.filter(starts_with_any("stockcode", EXEMPT_CODE_PREFIXES)).agg(
        F.count_distinct("stockcode").alias("exempt_codes"),
        F.count_distinct("customerid").alias("customers"),
    )


def null_key_audit(fact: DataFrame) -> DataFrame:
    """Rows and NULL keys per dimension key of the sales fact."""
    keys = ["date_key", "product_key", "customer_key", "geography_key"]
    agg = fact.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(k).isNull()).alias(k) for k in keys]
    )
    rows = [F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_count")) for k in keys]
    return agg.select(F.explode(F.array(*rows)).alias("r"), "_rows").select(
        "r.key_column",
        F.col("_rows").cast("long").alias("total_rows"),
        F.col("r.null_count").cast("long").alias("null_count"),
    )


def transform_audit(raw: DataFrame, lines: DataFrame, wh) -> DataFrame:
    """The cleaning and modelling audit figures as (metric, value) rows."""
    funnel = funnel_counts(raw)
    revenue = revenue_range(lines).select(
        F.col("min_revenue").cast("double"), F.col("max_revenue").cast("double")
    )
    null_desc = lines.agg(F.count_if(F.col("description").isNull()).alias("null_description_after"))
    products = wh.dim_product.agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("is_internal") == 1).alias("internal_products")
    )
    customers = wh.dim_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("segment") == "B2B").alias("b2b_customers"),
        F.count_if(F.col("customer_id") == UNKNOWN_CUSTOMER).alias("unknown_customers"),
    )
    keys = ["date_key", "product_key", "customer_key", "geography_key"]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    fact = wh.fact_sales.agg(F.count_if(any_null).alias("fact_null_keys"))

    parts = [funnel, null_desc, revenue, products, customers, fact]
    metrics = []
    for part in parts:
        cols = part.columns
        stacked = part.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
            ).alias("m")
        ).select("m.metric", "m.value")
        metrics.append(stacked)
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    return out


# --- DuckDB statements stating what the profiling queries return --------------------


def _raw(body: str) -> str:
    from tillroll.operators.cleaning import RAW_LINES_CTE

    return "WITH " + RAW_LINES_CTE + "\n" + body


def _clean(body: str) -> str:
    from tillroll.operators.cleaning import CLEAN_LINES_PRELUDE

    return CLEAN_LINES_PRELUDE + body


def _wh(body: str) -> str:
    from tillroll.operators.modelling import _warehouse_sql

    return _warehouse_sql(body)


def _hu(num: str, den: str, places: int, scale: int = 1) -> str:
    from tillroll.functions.sql_text import half_up_sql

    return half_up_sql(num, den, places, scale)


_RAW_TYPES = [
    ("row_id", "bigint"),
    ("InvoiceNo", "string"),
    ("StockCode", "string"),
    ("Description", "string"),
    ("Quantity", "bigint"),
    ("InvoiceDate", "timestamp_ntz"),
    ("UnitPrice", "double"),
    ("CustomerID", "double"),
    ("Country", "string"),
]

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS row_count, {len(_RAW_TYPES)} AS column_count FROM invoice_lines"
    for i, (c, t) in enumerate(_RAW_TYPES)
)

_CLEAN_COLUMNS = [
    "row_id", "invoiceno", "stockcode", "description", "quantity", "invoicedate",
    "unitprice", "customerid", "country", "is_return", "total_revenue",
]
_DOUBLE_COLUMNS = {"unitprice", "customerid"}


def _missing_sql(stage: str, table: str, columns: list[str], doubles: set[str]) -> str:
    parts = []
    for c in columns:
        test = f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"
        parts.append(
            f"SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {test}) AS missing, "
            f"{_hu(f'count(*) FILTER (WHERE {test})', 'count(*)', 2, 100)} AS missing_pct FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_RATES_SQL = _clean(
    _missing_sql("raw", "raw_lines", _CLEAN_COLUMNS[:9], _DOUBLE_COLUMNS)
    + "\nUNION ALL\n"
    + _missing_sql("clean", "clean_lines", _CLEAN_COLUMNS, {"unitprice"})
)

NONPOSITIVE_PRICES_SQL = """SELECT UnitPrice + 0.0 AS unit_price, count(*) AS lines
FROM invoice_lines WHERE UnitPrice <= 0
GROUP BY UnitPrice + 0.0
ORDER BY lines DESC, unit_price"""

CANCELLATION_SUMMARY_SQL = f"""SELECT count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancel_lines,
       {_hu("count(*) FILTER (WHERE starts_with(InvoiceNo, 'C'))", 'count(*)', 2, 100)} AS cancel_pct,
       min(Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS min_cancel_quantity,
       coalesce(bool_and(Quantity < 0) FILTER (WHERE starts_with(InvoiceNo, 'C')), true) AS all_cancel_negative,
       count(*) FILTER (WHERE Quantity < 0) AS negative_lines
FROM invoice_lines"""

_UNEXPLAINED = "SELECT * FROM invoice_lines WHERE Quantity < 0 AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)"

UNEXPLAINED_NEGATIVES_SQL = _UNEXPLAINED

INVOICE_PREFIXES_SQL = f"""SELECT substring(InvoiceNo, 1, 1) AS prefix, count(*) AS lines
FROM ({_UNEXPLAINED}) GROUP BY substring(InvoiceNo, 1, 1)"""

UNEXPLAINED_PRICE_COUNT_SQL = f"""SELECT count(*) AS lines, count(DISTINCT UnitPrice + 0.0) AS distinct_prices
FROM ({_UNEXPLAINED})"""

SAMPLE_ROWS_SQL = "SELECT * FROM invoice_lines ORDER BY row_id LIMIT 5"

_QUALITY = [
    ("null_customer", "CustomerID IS NULL OR isnan(CustomerID)", QUALITY_ACTIONS["null_customer"]),
    ("null_description", "Description IS NULL", QUALITY_ACTIONS["null_description"]),
    ("nonpositive_price", "UnitPrice <= 0", QUALITY_ACTIONS["nonpositive_price"]),
    ("cancellation", "starts_with(InvoiceNo, 'C')", QUALITY_ACTIONS["cancellation"]),
    ("negative_quantity", "Quantity < 0", QUALITY_ACTIONS["negative_quantity"]),
    (
        "stock_adjustment",
        "Quantity < 0 AND UnitPrice = 0 AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)",
        QUALITY_ACTIONS["stock_adjustment"],
    ),
]

RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS issue, count(*) FILTER (WHERE coalesce({c}, false)) AS count, "
    f"{_hu(f'count(*) FILTER (WHERE coalesce({c}, false))', 'count(*)', 2, 100)} AS share_pct, "
    f"'{a.replace(chr(39), chr(39) * 2)}' AS action FROM invoice_lines"
    for k, c, a in _QUALITY
)

_FUNNEL_BODY = """SELECT (SELECT count(*) FROM raw_lines) AS rows_in,
       (SELECT count(*) FROM raw_lines) - (SELECT count(*) FROM kept_lines) AS removed_adjustments,
       (SELECT count(*) FROM kept_lines WHERE is_return = 0) AS sales_after_adjustments,
       (SELECT count(*) FROM kept_lines WHERE is_return = 1) AS returns_after_adjustments,
       (SELECT count(*) FROM kept_lines) - (SELECT count(*) FROM clean_lines) AS removed_invalid_price,
       (SELECT count(*) FROM clean_lines) AS rows_out"""

CLEANING_FUNNEL_SQL = _clean(_FUNNEL_BODY)

REVENUE_RANGE_SQL = _clean(
    "SELECT min(total_revenue) AS min_revenue, max(total_revenue) AS max_revenue, count(*) AS rows FROM clean_lines"
)

REVERSED_TRANSACTIONS_SQL = _clean("""SELECT row_id, invoiceno, stockcode, description, quantity, unitprice,
       customerid, total_revenue, is_return
FROM clean_lines
WHERE abs(total_revenue) = (SELECT max(total_revenue) FROM clean_lines)""")

SEGMENT_DISTRIBUTION_SQL = _wh("SELECT segment, count(*) AS customers FROM dim_customer GROUP BY segment")

INTERNAL_CODE_AUDIT_SQL = _wh("""SELECT stock_code, description,
       starts_with(stock_code, 'DCGS') OR starts_with(stock_code, 'gift') AS exempt, is_internal
FROM dim_product WHERE regexp_matches(stock_code, '^[^0-9]')
ORDER BY CAST(stock_code AS BLOB)""")

EXEMPT_CODE_USAGE_SQL = _clean("""SELECT count(DISTINCT stockcode) AS exempt_codes, count(DISTINCT customerid) AS customers
FROM clean_lines WHERE starts_with(stockcode, 'DCGS') OR starts_with(stockcode, 'gift')""")

NULL_KEY_AUDIT_SQL = _wh("\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_column, count(*) AS total_rows, count(*) FILTER (WHERE {k} IS NULL) AS null_count "
    "FROM fact_sales"
    for k in ("date_key", "product_key", "customer_key", "geography_key")
))

_AUDIT_METRICS = [
    ("rows_in", "(SELECT count(*) FROM raw_lines)"),
    ("removed_adjustments", "(SELECT count(*) FROM raw_lines) - (SELECT count(*) FROM kept_lines)"),
    ("sales_after_adjustments", "(SELECT count(*) FROM kept_lines WHERE is_return = 0)"),
    ("returns_after_adjustments", "(SELECT count(*) FROM kept_lines WHERE is_return = 1)"),
    ("removed_invalid_price", "(SELECT count(*) FROM kept_lines) - (SELECT count(*) FROM clean_lines)"),
    ("rows_out", "(SELECT count(*) FROM clean_lines)"),
    ("null_description_after", "(SELECT count(*) FROM clean_lines WHERE description IS NULL)"),
    ("min_revenue", "(SELECT min(total_revenue) FROM clean_lines)"),
    ("max_revenue", "(SELECT max(total_revenue) FROM clean_lines)"),
    ("products", "(SELECT count(*) FROM dim_product)"),
    ("internal_products", "(SELECT count(*) FROM dim_product WHERE is_internal = 1)"),
    ("customers", "(SELECT count(*) FROM dim_customer)"),
    ("b2b_customers", "(SELECT count(*) FROM dim_customer WHERE segment = 'B2B')"),
    ("unknown_customers", "(SELECT count(*) FROM dim_customer WHERE customer_id = 'UNKNOWN')"),
    (
        "fact_null_keys",
        "(SELECT count(*) FROM fact_sales WHERE date_key IS NULL OR product_key IS NULL "
        "OR customer_key IS NULL OR geography_key IS NULL)",
    ),
]

TRANSFORM_AUDIT_SQL = _wh("\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, CAST({e} AS DOUBLE) AS value" for m, e in _AUDIT_METRICS
))

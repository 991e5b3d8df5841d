"""Runnable jobs: each takes a Spark session and a folder of input tables.

The folder holds one Parquet file per input table (``invoice_lines``,
``oltp_transactions``, ``dw_customers``, ``dw_products``). Cleaning,
profiling and modelling jobs compute from the raw lines. Analyses read the
warehouse the way an analyst would: from stored tables that
``warehouse_etl`` writes once per session and input folder into the
session's checkpoint folder (``spark.checkpoint.dir``, or the SQL warehouse
folder when none is set), so each analysis reads only the columns and
partitions it needs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics, cleaning, kpis, modelling, orders, profiling, validation
from tillroll.operators.cleaning import clean_lines as _clean
from tillroll.plans import etl
from tillroll.plans.notebook import analysis_amounts, analysis_results
from tillroll.schemas import TABLE_ORDER, Warehouse
from tillroll.sources import tables
from tillroll.sources.jdbc import read_warehouse_jdbc
from tillroll.sources.sql import create_kpi_views, create_warehouse, read_warehouse, run_statement
from tillroll.sources.store import WarehouseStore

_STORES: dict[tuple[str, str], WarehouseStore] = {}


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint (or SQL warehouse) folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, "tillroll", f"{name}-{uuid.uuid4().hex}")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw spreadsheet lines of the input folder."""
    return tables.read_invoice_lines(spark, tables.table_path(data_dir, tables.INVOICE_LINES))


def transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactional table of the input folder, conformed to raw lines."""
    return tables.read_transactions(spark, tables.table_path(data_dir, tables.TRANSACTIONS))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of the input folder's raw lines."""
    return _clean(raw_lines(spark, data_dir))


def built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The five tables as built from the raw lines, before any write."""
    return modelling.build_warehouse(clean(spark, data_dir))


def warehouse_store(spark: SparkSession, data_dir: str) -> WarehouseStore:
    """The store holding the warehouse loaded from ``data_dir`` in this session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    store = _STORES.get(key)
    if store is None:
        store = WarehouseStore(spark, scratch_root(spark, "warehouse"))
        etl.warehouse_etl(raw_lines(spark, data_dir), store, mode="overwrite")
        _STORES[key] = store
    return store


def stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The committed warehouse tables loaded from ``data_dir`` in this session."""
    return warehouse_store(spark, data_dir).read()


# --- Cleaning -------------------------------------------------------------------


def lowercase_columns(spark, data_dir):
    """Raw lines with every column name lower-cased; rows and values untouched."""
    return cleaning.lowercase_columns(raw_lines(spark, data_dir))


def drop_stock_adjustments(spark, data_dir):
    """Raw lines without stock adjustments (negative quantity at zero price, not a cancellation)."""
    return cleaning.drop_stock_adjustments(lowercase_columns(spark, data_dir))


def flag_returns(spark, data_dir):
    """Each raw line with its return flag from the cancellation prefix of its invoice."""
    return cleaning.flag_returns(lowercase_columns(spark, data_dir)).select(
        "row_id", "invoiceno", "quantity", "is_return"
    )


def normalize_customer_id(spark, data_dir):
    """Each raw line's customer id as text; guests, NaN and 0 become UNKNOWN."""
    return cleaning.normalize_customer_id(lowercase_columns(spark, data_dir)).select(
        "row_id", "customerid"
    )


def fill_description(spark, data_dir):
    """Each raw line's description, with missing ones replaced by the placeholder."""
    return cleaning.fill_description(lowercase_columns(spark, data_dir)).select(
        "row_id", "description"
    )


def drop_invalid_prices(spark, data_dir):
    """Lines after dropping adjustments and sales priced at zero or below."""
    flagged = cleaning.flag_returns(drop_stock_adjustments(spark, data_dir))
    return cleaning.drop_invalid_prices(flagged)


def line_revenue(spark, data_dir):
    """Each raw line's signed revenue, rounded to cents."""
    return cleaning.line_revenue(lowercase_columns(spark, data_dir)).select(
        "row_id", "total_revenue"
    )


def clean_lines(spark, data_dir):
    """Raw lines after every cleaning step, with return flag and revenue."""
    return clean(spark, data_dir)


# --- Modelling --------------------------------------------------------------------


def dim_date(spark, data_dir):
    """The gap-free calendar from the first to the last invoice date."""
    return modelling.dim_date(clean(spark, data_dir))


def dim_geography(spark, data_dir):
    """One row per country text, keyed by first appearance."""
    return modelling.dim_geography(clean(spark, data_dir))


def dim_product(spark, data_dir):
    """One row per stock code, described by its highest-priced line."""
    return modelling.dim_product(clean(spark, data_dir))


def flag_internal_codes(spark, data_dir):
    """Each distinct stock code with its internal (fee or adjustment) flag."""
    codes = clean(spark, data_dir).select(F.col("stockcode").alias("stock_code")).distinct()
    return modelling.flag_internal_codes(codes)


def dim_customer(spark, data_dir):
    """One row per customer id with country, first order date and segment."""
    return modelling.dim_customer(clean(spark, data_dir))


def fact_sales(spark, data_dir):
    """The sales fact at invoice-line grain, built from the raw lines."""
    return built_warehouse(spark, data_dir).fact_sales


# --- Loads --------------------------------------------------------------------------


def warehouse_etl(spark, data_dir):
    """Clean, model, validate and write the warehouse; rows and seconds per table."""
    store = WarehouseStore(spark, scratch_root(spark, "warehouse"))
    return etl.warehouse_etl(raw_lines(spark, data_dir), store, mode="append").report


def read_transactions(spark, data_dir):
    """The transactional table conformed to raw invoice lines."""
    return transaction_lines(spark, data_dir)


def oltp_warehouse_etl(spark, data_dir):
    """The warehouse built and written from the transactional table alone."""
    store = WarehouseStore(spark, scratch_root(spark, "oltp-warehouse"))
    result = etl.warehouse_etl(
        transaction_lines(spark, data_dir), store, mode="append", feed=etl.TRANSACTIONS_FEED
    )
    return result.report


def incremental_oltp_load(spark, data_dir):
    """The transactional period appended to the spreadsheet-built warehouse; rows per table."""
    store = WarehouseStore(spark, scratch_root(spark, "incremental"))
    etl.warehouse_etl(raw_lines(spark, data_dir), store, mode="overwrite")
    return etl.incremental_load(transaction_lines(spark, data_dir), store)


def append_guard(spark, data_dir):
    """Load once, then try the same load again; return the collisions found."""
    store = WarehouseStore(spark, scratch_root(spark, "append-guard"))
    etl.warehouse_etl(raw_lines(spark, data_dir), store, mode="append")
    try:
        etl.warehouse_etl(raw_lines(spark, data_dir), store, mode="append")
    except etl.LoadRefused as refused:
        return refused.findings
    raise RuntimeError("a repeated append was not refused")


def dimension_merge(spark, data_dir):
    """Stored customer and product dimensions merged with the members of the raw lines."""
    stored_customers = tables.read_stored_customers(
        spark, tables.table_path(data_dir, tables.STORED_CUSTOMERS)
    )
    stored_products = tables.read_stored_products(
        spark, tables.table_path(data_dir, tables.STORED_PRODUCTS)
    )
    lines = clean(spark, data_dir)
    merged = etl.dimension_merge(
        stored_customers, stored_products, modelling.dim_customer(lines), modelling.dim_product(lines)
    )
    store = WarehouseStore(spark, scratch_root(spark, "merged-dimensions"))
    store.write_load({k: v.drop("is_new") for k, v in merged.items()}, mode="overwrite")
    customers = merged["dim_customer"].select(
        F.lit("customer").alias("dimension"),
        F.col("customer_id").alias("natural_key"),
        F.col("customer_key").alias("surrogate_key"),
        "is_new",
    )
    products = merged["dim_product"].select(
        F.lit("product").alias("dimension"),
        F.col("stock_code").alias("natural_key"),
        F.col("product_key").alias("surrogate_key"),
        "is_new",
    )
    return customers.unionByName(products)


def export_jdbc(spark, data_dir):
    """Export the warehouse to an embedded Derby database in a fresh folder.

    Embedded Derby lives inside one JVM, which suits local runs; on a
    cluster pass the URL of a shared database to ``sources.jdbc.export_jdbc``.
    """
    from tillroll.sources.jdbc import export_jdbc as export

    folder = scratch_root(spark, "derby")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    url = f"jdbc:derby:{folder};create=true"
    return export(stored_warehouse(spark, data_dir), url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def publish_warehouse(spark, data_dir, database):
    """Write the warehouse to tables of a catalog database, with the KPI views over them."""
    create_warehouse(spark, database, scratch_root(spark, database))
    etl.load_catalog(stored_warehouse(spark, data_dir), database, mode="overwrite")
    create_kpi_views(spark, database)


def warehouse_catalog(spark, data_dir, database="retail"):
    """Publish the warehouse in the catalog; rows that another session finds in each table and view."""
    publish_warehouse(spark, data_dir, database)
    other = spark.newSession()
    kinds = dict.fromkeys(TABLE_ORDER, "table") | dict.fromkeys(kpis.KPI_VIEWS, "view")
    rows = [(name, kind, other.table(f"{database}.{name}").count()) for name, kind in kinds.items()]
    return spark.createDataFrame(rows, "object_name string, object_type string, row_count bigint")


def stored_warehouse_report(spark, data_dir, url=None, properties=None):
    """Main figures of each analysis, read from a stored warehouse only.

    The warehouse is read from the database at the JDBC ``url``, which must
    hold it already; by default it is published in the catalog and read there.
    """
    if url:
        return analysis_amounts(read_warehouse_jdbc(spark, url, properties))
    publish_warehouse(spark, data_dir, "retail_report")
    return analysis_amounts(read_warehouse(spark, "retail_report"))


# --- Validation ------------------------------------------------------------------------


def check_columns(spark, data_dir):
    """Not-null, length and decimal-range violations of the built warehouse."""
    return validation.check_columns(modelling.build_warehouse(clean(spark, data_dir), mark_oversized=True))


def check_unique_keys(spark, data_dir):
    """Repeated primary and natural key values of the built warehouse."""
    return validation.check_unique_keys(built_warehouse(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    """Fact rows whose dimension key is NULL or missing, per foreign key."""
    return validation.check_foreign_keys(built_warehouse(spark, data_dir))


def key_collisions_ci(spark, data_dir):
    """Natural keys equal under a case-, accent- and trailing-space-insensitive collation."""
    return validation.key_collisions_ci(stored_warehouse(spark, data_dir))


# --- KPI views -------------------------------------------------------------------------


def vw_daily_revenue(spark, data_dir):
    """Daily sales KPI view: orders, units and revenue per day and source."""
    return kpis.vw_daily_revenue(stored_warehouse(spark, data_dir))


def vw_top_products(spark, data_dir):
    """Product sales KPI view, highest revenue first."""
    return kpis.vw_top_products(stored_warehouse(spark, data_dir))


def vw_revenue_by_country(spark, data_dir):
    """Country KPI view: revenue, customers and orders per country and year."""
    return kpis.vw_revenue_by_country(stored_warehouse(spark, data_dir))


def vw_return_rate(spark, data_dir):
    """Per product: sales lines, return lines and their share of all lines."""
    return kpis.vw_return_rate(stored_warehouse(spark, data_dir))


def vw_monthly_trend(spark, data_dir):
    """Monthly sales revenue and units in date order."""
    return kpis.vw_monthly_trend(stored_warehouse(spark, data_dir))


# --- Analyses ----------------------------------------------------------------------------


def pareto_top_products(spark, data_dir):
    """Top 50 real products by revenue with their share and cumulative share."""
    return analytics.pareto_top_products(stored_warehouse(spark, data_dir))


def pareto_curve(spark, data_dir):
    """Every real product's revenue and cumulative share, highest first."""
    return analytics.pareto_curve(stored_warehouse(spark, data_dir))


def pareto_summary(spark, data_dir):
    """How many products make the first 80% of real-product revenue."""
    return analytics.pareto_summary(stored_warehouse(spark, data_dir))


def country_revenue(spark, data_dir):
    """Top 15 countries by sales revenue with customers, orders and share."""
    return analytics.country_revenue(stored_warehouse(spark, data_dir))


def monthly_sales(spark, data_dir):
    """Distinct orders and sales revenue per month."""
    return analytics.monthly_sales(stored_warehouse(spark, data_dir))


def weekday_sales(spark, data_dir):
    """Sales per weekday, Monday to Friday."""
    return analytics.weekday_sales(stored_warehouse(spark, data_dir))


def weekday_sales_all_days(spark, data_dir):
    """Sales per weekday, all seven days."""
    return analytics.weekday_sales(stored_warehouse(spark, data_dir), include_weekends=True)


def monthly_trend_yoy(spark, data_dir):
    """Monthly sales next to the same month a year earlier."""
    return analytics.monthly_trend_yoy(stored_warehouse(spark, data_dir))


def monthly_growth(spark, data_dir):
    """Month-on-month revenue change and the peak month."""
    return analytics.monthly_growth(stored_warehouse(spark, data_dir))


def market_concentration(spark, data_dir):
    """Home against international share and revenue per customer by country."""
    return analytics.market_concentration(stored_warehouse(spark, data_dir))


def churn_risk(spark, data_dir):
    """High-value known customers silent for 60 days or more, top 20."""
    return analytics.churn_risk(stored_warehouse(spark, data_dir))


def product_return_rates(spark, data_dir):
    """Real products with the highest returned-unit rates, top 15."""
    return analytics.product_return_rates(stored_warehouse(spark, data_dir))


def rfm_base(spark, data_dir):
    """Recency, frequency and monetary value per known customer."""
    return analytics.rfm_base(stored_warehouse(spark, data_dir))


def rfm_scores(spark, data_dir):
    """Five-tile RFM scores where tile 1 is best."""
    return analytics.rfm_scores(stored_warehouse(spark, data_dir))


def rfm_scores_conventional(spark, data_dir):
    """Five-tile RFM scores where tile 5 is best."""
    return analytics.rfm_scores(stored_warehouse(spark, data_dir), scoring="conventional")


def rfm_cells(spark, data_dir):
    """Customers per RFM cell with averages and segment label."""
    return analytics.rfm_cells(stored_warehouse(spark, data_dir))


def rfm_segment_summary(spark, data_dir):
    """Customers and mean cell spend per segment label."""
    return analytics.rfm_segment_summary(stored_warehouse(spark, data_dir))


def rfm_segment_summary_weighted(spark, data_dir):
    """Customers and mean customer spend per segment label."""
    return analytics.rfm_segment_summary(stored_warehouse(spark, data_dir), weighted=True)


def executive_summary(spark, data_dir):
    """One-row business summary of the warehouse."""
    return analytics.executive_summary(stored_warehouse(spark, data_dir))


def customer_cohorts(spark, data_dir):
    """Customers by month of first purchase and the share still buying in each later month."""
    return analytics.customer_cohorts(stored_warehouse(spark, data_dir))


def dashboard_cube(spark, data_dir):
    """Orders, customers, units and revenue by month, country and segment, with every subtotal."""
    return analytics.dashboard_cube(stored_warehouse(spark, data_dir))


def bought_together(spark, data_dir):
    """Real products found in the same orders, with confidence and lift, for bundles."""
    return orders.bought_together(stored_warehouse(spark, data_dir))


def product_recommendations(spark, data_dir):
    """Five real products to offer each known customer, by what other orders hold together."""
    return orders.product_recommendations(stored_warehouse(spark, data_dir))


def return_origins(spark, data_dir):
    """Each returned line with the sale it most likely reverses and the days between."""
    return orders.return_origins(clean(spark, data_dir))


def approx_country_reach(spark, data_dir):
    """Sketch-based customer and order counts per country and year."""
    return analytics.approx_country_reach(stored_warehouse(spark, data_dir))


def analysis_notebook(spark, data_dir):
    """Every analysis of the report as (analysis, record) rows."""
    return analysis_results(stored_warehouse(spark, data_dir))


# Revenue per year from the monthly KPI view; the statement run_sql runs by default.
DEFAULT_STATEMENT = """
SELECT year, SUM(total_revenue) AS total_revenue, SUM(total_units) AS total_units
FROM vw_monthly_trend
GROUP BY year
ORDER BY year
"""


def _stated_tables(body: str) -> str:
    """A DuckDB statement over the warehouse built in SQL from invoice_lines."""
    from tillroll.operators.modelling import _warehouse_sql

    return _warehouse_sql(body)


# The default statement over the warehouse built in SQL.
RUN_SQL_SQL = _stated_tables("""SELECT year, SUM(total_revenue) AS total_revenue, SUM(quantity) AS total_units
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.is_return = 0
GROUP BY year
ORDER BY year""")

# Rows held per table after one load: the repeated append collides on every one.
_TABLE_KEYS = [
    ("dim_date", "date_key"),
    ("dim_geography", "geography_key"),
    ("dim_geography", "country"),
    ("dim_product", "product_key"),
    ("dim_product", "stock_code,source"),
    ("dim_customer", "customer_key"),
    ("dim_customer", "customer_id"),
    ("fact_sales", "sale_id"),
]
APPEND_GUARD_SQL = _stated_tables("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_columns, count(*) AS colliding FROM {t}" for t, k in _TABLE_KEYS
))

EXPORT_JDBC_SQL = _stated_tables("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("dim_date", "dim_geography", "dim_product", "dim_customer", "fact_sales")
))


def run_sql(spark, data_dir, statement: str = DEFAULT_STATEMENT):
    """Any SQL statement over the warehouse tables and KPI views."""
    return run_statement(spark, stored_warehouse(spark, data_dir), statement)


# --- Profiling and audits ------------------------------------------------------------------


def profile_table(spark, data_dir):
    """Column types and non-null counts of the raw lines."""
    return profiling.profile_table(raw_lines(spark, data_dir))


def null_rates(spark, data_dir):
    """Missing values per column before and after cleaning."""
    return profiling.null_rates(raw_lines(spark, data_dir), clean(spark, data_dir))


def nonpositive_prices(spark, data_dir):
    """Frequency of each zero or negative unit price."""
    return profiling.nonpositive_prices(raw_lines(spark, data_dir))


def cancellation_summary(spark, data_dir):
    """Cancellation count, share and quantity checks."""
    return profiling.cancellation_summary(raw_lines(spark, data_dir))


def unexplained_negatives(spark, data_dir):
    """Negative-quantity raw lines that are not cancellations."""
    return profiling.unexplained_negatives(raw_lines(spark, data_dir))


def invoice_prefixes(spark, data_dir):
    """Invoice first characters among unexplained negative lines."""
    return profiling.invoice_prefixes(raw_lines(spark, data_dir))


def unexplained_price_count(spark, data_dir):
    """Distinct unit prices among unexplained negative lines."""
    return profiling.unexplained_price_count(raw_lines(spark, data_dir))


def sample_rows(spark, data_dir, n: int = 5, seed: int | None = None):
    """n raw lines: the first n, or a repeatable random draw for a seed."""
    return profiling.sample_rows(raw_lines(spark, data_dir), n, seed)


def raw_quality_report(spark, data_dir):
    """Each data-quality issue with its count, share and cleaning action."""
    return profiling.raw_quality_report(raw_lines(spark, data_dir))


def cleaning_funnel(spark, data_dir):
    """Row counts through the cleaning steps."""
    return profiling.cleaning_funnel(raw_lines(spark, data_dir))


def revenue_range(spark, data_dir):
    """Smallest and largest clean line revenue."""
    return profiling.revenue_range(clean(spark, data_dir))


def reversed_transactions(spark, data_dir, amount=None):
    """Clean lines whose revenue is plus or minus the largest revenue."""
    return profiling.reversed_transactions(clean(spark, data_dir), amount)


def segment_distribution(spark, data_dir):
    """Customers per segment."""
    return profiling.segment_distribution(stored_warehouse(spark, data_dir).dim_customer)


def internal_code_audit(spark, data_dir):
    """Codes not starting with a digit and whether they stay internal."""
    return profiling.internal_code_audit(stored_warehouse(spark, data_dir).dim_product)


def exempt_code_usage(spark, data_dir):
    """Distinct exempt codes and the customers who bought them."""
    return profiling.exempt_code_usage(clean(spark, data_dir))


def null_key_audit(spark, data_dir):
    """Rows and NULL keys of the sales fact per key."""
    return profiling.null_key_audit(stored_warehouse(spark, data_dir).fact_sales)


def transform_audit(spark, data_dir):
    """The cleaning and modelling audit figures as named metrics."""
    raw = raw_lines(spark, data_dir)
    lines = _clean(raw)
    return profiling.transform_audit(raw, lines, modelling.build_warehouse(lines))

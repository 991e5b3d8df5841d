"""SQL access to the warehouse: catalog tables, KPI views and ad-hoc statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.kpis import KPI_VIEWS
from tillroll.schemas import TABLE_ORDER, WAREHOUSE_SCHEMAS, Warehouse


def register_views(wh: Warehouse) -> list[str]:
    """Publish the five tables and the five KPI views as temporary views."""
    names = []
    for name in TABLE_ORDER:
        wh.table(name).createOrReplaceTempView(name)
        names.append(name)
    for name, view in KPI_VIEWS.items():
        view(wh).createOrReplaceTempView(name)
        names.append(name)
    return names


def run_statement(spark: SparkSession, wh: Warehouse, statement: str) -> DataFrame:
    """Run any SQL statement over the warehouse tables and KPI views."""
    register_views(wh)
    return spark.sql(statement)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables and views visible in a database (the current one by default)."""
    return spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")


# Column defaults the warehouse declares: flags default to 0, the segment to
# 'unknown' and the load time to the current time.
COLUMN_DEFAULTS = {
    ("dim_date", "is_weekend"): "0",
    ("dim_date", "is_holiday"): "0",
    ("dim_product", "is_internal"): "0",
    ("dim_customer", "segment"): "'unknown'",
    ("fact_sales", "is_return"): "0",
    ("fact_sales", "loaded_at"): "CURRENT_TIMESTAMP",
}


def _column_ddl(table: str, field) -> str:
    ddl = f"{field.name} {field.dataType.simpleString()}"
    default = COLUMN_DEFAULTS.get((table, field.name))
    return f"{ddl} DEFAULT {default}" if default else ddl


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Create the database and the five empty Parquet tables if they do not
    exist, with the warehouse's column defaults."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    created = []
    for name in TABLE_ORDER:
        cols = ", ".join(_column_ddl(name, f) for f in WAREHOUSE_SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet")
        created.append(f"{database}.{name}")
    return created


def read_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """The warehouse held in the catalog tables of ``database``."""
    return Warehouse(**{name: spark.table(f"{database}.{name}") for name in TABLE_ORDER})


#: The KPI views as stored statements, with the rows of the functions in ``operators.kpis``.
#: The fact is grouped by its keys before the dimension is joined.
STORED_VIEWS = {
    "vw_daily_revenue": """
        SELECT full_date, year, month, source, total_orders, total_units_sold, total_revenue
        FROM {db}.dim_date JOIN (
            SELECT date_key, source, count(DISTINCT invoice_no) total_orders,
                   sum(quantity) total_units_sold, sum(total_revenue) total_revenue
            FROM {db}.fact_sales WHERE is_return = 0 GROUP BY ALL
        ) USING (date_key)""",
    "vw_top_products": """
        SELECT stock_code, description, category, total_units_sold, total_revenue, total_orders
        FROM {db}.dim_product JOIN (
            SELECT product_key, sum(quantity) total_units_sold, sum(total_revenue) total_revenue,
                   count(DISTINCT invoice_no) total_orders
            FROM {db}.fact_sales WHERE is_return = 0 GROUP BY ALL
        ) USING (product_key)
        ORDER BY total_revenue DESC, stock_code""",
    "vw_revenue_by_country": """
        SELECT country, region, year, total_revenue, unique_customers, total_orders
        FROM {db}.dim_geography JOIN (
            SELECT geography_key, date_key DIV 10000 AS year, sum(total_revenue) total_revenue,
                   count(DISTINCT customer_key) unique_customers, count(DISTINCT invoice_no) total_orders
            FROM {db}.fact_sales LEFT SEMI JOIN {db}.dim_date USING (date_key)
            WHERE is_return = 0 GROUP BY ALL
        ) USING (geography_key)""",
    "vw_return_rate": """
        SELECT stock_code, description, sales_count, return_count,
               ((return_count * 20000 + lines) DIV (2 * lines)) / 100D AS return_rate_pct
        FROM {db}.dim_product JOIN (
            SELECT product_key, count_if(is_return = 0) sales_count, count_if(is_return = 1) return_count,
                   count(*) lines
            FROM {db}.fact_sales GROUP BY ALL
        ) USING (product_key)""",
    "vw_monthly_trend": """
        SELECT year, month, date_format(make_date(year, month, 1), 'MMMM') AS month_name, total_revenue, total_units
        FROM (
            SELECT CAST(date_key DIV 10000 AS INT) AS year, CAST(date_key DIV 100 % 100 AS INT) AS month,
                   sum(total_revenue) total_revenue, sum(quantity) total_units
            FROM {db}.fact_sales LEFT SEMI JOIN {db}.dim_date USING (date_key)
            WHERE is_return = 0 GROUP BY ALL
        )
        ORDER BY year, month""",
}


def create_kpi_views(spark: SparkSession, database: str) -> list[str]:
    """Store the five KPI views in ``database``, over its warehouse tables.

    Any later session can query them; they keep no rows of their own.
    """
    for name, statement in STORED_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement.format(db=database)}")
    return [f"{database}.{name}" for name in STORED_VIEWS]

"""Catalog tables, KPI views and ad-hoc SQL over the warehouse."""

from __future__ import annotations

from tests.conftest import data_dir
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import jobs
from tillroll.schemas import TABLE_ORDER, WAREHOUSE_SCHEMAS, Warehouse
from tillroll.sources.sql import create_warehouse, list_tables, register_views, run_statement


def test_create_warehouse_is_idempotent(spark, tmp_path):
    first = create_warehouse(spark, "retail_test", str(tmp_path / "db"))
    second = create_warehouse(spark, "retail_test", str(tmp_path / "db"))
    assert first == second == [f"retail_test.{t}" for t in TABLE_ORDER]
    names = {r.tableName for r in list_tables(spark, "retail_test").collect() if not r.isTemporary}
    assert names == set(TABLE_ORDER)
    for t in TABLE_ORDER:
        assert spark.table(f"retail_test.{t}").schema.names == WAREHOUSE_SCHEMAS[t].names


def test_views_and_sql(spark):
    wh = jobs.stored_warehouse(spark, data_dir("sf0.001"))
    names = register_views(wh)
    assert "vw_monthly_trend" in names and "fact_sales" in names
    total = run_statement(spark, wh, "SELECT SUM(total_revenue) AS r FROM vw_daily_revenue").first().r
    monthly = run_statement(spark, wh, "SELECT SUM(total_revenue) AS r FROM vw_monthly_trend").first().r
    products = run_statement(spark, wh, "SELECT SUM(total_revenue) AS r FROM vw_top_products").first().r
    countries = run_statement(spark, wh, "SELECT SUM(total_revenue) AS r FROM vw_revenue_by_country").first().r
    assert total == monthly == products == countries


def test_column_defaults(spark, tmp_path):
    create_warehouse(spark, "retail_defaults", str(tmp_path / "db"))
    spark.sql(
        "INSERT INTO retail_defaults.dim_customer (customer_key, customer_id, country, first_order_date) "
        "VALUES (1, 'UNKNOWN', NULL, NULL)"
    )
    assert spark.table("retail_defaults.dim_customer").first().segment == "unknown"
    spark.sql(
        "INSERT INTO retail_defaults.fact_sales (sale_id, date_key, product_key, customer_key, geography_key, "
        "invoice_no, quantity, unit_price, total_revenue, source) "
        "VALUES (1, 20240101, 1, 1, 1, '1', 1, 1.00, 1.00, 'uci')"
    )
    row = spark.table("retail_defaults.fact_sales").first()
    assert row.is_return == 0 and row.loaded_at is not None


def test_load_into_catalog_refuses_a_repeat(spark, tmp_path):
    import pytest

    from tillroll.plans import etl

    create_warehouse(spark, "retail_loaded", str(tmp_path / "db"))
    wh = jobs.built_warehouse(spark, data_dir("sf0.001"))
    counts = {r.table_name: r.rows for r in etl.load_catalog(wh, "retail_loaded").collect()}
    assert counts == {t: wh.table(t).count() for t in TABLE_ORDER}
    with pytest.raises(etl.LoadRefused):
        etl.load_catalog(wh, "retail_loaded")
    assert {t: spark.table(f"retail_loaded.{t}").count() for t in TABLE_ORDER} == counts
    nothing = Warehouse(**{t: wh.table(t).where("false") for t in TABLE_ORDER})
    assert {r.rows for r in etl.load_catalog(nothing, "retail_loaded").collect()} == {0}
    again = {r.table_name: r.rows for r in etl.load_catalog(wh, "retail_loaded", mode="overwrite").collect()}
    assert again == counts

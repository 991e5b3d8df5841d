"""A hand-written table of invoice lines pins the cleaning and modelling rules.

The rows are invented for the test; each one exercises one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import modelling
from tillroll.operators.cleaning import clean_lines
from tillroll.schemas import RAW_SCHEMA, Warehouse

T = dt.datetime
ROWS = [
    (1, "1001", "200", "MUG", 6, T(2010, 12, 31, 9), 2.50, 30.0, "UK"),
    (2, "1001", "POST", "POSTAGE", 1, T(2010, 12, 31, 9), 18.00, 30.0, "UK"),
    (3, "1002", "200", "Mug large", 100, T(2011, 1, 2, 10), 3.00, 20.0, "France"),
    (4, "1003", "300A", None, 101, T(2011, 1, 3, 11), 1.00, 10.0, "France"),
    (5, "C1004", "300A", "TRAY", -101, T(2011, 1, 3, 11, 12), 1.00, 10.0, "France"),
    (6, "1005", "400", None, -5, T(2011, 1, 3, 12), 0.00, None, "UK"),
    (7, "1006", "400", "BOWL", 5, T(2011, 1, 3, 13), 0.00, 30.0, "UK"),
    (8, "A1007", "B", "WRITE OFF", 1, T(2011, 1, 3, 14), -50.00, None, "UK"),
    (9, "C1008", "200", "MUG", -1, T(2011, 1, 4, 9), 0.00, 40.0, "Spain"),
    (10, "1009", "DCGS01", "BADGE", 1, T(2011, 1, 4, 10), 0.125, None, "UK"),
    (11, "1009", "gift_10", "VOUCHER", 1, T(2011, 1, 4, 10), 15.00, 0.0, "UK"),
    (12, "1010", "500", "JUG", 1, T(2011, 1, 5, 9), 15.00, 30.0, "Spain"),
    (13, "c1011", "600", "LID", -2, T(2011, 1, 5, 10), 1.00, 30.0, "UK"),
]


@pytest.fixture(scope="module")
def built(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    lines = clean_lines(raw)
    return lines, modelling.build_warehouse(lines, loaded_at=dt.datetime(2024, 1, 1))


def test_cleaning(built):
    lines, _ = built
    rows = {r.row_id: r for r in lines.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 9, 10, 11, 12, 13]
    assert {k for k, r in rows.items() if r.is_return} == {5, 9}
    assert rows[10].total_revenue == Decimal("0.12")
    assert rows[11].customerid == "UNKNOWN" and rows[10].customerid == "UNKNOWN"
    assert rows[1].customerid == "30"
    assert rows[4].description == "No description"
    assert rows[13].total_revenue == Decimal("-2.00")
    sales = [r.total_revenue for r in rows.values() if r.is_return == 0]
    assert sum(sales) == Decimal("462.12")


def test_dimensions(built):
    _, wh = built
    dates = wh.dim_date.orderBy("date_key").collect()
    assert [d.date_key for d in dates] == [20101231, 20110101, 20110102, 20110103, 20110104, 20110105]
    sunday = [d for d in dates if d.date_key == 20110102][0]
    assert (sunday.day_of_week, sunday.day_name, sunday.week, sunday.year, sunday.is_weekend) == (
        7, "Sunday", 52, 2011, 1
    )
    geo = [r.country for r in wh.dim_geography.orderBy("geography_key").collect()]
    assert geo == ["UK", "France", "Spain"]
    products = wh.dim_product.orderBy("product_key").collect()
    assert [p.stock_code for p in products] == ["POST", "gift_10", "500", "200", "300A", "600", "DCGS01"]
    assert [p.stock_code for p in products if p.is_internal] == ["POST"]
    by_code = {p.stock_code: p for p in products}
    assert by_code["200"].description == "Mug large"
    assert by_code["300A"].description == "No description"
    assert by_code["DCGS01"].unit_price_ref == Decimal("0.13")
    customers = wh.dim_customer.orderBy("customer_key").collect()
    assert [c.customer_id for c in customers] == ["30", "20", "10", "40", "UNKNOWN"]
    assert [c.customer_id for c in customers if c.segment == "B2B"] == ["10"]
    first = customers[0]
    assert (first.country, first.first_order_date) == ("UK", dt.date(2010, 12, 31))
    unknown = customers[-1]
    assert (unknown.segment, unknown.country, unknown.first_order_date) == ("unknown", None, None)


def test_fact(built):
    _, wh = built
    fact = wh.fact_sales.orderBy("sale_id").collect()
    assert [f.sale_id for f in fact] == list(range(1, 11))
    badge = [f for f in fact if f.invoice_no == "1009" and f.unit_price == Decimal("0.13")][0]
    assert badge.total_revenue == Decimal("0.12")
    assert all(f.product_key and f.customer_key and f.geography_key for f in fact)


def _tiny_warehouse(spark, fact_rows, products=None, customers=None):
    """A warehouse built directly from rows, for boundary tests."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(dt.date(2011, 1, 1)), F.lit(dt.date(2011, 12, 9)))).alias("d"))
    dates = modelling.calendar(F.lit(dt.date(2011, 1, 1)), F.lit(dt.date(2011, 12, 9)), days.limit(1))
    geo = spark.createDataFrame([(1, "UK", None, None), (2, "France", None, None)], "geography_key long, country string, region string, iso_code string")
    prod = spark.createDataFrame(products or [(1, "100", "A", None, Decimal("1.00"), "uci", 0)], "product_key long, stock_code string, description string, category string, unit_price_ref decimal(10,2), source string, is_internal int")
    cust = spark.createDataFrame(customers or [(1, "1", "B2C", "UK", None), (2, "2", "B2C", "UK", None), (3, "UNKNOWN", "unknown", None, None)], "customer_key long, customer_id string, segment string, country string, first_order_date date")
    fact = spark.createDataFrame(
        [(i + 1, dk, pk, ck, gk, inv, q, Decimal("1.00"), Decimal(rev), ret, "uci", None) for i, (dk, pk, ck, gk, inv, q, rev, ret) in enumerate(fact_rows)],
        "sale_id long, date_key int, product_key long, customer_key long, geography_key long, invoice_no string, quantity long, unit_price decimal(10,2), total_revenue decimal(12,2), is_return int, source string, loaded_at timestamp",
    )
    return Warehouse(dates, geo, prod, cust, fact)

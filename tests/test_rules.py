"""Boundary rules: NULLs where the inputs allow them, empty input, seeded key
violations, the Pareto threshold, small RFM populations and the label table.

All rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tillroll.operators import modelling, validation
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import etl
from tillroll.schemas import RAW_SCHEMA, Warehouse
from tillroll.sources.store import WarehouseStore
from tillroll.plans.jobs import scratch_root

T = dt.datetime


def test_nulls_keep_rows_and_become_values(spark):
    rows = [
        (1, None, "10", "A", 2, T(2024, 1, 1), 1.0, 5.0, "UK"),
        (2, "2", "10", "A", None, T(2024, 1, 2), 1.0, float("nan"), None),
        (3, "3", "11", "B", 1, T(2024, 1, 3), None, None, "UK"),
        (4, "4", "12", None, -1, T(2024, 1, 3), 0.0, None, None),
    ]
    lines = clean_lines(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {r.row_id: r for r in lines.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].is_return == 0 and got[1].customerid == "5"
    assert got[2].total_revenue is None and got[2].customerid == "UNKNOWN"
    assert got[3].total_revenue is None
    wh = modelling.build_warehouse(lines, loaded_at=dt.datetime(2024, 2, 1))
    countries = {r.country for r in wh.dim_geography.collect()}
    assert countries == {"UK", None}
    fact = wh.fact_sales.collect()
    assert all(f.geography_key is not None for f in fact)
    findings = {(r.table_name, r.column_name, r.rule): r.violations for r in validation.check_columns(wh).collect()}
    assert findings[("dim_geography", "country", "not_null")] == 1
    assert findings[("fact_sales", "invoice_no", "not_null")] == 1
    assert findings[("fact_sales", "total_revenue", "not_null")] == 2


def test_money_beyond_its_range_is_not_missing(spark):
    rows = [
        (1, "1", "10", "A", 1, T(2024, 1, 1), 200_000_000.0, 5.0, "UK"),
        (2, "2", "10", "A", 1, T(2024, 1, 1), None, 5.0, "UK"),
        (3, "3", "11", "B", 1_000_000, T(2024, 1, 1), 20_000.0, 5.0, "UK"),
        (4, "4", "11", "B", 1, T(2024, 1, 1), 99_999_999.99, 5.0, "UK"),
    ]
    lines = clean_lines(spark.createDataFrame(rows, RAW_SCHEMA))
    wh = modelling.build_warehouse(lines, mark_oversized=True)
    load = etl.load_warehouse(wh, WarehouseStore(spark, scratch_root(spark, "t-oversized")))
    found = validation.check_columns(wh).collect()
    assert sorted(found) == sorted(load.column_findings.collect())
    findings = {(r.column_name, r.rule): r.violations for r in found if r.violations}
    assert findings == {
        ("unit_price_ref", "decimal_range"): 1,
        ("unit_price", "decimal_range"): 1,
        ("unit_price", "not_null"): 1,
        ("total_revenue", "decimal_range"): 1,
        ("total_revenue", "not_null"): 1,
    }


def test_text_length_rule(spark):
    rows = [(1, "1", "X" * 21, "A", 1, T(2024, 1, 1), 1.0, 5.0, "UK")]
    wh = modelling.build_warehouse(clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)))
    findings = {(r.table_name, r.column_name, r.rule): r.violations for r in validation.check_columns(wh).collect()}
    assert findings[("dim_product", "stock_code", "max_length")] == 1
    assert findings[("dim_product", "description", "max_length")] == 0


def test_empty_input_builds_empty_tables(spark):
    wh = modelling.build_warehouse(clean_lines(spark.createDataFrame([], RAW_SCHEMA)))
    assert {name: df.count() for name, df in wh.tables().items()} == dict.fromkeys(wh.tables(), 0)


def test_seeded_key_violations_refuse_the_load(spark):
    rows = [
        (1, "1", "10", "A", 2, T(2024, 1, 1), 1.0, 5.0, "UK"),
        (2, "2", "10a", "B", 1, T(2024, 1, 2), 1.0, 6.0, "UK"),
        (3, "3", "10A", "C", 1, T(2024, 1, 2), 1.0, 6.0, "uk "),
    ]
    wh = modelling.build_warehouse(clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)))
    broken = Warehouse(
        wh.dim_date,
        wh.dim_geography,
        wh.dim_product.unionByName(wh.dim_product.limit(1)),
        wh.dim_customer.filter(F.col("customer_id") != "6"),
        wh.fact_sales,
    )
    dupes = {(r.table_name, r.key_columns): (r.duplicate_values, r.extra_rows) for r in validation.check_unique_keys(broken).collect()}
    assert dupes[("dim_product", "product_key")] == (1, 1)
    assert dupes[("dim_product", "stock_code,source")] == (1, 1)
    orphans = {r.foreign_key: r.orphans for r in validation.check_foreign_keys(broken).collect()}
    assert orphans == {"date_key": 0, "product_key": 0, "customer_key": 2, "geography_key": 0}
    store = WarehouseStore(spark, scratch_root(spark, "t-refused"))
    with pytest.raises(etl.LoadRefused):
        etl.load_warehouse(broken, store)
    assert store.commits() == []
    collisions = {(r.table_name, r.key_value): r.group_size for r in validation.key_collisions_ci(wh).collect()}
    assert collisions == {
        ("dim_product", "10a"): 2,
        ("dim_product", "10A"): 2,
        ("dim_geography", "UK"): 2,
        ("dim_geography", "uk "): 2,
    }


def _warehouse_from_sales(spark, sales):
    """Products and customers with one sale each: (code, customer, date, revenue)."""
    rows = [
        (i + 1, str(1000 + i), code, code, 1, T(*day), float(rev), float(cust), "UK")
        for i, (code, cust, day, rev) in enumerate(sales)
    ]
    return modelling.build_warehouse(clean_lines(spark.createDataFrame(rows, RAW_SCHEMA)))


def _label(r, f, m):
    if r >= 4 and f >= 4 and m >= 4:
        return "Champions"
    if r >= 3 and f >= 3 and m >= 3:
        return "Loyal"
    if r >= 4 and f <= 2:
        return "New Customer"
    if r <= 2 and f >= 3 and m >= 3:
        return "At Risk"
    if r <= 2 and f <= 2 and m <= 2:
        return "Lost"
    return "Potential"

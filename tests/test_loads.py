"""Loads: validation before writing, all-or-nothing commits, incremental
loads that keep stored rows and keys, dimension merges and JDBC export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import modelling, validation
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import etl, jobs
from tillroll.schemas import RAW_SCHEMA, TABLE_ORDER
from tillroll.sources.store import WarehouseStore

SMALL = data_dir("sf0.001")


def _store(spark, name):
    return WarehouseStore(spark, jobs.scratch_root(spark, name))


def _rows(df):
    return sorted(tuple(r) for r in df.drop("loaded_at").collect()) if "loaded_at" in df.columns else sorted(
        tuple(r) for r in df.collect()
    )


def test_repeated_append_is_refused_and_writes_nothing(spark):
    store = _store(spark, "t-append")
    etl.warehouse_etl(jobs.raw_lines(spark, SMALL), store)
    before = {t: _rows(store.read().table(t)) for t in TABLE_ORDER}
    with pytest.raises(etl.LoadRefused) as refused:
        etl.warehouse_etl(jobs.raw_lines(spark, SMALL), store)
    counts = {(r.table_name, r.key_columns): r.colliding for r in refused.value.findings.collect()}
    for t in TABLE_ORDER:
        assert counts[(t, validation.UNIQUE_KEYS[t][0][0])] == len(before[t])
    assert {t: _rows(store.read().table(t)) for t in TABLE_ORDER} == before
    assert len(store.commits()) == 1


def test_overwrite_rebuilds(spark):
    store = _store(spark, "t-overwrite")
    etl.warehouse_etl(jobs.raw_lines(spark, SMALL), store)
    report = etl.warehouse_etl(jobs.raw_lines(spark, SMALL), store, mode="overwrite").report
    rows = {r.table_name: r.rows for r in report.collect()}
    wh = store.read()
    assert {t: wh.table(t).count() for t in TABLE_ORDER} == rows
    assert rows["fact_sales"] == clean_lines(jobs.raw_lines(spark, SMALL)).count()


def test_interrupted_load_stays_invisible(spark):
    store = _store(spark, "t-interrupted")
    etl.warehouse_etl(jobs.raw_lines(spark, SMALL), store)
    before = {t: _rows(store.read().table(t)) for t in TABLE_ORDER}
    wh = store.read()
    frames = wh.tables()
    frames["fact_sales"] = wh.fact_sales.withColumn("sale_id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception):
        store.write_load(frames, mode="overwrite")
    assert {t: _rows(store.read().table(t)) for t in TABLE_ORDER} == before


def test_incremental_load_keeps_stored_rows_and_continues_keys(spark):
    store = _store(spark, "t-incremental")
    etl.warehouse_etl(jobs.raw_lines(spark, SMALL), store)
    stored = store.read()
    before = {t: _rows(stored.table(t)) for t in TABLE_ORDER}
    report = {r.table_name: r for r in etl.incremental_load(jobs.transaction_lines(spark, SMALL), store).collect()}
    after = store.read()
    new_lines = clean_lines(jobs.transaction_lines(spark, SMALL)).count()
    assert report["fact_sales"].rows_added == new_lines
    for t in TABLE_ORDER:
        r = report[t]
        assert r.rows_after == r.rows_before + r.rows_added == after.table(t).count()
        kept = set(before[t])
        assert kept <= set(_rows(after.table(t))), f"stored rows of {t} changed"
    problems = validation.check_unique_keys(after).filter("duplicate_values > 0").count()
    assert problems == 0
    assert validation.check_foreign_keys(after).filter("orphans > 0").count() == 0
    dates = [r.full_date for r in after.dim_date.orderBy("full_date").collect()]
    assert all((b - a).days == 1 for a, b in zip(dates, dates[1:]))
    old_max = stored.fact_sales.agg(F.max("sale_id")).first()[0]
    new_ids = [r.sale_id for r in after.fact_sales.filter(F.col("sale_id") > old_max).collect()]
    assert sorted(new_ids) == list(range(old_max + 1, old_max + 1 + new_lines))
    again = {r.table_name: r.rows_added for r in etl.incremental_load(jobs.transaction_lines(spark, SMALL), store).collect()}
    assert set(again.values()) == {0}


def test_incremental_load_reads_the_offered_rows_once(spark):
    lines = jobs.transaction_lines(spark, SMALL)
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    etl.incremental_load(lines.mapInArrow(watched, lines.schema), _store(spark, "t-read-once"))
    assert read.value == lines.count()


def test_dimension_merge_keeps_stored_keys(spark):
    frame = jobs.dimension_merge(spark, SMALL)
    stored = spark.read.parquet(os.path.join(SMALL, "dw_customers.parquet"))
    kept = {(r.customer_id, r.customer_key) for r in stored.collect()}
    merged = frame.filter(F.col("dimension") == "customer").collect()
    assert {(r.natural_key, r.surrogate_key) for r in merged if not r.is_new} == kept
    new_keys = sorted(r.surrogate_key for r in merged if r.is_new)
    top = max(k for _, k in kept)
    assert new_keys == list(range(top + 1, top + 1 + len(new_keys)))
    assert len({r.natural_key for r in merged}) == len(merged)
    lines = clean_lines(jobs.raw_lines(spark, SMALL))
    built = {r.customer_id for r in modelling.dim_customer(lines).collect()}
    assert {r.natural_key for r in merged if r.is_new} == built - {c for c, _ in kept}


def _held(spark, url, props):
    return {t: spark.read.jdbc(url, t, properties=props).count() for t in TABLE_ORDER}


def test_transactions_read_over_jdbc_match_the_table(spark):
    from tillroll.sources.tables import read_transactions, read_transactions_jdbc, read_transactions_table, table_path

    path = table_path(SMALL, "oltp_transactions")
    folder = tempfile.mkdtemp(prefix="tillroll-derby-")
    url = f"jdbc:derby:{folder}/oltp;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    read_transactions_table(spark, path).write.jdbc(url, "transactions", properties=props)
    got = read_transactions_jdbc(spark, url, "transactions", props, partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert _rows(got) == _rows(read_transactions(spark, path))


def test_a_month_is_replaced_and_the_others_stay(spark):
    # Lines made up for the test.
    line = lambda i, month, price, code="10": (i, str(i), code, "A", 1, dt.datetime(2024, month, 5), price, 7.0, "UK")
    raw = lambda *rows: spark.createDataFrame(rows, RAW_SCHEMA)
    store = WarehouseStore(spark, jobs.scratch_root(spark, "month"))
    etl.warehouse_etl(raw(line(1, 1, 1.0), line(2, 2, 2.0), line(3, 2, 2.0), line(4, 3, 4.0)), store)
    facts = lambda: {r.sale_id: (r.date_key, r.total_revenue) for r in store.read().fact_sales.collect()}
    old = facts()
    report = lambda rows: {r.month.month: (r.rows_before, r.rows_after, r.revenue_before, r.revenue_after) for r in rows.collect()}
    corrected = raw(line(2, 2, 2.5, "new"))
    assert report(etl.replace_month(corrected, store, dt.date(2024, 2, 9))) == {1: (1, 1, 1, 1), 2: (2, 1, 4, 2.5), 3: (1, 1, 4, 4)}
    assert report(etl.replace_month(corrected, store, dt.date(2024, 2, 1)))[2] == (1, 1, 2.5, 2.5)
    new = facts()
    assert {i: f for i, f in new.items() if f[0] // 100 != 202402} == {i: f for i, f in old.items() if f[0] // 100 != 202402}
    assert len(new) == 3
    with pytest.raises(ValueError):
        etl.replace_month(corrected, store, dt.date(2024, 3, 1))
    assert report(etl.replace_month(raw(), store, dt.date(2024, 2, 1)))[2] == (1, 0, 2.5, 0)
    assert facts() == {i: f for i, f in old.items() if f[0] // 100 != 202402}

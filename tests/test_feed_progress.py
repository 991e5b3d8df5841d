"""Batches and streams share one record of loaded rows, and merged loads read like one.

All lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import etl
from tillroll.plans.jobs import scratch_root
from tillroll.schemas import RAW_SCHEMA, TABLE_ORDER, TRANSACTIONS_SCHEMA
from tillroll.sources.progress import id_intervals, joined_intervals, rows_outside
from tillroll.sources.store import LOADED_IDS, WarehouseStore
from tillroll.sources.tables import conform_transactions


def test_intervals_hold_exactly_the_ids(spark):
    ids = [1, 2, 3, 7, 9, 10, 10, 65534, 65535, 65536, 65537, -4, -3, None]
    rows = spark.createDataFrame([(i, "x") for i in ids], "row_id long, first_id string").repartition(3)
    found = id_intervals(rows, "f")
    assert sorted((r.first_id, r.last_id) for r in found.collect()) == [(-4, -3), (1, 3), (7, 7), (9, 10), (65534, 65535), (65536, 65537)]
    more = id_intervals(spark.createDataFrame([(8,), (5,)], "row_id long"), "f")
    merged = joined_intervals(found.unionByName(more))
    assert sorted((r.first_id, r.last_id) for r in merged.collect())[1:4] == [(1, 3), (5, 5), (7, 10)]
    offered = spark.createDataFrame([(i, str(i)) for i in range(-6, 12)], "row_id long, block string")
    left = rows_outside(offered, merged)
    assert left.columns == offered.columns
    assert sorted(r.row_id for r in left.collect()) == [-6, -5, -2, -1, 0, 4, 6, 11]


def test_intervals_of_long_runs(spark):
    ids = [*range(-130, 200), *range(64 * 5, 64 * 6), *range(65500, 65600), 65663, 2**62]
    rows = spark.createDataFrame([(i,) for i in ids], "row_id long").repartition(3)
    found = id_intervals(rows, "f")
    assert sorted((r.first_id, r.last_id) for r in found.collect()) == [
        (-130, -1), (0, 199), (320, 383), (65500, 65535), (65536, 65599), (65663, 65663), (2**62, 2**62)
    ]


def _transactions(spark, ids):
    day = lambda i: dt.datetime(2024, 3, 10) + dt.timedelta(days=i % 7)
    rows = [(i, str(i), f"1{i % 3}", "A", 1, day(i), Decimal(2), str(i % 4), "UK", day(i)) for i in ids]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


@pytest.fixture()
def store(spark):
    store = WarehouseStore(spark, scratch_root(spark, "t-feed"))
    first = [(1, "1", "10", "A", 1, dt.datetime(2024, 3, 12), 1.0, 7.0, "UK")]
    etl.warehouse_etl(spark.createDataFrame(first, RAW_SCHEMA), store)
    return store


def test_merged_loads_hold_the_same_rows(spark, store, monkeypatch):
    for ids in ([3, 4, 6], [5, 7, 9]):
        etl.incremental_load(conform_transactions(_transactions(spark, ids)), store)
    etl.replace_month(spark.createDataFrame([(1, "1", "10", "A", 2, dt.datetime(2024, 2, 2), 1.0, 7.0, "FR")], RAW_SCHEMA), store, dt.date(2024, 2, 1))
    rows = lambda: {t: sorted(map(str, store.read().table(t).collect())) for t in TABLE_ORDER}
    before, files = rows(), {t: store.file_count(t) for t in TABLE_ORDER}
    with monkeypatch.context() as stopped:
        stop = F.raise_error(F.lit("stopped")).cast("long")
        stopped.setattr("tillroll.sources.store.joined_intervals", lambda df: df.withColumn("block", stop))
        with pytest.raises(Exception, match="stopped"):
            store.compact()
    assert rows() == before and len(store.active_loads()) == 4
    store.compact()
    after = {t: store.file_count(t) for t in TABLE_ORDER}
    assert rows() == before and len(store.active_loads()) == 1
    assert set(after.values()) == {1} and files["fact_sales"] > 1
    assert {t: store.row_count(t) for t in TABLE_ORDER} == {t: len(r) for t, r in before.items()}
    loads = len(store.commits())
    store.compact()
    assert len(store.commits()) == loads
    report = {r.table_name: r.rows_added for r in etl.incremental_load(conform_transactions(_transactions(spark, range(3, 11))), store).collect()}
    assert report["fact_sales"] == 2
    sales = [r.sale_id for r in store.read().fact_sales.collect()]
    assert len(set(sales)) == len(sales)
    assert store.read_table(LOADED_IDS).where("feed = 'oltp_transactions'").agg(F.sum(F.expr("last_id - first_id + 1"))).first()[0] == 8

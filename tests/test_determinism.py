"""Results do not depend on how the input is partitioned, and the CSV export
of the transactional table reads back as the table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import modelling
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import jobs
from tillroll.sources.tables import read_transactions, read_transactions_csv, read_transactions_table, table_path

FOLDER = data_dir("odd")
STAMP = dt.datetime(2024, 1, 1)


def _tables(raw):
    wh = modelling.build_warehouse(clean_lines(raw), loaded_at=STAMP)
    return {name: sorted(tuple(r) for r in df.collect()) for name, df in wh.tables().items()}


def test_warehouse_is_the_same_whatever_the_partitioning(spark):
    raw = jobs.raw_lines(spark, FOLDER)
    base = _tables(raw)
    shuffled = _tables(raw.repartition(7, F.col("Country")))
    assert shuffled == base
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _tables(raw.repartition(11)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_csv_export_reads_back(spark, tmp_path):
    path = table_path(FOLDER, "oltp_transactions")
    table = read_transactions_table(spark, path)
    out = str(tmp_path / "tx_csv")
    (
        table.write.option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out)
    )
    got = sorted(tuple(r) for r in read_transactions_csv(spark, out).collect())
    want = sorted(tuple(r) for r in read_transactions(spark, path).collect())
    assert got == want

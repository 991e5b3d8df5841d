"""The distributed numbering, running totals and tiles equal Spark's
single-partition window functions, including ties and odd partitionings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import ntile, number_by_id, number_rows, running_total, tiles_by_value

rows = st.lists(
    st.tuples(st.integers(-5, 5), st.integers(-1000, 1000)), min_size=0, max_size=60
)


def _frame(spark, data, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(data)], "id long, g long, v long")
    return df.repartition(parts)


@settings(max_examples=12, deadline=None)
@given(data=rows, parts=st.integers(1, 5))
def test_number_rows_matches_row_number(spark, data, parts):
    df = _frame(spark, data, parts)
    order = [F.col("g").desc(), F.col("id")]
    got = number_rows(df, order, "k", partitions=parts + 1).select("id", "k")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("k"))
    assert sorted(got.collect()) == sorted(want.collect())


@settings(max_examples=10, deadline=None)
@given(data=rows, parts=st.integers(1, 4))
def test_running_total_matches_window_sum(spark, data, parts):
    df = _frame(spark, data, parts)
    order = [F.col("g"), F.col("id")]
    got = running_total(df, order, "v", "rt").select("id", "rt")
    frame = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("id", F.sum("v").over(frame).alias("rt"))
    assert sorted(got.collect()) == sorted(want.collect())


@settings(max_examples=10, deadline=None)
@given(data=rows, tiles=st.integers(1, 7))
def test_ntile_matches_window_ntile(spark, data, tiles):
    df = _frame(spark, data, 3)
    order = [F.col("v"), F.col("id")]
    got = ntile(df, order, tiles, "t").select("id", "t")
    want = df.select("id", F.ntile(tiles).over(Window.orderBy(*order)).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_seven_rows_in_five_tiles(spark):
    df = spark.range(7).withColumnRenamed("id", "x")
    sizes = ntile(df, [F.col("x")], 5, "t").groupBy("t").count().orderBy("t").collect()
    assert [r["count"] for r in sizes] == [2, 2, 1, 1, 1]


def test_numbering_ignores_input_partitioning(spark):
    base = spark.range(500).select((F.col("id") * 7919 % 500).alias("x"))
    a = number_rows(base.repartition(1), [F.col("x")], "k").collect()
    b = number_rows(base.repartition(9), [F.col("x")], "k", partitions=3).collect()
    assert sorted(a) == sorted(b)


def test_few_rows_are_numbered_in_one_task(spark):
    numbered = number_rows(spark.range(100).repartition(5), [F.col("id").desc()], "k")
    assert numbered.rdd.getNumPartitions() == 1
    assert {r.id: r.k for r in numbered.collect()} == {i: 100 - i for i in range(100)}


def test_numbering_by_id_matches_row_number(spark, monkeypatch):
    ids = [0, 1, 2, 65535, 65536, 65537, -5, -70000, 10**12, 10**12 + 3, 2**40, None, *range(200000, 200400, 3)]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "row_id long, v string")
    want = sorted(df.select("v", (F.row_number().over(Window.orderBy("row_id")) + 6).alias("k")).collect())
    for most in (1 << 17, 2):
        monkeypatch.setattr("tillroll.operators.ordering.MAX_BLOCKS", most)
        for parts in (1, 7):
            rows = df.repartition(parts)
            assert sorted(number_by_id(rows, rows.select("row_id"), "k", start=7).select("v", "k").collect()) == want
    assert number_by_id(df.limit(0), df.limit(0), "k").count() == 0


def test_numbering_widely_spread_ids_takes_few_jobs(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.ordering.MAX_BLOCKS", 2)
    df = spark.createDataFrame([(i,) for i in (-5, 0, 2**40, None)], "row_id long")
    context = spark.sparkContext
    context.setJobGroup("spread ids", "numbering")
    try:
        numbered = number_by_id(df, df, "k")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("spread ids")) < 40
    assert {r.row_id: r.k for r in numbered.collect()} == {None: 1, -5: 2, 0: 3, 2**40: 4}


def test_more_rows_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.ordering.TASK_ROWS", 10)
    df = spark.range(400).select((F.col("id") * 65536).alias("row_id"))
    numbered = number_by_id(df, df, "k")
    assert numbered.rdd.getNumPartitions() == 40
    assert sorted(numbered.collect()) == [(i * 65536, i + 1) for i in range(400)]


@settings(max_examples=12, deadline=None)
@given(
    data=st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.decimals(-2000, 2000, places=2)), max_size=60),
    tiles=st.integers(1, 7),
    sorted_keys=st.sampled_from([1, 5, 10_000]),
)
def test_tiles_by_value_match_window_ntile(spark, data, tiles, sorted_keys):
    rows = [(str(i * 7919 % 1009), g, v) for i, (g, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "id string, g int, v decimal(12,2)").repartition(3)
    orders = {"up": ("g", True), "down": ("g", False), "least": ("v", True), "most": ("v", False)}
    got = tiles_by_value(df, orders, "id", tiles, sorted_keys)
    by = lambda c, up: Window.orderBy(F.col(c).asc() if up else F.col(c).desc(), "id")
    want = df.withColumns({name: F.ntile(tiles).over(by(*order)) for name, order in orders.items()})
    key = lambda r: r.id
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_tiles_move_no_rows(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("name"), (F.col("id") % 2).alias("v"))
    tiled = tiles_by_value(df, {"t": ("v", True)}, "name", 5, sorted_keys=10)
    assert "Exchange" not in tiled._jdf.queryExecution().executedPlan().toString()
    assert [r["count"] for r in tiled.groupBy("t").count().orderBy("t").collect()] == [600] * 5

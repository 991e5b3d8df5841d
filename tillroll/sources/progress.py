"""Which rows of a feed are in the warehouse, as intervals of their ids.

Batch loads and streams of a feed may take turns, may see rows again, and may
meet late rows with smaller ids than those loaded. So the record is the set of all
loaded ids, not the highest one. Ids are mostly consecutive; whole runs of them take one
row. An interval stays within a fixed block of ids, by which intervals and rows are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BITS = 16
INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("block", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
    ]
)


def _block(row_id: str | Column) -> Column:
    return F.shiftright(row_id, BLOCK_BITS)


def joined_intervals(intervals: DataFrame) -> DataFrame:
    """The same ids with adjoining intervals of a block as one; intervals must not overlap."""
    earlier = Window.partitionBy("feed", "block").orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    ids_before = F.coalesce(F.sum(F.col("last_id") - F.col("first_id") + 1).over(earlier), F.lit(0))
    # Without a gap between them, intervals start as far apart as they hold ids.
    runs = intervals.withColumn("run", F.col("first_id") - ids_before)
    return runs.groupBy("feed", "block", "run").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")).drop("run")


def id_intervals(rows: DataFrame, feed: str) -> DataFrame:
    """The intervals that the ``row_id`` of the rows fill. Repeated and NULL ids add nothing.

    Each 64 neighbouring ids are held as the bits of one number, so few rows are shuffled and sorted.
    """
    ids = rows.where("row_id is not null").select(F.col("row_id").cast("long").alias("id"))
    words = ids.groupBy(F.shiftright("id", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits"))
    # A bit begins an interval if the one below it is not set, and ends one if the one above is not.
    places = lambda edges: F.expr(f"filter(sequence(0, 63), i -> shiftrightunsigned({edges}, i) & 1 = 1)")
    begins, ends = places("bits & ~shiftleft(bits, 1)"), places("bits & ~shiftrightunsigned(bits, 1)")
    full = F.col("bits") == -1
    runs = words.select(
        "word",
        F.inline(
            F.arrays_zip(
                F.when(full, F.array(F.lit(0))).otherwise(begins).alias("begin"),
                F.when(full, F.array(F.lit(63))).otherwise(ends).alias("end"),
            )
        ).alias("begin", "end"),
    )
    first, last = (F.col("word") * 64 + F.col(edge) for edge in ("begin", "end"))
    return joined_intervals(runs.select(F.lit(feed).alias("feed"), _block(first).alias("block"), first.alias("first_id"), last.alias("last_id")))


def rows_outside(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """The rows whose ``row_id`` lies in none of a feed's intervals."""
    held = intervals.groupBy("block").agg(F.collect_list(F.struct("first_id", "last_id")).alias("_loaded"))
    held = held.withColumnRenamed("block", "_block")
    found = rows.join(held, _block(rows["row_id"].cast("long")) == held["_block"], "left")
    is_loaded = F.exists("_loaded", lambda x: F.col("row_id").between(x["first_id"], x["last_id"]))
    return found.where(~F.coalesce(is_loaded, F.lit(False))).select(*rows.columns)

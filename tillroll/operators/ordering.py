"""Global order operations that scale: dense numbering, running totals, tiles.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
partition. These helpers keep the work distributed:

1. range-partition the rows on the full (unique) order key and sort each
   partition, so partition ``p`` holds a contiguous slice of the order;
2. compute each row's position (or running total) inside its partition,
   a narrow step with no further shuffle;
3. materialise that result (checkpoint when the session names a checkpoint
   folder, else a persisted copy), so both following jobs see the same
   partition boundaries even if the range sample would differ on a rerun;
4. aggregate one row per partition, prefix-sum that small table (at most
   ``spark.sql.shuffle.partitions`` rows) on the driver and broadcast it
   back as offsets.

Only the per-partition offsets table travels through the driver and is
broadcast; its size is bounded by the partition count, not by the data.

Rows with a numeric id need none of this: ``number_by_id`` counts ids in fixed
blocks and numbers each block by itself, so nothing data-sized is stored.
Tiles need only their boundaries: ``tiles_by_value`` finds these from counts
and then compares every row with them, so no row is sorted or moved.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "_tr_part"
_POS = "_tr_pos"
_LOCAL = "_tr_local"
_BLOCK = "_tr_block"
#: Ids from 2**16 * k to the next multiple are one block; wider ones where there would be too many.
BLOCK_BITS = 16
MAX_BLOCKS = 1 << 17
#: Rows that a task sorts to number them; more rows get more tasks.
TASK_ROWS = 500_000
#: A tile boundary among at most this many rows is found by sorting their keys on the driver.
SORTED_KEYS = 10_000
#: Characters by which each count narrows the search for larger ones.
PREFIX_STEP = 3


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, or persist when no folder is set.

    The checkpoint folder is read from the session (``spark.checkpoint.dir``);
    on a cluster it must be a shared file system.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def _ordered_slices(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Without a number of ``partitions``, adaptive execution makes as few as the rows ask for."""
    by_range = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return by_range.sortWithinPartitions(*order)


def _offsets(staged: DataFrame, measure: str) -> DataFrame:
    """One row per partition with the exclusive prefix of ``measure``.

    The table has at most one row per partition, so it is computed once,
    brought to the driver and broadcast back as a literal table: later uses
    of the numbered rows do not re-scan them to rebuild it.
    """
    per_part = staged.groupBy(_PART).agg(F.sum(measure).alias("_tr_total"), F.min(_POS).alias("_tr_first")).collect()
    per_part.sort(key=lambda r: r[_PART])
    totals = [int(r["_tr_total"] or 0) for r in per_part]
    columns = {
        _PART: pa.array([r[_PART] for r in per_part], pa.int32()),
        "_tr_first": pa.array([r["_tr_first"] for r in per_part], pa.int64()),
        "_tr_offset": pa.array([0, *accumulate(totals)][: len(totals)], pa.int64()),
    }
    return staged.sparkSession.createDataFrame(pa.table(columns))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (include a unique tie-breaker); the
    numbering is then deterministic whatever the input partitioning.
    """
    staged = (
        _ordered_slices(df, order, partitions)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_LOCAL, F.lit(1).cast("long"))
    )
    staged = materialize(staged)
    offsets = _offsets(staged, _LOCAL)
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(
            name,
            (F.col("_tr_offset") + F.col(_POS) - F.col("_tr_first") + F.lit(start)).cast("long"),
        )
        .drop(_PART, _POS, _LOCAL, "_tr_first", "_tr_offset")
    )


def number_by_id(df: DataFrame, ids: DataFrame, name: str, id_column: str = "row_id", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order of the numeric ``id_column``.

    ``ids`` holds the ids of ``df``, from a plan that reads little else. One pass
    over it counts the ids of each block; the rows are then numbered within
    their block, which one shuffle brings together. The numbers
    depend on the ids only, so a recomputed task gives the same ones.
    A block never holds more different ids than its width. The counts that
    are broadcast have at most ``MAX_BLOCKS`` rows, or three where that is less.
    The number of tasks follows the number of rows, so each needs the same memory for any input.
    """
    lowest = F.lit(-(1 << 63))
    block = lambda bits: F.coalesce(F.shiftright(F.col(id_column).cast("long"), bits), lowest)
    counts = materialize(ids.groupBy(block(BLOCK_BITS).alias(_BLOCK)).agg(F.count(F.lit(1)).alias("n")))
    whole = lambda wider: F.when(F.col(_BLOCK) == lowest, lowest).otherwise(F.shiftright(_BLOCK, wider))
    few = lambda wider: counts.select(whole(wider)).distinct().count() <= MAX_BLOCKS
    # Wider blocks are never more. In the end only those of negative ids, of other ids and of no id are left.
    wider = 0 if few(0) else bisect_left(range(63 - BLOCK_BITS), True, lo=1, key=few)
    blocks = sorted(counts.groupBy(whole(wider).alias(_BLOCK)).agg(F.sum("n").alias("n")).collect())
    *firsts, end = accumulate((n for _, n in blocks), initial=start)
    columns = {_BLOCK: pa.array([block for block, _ in blocks], pa.int64()), "_tr_first": pa.array(firsts, pa.int64())}
    offsets = df.sparkSession.createDataFrame(pa.table(columns))
    place = F.row_number().over(Window.partitionBy(_BLOCK).orderBy(id_column))
    blocked = df.withColumn(_BLOCK, block(BLOCK_BITS + wider))
    tasks = -(-(end - start) // TASK_ROWS)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        blocked = blocked.repartition(tasks, _BLOCK)
    placed = blocked.withColumn(_POS, place)
    numbered = placed.join(F.broadcast(offsets), _BLOCK)
    return numbered.withColumn(name, F.col("_tr_first") + F.col(_POS) - 1).drop(_BLOCK, _POS, "_tr_first")


def _cumulative_sum_batches(value_col: str, out_col: str):
    """Arrow map: running sum of an int64 column across one partition's batches."""

    def run(batches):
        import numpy as np
        import pyarrow.compute as pc

        carried = 0
        for batch in batches:
            values = batch.column(value_col)
            filled = pc.fill_null(values, 0).to_numpy(zero_copy_only=False).astype(np.int64)
            running = np.cumsum(filled) + carried
            if len(running):
                carried = int(running[-1])
            yield batch.append_column(out_col, pa.array(running, type=pa.int64()))

    return run


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = inclusive running sum of the int64 column ``value``.

    ``order`` must be a total order. Peers (RANGE-frame semantics) are
    handled by the caller, by aggregating to one row per order value first.
    """
    ordered = _ordered_slices(df, order, partitions).withColumn(_PART, F.spark_partition_id())
    ordered = ordered.withColumn(_POS, F.monotonically_increasing_id())
    out_schema = T.StructType(ordered.schema.fields + [T.StructField(_LOCAL, T.LongType())])
    staged = materialize(ordered.mapInArrow(_cumulative_sum_batches(value, _LOCAL), out_schema))
    offsets = _offsets(staged.withColumn("_tr_v", F.coalesce(F.col(value), F.lit(0))), "_tr_v")
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_tr_offset") + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _POS, _LOCAL, "_tr_first", "_tr_offset")
    )


def tile_of_rank(rank: str | Column, count: str | Column, tiles: int) -> Column:
    """NTILE from a 1-based rank and the row count.

    With q, r = count div tiles, count mod tiles, the first r tiles hold
    q + 1 rows and the others q; tile 1 takes the first rows.
    """
    i = (F.col(rank) if isinstance(rank, str) else rank) - 1
    n = F.col(count) if isinstance(count, str) else count
    q = F.call_function("div", n, F.lit(tiles))
    r = n % tiles
    big = r * (q + 1)
    return (
        F.when(i < big, F.call_function("div", i, q + 1) + 1)
        .otherwise(r + F.call_function("div", i - big, q) + 1)
        .cast("int")
    )


def ntile(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Distributed ``NTILE(tiles) OVER (ORDER BY order)``; order must be total."""
    ranked = number_rows(df, order, "_tr_rank", partitions=partitions)
    total = ranked.agg(F.count(F.lit(1))).scalar()
    return ranked.withColumn(name, tile_of_rank("_tr_rank", total, tiles)).drop("_tr_rank")


def _value_key(value: str, ascending: bool, low, high, tie: str) -> Column:
    """Text that sorts like ``value`` in the given direction, then like ``tie``.

    Nulls come first ascending and last descending, as in Spark's ORDER BY.
    """
    if low is None:
        return F.col(tie)
    above = F.col(value) - F.lit(low) if ascending else F.lit(high) - F.col(value)
    digits = F.lpad(above.cast("string"), len(format(high - low, "f" if isinstance(low, Decimal) else "d")), "0")
    return F.concat(F.coalesce(digits, F.lit(" " if ascending else "~")), tie)


def _boundary_keys(df: DataFrame, keys: dict[str, Column], ranks: list[int], rows: int, sorted_keys: int) -> dict[str, list[str]]:
    """For each of ``keys``, the keys at the 0-based ``ranks`` of its order.

    A boundary is searched in the group of rows whose keys share a prefix.
    Counting longer prefixes within all large groups, in one aggregate, tells
    the smaller group and the rank in it, until its keys can be sorted.
    """
    found: dict[str, list[str]] = {name: [] for name in keys}
    # (name, prefix) -> (rows of the group, ranks wanted within it)
    large = {(name, ""): (rows, ranks) for name in keys if ranks}
    small = {}

    def members(groups: dict) -> DataFrame:
        entries = []
        for name in {n for n, _ in groups}:
            inside = [F.when(F.startswith(keys[name], F.lit(p)), F.lit(p)) for n, p in groups if n == name]
            entries.append(F.struct(F.lit(name).alias("name"), F.coalesce(*inside).alias("prefix"), keys[name].alias("key")))
        return df.select(F.inline(F.array(*entries))).where("prefix is not null")

    while large:
        small |= {group: held for group, held in large.items() if held[0] <= sorted_keys}
        large = {group: held for group, held in large.items() if group not in small}
        if not large:
            break
        longer = F.substring("key", F.lit(1), F.length("prefix") + PREFIX_STEP).alias("longer")
        counts: dict[tuple[str, str], list[tuple[str, int]]] = {}
        for r in members(large).groupBy("name", "prefix", longer).count().collect():
            counts.setdefault((r["name"], r["prefix"]), []).append((r["longer"], r["count"]))
        narrower = {}
        for (name, prefix), (_, wanted) in large.items():
            before = 0
            for part, count in sorted(counts[name, prefix]):
                inside = [rank - before for rank in wanted if before <= rank < before + count]
                if len(part) < len(prefix) + PREFIX_STEP:
                    found[name] += [part] * len(inside)  # whole keys, all equal
                elif inside:
                    narrower[name, part] = (count, inside)
                before += count
        large = narrower

    held: dict[tuple[str, str], list[str]] = {group: [] for group in small}
    for r in members(small).collect() if small else []:
        held[r["name"], r["prefix"]].append(r["key"])
    for group, (_, wanted) in small.items():
        in_order = sorted(held[group])
        found[group[0]] += [in_order[rank] for rank in wanted]
    return found


def tiles_by_value(
    df: DataFrame, orders: dict[str, tuple[str, bool]], tie: str, tiles: int, sorted_keys: int = SORTED_KEYS
) -> DataFrame:
    """Add ``NTILE(tiles) OVER (ORDER BY value, tie)`` for each of ``orders``.

    ``orders`` maps each new column to its value column, of a whole or decimal
    number type, and whether that is ascending. ``tie`` is a text column,
    unique and not null, that orders equal values. ``df`` is read a few times,
    so it should be stored or cheap; no pass sorts or shuffles its rows. The
    driver holds at most ``sorted_keys`` keys for each boundary.
    """
    values = sorted({value for value, _ in orders.values()})
    ends = [end(value).alias(f"{name}_{i}") for i, value in enumerate(values) for name, end in (("low", F.min), ("high", F.max))]
    span = df.agg(F.count(F.lit(1)).alias("n"), *ends).first()
    keys = {}
    for name, (value, ascending) in orders.items():
        i = values.index(value)
        keys[name] = _value_key(value, ascending, span[f"low_{i}"], span[f"high_{i}"], tie)
    each, more = divmod(span["n"], tiles)
    starts = [k * each + min(k, more) for k in range(1, tiles)]
    found = _boundary_keys(df, keys, [s for s in starts if s < span["n"]], span["n"], sorted_keys)
    tile = lambda name: sum(((keys[name] >= F.lit(first)).cast("int") for first in found[name]), F.lit(1))
    return df.withColumns({name: tile(name) for name in orders})

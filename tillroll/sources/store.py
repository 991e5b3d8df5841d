"""Parquet storage of the warehouse with all-or-nothing loads.

Layout under a root folder::

    <root>/<table>/load_id=<id>/part-*.parquet   rows written by one load
    <root>/_loads/part-*.json                    one commit record per load

A load writes every table under a fresh ``load_id`` and writes its commit
record last. Readers only see committed loads: those from the latest
``overwrite`` load onward. A load that stops halfway leaves no commit record
and is invisible, so a rerun sees either the previous state or one
complete new warehouse, never a partial or doubled one. A load can replace a
span of days: its commit hides the earlier loads' sales of those days. Selecting loads is
a filter on the partition column, so Spark prunes the other folders.

Many small loads read slowly. ``compact`` writes their rows again as one load,
whose commit takes their place. Commits carry row counts and the largest keys, so a
later load needs no look at the stored sales to go on.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import SURROGATE_KEYS, TABLE_ORDER, WAREHOUSE_SCHEMAS, Warehouse
from tillroll.sources.progress import INTERVAL_SCHEMA, joined_intervals

LOAD_COLUMN = "load_id"
COMMITS = "_loads"
#: Ids of the source rows in the warehouse, written and committed with each load.
LOADED_IDS = "loaded_ids"
#: Rows of a data file after ``compact``.
FILE_ROWS = 4_000_000

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows", T.MapType(T.StringType(), T.LongType())),
        T.StructField("largest_keys", T.MapType(T.StringType(), T.LongType())),
        T.StructField("replaced_from", T.IntegerType()),
        T.StructField("replaced_to", T.IntegerType()),
        T.StructField("merged", T.ArrayType(T.StringType())),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def new_load_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"L{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Commit:
    load_id: str
    mode: str
    rows: dict[str, int]
    largest_keys: dict[str, int]
    replaced_from: int | None
    replaced_to: int | None
    merged: list[str] | None


class WarehouseStore:
    """Committed loads of a set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, tables: list[str] | None = None):
        self.spark = spark
        self.root = root
        self.tables = list(tables or TABLE_ORDER)

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def commits(self) -> list[Commit]:
        """Commit records in load order (one row per load, so small)."""
        try:
            df = self.spark.read.schema(COMMIT_SCHEMA).json(self._path(COMMITS))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((Commit(*r) for r in df.drop("committed_at").collect()), key=lambda c: c.load_id)

    def active_commits(self) -> list[Commit]:
        """Commits whose rows readers see."""
        loads = self.commits()
        start = max((i for i, c in enumerate(loads) if c.mode == "overwrite"), default=0)
        merged = {load for c in loads for load in c.merged or []}
        return [c for c in loads[start:] if c.load_id not in merged]

    def active_loads(self) -> list[str]:
        return [c.load_id for c in self.active_commits()]

    def is_empty(self) -> bool:
        return not self.active_commits()

    def largest_key(self, table: str) -> int:
        """No stored surrogate key of ``table`` is larger; 0 without rows."""
        return max((c.largest_keys.get(table) or 0 for c in self.active_commits()), default=0)

    def row_count(self, table: str, commits: list[Commit] | None = None) -> int:
        """Stored rows, from the commits unless a replaced span of days hides some."""
        commits = self.active_commits() if commits is None else commits
        if table == "fact_sales" and any(c.replaced_from is not None for c in commits):
            return self.read_table(table, commits).count()
        return sum(c.rows.get(table, 0) for c in commits)

    def _stored(self, name: str, commits: list[Commit]) -> tuple[DataFrame, T.StructType | None]:
        """The rows that readers see, with all columns, and the table's declared ones."""
        schema = INTERVAL_SCHEMA if name == LOADED_IDS else WAREHOUSE_SCHEMAS.get(name)
        holders = [c.load_id for c in commits if c.rows.get(name)]
        if not holders:
            if schema is None:
                raise ValueError(f"table {name} has no committed rows and no known schema")
            return self.spark.createDataFrame([], schema), schema
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())]))
        # A committed table whose folder is gone raises here: its rows are lost, not absent.
        df = reader.parquet(self._path(name))
        df = df.filter(F.col(LOAD_COLUMN).isin(holders))
        if name == "fact_sales":
            for c in commits:
                if c.replaced_from is not None:
                    replaced = F.col("date_key").between(c.replaced_from, c.replaced_to)
                    df = df.filter((F.col(LOAD_COLUMN) >= c.load_id) | F.col("date_key").isNull() | ~replaced)
        return df, schema

    def read_table(self, name: str, commits: list[Commit] | None = None) -> DataFrame:
        df, schema = self._stored(name, self.active_commits() if commits is None else commits)
        return df.select(*(schema.names if schema is not None else [c for c in df.columns if c != LOAD_COLUMN]))

    def file_count(self, name: str) -> int:
        """Data files that a reader of the whole table opens."""
        commits = self.active_commits()
        if not any(c.rows.get(name) for c in commits):
            return 0
        return self._stored(name, commits)[0].select("_metadata.file_path").distinct().count()

    def loaded_ids(self, feed: str) -> DataFrame:
        """Intervals of the source row ids of ``feed`` that any load has committed."""
        return self.read_table(LOADED_IDS).filter(F.col("feed") == feed)

    def read(self) -> Warehouse:
        commits = self.active_commits()
        return Warehouse(**{name: self.read_table(name, commits) for name in TABLE_ORDER})

    def compact(self, file_rows: int = FILE_ROWS) -> None:
        """Write the rows of all active loads again as one load, in as few files as their number asks for.

        No row changes. Loads committed meanwhile stay beside the merged one. A
        stop leaves the old loads in use. Their files stay in the folder, unread, until
        an operator removes them. With a single load there is nothing to do.
        """
        commits = self.active_commits()
        if len(commits) < 2:
            return
        frames = {}
        for name in dict.fromkeys(name for c in commits for name, rows in c.rows.items() if rows):
            df = self.read_table(name, commits)
            files = -(-sum(c.rows.get(name, 0) for c in commits) // file_rows)
            if name == LOADED_IDS:
                frames[name] = joined_intervals(df).repartition(files)
            elif name == "fact_sales":
                frames[name] = df.repartitionByRange(files, "date_key", "sale_id")
            else:
                frames[name] = df.repartition(files)
        self.write_load(frames, merged=[c.load_id for c in commits])

    def write_load(
        self,
        frames: dict[str, DataFrame],
        mode: str = "append",
        replaced_days: tuple[int, int] | None = None,
        merged: list[str] | None = None,
    ) -> DataFrame:
        """Write one load, tables in the given order, then commit it.

        With ``replaced_days``, a first and last date key, the load takes the
        place of all sales that earlier loads hold for those days. With ``merged``,
        it takes the place of those loads.
        Returns one row per table with rows written and seconds taken.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"unknown mode {mode!r}")
        load_id = new_load_id()
        report, largest = [], {}
        for name, df in frames.items():
            seen = Observation(f"rows_{name}_{load_id}")
            key = SURROGATE_KEYS.get(name)
            last = F.max(F.col(key) if key in df.columns else F.lit(None).cast("long"))
            out = df.observe(seen, F.count(F.lit(1)).alias("rows"), last.alias("last"))
            if name == "fact_sales" and "date_key" in df.columns:
                out = out.sortWithinPartitions("date_key")
            start = time.perf_counter()
            (
                out.withColumn(LOAD_COLUMN, F.lit(load_id))
                .write.mode("append")
                .partitionBy(LOAD_COLUMN)
                .parquet(self._path(name))
            )
            seconds = time.perf_counter() - start
            report.append((name, int(seen.get["rows"]), float(seconds)))
            largest[name] = seen.get["last"]
        rows = {name: count for name, count, _ in report}
        now = dt.datetime.now(dt.timezone.utc)
        record = self.spark.createDataFrame([(load_id, mode, now, rows, largest, *(replaced_days or (None, None)), merged)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._path(COMMITS))
        return self.spark.createDataFrame(report, REPORT_SCHEMA)

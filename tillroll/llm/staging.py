"""Intermediate tables in the session's shared checkpoint folder.

Iterative jobs and results that several later steps read are written as
Parquet and read back. That cuts the lineage, and a lost executor costs only
the tasks of the current step, because the written table is in storage that
every executor sees.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only where none is set."""
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
        context.setCheckpointDir(base)
        base = context.getCheckpointDir()
    return base


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = f"{scratch_folder(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few plain columns that may be sent whole to every task.
BROADCAST_ROWS = 1_000_000


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``rows`` rows.

    Otherwise Spark plans the join, as a rule with a shuffle of both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows``, so that a task holds what it derives from a few texts only."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


_model: dict[str, Any] = {}


def worker_model(key: str, build: Callable[[], Any]) -> Any:
    """The model named ``key``, built once in each worker process, which holds one model at a time."""
    if key not in _model:
        release_model()
        _model[key] = build()
    return _model[key]


def release_model() -> None:
    """Free what earlier steps left in this worker process: Spark uses processes again, and Arrow keeps freed memory."""
    _model.clear()
    pa.default_memory_pool().release_unused()

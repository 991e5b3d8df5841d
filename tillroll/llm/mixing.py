"""Mixing sources to target weights, with whole and fractional repetitions.

Every source asks for its weighted share of a word budget. A source that would
have to repeat its texts more often than allowed is clamped, and what it can't
use is shared again among the others in proportion to their weights, until no
source is above its cap (capped water-filling).

A target of 1.4 times a source's size takes every document once and a seeded
choice of documents a second time. The choice spreads the error: going from
long documents to short ones, a document is taken if that brings the words
taken so far closest to their share. The last error is at most about half the
shortest document, also where a few documents hold most of a source's words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import sent_if_small, staged

#: Documents that one task spreads the error over; large sources take several tasks.
BLOCK_ROWS = 1_000


def word_count(text: str | Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Target of each source: its weighted share of ``total``, clamped at
    ``max_epochs`` times its size, with the excess shared again by weight."""
    caps = [float(max_epochs * s) for s in sizes]
    targets = [0.0] * len(caps)
    free, left = set(range(len(caps))), float(total)
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * share >= caps[i]}
        if not full:
            for i in free:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = caps[i]
            left -= caps[i]
        free -= full
    return targets


def _choose(table: pa.Table) -> pa.Table:
    """Whole repetitions of each document, plus one for those the fraction takes."""
    size = table.column("size").to_numpy()
    epochs = table.column("epochs").to_numpy()
    whole = np.floor(epochs)
    band = np.floor(np.log2(np.maximum(size, 1)))
    order = np.lexsort((table.column("doc_id").to_numpy(), table.column("draw").to_numpy(), -band))
    copies = whole.astype(np.int64)
    error = 0.0
    for i in order:
        error += (epochs[i] - whole[i]) * size[i]
        if size[i] and error >= size[i] / 2 and epochs[i] > whole[i]:
            copies[i] += 1
            error -= size[i]
    return table.select(["doc_id", "source", "size", "source_size", "target"]).append_column("copies", pa.array(copies))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1.0,),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code point order, null last, take ``weights`` in turn. The
    budget is ``total_share`` times the words of all documents. Returns one
    row per row of ``documents`` with doc_id: source, size (words),
    source_size, target (words) and copies. A null text has no words; such
    documents get the whole repetitions only. Repeated rows count each. The
    choice depends on seed, doc_id and size alone, so reruns agree. Rows
    without a doc_id are left out, and an empty table gives an empty result.
    The driver holds one row per source.
    """
    sized = documents.where("doc_id is not null").select("doc_id", "source", word_count("text").alias("size"))
    sized = staged(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["source_size"] for r in sources]
    asked = [weights[i % len(weights)] for i in range(len(sources))]
    targets = water_fill(sizes, asked, total_share * sum(sizes), max_epochs)
    plan = [
        (r["source"], r["source_size"], t, t / r["source_size"] if r["source_size"] else 0.0, -(-r["rows"] // block_rows))
        for r, t in zip(sources, targets, strict=True)
    ]
    spark = documents.sparkSession
    plan = spark.createDataFrame(plan, "name string, source_size long, target double, epochs double, blocks long")
    drawn = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), "doc_id"),
            "block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")),
        }
    )
    schema = "doc_id long, source string, size long, source_size long, target double, copies long"
    columns = ["doc_id", "source", "size", "source_size", "target", "epochs", "draw", "block"]
    return drawn.select(*columns).groupBy("source", "block").applyInArrow(_choose, schema)


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` with each row as often as ``mix`` takes it."""
    copies = mix.groupBy("doc_id").agg(F.max("copies").cast("int").alias("mix_copies")).where("mix_copies > 0")
    rows = documents.join(sent_if_small(staged(copies, "copies")), "doc_id").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    return rows.select(*documents.columns)

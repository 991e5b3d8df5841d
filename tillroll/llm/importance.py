"""Documents drawn so that they look like a target text collection.

Features are words and pairs of neighbouring words, hashed to a fixed number of
buckets. A bucket's gain is how much more frequent it is in the target than in
all documents, and a document's weight is the mean gain of its features. Each
document gets noise that depends on its doc_id only (Gumbel noise), so taking
the highest sums of weight and noise draws documents in proportion to their importance,
without replacement.

Weights are exact integers from bit-sliced sums: a document's bucket
counts are cut into planes, one bit of every count each, and so are the gains,
apart for each sign. The bits that a count plane and a gain plane share are counted and
weigh a power of two.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged
from tillroll.llm.words import plain_words
from tillroll.operators.ordering import number_rows

BUCKETS = 10_000


def bucket_counts(words: list[bytes], buckets: int) -> np.ndarray:
    """How many single words and pairs of neighbours fall in each bucket."""
    single = list(map(crc32, words))
    # The checksum of a pair goes on from that of its first word.
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    features = np.fromiter(chain(single, pairs), np.int64, max(0, 2 * len(words) - 1))
    return np.bincount(features % buckets, minlength=buckets)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """One row for each bit of the non-negative ``values``, lowest first, 64 values in a number."""
    bits = np.arange(int(values.max(initial=0)).bit_length())
    packed = np.packbits((values >> bits[:, None]) & 1, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class GainPlanes:
    """The gains of all buckets as bit planes, for sums over bucket counts."""

    def __init__(self, gains: np.ndarray):
        up, down = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
        self.planes = np.concatenate([up, down])
        self.powers = np.concatenate([1 << np.arange(len(up)), -(1 << np.arange(len(down)))]).astype(np.int64)

    def total(self, counts: np.ndarray) -> int:
        """The sum of count times gain over all buckets."""
        shared = (np.bitwise_count(plane & self.planes).sum(axis=1, dtype=np.int64) for plane in bit_planes(counts))
        return sum(int(bits @ self.powers) << k for k, bits in enumerate(shared))


def _count_buckets(buckets: int):
    """Arrow map: feature counts of all texts of a partition, one row for each bucket that occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += bucket_counts(plain_words(text.as_py()), buckets)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": held, "n": counts[held]})

    return run


def _all_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """Feature counts over all texts; the result has one number for each bucket, whatever their size."""
    rows = texts.select("text").mapInArrow(_count_buckets(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in all documents, rounded down."""
    s, t, buckets = float(own.sum()), float(target.sum()), len(own)
    ratios = ((n + 1.0) * (s + buckets) / ((m + 1.0) * (t + buckets)) for m, n in zip(own.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return math.floor(-1000 * math.log(-math.log((int.from_bytes(digest[:4]) + 0.5) / 2**32)))


def _weigh(gains, seed: int):
    """Arrow map: word and feature counts, weight and score of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = GainPlanes(gains)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = plain_words(text.as_py())
                features = max(0, 2 * len(words) - 1)
                weight = planes.total(bucket_counts(words, len(gains))) // features if features else 0
                rows.append((doc_id, len(words), features, weight, weight + _noise(seed, doc_id)))
            names = ["doc_id", "n_words", "n_features", "weight", "score"]
            yield pa.record_batch([pa.array([row[k] for row in rows], pa.int64()) for k in range(5)], names=names)

    return run


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = BUCKETS, least_words: int = 20) -> DataFrame:
    """Weigh all documents by likeness to the texts of ``target``, and draw ``percent`` of them.

    Returns for each row doc_id, n_words, n_features, weight, score and rank: 1, 2, ...
    for the documents drawn, highest score first and ties by smaller doc_id; null
    for the others. Only documents of ``least_words`` words or more can be drawn,
    and their number is what ``percent`` refers to. A null or blank text has no
    features and weight 0. Repeated rows count and rank each; a null doc_id draws
    its noise as an empty one and comes before others of its score. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    wanted = _all_counts(target.select(F.col("text").cast("binary").alias("text")), buckets)
    gains = bucket_gains(_all_counts(texts, buckets), wanted)
    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    weighed = staged(texts.mapInArrow(_weigh(gains, seed), schema), "weights")
    able = weighed.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    ranked = number_rows(able, [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))

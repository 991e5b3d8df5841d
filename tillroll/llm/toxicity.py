"""Toxicity scores from a linear classifier over character n-grams.

A text is described by which character n-grams it holds. Each n-gram is scaled
by its naive Bayes log-count ratio, how much more often toxic training texts
hold it than clean ones, and a logistic regression weighs the scaled features.

The classifier is fitted on a bounded sample of the labelled texts
(``TRAINING_TEXTS``); counting and scoring run in Arrow tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import LOWER

#: Labelled texts that the classifier learns from, drawn by a hash of doc_id.
TRAINING_TEXTS = 20_000
GRAM_SIZES = (4, 5)
_BUCKET_BITS = 20
#: The regression weighs every n-gram that this many training texts hold and
#: whose log-count ratio is this many standard errors from zero.
MIN_TEXTS = 4
MIN_ERRORS = 4.0
_STEPS = 400
_PENALTY = 1e-4


def gram_buckets(text: bytes | None) -> np.ndarray:
    """Hash bucket of every character n-gram of the lower-cased text."""
    data = b" " + b" ".join((text or b"").translate(LOWER).split()) + b" "
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    found = []
    for size in GRAM_SIZES:
        count = max(0, len(values) - size + 1)
        packed = np.full(count, size, np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(8)) | values[k : k + count]
        found.append((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BUCKET_BITS))
    return np.concatenate(found).astype(np.int64)


def _class_counts(batches):
    """Per bucket, in how many toxic and clean texts of the batch it occurs."""
    for batch in batches:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.int64)
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[int(toxic), np.unique(gram_buckets(text.as_py()))] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"bucket": pa.array(used), "clean": pa.array(counts[0, used]), "toxic": pa.array(counts[1, used])})


def _present(feature: np.ndarray, text: bytes | None) -> np.ndarray:
    """Numbers of the features that a text holds; -1 in ``feature`` marks other buckets."""
    found = feature[gram_buckets(text)]
    return np.unique(found[found >= 0])


def _feature_rows(shared):
    def run(batches):
        for batch in batches:
            found = [_present(shared.value, t.as_py()) for t in batch.column("text")]
            yield pa.record_batch({"toxic": batch.column("toxic"), "features": pa.array(found, pa.list_(pa.int32()))})

    return run


def fit_weights(labels: np.ndarray, features: list[np.ndarray], ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on presence times ratio; returns the weight of each presence, and the bias."""
    owner = np.repeat(np.arange(len(labels)), [len(f) for f in features])
    held = np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64)
    share = min(max(labels.mean(), 0.5 / len(labels)), 1 - 0.5 / len(labels))
    weights, bias = np.zeros(len(ratios)), math.log(share / (1 - share))
    squares, bias_square = np.full(len(ratios), 1e-8), 1e-8
    for _ in range(_STEPS):
        score = bias + np.bincount(owner, (weights * ratios)[held], len(labels))
        error = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - labels) / len(labels)
        slope = np.bincount(held, error[owner], len(ratios)) * ratios + _PENALTY * weights
        squares += slope**2
        bias_square += error.sum() ** 2
        weights -= 0.2 * slope / np.sqrt(squares)
        bias -= 0.2 * error.sum() / math.sqrt(bias_square)
    return weights * ratios, float(bias)


def _score_rows(shared):
    def run(batches):
        feature, weights, bias = shared.value
        for batch in batches:
            scores = np.array([bias + weights[_present(feature, t.as_py())].sum() for t in batch.column("text")])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(scores, -40, 40)))})

    return run


def toxicity_scores(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """doc_id and score, from 0 to 1, for every row of ``documents``.

    ``labels`` holds doc_id and toxic (0 or 1) for training. Rows with a null
    in either, or without a document, teach nothing; repeated ones count once.
    A null or blank text gets the score of a text without any feature. Without
    labels of both classes all texts get the training share of toxic ones, or
    0.5 when there are none. An empty table gives an empty result.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    training = texts.join(F.broadcast(known), "doc_id").select("text", "toxic")

    counts = training.mapInArrow(_class_counts, "bucket long, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    useful = counts.where(F.col("clean") + F.col("toxic") >= MIN_TEXTS).withColumns({"ratio": ratio, "error": error})
    # At most one row for each hash bucket.
    best = useful.where(F.abs("ratio") >= MIN_ERRORS * F.col("error")).orderBy("bucket").select("bucket", "ratio").toArrow()

    feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
    feature[best.column("bucket").to_numpy()] = np.arange(best.num_rows)
    ratios = best.column("ratio").to_numpy()
    if clean and toxic:
        rows = training.mapInArrow(_feature_rows(context.broadcast(feature)), "toxic int, features array<int>").toArrow()
        held = [f.values.to_numpy() for f in rows.column("features")]
        weights, bias = fit_weights(rows.column("toxic").to_numpy().astype(float), held, ratios)
    else:
        weights, bias = np.zeros(len(ratios)), math.log((toxic + 0.5) / (clean + 0.5))
    return texts.mapInArrow(_score_rows(context.broadcast((feature, weights, bias))), "doc_id long, score double")

"""Weights and ranks are compared with plain sums over all features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tillroll.llm.importance import GainPlanes, draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return words, [zlib.crc32(r.encode()) % buckets for r in runs]


def _expected(documents, target, percent, seed, buckets, least):
    own, wanted = (Counter(b for _, t in rows for b in _features(t, buckets)[1]) for rows in (documents, target))
    s, t = sum(own.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in documents:
        words, found = _features(text, buckets)
        weight = math.floor(sum(gain[b] for b in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in rows}


def _texts(count, words, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) + rng.choice(["", ",", "."]) for _ in range(rng.randrange(60))) for _ in range(count)]


def test_equals_plain_sums(spark):
    texts = _texts(150, ["the", "The", "of", "été", "東京", "x1", "law"], 1) + [None, "", " -- ", "law " * 5000]
    documents, target = list(enumerate(texts)), list(enumerate(_texts(9, ["law", "of", "court"], 2)))
    frames = [spark.createDataFrame(rows, "doc_id long, text string").repartition(3) for rows in (documents, target)]
    for percent, seed, buckets, least in ((25, 7, 10_000, 20), (60, 1, 97, 0)):
        found = draw_like_target(*frames, percent, seed, buckets, least).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == _expected(documents, target, percent, seed, buckets, least)


def test_bit_sliced_sum():
    rng = np.random.default_rng(5)
    for size in (1, 63, 64, 130):
        gains, counts = rng.integers(-9000, 9000, size), rng.integers(0, 10**6, size)
        assert GainPlanes(gains).total(counts) == int((gains * counts).sum())
    assert GainPlanes(np.zeros(5, np.int64)).total(np.ones(5, np.int64)) == 0


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b " * 20), (1, "a b " * 20), (None, "c d " * 20), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = draw_like_target(documents, documents.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert draw_like_target(documents.limit(0), documents).collect() == []

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm.toxicity import toxicity_scores


def _rows(count, seed):
    # Made up for the test: neutral syllables, with an invented insult in the toxic texts.
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choice(["ba", "lo", "ri", "ten"]) for _ in range(3)) for _ in range(rng.randrange(5, 80))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Glorpface", "snizzler"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_finds_held_out_toxic_texts(spark):
    rows = _rows(1500, 1)
    documents = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(1, None), (None, 1), (70000, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(documents, labels).collect()}
    assert len(scores) == 1502
    held = [(scores[i] >= 0.5, bool(t)) for i, _, t in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) / len(held) > 0.98
    assert scores[9000] == scores[9001] < 0.5


def test_without_two_classes(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None), (1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity_scores(documents, none).collect()] == [0.5] * 3
    clean = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    assert all(0 < r.score < 0.5 for r in toxicity_scores(documents, clean).collect())
    assert toxicity_scores(documents.limit(0), clean).count() == 0


def test_every_telling_word_counts(spark):
    """Made up for the test: each of 400 invented insults stands in few toxic texts."""
    rng = random.Random(2)
    insult = lambda k: "".join(random.Random(k).choices("jkqvwxyz", k=8))
    neutral = lambda: " ".join("".join(rng.choices(["ba", "lo", "ri", "ten"], k=3)) for _ in range(20))
    rows = [(i, f"{neutral()} {insult(i % 400)}" if i < 4000 else neutral(), int(i < 4000)) for i in range(8000)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 7], "doc_id long, toxic int")
    scores = toxicity_scores(documents, labels).where("doc_id % 7 = 0")
    wrong = scores.where((F.col("score") >= 0.5) != (F.col("doc_id") < 4000)).count()
    assert wrong <= 0.01 * scores.count()


def test_scores_follow_held_out_labels(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
    labels = read("labels").select("doc_id", "toxic")
    scores = toxicity_scores(read("documents"), labels.where("doc_id % 5 > 0"))
    held = scores.join(labels.where("doc_id % 5 = 0 and toxic in (0, 1)").distinct(), "doc_id")
    right = held.agg(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.97

"""The trie is compared with a plain implementation of the escape rules."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.language_model import MAX_CONTEXTS, ORDER, ContextTrie, _levels, _runs, _tables, score_documents


def _sequence(text):
    return "\n" + " ".join((text or "").lower().split()) + "\n"


def _plain_scores(training, texts):
    after = defaultdict(Counter)
    for text in training:
        data = _sequence(text).encode()
        for i in range(len(data)):
            for k in range(min(i, ORDER) + 1):
                after[data[i - k : i]][data[i]] += 1
    scores = []
    for text in texts:
        data, total = _sequence(text).encode(), 0.0
        for i in range(1, len(data)):
            excluded = set()
            for k in range(min(i, ORDER), -1, -1):
                seen = {s: n for s, n in after[data[i - k : i]].items() if s not in excluded}
                if not seen:
                    continue
                if data[i] in seen:
                    total += math.log10((seen[data[i]] - 0.5) / sum(seen.values()))
                    break
                total += math.log10(len(seen) / 2 / sum(seen.values()))
                excluded |= set(seen)
            else:
                total -= math.log10(256 - len(excluded))
        scores.append(total)
    return scores


def _texts(count, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["th", "er", "on", "a", "é", "ing"]) for _ in range(rng.randrange(1, 4)))
    return [" ".join(word() for _ in range(rng.randrange(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("max_contexts", [MAX_CONTEXTS, 150, 0])
def test_equals_plain_rules(spark, max_contexts):
    training = _texts(60, 1)
    texts = [*_texts(20, 2), None, "", "Zebra 東京 ", "THE\n\tthe"]
    rows = [(i, t, True) for i, t in enumerate(training)] + [(1000 + i, t, False) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, n boolean").repartition(3)
    found = {r.doc_id: r for r in score_documents(table, F.col("n"), max_contexts, frequent_words=5).collect()}
    assert len(found) == len(rows)
    expected = _plain_scores(training, texts)
    counts = Counter(w for t in training for w in t.lower().split())
    tokens, distinct = sum(counts.values()) + 60, len(counts) + 1
    log = lambda n: math.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
    for i, text in enumerate(texts):
        row, words = found[1000 + i], (text or "").lower().split()
        assert row.score == pytest.approx(expected[i], rel=1e-4)
        assert (row.n_tokens, row.train_tokens) == (len(words) + 1, tokens)
        assert row.n_known == sum(w in counts for w in words) + 1
        assert row.base_score == pytest.approx(sum(log(counts[w]) for w in words) + log(60))


def test_long_text_is_scored_in_pieces(spark, monkeypatch):
    keys, times = _runs([_sequence(t).encode() for t in _texts(50, 3)])
    runs = spark.createDataFrame([*zip(keys.tolist(), times.tolist(), strict=True)], "run long, n long")
    trie = ContextTrie(_levels(_tables(runs), 100_000)[0])
    streams = [_sequence(t).encode() for t in _texts(8, 4)]
    whole = trie.score(streams)
    monkeypatch.setattr("tillroll.llm.language_model._PIECE", 16)
    assert np.allclose(trie.score(streams), whole)


def test_rare_runs_count_when_all_contexts_fit(spark):
    training = ["abcdef", "abcdeg", "abcdeg", "zbcdef", "zbcdef"]
    rows = [(i, t) for i, t in enumerate([*training, "abcdeg", "abcdef"])]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.expr("doc_id < 5")).collect()
    for r in found:
        assert r.score == pytest.approx(_plain_scores(training, [rows[r.doc_id][1]])[0], rel=1e-4)


def test_held_out_texts_score_better_than_by_word_frequency(spark):
    """In these texts each word mostly has the same successor, which word frequencies can't tell."""
    rng = random.Random(5)
    words = [a + b for a in "abcdefghijkl" for b in "mnopqrst"]
    rng.shuffle(words)
    rows = []
    for i in range(600):
        at, text = rng.randrange(len(words)), []
        for _ in range(rng.randrange(1, 40)):
            at = (at + 1) % len(words) if rng.random() < 0.9 else rng.randrange(len(words))
            text.append(words[at])
        rows.append((i, " ".join(text)))
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.expr("doc_id % 5 > 0"))
    held = scored.where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_documents(table, F.lit(False)).collect()}
    assert (rows[1].n_known, rows[1].train_tokens, rows[1].n_tokens) == (0, 0, 3)
    assert rows[1].score < rows[2].score < 0
    assert score_documents(table.limit(0), F.lit(True)).count() == 0

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tillroll.llm.mixing import mix_sources, repeat_documents, water_fill


def test_water_fill_shares_the_excess_by_weight():
    assert water_fill([100, 100, 100], [1, 1, 1], 150, 2) == [50, 50, 50]
    # The first source stops at 20; the other two share the remaining 280 as 1 to 3.
    assert water_fill([10, 500, 500], [6, 1, 3], 300, 2) == pytest.approx([20, 70, 210])
    # Clamping the second only shows once the first has given back its excess.
    assert water_fill([10, 50, 1000], [5, 4, 1], 600, 2) == pytest.approx([20, 100, 480])
    assert water_fill([], [], 0, 2) == []
    assert water_fill([0, 0], [1, 2], 0, 2) == [0, 0]


def _documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * int(2 ** rng.uniform(0, 11))), rng.choice(["a", "a", "a", "b", "é", None]), 1) for i in range(2000)]
    rows += [(5000, None, "a", 1), (5001, "", "only empty", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.mark.parametrize("block_rows", [20_000, 100])
def test_sources_come_near_their_targets(spark, block_rows):
    documents = _documents(spark)
    rows = mix_sources(documents, (3, 1, 2), seed=5, block_rows=block_rows).collect()
    assert len(rows) == 2002
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = (r.target, r.source_size)
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(s for _, s in target.values()))
    for source, (words, _) in target.items():
        assert taken[source] == pytest.approx(words, rel=0.01)
    again = mix_sources(documents.repartition(7), (3, 1, 2), seed=5, block_rows=block_rows).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


def test_repeats_rows_and_keeps_columns(spark):
    documents = _documents(spark).limit(300).cache()
    mix = mix_sources(documents, seed=1)
    out = repeat_documents(documents, mix)
    assert out.columns == documents.columns
    assert out.count() == mix.groupBy().sum("copies").first()[0]


def test_empty_table(spark):
    assert mix_sources(_documents(spark).limit(0)).count() == 0

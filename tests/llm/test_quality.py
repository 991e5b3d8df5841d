from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.llm.quality import quality_verdicts, text_statistics


def test_each_kind_of_junk_is_rejected(spark):
    """All texts are made up for the test."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9)))
    words = [word() for _ in range(2000)]
    prose = lambda n: [" ".join(draw.choices(words, k=10)) for _ in range(n)]
    rows = [(i, "\n".join(prose(draw.randint(5, 40))), "en", "web") for i in range(300)]
    junk = {
        "short": "only a few words",
        "repeated passage": "\n".join(prose(2) * 10),
        "repeated lines": "\n".join(f"{line}\nread more\nnext page" for line in prose(20)),
        "symbols": "\n".join(prose(20)).replace(" ", " | "),
        "markup": "\n".join(f"<{line}>" for line in prose(20)).replace(" ", "> <"),
    }
    rows += [(1000 + i, text, "en", "web") for i, text in enumerate(junk.values())]
    verdicts = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in verdicts.where("kept").collect()}
    assert [name for i, name in enumerate(junk) if 1000 + i in kept] == []
    assert kept == set(range(300))


def test_verdicts_follow_the_labels(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet")
    labels = read("labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    judged = quality_verdicts(read("documents")).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] == 1
    assert kept[0] < 0.05


def test_small_groups_are_judged_by_all_texts(spark):
    """All texts are made up for the test."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(500)]
    prose = lambda: " ".join(draw.choices(words, k=draw.randint(60, 300)))
    rows = [(i, prose(), "en", "web") for i in range(100)]
    rows += [(200, prose(), "fr", "web"), (201, prose(), None, None), (202, prose().replace(" ", " | "), "fr", None)]
    rows += [(203, None, "de", "web"), (204, " ", None, "web"), (205, "word " * 200_000, "en", "web"), (200, rows[100][1], "fr", "web")]
    judged = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = judged.select("doc_id", "kept").collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {202, 203, 204, 205}
    assert quality_verdicts(judged.limit(0).selectExpr("doc_id", "'' text", "'' lang", "'' source")).count() == 0


def test_statistics_equal_a_plain_count():
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices(["a", "b", "é#", "|", " ", " ", "\n", "\t", "\u00a0"], k=draw.randint(0, 150)))
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))
        assert text_statistics(text.encode())[:5] == want

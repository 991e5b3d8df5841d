"""Quality rules: text statistics and robust multivariate outliers.

Fixed rules refuse very short and very repetitive texts. The other texts are
compared with their peers, the documents of the same language and source: a
text goes if its vector of transformed statistics lies far outside the bulk.
Centre and spread of the bulk come from minimum-covariance-determinant
estimates, which junk in the data can't shift: starting at medians and
quartiles, each concentration step takes the share of documents nearest to
the current centre and estimates mean and covariance anew. The determinant
never grows from step to step.

The estimates use every document. A step is two combined aggregates over a
narrow table of statistics, so a source with most of the rows costs no more
memory than a small one.
"""

from __future__ import annotations

from collections import Counter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import release_model, slices, staged

MIN_WORDS = 20
REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: Transformed statistics and the least standard deviation of each: most texts
#: have no symbols, repeated lines or repeated passages at all. Symbols or
#: repeated lines alone can pass the cutoff.
FEATURES = {"f_length": 0.5, "f_word": 0.05, "f_symbols": 0.05, "f_lines": 0.12, "f_repeats": 0.15}
#: Share of a group's documents that the estimates rest on.
BULK = 0.75
STEPS = 3
#: Groups with fewer usable documents are pooled by language. Where that pool
#: is smaller too, all usable documents are the peers.
MIN_GROUP = 50
_EVERYONE = "all"
#: Texts beyond this many standard deviations of a normal variable, as a tail probability, are outliers.
CUTOFF_DEVIATIONS = 5.0


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight words that the text holds at least twice."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    if len(number) > len(words) - REPEAT_WINDOW:
        return 0
    hashes = np.zeros(count, np.uint64)
    for k in range(REPEAT_WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + count] + np.uint64(1)
    order = np.sort(hashes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    likely = np.flatnonzero(np.isin(hashes, twice))
    windows = [tuple(words[i : i + REPEAT_WINDOW]) for i in likely]
    found = Counter(windows)
    edges = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(likely, windows, strict=True):
        if found[window] > 1:
            edges[i] += 1
            edges[i + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


_KIND = np.zeros(256, np.uint8)
_KIND[[*range(128, 192)]] = 1  # continuation bytes of UTF-8
_KIND[[32, *range(9, 14)]] = 1
_KIND[list(SYMBOLS)] = 2


def text_statistics(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines)."""
    words = text.split() if text else []
    if not words:
        return 0, 0, 0, 0, 0, 0
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=3)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), int(kinds[0] + kinds[2]), int(kinds[2]), len(lines) - len(set(lines)), _repeated_words(words), len(lines)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _statistics_rows(batches):
    release_model()
    for batch in slices(batches):
        rows = np.array([text_statistics(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(_COUNTS))
        columns = {name: batch.column(name) for name in ("doc_id", "lang", "source")}
        yield pa.record_batch(columns | {name: pa.array(rows[:, i]) for i, name in enumerate(_COUNTS)})


def _features() -> dict[str, Column]:
    ratio = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    return {
        "f_length": F.log1p("n_words"),
        "f_word": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "f_symbols": ratio("n_symbols", "word_chars"),
        "f_lines": ratio("n_dup_lines", "n_lines"),
        "f_repeats": ratio("n_repeat_words", "n_words"),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance from the ``centre`` and ``inverse`` arrays of the row."""
    names = list(FEATURES)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(names)]
    total = F.lit(0.0)
    for i in range(len(names)):
        for j in range(i, len(names)):
            total = total + F.col("inverse")[i * len(names) + j] * off[i] * off[j] * (1 if i == j else 2)
    return total


def _moments() -> list[Column]:
    names = list(FEATURES)
    pairs = [F.covar_pop(a, b) for i, a in enumerate(names) for b in names[i:]]
    return [F.array(*(F.avg(n) for n in names)).alias("centre"), F.array(*pairs).alias("spread")]


def _inverse(scale: float):
    """Arrow map over the groups' covariances: floor the variances and invert."""

    def run(batches):
        size = len(FEATURES)
        floor = np.diag(np.square(list(FEATURES.values())))
        upper = np.triu_indices(size)
        for batch in batches:
            found = []
            for spread in batch.column("spread").to_pylist():
                matrix = np.zeros((size, size))
                matrix[upper] = spread
                matrix = matrix + np.triu(matrix, 1).T
                found.append(np.linalg.inv(matrix * scale + floor).ravel().tolist())
            yield pa.record_batch({"peers": batch.column("peers"), "centre": batch.column("centre"), "inverse": pa.array(found, pa.list_(pa.float64()))})

    return run


def chi_square_quantile(deviations: float, degrees: int) -> float:
    """Quantile at the probability that a normal variable stays below ``deviations`` (Wilson and Hilferty)."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + deviations * part**0.5) ** 3


def _estimates(usable: DataFrame) -> DataFrame:
    """(peers, centre, inverse): the minimum-covariance-determinant estimates."""
    names, size = list(FEATURES), len(FEATURES)
    schema = "peers string, centre array<double>, inverse array<double>"
    at = F.array(*(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000) for n in names))
    quartiles = usable.groupBy("peers").agg(at.alias("q"))
    variances = [F.pow((F.col("q")[i][2] - F.col("q")[i][0]) / 1.349, 2) if i == j else F.lit(0.0) for i in range(size) for j in range(i, size)]
    current = quartiles.select("peers", F.array(*(F.col("q")[i][1] for i in range(size))).alias("centre"), F.array(*variances).alias("spread"))
    current = staged(current.mapInArrow(_inverse(1.0), schema), "estimates")
    # A normal bulk cut off at this quantile has its variance shrunk by this factor.
    cut = chi_square_quantile(NormalDist().inv_cdf(BULK), size)
    inside = NormalDist().cdf(((cut / (size + 2)) ** (1 / 3) - 1 + 2 / (9 * (size + 2))) / (2 / (9 * (size + 2))) ** 0.5)
    for _ in range(STEPS):
        far = usable.join(current, "peers").select("peers", *names, _distance().alias("distance"))
        limits = staged(far.groupBy("peers").agg(F.percentile_approx("distance", BULK, 1000).alias("limit")), "limits")
        bulk = far.join(limits, "peers").where("distance <= limit")
        moments = bulk.groupBy("peers").agg(*_moments())
        current = staged(moments.mapInArrow(_inverse(BULK / inside), schema), "estimates")
    return current


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: its statistics and verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (a fixed rule refuses the text), distance
    (squared, from its peers' centre) and kept. A null, empty or blank text
    has no words and fails. A null language or source forms its own peers.
    Repeated rows are judged each. The distance is null where every text
    fails a fixed rule. An empty table gives an empty result.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), "lang", "source"]
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in _COUNTS)
    counted = staged(documents.select(*columns).mapInArrow(_statistics_rows, schema), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumns(_features())

    own = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    pooled = F.to_json(F.struct("lang"), {"ignoreNullFields": "false"})
    groups = counted.groupBy(own.alias("own"), pooled.alias("pool")).agg(F.count_if(~F.col("base_failed")).alias("texts"))
    pools = groups.where(F.col("texts") < MIN_GROUP).groupBy("pool").agg(F.sum("texts").alias("pool_texts"))
    peers = F.when(F.col("texts") >= MIN_GROUP, F.col("own")).when(F.col("pool_texts") >= MIN_GROUP, F.col("pool")).otherwise(_EVERYONE)
    groups = staged(groups.join(pools, "pool", "left").select("own", peers.alias("peers")), "peers")
    grouped = counted.withColumn("own", own).join(groups, "own").drop("own")

    usable = grouped.where("not base_failed").select("peers", *FEATURES)
    if not groups.where(F.col("peers") == _EVERYONE).isEmpty():
        usable = usable.where(F.col("peers") != _EVERYONE).union(usable.withColumn("peers", F.lit(_EVERYONE)))
    found = _estimates(usable)
    judged = grouped.join(found, "peers", "left").withColumn("distance", _distance())
    limit = chi_square_quantile(CUTOFF_DEVIATIONS, len(FEATURES))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return judged.select("doc_id", *_COUNTS[:5], "base_failed", kept.alias("kept"), "distance")

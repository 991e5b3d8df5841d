"""Benchmark questions and answers found in training texts.

Every window of ten consecutive words of a benchmark item is a pattern; an item
with fewer words is one pattern. All patterns go into one Aho-Corasick automaton,
whose letters are whole words, and each text is read through it once. Words
are runs of letters and digits, with A-Z lower-cased; all bytes beyond ASCII
count as letters. Word numbers of the matches are mapped back to positions in
the text as it was written.

Every task holds the automaton, so a benchmark of more than ``PART_BYTES`` is
dealt over several automata, which read the texts one after the other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import slices, staged, worker_model
from tillroll.llm.words import PLAIN, plain_words

WINDOW = 10
#: Text of the benchmark in one automaton, which takes about 100 times the memory.
PART_BYTES = 2_000_000


class WindowAutomaton:
    """Finds the windows of many items in a list of words, in one pass."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], width: int):
        self.number: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in plain_words(text)]
            for at in range(max(1, len(words) - width + 1) if words else 0):
                windows.setdefault(tuple(words[at : at + width]), set()).update([name] if name is not None else [])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in windows.items():
            self.automaton.add_word(window, (len(window), frozenset(names)))
        self.automaton.make_automaton()
        self.empty = not windows

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(first, end) word numbers of all matches, and the items they belong to."""
        if self.empty or not words:
            return [], set()
        found = list(self.automaton.iter(tuple([self.number.get(w, 0) for w in words])))
        spans = [(end + 1 - size, end + 1) for end, (size, _) in found]
        return spans, set().union(*{names for _, (_, names) in found})


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining runs of words as one."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def character_spans(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words, given by first and end word number, as code points of the text as written."""
    inside = np.frombuffer(text.translate(PLAIN), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(int(characters[edges[2 * first]]), int(characters[edges[2 * end - 1]])) for first, end in spans]


_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SPANS = "array<struct<start: long, end: long>>"


def _spans(pairs: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": start, "end": end} for start, end in pairs]


def _scan(part, is_last: bool):
    """Arrow map: add one automaton's matches to those found before.

    ``runs`` holds the matched words by number. The last automaton's pass
    turns them into positions in the text, and drops the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = worker_model(part.value["id"], lambda: WindowAutomaton(part.value["items"], part.value["width"]))
        for batch in slices(batches):
            runs, items, sizes, spans = [], [], [], []
            for text, held, names in zip(*(batch.column(c) for c in ("text", "runs", "items")), strict=True):
                text = text.as_py()
                words = plain_words(text)
                found, of = automaton.search(words)
                runs.append(_joined(found + [(s["start"], s["end"]) for s in held.as_py()]))
                items.append(sorted(of.union(names.as_py())))
                sizes.append(len(words))
                spans.append(character_spans(text, runs[-1]) if is_last and runs[-1] else [])
            columns = {"doc_id": batch.column("doc_id"), "items": pa.array(items, pa.list_(pa.string()))}
            if is_last:
                columns["n_words"] = pa.array(sizes, pa.int64())
                columns["n_hit"] = pa.array([sum(end - first for first, end in r) for r in runs], pa.int64())
                columns["spans"] = pa.array([_spans(s) for s in spans], _SPAN)
            else:
                columns["text"] = batch.column("text")
                columns["runs"] = pa.array([_spans(r) for r in runs], _SPAN)
            yield pa.record_batch(columns)

    return run


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Words of each text that stand in a run of ``width`` words of a benchmark item.

    ``benchmark`` needs item_id and text. Returns for each row of ``documents``
    doc_id, items (the item_ids found, as text, in order), n_words, n_hit
    (words inside any match) and spans (first and end position of each run
    of such words in the text, in code points). An item of fewer words must occur whole; one
    without words or text is never found. An item_id may have several texts. The matches of
    items without an item_id count, but no item is named. A null or blank text has no
    words. Repeated rows are searched each, and other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    nothing = [F.array().cast(_SPANS).alias("runs"), F.array().cast("array<string>").alias("items")]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *nothing)
    for k in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow().to_pydict()
        part = {"id": uuid.uuid4().hex, "items": list(zip(own["item_id"], own["text"], strict=True)), "width": width}
        is_last = k == parts - 1
        columns = f"n_words long, n_hit long, spans {_SPANS}" if is_last else f"text binary, runs {_SPANS}"
        rows = rows.mapInArrow(_scan(spark.sparkContext.broadcast(part), is_last), f"doc_id long, items array<string>, {columns}")
        rows = rows if is_last else staged(rows, "searched")
    return rows

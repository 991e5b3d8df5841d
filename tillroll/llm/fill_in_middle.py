"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places between its units (a word with the white space
before it, or white space at the end) into prefix, middle and suffix. Marks
are put before the parts, and the middle goes last: prefix, suffix, middle
("psm") or suffix, prefix, middle ("spm"). Other texts stay as they are
("plain").

A cut is found without a list of all units. Unit ends and code points are
counted for blocks of fixed size, and the counts are held in a Fenwick tree. Its
descent by halving steps gives the block that holds a cut and all that lies
before it; only that block is then searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import slices

#: Bytes of text that one leaf of the tree counts.
BLOCK = 4096
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class CutIndex:
    """Where the units of a UTF-8 text end."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block = np.frombuffer(text, np.uint8), block
        size = len(self.text)
        space = _SPACE[self.text]
        ends = ~space
        ends[:-1] &= space[1:]
        self.tree = np.zeros((1, 2), np.int64)
        if size:
            starts = np.arange(0, size, block)
            counts = [np.add.reduceat(flags, starts, dtype=np.int64) for flags in (ends, self._characters(self.text))]
            sums = np.concatenate([self.tree, np.cumsum(np.stack(counts, axis=1), axis=0)])
            node = np.arange(len(sums))
            self.tree = sums - sums[node - (node & -node)]
            self.tree[0] = sums[-1]
        #: Words of the text, and code points.
        self.words, self.characters = map(int, self.tree[0])
        self.units = self.words + int(size > 0 and space[-1])

    @staticmethod
    def _characters(text: np.ndarray) -> np.ndarray:
        return (text & 0xC0) != 0x80

    def end_of(self, units: int) -> tuple[int, int]:
        """(bytes, code points) before the end of the first ``units`` units."""
        if units == 0:
            return 0, 0
        if units > self.words:
            return len(self.text), self.characters
        blocks, left, characters = 0, units, 0
        step = 1 << ((len(self.tree) - 1).bit_length() - 1)
        while step:
            if blocks + step < len(self.tree) and self.tree[blocks + step, 0] < left:
                blocks += step
                left -= int(self.tree[blocks, 0])
                characters += int(self.tree[blocks, 1])
            step >>= 1
        start = blocks * self.block
        near = _SPACE[self.text[start : start + self.block + 1]]
        ends = ~near
        ends[:-1] &= near[1:]
        if start + self.block < len(self.text):
            # The byte after the block only tells whether the block's last word goes on.
            ends = ends[:-1]
        size = int(np.flatnonzero(ends)[left - 1]) + 1
        return start + size, characters + int(self._characters(self.text[start : start + size]).sum())


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that only depend on the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def rearranged(
    text: bytes, draws: list[int], percent: int, spm_percent: int, marks: tuple[bytes, ...]
) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, code points of prefix and of middle, resulting text)."""
    index = CutIndex(text)
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in marks):
        return index.units, "plain", None, None, text
    (first, before), (last, until) = map(index.end_of, sorted(d % (index.units + 1) for d in draws[:2]))
    prefix, middle, suffix = marks[0] + text[:first], marks[2] + text[first:last], marks[1] + text[last:]
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    parts = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
    return index.units, form, before, until - before, b"".join(parts)


def fill_in_middle(
    documents: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rearrange about ``percent`` of all texts, ``spm_percent`` of those with the suffix first.

    Returns for each row doc_id, n (units), form, prefix_chars and middle_chars (code
    points, null if plain) and output, the new text. The choice and the cuts depend
    on ``seed`` and doc_id only, so reruns agree. Texts that already hold
    a mark stay plain, so ``original_text`` can restore every text. A null text
    is an empty one, and an empty text is plain. Repeated rows are rearranged alike; a null doc_id
    draws as an empty one. Other columns are ignored. The work is one narrow
    pass, with no shuffle.
    """
    encoded = tuple(mark.encode() for mark in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
            rows = [rearranged(text.as_py() or b"", _draws(seed, doc), percent, spm_percent, encoded) for doc, text in pairs]
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )

"""Byte-pair encoding and decoding with a word-end vocabulary file.

The vocabulary is a JSON file in the format of the ``tokenizers`` library: a
BPE model with an end-of-word suffix over byte-level symbols, lower-cased
input, and added special tokens that are matched in the raw text.

A word is encoded with a *contiguous rank array*: one list holds the parts
between boundaries, another the merge rank of each adjacent pair. The minimum
is found by scanning, its boundary is deleted, and the two neighbouring ranks
are looked up again. Scanning beats a heap for words of ordinary length; runs
of letters without a break can be very long, so longer words use a heap over
linked parts, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import worker_model

#: Words with more symbols are merged with a heap.
SCAN_LIMIT = 128
#: Distinct runs of text, and as many words, whose encoding a task remembers: about 200 MB for each task.
CACHE_SIZE = 200_000
#: Texts encoded before their rows are passed on.
_ROWS = 200
#: A pair of parts is one number, and so are its merge rank and the token it becomes.
_ID_BITS = 24
_ID = (1 << _ID_BITS) - 1
_NO_RANK = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in such vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocabulary: dict, remembered: int = CACHE_SIZE):
        model = vocabulary["model"]
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.final = [ids[s + suffix] for s in symbols]
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.token = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << _ID_BITS | ids[right]] = rank << _ID_BITS | ids[left + right]
        split = next(p for p in vocabulary["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.chunks = regex.compile(r"\P{White_Space}+")
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.special_start = os.path.commonprefix([*self.special])
        self.word = lru_cache(remembered)(self._word)
        self.chunk = lru_cache(remembered)(self._chunk)

    def _word(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        return tuple(self.merge_by_scan(parts) if len(parts) <= SCAN_LIMIT else self.merge_by_heap(parts))

    def merge_by_scan(self, parts: list[int]) -> list[int]:
        look_up = self.merges.get
        ranks = [look_up(a << _ID_BITS | b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == _NO_RANK:
                break
            at = ranks.index(least)
            parts[at] = joined = least & _ID
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = look_up(parts[at - 1] << _ID_BITS | joined, _NO_RANK)
            if at < len(ranks):
                ranks[at] = look_up(joined << _ID_BITS | parts[at + 1], _NO_RANK)
        return parts

    def merge_by_heap(self, parts: list[int]) -> list[int]:
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = []

        def offer(left: int) -> None:
            right = after[left]
            if right < size and (found := self.merges.get(parts[left] << _ID_BITS | parts[right])) is not None:
                heapq.heappush(queue, (found, left, parts[left], parts[right]))

        for i in range(size - 1):
            offer(i)
        while queue:
            found, left, first, second = heapq.heappop(queue)
            right = after[left]
            if right >= size or parts[left] != first or parts[right] != second:
                continue
            parts[left], parts[right] = found & _ID, -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [p for p in parts if p >= 0]

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # Each character is lower-cased by itself, so a capital sigma never takes its final form.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ids(self, chunk: str) -> list[int]:
        if self.special_start not in chunk:
            normal = self._normal(chunk)
            # The pattern keeps a run of letters in one piece.
            pieces = [normal] if normal.isalpha() else self.pieces.findall(normal)
            return [i for piece in pieces for i in self.word(piece)]
        found, start = [], 0
        for match in [*self.specials.finditer(chunk), None]:
            plain = chunk[start : match.start() if match else None]
            for piece in self.pieces.findall(self._normal(plain)):
                found += self.word(piece)
            if match:
                found.append(self.special[match[0]])
                start = match.end()
        return found

    def _chunk(self, chunk: str) -> tuple[int, str, str, bytes]:
        """Token count, ids in decimal, token texts and packed ids of a run without white space."""
        ids = self._ids(chunk)
        return len(ids), " ".join(map(str, ids)), " ".join(self.token[i] for i in ids), array("i", ids).tobytes()

    def encode(self, text: str | None) -> list[int]:
        return [i for chunk in self.chunks.findall(text or "") for i in self._ids(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts with a space between them; the vocabulary names no other decoder."""
        return " ".join(self.token[i] for i in ids if i in self.token)

    def encoded_chunks(self, text: str | None) -> list[tuple[int, str, str, bytes]]:
        """What ``_chunk`` gives for each run of the text that has tokens."""
        return [f for f in map(self.chunk, self.chunks.findall(text or "")) if f[0]]


def encode_documents(
    documents: DataFrame, vocabulary_file: str, digests_only: bool = False, remembered: int = CACHE_SIZE
) -> DataFrame:
    """Encode every whole text, then decode the ids again.

    Returns doc_id, n_tokens, ids (array of int) and decoded; with
    ``digests_only`` the SHA-256 of the ids, in decimal and joined by one
    space, and of the decoded text in UTF-8, instead of the last two. A null
    or blank text has no tokens. Rows stay as they come: repeated rows are
    encoded each, a null doc_id stays null, other columns are ignored. The
    driver reads the vocabulary file and sends its few megabytes to the tasks.
    A smaller ``remembered`` saves memory and takes longer, with the same result.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = worker_model(
            f"{remembered} {vocabulary.value}", lambda: WordEncoder(json.loads(vocabulary.value), remembered)
        )
        slices = (batch.slice(at, _ROWS) for batch in batches for at in range(0, batch.num_rows, _ROWS))
        for batch in slices:
            found = [encoder.encoded_chunks(t.as_py()) for t in batch.column("text")]
            joined = lambda k: [" ".join([f[k] for f in runs]) for runs in found]
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array([sum(f[0] for f in runs) for runs in found], pa.int64())}
            if digests_only:
                for name, k in (("ids_sha256", 1), ("decoded_sha256", 2)):
                    columns[name] = pa.array([hashlib.sha256(text.encode()).hexdigest() for text in joined(k)], pa.string())
            else:
                ids = [np.frombuffer(b"".join([f[3] for f in runs]), np.int32) for runs in found]
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                columns["decoded"] = pa.array(joined(2), pa.string())
            yield pa.record_batch(columns)

    last = "ids_sha256 string, decoded_sha256 string" if digests_only else "ids array<int>, decoded string"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id long, n_tokens long, {last}")

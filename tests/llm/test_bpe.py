"""Encoding equals the tokenizers library on every text, and word merging does not depend on the method."""

from __future__ import annotations

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tillroll.llm.bpe import WordEncoder, encode_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: odd spaces, marks, capitals, scripts, control characters and special tokens.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello  WORLD, it's 2024's we'll don't I'M",
    "café café Ångström ﬁn ǅ",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAßE",
    "a b c d\u0085e\u001cf\u001fg​h﻿i",
    "\U0001f468‍\U0001f469‍\U0001f467 你好 مرحبا हिन्दी Ⅷ ½ ٣",
    "x<|endoftext|>Y <|startoftext|><|endoftext|> <|EndOfText|> <|endoftext",
    "\u0000\u0001 � !!!??? ... '' 's's 'S",
    "abc" * 3000,
    "the " * 5000,
]


@pytest.fixture(scope="module")
def encoder():
    with open(VOCABULARY, encoding="utf-8") as file:
        return WordEncoder(json.load(file))


def test_equals_the_library(spark, encoder):
    library = Tokenizer.from_file(VOCABULARY)
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows + rows[:2], "doc_id long, text string")
    digests = {r.doc_id: r for r in encode_documents(table, VOCABULARY, digests_only=True).collect()}
    whole = {r.doc_id: r for r in encode_documents(table, VOCABULARY, remembered=2).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (whole[i].ids, whole[i].decoded, whole[i].n_tokens) == (ids, decoded, len(ids)), repr(text)[:80]
        assert (digests[i].ids_sha256, digests[i].decoded_sha256) == (sha(" ".join(map(str, ids))), sha(decoded))
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == decoded


def test_scan_and_heap_agree(encoder):
    rng = random.Random(4)
    for _ in range(300):
        parts = [encoder.inner[ord(rng.choice("aehinorst"))] for _ in range(rng.randrange(1, 60))]
        assert encoder.merge_by_scan(list(parts)) == encoder.merge_by_heap(list(parts))


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0

"""Runnable corpus jobs: each takes a Spark session and a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url), ``embeddings`` (vec_id,
embedding) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import encode_documents
from tillroll.llm.decontamination import find_benchmark_text
from tillroll.llm.fill_in_middle import fill_in_middle, original_text
from tillroll.llm.importance import draw_like_target
from tillroll.llm.language_model import score_documents
from tillroll.llm.licences import scan_licences
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.personal_data import replace_personal_data
from tillroll.llm.quality import quality_verdicts
from tillroll.llm.toxicity import toxicity_scores
from tillroll.llm.url_filter import judge_urls

#: Weights of the sources in code point order, in turn.
SOURCE_WEIGHTS = (3, 1, 2)
#: Listed hosts and paths with their verdicts.
LISTED_URLS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def surrogate_key() -> str:
    """The key of personal data surrogates, from SURROGATE_KEY; a fixed one for trial runs without it."""
    return os.environ.get("SURROGATE_KEY", "trial key")


def vocabulary_file() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold() -> Column:
    """One of five parts that doc_id falls in, whatever the order or number of rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, with a fifth of them held out from training."""
    documents = _table(spark, data_dir, "documents")
    scores = score_documents(documents, _fold() != 1)
    return scores.withColumn("held_out", _fold() == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a fifth of the labels held out from training."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold() != 0)
    scores = toxicity_scores(_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", (_fold() == 0).alias("held_out"), "score", predicted.alias("predicted"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is, and those that its lines name."""
    return scan_licences(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    mix = mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, total_share=1.5, max_epochs=2)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed or mined rules."""
    return judge_urls(_table(spark, data_dir, "pages"), LISTED_URLS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return encode_documents(_table(spark, data_dir, "documents"), vocabulary_file(), digests_only=True)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text."""
    return replace_personal_data(_table(spark, data_dir, "documents"), surrogate_key())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text rearranged to fill in its middle, and of the text restored from that."""
    made = fill_in_middle(_table(spark, data_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, and where."""
    found = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"), "spans"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts; all with their weights."""
    return draw_like_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

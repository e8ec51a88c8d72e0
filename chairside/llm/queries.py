"""Each text and vector operator applied to a whole table of a data folder."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import (
    attention_scores,
    fingerprints,
    language,
    near_duplicates,
    packing,
    pieces,
    quality_rules,
    repeated_passages,
    similar_vectors,
    surrogates,
    text_quality,
)

#: Ties surrogates to their originals. Set the variable to a secret where several runs must replace alike; else each
#: run draws a key that nobody knows.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or token_hex(32)


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _bucket(parts: int) -> str:
    return f"crc32(cast(doc_id as string)) % {parts} = 2"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(_documents(spark, data_dir), tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of the words that are left."""
    kept = repeated_passages.without_repeats(_documents(spark, data_dir))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.with_surrogates(_documents(spark, data_dir), SURROGATE_KEY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is usual for its language."""
    return text_quality.text_quality(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under models that learn from six in seven documents."""
    docs = _documents(spark, data_dir)
    scores = attention_scores.attention_scores(docs, docs.filter(f"not {_bucket(7)}"), tokenizer("byte_bpe_50k.tiktoken"))
    return scores.withColumn("held_out", F.expr(_bucket(7)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return similar_vectors.nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 20 = 0")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are to each other and the next."""
    return fingerprints.edited_fingerprints(_documents(spark, data_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("sketch").alias("fingerprint"),
        fingerprints.as_text("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance("sketch", "edited_sketch").alias("near_edited"),
        fingerprints.resemblance("sketch", "next_sketch").alias("near_next"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three in four of them."""
    docs = _documents(spark, data_dir)
    found = language.predict_language(docs, docs.filter(f"not {_bucket(4)}"))
    return found.withColumn("held_out", F.expr(_bucket(4)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and the text that they decode to."""
    return pieces.encode_documents(_documents(spark, data_dir), tokenizer("piece_bpe_32k.model"))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document's text looks like in numbers, and whether the rules learned from labels keep it."""
    judged = quality_rules.judge_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "rule", "kept")

"""Prepare a document collection for training: filter, de-duplicate, protect personal data and pack.

Each stage takes the documents that the one before it left and returns documents again, but for the last,
which returns pieces of training sequences. ``run`` writes the result of each stage to the shared folder and
goes on from those files. Every stage takes null and empty texts, repeated rows and an empty table; what it does
with them is said there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import near_duplicates, packing, repeated_passages, surrogates, text_quality
from chairside.llm.queries import SURROGATE_KEY, tokenizer
from chairside.llm.shared import saved


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the length of changed texts up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose text is unusual for its language; null and empty texts stay."""
    judged = text_quality.text_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(saved(judged.filter("not accepted").select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each ``doc_id``.

    Null and empty texts are nobody's duplicates.
    """
    groups = near_duplicates.near_duplicates(docs)
    left = docs.join(saved(groups.filter("not kept").select("doc_id").distinct(), "copies"), "doc_id", "left_anti").select(docs.columns)
    repeated = saved(left.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once.select(docs.columns)).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out of texts that stand in an earlier document too; null texts stay null."""
    return _counted(repeated_passages.cleaned(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; texts without any stay as they are."""
    return _counted(docs.withColumn("text", surrogates.replaced("text", SURROGATE_KEY)["text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay neighbouring documents into training sequences; null and empty texts are one end mark each."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "documents")
    return STAGES[-1][1](spark, docs, data_dir)

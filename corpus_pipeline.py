"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, folder)`` and works on what the one before it kept; :func:`run`
writes every stage's result to the shared folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import exact_dedup, jobs, near_dedup, packing, passages, quality_model
from sellerlake.llm.shared import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept, fitted on the labelled ones among them."""
    model = quality_model.fit(docs, jobs.read(spark, folder, "labels"))
    return quality_model.score(docs, model, into="__quality").where("__quality >= 0.5").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per text."""
    return exact_dedup.distinct_texts(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near duplicates, by sequences of five words."""
    groups = near_dedup.near_duplicates(docs, width=5)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def fresh_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; bytes of cut characters are replaced."""
    left = passages.remove_repeats(docs).withColumn("text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training windows with their ids."""
    return packing.pack(docs, jobs.tokenizer("word_bpe_49k.json"), ["doc_id"])


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("repeated passages", fresh_text),
    ("packing", training_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The corpus jobs over a folder of tables: one function of ``(spark, folder)`` each.

They apply the operators to a whole table and return compact results: digests in place of texts,
ids and bytes.  Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import alignment, contamination, encoding, exact_dedup, host_rules, main_text, near_dedup, packing, passages, quality_model, resampling, toxicity, web_archive
from sellerlake.llm.shared import stored, vocabulary_text


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    return vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], name))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is held out from fitting, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training windows of 2,048 ids: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), ["doc_id"])
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again: number of ids, and digests of ids and decoded text."""
    coded = encoding.encode(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), ["doc_id"])
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    found = exact_dedup.duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    found = passages.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    size = F.octet_length("kept_bytes") + F.col("n_removed")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity.  A fifth of the documents is held out from fitting."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality.  A third of the documents is held out from fitting."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = quality_model.fit(docs, read(spark, folder, "labels").where(~held_out))
    return quality_model.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, which share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"), width=2)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict, its host's record included."""
    found = host_rules.apply_rules(read(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: type, size and digest of each record."""
    found = web_archive.archived(read(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that also stand in benchmark items, in windows of ten, and which items these are."""
    found = contamination.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"), ["doc_id"]).select("doc_id", "__found.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in two vocabularies: groups between shared cuts, and how usual its links are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    found = alignment.align(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), model, ["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.select("doc_id", "n_left", "n_right", F.size("links").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links"), "aligned")
    return alignment.rate_links(found).select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn for their likeness to the benchmark items; the others have no rank."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

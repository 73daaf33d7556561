"""Landed JSON pages → records, page by page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def records_of(body: Column, record: StructType, path: str) -> Column:
    """The page's records: those of a bare array, or of the array under ``path`` in an object."""
    bare = ArrayType(record)
    nested = bare
    for name in reversed(path.split(".")):
        nested = StructType([StructField(name, nested)])
    held = F.from_json(body, nested)
    for name in path.split("."):
        held = held[name]
    return F.when(F.ltrim(body).startswith("["), F.from_json(body, bare)).otherwise(held)


def read_pages(pages: DataFrame, record: StructType, path: str, keys: list[str], body: str = "body") -> DataFrame:
    """Every page with its ``status``, the ``reason`` it is broken for, and its ``records``.

    Broken pages keep their ``body``.  A page that isn't valid JSON as a whole, or has no array where one is expected, is BROKEN and gives
    no records, not even those that could be read; other pages aren't affected.
    """
    text = F.col(body)
    valid = F.try_parse_json(text).isNotNull()
    records = F.when(valid, records_of(text, record, path))
    reason = F.when(text.isNull(), "no text").when(~valid, "not valid JSON").when(records.isNull(), f"no array, neither bare nor under {path}")
    read = pages.select(*keys, reason.alias("reason"), records.alias("records"), F.when(reason.isNotNull(), text).alias(body))
    return read.select(*keys, F.when(F.col("reason").isNull(), "OK").otherwise("BROKEN").alias("status"), "reason", "records", body)


def page_records(read: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record of the good pages, with its page and its place there."""
    return read.where("status = 'OK'").select(*keys, F.posexplode("records").alias("record_no", "record")).select(*keys, "record_no", "record.*")

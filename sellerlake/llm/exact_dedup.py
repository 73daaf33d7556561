"""Exact duplicates by an extendible-hash index, with DataFrame functions alone.

A text's 64-bit hash is its key, and a bucket holds the keys that share some leading bits.  The
directory starts with one bucket; while any bucket is overfull, the directory doubles and those
buckets split on their next bit.  Each bucket is a range of keys, and one task owns its part of the
index.  Copies are counted before that, by text, so that no task gets all copies of one.  Texts whose
keys collide stay apart as a chain of entries, since entries are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.shared import stored

#: The directory doubles this often at most, which bounds it to 65,536 slots for any corpus.
MAX_DEPTH = 16
#: Buckets per shuffle partition that evenly spread keys fill at least, so that all tasks own some.
BUCKETS_EACH = 8


def key_of(text: Column) -> Column:
    return F.xxhash64(text)


def slot_of(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def directory(rows_by_slot: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """``(slot, bucket)`` for every slot; a bucket is named by its first slot.

    ``rows_by_slot`` counts rows by the key's first :data:`MAX_DEPTH` bits.  A bucket over
    ``capacity`` splits until single slots remain, where copies of one text may exceed it.
    """
    sums = [[rows_by_slot.get(s, 0) for s in range(1 << MAX_DEPTH)]]
    while len(sums[-1]) > 1:
        sums.append([a + b for a, b in zip(sums[-1][::2], sums[-1][1::2])])
    buckets, out = [(MAX_DEPTH, 0)], []
    while buckets:
        height, at = buckets.pop()
        if height and sums[height][at] > capacity:
            buckets += [(height - 1, 2 * at), (height - 1, 2 * at + 1)]
        else:
            first = at << height
            out += [(s, first) for s in range(first, first + (1 << height))]
    return out


def entries(docs: DataFrame, doc_id: str, text: str, carry: list[str]) -> DataFrame:
    """One row per distinct text: ``bucket``, ``key``, ``text``, ``keep_id``, ``group_size`` and ``carried``.

    ``carried`` has the ``carry`` columns of the row that stays.  Copies are counted where they are
    read, before the shuffle, so that even a text that makes up a third of the rows is spread out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    keyed = rows.withColumn("key", key_of(F.col("text")))
    sizes = {r.slot: r["count"] for r in keyed.groupBy(slot_of(F.col("key")).alias("slot")).count().collect()}
    capacity = sum(sizes.values()) // (BUCKETS_EACH * int(spark.conf.get("spark.sql.shuffle.partitions")))
    slots = spark.createDataFrame(directory(sizes, max(capacity, 1)), "slot int, bucket int")  # 65,536 rows
    placed = keyed.withColumn("slot", slot_of(F.col("key"))).join(F.broadcast(slots), "slot")
    held = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    if carry:
        held.append(F.max_by("carried", F.struct("id", "carried")).alias("carried"))
    return placed.groupBy("bucket", "key", "text").agg(*held)


def duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Of equal texts the row with the largest id stays.  A null text counts as empty.  Rows that
    repeat an id with the same text are one document and get the same verdict; a null id stays only
    if all ids of its text are null.  Columns of ``docs`` with these four names are replaced.
    """
    index = entries(docs, doc_id, text, []).select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    index = stored(index.repartition("bucket").sortWithinPartitions("bucket", "key"), "text-index")
    content = F.coalesce(F.col(text), F.lit(""))
    own = docs.drop("keep_id", "group_size", "kept", "text_sha256").select("*", F.sha2(content, 256).alias("__sha"), key_of(content).alias("__key"))
    index = index.drop("bucket").withColumnRenamed("key", "__held")
    found = own.join(index, (F.col("__key") == F.col("__held")) & (F.col("__sha") == F.col("text_sha256")))
    return found.withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id"))).drop("__sha", "__key", "__held")


def distinct_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One full row per distinct text, that with the largest id, with the columns of ``docs``."""
    carry = [c for c in docs.columns if c not in (doc_id, text)]
    found = entries(docs, doc_id, text, carry)
    source = {doc_id: F.col("keep_id"), text: F.col("text")}
    return found.select(*(source.get(c, F.col("carried")[c] if c in carry else None).alias(c) for c in docs.columns))

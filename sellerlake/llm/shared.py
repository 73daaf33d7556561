"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    Only a local session that has none gets one, in the machine's temporary folder; on a cluster a
    missing setting is an error, since executors can't read each other's disks.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="llm-shared-"))
    return context.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read files instead of running the plan again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")  # the table replaces the plan, so its shuffle files can go
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def dealt_out(df: DataFrame, column: str, name: str) -> DataFrame:
    """Like :func:`stored`, in buckets of ``column``, so that joins on it don't shuffle the table again."""
    spark = df.sparkSession
    path, entry = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}", f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        writer = df.repartition(buckets, column).write.bucketBy(buckets, column).option("compression", "zstd")
        writer.option("path", path).saveAsTable(entry)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")  # only the catalog's entry: the files lie outside the warehouse
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` wrote in this session and that nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def vocabulary_text(path: str) -> str:
    """A tokenizer file's text, read on the driver (a few MB at most, whatever the corpus)."""
    with open(os.path.expanduser(path), encoding="utf-8") as f:
        return f.read()

"""Keyed, versioned Parquet tables maintained by streaming micro-batches."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from sellerlake.sources.store import cut_lineage, publish, read_current, upsert_changed


class VersionedTable:
    """A keyed table whose every update is a new committed version directory."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def current(self) -> DataFrame:
        df = read_current(self.spark, self.path)
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` as the next version.

        Versions are ordered by commit time (several streams may update one
        table), and a retried batch writes a fresh directory.
        """
        publish(df, self.path, version=f"{time.time_ns():020d}-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``batch`` by key and publish, unless it changes nothing; returns the changed rows."""
        merged, changes = upsert_changed(self.current(), batch.select(*self.schema.fieldNames()), self.keys)
        if changes.isEmpty():
            return changes
        merged = cut_lineage(merged)
        self.replace(merged, batch_id)
        return changes


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables and stream checkpoints under the shared checkpoint folder."""
    from sellerlake.sources.store import checkpoint_dir
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir (a shared folder) or pass an explicit work folder")
    return f"{base.rstrip('/')}/sellerlake/{name}-{uuid.uuid4().hex[:12]}"

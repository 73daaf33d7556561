"""Several tables that change together.

A batch writes new folders for what it changes and then one manifest that names the folders of every
table.  Readers follow the newest manifest, so they see all of a batch or nothing of it, and a batch
that stopped halfway can simply run again.  A partitioned table gets new folders only for the partitions
that a batch touches; the others keep their files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerlake.sources.store import file_system, read_text

PART = "_part"


class Release:
    """The tables under ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.number, self.folders = self._newest()

    def _newest(self) -> tuple[int, dict[str, dict[str, str]]]:
        fs, folder, _ = file_system(self.spark, f"{self.path}/_manifests")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = sorted(int(name[:-5]) for name in names if name.endswith(".json"))
        if not numbers:
            return 0, {}
        return numbers[-1], json.loads(read_text(self.spark, f"{self.path}/_manifests/{numbers[-1]:012d}.json"))

    def table(self, name: str, schema: StructType, parts: list[str | None] | None = None) -> DataFrame:
        """A table as this release knows it, uncommitted changes included; only the partitions ``parts``, if given."""
        known = self.folders.get(name, {})
        wanted = known if parts is None else [folder_name(p) for p in parts]
        folders = [known[p] for p in wanted if p in known]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def stage(self, name: str, df: DataFrame, part: Column | None = None) -> None:
        """Write a table's new state: all of it, or with ``part`` the partitions that ``df`` has rows for."""
        target = f"{self.path}/{name}/{uuid.uuid4().hex}"
        if part is None:
            df.write.parquet(target)
            self.folders[name] = {"": target}
            return
        df.withColumn(PART, part.cast("string")).hint("rebalance", PART).write.partitionBy(PART).parquet(target)
        fs, folder, _ = file_system(self.spark, target)
        written = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        self.folders[name] = self.folders.get(name, {}) | {p: f"{target}/{p}" for p in written if p.startswith(PART)}

    def commit(self) -> None:
        """Make all staged changes visible at once."""
        self.number += 1
        fs, made, jvm = file_system(self.spark, f"{self.path}/_manifests/{uuid.uuid4().hex}.tmp")
        stream = fs.create(made)
        stream.write(bytearray(json.dumps(self.folders).encode()))
        stream.close()
        if not fs.rename(made, jvm.org.apache.hadoop.fs.Path(f"{self.path}/_manifests/{self.number:012d}.json")):
            raise RuntimeError(f"another writer has committed release {self.number} of {self.path}")


def folder_name(part: str | None) -> str:
    return f"{PART}={part if part is not None else '__HIVE_DEFAULT_PARTITION__'}"


def touched(df: DataFrame, part: Column) -> list[str | None]:
    """The partitions that a batch has rows for: as many as it has months, say."""
    return [r[0] for r in df.select(part.cast("string")).distinct().collect()]

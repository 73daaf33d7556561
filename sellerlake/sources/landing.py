"""Read raw landings from a folder of Parquet tables with explicit schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sellerlake.sources.schemas import LANDINGS
from sellerlake.sources.store import file_system


class Landing:
    """A folder holding one Parquet table per landing (``<root>/<name>.parquet``).

    Every read applies the landing's explicit schema.  A missing landing is an
    error: a mistyped or half-copied folder must not pass for an empty one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDINGS[name]).parquet(self.path(name))

    def fingerprint(self) -> str:
        """Names the present state of the landings: it changes when files are added, removed or replaced.

        Told by the number and size of each landing's files and the time its folder last changed.
        """
        state = []
        for name in sorted(LANDINGS):
            fs, path, _ = file_system(self.spark, self.path(name))
            if fs.exists(path):
                held = fs.getContentSummary(path)
                state.append((name, held.getFileCount(), held.getLength(), fs.getFileStatus(path).getModificationTime()))
        return hashlib.sha256(repr((self.root, state)).encode()).hexdigest()[:24]

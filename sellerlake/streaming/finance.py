"""Streaming finance ingestion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sellerlake.functions.dates import period
from sellerlake.operators import finance
from sellerlake.sources.release import Release, touched
from sellerlake.sources.schemas import OZON_OPERATIONS, WB_REPORT_ROWS
from sellerlake.sources.store import cut_lineage, latest_by

KEYS = ["source_platform", "connection_id", "entry_key"]


def entry_schema(spark: SparkSession) -> StructType:
    probe = finance.normalize_wb_finance(spark.createDataFrame([], WB_REPORT_ROWS))[0]
    return StructType([StructField("source_platform", StringType()), *probe.schema.fields])


SOURCES = {
    "WB": (WB_REPORT_ROWS, lambda df: finance.normalize_wb_finance(df)[0]),
    "OZON": (OZON_OPERATIONS, lambda df: finance.normalize_ozon_finance(df)[0]),
}


def stream_finance(spark: SparkSession, landings: dict[str, str], work: str, max_files_per_trigger: int | None = None,
                   on_batch: Callable[[Release, DataFrame], None] | None = None) -> Release:
    """Load WB and Ozon finance landings incrementally into one canonical ``finance`` table.

    ``landings`` maps 'WB' / 'OZON' to a landing folder (or file).  Each source is a file stream whose
    micro-batches are normalised and merged by (source_platform, connection_id, entry_key), month by
    month: a line's date never changes, so only the months that a batch has lines for are rewritten.  No
    watermark or time limit is applied, so lines landing months late are kept.

    ``on_batch(release, entries)`` runs after each merge with all entries of the batch, new or not, and
    may stage further tables.  Everything a batch changes is committed together; a batch that stopped
    anywhere before that runs again in full.  Progress lives in ``work/_checkpoints``; rerunning resumes.
    """
    schema, month = entry_schema(spark), period(F.col("finance_date"))
    for platform, (landing, normalize) in SOURCES.items():
        path = landings.get(platform)
        if not path:
            continue
        reader = spark.readStream.schema(landing)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

        def merge(batch: DataFrame, batch_id: int, platform=platform, normalize=normalize) -> None:
            release = Release(spark, work)
            entries = cut_lineage(normalize(batch).withColumn("source_platform", F.lit(platform)).select(*schema.fieldNames()))
            held = release.table("finance", schema, touched(entries, month)).withColumn("_new", F.lit(False))
            both = held.unionByName(entries.withColumn("_new", F.lit(True))).repartition(*KEYS)
            release.stage("finance", latest_by(both, KEYS, ["_new"]).select(*schema.fieldNames()), month)
            if on_batch is not None:
                on_batch(release, entries)
            release.commit()

        q = (reader.parquet(path).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{work}/_checkpoints/finance_{platform.lower()}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return Release(spark, work)

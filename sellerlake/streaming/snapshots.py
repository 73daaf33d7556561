"""Streaming stock snapshot ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import period
from sellerlake.operators.catalog import stock_snapshots
from sellerlake.sources.release import Release, touched
from sellerlake.sources.schemas import STOCK_CAPTURES
from sellerlake.sources.store import cut_lineage


def stream_snapshots(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None) -> Release:
    """Append stock captures to the table ``snapshots`` as they land, in any order.

    Distinct raw captures are kept in the table ``captures``, so that captures of one key arriving in
    different batches still add up once each, and a replayed capture changes nothing.  A batch rewrites
    only the months that it has captures of, and both tables are committed together.
    """
    month = period(F.to_date("captured_at"))
    reader = spark.readStream.schema(STOCK_CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        release = Release(spark, work)
        known = release.table("captures", STOCK_CAPTURES, touched(batch, month))
        captures = cut_lineage(known.unionByName(batch.select(*STOCK_CAPTURES.fieldNames())).distinct())
        release.stage("captures", captures, month)
        release.stage("snapshots", stock_snapshots(captures), month)
        release.commit()

    q = (reader.parquet(landing).writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{work}/_checkpoints/snapshots").trigger(availableNow=True).start())
    q.awaitTermination()
    return Release(spark, work)


def snapshot_schema(spark: SparkSession):
    return stock_snapshots(spark.createDataFrame([], STOCK_CAPTURES)).schema

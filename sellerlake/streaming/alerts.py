"""Alert state kept across repeated detector evaluations, emitting only openings and resolutions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from sellerlake.streaming.tables import VersionedTable

EVENT_SCHEMA = StructType([StructField("rule", StringType()), StructField("subject", StringType()),
                           StructField("event", StringType()), StructField("at", TimestampType())])
REQUEST_SCHEMA = StructType([StructField("as_of", DateType())])


def stream_alerts(spark: SparkSession, requests: str, work: str, violations_at, max_files_per_trigger: int = 1
                  ) -> VersionedTable:
    """Process evaluation requests (files of ``as_of`` dates) in order.

    ``violations_at(as_of_date)`` returns the (rule, subject) violations of
    one evaluation.  Open alerts are the event log's openings without a later
    resolution; an evaluation emits OPEN for new violations and RESOLVE for
    open alerts no longer violated.  Evaluations at or before the last one
    processed are ignored, so replays change nothing.
    """
    events = VersionedTable(spark, f"{work}/alert_events", ["rule", "subject", "event", "at"], EVENT_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The request batch is a handful of evaluation dates, bounded by maxFilesPerTrigger.
        dates = sorted(r["as_of"] for r in batch.select("as_of").distinct().collect())
        for i, d in enumerate(dates):
            log = events.current()
            last = log.agg(F.max("at")).first()[0]
            at = _dt.datetime(d.year, d.month, d.day)
            if last is not None and at <= last.replace(tzinfo=None):
                continue
            state = open_alerts(log)
            now = violations_at(d).select("rule", "subject").distinct()
            opened = now.join(state, ["rule", "subject"], "left_anti").withColumn("event", F.lit("OPEN"))
            resolved = state.join(now, ["rule", "subject"], "left_anti").withColumn("event", F.lit("RESOLVE"))
            new = (opened.unionByName(resolved.select("rule", "subject", "event"))
                   .withColumn("at", F.lit(d).cast("timestamp")))
            events.replace(log.unionByName(new), batch_id * 1000 + i)

    q = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).json(requests)
         .writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/_checkpoints/alerts")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return events


def open_alerts(log: DataFrame) -> DataFrame:
    """(rule, subject) whose latest event is an opening."""
    last = log.groupBy("rule", "subject").agg(F.max_by("event", "at").alias("event"))
    return last.where(F.col("event") == "OPEN").select("rule", "subject")


def episodes_from_events(log: DataFrame) -> DataFrame:
    """Pair each opening with the next resolution of the same alert."""
    w = Window.partitionBy("rule", "subject").orderBy("at")
    x = log.withColumn("_next", F.lead("at").over(w)).withColumn("_next_event", F.lead("event").over(w))
    return x.where(F.col("event") == "OPEN").select(
        "rule", "subject", F.col("at").alias("opened_at"),
        F.when(F.col("_next_event") == "RESOLVE", F.col("_next")).alias("resolved_at"))

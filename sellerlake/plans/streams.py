"""Incremental (streaming) jobs over a landing folder, and the incremental posting-mart refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import alerts, pnl
from sellerlake.plans.model import Model
from sellerlake.plans.quality import EVAL_FIRST, EVAL_LAST
from sellerlake.sources.store import cut_lineage
from sellerlake.streaming import alerts as alert_stream
from sellerlake.streaming.finance import entry_schema, stream_finance
from sellerlake.streaming.marts import posting_mart_schema, stream_marts
from sellerlake.streaming.snapshots import snapshot_schema, stream_snapshots
from sellerlake.streaming.tables import run_dir

REFRESH_COLUMNS = ["connection_id", "posting_id", "posting_date", "seller_sku", "quantity", "revenue_amount",
                   "net_payout", "marketplace_pnl", "net_cogs", "status", "residual"]


def landing_glob(root: str, name: str) -> str:
    """A file-stream path for one landing: its folder, matched by a glob so files and folders both work."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def _landings(root: str) -> dict[str, str]:
    return {"WB": landing_glob(root, "wb_report_rows"), "OZON": landing_glob(root, "ozon_operations")}


def refresh_posting_pnl(spark: SparkSession, root: str, cutoff: str = "2024-10-01T00:00:00Z") -> DataFrame:
    """The posting mart built from lines landed before ``cutoff``, then refreshed with the later load."""
    m = Model(spark, root)
    cut = F.lit(cutoff).cast("timestamp")
    from sellerlake.operators import finance
    wb, oz = m.raw("wb_report_rows"), m.raw("ozon_operations")
    before = (finance.normalize_wb_finance(wb.where(F.col("loaded_at") < cut))[0]
              .unionByName(finance.normalize_ozon_finance(oz.where(F.col("loaded_at") < cut))[0]))
    base = cut_lineage(pnl.posting_pnl(before, m.shipment_lines, m.cost_history, m.catalog, m.connections))
    new_keys = (wb.where(F.col("loaded_at") >= cut).select(F.lit("WB").alias("_p"), F.col("rrd_id").cast("string").alias("entry_key"))
                .unionByName(oz.where(F.col("loaded_at") >= cut).select(F.lit("OZON").alias("_p"),
                                                                        F.col("operation_id").cast("string").alias("entry_key"))))
    all_entries = m.entries
    new = all_entries.join(new_keys.select("entry_key").distinct(), "entry_key", "left_semi")
    out = pnl.refresh_posting_pnl(base, all_entries, new, m.shipment_lines, m.cost_history, m.catalog, m.connections)
    return out.select(*REFRESH_COLUMNS)


STREAMED_ENTRY_COLUMNS = ["source_platform", "connection_id", "entry_key", "posting_id", "order_id", "marketplace_sku", "finance_date", "entry_type",
                          "attribution_level", "revenue_amount", "net_payout"]


def stream_finance_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream WB and Ozon finance landings into the canonical finance table and return its main columns."""
    work = work or run_dir(spark, "finance")
    return stream_finance(spark, _landings(root), work).table("finance", entry_schema(spark)).select(*STREAMED_ENTRY_COLUMNS)


def stream_snapshot_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream stock captures into the deduplicated snapshot history and return it."""
    work = work or run_dir(spark, "snapshots")
    return stream_snapshots(spark, landing_glob(root, "stock_captures"), work).table("snapshots", snapshot_schema(spark))


def stream_mart_refresh(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream finance loads, refreshing the marts after each; return the final posting mart."""
    work = work or run_dir(spark, "marts")
    release = stream_marts(spark, root, _landings(root), work)
    return release.table("posting_pnl", posting_mart_schema(Model(spark, root))).select(*REFRESH_COLUMNS)


def stream_alerts(spark: SparkSession, root: str, first: _dt.date = EVAL_FIRST, last: _dt.date = EVAL_LAST,
                  work: str | None = None) -> DataFrame:
    """Alert episodes from a stream of daily evaluations kept in an alert event log."""
    work = work or run_dir(spark, "alerts")
    m = Model(spark, root)
    days = (last - first).days + 1
    req = f"{work}/requests"
    for i in range(days):
        d = first + _dt.timedelta(days=i)
        spark.createDataFrame([(d,)], alert_stream.REQUEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{req}/{d.isoformat()}")
    # Violations of every evaluation in one sliding-window pass; each evaluation reads its slice.
    viol = cut_lineage(alerts.violations(m.ad_facts, m.entries, m.catalog, first, last))

    def violations_at(d: _dt.date) -> DataFrame:
        return viol.where(F.col("eval_date") == F.lit(d.isoformat()).cast("date"))

    events = alert_stream.stream_alerts(spark, f"{req}/*", work, violations_at, max_files_per_trigger=days)
    return alert_stream.episodes_from_events(events.current())

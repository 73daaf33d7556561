"""Mart refresh after each streamed finance load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlake.operators import ads, pnl, returns
from sellerlake.plans.model import Model
from sellerlake.sources.release import Release
from sellerlake.sources.store import cut_lineage
from sellerlake.streaming.finance import entry_schema, stream_finance


def stream_marts(spark: SparkSession, root: str, landings: dict[str, str], work: str,
                 max_files_per_trigger: int | None = None) -> Release:
    """Stream finance landings; after each batch refresh the posting mart incrementally and
    rebuild the product, returns and advertising marts.

    The ledger and all marts of a batch become visible together.  Other inputs (shipments, costs,
    catalogue, ads, returns) are read whole from ``root``.
    """
    m = Model(spark, root)
    lines, history, catalog, conns = m.shipment_lines, m.cost_history, m.catalog, m.connections
    schema = entry_schema(spark)
    posting_schema = posting_mart_schema(m)

    def refresh(release: Release, batch: DataFrame) -> None:
        entries = release.table("finance", schema).drop("source_platform")
        mart = release.table("posting_pnl", posting_schema)
        fresh = cut_lineage(pnl.refresh_posting_pnl(mart, entries, batch.drop("source_platform"), lines, history, catalog, conns))
        release.stage("posting_pnl", fresh)
        release.stage("product_pnl", pnl.product_pnl(fresh, entries, m.ad_facts, catalog))
        release.stage("returns_mart", returns.returns_mart(m.return_facts, lines))
        release.stage("ad_mart", ads.ad_product_mart(m.ad_facts, entries, catalog))

    return stream_finance(spark, landings, work, max_files_per_trigger, on_batch=refresh)


def posting_mart_schema(m: Model):
    none = m.spark.createDataFrame([], entry_schema(m.spark)).drop("source_platform")
    return pnl.posting_pnl(none, m.shipment_lines, m.cost_history, m.catalog, m.connections).schema

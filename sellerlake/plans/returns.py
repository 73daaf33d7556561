"""Returns jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators import returns
from sellerlake.plans import paging
from sellerlake.plans.model import Model


def build_returns_mart(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns per connection and SKU with top reason, sales and rate."""
    return Model(spark, root).returns_mart


def returns_mart_fast(spark: SparkSession, root: str) -> DataFrame:
    """The returns mart with a sketch-based distinct-reason estimate for very large histories."""
    m = Model(spark, root)
    return returns.returns_mart(m.return_facts, m.shipment_lines, exact_distinct=False).drop("return_amount")


def returns_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly return totals per workspace with pooled rate and rate change."""
    m = Model(spark, root)
    return returns.returns_summary(m.returns_mart, m.connections)


def return_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Top ten return reasons per workspace and month."""
    m = Model(spark, root)
    return returns.return_reasons(m.return_facts, m.connections)


def returns_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returned and sold units per workspace."""
    m = Model(spark, root)
    return returns.returns_trend(m.return_facts, m.shipment_lines, m.connections)


def returns_by_product(spark: SparkSession, root: str, workspace_id: int = 1, period: int = 202412,
                       limit: int = 50, offset: int = 0) -> DataFrame:
    """Labelled monthly return rows for a workspace, highest rate first."""
    m = Model(spark, root)
    conns = m.connections.where(F.col("workspace_id") == workspace_id).select("connection_id")
    labels = (m.catalog.groupBy("connection_id", "marketplace_sku")
              .agg(F.min_by(F.struct("seller_sku", "name"), "offer_id").alias("l"))
              .select("connection_id", "marketplace_sku", "l.seller_sku", "l.name"))
    rows = (m.returns_mart.where(F.col("period") == period).join(F.broadcast(conns), "connection_id", "left_semi")
            .join(labels, ["connection_id", "marketplace_sku"], "left"))
    p = paging.page(rows, [F.col("return_rate_pct").desc_nulls_last(), "connection_id", "marketplace_sku"],
                    limit, offset)
    return p.select("connection_id", "marketplace_sku", "seller_sku", "name", "returned_units", "sold_units",
                    "return_rate_pct", "top_reason", "total_rows")

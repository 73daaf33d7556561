"""Profit-and-loss jobs and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.money import money
from sellerlake.operators import pnl
from sellerlake.operators.finance import COSTS
from sellerlake.plans import paging
from sellerlake.plans.model import Model


def build_posting_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Per-posting P&L mart."""
    return Model(spark, root).posting_pnl.select(*pnl.POSTING_PNL_COLUMNS)


def build_product_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly product P&L mart with account-level rows."""
    return Model(spark, root).product_pnl.select(*pnl.PRODUCT_PNL_COLUMNS)


def pnl_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly P&L totals per workspace with month-on-month deltas."""
    m = Model(spark, root)
    return pnl.pnl_summary(m.product_pnl, m.posting_pnl, m.connections)


def cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The eight marketplace cost kinds per workspace-month with shares."""
    m = Model(spark, root)
    return pnl.cost_breakdown(m.product_pnl, m.connections)


def pnl_trend(spark: SparkSession, root: str) -> DataFrame:
    """P&L per day, Sunday-start week and month for each workspace."""
    m = Model(spark, root)
    return pnl.pnl_trend(m.product_pnl, m.posting_pnl, m.connections)


def pnl_by_product(spark: SparkSession, root: str, workspace_id: int = 1, period: int = 202412,
                   platform: str | None = None, search: str | None = None, limit: int = 50,
                   offset: int = 0) -> DataFrame:
    """A filtered, sorted page of PRODUCT rows of the monthly P&L for one workspace."""
    m = Model(spark, root)
    conns = m.connections.where(F.col("workspace_id") == workspace_id)
    if platform:
        conns = conns.where(F.col("platform") == platform)
    names = (m.catalog.groupBy("connection_id", "seller_sku")
             .agg(F.min_by("name", "offer_id").alias("product_name")))
    rows = (m.product_pnl.where((F.col("attribution_level") == "PRODUCT") & (F.col("period") == period))
            .join(F.broadcast(conns.select("connection_id")), "connection_id", "left_semi")
            .join(names, ["connection_id", "seller_sku"], "left"))
    if search:
        s = search.lower()
        rows = rows.where(F.lower(F.col("seller_sku")).contains(s) | F.lower(F.col("product_name")).contains(s))
    page = paging.page(rows, [F.col("revenue_amount").desc_nulls_last(), "connection_id", "seller_sku"], limit, offset)
    return page.select("connection_id", "seller_sku", "product_name", "revenue_amount", "marketplace_pnl",
                       "net_cogs", "advertising", "full_pnl", "status", "total_rows")


def pnl_by_posting(spark: SparkSession, root: str, workspace_id: int = 1,
                   date_from: _dt.date = _dt.date(2024, 12, 1), date_to: _dt.date = _dt.date(2024, 12, 31),
                   seller_sku: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """A filtered, sorted page of posting P&L rows for one workspace and date range."""
    m = Model(spark, root)
    rows = m.posting_pnl.where((F.col("workspace_id") == workspace_id)
                               & F.col("posting_date").between(F.lit(str(date_from)).cast("date"),
                                                               F.lit(str(date_to)).cast("date")))
    if seller_sku:
        rows = rows.where(F.col("seller_sku") == seller_sku)
    page = paging.page(rows, [F.col("posting_date").desc_nulls_last(), "connection_id", "posting_id"], limit, offset)
    return page.select("connection_id", "posting_id", "posting_date", "seller_sku", "revenue_amount",
                       "marketplace_pnl", "net_cogs", "status", "residual", "total_rows")


def posting_details(spark: SparkSession, root: str, postings: list[tuple[int, str]] | None = None,
                    connection_id: int = 1, day: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Posting headers with their signed total costs and every ledger entry behind them.

    ``postings`` lists (connection_id, posting_id); by default every posting
    of ``connection_id`` dated ``day``.
    """
    m = Model(spark, root)
    mart = m.posting_pnl
    if postings:
        wanted = spark.createDataFrame(postings, "connection_id long, posting_id string")
        head = mart.join(F.broadcast(wanted), ["connection_id", "posting_id"], "left_semi")
    else:
        head = mart.where((F.col("connection_id") == connection_id)
                          & (F.col("posting_date") == F.lit(str(day)).cast("date")))
    head = head.select("connection_id", "posting_id", "revenue_amount", "marketplace_pnl", "net_cogs", "status",
                       money(sum((F.col(c) for c in COSTS[1:]), F.col(COSTS[0]))).alias("total_costs"))
    e = m.entries.where(F.col("posting_id").isNotNull()).select(
        "connection_id", "posting_id", "entry_key", "finance_date", "entry_type",
        F.col("revenue_amount").alias("entry_revenue"), F.col("net_payout").alias("entry_payout"))
    j = e.join(head, ["connection_id", "posting_id"], "inner")
    w = Window.partitionBy("connection_id", "posting_id").orderBy("finance_date", "entry_key")
    return j.select("connection_id", "posting_id", F.row_number().over(w).alias("entry_rank"), "entry_key",
                    "finance_date", "entry_type", "entry_revenue", "entry_payout", "revenue_amount", "total_costs",
                    "marketplace_pnl", "net_cogs", "status")

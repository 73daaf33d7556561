"""Inventory jobs and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.functions.money import money
from sellerlake.operators import inventory
from sellerlake.plans import paging
from sellerlake.plans.model import Model


def build_inventory_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per listing and warehouse: stock, velocity, cover, risk, frozen capital, replenishment."""
    return Model(spark, root).inventory_mart


def inventory_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace: listings tracked, rows per risk level and total frozen capital."""
    m = Model(spark, root)
    conn = F.broadcast(m.connections.select("connection_id", "workspace_id"))
    return m.inventory_mart.join(conn, "connection_id").groupBy("workspace_id").agg(
        F.count_distinct("offer_id").alias("offers"),
        F.count_if(F.col("risk") == "CRITICAL").alias("critical_rows"),
        F.count_if(F.col("risk") == "WARNING").alias("warning_rows"),
        F.count_if(F.col("risk") == "NORMAL").alias("normal_rows"),
        money(F.coalesce(F.sum("frozen_capital"), F.lit(0))).alias("frozen_capital"))


def top_critical_stock(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most urgent CRITICAL rows per workspace, least cover first (nulls first)."""
    m = Model(spark, root)
    conn = F.broadcast(m.connections.select("connection_id", "workspace_id"))
    rows = m.inventory_mart.where(F.col("risk") == "CRITICAL").join(conn, "connection_id")
    w = Window.partitionBy("workspace_id").orderBy(F.col("cover_days").asc_nulls_first(), "stock", "offer_id",
                                                   "warehouse_key")
    top = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(m.catalog.select("offer_id", "name"), "offer_id", "left").select(
        "workspace_id", F.col("rank").cast("int"), "offer_id", "warehouse_key", "name", "stock", "cover_days")


def inventory_by_product(spark: SparkSession, root: str, workspace_id: int = 1,
                         risks: list[str] | None = ("CRITICAL", "WARNING"), limit: int = 100,
                         offset: int = 0) -> DataFrame:
    """Labelled inventory rows of a workspace filtered by risk levels, ascending cover."""
    m = Model(spark, root)
    conns = m.connections.where(F.col("workspace_id") == workspace_id).select("connection_id")
    rows = (m.inventory_mart.join(F.broadcast(conns), "connection_id", "left_semi")
            .where(F.col("risk").isin(list(risks or [])) if risks else F.lit(False))
            .join(m.catalog.select("offer_id", "seller_sku", "name", "brand", "category_name"), "offer_id", "left"))
    p = paging.page(rows, [F.col("cover_days").asc_nulls_last(), "offer_id", "warehouse_key"], limit, offset)
    return p.select("offer_id", "warehouse_key", "seller_sku", "name", "brand", "category_name", "stock",
                    "cover_days", "risk", "frozen_capital", "total_rows")


def stock_history_daily(spark: SparkSession, root: str, date_from: _dt.date = _dt.date(2024, 10, 3),
                        date_to: _dt.date = _dt.date(2024, 12, 31), offer_id: int | None = None) -> DataFrame:
    """Daily stock totals per listing from each warehouse's last snapshot of the day."""
    m = Model(spark, root)
    return inventory.daily_stock(m.stock_snapshots, F.lit(str(date_from)).cast("date"),
                                 F.lit(str(date_to)).cast("date"), offer_id)

"""Inventory analysis: stock, sales velocity, cover, risk, frozen capital and replenishment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.money import money, rnd
from sellerlake.operators.catalog import latest_stock
from sellerlake.operators.costs import cost_as_of

RISK_RANK = {"CRITICAL": 3, "WARNING": 2, "NORMAL": 1}


def risk_rank(col: Column) -> Column:
    return F.when(col == "CRITICAL", 3).when(col == "WARNING", 2).when(col == "NORMAL", 1)


def rank_risk(col: Column) -> Column:
    return F.when(col == 3, "CRITICAL").when(col == 2, "WARNING").when(col == 1, "NORMAL")


def sold_units_between(lines: DataFrame, start: Column, end_inclusive: Column, name: str = "units") -> DataFrame:
    """Sale-line units per (connection_id, marketplace_sku) with order_date in ``[start, end]``."""
    return (lines.where(F.col("is_sale") & F.col("order_date").between(start, end_inclusive))
            .groupBy("connection_id", F.col("sku").cast("string").alias("marketplace_sku"))
            .agg(F.sum("quantity").cast("long").alias(name)))


def inventory_mart(snapshots: DataFrame, lines: DataFrame, catalog: DataFrame, history: DataFrame, as_of: Column,
                   lead_days: int = 7, target_days: int = 30, window_days: int = 14) -> DataFrame:
    """Per (offer_id, warehouse_key): latest stock before ``as_of`` and its outlook.

    Velocity v is the listing's sold units over the dates ``as_of - window``
    through ``as_of`` divided by ``window``.  Cover is stock / v.  Risk is
    CRITICAL with no stock or cover under the lead time, WARNING under twice
    it.  Frozen capital values stock above ``v × target`` at unit cost;
    replenishment is the shortfall below it.  Integer arithmetic keeps the
    truncations exact.
    """
    as_of_date = F.to_date(as_of)
    stock = latest_stock(snapshots, before=as_of).select(
        "offer_id", "warehouse_key", "connection_id", "captured_at", F.col("available").alias("stock"))
    listing = catalog.select("offer_id", "workspace_id", "seller_sku", "marketplace_sku")
    units = sold_units_between(lines, F.date_sub(as_of_date, window_days), as_of_date)
    s = (stock.join(listing, "offer_id", "left").join(units, ["connection_id", "marketplace_sku"], "left")
         .withColumn("units", F.coalesce("units", F.lit(0))))
    s = cost_as_of(s, history, as_of_date)
    st = F.col("stock").cast("long")
    u = F.col("units")
    wd, td = F.lit(window_days), F.lit(target_days)
    cover = F.when(st == 0, F.lit(0).cast("decimal(18,1)")).when(
        u > 0, rnd(F.try_divide((st * wd).cast("decimal(20,0)"), u.cast("decimal(20,0)")), 1))
    velocity = rnd(F.try_divide(u.cast("decimal(20,0)"), wd.cast("decimal(20,0)")), 2)
    excess = st * wd - u * td  # (stock − v·T) × window
    frozen_units = F.when(excess > 0, F.floor(excess / wd)).otherwise(F.lit(0))
    short = u * td - st * wd
    replenish = F.when(u > 0, F.greatest(F.lit(0), F.when(short > 0, F.floor(short / wd)).otherwise(F.lit(0))))
    risk = (F.when((st == 0) | (F.col("cover_days") < lead_days), "CRITICAL")
            .when(F.col("cover_days") < 2 * lead_days, "WARNING").otherwise("NORMAL"))
    out = (s.withColumn("cover_days", cover).withColumn("velocity", velocity)
           .withColumn("risk", risk)
           .withColumn("frozen_capital", F.when(F.col("unit_cost").isNotNull(),
                                                money(frozen_units * F.col("unit_cost"))))
           .withColumn("replenish_units", replenish.cast("int")))
    return out.select("offer_id", "warehouse_key", "connection_id", "captured_at", F.col("stock").cast("int"),
                      "velocity", "cover_days", "risk", "unit_cost", "frozen_capital", "replenish_units")


def daily_stock(snapshots: DataFrame, date_from: Column, date_to: Column, offer_id: int | None = None) -> DataFrame:
    """Per (offer_id, captured_date): stock summed over warehouses' last snapshot of the day."""
    s = snapshots.where(F.col("captured_date").between(date_from, date_to))
    if offer_id is not None:
        s = s.where(F.col("offer_id") == offer_id)
    from sellerlake.sources.store import latest_by
    last = latest_by(s.select("offer_id", "warehouse_key", "captured_date", "captured_at", "available", "reserved"),
                     ["offer_id", "warehouse_key", "captured_date"], ["captured_at"])
    return last.groupBy("offer_id", "captured_date").agg(
        F.sum("available").cast("long").alias("total_available"),
        F.sum("reserved").cast("long").alias("total_reserved"),
        F.count(F.lit(1)).cast("int").alias("warehouses"))

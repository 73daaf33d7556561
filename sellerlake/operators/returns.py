"""Returns analysis: the monthly returns mart and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import period, prev_period
from sellerlake.functions.money import money, nz, ratio, rnd


def sold_by_month(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("is_sale"))
            .groupBy("connection_id", F.col("sku").cast("string").alias("marketplace_sku"),
                     period(F.col("order_date")).alias("period"))
            .agg(F.sum("quantity").cast("long").alias("sold_units")))


def returns_mart(returns: DataFrame, lines: DataFrame, exact_distinct: bool = True) -> DataFrame:
    """Per (connection_id, marketplace_sku, period) with a return: counts, top reason, sales and rate.

    Returns and sales are aggregated separately before the join.  With
    ``exact_distinct=False`` the distinct-reason count is a mergeable HLL
    sketch estimate instead of an exact count.
    """
    r = returns.withColumn("period", period(F.col("return_date")))
    distinct = (F.count_distinct("reason").alias("distinct_reasons") if exact_distinct else
                F.hll_sketch_estimate(F.hll_sketch_agg("reason", 12)).cast("double").alias("distinct_reasons_est"))
    g = r.groupBy("connection_id", "marketplace_sku", "period").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("quantity").cast("long").alias("returned_units"),
        money(F.sum("amount")).alias("return_amount"),
        F.mode("reason", True).alias("top_reason"),
        distinct)
    j = g.join(sold_by_month(lines), ["connection_id", "marketplace_sku", "period"], "left")
    rate = F.when(F.col("sold_units") > 0, ratio(F.col("returned_units"), F.col("sold_units"), 2, 100))
    cols = ["connection_id", "marketplace_sku", "period", "return_count", "returned_units", "return_amount",
            "top_reason", "distinct_reasons" if exact_distinct else "distinct_reasons_est", "sold_units"]
    return j.select(*cols, rate.alias("return_rate_pct"))


def returns_summary(mart: DataFrame, connections: DataFrame) -> DataFrame:
    """Monthly return totals per workspace with pooled rate, leading reason and rate change."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    m = mart.join(conn, "connection_id")
    g = m.groupBy("workspace_id", "period").agg(
        F.sum("return_count").cast("long").alias("returns"),
        F.sum("returned_units").cast("long").alias("returned_units"),
        money(F.sum("return_amount")).alias("return_amount"),
        F.sum(nz(F.col("sold_units"))).cast("long").alias("sold_units"),
        F.mode("top_reason", True).alias("top_reason"),
        F.count(F.lit(1)).alias("products_with_returns"))
    g = g.withColumn("return_rate_pct",
                     F.when(F.col("sold_units") > 0, ratio(F.col("returned_units"), F.col("sold_units"), 2, 100)))
    prev = g.select(F.col("workspace_id").alias("_pw"), F.col("period").alias("_pp"), F.col("return_rate_pct").alias("_prev_rate"))
    j = g.join(prev, (F.col("workspace_id") == F.col("_pw")) & (F.col("_pp") == prev_period(F.col("period"))), "left")
    return j.select("workspace_id", "period", "returns", "returned_units", "return_amount", "sold_units",
                    "return_rate_pct", "top_reason", "products_with_returns",
                    rnd(F.col("return_rate_pct") - F.col("_prev_rate"), 2).alias("rate_change_pts"))


def return_reasons(returns: DataFrame, connections: DataFrame, top: int = 10) -> DataFrame:
    """Top return reasons per workspace and month with counts, units, amount, products and share."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    r = returns.join(conn, "connection_id").select(
        "workspace_id", period(F.col("return_date")).alias("period"),
        F.coalesce("reason", F.lit("UNKNOWN")).alias("reason"), "quantity", "amount", "connection_id",
        "marketplace_sku")
    g = r.groupBy("workspace_id", "period", "reason").agg(
        F.count(F.lit(1)).alias("return_count"), F.sum("quantity").cast("long").alias("units"),
        money(F.sum("amount")).alias("amount"),
        F.count_distinct("connection_id", "marketplace_sku").alias("products"))
    w = Window.partitionBy("workspace_id", "period").orderBy(F.col("return_count").desc(), "reason")
    kept = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    tot = Window.partitionBy("workspace_id", "period")
    return kept.select("workspace_id", "period", F.col("rank").cast("int"), "reason", "return_count", "units",
                       "amount", "products",
                       rnd(F.col("return_count") * F.lit(100).cast("decimal(20,4)")
                           / F.sum("return_count").over(tot), 1).alias("share_pct"))


def returns_trend(returns: DataFrame, lines: DataFrame, connections: DataFrame) -> DataFrame:
    """Monthly returned and sold units per workspace, keeping months present on either side."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    ret = (returns.join(conn, "connection_id")
           .groupBy("workspace_id", F.trunc("return_date", "month").alias("month"))
           .agg(F.sum("quantity").cast("long").alias("returned_units")))
    sold = (lines.where(F.col("is_sale")).join(conn, "connection_id")
            .groupBy("workspace_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("quantity").cast("long").alias("sold_units")))
    j = ret.join(sold, ["workspace_id", "month"], "full_outer").select(
        "workspace_id", "month", F.coalesce("returned_units", F.lit(0)).cast("long").alias("returned_units"),
        F.coalesce("sold_units", F.lit(0)).cast("long").alias("sold_units"))
    return j.withColumn("return_rate_pct", F.when(F.col("sold_units") > 0,
                                                  ratio(F.col("returned_units"), F.col("sold_units"), 2, 100)))

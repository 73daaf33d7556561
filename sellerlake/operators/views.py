"""Operational views: the offer grid, its metrics and KPIs, saved-view paging, export, search and queues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.money import money, ratio, rnd
from sellerlake.operators.inventory import rank_risk, risk_rank
from sellerlake.sources.store import latest_by

PENDING_STATUSES = ["PENDING_APPROVAL", "APPROVED", "SCHEDULED", "EXECUTING", "RECONCILIATION_PENDING"]


def offer_grid(catalog: DataFrame, signals_: DataFrame, resolved: DataFrame, decisions: DataFrame,
               actions: DataFrame, connections: DataFrame, as_of: Column, stale_hours: int = 4) -> DataFrame:
    """One operational row per listing."""
    sig = signals_.select("offer_id", F.col("current_price").alias("price"), F.col("cogs").alias("cost"),
                          F.col("available_stock").alias("stock"), F.col("promo_active").alias("in_promo"))
    act = latest_by(actions.select("offer_id", "created_at", "action_id", "status"), ["offer_id"],
                    ["created_at", "action_id"]).select("offer_id", F.col("status").alias("action_status"))
    sync = (connections.select("connection_id", F.explode("sync").alias("s")).groupBy("connection_id")
            .agg(F.min("s.last_success_at").alias("oldest_sync_at")))
    x = (catalog.select("offer_id", "connection_id", "seller_sku", "name", "brand", "status")
         .join(sig, "offer_id", "left").join(resolved.select("offer_id", "policy_id"), "offer_id", "left")
         .join(decisions.select("offer_id", "decision"), "offer_id", "left").join(act, "offer_id", "left")
         .join(F.broadcast(sync), "connection_id", "left"))
    margin = F.when(F.col("price").isNotNull() & F.col("cost").isNotNull() & (F.col("price") != 0),
                    ratio(F.col("price") - F.col("cost"), F.col("price"), 2, 100))
    stale = F.col("oldest_sync_at").isNull() | (F.col("oldest_sync_at") < as_of - F.expr(f"INTERVAL {stale_hours} HOURS"))
    return x.select("offer_id", "connection_id", "seller_sku", "name", "brand", "status", "price", "cost",
                    margin.alias("margin_pct"), "stock", "policy_id", "decision", "action_status",
                    F.coalesce("in_promo", F.lit(False)).alias("in_promo"), "oldest_sync_at", stale.alias("stale"))


def offer_metrics(catalog: DataFrame, inv_mart: DataFrame, postings: DataFrame, returns_mart: DataFrame,
                  ad_mart: DataFrame, as_of_date: Column, days: int = 30) -> DataFrame:
    """Per listing analytics for the grid, starting from listings so those without stock still appear."""
    inv = inv_mart.groupBy("offer_id").agg(
        F.min("cover_days").alias("min_cover"), rank_risk(F.max(risk_rank(F.col("risk")))).alias("worst_risk"),
        F.max("velocity").alias("velocity_14d"))
    p = (postings.where((F.col("posting_date") >= F.date_sub(as_of_date, days)) & (F.col("posting_date") < as_of_date))
         .groupBy("connection_id", "seller_sku")
         .agg(money(F.sum("revenue_amount")).alias("revenue_30d"), money(F.sum("net_payout")).alias("payout_30d")))
    ret = (returns_mart.groupBy("connection_id", "marketplace_sku")
           .agg(F.max_by("return_rate_pct", "period").alias("return_rate_pct")))
    ad = (ad_mart.groupBy("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku"))
          .agg(F.max_by(F.struct("drr_pct", "cpo"), "period").alias("a"))
          .select("connection_id", "marketplace_sku", "a.drr_pct", "a.cpo"))
    x = (catalog.select("offer_id", "connection_id", "seller_sku", "marketplace_sku").join(inv, "offer_id", "left")
         .join(p, ["connection_id", "seller_sku"], "left").join(ret, ["connection_id", "marketplace_sku"], "left")
         .join(ad, ["connection_id", "marketplace_sku"], "left"))
    return x.select("offer_id", "min_cover", "worst_risk", "revenue_30d", "payout_30d", "velocity_14d",
                    "return_rate_pct", "drr_pct", "cpo")


def grid_kpis(grid: DataFrame, metrics: DataFrame, actions: DataFrame, entries: DataFrame, connections: DataFrame,
              as_of_date: Column, days: int = 30) -> DataFrame:
    """Per workspace: listings, mean margin, pending actions, critical listings and 30-day revenue change."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    g = grid.join(metrics.select("offer_id", "worst_risk"), "offer_id", "left").join(conn, "connection_id").groupBy(
        "workspace_id").agg(F.count(F.lit(1)).alias("offers"), rnd(F.avg("margin_pct"), 2).alias("mean_margin_pct"),
                            F.count_if(F.col("worst_risk") == "CRITICAL").alias("critical_offers"))
    pend = (actions.where(F.col("status").isin(PENDING_STATUSES)).join(conn, "connection_id").groupBy("workspace_id")
            .agg(F.count(F.lit(1)).alias("pending_actions")))
    e = entries.where(F.col("attribution_level").isin("POSTING", "PRODUCT")).join(conn, "connection_id")
    cur = (F.col("finance_date") >= F.date_sub(as_of_date, days)) & (F.col("finance_date") < as_of_date)
    prev = (F.col("finance_date") >= F.date_sub(as_of_date, 2 * days)) & (F.col("finance_date") < F.date_sub(as_of_date, days))
    rev = e.groupBy("workspace_id").agg(money(F.coalesce(F.sum(F.when(cur, F.col("revenue_amount"))), F.lit(0))).alias("revenue_30d"),
                                        money(F.coalesce(F.sum(F.when(prev, F.col("revenue_amount"))), F.lit(0))).alias("prev_revenue"))
    x = g.join(pend, "workspace_id", "left").join(rev, "workspace_id", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    x = (x.withColumn("pending_actions", F.coalesce("pending_actions", F.lit(0)).cast("long"))
         .withColumn("revenue_30d", F.coalesce("revenue_30d", zero)).withColumn("prev_revenue", F.coalesce("prev_revenue", zero)))
    return x.select("workspace_id", "offers", "mean_margin_pct", "pending_actions", "critical_offers", "revenue_30d",
                    "prev_revenue",
                    F.when(F.col("prev_revenue") != 0, ratio(F.col("revenue_30d") - F.col("prev_revenue"),
                                                             F.abs("prev_revenue"), 2, 100)).alias("revenue_change_pct"))


GRID_SORT_KEYS = ("margin_pct", "price", "stock", "name")


def filter_grid(grid: DataFrame, connections: DataFrame, workspace_id: int, statuses=("ACTIVE",),
                margin_range=(None, 30), stale: bool | None = None, text: str | None = "a") -> DataFrame:
    """Rows of a workspace meeting every given filter; an empty list filter matches nothing."""
    conns = connections.where(F.col("workspace_id") == workspace_id).select("connection_id")
    g = grid.join(F.broadcast(conns), "connection_id", "left_semi")
    if statuses is not None:
        g = g.where(F.col("status").isin(list(statuses))) if len(statuses) else g.where(F.lit(False))
    lo, hi = margin_range if margin_range else (None, None)
    if lo is not None:
        g = g.where(F.col("margin_pct") >= lo)
    if hi is not None:
        g = g.where(F.col("margin_pct") <= hi)
    if stale is not None:
        g = g.where(F.col("stale") == F.lit(stale))
    if text:
        t = text.lower()
        g = g.where(F.lower(F.col("seller_sku")).contains(t) | F.lower(F.col("name")).contains(t))
    return g


def grid_order(sort: str = "margin_pct", ascending: bool = True) -> list:
    key = sort if sort in GRID_SORT_KEYS else "offer_id"
    c = F.col(key)
    return [c.asc_nulls_last() if ascending else c.desc_nulls_last(), F.col("offer_id").asc()]


def search(catalog: DataFrame, offers: DataFrame, connections: DataFrame, workspace_id: int, text: str,
           k: int = 10) -> DataFrame:
    """First ``k`` listings whose seller code, name or a barcode contains ``text`` (case-insensitive)."""
    conns = connections.where(F.col("workspace_id") == workspace_id).select("connection_id")
    latest = latest_by(offers.select("offer_id", "captured_at", "barcodes"), ["offer_id"], ["captured_at"])
    t = text.lower()
    x = (catalog.join(F.broadcast(conns), "connection_id", "left_semi").join(latest.select("offer_id", "barcodes"), "offer_id", "left")
         .where(F.lower("seller_sku").contains(t) | F.lower("name").contains(t)
                | F.exists(F.coalesce("barcodes", F.array().cast("array<string>")), lambda b: F.lower(b).contains(t))))
    from sellerlake.plans.paging import page
    return page(x, [F.col("name").asc_nulls_last(), F.col("offer_id")], k, 0, number_col="rank").select(
        F.col("rank").cast("int"), "offer_id", "seller_sku", "name")


def search_entities(catalog: DataFrame, offers: DataFrame, policies: DataFrame, queues: DataFrame, texts: list[str], k: int = 10) -> DataFrame:
    """The first ``k`` listings, policies and queues of every workspace whose name contains each text.

    Listings are also found by marketplace SKU, seller code and barcode.  Case doesn't matter.  Kinds
    are ranked apart, by name and then id.
    """
    barcodes = latest_by(offers.select("offer_id", "captured_at", "barcodes"), ["offer_id"], ["captured_at"]).select("offer_id", "barcodes")
    codes = F.array_compact(F.concat(F.array("marketplace_sku", "seller_sku", "name"), F.coalesce("barcodes", F.array().cast("array<string>"))))
    found = [catalog.join(barcodes, "offer_id", "left").select("workspace_id", F.lit("OFFER").alias("kind"), F.col("offer_id").alias("entity_id"), "name", codes.alias("codes"))]
    for kind, table, key in (("POLICY", policies, "policy_id"), ("QUEUE", queues, "queue_id")):
        found.append(table.select("workspace_id", F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "name", F.array("name").alias("codes")))
    every = found[0].unionByName(found[1]).unionByName(found[2])
    wanted = F.filter(F.array(*map(F.lit, texts)), lambda t: F.exists("codes", lambda c: F.contains(F.lower(c), F.lower(t))))
    hits = every.select("workspace_id", F.explode(wanted).alias("text"), "kind", "entity_id", "name")
    order = Window.partitionBy("workspace_id", "text", "kind").orderBy("name", "entity_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("workspace_id", "text", "kind", "rank", "entity_id", "name")

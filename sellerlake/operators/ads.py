"""Advertising: nested campaign statistics → daily facts, the monthly ad mart, reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import period
from sellerlake.functions.money import MONEY, money, nz, pos_ratio, ratio, rnd
from sellerlake.sources.store import latest_by


def ad_facts(stats: DataFrame) -> DataFrame:
    """Daily facts per (advert_id, ad_date, nm_id) from overlapping campaign fetches.

    Each campaign day is taken from the latest fetch that contains it, and the
    per-app rows of that day are summed.
    """
    days = stats.select("advert_id", "connection_id", "fetched_at", F.explode("days").alias("d")).select(
        "advert_id", "connection_id", "fetched_at",
        F.try_to_date(F.substring(F.col("d.date"), 1, 10), "yyyy-MM-dd").alias("ad_date"), F.col("d.apps").alias("apps"))
    latest = days.groupBy("advert_id", "ad_date").agg(F.max("fetched_at").alias("fetched_at"))
    chosen = days.join(latest, ["advert_id", "ad_date", "fetched_at"], "left_semi")
    nms = (chosen.select("advert_id", "connection_id", "ad_date", F.explode("apps").alias("a"))
           .select("advert_id", "connection_id", "ad_date", F.explode("a.nms").alias("n")))
    g = nms.groupBy("advert_id", "ad_date", F.col("n.nm_id").alias("nm_id")).agg(
        F.first("connection_id").alias("connection_id"),
        F.sum(nz(F.col("n.views"))).cast("long").alias("views"),
        F.sum(nz(F.col("n.clicks"))).cast("long").alias("clicks"),
        money(F.sum(nz(F.col("n.sum")))).alias("spend"),
        F.sum(nz(F.col("n.orders"))).cast("long").alias("orders"),
        F.sum(nz(F.col("n.shks"))).cast("long").alias("ordered_units"),
        money(F.sum(nz(F.col("n.sum_price")))).alias("ordered_revenue"),
        F.sum(nz(F.col("n.canceled"))).cast("long").alias("canceled"))
    zero = F.lit(0).cast("decimal(18,2)")
    return g.select(
        "advert_id", "connection_id", "ad_date", "nm_id", "views", "clicks", "spend", "orders", "ordered_units",
        "ordered_revenue", "canceled",
        F.coalesce(ratio(F.col("clicks"), F.col("views"), 2, 100), zero).alias("ctr_pct"),
        F.coalesce(ratio(F.col("spend"), F.col("clicks"), 2), zero).alias("cpc"))


def campaigns(stats: DataFrame) -> DataFrame:
    """Campaign dimension: each campaign's latest fetch (name, status, bid)."""
    return latest_by(stats.select("advert_id", "connection_id", "campaign_name", "campaign_status", "bid",
                                  "fetched_at"), ["advert_id"], ["fetched_at"])


def msku_lookup(catalog: DataFrame) -> DataFrame:
    """(connection_id, nm_id) → seller SKU and offer of the lowest listing with that marketplace SKU."""
    return (catalog.where(F.col("marketplace_sku").isNotNull())
            .groupBy("connection_id", F.col("marketplace_sku").alias("_msku"))
            .agg(F.min_by("seller_sku", "offer_id").alias("seller_sku"), F.min("offer_id").alias("offer_id")))


def sku_revenue(entries: DataFrame, start=None, end=None, by_period: bool = False) -> DataFrame:
    """Revenue of POSTING and PRODUCT entries per (connection_id, seller_sku[, period]) in ``[start, end)``."""
    e = entries.where(F.col("attribution_level").isin("POSTING", "PRODUCT") & F.col("seller_sku").isNotNull())
    if start is not None:
        e = e.where((F.col("finance_date") >= start) & (F.col("finance_date") < end))
    keys = ["connection_id", "seller_sku"] + ([period(F.col("finance_date")).alias("period")] if by_period else [])
    return e.groupBy(*keys).agg(money(F.sum("revenue_amount")).alias("total_revenue"))


def ad_product_mart(facts: DataFrame, entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly ad metrics per (connection_id, nm_id, period) with DRR against the SKU's total revenue."""
    g = facts.groupBy("connection_id", "nm_id", period(F.col("ad_date")).alias("period")).agg(
        F.sum("views").cast("long").alias("views"), F.sum("clicks").cast("long").alias("clicks"),
        F.sum("orders").cast("long").alias("orders"), money(F.sum("spend")).alias("spend"),
        money(F.sum("ordered_revenue")).alias("ad_revenue"))
    lk = msku_lookup(catalog).drop("offer_id")
    g = g.withColumn("_msku", F.col("nm_id").cast("string")).join(lk, ["connection_id", "_msku"], "left").drop("_msku")
    rev = sku_revenue(entries, by_period=True)
    g = g.join(rev, ["connection_id", "seller_sku", "period"], "left").withColumn(
        "total_revenue", money(nz(F.col("total_revenue"))))
    return g.select(
        "connection_id", "nm_id", "period", "seller_sku", "views", "clicks", "orders", "spend", "ad_revenue",
        "total_revenue",
        pos_ratio(F.col("spend"), F.col("orders"), 2).alias("cpo"),
        pos_ratio(F.col("ad_revenue"), F.col("spend"), 2).alias("roas"),
        pos_ratio(F.col("spend"), F.col("clicks"), 2).alias("cpc"),
        pos_ratio(F.col("clicks"), F.col("views"), 4, 100).alias("ctr_pct"),
        pos_ratio(F.col("orders"), F.col("clicks"), 4, 100).alias("cr_pct"),
        pos_ratio(F.col("spend"), F.col("total_revenue"), 2, 100).alias("drr_pct"))


def window_sums(facts: DataFrame, keys: list, start, end, suffix: str = "") -> DataFrame:
    f = facts.where((F.col("ad_date") >= start) & (F.col("ad_date") < end))
    return f.groupBy(*keys).agg(
        money(F.sum("spend")).alias(f"spend{suffix}"), F.sum("orders").cast("long").alias(f"orders{suffix}"),
        money(F.sum("ordered_revenue")).alias(f"ad_revenue{suffix}"), F.sum("views").cast("long").alias(f"views{suffix}"),
        F.sum("clicks").cast("long").alias(f"clicks{suffix}"))


def campaign_dashboard(facts: DataFrame, camps: DataFrame, as_of_date, days: int = 7) -> DataFrame:
    """Spend, orders and DRR per campaign over ``[as_of - days, as_of)`` with a trend on the window before."""
    cur = window_sums(facts, ["advert_id"], F.date_sub(as_of_date, days), as_of_date)
    prev = window_sums(facts, ["advert_id"], F.date_sub(as_of_date, 2 * days), F.date_sub(as_of_date, days), "_p")
    zero = F.lit(0).cast(MONEY)
    j = camps.join(cur, "advert_id", "left").join(prev.select("advert_id", "spend_p"), "advert_id", "left")
    spend, pspend = F.coalesce("spend", zero), F.coalesce("spend_p", zero)
    trend = F.when(spend > pspend, "UP").when(spend < pspend, "DOWN").otherwise("FLAT")
    return j.select("advert_id", "connection_id", F.col("campaign_name").alias("name"),
                    F.col("campaign_status").alias("status"), spend.alias("spend"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("ad_revenue", zero).alias("ad_revenue"),
                    pos_ratio(F.coalesce("spend", zero), F.col("ad_revenue"), 2, 100).alias("drr_pct"),
                    pspend.alias("prev_spend"), trend.alias("trend"))


def cross_marketplace(mart: DataFrame, connections: DataFrame) -> DataFrame:
    """A seller SKU's monthly ad metrics per platform, side by side."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id", "platform"))
    g = (mart.where(F.col("seller_sku").isNotNull()).join(conn, "connection_id")
         .groupBy("workspace_id", "seller_sku", "period", "platform")
         .agg(money(F.sum("spend")).alias("spend"), money(F.sum("ad_revenue")).alias("ad_revenue"),
              F.sum("clicks").cast("long").alias("clicks"), F.sum("orders").cast("long").alias("orders"),
              money(F.sum("total_revenue")).alias("total_revenue")))
    return g.select("*", pos_ratio(F.col("spend"), F.col("total_revenue"), 2, 100).alias("drr_pct"),
                    pos_ratio(F.col("ad_revenue"), F.col("spend"), 2).alias("roas"))


def high_drr(facts: DataFrame, entries: DataFrame, catalog: DataFrame, as_of_date, threshold: float = 15,
             days: int = 7) -> DataFrame:
    """Seller SKUs whose ad spend over the last ``days`` exceeds ``threshold`` % of their revenue."""
    start = F.date_sub(as_of_date, days)
    lk = msku_lookup(catalog).drop("offer_id")
    spend = (facts.where((F.col("ad_date") >= start) & (F.col("ad_date") < as_of_date))
             .withColumn("_msku", F.col("nm_id").cast("string")).join(lk, ["connection_id", "_msku"], "inner")
             .where(F.col("seller_sku").isNotNull())
             .groupBy("connection_id", "seller_sku").agg(money(F.sum("spend")).alias("spend")))
    rev = sku_revenue(entries, start, as_of_date).withColumnRenamed("total_revenue", "revenue")
    j = spend.join(rev, ["connection_id", "seller_sku"], "inner").where((F.col("spend") > 0) & (F.col("revenue") > 0))
    j = j.withColumn("drr_pct", ratio(F.col("spend"), F.col("revenue"), 2, 100))
    return j.where(F.col("drr_pct") > threshold).select("connection_id", "seller_sku", "spend", "revenue", "drr_pct")


def inefficient_campaigns(facts: DataFrame, as_of_date, days: int = 7, min_spend: int = 1000) -> DataFrame:
    """Campaigns with at least ``min_spend`` over the window and CTR < 1 % or CR < 2 %."""
    g = facts.where((F.col("ad_date") >= F.date_sub(as_of_date, days)) & (F.col("ad_date") < as_of_date)).groupBy(
        "advert_id").agg(F.first("connection_id").alias("connection_id"), money(F.sum("spend")).alias("spend"),
                         F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"))
    zero = F.lit(0).cast("decimal(18,2)")
    g = g.select("advert_id", "connection_id", "spend",
                 F.coalesce(ratio(F.col("clicks"), F.col("views"), 2, 100), zero).alias("ctr_pct"),
                 F.coalesce(ratio(F.col("orders"), F.col("clicks"), 2, 100), zero).alias("cr_pct"))
    return g.where((F.col("spend") >= min_spend) & ((F.col("ctr_pct") < 1) | (F.col("cr_pct") < 2)))


def ads_without_stock(facts: DataFrame, snapshots: DataFrame, catalog: DataFrame, camps: DataFrame, day) -> DataFrame:
    """SKUs with ad spend on ``day`` while some warehouse of a matching listing shows zero stock.

    Only connections with a campaign whose latest fetch is ACTIVE count.
    """
    from sellerlake.operators.catalog import latest_stock
    spend = (facts.where(F.col("ad_date") == day).groupBy("connection_id", "nm_id")
             .agg(money(F.sum("spend")).alias("spend")).where(F.col("spend") > 0))
    end = F.date_add(day, 1).cast("timestamp")
    zero = (latest_stock(snapshots, before=end).where(F.col("available") == 0)
            .join(catalog.select("offer_id", "marketplace_sku"), "offer_id")
            .groupBy("connection_id", F.col("marketplace_sku").alias("_msku"))
            .agg(F.count(F.lit(1)).cast("int").alias("zero_warehouses")))
    active = camps.where(F.upper("campaign_status") == "ACTIVE").select("connection_id").distinct()
    return (spend.withColumn("_msku", F.col("nm_id").cast("string"))
            .join(zero, ["connection_id", "_msku"], "inner")
            .join(active, "connection_id", "left_semi")
            .select("connection_id", "nm_id", "spend", "zero_warehouses"))


def daily_sku_spend(facts: DataFrame) -> DataFrame:
    return facts.groupBy("connection_id", "nm_id", "ad_date").agg(money(F.sum("spend")).alias("spend"))


def spend_spikes(facts: DataFrame, managed: DataFrame, day, lookback: int = 7) -> DataFrame:
    """Managed SKUs whose spend on ``day`` exceeds twice the mean non-zero daily spend of the previous days."""
    d = daily_sku_spend(facts.where((F.col("ad_date") >= F.date_sub(day, lookback)) & (F.col("ad_date") <= day)))
    skus = managed.select("connection_id", F.col("marketplace_sku").cast("long").alias("nm_id")).distinct()
    d = d.join(skus, ["connection_id", "nm_id"], "left_semi")
    g = d.groupBy("connection_id", "nm_id").agg(
        F.sum(F.when(F.col("ad_date") == day, F.col("spend"))).alias("today"),
        F.avg(F.when((F.col("ad_date") < day) & (F.col("spend") > 0), F.col("spend"))).alias("_base"))
    return (g.where(F.col("_base").isNotNull() & F.col("today").isNotNull() & (F.col("today") > 2 * F.col("_base")))
            .select("connection_id", "nm_id", money(F.col("today")).alias("today_spend"),
                    rnd(F.col("_base"), 2).alias("baseline")))


def recommendations(catalog: DataFrame, facts: DataFrame, prices: DataFrame, history: DataFrame, as_of_date,
                    days: int = 30, min_own_days: int = 7, min_cat_clicks: int = 10) -> DataFrame:
    """Whether advertising a WB listing is worth it, from own and category ad results, price and margin."""
    from sellerlake.operators.costs import cost_as_of
    start = F.date_sub(as_of_date, days)
    f = facts.where((F.col("ad_date") >= start) & (F.col("ad_date") < as_of_date))
    wb = catalog.where(F.col("platform") == "WB")
    own_daily = f.groupBy("connection_id", "nm_id", "ad_date").agg(F.sum("spend").alias("_s"))
    own = (f.groupBy("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku"))
           .agg(F.sum("spend").alias("own_spend"), F.sum("clicks").alias("own_clicks"),
                F.sum("ordered_revenue").alias("own_rev")))
    own_days = (own_daily.where(F.col("_s") > 0)
                .groupBy("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku"))
                .agg(F.count(F.lit(1)).cast("int").alias("own_days")))
    # category results: ad rows of the workspace's listings in the same category
    listing_cat = catalog.select("connection_id", "workspace_id", "category_id",
                                 F.col("marketplace_sku").alias("_msku")).distinct()
    cat = (f.withColumn("_msku", F.col("nm_id").cast("string")).join(listing_cat, ["connection_id", "_msku"])
           .groupBy("workspace_id", "category_id")
           .agg(F.sum("spend").alias("cat_spend"), F.sum("clicks").alias("cat_clicks"),
                F.sum("orders").alias("cat_orders")))
    cat = cat.where(F.col("cat_clicks") >= min_cat_clicks).select(
        "workspace_id", "category_id",
        F.try_divide(F.col("cat_spend").cast("decimal(20,4)"), F.col("cat_clicks").cast("decimal(20,4)")).alias("cat_cpc"),
        F.try_divide(F.col("cat_orders").cast("decimal(20,4)"), F.col("cat_clicks").cast("decimal(20,4)")).alias("cat_cr"))
    price = prices.select("offer_id", F.col("effective_price").alias("price"))
    x = (wb.join(price, "offer_id", "left").join(own, ["connection_id", "marketplace_sku"], "left")
         .join(own_days, ["connection_id", "marketplace_sku"], "left")
         .join(cat, ["workspace_id", "category_id"], "left"))
    x = cost_as_of(x, history, as_of_date, out="_cost")
    p = F.col("price")
    margin = F.when((p > 0) & F.col("_cost").isNotNull(),
                    F.try_divide((p - F.col("_cost")).cast("decimal(20,4)"), p.cast("decimal(20,4)")))
    own_days_c = F.coalesce(F.col("own_days"), F.lit(0))
    own_cpc = F.when(F.col("own_clicks") > 0, F.try_divide(F.col("own_spend").cast("decimal(20,4)"),
                                                           F.col("own_clicks").cast("decimal(20,4)")))
    own_drr = F.when(F.col("own_rev") > 0, F.try_divide(F.col("own_spend").cast("decimal(20,4)"),
                                                        F.col("own_rev").cast("decimal(20,4)")) * 100)
    has_cat = F.col("cat_cpc").isNotNull()
    est = F.when(has_cat & (F.col("cat_cr") > 0) & (p > 0),
                 F.try_divide(F.col("cat_cpc"), F.col("cat_cr") * p) * 100)
    max_cpc = F.when(has_cat, p * F.col("_margin") * F.col("cat_cr"))
    x = (x.withColumn("_margin", margin).withColumn("_own_cpc", own_cpc).withColumn("_own_drr", own_drr)
         .withColumn("_est", est).withColumn("_max_cpc", max_cpc))
    rec = (F.when(p.isNull() | F.col("_margin").isNull() | ((own_days_c < min_own_days) & ~has_cat),
                  "INSUFFICIENT_DATA")
           .when((own_days_c >= min_own_days) & (F.col("_margin") * 100 < F.col("_own_drr")), "NOT_WORTH_ADVERTISING")
           .when(F.col("_own_cpc") > F.col("_max_cpc"), "REDUCE_BID")
           .when(F.col("_own_drr").isNull() & F.col("_est").isNull(), "INSUFFICIENT_DATA")
           .otherwise("WORTH_ADVERTISING"))
    return x.select("offer_id", "connection_id", money(p).alias("price"),
                    rnd(F.col("_margin") * 100, 2).alias("margin_pct"), own_days_c.alias("own_days"),
                    rnd(F.col("_own_drr"), 2).alias("own_drr_pct"), rnd(F.col("_est"), 2).alias("est_drr_pct"),
                    rnd(F.col("_max_cpc"), 2).alias("max_cpc"), rec.alias("recommendation"))

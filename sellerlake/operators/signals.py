"""Per-listing signals for pricing, promotion and bidding runs.

Every signal is computed for all listings at once from the marts and facts;
a missing signal stays null and is never replaced by zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.money import money, nz, ratio, rnd
from sellerlake.operators.catalog import latest_stock
from sellerlake.operators.costs import cost_as_of
from sellerlake.operators.inventory import rank_risk, risk_rank, sold_units_between
from sellerlake.sources.store import latest_by


def _in_window(col: str, start: Column, end: Column) -> Column:
    return (F.col(col) >= start) & (F.col(col) < end)


def sku_category(catalog: DataFrame) -> DataFrame:
    """(connection_id, seller_sku) → category of its lowest listing."""
    return (catalog.where(F.col("seller_sku").isNotNull()).groupBy("connection_id", "seller_sku")
            .agg(F.min_by("category_id", "offer_id").alias("category_id")))


def cost_signals(postings: DataFrame, lines: DataFrame, returns: DataFrame, facts: DataFrame, catalog: DataFrame,
                 as_of_date: Column, days: int = 30, min_postings: int = 5) -> DataFrame:
    """Per (connection_id, seller_sku): commission rate, logistics per unit, return rate, ad cost ratio.

    The commission rate falls back to the SKU's category on its connection
    when the SKU has fewer than ``min_postings`` postings with revenue.
    """
    start = F.date_sub(as_of_date, days)
    p = postings.where(_in_window("posting_date", start, as_of_date))
    fee = F.abs(F.col("marketplace_commission_amount"))
    acq = F.abs(F.col("acquiring_commission_amount"))
    per_sku = p.groupBy("connection_id", "seller_sku").agg(
        F.sum("marketplace_commission_amount").alias("_comm"), F.sum("acquiring_commission_amount").alias("_acq"),
        F.sum("revenue_amount").alias("_rev"), F.count_if(F.col("revenue_amount") > 0).alias("_n"),
        F.sum(F.when(F.col("quantity") > 0, F.col("logistics_cost_amount"))).alias("_log"),
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("_qty"))
    cats = sku_category(catalog)
    per_cat = (per_sku.join(cats, ["connection_id", "seller_sku"], "inner")
               .groupBy("connection_id", "category_id")
               .agg(F.sum("_comm").alias("_ccomm"), F.sum("_acq").alias("_cacq"), F.sum("_rev").alias("_crev")))
    skus = catalog.where(F.col("seller_sku").isNotNull()).select("connection_id", "seller_sku").distinct()
    x = (skus.join(cats, ["connection_id", "seller_sku"], "left").join(per_sku, ["connection_id", "seller_sku"], "left")
         .join(per_cat, ["connection_id", "category_id"], "left"))
    own = F.coalesce(F.col("_n"), F.lit(0)) >= min_postings
    own_rate = ratio(F.abs(F.col("_comm")) + F.abs(F.col("_acq")), F.col("_rev"), 4)
    cat_rate = ratio(F.abs(F.col("_ccomm")) + F.abs(F.col("_cacq")), F.col("_crev"), 4)
    # returns and sales by the SKU's listings
    listing = catalog.select("connection_id", "seller_sku", "marketplace_sku").where(F.col("seller_sku").isNotNull())
    msku = listing.select("connection_id", "seller_sku", "marketplace_sku").distinct()
    ret = (returns.where(_in_window("return_date", start, as_of_date))
           .groupBy("connection_id", "marketplace_sku").agg(F.sum("quantity").alias("_ret")))
    sold = (lines.where(F.col("is_sale") & _in_window("order_date", start, as_of_date))
            .groupBy("connection_id", F.col("sku").cast("string").alias("marketplace_sku"))
            .agg(F.sum("quantity").alias("_sold")))
    spend = (facts.where(_in_window("ad_date", start, as_of_date))
             .groupBy("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku"))
             .agg(F.sum("spend").alias("_spend")))
    by_msku = (msku.join(ret, ["connection_id", "marketplace_sku"], "left")
               .join(sold, ["connection_id", "marketplace_sku"], "left")
               .join(spend, ["connection_id", "marketplace_sku"], "left")
               .groupBy("connection_id", "seller_sku")
               .agg(F.sum("_ret").alias("_ret"), F.sum("_sold").alias("_sold"), F.sum("_spend").alias("_spend")))
    x = x.join(by_msku, ["connection_id", "seller_sku"], "left")
    return x.select(
        "connection_id", "seller_sku",
        F.when(own, own_rate).otherwise(cat_rate).alias("commission_rate"),
        (~own).alias("commission_from_category"),
        F.when(F.col("_qty") > 0, ratio(F.abs(F.col("_log")), F.col("_qty"), 2)).alias("logistics_per_unit"),
        F.when(F.col("_sold") > 0, ratio(nz(F.col("_ret")), F.col("_sold"), 4)).alias("return_rate"),
        F.when(F.col("_rev") > 0, ratio(nz(F.col("_spend")), F.col("_rev"), 4)).alias("ad_cost_ratio"))


def demand_signals(catalog: DataFrame, lines: DataFrame, inv_mart: DataFrame, as_of_date: Column) -> DataFrame:
    """Per listing: 7- and 30-day velocity plus cover, frozen capital and worst risk across warehouses."""
    end = F.date_sub(as_of_date, 1)
    short = sold_units_between(lines, F.date_sub(as_of_date, 7), end, "short_units")
    long_ = sold_units_between(lines, F.date_sub(as_of_date, 30), end, "long_units")
    inv = inv_mart.groupBy("offer_id").agg(
        rnd(F.avg("cover_days"), 1).alias("mean_cover"), money(F.sum(nz(F.col("frozen_capital")))).alias("frozen_capital"),
        rank_risk(F.max(risk_rank(F.col("risk")))).alias("risk"))
    x = (catalog.select("offer_id", "connection_id", "marketplace_sku")
         .join(short, ["connection_id", "marketplace_sku"], "left").join(long_, ["connection_id", "marketplace_sku"], "left")
         .join(inv, "offer_id", "left"))
    lu = F.coalesce(F.col("long_units"), F.lit(0))
    return x.select(
        "offer_id",
        rnd(F.coalesce(F.col("short_units"), F.lit(0)).cast("decimal(20,4)") / 7, 4).alias("velocity_short"),
        rnd(lu.cast("decimal(20,4)") / 30, 4).alias("velocity_long"), lu.cast("long").alias("long_units"),
        "mean_cover", "frozen_capital", "risk")


def competitor_signals(observations: DataFrame) -> DataFrame:
    """Per listing: the cheapest latest competitor price within the best trust level present."""
    ok = observations.where(F.col("status") == "OK").withColumn("trust", F.lit("CANDIDATE"))
    latest = latest_by(ok.select("offer_id", "competitor_name", "price", "observed_at", "upload_id", "line_no", "trust"),
                       ["offer_id", "competitor_name"], ["observed_at", "upload_id", "line_no"])
    trust_rank = F.when(F.col("trust") == "TRUSTED", 0).otherwise(1)
    best = latest.groupBy("offer_id").agg(
        F.min_by(F.struct("competitor_name", "price", "trust", "observed_at"),
                 F.struct(trust_rank.alias("t"), F.col("price"), F.col("competitor_name"))).alias("r"))
    return best.select("offer_id", F.col("r.competitor_name").alias("competitor_name"),
                       F.col("r.price").alias("competitor_price"), F.col("r.trust").alias("competitor_trust"),
                       F.col("r.observed_at").alias("competitor_observed_at"))


def promo_status(promo_offers: DataFrame, connections: DataFrame, as_of: Column) -> DataFrame:
    """Latest synced row per (campaign_id, marketplace_sku) with a normalised campaign status."""
    latest = latest_by(promo_offers, ["campaign_id", "marketplace_sku"], ["synced_at", "offer_id"])
    conn = F.broadcast(connections.select("connection_id", "platform"))
    x = latest.join(conn, "connection_id", "left")
    dated = (F.when(F.col("date_to") <= as_of, "ENDED")
             .when(F.col("date_from").isNotNull() & (F.col("date_from") > as_of), "UPCOMING").otherwise("ACTIVE"))
    yandex = (F.when(F.col("provider_status") == "ACTIVE", "ACTIVE")
              .when(F.col("provider_status") == "PLANNED", "UPCOMING").otherwise("ENDED"))
    status = F.when(F.col("platform") == "YANDEX", yandex).otherwise(dated)
    x = x.where(~((F.col("platform") == "OZON") & F.col("offer_id").isNull()))
    return x.select("campaign_id", "marketplace_sku", "connection_id", "offer_id", status.alias("campaign_status"),
                    "participation", "required_price", "current_price", "date_from", "date_to", "freeze_at")


def sync_time(connections: DataFrame, domain: str) -> DataFrame:
    """(connection_id, last success of a data domain)."""
    s = connections.select("connection_id", F.explode("sync").alias("s"))
    return (s.where(F.col("s.domain") == domain).groupBy("connection_id")
            .agg(F.max("s.last_success_at").alias("last_success_at")))


def pricing_signals(catalog: DataFrame, prices: DataFrame, history: DataFrame, snapshots: DataFrame,
                    costs_: DataFrame, demand: DataFrame, competitor: DataFrame, promos: DataFrame,
                    connections: DataFrame, actions: DataFrame, as_of: Column) -> DataFrame:
    """One signal row per listing for a pricing run."""
    as_of_date = F.to_date(as_of)
    price = prices.select("offer_id", F.col("effective_price").alias("current_price"),
                          F.col("min_price").alias("marketplace_min_price"))
    stock = (latest_stock(snapshots, before=as_of).groupBy("offer_id")
             .agg(F.sum("available").cast("long").alias("available_stock")))
    promo = (promos.where((F.col("participation") == "PARTICIPATING") & F.col("offer_id").isNotNull()
                          & (F.col("date_from").isNull() | (F.col("date_from") <= as_of)) & (as_of < F.col("date_to")))
             .select("offer_id").distinct().withColumn("promo_active", F.lit(True)))
    fin = sync_time(connections, "FINANCE").withColumnRenamed("last_success_at", "data_freshness_at")
    act = actions.groupBy("offer_id").agg(
        F.max(F.when(F.col("status") == "SUCCEEDED", F.col("updated_at"))).alias("last_change_at"),
        F.count_if((F.col("created_at") >= as_of - F.expr("INTERVAL 7 DAYS")) & (F.col("created_at") < as_of))
        .alias("recent_changes"))
    x = (catalog.select("offer_id", "connection_id", "workspace_id", "seller_sku", "status")
         .join(price, "offer_id", "left").join(stock, "offer_id", "left")
         .join(costs_, ["connection_id", "seller_sku"], "left")
         .join(demand.select("offer_id", "velocity_short", "velocity_long", "long_units", "mean_cover"), "offer_id", "left")
         .join(competitor, "offer_id", "left").join(promo, "offer_id", "left")
         .join(F.broadcast(fin), "connection_id", "left").join(act, "offer_id", "left"))
    x = cost_as_of(x, history, as_of_date, out="cogs")
    return x.select(
        "offer_id", "connection_id", "workspace_id", "seller_sku", "status", "current_price", "marketplace_min_price",
        "cogs", "available_stock", "commission_rate", "logistics_per_unit", "return_rate", "ad_cost_ratio",
        "velocity_short", "velocity_long", "long_units", "mean_cover", "competitor_price", "competitor_trust",
        "competitor_observed_at",
        F.coalesce("promo_active", F.lit(False)).alias("promo_active"), "data_freshness_at", "last_change_at",
        F.coalesce("recent_changes", F.lit(0)).cast("long").alias("recent_changes"),
        F.lit(False).alias("manual_lock"))


PRICING_SIGNAL_COLUMNS = [
    "offer_id", "connection_id", "status", "current_price", "marketplace_min_price", "cogs", "available_stock",
    "commission_rate", "logistics_per_unit", "return_rate", "ad_cost_ratio", "velocity_short", "velocity_long",
    "mean_cover", "competitor_price", "promo_active", "data_freshness_at", "last_change_at", "recent_changes",
    "manual_lock",
]

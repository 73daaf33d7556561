"""Advertising marts, reports and alert detectors."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import DEFAULT_AS_OF, date_lit
from sellerlake.operators import ads
from sellerlake.plans.model import Model


def build_ad_product_mart(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ad metrics per connection and marketplace SKU with DRR."""
    return Model(spark, root).ad_mart


def campaign_dashboard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per campaign: recent spend, orders and DRR with a spend trend."""
    m = Model(spark, root, as_of)
    return ads.campaign_dashboard(m.ad_facts, m.campaigns, m.as_of_date, days)


def ad_recommendations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per WB listing: whether advertising is worth it."""
    m = Model(spark, root, as_of)
    return ads.recommendations(m.catalog, m.ad_facts, m.latest_prices, m.cost_history, m.as_of_date)


def cross_marketplace_ads(spark: SparkSession, root: str) -> DataFrame:
    """A seller SKU's monthly ad metrics per platform."""
    m = Model(spark, root)
    return ads.cross_marketplace(m.ad_mart, m.connections)


def high_drr(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, threshold: float = 15) -> DataFrame:
    """Seller SKUs whose 7-day ad spend exceeds 15 % of revenue."""
    m = Model(spark, root, as_of)
    return ads.high_drr(m.ad_facts, m.entries, m.catalog, m.as_of_date, threshold)


def ads_without_stock(spark: SparkSession, root: str, day: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """SKUs spending on ads on a day while a warehouse shows zero stock."""
    m = Model(spark, root)
    return ads.ads_without_stock(m.ad_facts, m.stock_snapshots, m.catalog, m.campaigns, date_lit(day))


def inefficient_campaigns(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Campaigns with high spend and poor click-through or conversion."""
    m = Model(spark, root, as_of)
    return ads.inefficient_campaigns(m.ad_facts, m.as_of_date)


def ad_spend_spikes(spark: SparkSession, root: str, day: _dt.date = _dt.date(2024, 12, 31)) -> DataFrame:
    """Bid-managed SKUs whose spend on a day spikes above twice their recent baseline."""
    m = Model(spark, root)
    managed = m.coverage("BID").join(m.catalog.select("offer_id", "marketplace_sku"), "offer_id")
    return ads.spend_spikes(m.ad_facts, managed, date_lit(day))


def high_drr_cluster(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bid policies where SKUs far above target DRR outnumber a fifth of their managed listings."""
    m = Model(spark, root, as_of)
    pol = (m.policies.where((F.col("kind") == "BID") & (F.col("status") == "ACTIVE"))
           .select("policy_id", F.get_json_object("params", "$.target_drr_pct").cast("double").alias("target_drr_pct"),
                   "assignments")
           .where(F.col("target_drr_pct").isNotNull()))
    managed = (m.coverage("BID").groupBy("policy_id").agg(F.count_distinct("offer_id").alias("managed")))
    conns = pol.select("policy_id", "target_drr_pct", F.explode("assignments.connection_id").alias("connection_id")
                       ).distinct()
    drr = ads.high_drr(m.ad_facts, m.entries, m.catalog, m.as_of_date)
    high = (conns.join(drr, "connection_id").where(F.col("drr_pct") > 1.5 * F.col("target_drr_pct"))
            .groupBy("policy_id").agg(F.count(F.lit(1)).alias("high")))
    return (pol.select("policy_id", "target_drr_pct").join(managed, "policy_id").join(high, "policy_id")
            .where((F.col("managed") > 0) & (F.col("high") > 0.2 * F.col("managed")))
            .select("policy_id", "target_drr_pct", "managed", "high"))


def price_cuts_with_high_drr(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price cuts decided in this run for seller SKUs whose advertising already costs over 15 % of revenue."""
    m = Model(spark, root, as_of)
    cuts = (m.pricing_run.where((F.col("decision") == "CHANGE") & (F.col("change_pct") < 0))
            .select("offer_id", "connection_id", "seller_sku", "change_pct"))
    drr = ads.high_drr(m.ad_facts, m.entries, m.catalog, m.as_of_date).select("connection_id", "seller_sku", "drr_pct")
    return cuts.join(drr, ["connection_id", "seller_sku"]).select(
        "offer_id", "connection_id", "seller_sku", "change_pct", "drr_pct")

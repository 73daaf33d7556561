"""Attribution of finance entries to listings and warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.joins import left_lookup
from sellerlake.functions.money import money

#: How an entry finds its listing; the first rule that applies wins.
RULES = ["SKU", "ALIAS", "CODE"]


def _in_connection(sku: Column) -> Column:
    return F.concat(F.lit("connection "), F.col("connection_id"), F.lit(" "), sku)


def _in_workspace(code: Column) -> Column:
    return F.concat(F.lit("workspace "), F.col("workspace_id"), F.lit(" "), code)


def listing_keys(catalog: DataFrame) -> DataFrame:
    """``key`` → the listing it stands for: one row per text by which an entry may name a listing.

    A key is a marketplace SKU or an alias within a connection, or a seller code within a workspace.
    Where several listings share one, the better rule and then the smaller listing id wins.
    """

    def named(rule: str, key: Column) -> Column:
        return F.struct(F.lit(RULES.index(rule)).alias("rank"), key.alias("key"))

    aliases = F.transform(F.split(F.coalesce("aliases", F.lit("")), ","), lambda a: named("ALIAS", F.when(F.trim(a) != "", _in_connection(F.trim(a)))))
    keys = F.concat(F.array(named("SKU", _in_connection(F.col("marketplace_sku"))), named("CODE", _in_workspace(F.col("seller_sku")))), aliases)
    exploded = catalog.select("offer_id", "seller_sku", F.explode(keys).alias("k")).where("k.key is not null")
    return exploded.groupBy("k.key").agg(F.min(F.struct("k.rank", "offer_id", "seller_sku")).alias("listing"))


def attribute(entries: DataFrame, catalog: DataFrame, connections: DataFrame, warehouses: DataFrame) -> DataFrame:
    """``entries`` with ``offer_id``, ``seller_sku`` (the listing's), ``matched_by`` and ``warehouse_key``.

    Entries need ``connection_id``, ``entry_key``, ``marketplace_sku``, ``seller_sku`` and
    ``warehouse_ext``.  Each kind of entry (connection, SKU and code) is looked up once, so that the
    ledger itself is joined only to its kinds.  Entries without a match stay, with nulls.
    """
    workspaces = F.broadcast(connections.select("connection_id", "workspace_id"))  # one row per seller account
    kind = F.when(F.col("marketplace_sku").isNotNull() | F.col("seller_sku").isNotNull(), F.to_json(F.struct("marketplace_sku", "seller_sku")))
    lines = entries.withColumn("_kind", kind)
    kinds = lines.where("_kind is not null").select("connection_id", "_kind", "marketplace_sku", "seller_sku").distinct().join(workspaces, "connection_id", "left")
    keys = F.array_compact(F.array(_in_connection(F.col("marketplace_sku").cast("string")), _in_workspace(F.col("seller_sku"))))
    found = (kinds.select("connection_id", "_kind", F.explode(keys).alias("key")).join(listing_keys(catalog), "key")
             .groupBy("connection_id", "_kind").agg(F.min("listing").alias("_listing")))
    places = warehouses.select("connection_id", F.col("warehouse_key").alias("warehouse_ext"), F.col("warehouse_key"))
    placed = left_lookup(lines.drop("seller_sku"), found, ["connection_id", "_kind"], F.col("entry_key"))
    placed = left_lookup(placed, places, ["connection_id", "warehouse_ext"], F.col("entry_key"))
    rule = F.element_at(F.array(*map(F.lit, RULES)), F.col("_listing.rank") + 1)
    return placed.select("*", F.col("_listing.offer_id").alias("offer_id"), F.col("_listing.seller_sku").alias("seller_sku"),
                         F.when(F.col("_listing").isNotNull(), rule).alias("matched_by")).drop("_kind", "_listing", "warehouse_ext")


def unmatched_skus(attributed: DataFrame) -> DataFrame:
    """Marketplace SKUs with finance entries but no listing, with the number of entries and their payout."""
    return (attributed.where("offer_id is null and marketplace_sku is not null").groupBy("connection_id", "marketplace_sku")
            .agg(F.count("*").alias("entries"), money(F.sum("net_payout")).alias("net_payout")))

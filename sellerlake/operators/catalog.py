"""Catalogue, price, stock and warehouse landings → dimensions and snapshot facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.money import money
from sellerlake.sources.store import latest_by


def current_catalog(offers: DataFrame, connections: DataFrame) -> DataFrame:
    """The product dimension: the latest capture of every listing with normalised status.

    WB listings are always ACTIVE.  Ozon ones are ARCHIVED, else INACTIVE when
    hidden; Yandex ones ARCHIVED, else BLOCKED without a card.  A null flag
    counts as false.  The category is the leaf of the category path, the
    barcode the first one sent.
    """
    captures = offers.select("offer_id", "connection_id", "seller_sku", "marketplace_sku", "aliases", "name", "brand", "archived",
                             "visible", "has_card", "captured_at", F.try_element_at("category_path", F.lit(-1)).alias("leaf"),
                             F.try_element_at("barcodes", F.lit(1)).alias("barcode"))
    latest = latest_by(captures, ["offer_id"], ["captured_at"])
    conn = F.broadcast(connections.select("connection_id", "workspace_id", "platform"))
    leaf = F.col("leaf")
    archived = F.coalesce(F.col("archived"), F.lit(False))
    status = (F.when(F.col("platform") == "WB", "ACTIVE")
              .when(F.col("platform") == "OZON",
                    F.when(archived, "ARCHIVED").when(F.col("visible") == F.lit(False), "INACTIVE").otherwise("ACTIVE"))
              .when(F.col("platform") == "YANDEX",
                    F.when(archived, "ARCHIVED").when(F.col("has_card") == F.lit(False), "BLOCKED").otherwise("ACTIVE"))
              .otherwise("ACTIVE"))
    return latest.join(conn, "connection_id", "left").select(
        "offer_id", "connection_id", "workspace_id", "platform", "seller_sku", "marketplace_sku", "aliases",
        "name", "brand",
        leaf["category_id"].alias("category_id"), leaf["name"].alias("category_name"),
        "barcode",
        status.alias("status"),
        F.col("captured_at").alias("last_seen_at"),
    )


def price_history(offers: DataFrame) -> DataFrame:
    """Deduplicated price snapshots per (offer_id, captured_at); RUR or null currency is RUB."""
    snaps = offers.select("offer_id", "connection_id", "captured_at", "price", "discount_price", "min_price",
                          "currency").dropDuplicates(["offer_id", "captured_at"])
    cur = F.when(F.col("currency").isNull() | (F.col("currency") == "RUR"), F.lit("RUB")).otherwise(F.col("currency"))
    return snaps.select(
        "offer_id", "connection_id", "captured_at", money(F.col("price")).alias("price"),
        money(F.col("discount_price")).alias("discount_price"), money(F.col("min_price")).alias("min_price"),
        cur.alias("currency"),
        F.coalesce(F.col("discount_price"), F.col("price")).cast("decimal(18,2)").alias("effective_price"),
    )


def latest_price_before(history: DataFrame, as_of) -> DataFrame:
    """Each listing's latest price snapshot strictly before ``as_of`` (all, when None)."""
    h = history if as_of is None else history.where(F.col("captured_at") < as_of)
    return latest_by(h, ["offer_id"], ["captured_at"])


def warehouse_key():
    return F.coalesce(F.col("warehouse_ext"), F.col("stock_type"))


def stock_snapshots(captures: DataFrame) -> DataFrame:
    """Inventory snapshots keyed by (offer_id, warehouse_key, captured_at).

    Exact repeats collapse first; distinct rows still sharing the key add
    their available and reserved counts (null counts 0).
    """
    # All steps group within a listing, so one shuffle by listing serves them, and those of latest_stock.
    distinct = captures.repartition("offer_id").distinct()
    return (distinct.groupBy("offer_id", warehouse_key().alias("warehouse_key"), "captured_at")
            .agg(F.min("connection_id").alias("connection_id"),
                 F.sum(F.coalesce(F.col("available"), F.lit(0))).cast("int").alias("available"),
                 F.sum(F.coalesce(F.col("reserved"), F.lit(0))).cast("int").alias("reserved"))
            .select("offer_id", "connection_id", "warehouse_key", "captured_at",
                    F.to_date("captured_at").alias("captured_date"), "available", "reserved"))


def latest_stock(snapshots: DataFrame, before=None) -> DataFrame:
    """Latest snapshot per (offer_id, warehouse_key), optionally strictly before a time."""
    s = snapshots if before is None else snapshots.where(F.col("captured_at") < before)
    return latest_by(s, ["offer_id", "warehouse_key"], ["captured_at"])


def warehouses(captures: DataFrame) -> DataFrame:
    """Warehouses seen per connection, named by the latest non-blank capture name (else the key)."""
    named = F.when(F.trim(F.col("warehouse_name")) != "", F.trim(F.col("warehouse_name")))
    c = captures.select("connection_id", warehouse_key().alias("warehouse_key"), "captured_at",
                        named.alias("wname"))
    # greatest capture time first, then the smallest name
    tie = (c.where(F.col("wname").isNotNull())
           .groupBy("connection_id", "warehouse_key")
           .agg(F.min_by("wname", F.struct((-F.unix_micros("captured_at")).alias("t"), F.col("wname"))).alias("wname")))
    keys = c.select("connection_id", "warehouse_key").distinct()
    return (keys.join(tie, ["connection_id", "warehouse_key"], "left")
            .select("connection_id", "warehouse_key", F.coalesce("wname", "warehouse_key").alias("name")))


def flatten_categories(offers: DataFrame) -> DataFrame:
    """Category dimension (id, name, parent, depth) from listing category paths.

    Nameless nodes are skipped and their children attach to the nearest named
    ancestor.  Where paths disagree the smallest parent and then the smallest
    name win.
    """
    paths = offers.select(F.col("category_path").alias("p")).where(F.col("p").isNotNull()).distinct()
    named = paths.select(F.filter("p", lambda e: e["name"].isNotNull()).alias("p"))
    nodes = named.select(F.posexplode("p").alias("pos", "e"), "p").select(
        F.col("e.category_id").alias("category_id"), F.col("e.name").alias("name"),
        F.when(F.col("pos") > 0, F.col("p")[F.col("pos") - 1]["category_id"]).alias("parent_id"),
        (F.col("pos") + 1).alias("depth"))
    picked = (nodes.groupBy("category_id")
              .agg(F.min_by(F.struct("parent_id", "name", "depth"),
                            F.struct(F.col("parent_id").isNull().alias("_root"), "parent_id", "name")).alias("r")))
    return picked.select("category_id", F.col("r.name").alias("name"), F.col("r.parent_id").alias("parent_id"),
                         F.col("r.depth").cast("int").alias("depth"))

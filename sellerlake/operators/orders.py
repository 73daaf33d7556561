"""Shipment and return landings → order-line, sale and return facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import iso_date
from sellerlake.functions.money import money, nz
from sellerlake.sources.schemas import RETURN_DATE_FIELDS
from sellerlake.sources.store import latest_by

SALE_STATUSES = ["delivered", "arbitration"]


def shipment_lines(shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings' latest fetch → (order lines, rejected undated postings).

    One line per posting and SKU; lines of the same SKU add quantity and
    total, keeping the smallest unit price.  A refetch with a new status
    replaces the earlier state because only the latest fetch counts.
    """
    products = F.transform("products", lambda p: F.struct(p["sku"].alias("sku"), p["offer_code"].alias("offer_code"),
                                                          p["price"].alias("price"), p["quantity"].alias("quantity")))
    fetched = shipments.select("connection_id", "posting_number", "order_number", "status", "created_at", "in_process_at",
                               products.alias("products"), "fetched_at").repartition("connection_id", "posting_number")
    latest = latest_by(fetched, ["connection_id", "posting_number"], ["fetched_at"])
    dated = latest.withColumn("order_date", F.to_date(F.coalesce("created_at", "in_process_at")))
    rejected = dated.where(F.col("order_date").isNull()).select(
        "connection_id", "posting_number", "fetched_at", F.lit("no_order_date").alias("reason"))
    lines = (dated.where(F.col("order_date").isNotNull())
             .select("connection_id", "posting_number", "order_number", "status", "order_date",
                     F.explode("products").alias("p")))
    unit = F.coalesce(F.trim(F.col("p.price")).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    qty = nz(F.col("p.quantity"))
    status = F.lower(F.trim(F.col("status")))
    agg = (lines.groupBy("connection_id", "posting_number", F.col("p.sku").alias("sku"))
           .agg(F.first("order_number").alias("order_number"),
                F.min("p.offer_code").alias("offer_code"),
                F.sum(qty).cast("int").alias("quantity"),
                F.min(unit).alias("price_per_unit"),
                F.sum(unit * qty).alias("total_amount"),
                F.first("order_date").alias("order_date"),
                F.first(status).alias("status")))
    out = agg.select(
        "connection_id", "posting_number", "order_number", "sku", "offer_code", "quantity",
        money(F.col("price_per_unit")).alias("price_per_unit"), money(F.col("total_amount")).alias("total_amount"),
        "order_date", "status", F.col("status").isin(SALE_STATUSES).alias("is_sale"))
    return out, rejected


def return_facts(claims: DataFrame, connections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return claims → (return facts, rejected undated claims).

    The return date is the first of seven candidate fields that parses as an
    ISO date or date-time.  WB and Yandex send no amount, so theirs is 0.
    """
    dedup = claims.dropDuplicates(["return_id"])
    rdate = F.coalesce(*[iso_date(F.col(c)) for c in RETURN_DATE_FIELDS])
    conn = F.broadcast(connections.select("connection_id", "platform"))
    dated = dedup.withColumn("return_date", rdate).join(conn, "connection_id", "left")
    rejected = dated.where(F.col("return_date").isNull()).select(
        "return_id", "connection_id", F.lit("no_return_date").alias("reason"))
    reason = F.when(F.trim(F.col("reason")) != "", F.trim(F.col("reason")))
    amount = F.when(F.col("platform").isin("WB", "YANDEX"), F.lit(0)).otherwise(nz(F.col("amount")))
    facts = dated.where(F.col("return_date").isNotNull()).select(
        "return_id", "connection_id", "posting_number", "marketplace_sku", "quantity",
        money(amount).alias("amount"), reason.alias("reason"), "status", "return_date")
    return facts, rejected

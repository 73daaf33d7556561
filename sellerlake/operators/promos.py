"""Promotions: candidates, evaluation, decisions and campaign KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from sellerlake.functions.money import money, nz, ratio, rnd
from sellerlake.operators.costs import cost_as_of

PROMO_PARAMS = StructType([StructField("min_margin_pct", DecimalType(18, 4)),
                           StructField("min_stock_days_of_cover", DecimalType(18, 4))])


def candidates(status: DataFrame, resolved: DataFrame, catalog: DataFrame, history: DataFrame, postings: DataFrame,
               lines: DataFrame, stock: DataFrame, as_of: Column) -> DataFrame:
    """Products of active or upcoming, unfrozen campaigns whose listing has an active PROMO policy."""
    as_of_date = F.to_date(as_of)
    s = status.where(F.col("offer_id").isNotNull() & F.col("campaign_status").isin("ACTIVE", "UPCOMING")
                     & (F.col("freeze_at").isNull() | (F.col("freeze_at") > as_of)))
    pol = resolved.select("offer_id", "policy_id", "mode", "params")
    lst = catalog.select("offer_id", F.col("connection_id").alias("_lc"), "workspace_id", "seller_sku",
                         F.col("marketplace_sku").alias("_msku"))
    x = s.join(pol, "offer_id").join(lst, "offer_id", "left")
    x = cost_as_of(x, history, as_of_date, out="cogs")
    p90 = postings.where((F.col("posting_date") >= F.date_sub(as_of_date, 90)) & (F.col("posting_date") < as_of_date))
    comm = (p90.where(F.col("revenue_amount") > 0).groupBy("connection_id", "seller_sku").agg(
        F.avg(F.try_divide((F.abs("marketplace_commission_amount") + F.abs("acquiring_commission_amount"))
                           .cast("decimal(20,4)"), F.col("revenue_amount").cast("decimal(20,4)"))).alias("_comm")))
    logi = (p90.where(F.col("quantity") > 0).groupBy("connection_id", "seller_sku").agg(
        F.avg(F.try_divide(F.abs("logistics_cost_amount").cast("decimal(20,4)"),
                           F.col("quantity").cast("decimal(20,4)"))).alias("_lpu")))
    start = F.date_sub(as_of_date, 30)
    sold = (lines.where(F.col("is_sale") & (F.col("order_date") >= start) & (F.col("order_date") < as_of_date))
            .groupBy(F.col("connection_id").alias("_lc"), F.col("sku").cast("string").alias("_msku"))
            .agg(F.sum("quantity").alias("_units"), F.count_distinct("order_date").alias("_days")))
    x = (x.join(comm.withColumnRenamed("connection_id", "_lc"), ["_lc", "seller_sku"], "left")
         .join(logi.withColumnRenamed("connection_id", "_lc"), ["_lc", "seller_sku"], "left")
         .join(sold, ["_lc", "_msku"], "left").join(stock, "offer_id", "left"))
    promo = F.col("required_price")
    cost_rate = (F.coalesce(rnd(F.col("_comm"), 4), F.lit(0))
                 + F.coalesce(F.when(promo != 0, rnd(F.try_divide(F.col("_lpu"), promo), 4)), F.lit(0)))
    return x.select("campaign_id", "offer_id", "policy_id", "mode", "params", "participation",
                    promo.alias("promo_price"), F.col("current_price").alias("regular_price"), "cogs",
                    rnd(cost_rate, 4).alias("cost_rate"), F.col("available_stock").alias("stock"),
                    F.when(F.col("_units") > 0, rnd(F.try_divide(F.col("_units").cast("decimal(20,4)"),
                                                                 F.col("_days").cast("decimal(20,4)")), 4))
                    .alias("daily_velocity"))


def _margin(price: Column) -> Column:
    return F.when(price.isNotNull() & F.col("cogs").isNotNull() & (price != 0),
                  rnd(F.try_divide((price - F.col("cogs")).cast("decimal(20,4)"), price.cast("decimal(20,4)")), 4)
                  - F.col("cost_rate"))


def evaluate(cands: DataFrame) -> DataFrame:
    """Promo and regular margin, discount and cover → PROFITABLE, MARGINAL, UNPROFITABLE,
    INSUFFICIENT_STOCK or INSUFFICIENT_DATA."""
    x = cands.withColumn("pp", F.from_json("params", PROMO_PARAMS))
    promo, regular = F.col("promo_price"), F.col("regular_price")
    x = (x.withColumn("promo_margin", rnd(_margin(promo), 4)).withColumn("regular_margin", rnd(_margin(regular), 4))
         .withColumn("discount_pct", F.when(regular != 0, ratio(regular - promo, regular, 2, 100)))
         .withColumn("cover_days", F.when(F.col("daily_velocity") > 0,
                                          ratio(F.col("stock"), F.col("daily_velocity"), 2))))
    result = (F.when(F.col("promo_margin").isNull(), "INSUFFICIENT_DATA")
              .when(F.col("cover_days").isNotNull() & (F.floor("cover_days") < F.col("pp.min_stock_days_of_cover")),
                    "INSUFFICIENT_STOCK")
              .when(F.col("promo_margin") * 100 >= F.col("pp.min_margin_pct"), "PROFITABLE")
              .when(F.col("promo_margin") > 0, "MARGINAL").otherwise("UNPROFITABLE"))
    return x.withColumn("result", result).drop("pp")


def decide(evals: DataFrame) -> DataFrame:
    """Evaluation → PARTICIPATE, REVIEW, DECLINE, KEEP or DEACTIVATE, with approval needs by mode."""
    r, mode = F.col("result"), F.col("mode")
    eligible = (F.when(r == "PROFITABLE", "PARTICIPATE").when(r.isin("MARGINAL", "INSUFFICIENT_DATA"), "REVIEW")
                .otherwise("DECLINE"))
    participating = (F.when(r.isin("UNPROFITABLE", "INSUFFICIENT_STOCK"), "DEACTIVATE")
                     .when(r == "MARGINAL", F.when(mode == "RECOMMENDATION", "REVIEW").otherwise("KEEP"))
                     .otherwise("KEEP"))
    decision = F.when(F.col("participation") == "PARTICIPATING", participating).otherwise(eligible)
    x = evals.withColumn("decision", decision)
    proposed = ~(F.col("decision").isin("DECLINE", "KEEP") | (mode == "RECOMMENDATION"))
    needs = proposed & (mode != "SIMULATED") & (
        (F.col("decision") == "REVIEW") | (mode == "SEMI_AUTO")
        | ((F.col("decision") == "DEACTIVATE") & (r == "INSUFFICIENT_STOCK")))
    return x.withColumn("action_proposed", proposed).withColumn("needs_approval", needs)


def kpis(status: DataFrame, evals: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per campaign: status, products by participation, evaluation results and decisions."""
    s = status.groupBy("campaign_id").agg(
        F.first("campaign_status").alias("campaign_status"),
        F.count_if(F.col("participation") == "PARTICIPATING").alias("participating"),
        F.count_if(F.col("participation") == "ELIGIBLE").alias("eligible"))
    e = evals.groupBy("campaign_id").agg(*[F.count_if(F.col("result") == v).alias(n) for v, n in [
        ("PROFITABLE", "profitable"), ("MARGINAL", "marginal"), ("UNPROFITABLE", "unprofitable"),
        ("INSUFFICIENT_STOCK", "short_stock"), ("INSUFFICIENT_DATA", "no_data")]])
    d = decisions.groupBy("campaign_id").agg(*[F.count_if(F.col("decision") == v).alias(v.lower()) for v in
                                               ["PARTICIPATE", "REVIEW", "DECLINE", "DEACTIVATE"]])
    x = s.join(e, "campaign_id", "left").join(d, "campaign_id", "left")
    counts = ["profitable", "marginal", "unprofitable", "short_stock", "no_data", "participate", "review", "decline",
              "deactivate"]
    return x.select("campaign_id", "campaign_status", "participating", "eligible",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


SENDABLE = ["PENDING_APPROVAL", "APPROVED"]


def expire(status: DataFrame, promo_offers: DataFrame, actions: DataFrame, as_of: Column, hours: int = 48) -> tuple[DataFrame, DataFrame]:
    """End campaigns that no sync has seen for ``hours``, and expire actions that can't be sent any more.

    Returns the campaigns (``last_status``, ``last_synced_at``, ``status``) and the expired actions, with
    their new status.  An action expires with its campaign, or once its product is frozen.
    """
    seen = promo_offers.groupBy("campaign_id").agg(F.max("synced_at").alias("last_synced_at"))
    last = status.groupBy("campaign_id").agg(F.min(F.array_position(F.array(*map(F.lit, ["ACTIVE", "UPCOMING", "ENDED"])), F.col("campaign_status"))).alias("_s"))
    campaigns = last.join(seen, "campaign_id").select("campaign_id", F.element_at(F.array(*map(F.lit, ["ACTIVE", "UPCOMING", "ENDED"])), F.col("_s").cast("int")).alias("last_status"), "last_synced_at")
    stale = (F.col("last_status") != "ENDED") & (F.col("last_synced_at") < as_of - F.make_dt_interval(hours=F.lit(hours)))
    campaigns = campaigns.withColumn("status", F.when(stale, "ENDED").otherwise(F.col("last_status")))
    frozen = status.where(F.col("freeze_at") < as_of).select("campaign_id", "marketplace_sku", F.lit(True).alias("_frozen"))
    ended = campaigns.where("status != last_status").select("campaign_id", F.lit(True).alias("_ended"))
    waiting = actions.where(F.col("status").isin(SENDABLE))
    expired = waiting.join(ended, "campaign_id", "left").join(frozen, ["campaign_id", "marketplace_sku"], "left").where("_ended or _frozen")
    return campaigns, expired.select(*[F.lit("EXPIRED").alias(c) if c == "status" else F.col(c) for c in actions.columns])


def journal(actions: DataFrame, promo_offers: DataFrame, status: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Every promotion action with its campaign, its product's terms and the evaluation behind it."""
    names = promo_offers.groupBy("campaign_id").agg(F.min("campaign_name").alias("campaign_name"))
    product = status.select("campaign_id", "marketplace_sku", "offer_id", "date_from", "date_to", "required_price")
    judged = evaluations.select("campaign_id", "offer_id", "result", "promo_margin")
    return (actions.select("action_id", "campaign_id", "marketplace_sku", "decision", "status", "created_at")
            .join(names, "campaign_id", "left").join(product, ["campaign_id", "marketplace_sku"], "left")
            .join(judged, ["campaign_id", "offer_id"], "left")
            .select("action_id", "campaign_id", "marketplace_sku", "offer_id", "campaign_name", "date_from", "date_to", "decision",
                    "status", "required_price", "result", "promo_margin", "created_at"))

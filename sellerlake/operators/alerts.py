"""Alerts: detector violations over a series of evaluations, alert episodes, reconciliation and summaries.

Violations of the 7-day advertising rules are computed for every evaluation
date in one pass: each daily fact row is assigned to the evaluation dates
whose trailing window contains it (a sliding window of length ``days`` and
slide one day), so the work grows with the facts, not with the number of
evaluations times the facts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.money import money, nz, ratio

RULES = ("HIGH_DRR", "INEFFICIENT_CAMPAIGN")


def _eval_dates(day: Column, first: _dt.date, last: _dt.date, days: int) -> Column:
    """Evaluation dates e in [first, last] with e - days <= day < e."""
    lo = F.greatest(F.date_add(day, 1), F.lit(str(first)).cast("date"))
    hi = F.least(F.date_add(day, days), F.lit(str(last)).cast("date"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def violations(facts: DataFrame, entries: DataFrame, catalog: DataFrame, first: _dt.date, last: _dt.date,
               days: int = 7, drr_threshold: float = 15, min_spend: int = 1000) -> DataFrame:
    """(rule, subject, eval_date) for every evaluation midnight in ``[first, last]``."""
    from sellerlake.operators.ads import msku_lookup
    lk = msku_lookup(catalog).drop("offer_id")
    spend = (facts.withColumn("_msku", F.col("nm_id").cast("string")).join(lk, ["connection_id", "_msku"], "inner")
             .where(F.col("seller_sku").isNotNull())
             .groupBy("connection_id", "seller_sku", "ad_date").agg(F.sum("spend").alias("spend")))
    spend = (spend.select("*", F.explode(_eval_dates(F.col("ad_date"), first, last, days)).alias("eval_date"))
             .groupBy("connection_id", "seller_sku", "eval_date").agg(F.sum("spend").alias("spend")))
    rev = (entries.where(F.col("attribution_level").isin("POSTING", "PRODUCT") & F.col("seller_sku").isNotNull())
           .groupBy("connection_id", "seller_sku", "finance_date").agg(F.sum("revenue_amount").alias("revenue")))
    rev = (rev.select("*", F.explode(_eval_dates(F.col("finance_date"), first, last, days)).alias("eval_date"))
           .groupBy("connection_id", "seller_sku", "eval_date").agg(F.sum("revenue").alias("revenue")))
    drr = (spend.join(rev, ["connection_id", "seller_sku", "eval_date"])
           .where((F.col("spend") > 0) & (F.col("revenue") > 0))
           .where(ratio(F.col("spend"), F.col("revenue"), 2, 100) > drr_threshold)
           .select(F.lit("HIGH_DRR").alias("rule"),
                   F.concat_ws(":", F.col("connection_id").cast("string"), F.col("seller_sku")).alias("subject"),
                   "eval_date"))
    camp = (facts.select("*", F.explode(_eval_dates(F.col("ad_date"), first, last, days)).alias("eval_date"))
            .groupBy("advert_id", "eval_date")
            .agg(F.sum("spend").alias("spend"), F.sum("views").alias("views"), F.sum("clicks").alias("clicks"),
                 F.sum("orders").alias("orders")))
    zero = F.lit(0).cast("decimal(18,2)")
    ctr = F.coalesce(ratio(F.col("clicks"), F.col("views"), 2, 100), zero)
    cr = F.coalesce(ratio(F.col("orders"), F.col("clicks"), 2, 100), zero)
    ineff = (camp.where((F.col("spend") >= min_spend) & ((ctr < 1) | (cr < 2)))
             .select(F.lit("INEFFICIENT_CAMPAIGN").alias("rule"), F.col("advert_id").cast("string").alias("subject"),
                     "eval_date"))
    return drr.unionByName(ineff)


def episodes(viol: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Alert episodes: opened at the first violated evaluation, resolved at the next clean one.

    Consecutive violated evaluation dates form one episode (gaps and
    islands per rule and subject); an episode still violated at the last
    evaluation stays open.
    """
    start = F.lit(str(first)).cast("date")
    v = viol.select("rule", "subject", "eval_date").distinct().withColumn("_i", F.datediff("eval_date", start))
    w = Window.partitionBy("rule", "subject").orderBy("_i")
    v = v.withColumn("_grp", F.col("_i") - F.row_number().over(w))
    g = v.groupBy("rule", "subject", "_grp").agg(F.min("eval_date").alias("_open"), F.max("eval_date").alias("_last"))
    last_d = F.lit(str(last)).cast("date")
    resolved = F.when(F.col("_last") < last_d, F.date_add("_last", 1))
    return g.select("rule", "subject", F.col("_open").cast("timestamp").alias("opened_at"),
                    resolved.cast("timestamp").alias("resolved_at"))


def reconcile(open_: DataFrame, current: DataFrame) -> DataFrame:
    """Open alerts vs current violations: OPEN new ones, KEEP continuing ones, RESOLVE cleared ones."""
    o = open_.select("rule", "subject").distinct().withColumn("_o", F.lit(True))
    c = current.select("rule", "subject").distinct().withColumn("_c", F.lit(True))
    j = o.join(c, ["rule", "subject"], "full_outer")
    action = F.when(F.col("_o") & F.col("_c"), "KEEP").when(F.col("_c"), "OPEN").otherwise("RESOLVE")
    return j.select("rule", "subject", action.alias("action"), F.lit(False).alias("blocks_automation"))


def summary(ep: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per rule (and ALL): active alerts, openings this week and last, mean hours open,
    auto-resolutions today and yesterday."""
    now = F.lit(str(as_of)).cast("timestamp")
    week = now - F.expr("INTERVAL 7 DAYS")
    prev_week = now - F.expr("INTERVAL 14 DAYS")
    today = F.lit(str(as_of)).cast("date")
    end = F.coalesce(F.col("resolved_at"), now)
    hours = (F.unix_seconds(end) - F.unix_seconds("opened_at")) / 3600.0
    aggs = [F.count_if(F.col("resolved_at").isNull()).alias("active"),
            F.count_if(F.col("resolved_at").isNull() & (F.col("rule") == "HIGH_DRR")).alias("critical"),
            F.count_if((F.col("opened_at") >= week) & (F.col("opened_at") <= now)).alias("opened_this_week"),
            F.count_if((F.col("opened_at") >= prev_week) & (F.col("opened_at") < week)).alias("opened_last_week"),
            F.round(F.avg(hours), 2).alias("mean_hours_open"),
            F.count_if(F.to_date("resolved_at") == today).alias("resolved_today"),
            F.count_if(F.to_date("resolved_at") == F.date_sub(today, 1)).alias("resolved_yesterday"),
            F.count(F.lit(1)).alias("alerts")]
    by_rule = ep.groupBy("rule").agg(*aggs)
    total = ep.agg(*aggs).select(F.lit("ALL").alias("rule"), "*")
    return by_rule.unionByName(total)


def timeline(ep: DataFrame, as_of: _dt.date, days: int = 30) -> DataFrame:
    """Zero-filled daily counts of opened and resolved alerts over the last ``days``."""
    end = F.lit(str(as_of)).cast("date")
    dates = ep.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("day"))
    opened = ep.groupBy(F.to_date("opened_at").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    resolved = (ep.where(F.col("resolved_at").isNotNull()).groupBy(F.to_date("resolved_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("resolved")))
    return (dates.join(opened, "day", "left").join(resolved, "day", "left")
            .select("day", F.coalesce("opened", F.lit(0)).alias("opened"),
                    F.coalesce("resolved", F.lit(0)).alias("resolved")))

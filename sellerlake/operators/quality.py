"""Data-quality detectors: freshness, missing loads, reconciliation, orphans, mismatches, outliers, spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import period
from sellerlake.functions.money import money, rnd

DOMAINS = ["FINANCE", "SALES", "RETURNS", "STOCK", "PRICES", "CATALOG", "ADS", "PROMO"]


def sync_freshness(connections: DataFrame, as_of: Column) -> DataFrame:
    """Per connection and domain: FRESH under the threshold (finance 24 h, else 48 h), STALE under 3×, else OVERDUE."""
    last = (connections.select("connection_id", F.explode("sync").alias("s"))
            .groupBy("connection_id", F.col("s.domain").alias("domain"))
            .agg(F.max("s.last_success_at").alias("last_success_at")))
    grid = connections.select("connection_id", F.explode(F.array(*[F.lit(d) for d in DOMAINS])).alias("domain"))
    x = grid.join(last, ["connection_id", "domain"], "left")
    hours = F.when(F.col("domain") == "FINANCE", 24).otherwise(48)
    age = F.col("_age")
    status = (F.when(F.col("last_success_at").isNull(), "OVERDUE")
              .when(age < hours * 3600, "FRESH").when(age < hours * 3 * 3600, "STALE").otherwise("OVERDUE"))
    x = x.withColumn("_age", F.unix_micros(as_of) / 1e6 - F.unix_micros("last_success_at") / 1e6)
    x = x.withColumn("status", status)
    return x.select("connection_id", "domain", "last_success_at", "status",
                    ((F.col("domain") == "FINANCE") & (F.col("status") != "FRESH")).alias("blocks_automation"))


def missing_syncs(freshness: DataFrame, connections: DataFrame, as_of: Column, interval_minutes: int = 60) -> DataFrame:
    """Active connections with a domain never loaded (NEVER) or not within two sync intervals (LATE)."""
    active = connections.where(F.col("status") == "ACTIVE").select("connection_id")
    limit = as_of - F.expr(f"INTERVAL {2 * interval_minutes} MINUTES")
    f = freshness.join(F.broadcast(active), "connection_id", "left_semi")
    reason = F.when(F.col("last_success_at").isNull(), "NEVER").when(F.col("last_success_at") < limit, "LATE")
    return f.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "connection_id", "domain", "last_success_at", "reason")


def finance_gaps(connections: DataFrame, entries: DataFrame, as_of_date: Column, days: int = 2) -> DataFrame:
    """Active connections with no finance entry (NO_DATA) or none since ``days`` before the day (STALE)."""
    last = entries.groupBy("connection_id").agg(F.max("finance_date").alias("last_finance_date"))
    x = connections.where(F.col("status") == "ACTIVE").select("connection_id").join(last, "connection_id", "left")
    reason = (F.when(F.col("last_finance_date").isNull(), "NO_DATA")
              .when(F.col("last_finance_date") < F.date_sub(as_of_date, days), "STALE"))
    return x.withColumn("reason", reason).where(F.col("reason").isNotNull())


def monthly_residual(postings: DataFrame) -> DataFrame:
    """Per connection and month with non-zero payout: abs(residual) / abs(payout)."""
    g = postings.groupBy("connection_id", period(F.col("posting_date")).alias("month")).agg(
        F.sum("residual").alias("_res"), F.sum("net_payout").alias("_pay"))
    return g.where(F.col("_pay") != 0).select(
        "connection_id", "month",
        F.try_divide(F.abs("_res").cast("decimal(20,2)"), F.abs("_pay").cast("decimal(20,2)")).alias("ratio"))


def reconciliation_status(postings: DataFrame, connections: DataFrame, min_months: int = 6) -> DataFrame:
    """The latest month's residual share against the connection's own monthly mean + 2σ."""
    m = monthly_residual(postings)
    g = m.groupBy("connection_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.max("month").cast("int").alias("latest_month"),
        F.max_by("ratio", "month").alias("latest_ratio"), F.avg("ratio").alias("mean_ratio"),
        F.stddev_pop("ratio").alias("stddev_ratio"))
    x = connections.select("connection_id").join(g, "connection_id", "left")
    months = F.coalesce(F.col("months"), F.lit(0))
    status = (F.when(months == 0, "INSUFFICIENT_DATA").when(months < min_months, "CALIBRATION")
              .when(F.col("latest_ratio") > F.col("mean_ratio") + 2 * F.col("stddev_ratio"), "ANOMALY")
              .otherwise("NORMAL"))
    return x.select("connection_id", months.cast("int").alias("months"), "latest_month",
                    rnd(F.col("latest_ratio"), 6).alias("latest_ratio"), rnd(F.col("mean_ratio"), 6).alias("mean_ratio"),
                    rnd(F.col("stddev_ratio").cast("decimal(38,18)"), 6).alias("stddev_ratio"), status.alias("status"))


BUCKETS = [0, 1, 2, 5, 10, 20, 50, 100]


def residual_histogram(postings: DataFrame) -> DataFrame:
    """Connection-months per half-open residual-share bucket (percent), keeping empty buckets."""
    pct = F.col("ratio") * 100
    bucket = F.lit(None)
    for b in BUCKETS:
        bucket = F.when(pct >= b, F.lit(b)).otherwise(bucket)
    m = monthly_residual(postings).withColumn("bucket_start", bucket.cast("int"))
    counts = m.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("connection_months"))
    all_b = m.sparkSession.range(1).select(F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("bucket_start"))
    return (all_b.join(counts, "bucket_start", "left")
            .select("bucket_start", F.coalesce("connection_months", F.lit(0)).cast("long").alias("connection_months")))


def orphan_checks(catalog: DataFrame, prices: DataFrame, lines: DataFrame, entries: DataFrame,
                  threshold: int = 5) -> DataFrame:
    """Per connection: active listings without a price, order lines without a listing,
    posting entries without a shipment or order; kept when above ``threshold``."""
    no_price = (catalog.where(F.col("status") == "ACTIVE").join(prices, "offer_id", "left")
                .where(F.col("price").isNull() & F.col("discount_price").isNull())
                .groupBy("connection_id").agg(F.count(F.lit(1)).alias("violations"))
                .withColumn("check_name", F.lit("NO_PRICE")))
    listed = catalog.select("connection_id", F.col("marketplace_sku").alias("_msku")).distinct()
    no_offer = (lines.withColumn("_msku", F.col("sku").cast("string"))
                .join(listed, ["connection_id", "_msku"], "left_anti")
                .groupBy("connection_id").agg(F.count(F.lit(1)).alias("violations"))
                .withColumn("check_name", F.lit("ORDER_WITHOUT_OFFER")))
    posts = lines.select("connection_id", F.col("posting_number").alias("posting_id")).distinct()
    ords = lines.select("connection_id", F.col("order_number").alias("order_id")).distinct()
    e = entries.where(F.col("attribution_level") == "POSTING")
    e = e.join(posts, ["connection_id", "posting_id"], "left_anti")
    e = e.join(ords, ["connection_id", "order_id"], "left_anti")
    no_order = (e.groupBy("connection_id").agg(F.count(F.lit(1)).alias("violations"))
                .withColumn("check_name", F.lit("ENTRY_WITHOUT_ORDER")))
    cols = ["connection_id", "check_name", "violations"]
    u = no_price.select(*cols).unionByName(no_offer.select(*cols)).unionByName(no_order.select(*cols))
    return u.where(F.col("violations") > threshold)


def price_mismatches(actions: DataFrame, history: DataFrame, warn_pct: float = 1, critical_pct: float = 5) -> DataFrame:
    """Listings whose live price differs from the last successfully executed price."""
    from sellerlake.sources.store import latest_by
    ok = latest_by(actions.where(F.col("status") == "SUCCEEDED").select("offer_id", "action_id", "updated_at",
                                                                        "target_price"),
                   ["offer_id"], ["updated_at", "action_id"])
    live = latest_by(history.select("offer_id", "captured_at", "effective_price"), ["offer_id"], ["captured_at"])
    x = ok.join(live, "offer_id").where(F.col("effective_price").isNotNull() & (F.col("target_price") > 0))
    diff = rnd(F.try_divide(F.abs(F.col("effective_price") - F.col("target_price")).cast("decimal(20,4)"),
                            F.col("target_price").cast("decimal(20,4)")) * 100, 2)
    x = x.withColumn("diff_pct", diff).where(F.col("diff_pct") > warn_pct)
    return x.select("offer_id", F.col("target_price").alias("expected_price"),
                    F.col("effective_price").alias("live_price"), "diff_pct",
                    F.when(F.col("diff_pct") > critical_pct, "CRITICAL").otherwise("WARNING").alias("severity"))


def stock_mismatches(catalog: DataFrame, snapshots: DataFrame, units: int = 10, pct: float = 20) -> DataFrame:
    """Active listings whose current total stock differs from the previous snapshot's by over
    ``units`` or ``pct`` %; a zero snapshot against non-zero stock counts as 100 %, equal values never.

    Warehouses are captured at different times, so each one's latest count is set against its own
    previous count before adding up; a warehouse seen only once is left out."""
    w = Window.partitionBy("offer_id", "warehouse_key").orderBy(F.col("captured_at").desc())
    ranked = snapshots.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    one = ranked.groupBy("offer_id", "warehouse_key").agg(
        *[F.max(F.when(F.col("_r") == r, F.col(c))).alias(f"{c}_{r}") for c in ("available", "captured_at") for r in (1, 2)])
    both = one.where(F.col("captured_at_2").isNotNull()).groupBy("offer_id").agg(
        F.sum("available_1").cast("long").alias("current_stock"), F.max("captured_at_1").alias("current_at"),
        F.sum("available_2").cast("long").alias("snapshot_stock"), F.max("captured_at_2").alias("snapshot_at"))
    x = catalog.where(F.col("status") == "ACTIVE").select("offer_id", "connection_id").join(both, "offer_id")
    d = F.abs(F.col("current_stock") - F.col("snapshot_stock"))
    p = F.when(F.col("snapshot_stock") == 0, F.when(d > 0, F.lit(100))).otherwise(
        rnd(F.try_divide(d.cast("decimal(20,4)"), F.col("snapshot_stock").cast("decimal(20,4)")) * 100, 2))
    x = x.withColumn("diff_units", d).withColumn("diff_pct", p.cast("decimal(18,2)"))
    return x.where((d > 0) & ((d > units) | (F.col("diff_pct") > pct)))


def residual_outliers(postings: DataFrame, as_of_date: Column, days: int = 30, floor: int = 500) -> DataFrame:
    """Recent postings whose absolute residual exceeds the connection's mean + 2σ and ``floor``."""
    p = postings.where((F.col("posting_date") >= F.date_sub(as_of_date, days)) & (F.col("posting_date") < as_of_date))
    stats = p.groupBy("connection_id").agg(F.avg(F.abs("residual")).alias("_m"),
                                           F.stddev_pop(F.abs("residual")).alias("_s"))
    x = p.join(stats, "connection_id")
    return (x.where((F.abs("residual") > F.col("_m") + 2 * F.col("_s")) & (F.abs("residual") > floor))
            .select("connection_id", "posting_id", "posting_date", "residual"))


def measure_baselines(entries: DataFrame, lookback: int = 30, min_days: int = 7) -> DataFrame:
    """Daily revenue, logistics and refunds beside the median of the previous ``lookback`` days.

    Only days with a positive baseline from at least ``min_days`` earlier days are listed.
    """
    daily = entries.groupBy("connection_id", "finance_date").agg(
        F.sum("revenue_amount").alias("revenue"), F.abs(F.sum("logistics_cost_amount")).alias("logistics"),
        F.abs(F.sum("refund_amount")).alias("refunds"))
    long = daily.select("connection_id", F.col("finance_date").alias("day"),
                        F.expr("stack(3, 'revenue', revenue, 'logistics', logistics, 'refunds', refunds) as (measure, value)"))
    w = (Window.partitionBy("connection_id", "measure").orderBy(F.unix_date("day")).rangeBetween(-lookback, -1))
    x = (long.withColumn("_n", F.count("value").over(w))
         .withColumn("_med", F.percentile(F.col("value").cast("double"), F.lit(0.5)).over(w)))
    base = rnd(F.col("_med"), 4)
    return (x.where((F.col("_n") >= min_days) & (base > 0))
            .select("connection_id", "measure", "day", money(F.col("value")).alias("value"), base.alias("baseline")))


def measure_spikes(entries: DataFrame, lookback: int = 30, min_days: int = 7, factor: int = 3) -> DataFrame:
    """Days when revenue, logistics or refunds exceed ``factor`` × the median of the previous ``lookback`` days."""
    return measure_baselines(entries, lookback, min_days).where(F.col("value") > factor * F.col("baseline"))


def spike_alerts(entries: DataFrame, factor: int = 3, calm: str = "2.4") -> DataFrame:
    """Spikes as alerts: open above ``factor`` × the baseline, closed once at most ``calm`` × the baseline.

    Values between both limits keep the state that the measure was in.
    """
    series = Window.partitionBy("connection_id", "measure").orderBy("day")
    value, baseline = F.col("value"), F.col("baseline")
    turn = F.when(value > factor * baseline, True).when(value <= F.lit(calm).cast("decimal(4,2)") * baseline, False)
    days = measure_baselines(entries).withColumn("open", F.coalesce(F.last(turn, ignorenulls=True).over(series), F.lit(False)))
    changed = F.col("open") != F.coalesce(F.lag("open").over(series), F.lit(False))
    days = days.withColumn("run", F.sum(changed.cast("int")).over(series))
    runs = days.groupBy("connection_id", "measure", "run").agg(F.first("open").alias("open"), F.min("day").alias("opened_on"), F.max("value").alias("peak_value"))
    by_run = Window.partitionBy("connection_id", "measure").orderBy("run")
    closed = runs.withColumn("closed_on", F.lead("opened_on").over(by_run))  # the calm days that follow start on the day it closed
    return closed.where("open").select("connection_id", "measure", "opened_on", "closed_on", "peak_value")


def promo_mismatches(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose latest succeeded action and latest reported participation disagree.

    PARTICIPATE expects PARTICIPATING; DECLINE and DEACTIVATE expect ELIGIBLE.
    """
    keys = ["connection_id", "campaign_id", "marketplace_sku"]
    done = actions.where(F.col("status") == "SUCCEEDED").groupBy(*keys).agg(
        F.max(F.struct("updated_at", "action_id", "decision")).alias("last"))
    now = products.groupBy(*keys).agg(F.max(F.struct("synced_at", "participation", "offer_id")).alias("now"))
    expected = F.when(F.col("last.decision") == "PARTICIPATE", "PARTICIPATING").otherwise("ELIGIBLE")
    return done.join(now, keys).where(expected != F.col("now.participation")).select(
        "campaign_id", "marketplace_sku", "connection_id", F.col("now.offer_id").alias("offer_id"), F.col("last.decision").alias("decision"),
        F.col("now.participation").alias("participation"), expected.alias("expected_participation"))

"""Ad bidding: signals, strategies, guards, the bid run and its reports.

Bids are integer kopecks.  A step moves bid b to round-half-up(b × (1 ± s %)),
capped at the policy's maximum on the way up, then floored at
greatest(marketplace minimum, 50).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from sellerlake.functions.money import money, rnd

BID_PARAMS = StructType([
    StructField("target_drr_pct", DecimalType(18, 4)), StructField("max_bid", LongType()),
    StructField("target_cpo", DecimalType(18, 4)), StructField("max_cpo", DecimalType(18, 4)),
    StructField("target_impressions", LongType()), StructField("drr_ceiling_pct", DecimalType(18, 4)),
    StructField("starting_bid", LongType()), StructField("max_daily_spend", DecimalType(18, 2)),
])

#: What earlier runs tell about a listing; unknown where signals come without them.
HISTORY_COLUMNS = {
    "hours_since_decision": "double", "recent_changes": "long", "pause_reason": "string", "bid_before_pause": "long",
    "locked": "boolean", "competitive_bid": "long", "day_spend": "decimal(18,2)",
}

FLOOR_BID = 50


def campaign_by_sku(stats: DataFrame) -> DataFrame:
    """(connection_id, nm_id) → the campaign whose latest fetch shows the SKU on the latest day, with its bid."""
    from sellerlake.sources.store import latest_by
    latest = latest_by(stats, ["advert_id"], ["fetched_at"])
    nms = (latest.select("advert_id", "connection_id", "bid", "campaign_status", F.explode("days").alias("d"))
           .select("advert_id", "connection_id", "bid", "campaign_status",
                   F.try_to_date(F.substring("d.date", 1, 10), "yyyy-MM-dd").alias("ad_date"),
                   F.explode("d.apps").alias("a"))
           .select("advert_id", "connection_id", "bid", "campaign_status", "ad_date", F.explode("a.nms.nm_id").alias("nm_id")))
    return (nms.groupBy("connection_id", "nm_id")
            .agg(F.max_by(F.struct("advert_id", "bid", "campaign_status"), F.struct("ad_date", "advert_id")).alias("c"))
            .select("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku"),
                    F.col("c.advert_id").alias("advert_id"), F.col("c.bid").alias("current_bid"),
                    F.col("c.campaign_status").alias("campaign_status")))


def bidding_signals(resolved: DataFrame, catalog: DataFrame, stats: DataFrame, ad_mart: DataFrame,
                    product_pnl: DataFrame, demand: DataFrame, as_of_date: Column, lookback: int = 7) -> DataFrame:
    """One signal row per bid-managed listing."""
    lst = catalog.select("offer_id", "connection_id", "seller_sku", "marketplace_sku")
    x = resolved.select("offer_id", "policy_id", "strategy", "mode", "params").join(lst, "offer_id")
    x = x.join(campaign_by_sku(stats), ["connection_id", "marketplace_sku"], "left")
    start = F.date_sub(as_of_date, lookback)
    months = (F.sequence(start, F.date_sub(as_of_date, 1)))
    periods = F.array_distinct(F.transform(months, lambda d: (F.year(d) * 100 + F.month(d)).cast("int")))
    mart = ad_mart.where(F.array_contains(periods, F.col("period")))
    ads = mart.groupBy("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku")).agg(
        F.sum("spend").alias("_spend"), rnd(F.avg("drr_pct"), 2).alias("_drr"), rnd(F.avg("cpo"), 2).alias("_cpo"),
        rnd(F.avg("roas"), 2).alias("_roas"), F.sum("views").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"), F.sum("orders").cast("long").alias("ad_orders"),
        money(F.sum("spend")).alias("ad_spend"))
    pnl = (product_pnl.where((F.col("attribution_level") == "PRODUCT") & F.array_contains(periods, F.col("period"))
                             & (F.col("revenue_amount") > 0))
           .groupBy("connection_id", "seller_sku")
           .agg(rnd(F.avg(F.try_divide(F.col("full_pnl").cast("decimal(20,4)"),
                                       F.col("revenue_amount").cast("decimal(20,4)")) * 100), 2).alias("margin_pct")))
    x = (x.join(ads, ["connection_id", "marketplace_sku"], "left").join(pnl, ["connection_id", "seller_sku"], "left")
         .join(demand.select("offer_id", "mean_cover"), "offer_id", "left"))
    spent = F.col("_spend") > 0
    return x.select(
        "offer_id", "policy_id", "strategy", "mode", "params", "connection_id", "advert_id", "current_bid",
        "campaign_status",
        F.when(spent, F.col("_drr")).alias("drr_pct"), F.when(spent, F.col("_cpo")).alias("cpo"),
        F.when(spent, F.col("_roas")).alias("roas"), "impressions", "clicks", "ad_orders", "ad_spend", "margin_pct",
        F.floor("mean_cover").cast("int").alias("stock_days"), F.lit(FLOOR_BID).cast("long").alias("min_bid"))


BIDDING_SIGNAL_COLUMNS = [
    "offer_id", "policy_id", "strategy", "advert_id", "current_bid", "campaign_status", "drr_pct", "cpo", "roas",
    "impressions", "clicks", "ad_orders", "ad_spend", "margin_pct", "stock_days", "min_bid",
]


def bp(name: str) -> Column:
    return F.col(f"bp.{name}")


def step(up: bool, pct: int, cap: bool = True) -> Column:
    """The bid after one step of ``pct`` percent, capped at max_bid going up, floored at the minimum."""
    b = F.col("current_bid").cast("decimal(20,0)")
    factor = F.lit(1 + pct / 100 if up else 1 - pct / 100).cast("decimal(10,4)")
    moved = F.round(b * factor, 0).cast("long")
    if up and cap:
        moved = F.when(bp("max_bid").isNotNull(), F.least(moved, bp("max_bid"))).otherwise(moved)
    return F.greatest(moved, F.greatest(F.col("min_bid"), F.lit(FLOOR_BID)))


def _result(decision: Column, target: Column) -> Column:
    return F.struct(decision.alias("decision"), target.cast("long").alias("target_bid"))


def _hold() -> Column:
    return _result(F.lit("HOLD"), F.col("current_bid"))


def economy_hold() -> Column:
    drr, t = F.col("drr_pct"), bp("target_drr_pct")
    return (F.when(F.col("current_bid").isNull() | drr.isNull() | t.isNull(), _hold())
            .when(drr > t * F.expr("1.10BD"), _result(F.lit("BID_DOWN"), step(False, 15)))
            .when((drr < t * F.expr("0.90BD")) & (F.col("roas") > 1), _result(F.lit("BID_UP"), step(True, 10)))
            .otherwise(_hold()))


def growth() -> Column:
    cpo = F.col("cpo")
    hold = (F.col("current_bid").isNull() | bp("target_cpo").isNull() | bp("max_cpo").isNull()
            | (F.coalesce(F.col("clicks"), F.lit(0)) < 10) | cpo.isNull())
    return (F.when(hold, _hold())
            .when(cpo > bp("max_cpo"), _result(F.lit("BID_DOWN"), step(False, 10)))
            .when((cpo < bp("target_cpo")) & (F.col("roas").isNull() | (F.col("roas") > 1)),
                  _result(F.lit("BID_UP"), step(True, 10)))
            .otherwise(_hold()))


def position_hold() -> Column:
    imp, t = F.coalesce(F.col("impressions"), F.lit(0)), bp("target_impressions")
    return (F.when(F.col("current_bid").isNull() | t.isNull(), _hold())
            .when(bp("drr_ceiling_pct").isNotNull() & (F.col("drr_pct") > bp("drr_ceiling_pct")),
                  _result(F.lit("BID_DOWN"), step(False, 10)))
            .when(imp < t * F.lit(0.8), _result(F.lit("BID_UP"), step(True, 10)))
            .when(imp > t * F.lit(1.2), _result(F.lit("BID_DOWN"), step(False, 10)))
            .otherwise(_hold()))


def liquidation() -> Column:
    sd, drr = F.col("stock_days"), F.col("drr_pct")
    return (F.when(F.col("current_bid").isNull(), _hold())
            .when(sd == 0, _result(F.lit("PAUSE"), F.lit(None)))
            .when((sd <= 7) | (drr > 25), _result(F.lit("BID_DOWN"), step(False, 15)))
            .when(drr.isNull() | (drr < 25), _result(F.lit("BID_UP"), step(True, 15)))
            .otherwise(_hold()))


def minimal_presence() -> Column:
    target = F.greatest(F.col("min_bid"), F.lit(FLOOR_BID))
    b = F.col("current_bid")
    return (F.when(F.col("stock_days") == 0, _result(F.lit("PAUSE"), F.lit(None)))
            .when(b.isNull(), _hold())
            .when(b > target, _result(F.lit("BID_DOWN"), target))
            .when(b < target, _result(F.lit("BID_UP"), target))
            .otherwise(_result(F.lit("HOLD"), target)))


def first_week() -> Column:
    """Whether the listing's last decision is under a week old, or there is none."""
    return F.coalesce(F.col("hours_since_decision") < 7 * 24, F.lit(True))


def launch() -> Column:
    """Without a bid, take the starting bid, else the competitive one.  In the first week cut 10 % while DRR > 30; else hold."""
    opening = F.coalesce(bp("starting_bid"), F.when(F.col("competitive_bid") > 0, F.col("competitive_bid")))
    return (F.when(F.col("current_bid").isNull() & opening.isNotNull(), _result(F.lit("BID_UP"), opening))
            .when(F.col("current_bid").isNotNull() & first_week() & (F.col("drr_pct") > 30), _result(F.lit("BID_DOWN"), step(False, 10)))
            .otherwise(_hold()))


STRATEGY_FUNCS = {
    "ECONOMY_HOLD": economy_hold, "GROWTH": growth, "POSITION_HOLD": position_hold, "LIQUIDATION": liquidation,
    "MINIMAL_PRESENCE": minimal_presence, "LAUNCH": launch,
}


def apply_strategy(sig: DataFrame, launch_clicks: int = 50) -> DataFrame:
    """The move that each listing's strategy proposes; a finished launch also proposes the next strategy."""
    expr = F
    for name, fn in STRATEGY_FUNCS.items():
        expr = expr.when(F.col("strategy") == name, fn())
    missing = {c: F.lit(None).cast(t) for c, t in HISTORY_COLUMNS.items() if c not in sig.columns}
    x = sig.withColumns(missing | {"bp": F.from_json("params", BID_PARAMS)}).withColumn("_r", expr.otherwise(_hold()))
    launched = (F.col("strategy") == "LAUNCH") & F.col("current_bid").isNotNull() & ~first_week() & (F.col("clicks") >= launch_clicks)
    return x.select("*", F.col("_r.decision").alias("decision"), F.col("_r.target_bid").alias("target_bid"),
                    F.when(launched, "ECONOMY_HOLD").alias("propose_strategy")).drop("_r")


def bid_guard(low_stock_days: int = 7, drr_ceiling: float = 30, premium_pct: int = 50) -> Column:
    """The first guard that blocks the proposed move, or null; holding needs no guard.

    Guards marked ``raising`` only stop raises.
    """
    raising = F.col("decision") == "BID_UP"
    traffic = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("impressions", "clicks", "ad_orders"))
    hours, rival = F.col("hours_since_decision"), F.col("competitive_bid")
    premium = F.when(rival > 0, F.try_divide((F.col("current_bid") - rival) * 100, rival).cast("long"))
    checks = [
        ("MANUAL_LOCK", F.col("locked")),
        ("CAMPAIGN_INACTIVE", F.upper("campaign_status") != "ACTIVE"),
        ("STALE_ADVERTISING_DATA", (traffic == 0) | F.coalesce(hours > 48, F.lit(False))),
        ("STOCK_OUT", (F.col("stock_days") == 0) & raising),
        ("LOW_STOCK", (F.col("stock_days") < low_stock_days) & raising),
        ("ECONOMY", (F.col("margin_pct") <= 0) & raising),
        ("FREQUENCY", hours < 4),
        ("DRR_CEILING", (F.col("drr_pct") > drr_ceiling) & raising),
        ("DAILY_SPEND_LIMIT", (F.col("day_spend") >= bp("max_daily_spend")) & raising),
        ("VOLATILITY", F.col("recent_changes") >= 3),
        ("COMPETITIVENESS", (premium >= premium_pct) & raising),
    ]
    moving = F.col("decision") != "HOLD"
    return F.coalesce(*[F.when(moving & condition, name) for name, condition in checks])


def resumes() -> Column:
    """Whether an open pause has lost its cause: stock is back, or the margin is positive again."""
    cleared = (F.col("pause_reason") == "STOCK_OUT") & (F.col("stock_days") > 0) | (F.col("pause_reason") == "NEGATIVE_MARGIN") & (F.col("margin_pct") > 0)
    return F.coalesce(cleared, F.lit(False))


def run(sig: DataFrame) -> DataFrame:
    """One decision per listing.

    Without campaign and bid the listing is held.  A pause whose cause is gone ends with the bid before
    it.  Else the strategy's move stands unless a guard blocks it; cuts and pauses always go through.
    """
    x = apply_strategy(sig).withColumn("blocked_by", bid_guard())
    idle = F.col("advert_id").isNull() & F.col("current_bid").isNull()
    back = resumes() & ~idle
    held = idle | F.col("blocked_by").isNotNull() & ~F.col("decision").isin("BID_DOWN", "PAUSE")
    final = F.when(back, "RESUME").when(held, "HOLD").otherwise(F.col("decision"))
    target = F.when(back, F.col("bid_before_pause")).when(held, F.col("current_bid")).otherwise(F.col("target_bid"))
    others = [c for c in x.columns if c not in ("decision", "target_bid", "pause_reason")]
    x = x.select(*others, F.col("decision").alias("proposed"), final.alias("decision"), target.alias("target_bid"))
    change = F.when(F.col("current_bid") > 0, rnd(F.try_divide(
        (F.col("target_bid") - F.col("current_bid")).cast("decimal(20,4)"), F.col("current_bid").cast("decimal(20,4)")) * 100, 2))
    at_max = (F.col("decision") == "HOLD") & bp("max_bid").isNotNull() & (F.col("current_bid") >= bp("max_bid"))
    return x.select("*", change.alias("change_pct"), at_max.alias("at_max_bid"),
                    F.when(F.col("decision") == "PAUSE", "STOCK_OUT").alias("pause_reason"))  # all strategies pause for want of stock only


def blast_radius(decisions: DataFrame) -> DataFrame:
    """Per policy run: flag when raises exceed half the eligible listings or any move exceeds 30 %.

    Both limits are halved in full-auto mode.  Limits and moves are whole numbers, rounded towards zero.
    """
    g = decisions.groupBy("policy_id").agg(
        F.first("mode").alias("mode"), F.count(F.lit(1)).alias("eligible"),
        F.count_if(F.col("decision") == "BID_UP").alias("raises"),
        F.max(F.abs("change_pct").cast("int")).alias("max_move_pct"))
    full = F.col("mode") == "FULL_AUTO"
    most_raises = F.floor(F.col("eligible") * F.when(full, 25).otherwise(50) / 100)
    flagged = (F.col("raises") > most_raises) | (F.coalesce(F.col("max_move_pct"), F.lit(0)) > F.when(full, 15).otherwise(30))
    return g.withColumn("flagged", flagged)

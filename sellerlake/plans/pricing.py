"""Repricing jobs: signals, strategies, constraints, guards, runs and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import DEFAULT_AS_OF
from sellerlake.functions.money import money, ratio, rnd
from sellerlake.operators import pricing
from sellerlake.operators.signals import PRICING_SIGNAL_COLUMNS
from sellerlake.plans.model import Model
from sellerlake.sources.store import latest_by


def resolve_price_policies(spark: SparkSession, root: str) -> DataFrame:
    """The one effective pricing policy per listing."""
    return Model(spark, root).resolved("PRICE").select("offer_id", "connection_id", "policy_id", "scope",
                                                       "strategy", "mode")


def pricing_cost_signals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per connection and seller SKU: commission rate, logistics per unit, return rate, ad cost ratio."""
    return Model(spark, root, as_of).cost_signals


def demand_signals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per listing: short and long velocity, cover, frozen capital and worst risk."""
    return Model(spark, root, as_of).demand


def competitor_signals(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: the competitor price to anchor to."""
    return Model(spark, root).competitor


def pricing_signals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One pricing signal row per listing."""
    return Model(spark, root, as_of).pricing_signals.select(*PRICING_SIGNAL_COLUMNS)


def _strategy(spark, root, strategy: str, extra: list[str] = ()) -> DataFrame:
    m = Model(spark, root)
    c = pricing.apply_strategy(pricing.with_params(m.price_candidates.where(F.col("strategy") == strategy)))
    return c.select("offer_id", "policy_id", *extra, "raw_price", "hold_reason")


def price_target_margin(spark: SparkSession, root: str) -> DataFrame:
    """Target-margin strategy results."""
    return _strategy(spark, root, "TARGET_MARGIN")


def price_corridor(spark: SparkSession, root: str) -> DataFrame:
    """Corridor strategy results."""
    return _strategy(spark, root, "PRICE_CORRIDOR")


def price_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Velocity-adaptive strategy results with the velocity ratio."""
    m = Model(spark, root)
    c = pricing.with_params(m.price_candidates.where(F.col("strategy") == "VELOCITY_ADAPTIVE"))
    c = pricing.apply_strategy(c.withColumn("rho", F.when(
        F.col("current_price").isNotNull() & (F.coalesce(F.col("long_units"), F.lit(0)) >= 10), pricing.rho())))
    return c.select("offer_id", "policy_id", "rho", "raw_price", "hold_reason")


def price_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Stock-balancing strategy results."""
    return _strategy(spark, root, "STOCK_BALANCING")


def price_competitor_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Competitor-anchor strategy results."""
    return _strategy(spark, root, "COMPETITOR_ANCHOR")


def price_composite(spark: SparkSession, root: str) -> DataFrame:
    """Composite strategy results with the number of components that gave a price."""
    m = Model(spark, root)
    c = pricing.with_strategies(pricing.with_rates(
        pricing.with_params(m.price_candidates.where(F.col("strategy") == "COMPOSITE"))))
    return c.select("offer_id", "policy_id", F.col("_st_cp.components_used").alias("components_used"),
                    F.col("_st_cp.raw_price").alias("raw_price"), F.col("_st_cp.hold_reason").alias("hold_reason"))


def apply_price_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint steps applied to every raw price, with the applied trace."""
    e = Model(spark, root).price_evaluations.where(F.col("raw_price").isNotNull())
    return e.select("offer_id", "raw_price", "final_price", "applied")


def apply_price_guards(spark: SparkSession, root: str) -> DataFrame:
    """The first blocking guard for every constrained price."""
    e = Model(spark, root).price_evaluations.where(F.col("raw_price").isNotNull())
    return e.select("offer_id", "final_price", "margin_after", "blocked_by")


def optional_price_guards(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Constrained prices that a cautious seller would hold back, with the first reason."""
    m = Model(spark, root, as_of)
    e = m.price_evaluations.where(F.col("raw_price").isNotNull())
    return e.select("offer_id", "final_price", "competitor_price", "competitor_trust", pricing.cautious_block(m.as_of_ts, F.col("final_price")).alias("blocked_by"))


RUN_COLUMNS = ["offer_id", "connection_id", "policy_id", "mode", "decision", "reason", "current_price", "new_price",
               "change_amount", "change_pct"]


def pricing_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One explained decision per active listing with a pricing policy."""
    return Model(spark, root, as_of).pricing_run.select(*RUN_COLUMNS)


def run_counts(decisions: DataFrame) -> DataFrame:
    """Per-run (connection) counts of CHANGE, HOLD and SKIP."""
    return decisions.groupBy("connection_id").agg(
        F.count_if(F.col("decision") == "CHANGE").alias("changes"), F.count_if(F.col("decision") == "HOLD").alias("holds"),
        F.count_if(F.col("decision") == "SKIP").alias("skips"))


def policy_impact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each PRICE policy would do on the ACTIVE listings of its assigned connections."""
    m = Model(spark, root, as_of)
    pol = m.policies.where(F.col("kind") == "PRICE")
    conns = pol.select("policy_id", "strategy", "mode", "params",
                       F.explode("assignments.connection_id").alias("connection_id")).distinct()
    sig = m.pricing_signals.where(F.col("status") == "ACTIVE")
    cand = sig.join(conns, "connection_id")
    d = pricing.decide(cand, m.as_of_ts)
    change = F.col("decision") == "CHANGE"
    g = d.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(change).alias("changes"),
        F.count_if(F.col("decision") == "HOLD").alias("holds"), F.count_if(F.col("decision") == "SKIP").alias("skips"),
        rnd(F.avg(F.when(change, F.abs("change_pct"))), 2).alias("mean_abs_change_pct"),
        F.max(F.when(change, F.abs("change_pct"))).alias("max_abs_change_pct"),
        F.min(F.when(change, F.col("margin_after"))).alias("lowest_margin_after"))
    out = pol.select("policy_id").join(g, "policy_id", "left")
    return out.select("policy_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ["listings", "changes", "holds", "skips"]],
                      "mean_abs_change_pct", money(F.col("max_abs_change_pct")).alias("max_abs_change_pct"),
                      "lowest_margin_after")


def price_blast_radius(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full-auto runs whose changes are too many or too large to execute without review."""
    d = Model(spark, root, as_of).pricing_run.where((F.col("decision") == "CHANGE") & (F.col("mode") == "FULL_AUTO"))
    g = d.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.abs("change_pct") > 5).alias("big"),
        money(F.max(F.abs("change_pct"))).alias("max_abs_pct"))
    return g.withColumn("flagged", (F.col("big") > 0.3 * F.col("changes")) | (F.col("max_abs_pct") > 25))


def automation_eligibility(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Whether each ACTIVE full-auto pricing policy stays full-auto or drops to semi-auto."""
    m = Model(spark, root, as_of)
    pol = m.policies.where((F.col("kind") == "PRICE") & (F.col("status") == "ACTIVE") & (F.col("mode") == "FULL_AUTO"))
    conn = F.broadcast(m.connections.select("connection_id", "workspace_id"))
    start = m.as_of_ts - F.expr(f"INTERVAL {days} DAYS")
    failed = (m.price_actions.where((F.col("status") == "FAILED") & (F.col("updated_at") >= start)
                                    & (F.col("updated_at") < m.as_of_ts))
              .join(conn, "connection_id").select("workspace_id").distinct().withColumn("_failed", F.lit(True)))
    x = pol.select("policy_id", "workspace_id").join(failed, "workspace_id", "left")
    return x.select("policy_id", "workspace_id",
                    F.when(F.col("_failed"), "SEMI_AUTO").otherwise("FULL_AUTO").alias("effective_mode"),
                    F.when(F.col("_failed"), "recent_failure").alias("reason"))


def price_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Simulated proposed prices against live prices per connection."""
    m = Model(spark, root)
    proposed = latest_by(m.price_actions.where(F.col("execution_mode") == "SIMULATED")
                         .select("offer_id", "action_id", "created_at", "target_price"),
                         ["offer_id"], ["created_at", "action_id"])
    live = latest_by(m.price_history.select("offer_id", "captured_at", "effective_price"), ["offer_id"], ["captured_at"])
    listings = m.catalog.select("offer_id", "connection_id")
    cmp_ = (proposed.join(live, "offer_id").where(F.col("effective_price").isNotNull())
            .join(listings, "offer_id")
            .withColumn("delta", F.col("target_price") - F.col("effective_price"))
            .withColumn("pct", F.try_divide(F.col("delta").cast("decimal(20,4)"),
                                            F.col("effective_price").cast("decimal(20,4)")) * 100))
    g = cmp_.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(F.col("delta") > 0).alias("up"),
        F.count_if(F.col("delta") < 0).alias("down"), F.count_if(F.col("delta") == 0).alias("equal"),
        rnd(F.avg("pct"), 2).alias("mean_pct"), money(F.sum("delta")).alias("total_delta"))
    n = listings.groupBy("connection_id").agg(F.count(F.lit(1)).alias("_listings"))
    x = n.join(g, "connection_id", "left")
    return x.select("connection_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                       ["compared", "up", "down", "equal"]],
                    "mean_pct", F.coalesce("total_delta", F.lit(0).cast("decimal(18,2)")).alias("total_delta"),
                    ratio(F.coalesce("compared", F.lit(0)), F.col("_listings"), 2, 100).alias("coverage_pct"))

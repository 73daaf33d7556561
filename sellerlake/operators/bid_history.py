"""What earlier bid runs tell about each listing: the last decision, an open pause, locks and competitive bids.

Runs come as one row each with nested decisions, locks and quotes.  All facts of a listing are found in
one aggregation, which Spark starts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOVES = ["BID_UP", "BID_DOWN"]


def decisions(runs: DataFrame) -> DataFrame:
    """One row per decision, with its run's policy and workspace."""
    return runs.select("run_id", "policy_id", "workspace_id", F.explode("decisions").alias("d")).select("run_id", "policy_id", "workspace_id", "d.*")


def last_decisions(log: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Per listing: hours since its last decision, moves in the last ``days``, and an open pause with the bid before it.

    A pause is open until the listing is resumed or its bid moves; holding doesn't end it.
    """
    past = log.where(F.col("created_at") < as_of)
    when = F.struct("created_at", "decision_id")
    acting = F.col("decision") != "HOLD"
    bid = F.coalesce("target_bid", "current_bid")
    found = past.groupBy("offer_id").agg(
        F.max("created_at").alias("last_at"),
        F.count_if(F.col("decision").isin(MOVES) & (F.col("created_at") >= as_of - F.make_dt_interval(F.lit(days)))).alias("recent_changes"),
        F.max_by(F.struct("decision", "pause_reason", "current_bid"), F.when(acting, when)).alias("last"),
        F.max_by(bid, F.when((F.col("decision") != "PAUSE") & bid.isNotNull(), when)).alias("known_bid"))
    paused = F.col("last.decision") == "PAUSE"
    hours = (F.unix_timestamp(as_of) - F.unix_timestamp("last_at")) / 3600
    return found.select("offer_id", hours.alias("hours_since_decision"), "recent_changes", F.when(paused, F.col("last.pause_reason")).alias("pause_reason"),
                        F.when(paused, F.coalesce("last.current_bid", "known_bid")).alias("bid_before_pause"))


def locked_offers(runs: DataFrame, as_of: Column) -> DataFrame:
    """Listings whose bid is set by hand at ``as_of``, whichever run first met the lock."""
    locks = runs.select(F.explode("locks").alias("l")).select("l.*")
    return locks.where((F.col("created_at") <= as_of) & (F.col("expires_at").isNull() | (F.col("expires_at") > as_of))).select("offer_id").distinct()


def competitive_bids(runs: DataFrame, as_of: Column) -> DataFrame:
    """Each listing's latest competitive bid that the marketplace reported."""
    quotes = runs.select(F.explode("quotes").alias("q")).select("q.*").where(F.col("read_at") <= as_of)
    return quotes.groupBy("offer_id").agg(F.max_by("competitive_bid", F.struct("read_at", "competitive_bid")).alias("competitive_bid"))


def with_history(signals: DataFrame, runs: DataFrame, as_of: Column, recorded: DataFrame | None = None) -> DataFrame:
    """Bidding signals with all that earlier runs tell; ``recorded`` holds decisions of runs recorded here."""
    log = decisions(runs)
    if recorded is not None:
        log = log.unionByName(recorded, allowMissingColumns=True)
    return (signals.join(last_decisions(log, as_of), "offer_id", "left")
            .join(locked_offers(runs, as_of).withColumn("locked", F.lit(True)), "offer_id", "left")
            .join(competitive_bids(runs, as_of), "offer_id", "left"))


def as_runs(decided: DataFrame, summary: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that record a run: one per policy, and one per decision.

    Ids are derived from policy, listing and time, so that a run repeated for the same time records the same rows.
    """
    run_id = F.xxhash64("policy_id", as_of)
    runs = summary.select(run_id.alias("run_id"), "policy_id", "workspace_id", F.when(F.col("flagged"), "PAUSED").otherwise("COMPLETED").alias("status"),
                          as_of.alias("started_at"), "eligible", "raises", "max_move_pct")
    rows = decided.select(run_id.alias("run_id"), F.xxhash64("policy_id", "offer_id", as_of).alias("decision_id"), "policy_id", "offer_id", "connection_id", "decision",
                          "current_bid", "target_bid", "pause_reason", "drr_pct", "at_max_bid", as_of.alias("created_at"))
    return runs, rows


def dashboard(runs: DataFrame, policies: DataFrame, managed: DataFrame, as_of: Column, days: int = 7, top: int = 5) -> DataFrame:
    """Per workspace and strategy: managed listings, decisions and runs of the last ``days``.

    ``high_drr_offers`` are the listings whose latest decision shows the highest ad cost share, and
    ``improved_offers`` those with the lowest among the latest cuts: up to ``top`` listings each.
    """
    since = as_of - F.make_dt_interval(F.lit(days))
    keys = ["workspace_id", "strategy"]
    policy = policies.where("kind = 'BID'").select("policy_id", "workspace_id", "strategy")
    offers = managed.select("offer_id", "policy_id").join(policy, "policy_id").groupBy(*keys).agg(F.count_distinct("offer_id").alias("managed_offers"))
    recent = runs.where((F.col("started_at") >= since) & (F.col("started_at") < as_of)).drop("workspace_id").join(policy, "policy_id")
    counted = recent.groupBy(*keys).agg(F.count("*").alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
                                        F.count_if(F.col("status") == "PAUSED").alias("paused_runs"))
    log = decisions(runs).where((F.col("created_at") >= since) & (F.col("created_at") < as_of)).drop("workspace_id").join(policy, "policy_id")
    by_type = log.groupBy(*keys).agg(*[F.count_if(F.col("decision") == d).alias(name) for d, name in
                                       (("BID_UP", "raises"), ("BID_DOWN", "cuts"), ("HOLD", "holds"), ("PAUSE", "pauses"), ("RESUME", "resumes"))])

    def ranked(rows: DataFrame, order: Column, name: str) -> DataFrame:
        latest = rows.groupBy("offer_id").agg(F.max_by(F.struct("workspace_id", "strategy", "drr_pct"), F.struct("created_at", "decision_id")).alias("d"))
        latest = latest.select("offer_id", "d.*").where("drr_pct is not null")
        places = latest.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(order, "offer_id"))).where(F.col("place") <= top)
        listed = F.array_sort(F.collect_list(F.struct("place", "offer_id", "drr_pct")))  # at most ``top`` rows
        return places.groupBy(*keys).agg(listed.alias(name))

    out = policy.where("strategy is not null").select(*keys).distinct()
    for part in (offers, counted, by_type, ranked(log, F.desc("drr_pct"), "high_drr_offers"), ranked(log.where("decision = 'BID_DOWN'"), F.asc("drr_pct"), "improved_offers")):
        out = out.join(part, keys, "left")
    return out.na.fill(0)


def policy_health(runs: DataFrame, policies: DataFrame, as_of: Column, last_runs: int = 5) -> DataFrame:
    """Three warnings per active bid policy.

    ``raises_dominate``: over 70 % of the decisions in the last five completed runs raise a bid.
    ``strategy_exhausted``: at least 80 % of the last completed run hold at the maximum bid.
    ``full_auto_stopped``: a run of a full-auto policy was paused or failed in the last three days.
    """
    active = policies.where("kind = 'BID' and status = 'ACTIVE'").select("policy_id", "mode")
    past = runs.where(F.col("started_at") < as_of)
    order = Window.partitionBy("policy_id").orderBy(F.desc("started_at"), F.desc("run_id"))
    done = past.where("status = 'COMPLETED'").select("policy_id", "run_id", "started_at", "decisions").withColumn("age", F.row_number().over(order))
    own = done.where(F.col("age") <= last_runs).select("policy_id", "age", F.size("decisions").alias("n"),
                                                      F.size(F.filter("decisions", lambda d: d["decision"] == "BID_UP")).alias("up"),
                                                      F.size(F.filter("decisions", lambda d: (d["decision"] == "HOLD") & d["at_max_bid"])).alias("at_max"))
    last = F.col("age") == 1
    found = own.groupBy("policy_id").agg(F.sum("n").alias("decisions"), (F.sum("up") * 100 > F.sum("n") * 70).alias("up"),
                                         F.max(last & (F.col("n") > 0) & (F.col("at_max") * 100 >= F.col("n") * 80)).alias("at_max"))
    stopped = past.where(F.col("status").isin("PAUSED", "FAILED") & (F.col("started_at") >= as_of - F.make_dt_interval(F.lit(3)))).select("policy_id").distinct()
    out = active.join(found, "policy_id", "left").join(stopped.withColumn("stopped", F.lit(True)), "policy_id", "left")
    no = F.lit(False)
    return out.select("policy_id", F.coalesce("decisions", F.lit(0)).alias("decisions"), F.coalesce("up", no).alias("raises_dominate"),
                      F.coalesce("at_max", no).alias("strategy_exhausted"), ((F.col("mode") == "FULL_AUTO") & F.coalesce("stopped", no)).alias("full_auto_stopped"))

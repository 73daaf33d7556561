"""Policy assignments → the listings each policy covers, and the one effective policy per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE_RANK = {"OFFER": 3, "CATEGORY": 2, "CONNECTION": 1}


def coverage(policies: DataFrame, catalog: DataFrame, kind: str | None = None, active_only: bool = True) -> DataFrame:
    """(policy, listing) pairs: an assignment covers listings of its connection, by connection,
    category or offer.

    Three equi-joins, one per scope, unioned; a policy covering a listing
    twice counts once (its most specific scope is kept).
    """
    p = policies
    if kind:
        p = p.where(F.col("kind") == kind)
    if active_only:
        p = p.where(F.col("status") == "ACTIVE")
    a = p.select("policy_id", "workspace_id", "strategy", "mode", "priority", "params",
                 F.explode("assignments").alias("a")).select(
        "policy_id", "strategy", "mode", "priority", "params", F.col("a.connection_id").alias("connection_id"),
        F.col("a.scope").alias("scope"), F.col("a.category_id").alias("a_category"),
        F.col("a.offer_id").alias("a_offer"))
    lst = catalog.select("offer_id", "connection_id", "category_id")
    by_conn = a.where(F.col("scope") == "CONNECTION").join(lst, "connection_id")
    by_cat = (a.where(F.col("scope") == "CATEGORY").join(
        lst, (a["connection_id"] == lst["connection_id"]) & (a["a_category"] == lst["category_id"]))
              .drop(lst["connection_id"]))
    by_offer = (a.where(F.col("scope") == "OFFER").join(
        lst, (a["connection_id"] == lst["connection_id"]) & (a["a_offer"] == lst["offer_id"]))
                .drop(lst["connection_id"]))
    cols = ["policy_id", "strategy", "mode", "priority", "params", "connection_id", "scope", "offer_id"]
    u = by_conn.select(*cols).unionByName(by_cat.select(*cols)).unionByName(by_offer.select(*cols))
    rank = F.when(F.col("scope") == "OFFER", 3).when(F.col("scope") == "CATEGORY", 2).otherwise(1)
    return (u.withColumn("_scope_rank", rank)
            .groupBy("policy_id", "offer_id")
            .agg(F.max_by(F.struct(*[c for c in cols if c not in ("policy_id", "offer_id")]), "_scope_rank").alias("r"),
                 F.max("_scope_rank").alias("scope_rank"))
            .select("policy_id", "offer_id", "r.*", "scope_rank"))


def resolve(policies: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """The one effective ACTIVE policy of ``kind`` per listing.

    Most specific scope first (offer, category, connection), then higher
    priority, then higher policy id.
    """
    c = coverage(policies, catalog, kind)
    best = c.groupBy("offer_id").agg(F.max_by(F.struct("policy_id", "scope", "strategy", "mode", "params",
                                                       "connection_id", "priority"),
                                              F.struct("scope_rank", "priority", "policy_id")).alias("r"))
    return best.select("offer_id", "r.connection_id", "r.policy_id", "r.scope", "r.strategy", "r.mode", "r.params",
                       "r.priority")

"""Price actions: journal, planning from decisions, verification and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.views import PENDING_STATUSES
from sellerlake.sources.store import latest_by


def _last_attempt(actions: DataFrame) -> DataFrame:
    att = F.coalesce(F.col("attempts"), F.array())
    last = F.aggregate(att, F.lit(None).cast(actions.schema["attempts"].dataType.elementType),
                       lambda acc, a: F.when(acc.isNull() | (a["attempt_number"] > acc["attempt_number"]), a).otherwise(acc))
    return actions.withColumn("_last", last).withColumn("attempts_made", F.size(att).cast("int"))


def journal(actions: DataFrame) -> DataFrame:
    """Every price action with its last check's observed price."""
    x = _last_attempt(actions)
    obs = F.col("_last.actual_price")
    return x.select("action_id", "offer_id", "decision_id", "execution_mode", "status", "target_price",
                    "attempts_made", obs.alias("observed_price"),
                    F.when(obs.isNotNull(), obs == F.col("target_price")).alias("matched"), "created_at")


def verify(actions: DataFrame, max_checks: int = 3) -> DataFrame:
    """SUCCEEDED when the last observed price equals the target; FAILED at the third check; else RETRY."""
    x = _last_attempt(actions).where(F.col("attempts_made") > 0)
    obs = F.col("_last.actual_price")
    outcome = (F.when(obs.isNotNull() & (obs == F.col("target_price")), "SUCCEEDED")
               .when(F.col("attempts_made") >= max_checks, "FAILED").otherwise("RETRY"))
    return x.select("action_id", "attempts_made", obs.alias("observed_price"), "target_price", outcome.alias("outcome"))


def audit(actions: DataFrame, as_of: Column) -> DataFrame:
    """Actions per connection and status, with those stuck in an in-flight state."""
    stuck = (((F.col("status").isin("EXECUTING", "SCHEDULED", "APPROVED"))
              & (F.col("updated_at") < as_of - F.expr("INTERVAL 5 MINUTES")))
             | ((F.col("status") == "RECONCILIATION_PENDING") & (F.col("updated_at") < as_of - F.expr("INTERVAL 10 MINUTES"))))
    return actions.groupBy("connection_id", "status").agg(F.count(F.lit(1)).alias("actions"),
                                                          F.count_if(stuck).alias("stuck"))


def plan(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """CHANGE decisions → NEW, SUPERSEDE (a queued action) or DEFER (behind one in flight)."""
    active = latest_by(actions.where(F.col("status").isin(PENDING_STATUSES))
                       .select("offer_id", "created_at", "action_id", F.col("status").alias("action_status")),
                       ["offer_id"], ["created_at", "action_id"])
    d = decisions.where((F.col("decision") == "CHANGE") & (F.col("mode") != "RECOMMENDATION")).select(
        "offer_id", "new_price", "mode")
    x = d.join(active, "offer_id", "left")
    st = F.col("action_status")
    plan_ = (F.when(st.isNull(), "NEW")
             .when(st.isin("PENDING_APPROVAL", "APPROVED", "SCHEDULED"), "SUPERSEDE").otherwise("DEFER"))
    return x.select("offer_id", F.col("new_price").alias("target_price"), "mode", plan_.alias("plan"),
                    F.when(plan_ == "SUPERSEDE", F.col("action_id")).alias("superseded_action_id"),
                    (F.col("mode") == "SEMI_AUTO").alias("needs_approval"))

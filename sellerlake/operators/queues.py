"""Work queues filled by rules that users keep as data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIVE = ["PENDING", "IN_PROGRESS"]


def rule_holds(fields: Column, rule: Column) -> Column:
    """Whether a listing's ``fields`` (texts by name) meet one rule; a missing value meets none.

    ``eq``, ``neq`` and ``in`` compare texts, the others numbers.
    """
    value, wanted = F.try_element_at(fields, rule["field"]), F.get(rule["values"], F.lit(0))
    number, limit = value.try_cast("decimal(38,6)"), wanted.try_cast("decimal(38,6)")
    met = (F.when(rule["op"] == "eq", value == wanted).when(rule["op"] == "neq", value != wanted)
           .when(rule["op"] == "in", F.array_contains(rule["values"], value))
           .when(rule["op"] == "lt", number < limit).when(rule["op"] == "lte", number <= limit)
           .when(rule["op"] == "gt", number > limit).when(rule["op"] == "gte", number >= limit))
    return F.coalesce(met, F.lit(False))


def matches(listings: DataFrame, queues: DataFrame) -> DataFrame:
    """``(queue_id, offer_id)`` of listings that meet all rules of an enabled queue of their workspace.

    Every column of ``listings`` can be named in a rule.  Queues without rules are filled by hand.
    """
    names = [c for c in listings.columns if c not in ("offer_id", "workspace_id")]
    fields = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.col(c).cast("string") for c in names]))
    ruled = queues.where("enabled and size(rules) > 0").select("workspace_id", "queue_id", "rules")
    both = listings.select("offer_id", "workspace_id", fields.alias("fields")).join(ruled, "workspace_id")
    return both.where(F.forall("rules", lambda rule: rule_holds(F.col("fields"), rule))).select("queue_id", "offer_id")


def refresh(listings: DataFrame, queues: DataFrame, most: int = 1000) -> DataFrame:
    """What to change in the queues: ``queue_id``, ``offer_id``, ``item_id`` and ``action``.

    ADD puts a matching listing without an active item into the queue, smallest listing id first, until
    the queue has ``most`` active items.  CLOSE ends a pending item whose listing no longer matches;
    items in progress stay.  ``matching`` is the number of listings that match the queue, so that a
    reader sees how many had no room.
    """
    found = matches(listings, queues)
    ruled = queues.where("enabled and size(rules) > 0")
    active = ruled.select("queue_id", F.explode("items").alias("i")).where(F.col("i.status").isin(ACTIVE))
    active = active.select("queue_id", "i.offer_id", "i.item_id", "i.status")
    closed = active.where("status = 'PENDING'").join(found, ["queue_id", "offer_id"], "left_anti")
    kept = active.join(closed.select("queue_id", "item_id"), ["queue_id", "item_id"], "left_anti").groupBy("queue_id").agg(F.count("*").alias("kept"))
    order = Window.partitionBy("queue_id").orderBy("offer_id")
    new = found.join(active.select("queue_id", "offer_id"), ["queue_id", "offer_id"], "left_anti")
    new = new.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)  # Spark cuts each queue before the shuffle
    added = new.join(kept, "queue_id", "left").where(F.col("place") <= most - F.coalesce("kept", F.lit(0)))
    changes = (added.select("queue_id", "offer_id", F.lit(None).cast("long").alias("item_id"), F.lit("ADD").alias("action"))
               .unionByName(closed.select("queue_id", "offer_id", "item_id", F.lit("CLOSE").alias("action"))))
    counts = found.groupBy("queue_id").agg(F.count("*").alias("matching"))
    return changes.join(counts, "queue_id", "left").select("queue_id", "offer_id", "item_id", "action", F.coalesce("matching", F.lit(0)).alias("matching"))

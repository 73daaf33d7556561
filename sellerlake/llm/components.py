"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.shared import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every linked id, from links ``(a, b)``; a component is named by its smallest id.

    Each round moves every id to its smallest neighbour and merges the links that then coincide.
    Only ids without a smaller neighbour remain, at most half of them, so rounds grow with the
    logarithm of the component's size.
    """
    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = held = None  # ``held`` is the table that ``found`` reads
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")), "steps")
        left, right = step.toDF("a", "a_to"), step.toDF("b", "b_to")
        merged = edges.join(left, "a").join(right, "b").where("a_to != b_to")
        merged = stored(merged.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
        discard(edges)
        edges = merged
        if found is None:
            found, held = step.select("id", F.col("to").alias("component_id")), step
        else:
            moved = found.join(step, found["component_id"] == step["id"], "left")
            found = stored(moved.select(found["id"], F.coalesce("to", "component_id").alias("component_id")), "components")
            discard(held, step)
            held = found
    return links.sparkSession.createDataFrame([], "id long, component_id long") if found is None else found

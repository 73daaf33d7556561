"""Joins of a large table to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SPREAD = "_spread"


def left_lookup(facts: DataFrame, table: DataFrame, on: Sequence[str], spread: Column, keep_spread: bool = False) -> DataFrame:
    """``facts`` left-joined to ``table`` on the columns ``on``; rows that lack a key match nothing.

    A plain left join sends all rows with a null key to one task.  Here such rows are dealt out by
    ``spread``, any column of ``facts`` with many values.  With ``keep_spread`` the column that deals them
    out stays, so that a window over ``[*on, SPREAD]`` finds the rows where the join left them.
    """
    lacking = F.lit(False)
    for key in on:
        lacking = lacking | F.col(key).isNull()
    # Both sides need a real column: the optimizer would drop a constant one from the join keys.
    never = F.pmod(F.hash(*on), F.lit(1))
    left = facts.withColumn(SPREAD, F.when(lacking, F.hash(spread)).otherwise(never))
    joined = left.join(table.withColumn(SPREAD, never), [*on, SPREAD], "left")
    return joined if keep_spread else joined.drop(SPREAD)

"""Serving a page of a sorted, filtered table with its total count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: list, limit: int, offset: int = 0, number_col: str | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order``, with ``total_rows``.

    ``order`` must be total (end with a unique key).  The page is taken with
    ``orderBy().limit()``, which Spark runs as a per-partition top-k followed
    by a small merge, so no task ever sorts the whole match set.  The total is
    a one-row aggregate joined onto the page.
    """
    top = df.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("_k", F.lit(1))
    out = (ranked.where(F.col("_rn") > offset).withColumn("_k", F.lit(1))
           .join(F.broadcast(total), "_k").drop("_k"))
    if number_col:
        return out.withColumnRenamed("_rn", number_col)
    return out.drop("_rn")

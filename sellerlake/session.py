"""Recommended Spark settings for the jobs in this library."""

from __future__ import annotations

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions,
    # and switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Money and dates are computed in UTC and exact decimals.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Parquet scans: prune columns and push filters (on by default, stated for clarity).
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def configure(builder):
    """Apply :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder

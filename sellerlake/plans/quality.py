"""Data-quality and alert jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import DEFAULT_AS_OF, as_date
from sellerlake.operators import alerts, quality
from sellerlake.plans.model import Model


def sync_freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per connection and domain: FRESH, STALE or OVERDUE, and whether it blocks automation."""
    return Model(spark, root, as_of).freshness


def missing_syncs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active connections with a domain never loaded or late."""
    m = Model(spark, root, as_of)
    return quality.missing_syncs(m.freshness, m.connections, m.as_of_ts)


def finance_gaps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active connections with no recent finance entries."""
    m = Model(spark, root, as_of)
    return quality.finance_gaps(m.connections, m.wb_entries[0].unionByName(m.ozon_entries[0]), m.as_of_date)


def reconciliation_status(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: latest month's residual share against its own history."""
    m = Model(spark, root)
    return quality.reconciliation_status(m.posting_pnl, m.connections)


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Connection-months per residual-share bucket."""
    return quality.residual_histogram(Model(spark, root).posting_pnl)


def orphan_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: listings without price, orders without listing, entries without order."""
    m = Model(spark, root)
    latest = m.price_history.groupBy("offer_id").agg(
        F.max_by(F.struct("price", "discount_price"), "captured_at").alias("p")).select(
        "offer_id", "p.price", "p.discount_price")
    return quality.orphan_checks(m.catalog, latest, m.shipment_lines, m.entries)


def price_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Live prices that drifted from the last executed price."""
    m = Model(spark, root)
    return quality.price_mismatches(m.price_actions, m.price_history)


def stock_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Active listings whose current stock differs from the previous snapshot."""
    m = Model(spark, root)
    return quality.stock_mismatches(m.catalog, m.stock_snapshots)


def promo_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Promotion products whose latest successful action contradicts the participation reported now."""
    m = Model(spark, root)
    return quality.promo_mismatches(m.raw("promo_actions"), m.raw("promo_offers"))


def residual_outliers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent postings with unusually large payout residuals."""
    m = Model(spark, root, as_of)
    return quality.residual_outliers(m.posting_pnl, m.as_of_date)


def measure_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days when revenue, logistics or refunds spike above three times the trailing median."""
    m = Model(spark, root)
    return quality.measure_spikes(m.wb_entries[0].unionByName(m.ozon_entries[0]))


def spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Spikes in revenue, logistics or refunds as alerts that close once the measure has calmed down."""
    m = Model(spark, root)
    return quality.spike_alerts(m.wb_entries[0].unionByName(m.ozon_entries[0]))


EVAL_FIRST = _dt.date(2024, 12, 2)
EVAL_LAST = _dt.date(2025, 1, 1)


def _violations(m: Model, first: _dt.date, last: _dt.date) -> DataFrame:
    return alerts.violations(m.ad_facts, m.entries, m.catalog, first, last)


def stream_alert_episodes(spark: SparkSession, root: str, first: _dt.date = EVAL_FIRST,
                          last: _dt.date = EVAL_LAST) -> DataFrame:
    """Alert episodes over daily evaluations from ``first`` to ``last`` (batch form of the alert stream)."""
    m = Model(spark, root)
    return alerts.episodes(_violations(m, first, last), first, last)


def reconcile_alerts(spark: SparkSession, root: str, open_at: _dt.date = _dt.date(2024, 12, 31),
                     current_at: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Open alerts (violations at ``open_at``) reconciled with violations at ``current_at``."""
    m = Model(spark, root)
    v = _violations(m, open_at, current_at)
    return alerts.reconcile(v.where(F.col("eval_date") == F.lit(str(open_at)).cast("date")),
                            v.where(F.col("eval_date") == F.lit(str(current_at)).cast("date")))


def alert_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline alert figures per rule and overall."""
    d = as_date(as_of)
    return alerts.summary(stream_alert_episodes(spark, root, EVAL_FIRST, d), d)


def alert_timeline(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Zero-filled daily opened and resolved alert counts."""
    d = as_date(as_of)
    return alerts.timeline(stream_alert_episodes(spark, root, EVAL_FIRST, d), d, days)

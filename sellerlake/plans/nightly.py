"""The scheduled chain: ingest, facts and marts, signals, decisions and alerts in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import DEFAULT_AS_OF, as_date
from sellerlake.operators import alerts
from sellerlake.plans.model import Model
from sellerlake.sources.store import publish


def nightly_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Run the whole chain and return one summary row per step (rows produced).

    With ``out`` every mart and decision table is also published as a new
    committed version under ``out/<step>``, partitioned by period where it
    has one.
    """
    m = Model(spark, root, as_of)
    d = as_date(as_of)
    steps = {
        "finance_entries": m.entries,
        "order_lines": m.shipment_lines,
        "return_facts": m.return_facts,
        "ad_facts": m.ad_facts,
        "catalog": m.catalog,
        "price_history": m.price_history,
        "stock_snapshots": m.stock_snapshots,
        "cost_history": m.cost_history,
        "posting_pnl": m.posting_pnl,
        "product_pnl": m.product_pnl,
        "inventory_mart": m.inventory_mart,
        "returns_mart": m.returns_mart,
        "ad_mart": m.ad_mart,
        "pricing_decisions": m.pricing_run,
        "promo_decisions": m.promo_decisions,
        "bid_decisions": m.bid_run,
        "alert_violations": alerts.violations(m.ad_facts, m.entries, m.catalog, d, d),
    }
    if out:
        for name, df in steps.items():
            parts = ["period"] if "period" in df.columns else []
            publish(df, f"{out.rstrip('/')}/{name}", parts)
    summary = None
    for name, df in steps.items():
        s = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("step"), "rows")
        summary = s if summary is None else summary.unionByName(s)
    return summary

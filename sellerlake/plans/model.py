"""The semantic model: every derived table as a lazily built, memoised DataFrame.

``Model(spark, root)`` reads the landings under ``root`` and exposes the
canonical ledger, facts, dimensions and marts as properties.  Each property
is a lazy plan built once per model, so a report that needs the posting mart
and the product mart shares one ledger subtree and Spark can reuse its
exchanges.

The ledger, facts, marts and signals are published: built once for a state of
the landings, written as a committed version, and read back with column and
filter pushdown by every later job and report, in other sessions too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import DEFAULT_AS_OF, as_ts, ts_lit
from sellerlake.operators import (
    ads, bid_history, bidding, catalog, costs, finance, inventory, orders, pnl, policies, pricing, promos, quality, returns,
    signals, views)
from sellerlake.sources.landing import Landing
from sellerlake.sources.store import checkpoint_dir, committed_versions, cut_lineage, publish, read_current


#: Session setting that names a lasting folder for published tables; else they go to the checkpoint folder.
TABLES_FOLDER = "spark.sellerlake.tables"
#: Part of the published tables' path.  Raise it when a formula changes, so that they are built anew.
FORMULAS = 1


class Model:
    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.landing = Landing(spark, root)

    @property
    def as_of_ts(self):
        return ts_lit(self.as_of)

    @property
    def as_of_date(self):
        return F.to_date(ts_lit(self.as_of))

    @cached_property
    def published_at(self) -> str | None:
        """Where this state of the landings has its tables; None if the session names no shared folder."""
        folder = self.spark.conf.get(TABLES_FOLDER, None) or checkpoint_dir(self.spark)
        return folder and f"{folder.rstrip('/')}/published/{self.landing.fingerprint()}-{FORMULAS}"

    def published(self, name: str, build: Callable[[], DataFrame], by: Sequence[str] = (), dated: bool = False) -> DataFrame:
        """The table ``name``, built and committed if that hasn't been done for this state of the landings.

        ``by`` names partition columns; ``dated`` tables depend on the model's ``as_of``.
        """
        if self.published_at is None:
            return build()
        base = f"{self.published_at}/{name}" + (f"-{as_ts(self.as_of):%Y%m%dT%H%M%S}" if dated else "")
        if not committed_versions(self.spark, base):
            publish(build(), base, by)
        return read_current(self.spark, base)

    def raw(self, name: str) -> DataFrame:
        return self.landing.read(name)

    # -- reference data -------------------------------------------------
    @cached_property
    def connections(self) -> DataFrame:
        return self.raw("connections")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.published("catalog", lambda: catalog.current_catalog(self.raw("offers"), self.connections))

    @cached_property
    def price_history(self) -> DataFrame:
        return catalog.price_history(self.raw("offers"))

    @cached_property
    def stock_snapshots(self) -> DataFrame:
        return catalog.stock_snapshots(self.raw("stock_captures"))

    @cached_property
    def current_stock(self) -> DataFrame:
        """The snapshots that count at ``as_of``: the latest of every listing and warehouse."""
        return self.published("current_stock", lambda: catalog.latest_stock(self.stock_snapshots, before=self.as_of_ts), dated=True)

    # -- ledger ---------------------------------------------------------
    @cached_property
    def wb_entries(self) -> tuple[DataFrame, DataFrame]:
        return finance.normalize_wb_finance(self.raw("wb_report_rows"))

    @cached_property
    def ozon_entries(self) -> tuple[DataFrame, DataFrame]:
        return finance.normalize_ozon_finance(self.raw("ozon_operations"))

    def yandex_entries(self, taxonomy: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        return finance.normalize_yandex_finance(self.raw("yandex_finance"), taxonomy)

    @cached_property
    def entries(self) -> DataFrame:
        """The ledger behind the marts: WB and Ozon entries."""
        return self.published("entries", lambda: self.wb_entries[0].unionByName(self.ozon_entries[0]))

    # -- facts ------------------------------------------------------------
    @cached_property
    def shipment_lines(self) -> DataFrame:
        return self.published("shipment_lines", lambda: orders.shipment_lines(self.raw("shipments"))[0])

    @cached_property
    def return_facts(self) -> DataFrame:
        return orders.return_facts(self.raw("return_claims"), self.connections)[0]

    @cached_property
    def ad_facts(self) -> DataFrame:
        return ads.ad_facts(self.raw("ad_stats"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return ads.campaigns(self.raw("ad_stats"))

    # -- costs ------------------------------------------------------------
    @cached_property
    def cost_lines(self) -> DataFrame:
        return costs.import_costs(self.raw("upload_lines"), self.catalog)

    @cached_property
    def cost_history(self) -> DataFrame:
        return self.published("cost_history", lambda: costs.cost_history(self.cost_lines))

    # -- marts ------------------------------------------------------------
    @cached_property
    def posting_pnl(self) -> DataFrame:
        return self.published("posting_pnl", lambda: pnl.posting_pnl(
            self.entries, self.shipment_lines, self.cost_history, self.catalog, self.connections))

    @cached_property
    def product_pnl(self) -> DataFrame:
        return self.published("product_pnl", lambda: pnl.product_pnl(self.posting_pnl, self.entries, self.ad_facts, self.catalog), by=["period"])

    @cached_property
    def inventory_mart(self) -> DataFrame:
        return self.published("inventory_mart", lambda: inventory.inventory_mart(
            self.current_stock, self.shipment_lines, self.catalog, self.cost_history, self.as_of_ts), dated=True)

    @cached_property
    def returns_mart(self) -> DataFrame:
        return self.published("returns_mart", lambda: returns.returns_mart(self.return_facts, self.shipment_lines), by=["period"])

    @cached_property
    def ad_mart(self) -> DataFrame:
        return self.published("ad_mart", lambda: ads.ad_product_mart(self.ad_facts, self.entries, self.catalog), by=["period"])

    # -- decisions inputs --------------------------------------------------
    @cached_property
    def policies(self) -> DataFrame:
        return self.raw("policies")

    def coverage(self, kind: str) -> DataFrame:
        return policies.coverage(self.policies, self.catalog, kind)

    def resolved(self, kind: str) -> DataFrame:
        return policies.resolve(self.policies, self.catalog, kind)

    @cached_property
    def latest_prices(self) -> DataFrame:
        return catalog.latest_price_before(self.price_history, self.as_of_ts)

    @cached_property
    def competitor_observations(self) -> DataFrame:
        return costs.import_competitor_prices(self.raw("upload_lines"), self.catalog)

    @cached_property
    def cost_signals(self) -> DataFrame:
        return signals.cost_signals(self.posting_pnl, self.shipment_lines, self.return_facts, self.ad_facts,
                                    self.catalog, self.as_of_date)

    @cached_property
    def demand(self) -> DataFrame:
        return signals.demand_signals(self.catalog, self.shipment_lines, self.inventory_mart, self.as_of_date)

    @cached_property
    def competitor(self) -> DataFrame:
        return signals.competitor_signals(self.competitor_observations)

    @cached_property
    def promo_status(self) -> DataFrame:
        return signals.promo_status(self.raw("promo_offers"), self.connections, self.as_of_ts)

    @cached_property
    def price_actions(self) -> DataFrame:
        return self.raw("price_actions")

    @cached_property
    def pricing_signals(self) -> DataFrame:
        return self.published("pricing_signals", lambda: signals.pricing_signals(
            self.catalog, self.latest_prices, self.cost_history, self.current_stock, self.cost_signals,
            self.demand, self.competitor, self.promo_status, self.connections, self.price_actions, self.as_of_ts), dated=True)

    @cached_property
    def freshness(self) -> DataFrame:
        return quality.sync_freshness(self.connections, self.as_of_ts)

    @cached_property
    def price_candidates(self) -> DataFrame:
        """Signals of every listing joined to its one effective PRICE policy."""
        pol = self.resolved("PRICE").select("offer_id", "policy_id", "scope", "strategy", "mode", "params")
        return self.pricing_signals.join(pol, "offer_id", "inner")

    @cached_property
    def price_evaluations(self) -> DataFrame:
        """Strategy, constraints and guards for every listing with a PRICE policy (no run filters)."""
        return self.published("price_evaluations", lambda: pricing.decide(self.price_candidates, self.as_of_ts), dated=True)

    @cached_property
    def pricing_run(self) -> DataFrame:
        """Decisions for ACTIVE listings on connections whose finance data is fresh."""
        fresh = self.freshness.where((F.col("domain") == "FINANCE") & (F.col("status") == "FRESH")).select(
            "connection_id")
        return (self.price_evaluations.where(F.col("status") == "ACTIVE")
                .join(F.broadcast(fresh), "connection_id", "left_semi"))

    # -- promotions and bidding ---------------------------------------------
    @cached_property
    def promo_candidates(self) -> DataFrame:
        return promos.candidates(self.promo_status, self.resolved("PROMO"), self.catalog, self.cost_history,
                                 self.posting_pnl, self.shipment_lines,
                                 self.pricing_signals.select("offer_id", "available_stock"), self.as_of_ts)

    @cached_property
    def promo_evaluations(self) -> DataFrame:
        return promos.evaluate(self.promo_candidates)

    @cached_property
    def promo_decisions(self) -> DataFrame:
        return promos.decide(self.promo_evaluations)

    @cached_property
    def bidding_signals(self) -> DataFrame:
        return self.published("bidding_signals", lambda: bidding.bidding_signals(
            self.resolved("BID"), self.catalog, self.raw("ad_stats"), self.ad_mart, self.product_pnl, self.demand, self.as_of_date), dated=True)

    def bid_candidates(self, recorded: DataFrame | None = None) -> DataFrame:
        """Bidding signals with what earlier runs and the last full day's ad spend tell."""
        day = self.ad_facts.where(F.col("ad_date") == F.date_sub(self.as_of_date, 1))
        spent = day.groupBy("connection_id", F.col("nm_id").cast("string").alias("marketplace_sku")).agg(F.sum("spend").cast("decimal(18,2)").alias("day_spend"))
        spent = spent.join(self.catalog.select("offer_id", "connection_id", "marketplace_sku"), ["connection_id", "marketplace_sku"]).select("offer_id", "day_spend")
        history = bid_history.with_history(self.bidding_signals, self.raw("bid_runs"), self.as_of_ts, recorded)
        return history.join(spent, "offer_id", "left")

    @cached_property
    def bid_run(self) -> DataFrame:
        return cut_lineage(bidding.run(self.bid_candidates()))

    # -- operational views -------------------------------------------------
    @cached_property
    def offer_grid(self) -> DataFrame:
        return views.offer_grid(self.catalog, self.pricing_signals, self.resolved("PRICE"), self.pricing_run,
                                self.price_actions, self.connections, self.as_of_ts)

    @cached_property
    def offer_metrics(self) -> DataFrame:
        return views.offer_metrics(self.catalog, self.inventory_mart, self.posting_pnl, self.returns_mart,
                                   self.ad_mart, self.as_of_date)

"""Ingestion jobs: landings → canonical ledger, facts and dimensions.

Each function takes ``(spark, root)`` where ``root`` is the folder holding
the landings, and returns the job's output table.  Writers that upsert or
publish these outputs live in :mod:`sellerlake.sources.store`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.dates import DEFAULT_AS_OF, ts_lit
from sellerlake.operators import attribution, catalog, costs, finance, orders, raw_pages
from sellerlake.plans.model import Model
from sellerlake.sources.schemas import LANDINGS
from sellerlake.sources.store import cut_lineage, publish
from sellerlake.streaming.tables import VersionedTable, run_dir

WB_ENTRY_COLUMNS = finance.ENTRY_COLUMNS
OZON_ENTRY_COLUMNS = [c for c in finance.ENTRY_COLUMNS if c != "seller_sku"]


def upserted(read: tuple[DataFrame, DataFrame], name: str, keys: list[str], work: str | None) -> DataFrame:
    """Merge good rows into the table ``name`` of the ``work`` folder, and report rejected ones in ``<name>_rejected``.

    Returns the table.  Rows that are there already change nothing, so a job can run again on the same
    input.  Without ``work`` the tables go to a new folder in the session's shared one.
    """
    good, rejected = read
    spark = good.sparkSession
    work = work or run_dir(spark, name)
    table = VersionedTable(spark, f"{work}/{name}", keys, good.schema)
    table.merge(good, 0)
    publish(rejected, f"{work}/{name}_rejected")
    return table.current()


def ingest_wb_finance(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """WB realisation report lines → canonical signed finance entries, merged into ``wb_finance``."""
    return upserted(Model(spark, root).wb_entries, "wb_finance", ["connection_id", "entry_key"], work).select(*WB_ENTRY_COLUMNS)


def ingest_ozon_finance(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ozon finance transactions → canonical signed finance entries, merged into ``ozon_finance``."""
    return upserted(Model(spark, root).ozon_entries, "ozon_finance", ["connection_id", "entry_key"], work).select(*OZON_ENTRY_COLUMNS)


def ingest_yandex_finance(spark: SparkSession, root: str, taxonomy: DataFrame | None = None) -> DataFrame:
    """Yandex Market service charges and realisation lines → canonical entries (Yandex connections only).

    Without a ``taxonomy`` of service labels all service charges are other marketplace charges.
    """
    return yandex_entries(Model(spark, root), taxonomy).select(*WB_ENTRY_COLUMNS)


def yandex_entries(m: Model, taxonomy: DataFrame | None = None) -> DataFrame:
    """Entries of the accounts that really are on Yandex Market."""
    yandex = m.connections.where(F.col("platform") == "YANDEX").select("connection_id")
    return m.yandex_entries(taxonomy)[0].join(F.broadcast(yandex), "connection_id", "left_semi")


def attribute_finance_entries(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every finance entry of the three marketplaces with its listing and warehouse.

    Marketplace SKUs without a listing are reported in the table ``unmatched_skus`` of the ``work``
    folder, by default a new one in the session's shared folder.
    """
    m = Model(spark, root)
    wanted = ["connection_id", "entry_key", "marketplace_sku", "seller_sku", "warehouse_ext", "net_payout"]
    wb = finance.normalize_wb_finance(m.raw("wb_report_rows"), ["warehouse_ext"])[0]
    ozon = finance.normalize_ozon_finance(m.raw("ozon_operations"), ["warehouse_ext"])[0]
    yandex = yandex_entries(m).withColumn("warehouse_ext", F.lit(None).cast("string"))
    entries = wb.select(*wanted).unionByName(ozon.select(*wanted)).unionByName(yandex.select(*wanted))
    found = cut_lineage(attribution.attribute(entries, m.catalog, m.connections, catalog.warehouses(m.raw("stock_captures"))))
    publish(attribution.unmatched_skus(found), f"{work or run_dir(spark, 'attribution')}/unmatched_skus")
    return found.select("connection_id", "entry_key", "offer_id", "seller_sku", "matched_by", "warehouse_key", "net_payout")


def load_raw_pages(pages: DataFrame, landing: str, path: str, keys: list[str], work: str | None = None) -> DataFrame:
    """Read landed JSON pages (``keys`` and ``body``) as records of ``landing``; returns the pages with their records.

    The records of good pages go to the table ``records`` of the ``work`` folder, with the page they came
    from; broken pages go to ``broken_pages`` with the reason and their text.
    """
    work = work or run_dir(pages.sparkSession, "pages")
    read = cut_lineage(raw_pages.read_pages(pages, LANDINGS[landing], path, keys))
    records = raw_pages.page_records(read.select(*[F.col(k).alias(f"page_{k}") for k in keys], "status", "records"), [f"page_{k}" for k in keys])
    publish(records, f"{work}/records")
    publish(read.where("status = 'BROKEN'").select(*keys, "reason", "body"), f"{work}/broken_pages")
    return read


def finance_unmapped_labels(spark: SparkSession, root: str) -> DataFrame:
    """Provider finance labels the entry-type taxonomy does not map."""
    m = Model(spark, root)
    return finance.unmapped_labels(m.raw("wb_report_rows"), m.raw("ozon_operations"))


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current product dimension: the latest state of every listing."""
    return Model(spark, root).catalog


def ingest_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated price snapshot history."""
    return Model(spark, root).price_history


def ingest_stock_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated inventory snapshot history."""
    return Model(spark, root).stock_snapshots


def warehouse_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses per connection discovered from stock captures."""
    return catalog.warehouses(Model(spark, root).raw("stock_captures"))


def flatten_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension from listing category paths."""
    return catalog.flatten_categories(Model(spark, root).raw("offers"))


def ingest_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Order-line and sale facts from each posting's latest fetch."""
    return Model(spark, root).shipment_lines


def ingest_returns(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Return facts with a resolved date and a clean reason, merged into ``returns``; claims without a date are rejected."""
    m = Model(spark, root)
    return upserted(orders.return_facts(m.raw("return_claims"), m.connections), "returns", ["return_id"], work)


def ingest_ad_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily advertising facts per campaign and SKU."""
    return Model(spark, root).ad_facts


def expire_campaigns(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Campaigns still marked active that no fetch has seen for 48 hours become ARCHIVED."""
    c = Model(spark, root).campaigns
    cutoff = ts_lit(as_of) - F.expr("INTERVAL 48 HOURS")
    status = F.when((F.upper(F.col("campaign_status")) == "ACTIVE") & (F.col("fetched_at") < cutoff),
                    F.lit("ARCHIVED")).otherwise(F.col("campaign_status"))
    return c.select("advert_id", "connection_id", F.col("campaign_status").alias("last_status"),
                    F.col("fetched_at").alias("last_fetched_at"), status.alias("status"))


def import_costs(spark: SparkSession, root: str) -> DataFrame:
    """Validated cost upload lines with accept/reject status and reason."""
    return Model(spark, root).cost_lines.drop("uploaded_at")


def cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 unit-cost history with half-open validity ranges."""
    return Model(spark, root).cost_history


def adjust_costs(spark: SparkSession, root: str, workspace_id: int = 1, op: str = "RAISE_PCT",
                 value: float = 10, start: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """A bulk cost change applied as new versions at ``start``."""
    m = Model(spark, root)
    return costs.adjust_costs(m.cost_history, m.catalog, workspace_id, op, value, start)


def import_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Competitor price observations per listing from uploads."""
    m = Model(spark, root)
    return costs.import_competitor_prices(m.raw("upload_lines"), m.catalog)

"""Finance entries find their listing by SKU, alias or seller code, and keep their payout."""

from decimal import Decimal

from sellerlake.operators import attribution, catalog
from sellerlake.plans import ingest
from sellerlake.plans.model import Model

ENTRY = "connection_id long, entry_key string, marketplace_sku long, seller_sku string, warehouse_ext string, net_payout decimal(18,2)"


def test_the_first_rule_that_applies_wins(spark):
    listings = spark.createDataFrame([
        (12, 1, 9, "A", "100", None), (11, 1, 9, "B", "100", None),  # one SKU, two listings
        (10, 1, 9, "C", "300", "100, 200 ,,"), (13, 2, 9, "code", "400", None), (14, 3, 8, "code", "100", None),
    ], "offer_id long, connection_id long, workspace_id long, seller_sku string, marketplace_sku string, aliases string")
    connections = spark.createDataFrame([(1, 9), (2, 9), (3, 8)], "connection_id long, workspace_id long")
    warehouses = spark.createDataFrame([(1, "w1")], "connection_id long, warehouse_key string")
    entries = spark.createDataFrame([
        (1, "sku", 100, "code", "w1", Decimal(1)), (1, "alias", 200, None, "w2", Decimal(2)), (1, "code", 999, "code", None, Decimal(3)),
        (1, "case", None, "Code", None, Decimal(4)), (2, "other account", 100, None, "w1", Decimal(5)), (3, "other workspace", None, "code", None, Decimal(6)),
        *[(1, f"bare {i}", None, None, None, Decimal(7)) for i in range(50)],
    ], ENTRY)
    found = attribution.attribute(entries, listings, connections, warehouses)
    rows = {r.entry_key: (r.offer_id, r.seller_sku, r.matched_by, r.warehouse_key) for r in found.collect()}
    assert len(rows) == 56
    assert rows["sku"] == (11, "B", "SKU", "w1") and rows["alias"] == (10, "C", "ALIAS", None)
    assert rows["code"] == (13, "code", "CODE", None) and rows["other workspace"] == (14, "code", "CODE", None)
    assert rows["case"] == rows["other account"] == rows["bare 7"] == (None, None, None, None)
    missing = attribution.unmatched_skus(found).collect()
    assert [(r.connection_id, r.marketplace_sku, r.entries, r.net_payout) for r in missing] == [(2, 100, 1, Decimal("5.00"))]


def test_every_entry_of_the_sample_keeps_its_payout(spark, data_dir, scratch):
    found = ingest.attribute_finance_entries(spark, data_dir, scratch)
    m = Model(spark, data_dir)
    inputs = [m.wb_entries[0], m.ozon_entries[0], ingest.yandex_entries(m)]
    assert found.count() == found.select("connection_id", "entry_key").distinct().count() == sum(e.count() for e in inputs)
    assert found.agg({"net_payout": "sum"}).first()[0] == sum(e.agg({"net_payout": "sum"}).first()[0] for e in inputs)
    assert found.where("matched_by = 'SKU'").count() > 0 and spark.read.parquet(f"{scratch}/unmatched_skus").columns[:2] == ["connection_id", "marketplace_sku"]
    known = catalog.warehouses(m.raw("stock_captures"))
    assert found.where("warehouse_key is not null").join(known, ["connection_id", "warehouse_key"], "left_anti").isEmpty()

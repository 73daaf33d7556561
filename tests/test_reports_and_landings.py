"""Keys of monthly summaries, missing landings, Yandex finance, exports and mismatch alerts.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellerlake.operators import finance, quality, returns
from sellerlake.sources.landing import Landing
from sellerlake.sources.schemas import PROMO_ACTIONS, PROMO_OFFERS, YANDEX_FINANCE
from sellerlake.sources.store import export_csv, upsert_changed


def rows(spark, schema, *records):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)


def test_returns_summary_keeps_its_keys_and_skips_missing_months(spark):
    connections = spark.createDataFrame([(1, 7)], "connection_id long, workspace_id long")
    months = [(1, 202401, 1, 1, Decimal(5), 10, "size"), (1, 202402, 2, 3, Decimal(5), 10, "size"), (1, 202404, 1, 1, Decimal(5), 10, "size")]
    mart = spark.createDataFrame(months, "connection_id long, period int, return_count long, returned_units long, return_amount decimal(18,2), sold_units long, top_reason string")
    found = {r.period: r for r in returns.returns_summary(mart, connections).collect()}
    assert {r.workspace_id for r in found.values()} == {7} and len(found) == 3
    assert found[202402].rate_change_pts == 20 and found[202404].rate_change_pts is None


def test_missing_landing_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Landing(spark, scratch).read("offers").count()


def test_yandex_lines_follow_the_callers_taxonomy(spark):
    taxonomy = spark.createDataFrame([("Shelf rent", "STORAGE", "storage_cost_amount")], "label string, entry_type string, measure string")
    lines = rows(spark, YANDEX_FINANCE,
                 {"line_id": 1, "connection_id": 1, "report": "SERVICES", "service_name": "SHELF rent ", "total_amount": Decimal(9), "service_time": "2024-03-02"},
                 {"line_id": 2, "connection_id": 1, "report": "SERVICES", "service_name": None, "total_amount": Decimal(4), "act_date": "2024-03-05"},
                 {"line_id": 3, "connection_id": 1, "report": "REALISATION", "order_id": 8, "unit_price": Decimal(10), "delivered_count": 3, "delivery_date": "2024-03-07"},
                 {"line_id": 4, "connection_id": 1, "report": "REALISATION", "unit_price": Decimal(10), "delivered_count": 3, "delivery_date": "soon"})
    entries, undated = finance.normalize_yandex_finance(lines.union(lines), taxonomy)
    found = {r.entry_key: r for r in entries.collect()}
    assert found["1"].storage_cost_amount == -9 and found["1"].entry_type == "STORAGE"
    assert found["2"].other_marketplace_charges_amount == -4 and found["2"].finance_date == dt.date(2024, 3, 5)
    assert found["3"].revenue_amount == 30 and found["3"].order_id == "8"
    assert [r.line_id for r in undated.collect()] == [4]


def test_export_keeps_edge_blanks(spark, scratch):
    export_csv(spark.createDataFrame([(" two ",)], "name string"), scratch + "/x", ["name"])
    assert spark.read.option("header", True).csv(scratch + "/x", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).first().name == " two "


def test_upsert_leaves_rows_alone_whose_compared_columns_are_equal(spark):
    old = spark.createDataFrame([(1, 5, "old")], "id int, price int, note string")
    merged, changes = upsert_changed(old, spark.createDataFrame([(1, 5, "new")], old.schema), ["id"], ["price"])
    assert merged.first().note == "old" and changes.isEmpty()


def test_upsert_takes_the_newest_version_of_a_batch(spark):
    old = spark.createDataFrame([(1, 5)], "id int, price int")
    batch = spark.createDataFrame([(1, 9, 1), (1, 7, 3), (1, 8, 2), (2, 1, 1)], "id int, price int, version int")
    merged, changes = upsert_changed(old, batch, ["id"], newest=["version"])
    assert sorted(map(tuple, merged.collect())) == [(1, 7), (2, 1)] and changes.count() == 2


def test_stock_compares_each_warehouse_with_itself(spark):
    catalog = spark.createDataFrame([(1, 1, "ACTIVE")], "offer_id long, connection_id long, status string")
    stock = [(1, "a", 1, 100), (1, "b", 2, 50), (1, "a", 3, 100), (1, "b", 4, 50)]
    snapshots = spark.createDataFrame(stock, "offer_id long, warehouse_key string, captured_at int, available int")
    snapshots = snapshots.withColumn("captured_at", F.timestamp_seconds("captured_at"))
    assert quality.stock_mismatches(catalog, snapshots).isEmpty()


def test_promo_mismatch_needs_a_successful_action(spark):
    at = dt.datetime(2024, 5, 1)
    products = rows(spark, PROMO_OFFERS, *({"campaign_id": c, "connection_id": 1, "marketplace_sku": "s", "participation": "ELIGIBLE", "synced_at": at} for c in (1, 2)))
    actions = rows(spark, PROMO_ACTIONS, *({"action_id": c, "campaign_id": c, "connection_id": 1, "marketplace_sku": "s", "decision": "PARTICIPATE", "status": s, "updated_at": at}
                                           for c, s in ((1, "SUCCEEDED"), (2, "FAILED"))))
    assert [r.campaign_id for r in quality.promo_mismatches(actions, products).collect()] == [1]

"""Keyed maintenance and posting P&L properties on small built rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from sellerlake.operators import pnl
from sellerlake.sources.store import latest_by, publish, read_current, upsert_changed


def test_latest_by_and_replay(spark, scratch):
    t = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, None)], "k long, v long, s string")
    latest = {r.k: r for r in latest_by(t, ["k"], ["v"]).collect()}
    assert latest[1].s == "b" and latest[2].s is None
    cur = latest_by(t, ["k"], ["v"])
    merged, changes = upsert_changed(cur, cur, ["k"])
    assert changes.count() == 0 and merged.count() == 2
    batch = spark.createDataFrame([(2, 1, None), (3, 1, "c"), (1, 2, "z")], "k long, v long, s string")
    merged, changes = upsert_changed(cur, batch, ["k"])
    assert sorted((r.k, r._change) for r in changes.collect()) == [(1, "UPDATE"), (3, "INSERT")]
    publish(merged, f"{scratch}/t", version="000000000001")
    assert read_current(spark, f"{scratch}/t").count() == 3


ENTRY = ("connection_id long, entry_key string, posting_id string, order_id string, marketplace_sku long, "
         "seller_sku string, finance_date date, entry_type string, attribution_level string, "
         + ", ".join(f"{m} decimal(18,2)" for m in pnl.MEASURES) + ", net_payout decimal(18,2)")


def _entry(key, posting, order, revenue=0, acquiring=0, payout=0, refund=0, date="2024-05-01"):
    vals = {m: D(0) for m in pnl.MEASURES}
    vals["revenue_amount"], vals["acquiring_commission_amount"], vals["refund_amount"] = D(revenue), D(acquiring), D(refund)
    import datetime
    return (1, key, posting, order, 7, "SKU", datetime.date.fromisoformat(date), "SALE_ACCRUAL",
            "POSTING" if posting or order else "ACCOUNT", *[vals[m] for m in pnl.MEASURES], D(payout))


def test_order_fee_allocation_conserves(spark):
    rows = [_entry("1", "o1-1", "o1", revenue=100, payout=100), _entry("2", "o1-2", "o1", revenue=200, payout=200),
            _entry("3", None, "o1", acquiring=-30, payout=-30),
            _entry("4", "o2-1", "o2", revenue=0), _entry("5", None, "o2", acquiring=-9, payout=-9)]
    entries = spark.createDataFrame(rows, ENTRY)
    post = pnl.allocate_order_fees(pnl.posting_totals(entries), entries)
    got = {r.posting_id: r for r in post.collect()}
    assert got["o1-1"].acquiring_commission_amount == D("-10.00")
    assert got["o1-2"].acquiring_commission_amount == D("-20.00")
    assert got["o1-1"].net_payout == D("90.00") and got["o1-2"].net_payout == D("180.00")
    assert got["o2-1"].acquiring_commission_amount == D("0.00")


def test_posting_status_and_cogs(spark):
    import datetime
    entries = spark.createDataFrame([_entry("1", "p1", None, revenue=1000, refund=-30, payout=970),
                                     _entry("2", "p2", None, revenue=500, payout=500)], ENTRY)
    lines = spark.createDataFrame([(1, "p1", 2, True)], "connection_id long, posting_number string, quantity int, is_sale boolean")
    history = spark.createDataFrame([(1, "SKU", datetime.date(2024, 1, 1), None, D("100.00"), "RUB")],
                                    "workspace_id long, sku_code string, valid_from date, valid_to date, cost_price decimal(18,2), currency string")
    catalog = spark.createDataFrame([], "offer_id long, connection_id long, seller_sku string, marketplace_sku string")
    conns = spark.createDataFrame([(1, 1)], "connection_id long, workspace_id long")
    got = {r.posting_id: r for r in pnl.posting_pnl(entries, lines, history, catalog, conns).collect()}
    assert got["p1"].status == "OK" and got["p1"].gross_cogs == D("200.00")
    assert got["p1"].refund_ratio == D("0.0300") and got["p1"].net_cogs == D("194.00")
    assert got["p2"].status == "NO_SALES" and got["p2"].quantity is None
    assert got["p1"].residual == D("0.00")

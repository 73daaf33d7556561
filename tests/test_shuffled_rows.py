"""Large tables are shuffled once, and no wider than the result needs."""

import datetime as dt
import re

from sellerlake.operators import catalog, finance, pnl
from sellerlake.sources.schemas import STOCK_CAPTURES, WB_REPORT_ROWS
from sellerlake.sources.store import latest_by


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_latest_by_shuffles_each_value_once(spark, capsys):
    df = spark.createDataFrame([(1, 1, "a", ["x"]), (1, 2, "b", ["y"]), (2, 1, "c", None), (1, 2, "a", ["z"])],
                               "id int, version int, payload string, tags array<string>").repartition(2)
    latest = latest_by(df, ["id"], ["version"])
    assert sorted(map(tuple, latest.collect())) == [(1, 2, "b", ["y"]), (2, 1, "c", None)]
    partial = re.search(r"functions=\[(partial_.*)\]", plan(latest, capsys)).group(1)
    assert len(re.findall(r"payload#\d+", partial)) == 1


def test_latest_by_keeps_maps(spark):
    df = spark.sql("select * from values (1, 1, map('a', 1)), (1, 2, map('b', 2)) as t(id, version, props)")
    assert latest_by(df, ["id"], ["version"]).collect()[0].props == {"b": 2}


def test_stock_is_shuffled_once(spark, capsys):
    captures = spark.createDataFrame([], STOCK_CAPTURES).union(spark.createDataFrame(
        [(1, 1, "w", None, "fbo", 3, 0, dt.datetime(2024, 1, d)) for d in (1, 2, 2)], STOCK_CAPTURES))
    stock = catalog.latest_stock(catalog.stock_snapshots(captures))
    assert [(r.captured_at.day, r.available) for r in stock.collect()] == [(2, 3)]
    assert plan(stock, capsys).split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_finance_rows_are_sorted_only_after_the_shuffle(spark, capsys):
    entries = plan(finance.normalize_wb_finance(spark.createDataFrame([], WB_REPORT_ROWS).repartition(2))[0], capsys)
    below = entries[entries.index("Exchange hashpartitioning"):]
    assert "Aggregate" not in below


def test_postings_are_summed_once(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        wb = spark.createDataFrame([], WB_REPORT_ROWS).repartition(2)
        entries = finance.normalize_wb_finance(wb)[0]
        shared = plan(pnl.allocate_order_fees(pnl.posting_totals(entries), entries), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning\(connection_id#\d+L?, posting_id#\d+", shared)) == 1


def test_order_fees_are_shared_by_revenue(spark):
    postings = spark.sql("select * from values (1L, 'p1', 'o', 30bd, 0bd, 0bd), (1L, 'p2', 'o', 10bd, 0bd, 0bd), (1L, 'p3', null, 5bd, 0bd, 0bd), "
                         "(1L, 'p4', null, 5bd, 0bd, 0bd), (2L, 'p1', 'o', 7bd, 0bd, 0bd) as t(connection_id, posting_id, order_id, "
                         "revenue_amount, acquiring_commission_amount, net_payout)")
    fees = spark.sql("select 1L, cast(null as string), 'o', 0.00bd, -4.00bd, -4.00bd").toDF(*postings.columns)
    got = {(r.connection_id, r.posting_id): float(r.net_payout) for r in pnl.allocate_order_fees(postings, fees).collect()}
    assert got == {(1, "p1"): -3, (1, "p2"): -1, (1, "p3"): 0, (1, "p4"): 0, (2, "p1"): 0}

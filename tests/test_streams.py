"""Streams that stop before any of their writes end like an uninterrupted run once they are started again."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sellerlake.operators import catalog, finance
from sellerlake.plans.model import Model
from sellerlake.sources.release import Release
from sellerlake.streaming.finance import entry_schema, stream_finance
from sellerlake.streaming.marts import posting_mart_schema, stream_marts
from sellerlake.streaming.snapshots import snapshot_schema, stream_snapshots


def landed(table, folder, when, parts):
    """The table's rows in ``parts`` files, with the first file's rows sent again in the last one."""
    slices = [table.where(F.pmod(F.hash(when), F.lit(parts)) == i) for i in range(parts)]
    for i, rows in enumerate([*slices, slices[0]]):
        rows.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture()
def stops(monkeypatch):
    """Makes the next writes fail: each named table's staging once, and each ``commit`` once."""
    left = []

    def failing(method, name_of):
        def call(self, *args, **kwargs):
            if name_of(args) in left:
                left.remove(name_of(args))
                raise RuntimeError("stopped before a write")
            return method(self, *args, **kwargs)
        return call

    monkeypatch.setattr(Release, "stage", failing(Release.stage, lambda args: args[0]))
    monkeypatch.setattr(Release, "commit", failing(Release.commit, lambda args: "commit"))
    return left


def restarted(run, stops):
    """Run a stream again and again until none of the planned stops is left."""
    while True:
        planned = len(stops)
        try:
            return run()
        except StreamingQueryException:
            assert len(stops) == planned - 1


def same(a, b):
    """Equal as sets, and no row twice on either side."""
    return a.count() == b.count() == a.distinct().count() and a.subtract(b).isEmpty() and b.subtract(a).isEmpty()


def test_finance(spark, data_dir, scratch, stops):
    wb = spark.read.parquet(os.path.join(data_dir, "wb_report_rows.parquet"))
    landings = {"WB": landed(wb, f"{scratch}/in", "rrd_id", 2)}
    stops += ["finance", "commit", "commit"]
    found = restarted(lambda: stream_finance(spark, landings, f"{scratch}/work", max_files_per_trigger=1), stops).table("finance", entry_schema(spark))
    assert same(found.drop("source_platform"), finance.normalize_wb_finance(wb)[0])


def test_snapshots(spark, data_dir, scratch, stops):
    stock = spark.read.parquet(os.path.join(data_dir, "stock_captures.parquet"))
    landing = landed(stock, f"{scratch}/in", "stock_type", 2)
    stops += ["captures", "snapshots", "commit"]
    found = restarted(lambda: stream_snapshots(spark, landing, f"{scratch}/work", max_files_per_trigger=1), stops).table("snapshots", snapshot_schema(spark))
    assert same(found, catalog.stock_snapshots(stock))


def test_untouched_months_keep_their_files(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "month int, value string")
    release = Release(spark, scratch)
    release.stage("t", rows, F.col("month"))
    release.commit()
    before = Release(spark, scratch).folders["t"]
    release.stage("t", rows.where("month = 2").withColumn("value", F.lit("c")), F.col("month"))
    assert Release(spark, scratch).folders["t"] == before  # not visible until committed
    release.commit()
    after = Release(spark, scratch)
    assert after.folders["t"]["_part=1"] == before["_part=1"] and after.folders["t"]["_part=2"] != before["_part=2"]
    assert sorted(map(tuple, after.table("t", rows.schema).collect())) == [(1, "a"), (2, "c")]
    assert [tuple(r) for r in after.table("t", rows.schema, ["2", "9"]).collect()] == [(2, "c")]


def test_marts(spark, data_dir, scratch, stops):
    m = Model(spark, data_dir)
    landings = {"WB": os.path.join(data_dir, "{wb_report_rows.parquet}"), "OZON": os.path.join(data_dir, "{ozon_operations.parquet}")}
    stops += ["posting_pnl", "ad_mart", "commit"]
    release = restarted(lambda: stream_marts(spark, data_dir, landings, f"{scratch}/work"), stops)
    assert same(release.table("posting_pnl", posting_mart_schema(m)), m.posting_pnl)
    assert same(release.table("product_pnl", m.product_pnl.schema), m.product_pnl)
    assert same(release.table("ad_mart", m.ad_mart.schema), m.ad_mart)

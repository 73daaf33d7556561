"""Properties on the sample landings: incremental equals full, streams equal batch."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sellerlake.plans import ingest, profit, streams
from sellerlake.streaming.finance import entry_schema, stream_finance
from sellerlake.streaming.snapshots import stream_snapshots


def _same(a, b):
    """Equal as multisets: same row count, same distinct rows, and no duplicates on either side."""
    return (a.count() == b.count() == a.distinct().count() == b.distinct().count()
            and a.subtract(b).count() == 0 and b.subtract(a).count() == 0)


def test_refresh_equals_full_build(spark, data_dir):
    full = profit.build_posting_pnl(spark, data_dir).select(*streams.REFRESH_COLUMNS)
    assert _same(streams.refresh_posting_pnl(spark, data_dir), full)


def _split(src: str, dest: str, parts: int, order: str) -> None:
    """Copy one landing into ``parts`` files in ``order`` (descending, so late rows arrive first)."""
    t = pq.read_table(src).sort_by([(order, "descending")])
    os.makedirs(dest, exist_ok=True)
    n = t.num_rows
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{dest}/part-{i:03d}.parquet")


def test_stream_finance_equals_batch_with_restart(spark, data_dir, scratch):
    for name in ("wb_report_rows", "ozon_operations"):
        _split(f"{data_dir}/{name}.parquet", f"{scratch}/in/{name}", 3, "loaded_at")
    landings = {"WB": f"{scratch}/in/wb_report_rows", "OZON": f"{scratch}/in/ozon_operations"}
    work = f"{scratch}/work"
    stream_finance(spark, landings, work, max_files_per_trigger=1)
    # a replayed file and a restart from saved progress change nothing
    import shutil
    shutil.copy(glob.glob(f"{scratch}/in/wb_report_rows/part-000.parquet")[0], f"{scratch}/in/wb_report_rows/part-999.parquet")
    t = stream_finance(spark, landings, work, max_files_per_trigger=1)
    got = t.table("finance", entry_schema(spark)).drop("source_platform")
    batch = ingest.ingest_wb_finance(spark, data_dir).unionByName(
        ingest.ingest_ozon_finance(spark, data_dir).withColumn("seller_sku", F.lit(None).cast("string")))
    assert _same(got.select(*batch.columns), batch)


def test_stream_snapshots_equal_batch(spark, data_dir, scratch):
    _split(f"{data_dir}/stock_captures.parquet", f"{scratch}/in/stock", 4, "captured_at")
    t = stream_snapshots(spark, f"{scratch}/in/stock", f"{scratch}/work", max_files_per_trigger=1)
    batch = ingest.ingest_stock_snapshots(spark, data_dir)
    assert _same(t.table("snapshots", batch.schema), batch)

"""Ingest jobs merge into their tables and report what they reject; a second run changes nothing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sellerlake.plans import ingest
from sellerlake.sources.schemas import WB_REPORT_ROWS
from sellerlake.sources.store import committed_versions, read_current


@pytest.mark.parametrize("job, name", [(ingest.ingest_wb_finance, "wb_finance"), (ingest.ingest_ozon_finance, "ozon_finance"), (ingest.ingest_returns, "returns")])
def test_second_run_changes_nothing(spark, data_dir, scratch, job, name):
    first = job(spark, data_dir, scratch)
    rows = first.count()
    assert rows > 0 and job(spark, data_dir, scratch).count() == rows
    assert len(committed_versions(spark, f"{scratch}/{name}")) == 1


def test_lines_without_a_report_date_are_reported(spark, data_dir, scratch):
    landings = shutil.copytree(data_dir, f"{scratch}/landings", ignore=shutil.ignore_patterns("wb_report_rows*"))
    os.chmod(landings, 0o755)  # the copy of a read-only folder is read-only too
    rows = spark.read.schema(WB_REPORT_ROWS).parquet(f"{data_dir}/wb_report_rows.parquet").limit(5).withColumn("rr_dt", F.lit("soon"))
    rows.write.parquet(f"{landings}/wb_report_rows.parquet")
    assert ingest.ingest_wb_finance(spark, landings, scratch).isEmpty()
    assert {r.reason for r in read_current(spark, f"{scratch}/wb_finance_rejected").collect()} == {"bad_report_date"}

"""Published tables: built once for a state of the landings, and read with filters pushed down."""

import os
import shutil

from sellerlake.plans import profit
from sellerlake.plans.model import TABLES_FOLDER, Model
from sellerlake.sources.store import committed_versions


def test_tables_are_built_once_per_state_of_the_landings(spark, data_dir, scratch):
    landings = shutil.copytree(data_dir, f"{scratch}/landings")
    spark.conf.set(TABLES_FOLDER, f"{scratch}/tables")
    try:
        first = Model(spark, landings)
        rows = first.product_pnl.collect()
        again = Model(spark, landings)
        assert again.product_pnl.collect() == rows and again.product_pnl.columns == first.product_pnl.columns
        assert all(len(committed_versions(spark, f"{first.published_at}/{t}")) == 1 for t in os.listdir(first.published_at))
        plan = again.product_pnl.where("period = 202406")._jdf.queryExecution().toString()
        assert "PartitionFilters: [isnotnull(period" in plan

        details = profit.posting_details(spark, landings)._jdf.queryExecution().toString()
        assert details.count("EqualTo(connection_id,1)") >= 2  # for the mart and for the ledger

        os.utime(f"{landings}/offers.parquet", (1, 1))
        assert Model(spark, landings).published_at != first.published_at
    finally:
        spark.conf.unset(TABLES_FOLDER)

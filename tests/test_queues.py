"""Work queues follow the rules stored with them."""

from datetime import datetime

from sellerlake.operators import queues
from sellerlake.sources.schemas import QUEUES

NOW = datetime(2025, 1, 1)


def test_refresh_adds_and_closes(spark):
    listings = spark.createDataFrame([(i, 1, "ACTIVE" if i % 2 else "ARCHIVED", str(i)) for i in range(1, 11)] + [(50, 2, "ACTIVE", "1"), (51, 1, "ACTIVE", None)],
                                     "offer_id long, workspace_id long, status string, price string")
    cheap = [("price", "lt", ["9"]), ("status", "in", ["ACTIVE", "NEW"])]
    table = spark.createDataFrame([
        (1, 1, "cheap", True, cheap, [(1, 1, "IN_PROGRESS", NOW), (2, 2, "PENDING", NOW), (3, 4, "IN_PROGRESS", NOW), (4, 3, "DONE", NOW)]),
        (2, 1, "off", False, cheap, [(5, 2, "PENDING", NOW)]), (3, 1, "by hand", True, None, [(6, 2, "PENDING", NOW)]),
        (4, 1, "odd rule", True, [("no such field", "eq", ["x"])], []), (5, 1, "not", True, [("status", "neq", ["ACTIVE"]), ("price", "gte", ["10"])], []),
    ], QUEUES)
    found = sorted((r.queue_id, r.offer_id, r.item_id, r.action, r.matching) for r in queues.refresh(listings, table, most=4).collect())
    assert found == [(1, 2, 2, "CLOSE", 4), (1, 3, None, "ADD", 4), (1, 5, None, "ADD", 4), (5, 10, None, "ADD", 1)]

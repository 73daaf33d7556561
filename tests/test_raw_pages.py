"""Landed JSON pages: a broken page is reported and doesn't affect the others.  The page texts are made up for the test."""

from decimal import Decimal

from sellerlake.plans import ingest
from sellerlake.sources.store import read_current

GOOD = '[{"operation_id": 1, "amount": 1.25, "services": [{"name": "s", "price": 2}]}, {"operation_id": 2, "amount": null}]'


def test_pages_are_read_one_by_one(spark, scratch):
    texts = {"bare": GOOD, "held": '{"result": {"operations": ' + GOOD + "}}", "cut": GOOD[:60], "cut late": GOOD[:-1], "elsewhere": '{"result": []}', "none": None, "empty": "[]"}
    pages = spark.createDataFrame([*texts.items()], "page string, body string")
    read = {r.page: r for r in ingest.load_raw_pages(pages, "ozon_operations", "result.operations", ["page"], scratch).collect()}
    assert {p: r.status for p, r in read.items()} == {p: "OK" if p in ("bare", "held", "empty") else "BROKEN" for p in texts}
    assert read["bare"].records == read["held"].records and read["bare"].records[0].amount == Decimal("1.25") and read["cut late"].records is None

    records = read_current(spark, f"{scratch}/records").collect()
    assert sorted((r.page_page, r.record_no, r.operation_id) for r in records) == [("bare", 0, 1), ("bare", 1, 2), ("held", 0, 1), ("held", 1, 2)]
    broken = {r.page: (r.reason, r.body) for r in read_current(spark, f"{scratch}/broken_pages").collect()}
    assert broken["cut"] == ("not valid JSON", GOOD[:60]) and broken["none"][0] == "no text" and broken["elsewhere"][0].startswith("no array")

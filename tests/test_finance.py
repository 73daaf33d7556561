"""Finance normalisers on inline records (made-up ids and amounts)."""

from decimal import Decimal as D

from sellerlake.operators import finance
from sellerlake.sources.schemas import OZON_OPERATIONS, WB_REPORT_ROWS


def _ozon(spark, rows):
    return spark.createDataFrame(rows, OZON_OPERATIONS)


def test_ozon_sale_return_and_other(spark):
    svc = [("SvcLastMile", D("-80")), ("SvcPaymentAcquiring", D("-20"))]
    rows = [
        (1, 10, "DeliveredToBuyer", "2024-03-01 12:00:00", D("1000"), D("-150"), D("750"), "orders",
         (None, None, "87621408-0010-1", None), svc, [("x", 555)], None),
        (2, 10, "BuyerReturnAccepted", "2024-03-02 01:00:00", D("-500"), None, D("-500"), "returns",
         (None, None, "87621408-0011", None), None, [("x", 555)], None),
        (3, 10, "StorageCharge", "2024-03-03 02:00:00", None, None, D("-200"), "services", None, None, None, None),
        (4, 10, "MysteryFee", "2024-03-03 02:00:00", None, None, D("-7"), "other", None, None, None, None),
        (4, 10, "MysteryFee", "2024-03-03 02:00:00", None, None, D("-7"), "other", None, None, None, None),
        (5, 10, "StorageCharge", "not a date", None, None, D("-1"), "services", None, None, None, None),
    ]
    entries, quarantine = finance.normalize_ozon_finance(_ozon(spark, rows))
    e = {r.entry_key: r for r in entries.collect()}
    assert len(e) == 4 and quarantine.count() == 1
    s = e["1"]
    assert (s.revenue_amount, s.marketplace_commission_amount, s.logistics_cost_amount,
            s.acquiring_commission_amount) == (D("1000.00"), D("-150.00"), D("-80.00"), D("-20.00"))
    assert s.posting_id == "87621408-0010-1" and s.order_id == "87621408-0010" and s.attribution_level == "POSTING"
    assert str(s.finance_date) == "2024-03-01"
    assert e["2"].refund_amount == D("-500.00") and e["2"].posting_id is None and e["2"].order_id == "87621408-0011"
    assert e["3"].storage_cost_amount == D("-200.00") and e["3"].entry_type == "STORAGE"
    assert e["3"].attribution_level == "ACCOUNT"
    assert e["4"].entry_type == "OTHER" and e["4"].other_marketplace_charges_amount == D("-7.00")


def test_moscow_time_crosses_midnight(spark):
    rows = [(1, 10, "StorageCharge", "2024-03-01 01:30:00", None, None, D("-1"), "services", None, None, None, None)]
    e = finance.normalize_ozon_finance(_ozon(spark, rows))[0].collect()[0]
    assert str(e.finance_date) == "2024-02-29"


def _wb_row(rrd_id, doc, label, sale_dt, rr_dt="2024-05-06", srid="", nm=123, **money):
    base = {c: None for c in finance_money_cols()}
    base.update(money)
    return (rrd_id, 1, 9, rr_dt, sale_dt, srid, None, nm, "SKU-1", doc, label, 1,
            *[base[c] for c in finance_money_cols()], None, "RUB", None)


def finance_money_cols():
    from sellerlake.sources.schemas import WB_MONEY
    return WB_MONEY


def test_wb_lines(spark):
    rows = [
        _wb_row(1, "Sale", " Sale ", "2024-05-01T23:30:00+03:00", srid="s1", retail_price_withdisc_rub=D("100"),
                ppvz_sales_commission=D("10"), cashback_commission_change=D("1"), acquiring_fee=D("2"),
                ppvz_for_pay=D("89")),
        _wb_row(2, " Return", "Return", "2024-05-02", srid="s1", retail_price_withdisc_rub=D("100"),
                ppvz_for_pay=D("-100")),
        _wb_row(3, "", "Storage", None, nm=0, storage_fee=D("5"), ppvz_for_pay=D("-5")),
        _wb_row(4, "", "Odd label", None, rr_dt="bad", nm=0, ppvz_for_pay=D("0")),
    ]
    entries, quarantine = finance.normalize_wb_finance(spark.createDataFrame(rows, WB_REPORT_ROWS))
    e = {r.entry_key: r for r in entries.collect()}
    assert set(e) == {"1", "2", "3"} and quarantine.count() == 1
    assert e["1"].entry_type == "SALE_ACCRUAL" and e["1"].marketplace_commission_amount == D("-9.00")
    assert str(e["1"].finance_date) == "2024-05-01"
    assert e["2"].revenue_amount == D("0.00") and e["2"].refund_amount == D("-100.00")
    assert e["3"].attribution_level == "ACCOUNT" and e["3"].marketplace_sku is None
    assert e["3"].storage_cost_amount == D("-5.00") and str(e["3"].finance_date) == "2024-05-06"

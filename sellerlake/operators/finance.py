"""Raw finance landings → canonical signed ledger entries.

Every entry carries eleven signed measures (credits positive, debits
negative) plus the provider's payout, so marketplace P&L is the plain sum of
the eleven.  Each entry is attributed to a POSTING (shipment or order), a
PRODUCT (marketplace SKU only) or the ACCOUNT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import iso_date, moscow_to_utc, strict_date
from sellerlake.functions.money import MONEY, money, nz

MEASURES = [
    "revenue_amount",
    "marketplace_commission_amount",
    "acquiring_commission_amount",
    "logistics_cost_amount",
    "storage_cost_amount",
    "penalties_amount",
    "marketing_cost_amount",
    "acceptance_cost_amount",
    "other_marketplace_charges_amount",
    "compensation_amount",
    "refund_amount",
]

# The eight marketplace costs: every measure but revenue, compensation and refund.
COSTS = [m for m in MEASURES if m not in ("revenue_amount", "compensation_amount", "refund_amount")]

# Short names of the eight costs, in ledger order.
COST_KINDS = {
    "marketplace_commission_amount": "commission",
    "acquiring_commission_amount": "acquiring",
    "logistics_cost_amount": "logistics",
    "storage_cost_amount": "storage",
    "penalties_amount": "penalties",
    "marketing_cost_amount": "marketing",
    "acceptance_cost_amount": "acceptance",
    "other_marketplace_charges_amount": "other",
}

ENTRY_COLUMNS = [
    "connection_id", "entry_key", "posting_id", "order_id", "marketplace_sku", "seller_sku",
    "finance_date", "entry_type", "attribution_level", *MEASURES, "net_payout",
]

# WB operation labels (trimmed, case-sensitive) and their canonical entry types.
WB_ENTRY_TYPES = {
    "Sale": "SALE_ACCRUAL",
    "Return": "RETURN_REVERSAL",
    "Delivery": "DELIVERY",
    "Storage": "STORAGE",
    "Penalty": "PENALTY",
    "Deduction": "DEDUCTION",
    "Surcharge": "COMPENSATION",
    "Paid acceptance": "ACCEPTANCE",
    "Logistics correction": "LOGISTICS_CORRECTION",
    "Promo write-off": "MARKETING",
}

# Ozon operation types: sales and returns carry accruals, commission and services.
OZON_SALE_TYPES = ["DeliveredToBuyer"]
OZON_RETURN_TYPES = ["BuyerReturnAccepted", "SaleReversal"]

# Ozon stand-alone operation types: (entry type, measure receiving the whole amount).
OZON_OTHER_TYPES = {
    "StorageCharge": ("STORAGE", "storage_cost_amount"),
    "AcquiringOrderFee": ("ACQUIRING", "acquiring_commission_amount"),
    "CompensationPayment": ("COMPENSATION", "compensation_amount"),
    "PenaltyCharge": ("PENALTY", "penalties_amount"),
    "MarketingServices": ("MARKETING", "marketing_cost_amount"),
}

# Ozon service names on sales and returns and the measure each one feeds;
# any other name goes to other charges.
OZON_SERVICE_MEASURES = {
    "SvcLastMile": "logistics_cost_amount",
    "SvcDirectFlow": "logistics_cost_amount",
    "SvcReturnFlow": "logistics_cost_amount",
    "SvcPickupPoint": "logistics_cost_amount",
    "SvcDropoff": "logistics_cost_amount",
    "SvcPaymentAcquiring": "acquiring_commission_amount",
}


def _blank_to_null(col: Column) -> Column:
    return F.when(F.trim(col) != "", col)


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def attribution(posting_id: Column, order_id: Column, marketplace_sku: Column) -> Column:
    """POSTING with a posting or order id, else PRODUCT with a SKU, else ACCOUNT."""
    return (F.when(posting_id.isNotNull() | order_id.isNotNull(), "POSTING")
            .when(marketplace_sku.isNotNull() & (marketplace_sku != 0), "PRODUCT")
            .otherwise("ACCOUNT"))


def _finish(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *extra,
        *[F.col(c) for c in ENTRY_COLUMNS[:9]],
        *[money(F.col(m)).alias(m) for m in MEASURES],
        money(F.col("net_payout")).alias("net_payout"),
    )


def _one_per_key(entries: DataFrame, extra: Sequence[str]) -> DataFrame:
    """The dated entries, one per entry key.

    Finished entries are narrower than the provider's rows, so these are shuffled, and only once they
    lie together are they sorted: copies are too rare for a sort before the shuffle to pay.
    """
    rows = _finish(entries, ["_dated", *extra]).repartition("entry_key").dropDuplicates(["entry_key"])
    return rows.where("_dated").drop("_dated")


def wb_dates(rows: DataFrame) -> DataFrame:
    """Adds ``report_date`` (strict rr_dt) and ``finance_date`` (sale date, else report date)."""
    report_date = strict_date(F.col("rr_dt"))
    return (rows.withColumn("report_date", report_date)
            .withColumn("finance_date", F.coalesce(iso_date(F.col("sale_dt")), F.col("report_date"))))


def normalize_wb_finance(rows: DataFrame, extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """WB realisation report lines → (entries, quarantine).

    ``extra`` may name ``warehouse_ext``, the provider's warehouse id, as a further column.

    One entry per distinct ``rrd_id``; replayed copies collapse.  Lines whose
    report date is not a date are quarantined with a reason.
    """
    quarantine = wb_dates(rows.dropDuplicates(["rrd_id"])).where(F.col("report_date").isNull()).select(
        "connection_id", "rrd_id", "rr_dt", F.lit("bad_report_date").alias("reason"))

    def m(c: str) -> Column:
        return nz(F.col(c))

    is_return = F.trim(F.col("doc_type_name")) == "Return"
    label = F.trim(F.col("supplier_oper_name"))
    sku = F.when(F.col("nm_id") != 0, F.col("nm_id"))
    posting = _blank_to_null(F.col("srid"))
    order = _blank_to_null(F.col("order_uid"))
    entries = wb_dates(rows).select(
        F.col("report_date").isNotNull().alias("_dated"),
        F.col("ppvz_office_id").cast("string").alias("warehouse_ext"),
        "connection_id",
        F.col("rrd_id").cast("string").alias("entry_key"),
        posting.alias("posting_id"),
        order.alias("order_id"),
        sku.alias("marketplace_sku"),
        _blank_to_null(F.col("sa_name")).alias("seller_sku"),
        "finance_date",
        F.coalesce(_map_lookup(WB_ENTRY_TYPES, label), F.lit("OTHER")).alias("entry_type"),
        attribution(posting, order, sku).alias("attribution_level"),
        F.when(is_return, F.lit(0)).otherwise(m("retail_price_withdisc_rub")).alias("revenue_amount"),
        (m("cashback_commission_change") - m("ppvz_sales_commission")).alias("marketplace_commission_amount"),
        (-m("acquiring_fee")).alias("acquiring_commission_amount"),
        (-(m("delivery_rub") + m("rebill_logistic_cost"))).alias("logistics_cost_amount"),
        (-m("storage_fee")).alias("storage_cost_amount"),
        (-m("penalty")).alias("penalties_amount"),
        (-m("seller_promo_discount")).alias("marketing_cost_amount"),
        (-m("acceptance")).alias("acceptance_cost_amount"),
        (-(m("deduction") + m("cashback_amount") + m("cashback_discount") + m("loyalty_discount")
           + m("installment_cofinancing_amount"))).alias("other_marketplace_charges_amount"),
        m("additional_payment").alias("compensation_amount"),
        F.when(is_return, -m("retail_price_withdisc_rub")).otherwise(F.lit(0)).alias("refund_amount"),
        m("ppvz_for_pay").alias("net_payout"),
    )
    return _one_per_key(entries, extra), quarantine


def ozon_posting_ids(number: Column) -> tuple[Column, Column]:
    """(posting_id, order_id) of an Ozon posting number.

    ``a-b-c`` (digits) is a shipment of order ``a-b``; ``a-b`` is an order
    only; anything else is neither.
    """
    posting = F.when(number.rlike(r"^\d+-\d+-\d+$"), number)
    order = (F.when(number.rlike(r"^\d+-\d+-\d+$"), F.regexp_extract(number, r"^(\d+-\d+)-\d+$", 1))
             .when(number.rlike(r"^\d+-\d+$"), number))
    return posting, order


def normalize_ozon_finance(ops: DataFrame, extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Ozon finance transactions → (entries, quarantine); signs are kept, ``extra`` is as for WB."""
    finance_date = F.to_date(moscow_to_utc(F.col("operation_date")))
    quarantine = ops.dropDuplicates(["operation_id"]).where(finance_date.isNull()).select(
        "connection_id", "operation_id", "operation_date", F.lit("bad_operation_date").alias("reason"))

    op = F.col("operation_type")
    is_sale = op.isin(OZON_SALE_TYPES)
    is_return = op.isin(OZON_RETURN_TYPES)
    routed = is_sale | is_return
    services = F.coalesce(F.col("services"), F.array())
    zero = F.lit(0).cast("decimal(38,2)")

    def service_sum(pred) -> Column:
        return F.aggregate(F.filter(services, pred), zero,
                           lambda acc, s: (acc + nz(s["price"])).cast("decimal(38,2)"))

    logistics_names = [k for k, v in OZON_SERVICE_MEASURES.items() if v == "logistics_cost_amount"]
    acquiring_names = [k for k, v in OZON_SERVICE_MEASURES.items() if v == "acquiring_commission_amount"]
    svc_logistics = service_sum(lambda s: s["name"].isin(logistics_names))
    svc_acquiring = service_sum(lambda s: s["name"].isin(acquiring_names))
    svc_other = service_sum(lambda s: ~s["name"].isin(list(OZON_SERVICE_MEASURES)) | s["name"].isNull())

    amount = nz(F.col("amount"))

    def whole(measure: str) -> Column:
        types = [t for t, (_, mm) in OZON_OTHER_TYPES.items() if mm == measure]
        return F.when(~routed & op.isin(types), amount).otherwise(F.lit(0))

    unknown_other = ~routed & ~op.isin(list(OZON_OTHER_TYPES))
    entry_type = F.when(is_sale, "SALE_ACCRUAL").when(is_return, "RETURN_REVERSAL")
    for t, (et, _) in OZON_OTHER_TYPES.items():
        entry_type = entry_type.when(op == t, et)
    entry_type = entry_type.otherwise("OTHER")

    posting, order = ozon_posting_ids(F.col("posting.posting_number"))
    sku = F.try_element_at(F.col("items"), F.lit(1))["sku"]
    sku = F.when(sku != 0, sku)
    accruals = nz(F.col("accruals_for_sale"))
    entries = ops.withColumn("finance_date", finance_date).select(
        F.col("finance_date").isNotNull().alias("_dated"),
        F.col("posting.warehouse_id").cast("string").alias("warehouse_ext"),
        "connection_id",
        F.col("operation_id").cast("string").alias("entry_key"),
        posting.alias("posting_id"),
        order.alias("order_id"),
        sku.alias("marketplace_sku"),
        F.lit(None).cast("string").alias("seller_sku"),
        "finance_date",
        entry_type.alias("entry_type"),
        attribution(posting, order, sku).alias("attribution_level"),
        F.when(is_sale, accruals).otherwise(F.lit(0)).alias("revenue_amount"),
        F.when(routed, nz(F.col("sale_commission"))).otherwise(F.lit(0)).alias("marketplace_commission_amount"),
        (F.when(routed, svc_acquiring).otherwise(F.lit(0)) + whole("acquiring_commission_amount")).alias(
            "acquiring_commission_amount"),
        F.when(routed, svc_logistics).otherwise(F.lit(0)).alias("logistics_cost_amount"),
        whole("storage_cost_amount").alias("storage_cost_amount"),
        whole("penalties_amount").alias("penalties_amount"),
        whole("marketing_cost_amount").alias("marketing_cost_amount"),
        F.lit(0).alias("acceptance_cost_amount"),
        (F.when(routed, svc_other).otherwise(F.lit(0))
         + F.when(unknown_other, amount).otherwise(F.lit(0))).alias("other_marketplace_charges_amount"),
        whole("compensation_amount").alias("compensation_amount"),
        F.when(is_return, accruals).otherwise(F.lit(0)).alias("refund_amount"),
        amount.alias("net_payout"),
    )
    return _one_per_key(entries, extra), quarantine


def normalize_yandex_finance(lines: DataFrame, taxonomy: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Yandex service charges and realisation lines → ``(entries, undated lines)``.

    A service charge is negated and dated by service, else order, else act
    date.  ``taxonomy`` maps its ``label`` (compared trimmed and in lower case)
    to an ``entry_type`` and the ``measure`` it counts under; labels that it
    lacks are other marketplace charges.  Realisation revenue is unit price ×
    units handed to delivery, dated by delivery, else order.  Yandex sends
    order ids only, so the order id doubles as the posting id.
    """
    rows = lines.dropDuplicates(["line_id"])
    rows = rows.withColumn("_label", F.lower(F.trim("service_name")))
    if taxonomy is None:
        rows = rows.withColumns({"_type": F.lit(None).cast("string"), "_measure": F.lit(None).cast("string")})
    else:
        known = taxonomy.groupBy(F.lower(F.trim("label")).alias("_label")).agg(
            F.min(F.struct("entry_type", "measure")).alias("_to"))
        rows = rows.join(known, "_label", "left").withColumns({"_type": F.col("_to.entry_type"), "_measure": F.col("_to.measure")})
    service = F.col("report") == "SERVICES"
    amount = F.when(service, -nz(F.col("total_amount"))).otherwise(nz(F.col("unit_price")) * nz(F.col("delivered_count")))
    measure = F.when(service, F.coalesce("_measure", F.lit("other_marketplace_charges_amount"))).otherwise("revenue_amount")
    order, sku = F.col("order_id").cast("string"), F.lit(None).cast("long")
    date = F.when(service, F.coalesce(iso_date(F.col("service_time")), iso_date(F.col("order_created")), iso_date(F.col("act_date")))
                  ).otherwise(F.coalesce(iso_date(F.col("delivery_date")), iso_date(F.col("order_created"))))
    rows = rows.withColumn("_date", date)
    entries = rows.where(F.col("_date").isNotNull()).select(
        "connection_id", F.col("line_id").cast("string").alias("entry_key"),
        order.alias("posting_id"), order.alias("order_id"), sku.alias("marketplace_sku"),
        _blank_to_null(F.trim("shop_sku")).alias("seller_sku"), F.col("_date").alias("finance_date"),
        F.when(service, F.coalesce("_type", F.lit("OTHER"))).otherwise("SALE_ACCRUAL").alias("entry_type"),
        attribution(order, order, sku).alias("attribution_level"),
        *[F.when(measure == m, amount).otherwise(F.lit(0)).alias(m) for m in MEASURES],
        amount.alias("net_payout"),
    )
    return _finish(entries), rows.where(F.col("_date").isNull()).select(*lines.columns)


def unmapped_labels(wb_rows: DataFrame, ozon_ops: DataFrame) -> DataFrame:
    """Provider finance labels the entry-type taxonomy does not map, with counts and date span."""
    wb = wb_dates(wb_rows.dropDuplicates(["rrd_id"]))
    wb_label = F.trim(F.col("supplier_oper_name"))
    wb_out = (wb.where(wb_label.isNull() | ~wb_label.isin(list(WB_ENTRY_TYPES)))
              .groupBy(wb_label.alias("label"))
              .agg(F.count_distinct("rrd_id").alias("line_count"), F.min("finance_date").alias("first_seen"),
                   F.max("finance_date").alias("last_seen"))
              .select(F.lit("WB").alias("platform"), F.lit("operation").alias("label_kind"), "label",
                      "line_count", "first_seen", "last_seen"))
    oz = ozon_ops.dropDuplicates(["operation_id"]).withColumn(
        "finance_date", F.to_date(moscow_to_utc(F.col("operation_date"))))
    known_ops = OZON_SALE_TYPES + OZON_RETURN_TYPES + list(OZON_OTHER_TYPES)
    op = F.col("operation_type")
    oz_ops = (oz.where(op.isNull() | ~op.isin(known_ops))
              .groupBy(op.alias("label"))
              .agg(F.count_distinct("operation_id").alias("line_count"), F.min("finance_date").alias("first_seen"),
                   F.max("finance_date").alias("last_seen"))
              .select(F.lit("OZON").alias("platform"), F.lit("operation").alias("label_kind"), "label",
                      "line_count", "first_seen", "last_seen"))
    svc = oz.select("operation_id", "finance_date", F.explode("services").alias("s")).select(
        "operation_id", "finance_date", F.col("s.name").alias("label"))
    oz_svc = (svc.where(F.col("label").isNull() | ~F.col("label").isin(list(OZON_SERVICE_MEASURES)))
              .groupBy("label")
              .agg(F.count_distinct("operation_id").alias("line_count"), F.min("finance_date").alias("first_seen"),
                   F.max("finance_date").alias("last_seen"))
              .select(F.lit("OZON").alias("platform"), F.lit("service").alias("label_kind"), "label",
                      "line_count", "first_seen", "last_seen"))
    return wb_out.unionByName(oz_ops).unionByName(oz_svc)

"""Explicit schemas of the raw landings.

Landings are always read with these schemas, never inferred, so that a
provider adding a field cannot change a job's plan, and a missing field
reads as null instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

M = DecimalType(18, 2)
S = StringType()
L = LongType()
INT = IntegerType()
T = TimestampType()
B = BooleanType()


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CONNECTIONS = _s(
    ("connection_id", L), ("workspace_id", L), ("platform", S), ("name", S), ("status", S),
    ("created_at", T),
    ("sync", ArrayType(_s(("domain", S), ("last_success_at", T)))),
)

OFFERS = _s(
    ("offer_id", L), ("connection_id", L), ("seller_sku", S), ("marketplace_sku", S), ("aliases", S),
    ("name", S), ("brand", S),
    ("category_path", ArrayType(_s(("category_id", L), ("name", S)))),
    ("barcodes", ArrayType(S)),
    ("archived", B), ("visible", B), ("has_card", B),
    ("price", M), ("discount_price", M), ("min_price", M), ("currency", S), ("captured_at", T),
)

WB_MONEY = [
    "retail_price_withdisc_rub", "ppvz_for_pay", "ppvz_sales_commission", "acquiring_fee", "delivery_rub",
    "rebill_logistic_cost", "storage_fee", "penalty", "acceptance", "deduction", "additional_payment",
    "seller_promo_discount", "cashback_amount", "cashback_discount", "cashback_commission_change",
    "loyalty_discount", "installment_cofinancing_amount",
]

WB_REPORT_ROWS = _s(
    ("rrd_id", L), ("connection_id", L), ("realizationreport_id", L), ("rr_dt", S), ("sale_dt", S),
    ("srid", S), ("order_uid", S), ("nm_id", L), ("sa_name", S), ("doc_type_name", S),
    ("supplier_oper_name", S), ("quantity", INT),
    *[(c, M) for c in WB_MONEY],
    ("ppvz_office_id", L), ("currency_name", S), ("loaded_at", T),
)

OZON_OPERATIONS = _s(
    ("operation_id", L), ("connection_id", L), ("operation_type", S), ("operation_date", S),
    ("accruals_for_sale", M), ("sale_commission", M), ("amount", M), ("type", S),
    ("posting", _s(("delivery_schema", S), ("order_date", S), ("posting_number", S), ("warehouse_id", L))),
    ("services", ArrayType(_s(("name", S), ("price", M)))),
    ("items", ArrayType(_s(("name", S), ("sku", L)))),
    ("loaded_at", T),
)

SHIPMENTS = _s(
    ("posting_number", S), ("connection_id", L), ("order_number", S), ("status", S), ("delivery_schema", S),
    ("created_at", T), ("in_process_at", T), ("region", S),
    ("products", ArrayType(_s(("sku", L), ("offer_code", S), ("name", S), ("price", S), ("quantity", INT)))),
    ("fetched_at", T),
)

RETURN_DATE_FIELDS = [
    "returned_at", "accepted_at", "claim_created_at", "logistic_return_at", "final_moment_at",
    "waiting_for_seller_at", "cancelled_at",
]

RETURN_CLAIMS = _s(
    ("return_id", L), ("connection_id", L), ("posting_number", S), ("marketplace_sku", S), ("quantity", INT),
    ("amount", M), ("reason", S), ("status", S),
    *[(c, S) for c in RETURN_DATE_FIELDS],
    ("fetched_at", T),
)

STOCK_CAPTURES = _s(
    ("offer_id", L), ("connection_id", L), ("warehouse_ext", S), ("warehouse_name", S), ("stock_type", S),
    ("available", INT), ("reserved", INT), ("captured_at", T),
)

AD_NMS = _s(
    ("nm_id", L), ("views", L), ("clicks", L), ("sum", M), ("orders", L), ("shks", L), ("sum_price", M),
    ("canceled", L),
)

AD_STATS = _s(
    ("advert_id", L), ("connection_id", L), ("campaign_name", S), ("campaign_status", S), ("bid", L),
    ("days", ArrayType(_s(("date", S), ("apps", ArrayType(_s(("app_type", INT), ("nms", ArrayType(AD_NMS)))))))),
    ("fetched_at", T),
)

UPLOAD_LINES = _s(
    ("upload_id", L), ("workspace_id", L), ("kind", S), ("line_no", INT), ("line", S), ("uploaded_at", T),
)

POLICIES = _s(
    ("policy_id", L), ("workspace_id", L), ("kind", S), ("name", S), ("strategy", S), ("params", S),
    ("mode", S), ("priority", INT), ("status", S), ("version", INT),
    ("assignments", ArrayType(_s(("connection_id", L), ("scope", S), ("category_id", L), ("offer_id", L)))),
    ("updated_at", T),
)

PRICE_ACTIONS = _s(
    ("action_id", L), ("offer_id", L), ("connection_id", L), ("decision_id", L), ("execution_mode", S),
    ("status", S), ("target_price", M), ("created_at", T), ("updated_at", T),
    ("attempts", ArrayType(_s(("attempt_number", INT), ("actual_price", M), ("checked_at", T)))),
)

PROMO_OFFERS = _s(
    ("campaign_id", L), ("connection_id", L), ("campaign_name", S), ("date_from", T), ("date_to", T),
    ("freeze_at", T), ("provider_status", S), ("offer_id", L), ("marketplace_sku", S), ("participation", S),
    ("required_price", M), ("current_price", M), ("synced_at", T),
)

# Yandex Market finance: service charges and realisation report lines in one landing, told apart by ``report``.
YANDEX_FINANCE = _s(
    ("line_id", L), ("connection_id", L), ("report", S), ("order_id", L), ("shop_sku", S), ("order_created", S),
    ("loaded_at", T), ("service_name", S), ("total_amount", M), ("service_time", S), ("act_date", S),
    ("unit_price", M), ("delivered_count", INT), ("delivery_date", S),
)

PROMO_ACTIONS = _s(
    ("action_id", L), ("campaign_id", L), ("marketplace_sku", S), ("connection_id", L), ("decision", S), ("status", S),
    ("created_at", T), ("updated_at", T),
)

BID_RUNS = _s(
    ("run_id", L), ("policy_id", L), ("workspace_id", L), ("status", S), ("started_at", T), ("completed_at", T),
    ("decisions", ArrayType(_s(("decision_id", L), ("offer_id", L), ("connection_id", L), ("decision", S), ("current_bid", L), ("target_bid", L),
                               ("pause_reason", S), ("drr_pct", M), ("at_max_bid", BooleanType()), ("created_at", T)))),
    ("locks", ArrayType(_s(("lock_id", L), ("offer_id", L), ("connection_id", L), ("locked_bid", L), ("reason", S), ("created_at", T), ("expires_at", T)))),
    ("quotes", ArrayType(_s(("offer_id", L), ("connection_id", L), ("competitive_bid", L), ("read_at", T)))),
)

QUEUES = _s(
    ("queue_id", L), ("workspace_id", L), ("name", S), ("enabled", BooleanType()),
    ("rules", ArrayType(_s(("field", S), ("op", S), ("values", ArrayType(S))))),
    ("items", ArrayType(_s(("item_id", L), ("offer_id", L), ("status", S), ("created_at", T)))),
)

LANDINGS = {
    "connections": CONNECTIONS,
    "offers": OFFERS,
    "wb_report_rows": WB_REPORT_ROWS,
    "ozon_operations": OZON_OPERATIONS,
    "shipments": SHIPMENTS,
    "return_claims": RETURN_CLAIMS,
    "stock_captures": STOCK_CAPTURES,
    "ad_stats": AD_STATS,
    "upload_lines": UPLOAD_LINES,
    "policies": POLICIES,
    "price_actions": PRICE_ACTIONS,
    "promo_offers": PROMO_OFFERS,
    "promo_actions": PROMO_ACTIONS,
    "yandex_finance": YANDEX_FINANCE,
    "bid_runs": BID_RUNS,
    "queues": QUEUES,
}

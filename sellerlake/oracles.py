"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is an independent statement of a job's result over the landing
tables registered as views under their own names; tests compare the Spark
job with it.
"""

# WB realisation report lines as canonical signed finance entries.
WB_FINANCE_ENTRIES_SQL = """
WITH d AS (
  SELECT * FROM wb_report_rows
  QUALIFY row_number() OVER (PARTITION BY rrd_id ORDER BY loaded_at) = 1
), x AS (
  SELECT *,
    CASE WHEN regexp_full_match(rr_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rr_dt, '%Y-%m-%d')::DATE END
      AS report_date,
    (try_cast(sale_dt AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS sale_date,
    trim(doc_type_name) = 'Return' AS is_return,
    NULLIF(trim(srid), '') IS NOT NULL AS has_posting,
    NULLIF(trim(coalesce(order_uid, '')), '') IS NOT NULL AS has_order
  FROM d
)
SELECT
  connection_id,
  CAST(rrd_id AS VARCHAR) AS entry_key,
  CASE WHEN has_posting THEN srid END AS posting_id,
  CASE WHEN has_order THEN order_uid END AS order_id,
  CASE WHEN nm_id <> 0 THEN nm_id END AS marketplace_sku,
  CASE WHEN trim(sa_name) <> '' THEN sa_name END AS seller_sku,
  coalesce(sale_date, report_date) AS finance_date,
  CASE trim(supplier_oper_name)
    WHEN 'Sale' THEN 'SALE_ACCRUAL' WHEN 'Return' THEN 'RETURN_REVERSAL' WHEN 'Delivery' THEN 'DELIVERY'
    WHEN 'Storage' THEN 'STORAGE' WHEN 'Penalty' THEN 'PENALTY' WHEN 'Deduction' THEN 'DEDUCTION'
    WHEN 'Surcharge' THEN 'COMPENSATION' WHEN 'Paid acceptance' THEN 'ACCEPTANCE'
    WHEN 'Logistics correction' THEN 'LOGISTICS_CORRECTION' WHEN 'Promo write-off' THEN 'MARKETING'
    ELSE 'OTHER' END AS entry_type,
  CASE WHEN has_posting OR has_order THEN 'POSTING' WHEN nm_id <> 0 THEN 'PRODUCT' ELSE 'ACCOUNT' END
    AS attribution_level,
  CAST(CASE WHEN is_return THEN 0 ELSE coalesce(retail_price_withdisc_rub, 0) END AS DECIMAL(18,2)) AS revenue_amount,
  CAST(coalesce(cashback_commission_change, 0) - coalesce(ppvz_sales_commission, 0) AS DECIMAL(18,2))
    AS marketplace_commission_amount,
  CAST(-coalesce(acquiring_fee, 0) AS DECIMAL(18,2)) AS acquiring_commission_amount,
  CAST(-(coalesce(delivery_rub, 0) + coalesce(rebill_logistic_cost, 0)) AS DECIMAL(18,2)) AS logistics_cost_amount,
  CAST(-coalesce(storage_fee, 0) AS DECIMAL(18,2)) AS storage_cost_amount,
  CAST(-coalesce(penalty, 0) AS DECIMAL(18,2)) AS penalties_amount,
  CAST(-coalesce(seller_promo_discount, 0) AS DECIMAL(18,2)) AS marketing_cost_amount,
  CAST(-coalesce(acceptance, 0) AS DECIMAL(18,2)) AS acceptance_cost_amount,
  CAST(-(coalesce(deduction, 0) + coalesce(cashback_amount, 0) + coalesce(cashback_discount, 0)
         + coalesce(loyalty_discount, 0) + coalesce(installment_cofinancing_amount, 0)) AS DECIMAL(18,2))
    AS other_marketplace_charges_amount,
  CAST(coalesce(additional_payment, 0) AS DECIMAL(18,2)) AS compensation_amount,
  CAST(CASE WHEN is_return THEN -coalesce(retail_price_withdisc_rub, 0) ELSE 0 END AS DECIMAL(18,2)) AS refund_amount,
  CAST(ppvz_for_pay AS DECIMAL(18,2)) AS net_payout
FROM x
WHERE report_date IS NOT NULL
"""

# Each promotion product's latest sync with its campaign's normalised status.
PROMO_STATUS_SQL = """
SELECT p.*, CASE
    WHEN c.platform = 'YANDEX' THEN CASE provider_status WHEN 'ACTIVE' THEN 'ACTIVE' WHEN 'PLANNED' THEN 'UPCOMING' ELSE 'ENDED' END
    WHEN date_to <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'ENDED'
    WHEN date_from > TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'UPCOMING' ELSE 'ACTIVE' END AS campaign_status
FROM (SELECT * FROM promo_offers
      QUALIFY row_number() OVER (PARTITION BY campaign_id, marketplace_sku ORDER BY synced_at DESC, offer_id DESC NULLS LAST) = 1) p
LEFT JOIN connections c USING (connection_id)
WHERE NOT coalesce(c.platform = 'OZON' AND offer_id IS NULL, false)
"""

# Promotions ended for want of a sync, with the number of their actions that can't be sent any more.
EXPIRED_PROMOS_SQL = f"""
WITH product AS ({PROMO_STATUS_SQL}), campaign AS (
  SELECT campaign_id, CASE WHEN bool_or(campaign_status = 'ACTIVE') THEN 'ACTIVE' WHEN bool_or(campaign_status = 'UPCOMING') THEN 'UPCOMING'
         ELSE 'ENDED' END AS last_status
  FROM product GROUP BY ALL
), dated AS (
  SELECT *, last_status <> 'ENDED' AND last_synced_at < TIMESTAMPTZ '2024-12-30 00:00:00+00' AS stale
  FROM campaign JOIN (SELECT campaign_id, max(synced_at) AS last_synced_at FROM promo_offers GROUP BY ALL) USING (campaign_id)
)
SELECT campaign_id, last_status, last_synced_at, CASE WHEN stale THEN 'ENDED' ELSE last_status END AS status,
  (SELECT count(*) FROM promo_actions a WHERE a.campaign_id = dated.campaign_id AND a.status IN ('PENDING_APPROVAL', 'APPROVED')
     AND (stale OR EXISTS (SELECT 1 FROM product p WHERE p.campaign_id = a.campaign_id AND p.marketplace_sku = a.marketplace_sku
                           AND p.freeze_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'))) AS expired_actions
FROM dated
"""

# The first ten listings, policies and queues of each workspace that contain each text.
ENTITY_SEARCH_SQL = """
WITH entity AS (
  SELECT workspace_id, 'OFFER' AS kind, offer_id AS entity_id, name, list_concat([marketplace_sku, seller_sku, name], barcodes) AS codes
  FROM (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY captured_at DESC) = 1)
  JOIN (SELECT connection_id, workspace_id FROM connections) USING (connection_id)
  UNION ALL SELECT workspace_id, 'POLICY', policy_id, name, [name] FROM policies
  UNION ALL SELECT workspace_id, 'QUEUE', queue_id, name, [name] FROM queues
)
SELECT workspace_id, text, kind, row_number() OVER (PARTITION BY workspace_id, text, kind ORDER BY name, entity_id) AS rank, entity_id, name
FROM entity, (SELECT unnest(['low', 'price', 'ламп']) AS text)
WHERE len(list_filter(codes, lambda c : contains(lower(c), text))) > 0
QUALIFY rank <= 10
"""

ORACLES: dict[str, str] = {
    "ingest_wb_finance": WB_FINANCE_ENTRIES_SQL,
}

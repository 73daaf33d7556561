"""Profit and loss: posting mart, monthly product mart and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import period, period_start, prev_period, week_start_sunday
from sellerlake.functions.joins import SPREAD, left_lookup
from sellerlake.functions.money import MONEY, money, nz, ratio, rnd
from sellerlake.operators.costs import cost_as_of
from sellerlake.operators.finance import COST_KINDS, COSTS, MEASURES

SUMS = [*MEASURES, "net_payout"]


def _sum_all(cols=SUMS):
    return [money(F.sum(c)).alias(c) for c in cols]


def marketplace_pnl() -> F.Column:
    return sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))


def signed_costs() -> F.Column:
    return sum((F.col(m) for m in COSTS[1:]), F.col(COSTS[0]))


def sku_by_marketplace_sku(catalog: DataFrame) -> DataFrame:
    """(connection_id, marketplace_sku) → seller SKU of the lowest offer id with that marketplace SKU."""
    return (catalog.where(F.col("marketplace_sku").isNotNull())
            .groupBy("connection_id", "marketplace_sku")
            .agg(F.min_by("seller_sku", "offer_id").alias("mapped_sku"), F.min("offer_id").alias("mapped_offer")))


def resolve_seller_sku(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-entry seller SKU: its own when present, else mapped from its marketplace SKU."""
    lookup = sku_by_marketplace_sku(catalog).select(
        "connection_id", F.col("marketplace_sku").alias("_msku"), "mapped_sku")
    e = entries.withColumn("_msku", F.col("marketplace_sku").cast("string"))
    return (e.join(lookup, ["connection_id", "_msku"], "left")
            .withColumn("seller_sku", F.coalesce("seller_sku", "mapped_sku")).drop("_msku", "mapped_sku"))


def posting_totals(entries: DataFrame) -> DataFrame:
    """Sums of the eleven measures and payout of POSTING entries per (connection, posting).

    The posting date is the earliest sale accrual date, else the earliest date.
    """
    p = entries.where((F.col("attribution_level") == "POSTING") & F.col("posting_id").isNotNull())
    # A posting has few entries, and these are narrower than partial sums: shuffle them as they are.
    return p.repartition("connection_id", "posting_id").groupBy("connection_id", "posting_id").agg(
        *_sum_all(),
        F.coalesce(F.min(F.when(F.col("entry_type") == "SALE_ACCRUAL", F.col("finance_date"))),
                   F.min("finance_date")).alias("posting_date"),
        F.min("seller_sku").alias("entry_sku"),
        F.min(F.when(F.col("marketplace_sku") != 0, F.col("marketplace_sku"))).alias("entry_msku"),
        F.min("order_id").alias("order_id"),
    )


def allocate_order_fees(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Shares order-level acquiring and payout among the order's postings by revenue.

    Entries with an order id but no posting id are summed per order; each
    posting gets ``round(fee × posting revenue / order revenue, 2)``.  Zero
    order revenue allocates nothing.
    """
    fees = (entries.where(F.col("posting_id").isNull() & F.col("order_id").isNotNull())
            .groupBy("connection_id", "order_id")
            .agg(F.sum("acquiring_commission_amount").alias("_fee_acq"), F.sum("net_payout").alias("_fee_pay"),
                 F.lit(True).alias("_has_fees")))
    # The window groups as the join does, so postings are computed and shuffled once for both.
    keys = ["connection_id", "order_id"]
    p = left_lookup(postings, fees, keys, F.col("posting_id"), keep_spread=True)
    p = p.withColumn("_order_rev", F.sum("revenue_amount").over(Window.partitionBy(*keys, SPREAD))).drop(SPREAD)
    share = F.try_divide(F.col("revenue_amount").cast("decimal(20,4)"), F.col("_order_rev").cast("decimal(20,4)"))
    can = F.col("_has_fees") & (F.col("_order_rev") != 0)

    def add(col: str, fee: str) -> F.Column:
        return money(F.col(col) + F.when(can, rnd(F.col(fee) * share, 2)).otherwise(F.lit(0)))

    return (p.withColumn("acquiring_commission_amount", add("acquiring_commission_amount", "_fee_acq"))
            .withColumn("net_payout", add("net_payout", "_fee_pay"))
            .drop("_fee_acq", "_fee_pay", "_has_fees", "_order_rev"))


def sale_quantity(lines: DataFrame) -> DataFrame:
    """Summed sale-line quantity per (connection_id, posting)."""
    return (lines.where(F.col("is_sale")).groupBy("connection_id", F.col("posting_number").alias("posting_id"))
            .agg(F.sum("quantity").cast("long").alias("quantity")))


def posting_pnl(entries: DataFrame, lines: DataFrame, history: DataFrame, catalog: DataFrame,
                connections: DataFrame) -> DataFrame:
    """The per-posting P&L mart (all eleven measures carried).

    Quantity comes from sale lines; the seller SKU from the entries, else from
    the listing of the smallest marketplace SKU; unit cost is the cost version
    holding the posting date.  COGS is netted by the refund ratio and the
    residual is payout minus marketplace P&L.
    """
    totals = posting_totals(entries).join(sale_quantity(lines), ["connection_id", "posting_id"], "left")
    totals = allocate_order_fees(totals, entries)
    lookup = sku_by_marketplace_sku(catalog).select(
        "connection_id", F.col("marketplace_sku").alias("_msku"), "mapped_sku")
    p = (totals.withColumn("_msku", F.col("entry_msku").cast("string"))
         .join(lookup, ["connection_id", "_msku"], "left")
         .withColumn("seller_sku", F.coalesce("entry_sku", "mapped_sku"))
         .drop("_msku", "mapped_sku", "entry_sku", "entry_msku"))
    p = p.join(F.broadcast(connections.select("connection_id", "workspace_id")), "connection_id", "left")
    p = cost_as_of(p, history, F.col("posting_date"))
    gross = money(F.col("quantity") * F.col("unit_cost"))
    refund_ratio = ratio(F.abs(F.col("refund_amount")), F.col("revenue_amount"), 4)
    p = p.withColumn("gross_cogs", gross).withColumn("refund_ratio", refund_ratio)
    net = rnd(F.col("gross_cogs") * F.greatest(F.lit(0), F.lit(1) - nz(F.col("refund_ratio"))), 2)
    status = (F.when(F.col("quantity").isNull(), "NO_SALES").when(F.col("unit_cost").isNull(), "NO_COST_PROFILE")
              .otherwise("OK"))
    p = p.withColumn("net_cogs", net).withColumn("status", status).withColumn(
        "marketplace_pnl", money(marketplace_pnl()))
    return p.select(
        "connection_id", "workspace_id", "posting_id", "order_id", "posting_date", "seller_sku", "quantity",
        *MEASURES, "net_payout", "marketplace_pnl", "unit_cost", "gross_cogs", "refund_ratio", "net_cogs", "status",
        money(F.col("net_payout") - F.col("marketplace_pnl")).alias("residual"),
    )


POSTING_PNL_COLUMNS = [
    "connection_id", "posting_id", "posting_date", "seller_sku", "quantity", "revenue_amount", "refund_amount",
    "acquiring_commission_amount", "net_payout", "marketplace_pnl", "unit_cost", "gross_cogs", "refund_ratio",
    "net_cogs", "status", "residual",
]


def product_pnl(postings: DataFrame, entries: DataFrame, ad_facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly product P&L per (connection, seller SKU, period, level), with account rows.

    PRODUCT rows union postings (by posting date) and PRODUCT entries (by
    finance date); ACCOUNT entries form one row per connection and month.
    Gross COGS sums OK postings and is re-netted with the month's refund
    ratio; advertising joins by connection, SKU and month.
    """
    post = postings.select(
        "connection_id", "seller_sku", period(F.col("posting_date")).alias("period"),
        F.lit("PRODUCT").alias("attribution_level"), *SUMS,
        F.when(F.col("status") == "OK", F.col("gross_cogs")).alias("_ok_cogs"),
        (F.col("status") == "OK").alias("_ok"), (F.col("status") == "NO_COST_PROFILE").alias("_nocost"))
    ent = resolve_seller_sku(entries.where(F.col("attribution_level").isin("PRODUCT", "ACCOUNT")), catalog)
    ent = ent.select(
        "connection_id",
        F.when(F.col("attribution_level") == "PRODUCT", F.col("seller_sku")).alias("seller_sku"),
        period(F.col("finance_date")).alias("period"), "attribution_level", *SUMS,
        F.lit(None).cast(MONEY).alias("_ok_cogs"), F.lit(False).alias("_ok"), F.lit(False).alias("_nocost"))
    rows = post.unionByName(ent)
    g = rows.groupBy("connection_id", "seller_sku", "period", "attribution_level").agg(
        *_sum_all(),
        money(F.sum("_ok_cogs")).alias("gross_cogs"),
        F.max(F.col("_ok").cast("int")).alias("_any_ok"),
        F.max(F.col("_nocost").cast("int")).alias("_any_nocost"))
    ads = ad_spend_by_sku(ad_facts, catalog)
    g = g.join(ads, ["connection_id", "seller_sku", "period"], "left")
    is_product = F.col("attribution_level") == "PRODUCT"
    month_ratio = ratio(F.abs(F.col("refund_amount")), F.col("revenue_amount"), 4)
    net = F.when(is_product & (F.col("_any_ok") == 1),
                 rnd(F.col("gross_cogs") * F.greatest(F.lit(0), F.lit(1) - nz(month_ratio)), 2))
    status = (F.when(F.col("_any_nocost") == 1, "NO_COST_PROFILE").when(F.col("_any_ok") == 1, "OK")
              .otherwise("NO_SALES"))
    adv = money(F.when(is_product, nz(F.col("_ad_spend"))).otherwise(F.lit(0)))
    out = (g.withColumn("marketplace_pnl", money(marketplace_pnl()))
           .withColumn("total_costs", money(signed_costs()))
           .withColumn("gross_cogs", F.when(is_product & (F.col("_any_ok") == 1), F.col("gross_cogs")))
           .withColumn("net_cogs", net).withColumn("advertising", adv).withColumn("status", status))
    return out.select(
        "connection_id", "seller_sku", "period", "attribution_level", *MEASURES, "net_payout", "total_costs",
        "marketplace_pnl", "gross_cogs", "net_cogs", "advertising",
        money(F.col("marketplace_pnl") - F.col("advertising") - F.col("net_cogs")).alias("full_pnl"), "status")


PRODUCT_PNL_COLUMNS = [
    "connection_id", "seller_sku", "period", "attribution_level", "revenue_amount", "refund_amount",
    "compensation_amount", "total_costs", "net_payout", "marketplace_pnl", "gross_cogs", "net_cogs",
    "advertising", "full_pnl", "status",
]


def ad_spend_by_sku(ad_facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly ad spend per (connection, seller SKU), mapped from nm_id via the lowest listing."""
    lookup = sku_by_marketplace_sku(catalog).select(
        "connection_id", F.col("marketplace_sku").alias("_msku"), F.col("mapped_sku").alias("seller_sku"))
    a = (ad_facts.groupBy("connection_id", F.col("nm_id").cast("string").alias("_msku"),
                          period(F.col("ad_date")).alias("period"))
         .agg(F.sum("spend").alias("_spend")))
    return (a.join(lookup, ["connection_id", "_msku"], "inner").groupBy("connection_id", "seller_sku", "period")
            .agg(money(F.sum("_spend")).alias("_ad_spend")))


DELTA_MEASURES = [
    ("revenue", "revenue_delta_pct"), ("total_costs", "costs_delta_pct"),
    ("compensation", "compensation_delta_pct"), ("refund", "refund_delta_pct"), ("cogs", "cogs_delta_pct"),
    ("advertising", "advertising_delta_pct"), ("full_pnl", "full_pnl_delta_pct"),
]


def pnl_summary(products: DataFrame, postings: DataFrame, connections: DataFrame) -> DataFrame:
    """Monthly totals per workspace with deltas on the previous calendar month and residual share."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    m = (products.join(conn, "connection_id").groupBy("workspace_id", "period").agg(
        money(F.sum("revenue_amount")).alias("revenue"),
        money(F.abs(F.sum("total_costs"))).alias("total_costs"),
        money(F.sum("compensation_amount")).alias("compensation"),
        money(F.sum("refund_amount")).alias("refund"),
        money(F.sum(nz(F.col("net_cogs")))).alias("cogs"),
        money(F.sum("advertising")).alias("advertising"),
        money(F.sum("marketplace_pnl")).alias("marketplace_pnl"),
        money(F.sum("net_payout")).alias("net_payout")))
    m = m.withColumn("full_pnl", money(F.col("marketplace_pnl") - F.col("advertising") - F.col("cogs")))
    res = (postings.groupBy("workspace_id", period(F.col("posting_date")).alias("period"))
           .agg(money(F.sum("residual")).alias("residual")))
    m = m.join(res, ["workspace_id", "period"], "left").withColumn("residual", money(nz(F.col("residual"))))
    m = m.withColumn("residual_pct", F.when(F.col("net_payout") != 0, rnd(
        ratio(F.abs(F.col("residual")), F.abs(F.col("net_payout")), 4) * 100, 2)).otherwise(F.lit(0).cast("decimal(18,2)")))
    prev = m.select(F.col("workspace_id").alias("_pw"), F.col("period").alias("_pp"), *[F.col(c).alias(f"_prev_{c}") for c, _ in DELTA_MEASURES])
    j = m.join(prev, (F.col("workspace_id") == F.col("_pw")) & (F.col("_pp") == prev_period(F.col("period"))), "left")
    deltas = [F.when(F.col(f"_prev_{c}") != 0,
                     rnd(ratio(F.col(c) - F.col(f"_prev_{c}"), F.abs(F.col(f"_prev_{c}")), 4) * 100, 2)).alias(name)
              for c, name in DELTA_MEASURES]
    return j.select("workspace_id", "period", "revenue", "total_costs", "compensation", "refund", "cogs",
                    "advertising", "marketplace_pnl", "full_pnl", "residual", "residual_pct", *deltas)


def cost_breakdown(products: DataFrame, connections: DataFrame) -> DataFrame:
    """Each non-zero cost kind of a workspace-month with its amount and share of total costs."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    sums = products.join(conn, "connection_id").groupBy("workspace_id", "period").agg(
        *[F.sum(c).alias(c) for c in COSTS])
    total = F.abs(sum((F.col(c) for c in COSTS[1:]), F.col(COSTS[0])))
    kinds = ", ".join(f"'{COST_KINDS[c]}', {c}" for c in COSTS)
    long = sums.withColumn("_total", total).select(
        "workspace_id", "period", "_total", F.expr(f"stack({len(COSTS)}, {kinds}) as (cost_kind, _sum)"))
    return (long.where(F.col("_sum") != 0).select(
        "workspace_id", "period", "cost_kind", money(F.abs(F.col("_sum"))).alias("amount"),
        rnd(ratio(F.abs(F.col("_sum")), F.col("_total"), 4) * 100, 2).alias("share_pct")))


def pnl_trend(products: DataFrame, postings: DataFrame, connections: DataFrame) -> DataFrame:
    """Revenue, costs, COGS, advertising and P&L per workspace by day, Sunday-start week and month."""
    conn = F.broadcast(connections.select("connection_id", "workspace_id"))
    month = (products.join(conn, "connection_id").groupBy("workspace_id", period_start(F.col("period")).alias("bucket"))
             .agg(money(F.sum("revenue_amount")).alias("revenue"), money(F.abs(F.sum("total_costs"))).alias("costs"),
                  money(F.sum(nz(F.col("net_cogs")))).alias("cogs"), money(F.sum("advertising")).alias("advertising"),
                  money(nz(F.sum("full_pnl"))).alias("pnl"))
             .withColumn("grain", F.lit("month")))
    p = postings.withColumn("_costs", signed_costs())

    def by(bucket, grain):
        return (p.groupBy("workspace_id", bucket.alias("bucket"))
                .agg(money(F.sum("revenue_amount")).alias("revenue"), money(F.abs(F.sum("_costs"))).alias("costs"),
                     money(F.sum(nz(F.col("net_cogs")))).alias("cogs"),
                     money(F.sum("marketplace_pnl")).alias("_mp"))
                .select("workspace_id", "bucket", "revenue", "costs", "cogs",
                        F.lit(0).cast(MONEY).alias("advertising"), money(F.col("_mp") - F.col("cogs")).alias("pnl"),
                        F.lit(grain).alias("grain")))

    out = month.unionByName(by(week_start_sunday(F.col("posting_date")), "week")).unionByName(
        by(F.col("posting_date"), "day"))
    return out.select("workspace_id", "grain", "bucket", "revenue", "costs", "cogs", "advertising", "pnl")


def refresh_posting_pnl(mart: DataFrame, entries: DataFrame, new_entries: DataFrame, lines: DataFrame,
                        history: DataFrame, catalog: DataFrame, connections: DataFrame,
                        changed_postings: DataFrame | None = None) -> DataFrame:
    """Recompute only the postings a load touched and replace them in the mart.

    Touched: postings of new entries, every posting of an order a new entry
    or a touched posting belongs to (order fees are shared across siblings),
    and ``changed_postings`` (sales or cost changes).  They are recomputed from
    all their entries, so the result equals a full rebuild.
    """
    keys = ["connection_id", "posting_id"]
    okeys = ["connection_id", "order_id"]
    touched = new_entries.where(F.col("posting_id").isNotNull()).select(*keys)
    if changed_postings is not None:
        touched = touched.unionByName(changed_postings.select(*keys))
    touched = touched.distinct()
    posting_orders = entries.where(F.col("posting_id").isNotNull() & F.col("order_id").isNotNull()).select(
        *keys, "order_id").distinct()
    orders = (new_entries.where(F.col("order_id").isNotNull()).select(*okeys)
              .unionByName(posting_orders.join(touched, keys, "left_semi").select(*okeys)).distinct())
    touched = touched.unionByName(posting_orders.join(orders, okeys, "left_semi").select(*keys)).distinct()
    scope = (entries.join(touched, keys, "left_semi")
             .unionByName(entries.where(F.col("posting_id").isNull()).join(orders, okeys, "left_semi")))
    fresh = posting_pnl(scope, lines, history, catalog, connections)
    return mart.join(touched, keys, "left_anti").unionByName(fresh.select(*mart.columns))

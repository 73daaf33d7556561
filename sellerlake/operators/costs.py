"""User cost and competitor uploads → validated lines, type-2 cost history, as-of lookups."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlake.functions.dates import date_lit, strict_date
from sellerlake.functions.money import rnd
from sellerlake.sources.store import latest_by

NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f))


def _workspace_skus(catalog: DataFrame) -> DataFrame:
    return catalog.select("workspace_id", F.col("seller_sku").alias("sku_code")).where(
        F.col("sku_code").isNotNull()).distinct()


def import_costs(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate COST upload lines (``sku_code,cost_price,currency,valid_from``).

    Blank lines and a header on line 1 are skipped.  The first failed check
    is the reject reason: field_count, sku_required, unknown_sku, bad_cost,
    bad_currency, bad_date.  Accepted costs are rounded half-up to cents.
    """
    cost = lines.where(F.col("kind") == "COST")
    text = F.trim(F.col("line"))
    kept = cost.where((text != "") & ~((F.col("line_no") == 1) & F.lower(text).startswith("sku")))
    f = kept.withColumn("_f", _fields(F.col("line")))
    n = F.size("_f")
    sku = F.when(n >= 1, F.col("_f")[0])
    cost_txt = F.try_element_at(F.col("_f"), F.lit(2))
    cur = F.try_element_at(F.col("_f"), F.lit(3))
    vf_txt = F.try_element_at(F.col("_f"), F.lit(4))
    known = _workspace_skus(catalog).withColumn("_known", F.lit(True))
    x = f.select("upload_id", "line_no", "workspace_id", "uploaded_at", "_f",
                 sku.alias("sku_code"), cost_txt.alias("_cost"), cur.alias("currency"), vf_txt.alias("_vf"),
                 n.alias("_n")).join(known, ["workspace_id", "sku_code"], "left")
    cost_num = F.when(F.col("_cost").rlike(NUMBER), F.col("_cost").try_cast("decimal(38,10)"))
    vf = strict_date(F.col("_vf"))
    reason = (F.when(F.col("_n") != 4, "field_count")
              .when(F.col("sku_code").isNull() | (F.col("sku_code") == ""), "sku_required")
              .when(F.col("_known").isNull(), "unknown_sku")
              .when(cost_num.isNull() | (cost_num <= 0), "bad_cost")
              .when(F.col("currency").isNull() | (F.col("currency") != "RUB"), "bad_currency")
              .when(vf.isNull(), "bad_date"))
    y = x.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return y.select(
        "upload_id", "line_no", "workspace_id", "sku_code",
        F.when(ok, rnd(cost_num, 2)).alias("cost_price"), "currency",
        F.when(ok, vf).alias("valid_from"),
        F.when(ok, "ACCEPTED").otherwise("REJECTED").alias("status"), "reason",
        "uploaded_at",
    )


def cost_history(accepted: DataFrame) -> DataFrame:
    """Type-2 unit-cost history per (workspace_id, sku_code).

    For one start date the line of the latest upload wins; each version is
    valid on ``[valid_from, valid_to)`` where ``valid_to`` is the next start
    date (null for the open version), so ranges never overlap or leave gaps.
    """
    acc = accepted.where(F.col("status") == "ACCEPTED").select(
        "workspace_id", "sku_code", "valid_from", "cost_price", "currency", "uploaded_at", "upload_id", "line_no")
    win = latest_by(acc, ["workspace_id", "sku_code", "valid_from"], ["uploaded_at", "upload_id", "line_no"])
    w = Window.partitionBy("workspace_id", "sku_code").orderBy("valid_from")
    return win.select("workspace_id", "sku_code", "valid_from",
                      F.lead("valid_from").over(w).alias("valid_to"), "cost_price", "currency")


def add_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """History with new versions added: a new start closes the open version, the same start overwrites."""
    base = history.select("workspace_id", "sku_code", "valid_from", "cost_price", "currency")
    new = changes.select("workspace_id", "sku_code", "valid_from", "cost_price",
                         F.coalesce(F.col("currency") if "currency" in changes.columns else F.lit(None),
                                    F.lit("RUB")).alias("currency"))
    kept = base.join(new.select("workspace_id", "sku_code", "valid_from"),
                     ["workspace_id", "sku_code", "valid_from"], "left_anti")
    w = Window.partitionBy("workspace_id", "sku_code").orderBy("valid_from")
    return kept.unionByName(new).select("workspace_id", "sku_code", "valid_from",
                                        F.lead("valid_from").over(w).alias("valid_to"), "cost_price", "currency")


def cost_as_of(df: DataFrame, history: DataFrame, date: Column, workspace_col: str = "workspace_id",
               sku_col: str = "seller_sku", out: str = "unit_cost") -> DataFrame:
    """Adds the unit cost whose ``[valid_from, valid_to)`` holds ``date`` (null end = open).

    An equi-join on (workspace, SKU) plus a range predicate; each SKU has few
    versions, so the join never fans out.  Unmatched rows keep a null cost.
    """
    h = history.select(F.col("workspace_id").alias("_ws"), F.col("sku_code").alias("_sku"),
                       F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
                       F.col("cost_price").alias(out))
    d = df.withColumn("_d", date)
    cond = ((d[workspace_col] == h["_ws"]) & (d[sku_col] == h["_sku"]) & (h["_vf"] <= d["_d"])
            & (h["_vt"].isNull() | (d["_d"] < h["_vt"])))
    return d.join(h, cond, "left").drop("_ws", "_sku", "_vf", "_vt", "_d")


ADJUST_OPS = ("SET", "RAISE_PCT", "LOWER_PCT", "MULTIPLY")


def adjust_costs(history: DataFrame, catalog: DataFrame, workspace_id: int, op: str = "RAISE_PCT",
                 value: float = 10, start: _dt.date | str = _dt.date(2025, 1, 1)) -> DataFrame:
    """New cost versions at ``start`` for a workspace's SKUs: set, raise/lower by percent, or multiply.

    SKUs without a current cost are skipped unless setting; results ≤ 0 are skipped.
    """
    if op not in ADJUST_OPS:
        raise ValueError(f"unknown cost operation {op!r}")
    skus = (catalog.where(F.col("workspace_id") == F.lit(workspace_id))
            .select("workspace_id", F.col("seller_sku").alias("sku_code")).where(F.col("sku_code").isNotNull())
            .distinct())
    d = date_lit(start)
    cur = cost_as_of(skus, history, d, sku_col="sku_code", out="old_cost")
    v = F.lit(str(value)).cast("decimal(20,6)")
    old = F.col("old_cost")
    new = {"SET": v, "RAISE_PCT": old * (F.lit(1) + v / 100), "LOWER_PCT": old * (F.lit(1) - v / 100),
           "MULTIPLY": old * v}[op]
    out = cur.withColumn("cost_price", rnd(new, 2))
    if op != "SET":
        out = out.where(F.col("old_cost").isNotNull())
    return out.where(F.col("cost_price") > 0).select(
        "workspace_id", "sku_code", d.alias("valid_from"), "old_cost", "cost_price")


def import_competitor_prices(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """COMPETITOR upload lines (``sku,competitor,price``) → observations per listing.

    Malformed lines are dropped; a line whose SKU matches no listing of the
    workspace yields one UNKNOWN_SKU row.  ``is_new_match`` marks the first
    OK observation of an (offer, competitor) pair by upload order.
    """
    comp = lines.where(F.col("kind") == "COMPETITOR")
    text = F.trim(F.col("line"))
    kept = comp.where((text != "") & ~((F.col("line_no") == 1) & F.lower(text).startswith("sku")))
    f = kept.withColumn("_f", _fields(text))
    price_txt = F.try_element_at(F.col("_f"), F.lit(3))
    price = F.when(price_txt.rlike(NUMBER), price_txt.try_cast("decimal(38,10)"))
    good = (f.where((F.size("_f") >= 3) & (F.col("_f")[0] != "") & (price_txt != "") & price.isNotNull()
                    & (price > 0))
            .select("upload_id", "line_no", "workspace_id", F.col("_f")[0].alias("sku_code"),
                    F.col("_f")[1].alias("competitor_name"), rnd(price, 2).alias("price"),
                    F.col("uploaded_at").alias("observed_at")))
    offers = catalog.select("workspace_id", F.col("seller_sku").alias("sku_code"), "offer_id")
    joined = good.join(offers, ["workspace_id", "sku_code"], "left")
    ok = joined.where(F.col("offer_id").isNotNull())
    first = (ok.groupBy("offer_id", "competitor_name")
             .agg(F.min(F.struct("observed_at", "upload_id", "line_no")).alias("_first")))
    ok = ok.join(first, ["offer_id", "competitor_name"], "left").withColumn(
        "is_new_match", F.struct("observed_at", "upload_id", "line_no") == F.col("_first"))
    unknown = joined.where(F.col("offer_id").isNull()).withColumn("is_new_match", F.lit(False))
    cols = ["upload_id", "line_no", "workspace_id", "sku_code", "competitor_name", "offer_id", "price",
            "observed_at"]
    return (ok.select(*cols, F.lit("OK").alias("status"), "is_new_match")
            .unionByName(unknown.select(*cols, F.lit("UNKNOWN_SKU").alias("status"), "is_new_match")))

"""Repricing: strategies, constraints and guards as column expressions over signal rows.

A candidate row joins a listing's signals to one pricing policy (its
strategy and parsed parameters).  Strategies add ``raw_price`` or a hold
reason; constraints move the raw price to ``final_price`` recording each
step; guards name the first check that blocks it; :func:`decide` turns that
into HOLD, SKIP or CHANGE.  Everything is row-local, so one plan serves all
policies and tenants with no shuffle beyond assembling the signals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DecimalType, StringType, StructField, StructType

from sellerlake.functions.money import money, nz, ratio, rnd

D6 = DecimalType(18, 6)

PRICE_PARAMS = StructType([
    StructField("commission_source", StringType()), StructField("corridor_min", DecimalType(18, 2)),
    StructField("corridor_max", DecimalType(18, 2)), StructField("include_ads", BooleanType()),
    StructField("include_returns", BooleanType()), StructField("manual_commission", D6),
    StructField("max_change", D6), StructField("min_margin", D6), StructField("rounding", StringType()),
    StructField("rounding_step", DecimalType(18, 2)), StructField("target_margin", D6),
    StructField("components", ArrayType(StructType([StructField("strategy", StringType()),
                                                    StructField("weight", D6)]))),
])

STRATEGIES = ["TARGET_MARGIN", "PRICE_CORRIDOR", "VELOCITY_ADAPTIVE", "STOCK_BALANCING", "COMPETITOR_ANCHOR"]

DEFAULT_MIN_MARGIN = 0.10


def with_params(df: DataFrame, params_col: str = "params") -> DataFrame:
    """Parse the policy's JSON parameters into a struct column ``p``."""
    return df.withColumn("p", F.from_json(F.col(params_col), PRICE_PARAMS))


def p(name: str) -> Column:
    return F.col(f"p.{name}")


def k_rate_expr() -> Column:
    """Effective cost rate: commission + r4(logistics per unit / price) + return rate + ad ratio (missing = 0)."""
    return nz(F.col("commission_rate")) + F.col("_logi") + nz(F.col("return_rate")) + nz(F.col("ad_cost_ratio"))


def k_rate() -> Column:
    return F.col("_k")


def with_rates(df: DataFrame) -> DataFrame:
    """Adds the shared per-row rates ``_logi`` (logistics share of price) and ``_k`` (effective cost rate)."""
    x = df.withColumn("_logi", F.coalesce(ratio(F.col("logistics_per_unit"), F.col("current_price"), 4), F.lit(0)))
    return x.withColumn("_k", k_rate_expr())


def _hold(price: Column, reason: Column) -> Column:
    return F.struct(price.cast("decimal(18,2)").alias("raw_price"), reason.alias("hold_reason"))


def target_margin() -> Column:
    """COGS / (1 − target margin − rate), the rate built from the configured cost parts."""
    src = F.coalesce(p("commission_source"), F.lit("AUTO_WITH_MANUAL_FALLBACK"))
    commission = (F.when(src == "AUTO", F.col("commission_rate")).when(src == "MANUAL", p("manual_commission"))
                  .otherwise(F.coalesce(F.col("commission_rate"), p("manual_commission"))))
    rate = (nz(commission) + F.col("_logi")
            + F.when(F.coalesce(p("include_returns"), F.lit(False)), nz(F.col("return_rate"))).otherwise(F.lit(0))
            + F.when(F.coalesce(p("include_ads"), F.lit(False)), nz(F.col("ad_cost_ratio"))).otherwise(F.lit(0)))
    den = F.lit(1) - p("target_margin") - rate
    cogs = F.col("cogs")
    reason = (F.when(cogs.isNull() | (cogs <= 0), "NO_COGS").when(commission.isNull(), "NO_COMMISSION")
              .when(den.isNull() | (den <= 0), "BAD_DENOMINATOR"))
    price = F.when(reason.isNull(), rnd(F.try_divide(cogs, den), 2))
    return _hold(price, reason)


def corridor() -> Column:
    """Moves the current price to the violated optional bound."""
    cur = F.col("current_price")
    price = (F.when(cur.isNull(), F.lit(None))
             .when(p("corridor_min").isNotNull() & (cur < p("corridor_min")), p("corridor_min"))
             .when(p("corridor_max").isNotNull() & (cur > p("corridor_max")), p("corridor_max")).otherwise(cur))
    return _hold(price, F.when(cur.isNull(), "NO_PRICE"))


def rho() -> Column:
    return F.when(F.col("velocity_long") > 0, ratio(F.col("velocity_short"), F.col("velocity_long"), 4))


def velocity() -> Column:
    """Cut up to 5 % when sales slow below 0.70 of baseline; add up to 3 % above 1.30."""
    cur = F.col("current_price")
    r = rho()
    low = F.coalesce(F.col("long_units"), F.lit(0)) < 10
    reason = (F.when(cur.isNull(), "NO_PRICE")
              .when(low | F.col("velocity_long").isNull() | (F.col("velocity_long") == 0), "LOW_BASELINE")
              .when((r >= 0.70) & (r <= 1.30), "IN_BAND"))
    down = rnd(cur * (F.lit(1) - F.lit(0.05).cast(D6) * F.least(F.lit(1), rnd((F.lit(0.70).cast(D6) - r) / F.lit(0.70).cast(D6), 4))), 2)
    up = rnd(cur * (F.lit(1) + F.lit(0.03).cast(D6) * F.least(F.lit(1), rnd((r - F.lit(1.30).cast(D6)) / F.lit(1.30).cast(D6), 4))), 2)
    price = F.when(reason.isNull(), F.when(r < 0.70, down).otherwise(up))
    return _hold(price, reason)


def stock_balance() -> Column:
    """+5 % under 7 days of cover; cut up to 20 % past 60 days."""
    cur, cover = F.col("current_price"), F.col("mean_cover")
    reason = (F.when(cur.isNull(), "NO_PRICE").when(cover.isNull(), "NO_COVER")
              .when((cover >= 7) & (cover <= 60), "IN_BAND"))
    cut = F.least(F.lit(0.20).cast(D6), F.lit(0.10).cast(D6) * rnd((cover - 60) / F.lit(60).cast(D6), 4))
    price = F.when(reason.isNull(), F.when(cover < 7, rnd(cur * F.lit(1.05).cast(D6), 2))
                   .otherwise(rnd(cur * (F.lit(1) - cut), 2)))
    return _hold(price, reason)


def margin_floor(min_margin: Column) -> tuple[Column, Column]:
    """(denominator, floor price) for keeping ``min_margin`` after COGS and the cost rate (needs ``_k``)."""
    den = F.lit(1) - min_margin - k_rate()
    return den, F.when(den > 0, rnd(F.try_divide(F.col("cogs"), den), 2))


def competitor_anchor() -> Column:
    """The competitor price, floored at the minimum-margin price (2 × COGS when that is unreachable)."""
    cp = F.col("competitor_price")
    anchor = money(cp * F.lit(1))
    den, floor = margin_floor(F.coalesce(p("min_margin"), F.lit(DEFAULT_MIN_MARGIN).cast(D6)))
    floor = F.when(den > 0, floor).otherwise(money(F.col("cogs") * 2))
    price = F.when(cp.isNull(), F.lit(None)).when(F.col("cogs") > 0, F.greatest(anchor, floor)).otherwise(anchor)
    return _hold(price, F.when(cp.isNull(), "NO_COMPETITOR"))


def composite() -> Column:
    """Weighted mean of the components that gave a price, weights renormalised (r6)."""
    comps = F.coalesce(p("components"), F.array().cast(PRICE_PARAMS["components"].dataType))
    priced = F.filter(F.transform(comps, lambda c: F.struct(
        c["weight"].alias("w"), _component_price(c["strategy"]).alias("px"))), lambda s: s["px"].isNotNull())
    wsum = F.aggregate(priced, F.lit(0).cast("decimal(38,6)"), lambda a, s: (a + nz(s["w"])).cast("decimal(38,6)"))
    total = F.aggregate(priced, F.lit(0).cast("decimal(38,6)"), lambda a, s: (
        a + rnd(F.try_divide(nz(s["w"]), wsum), 6) * s["px"]).cast("decimal(38,6)"))
    used = F.size(priced)
    price = F.when(used > 0, rnd(total, 2))
    return F.struct(price.cast("decimal(18,2)").alias("raw_price"),
                    F.when(used == 0, "NO_COMPONENT_PRICE").alias("hold_reason"), used.cast("int").alias("components_used"))


STRATEGY_COLUMNS = {
    "TARGET_MARGIN": "_st_tm", "PRICE_CORRIDOR": "_st_co", "VELOCITY_ADAPTIVE": "_st_ve",
    "STOCK_BALANCING": "_st_sb", "COMPETITOR_ANCHOR": "_st_ca",
}


def _component_price(name: Column) -> Column:
    out = None
    for strategy, col in STRATEGY_COLUMNS.items():
        c = F.col(f"{col}.raw_price")
        out = F.when(name == strategy, c) if out is None else out.when(name == strategy, c)
    return out


def with_strategies(df: DataFrame) -> DataFrame:
    """Evaluates every basic strategy once per row (as struct columns) and then the composite."""
    x = df.select("*", target_margin().alias("_st_tm"), corridor().alias("_st_co"), velocity().alias("_st_ve"),
                  stock_balance().alias("_st_sb"), competitor_anchor().alias("_st_ca"))
    return x.withColumn("_st_cp", composite())


def strategy_result(strategy: Column) -> Column:
    """Struct (raw_price, hold_reason) of the candidate's strategy (after :func:`with_strategies`)."""
    out = None
    for name, col in [*STRATEGY_COLUMNS.items(), ("COMPOSITE", "_st_cp")]:
        c = F.struct(F.col(f"{col}.raw_price").alias("raw_price"), F.col(f"{col}.hold_reason").alias("hold_reason"))
        out = F.when(strategy == name, c) if out is None else out.when(strategy == name, c)
    return out.otherwise(_hold(F.lit(None), F.lit("UNKNOWN_STRATEGY")))


def apply_strategy(cand: DataFrame) -> DataFrame:
    x = with_strategies(with_rates(cand))
    r = strategy_result(F.col("strategy"))
    return x.select("*", r["raw_price"].alias("raw_price"), r["hold_reason"].alias("hold_reason"))


def _step(df: DataFrame, name: str, new_price: Column) -> DataFrame:
    """One constraint step: replace the price when ``new_price`` is set and differs, recording ``name``."""
    changed = F.coalesce(new_price.isNotNull() & (new_price != F.col("final_price")), F.lit(False))
    keep = [c for c in df.columns if c not in ("final_price", "applied")]
    return df.select(*keep, F.when(changed, new_price).otherwise(F.col("final_price")).alias("final_price"),
                     F.when(changed, F.array_append(F.col("applied"), F.lit(name))).otherwise(F.col("applied"))
                     .alias("applied"))


def apply_constraints(df: DataFrame) -> DataFrame:
    """Minimum, maximum, change limit, margin floor, marketplace minimum and rounding, in order."""
    x = df.withColumn("final_price", F.col("raw_price").cast("decimal(18,2)")).withColumn(
        "applied", F.array().cast("array<string>"))
    fp = F.col("final_price")
    x = _step(x, "MIN_PRICE", F.when(p("corridor_min").isNotNull() & (fp < p("corridor_min")), p("corridor_min")))
    x = _step(x, "MAX_PRICE", F.when(p("corridor_max").isNotNull() & (fp > p("corridor_max")), p("corridor_max")))
    cur, mc = F.col("current_price"), p("max_change")
    delta = rnd(cur * mc, 2)
    x = _step(x, "MAX_CHANGE", F.when(cur.isNotNull() & mc.isNotNull(),
                                      F.least(F.greatest(fp, money(cur - delta)), money(cur + delta))))
    den, floor = margin_floor(p("min_margin"))
    x = _step(x, "MARGIN_FLOOR", F.when(F.col("cogs").isNotNull() & p("min_margin").isNotNull() & (den > 0)
                                        & (fp < floor), floor))
    mp = F.col("marketplace_min_price")
    x = _step(x, "MARKETPLACE_MIN", F.when(mp.isNotNull() & (fp < mp), mp))
    step = p("rounding_step")
    q = F.try_divide(fp, step)
    mode = F.coalesce(p("rounding"), F.lit("FLOOR"))
    rounded = (F.when(mode == "CEIL", F.ceil(q)).when(mode == "NEAREST", F.round(q, 0)).otherwise(F.floor(q)))
    x = _step(x, "ROUNDING", F.when(step.isNotNull() & (step > 0), money(rounded * step)))
    return x


def margin_after(price: Column) -> Column:
    """r4((p − COGS − p·k) / p); null without COGS or price."""
    return F.when(F.col("cogs").isNotNull() & (price != 0),
                  rnd(F.try_divide((price - F.col("cogs") - price * k_rate()).cast("decimal(24,8)"),
                                   price.cast("decimal(24,8)")), 4))


def blocked_by(as_of: Column, price: Column, min_margin: Column, guards: list[str] | None = None,
               margin: Column | None = None) -> Column:
    """The first blocking guard, in order, or null."""
    margin = margin_after(price) if margin is None else margin
    checks = [
        ("MANUAL_LOCK", F.coalesce(F.col("manual_lock"), F.lit(False))),
        ("PROMO", F.coalesce(F.col("promo_active"), F.lit(False))),
        ("STOCK_OUT", F.col("available_stock") == 0),
        ("STALE_DATA", F.col("data_freshness_at").isNull()
         | (F.col("data_freshness_at") < as_of - F.expr("INTERVAL 24 HOURS"))),
        ("FREQUENCY", F.col("last_change_at") > as_of - F.expr("INTERVAL 24 HOURS")),
        ("VOLATILITY", F.col("recent_changes") >= 3),
        ("MARGIN", margin < min_margin),
    ]
    out = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        if guards is None or name in guards:
            out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def cautious_block(as_of: Column, price: Column, ad_cost_limit: str = "0.15", stale_hours: int = 72) -> Column:
    """The first optional guard that blocks ``price``, or null; missing values pass.

    They stop price cuts while advertising costs too much, and prices set against competitor data that
    is old or not yet confirmed.
    """
    old = F.col("competitor_observed_at") < as_of - F.make_dt_interval(hours=F.lit(stale_hours))
    return (F.when((price < F.col("current_price")) & (F.col("ad_cost_ratio") > F.lit(ad_cost_limit).cast("decimal(6,4)")), "AD_COST")
            .when(old, "COMPETITOR_STALE").when(F.col("competitor_trust") == "CANDIDATE", "COMPETITOR_UNTRUSTED"))


def apply_guards(df: DataFrame, as_of: Column) -> DataFrame:
    mm = F.coalesce(p("min_margin"), F.lit(DEFAULT_MIN_MARGIN).cast(D6))
    x = df.withColumn("margin_after", margin_after(F.col("final_price")))
    return x.withColumn("blocked_by", blocked_by(as_of, F.col("final_price"), mm, margin=F.col("margin_after")))


def decide(cand: DataFrame, as_of: Column) -> DataFrame:
    """Candidates (signals ⋈ policy) → one decision per row with traces."""
    x = apply_guards(apply_constraints(apply_strategy(with_params(cand))), as_of)
    no_raw = F.col("raw_price").isNull()
    unchanged = F.col("final_price") == F.col("current_price")
    decision = (F.when(no_raw, "HOLD").when(F.col("blocked_by").isNotNull(), "SKIP")
                .when(F.coalesce(unchanged, F.lit(False)), "SKIP").otherwise("CHANGE"))
    reason = (F.when(no_raw, F.col("hold_reason")).when(F.col("blocked_by").isNotNull(), F.col("blocked_by"))
              .when(F.coalesce(unchanged, F.lit(False)), F.lit("NO_CHANGE")))
    new_price = F.when(~no_raw, F.col("final_price"))
    x = x.withColumn("decision", decision).withColumn("reason", reason).withColumn("new_price", new_price)
    amount = money(F.col("new_price") - F.col("current_price"))
    x = x.withColumn("change_amount", amount).withColumn(
        "change_pct", F.when(F.col("current_price") != 0, ratio(F.col("change_amount"), F.col("current_price"), 2, 100)))
    explanation = F.format_string(
        "%s: %s (strategy %s, raw %s, final %s, constraints [%s], guard %s)", F.col("decision"),
        F.coalesce(F.col("reason"), F.lit("price change")), F.col("strategy"),
        F.coalesce(F.col("raw_price").cast("string"), F.lit("-")), F.coalesce(F.col("final_price").cast("string"), F.lit("-")),
        F.array_join(F.col("applied"), ", "), F.coalesce(F.col("blocked_by"), F.lit("none")))
    return x.withColumn("explanation", explanation)


def bulk_changes(requests: DataFrame, signals_: DataFrame, as_of: Column) -> DataFrame:
    """A user's requested prices through the lock, promotion and stale-data checks.

    ``requests`` holds (offer_id, requested_price).  Unknown offers and
    unchanged prices are SKIPPED; the marketplace minimum floors the price;
    the first firing guard BLOCKS it; otherwise it is CHANGED.
    """
    sig = signals_.withColumn("_known", F.lit(True))
    x = with_rates(requests.join(sig, "offer_id", "left"))
    unknown = F.col("_known").isNull()
    unchanged = F.col("current_price").isNull() | (F.col("requested_price") == F.col("current_price"))
    mp = F.col("marketplace_min_price")
    final = F.when(unknown | unchanged, F.lit(None)).otherwise(
        F.when(mp.isNotNull(), F.greatest(F.col("requested_price"), mp)).otherwise(F.col("requested_price")))
    x = x.withColumn("final_price", final.cast("decimal(18,2)"))
    guard = blocked_by(as_of, F.col("final_price"), F.lit(0), guards=["MANUAL_LOCK", "PROMO", "STALE_DATA"])
    outcome = (F.when(unknown, "SKIPPED").when(unchanged, "SKIPPED").when(guard.isNotNull(), "BLOCKED")
               .otherwise("CHANGED"))
    reason = F.when(unknown, "UNKNOWN_OFFER").when(unchanged, "UNCHANGED").otherwise(guard)
    return x.select("offer_id", "requested_price", "final_price", outcome.alias("outcome"), reason.alias("reason"),
                    margin_after(F.col("final_price")).alias("margin_after"))

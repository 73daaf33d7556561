"""Formula vectors: P&L, COGS netting, strategies, constraints and bid steps."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from sellerlake.functions.money import ratio, rnd
from sellerlake.operators import bidding, pricing


def test_cogs_and_refund_ratio(spark):
    df = spark.createDataFrame([(3, D("33.33"), D("-3000.00"), D("100000.00")), (1, None, D("0"), D("0"))],
                               "q int, cost decimal(18,2), refund decimal(18,2), revenue decimal(18,2)")
    r = df.select((F.col("q") * F.col("cost")).cast("decimal(18,2)").alias("gross"),
                  ratio(F.abs("refund"), F.col("revenue"), 4).alias("ratio")).collect()
    assert r[0].gross == D("99.99") and r[0].ratio == D("0.0300")
    assert r[1].gross is None and r[1].ratio is None


def test_net_cogs(spark):
    df = spark.createDataFrame([(D("2500"), D("0.03")), (D("2500"), None), (D("1000"), D("1.5"))],
                               "g decimal(18,2), r decimal(18,4)")
    net = df.select(rnd(F.col("g") * F.greatest(F.lit(0), F.lit(1) - F.coalesce("r", F.lit(0))), 2).alias("n"))
    assert [x.n for x in net.collect()] == [D("2425.00"), D("2500.00"), D("0.00")]


def _signals(spark, rows):
    schema = ("offer_id long, strategy string, params string, current_price decimal(18,2), cogs decimal(18,2), "
              "commission_rate decimal(18,4), logistics_per_unit decimal(18,2), return_rate decimal(18,4), "
              "ad_cost_ratio decimal(18,4), velocity_short decimal(18,4), velocity_long decimal(18,4), "
              "long_units long, mean_cover decimal(18,1), competitor_price decimal(18,2), "
              "marketplace_min_price decimal(18,2)")
    return spark.createDataFrame(rows, schema)


def test_target_margin_examples(spark):
    p = '{"commission_source": "MANUAL", "manual_commission": 0.10, "target_margin": 0.20}'
    rows = [(1, "TARGET_MARGIN", p, None, D("600"), None, None, None, None, None, None, 0, None, None, None),
            (2, "TARGET_MARGIN", p, D("1000"), D("400"), None, D("100"), None, None, None, None, 0, None, None, None),
            (3, "TARGET_MARGIN", p, D("1000"), None, None, None, None, None, None, None, 0, None, None, None)]
    out = {r.offer_id: r for r in pricing.apply_strategy(pricing.with_params(_signals(spark, rows))).collect()}
    assert out[1].raw_price == D("857.14")
    assert out[2].raw_price == D("666.67")
    assert out[3].raw_price is None and out[3].hold_reason == "NO_COGS"


def test_constraints_trace(spark):
    rows = [(1, "PRICE_CORRIDOR", '{"corridor_min": 500}', D("400"), None, None, None, None, None, None, None, 0,
             None, None, None),
            (2, "PRICE_CORRIDOR", '{"corridor_max": 1000}', D("1200"), None, None, None, None, None, None, None, 0,
             None, None, None)]
    df = pricing.with_params(_signals(spark, rows)).withColumn("raw_price", F.col("current_price"))
    df = pricing.with_rates(df)
    out = {r.offer_id: r for r in pricing.apply_constraints(df).collect()}
    assert out[1].final_price == D("500.00") and out[1].applied == ["MIN_PRICE"]
    assert out[2].final_price == D("1000.00") and out[2].applied == ["MAX_PRICE"]


def test_velocity_and_stock_balance(spark):
    rows = [(1, "VELOCITY_ADAPTIVE", "{}", D("1000"), None, None, None, None, None, D("0.3500"), D("1.0000"), 30,
             None, None, None),
            (2, "VELOCITY_ADAPTIVE", "{}", D("1000"), None, None, None, None, None, D("1.0000"), D("1.0000"), 5,
             None, None, None),
            (3, "STOCK_BALANCING", "{}", D("1000"), None, None, None, None, None, None, None, 0, D("3.0"), None, None),
            (4, "STOCK_BALANCING", "{}", D("1000"), None, None, None, None, None, None, None, 0, D("120.0"), None,
             None)]
    out = {r.offer_id: r for r in pricing.apply_strategy(pricing.with_params(_signals(spark, rows))).collect()}
    assert out[1].raw_price == D("975.00")  # rho 0.35 → cut 5 % × 0.5
    assert out[2].hold_reason == "LOW_BASELINE"
    assert out[3].raw_price == D("1050.00")
    assert out[4].raw_price == D("900.00")  # cover 120 → cut min(20 %, 10 % × 1)


def test_economy_hold_steps(spark):
    df = spark.createDataFrame(
        [(1, "ECONOMY_HOLD", '{"target_drr_pct": 10}', 1000, D("3"), D("5"), 50),
         (2, "ECONOMY_HOLD", '{"target_drr_pct": 10}', 1000, D("25"), D("5"), 50),
         (3, "ECONOMY_HOLD", '{"target_drr_pct": 10}', None, D("25"), D("5"), 50)],
        "offer_id long, strategy string, params string, current_bid long, drr_pct decimal(18,2), "
        "roas decimal(18,2), min_bid long")
    for c, t in [("cpo", "decimal(18,2)"), ("impressions", "long"), ("clicks", "long"), ("stock_days", "int")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    out = {r.offer_id: r for r in bidding.apply_strategy(df).collect()}
    assert (out[1].decision, out[1].target_bid) == ("BID_UP", 1100)
    assert (out[2].decision, out[2].target_bid) == ("BID_DOWN", 850)
    assert out[3].decision == "HOLD"

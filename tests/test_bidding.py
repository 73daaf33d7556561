"""Bid decisions from run histories: each guard, resuming after a pause, launch, and the reports on past runs."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sellerlake.functions.dates import ts_lit
from sellerlake.operators import bid_history, bidding
from sellerlake.sources.schemas import BID_RUNS

NOW = datetime(2025, 1, 1)
AS_OF = "2025-01-01T00:00:00Z"
SIGNALS = ("offer_id long, policy_id long, strategy string, mode string, params string, connection_id long, advert_id long, current_bid long, campaign_status string, "
           "drr_pct decimal(18,2), cpo decimal(18,2), roas decimal(18,2), impressions long, clicks long, ad_orders long, ad_spend decimal(18,2), "
           "margin_pct decimal(18,2), stock_days int, min_bid long, hours_since_decision double, recent_changes long, pause_reason string, "
           "bid_before_pause long, locked boolean, competitive_bid long, day_spend decimal(18,2)")
RAISE = dict(policy_id=1, strategy="ECONOMY_HOLD", mode="SEMI_AUTO", params='{"target_drr_pct": 50, "max_daily_spend": 100}', connection_id=1, advert_id=1, current_bid=1000,
             campaign_status="active", drr_pct=20, cpo=5, roas=2, impressions=100, clicks=60, ad_orders=1, ad_spend=10, margin_pct=5, stock_days=30, min_bid=50,
             hours_since_decision=20.0, recent_changes=0)


def decided(spark, rows):
    text = [{k: None if v is None else str(v).lower() if isinstance(v, bool) else str(v) for k, v in ({"offer_id": i} | RAISE | r).items()} for i, r in enumerate(rows)]
    names = [part.split()[:2] for part in SIGNALS.split(", ")]
    table = spark.createDataFrame([tuple(r.get(n) for n, _ in names) for r in text], ", ".join(f"{n} string" for n, _ in names))
    return {r.offer_id: r for r in bidding.run(table.select(*[F.col(n).cast(t).alias(n) for n, t in names])).collect()}


def test_each_guard_blocks_a_raise(spark):
    cases = {None: {}, "MANUAL_LOCK": {"locked": True}, "CAMPAIGN_INACTIVE": {"campaign_status": "PAUSED"},
             "STALE_ADVERTISING_DATA": {"hours_since_decision": 49}, "STOCK_OUT": {"stock_days": 0}, "LOW_STOCK": {"stock_days": 6}, "ECONOMY": {"margin_pct": 0},
             "FREQUENCY": {"hours_since_decision": 3.9}, "DRR_CEILING": {"drr_pct": 31}, "DAILY_SPEND_LIMIT": {"day_spend": 100}, "VOLATILITY": {"recent_changes": 3},
             "COMPETITIVENESS": {"competitive_bid": 660}}
    found = decided(spark, cases.values())
    assert [found[i].blocked_by for i in range(len(cases))] == [*cases]
    assert (found[0].decision, found[0].target_bid) == ("BID_UP", 1100)
    assert all((r.proposed, r.decision, r.target_bid) == ("BID_UP", "HOLD", 1000) for i, r in found.items() if i)


def test_cuts_pass_guards_and_pauses_end_once_cleared(spark):
    paused = {"bid_before_pause": 700, "pause_reason": "STOCK_OUT"}
    found = decided(spark, [{"drr_pct": 60, "locked": True}, paused, paused | {"stock_days": 0}, paused | {"pause_reason": "NEGATIVE_MARGIN"},
                            paused | {"pause_reason": "NEGATIVE_MARGIN", "margin_pct": -1}, paused | {"pause_reason": "DRR_CRITICAL"},
                            {"advert_id": None, "current_bid": None}, {"strategy": "LIQUIDATION", "stock_days": 0}])
    assert (found[0].decision, found[0].blocked_by) == ("BID_DOWN", "MANUAL_LOCK")
    assert [(found[i].decision, found[i].target_bid) for i in (1, 3)] == [("RESUME", 700)] * 2
    assert found[2].decision == found[4].decision == found[6].decision == "HOLD" and found[5].decision == "BID_UP"
    assert (found[7].decision, found[7].pause_reason) == ("PAUSE", "STOCK_OUT")


def test_launch(spark):
    new = {"strategy": "LAUNCH", "current_bid": None}
    found = decided(spark, [new | {"params": '{"starting_bid": 300}', "competitive_bid": 500}, new | {"competitive_bid": 500}, new, new | {"competitive_bid": 0},
                            {"strategy": "LAUNCH", "drr_pct": 31}, {"strategy": "LAUNCH", "drr_pct": 31, "hours_since_decision": 168}, {"strategy": "LAUNCH", "hours_since_decision": 168, "clicks": 49}])
    assert [(found[i].proposed, found[i].target_bid) for i in range(5)] == [("BID_UP", 300), ("BID_UP", 500), ("HOLD", None), ("HOLD", None), ("BID_DOWN", 900)]
    assert [found[i].propose_strategy for i in (4, 5, 6)] == [None, "ECONOMY_HOLD", None] and found[5].decision == "HOLD"


@pytest.fixture(scope="module")
def runs(spark):
    def decision(offer, kind, hours, bid=100, target=None, reason=None, drr=None, at_max=False):
        return (hours * 100 + offer, offer, 1, kind, bid, target, reason, drr, at_max, NOW - timedelta(hours=hours))

    lock = [(1, 5, 1, 90, None, NOW - timedelta(9), None), (2, 6, 1, 90, None, NOW - timedelta(9), NOW), (3, 7, 1, 90, None, NOW - timedelta(9), NOW + timedelta(1))]
    quotes = [(1, 1, 80, NOW - timedelta(3)), (1, 1, 70, NOW - timedelta(2)), (1, 1, 60, NOW + timedelta(1))]
    return spark.createDataFrame([
        (1, 1, 1, "COMPLETED", NOW - timedelta(hours=30), NOW, [decision(1, "BID_UP", 30, 100, 110), decision(2, "PAUSE", 30, None, None, "STOCK_OUT"), decision(3, "PAUSE", 30, 90, None, "DRR_CRITICAL")], lock, quotes),
        (2, 1, 1, "COMPLETED", NOW - timedelta(hours=20), NOW, [decision(1, "BID_DOWN", 20, 110, 99), decision(2, "HOLD", 20, None), decision(3, "RESUME", 20, 90, 90)], [], []),
        (3, 1, 1, "FAILED", NOW - timedelta(hours=10), NOW, [], [], []),
        (4, 1, 1, "COMPLETED", NOW - timedelta(hours=40), NOW, [decision(2, "BID_UP", 40, 70, 77)], [], []),
        (5, 2, 1, "COMPLETED", NOW - timedelta(hours=50), NOW, [decision(i, "HOLD", 50, at_max=i < 24) for i in range(20, 25)], [], []),
        (6, 3, 1, "COMPLETED", NOW - timedelta(days=9), NOW, [decision(30, "BID_UP", 216)], [], []),
    ], BID_RUNS)


def test_history_of_each_listing(spark, runs):
    found = {r.offer_id: r for r in bid_history.last_decisions(bid_history.decisions(runs), ts_lit(AS_OF)).collect()}
    assert (found[1].hours_since_decision, found[1].recent_changes, found[1].pause_reason) == (20, 2, None)
    assert (found[2].pause_reason, found[2].bid_before_pause) == ("STOCK_OUT", 77)  # holding doesn't end a pause
    assert found[3].pause_reason is None and found[30].recent_changes == 0
    assert {r.offer_id for r in bid_history.locked_offers(runs, ts_lit(AS_OF)).collect()} == {5, 7}
    assert [tuple(r) for r in bid_history.competitive_bids(runs, ts_lit(AS_OF)).collect()] == [(1, 70)]


def test_health_and_dashboard(spark, runs):
    policies = spark.createDataFrame([(i, 1, "BID", "GROWTH", "FULL_AUTO", "ACTIVE") for i in (1, 2, 3, 4)], "policy_id long, workspace_id long, kind string, strategy string, mode string, status string")
    health = {r.policy_id: tuple(r)[1:] for r in bid_history.policy_health(runs, policies, ts_lit(AS_OF)).collect()}
    assert health == {1: (7, False, False, True), 2: (5, False, True, False), 3: (1, True, False, False), 4: (0, False, False, False)}
    managed = spark.createDataFrame([(1, 1), (2, 1), (9, 2)], "offer_id long, policy_id long")
    row = bid_history.dashboard(runs, policies, managed, ts_lit(AS_OF)).first()
    assert (row.managed_offers, row.runs, row.failed_runs, row.raises, row.cuts, row.resumes) == (3, 5, 1, 2, 1, 1)

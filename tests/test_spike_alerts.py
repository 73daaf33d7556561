"""Spike alerts against a day-by-day walk over made-up revenue."""

import datetime
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake.operators import quality


def test_alerts_match_a_walk_over_the_days(spark):
    chance = random.Random(2)
    first = datetime.date(2024, 1, 1)
    rows = [(c, first + datetime.timedelta(days=d), Decimal(chance.choice([90, 100, 110, 250, 270, 320, 500]))) for c in (1, 2) for d in range(120) if chance.random() < 0.9]
    entries = spark.createDataFrame(rows, "connection_id long, finance_date date, revenue_amount decimal(18,2)").withColumns(
        {"logistics_cost_amount": F.lit(0).cast("decimal(18,2)"), "refund_amount": F.lit(0).cast("decimal(18,2)")})
    expected = []
    days = quality.measure_baselines(entries).orderBy("connection_id", "day").collect()
    for connection in (1, 2):
        alert = None
        for r in (d for d in days if d.connection_id == connection):
            if alert is None and r.value > 3 * r.baseline:
                alert = [connection, r.day, None, r.value]
                expected.append(alert)
            elif alert and r.value <= Decimal("2.4") * r.baseline:
                alert[2] = r.day
                alert = None
            elif alert:
                alert[3] = max(alert[3], r.value)
    found = quality.spike_alerts(entries).orderBy("connection_id", "opened_on").collect()
    assert [[r.connection_id, r.opened_on, r.closed_on, r.peak_value] for r in found] == expected and len(expected) > 3

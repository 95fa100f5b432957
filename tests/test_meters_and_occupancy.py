"""Refunds, charges sent again and trips under way, against plain loops over the same rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from helpers import rows_of
from tripaudit.operators import billing, occupancy
from tripaudit.schemas import METER_MESSAGES
from tripaudit.sources.meters import read_messages

START = datetime(2025, 3, 1, 10, 30)


def _messages(spark, rows):
    return spark.createDataFrame(rows, METER_MESSAGES)


def _refunds_by_hand(messages):
    free, out = {}, []
    for m in sorted(messages, key=lambda m: (m.sent_at, m.message_id)):
        stack = free.setdefault((m.vendor_id, m.pickup_loc, m.dropoff_loc, round(abs(m.total_amount) * 100)), [])
        if m.total_amount > 0:
            stack.append(m.message_id)
        elif m.total_amount < 0:
            out.append((m.message_id, stack.pop() if stack else None, round(-m.total_amount, 2)))
    return sorted(out)


def _made_up_messages(n, seed):
    """Made up: charges and refunds of few routes and amounts over some hours, so that many fit."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        amount = draw.choice([12.5, 12.5, 70.0]) * draw.choice([1, 1, -1])
        sent = START + timedelta(minutes=draw.randrange(600))
        start = sent - timedelta(seconds=draw.randrange(900, 1500))
        rows.append((i, sent, draw.choice([1, 2]), 237, draw.choice([5, 5, 5, 6]), start,
                     start + timedelta(seconds=draw.randrange(300, 500)), 1.0, abs(amount) - draw.choice([0, 0.5, 1]),
                     amount))
    return rows


def test_refunds_take_the_latest_free_charge(spark, data_dir):
    for messages in (_messages(spark, _made_up_messages(1500, 1)), _messages(spark, _made_up_messages(40, 2)),
                     read_messages(spark, f"{data_dir}/sf0.01"), read_messages(spark, f"{data_dir}/odd")):
        found = [tuple(r) for r in billing.refund_matches(messages.repartition(7)).collect()]
        expected = _refunds_by_hand(messages.collect())
        assert sorted(found, key=lambda r: r[0]) == expected and expected
    assert billing.refund_matches(messages.limit(0)).count() == 0


def _trips_by_hand(messages):
    """Groups of charges that look like one trip, with what no refund has cancelled."""
    charges = [m for m in messages if m.total_amount > 0 and m.pickup_time and m.dropoff_time]
    lead = {m.message_id: m.message_id for m in charges}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    pairs = set()
    for a in charges:
        for b in charges:
            if a.message_id < b.message_id and a[2:5] == b[2:5] \
                    and abs(a.pickup_time - b.pickup_time) <= timedelta(seconds=120) \
                    and abs(a.dropoff_time - b.dropoff_time) <= timedelta(seconds=120) \
                    and abs(round(100 * a.fare_amount) - round(100 * b.fare_amount)) <= 100:
                pairs.add((a.message_id, b.message_id))
                x, y = sorted((top(a.message_id), top(b.message_id)))
                lead[y] = x
    gone = {c for _, c, _ in _refunds_by_hand(messages)}
    groups = {}
    for m in sorted(charges, key=lambda m: (m.sent_at, m.message_id)):
        if m.message_id not in gone:
            groups.setdefault(top(m.message_id), []).append(m.total_amount)
    return pairs, sorted((t, len(c), round(sum(c), 2), round(sum(c[:-1]), 2)) for t, c in groups.items() if len(c) > 1)


def test_charges_sent_again_and_billed_twice(spark, data_dir):
    for messages in (_messages(spark, _made_up_messages(700, 3)), read_messages(spark, f"{data_dir}/sf0.001")):
        pairs, billed = _trips_by_hand(messages.collect())
        found = billing.resent_trips(messages)
        assert {(r.first_id, r.second_id) for r in found.collect()} == pairs and found.count() == len(pairs)
        result = billing.double_billing(messages, found, billing.refund_matches(messages))
        assert rows_of(result) == billed


def test_trips_under_way_over_days_gaps_and_odd_times(spark):
    def at(text):
        return datetime.fromisoformat(text)

    trips = [(at("2025-01-31 23:58:30"), at("2025-02-02 00:01:00")), (at("2025-02-01 12:00:00"), at("2025-02-01 12:01:00")),
             (at("2025-02-01 12:00:00"), at("2025-02-01 12:00:00.000001")), (at("2025-02-01 12:00:01"), at("2025-02-01 12:00:59")),
             (at("2002-06-01 00:00:00"), at("2002-06-01 00:02:00")), (at("2025-02-01 12:00:00"), None),
             (at("2025-02-01 13:00:00"), at("2025-02-01 12:00:00"))]
    df = spark.createDataFrame(trips, "pickup_time timestamp_ntz, dropoff_time timestamp_ntz")
    expected = {}
    for start, end in trips:
        minute = start.replace(second=0, microsecond=0)
        while end and minute < end:
            if minute >= start:
                expected[minute] = expected.get(minute, 0) + 1
            minute += timedelta(minutes=1)
    found = occupancy.trips_under_way(df)
    assert {r.minute: r.trips for r in found.collect()} == expected and found.count() == len(expected)
    assert occupancy.trips_under_way(df.where(F.lit(False))).count() == 0

"""Live takeover alerts equal the batch form for any batches and after a retry. All logins are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from eventide.plans.logins import drop_redeliveries, place_changes, placed_logins
from eventide.schemas import LOGIN_MESSAGES
from eventide.streaming import takeover
from eventide.streaming.takeover import AccountTakeoverStream


def test_equal_to_the_batch_form(spark, scratch):
    draws, rows = random.Random(8), []
    for i in range(120):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=11 * i)
        body = json.dumps({"id": str(i), "userId": draws.choice(["u", "u", "v", "V", None]), "address": draws.choice(["Oslo", "oslo", "Rome", None]),
                           "loginTime": (at - dt.timedelta(minutes=draws.randrange(90))).strftime("%b %d, %Y %I:%M:%S %p")})
        known = {"delivery_seq": i, "delivered_at": at, "body": draws.choice([body] * 9 + ["{broken"]),
                 "correlation_id": draws.choice([None, f"c{i}", f"c{i}", f"c{i - 2}"])}
        rows.append(tuple(known.get(field.name) for field in LOGIN_MESSAGES))
    expected = sorted(map(tuple, place_changes(placed_logins(drop_redeliveries(spark.createDataFrame(rows, LOGIN_MESSAGES)))).collect()))
    assert len(expected) > 10
    for cuts in ([120], [1, 40, 41, 120]):
        start = 0
        for number, end in enumerate(cuts):
            for _ in range(2 if number == 1 else 1):  # the second time as a retry after a restart
                job = AccountTakeoverStream(spark, f"{scratch}/{len(cuts)}/alerts", f"{scratch}/{len(cuts)}/state", buckets=4)
                job.process(spark.createDataFrame(rows[start:end], LOGIN_MESSAGES), number)
            start = end
        assert sorted(map(tuple, job.alerts().collect())) == expected


def test_bodies_are_decoded_before_any_condition_on_them(spark, scratch, monkeypatch):
    def message(seq, user, place, body=None):
        at = dt.datetime(2026, 1, 1, 12, seq)
        body = body or json.dumps({"id": str(seq), "userId": user, "address": place, "loginTime": at.strftime("%b %d, %Y %I:%M:%S %p")})
        known = {"delivery_seq": seq, "delivered_at": at, "body": body}  # no correlation id, so copies are kept
        return tuple(known.get(field.name) for field in LOGIN_MESSAGES)

    plans = []

    def watched(logins):
        plans.append(logins._jdf.queryExecution().executedPlan().toString())
        return place_changes(logins)

    monkeypatch.setattr(takeover, "place_changes", watched)
    job = AccountTakeoverStream(spark, f"{scratch}/alerts", f"{scratch}/state", buckets=4)
    first = [message(1, "u", "Oslo"), message(2, "u", None), message(3, None, "Rome"), message(4, "", "Rome"), message(5, "u", "Rome", "{broken")]
    twice = [message(6, "u", "Rome")] * 2
    for number, rows in enumerate([first, [], twice, [message(7, "u", "Oslo"), message(8, "", "rome")]]):
        job.process(spark.createDataFrame(rows, LOGIN_MESSAGES), number)
    assert sorted((r.delivery_seq, r.previous_seq) for r in job.alerts().collect()) == [(6, 1), (7, 6), (8, 4)]
    assert "from_json" in plans[0]
    # A condition on a field that is not stored would decode the body again.
    assert not [line for plan in plans for line in plan.splitlines() if "Filter" in line and "from_json" in line]

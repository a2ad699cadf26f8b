"""Trailing windows over counts per second, and the delays devices need, against direct enumerations."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.fixtures import at
from vigil.operators.watermark_delays import watermark_delay_by_device
from vigil.sources.log_records import ENVELOPE_SCHEMA, typed_events_b

FUNCTIONS = {"SUM": sum, "MAX": max, "MIN": min, "AVG": lambda v: (Decimal(sum(v)) / len(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP)}


@pytest.mark.parametrize("busy", [0.5, 0.95])
def test_delays_equal_a_full_sort(spark, busy):
    rng = random.Random(9)
    sent = []
    for offset in range(3000):
        arrival = rng.randrange(200 * 60_000)
        late = rng.choice([0, 100, 3000]) if rng.random() < 0.9 else rng.randrange(3 * 86_400_000)
        sent.append((offset, at(0) + arrival, at(0) + arrival - late, "busy" if rng.random() < busy else rng.choice(["b", "", None])))
    rows = [(None, json.dumps({"receiveTime": t, "deviceIp": device}), "t", 0, offset, dt.datetime.fromtimestamp(arrival / 1000)) for offset, arrival, t, device in sent]
    got = {r["deviceIp"]: (r["events"], r["delay99"], r["delay100"]) for r in watermark_delay_by_device(
        typed_events_b(spark.createDataFrame(rows + rows[:50], ENVELOPE_SCHEMA), distinct=False)).collect()}
    newest, front, needed = {}, None, defaultdict(list)
    for _, arrival, t, _ in sent:
        newest[arrival // 60_000] = max(t, newest.get(arrival // 60_000, t))
    fronts = {}
    for minute in sorted(newest):
        fronts[minute] = front
        front = max(newest[minute], front or newest[minute])
    for _, arrival, t, device in sent:
        before = fronts[arrival // 60_000]
        needed[device].append(0 if before is None else max(0, before - (t // 60_000 + 1) * 60_000 + 1))
    assert got == {device: (len(n), sorted(n, reverse=True)[len(n) // 100], max(n)) for device, n in needed.items()}

"""Small inputs built by the tests themselves (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from vigil.sources.log_records import ENVELOPE_SCHEMA

# 2024-01-01T00:00:00Z in epoch milliseconds: the origin of the worked cases.
BASE_MS = 1_704_067_200_000


def at(seconds: float) -> int:
    return BASE_MS + int(round(seconds * 1000))


def records(spark, members: list[dict], arrival_s: list[float] | None = None, topic="t"):
    """Topic records whose values are the given JSON objects, one partition, offsets 0.."""
    rows = []
    for i, m in enumerate(members):
        arrival = at(arrival_s[i]) if arrival_s else at(0)
        ts = dt.datetime.fromtimestamp(arrival / 1000, dt.timezone.utc)
        rows.append((None, json.dumps(m), topic, 0, i, ts))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def rule(rule_id="r1", field="amt", function="SUM", op="GREATER_EQUAL", limit=0, minutes=1,
         keys=("srcIp",), conditions=None, state="ACTIVE"):
    return {
        "ruleId": rule_id, "ruleState": state, "warnType": "test", "warnName": f"rule {rule_id}",
        "level": "1", "groupingKeyNames": list(keys), "defaultGroupingKeyNames": [],
        "unique": [], "conditionList": conditions or [], "aggregateFieldName": field,
        "aggregatorFunctionType": function, "limitOperatorType": op,
        "limit": Decimal(limit), "windowMinutes": minutes,
    }

"""Rule windows on a worked case and against a brute-force model of the event table."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BASE_MS, at, records, rule
from vigil.operators import alerts as A
from vigil.operators.matching import match_rules, rule_parameters
from vigil.plans import rule_queries
from vigil.sources.log_records import timed_events

# (seconds, value) of one key, window 60 s
CASE = [(0.1, 10), (0.7, 10), (30, 5), (60.4, 20), (61, 1), (200, 7)]


def _matches(spark, r):
    recs = records(spark, [{"startTime": at(t), "srcIp": "10.0.0.1", "amt": v} for t, v in CASE])
    return match_rules(timed_events(recs), [r]), rule_parameters(spark, [r])


def _windows(spark, r, **kw):
    m, p = _matches(spark, r)
    w = A.window_values(m, p, **kw)
    return {int(row["sec"] - BASE_MS // 1000): row for row in w.collect()}


@pytest.mark.parametrize("function,expected", [
    ("SUM", {0: 45, 30: 26, 60: 21, 61: 1, 200: 7}),
    ("MIN", {0: 5, 30: 1, 60: 1, 61: 1, 200: 7}),
    ("MAX", {0: 20, 30: 20, 60: 20, 61: 1, 200: 7}),
    ("AVG", {0: Decimal("11.25"), 30: Decimal("8.666667"), 60: Decimal("10.5"), 61: 1, 200: 7}),
])
def test_forward_windows(spark, function, expected):
    got = _windows(spark, rule(function=function))
    assert {k: v["value"] for k, v in got.items()} == {k: Decimal(v) for k, v in expected.items()}
    assert {k: v["wN"] for k, v in got.items()} == {0: 4, 30: 3, 60: 2, 61: 1, 200: 1}


def test_count_rule_peak_per_second(spark):
    got = _windows(spark, rule(field="COUNT", function="MAX"))
    assert {k: int(v["value"]) for k, v in got.items()} == {0: 2, 30: 1, 60: 1, 61: 1, 200: 1}


def test_distinct_values_per_second(spark):
    got = _windows(spark, rule(), distinct=True)
    assert {k: (v["wN"], int(v["value"])) for k, v in got.items()}[0] == (3, 35)
    assert {k: (v["wN"], int(v["value"])) for k, v in got.items()}[30] == (3, 26)


def test_consume_once_windows(spark):
    got = _windows(spark, rule(field="COUNT"), consume_once=True)
    assert {k: int(v["value"]) for k, v in got.items()} == {0: 4, 30: 1, 200: 1}


def test_trailing_window_counts(spark):
    m, p = _matches(spark, rule(field="COUNT"))
    got = sorted((r["endTime"], r["count"]) for r in A.trailing_alerts(m, p).collect())
    assert [c for _, c in got] == [1, 2, 3, 3, 3, 1]


def test_threshold_and_alert_columns(spark):
    m, p = _matches(spark, rule(field="COUNT", op="GREATER_EQUAL", limit=2))
    alerts = A.rule_alerts(m, p).collect()
    assert sorted(int(a["startTime"].timestamp()) - BASE_MS // 1000 for a in alerts) == [0, 30, 60]
    for a in alerts:
        assert a["handleStatus"] == 0 and a["keyFields"] == {"srcIp": "10.0.0.1"}
        assert len(a["mark"]) == 64
    assert len({a["mark"] for a in alerts}) == len(alerts)


def _brute_force(matches, params):
    """Forward windows of every rule and key by direct enumeration."""
    by_key = defaultdict(list)
    for m in matches:
        by_key[(m["ruleId"], tuple(m["groupKey"]))].append(
            (int(m["startTime"].timestamp() // 1), m["value"]))
    out = {}
    for (rid, key), items in by_key.items():
        p = params[rid]
        w = p["windowSeconds"]
        seconds = defaultdict(list)
        for s, v in items:
            seconds[s].append(v)
        for s in seconds:
            inside = [x for t in range(s, s + w + 1) for x in seconds.get(t, [])] \
                if w < 5000 else [x for t, vs in seconds.items() if s <= t <= s + w for x in vs]
            if p["countRule"]:
                counts = [len(vs) for t, vs in seconds.items() if s <= t <= s + w]
                vals = [Decimal(c) for c in counts]
            else:
                vals = inside
            fn = p["function"]
            value = {"SUM": sum(vals), "MIN": min(vals), "MAX": max(vals),
                     "AVG": (sum(vals) / len(vals)).quantize(Decimal("0.000001"))}[fn]
            out[(rid, key, s)] = (len(vals), value)
    return out


def test_all_stored_rules_against_brute_force(spark, small):
    from vigil.plans.inputs import enabled_rule_rows, records as stored_records
    from vigil.operators.matching import active_rules
    rules = active_rules(enabled_rule_rows(spark, small))
    matches = match_rules(timed_events(stored_records(spark, small)), rules)
    params_df = rule_parameters(spark, rules)
    windows = A.window_values(matches, params_df).collect()
    params = {r["ruleId"]: r.asDict() for r in params_df.collect()}
    expected = _brute_force(matches.collect(), params)
    got = {(w["ruleId"], tuple(w["groupKey"]), w["sec"]): (w["wN"], w["value"]) for w in windows}
    assert got == expected


def test_alert_laws(spark, small):
    alerts = rule_queries.rule_alerts(spark, small)
    orders = rule_queries.work_orders(spark, small)
    assert alerts.select("mark").distinct().count() == alerts.count()
    assert {r["mark"] for r in orders.collect()} == {r["mark"] for r in alerts.collect()}
    summary = rule_queries.rule_alert_summary(spark, small)
    assert summary.agg(F.sum("alerts")).first()[0] == alerts.count()

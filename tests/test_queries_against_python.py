"""Queries over the stored tables against the same results worked out record by record in Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from vigil.plans import  rule_queries, source_queries
from vigil.plans.inputs import enabled_rule_rows

INTEGERS = {"EQUAL": "__eq__", "NOT_EQUAL": "__ne__", "GREATER": "__gt__", "LESS": "__lt__", "GREATER_EQUAL": "__ge__", "LESS_EQUAL": "__le__"}
TEXTS = {"EQUAL_STR": lambda t, v: t == v, "NOT_EQUAL_STR": lambda t, v: t != v, "CONTAIN_STR": lambda t, v: v in t, "NOT_CONTAIN_STR": lambda t, v: v not in t}


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def number(value) -> Decimal | None:
    try:
        found = Decimal(value.strip()) if value is not None else None
        return found if found is None or found.is_finite() else None
    except InvalidOperation:
        return None


def holds(condition, members) -> bool:
    operator, found = condition["operatorType"], members.get(condition["fieldName"])
    if operator is None:
        return True
    if operator in TEXTS:
        return found is not None and TEXTS[operator](found, condition["value"])
    value = number(found)
    return value is not None and getattr(int(value), INTEGERS[operator])(int(condition["value"]))


def key_names(rule):
    return rule["groupingKeyNames"] + rule["defaultGroupingKeyNames"]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(spark, folder):
    """``(topic, partition, offset) -> members as text`` of every record that holds a JSON object."""
    found = {}
    for r in spark.read.parquet(f"{folder}/log_records.parquet").collect():
        try:
            value = json.loads(r["value"] or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            found[r["topic"], r["partition"], r["offset"]] = {k: text(v) for k, v in value.items()}
    return found


def start(members) -> int | None:
    value = number(members.get("startTime"))
    return None if value is None else int(value)


@pytest.fixture(scope="module")
def matches(spark, folder, events):
    """``(record, rule id) -> (start in milliseconds, group key)`` of every match of an active rule."""
    found = {}
    for rule in (r for r in enabled_rule_rows(spark, folder) if r["ruleState"] == "ACTIVE"):
        for record, members in events.items():
            value = members.get(rule["aggregateFieldName"])
            readable = rule["aggregateFieldName"] in ("COUNT", "COUNT_WITH_RESET") or value is None or number(value) is not None
            if start(members) is not None and readable and all(holds(c, members) for c in rule["conditionList"]):
                key = tuple(v if v and v.strip() else None for v in (members.get(n) for n in key_names(rule)))
                found[record, rule["ruleId"]] = start(members), key
    return found


def record(r):
    return r["topic"], r["partition"], r["offset"]


def test_extracted_fields(spark, folder, events):
    def amount(value):
        if value is not None and not value.strip():
            return Decimal(0)
        found = number(value)
        return None if found is None else found.quantize(Decimal("0.000001"), ROUND_HALF_UP)

    got = {record(r): (r["srcIp"], r["dstPort"], r["up"], r["eventType"]) for r in source_queries.extract_fields(spark, folder).collect()}
    port = lambda m: None if number(m.get("dstPort")) is None else int(number(m["dstPort"]))
    assert got == {k: (m.get("srcIp"), port(m), amount(m.get("up")), m.get("eventType")) for k, m in events.items()}


def test_events_that_meet_a_condition_list(spark, folder, events):
    for rule in [r for r in enabled_rule_rows(spark, folder) if len(r["conditionList"]) > 1][:3]:
        got = {record(r) for r in source_queries.filter_conditions(spark, folder, rule["conditionList"]).collect()}
        assert got == {k for k, m in events.items() if all(holds(c, m) for c in rule["conditionList"])}


def test_match_trace_and_matches_per_event(spark, folder, events, matches):
    rules = {r["ruleId"]: key_names(r) for r in enabled_rule_rows(spark, folder)}
    got = {(record(r), r["ruleId"]): r["traceKey"] for r in rule_queries.rule_match_trace(spark, folder).collect()}
    assert got == {(k, rule): "{warnRuleId=" + rule + "".join(f";{n}={v or ''}" for n, v in zip(rules[rule], key)) + "}" for (k, rule), (_, key) in matches.items()}
    per_event = Counter(k for k, _ in matches)
    counted = {record(r): r["rulesMatched"] for r in rule_queries.rules_matched_per_event(spark, folder).collect()}
    assert counted == {k: per_event[k] for k, m in events.items() if start(m) is not None}


def test_load_of_rule_keys(spark, folder, matches):
    keys, seconds = defaultdict(Counter), defaultdict(set)
    for (_, rule), (at, key) in matches.items():
        keys[rule][key] += 1
        seconds[rule].add((key, at // 1000))
    got = {r["ruleId"]: (r["matches"], r["groupKeys"], r["topKeyMatches"], r["activeSeconds"]) for r in rule_queries.rule_key_load(spark, folder).collect()}
    assert got == {rule: (sum(c.values()), len(c), max(c.values()), len(seconds[rule])) for rule, c in keys.items()}


def test_event_and_word_bursts(spark, folder, events):
    times = defaultdict(list)
    for members in events.values():
        if start(members) is not None and (members.get("srcIp") or "").strip():
            times[members["srcIp"]].append(start(members))
    expected = {}
    for k, m in events.items():
        if start(m) is not None and (m.get("srcIp") or "").strip():
            near = sum(start(m) - 10_000 <= t <= start(m) for t in times[m["srcIp"]])
            if near > 5:
                expected[k] = near
    assert {record(r): r["count"] for r in source_queries.event_bursts(spark, folder).collect()} == expected
    words = [(r["line_id"], r["position"], r["word"], r["received_at"]) for r in source_queries.split_words(spark, folder)
             .join(spark.read.parquet(f"{folder}/word_lines.parquet"), "line_id").collect()]
    heard = defaultdict(list)
    for _, _, word, at in words:
        heard[word].append(at)
    span = dt.timedelta(seconds=10)
    near = {(line, place): sum(at - span <= t <= at for t in heard[word]) for line, place, word, at in words}
    assert {(r["line_id"], r["position"]): r["count"] for r in source_queries.word_bursts(spark, folder).collect()} == {k: n for k, n in near.items() if n > 5}


def test_alert_reports_add_up(spark, folder):
    alerts = rule_queries.rule_alerts(spark, folder).collect()
    minutes = Counter(int(a["endTime"].timestamp()) // 60 for a in alerts)
    assert {int(r["minute"].timestamp()) // 60: r["alerts"] for r in rule_queries.alert_rate_per_minute(spark, folder).collect()} == minutes
    severity = {"0": "INFO", "1": "LOW", "2": "MIDDLE", "3": "HIGH"}
    assert {r["docId"]: r["severity"] for r in rule_queries.to_index_documents_query(spark, folder).collect()} == {a["mark"]: severity.get(a["level"]) for a in alerts}

"""Rule evaluation queries over the stored event topic and rule table."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import alerts as A
from vigil.operators.incidents import alert_incidents as _alert_incidents
from vigil.operators.reset_counts import count_with_reset_alerts as _count_with_reset
from vigil.operators.matching import (RuleProgram, active_rules, match_rules,
                                      rule_parameters, rule_value_rejects)
from vigil.operators.rule_windows import FRAME_KEY, RULE_KEY, epoch_second, second_partials, with_frame_key
from vigil.operators.trailing_counts import trailing_count_alerts
from vigil.plans.inputs import enabled_rule_rows, records, stored_rules
from vigil.session import new_work_dir
from vigil.sinks.index_documents import document_table, to_index_documents
from vigil.sinks.stored import stored
from vigil.sources import rules as R
from vigil.sources.log_records import RECORD_KEY, distinct_records, events, timed_events


def _evaluation(spark: SparkSession, folder: str, rules: list[dict] | None = None):
    rules = active_rules(rules if rules is not None else enabled_rule_rows(spark, folder))
    matches = match_rules(timed_events(records(spark, folder)), rules)
    return matches, rule_parameters(spark, rules)


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_rules(stored_rules(spark, folder))


def load_enabled_rules(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_enabled_rules(stored_rules(spark, folder))


def match_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    matches, _ = _evaluation(spark, folder)
    return matches.select(*RECORD_KEY, "ruleId", "startTime", "groupKey", "value")


def rule_value_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    rules = active_rules(enabled_rule_rows(spark, folder))
    return rule_value_rejects(timed_events(records(spark, folder)), rules)


def rule_second_partials(spark: SparkSession, folder: str) -> DataFrame:
    matches, _ = _evaluation(spark, folder)
    return second_partials(matches).select(
        "ruleId", "groupKey", F.timestamp_seconds("sec").alias("second"),
        "n", "sum", "min", "max", "nDistinct")


def rule_window_values(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    return A.window_table(A.window_values(matches, params))


def rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    return A.rule_alerts(matches, params)


def rule_alerts_distinct_per_second(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    return A.rule_alerts(matches, params, distinct=True)


def rule_alerts_consume_once(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    return A.rule_alerts(matches, params, consume_once=True)


def rule_alerts_as_shipped(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    return A.rule_alerts(matches, params, distinct=True, consume_once=True)


def work_orders(spark: SparkSession, folder: str) -> DataFrame:
    return A.work_orders(rule_alerts(spark, folder))


def rule_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.rule_alert_summary(rule_alerts(spark, folder))


def alert_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_rate_per_minute(rule_alerts(spark, folder))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping alerts of one rule and group key as single incidents."""
    matches, params = _evaluation(spark, folder)
    return _alert_incidents(A.window_values(matches, params))


def alert_evidence(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    return A.alert_evidence(A.rule_alerts(matches, params), matches, params)


def to_index_documents_query(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Deliver a document for every alert to the table under ``root``; returns the stored documents."""
    table = document_table(spark, root or new_work_dir(spark, "alert-documents"))
    documents = to_index_documents(rule_alerts(spark, folder))
    if table.folders():
        documents = stored(documents, "new-documents")
        table.change(table.next_run(), replaced=documents)
    else:  # a first delivery has nothing to replace, so its documents are written once
        table.change(table.next_run(), added=documents)
    found = table.read()
    return found if found is not None else documents


# The single rule behind the daily IPS-source report.
IPS_SOURCES_RULE = {
    "ruleId": "ips_sources_daily", "ruleState": "ACTIVE", "warnType": None,
    "warnName": "IPS sources in 24 hours", "level": None,
    "groupingKeyNames": ["srcIp"], "defaultGroupingKeyNames": [], "unique": [],
    "conditionList": [{"fieldName": "logType", "operatorType": "EQUAL_STR", "value": "ips"}],
    "aggregateFieldName": "COUNT", "aggregatorFunctionType": "SUM",
    "limitOperatorType": "GREATER_EQUAL", "limit": Decimal(3), "windowMinutes": 1440,
}


def ips_sources_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses with at least three IPS events within any 24 hours."""
    matches, params = _evaluation(spark, folder, [IPS_SOURCES_RULE])
    alerts = A.rule_alerts(matches, params)
    return alerts.select(F.col("groupKey")[0].alias("srcIp"), "startTime", "endTime", "count")


def rule_alerts_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """At each match, the rule's aggregate over the preceding window in milliseconds."""
    matches, params = _evaluation(spark, folder)
    return A.trailing_alerts(matches, params)


def rule_alerts_trailing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """At each match, the rule's aggregate over the preceding window; counting rules aggregate counts per second."""
    matches, params = _evaluation(spark, folder)
    return trailing_count_alerts(matches, params)


def count_with_reset_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing match counts of COUNT_WITH_RESET rules, reset at every alert."""
    matches, params = _evaluation(spark, folder)
    return _count_with_reset(matches, params)


def rule_match_trace(spark: SparkSession, folder: str) -> DataFrame:
    matches, params = _evaluation(spark, folder)
    m = A.with_parameters(matches, params.select("ruleId", "keyNames"))
    return m.select(*RECORD_KEY, "ruleId", "startTime",
                    A.render_group_key(F.col("ruleId"), F.col("keyNames"),
                                       F.col("groupKey")).alias("traceKey"))


def rule_key_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: matches, distinct keys, busiest key and active (key, second) pairs."""
    matches, _ = _evaluation(spark, folder)
    # keys are only counted, so one text for each is shuffled instead of the wider array
    keyed = with_frame_key(matches.select(*RULE_KEY, epoch_second(F.col("startTime")).alias("sec")), RULE_KEY)
    per_second = keyed.groupBy("ruleId", FRAME_KEY, "sec").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_second.groupBy("ruleId", FRAME_KEY).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("seconds"))
    return per_key.groupBy("ruleId").agg(
        F.sum("n").alias("matches"), F.count(F.lit(1)).alias("groupKeys"),
        F.max("n").alias("topKeyMatches"), F.sum("seconds").alias("activeSeconds"))


def rules_matched_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """How many active rules each timed event matched, counted in the same scan."""
    rules = active_rules(enabled_rule_rows(spark, folder))
    program = RuleProgram(rules)
    prepared = distinct_records(program.prepare(timed_events(records(spark, folder)), RECORD_KEY + ["startTime"]))
    counts = []
    for rule in rules:
        field = rule.get("aggregateFieldName")
        valid = F.lit(True)
        if field is not None and field in program.value_fields:
            i = program.value_fields.index(field)
            text, number = F.get(F.col("_vt"), i), F.get(F.col("_v"), i)
            valid = text.isNull() | number.isNotNull()
        counts.append((program.rule_condition(rule) & valid).cast("long"))
    total = sum(counts[1:], counts[0]) if counts else F.lit(0).cast("long")
    return prepared.select(*RECORD_KEY, "startTime", total.alias("rulesMatched"))


def rule_condition_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Events meeting each condition of each enabled rule, and the whole list (position 0)."""
    rules = enabled_rule_rows(spark, folder)
    program = RuleProgram(rules)
    prepared = distinct_records(program.prepare(events(records(spark, folder)), RECORD_KEY))
    specs, flags = [], []
    for rule in rules:
        conds = rule.get("conditionList") or []
        specs.append((rule["ruleId"], 0, None, None, None))
        flags.append(program.rule_condition(rule))
        for i, c in enumerate(conds, start=1):
            specs.append((rule["ruleId"], i, c.get("fieldName"), c.get("operatorType"),
                          c.get("value")))
            flags.append(program.rule_condition({"conditionList": [c]}))
    names = [f"h{i}" for i in range(len(specs))]
    flagged = prepared.select(*[f.cast("int").alias(n) for f, n in zip(flags, names)])
    totals = flagged.agg(*[F.sum(n).cast("long").alias(n) for n in names]) if names else None
    if totals is None:
        return spark.createDataFrame([], "ruleId string, position int, fieldName string, "
                                         "operatorType string, value string, hits bigint")
    rows = F.array(*[F.struct(F.lit(r).cast("string").alias("ruleId"),
                              F.lit(p).cast("int").alias("position"),
                              F.lit(f).cast("string").alias("fieldName"),
                              F.lit(o).cast("string").alias("operatorType"),
                              F.lit(v).cast("string").alias("value"),
                              F.coalesce(F.col(n), F.lit(0)).cast("long").alias("hits"))
                     for (r, p, f, o, v), n in zip(specs, names)])
    return totals.select(F.inline(rows))


# A candidate rule tried when none is given: IPS bursts per source and target.
DEFAULT_CANDIDATE = json.dumps({
    "ruleId": "candidate-ips-burst", "ruleState": "ACTIVE", "warnType": "attack",
    "warnName": "IPS burst", "level": "2", "groupingKeyNames": ["srcIp", "dstIp"],
    "defaultGroupingKeyNames": [], "unique": [],
    "conditionList": [{"fieldName": "logType", "operatorType": "EQUAL_STR", "value": "ips"}],
    "aggregateFieldName": "COUNT", "aggregatorFunctionType": "SUM",
    "limitOperatorType": "GREATER_EQUAL", "limit": 20, "windowMinutes": 10})


def candidate_rule(spark: SparkSession, rule_json: str) -> dict:
    """Validate a candidate rule given as JSON, as a stored row would be; raise on a reason."""
    from vigil.sources.rule_feed import json_rule_columns
    df = spark.createDataFrame([(rule_json,)], "line string")
    parsed = df.select(F.parse_json("line").alias("_json")).select(*json_rule_columns())
    parsed = parsed.withColumn("ruleState", F.lit("ACTIVE"))
    checked = parsed.withColumn("reason", R.rule_reject_reason())
    row = R.normalise_rules(checked).collect()[0].asDict(recursive=True)
    if row["reason"] is not None:
        raise ValueError(f"candidate rule rejected: {row['reason']}")
    if row.get("ruleId") is None or not str(row["ruleId"]).strip():
        raise ValueError("candidate rule rejected: no_id")
    return row


def rule_backtest(spark: SparkSession, folder: str, rule_json: str = DEFAULT_CANDIDATE
                  ) -> DataFrame:
    """Alerts a candidate rule would have raised over the whole event history."""
    rule = candidate_rule(spark, rule_json)
    matches, params = _evaluation(spark, folder, [rule])
    return A.rule_alerts(matches, params)

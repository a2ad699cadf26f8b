"""Stored detection rules: validation and the normalised snapshot that evaluation uses."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.conditions import CONDITION_OPERATORS, NUMERIC_OPERATORS

# Rule states, aggregate functions and the aggregate names that count events.
RULE_STATES = ("ACTIVE", "PAUSE", "DELETE")
AGGREGATE_FUNCTIONS = ("SUM", "AVG", "MIN", "MAX")
COUNT_FIELDS = ("COUNT", "COUNT_WITH_RESET", "COUNT_FLINK", "COUNT_WITH_RESET_FLINK")
RESET_COUNT_FIELDS = ("COUNT_WITH_RESET", "COUNT_WITH_RESET_FLINK")
CONTROL_TYPES = ("CLEAR_STATE_ALL", "CLEAR_STATE_ALL_STOP", "DELETE_RULES_ALL",
                 "EXPORT_RULES_CURRENT")

CONDITION_TYPE = T.ArrayType(T.StructType([
    T.StructField("fieldName", T.StringType()),
    T.StructField("operatorType", T.StringType()),
    T.StructField("value", T.StringType()),
]))

RULE_COLUMNS = ["ruleId", "ruleState", "warnType", "warnName", "level", "groupingKeyNames",
                "defaultGroupingKeyNames", "unique", "conditionList", "aggregateFieldName",
                "aggregatorFunctionType", "limitOperatorType", "limit", "windowMinutes"]


def rule_reject_reason() -> Column:
    """First reason a rule cannot be evaluated, or null; checks in a fixed order."""
    ops = F.array(*[F.lit(o) for o in CONDITION_OPERATORS])
    bad_condition = F.coalesce(F.exists(
        F.col("conditionList"),
        lambda c: c["operatorType"].isNotNull() & ~F.array_contains(ops, c["operatorType"])),
        F.lit(False))
    field = F.col("aggregateFieldName")
    return (F.when(~F.coalesce(F.col("ruleState").isin(*RULE_STATES), F.lit(False)), "bad_state")
            .when(~F.coalesce(F.col("aggregatorFunctionType").isin(*AGGREGATE_FUNCTIONS),
                              F.lit(False)), "bad_function")
            .when(field.isNull() | (F.trim(field) == ""), "no_field")
            .when(~F.coalesce(F.col("limitOperatorType").isin(*NUMERIC_OPERATORS),
                              F.lit(False)), "bad_comparator")
            .when(F.col("limit").isNull(), "no_limit")
            .when(F.col("windowMinutes").isNull() | (F.col("windowMinutes") < 1), "bad_window")
            .when(bad_condition, "bad_condition"))


def validate_rules(stored: DataFrame) -> DataFrame:
    """One row per stored rule: enabled, accepted and the reason it is not."""
    reason = rule_reject_reason()
    return stored.select(
        "ruleId",
        F.coalesce(F.col("enableStatus") == 1, F.lit(False)).alias("enabled"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def normalise_rules(rules: DataFrame) -> DataFrame:
    """Null lists become empty; a key name repeated in the key lists keeps its first place."""
    empty = F.array().cast("array<string>")
    keys = F.array_distinct(F.coalesce(F.col("groupingKeyNames"), empty))
    defaults = F.array_except(F.coalesce(F.col("defaultGroupingKeyNames"), empty), keys)
    return (rules
            .withColumn("groupingKeyNames", keys)
            .withColumn("defaultGroupingKeyNames", defaults)
            .withColumn("unique", F.coalesce(F.col("unique"), empty))
            .withColumn("conditionList",
                        F.coalesce(F.col("conditionList"), F.array().cast(CONDITION_TYPE))))


def load_enabled_rules(stored: DataFrame) -> DataFrame:
    """Enabled, valid stored rules in normal form, whatever their state."""
    usable = stored.where((F.col("enableStatus") == 1) & rule_reject_reason().isNull())
    return normalise_rules(usable).select(*RULE_COLUMNS)


def rule_rows(rules: DataFrame) -> list[dict]:
    """Collect a rule snapshot for compiling; rule tables are small configuration."""
    return [row.asDict(recursive=True) for row in rules.collect()]


def is_count_field(name: str | None) -> bool:
    return name in COUNT_FIELDS


def window_seconds(rule: dict) -> int:
    return int(rule["windowMinutes"]) * 60


# Members that make up a rule's content; an edit changes one of them.
CONTENT_FIELDS = ["ruleId", "warnType", "warnName", "level", "groupingKeyNames",
                  "defaultGroupingKeyNames", "unique", "conditionList", "aggregateFieldName",
                  "aggregatorFunctionType", "limitOperatorType", "limit", "windowMinutes"]
# Separates a rule id from its content hash in internal rule keys.
KEY_SEPARATOR = "\u0001"


def content_hash(rule: dict) -> str:
    body = json.dumps({k: rule.get(k) for k in CONTENT_FIELDS}, sort_keys=True, default=str,
                      ensure_ascii=False)
    return hashlib.sha256(body.encode("utf-8")).hexdigest()[:16]


def content_key(rule: dict) -> str:
    """Rule id plus content hash: state under it survives a pause but not an edit."""
    return f"{rule['ruleId']}{KEY_SEPARATOR}{content_hash(rule)}"

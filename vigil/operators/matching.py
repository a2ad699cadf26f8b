"""Rule matching: events meet rules in one scan of the event table.

Rules are small configuration, so they are collected and compiled into column
expressions. Every event yields an array holding one struct per rule whose conditions
it meets, and ``inline`` turns that into match rows: one scan, however many rules, with
constant folding and whole-stage code generation over the conditions. The rules' window
and threshold parameters travel separately in a small broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.conditions import condition_column
from vigil.functions.reads import VALUE_TYPE, blank_to_null, decimal_of_text, text_read
from vigil.sources.log_records import RECORD_KEY, distinct_records
from vigil.sources.rules import RESET_COUNT_FIELDS, is_count_field

MATCH_TYPE = T.StructType([
    T.StructField("ruleId", T.StringType()),
    T.StructField("groupKey", T.ArrayType(T.StringType())),
    T.StructField("value", T.DecimalType(38, 6)),
    T.StructField("valueText", T.StringType()),
])

# Parameters of a rule needed after matching; small enough to broadcast.
RULE_PARAMETER_SCHEMA = T.StructType([
    T.StructField("ruleId", T.StringType()),
    T.StructField("keyNames", T.ArrayType(T.StringType())),
    T.StructField("windowSeconds", T.LongType()),
    T.StructField("function", T.StringType()),
    T.StructField("countRule", T.BooleanType()),
    T.StructField("resetRule", T.BooleanType()),
    T.StructField("comparator", T.StringType()),
    T.StructField("limit", T.DecimalType(28, 6)),
    T.StructField("warnName", T.StringType()),
    T.StructField("warnType", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("aggregateFieldName", T.StringType()),
])


def key_names(rule: dict) -> list[str]:
    return list(rule.get("groupingKeyNames") or []) + list(rule.get("defaultGroupingKeyNames") or [])


def _condition_key(c: dict) -> tuple:
    return (c.get("fieldName"), c.get("operatorType"), c.get("value"))


class RuleProgram:
    """Rules compiled for one scan of the events.

    Each member the rules read is looked up once and each distinct condition is
    evaluated once, into per-event arrays: ``_c`` (condition flags), ``_k`` (key values,
    blank as null), ``_v`` (aggregate values as decimals) and ``_vt`` (their texts). The
    rules themselves become a small table of indexes into those arrays, joined to the
    events by broadcast with the condition ``forall(condIdx, i -> _c[i])``. The generated
    code therefore stays the same size however many rules there are.
    """

    def __init__(self, rules: Sequence[dict]):
        self.rules = list(rules)
        fields, conds, keys, values = [], [], [], []

        def add(lst, item):
            if item not in lst:
                lst.append(item)

        for r in self.rules:
            for c in r.get("conditionList") or []:
                if c is None or c.get("operatorType") is None:
                    continue
                add(conds, _condition_key(c))
                if c.get("fieldName") is not None:
                    add(fields, c["fieldName"])
            for k in key_names(r):
                add(keys, k)
                add(fields, k)
            f = r.get("aggregateFieldName")
            if f is not None and not is_count_field(f):
                add(values, f)
                add(fields, f)
        self.field_names = fields
        self.condition_keys = conds
        self.key_fields = keys
        self.value_fields = values

    def _text(self, name: str) -> Column:
        return F.col(f"_t{self.field_names.index(name)}")

    def prepare(self, events: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Narrow rows: carried columns plus the flag, key and value arrays."""
        texts = events.select(*carry, *[text_read(n).alias(f"_t{i}")
                                        for i, n in enumerate(self.field_names)])
        flags = [condition_column({"fieldName": f, "operatorType": o, "value": v},
                                  strict=False, reader=self._text)
                 for f, o, v in self.condition_keys]
        keys = [blank_to_null(self._text(n)) for n in self.key_fields]
        values = [decimal_of_text(self._text(n)) for n in self.value_fields]
        texts_v = [self._text(n) for n in self.value_fields]
        arrays = F.struct(
            F.array(*flags).cast("array<boolean>").alias("_c"),
            F.array(*keys).cast("array<string>").alias("_k"),
            F.array(*values).cast(f"array<{VALUE_TYPE}>").alias("_v"),
            F.array(*texts_v).cast("array<string>").alias("_vt"),
        )
        # a generator keeps the arrays computed once, however often rules refer to them
        return texts.select(*carry, F.inline(F.array(arrays)))

    def matched_rules(self) -> Column:
        """Indexes (into the rule table) of the rules whose whole condition list holds."""
        if not self.rules:
            return F.array().cast("array<int>")
        hits = [F.when(self.rule_condition(r), F.lit(i)) for i, r in enumerate(self.rules)]
        return F.filter(F.array(*hits), lambda i: i.isNotNull())

    def condition_indexes(self, conditions) -> list[int]:
        return [self.condition_keys.index(_condition_key(c)) + 1 for c in conditions or []
                if c is not None and c.get("operatorType") is not None]

    def rule_table(self, spark: SparkSession, extra_schema: T.StructType | None = None,
                   extra: Sequence[tuple] | None = None) -> DataFrame:
        """One row per rule: ruleId and its indexes into the per-event arrays."""
        schema = T.StructType([
            T.StructField("ruleIndex", T.IntegerType()),
            T.StructField("ruleId", T.StringType()),
            T.StructField("condIdx", T.ArrayType(T.IntegerType())),
            T.StructField("keyIdx", T.ArrayType(T.IntegerType())),
            T.StructField("valueIdx", T.IntegerType()),
        ] + (list(extra_schema.fields) if extra_schema else []))
        rows = []
        for i, r in enumerate(self.rules):
            f = r.get("aggregateFieldName")
            value_idx = None if f is None or is_count_field(f) else self.value_fields.index(f) + 1
            rows.append((i, r["ruleId"], self.condition_indexes(r.get("conditionList")),
                         [self.key_fields.index(k) + 1 for k in key_names(r)], value_idx)
                        + (tuple(extra[i]) if extra else ()))
        return spark.createDataFrame(rows, schema)

    def rule_condition(self, rule: dict) -> Column:
        """Whether a prepared row meets a rule's whole condition list."""
        idx = self.condition_indexes(rule.get("conditionList"))
        parts = [F.get(F.col("_c"), i - 1) for i in idx]
        return reduce(lambda a, b: a & b, parts, F.lit(True))


# Above this many rules the rule table is still joined, but without a broadcast hint.
BROADCAST_RULE_LIMIT = 100_000


def pair_with_rules(prepared: DataFrame, rule_table: DataFrame, n_rules: int,
                    extra_condition: Column | None = None,
                    program: RuleProgram | None = None) -> DataFrame:
    """Join prepared events with the rules whose conditions they meet; add match columns.

    With the program at hand each event lists the indexes of the rules it meets and the
    rule table joins on that index (a broadcast hash join); otherwise the condition is
    evaluated per (event, rule) pair from the rule's condition indexes.
    """
    table = F.broadcast(rule_table) if n_rules <= BROADCAST_RULE_LIMIT else rule_table
    if program is not None:
        exploded = prepared.select("*", F.explode(program.matched_rules()).alias("ruleIndex"))
        pairs = exploded.join(table, "ruleIndex")
        if extra_condition is not None:
            pairs = pairs.where(extra_condition)
    else:
        cond = F.forall(F.col("condIdx"), lambda i: F.get(F.col("_c"), i - 1))
        if extra_condition is not None:
            cond = cond & extra_condition
        pairs = prepared.join(table, cond, "inner")
    value_text = F.when(F.col("valueIdx").isNotNull(), F.get(F.col("_vt"), F.col("valueIdx") - 1))
    number = F.get(F.col("_v"), F.col("valueIdx") - 1)
    value = F.when(F.col("valueIdx").isNull() | value_text.isNull(), F.lit(1).cast(VALUE_TYPE)) \
             .otherwise(number)
    return (pairs
            .withColumn("groupKey", F.transform("keyIdx", lambda i: F.get(F.col("_k"), i - 1)))
            .withColumn("value", value.cast(VALUE_TYPE))
            .withColumn("valueText", value_text)
            .drop("_c", "_k", "_v", "_vt", "condIdx", "keyIdx", "valueIdx", "ruleIndex"))


def match_candidates(events: DataFrame, rules: Sequence[dict],
                     spark: SparkSession | None = None) -> DataFrame:
    """Every (event, rule) pair whose conditions hold, including unreadable values; record copies counted once."""
    spark = spark or events.sparkSession
    program = RuleProgram(rules)
    # copies of a record go before it meets the rules, as one event can match many of them
    prepared = distinct_records(program.prepare(events, RECORD_KEY + ["startTime"]))
    if not rules:
        return prepared.select(*RECORD_KEY, "startTime", F.lit(None).cast("string").alias("ruleId"),
                               F.array().cast("array<string>").alias("groupKey"),
                               F.lit(None).cast(VALUE_TYPE).alias("value"),
                               F.lit(None).cast("string").alias("valueText")).where(F.lit(False))
    return pair_with_rules(prepared, program.rule_table(spark), len(rules), program=program)


def match_rules(events: DataFrame, rules: Sequence[dict]) -> DataFrame:
    """Matches with a readable aggregate value; record copies counted once."""
    return match_candidates(events, rules).where(F.col("value").isNotNull()).drop("valueText")


def rule_value_rejects(events: DataFrame, rules: Sequence[dict]) -> DataFrame:
    """Matches left out because the aggregate member holds a value that is not a number."""
    by_id = {r["ruleId"]: r.get("aggregateFieldName") for r in rules}
    field = F.create_map(*[x for k, v in by_id.items() for x in (F.lit(k), F.lit(v))]) \
        if by_id else F.create_map().cast("map<string,string>")
    bad = match_candidates(events, rules).where(F.col("value").isNull())
    return bad.select(*RECORD_KEY, "ruleId", F.try_element_at(field, F.col("ruleId")).alias("fieldName"),
                      F.col("valueText").alias("fieldValue"))


def rule_parameters(spark: SparkSession, rules: Sequence[dict]) -> DataFrame:
    """Small table of per-rule parameters, built from the collected snapshot."""
    rows = []
    for r in rules:
        minutes = r.get("windowMinutes")
        rows.append((
            r["ruleId"], key_names(r), int(minutes) * 60 if minutes is not None else None,
            r.get("aggregatorFunctionType"), is_count_field(r.get("aggregateFieldName")),
            r.get("aggregateFieldName") in RESET_COUNT_FIELDS, r.get("limitOperatorType"),
            r.get("limit"), r.get("warnName"), r.get("warnType"), r.get("level"),
            r.get("aggregateFieldName"),
        ))
    return spark.createDataFrame(rows, RULE_PARAMETER_SCHEMA)


def active_rules(rules: Sequence[dict]) -> list[dict]:
    return [r for r in rules if r.get("ruleState") == "ACTIVE"]

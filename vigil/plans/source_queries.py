"""Queries over the raw inputs: record parsing, typed events, filters, syslog, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.conditions import (conditions_column, numeric_condition,
                                        parse_integer_literal, string_condition)
from vigil.functions.formatting import format_epoch_millis
from vigil.functions.times import time_of_millis
from vigil.functions.reads import decimal_read, long_read, text_read
from vigil.operators.counters import count_window_average as _count_window_average
from vigil.operators.text import bursts, split_words as _split_words
from vigil.plans.inputs import records
from vigil.sources import log_records as L
from vigil.sources import syslog as Y
from vigil.sources.tables import read_table


def parse_log_records(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_log_records(records(spark, folder))


def log_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return L.log_record_rejects(records(spark, folder))


def typed_events_a(spark: SparkSession, folder: str) -> DataFrame:
    return L.typed_events_a(records(spark, folder)).select(*L.TYPED_A_COLUMNS)


def typed_events_b(spark: SparkSession, folder: str) -> DataFrame:
    return L.typed_events_b(records(spark, folder)).select(*L.TYPED_B_COLUMNS)


def filter_string(spark: SparkSession, folder: str, field: str = "logType",
                  op: str = "EQUAL_STR", value: str = "ips") -> DataFrame:
    ev = L.events(records(spark, folder))
    kept = ev.where(string_condition(field, op, value))
    return L.distinct_records(kept.select(*L.RECORD_KEY, text_read(field).alias("fieldValue")))


def filter_numeric(spark: SparkSession, folder: str, field: str = "dstPort",
                   op: str = "EQUAL", value: str = "443") -> DataFrame:
    parse_integer_literal(value)
    ev = L.events(records(spark, folder))
    kept = ev.where(numeric_condition(field, op, value, strict=True))
    return L.distinct_records(kept.select(*L.RECORD_KEY, long_read(field).alias("fieldValue")))


# Condition list used when none is given: antivirus events to port 80.
DEFAULT_CONDITIONS = [{"fieldName": "logType", "operatorType": "EQUAL_STR", "value": "av"},
                      {"fieldName": "dstPort", "operatorType": "EQUAL", "value": "80"}]


def filter_conditions(spark: SparkSession, folder: str,
                      conditions: list[dict] | None = DEFAULT_CONDITIONS) -> DataFrame:
    ev = L.events(records(spark, folder))
    return L.distinct_records(ev.where(conditions_column(conditions, strict=True))
                              .select(*L.RECORD_KEY))


# Fields read when none are given, with the type each is read as.
DEFAULT_EXTRACT = [("srcIp", "string"), ("dstPort", "long"), ("up", "decimal"),
                   ("eventType", "string")]


def extract_fields(spark: SparkSession, folder: str,
                   fields: list[tuple[str, str]] = DEFAULT_EXTRACT) -> DataFrame:
    readers = {"string": text_read, "long": long_read, "decimal": decimal_read}
    ev = L.with_numbers_as_written(L.events(records(spark, folder), keep=["value"]))
    cols = [readers[t](name).alias(name) for name, t in fields]
    return L.distinct_records(ev.select(*L.RECORD_KEY, *cols))


def format_event_times(spark: SparkSession, folder: str, offset: str = "+08:00") -> DataFrame:
    typed = L.typed_events_a(records(spark, folder), distinct=False)
    out = typed.select(*L.RECORD_KEY,
                       format_epoch_millis(F.col("startTime"), offset).alias("startText"),
                       format_epoch_millis(F.col("endTime"), offset).alias("endText"),
                       format_epoch_millis(F.col("receiveTime"), offset).alias("receiveText"))
    return L.distinct_records(out)


def parse_syslog(spark: SparkSession, folder: str) -> DataFrame:
    return Y.parse_syslog(read_table(spark, folder, "syslog_lines"))


def syslog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return Y.syslog_rejects(read_table(spark, folder, "syslog_lines"))


def syslog_virus_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return Y.virus_rollup(parse_syslog(spark, folder))


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    return _split_words(read_table(spark, folder, "word_lines")) \
        .select("line_id", "position", "word", "one")


def word_bursts(spark: SparkSession, folder: str, span_seconds: int = 10,
                threshold: int = 5) -> DataFrame:
    words = _split_words(read_table(spark, folder, "word_lines")) \
        .withColumn("_us", F.unix_micros("received_at"))
    out = bursts(words, "word", "_us", span_seconds * 1_000_000, threshold)
    return out.select("line_id", "position", "word", "received_at", "count")


def event_bursts(spark: SparkSession, folder: str, span_ms: int = 10_000,
                 threshold: int = 5) -> DataFrame:
    typed = L.typed_events_a(records(spark, folder), distinct=False)
    narrow = L.distinct_records(typed.select(*L.RECORD_KEY, "srcIp", "startTime"))
    narrow = narrow.where(F.col("srcIp").isNotNull() & ~F.col("srcIp").rlike(r"^\s*$"))
    out = bursts(narrow, "srcIp", "startTime", span_ms, threshold)
    return out.select(*L.RECORD_KEY, "srcIp", time_of_millis("startTime").alias("startTime"),
                      "count")


def count_window_average(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return _count_window_average(read_table(spark, folder, "counter_samples"), n)

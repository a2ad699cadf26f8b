"""Rule alerts, work orders and reports over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.reads import VALUE_TYPE
from vigil.functions.times import utc_date, utc_floor
from vigil.operators.rule_windows import (RULE_KEY, consume_once_windows, epoch_second, folded_seconds,
                                          forward_windows, framed_by_key, passes_threshold,
                                          window_cells, window_value)
from vigil.sources.log_records import RECORD_KEY

ALERT_COLUMNS = ["warnRuleId", "groupKey", "startTime", "endTime", "mark", "warnName",
                 "warnType", "level", "handleStatus", "count", "value", "keyFields"]


def alert_mark(rule_id: Column, group_key: Column, start: Column) -> Column:
    """Deterministic alert identity: the same on every run, distinct per (rule, key, start)."""
    return F.sha2(F.concat_ws("|", rule_id, F.to_json(group_key), F.unix_micros(start).cast("string")), 256)


def with_parameters(df: DataFrame, params: DataFrame) -> DataFrame:
    """Attach per-rule parameters; the parameter table is one row per rule."""
    return df.join(F.broadcast(params), "ruleId")


def window_values(matches: DataFrame, params: DataFrame, distinct: bool = False,
                  consume_once: bool = False) -> DataFrame:
    """Aggregate of every window before the threshold: ruleId, groupKey, sec, wN, wSum, value…"""
    rows = matches.select(*RULE_KEY, epoch_second(F.col("startTime")).alias("sec"), "value")
    rows = with_parameters(rows, params.select("ruleId", "windowSeconds", "countRule"))

    # matches are shuffled once, to where their windows are computed, and folded to seconds there
    def cells(shuffled: DataFrame, keys: list[str]) -> DataFrame:
        partials = folded_seconds(shuffled, [*keys, "windowSeconds", "countRule"])
        return window_cells(partials, distinct).drop("countRule")

    windows = (consume_once_windows if consume_once else forward_windows)(rows, fold=cells)
    return with_parameters(windows.drop("windowSeconds"), params).withColumn("value", window_value())


def rule_cells(partials: DataFrame, params: DataFrame, distinct: bool = False) -> DataFrame:
    """Window cells with the window length alone: the other parameters join again after the frames' shuffle."""
    cells = window_cells(with_parameters(partials, params.select("ruleId", "windowSeconds", "countRule")), distinct)
    return cells.drop("countRule")


def window_table(windows: DataFrame) -> DataFrame:
    """Rule window values in report form."""
    return windows.select(
        "ruleId", "groupKey",
        F.timestamp_seconds("sec").alias("startTime"),
        F.timestamp_seconds(F.col("sec") + F.col("windowSeconds")).alias("endTime"),
        F.col("wN").alias("n"), F.col("wSum").alias("sum"), "value")


def alerts_from_windows(windows: DataFrame) -> DataFrame:
    """Windows that pass their rule's threshold, as alert rows."""
    kept = windows.where(passes_threshold())
    start = F.timestamp_seconds("sec")
    return kept.select(
        F.col("ruleId").alias("warnRuleId"),
        "groupKey",
        start.alias("startTime"),
        F.timestamp_seconds(F.col("sec") + F.col("windowSeconds")).alias("endTime"),
        alert_mark(F.col("ruleId"), F.col("groupKey"), start).alias("mark"),
        "warnName", "warnType", "level",
        F.lit(0).alias("handleStatus"),
        F.col("value").try_cast("bigint").alias("count"),
        F.col("value").cast(VALUE_TYPE).alias("value"),
        F.map_from_arrays("keyNames", "groupKey").alias("keyFields"),
    )


def rule_alerts(matches: DataFrame, params: DataFrame, distinct: bool = False,
                consume_once: bool = False) -> DataFrame:
    return alerts_from_windows(window_values(matches, params, distinct, consume_once))


def trailing_alerts(matches: DataFrame, params: DataFrame) -> DataFrame:
    """Alerts evaluated at each match over [t - W, t] in milliseconds, both ends included.

    Every match contributes its value (1 for counting rules), so SUM of a counting rule is
    the number of matches in the window.
    """
    width = params.select("ruleId", (F.col("windowSeconds") * 1000).alias("widthMs"))
    m = with_parameters(matches.select(*RECORD_KEY, *RULE_KEY, "startTime", "value"), width)
    m = m.withColumn("ms", F.unix_millis("startTime")).withColumn("one", F.lit(1).cast("long"))
    framed = framed_by_key(m, RULE_KEY, "ms", "widthMs", [("wN", "sum", "one"), ("wSum", "sum", "value"), ("wMin", "min", "value"),
                                                          ("wMax", "max", "value")], direction="backward")
    return trailing_rows(with_parameters(framed, params))


def trailing_rows(framed: DataFrame) -> DataFrame:
    """Alert rows of the matches whose trailing window, already aggregated, passes the threshold."""
    framed = framed.withColumn("value", window_value()).where(passes_threshold())
    return framed.select(
        "topic", "partition", "offset", F.col("ruleId").alias("warnRuleId"), "groupKey",
        F.timestamp_millis(F.col("ms") - F.col("windowSeconds") * 1000).alias("startTime"),
        F.col("startTime").alias("endTime"),
        F.col("value").try_cast("bigint").alias("count"), "value")


def work_orders(alerts: DataFrame) -> DataFrame:
    """One open work order per rule alert, linked by mark."""
    return alerts.select(
        "mark",
        F.sha2(F.concat(F.lit("work-order|"), F.col("mark")), 256).alias("id"),
        "warnName", "warnType", "level",
        F.lit(0).alias("status"),
    )


def rule_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per rule and UTC day: alerts, distinct group keys, total count, first and last window."""
    return (alerts.withColumn("day", utc_date(F.col("startTime")))
            .groupBy("warnRuleId", "day")
            .agg(F.first("warnName").alias("warnName"),
                 F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("groupKey").alias("groupKeys"),
                 F.sum("count").alias("countTotal"),
                 F.min("startTime").alias("firstStart"),
                 F.max("startTime").alias("lastStart")))


def alert_rate_per_minute(alerts: DataFrame) -> DataFrame:
    """Alerts per minute of window end, and the per-second rate over that minute."""
    return (alerts.groupBy(utc_floor(F.col("endTime"), 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("alerts"))
            .withColumn("alertsPerSecond", F.col("alerts") / F.lit(60.0)))


def alert_evidence(alerts: DataFrame, matches: DataFrame, params: DataFrame) -> DataFrame:
    """The matches inside each alert's seconds, one row per (alert, match).

    A range join on (rule, key) bucketed by the rule's window length W + 1: an alert's
    range [s, s + W] touches at most two buckets, so a busy key is split into buckets and
    each bucket pairs only alerts and matches that are close in time.
    """
    size = F.col("windowSeconds") + F.lit(1)
    a = alerts.select("mark", F.col("warnRuleId").alias("ruleId"), "groupKey",
                      F.unix_seconds("startTime").alias("aStart"),
                      F.unix_seconds("endTime").alias("aEnd"))
    a = with_parameters(a, params.select("ruleId", "windowSeconds"))
    a = a.withColumn("bucket", F.explode(F.array_distinct(F.array(
        F.floor(F.col("aStart") / size), F.floor(F.col("aEnd") / size))))).drop("windowSeconds")
    m = matches.select("ruleId", "groupKey", "topic", "partition", "offset",
                       F.col("startTime").alias("eventTime"), "value",
                       F.unix_seconds(F.date_trunc("second", "startTime")).alias("mSec"))
    m = with_parameters(m, params.select("ruleId", "windowSeconds"))
    m = m.withColumn("bucket", F.floor(F.col("mSec") / size)).drop("windowSeconds")
    joined = a.join(m, ["ruleId", "groupKey", "bucket"]).where(
        (F.col("mSec") >= F.col("aStart")) & (F.col("mSec") <= F.col("aEnd")))
    return joined.select("mark", F.col("ruleId").alias("warnRuleId"), "topic", "partition",
                         "offset", "eventTime", "value")


def render_group_key(rule_id: Column, names: Column, values: Column) -> Column:
    """Readable key '{warnRuleId=<id>;name=value;...}', null values as empty text."""
    pairs = F.zip_with(names, values, lambda n, v: F.concat(F.lit(";"), n, F.lit("="),
                                                            F.coalesce(v, F.lit(""))))
    return F.concat(F.lit("{warnRuleId="), rule_id, F.array_join(pairs, ""), F.lit("}"))


__all__ = ["ALERT_COLUMNS", "RULE_KEY", "alert_mark", "rule_alerts", "work_orders",
           "window_values", "window_table", "alerts_from_windows", "with_parameters",
           "rule_alert_summary", "alert_rate_per_minute", "alert_evidence", "render_group_key"]

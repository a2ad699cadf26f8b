"""Routing of device events and policy alerts in sliding windows.

A policy gives its log type a window size L (seconds) and a threshold. Windows start at
multiples of the slide S and an event at t falls in every window with
t - L < start <= t. Events are first folded per address group and per range of window
starts they share, so a burst from one source costs one row before windows are
generated; each folded row then expands into its L / S windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.times import calendar_millis, utc_date
from vigil.sources.log_records import RECORD_KEY

POLICY_GROUP = ["srcIp", "deviceIp", "logType", "dstIp", "dstMac", "protocol", "srcPort",
                "dstPort"]
TRAFFIC_LOG_TYPE = "statistic_traffic"


def route_events(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Traffic or security branch for every event, and whether a policy watches its type."""
    watched = policies.select("logType", F.lit(True).alias("_watched"))
    joined = events.join(watched, "logType", "left")
    route = F.when(F.col("logType").eqNullSafe(F.lit(TRAFFIC_LOG_TYPE)), "traffic") \
             .otherwise("security")
    return joined.select(*RECORD_KEY, "logType", route.alias("route"),
                         F.coalesce(F.col("_watched"), F.lit(False)).alias("watched"))


def watched_events(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Events whose log type has a loaded policy, with that policy's id, size and threshold."""
    p = policies.select("logType", F.col("id").alias("policyId"), "time",
                        F.col("count").alias("threshold"))
    return events.join(p, "logType")


def window_start_range(t_ms: Column, size_ms: Column, slide_ms: int) -> tuple[Column, Column]:
    """First and last window start holding an event at ``t_ms``."""
    slide = F.lit(slide_ms).cast("long")
    last = t_ms - F.pmod(t_ms, slide)
    low = t_ms - size_ms
    first = low - F.pmod(low, slide) + slide
    return first, last


def policy_window_counts(watched: DataFrame, slide_seconds: int) -> DataFrame:
    """Count and earliest time per policy window and address group, before the threshold."""
    slide_ms = int(slide_seconds) * 1000
    t = F.col("receiveTime")
    size = F.col("time").cast("long") * 1000
    first, last = window_start_range(t, size, slide_ms)
    keyed = watched.select("policyId", "threshold", "time", *POLICY_GROUP,
                           t.alias("t"), first.alias("first"), last.alias("last"))
    keyed = keyed.where((F.col("first") <= F.col("last")) & calendar_millis(F.col("t")).isNotNull())
    folded = (keyed.groupBy("policyId", *POLICY_GROUP, "first", "last")
              .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("minT"),
                   F.first("time").alias("time")))
    starts = folded.withColumn("start", F.explode(
        F.sequence("first", "last", F.lit(slide_ms).cast("long"))))
    counted = (starts.groupBy("policyId", *POLICY_GROUP, "start")
               .agg(F.sum("n").alias("count"), F.min("minT").alias("occur"),
                    F.first("time").alias("time")))
    return counted.select(
        F.col("policyId").alias("warnRuleId"), *POLICY_GROUP,
        F.timestamp_millis("start").alias("startTime"),
        F.timestamp_millis(F.col("start") + F.col("time").cast("long") * 1000).alias("endTime"),
        "count", F.timestamp_millis("occur").alias("occurTime"))


def policy_mark(df: DataFrame) -> Column:
    """Deterministic alert identity: distinct per policy, address group and window."""
    parts = [F.col("warnRuleId")] + [F.to_json(F.array(F.col(c).cast("string")))
                                     for c in POLICY_GROUP] + [F.unix_micros(t).cast("string") for t in ("startTime", "endTime")]
    return F.sha2(F.concat_ws("|", *parts), 256)


POLICY_ALERT_COLUMNS = ["warnRuleId", *POLICY_GROUP, "startTime", "endTime", "mark", "warnType",
                        "warnName", "handleStatus", "level", "count", "occurTime"]
POLICY_ALERT_SCHEMA = ("warnRuleId string, srcIp string, deviceIp string, logType string, dstIp string, dstMac string, "
                       "protocol string, srcPort int, dstPort int, startTime timestamp, endTime timestamp, mark string, "
                       "warnType string, warnName string, handleStatus int, level int, count bigint, occurTime timestamp")


def policy_alerts(counts: DataFrame, policies: DataFrame) -> DataFrame:
    """Windows whose count reaches the policy's threshold, as alert rows."""
    p = policies.select(F.col("id").alias("warnRuleId"), F.col("count").alias("threshold"),
                        "warnType", "warnName", "level")
    kept = counts.join(p, "warnRuleId").where(F.col("count") >= F.col("threshold"))
    return alert_rows(kept)


def alert_rows(kept: DataFrame) -> DataFrame:
    """Windows that reached their threshold, with their policy's labels, in report form."""
    return kept.select("warnRuleId", *POLICY_GROUP, "startTime", "endTime",
                       policy_mark(kept).alias("mark"), "warnType", "warnName",
                       F.lit(0).alias("handleStatus"), "level", "count", "occurTime")


def policy_alert_summary(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    p = policies.select(F.col("id").alias("warnRuleId"), "logType",
                        F.col("warnName").alias("policyName"))
    daily = (alerts.withColumn("day", utc_date(F.col("startTime")))
             .groupBy("warnRuleId", "day")
             .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("srcIp").alias("sources"),
                  F.max("count").alias("maxCount"), F.min("occurTime").alias("firstOccur")))
    return daily.join(p, "warnRuleId").select(
        "warnRuleId", "day", "logType", F.col("policyName").alias("warnName"), "alerts",
        "sources", "maxCount", "firstOccur")

"""Antivirus gateway syslog lines: ``HEADER; LOGTYPE: key=value;key=value;...``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.times import utc_floor

_REST = r"(?s)^([^\s:]+): (.*)$"
_TRIM = r"^\s+|\s+$"


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def _split_line(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    cut = F.instr(line, "; ")
    rest = F.when(cut > 0, F.substring(line, cut + 2, 1 << 30))
    return (lines.withColumn("_cut", cut)
            .withColumn("header", F.when(cut > 0, F.substring(line, 1, cut - 1)))
            .withColumn("_rest", rest)
            .withColumn("_ok", F.coalesce(F.col("_rest").rlike(_REST), F.lit(False))))


def body_fields(body: Column) -> Column:
    """Items split on ';', each at its first '='; first value of a repeated key wins."""
    items = F.filter(F.split(body, ";"), lambda x: F.instr(x, "=") > 0)
    pairs = F.transform(items, lambda x: F.struct(
        _trimmed(F.substring_index(x, "=", 1)).alias("key"),
        _trimmed(F.substring(x, F.instr(x, "=") + 1, 1 << 30)).alias("value")))
    pairs = F.filter(pairs, lambda p: p["key"] != "")
    keys = F.transform(pairs, lambda p: p["key"])
    first = F.filter(pairs, lambda p, i: F.array_position(keys, p["key"]) == i + 1)
    return F.map_from_entries(first)


def parse_syslog(lines: DataFrame) -> DataFrame:
    split = _split_line(lines).where(F.col("_ok"))
    log_type = F.regexp_extract("_rest", _REST, 1)
    body = F.regexp_extract("_rest", _REST, 2)
    parsed = split.select("line_id", "received_at", "host", "header",
                          log_type.alias("logType"), body_fields(body).alias("fields"))
    return parsed.withColumn("fieldCount", F.size("fields"))


def syslog_rejects(lines: DataFrame) -> DataFrame:
    split = _split_line(lines).where(~F.col("_ok"))
    reason = F.when(F.col("_cut") == 0, "no_header").otherwise("no_log_type")
    return split.select("line_id", "received_at", "host", "line", reason.alias("reason"))


def virus_rollup(parsed: DataFrame) -> DataFrame:
    """Antivirus detections per minute of receive time, gateway, virus name and action."""
    av = parsed.where(F.col("logType") == "av")
    start = utc_floor(F.col("received_at"), 60)
    counted = (av.select(start.alias("windowStart"), "host",
                         F.try_element_at("fields", F.lit("virus_name")).alias("virusName"),
                         F.try_element_at("fields", F.lit("action")).alias("action"))
               .groupBy("windowStart", "host", "virusName", "action")
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select("windowStart",
                          (F.col("windowStart") + F.expr("INTERVAL 1 MINUTE")).alias("windowEnd"),
                          "host", "virusName", "action", "count")

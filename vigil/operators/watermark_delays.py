"""The watermark delay each device needs, exactly, without sorting a device's events in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.times import calendar_millis
from vigil.sources.log_records import RECORD_KEY, distinct_records
from vigil.streaming.watermarks import MINUTE_MS, with_watermarks

#: Bits of a value that are settled at a time: a group has at most 2 ** BITS rows in a task.
BITS = 12


def largest_but(counts: DataFrame, key: str, value: str, passed: DataFrame) -> DataFrame:
    """``key, value`` of each group's value that has ``passed`` larger ones above it.

    ``counts`` has ``key``, a whole ``value`` from 0 and its number ``n``; ``passed`` has ``key`` and ``passed``. The
    value is found from its highest bits down: the counts of every digit show in which one it lies.
    """
    bits = int(counts.agg(F.max(value)).first()[0] or 0).bit_length()
    found = passed.withColumn("found", F.lit(0).cast("long"))
    for digit in range(max(0, -(-bits // BITS) - 1), -1, -1):
        size = 1 << (digit * BITS)
        inside = counts.join(found, key).where(F.floor(F.col(value) / (size << BITS)) == F.col("found"))
        digits = inside.groupBy(key, "passed", F.floor(F.col(value) / size).alias("found")).agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(key).orderBy(F.desc("found")))
        reached = digits.withColumn("upto", upto).where("upto > passed").groupBy(key).agg(F.max(F.struct("found", "passed", "upto", "n")).alias("at"))
        found = reached.select(key, "at.found", (F.col("at.passed") - F.col("at.upto") + F.col("at.n")).alias("passed"))
    return found.select(key, F.col("found").alias(value))


def watermark_delay_by_device(typed: DataFrame) -> DataFrame:
    """Per device: its events, and the least delays in milliseconds that lose at most 1 % and none of them.

    An event is lost when its minute ended at or before the newest receive time of earlier arrival minutes less the delay.
    """
    events = distinct_records(typed.select(*RECORD_KEY, "arrivalTime", "receiveTime", "deviceIp"))
    time = calendar_millis(F.col("receiveTime"))
    end = time - F.pmod(time, F.lit(MINUTE_MS)) + MINUTE_MS
    needed = F.greatest(F.lit(0), F.coalesce(F.col("watermarkMs") - end + 1, F.lit(0)))
    device = F.coalesce(F.concat(F.lit("="), F.col("deviceIp")), F.lit("-"))  # null is a group of its own
    counts = with_watermarks(events, "receiveTime", 0).groupBy(device.alias("device"), needed.alias("delay")).agg(F.count("*").alias("n")).persist()
    totals = counts.groupBy("device").agg(F.sum("n").alias("events"), F.max("delay").alias("delay100"))
    allowed = totals.select("device", F.floor(F.col("events") / 100).alias("passed"))
    found = totals.join(largest_but(counts, "device", "delay", allowed), "device")
    return found.select(F.when(F.col("device") != "-", F.substring("device", 2, 1 << 30)).alias("deviceIp"), "events", F.col("delay").alias("delay99"), "delay100")

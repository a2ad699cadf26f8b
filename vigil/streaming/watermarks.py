"""The watermark model of a micro-batch stream, computed over stored records.

A stream reading the topic in arrival order with one micro-batch per arrival minute has,
for batch k, the watermark ``max(event time of batches < k) - delay``. A windowed
aggregate drops a row whose window ended at or before that watermark; a stateful
processor drops a row whose time is before it. The per-minute maxima form a table of one
row per arrival minute, small next to the events, so the running maximum over it is
cheap and is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.times import calendar_millis, time_of_millis, utc_floor
from vigil.sources.log_records import RECORD_KEY

MINUTE_MS = 60_000
# Arrival minutes are few next to events; above this the table is joined without a hint.
BROADCAST_MINUTES_LIMIT = 2_000_000


def arrival_minute(arrival: str = "arrivalTime"):
    return utc_floor(F.col(arrival), 60)


def batch_watermarks(events: DataFrame, time_ms: str, delay_ms: int,
                     arrival: str = "arrivalTime") -> DataFrame:
    """One row per arrival minute: ``batch`` and the ``watermarkMs`` its rows are judged by."""
    per_batch = events.groupBy(arrival_minute(arrival).alias("batch")).agg(
        F.max(calendar_millis(F.col(time_ms))).alias("_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", (F.max("_max").over(earlier) - F.lit(delay_ms))
                            .alias("watermarkMs"))


def with_watermarks(events: DataFrame, time_ms: str, delay_ms: int,
                    arrival: str = "arrivalTime") -> DataFrame:
    marks = batch_watermarks(events, time_ms, delay_ms, arrival)
    n = marks.count()
    marks = F.broadcast(marks) if n <= BROADCAST_MINUTES_LIMIT else marks
    return events.withColumn("batch", arrival_minute(arrival)).join(marks, "batch", "left")


def late_flags(events: DataFrame, time_ms: str, delay_ms: int, window_ms: int = MINUTE_MS,
               arrival: str = "arrivalTime") -> DataFrame:
    """Add ``watermarkMs``, ``lateForWindow`` and ``lateForState`` to each event."""
    marked = with_watermarks(events, time_ms, delay_ms, arrival)
    t, wm = calendar_millis(F.col(time_ms)), F.col("watermarkMs")
    window_end = t - F.pmod(t, F.lit(window_ms).cast("long")) + window_ms
    return (marked.withColumn("lateForWindow", F.coalesce(window_end <= wm, F.lit(False)))
            .withColumn("lateForState", F.coalesce(t < wm, F.lit(False))))


def late_events(typed: DataFrame, delay_ms: int = 500, time_ms: str = "startTime") -> DataFrame:
    flagged = late_flags(typed, time_ms, delay_ms)
    late = flagged.where(F.col("lateForWindow") | F.col("lateForState"))
    return late.select(*RECORD_KEY, time_of_millis(time_ms).alias("startTime"),
                       time_of_millis("watermarkMs").alias("watermark"),
                       "lateForWindow", "lateForState")

"""Ranks across partitions, alert identities across time zones, impossible times, and resumed runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import at
from vigil.operators.alerts import alert_mark
from vigil.operators.counters import count_window_average
from vigil.sources import log_records as L
from vigil.streaming.watermarks import late_events


def test_averages_of_many_samples_from_several_files(spark, tmp_path):
    path = str(tmp_path / "samples")
    spark.range(2_000_000, numPartitions=7).select(
        F.col("id").alias("sample_id"), (F.col("id") % 3).alias("key"), (F.col("id") * 7919 % 1000).alias("value")).write.parquet(path)
    got = count_window_average(spark.read.parquet(path))
    # sample i is number i div 3 of its key, so run r of key k holds samples 6r + k and 6r + 3 + k
    first, second = F.col("run") * 6 + F.col("key"), F.col("run") * 6 + F.col("key") + 3
    expected = F.expr("v div 2")
    wrong = got.withColumn("v", first * 7919 % 1000 + second * 7919 % 1000).where(F.col("average") != expected)
    assert got.count() == 999_999 and wrong.count() == 0


def test_marks_do_not_depend_on_the_session_zone(spark):
    # 05:30 and 06:30 UTC are both 01:30 in New York when summer time ends
    starts = spark.createDataFrame([(1_793_511_000,), (1_793_514_600,)], "s long")
    marks = starts.select(alert_mark(F.lit("r"), F.array(F.lit("k")), F.timestamp_seconds("s")).alias("m"))
    utc = [r["m"] for r in marks.collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = [r["m"] for r in marks.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local and len(set(utc)) == 2


def test_numbers_read_as_written(spark):
    values = ['{"a": 1.50, "b" :1e3, "c": "1.50", "d": {"x": 1.5}, "e": -0, "f": "x: 2.50, \\" 3.0", "g": null, "h": 7}', '{"a": 1.50', '{"a": 01.50}', '{"a": 12}']
    recs = spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)], L.ENVELOPE_SCHEMA)
    assert {r["offset"]: r["fields"] for r in L.parse_log_records(recs).collect()} == {
        0: {"a": "1.50", "b": "1e3", "c": "1.50", "d": '{"x":1.5}', "e": "-0", "f": 'x: 2.50, " 3.0', "g": None, "h": "7"}, 3: {"a": "12"}}

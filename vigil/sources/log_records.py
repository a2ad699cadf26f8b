"""Topic records: envelope, JSON decoding, rejects and the two typed event schemas.

A record is one message read from the event topic. Rows equal in (topic, partition,
offset) are copies of one record; every query counts such copies once, while a message
redelivered under a new offset counts again. Because copies are identical, the
de-duplication can sit wherever it is cheapest: after filters and projections, so the
shuffle it needs carries only narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.reads import int_read, long_read, text_read
from vigil.functions.times import calendar_millis

RECORD_KEY = ["topic", "partition", "offset"]

# Envelope of a topic record as stored or as delivered by a broker source.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The 22-field event schema used by rule evaluation and the event rollup.
EVENT_A_STRINGS = ["srcIp", "dstIp", "srcCountry", "srcProvince", "srcCity", "dstCountry",
                   "dstProvince", "dstCity", "deviceIp", "level", "assetType", "assetSubType",
                   "protocol", "logType", "eventType", "eventSubType", "eventName"]
EVENT_A_LONGS = ["startTime", "endTime", "receiveTime"]

# The 32-field event schema used by policy alerts and the device and traffic rollups.
EVENT_B_STRINGS = ["deviceType", "deviceMode", "eventType", "eventSubType", "logType",
                   "attackType", "eventName", "userName", "protocol", "deviceIp", "srcCountry",
                   "srcCity", "srcIp", "srcMac", "dstIp", "dstMac"] + \
                  [f"userdata{i}" for i in range(1, 10)]
EVENT_B_LONGS = ["up", "down", "startTime", "endTime", "receiveTime"]
PORTS = ["srcPort", "dstPort"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read stored topic records with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_log_stream(spark: SparkSession, source: str = "kafka", **options: str) -> DataFrame:
    """The event topic as a stream with the fixed envelope, from a broker or from record files.

    ``source`` and ``options`` are those of Spark's stream readers: for example ``"kafka"`` with
    ``subscribe`` and ``kafka.bootstrap.servers`` (pass names with dots as ``**{"kafka.bootstrap.servers": ...}``),
    or ``"parquet"`` with ``path``.
    """
    reader = spark.readStream.format(source).options(**options)
    if source != "kafka":  # a broker source has its own schema, with keys and values as bytes
        reader = reader.schema(ENVELOPE_SCHEMA)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA])


def decode_records(records: DataFrame) -> DataFrame:
    """Add the JSON decoding of ``value``.

    ``_json`` is the strictly parsed value (null when the text is not JSON); ``fields`` maps
    each top-level member of an object to its text read (null when not an object).
    """
    # Each value is parsed once: a generator output cannot be substituted into filters
    # pushed below it, which would otherwise repeat the parse for every filter.
    parsed = records.select("*", F.explode(F.array(F.expr("try_parse_json(value)"))).alias("_json"))
    as_map = F.expr("try_variant_get(_json, '$', 'map<string,string>')")
    return parsed.select("*", F.explode(F.array(as_map)).alias("fields"))


def distinct_records(df: DataFrame, extra_key: list[str] | None = None) -> DataFrame:
    """Count copies of a record once."""
    return df.dropDuplicates(RECORD_KEY + (extra_key or []))


def event_time_millis() -> Column:
    """Start time in epoch milliseconds; a number outside the years 1 to 9999 is no time."""
    return calendar_millis(long_read("startTime"))


def events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded records whose value is a JSON object, with start and arrival time and the columns of ``keep``."""
    decoded = decode_records(records).where(F.col("fields").isNotNull())
    return decoded.select(
        *RECORD_KEY,
        F.col("timestamp").alias("arrivalTime"),
        F.timestamp_millis(event_time_millis()).alias("startTime"),
        "fields", *keep,
    )


# A number that JSON parsing would write in another way: with a fraction, an exponent, a negative zero or many digits.
_REWRITTEN_NUMBER = r":\s*-?[0-9]+[.eE]|:\s*-0|:\s*-?[0-9]{19}"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_OR_REST = r'"(?:[^"\\]|\\.)*+"|[^"]+'


def with_numbers_as_written(events: DataFrame) -> DataFrame:
    """Give top-level numbers the text they have in ``value`` (``1.50``, ``1e3``), where parsing changed it.

    Only texts that hold such a number are parsed again, with their numbers as strings. Looking for
    them costs about as much as parsing, so queries that compare numbers by value do without.
    """
    pieces = F.regexp_extract_all("value", F.lit(_STRING_OR_REST), F.lit(0))
    quoted = F.array_join(F.transform(pieces, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, _NUMBER, '"$0"'))), "")
    written = F.try_variant_get(F.try_parse_json(quoted), "$", "map<string,string>")
    exact = F.map_zip_with("fields", written, lambda _, read, text: F.when(text.rlike(f"^{_NUMBER}$"), text).otherwise(read))
    return events.withColumn("fields", F.when(F.col("value").rlike(_REWRITTEN_NUMBER), F.coalesce(exact, "fields")).otherwise(F.col("fields")))


def parse_log_records(records: DataFrame) -> DataFrame:
    """One row per distinct record whose value parses as one JSON object, its numbers as written."""
    return distinct_records(with_numbers_as_written(events(records, keep=["value"])).drop("value"))


def timed_events(records: DataFrame) -> DataFrame:
    """Events with a readable start time (not de-duplicated; see ``distinct_records``)."""
    return events(records).where(F.col("startTime").isNotNull())


def reject_reason() -> Column:
    return (F.when(F.col("value").isNull(), "null_value")
            .when(F.col("_json").isNull(), "not_json")
            .when(F.col("fields").isNull(), "not_object")
            .when(long_read("startTime").isNull(), "bad_start_time"))


def log_record_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become timed events, with the first reason that applies."""
    decoded = decode_records(records).withColumn("reason", reject_reason())
    rejected = decoded.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "value")
    return distinct_records(rejected)


def _typed(decoded: DataFrame, strings: list[str], longs: list[str]) -> DataFrame:
    columns = [text_read(name).alias(name) for name in strings]
    columns += [int_read(name).alias(name) for name in PORTS]
    columns += [long_read(name).alias(name) for name in longs]
    return decoded.select(*RECORD_KEY, F.col("timestamp").alias("arrivalTime"), *columns)


def typed_events_a(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Events with a readable start time bound to the 22-field schema (plus arrivalTime)."""
    decoded = decode_records(records).where(F.col("fields").isNotNull())
    typed = _typed(decoded, EVENT_A_STRINGS, EVENT_A_LONGS).where(F.col("startTime").isNotNull())
    return distinct_records(typed) if distinct else typed


def typed_events_b(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Events with a readable receive time bound to the 32-field schema (plus arrivalTime)."""
    decoded = decode_records(records).where(F.col("fields").isNotNull())
    typed = _typed(decoded, EVENT_B_STRINGS, EVENT_B_LONGS).where(F.col("receiveTime").isNotNull())
    return distinct_records(typed) if distinct else typed


TYPED_A_COLUMNS = RECORD_KEY + EVENT_A_STRINGS + PORTS + EVENT_A_LONGS
TYPED_B_COLUMNS = RECORD_KEY + EVENT_B_STRINGS + PORTS + EVENT_B_LONGS

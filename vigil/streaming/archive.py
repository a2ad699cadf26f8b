"""The event archive: every message of the topic once, in parts by event date.

A broker may deliver a message again at any time. Deliveries of one message hold the same text and so
the same event date, hence a batch is compared only with the archived digests of the dates it brings. Each batch
is one change of the archive, numbered by the stream, so a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.reads import long_read
from vigil.functions.times import time_of_millis, utc_date
from vigil.sinks.attempts import write_attempt
from vigil.sinks.keyed_table import KeyedTable
from vigil.sources.log_records import decode_records, log_record_rejects

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "key", "value", "arrivalTime", "startTime", "eventDate"]
_ARCHIVE_SCHEMA = ("topic string, partition int, offset long, key string, value string, arrivalTime timestamp, "
                   "startTime long, eventDate date")
#: Order of arrival.
ARRIVAL = ["arrivalTime", "partition", "offset"]


def message_digest() -> Column:
    """Identity of a message: the exact text of topic, key and value; a null key differs from an empty one."""
    def sized(name: str) -> list[Column]:
        return [F.coalesce(F.octet_length(name), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(name, F.lit(""))]
    return F.sha2(F.concat(*sized("topic"), *sized("key"), F.col("value")), 256)


def first_deliveries(records: DataFrame) -> DataFrame:
    """Messages with a readable start time, each as it arrived first in ``records``."""
    decoded = decode_records(records).withColumn("startTime", long_read("startTime")).where("startTime IS NOT NULL")
    events = decoded.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("arrivalTime"), "startTime",
                            utc_date(time_of_millis("startTime")).alias("eventDate"), message_digest().alias("digest"))
    # deliveries of a message meet in partial aggregates first, however many there are
    first = events.groupBy("digest").agg(F.min_by(F.struct(*ARCHIVE_COLUMNS), F.struct(*ARRIVAL)).alias("first"))
    return first.select("digest", "first.*")


class EventArchive:
    """The archive under ``root``, beside it the records that are no timed events, by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = KeyedTable(spark, f"{self.root}/messages", "digest", F.col("eventDate"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Archive the messages of a batch that are new, or that arrived before their archived delivery."""
        write_attempt(log_record_rejects(batch), f"{self.root}/rejects", f"batch_id={batch_id}")
        first = first_deliveries(batch).persist()
        dates = [str(row[0]) for row in first.select(self.table.part).distinct().collect()]
        held = self.table.read(dates, before=batch_id)
        if held is None:
            self.table.change(batch_id, added=first)
        else:
            held = held.select("digest", F.struct(*ARRIVAL).alias("held"))
            compared = first.join(held, "digest", "left").persist()
            earlier = compared.where(F.struct(*ARRIVAL) < F.col("held")).drop("held")
            self.table.change(batch_id, added=compared.where("held IS NULL").drop("held"), replaced=None if earlier.isEmpty() else earlier)
            compared.unpersist()
        first.unpersist()

    def messages(self) -> DataFrame:
        """Every archived message, as first delivered."""
        rows = self.table.read()
        return rows.select(ARCHIVE_COLUMNS) if rows is not None else self.spark.createDataFrame([], _ARCHIVE_SCHEMA)


def start_event_archive(records: DataFrame, archive: EventArchive, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive a stream of topic records; after a stop it goes on from ``checkpoint``."""
    writer = records.writeStream.foreachBatch(archive.process).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()

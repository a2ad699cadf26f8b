"""The event archive over batches in any order, with copies, redeliveries, a replay and a restart."""

from __future__ import annotations

import datetime as dt
import json
import random

from tests.fixtures import at
from tests.helpers import duck_rows, rows
from vigil.plans import stream_queries
from vigil.session import new_work_dir
from vigil.sources.log_records import ENVELOPE_SCHEMA, read_log_stream
from vigil.streaming.archive import ARCHIVE_COLUMNS, EventArchive, start_event_archive

# first record of each (topic, key, value) in order of arrival
FIRST_DELIVERIES = """
SELECT topic, "partition", "offset", key, value, "timestamp" AS arrivalTime,
       CAST(trunc(TRY_CAST(value ->> '$.startTime' AS DECIMAL(38, 6))) AS BIGINT) AS startTime,
       CAST(make_timestamp(startTime * 1000) AS DATE) AS eventDate
FROM log_records
WHERE TRY_CAST(value AS JSON) IS NOT NULL AND startTime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") = 1
"""


def deliveries(seed: int, count: int) -> list[tuple]:
    """Made-up messages, some sent again up to days later, some records twice."""
    rng, sent = random.Random(seed), []
    for offset in range(count):
        if sent and rng.random() < 0.3:
            key, value = rng.choice(sent)[:2]
        else:
            key = rng.choice([None, "", "d1"])
            value = rng.choice([json.dumps({"startTime": at(rng.randrange(3) * 86400), "n": rng.randrange(30)}), "junk", None])
        sent.append((key, value, "t", rng.randrange(3), offset, dt.datetime.fromtimestamp(at(offset * 3600) / 1000)))
    return sent + rng.sample(sent, count // 10)


def expected(sent: list[tuple]) -> list[tuple]:
    first = {}
    for r in sorted((r for r in sent if r[1] and r[1] != "junk"), key=lambda r: (r[5], r[3], r[4])):
        first.setdefault(r[:3], (r[3], r[4]))
    return sorted(first.values())


def test_batches_replays_and_order_do_not_change_the_archive(spark):
    sent = deliveries(1, 90)
    for order in (sent, sent[::-1]):
        archive = EventArchive(spark, new_work_dir(spark, "archive"))
        for n in (0, 1, 1, 2):
            archive.process(spark.createDataFrame(order[n * 33:n * 33 + 33], ENVELOPE_SCHEMA), n)
        assert sorted((r["partition"], r["offset"]) for r in archive.messages().collect()) == expected(sent)


def test_a_stopped_stream_goes_on_from_its_checkpoint(spark):
    work, sent = new_work_dir(spark, "archive-stream"), deliveries(2, 40)
    for half in (sent[:20], sent[20:]):
        spark.createDataFrame(half, ENVELOPE_SCHEMA).write.mode("append").parquet(f"{work}/records")
        archive = EventArchive(spark, f"{work}/archive")
        start_event_archive(read_log_stream(spark, "parquet", path=f"{work}/records"), archive, f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    assert sorted((r["partition"], r["offset"]) for r in archive.messages().collect()) == expected(sent)


def test_stored_records_are_archived_once(spark, small):
    assert rows(stream_queries.event_archive_job(spark, small), ARCHIVE_COLUMNS) == duck_rows(small, FIRST_DELIVERIES, ARCHIVE_COLUMNS)

"""The stored records as a stream, and views of the streaming model over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.watermark_delays import watermark_delay_by_device as _watermark_delay_by_device
from vigil.plans.inputs import records, stored_rules
from vigil.plans.policy_queries import DEFAULT_SLIDE_SECONDS
from vigil.session import new_work_dir
from vigil.sources.log_records import read_log_stream, typed_events_a, typed_events_b
from vigil.sources.policies import load_policies
from vigil.sources.rules import load_enabled_rules, validate_rules
from vigil.sources.tables import read_table
from vigil.streaming.archive import EventArchive, start_event_archive
from vigil.streaming.jobs import RuleAlertJob, start_rule_alert_job
from vigil.streaming.policy_job import PolicyAlertJob
from vigil.streaming.rollup_job import MinuteRollupJob, device_rollup_job, event_rollup_job, traffic_rollup_job
from vigil.streaming.watermarks import late_events as _late_events


def record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic records as a stream of record files; the table may be one file or a folder of them."""
    return read_log_stream(spark, "parquet", path=f"{folder.rstrip('/')}/log_records.parquet*")


def late_events(spark: SparkSession, folder: str, delay_ms: int = 500) -> DataFrame:
    """Events a per-arrival-minute stream would drop as late, for windows and for state."""
    return _late_events(typed_events_a(records(spark, folder)), delay_ms)


def watermark_delay_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark delay that each device's events need in the minute rollups."""
    return _watermark_delay_by_device(typed_events_b(records(spark, folder), distinct=False))


def event_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the topic once, archived from the stream of its records."""
    work = new_work_dir(spark, "event-archive")
    archive = EventArchive(spark, f"{work}/archive")
    start_event_archive(record_stream(spark, folder), archive, f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return archive.messages()


def policy_alerts_stream_late(spark: SparkSession, folder: str, slide_seconds: int = DEFAULT_SLIDE_SECONDS, delay_ms: int = 60_000) -> DataFrame:
    """Events that a policy window loses when the alerting stream waits ``delay_ms`` only, one row for each window."""
    work = new_work_dir(spark, "policy-alerts-late")
    job = PolicyAlertJob(spark, f"{work}/state", lambda: load_policies(read_table(spark, folder, "warn_policy")), slide_seconds, delay_ms)
    job.start(record_stream(spark, folder), f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return job.late()


# Delay that covers every late arrival in the stored tables (up to three days).
COVERING_DELAY_MS = 4 * 86_400_000


def _rolled_up(spark: SparkSession, folder: str, job: MinuteRollupJob) -> MinuteRollupJob:
    """The job after it has read all stored records and closed its windows."""
    job.start(record_stream(spark, folder), f"{job.root}/checkpoint", {"availableNow": True}).awaitTermination()
    job.flush(1)
    return job


def event_rollup_stream(spark: SparkSession, folder: str, delay_ms: int = 500) -> DataFrame:
    """The minute event rollup of a stream that drops events later than the delay."""
    return _rolled_up(spark, folder, event_rollup_job(spark, new_work_dir(spark, "event-rollup"), delay_ms)).windows()


def device_rollup_stream(spark: SparkSession, folder: str, delay_ms: int = 60_000) -> DataFrame:
    """The minute device rollup of a stream that drops events later than the delay."""
    return _rolled_up(spark, folder, device_rollup_job(spark, new_work_dir(spark, "device-rollup"), delay_ms)).windows()


def traffic_rollup_stream(spark: SparkSession, folder: str, delay_ms: int = 60_000) -> DataFrame:
    """The minute traffic totals of a stream that drops events later than the delay."""
    return _rolled_up(spark, folder, traffic_rollup_job(spark, new_work_dir(spark, "traffic-rollup"), delay_ms)).windows()


def rule_alert_job(spark: SparkSession, folder: str, delay_ms: int = COVERING_DELAY_MS) -> DataFrame:
    """Rule alerting with the minute event rollup beside it, over the stream of records; returns the alerts."""
    work = new_work_dir(spark, "rule-alert-job")
    job = RuleAlertJob(spark, f"{work}/alerting", lambda batch: load_enabled_rules(stored_rules(spark, folder)), delay_ms,
                       rule_checks=lambda: validate_rules(stored_rules(spark, folder)))
    alerting = start_rule_alert_job(record_stream(spark, folder), job, f"{work}/checkpoint", {"availableNow": True})
    _rolled_up(spark, folder, event_rollup_job(spark, f"{work}/event_rollup", delay_ms))
    alerting.awaitTermination()
    job.flush(1)
    return job.alerts()


def policy_rollup_job(spark: SparkSession, folder: str, delay_ms: int = COVERING_DELAY_MS, slide_seconds: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Policy alerting with the minute device and traffic rollups beside it, over the stream of records; returns the alerts."""
    work = new_work_dir(spark, "policy-rollup-job")
    job = PolicyAlertJob(spark, f"{work}/alerting", lambda: load_policies(read_table(spark, folder, "warn_policy")), slide_seconds, delay_ms)
    alerting = job.start(record_stream(spark, folder), f"{work}/checkpoint", {"availableNow": True})
    for name, rollup in (("device_rollup", device_rollup_job), ("traffic_rollup", traffic_rollup_job)):
        _rolled_up(spark, folder, rollup(spark, f"{work}/{name}", delay_ms))
    alerting.awaitTermination()
    job.flush(1)
    return job.alerts()

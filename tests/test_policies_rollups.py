"""Policy windows, traffic sums, counters, words, syslog and record parsing."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import BASE_MS, at
from vigil.operators import policy as P
from vigil.operators.counters import count_window_average
from vigil.sources import log_records as L
from vigil.sources.syslog import parse_syslog, syslog_rejects


def _watched(spark, times_s, size_s):
    rows = [("p1", 2, size_s, "10.0.0.1", "dev", "ips", None, None, None, None, None, at(t))
            for t in times_s]
    return spark.createDataFrame(rows, "policyId string, threshold int, time int, srcIp string, "
                                       "deviceIp string, logType string, dstIp string, "
                                       "dstMac string, protocol string, srcPort int, "
                                       "dstPort int, receiveTime long")


def _policies(spark):
    return spark.createDataFrame([("ips", "p1", None, "attack", "ips burst", 2, 60, 2)],
                                 "logType string, id string, ruleId string, warnType string, "
                                 "warnName string, count int, time int, level int")


def test_policy_sliding_windows(spark):
    counts = P.policy_window_counts(_watched(spark, [10, 40, 70], 60), 30)
    alerts = P.policy_alerts(counts, _policies(spark)).collect()
    got = sorted((int(a["startTime"].timestamp() * 1000) - BASE_MS, a["count"],
                  int(a["occurTime"].timestamp() * 1000) - BASE_MS) for a in alerts)
    assert got == [(0, 2, 10_000), (30_000, 2, 40_000)]


def test_policy_windows_with_gaps(spark):
    counts = P.policy_window_counts(_watched(spark, [5, 10], 10), 30).collect()
    assert [(int(c["startTime"].timestamp() * 1000) - BASE_MS, c["count"]) for c in counts] == \
        [(0, 1)]


def test_count_window_average(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])],
                               "sample_id long, key long, value long")
    assert sorted((r["run"], r["average"]) for r in count_window_average(df).collect()) == \
        [(0, 4), (1, 5)]


# A gateway line made up for the test, with every key the parser knows.
SYSLOG_FIELDS = {
    "virus_name": "sample-17", "file_name": "notes.pdf", "user_name": "reader", "user_id": "31", "policy_id": "8",
    "src_mac": "02:aa:00:00:00:21", "dst_mac": "02:aa:00:00:00:22", "src_ip": "192.0.2.21", "dst_ip": "198.51.100.7",
    "src_port": "51234", "dst_port": "8443", "app_name": "下载 client", "protocol": "UDP", "app_protocol": "QUIC",
    "level": "notice", "ctime": "2026-05-06 07:08:09", "action": "pass",
}
SYSLOG_HEADER = "<30>May 06 07:08:09 fw-gw-05;912;ipv4;3"
SYSLOG_LINE = f"{SYSLOG_HEADER}; av: " + ";".join(f"{k}={v}" for k, v in SYSLOG_FIELDS.items())


def test_syslog_line(spark):
    lines = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "gw", SYSLOG_LINE),
         (2, dt.datetime(2024, 1, 1), "gw", "-- MARK --"),
         (3, dt.datetime(2024, 1, 1), "gw", "h; av: a = x=y ;a=2; b=;=z;junk"),
         (4, dt.datetime(2024, 1, 1), "gw", "h; bad type: x=1")],
        "line_id long, received_at timestamp, host string, line string")
    parsed = {r["line_id"]: r for r in parse_syslog(lines).collect()}
    assert parsed[1]["logType"] == "av" and parsed[1]["fieldCount"] == 17
    assert parsed[1]["header"] == SYSLOG_HEADER
    assert parsed[1]["fields"] == SYSLOG_FIELDS
    assert parsed[3]["fields"] == {"a": "x=y", "b": ""}
    rejects = {r["line_id"]: r["reason"] for r in syslog_rejects(lines).collect()}
    assert rejects == {2: "no_header", 4: "no_log_type"}


def test_record_reads_and_rejects(spark):
    # made-up record values, some deliberately malformed
    values = ['{"startTime": 1704067200123, "dstPort": "443", "eventType": 7, "level": "high"}',
              '[1, 2]', 'heartbeat', None, '{"startTime": "N/A"}',
              '{"startTime": "1704067200123", "srcIp": " 10.0.0.1 "}']
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, L.ENVELOPE_SCHEMA)
    reasons = {r["offset"]: r["reason"] for r in L.log_record_rejects(recs).collect()}
    assert reasons == {1: "not_object", 2: "not_json", 3: "null_value", 4: "bad_start_time"}
    typed = {r["offset"]: r for r in L.typed_events_a(recs).collect()}
    assert set(typed) == {0, 5}
    assert typed[0]["dstPort"] == 443 and typed[0]["eventType"] == "7"
    assert typed[0]["level"] == "high" and typed[5]["srcIp"] == " 10.0.0.1 "

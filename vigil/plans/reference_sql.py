"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is an independent formulation over the stored tables, registered as views
under their table names; tests compare the Spark queries with them. JSON members are
read with DuckDB's JSON functions, the long read as a decimal truncated toward zero.
"""

from __future__ import annotations


def _long(member: str) -> str:
    return (f"TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.{member}') "
            f"AS DECIMAL(38,9))) AS BIGINT)")


def _int(member: str) -> str:
    return (f"CASE WHEN {_long(member)} BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({_long(member)} AS INTEGER) END")


def _text(member: str) -> str:
    return f"json_extract_string(value, '$.{member}')"


_OBJECTS = ("(SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", value "
            "FROM log_records WHERE value IS NOT NULL AND json_valid(value) "
            "AND json_type(value) = 'OBJECT')")

_EVENT_DIMS = ["srcIp", "dstIp", "srcPort", "dstPort", "srcCountry", "dstCountry",
               "srcProvince", "dstProvince", "srcCity", "dstCity", "deviceIp", "logType",
               "eventType", "eventSubType", "eventName", "level", "protocol"]
_DEVICE_DIMS = ["srcIp", "deviceIp", "logType", "dstIp", "srcPort", "dstPort", "eventType",
                "attackType", "deviceType", "deviceMode", "srcCountry", "srcCity", "eventName"]
_PORTS = ("srcPort", "dstPort")


def _minute(col: str, size_ms: int = 60000) -> tuple[str, str]:
    start = f"({col} - (({col} % {size_ms}) + {size_ms}) % {size_ms})"
    return (f"make_timestamp({start} * 1000)", f"make_timestamp(({start} + {size_ms}) * 1000)")


def _rollup(dims: list[str], time_member: str, where: str, size_ms: int, names: tuple) -> str:
    cols = ", ".join((_int(d) if d in _PORTS else _text(d)) + f" AS {d}" for d in dims)
    start, end = _minute("t", size_ms)
    out_dims = ", ".join(dims)
    return (f"WITH e AS (SELECT {cols}, {_long(time_member)} AS t FROM {_OBJECTS}) "
            f"SELECT {out_dims}, {start} AS {names[0]}, {end} AS {names[1]}, "
            f"count(*) AS count FROM e WHERE t IS NOT NULL {where} "
            f"GROUP BY {out_dims}, t - ((t % {size_ms}) + {size_ms}) % {size_ms}")


# Minute event counts by the seventeen dimensions, on start time.
EVENT_ROLLUP_SQL = _rollup(_EVENT_DIMS, "startTime", "", 60000, ("windowStart", "windowEnd"))
EVENT_ROLLUP_DAILY_SQL = _rollup(_EVENT_DIMS, "startTime", "", 86400000,
                                 ("windowStart", "windowEnd"))
# Minute counts of non-traffic device events, on receive time.
DEVICE_ROLLUP_SQL = _rollup(_DEVICE_DIMS, "receiveTime",
                            "AND logType IS NOT NULL AND logType <> 'statistic_traffic'", 60000,
                            ("windowStart", "windowEnd"))

DEVICE_ROLLUP_DAILY_SQL = _rollup(_DEVICE_DIMS, "receiveTime",
                                  "AND logType IS NOT NULL AND logType <> 'statistic_traffic'",
                                  86400000, ("windowStart", "windowEnd"))


def _traffic(size_ms: int) -> str:
    start, end = _minute("t", size_ms)
    return (
        f"WITH e AS (SELECT {_text('srcIp')} AS srcIp, {_text('deviceIp')} AS deviceIp, "
        f"{_text('logType')} AS logType, {_long('up')} AS up, {_long('down')} AS down, "
        f"{_long('receiveTime')} AS t FROM {_OBJECTS}) "
        f"SELECT srcIp, deviceIp, {start} AS startTime, {end} AS endTime, "
        f"CAST(sum(coalesce(up, 0)) AS BIGINT) AS up, "
        f"CAST(sum(coalesce(down, 0)) AS BIGINT) AS down "
        f"FROM e WHERE t IS NOT NULL AND logType = 'statistic_traffic' AND srcIp IS NOT NULL "
        f"AND deviceIp IS NOT NULL AND (up IS NOT NULL OR down IS NOT NULL) "
        f"GROUP BY srcIp, deviceIp, t - ((t % {size_ms}) + {size_ms}) % {size_ms}")


# Daily upload and download totals per source and device.
TRAFFIC_ROLLUP_DAILY_SQL = _traffic(86400000)

_T_START, _T_END = _minute("t")
# Minute upload and download totals per source and device, nulls adding zero.
TRAFFIC_ROLLUP_SQL = (
    f"WITH e AS (SELECT {_text('srcIp')} AS srcIp, {_text('deviceIp')} AS deviceIp, "
    f"{_text('logType')} AS logType, {_long('up')} AS up, {_long('down')} AS down, "
    f"{_long('receiveTime')} AS t FROM {_OBJECTS}) "
    f"SELECT srcIp, deviceIp, {_T_START} AS startTime, {_T_END} AS endTime, "
    f"CAST(sum(coalesce(up, 0)) AS BIGINT) AS up, CAST(sum(coalesce(down, 0)) AS BIGINT) AS down "
    f"FROM e WHERE t IS NOT NULL AND logType = 'statistic_traffic' AND srcIp IS NOT NULL "
    f"AND deviceIp IS NOT NULL AND (up IS NOT NULL OR down IS NOT NULL) "
    f"GROUP BY srcIp, deviceIp, t - ((t % 60000) + 60000) % 60000")

# Sources with at least three IPS events within any 24 hours, as a self-join over seconds.
IPS_SOURCES_DAILY_SQL = (
    f"WITH e AS (SELECT CASE WHEN trim({_text('srcIp')}, ' \t\n\r') = '' THEN NULL "
    f"ELSE {_text('srcIp')} END AS srcIp, {_long('startTime')} AS t FROM {_OBJECTS} "
    f"WHERE {_text('logType')} = 'ips'), "
    "s AS (SELECT srcIp, t - ((t % 1000) + 1000) % 1000 AS sec_ms FROM e WHERE t IS NOT NULL), "
    "o AS (SELECT DISTINCT srcIp, sec_ms FROM s) "
    "SELECT o.srcIp, make_timestamp(o.sec_ms * 1000) AS startTime, "
    "make_timestamp((o.sec_ms + 86400000) * 1000) AS endTime, count(*) AS count "
    "FROM o JOIN s ON o.srcIp IS NOT DISTINCT FROM s.srcIp AND s.sec_ms >= o.sec_ms "
    "AND s.sec_ms <= o.sec_ms + 86400000 GROUP BY o.srcIp, o.sec_ms HAVING count(*) >= 3")

# Enabled, complete policies, one per log type.
LOAD_POLICIES_SQL = ("SELECT logType, id, ruleId, warnType, warnName, count, time, level "
                     "FROM warn_policy WHERE enableStatus = 1 AND logType IS NOT NULL "
                     "AND count IS NOT NULL AND time IS NOT NULL")

# Per policy: enabled, accepted and the first reason it cannot be used.
VALIDATE_POLICIES_SQL = (
    "WITH u AS (SELECT logType, count(*) AS n FROM warn_policy WHERE enableStatus = 1 "
    "AND logType IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL GROUP BY logType), "
    "r AS (SELECT p.id, p.logType, coalesce(p.enableStatus = 1, false) AS enabled, "
    "CASE WHEN p.logType IS NULL THEN 'no_log_type' WHEN p.count IS NULL THEN 'no_threshold' "
    "WHEN p.time IS NULL THEN 'no_window' WHEN coalesce(p.enableStatus = 1, false) "
    "AND coalesce(u.n, 0) > 1 THEN 'duplicate_log_type' END AS reason "
    "FROM warn_policy p LEFT JOIN u ON p.logType = u.logType) "
    "SELECT id, logType, enabled, enabled AND reason IS NULL AS accepted, reason FROM r")

# Mean of each complete consecutive pair of readings per key, truncated toward zero.
COUNT_WINDOW_AVERAGE_SQL = (
    "WITH r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY sample_id) - 1 "
    "AS rn FROM counter_samples) "
    "SELECT key, CAST(rn // 2 AS BIGINT) AS run, CAST(trunc(sum(value) / 2) AS BIGINT) AS average "
    "FROM r GROUP BY key, rn // 2 HAVING count(*) = 2")

# Syslog lines that do not parse, with the reason.
SYSLOG_REJECTS_SQL = (
    "SELECT line_id, received_at, host, line, CASE WHEN instr(line, '; ') = 0 THEN 'no_header' "
    "ELSE 'no_log_type' END AS reason FROM syslog_lines "
    "WHERE NOT regexp_matches(CASE WHEN instr(line, '; ') = 0 THEN '' "
    "ELSE substr(line, instr(line, '; ') + 2) END, '^[^\\s:]+: ', 's')")

# Records that cannot become timed events, with the first reason.
LOG_RECORD_REJECTS_SQL = (
    "SELECT DISTINCT topic, \"partition\", \"offset\", CASE WHEN value IS NULL THEN 'null_value' "
    "WHEN NOT json_valid(value) THEN 'not_json' WHEN json_type(value) <> 'OBJECT' "
    f"THEN 'not_object' WHEN {_long('startTime')} IS NULL THEN 'bad_start_time' END AS reason, "
    "value FROM log_records WHERE value IS NULL OR NOT json_valid(value) "
    f"OR json_type(value) <> 'OBJECT' OR {_long('startTime')} IS NULL")

# Events whose logType text equals 'ips' exactly.
FILTER_STRING_SQL = (f"SELECT topic, \"partition\", \"offset\", {_text('logType')} AS fieldValue "
                     f"FROM {_OBJECTS} WHERE {_text('logType')} = 'ips'")

# Events whose dstPort, read as an integer, equals 443.
FILTER_NUMERIC_SQL = (f"SELECT topic, \"partition\", \"offset\", {_long('dstPort')} AS fieldValue "
                      f"FROM {_OBJECTS} WHERE {_long('dstPort')} = 443")

_TYPED_B = (f"SELECT DISTINCT topic, \"partition\", \"offset\", {_text('logType')} AS logType "
            f"FROM {_OBJECTS} WHERE {_long('receiveTime')} IS NOT NULL")

# Every device event with its branch and whether a loaded policy watches its log type.
ROUTE_EVENTS_SQL = (
    f"WITH e AS ({_TYPED_B}), p AS ({LOAD_POLICIES_SQL}) "
    "SELECT e.topic, e.\"partition\", e.\"offset\", e.logType, "
    "CASE WHEN e.logType = 'statistic_traffic' THEN 'traffic' ELSE 'security' END AS route, "
    "p.logType IS NOT NULL AS watched FROM e LEFT JOIN p ON e.logType = p.logType")

# Tokens of non-blank console lines split on single spaces, trailing empties dropped.
SPLIT_WORDS_SQL = (
    "WITH l AS (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS toks FROM word_lines "
    "WHERE NOT regexp_matches(line, '^\\s*$')), "
    "t AS (SELECT line_id, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS position "
    "FROM l) SELECT line_id, CAST(position AS INTEGER) AS position, word, 1 AS one FROM t")

# Per stored rule: enabled, accepted and the first reason it cannot be evaluated.
VALIDATE_RULES_SQL = (
    "WITH r AS (SELECT ruleId, coalesce(enableStatus = 1, false) AS enabled, "
    "CASE WHEN ruleState IS NULL OR ruleState NOT IN ('ACTIVE', 'PAUSE', 'DELETE') THEN 'bad_state' "
    "WHEN aggregatorFunctionType IS NULL OR aggregatorFunctionType NOT IN ('SUM', 'AVG', 'MIN', 'MAX') "
    "THEN 'bad_function' "
    "WHEN aggregateFieldName IS NULL OR trim(aggregateFieldName) = '' THEN 'no_field' "
    "WHEN limitOperatorType IS NULL OR limitOperatorType NOT IN ('EQUAL', 'NOT_EQUAL', 'GREATER', "
    "'LESS', 'GREATER_EQUAL', 'LESS_EQUAL') THEN 'bad_comparator' "
    "WHEN \"limit\" IS NULL THEN 'no_limit' "
    "WHEN windowMinutes IS NULL OR windowMinutes < 1 THEN 'bad_window' "
    "WHEN coalesce(len(list_filter(conditionList, lambda c: c.operatorType IS NOT NULL AND "
    "c.operatorType NOT IN ('EQUAL_STR', 'NOT_EQUAL_STR', 'CONTAIN_STR', 'NOT_CONTAIN_STR', "
    "'EQUAL', 'NOT_EQUAL', 'GREATER', 'LESS', 'GREATER_EQUAL', 'LESS_EQUAL'))), 0) > 0 "
    "THEN 'bad_condition' END AS reason FROM warn_rule) "
    "SELECT ruleId, enabled, reason IS NULL AS accepted, reason FROM r")

# Device events whose log type has a loaded policy, with its id, window and threshold.
WATCHED_EVENTS_SQL = (
    f"WITH e AS (SELECT DISTINCT topic, \"partition\", \"offset\", {_text('logType')} AS logType, "
    f"{_long('receiveTime')} AS receiveTime FROM {_OBJECTS} "
    f"WHERE {_long('receiveTime')} IS NOT NULL), p AS ({LOAD_POLICIES_SQL}) "
    "SELECT e.topic, e.\"partition\", e.\"offset\", e.logType, p.id AS policyId, p.time, "
    "p.count, e.receiveTime FROM e JOIN p ON e.logType = p.logType")

ORACLES = {
    "filter_string": FILTER_STRING_SQL,
    "filter_numeric": FILTER_NUMERIC_SQL,
    "split_words": SPLIT_WORDS_SQL,
    "validate_rules": VALIDATE_RULES_SQL,
    "ips_sources_daily": IPS_SOURCES_DAILY_SQL,
    "count_window_average": COUNT_WINDOW_AVERAGE_SQL,
    "syslog_rejects": SYSLOG_REJECTS_SQL,
    "log_record_rejects": LOG_RECORD_REJECTS_SQL,
}

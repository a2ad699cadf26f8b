"""vigil: rule-based alerting and rollups over security-device logs, on Spark.

Detection rules and alert policies are rows of data. The library evaluates them over
historical tables (batch) or live record streams (Structured Streaming) and produces rule
alerts, work orders, policy alerts and minute rollups of events and traffic.

Layout:
    sources/    readers and parsers: topic records, rules, rule feed, policies, syslog
    functions/  column builders: field reads, rule conditions, time formatting
    operators/  DataFrame -> DataFrame building blocks: matching, windows, alerts, rollups
    plans/      whole queries of (spark, folder) -> DataFrame over the stored tables
    streaming/  streaming jobs and the watermark model they follow
    sinks/      writers for alerts, work orders, rollups and index documents
"""

__version__ = "0.1.0"

"""The table updated by key, and alert documents and work orders over repeated runs."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from tests.fixtures import at
from tests.helpers import rows
from vigil.operators.alerts import rule_alerts
from vigil.operators.matching import match_rules, rule_parameters
from vigil.plans import rule_queries
from vigil.session import work_root
from vigil.sources.log_records import timed_events


def day(n: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(at(n * 86400) / 1000)


def expected(spark, recs, rules, cutoff):
    arrived = timed_events(recs.where(F.col("timestamp") <= F.lit(cutoff)))
    return rows(rule_alerts(match_rules(arrived, rules), rule_parameters(spark, rules)))


def test_first_documents_are_written_once(spark, small):
    staged = set(Path(work_root(spark)).glob("new-documents-*"))
    assert rule_queries.to_index_documents_query(spark, small).count() > 0
    assert set(Path(work_root(spark)).glob("new-documents-*")) == staged

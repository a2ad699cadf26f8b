"""How much the rule queries shuffle, and range frames across the runs of blocks they are shuffled in."""

import re

import numpy as np
import pytest

from vigil.operators.frames import bounded_frame
from vigil.plans import rule_queries as Q
from vigil.session import size_shuffles


@pytest.mark.parametrize("query, most", [(Q.match_rules_query, 1), (Q.rule_condition_hits, 2), (Q.rule_second_partials, 2), (Q.rule_alerts, 2),
                                         (Q.rule_alerts_distinct_per_second, 2), (Q.rule_alerts_consume_once, 3), (Q.rule_alerts_trailing, 2)])
def test_records_and_matches_are_shuffled_once_each(spark, small, capsys, query, most):
    query(spark, small).explain()
    assert len(re.findall(r"(?<!Broadcast)Exchange ", capsys.readouterr().out)) <= most


def test_key_load_shuffles_no_key_arrays(spark, small, capsys):
    Q.rule_key_load(spark, small).explain()
    shuffles = re.findall(r"(?<!Broadcast)Exchange hashpartitioning\((.*)", capsys.readouterr().out)
    assert shuffles and not any("groupKey" in s for s in shuffles)


@pytest.mark.parametrize("query", [Q.rule_alerts_consume_once, Q.rule_alerts_as_shipped])
def test_consume_once_windows_shuffle_no_key_arrays(spark, small, capsys, query):
    query(spark, small).explain()
    shuffles = re.findall(r"(?<!Broadcast)Exchange hashpartitioning\((.*)", capsys.readouterr().out)
    assert shuffles and not any("groupKey" in s for s in shuffles)


def test_low_partition_numbers_do_not_bind_adaptive_shuffles(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    size_shuffles(session)
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "1000"
    assert session.conf.get("spark.sql.shuffle.partitions") == "12"
    chosen = spark.newSession()
    chosen.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "7")
    size_shuffles(chosen)
    assert chosen.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "7"


@pytest.mark.parametrize("direction", ["forward", "backward"])
def test_frames_cross_runs_of_blocks(spark, direction):
    xs = [-41, -40, -21, -20, -19, -1, 0, 3, 4, 5, 19, 20, 21, 24, 39, 40, 44, 45, 100]
    rows = spark.createDataFrame([(k, x, 4) for k in ("a", None) for x in xs], "k string, x long, w int")
    framed = bounded_frame(rows, ["k"], "x", "w", [("total", "sum", "x"), ("least", "min", "x"), ("most", "max", "x")], direction)
    low, high = (0, 4) if direction == "forward" else (-4, 0)

    def expected(x):
        near = [y for y in xs if x + low <= y <= x + high]
        return sum(near), min(near), max(near)

    found = {(r.k, r.x): (r.total, r.least, r.most) for r in framed.collect()}
    assert found == {(k, x): expected(x) for k in ("a", None) for x in xs}

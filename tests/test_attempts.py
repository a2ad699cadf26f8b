"""Batch outputs written as attempts: the latest completed one wins, nothing is deleted."""

from __future__ import annotations

import os
import tempfile

from vigil.sinks.attempts import latest, read_latest, write_attempt


def test_replayed_batch_supersedes_without_deleting(spark):
    root = tempfile.mkdtemp(prefix="vigil-attempts-")
    write_attempt(spark.createDataFrame([(1,)], "x int"), root, "batch_id=0")
    write_attempt(spark.createDataFrame([(2,)], "x int"), root, "batch_id=1")
    write_attempt(spark.createDataFrame([(3,)], "x int"), root, "batch_id=1")
    got = sorted((r["batch_id"], r["x"]) for r in read_latest(spark, root).collect())
    assert got == [(0, 1), (1, 3)]
    assert sorted(os.listdir(f"{root}/batch_id=1")) == ["attempt=0", "attempt=1"]


def test_unfinished_attempt_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="vigil-attempts-")
    write_attempt(spark.createDataFrame([(1,)], "x int"), root, "batch_id=0")
    os.makedirs(f"{root}/batch_id=0/attempt=1")  # a write that never completed
    assert latest(spark, root, "batch_id=0").endswith("attempt=0")

"""Session settings and the shared work folder used for checkpoints and state tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Python workers receive long texts in batches of this size. A batch is held by the JVM and by the
# worker, once per running task, so Spark's own 64 MB would take much of a small executor.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
SPARK_BATCH_BYTES = "67108864b"

# Shuffles start with this many partitions, and adaptive execution merges small ones up to this size. With Spark's
# own 200, the rows that one task has to sort would grow with the table; with its 64 MB, which narrow rows unpack
# to more than 1 GB, tasks would spill.
SHUFFLE_PARTITIONS = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000")
SHUFFLE_BYTES = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
SPARK_SHUFFLE_BYTES = "67108864b"

# Settings every job relies on: UTC session time, ANSI casts, adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    BATCH_BYTES[0]: BATCH_BYTES[1],
}


def build_session(master: str | None = None, app_name: str = "vigil",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def limit_batches(spark: SparkSession) -> None:
    """Give a session that was built elsewhere the library's batch size, unless it has one of its own.

    It stays set, since a DataFrame runs only after the function that returned it has ended.
    """
    key, value = BATCH_BYTES
    if spark.conf.get(key) == SPARK_BATCH_BYTES:
        spark.conf.set(key, value)


def size_shuffles(spark: SparkSession) -> None:
    """Let adaptive shuffles start with the library's number of partitions, unless the session sets that number itself.

    A session's ``spark.sql.shuffle.partitions`` is often as low as its cores. It still holds where adaptive execution
    does not merge partitions, but as a start it would let the rows of one task grow with the table.
    """
    key, value = SHUFFLE_PARTITIONS
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(max(int(value), int(spark.conf.get("spark.sql.shuffle.partitions")))))
        size, most = SHUFFLE_BYTES
        if spark.conf.get(size) == SPARK_SHUFFLE_BYTES:
            spark.conf.set(size, most)


def work_root(spark: SparkSession) -> str:
    """Folder for state tables and stream checkpoints.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is used when set.
    Only a local session without one gets a fresh temporary folder, which is then also
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for state tables")
        root = tempfile.mkdtemp(prefix="vigil-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

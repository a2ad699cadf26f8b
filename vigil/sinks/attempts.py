"""Idempotent batch outputs without deleting anything.

A batch (or run) of a job writes its output to ``<root>/<part>/attempt=<n>``, a folder no
earlier attempt used. Spark marks a completed write with ``_SUCCESS``; readers take, per
part, the highest-numbered completed attempt. A replayed batch therefore replaces its
earlier output for every reader, and a write cut short is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _done(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def _attempts(spark: SparkSession, part_path: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in children(spark, part_path)
                  if n.startswith("attempt="))


def write_attempt(df: DataFrame, root: str, part: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new attempt of ``<root>/<part>``; returns the folder written."""
    spark = df.sparkSession
    taken = _attempts(spark, f"{root}/{part}")
    path = f"{root}/{part}/attempt={(taken[-1] + 1) if taken else 0}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def latest(spark: SparkSession, root: str, part: str) -> str | None:
    """Folder of the latest completed attempt of one part, if any."""
    for n in reversed(_attempts(spark, f"{root}/{part}")):
        path = f"{root}/{part}/attempt={n}"
        if _done(spark, path):
            return path
    return None


def latest_part(spark: SparkSession, root: str, key: str, before: int | None = None) -> str | None:
    """Latest completed attempt of the highest-numbered part ``<key>=<n>``, or of the last one below ``before``."""
    numbers = sorted((int(n.split("=", 1)[1]) for n in children(spark, root) if n.startswith(f"{key}=")), reverse=True)
    paths = (latest(spark, root, f"{key}={n}") for n in numbers if before is None or n < before)
    return next((path for path in paths if path), None)


def read_latest(spark: SparkSession, root: str, schema: str | None = None,
                key: str = "batch_id") -> DataFrame | None:
    """The latest completed attempt of every ``<key>=<value>`` part under root, read at once.

    The part value comes back as column ``key``.
    """
    paths = []
    for name in children(spark, root):
        if name.startswith(f"{key}="):
            path = latest(spark, root, name)
            if path is not None:
                paths.append(path)
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop("attempt")

"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.session import limit_batches, new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of earlier steps, and rows
    keep the partition they were written from.
    """
    path = new_work_dir(df.sparkSession, name) + "/table"
    limit_batches(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Per-key averages over consecutive runs of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.sinks.stored import stored


def rank_within_key(df: DataFrame, key: str, order: str, partitions: int | None = None
                    ) -> DataFrame:
    """Add ``rank`` (0-based position of each row within its key in ``order``).

    Rows are range-partitioned on (key, order), so a key holding much of the data is split
    across tasks; each task numbers its slice, and slice offsets come from a small table of
    per-(key, slice) counts. The slices are stored once, so both uses see the same cuts.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(df.repartitionByRange(n, key, order).withColumn("_slice", F.spark_partition_id()), "slices")
    local = sliced.withColumn("_local", F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(order)) - 1)
    sizes = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_size")
    ranked = local.join(offsets, [key, "_slice"])
    return ranked.withColumn("rank", (F.col("_offset") + F.col("_local")).cast("long")) \
                 .drop("_slice", "_local", "_offset")


def count_window_average(samples: DataFrame, n: int = 2) -> DataFrame:
    """Mean of each complete run of ``n`` readings per key, truncated toward zero."""
    ranked = rank_within_key(samples, "key", "sample_id")
    runs = (ranked.withColumn("run", F.floor(F.col("rank") / n).cast("long"))
            .groupBy("key", "run")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_sum")))
    complete = runs.where(F.col("_n") == n)
    return complete.select("key", "run", F.expr(f"_sum div {int(n)}").alias("average"))

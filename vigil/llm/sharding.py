"""Shards of nearly equal size, cut from one order of all records.

Records are ordered by the hash of their text, then by id, so that equal texts are neighbours. A
sample in which long texts count by their size gives the splitters of many small ranges; a text
whose copies overfill a range is subdivided by id. The exact sizes of the ranges then give every
record its place in the whole order, and the order is cut into shards there. All of it runs as
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sinks.stored import stored

#: Ranges are the units of parallel work: so many for each shard, or more if they would hold more bytes.
RANGES = 64
RANGE_BYTES = 1 << 30
#: Sampled records for each range.
SAMPLES = 16
#: Copies of a text stay in one shard if together they take at most this share of it.
TOGETHER = 0.02
_DRAWS = 1 << 40


def _splitters(rows: DataFrame, step: float) -> Column:
    """The sorted splitters as one constant array: ranges of about ``step`` bytes, estimated from a sample.

    A record is drawn with a chance that grows with its size, by a hash of its key, so a repeated
    task draws the same ones. A splitter without id starts a text with all its copies; only a text that
    fills several ranges is split between its copies.
    """
    least = step / SAMPLES
    drawn = F.pmod(F.xxhash64("id", "text_hash", F.lit("sample")), F.lit(_DRAWS)) < F.col("size") / least * _DRAWS
    sample = rows.where(drawn).select("text_hash", "id", F.greatest("size", F.lit(least)).alias("weight"))
    upto = F.sum("weight").over(Window.orderBy("text_hash", "id").rowsBetween(Window.unboundedPreceding, 0))
    starts = sample.withColumn("number", F.floor(upto / step)).groupBy("number").agg(F.min(F.struct("text_hash", "id")).alias("at"))
    nth = F.row_number().over(Window.partitionBy("at.text_hash").orderBy("at.id"))
    starts = starts.withColumn("nth", nth).select(F.struct("at.text_hash", F.when(F.col("nth") > 1, F.col("at.id")).alias("id")).alias("at"))
    found = starts.agg(F.sort_array(F.collect_set("at")).alias("all"))
    text = found.select(F.to_json("all", {"ignoreNullFields": "false"})).first()[0]
    return F.from_json(F.lit(text), found.schema["all"].dataType)


def _number_up_to(sorted_values: Column, value: Column, most: int) -> Column:
    """How many of ``sorted_values`` (at most ``most``) are not above ``value``, by halving."""
    def halve(found: Column, _: Column) -> Column:
        middle = F.floor((found.low + found.high) / 2).cast("int")
        below = F.get(sorted_values, middle) <= value
        return F.when(found.low >= found.high, found).when(below, F.struct((middle + 1).alias("low"), found.high.alias("high"))) \
                .otherwise(F.struct(found.low.alias("low"), middle.alias("high")))

    start = F.struct(F.lit(0).alias("low"), F.size(sorted_values).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(most.bit_length() + 1)), start, halve, lambda found: found.low)


def into_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every row, and with ``whole`` the row itself as ``record``.

    ``size`` is the text's bytes and one more; a null text has none and counts as empty. The sizes
    of shards differ by a few hundredths, or by the longest text where that is more. ``slot``
    numbers the rows of a shard from 0. Equal texts share a shard unless they would
    fill much of it. Repeated rows and null ids are rows like others; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    record = [F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("record")] if whole else []
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), *record), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = max(RANGES * shards, -(-total // RANGE_BYTES))
    splitters = _splitters(rows, total / ranges)
    ranged = rows.withColumn("range", _number_up_to(splitters, F.struct("text_hash", "id"), 2 * ranges))

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    in_order = Window.partitionBy("range").orderBy("text_hash", "id").rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy("range", "text_hash")
    placed = (ranged.join(before, "range").withColumn("end", F.sum("size").over(in_order)).withColumn("number", F.row_number().over(in_order))
              .withColumn("copies_end", F.max("end").over(copies)).withColumn("copies_size", F.sum("size").over(copies)))
    few = F.col("copies_size") <= TOGETHER * total / shards
    middle = F.when(few, F.col("copies_end") - F.col("copies_size") / 2).otherwise(F.col("end") - F.col("size") / 2)
    shard = F.least(F.floor((F.col("bytes_before") + middle) * shards / total), F.lit(shards - 1)).cast("int")
    placed = stored(placed.select("id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("number") - 1).alias("place"),
                                  *["record"] * whole), "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), *["record"] * whole)


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the rows of ``docs`` as ``record``, with their ``slot``, into one folder ``shard=<n>`` for each shard."""
    rows = into_shards(docs, shards, id_col, text_col, whole=True)
    rows.select("record", "slot", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""Fingerprints of documents from the words that follow common words.

An anchor is one of the words that most documents of the table hold, or the start of a line; it and the next two words that are not
anchors form a signature, wherever it stands. Text around the anchors can change without touching the other signatures. The
set of signatures is the fingerprint, and two fingerprints are compared by the share of
signatures they have in common. A text with few anchors, such as one in a rare language, has all its
chains of words as signatures. All of it runs as built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The words held by most documents, at most this many, are anchors if at least one document in RARE holds them.
ANCHORS = 32
RARE = 20
#: A text with less than one anchor in this many words has few.
SPARSE = 16
CHAIN = 2
#: Stands for the start of a line.
LINE = "¶"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _spaced(text: str | Column) -> Column:
    """Lower-case words and line starts, each followed by one space."""
    lines = F.concat(F.lit(f"{LINE} "), F.replace(F.lower(text), F.lit("\n"), F.lit(f" {LINE} ")), F.lit(" "))
    return F.regexp_replace(lines, rf"[^\p{{L}}\p{{N}}{LINE}]+", " ")


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The anchors of a table: the words that most of its documents hold, in order of their number."""
    texts = docs.where(F.col(text_col).isNotNull())
    held = texts.select(F.explode(F.array_distinct(F.split(_spaced(text_col), " "))).alias("word"))
    counts = held.where(~F.col("word").isin("", LINE)).groupBy("word").count()
    return [r["word"] for r in counts.where(F.col("count") * RARE >= texts.count()).orderBy(F.desc("count"), "word").limit(ANCHORS).collect()]


def signatures(text: str | Column, anchors: list[str]) -> Column:
    """The fingerprint of a text as a sorted array of distinct 8-digit hashes.

    A text too short for a chain gives its single words instead; one without words gives no signature.
    """
    anchor = "(?:" + "|".join([LINE, *anchors]) + ") "
    chain = rf"(?<![^ ])(?=({anchor}(?:(?:{anchor})*+[^ ]+ ){{{CHAIN}}}))"
    every = rf"(?<![^ ])(?=((?:(?:{LINE} )*+[^ {LINE}]+ ){{{CHAIN}}}))"

    def chosen(words: Column, spots: Column) -> Column:
        common = F.size(F.filter(spots, lambda spot: ~spot.startswith(LINE)))
        size = F.length(words) - F.length(F.translate(words, " ", ""))
        return F.when(common * SPARSE < size, F.regexp_extract_all(words, F.lit(every), F.lit(1))).otherwise(spots)

    def hashed(words: Column, spots: Column) -> Column:
        single = F.filter(F.split(words, " "), lambda word: ~word.isin("", LINE))
        return F.transform(F.when(F.size(spots) > 0, spots).otherwise(single), lambda spot: F.substring(F.lpad(F.hex(F.xxhash64(spot)), 16, "0"), 1, 8))

    found = _once(_spaced(text), lambda words: _once(F.regexp_extract_all(words, F.lit(chain), F.lit(1)), lambda spots: _once(
        chosen(words, spots), lambda spots: hashed(words, spots))))
    return F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>"))


def likeness(a: str | Column, b: str | Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are equal.

    The smaller set's size over the larger one's bounds the similarity, so pairs whose bound is
    below ``least`` are given 0 without being compared.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0)
            .otherwise(common / (small + large - common)).cast("double"))


def _id_ranges(ids: DataFrame, count: int) -> tuple[Column, DataFrame]:
    """The number of an id's range, of at most ``count`` with about as many ids each, and where ranges meet.

    The table has a row ``id, into`` for the largest id of every range: ``into`` is the next range
    that holds any id, after the last one the first. It has ``count`` rows at most.
    """
    shares = [i / count for i in range(1, count)]
    bounds = ids.select(F.percentile_approx("id", shares, 10 * count)).first()[0] if shares else None
    number = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<long>"), lambda bound: bound < F.col("id")))
    tops = sorted((r["range"], r["top"]) for r in ids.groupBy(number.alias("range")).agg(F.max("id").alias("top")).collect())
    into = [number for number, _ in tops[1:] + tops[:1]]
    return number, ids.sparkSession.createDataFrame([(top, to) for (_, top), to in zip(tops, into, strict=True)], "id long, into int")


def with_next(docs: DataFrame, anchors: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document beside its successor in descending order of ids; the first one follows the last.

    Returns ``id, text, signatures, piece, next_signatures``; ``piece`` is the start of the
    successor's text, half as long as the document. A null text counts as empty, rows without id
    are left out, and of several texts of a successor the last in order is taken.

    Texts move once, to the range of their id. The successor stands in the same range; only the
    largest document of each range is copied to the next one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id IS NOT NULL")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number, tops = _id_ranges(rows.select("id"), 4 * tasks)
    placed = rows.withColumn("range", number).join(F.broadcast(tops), "id", "left")
    copy = F.struct(F.col("into").alias("range"), F.lit(True).alias("copied"))
    spots = F.array(F.struct("range", F.lit(False).alias("copied")), F.when(F.col("into").isNotNull(), copy))
    placed = placed.select("id", "text", F.explode(F.array_compact(spots)).alias("spot")).select("id", "text", "spot.*")
    # Copies come before all ids of their range, the largest id's copy in the first range too.
    place = F.when(F.col("copied"), F.lit("-1e19").cast("decimal(20,0)")).otherwise(F.col("id").cast("decimal(20,0)"))
    placed = placed.withColumn("place", place).repartition(tasks, "range").sortWithinPartitions("range", "place")
    below = Window.partitionBy("range").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    marked = placed.withColumn("signatures", signatures("text", anchors))
    found = marked.withColumn("next", F.max(F.struct("place", "text", "signatures")).over(below)).where("NOT copied")
    return found.select("id", "text", "signatures", F.expr("left(next.text, int(length(text) div 2))").alias("piece"),
                        F.col("next.signatures").alias("next_signatures"))


def edited(text: str, piece: str) -> Column:
    """The text with its last half replaced by as much of ``piece``, or by all of it."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(F.col(text), F.lit(1), F.length(text) - half), F.substring(F.col(piece), F.lit(1), half))

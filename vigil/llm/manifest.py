"""A hash tree over a dataset: one root for all rows, and for each row the digests that prove it.

Rows are the leaves of their source's tree, in order of id, and the sources' roots the leaves of one more tree.
A node is labelled with the interval of leaf ranks it covers, and a node lies below another if its interval lies
inside the other's. Levels are taken in buckets: the nodes of a bucket that lie inside one interval of its top level
are one row of a table, so a containment join is an equality join on the interval's number and no key is frequent.
The siblings of a node are what its parent's interval holds besides its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sinks.stored import stored

#: Nodes that are hashed together, and the levels of a bucket.
FAN = 3
LEVELS = 5
_LONGEST = 39  # FAN ** 39 exceeds every row count
_PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text, or ``-`` if null."""
    def written(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(leaves: DataFrame, name: str) -> DataFrame:
    """Add each leaf's ``rank`` in its ``tree`` and the tree's ``height``.

    Leaves are dealt out by ranges of their order and stored; only a count for each range and tree is
    summed across ranges, so a tree may hold most leaves.
    """
    ranged = stored(leaves.repartitionByRange("tree", "at", "digest").withColumn("range", F.spark_partition_id()), name)
    counts = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    powers = F.lit([float(FAN ** i) for i in range(_LONGEST)])
    counts = counts.select("tree", "range", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("count"))
    counts = counts.withColumn("height", F.size(F.filter(powers, lambda power: power < F.col("count")))).drop("count")
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("at", "digest"))
    return ranged.join(counts, ["tree", "range"]).withColumn("rank", F.col("before") + within - 1).drop("range", "before")


def _hashed_runs(digests: str) -> Column:
    """The digest of every run of ``FAN`` nodes; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(digests, run * FAN + 1, FAN), ""), 256))


def _bucket(nodes: DataFrame, number: int, payload: list[str]) -> DataFrame:
    """The nodes of bucket ``number`` by the interval that holds them: their digests ``level0`` up to the interval's ``top``.

    ``rise`` is how many levels the tree still has there.
    """
    interval = F.floor(F.col("rank") / FAN ** LEVELS).cast("long")
    rise = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("height") - number * LEVELS))
    rows = nodes.groupBy("tree", interval.alias("interval"), "height").agg(
        F.sort_array(F.collect_list(F.struct("rank", "digest", *payload))).alias("nodes")).withColumn("rise", rise)
    rows = rows.withColumn("level0", F.col("nodes.digest"))
    for level in range(LEVELS):
        below = f"level{level}"
        rows = rows.withColumn(f"level{level + 1}", F.when(F.col("rise") > level, _hashed_runs(below)).otherwise(F.col(below)))
    return rows.withColumn("top", F.col(f"level{LEVELS}")[0])


def _siblings(place: Column) -> Column:
    """The proof of the node at ``place`` of ``level0``, up to the interval's top."""
    steps = []
    for level in range(LEVELS):
        own = F.floor(place / FAN ** level).cast("int")
        start = own - own % FAN
        digests = F.col(f"level{level}")
        steps.append(F.struct(F.array_join(F.slice(digests, start + 1, own - start), "").alias("left"),
                              F.array_join(F.slice(digests, own + 2, FAN - 1 - own + start), "").alias("right")))
    return F.slice(F.array(*steps), F.lit(1), F.col("rise"))


def _grown(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The buckets of all trees over ``tree, at, digest, record``, from the leaves up to one row for each tree."""
    nodes = _ranked(leaves, f"{name}-leaves")
    height = nodes.agg(F.max("height")).first()[0] or 0
    buckets = [stored(_bucket(nodes, 0, ["record"]), f"{name}-nodes")]
    for number in range(1, -(-height // LEVELS)):
        tops = buckets[-1].select("tree", F.col("interval").alias("rank"), "height", F.col("top").alias("digest"))
        buckets.append(_bucket(tops, number, []))
    return buckets


def _proved(buckets: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf as ``node`` with its ``proof``; ``above`` has each tree's own proof and columns to pass down."""
    passed = [name for name in above.columns if name not in ("tree", "proof")]
    found = above.withColumn("interval", F.lit(0))
    for bucket in reversed(buckets):
        proofs = F.transform("nodes", lambda node, place: F.struct(node.alias("node"), F.concat(_siblings(place), F.col("proof")).alias("proof")))
        found = bucket.join(found, ["tree", "interval"]).select("tree", *passed, F.inline(proofs))
        found = found.withColumn("interval", F.col("node.rank"))
    return found.drop("tree", "interval")


def with_proofs(rows: DataFrame, leaf_col: str, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Every row as ``record``, with its ``leaf``, its source's ``subroot``, the ``root`` and its ``proof``.

    A proof lists, for each level from the leaf up, the digests left and right of the node on the way. Rows without a
    source form a tree of their own, the first one; rows without id come first in theirs. Repeated rows are
    leaves of their own. An empty table gives no rows. ``rows`` should hold digests and ids, not texts, since
    it is sorted and grouped; its columns can have any name and any type that can be sorted.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("-"))  # null sorts first
    record = F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("record")
    leaves = _grown(rows.select(tree.alias("tree"), F.col(id_col).alias("at"), F.col(leaf_col).alias("digest"), record), "manifest")
    subroots = leaves[-1].select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("top").alias("digest"), F.struct("tree").alias("record"))
    sources = _grown(subroots, "manifest-sources")
    root = sources[-1].select("tree", F.col("top").alias("root"), F.array().cast(_PROOF).alias("proof"))
    above = _proved(sources, root).select("node.record.tree", F.col("node.digest").alias("subroot"), "root", "proof")
    return _proved(leaves, above).select("node.record", F.col("node.digest").alias("leaf"), "subroot", "root", "proof")

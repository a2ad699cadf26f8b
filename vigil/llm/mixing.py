"""Mix documents to target weights along a tree such as domain, language and source.

A token budget is handed down from the root: siblings share it by weight, and what a small one
cannot fill goes to its siblings first, then, if they are all full, to its parent's siblings. A
leaf may be read several times; the last time, documents are taken in seeded random order up to
the leaf's budget. The order is a hash, so each leaf is cut at one hash value and the documents
themselves are only filtered, never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sinks.stored import stored

#: Weights by length of text and by language; what is not listed counts 1.
FORM_WEIGHTS = {"short": 1.0, "article": 10.0, "long": 10.0}
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}
#: Parts of the hash range whose token sums are kept per leaf; only one part is ranked row by row.
PARTS = 4096


def word_count(text: str | Column) -> Column:
    """White-space separated words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column, epochs: int) -> DataFrame:
    """Tokens to take from each leaf: ``leaves`` (``levels`` and ``tokens``) with a column ``budget``.

    ``weights[level][value]`` is a node's weight among its siblings, 1 if not given.
    """
    nodes = leaves.withColumn("room", F.col("tokens") * float(epochs))
    for level in levels:
        known = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            known = F.when(F.col(level) == value, float(weight)).otherwise(known)
        nodes = nodes.withColumn(f"weight_{level}", known)
    granted = nodes.agg(F.least(budget, F.sum("room")).alias("budget"))
    above: list[str] = []
    for level in levels:
        own = [*above, level]
        rooms = nodes.groupBy(*own).agg(F.sum("room").alias("room"), F.first(f"weight_{level}").alias("weight"))
        joined = rooms.crossJoin(granted) if not above else rooms.join(granted, [rooms[c].eqNullSafe(granted[c]) for c in above]).select(rooms["*"], granted["budget"])
        # Filled siblings come first; the share per weight left to the others is highest where they end.
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.nullif("weight", F.lit(0.0)), *own)
        taken = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("room"))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        joined = joined.withColumn("share", F.when(F.col("weight") > 0, (F.col("budget") - taken) / waiting))
        share = F.max("share").over(Window.partitionBy(*above))
        granted = joined.withColumn("budget", F.coalesce(F.least("room", F.greatest(share, F.lit(0.0)) * F.col("weight")), F.lit(0.0))).select(*own, "budget")
        above = own
    return leaves.join(granted, [leaves[c].eqNullSafe(granted[c]) for c in levels]).select(leaves["*"], granted["budget"])


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], id_col: str = "doc_id",
        text_col: str = "text", share: float = 1.0, epochs: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` mixed to ``weights`` with ``share`` of its own number of words as the budget.

    ``levels`` names the tree's levels from the top and how a document is placed. A document is
    repeated when its leaf is read again, at most ``epochs`` times. Null is a value like others.
    Documents of equal hash stand or fall together. Texts without words cost nothing and follow
    their hash. An empty table gives an empty one.
    """
    inner = {f"__{name}": place.cast("string") for name, place in levels.items()}
    names = list(inner)
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col))
    placed = docs.withColumns({**inner, "__order": order})
    sizes = stored(placed.select(*names, "__order", word_count(text_col).alias("tokens")), "sizes")
    part = F.floor((F.col("__order") / 2.0**64 + 0.5) * PARTS)
    parts = stored(sizes.groupBy(*names, part.alias("part")).agg(F.sum("tokens").alias("tokens"), F.max("__order").alias("last")), "parts")
    leaves = parts.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = stored(budgets(leaves, names, {f"__{k}": v for k, v in weights.items()}, F.lit(float(total) * share), epochs), "budgets")
    plan = plan.withColumn("rounds", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1))
    plan = plan.withColumn("rest", F.col("budget") - F.col("rounds") * F.col("tokens")).drop("tokens", "budget")

    def same(a: DataFrame, b: DataFrame) -> list[Column]:
        return [a[c].eqNullSafe(b[c]) for c in names]

    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("part"))
    reached = parts.withColumn("upto", before).join(plan, same(parts, plan)).select(parts["*"], "upto", "rest")
    whole = reached.where("upto <= rest").select(*names, F.col("last").alias("cut"))
    split = reached.where("upto > rest AND upto - tokens <= rest").select(*names, "part", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))
    ranked = sizes.withColumn("part", part)
    ranked = ranked.join(split, [*same(ranked, split), ranked["part"] == split["part"]]).select(ranked["*"], "left")
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("__order"))
    cuts = whole.union(ranked.withColumn("upto", upto).where("upto <= left").select(*names, F.col("__order").alias("cut")))
    cuts = cuts.groupBy(*names).agg(F.max("cut").alias("__cut"))
    ends = stored(plan.join(cuts, same(plan, cuts), "left").select(plan["*"], "__cut"), "cuts").drop("rest")
    times = (F.col("rounds") + F.when(F.col("__order") <= F.col("__cut"), 1).otherwise(0)).cast("int")
    return (placed.join(F.broadcast(ends) if ends.count() <= 100_000 else ends, same(placed, ends)).withColumn("__times", times).where("__times > 0")
            .withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns))


def by_form_language_and_source(docs: DataFrame) -> DataFrame:
    """Mix documents whose domain is their form: under 100 words, under 2,000, or longer."""
    words = word_count("text")
    form = F.when(words < 100, "short").when(words < 2000, "article").otherwise("long")
    return mix(docs, {"domain": form, "lang": F.col("lang"), "source": F.col("source")}, {"domain": FORM_WEIGHTS, "lang": LANGUAGE_WEIGHTS})

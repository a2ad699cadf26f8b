"""Range frames of data-dependent width that stay linear and split hot keys.

Spark's ``rangeBetween`` takes only literal bounds and re-evaluates a sliding frame for
every row, so a frame ``[x, x + width]`` over a busy key costs rows x frame size, and the
whole key lands in one task. Here the order axis is cut into blocks of ``width + 1``:
a frame starting in block ``b`` ends in block ``b`` or ``b + 1``. Each row is kept in its
own block and copied into the neighbouring block, and every frame becomes the
combination of two *growing* frames inside one (key, block) partition:

* forward ``[x, x + width]``: the rest of the own block (descending order) plus the
  next block's rows up to ``x + width`` (copies ordered by ``order - width``);
* backward ``[x - width, x]``: the own block up to ``x`` plus the previous block's rows
  from ``x - width`` on (copies ordered by ``order + width``, descending).

Growing frames are evaluated incrementally, the partition size is bounded by two
blocks, and a key that holds a third of the data is spread over many tasks by runs of four
blocks. Rows are copied after the shuffle, so only those that a neighbouring run needs are
sent twice. Both window specs share that exchange. Aggregates are sum, min and max (count is the sum
of a column of ones).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RUN, _BLOCK, _OWN, _SHIFTED = "_frame_run", "_frame_block", "_frame_own", "_frame_shifted"
# Blocks of one key that are shuffled together.
_RUN_BLOCKS = 4


def _width_column(width: str | int) -> Column:
    return F.lit(width).cast("long") if isinstance(width, int) else F.col(width).cast("long")


def bounded_frame(df: DataFrame, keys: Sequence[str], order: str, width: str | int,
                  aggregates: Sequence[tuple[str, str, str]], direction: str = "forward",
                  fold: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> DataFrame:
    """Aggregate, for every row, the rows with equal ``keys`` whose ``order`` value lies in
    ``[x, x + width]`` (forward) or ``[x - width, x]`` (backward), both ends included.

    ``aggregates`` lists ``(output, kind, input)`` with kind ``sum``, ``min`` or ``max``.
    ``order`` must be an integral column; ``width`` a constant or a column that is constant
    per key.

    ``fold`` may merge rows before the frames see them: it gets the shuffled rows and the columns it has to keep apart
    besides ``order``, and returns these, ``order``, ``width`` and the inputs of the aggregates. Its grouping needs no
    shuffle of its own.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    x = F.col(order).cast("long")
    w = _width_column(width)
    size = w + F.lit(1)
    # exact: the numerator is a multiple of the block size
    block = F.floor((x - F.pmod(x, size)) / size).cast("long")
    start = block * size
    if direction == "forward":
        needed = x - start <= w - F.lit(1)
        copy = F.struct((block - 1).alias("b"), F.lit(False).alias("o"), (x - w).alias("u"))
    else:
        needed = start + size - x <= w
        copy = F.struct((block + 1).alias("b"), F.lit(False).alias("o"), (x + w).alias("u"))
    own = F.struct(block.alias("b"), F.lit(True).alias("o"), x.alias("u"))
    # a row goes to its own run of blocks and, when the neighbouring run needs its copy, there too
    run, copy_run = F.floor(block / _RUN_BLOCKS), F.floor(copy["b"] / _RUN_BLOCKS)
    runs = F.filter(F.array(run, F.when(needed & (copy_run != run), copy_run)), lambda r: r.isNotNull())
    sent = df.select("*", F.explode(runs).alias(_RUN)).repartition(*keys, _RUN)
    if fold is not None:
        sent = fold(sent, [*keys, _RUN])
    # there it yields itself and its copy, as far as they belong to that run
    placed = F.filter(F.array(F.when(F.col(_RUN) == run, own), F.when(needed & (F.col(_RUN) == copy_run), copy)), lambda e: e.isNotNull())
    both = sent.select("*", F.explode(placed).alias("_frame")).select(
        "*", F.col("_frame.b").alias(_BLOCK), F.col("_frame.o").alias(_OWN),
        F.col("_frame.u").alias(_SHIFTED)).drop("_frame")

    part = Window.partitionBy(*keys, _RUN, _BLOCK)
    grow = (Window.unboundedPreceding, Window.currentRow)
    if direction == "forward":
        own_frame = part.orderBy(F.col(order).desc()).rangeBetween(*grow)
        copy_frame = part.orderBy(F.col(_SHIFTED).asc()).rangeBetween(*grow)
    else:
        own_frame = part.orderBy(F.col(order).asc()).rangeBetween(*grow)
        copy_frame = part.orderBy(F.col(_SHIFTED).desc()).rangeBetween(*grow)

    is_own = F.col(_OWN)
    partial = []
    for name, kind, source in aggregates:
        if kind not in ("sum", "min", "max"):
            raise ValueError(f"unknown aggregate kind {kind!r}")
        fn = {"sum": F.sum, "min": F.min, "max": F.max}[kind]
        partial.append(fn(F.when(is_own, F.col(source))).over(own_frame).alias(f"_a_{name}"))
        partial.append(fn(F.when(~is_own, F.col(source))).over(copy_frame).alias(f"_b_{name}"))
    # all frame columns in one projection: one window operator (and sort) per spec
    framed = both.select("*", *partial).where(is_own)
    finals = []
    for name, kind, _ in aggregates:
        a, b = F.col(f"_a_{name}"), F.col(f"_b_{name}")
        if kind == "sum":
            finals.append(F.coalesce(a + b, a, b).alias(name))
        elif kind == "min":
            finals.append(F.least(a, b).alias(name))
        else:
            finals.append(F.greatest(a, b).alias(name))
    helpers = [_RUN, _BLOCK, _OWN, _SHIFTED] + [f"_{p}_{n}" for n, _, _ in aggregates for p in "ab"]
    kept = [c for c in sent.columns if c != _RUN and c not in {n for n, _, _ in aggregates}]
    return framed.select(*kept, *finals).drop(*[h for h in helpers if h in kept])

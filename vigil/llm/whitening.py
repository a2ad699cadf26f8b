"""Whitening of embeddings with an exact covariance.

Entries become integers. The bits of each dimension are packed across rows into words, one plane for each
bit, and the number of ones that two planes share, weighted by their bits, gives sums of products without
rounding. The covariance is centred in whole numbers too and only then divided and taken apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.workers import returning_memory

SCALE = 1024
#: Scaled entries beyond this count as this, so that sums over a task's rows fit 64 bits.
FARTHEST = 2.0 ** 38
#: Rows packed at a time.
BLOCK = 4096
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_SHARE = 1e-10
_TOTAL = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the fitted vectors; ``low`` is taken off every entry before ``sums`` are formed."""

    count: int
    width: int
    low: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float


def scaled(vector: str | Column) -> Column:
    """The entries as whole numbers; null if the vector or an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * SCALE, F.lit(FARTHEST)), F.lit(-FARTHEST)))))


def _planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of ``numbers`` (dimensions x rows) as words of 64 rows: dimensions x bits x words."""
    places = np.arange(bits, dtype=np.int64)[None, :, None]
    packed = np.packbits(((numbers[:, None, :] >> places) & 1).astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def products(rows: DataFrame, width: int, low: int, bits: int) -> dict[tuple[int, int], int]:
    """Exact sums of products of every two dimensions of the column ``x``, less ``low``.

    A last dimension of ones is added: its products are the sums of the others and the number of rows.
    """
    @returning_memory
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((width + 1, bits, width + 1), np.int64)
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            numbers = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - low
            for start in range(0, len(numbers), BLOCK):
                block = numbers[start:start + BLOCK].T
                planes = _planes(np.vstack([block, np.ones((1, block.shape[1]), np.int64)]), bits)
                for a in range(width + 1):
                    for bit in range(bits):
                        common = np.bitwise_count(planes[a:] & planes[a, bit]).sum(axis=2, dtype=np.int64)
                        found[a, bit, a:] += common @ weights
        if found.any():
            total = sum(found[:, bit, :].astype(object) << bit for bit in range(bits))
            a, b = np.triu_indices(width + 1)
            sums = pa.array([Decimal(int(v)) for v in total[a, b]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), sums], ["a", "b", "total"])

    sums = rows.select("x").mapInArrow(partial, f"a int, b int, total {_TOTAL}").groupBy("a", "b").agg(F.sum("total").alias("total"))
    return {(r["a"], r["b"]): int(r["total"]) for r in sums.collect()}


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn the whitening of all vectors of the commonest length; None if there are none.

    Vectors that are null, empty or hold null or non-finite entries take no part. Only the sums of products,
    one for every two dimensions, come to the driver.
    """
    rows = vectors.select(scaled(vector_col).alias("x")).where("size(x) > 0")
    spans = rows.groupBy(F.size("x").alias("width")).agg(
        F.count("*").alias("count"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high"))
    span = spans.orderBy(F.desc("count"), "width").first()
    if span is None:
        return None
    width, count, low = span["width"], span["count"], span["low"]
    found = products(rows.where(F.size("x") == width), width, low, max(1, int(span["high"] - low).bit_length()))
    sums = [found[a, width] for a in range(width)]
    covariance = np.empty((width, width))
    for a in range(width):
        for b in range(a, width):
            covariance[a, b] = covariance[b, a] = (count * found[a, b] - sums[a] * sums[b]) / count ** 2
    variances, axes = np.linalg.eigh(covariance)
    kept = [i for i in range(width - 1, -1, -1) if variances[i] > LEAST_SHARE * variances[-1] > 0][:components]
    return Whitening(count, width, low, sums, variances[kept], axes[:, kept], float(np.trace(covariance)))


def whitened(vector: str | Column, model: Whitening) -> Column:
    """``deviation`` of a vector and its ``values`` on the components; null for vectors that take no part.

    ``deviation`` is the exact sum over dimensions of (count * x - sum) squared.
    """
    sums, low = np.array(model.sums, dtype=np.int64), model.low
    directions = model.axes / np.sqrt(model.variances)
    means = np.array([s / model.count for s in model.sums])

    @F.pandas_udf("squares long, products long, values array<double>")
    def parts(column: pd.Series) -> pd.DataFrame:
        x = np.array(column.to_list(), dtype=np.int64).reshape(-1, len(sums)) - low
        return pd.DataFrame({"squares": (x * x).sum(axis=1), "products": x @ sums, "values": list((x - means) @ directions)})

    def exact(value: int) -> Column:
        return F.lit(Decimal(value)).cast(_TOTAL)

    def result(part: Column) -> Column:
        squares, crossed = (part[name].cast(_TOTAL) for name in ("squares", "products"))
        deviation = exact(model.count ** 2) * squares - exact(2 * model.count) * crossed + exact(sum(s * s for s in model.sums))
        return F.struct(deviation.cast(_TOTAL).alias("deviation"), part["values"].alias("values"))

    numbers = scaled(vector)
    takes_part = F.coalesce(F.size(numbers) == model.width, F.lit(False))
    stand_in = F.array_repeat(F.lit(low).cast("long"), model.width)  # a worker gets every row
    return F.when(takes_part, result(parts(F.when(takes_part, numbers).otherwise(stand_in))))


def by_component(rows: DataFrame, model: Whitening, values_col: str = "values") -> DataFrame:
    """One row for each component, with its share of all variance and how far the table is from being white.

    ``identity_error`` is the largest entry of the covariance of all values less the identity.
    """
    places = range(len(model.variances))
    entries = [F.abs(F.covar_pop(F.col(values_col)[a], F.col(values_col)[b]) - float(a == b)) for a in places for b in places if a <= b]
    error = rows.agg(F.array_max(F.array(*entries)).alias("error")).first()["error"]
    shares = F.lit([float(v / model.total_variance) for v in model.variances])
    exploded = rows.select(*[c for c in rows.columns if c != values_col], F.posexplode(values_col).alias("place", "whitened"))
    return exploded.select(*exploded.columns, (F.col("place") + 1).cast("int").alias("component"), F.get(shares, "place").alias("explained"),
                           F.lit(error).cast("double").alias("identity_error")).drop("place")

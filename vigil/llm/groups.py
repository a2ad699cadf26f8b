"""Sets of ids, sorted groups inside tasks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sinks.stored import stored


#: Tables of ids up to this many rows (some 30 MB) are sent to every executor.
BROADCAST_ROWS = 2_000_000


def ids_of(df: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of a stored table's column as ``name``, to select rows of a large table.

    Up to BROADCAST_ROWS of them are broadcast, so the large table stays where it is; beyond that
    Spark chooses the join.
    """
    ids = df.select(F.col(column).alias(name)).distinct()
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no group of equal ``keys`` is split between two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(last[::-1].argmin()) if not last.all() else 0
        if cut:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = [frame.iloc[cut:]]
        elif held and (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = [frame]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def _forest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one partition: one link (node, smallest node) per node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for frame in frames:
        for a, b in zip(frame["u"].tolist(), frame["v"].tolist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    rows = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pd.DataFrame(rows, columns=["u", "v"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (longs, not null).

    The component is its smallest node. Each partition first reduces its own links to a forest
    by union-find; then every node's neighbours are tied to the smallest one, alternately from
    the larger and the smaller side, until the links no longer change. A hub with very many
    neighbours is aggregated before the shuffle and its join can be split.
    """
    edges = (links.where("a <> b").select(F.col("a").cast("long").alias("u"), F.col("b").cast("long").alias("v"))
             .mapInPandas(_forest, "u long, v long"))
    edges, seen = stored(edges, "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = larger.where("u <> v")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

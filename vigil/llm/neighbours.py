"""Approximate nearest neighbours by cosine, with a permutation index.

Some sampled vectors are pivots. Every vector is represented by the order of the pivots by
nearness and posted in the file of its nearest one. A query visits the files of its own nearest
pivots, ranks the vectors there by the footrule distance between the two orders (the sum over
pivots of the difference in place) and computes the exact cosine for the best of them. Files are
cut into blocks, so neither a hot pivot nor many copies of a vector meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots are chosen among this many sampled vectors, each as far as possible from those before.
SAMPLE = 2000
PIVOTS = 64
#: Files that a query visits, and the share of each file that is ranked again by the exact cosine.
VISITED = 52
RERANKED = 0.15
BLOCK = 20_000
#: Products of whole blocks may differ from row-wise ones by less than this.
ROUNDING = 1e-9


def pivots_of(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS unit vectors of the sample, each the one least like all before it."""
    sample = np.unique(sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0)
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order."""
    near = vectors @ pivots.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argsort(np.argsort(-near, axis=1, kind="stable"), axis=1).astype(np.int16)


def _files(pivots: np.ndarray, visited: int):
    """Add the files of each vector: its nearest pivots."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                order = np.argsort(places(np.stack(frame["vector"]), pivots), axis=1)[:, :visited]
                yield frame.assign(files=list(order.astype(np.int32)))
    return run


def _search(pivots: np.ndarray, k: int):
    def run(file: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        if file.empty or queries.empty:
            return none
        vectors, ids = np.stack(file["vector"]), file["id"].to_numpy()
        posted = np.ascontiguousarray(places(vectors, pivots).T)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        some = min(len(ids), max(int(len(ids) * RERANKED) + 1, 4 * k))
        out = []
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            asked, asked_ids = np.stack(part["vector"]), part["id"].to_numpy()
            distance = np.zeros((len(part), len(ids)), dtype=np.int16)
            for own, other in zip(np.ascontiguousarray(places(asked, pivots).T), posted, strict=True):
                distance += np.abs(own[:, None] - other[None, :])
            # Vectors as near as the last place stay in, so copies are not separated.
            limit = np.partition(distance, some - 1, axis=1)[:, some - 1:some]
            rough = np.where((distance <= limit) & (asked_ids[:, None] != ids[None, :]), asked @ vectors.T / norms, -np.inf)
            last = np.partition(rough, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
            length = np.sqrt((asked * asked).sum(axis=1))
            for i in range(len(part)):
                near = np.flatnonzero((rough[i] >= last[i] - ROUNDING * length[i]) & np.isfinite(rough[i]))
                score = (vectors[near] * asked[i]).sum(axis=1) / (norms[near] * length[i])
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": asked_ids[i], "id": ids[near][best], "score": score[best]}))
        return pd.concat(out, ignore_index=True) if out else none
    return lambda key, file, queries: run(file, queries)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: for each query its ``k`` most similar rows of ``vectors``.

    The score is the cosine of the original vectors in double precision; ties go to the smaller
    id, and a row is no neighbour of a query with its own id. Rows without id, and vectors that
    are null, zero, of an unusual length or hold null or non-finite components, take no part.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(finite & F.exists("vector", lambda x: x != 0))

    spark, rows, asked = vectors.sparkSession, usable(vectors), usable(queries)
    schema = "query_id long, id long, score double"
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    rows, asked = (df.where(F.size("vector") == usual["n"]) for df in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    pivots = pivots_of(np.stack(sample["vector"]))

    posted = rows.mapInPandas(_files(pivots, 1), "id long, vector array<double>, files array<int>").select("id", "vector", F.col("files")[0].alias("file"))
    blocks = posted.groupBy("file").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    posted = posted.join(F.broadcast(blocks), "file").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
    visiting = (asked.mapInPandas(_files(pivots, VISITED), "id long, vector array<double>, files array<int>")
                .select("id", "vector", F.explode("files").alias("file")).join(F.broadcast(blocks), "file")
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    found = posted.groupBy("file", "block").cogroup(visiting.groupBy("file", "block")).applyInPandas(_search(pivots, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

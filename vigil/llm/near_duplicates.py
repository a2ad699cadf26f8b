"""Near-duplicate documents by SuperMinHash signatures, exact verification and union-find.

1. Every text becomes its set of word shingles, a signature and a digest of the set. Texts with
   equal sets are one node from here on, however many copies there are.
2. Signatures are cut into bands; nodes that share a band meet in a bucket, large buckets in
   pairs of blocks. A task compares the signatures, then the full sets of every promising pair
   that its own union-find has not joined yet, so it returns fewer links than it has nodes.
3. Connected components over these links are the groups.

SuperMinHash gives element e the value ``j + random`` at the j-th slot of a permutation of its
own; a slot keeps the least value. One element thus has a different rank in every slot, which
lowers the variance, and a text is finished after step j once all its slots hold less than j + 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.groups import connected_components, ids_of, whole_groups
from vigil.llm.word_hashes import mix, shingles, words_of
from vigil.llm.workers import returning_memory
from vigil.sinks.stored import stored

SLOTS = 256
#: 42 bands of 6 slots: a pair at the threshold of 0.8 meets in none of them in 3 of a million cases.
BAND_ROWS = 6
BANDS = SLOTS // BAND_ROWS
BAND_MASK = 63
#: A pair is promising if its estimate is at most this far below the threshold, over 4.5 standard errors.
SLACK = 0.12
BLOCK = 2048
#: Rows of small buckets whose sets are held at a time.
HELD_ROWS = 1000


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of SLOTS 32-bit minima per text; ``values[offsets[i]:offsets[i + 1]]`` are text i's elements."""
    texts = len(offsets) - 1
    slots = np.full(texts * SLOTS, 0xFFFFFFFF, dtype=np.uint32)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    start, stride = (values >> np.uint64(8)) & np.uint64(SLOTS - 1), (values >> np.uint64(16)) | np.uint64(1)
    for step in range(SLOTS):
        if not len(owner):
            break
        at = ((start + stride * np.uint64(step)) & np.uint64(SLOTS - 1)).astype(np.int64)
        draw = (mix(values + np.uint64(step + 1)) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(slots, owner * SLOTS + at, draw + np.uint32(step << 24))
        if step + 1 < SLOTS:
            limit = np.uint32((step + 1) << 24)
            open_texts = (slots.reshape(texts, SLOTS) >= limit).any(axis=1)
            going = open_texts[owner]
            if not going.all():
                owner, start, stride, values = owner[going], start[going], stride[going], values[going]
    return slots.reshape(texts, SLOTS)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per signature and band; its lowest bits are the band's number."""
    banded = np.ascontiguousarray(minima[:, :BANDS * BAND_ROWS]).view(np.uint64)
    words = mix(banded.reshape(len(minima), BANDS, BAND_ROWS // 2))
    keys = words[:, :, 0]
    for i in range(1, BAND_ROWS // 2):
        keys = mix(keys * np.uint64(31) + words[:, :, i])
    return ((keys & ~np.uint64(BAND_MASK)) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in words_of(batch.column("text")):
                values, offsets = shingles(words, width)
                keys = band_keys(signatures(values, offsets))
                sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(first, len(words)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "bands": pa.array([k if len(s) else None for k, s in zip(keys, sets, strict=True)], pa.list_(pa.int64())),
                })
    return run


def _blocked(members: DataFrame) -> DataFrame:
    """Copy each member of a bucket to every pair of blocks it takes part in."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("n", "other"))


def _promising(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of signatures that agree in a share of at least ``least`` of their slots, best first."""
    if a.size * len(b) <= 1 << 22:
        alike = (a[:, None, :] == b[None, :, :]).sum(axis=2)
    else:
        alike = np.zeros((len(a), len(b)), dtype=np.int16)
        for left, right in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T), strict=True):
            alike += left[:, None] == right[None, :]
    # Up to four million pairs in a group of copies: 32-bit positions, one array at a time.
    at = np.flatnonzero(alike >= least * SLOTS).astype(np.int32)
    at = at[np.argsort(-alike.ravel()[at], kind="stable")]
    return at // np.int32(len(b)), at % np.int32(len(b))


def _links(width: int, percent: int):
    """Links within each pair of blocks, confirmed on the full sets; joined pairs are not tried again."""
    def of_group(rows: pd.DataFrame, sets: list[np.ndarray], signature: np.ndarray, bands: np.ndarray) -> Iterator[tuple[int, int]]:
        nodes, own = rows["node"].tolist(), rows["own"].to_numpy()
        low, high, band = rows["low"].iloc[0], rows["high"].iloc[0], int(rows["bucket"].iloc[0]) & BAND_MASK
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        x, y = _promising(signature[left], signature[right], percent / 100 - SLACK)
        root = list(range(len(rows)))
        for start in range(0, len(x), 1 << 16):
            i, j = left[x[start:start + (1 << 16)]], right[y[start:start + (1 << 16)]]
            if low == high:
                i, j = i[i < j], j[i < j]
            # A pair that shares an earlier band is compared in that band's bucket.
            first = ~(bands[i, :band] == bands[j, :band]).any(axis=1)
            for p, q in zip(i[first].tolist(), j[first].tolist(), strict=True):
                a, b = p, q
                while root[a] != a:
                    root[a] = a = root[root[a]]
                while root[b] != b:
                    root[b] = b = root[root[b]]
                if a == b:
                    continue
                common = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
                if 100 * common >= percent * (len(sets[p]) + len(sets[q]) - common):
                    root[a] = b
                    yield nodes[p], nodes[q]

    def of_groups(frame: pd.DataFrame, edges: list[int]) -> Iterator[tuple[int, int]]:
        sets, minima = [], []
        for _, words in words_of(pa.array(frame["text"], pa.string())):
            values, offsets = shingles(words, width)
            sets += [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            minima.append(signatures(values, offsets))
        minima = np.concatenate(minima)
        signature, bands = (minima & np.uint32(0xFF)).astype(np.uint8), band_keys(minima)
        for i, j in zip(edges, edges[1:], strict=False):
            yield from of_group(frame.iloc[i:j], sets[i:j], signature[i:j], bands[i:j])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["bucket", "low", "high"]
        for frame in whole_groups(frames, keys):
            edges = [*np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1)), len(frame)]
            found, first = [], 0
            while first < len(edges) - 1:
                last = max(first + 1, int(np.searchsorted(edges, edges[first] + HELD_ROWS, side="right")) - 1)
                found += of_groups(frame.iloc[edges[first]:edges[last]], [e - edges[first] for e in edges[first:last + 1]])
                first = last
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by ``100 * |A & B| >= percent * |A | B|`` over their shingle sets.

    Returns ``id, n_shingles, component_id, kept`` with one row per row of ``docs`` that has an
    id: ``component_id`` is the smallest id reachable over links and ``kept`` marks the row of
    that id. A null or blank text has an empty set and stays alone. Rows that share an id are
    treated as one document with several texts. Rows without an id are left out, and other
    columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    profiles = stored(rows.mapInArrow(returning_memory(_profiles(width)), "id long, n_shingles long, set_key binary, bands array<long>"), "profiles")
    classes = profiles.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("node"))
    classes = stored(classes, "classes")
    nodes = profiles.join(classes.withColumnRenamed("node", "id"), ["set_key", "id"]).select(F.col("id").alias("node"), "bands").distinct()

    postings = nodes.select("node", F.explode("bands").alias("bucket"))
    # Of buckets with the same members only the one of the first band is kept.
    buckets = (postings.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("members"))
               .where("n > 1").groupBy("n", "least", "members").agg(F.min_by("bucket", F.col("bucket").bitwiseAND(BAND_MASK)).alias("bucket")))
    members = stored(postings.join(buckets.select("n", "bucket"), "bucket"), "members")
    texts = rows.join(ids_of(members, "node", "id"), "id", "left_semi").withColumnRenamed("id", "node")
    links = (_blocked(members).join(texts, "node").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
             .select("bucket", "low", "high", "own", "node", "text").mapInPandas(returning_memory(_links(width, percent)), "a long, b long"))

    parts = connected_components(links)
    return (profiles.join(classes, "set_key", "left").withColumn("node", F.coalesce("node", "id"))
            .join(parts, "node", "left")
            .select("id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row per group of near-duplicates, the one with the smallest id.

    Of several rows with that id any one stays. Rows without an id all stay.
    """
    groups = stored(near_duplicates(docs, id_col, text_col, width, percent), "groups")
    repeated = groups.where("kept").groupBy("id").count().where("count > 1").select("id")
    gone = groups.where("NOT kept").select("id").union(repeated)
    return (docs.join(ids_of(gone, "id", id_col), id_col, "left_anti")
            .unionByName(docs.join(ids_of(repeated, "id", id_col), id_col, "left_semi").dropDuplicates([id_col])).select(docs.columns))

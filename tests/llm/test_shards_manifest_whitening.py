"""Shards, hash tree and whitening against direct computations, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import manifest, queries, sharding, whitening
from vigil.session import work_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(1)
    texts = ["x" * rng.randint(0, 400) + str(i // 3) for i in range(3000)] + ["copy " * 20] * 1500 + [None, "", "é" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sharding.into_shards(docs, shards=7).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(texts)))
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r["id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["id"]] or ""].add(r["shard"])
    mean = sum(sizes.values()) / 7
    assert set(sizes) == set(range(7)) and max(abs(s - mean) for s in sizes.values()) <= 0.02 * mean + 18001
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {t for t, h in homes.items() if len(h) > 1} <= {"copy " * 20}


def test_shards_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, 1), (None, "a", 2), (3, "a", 3), (3, "a", 3)], "doc_id long, text string, shard int")
    rows = sharding.into_shards(docs, shards=2, whole=True).collect()
    assert sorted(r["record"]["shard"] for r in rows) == [1, 2, 3, 3]
    assert sharding.into_shards(docs.limit(0)).collect() == []


def test_written_shards_hold_every_row_in_its_folder(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    path = f"{work_root(spark)}/shards-{uuid.uuid4().hex}"
    sharding.write_shards(docs, path, shards=4)
    back = spark.read.parquet(path)
    assert sorted(r["record"]["doc_id"] for r in back.collect()) == list(range(100))
    assert back.select("shard").distinct().count() == 4


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        start = place - place % 3
        found.append(("".join(level[start:place]), "".join(level[place + 1:start + 3])))
        place //= 3
    return found


def test_manifest_equals_a_tree_built_by_hand(spark):
    counts = {None: 1, "": 4, "a": 800, "z": 244, "é": 3}  # by bytes: one leaf, short runs, more levels than one bucket
    rows, number = [], 0
    for source, count in counts.items():
        for _ in range(count):
            rows.append((number, source, digest(str(number))))
            number += 1
    shuffled = random.Random(2).sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "doc_id long, source string, leaf string").repartition(6)
    got = {r["record"]["doc_id"]: r for r in manifest.with_proofs(table, "leaf").withColumn("again", manifest.folded("leaf", "proof")).collect()}
    trees = [tree([r[2] for r in rows if r[1] == source]) for source in counts]
    top = tree([levels[-1][0] for levels in trees])
    assert len(got) == len(rows)
    number = 0
    for place, levels in enumerate(trees):
        for leaf in range(len(levels[0])):
            r = got[number]
            assert (r["subroot"], r["root"], r["again"]) == (levels[-1][0], top[-1][0], top[-1][0])
            assert [tuple(step) for step in r["proof"]] == siblings(levels, leaf) + siblings(top, place)
            number += 1


def test_manifest_of_odd_tables(spark):
    leaf = manifest.leaf_digest("doc_id", "text")
    docs = spark.createDataFrame([(None, None, None, 1), (None, None, None, 1), (5, "é:", None, 2)], "doc_id long, text string, source string, root int")
    rows = manifest.with_proofs(docs.withColumn("leaf", leaf), "leaf").collect()
    assert sorted(r["record"]["root"] for r in rows) == [1, 1, 2]
    assert {r["leaf"] for r in rows} == {digest("--"), digest("1:53:é:")}
    assert {r["root"] for r in rows} == {digest(digest("--"), digest("--"), digest("1:53:é:"))}
    assert manifest.with_proofs(docs.limit(0).withColumn("leaf", leaf), "leaf").collect() == []


def test_changed_documents_fail_their_proof(spark, tmp_path):
    docs = [(i, "one\ntwo" if i % 3 else "line", "en", f"s{i % 2}", 7) for i in range(40)] + [(40, None, None, None, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.document_manifest(spark, str(tmp_path)).collect():
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and "\n" in (docs[r["doc_id"]][1] or "")
        assert r["verified"] != changed and (r["folded_root"] == r["root"]) == r["verified"]


@pytest.mark.parametrize("spread", [1.0, 1e6])
def test_products_are_exact(spark, spread):
    x = np.floor(np.random.default_rng(3).normal(0, spread, (700, 5)) * 1024).astype(np.int64)
    low, high = int(x.min()), int(x.max())
    table = spark.createDataFrame([(row.tolist(),) for row in x], "x array<long>").repartition(3)
    found = whitening.products(table, 5, low, (high - low).bit_length())
    shifted = np.hstack([x - low, np.ones((700, 1), np.int64)]).astype(object)
    expected = shifted.T @ shifted
    assert found == {(a, b): expected[a, b] for a in range(6) for b in range(a, 6)}


def test_whitened_vectors_equal_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in (rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4))).astype(np.float32)]
    odd = [None, [None, 1.0, 1.0, 1.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], []]
    spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.whitened_vectors(spark, str(tmp_path)).collect()
    x = np.floor(np.array(vectors) * 1024).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    direct = centred @ axes[:, ::-1] / np.sqrt(variances[::-1])
    got = np.zeros((n, 4))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == ((n * x[r["vec_id"]] - sums) ** 2).sum() and r["n"] == n
        assert abs(r["explained"] - variances[4 - r["component"]] / variances.sum()) < 1e-9 and r["identity_error"] < 1e-9
    assert len(rows) == 4 * n
    assert np.abs(got * np.sign((got * direct).sum(axis=0)) - direct).max() < 1e-9


def test_vectors_without_variance_or_rows_have_no_components(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 1)], "vec_id long, embedding array<float>, component int")
    for name, table in (("same", same), ("none", same.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert queries.whitened_vectors(spark, f"{tmp_path}/{name}").collect() == []
    assert same.select(whitening.whitened("embedding", whitening.fit(same))["deviation"].alias("d")).where(F.col("d") != 0).count() == 0

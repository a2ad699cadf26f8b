"""The corpus queries: each applies one operator to its whole table in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, fingerprints, language, licences, manifest, mixing, near_duplicates, neighbours, page_text, sharding, toxicity, whitening
from vigil.session import limit_batches
from vigil.sinks.stored import stored


def _fold(folds: int) -> Column:
    """The document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and decoded text."""
    limit_batches(spark)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 2 of 4."""
    limit_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.fit(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.predict("text", model).alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets that are at least 85 % alike; one of each group is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = near_duplicates.near_duplicates(docs, width=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    limit_batches(spark)
    pages = page_text.with_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence or carry one of its notices."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return licences.find_licences(docs, licences.known_licences(spark)).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0 of 5."""
    limit_batches(spark)
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    anchors = fingerprints.common_words(docs)
    docs = fingerprints.with_next(docs, anchors)
    docs = docs.withColumn("edited", fingerprints.edited("text", "piece"))
    docs = docs.withColumn("edited_signatures", fingerprints.signatures("edited", anchors))
    return docs.select(
        F.col("id").alias("doc_id"), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("signatures", "").alias("fingerprint"), F.array_join("edited_signatures", "").alias("edited_fingerprint"),
        fingerprints.likeness("signatures", "edited_signatures").alias("near_edited"),
        fingerprints.likeness("signatures", "next_signatures").alias("near_next"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed to the target weights of their forms, languages and sources."""
    return mixing.by_form_language_and_source(spark.read.parquet(f"{folder}/documents.parquet"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, numbered within each shard."""
    placed = sharding.into_shards(spark.read.parquet(f"{folder}/documents.parquet"), shards=16)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """Every embedding on its largest principal components, each scaled to variance 1, one row for each component.

    ``identity_error`` is measured on the result. ``deviation`` is null where it exceeds 64 bits.
    """
    limit_batches(spark)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit(vectors, "embedding", components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = vectors.select("vec_id", whitening.whitened("embedding", model).alias("found")).where("found IS NOT NULL")
    found = stored(found.select("vec_id", F.col("found.deviation").try_cast("long").alias("deviation"), "found.values"), "whitened")
    return whitening.by_component(found, model).select("vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained", "identity_error")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree over all documents, checked against copies that lost their line breaks.

    Documents whose id has an even checksum are the changed copies; a document without line breaks stays as it is.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    changed = F.when(_fold(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaf, found = (manifest.leaf_digest("doc_id", "source", "lang", "n_chars", text) for text in ("text", changed))
    proved = manifest.with_proofs(docs.select("doc_id", "source", leaf.alias("leaf"), found.alias("found")), "leaf")
    proved = proved.select("record.doc_id", "leaf", "subroot", "root", manifest.proof_digest("proof").alias("proof_sha256"),
                           manifest.folded("record.found", "proof").alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))

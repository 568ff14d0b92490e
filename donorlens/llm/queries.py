"""Corpus queries: each applies one operator to a whole table of ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import byte_network, decontamination, id_files, jaccard_join, license_scan, secret_scan, sequence_packing, simhash_groups, term_pipeline, toxicity, vector_search, whitening
from donorlens.llm.piece_encoder import tokenizer_definition
from donorlens.session import scratch_path
from donorlens.sources.tables import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def compressed_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back from them."""
    path = scratch_path(spark, "id-files")
    id_files.write_id_files(_table(spark, sf_dir, "documents"), tokenizer_definition("word_bpe_49k.json"), 2, path)
    return id_files.read_id_files(spark, path)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return jaccard_join.similar_groups(_table(spark, sf_dir, "documents"), size=3, percent=90)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from its toxic passages."""
    docs = _table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, _table(spark, sf_dir, "labels")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from a network over its bytes."""
    docs = _table(spark, sf_dir, "documents")
    return byte_network.score_quality(docs, byte_network.fit_quality(docs, _table(spark, sf_dir, "labels")))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document quotes, whole or edited, with its alignment score."""
    return decontamination.benchmark_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _table(spark, sf_dir, "documents")
    return license_scan.find_licenses(docs, license_scan.fit_licenses(docs))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds secrets, how many of the main kinds, and a digest of these."""
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    main = ("assign", "access", "hex")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in main]
    base = F.filter("spans", lambda s: s["kind"].isin(*main))
    return found.select("doc.doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place on the four main components, scaled to unit variance."""
    grid = whitening.grid_vectors(_table(spark, sf_dir, "embeddings"))
    model = whitening.fit_whitening(grid, 4)
    shares = [float(v / model.total_variance) for v in model.variances] if model else []
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component"))
    n, error = (F.lit(model.rows).cast("long"), F.lit(model.identity_error)) if model else (F.lit(0).cast("long"), F.lit(0.0))
    return whitening.whiten(grid, model).select("vec_id", "component", n.alias("n"), "deviation", "whitened", explained.alias("explained"), error.alias("identity_error"))


def documents_for_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item's words."""
    return term_pipeline.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), 50)


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    groups = simhash_groups.fingerprint_groups(_table(spark, sf_dir, "documents"), 2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

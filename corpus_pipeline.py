"""Prepares a table of documents for training, one stage after another.

Each stage reads what the one before it kept, from a written table, so a lost
executor costs one stage's tasks and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import decontamination, jaccard_join, secret_scan, sequence_packing, toxicity
from donorlens.llm.piece_encoder import tokenizer_definition
from donorlens.session import scratch_path
from donorlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without significant toxic passages."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word runs.

    Rows with one doc_id are one document: all of them stay or go.
    """
    groups = jaccard_join.similar_groups(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret; n_chars follows the new text."""
    found = secret_scan.find_secrets(docs)
    text = secret_scan.redact(F.col("doc.text"), F.col("spans"))
    clean = found.select("doc", F.size("spans").alias("secrets"), text.alias("text"))
    length = F.when(F.col("secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("text"), "n_chars": length}
    return clean.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The kept documents' places in training sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns what the last one returns."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Feedback words: normalised tokens and most frequent words.

Tokenising is a per-row projection plus explode (no shuffle); counting words is
combined map-side, and per-volunteer top words use a ranked window that Spark
limits inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.text import STOP_WORDS, remove_words, word_tokens
from donorlens.operators.donors import rank_top


def feedback_tokens(feedback: DataFrame) -> DataFrame:
    """One row per word occurrence: id, pos (0-based), token."""
    return feedback.select("id", F.posexplode(word_tokens("text")).alias("pos", "token")).select(
        "id", F.col("pos").cast("int").alias("pos"), "token"
    )


def content_words(feedback: DataFrame, stop_words=STOP_WORDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Words left after stop-word removal, one row per occurrence."""
    return feedback.select(*keys, F.explode(remove_words(word_tokens("text"), stop_words)).alias("word"))


def top_words(feedback: DataFrame, k: int = 10, stop_words=STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words (occurrences), ties to the code-point-first word."""
    counts = content_words(feedback, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = rank_top(counts, [F.desc("occurrences"), F.asc("word")], k, "word_rank")
    return ranked.select("word_rank", "word", F.col("occurrences").cast("bigint").alias("occurrences"))


def top_words_per_group(feedback: DataFrame, key: str = "volunteer_id", k: int = 3, stop_words=STOP_WORDS) -> DataFrame:
    """Each group's ``k`` most frequent words, ties to the code-point-first word."""
    counts = content_words(feedback, stop_words, (key,)).groupBy(key, "word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    w = Window.partitionBy(key).orderBy(F.desc("occurrences"), F.asc("word"))
    ranked = counts.withColumn("word_rank", F.row_number().over(w)).where(F.col("word_rank") <= k)
    return ranked.select(
        key, F.col("word_rank").cast("int").alias("word_rank"), "word", F.col("occurrences").cast("bigint").alias("occurrences")
    )

"""Volunteer-feedback reports: words, sentiment, reputation and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import segments, sentiment, volunteers, words
from donorlens.operators.rule_sentiment import rule_sentiment
from donorlens.sources.tables import read_table


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback")


def volunteer_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reputation score and number of feedback rows per volunteer."""
    return volunteers.volunteer_reputation(_feedback(spark, data_dir))


def feedback_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalised word occurrence of each feedback text."""
    return words.feedback_tokens(_feedback(spark, data_dir))


def top_feedback_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop words over all feedback."""
    return words.top_words(_feedback(spark, data_dir), k)


def top_words_per_volunteer(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each volunteer's ``k`` most frequent non-stop words."""
    return words.top_words_per_group(_feedback(spark, data_dir), "volunteer_id", k)


def feedback_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score in [-1, 1] per feedback row."""
    return sentiment.feedback_sentiment(_feedback(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def volunteer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reputation, feedback count and mean sentiment per volunteer."""
    return volunteers.volunteer_profile(_feedback(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def volunteer_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each volunteer's k-means segment on (reputation, sentiment, feedback count)."""
    return segments.volunteer_segments(volunteer_profile(spark, data_dir), k)


def feedback_sentiment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment per feedback row with the scorer's full rule set."""
    return rule_sentiment(_feedback(spark, data_dir), read_table(spark, data_dir, "lexicon"))

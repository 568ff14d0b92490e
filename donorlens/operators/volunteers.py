"""Volunteer reputation and feedback profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.sentiment import scored_feedback


def volunteer_reputation(feedback: DataFrame) -> DataFrame:
    """Mean non-null reputation score and feedback rows per volunteer."""
    return feedback.groupBy("volunteer_id").agg(
        F.avg("reputation_score").alias("avg_reputation"),
        F.count(F.lit(1)).cast("bigint").alias("feedback_count"),
    )


def profile_from_scores(scored: DataFrame) -> DataFrame:
    """Reputation, feedback count and mean sentiment per volunteer from scored rows.

    The three measures come from a single aggregation by volunteer.
    """
    return scored.groupBy("volunteer_id").agg(
        F.avg("reputation_score").alias("avg_reputation"),
        F.count(F.lit(1)).cast("bigint").alias("feedback_count"),
        F.avg("score").alias("avg_sentiment"),
    )


def volunteer_profile(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reputation, feedback count and mean sentiment per volunteer."""
    return profile_from_scores(scored_feedback(feedback, lexicon))

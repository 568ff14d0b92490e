"""Churn prediction tested on the past.

At each cutoff the donors who still give are scored by a forest that has seen
only what was known that day: features from earlier payments, and outcomes
that had already come about. What the donors did next then shows how good the
scores were.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators import churn


def training_dates(cutoffs: list[dt.date], first_day: dt.date | None) -> list[dt.date]:
    """The cutoffs and every third month's start before the earliest, back to ``first_day``."""
    dates = set(cutoffs)
    month = min(cutoffs).replace(day=1)
    while first_day and month > first_day:
        dates.add(month)
        month = dt.date(month.year - (month.month <= 3), (month.month - 4) % 12 + 1, 1)
    return sorted(dates)


def _known_outcomes(features: DataFrame, cutoff: dt.date, active_days: int) -> DataFrame | None:
    """Rows of ``features`` whose outcome was known at ``cutoff``; None if there are none."""
    known = features.where(F.date_add("cutoff", active_days) <= F.lit(cutoff))
    return None if known.isEmpty() else known.withColumn("churn", F.col("churned"))


def backtest_scores(features: DataFrame, cutoffs: list[dt.date], active_days: int = 90, num_trees: int = 100, seed: int = 42) -> DataFrame:
    """cutoff, user_id, churned and churn_proba of every donor at each of ``cutoffs``.

    ``features`` come from ``donor_features_at``, read from a written table; its
    other dates only serve for training. churn_proba is null if no outcome was known at the cutoff.
    """

    def score(cutoff: dt.date) -> DataFrame:
        rows = features.where(F.col("cutoff") == F.lit(cutoff))
        known = _known_outcomes(features, cutoff, active_days)
        if known is None:
            return rows.select("cutoff", "user_id", "churned", F.lit(None).cast("double").alias("churn_proba"))
        model = churn.fit_churn_forest(known, num_trees=num_trees, seed=seed)
        return churn.score_churn(rows, model).select("cutoff", "user_id", "churned", "churn_proba")

    with ThreadPoolExecutor(max_workers=4) as pool:  # the fits share the executors
        first, *others = pool.map(score, sorted(set(cutoffs)))
    for scored in others:
        first = first.unionByName(scored)
    return first

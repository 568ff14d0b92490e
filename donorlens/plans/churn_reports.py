"""Churn and next-gift modelling reports.

Training reads a checkpointed donor-feature table, so the forests and the
scoring pass do not re-run the payment aggregation, and a lost executor
recomputes only from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import DEFAULT_AS_OF
from donorlens.operators import churn, donors, stats
from donorlens.session import checkpoint_root
from donorlens.sources.tables import read_table

AsOf = str | dt.datetime
SEED = 42


@dataclass
class ChurnModels:
    """Donor features with their hold-out flag and the fitted forests."""

    features: DataFrame  # donor_features plus is_test (stratified by churn)
    churn_model: object
    gift_model: object
    gift_split: DataFrame | None  # user_id and is_test as used for the gift forest


def donor_features(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per-donor model features (mean gift, recency, frequency, ...) and the churn label."""
    return donors.donor_features(read_table(spark, data_dir, "payments"), as_of)


def recency_histogram(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, bins: int = 20) -> DataFrame:
    """Days since each modelled donor's last gift in equal-width bins."""
    return stats.equal_width_histogram(donor_features(spark, data_dir, as_of), "recency", bins)


def stratified_holdout_split(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each modelled donor with its churn label and whether it is in the 30% hold-out."""
    return churn.stratified_holdout_split(donor_features(spark, data_dir, as_of), SEED)


def train_models(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, num_trees: int = 100, churn_forest: bool = True, gift_forest: bool = True) -> ChurnModels:
    """Build features, split 70/30 and fit the wanted forests of 100 trees.

    The two forests are independent, so they are fitted from two driver
    threads at once and their jobs share the executors. One that is not wanted
    is None.
    """
    checkpoint_root(spark)
    feats = donor_features(spark, data_dir, as_of).checkpoint(eager=True)
    # the fits make several passes over their input, so each split is written once
    split = churn.holdout_split(feats, "user_id", "churn", 0.3, SEED, materialize=False).checkpoint(eager=True)
    gift_input = feats.select("user_id", "last_amount", *churn.FEATURES)

    def fit(operator, rows: DataFrame):
        return operator(rows.where(~F.col("is_test")), num_trees=num_trees, seed=SEED)

    with ThreadPoolExecutor(max_workers=2) as pool:
        churn_fit = pool.submit(fit, churn.fit_churn_forest, split) if churn_forest else None
        gift_split = churn.holdout_split(gift_input, "user_id", None, 0.3, SEED, materialize=False).checkpoint(eager=True) if gift_forest else None
        gift_fit = pool.submit(fit, churn.fit_gift_forest, gift_split) if gift_forest else None
        gift_sides = gift_split.select("user_id", "is_test") if gift_forest else None
        return ChurnModels(split, churn_fit and churn_fit.result(), gift_fit and gift_fit.result(), gift_sides)


def scored_donors(models: ChurnModels) -> DataFrame:
    """Every donor with churn_proba, churn_pred and next_best_amount."""
    return churn.score_donors(models.features, models.churn_model, models.gift_model)


def churn_model_scores(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Churn probability and predicted class for every modelled donor."""
    m = train_models(spark, data_dir, as_of, gift_forest=False)
    return churn.score_churn(m.features, m.churn_model).select("user_id", "churn_proba", "churn_pred")


def next_gift_predictions(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Predicted next gift amount for every modelled donor."""
    m = train_models(spark, data_dir, as_of, churn_forest=False)
    return churn.score_gift(m.features, m.gift_model).select("user_id", "next_best_amount")


def _test_scores(m: ChurnModels) -> DataFrame:
    return churn.score_churn(m.features.where(F.col("is_test")), m.churn_model)


def churn_roc_curve(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """ROC points of the churn model on the hold-out donors."""
    return churn.roc_curve(_test_scores(train_models(spark, data_dir, as_of, gift_forest=False)))


def churn_auc(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Positives, negatives and area under the ROC curve on the hold-out donors."""
    return churn.roc_auc(_test_scores(train_models(spark, data_dir, as_of, gift_forest=False)))


def churn_feature_importance(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Impurity-based importance of each churn feature."""
    return churn.feature_importance(spark, train_models(spark, data_dir, as_of, gift_forest=False).churn_model)


def churn_summary(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Donors, mean churn probability, % predicted to churn and mean predicted gift."""
    return churn.churn_summary(scored_donors(train_models(spark, data_dir, as_of)))


def at_risk_donors(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    start: str = "2026-07-01",
    end: str = "2026-12-31",
    min_proba: float = 0.7,
    min_amount: float = 100.0,
    pred: int | None = 1,
) -> DataFrame:
    """Likely churners with a sizeable predicted gift and a last gift in the window."""
    scored = scored_donors(train_models(spark, data_dir, as_of))
    return churn.at_risk(scored, start, end, min_proba, min_amount, pred)


def predicted_gift_histogram(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, bins: int = 20) -> DataFrame:
    """Distribution of every donor's predicted next gift in equal-width bins."""
    m = train_models(spark, data_dir, as_of, churn_forest=False)
    return stats.equal_width_histogram(churn.score_gift(m.features, m.gift_model), "next_best_amount", bins)


def top_predicted_gifts(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` donors with the largest predicted next gift."""
    m = train_models(spark, data_dir, as_of, churn_forest=False)
    return churn.top_predicted_gifts(churn.score_gift(m.features, m.gift_model), k)


def predicted_gift_box_stats(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Box-plot statistics of predicted next gifts per predicted churn class."""
    return churn.predicted_gift_box_stats(scored_donors(train_models(spark, data_dir, as_of)))

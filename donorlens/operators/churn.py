"""Churn and next-gift models on donor features, and their evaluation.

The hold-out split hashes each key with a fixed seed, so it does not depend on
partitioning or row order. Exact per-class test sizes come from counting keys
per hash bucket (a table of at most 65,536 rows per class), not from sorting
all donors. Forests train with MLlib on weighted groups of like donors, whose
number is bounded by the trees' bins, however many donors there are. Scores are
bounded in the same way: donors whom no tree tells apart are scored as one.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import DEFAULT_AS_OF, elapsed_days, in_day_range
from donorlens.operators.donors import rank_top
from donorlens.operators.skew import join_splitting_hot_keys, salted_join
from donorlens.operators.stats import box_stats, equal_width_histogram
from donorlens.session import checkpoint_root

FEATURES = ["avg_amount", "recency", "frequency"]
HASH_BUCKET_BITS = 16
BINS = 128  # values of a feature that a tree tells apart
ROWS_A_TASK = 2_000  # of training rows, at least
MOST_ROWS_A_TASK = 100_000  # each takes about 1 KB while a forest trains


def holdout_split(
    df: DataFrame,
    key: str,
    label: str | None = None,
    test_fraction: float = 0.3,
    seed: int = 42,
    materialize: bool = True,
) -> DataFrame:
    """Add ``is_test``: a reproducible hold-out of round(test_fraction * m) keys per label.

    Keys are ordered by a seeded 64-bit hash; the lowest-hash keys of each
    label form the test side. Counting keys per (label, top 16 hash bits)
    locates the cut bucket; only keys in that one bucket are ranked. The
    input is read three times, so it is checkpointed first unless
    ``materialize`` is False (for an input that is itself a checkpoint).
    """
    checkpoint_root(df.sparkSession)
    stratum = F.col(label).cast("bigint") if label else F.lit(0).cast("bigint")
    x = df.withColumn("_s", stratum).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    x = x.withColumn("_b", F.shiftright("_h", 64 - HASH_BUCKET_BITS))
    if materialize:
        x = x.checkpoint(eager=True)
    counts = x.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_n").over(upto)).withColumn(
        "_m", F.sum("_n").over(Window.partitionBy("_s"))
    )
    target = F.floor(F.lit(float(test_fraction)) * F.col("_m") + F.lit(0.5))
    # one row per stratum (label value): the bucket where the running count reaches the target
    cut = counts.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target)).select(
        F.col("_s").alias("_cs"), F.col("_b").alias("_cut_b"), (target - (F.col("_cum") - F.col("_n"))).alias("_need")
    )
    in_cut = x.select("_s", "_b", "_h", F.col(key).alias("_k")).join(
        cut, (F.col("_s") == F.col("_cs")) & (F.col("_b") == F.col("_cut_b"))
    )
    rn = F.row_number().over(Window.partitionBy("_cs").orderBy("_h", "_k"))
    last = in_cut.withColumn("_rn", rn).where(F.col("_rn") == F.col("_need")).select(
        F.col("_cs").alias("_ls"), F.struct(F.col("_h"), F.col("_k")).alias("_last")
    )
    bounds = cut.join(last, F.col("_cs") == F.col("_ls"), "left").drop("_ls").withColumnRenamed("_cs", "_s")
    marked = salted_join(x, bounds, ["_s"], "_h", "left")  # a stratum may hold half of all keys
    is_test = F.coalesce(
        (F.col("_b") < F.col("_cut_b"))
        | ((F.col("_b") == F.col("_cut_b")) & (F.struct(F.col("_h"), F.col(key)) <= F.col("_last"))),
        F.lit(False),
    )
    return marked.withColumn("is_test", is_test).drop("_s", "_h", "_b", "_cut_b", "_need", "_last")


def stratified_holdout_split(features: DataFrame, seed: int = 42) -> DataFrame:
    """Donor features reduced to (user_id, churn, is_test) with a stratified 30% hold-out."""
    return holdout_split(features, "user_id", "churn", 0.3, seed).select("user_id", "churn", "is_test")


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    cast = df.select("*", *[F.col(f).cast("double").alias(f"_x_{f}") for f in features])
    return VectorAssembler(inputCols=[f"_x_{f}" for f in features], outputCol="_features").transform(cast)


def _three_digits(value: Column) -> Column:
    """The value rounded to three significant digits, which leaves at most 900 values for each power of ten."""
    scale = F.pow(F.lit(10.0), F.lit(2) - F.floor(F.log10(F.abs(value))))
    return F.coalesce(F.rint(value * scale) / scale, value)


def _placed(df: DataFrame, features: list[str], marks: list[list[float]]) -> DataFrame:
    """``df`` with ``_b_<feature>``: how many of the feature's ``marks`` lie below its value (one more than all for NaN)."""
    values, places = [f"_x_{f}" for f in features], [f"_b_{f}" for f in features]
    cast = df.select("*", *[F.col(f).cast("double").alias(x) for f, x in zip(features, values)])
    # a value equal to a mark is not above it
    splits = [[-math.inf, *sorted({math.nextafter(m, math.inf) for m in found or [0.0]}), math.inf] for found in marks]
    placed = Bucketizer(splitsArray=splits, inputCols=values, outputCols=places, handleInvalid="keep").transform(cast)
    return placed.select(*df.columns, *[F.col(b).cast("int").alias(b) for b in places])


def _grouped(train: DataFrame, features: list[str], label: str, by_label: bool) -> DataFrame:
    """All training rows as groups of like ones: the features, ``label`` and ``_weight``, their number.

    A feature's value becomes the nearest of its ``BINS`` quantiles. Trees split
    midway between these, so they treat the values themselves in the same way.
    Rows of a group share their label or, without ``by_label``, get its mean.
    Tasks and order follow from the groups alone: a forest samples its rows task
    by task, and must not depend on how the input was laid out.
    """
    checkpoint_root(train.sparkSession)
    rows = train.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label))
    shares = [k / (BINS - 1) for k in range(BINS)]
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(f).alias("f"), _three_digits(F.col(f)).alias("v")) for f in features])).alias("x"))
    counts = values.groupBy("x.f", "x.v").agg(F.count(F.lit(1)).alias("n"))
    quantiles = dict(counts.groupBy("f").agg(F.percentile("v", F.lit(shares), F.col("n"))).collect())

    marks = [sorted(set(quantiles.get(f) or [0.0])) for f in features]
    placed = _placed(rows, features, [[(a + b) / 2 for a, b in zip(m, m[1:])] for m in marks])
    nearest = [F.get(F.lit(m), F.least(F.coalesce(f"_b_{f}", F.lit(0)), F.lit(len(m) - 1))).alias(f) for f, m in zip(features, marks)]
    keys = [*features, label] if by_label else features
    value = [] if by_label else [F.avg(label).alias(label)]
    groups = placed.select(*nearest, label).groupBy(*keys).agg(*value, F.count(F.lit(1)).cast("double").alias("_weight")).checkpoint(eager=True)
    count = groups.count()
    tasks = max(min(train.sparkSession.sparkContext.defaultParallelism, 1 + count // ROWS_A_TASK), -(-count // MOST_ROWS_A_TASK))
    return groups.repartition(tasks, *keys).sortWithinPartitions(*keys)


def _binary_label(c: str) -> F.Column:
    """A 0/1 label declared as two classes, so a one-class sample still fits."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "_label"}}
    return F.col(c).cast("double").alias("_label", metadata=meta)


def _without_summary(model):
    """The same trees without the training summary.

    The summary holds the session; a session that has run an observed query
    can no longer be serialised, and scoring would then fail to ship the model.
    """
    return model.copy()


def fit_churn_forest(train: DataFrame, features: list[str] = FEATURES, num_trees: int = 100, seed: int = 42):
    """Fit the churn classifier (random forest) on the training rows."""
    data = _assembled(_grouped(train, features, "churn", True), features).select("_features", _binary_label("churn"), "_weight")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=num_trees, maxDepth=10, maxBins=BINS, seed=seed, cacheNodeIds=True, weightCol="_weight",
        probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
    )
    return _without_summary(forest.fit(data))


def fit_gift_forest(train: DataFrame, features: list[str] = FEATURES, num_trees: int = 100, seed: int = 42):
    """Fit the next-gift regressor (random forest on all features) on the training rows."""
    data = _assembled(_grouped(train, features, "last_amount", False), features).select("_features", F.col("last_amount").alias("_target"), "_weight")
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol="_target", numTrees=num_trees, maxDepth=10, maxBins=BINS, seed=seed, cacheNodeIds=True, weightCol="_weight",
        featureSubsetStrategy="all", predictionCol="_gift",
    )
    return _without_summary(forest.fit(data))


def _in_cells(df: DataFrame, model, features: list[str]) -> DataFrame:
    """``df`` with ``_cell``, a number that rows share if all their features lie between the same thresholds of the trees."""
    splits = set(re.findall(r"feature (\d+) <= ([^)\s]+)\)", model.toDebugString))
    marks = [[float(threshold) for i, threshold in splits if int(i) == k] for k in range(len(features))]
    cell = F.lit(0).cast("bigint")
    for f, found in zip(features, marks):
        cell = cell * (len(found) + 4) + F.coalesce(F.col(f"_b_{f}"), F.lit(len(found) + 3))
    return _placed(df, features, marks).select(*df.columns, cell.alias("_cell"))


def _cell_scores(df: DataFrame, model, features: list[str], **scores: Column) -> DataFrame:
    """_cell, _rows (of ``df``) and the ``scores`` that ``model`` gives to all rows of the cell."""
    checkpoint_root(df.sparkSession)
    some = [F.min(F.col(f).cast("double")).alias(f) for f in features]
    cells = _in_cells(df, model, features).groupBy("_cell").agg(*some, F.count(F.lit(1)).alias("_rows"))
    scored = model.transform(_assembled(cells, features))
    return scored.select("_cell", "_rows", *[value.alias(name) for name, value in scores.items()]).checkpoint(eager=True)


def _with_scores(df: DataFrame, model, features: list[str], cells: DataFrame) -> DataFrame:
    """``df`` with the scores of ``cells``; very many donors may be alike."""
    names = [c for c in cells.columns if c not in ("_cell", "_rows")]
    return join_splitting_hot_keys(_in_cells(df, model, features), cells, "_cell", "_rows").select(*df.columns, *names)


def score_donors(features_df: DataFrame, churn_model, gift_model, features: list[str] = FEATURES) -> DataFrame:
    """Every donor with churn_proba, churn_pred (proba > 0.5) and next_best_amount."""
    gifts = _cell_scores(features_df, gift_model, features, next_best_amount=F.col("_gift"))
    return _with_scores(score_churn(features_df, churn_model, features), gift_model, features, gifts)


def score_churn(features_df: DataFrame, churn_model, features: list[str] = FEATURES) -> DataFrame:
    """Rows of ``features_df`` with churn_proba and churn_pred."""
    proba = vector_to_array("_prob")[1]
    cells = _cell_scores(features_df, churn_model, features, churn_proba=proba, churn_pred=(proba > 0.5).cast("int"))
    return _with_scores(features_df, churn_model, features, cells)


def score_gift(features_df: DataFrame, gift_model, features: list[str] = FEATURES) -> DataFrame:
    """Rows of ``features_df`` with next_best_amount."""
    return _with_scores(features_df, gift_model, features, _cell_scores(features_df, gift_model, features, next_best_amount=F.col("_gift")))


def _threshold_counts(scored: DataFrame, label: str, score: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Positives and negatives per score rounded to 6 decimals (at most 10^6 + 1 rows for each value of ``by``)."""
    return (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.round(F.col(score), 6).alias("threshold"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )


def roc_curve(scored: DataFrame, label: str = "churn", score: str = "churn_proba") -> DataFrame:
    """ROC points (threshold, fpr, tpr) by descending threshold, plus the origin.

    Scores are rounded to 6 decimals first, which bounds the curve at one
    million points; the running sums then run over that bounded table.
    Empty when a class is absent.
    """
    g = _threshold_counts(scored, label, score)
    down = Window.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    curve = g.select(
        "threshold",
        F.sum("neg").over(down).alias("fp"),
        F.sum("pos").over(down).alias("tp"),
        F.sum("neg").over(total).alias("n_neg"),
        F.sum("pos").over(total).alias("n_pos"),
    ).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    points = curve.select(
        "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("n_neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_pos").cast("double")).alias("tpr"),
    )
    origin = g.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).where((F.col("p") > 0) & (F.col("n") > 0)).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, label: str = "churn", score: str = "churn_proba", by: tuple[str, ...] = ()) -> DataFrame:
    """Area under the ROC curve: P(random positive outscores random negative), ties 1/2.

    One row (n_pos, n_neg, auc), or one for each value of the columns ``by``;
    auc is null when a class is absent.
    """
    g = _threshold_counts(scored, label, score, by)
    above = Window.partitionBy(*by).orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    pairs = g.withColumn("_pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    wins = F.sum(F.col("neg").cast("double") * (F.col("_pos_above").cast("double") + F.col("pos").cast("double") / 2.0))
    agg = pairs.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        wins.alias("_wins"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def feature_importance(spark, churn_model, features: list[str] = FEATURES) -> DataFrame:
    """Mean impurity decrease share of each feature (they sum to 1)."""
    imp = churn_model.featureImportances.toArray()
    return spark.createDataFrame([(f, float(imp[i])) for i, f in enumerate(features)], "feature string, importance double")


def churn_summary(scored: DataFrame) -> DataFrame:
    """Donors, mean churn probability, % predicted to churn, mean predicted gift."""
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("donors"),
        F.avg("churn_proba").alias("avg_churn_proba"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("churn_pred") == 1).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("pct_predicted_churn"),
        F.avg("next_best_amount").alias("avg_next_best_amount"),
    )


def chosen_donors(
    scored: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    min_proba: float = 0.5,
    min_amount: float = 0.0,
    pred: int | None = None,
) -> DataFrame:
    """Scored donors whose last gift falls on a day from ``start`` to ``end``.

    Both whole days are included; missing bounds default to the earliest and
    latest last gift. Also requires churn_proba >= min_proba,
    next_best_amount >= min_amount and, when given, churn_pred == pred.
    """
    cond = (F.col("churn_proba") >= F.lit(float(min_proba))) & (F.col("next_best_amount") >= F.lit(float(min_amount)))
    if start is not None and end is not None:
        cond = cond & in_day_range("last_date", start, end)
    else:
        lo = scored.select(F.to_date(F.min("last_date"))).scalar() if start is None else F.lit(str(start)).cast("date")
        hi = scored.select(F.to_date(F.max("last_date"))).scalar() if end is None else F.lit(str(end)).cast("date")
        cond = cond & (F.col("last_date") >= lo.cast("timestamp_ntz")) & (
            F.col("last_date") < F.date_add(hi, 1).cast("timestamp_ntz")
        )
    if pred is not None:
        cond = cond & (F.col("churn_pred") == F.lit(int(pred)))
    return scored.where(cond)


def at_risk(scored: DataFrame, *filters, **named_filters) -> DataFrame:
    """The donors that ``chosen_donors`` keeps, with the columns of the at-risk list."""
    kept = chosen_donors(scored, *filters, **named_filters)
    return kept.select("user_id", "last_date", "churn_proba", "churn_pred", "next_best_amount")


def page_charts(scored: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The points of every churn chart for the given scored donors: chart, item, user_id, x, y.

    roc has fpr and tpr by falling threshold; gift_histogram and
    recency_histogram the lower edge and count of 20 bins; gift_box_0 and
    gift_box_1 the lower whisker, quartiles and upper whisker by predicted
    class; top_gifts the ten largest predicted gifts. No donors give no rows.
    """
    no_user, no_x = F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("double").alias("x")

    def histogram(name: str, value: str | Column) -> DataFrame:
        bins = equal_width_histogram(scored, value, 20)
        return bins.select(F.lit(name).alias("chart"), F.col("bin").alias("item"), no_user, F.col("lo").alias("x"), F.col("count").cast("double").alias("y"))

    falling = F.row_number().over(Window.orderBy(F.desc_nulls_first("threshold")))
    roc = roc_curve(scored).select(F.lit("roc").alias("chart"), falling.alias("item"), no_user, F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    marks = F.posexplode(F.array("lower_whisker", "q1", "median", "q3", "upper_whisker")).alias("place", "y")
    boxes = predicted_gift_box_stats(scored).select(F.concat(F.lit("gift_box_"), "churn_pred").alias("chart"), marks)
    top = top_predicted_gifts(scored, 10)
    parts = [
        histogram("gift_histogram", "next_best_amount"),
        histogram("recency_histogram", elapsed_days("last_date", as_of)),
        boxes.select("chart", (F.col("place") + 1).alias("item"), no_user, no_x, "y"),
        top.select(F.lit("top_gifts").alias("chart"), F.col("gift_rank").alias("item"), "user_id", no_x, F.col("next_best_amount").alias("y")),
    ]
    for part in parts:
        roc = roc.unionByName(part)
    return roc


def top_predicted_gifts(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` donors with the largest predicted gift, ties to the smaller user id."""
    ranked = rank_top(scored.select("user_id", "next_best_amount"), [F.desc("next_best_amount"), F.asc("user_id")], k, "gift_rank")
    return ranked.select("gift_rank", "user_id", "next_best_amount")


def predicted_gift_box_stats(scored: DataFrame) -> DataFrame:
    """Box-plot statistics of predicted gifts per predicted churn class."""
    return box_stats(scored, ["churn_pred"], "next_best_amount")

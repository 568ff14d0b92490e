"""Laws the fitted models and approximate operators must satisfy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.operators import churn, forecasting, segments
from donorlens.plans import churn_reports, donor_reports, feedback_reports, trend_reports


def nearest_mean_law(points, features, cluster="cluster"):
    """Every point is no farther from its own cluster's mean than from any other's."""
    means = {r[cluster]: [r[f] for f in features] for r in points.groupBy(cluster).agg(*[F.avg(f).alias(f) for f in features]).collect()}
    for r in points.collect():
        p = [float(r[f] or 0.0) for f in features]
        d = {c: sum((a - b) ** 2 for a, b in zip(p, m)) for c, m in means.items()}
        own = d[r[cluster]]
        assert own <= min(d.values()) * (1 + 1e-6) + 1e-9
    order = sorted(means, key=lambda c: tuple(means[c]))
    assert order == sorted(means)
    return means


def test_kmeans_planted_groups(spark):
    # made-up points: four tight groups around chosen centres
    rng = np.random.default_rng(1)
    rows = []
    for g, (cx, cy) in enumerate([(0, 0), (100, 5), (50, 200), (300, 300)]):
        for i in range(50):
            rows.append((g * 1000 + i, float(cx + rng.normal()), float(cy + rng.normal())))
    df = spark.createDataFrame(rows, "k bigint, a double, b double")
    seg = segments.kmeans_segments(df, "k", ["a", "b"], 4).join(df, "k")
    groups = seg.select((F.col("k") / 1000).cast("int").alias("g"), "cluster").distinct().collect()
    assert len(groups) == 4 and len({r.cluster for r in groups}) == 4
    nearest_mean_law(seg, ["a", "b"])


def test_donor_and_volunteer_segments_laws(spark, data_root):
    d = str(data_root / "sf0.01")
    seg = donor_reports.donor_segments(spark, d)
    means = nearest_mean_law(seg.select("cluster", F.coalesce("tenure_days", F.lit(0)).alias("t"), F.coalesce("total_donations", F.lit(0.0)).alias("v")), ["t", "v"])
    assert set(means) == {0, 1, 2, 3}
    vol = feedback_reports.volunteer_segments(spark, d).join(feedback_reports.volunteer_profile(spark, d), "volunteer_id")
    pts = vol.select("cluster", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("avg_reputation", "avg_sentiment", "feedback_count")])
    assert set(nearest_mean_law(pts, ["avg_reputation", "avg_sentiment", "feedback_count"])) == {0, 1, 2}


def test_stratified_split_sizes_and_stability(spark):
    # made-up keys, one in five labelled 1
    df = spark.range(10_000).select(F.col("id").alias("user_id"), (F.col("id") % 5 == 0).cast("int").alias("churn"))
    a = churn.holdout_split(df, "user_id", "churn", 0.3, 42)
    counts = {r.churn: (r.m, r.t) for r in a.groupBy("churn").agg(F.count("*").alias("m"), F.count_if("is_test").alias("t")).collect()}
    for m, t in counts.values():
        assert abs(t - 0.3 * m) <= 1
    b = churn.holdout_split(df.repartition(7).orderBy(F.rand(3)), "user_id", "churn", 0.3, 42)
    diff = a.select("user_id", "is_test").exceptAll(b.select("user_id", "is_test"))
    assert diff.count() == 0 and a.count() == 10_000


def test_forecast_laws(spark):
    # a made-up daily series: a line plus a weekly wave, with some days missing
    days = [d for d in range(200) if d % 9 != 4]
    base = np.datetime64("2024-01-01")
    rows = [(str(base + np.timedelta64(d, "D")), 100.0 + 0.5 * d + 10 * math.sin(2 * math.pi * d / 7)) for d in days]
    series = spark.createDataFrame(rows, "ds string, y double").select(F.col("ds").cast("date").alias("ds"), "y")
    out = forecasting.single_forecast(series, 30).toPandas()
    hist, fut = out[out.y.notna()], out[out.y.isna()]
    assert len(hist) == len(days) and len(fut) == 30
    assert (out.yhat_lower <= out.yhat + 1e-9).all() and (out.yhat <= out.yhat_upper + 1e-9).all()
    assert np.isfinite(out[["yhat", "yhat_lower", "yhat_upper"]].to_numpy()).all()
    sse = ((hist.y - hist.yhat) ** 2).sum()
    assert sse <= ((hist.y - hist.y.mean()) ** 2).sum()
    assert ((hist.y >= hist.yhat_lower) & (hist.y <= hist.yhat_upper)).mean() >= 0.6
    truth = 100.0 + 0.5 * 205 + 10 * math.sin(2 * math.pi * 205 / 7)
    assert abs(out.set_index("ds").loc[base.astype(object) + __import__("datetime").timedelta(days=205), "yhat"] - truth) < 5


def test_forecast_needs_two_days(spark):
    one = spark.createDataFrame([("2024-01-01", 1.0)], "ds string, y double").select(F.col("ds").cast("date").alias("ds"), "y")
    with pytest.raises(ValueError):
        forecasting.single_forecast(one, 30)


def test_donation_forecast_on_data(spark, data_root):
    out = trend_reports.donation_forecast(spark, str(data_root / "sf0.01")).toPandas()
    hist = out[out.y.notna()]
    assert len(out) - len(hist) == 90
    assert ((hist.y - hist.yhat) ** 2).sum() <= ((hist.y - hist.y.mean()) ** 2).sum()
    assert ((hist.y >= hist.yhat_lower) & (hist.y <= hist.yhat_upper)).mean() >= 0.6


@pytest.fixture(scope="module")
def trained(spark, data_root):
    return churn_reports.train_models(spark, str(data_root / "sf0.01"))


def test_churn_model_laws(spark, trained):
    test_scores = churn.score_churn(trained.features.where("is_test"), trained.churn_model)
    auc = churn.roc_auc(test_scores).first()
    assert auc.auc >= 0.9 and auc.n_pos > 0 and auc.n_neg > 0
    imp = {r.feature: r.importance for r in churn.feature_importance(spark, trained.churn_model).collect()}
    assert abs(sum(imp.values()) - 1) < 1e-9 and max(imp, key=imp.get) == "recency"
    scored = churn_reports.scored_donors(trained)
    bad = scored.where((F.col("churn_pred") == 1) != (F.col("churn_proba") > 0.5)).count()
    assert bad == 0 and scored.count() == trained.features.count()
    roc = churn.roc_curve(test_scores).toPandas()
    assert roc.iloc[0].isna().threshold and (roc.fpr.diff().dropna() >= 0).all() and roc.fpr.iloc[-1] == 1 and roc.tpr.iloc[-1] == 1


def test_next_gift_beats_mean(spark, trained):
    gifts = churn.score_gift(trained.features.drop("is_test"), trained.gift_model).join(trained.gift_split, "user_id")
    train_mean = gifts.where(~F.col("is_test")).agg(F.avg("last_amount")).first()[0]
    lo, hi = gifts.where(~F.col("is_test")).agg(F.min("last_amount"), F.max("last_amount")).first()
    test = gifts.where("is_test").agg(
        F.avg(F.abs(F.col("next_best_amount") - F.col("last_amount"))).alias("mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("last_amount"))).alias("base"),
        F.min("next_best_amount").alias("lo"), F.max("next_best_amount").alias("hi"),
    ).first()
    assert test.mae < test.base and test.lo >= lo and test.hi <= hi


def test_approximations_within_bounds(spark, data_root):
    d = str(data_root / "sf0.01")
    exact = {r.month: r.donors for r in trend_reports.monthly_summary(spark, d).collect()}
    approx = {r.month: r.donors_approx for r in trend_reports.approx_monthly_donors(spark, d).collect()}
    errs = [abs(approx[m] - exact[m]) / exact[m] for m in exact if exact[m]]
    assert max(errs) <= 0.05 and sum(errs) / len(errs) <= 0.02
    totals = sorted(r.total_donations for r in donor_reports.donor_stats(spark, d).select("total_donations").collect())
    n = len(totals)
    for r in donor_reports.approx_donor_total_quantiles(spark, d).collect():
        positions = [i + 1 for i, v in enumerate(totals) if v == r.value]
        assert positions and min(abs(p - r.quantile * n) for p in positions) <= 0.001 * n + 1


def test_predicted_gift_histogram_counts_every_donor(spark, trained):
    from donorlens.operators import stats

    gifts = churn.score_gift(trained.features, trained.gift_model)
    rows = stats.equal_width_histogram(gifts, "next_best_amount", 20).collect()
    assert len(rows) == 20 and sum(r["count"] for r in rows) == trained.features.count()


def test_planted_churn_signal(spark):
    # made-up donors: recency uniform over 0..180 decides churn; the other features are noise
    rng = np.random.default_rng(7)
    rows = []
    for uid in range(3000):
        recency = int(rng.integers(0, 181))
        rows.append((uid, float(rng.uniform(5, 500)), recency, float(rng.uniform(0.1, 5)), int(recency > 90), 10.0))
    df = spark.createDataFrame(rows, "user_id bigint, avg_amount double, recency int, frequency double, churn int, last_amount double")
    split = churn.holdout_split(df, "user_id", "churn", 0.3, 42)
    model = churn.fit_churn_forest(split.where(~F.col("is_test")), num_trees=30)
    auc = churn.roc_auc(churn.score_churn(split.where("is_test"), model)).first().auc
    imp = {r.feature: r.importance for r in churn.feature_importance(spark, model).collect()}
    assert auc > 0.95 and max(imp, key=imp.get) == "recency" and abs(sum(imp.values()) - 1) < 1e-9


def test_planted_next_gift_signal(spark):
    # made-up donors whose last gift equals their mean gift
    rng = np.random.default_rng(8)
    rows = []
    for uid in range(3000):
        avg = float(rng.lognormal(4, 1))
        rows.append((uid, avg, int(rng.integers(0, 400)), float(rng.uniform(0.1, 5)), avg))
    df = spark.createDataFrame(rows, "user_id bigint, avg_amount double, recency int, frequency double, last_amount double")
    split = churn.holdout_split(df, "user_id", None, 0.3, 42)
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    model = churn.fit_gift_forest(train, num_trees=30)
    mean = train.agg(F.avg("last_amount")).first()[0]
    scored = churn.score_gift(test, model)
    err = scored.agg(
        F.avg(F.abs(F.col("next_best_amount") - F.col("last_amount"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("last_amount"))).alias("base"),
    ).first()
    assert err.model < 0.2 * err.base


def test_forests_train_on_groups_of_like_donors(spark):
    # made-up donors: many more than there are different features
    donors = spark.range(60_000).select(
        (F.col("id") % 9 * 10.0).alias("avg_amount"), (F.col("id") % 7 * 30).cast("int").alias("recency"), (F.col("id") % 2 + 1.0).alias("frequency"),
        (F.col("id") % 7 > 3).cast("int").alias("churn"), (F.col("id") % 9 * 10.0 + F.col("id") % 5).alias("last_amount"),
    )
    by_class = churn._grouped(donors, churn.FEATURES, "churn", True)
    means = churn._grouped(donors, churn.FEATURES, "last_amount", False)
    for groups in (by_class, means):
        assert groups.count() == 126 and groups.agg(F.sum("_weight")).first()[0] == 60_000
    total = means.agg(F.sum(F.col("last_amount") * F.col("_weight"))).first()[0]
    assert total == pytest.approx(donors.agg(F.sum("last_amount")).first()[0])
    model = churn.fit_churn_forest(donors, num_trees=10)
    assert churn.score_churn(donors, model).where("churn_pred != churn").count() == 0


def test_donors_no_tree_tells_apart_are_scored_once(spark):
    rows = spark.range(6000).selectExpr(
        "id as user_id", "cast(id % 40 * 2.5 as double) as avg_amount", "cast(id % 7 * 30 as int) as recency",
        "cast(id % 3 as double) as frequency", "cast(id % 40 * 3 + id % 3 as double) as last_amount", "cast(id % 7 > 3 or id % 11 = 0 as int) as churn",
    )
    churn_model, gift_model = churn.fit_churn_forest(rows, num_trees=5), churn.fit_gift_forest(rows, num_trees=5)
    cells = churn._cell_scores(rows, gift_model, churn.FEATURES, gift=F.col("_gift"))
    assert cells.count() <= 40 * 7 * 3 and cells.agg(F.sum("_rows")).first()[0] == 6000

    found = {r.user_id: r for r in churn.score_donors(rows, churn_model, gift_model).collect()}
    direct = gift_model.transform(churn_model.transform(churn._assembled(rows, churn.FEATURES))).collect()
    assert len(found) == len(direct) == 6000
    for row in direct:
        assert (found[row.user_id].churn_proba, found[row.user_id].next_best_amount) == (row._prob[1], row._gift)


def test_large_training_sets_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("cast(id % 100 as double) as a", "cast(id % 30 as double) as b", "cast(id % 2 as int) as y")
    monkeypatch.setattr(churn, "MOST_ROWS_A_TASK", 10)
    groups = churn._grouped(rows, ["a", "b"], "y", True)
    assert groups.rdd.getNumPartitions() >= groups.count() / 10

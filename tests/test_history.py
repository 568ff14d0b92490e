"""Backtests, histories and refreshed tables: past results must not depend on what came later."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from donorlens.operators import churn_backtest, donors, explore, forecasting, kpi, segments, stats
from donorlens.operators.skew import salted_join
from donorlens.plans import jobs, refresh
from donorlens.sources import parts

PAYMENTS = "id bigint, user_id bigint, create_date timestamp_ntz, amount double"
USERS = "id bigint, create_date timestamp_ntz, user_role string"


@pytest.fixture(scope="module")
def gifts():
    """Made-up payments of 120 donors over 30 months, of whom every third stops after a while."""
    rng, rows = random.Random(5), []
    for user in range(120):
        day, last = rng.randrange(60), 900 if user % 3 else rng.randrange(200, 800)
        while day < last:
            rows.append((len(rows), user, dt.datetime(2023, 1, 1, rng.randrange(24)) + dt.timedelta(days=day), float(rng.choice([5, 20, 50 + user]))))
            day += rng.randrange(5, 70)
    return rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_features_at_past_dates_equal_those_computed_then(spark, gifts):
    odd = [(9000, None, dt.datetime(2023, 2, 1), 5.0), (9001, 3, None, 5.0), (9002, 4, dt.datetime(2024, 1, 1), None), gifts[7]]
    payments = spark.createDataFrame(gifts + odd, PAYMENTS)
    dates = [dt.date(2023, 4, 1), dt.date(2023, 5, 1), dt.date(2024, 1, 1), dt.date(2025, 3, 1)]
    got = donors.donor_features_at(payments, dates)
    for day in dates:
        known = payments.where(F.col("create_date") < F.lit(day).cast("timestamp_ntz"))
        then = donors.donor_features(known, f"{day} 00:00:00").where("recency <= 90")
        assert rows_of(got.where(F.col("cutoff") == F.lit(day)).select(then.columns)) == rows_of(then)
    later = {(r.cutoff, r.user_id): r.churned for r in got.collect()}
    for (day, user), churned in later.items():
        start = dt.datetime.combine(day, dt.time())
        stays = any(u == user and at and start <= at < start + dt.timedelta(days=90) for _, u, at, _ in gifts + odd)
        assert churned == (not stays)


def test_later_payments_never_change_a_past_score(spark, gifts, tmp_path):
    cutoffs = [dt.date(2023, 3, 1), dt.date(2024, 4, 1)]

    def scores(rows, name):
        features = donors.donor_features_at(spark.createDataFrame(rows, PAYMENTS), churn_backtest.training_dates(cutoffs, dt.date(2023, 1, 1)))
        features.write.parquet(str(tmp_path / name))
        scored = churn_backtest.backtest_scores(spark.read.parquet(str(tmp_path / name)), cutoffs, num_trees=10)
        return {(r.cutoff, r.user_id): r.churn_proba for r in scored.collect()}

    known = [g for g in gifts if g[2] < dt.datetime(2024, 4, 1)]
    new = [(10_000 + k, k % 200, dt.datetime(2024, 4, 1) + dt.timedelta(days=k % 50), 9.0) for k in range(3000)]
    full, early = scores(gifts + new, "full"), scores(known, "early")
    assert full == early and len(full) > 60
    assert {p is None for (day, _), p in full.items() if day == cutoffs[0]} == {True}  # no outcome was known yet
    assert all(0 <= p <= 1 for (day, _), p in full.items() if day == cutoffs[1])


def daily(spark, days, level=1000):
    """A made-up series with a trend, a weekly rhythm and noise."""
    rng, first = random.Random(2), dt.date(2023, 1, 1)
    return spark.createDataFrame([(first + dt.timedelta(days=d), level + 2.0 * d + 100 * (d % 7) + rng.gauss(0, 80)) for d in range(days)], "ds date, y double")


def test_learned_intervals_hold_most_later_days(spark):
    series, cutoffs = daily(spark, 900), [dt.date(2024, 6, 1), dt.date(2025, 1, 15)]
    practice = forecasting.forecasts_from(series, forecasting.practice_days(cutoffs), 90)
    outlook = forecasting.with_learned_intervals(forecasting.forecasts_from(series, cutoffs, 90), practice).cache()
    for r in forecasting.interval_coverage(outlook).collect():
        assert r.days == 90 and 0.65 <= r.inside_share <= 0.95
    known = series.where(F.col("ds") <= F.lit(cutoffs[0]))
    practice = forecasting.forecasts_from(known, forecasting.practice_days(cutoffs[:1]), 90)
    early = forecasting.with_learned_intervals(forecasting.forecasts_from(known, cutoffs[:1], 90), practice)
    columns = "ds", "yhat", "yhat_lower", "yhat_upper"
    assert [pytest.approx(r[1:]) for r in rows_of(early.select(*columns))] == [r[1:] for r in rows_of(outlook.where(F.col("cutoff") == F.lit(cutoffs[0])).select(*columns))]


def test_a_late_payment_changes_only_later_rows_of_the_kpi_history(spark, gifts, tmp_path):
    users = spark.createDataFrame([(u, dt.datetime(2023, 1 + u % 12, 5, 7), "donor") for u in range(0, 150, 2)] + [(151, None, "donor")], USERS)
    root = str(tmp_path / "kpis")
    before = parts.store_rows(kpi.kpi_history(spark.createDataFrame(gifts, PAYMENTS), users), root, ["as_of"])
    before = {r.as_of: r for r in before.collect()}
    assert parts.next_part(spark, root) == 1
    late = [(99_999, 1, dt.datetime(2024, 8, 31, 23, 59), -70.0)]
    after = {r.as_of: r for r in parts.store_rows(kpi.kpi_history(spark.createDataFrame(gifts + late, PAYMENTS), users), root, ["as_of"]).collect()}
    assert {day for day in after if after[day] != before[day]} == {day for day in after if day > dt.date(2024, 8, 31)}
    changed = parts.read_parts(spark, root, "as_of date").where("part = 1")
    assert changed.count() == len([day for day in after if day > dt.date(2024, 8, 31)])
    parts.store_rows(kpi.kpi_history(spark.createDataFrame(gifts + late, PAYMENTS), users), root, ["as_of"])
    assert parts.next_part(spark, root) == 2  # nothing changed, nothing written
    fewer = parts.store_rows(kpi.kpi_history(spark.createDataFrame(gifts[:40], PAYMENTS), users), root, ["as_of"])
    assert fewer.count() == kpi.kpi_history(spark.createDataFrame(gifts[:40], PAYMENTS), users).count() < len(after)


def test_refresh_redoes_only_changed_months(spark, gifts, tmp_path):
    users = spark.createDataFrame([(u, dt.datetime(2023, 1, 5), "donor") for u in range(100)], USERS)
    june = dt.datetime(2024, 6, 9)
    steps = {
        "first": (gifts, None),
        "copies": (gifts + gifts[::9], set()),
        "one added": (gifts + [(70_000, 5, june, 3.0)], {dt.date(2024, 6, 1)}),
        "one moved": (gifts + [(70_000, 5, dt.datetime(2024, 7, 9), 3.0)], {dt.date(2024, 6, 1), dt.date(2024, 7, 1)}),
        "undated": (gifts + [(70_001, 5, None, 3.0)], {dt.date(2024, 7, 1)}),
        "a month gone": ([g for g in gifts if (g[2].year, g[2].month) != (2024, 6)] + [(70_001, 5, None, 3.0)], set()),
    }
    for name, (rows, expected) in steps.items():
        payments = spark.createDataFrame(rows, PAYMENTS)
        got = refresh.monthly_refresh(spark, payments, users, str(tmp_path / "state"))
        fresh = refresh.monthly_refresh(spark, payments, users, str(tmp_path / name))
        changed = {r.month for r in got.collect() if r.changed}
        assert changed == (expected if expected is not None else {r.month for r in fresh.collect()}), name
        assert rows_of(got.drop("changed")) == rows_of(fresh.drop("changed"))
        kept, new = refresh.MonthlyTotals(spark, str(tmp_path / "state")), refresh.MonthlyTotals(spark, str(tmp_path / name))
        assert rows_of(kept.daily_donation_totals()) == rows_of(new.daily_donation_totals())
        assert rows_of(kept.donor_stats(users)) == rows_of(donors.donor_stats(payments, users))
    written = parts.read_parts(spark, str(tmp_path / "state" / "donor_months"), refresh.DONOR_MONTHS)
    assert {r.month for r in written.where("part = 1").collect()} == {dt.date(2024, 6, 1)}


def test_pages_of_the_ranked_table_read_few_files(spark, tmp_path):
    table = spark.range(5000).select(F.col("id").alias("user_id"), (F.col("id") % 50 * 1.1).alias("total_donations"))
    donors.ranked_donors(table.repartition(5), 15).write.parquet(str(tmp_path / "ranked"))
    ranked = spark.read.parquet(str(tmp_path / "ranked"))
    order = sorted(((-round(u % 50 * 1.1 * 100), u) for u in range(5000)))
    assert [r.user_id for r in ranked.orderBy("row_rank").collect()] == [u for _, u in order]
    for page in (0, 200, 333):
        rows = ranked.where(F.col("page") == page).withColumn("file", F.input_file_name()).collect()
        assert sorted(r.row_rank for r in rows) == list(range(15 * page + 1, min(15 * page + 15, 5000) + 1))
        assert len({r.file for r in rows}) <= 2


def test_running_sums_answer_any_range(spark, gifts):
    rng = random.Random(1)
    people = [(u, dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(700)), rng.choice(["donor", " donor", None])) for u in range(150)]
    users, payments = spark.createDataFrame(people, USERS), spark.createDataFrame(gifts, PAYMENTS)
    running = explore.running_tenure_sums(payments, users).cache()
    all_stats = donors.donor_stats(payments, users).cache()
    for _ in range(4):
        lo, hi = sorted(rng.sample(range(700, 1500), 2))
        got = explore.tenure_range_totals(running, {("x",): (lo, hi)}, ["name"], ["donor", " donor"])
        wanted = donors.explore_donors(all_stats, ["donor", " donor"], (lo, hi)).groupBy("user_role").agg(F.count("*").alias("n"), F.sum("transaction_count").alias("g"), F.sum("total_donations").alias("t"))
        wanted = {r.user_role: (r.n, r.g, pytest.approx(r.t)) for r in wanted.collect()}
        assert {r.user_role: (r.donors, r.transaction_count, r.total_donations) for r in got.collect() if r.donors} == wanted


def test_salted_join_spreads_two_groups_over_all_tasks(spark):
    facts = spark.range(8000).withColumn("g", F.col("id") % 2)
    few = spark.createDataFrame([(0, "even"), (1, "odd")], "g bigint, name string")
    joined = salted_join(facts, few.hint("merge"), ["g"], "id")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and joined.where((F.col("name") == "odd") != (F.col("id") % 2 == 1)).count() == 0
    assert salted_join(facts, few.where("g = 0"), ["g"], "id", "left").where("name is null").count() == 4000
    box = {r.g: r for r in stats.box_stats(facts, ["g"], "id").collect()}
    assert box[0].n == 4000 and (box[1].lower_whisker, box[1].upper_whisker) == (1, 7999)


@pytest.mark.parametrize("held_points", [200_000, 0])
def test_kmeans_reads_few_points_after_the_first_passes(spark, monkeypatch, held_points):
    monkeypatch.setattr(segments, "HELD_POINTS", held_points)
    rng = random.Random(4)
    points = spark.createDataFrame([(k, rng.gauss(0, 1), rng.gauss(0, 1) ** 3) for k in range(20_000)], "k bigint, a double, b double")
    whole = []
    original = segments._whole_cells

    def counted(low, high, centers):
        near, inside = original(low, high, centers)
        whole.append(inside.mean())
        return near, inside

    monkeypatch.setattr(segments, "_whole_cells", counted)
    clusters = segments.kmeans_segments(points, "k", ["a", "b"], 4).join(points, "k").toPandas()
    assert min(whole) > 0.85  # of the cells; only points of the others are read again
    means = clusters.groupby("cluster")[["a", "b"]].mean().to_numpy()
    distances = ((clusters[["a", "b"]].to_numpy()[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters["cluster"]).all()


def test_any_page_of_the_written_donor_table(spark, data_root, tmp_path):
    table = jobs.donor_table_job(spark, str(data_root / "sf0.001"), out_dir=str(tmp_path))
    last = table.agg(F.max("page")).first()[0]
    assert [r.row_rank for r in jobs.donor_table_at(spark, str(tmp_path), last).collect()][-1] == table.count()

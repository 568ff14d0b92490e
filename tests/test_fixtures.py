"""Hand-checked results on the invented edge-case tables."""

import math

import pytest
from pyspark.sql import functions as F

from donorlens.functions.columns import percent_half_even_1dp, round_half_even
from donorlens.functions.text import extract_product
from donorlens.operators import campaigns, churn, cohorts, donors, explore, kpi, requests, sentiment, stats, trends, volunteers, words
from fixtures import AS_OF, frame


@pytest.fixture(scope="module")
def t(spark):
    return {n: frame(spark, n) for n in ("users", "payments", "requests", "personnel", "brigades", "campaigns", "reports", "feedback")}


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_donor_stats(t):
    s = by_key(donors.donor_stats(t["payments"], t["users"], AS_OF), "user_id")
    assert set(s) == {1, 2, 3, 4, 99}
    assert (s[1]["total_donations"], s[1]["transaction_count"], s[1]["avg_donation"], s[1]["tenure_days"]) == (300, 3, 100, 181)
    assert (s[2]["total_donations"], s[2]["tenure_days"]) == (240, 120)
    assert (s[3]["total_donations"], s[3]["transaction_count"], s[3]["tenure_days"]) == (810, 3, 366)
    assert (s[4]["total_donations"], s[4]["transaction_count"], s[4]["avg_donation"], s[4]["tenure_days"]) == (0, 0, None, None)
    assert (s[99]["total_donations"], s[99]["user_role"], s[99]["tenure_days"]) == (60, None, None)


def test_donor_features(t):
    f = by_key(donors.donor_features(t["payments"], AS_OF), "user_id")
    assert set(f) == {1, 2, 3, 99}
    assert (f[1]["last_amount"], f[1]["recency"], f[1]["months_active"], f[1]["churn"]) == (150, 90, 4, 0)
    assert (f[2]["last_amount"], f[2]["recency"], f[2]["months_active"], f[2]["churn"]) == (40, 91, 1, 1)
    assert (f[3]["last_amount"], f[3]["recency"], f[3]["months_active"], f[3]["churn"]) == (300, 19, 6, 0)
    assert (f[99]["last_amount"], f[99]["recency"], f[99]["churn"]) == (60, 71, 0)


def test_kpis(t):
    s = donors.donor_stats(t["payments"], t["users"], AS_OF)
    k = kpi.kpi_summary(s, t["users"]).first()
    assert (k.total_donations, k.avg_donation, k.max_donation, k.unique_donors, k.donor_share_pct) == (1410, 282, 810, 5, 100)
    assert k.avg_tenure_days == pytest.approx(222.3333333)
    assert k.tenure_total_corr == pytest.approx(0.9896, abs=1e-4)
    card = {r.kpi: r.achieved for r in kpi.kpi_scorecard(kpi.kpi_summary(s, t["users"])).collect()}
    assert card == {
        "total_donations": False, "avg_donation": True, "max_donation": False, "unique_donors": False,
        "donor_share_pct": True, "avg_tenure_days": True, "tenure_total_corr": True,
    }
    alerts = kpi.kpi_alerts(kpi.kpi_summary(s, t["users"]), {}).collect()
    assert {a.kpi for a in alerts} == {"total_donations", "max_donation", "unique_donors"}


def test_monthly_and_month_over_month(t):
    m = {str(r.month): (r.total_amount, r.donors, r.avg_payment) for r in trends.monthly_summary(t["payments"]).collect()}
    assert m == {
        "2024-01-01": (600, 2, 300), "2024-02-01": (50, 2, 50), "2024-03-01": (240, 1, 120),
        "2024-04-01": (210, 2, 105), "2024-06-01": (325, 1, 162.5),
    }
    mom = by_key(trends.month_over_month(trends.monthly_summary(t["payments"])), "metric")
    total = mom["total_amount"]
    assert (str(total["prev_month"]), total["delta"]) == ("2024-04-01", 115)
    assert total["delta_pct"] == pytest.approx(54.76, abs=0.01)


def test_month_over_month_single_month(spark):
    one = spark.createDataFrame([("2024-01-01", 5.0, 1, None)], "month string, total_amount double, donors bigint, avg_payment double")
    one = one.withColumn("month", F.col("month").cast("date"))
    rows = trends.month_over_month(one).collect()
    assert len(rows) == 3 and all(r.previous == 0 and r.current == 0 and r.curr_month is None for r in rows)


def test_retention(t):
    r = cohorts.retention_matrix(t["payments"], 12, 1).collect()
    assert {x.period_offset for x in r} == {0, 1, 3, 5}
    jan = {x.period_offset: x.retention_pct for x in r if str(x.cohort) == "2024-01-01"}
    assert jan == {0: 100.0, 1: 50.0, 3: 50.0, 5: 50.0}
    feb = {x.period_offset: x.retention_pct for x in r if str(x.cohort) == "2024-02-01"}
    assert feb == {0: 100.0, 1: 0.0, 3: 0.0, 5: 0.0}
    assert {str(x.cohort) for x in cohorts.retention_matrix(t["payments"], 12, 2).collect()} == {"2024-01-01"}
    assert cohorts.retention_matrix(t["payments"], 12, 5).count() == 0


def test_requests_and_campaigns(t):
    b = by_key(requests.requests_by_brigade(t["requests"], t["personnel"], t["brigades"]), "brigade_name")
    assert (b["North"]["request_count"], b["North"]["total_amount"], b["North"]["avg_amount"]) == (3, 1500, 750)
    assert (b["South"]["request_count"], b["South"]["total_amount"], b["South"]["avg_amount"]) == (1, 0, 0)
    prods = [r.product for r in requests.request_products(t["requests"]).orderBy("request_id").collect()]
    assert prods == ["drone", "radio", "ДРОН", "Невідомо", "Невідомо"]
    assert sorted(r.request_id for r in requests.request_topic_filter(t["requests"], "DRONE").collect()) == [1, 2]
    assert sorted(r.request_id for r in requests.request_topic_filter(t["requests"], "дрон").collect()) == [3]
    assert requests.request_topic_filter(t["requests"], "").count() == 5
    e = by_key(campaigns.campaign_efficiency(t["campaigns"], t["requests"], t["reports"]), "campaign_id")
    assert set(e) == {1, 2, 3}
    assert (e[1]["efficiency"], e[1]["report_count"]) == (25, 2)
    assert (e[2]["efficiency"], e[2]["report_count"]) == (150, 0)
    assert (e[3]["efficiency"], e[3]["report_count"]) == (None, 1)
    d = {str(r.ds): r.y for r in campaigns.campaign_daily_accumulated(t["campaigns"], t["requests"]).collect()}
    assert d == {"2024-05-01": 1000, "2024-05-03": 40}


def test_feedback_words_and_sentiment(spark, t):
    rep = by_key(volunteers.volunteer_reputation(t["feedback"]), "volunteer_id")
    assert [(rep[v]["avg_reputation"], rep[v]["feedback_count"]) for v in (1, 2, 3)] == [(4, 2), (4, 2), (1, 1)]
    top = words.top_words(t["feedback"], 10, ("the", "was", "not", "very", "don't"))
    assert [(r.word, r.occurrences) for r in top.orderBy("word_rank").collect()] == [
        ("good", 4), ("help", 2), ("dont", 1), ("wait", 1), ("дякую", 1)
    ]
    lex = spark.createDataFrame([("good", 2.0)], "word string, valence double")
    s = {r.id: r.score for r in sentiment.feedback_sentiment(t["feedback"], lex).collect()}
    assert s[1] > 0 and s[2] < 0 and s[4] == 0 and s[5] is None
    probe = spark.createDataFrame(
        [(1, 1, "good"), (2, 1, "very good"), (3, 1, "not good"), (4, 1, "   ")], "id bigint, volunteer_id bigint, text string"
    )
    p = {r.id: r.score for r in sentiment.feedback_sentiment(probe, lex).collect()}
    assert p[1] == pytest.approx(2 / math.sqrt(19), abs=1e-4)
    assert p[2] > p[1] and p[3] < 0 and p[4] == 0


def test_tokens_keep_order_and_unicode(spark):
    fb = spark.createDataFrame([(1, 1, "  Don't STOP\tзв'язок 🙏 ok_2 "), (2, 1, None), (3, 1, "")], "id bigint, volunteer_id bigint, text string")
    rows = [(r.id, r.pos, r.token) for r in words.feedback_tokens(fb).orderBy("id", "pos").collect()]
    assert rows == [(1, 0, "dont"), (1, 1, "stop"), (1, 2, "звязок"), (1, 3, "ok_2")]


def test_small_numeric_cases(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (11.0,), (100.0,)], "x double")
    h = {r.bin: r["count"] for r in stats.equal_width_histogram(df, "x", 10).collect()}
    assert (h[1], h[2], h[10], sum(h.values()), len(h)) == (1, 2, 1, 4, 10)
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [(r.bin, r.lo, r.hi, r["count"]) for r in stats.equal_width_histogram(same, "x", 10).collect()] == [(1, 3.0, 3.0, 2)]
    box = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    b = stats.box_stats(box, ["g"], "v").first()
    assert (b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.outliers) == (2, 3, 4, 1, 4, 1)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(stats.pearson("x", "y").alias("r")).first().r is None
    one = spark.range(1).select(round_half_even(F.lit(6.25), 1).alias("a"), percent_half_even_1dp(F.lit(3), F.lit(2000)).alias("b")).first()
    assert (one.a, one.b) == (6.2, 0.2)
    scored = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "churn int, churn_proba double")
    assert churn.roc_auc(scored).first().auc == pytest.approx(0.875)
    one_class = spark.createDataFrame([(0, 0.1), (0, 0.5)], "churn int, churn_proba double")
    assert churn.roc_auc(one_class).first().auc is None
    assert churn.roc_curve(one_class).count() == 0
    prod = spark.createDataFrame([("Can't wait, need 'radio'",)], "d string").select(extract_product("d").alias("p")).first().p
    assert prod == "t wait, need "


def test_payment_quality_and_quarantine(spark, t):
    from donorlens.operators import quality

    dup = t["payments"].unionByName(t["payments"].where("id = 4"))
    report = {r.check_name: r.rows for r in quality.payment_quality_report(dup, t["users"]).collect()}
    assert report == {
        "total_rows": 12, "repeated_rows": 1, "distinct_ids": 11, "null_user": 1, "unknown_user": 1,
        "null_amount": 1, "zero_amount": 0, "negative_amount": 0, "null_date": 1, "out_of_span": 0,
    }
    q = {(r.id, tuple(r.failed_checks)) for r in quality.payment_quarantine(dup, t["users"]).collect()}
    assert q == {(4, ("repeated",)), (8, ("null_amount",)), (9, ("unknown_user",)), (10, ("null_user",)), (11, ("null_date",))}


def test_churn_page_charts_by_hand(spark):
    # made-up scores of four donors
    rows = [(1, "2026-12-30 00:00:00", 1, 0.9, 1, 10.0), (2, "2026-12-20 00:00:00", 0, 0.2, 0, 30.0),
            (3, "2026-12-10 00:00:00", 1, 0.4, 0, 30.0), (4, "2026-06-01 00:00:00", 1, 0.8, 1, 500.0)]
    scored = spark.createDataFrame(rows, "user_id bigint, d string, churn int, churn_proba double, churn_pred int, next_best_amount double")
    scored = scored.withColumn("last_date", F.col("d").cast("timestamp_ntz"))
    kept = churn.chosen_donors(scored, "2026-12-01", "2026-12-31", 0.0, 5.0)
    assert {r.user_id for r in kept.collect()} == {1, 2, 3}
    points = {}
    for r in churn.page_charts(kept, "2027-01-01 00:00:00").orderBy("chart", "item").collect():
        points.setdefault(r.chart, []).append((r.item, r.user_id, r.x, r.y))
    assert points["roc"] == [(1, None, 0, 0), (2, None, 0, 0.5), (3, None, 0, 1), (4, None, 1, 1)]
    assert points["top_gifts"] == [(1, 2, None, 30), (2, 3, None, 30), (3, 1, None, 10)]
    assert [y for *_, y in points["gift_box_1"]] == [10] * 5 and [y for *_, y in points["gift_box_0"]] == [30] * 5
    assert [y for *_, y in points["gift_histogram"]] == [1] + [0] * 18 + [2]
    assert points["recency_histogram"][0] == (1, None, 2, 1) and sum(y for *_, y in points["recency_histogram"]) == 3
    one_class = churn.page_charts(kept.where("churn = 1"))
    assert one_class.where("chart = 'roc'").count() == 0 and one_class.where("chart = 'top_gifts'").count() == 2
    assert churn.page_charts(kept.where("false")).count() == 0


def test_tenure_range_spans_the_users_found(spark):
    # made-up registrations 10, 20, 30 and 900 days before the moment
    users = spark.sql("select id, timestamp_ntz '2027-01-01 00:00:00' - make_dt_interval(id) as create_date from values (10L), (20L), (30L), (900L) t(id)")
    got = explore.tenure_histogram(users, 2, "2027-01-01 00:00:00", 10, 30).orderBy("bin").collect()
    assert [tuple(r) for r in got] == [(1, 10, 20, 1), (2, 20, 30, 2)]

"""End-to-end jobs that compute several results and write them to a folder.

Every job takes the data folder and an output folder (by default a fresh
folder under the session's checkpoint root, which on a cluster is shared
storage). Intermediate tables reused by several outputs are written once and
read back, which also cuts their lineage: a lost executor recomputes from the
written table, not from the raw exports. Running a job again into the same
folder reuses outputs only if parameters and input files are the same, and
resumes after the last one that was finished (see ``runs.py``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import DEFAULT_AS_OF
from donorlens.operators import campaigns as camp
from donorlens.operators import (
    churn,
    churn_backtest,
    cohorts,
    donors,
    explore,
    forecasting,
    kpi,
    quality,
    segments,
    trends,
    volunteers,
    words,
)
from donorlens.operators import requests as req
from donorlens.operators.sentiment import scored_feedback
from donorlens.plans.churn_reports import scored_donors, train_models
from donorlens.plans.runs import JobRun, current_output
from donorlens.sources.csv import read_csv_with_schema
from donorlens.sources.tables import read_table

AsOf = str | dt.datetime


def bi_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, out_dir: str | None = None, horizon: int = 90
) -> DataFrame:
    """Dashboard start-up: every summary the dashboard shows, written under ``out_dir``.

    Writes donor_stats, kpi_summary, kpi_scorecard, monthly_summary,
    month_over_month, role_tenure_pivot, requests_by_brigade,
    requests_by_product, donor_segments, daily_donation_totals and
    donation_forecast; returns the KPI scorecard.
    """
    run = JobRun(spark, data_dir, out_dir, "dashboard", as_of=as_of, horizon=horizon)
    payments, users = read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users")
    stats = run.save("donor_stats", donors.donor_stats(payments, users, as_of))
    summary = run.save("kpi_summary", kpi.kpi_summary(stats, users))
    monthly = run.save("monthly_summary", trends.monthly_summary(payments))
    run.save("month_over_month", trends.month_over_month(monthly))
    run.save("role_tenure_pivot", explore.role_tenure_pivot(stats))
    tables = [read_table(spark, data_dir, t) for t in ("requests", "personnel", "brigades")]
    run.save("requests_by_brigade", req.requests_by_brigade(*tables))
    run.save("requests_by_product", req.requests_by_product(tables[0]))
    run.save("donor_segments", segments.donor_segments(stats))
    daily = run.save("daily_donation_totals", trends.daily_donation_totals(payments))
    run.save("donation_forecast", forecasting.single_forecast(daily, horizon))
    return run.save("kpi_scorecard", kpi.kpi_scorecard(summary))


def analytics_filter_job(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Donation figures per role for every range between two marks of the tenure slider.

    Writes ``running_sums``, from which ``explore.tenure_range_totals`` answers
    any other roles and days without reading the payments again.
    """
    run = JobRun(spark, data_dir, out_dir, "analytics_filter", as_of=as_of)
    payments, users = read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users")
    running = run.save("running_sums", explore.running_tenure_sums(payments, users, as_of))
    days = running.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    ranges = explore.slider_ranges(days.first or 0, days.last or 0)
    return run.save("slider_ranges", explore.tenure_range_totals(running, ranges, ["from_mark", "to_mark"]))


def report_waiting_job(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """How long donors wait for a campaign's first report; campaigns still without one are written as CSV."""
    run = JobRun(spark, data_dir, out_dir, "report_waiting", as_of=as_of)
    waits = run.save("waits", camp.report_waits(read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "reports"), as_of))
    run.save_csv("waiting_campaigns_csv", waits.where("not reported").select("campaign_id", "create_date", "days"))
    return run.save("waiting_curve", camp.waiting_curve(waits))


def donor_table_job(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, out_dir: str | None = None, size: int = 15
) -> DataFrame:
    """The whole donor table in rank order, written so that any page can be opened at once (see ``donor_table_at``)."""
    run = JobRun(spark, data_dir, out_dir, "donor_table", as_of=as_of, size=size)
    payments, users = read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users")
    return run.finished("donor_table") or run.save("donor_table", donors.ranked_donors(donors.donor_stats(payments, users, as_of), size))


def donor_table_at(spark: SparkSession, out_dir: str, page: int) -> DataFrame:
    """One page of the newest donor table that ``donor_table_job`` wrote into ``out_dir``; only files that may hold it are read."""
    return spark.read.parquet(current_output(spark, out_dir, "donor_table")).where(F.col("page") == page).orderBy("row_rank")


def donation_outlook_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: tuple[str, ...] = ("2025-12-31", "2026-03-31", "2026-06-30", "2026-09-30"),
    horizon: int = 90,
) -> DataFrame:
    """Donation forecasts from past days and from the last one, with intervals learned from earlier forecasts' errors.

    Writes the daily totals, the forecasts made for practice, the outlook and
    the share of days inside its intervals; returns the outlook.
    """
    run = JobRun(spark, data_dir, out_dir, "outlook", cutoffs=cutoffs, horizon=horizon)
    daily = run.save("daily_donation_totals", trends.daily_donation_totals(read_table(spark, data_dir, "payments")))
    last = daily.agg(F.max("ds")).first()[0]
    days = [dt.date.fromisoformat(c) for c in cutoffs] + ([last] if last else [])
    practice = run.save("practice_forecasts", forecasting.forecasts_from(daily, forecasting.practice_days(days), horizon))
    ahead = forecasting.forecasts_from(daily, days, horizon)
    outlook = run.save("outlook", forecasting.with_learned_intervals(ahead, practice))
    run.save("interval_coverage", forecasting.interval_coverage(outlook))
    return outlook


def campaign_analysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, horizon: int = 30) -> DataFrame:
    """Campaign table (Parquet and headered CSV), daily series, forecast and correlations."""
    run = JobRun(spark, data_dir, out_dir, "campaigns", horizon=horizon)
    campaigns, requests, reports = (read_table(spark, data_dir, t) for t in ("campaigns", "requests", "reports"))
    table = run.save("campaign_efficiency", camp.campaign_efficiency(campaigns, requests, reports))
    run.save_csv("campaign_efficiency_csv", table)
    daily = run.save("campaign_daily_accumulated", camp.campaign_daily_accumulated(campaigns, requests))
    run.save("campaign_forecast", forecasting.single_forecast(daily, horizon))
    run.save("campaign_correlation_matrix", camp.campaign_correlation_matrix(table))
    return table


def volunteer_analysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """Per-feedback sentiment, volunteer profiles with segments (also as CSV), top words."""
    run = JobRun(spark, data_dir, out_dir, "volunteers", k=k)
    feedback, lexicon = read_table(spark, data_dir, "feedback"), read_table(spark, data_dir, "lexicon")
    scored = run.save("feedback_sentiment", scored_feedback(feedback, lexicon))
    profile = run.save("volunteer_profile", volunteers.profile_from_scores(scored))
    seg = segments.volunteer_segments(profile, k)
    columns = ["volunteer_id", "avg_reputation", "feedback_count", "avg_sentiment", "cluster"]
    table = run.save("volunteer_table", profile.join(seg, "volunteer_id").select(*columns))
    run.save_csv("volunteer_table_csv", table)
    run.save("top_feedback_words", words.top_words(feedback, 10))
    return table


def retention_cohort_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_periods: int = 12, min_size: int = 5
) -> DataFrame:
    """Cohort sizes (at least ``min_size``) and the retention table, both written."""
    run = JobRun(spark, data_dir, out_dir, "retention", max_periods=max_periods, min_size=min_size)
    payments = read_table(spark, data_dir, "payments")
    run.save("cohort_sizes", cohorts.cohort_sizes(payments, min_size))
    return run.save("retention", cohorts.retention_matrix(payments, max_periods, min_size))


def churn_scoring_job(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Features, split, both forests, scores of every donor and hold-out quality.

    Writes donor_features (with is_test), scores, roc_curve, roc_auc,
    feature_importance and churn_summary; returns the scores.
    """
    run = JobRun(spark, data_dir, out_dir, "churn", as_of=as_of)
    if finished := run.finished("scores"):
        return finished
    models = train_models(spark, data_dir, as_of)
    run.save("donor_features", models.features)
    scored = run.save("scores_full", scored_donors(models))
    test = scored.where(F.col("is_test"))
    run.save("roc_curve", churn.roc_curve(test))
    run.save("roc_auc", churn.roc_auc(test))
    run.save("feature_importance", churn.feature_importance(spark, models.churn_model))
    run.save("churn_summary", churn.churn_summary(scored))
    columns = ["user_id", "last_date", "churn", "churn_proba", "churn_pred", "next_best_amount"]
    return run.save("scores", scored.select(*columns))


def churn_backtest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: tuple[str, ...] = ("2026-01-01", "2026-04-01", "2026-07-01", "2026-10-01"),
) -> DataFrame:
    """How well churn could be predicted at past dates: scores from earlier payments beside what donors then did.

    Writes the features, the scores and the area under the ROC curve per
    cutoff; returns the scores of all donors who gave in the 90 days before each cutoff.
    """
    run = JobRun(spark, data_dir, out_dir, "churn_backtest", cutoffs=cutoffs)
    payments = read_table(spark, data_dir, "payments")
    days = [dt.date.fromisoformat(c) for c in cutoffs]
    first = payments.agg(F.to_date(F.min("create_date"))).first()[0]
    features = run.save("features", donors.donor_features_at(payments, churn_backtest.training_dates(days, first)))
    scores = run.finished("scores") or run.save("scores", churn_backtest.backtest_scores(features, days))
    run.save("roc_auc", churn.roc_auc(scores, "churned", by=("cutoff",)))
    return scores


def at_risk_export(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    out_dir: str | None = None,
    start: str | None = None,
    end: str | None = None,
    min_proba: float = 0.5,
    min_amount: float = 0.0,
    pred: int | None = None,
) -> DataFrame:
    """Donors at risk in a last-gift date range, written as one headered CSV folder."""
    run = JobRun(spark, data_dir, out_dir, "at_risk", as_of=as_of, start=start, end=end, min_proba=min_proba, min_amount=min_amount, pred=pred)
    scores = churn_scoring_job(spark, data_dir, as_of, f"{run.out}/churn")
    chosen = churn.at_risk(scores, start, end, min_proba, min_amount, pred)
    run.save_csv("at_risk_csv", chosen, ["user_id", "last_date", "churn_proba", "churn_pred", "next_best_amount"])
    return chosen


def churn_page_job(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    out_dir: str | None = None,
    start: str | None = "2026-07-01",
    end: str | None = "2026-12-31",
    min_proba: float = 0.0,
    min_amount: float = 100.0,
    pred: int | None = None,
) -> DataFrame:
    """Every chart of the churn page for the donors that pass its filters; those donors are also written as CSV."""
    run = JobRun(spark, data_dir, out_dir, "churn_page", as_of=as_of, start=start, end=end, min_proba=min_proba, min_amount=min_amount, pred=pred)
    scores = churn_scoring_job(spark, data_dir, as_of, f"{run.out}/churn")
    kept = run.save("chosen_donors", churn.chosen_donors(scores, start, end, min_proba, min_amount, pred))
    run.save_csv("chosen_donors_csv", kept, ["user_id", "last_date", "churn_proba", "churn_pred", "next_best_amount"])
    return run.save("charts", churn.page_charts(kept, as_of))


def request_fulfilment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request with the money raised for it; those still short of money are also written as CSV."""
    run = JobRun(spark, data_dir, out_dir, "fulfilment")
    tables = [read_table(spark, data_dir, t) for t in ("requests", "personnel", "brigades", "campaigns", "reports")]
    result = run.save("request_fulfilment", req.request_fulfilment(*tables))
    run.save_csv("short_of_money_csv", result.where("shortfall > 0"))
    return result


def result_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write requests_by_product as headered CSV and read it back with its schema."""
    run = JobRun(spark, data_dir, out_dir, "export")
    result = req.requests_by_product(read_table(spark, data_dir, "requests"))
    cols = ["product", "request_count", "total_amount", "avg_amount"]
    folder = run.save_csv("requests_by_product", result, cols)
    return read_csv_with_schema(
        spark, folder, "product string, request_count bigint, total_amount double, avg_amount double"
    )


def payment_quality_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data-quality counts of the payments export, with failing rows quarantined.

    Writes the quarantine table (each failing row with its failed checks) and
    the report; returns the report.
    """
    run = JobRun(spark, data_dir, out_dir, "payment_quality")
    payments, users = read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users")
    run.save("quarantine", quality.payment_quarantine(payments, users))
    return run.save("report", quality.payment_quality_report(payments, users))

"""Trend, cohort and forecast reports over the payments table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import cents, day_of
from donorlens.operators import cohorts, forecasting, trends
from donorlens.operators.donors import distinct_payments
from donorlens.session import checkpoint_root
from donorlens.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: total donated, distinct donors and mean payment."""
    return trends.monthly_summary(_payments(spark, data_dir))


def daily_donation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of donations per calendar day with payments."""
    return trends.daily_donation_totals(_payments(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last two observed months compared on total, donors and mean payment."""
    return trends.month_over_month(trends.monthly_summary(_payments(spark, data_dir)))


def approx_monthly_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, distinct donors estimated with a HyperLogLog sketch."""
    return trends.approx_monthly_donors(_payments(spark, data_dir))


def linear_donation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through the daily donation totals."""
    return trends.linear_trend(trends.daily_donation_totals(_payments(spark, data_dir)))


def cohort_counts(spark: SparkSession, data_dir: str, max_periods: int = 12) -> DataFrame:
    """Distinct donors per first-payment cohort and month offset up to ``max_periods``."""
    return cohorts.cohort_counts(_payments(spark, data_dir), max_periods)


def cohort_sizes(spark: SparkSession, data_dir: str, min_size: int = 5) -> DataFrame:
    """Donors per first-payment month, cohorts under ``min_size`` removed."""
    return cohorts.cohort_sizes(_payments(spark, data_dir), min_size)


def payment_cohort_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated donor payment with its month, its donor's cohort and the offset."""
    return cohorts.payment_cohort_tags(_payments(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str, max_periods: int = 24, min_size: int = 1) -> DataFrame:
    """Retention with the widest settings the dashboard offers (24 months, any size)."""
    return cohorts.retention_matrix(_payments(spark, data_dir), max_periods, min_size)


def new_vs_returning_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: first-time versus returning donors and their money."""
    return cohorts.new_vs_returning_donors(_payments(spark, data_dir))


def donation_forecast(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Daily donations with a ``horizon``-day forecast (the dashboard allows 30 to 180)."""
    if not 30 <= horizon <= 180:
        raise ValueError("horizon must be between 30 and 180 days")
    return forecasting.single_forecast(trends.daily_donation_totals(_payments(spark, data_dir)), horizon)


def donation_forecast_by_role(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """One forecast per user role (roles as stored), all fitted in parallel."""
    users = read_table(spark, data_dir, "users").where(F.col("user_role").isNotNull()).select(
        F.col("id").alias("user_id"), "user_role"
    )
    paid = distinct_payments(_payments(spark, data_dir).where(F.col("create_date").isNotNull()))
    daily = paid.groupBy("user_id", day_of("create_date").alias("ds")).agg(F.sum(cents("amount")).alias("c"))
    series = daily.join(users, "user_id").groupBy("user_role", "ds").agg(
        (F.coalesce(F.sum("c"), F.lit(0)).cast("double") / F.lit(100.0)).alias("y")
    )
    return forecasting.forecast(series, horizon, by=["user_role"])


def donation_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2025-12-31", "2026-03-31", "2026-06-30", "2026-09-30"),
    horizon: int = 90,
) -> DataFrame:
    """Forecasts made from past days beside the totals that came about."""
    checkpoint_root(spark)
    daily = trends.daily_donation_totals(_payments(spark, data_dir)).checkpoint()
    ahead = forecasting.forecasts_from(daily, [dt.date.fromisoformat(c) for c in cutoffs], horizon)
    return ahead.where(F.col("y").isNotNull())


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money given per donor of each first-payment cohort, month by month since joining."""
    return cohorts.cohort_lifetime_value(_payments(spark, data_dir))

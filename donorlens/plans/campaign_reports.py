"""Fundraising-campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import campaigns as camp
from donorlens.operators import forecasting
from donorlens.sources.tables import read_table


def _efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.campaign_efficiency(*(read_table(spark, data_dir, t) for t in ("campaigns", "requests", "reports")))


def campaign_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign with a known request: money raised as % of the request amount and its report count."""
    return _efficiency(spark, data_dir)


def campaign_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign with the number of distinct reports filed for it, zero included."""
    return camp.campaign_report_counts(read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "reports"))


def campaign_daily_accumulated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money accumulated per campaign creation day (campaigns with a known request); absent days stay absent."""
    return camp.campaign_daily_accumulated(read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "requests"))


def campaign_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of accumulated amount, efficiency and report count."""
    return camp.campaign_correlation_matrix(_efficiency(spark, data_dir))


def campaign_efficiency_by_brigade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, money raised, mean efficiency and reported campaigns per brigade name."""
    return camp.campaign_efficiency_by_brigade(
        _efficiency(spark, data_dir), *(read_table(spark, data_dir, t) for t in ("requests", "personnel", "brigades"))
    )


def brigade_demand_vs_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brigade name: money requested, money raised for those requests and the funded percentage."""
    return camp.brigade_demand_vs_funding(
        *(read_table(spark, data_dir, t) for t in ("requests", "personnel", "brigades", "campaigns"))
    )


def report_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign creation month: campaigns, campaigns with a report, reports and coverage %."""
    return camp.report_coverage_monthly(read_table(spark, data_dir, "campaigns"), read_table(spark, data_dir, "reports"))


def campaign_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Daily accumulated campaign money with a ``horizon``-day forecast and 80% band."""
    return forecasting.single_forecast(campaign_daily_accumulated(spark, data_dir), horizon)

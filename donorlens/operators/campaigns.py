"""Fundraising campaigns: efficiency, reporting and roll-ups to brigades.

Report counts are aggregated per campaign before they are joined, so the join
sees one row per campaign whatever the number of reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import DEFAULT_AS_OF, cents, elapsed_days, month_of, percent, timestamp_literal
from donorlens.operators.requests import request_brigade_lookup
from donorlens.operators.stats import correlation_matrix
from donorlens.operators.trends import daily_totals


def report_counts(reports: DataFrame) -> DataFrame:
    """Distinct report ids per campaign id (repeated report rows count once)."""
    return reports.groupBy(F.col("levy_id").alias("campaign_id")).agg(
        F.count_distinct("id").cast("bigint").alias("report_count")
    )


def campaign_report_counts(campaigns: DataFrame, reports: DataFrame) -> DataFrame:
    """Every campaign with its number of reports, zero included."""
    counts = report_counts(reports)
    return (
        campaigns.select(F.col("id").alias("campaign_id"))
        .join(counts, "campaign_id", "left")
        .select("campaign_id", F.coalesce(F.col("report_count"), F.lit(0)).cast("bigint").alias("report_count"))
    )


def campaign_efficiency(campaigns: DataFrame, requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Per campaign that funds a known request: raised as % of the request amount.

    efficiency is uncapped and null when either amount is null or the request
    amount is 0. Campaigns with a null or unknown request drop out.
    """
    req = requests.select(F.col("id").alias("request_id"), F.col("amount").alias("request_amount"))
    joined = campaigns.select(
        F.col("id").alias("campaign_id"), "request_id", "accumulated", "create_date"
    ).join(req, "request_id", "inner")
    with_reports = joined.join(report_counts(reports), "campaign_id", "left")
    return with_reports.select(
        "campaign_id",
        "request_id",
        "accumulated",
        "request_amount",
        percent("accumulated", "request_amount").alias("efficiency"),
        F.coalesce(F.col("report_count"), F.lit(0)).cast("bigint").alias("report_count"),
        "create_date",
    )


def campaign_daily_accumulated(campaigns: DataFrame, requests: DataFrame) -> DataFrame:
    """Money accumulated per campaign creation day, campaigns with a known request only."""
    matched = campaigns.join(requests.select(F.col("id").alias("request_id")), "request_id", "left_semi")
    return daily_totals(matched, "create_date", "accumulated")


def campaign_correlation_matrix(efficiency: DataFrame) -> DataFrame:
    """Correlations of accumulated amount, efficiency and report count."""
    return correlation_matrix(efficiency, ["accumulated", "efficiency", "report_count"])


def campaign_efficiency_by_brigade(
    efficiency: DataFrame, requests: DataFrame, personnel: DataFrame, brigades: DataFrame
) -> DataFrame:
    """Campaign results per brigade name of the funded request.

    Campaigns are first summed per request (one request may have very many
    campaigns), so the join to brigade names is one row per request.
    """
    names = request_brigade_lookup(requests, personnel, brigades).select("request_id", "brigade_name")
    per_request = efficiency.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_campaigns"),
        F.sum(cents("accumulated")).alias("_c"),
        F.sum("efficiency").alias("_eff_sum"),
        F.count("efficiency").alias("_eff_n"),
        F.count_if(F.col("report_count") >= 1).alias("_reported"),
    )
    rows = per_request.join(names, "request_id").where(F.col("brigade_name").isNotNull())
    return rows.groupBy("brigade_name").agg(
        F.sum("_campaigns").cast("bigint").alias("campaigns"),
        (F.coalesce(F.sum("_c"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_accumulated"),
        F.try_divide(F.sum("_eff_sum"), F.sum("_eff_n").cast("double")).alias("avg_efficiency"),
        F.sum("_reported").cast("bigint").alias("reported_campaigns"),
    )


def brigade_demand_vs_funding(
    requests: DataFrame, personnel: DataFrame, brigades: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Per brigade name: money requested versus money campaigns raised for it.

    Campaign money is summed per request before it meets the requests.
    """
    funded = campaigns.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.sum(cents("accumulated")).alias("_funded_c")
    )
    named = request_brigade_lookup(requests, personnel, brigades).where(F.col("brigade_name").isNotNull())
    rows = named.join(funded, "request_id", "left")
    requested = F.coalesce(F.sum(cents("amount")), F.lit(0)).cast("double") / F.lit(100.0)
    raised = F.coalesce(F.sum("_funded_c"), F.lit(0)).cast("double") / F.lit(100.0)
    out = rows.groupBy("brigade_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        requested.alias("requested_amount"),
        raised.alias("funded_amount"),
    )
    return out.withColumn("funded_pct", percent("funded_amount", "requested_amount"))


def report_coverage_monthly(campaigns: DataFrame, reports: DataFrame) -> DataFrame:
    """Per creation month: campaigns, how many have a report, and the coverage %."""
    dated = campaigns.where(F.col("create_date").isNotNull()).select(
        F.col("id").alias("campaign_id"), month_of("create_date").alias("month")
    )
    rows = dated.join(report_counts(reports), "campaign_id", "left")
    out = rows.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("campaigns"),
        F.count_if(F.col("report_count") > 0).cast("bigint").alias("reported_campaigns"),
        F.coalesce(F.sum("report_count"), F.lit(0)).cast("bigint").alias("reports"),
    )
    return out.withColumn("coverage_pct", percent("reported_campaigns", "campaigns"))


def report_waits(campaigns: DataFrame, reports: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whole days from each campaign's start to its first report, or to ``as_of`` while it has none.

    Columns: campaign_id, create_date, days (at least 0), reported. Campaigns
    without a date, started later, or with only undated reports are left out.
    """
    now = timestamp_literal(as_of)
    first = reports.groupBy(F.col("levy_id").alias("campaign_id")).agg(F.min("report_date").alias("first_report"), F.lit(True).alias("has_report"))
    started = campaigns.where(F.col("create_date") < now).select(F.col("id").alias("campaign_id"), "create_date")
    known = started.join(first, "campaign_id", "left").where(F.col("first_report").isNotNull() | F.col("has_report").isNull())
    reported = F.coalesce(F.col("first_report") < now, F.lit(False))
    until = F.when(reported, F.col("first_report")).otherwise(now)
    return known.select("campaign_id", "create_date", F.greatest(elapsed_days("create_date", until), F.lit(0)).alias("days"), reported.alias("reported"))


def waiting_curve(waits: DataFrame) -> DataFrame:
    """Share of campaigns still without a report after so many days, young campaigns allowed for.

    The product-limit estimate of Kaplan and Meier (1958): a campaign counts as
    at risk for as long as it has been watched. One row per number of days
    at which some campaign was reported; the windows run over one row per day.
    """
    by_days = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("reported").alias("reported"))
    at_risk = by_days.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("reported > 0")
    left = F.product(1 - F.col("reported") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "reported", (100 * left).alias("waiting_pct"))

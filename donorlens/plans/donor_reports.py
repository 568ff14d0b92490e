"""Donor-level reports over the payments and users tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import DEFAULT_AS_OF, numeric_columns
from donorlens.operators import donors, explore, kpi, segments, stats
from donorlens.sources.tables import read_table

AsOf = str | dt.datetime

ALERT_TARGETS = {
    "total_donations": 5_000_000.0,
    "avg_donation": 500.0,
    "max_donation": 50_000.0,
    "unique_donors": 1_000.0,
    "donor_share_pct": 50.0,
    "avg_tenure_days": 400.0,
    "tenure_total_corr": 0.1,
}
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _stats(spark: SparkSession, data_dir: str, as_of: AsOf) -> DataFrame:
    return donors.donor_stats(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users"), as_of)


def donor_stats(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per-donor total, count, mean gift, role and tenure."""
    return _stats(spark, data_dir, as_of)


def kpi_summary(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One row of the seven headline KPIs over per-donor totals."""
    return kpi.kpi_summary(_stats(spark, data_dir, as_of), read_table(spark, data_dir, "users"))


def kpi_scorecard(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, targets: dict[str, float] | None = None
) -> DataFrame:
    """The seven KPIs with their targets (defaults unless given) and whether each is met."""
    return kpi.kpi_scorecard(kpi_summary(spark, data_dir, as_of), targets)


def kpi_alerts(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, targets: dict[str, float] | None = None
) -> DataFrame:
    """One message per KPI that misses its target (``targets`` default to a stricter set)."""
    return kpi.kpi_alerts(kpi_summary(spark, data_dir, as_of), targets or ALERT_TARGETS)


def donor_last_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last dated payment per donor and the amount of the latest one."""
    return donors.donor_last_gift(read_table(spark, data_dir, "payments"))


def tenure_total_correlation(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """n donors with both tenure and total, and their Pearson correlation."""
    s = _stats(spark, data_dir, as_of)
    return s.agg(
        F.count(F.when(F.col("tenure_days").isNotNull() & F.col("total_donations").isNotNull(), F.lit(1)))
        .cast("bigint")
        .alias("n"),
        stats.pearson(F.col("tenure_days").cast("double"), F.col("total_donations")).alias("corr"),
    )


def donor_correlation_matrix(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Pairwise correlations of every numeric donor statistic (the key included)."""
    table = _stats(spark, data_dir, as_of)
    return stats.correlation_matrix(table, numeric_columns(table))


def explore_donors(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = DEFAULT_AS_OF,
    roles: tuple[str, ...] = ("donor", "volunteer"),
    tenure_range: tuple[int, int] = (0, 730),
) -> DataFrame:
    """Donors with one of ``roles`` (exact match) and tenure within ``tenure_range`` days."""
    return donors.explore_donors(_stats(spark, data_dir, as_of), list(roles), tenure_range)


def donor_table_page(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, page: int = 2, size: int = 15
) -> DataFrame:
    """Page ``page`` (from 0) of ``size`` donors ordered by total, with ranks."""
    return donors.donor_table_page(_stats(spark, data_dir, as_of), page, size)


def top_donors_by_total(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` donors with the largest totals, ties to the smaller user id."""
    return donors.top_donors_by_total(read_table(spark, data_dir, "payments"), k)


def column_domains(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Filter-widget domains: sorted roles, tenure bounds and last-gift date bounds."""
    return explore.column_domains(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "payments"), as_of)


def donor_segments(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Each donor's k-means segment on (tenure, total), numbered by ascending centroid."""
    return segments.donor_segments(_stats(spark, data_dir, as_of), k)


def segment_profile(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, clusters: tuple[int, ...] = (0, 1)
) -> DataFrame:
    """Members and total-donation spread of the chosen donor segments."""
    seg = segments.donor_segments(_stats(spark, data_dir, as_of))
    chosen = seg.where(F.col("cluster").isin(list(clusters)) if clusters else F.lit(False))
    box = stats.box_stats(chosen, ["cluster"], "total_donations")
    return box.select(
        "cluster", F.col("n").alias("members"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def role_tenure_pivot(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, bins: int = 10) -> DataFrame:
    """Sum of donor totals per role and right-closed tenure bin, empty cells 0."""
    return explore.role_tenure_pivot(_stats(spark, data_dir, as_of), bins)


def tenure_histogram(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, bins: int = 50) -> DataFrame:
    """Users' days on the platform in ``bins`` equal-width bins."""
    return explore.tenure_histogram(read_table(spark, data_dir, "users"), bins, as_of)


def tenure_histogram_for_range(
    spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, min_days: int = 0, max_days: int = 730, bins: int = 50
) -> DataFrame:
    """Days on the platform of the users within a tenure range; the bins span the users found."""
    return explore.tenure_histogram(read_table(spark, data_dir, "users"), bins, as_of, min_days, max_days)


def donation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, money and donors by role, registration year and month, with every subtotal."""
    return donors.donation_cube(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users"))


def donor_giving_spells(spark: SparkSession, data_dir: str, lapse_days: int = 90) -> DataFrame:
    """Each donor's spells of giving, parted by gaps of more than ``lapse_days`` days."""
    return donors.giving_spells(read_table(spark, data_dir, "payments"), lapse_days)


def donor_total_box_stats(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Box-plot statistics of donor totals per stored role."""
    return stats.box_stats(_stats(spark, data_dir, as_of), ["user_role"], "total_donations")


def approx_donor_total_quantiles(spark: SparkSession, data_dir: str, probs: list[float] | None = None) -> DataFrame:
    """Approximate quantiles of per-donor totals from a bounded-memory sketch."""
    totals = donors.donor_totals(read_table(spark, data_dir, "payments")).select(
        (F.coalesce(F.col("total_cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total")
    )
    return stats.approx_quantiles(totals, "total", probs or QUANTILES)


def drill_down(spark: SparkSession, data_dir: str, node: str = "users", as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Detail behind a node of the schema diagram (users, requests or payments)."""
    tables = {name: read_table(spark, data_dir, name) for name in ("users", "requests", "payments")}
    return explore.drill_down(tables, node, as_of)

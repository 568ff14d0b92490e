"""First-payment cohorts and monthly retention.

A donor's cohort is the month of its first dated payment. Payments are first
reduced to distinct (donor, month) pairs, combined map-side, so the heaviest
donor contributes at most one row per month before any per-donor window runs;
no task ever holds a donor's raw payment history. Where every payment needs
its cohort, heavy donors are joined by broadcast (``operators/skew.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import cents, month_of, month_offset, percent_half_even_1dp
from donorlens.operators.donors import distinct_payments
from donorlens.operators.skew import join_splitting_hot_keys


def _dated_donor_payments(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())


def donor_months(payments: DataFrame) -> DataFrame:
    """Distinct (user_id, month) pairs with each donor's cohort and the offset."""
    pairs = _dated_donor_payments(payments).select("user_id", month_of("create_date").alias("month")).distinct()
    by_donor = Window.partitionBy("user_id")
    return pairs.withColumn("cohort", F.min("month").over(by_donor)).withColumn(
        "period_offset", month_offset("cohort", "month")
    )


def payment_cohort_tags(payments: DataFrame) -> DataFrame:
    """Every distinct dated donor payment with its month, cohort and offset.

    The per-donor cohort table (which also counts each donor's payments) is
    joined back on user_id; donors holding a large share of the payments are
    joined through a broadcast, so no task receives a heavy donor's history.
    """
    paid = distinct_payments(_dated_donor_payments(payments).select("id", "user_id", "create_date")).select(
        "id", "user_id", month_of("create_date").alias("payment_month")
    )
    cohorts = paid.groupBy("user_id").agg(F.min("payment_month").alias("cohort"), F.count(F.lit(1)).alias("_n"))
    return join_splitting_hot_keys(paid, cohorts, "user_id", "_n").select(
        "id", "user_id", "payment_month", "cohort", month_offset("cohort", "payment_month").alias("period_offset")
    )


def cohort_counts(payments: DataFrame, max_periods: int = 12) -> DataFrame:
    """Distinct donors per (cohort, period_offset) for offsets 0..max_periods."""
    dm = donor_months(payments).where(F.col("period_offset").between(0, max_periods))
    return dm.groupBy("cohort", "period_offset").agg(F.count(F.lit(1)).cast("bigint").alias("donors"))


def cohort_sizes(payments: DataFrame, min_size: int = 5) -> DataFrame:
    """Donors per first-payment month, cohorts smaller than ``min_size`` removed."""
    firsts = _dated_donor_payments(payments).groupBy("user_id").agg(F.min(month_of("create_date")).alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("donors"))
    return sizes.where(F.col("donors") >= min_size)


def retention_matrix(payments: DataFrame, max_periods: int = 12, min_size: int = 5) -> DataFrame:
    """Share of each cohort paying in each later month, one row per cell.

    Offsets shown are those in 0..max_periods seen in any cohort before the
    size filter; missing cells (including months not reached yet) read 0.
    retention_pct = 100 * donors / cohort size, half-even to one decimal.
    """
    counts = cohort_counts(payments, max_periods)
    shown = counts.select("period_offset").distinct()
    sizes = counts.where(F.col("period_offset") == 0).select("cohort", F.col("donors").alias("size"))
    kept = sizes.where(F.col("size") >= min_size)
    grid = kept.select(
        "cohort", "size", F.explode(F.sequence(F.lit(0), F.lit(max_periods))).alias("period_offset")
    ).join(shown, "period_offset", "left_semi")
    cells = grid.join(counts, ["cohort", "period_offset"], "left")
    donors = F.coalesce(F.col("donors"), F.lit(0)).cast("bigint")
    return cells.select(
        "cohort",
        F.col("period_offset").cast("int").alias("period_offset"),
        donors.alias("donors"),
        percent_half_even_1dp(donors, F.col("size")).alias("retention_pct"),
    )


def new_vs_returning_donors(payments: DataFrame) -> DataFrame:
    """Per month: first-time versus returning donors and the money each gave.

    Payments are summed per (donor, month) first, so the window that finds
    each donor's first month runs over at most one row per donor and month.
    """
    monthly = (
        distinct_payments(_dated_donor_payments(payments))
        .groupBy("user_id", month_of("create_date").alias("month"))
        .agg(F.sum(cents("amount")).alias("c"))
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    flagged = monthly.withColumn("is_new", F.col("month") == first)
    new_c = F.sum(F.when(F.col("is_new"), F.col("c")))
    ret_c = F.sum(F.when(~F.col("is_new"), F.col("c")))
    return flagged.groupBy("month").agg(
        F.count_if("is_new").cast("bigint").alias("new_donors"),
        F.count_if(~F.col("is_new")).cast("bigint").alias("returning_donors"),
        (F.coalesce(new_c, F.lit(0)).cast("double") / F.lit(100.0)).alias("new_amount"),
        (F.coalesce(ret_c, F.lit(0)).cast("double") / F.lit(100.0)).alias("returning_amount"),
    )


def cohort_lifetime_value(payments: DataFrame) -> DataFrame:
    """Money given so far per donor of each first-payment cohort, for every month up to the latest one with payments.

    Columns: cohort, period_offset, cohort_size, amount (given in that month),
    cumulative_amount and value_per_donor. Donors who stopped giving stay in the
    divisor. After the sums by donor and month, all tables are as small as the calendar.
    """
    monthly = distinct_payments(_dated_donor_payments(payments)).groupBy("user_id", month_of("create_date").alias("month")).agg(F.sum(cents("amount")).alias("c"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    cells = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("donors"))
    latest = F.max("month").over(Window.partitionBy())
    # in their first month, all donors of a cohort gave
    cohorts = cells.withColumn("latest", latest).where("month = cohort").select("cohort", F.col("donors").alias("cohort_size"), "latest")
    months = cohorts.withColumn("month", F.explode(F.expr("sequence(cohort, latest, interval 1 month)")))
    filled = months.join(cells.select("cohort", "month", "c"), ["cohort", "month"], "left").withColumn("c", F.coalesce("c", F.lit(0)))
    so_far = F.sum("c").over(Window.partitionBy("cohort").orderBy("month")).cast("double") / 100.0
    return filled.select(
        "cohort",
        month_offset("cohort", "month").alias("period_offset"),
        "cohort_size",
        (F.col("c").cast("double") / 100.0).alias("amount"),
        so_far.alias("cumulative_amount"),
        (so_far / F.col("cohort_size")).alias("value_per_donor"),
    )

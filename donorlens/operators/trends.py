"""Time trends of donations: daily and monthly roll-ups and their comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import day_of, money_mean, money_sum, month_of
from donorlens.operators.donors import distinct_payments


def daily_totals(df: DataFrame, ts: str = "create_date", value: str = "amount") -> DataFrame:
    """Sum of ``value`` per calendar day of ``ts`` (days without rows are absent).

    Columns: ds DATE, y DOUBLE (0 when every value that day is null).
    """
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(day_of(ts).alias("ds"))
        .agg(money_sum(value).alias("y"))
    )


def daily_donation_totals(payments: DataFrame) -> DataFrame:
    """Sum of donations per calendar day, one row per payment id."""
    dated = payments.select("id", "create_date", "amount").where(F.col("create_date").isNotNull())
    return daily_totals(distinct_payments(dated))


def monthly_summary(payments: DataFrame) -> DataFrame:
    """Per month with dated payments: total, exact distinct donors, mean payment."""
    return (
        distinct_payments(payments.where(F.col("create_date").isNotNull()))
        .groupBy(month_of("create_date").alias("month"))
        .agg(
            money_sum("amount").alias("total_amount"),
            F.count_distinct("user_id").alias("donors"),
            money_mean("amount").alias("avg_payment"),
        )
    )


def approx_monthly_donors(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, distinct donors estimated with HyperLogLog++ (relative sd ``rsd``).

    A fixed-size sketch per month and task replaces the exact distinct set, so
    memory does not grow with the number of donors. Repeats cannot change it.
    """
    return (
        payments.where(F.col("create_date").isNotNull())
        .groupBy(month_of("create_date").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("donors_approx"))
    )


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Last two observed months compared on total, donors and mean payment.

    Three rows (metric, prev_month, curr_month, previous, current, delta,
    delta_pct). A null mean counts as 0; delta_pct is 0 on a zero base. With
    fewer than two months every value is 0 and the months are null.
    """
    last_two = monthly.orderBy(F.desc("month")).limit(2)
    m = F.struct(
        "month",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("donors").cast("double").alias("donors"),
        F.coalesce(F.col("avg_payment"), F.lit(0.0)).alias("avg_payment"),
    )
    pair = last_two.agg(
        F.count(F.lit(1)).alias("n"), F.max_by(m, F.col("month")).alias("cur"), F.min_by(m, F.col("month")).alias("prev")
    )
    cells = []
    for metric in ("total_amount", "donors", "avg_payment"):
        cells.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.col("prev").getField(metric).alias("previous"),
                F.col("cur").getField(metric).alias("current"),
            )
        )
    two = F.col("n") >= 2
    rows = pair.select(
        F.when(two, F.col("prev").getField("month")).alias("prev_month"),
        F.when(two, F.col("cur").getField("month")).alias("curr_month"),
        two.alias("two"),
        F.inline(F.array(*cells)),
    )
    prev = F.when(F.col("two"), F.col("previous")).otherwise(F.lit(0.0))
    cur = F.when(F.col("two"), F.col("current")).otherwise(F.lit(0.0))
    return rows.select(
        "metric",
        "prev_month",
        "curr_month",
        prev.alias("previous"),
        cur.alias("current"),
        (cur - prev).alias("delta"),
        F.coalesce(F.try_divide(F.lit(100.0) * (cur - prev), prev), F.lit(0.0)).alias("delta_pct"),
    )


def linear_trend(series: DataFrame, ds: str = "ds", y: str = "y") -> DataFrame:
    """Least-squares line through a daily series, x in days since its first day.

    One row: n_days, slope, intercept (both null with fewer than two days).
    """
    first = series.select(F.min(ds)).scalar()
    pts = series.select(F.datediff(F.col(ds), first).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return pts.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )

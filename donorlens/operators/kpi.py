"""Headline KPIs over per-donor statistics, scored against targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import cents, meets_target
from donorlens.operators.donors import distinct_payments
from donorlens.operators.stats import pearson
from donorlens.session import checkpoint_root

# KPI name, default target, whether higher is better (only tenure is lower-is-better).
DEFAULT_TARGETS: dict[str, float] = {
    "total_donations": 1_000_000.0,
    "avg_donation": 200.0,
    "max_donation": 100_000.0,
    "unique_donors": 5_000.0,
    "donor_share_pct": 10.0,
    "avg_tenure_days": 365.0,
    "tenure_total_corr": 0.3,
}
LOWER_IS_BETTER = frozenset({"avg_tenure_days"})
KPI_ORDER = list(DEFAULT_TARGETS)


def kpi_summary(donor_stats_df: DataFrame, users: DataFrame) -> DataFrame:
    """One row of the seven KPIs.

    Averages and maxima are over per-donor totals (not single payments); the
    donor share divides by all user rows and can exceed 100 when payments
    name unknown users. The user count enters as a scalar subquery.
    """
    n_users = users.select(F.count(F.lit(1))).scalar()
    total = F.coalesce(F.sum(cents("total_donations")), F.lit(0)).cast("double") / F.lit(100.0)
    donors = F.count(F.lit(1))
    return donor_stats_df.agg(
        total.alias("total_donations"),
        F.when(donors > 0, total / donors.cast("double")).alias("avg_donation"),
        F.max("total_donations").alias("max_donation"),
        donors.cast("bigint").alias("unique_donors"),
        F.try_divide(F.lit(100.0) * donors.cast("double"), n_users.cast("double")).alias("donor_share_pct"),
        F.avg("tenure_days").alias("avg_tenure_days"),
        pearson(F.col("tenure_days").cast("double"), F.col("total_donations")).alias("tenure_total_corr"),
    )


def kpi_scorecard(summary: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Seven rows (kpi, actual, target, achieved) from a ``kpi_summary`` row.

    Targets missing from ``targets`` keep their defaults. A null or NaN actual
    is never achieved.
    """
    merged = {**DEFAULT_TARGETS, **(targets or {})}
    cells = [
        F.struct(
            F.lit(k).alias("kpi"),
            F.col(k).cast("double").alias("actual"),
            F.lit(float(merged[k])).alias("target"),
            F.lit(k not in LOWER_IS_BETTER).alias("higher_is_better"),
        )
        for k in KPI_ORDER
    ]
    rows = summary.select(F.inline(F.array(*cells)))
    return rows.select(
        "kpi", "actual", "target", meets_target("actual", "target", F.col("higher_is_better")).alias("achieved")
    )


def kpi_alerts(summary: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One message per KPI that misses its target; none when all are met."""
    card = kpi_scorecard(summary, targets)
    lower = F.col("kpi").isin(list(LOWER_IS_BETTER))
    message = F.format_string(
        "KPI %s missed its target: actual %s, target %s (%s is better)",
        F.col("kpi"),
        F.coalesce(F.format_number(F.col("actual"), 2), F.lit("unavailable")),
        F.format_number(F.col("target"), 2),
        F.when(lower, F.lit("lower")).otherwise(F.lit("higher")),
    )
    return card.where(~F.col("achieved")).select("kpi", "actual", "target", message.alias("message"))


def _following_month(ts: str) -> Column:
    """Number of the first month that starts after ``ts``, counted from year 0."""
    return F.year(ts) * 12 + F.month(ts)


def _spread(n: str, xy: str, x: str, y: str) -> Column:
    """n * sum(xy) - sum(x) * sum(y): exact where 38 digits hold it, else in floating point."""
    exact = F.try_subtract(F.try_multiply(F.col(n).cast("decimal(38,0)"), F.col(xy)), F.try_multiply(F.col(x), F.col(y)))
    n, xy, x, y = (F.col(c).cast("double") for c in (n, xy, x, y))
    return F.coalesce(exact.cast("double"), n * xy - x * y)


def kpi_history(payments: DataFrame, users: DataFrame) -> DataFrame:
    """``kpi_summary`` as it stood at every month's start, from the one after the first payment to the one after the last.

    Only payments and users dated before a month's start count for it, and
    tenure runs up to it; undated ones never count.

    Payments are read once. A donor's running total changes only in months with
    gifts, so each total holds for a span of months. Donors with the same span
    are added up, which leaves at most one row for every pair of months. Tenure
    grows alike for all donors, so sums over registration days are enough for
    its mean and its correlation.
    """
    checkpoint_root(payments.sparkSession)
    dated = distinct_payments(payments.where(F.col("create_date").isNotNull()))
    monthly = dated.groupBy("user_id", _following_month("create_date").alias("month")).agg(F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("c"))
    monthly = monthly.checkpoint()
    bounds = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if bounds.first is None:
        bounds = {"first": 1, "last": 0}
    end = F.lit(bounds["last"] + 1)

    in_time = Window.partitionBy("user_id").orderBy("month")
    totals = monthly.where(F.col("user_id").isNotNull()).select(
        "user_id", "month", F.sum("c").over(in_time).alias("total"), F.coalesce(F.lead("month").over(in_time), end).alias("until")
    )
    since = F.date_diff(F.to_date("create_date"), F.lit("1970-01-01").cast("date")) + (F.col("create_date") > F.to_date("create_date").cast("timestamp_ntz")).cast("int")
    people = users.where(F.col("create_date").isNotNull()).select(F.col("id").alias("user_id"), _following_month("create_date").alias("joined"), since.alias("day"))

    # before its user registers, a donor has no tenure
    joined = F.least(F.greatest(F.coalesce("joined", end), "month"), "until")
    stretches = F.array(
        F.struct(F.col("month").alias("start"), joined.alias("stop"), F.lit(None).cast("int").alias("day")),
        F.struct(joined.alias("start"), F.col("until").alias("stop"), F.col("day")),
    )
    spans = totals.join(people, "user_id", "left").select("total", F.inline(stretches)).where("start < stop")
    total, day = F.col("total").cast("decimal(38,0)"), F.col("day").cast("decimal(38,0)")
    known = F.when(F.col("day").isNotNull(), total)
    sums = {"donors": F.lit(1), "money": total, "tenured": F.when(F.col("day").isNotNull(), 1), "days": day, "known": known, "days2": day * day, "known2": known * known, "both": day * known}
    cells = spans.groupBy("start", "stop").agg(F.max("total").alias("largest"), *[F.sum(v.cast("decimal(38,0)")).alias(k) for k, v in sums.items()])
    at_months = cells.withColumn("month", F.explode(F.sequence("start", F.col("stop") - 1))).groupBy("month").agg(
        F.max("largest").alias("largest"), *[F.sum(k).cast("decimal(38,0)").alias(k) for k in sums]
    )

    months = users.sparkSession.range(bounds["first"], bounds["last"] + 1).select(F.col("id").cast("int").alias("month"))
    # a row per month: the users registered by then
    new_users = people.groupBy(F.greatest("joined", F.lit(bounds["first"])).alias("month")).agg(F.count(F.lit(1)).alias("new"))
    rows = months.join(new_users, "month", "left").join(at_months, "month", "left")
    rows = rows.withColumn("users", F.coalesce(F.sum("new").over(Window.orderBy("month")), F.lit(0)))
    as_of = F.make_date(F.floor((F.col("month")) / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    donors, money = F.coalesce("donors", F.lit(0)).cast("bigint"), F.coalesce("money", F.lit(0)).cast("double") / 100.0
    today = F.date_diff(as_of, F.lit("1970-01-01").cast("date"))
    spread_days, spread_money = _spread("tenured", "days2", "days", "days"), _spread("tenured", "known2", "known", "known")
    corr = -_spread("tenured", "both", "days", "known") / (F.sqrt(spread_days) * F.sqrt(spread_money))
    return rows.select(
        as_of.alias("as_of"),
        money.alias("total_donations"),
        F.try_divide(money, donors.cast("double")).alias("avg_donation"),
        (F.col("largest").cast("double") / 100.0).alias("max_donation"),
        donors.alias("unique_donors"),
        F.try_divide(100.0 * donors.cast("double"), F.col("users").cast("double")).alias("donor_share_pct"),
        (today - F.try_divide(F.col("days").cast("double"), F.col("tenured").cast("double"))).alias("avg_tenure_days"),
        F.when((spread_days > 0) & (spread_money > 0), corr).alias("tenure_total_corr"),
    )

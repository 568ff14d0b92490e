"""Dashboard exploration results: filter domains, drill-downs, role-by-tenure cube."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import DEFAULT_AS_OF, cents, elapsed_days
from donorlens.operators.donors import donor_totals
from donorlens.operators.stats import equal_width_histogram
from donorlens.operators.trends import daily_donation_totals


def tenure_histogram(
    users: DataFrame,
    bins: int = 50,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    min_days: int | None = None,
    max_days: int | None = None,
) -> DataFrame:
    """Histogram of dated users' floored days on the platform, within the given days (both included)."""
    tenure = users.select(elapsed_days("create_date", as_of).alias("x"))
    if min_days is not None:
        tenure = tenure.where(F.col("x") >= min_days)
    if max_days is not None:
        tenure = tenure.where(F.col("x") <= max_days)
    return equal_width_histogram(tenure, "x", bins)


def column_domains(users: DataFrame, payments: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row of filter-widget domains: sorted roles, tenure bounds, last-gift bounds."""
    spark = users.sparkSession
    roles = users.where(F.col("user_role").isNotNull()).select("user_role").distinct()
    role_list = roles.select(F.sort_array(F.collect_list("user_role")).alias("r")).scalar()
    tenure = users.where(F.col("create_date").isNotNull()).select(
        F.struct(
            F.min(elapsed_days("create_date", as_of)).alias("lo"), F.max(elapsed_days("create_date", as_of)).alias("hi")
        )
    ).scalar()
    last = payments.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("create_date").alias("d"))
    last_bounds = last.select(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi"))).scalar()
    return spark.range(1).select(
        F.coalesce(role_list, F.array().cast("array<string>")).alias("roles"),
        tenure.getField("lo").cast("int").alias("min_tenure_days"),
        tenure.getField("hi").cast("int").alias("max_tenure_days"),
        last_bounds.getField("lo").alias("min_last_date"),
        last_bounds.getField("hi").alias("max_last_date"),
    )


def drill_down(
    tables: dict[str, DataFrame], node: str, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detail behind one node of the schema diagram.

    users: tenure histogram (20 bins); requests: amount histogram (30 bins);
    both as (bin, lo, hi, count). payments: the daily donation totals (ds, y).
    Any other node gives an empty histogram.
    """
    if node == "users":
        return tenure_histogram(tables["users"], 20, as_of)
    if node == "requests":
        return equal_width_histogram(tables["requests"], "amount", 30)
    if node == "payments":
        return daily_donation_totals(tables["payments"])
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")


def role_tenure_pivot(donor_stats_df: DataFrame, bins: int = 10) -> DataFrame:
    """Sum of donor totals per (role, right-closed equal-width tenure bin).

    bin = smallest b >= 1 with bins * (t - mn) <= b * (mx - mn), in exact
    integer arithmetic; when every tenure is equal all donors fall in the
    middle bin. Every role present gets all ``bins`` cells, empty ones 0.
    """
    rows = donor_stats_df.where(F.col("tenure_days").isNotNull())
    bounds = rows.select(F.struct(F.min("tenure_days").alias("mn"), F.max("tenure_days").alias("mx"))).scalar()
    mn, mx = bounds.getField("mn").cast("bigint"), bounds.getField("mx").cast("bigint")
    width = mx - mn
    scaled = F.lit(bins) * (F.col("tenure_days").cast("bigint") - mn)
    # scaled and width are integers, so the quotient's ceiling is exact
    ceil_div = F.when(width == 0, F.lit((bins + 1) // 2)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.try_divide(scaled.cast("double"), width.cast("double"))))
    )
    binned = rows.where(F.col("user_role").isNotNull()).select(
        "user_role", F.least(F.lit(bins), ceil_div.cast("int")).alias("bin"), cents("total_donations").alias("c")
    )
    sums = binned.groupBy("user_role", "bin").agg(F.sum("c").alias("c"))
    roles = binned.select("user_role").distinct()
    grid = roles.select("user_role", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = width.cast("double")
    lo = F.when(width == 0, mn.cast("double")).otherwise(mn.cast("double") + (F.col("bin") - 1).cast("double") * w / F.lit(float(bins)))
    hi = F.when(width == 0, mn.cast("double")).otherwise(mn.cast("double") + F.col("bin").cast("double") * w / F.lit(float(bins)))
    return grid.join(sums, ["user_role", "bin"], "left").select(
        "user_role",
        F.col("bin").cast("int").alias("bin"),
        lo.alias("lo"),
        hi.alias("hi"),
        (F.coalesce(F.col("c"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_donations"),
    )


RUNNING = ["users", "donors", "cents", "gifts"]


def running_tenure_sums(payments: DataFrame, users: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per role and day of tenure: users, donors, cents and gifts of all users with at most that tenure.

    Two rows of this table answer any range of days by subtraction (see
    ``tenure_range_totals``). It has a row per role and day at most, whatever the number of payments.
    """
    tenure = users.where(F.col("create_date").isNotNull()).select(F.col("id").alias("user_id"), "user_role", elapsed_days("create_date", as_of).alias("day"))
    by_day = tenure.join(donor_totals(payments), "user_id", "left").groupBy("user_role", "day").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("transaction_count").alias("donors"),
        F.coalesce(F.sum("total_cents"), F.lit(0)).alias("cents"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("gifts"),
    )
    so_far = Window.partitionBy("user_role").orderBy("day")
    return by_day.select("user_role", "day", *[F.sum(c).over(so_far).alias(c) for c in RUNNING])


def tenure_range_totals(running: DataFrame, ranges: dict[tuple, tuple[int, int]], names: list[str], roles: list[str] | None = None) -> DataFrame:
    """Figures of each role within ranges of tenure days, from ``running_tenure_sums`` alone.

    ``ranges`` maps the values of the columns ``names`` to a first and a last
    day (both included). All non-null roles are returned unless ``roles`` names some.
    """
    asked = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, key)], F.lit(lo).alias("_lo"), F.lit(hi).alias("_hi")) for key, (lo, hi) in ranges.items()])
    chosen = running.where(F.col("user_role").isNotNull() if roles is None else F.col("user_role").isin(roles))
    sums = F.struct(*RUNNING)
    ends = chosen.select("user_role", "day", sums.alias("s"), F.inline(asked)).groupBy("user_role", *names).agg(
        F.max_by("s", F.when(F.col("day") <= F.greatest("_hi", F.col("_lo") - 1), F.col("day"))).alias("upto"),
        F.max_by("s", F.when(F.col("day") < F.col("_lo"), F.col("day"))).alias("before"),
    )
    users, donors, cents_, gifts = (F.coalesce(F.col(f"upto.{c}"), F.lit(0)) - F.coalesce(F.col(f"before.{c}"), F.lit(0)) for c in RUNNING)
    total = cents_.cast("double") / 100.0
    return ends.select(
        "user_role",
        *names,
        users.alias("users"),
        donors.alias("donors"),
        total.alias("total_donations"),
        gifts.alias("transaction_count"),
        F.try_divide(total, gifts.cast("double")).alias("avg_donation"),
    )


def slider_ranges(first_day: int, last_day: int, marks: int = 10) -> dict[tuple[int, int], tuple[int, int]]:
    """First and last whole day between every two of ``marks`` marks spread evenly over the tenures."""
    width, steps = last_day - first_day, marks - 1
    return {(a, b): (first_day - (-a * width // steps), first_day + b * width // steps) for a in range(marks) for b in range(a + 1, marks)}

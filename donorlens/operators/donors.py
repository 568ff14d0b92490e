"""Per-donor roll-ups of the payments fact table.

Payments are re-delivered now and then, and a re-delivered row repeats its id
with identical values, so every sum first keeps one row per payment id. That
de-duplication shuffles on the payment id, which is evenly spread even when one
donor makes a large share of all payments; the per-donor aggregation after it
is combined map-side, so a heavy donor costs one partial row per task.
Min, max and max-by aggregates are insensitive to repeats and skip the
de-duplication shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import (
    DEFAULT_AS_OF,
    cents,
    elapsed_days,
    month_of,
    month_offset,
    ratio,
)
from donorlens.session import checkpoint_root


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id (re-delivered copies are identical).

    Copies agree in every column, so callers filter before this step: the
    optimizer cannot move a filter below the de-duplication by itself, and
    filtering first shrinks the shuffle.
    """
    return payments.dropDuplicates(["id"])


def _latest_dated(value: str) -> Column:
    """Value on the latest dated row; timestamp ties go to the highest id."""
    order = F.when(F.col("create_date").isNotNull(), F.struct("create_date", "id"))
    return F.max_by(value, order)


def donor_totals(payments: DataFrame) -> DataFrame:
    """Per non-null user_id: exact total, number of non-null amounts.

    Columns: user_id, total_cents (BIGINT, null if no amounts), transaction_count.
    """
    return (
        distinct_payments(payments.select("id", "user_id", "amount").where(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(F.sum(cents("amount")).alias("total_cents"), F.count("amount").alias("transaction_count"))
    )


def donor_stats(payments: DataFrame, users: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per donor: total, count, mean gift, role and tenure (floored whole days).

    Unknown payer ids stay, with a null role and tenure.
    """
    return stats_of_totals(donor_totals(payments), users, as_of)


def stats_of_totals(totals: DataFrame, users: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``donor_stats`` from rows like those of ``donor_totals``."""
    people = users.select(
        F.col("id").alias("user_id"),
        "user_role",
        elapsed_days("create_date", as_of).alias("tenure_days"),
    )
    total = (F.coalesce(F.col("total_cents"), F.lit(0)).cast("double") / F.lit(100.0))
    return totals.join(people, "user_id", "left").select(
        "user_id",
        total.alias("total_donations"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.when(F.col("transaction_count") > 0, total / F.col("transaction_count").cast("double"))
        .alias("avg_donation"),
        "user_role",
        F.col("tenure_days").cast("int").alias("tenure_days"),
    )


def donor_last_gift(payments: DataFrame) -> DataFrame:
    """First and last dated payment per donor and the amount of the latest one."""
    return (
        payments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("create_date").alias("first_date"),
            F.max("create_date").alias("last_date"),
            _latest_dated("amount").alias("last_amount"),
        )
    )


def donor_features(
    payments: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    churn_days: int = 90,
) -> DataFrame:
    """Model features and churn label per donor, from one aggregation.

    recency is floored days since the last dated gift, months_active counts
    calendar months from first to last gift (at least 1), frequency is gifts
    per active month and churn flags recency above ``churn_days``. Donors
    missing a feature or a last amount are dropped.
    """
    rolled = (
        distinct_payments(payments.where(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            F.sum(cents("amount")).alias("total_cents"),
            F.count("amount").alias("tx_count"),
            F.min("create_date").alias("first_date"),
            F.max("create_date").alias("last_date"),
            _latest_dated("amount").alias("last_amount"),
        )
    )
    return _with_features(rolled, as_of, churn_days)


def _with_features(rolled: DataFrame, as_of: str | dt.datetime | Column, churn_days: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Features of donors with total_cents, tx_count, first_date, last_date and last_amount; ``keep`` names further columns."""
    total = F.col("total_cents").cast("double") / F.lit(100.0)
    months = F.greatest(F.lit(1), month_offset("first_date", "last_date") + F.lit(1)).cast("int")
    out = rolled.select(
        *keep,
        "user_id",
        total.alias("total_amount"),
        F.col("tx_count").cast("bigint").alias("tx_count"),
        F.when(F.col("tx_count") > 0, total / F.col("tx_count").cast("double")).alias("avg_amount"),
        "first_date",
        "last_date",
        "last_amount",
        elapsed_days("last_date", as_of).alias("recency"),
        F.when(F.col("first_date").isNotNull(), months).alias("months_active"),
    )
    out = out.withColumn("frequency", ratio("tx_count", "months_active")).withColumn(
        "churn", (F.col("recency") > F.lit(churn_days)).cast("int")
    )
    return out.dropna(subset=["avg_amount", "recency", "frequency", "last_amount"])


def donor_features_at(payments: DataFrame, dates: list[dt.date], active_days: int = 90) -> DataFrame:
    """``donor_features`` as they stood at 00:00 on each of ``dates``, with what happened next.

    Only payments dated before a date count for it, and only donors whose last
    gift is at most ``active_days`` whole days old. Adds ``cutoff`` (the date)
    and ``churned``: 1 if the donor has no payment from then until before
    ``active_days`` days later. Columns churn and recency are as of the cutoff.

    All dates share one pass: payments are summed per donor and stretch of time
    between two dates, and running totals over these few rows give every date's state.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(dates))])
    moments = F.transform(days, lambda d: d.cast("timestamp_ntz"))
    # the number of dates up to the payment, which is the place of the first date after it
    stretch = F.size(F.filter(moments, lambda m: m <= F.col("create_date"))).alias("stretch")
    dated = payments.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
    sums = distinct_payments(dated).groupBy("user_id", stretch).agg(
        F.sum(cents("amount")).alias("c"),
        F.count("amount").alias("n"),
        F.min("create_date").alias("first"),
        F.max("create_date").alias("last_date"),
        _latest_dated("amount").alias("last_amount"),
    )
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    states = sums.select(
        "user_id",
        "stretch",
        F.sum("c").over(in_time).alias("total_cents"),
        F.sum("n").over(in_time).alias("tx_count"),
        F.min("first").over(in_time).alias("first_date"),
        "last_date",
        "last_amount",
        F.lead("stretch").over(in_time).alias("until"),
        F.lead("first").over(in_time).alias("next_gift"),
    )
    # a state holds at all dates up to the donor's next gift
    held = F.slice(days, F.col("stretch") + 1, F.coalesce("until", F.lit(len(set(dates)))) - F.col("stretch"))
    at_dates = states.withColumn("cutoff", F.explode(held))
    gone = F.col("next_gift").isNull() | (F.col("next_gift") >= F.date_add("cutoff", active_days).cast("timestamp_ntz"))
    features = _with_features(at_dates.withColumn("churned", gone.cast("int")), F.col("cutoff"), active_days, ("cutoff", "churned"))
    return features.where(F.col("recency") <= active_days)


def rank_top(df: DataFrame, order: list, k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    The sort is a distributed top-k (each task keeps its own k best), and the
    rank is assigned over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def page(df: DataFrame, order: list, size: int, number: int, rank_name: str = "row_rank") -> DataFrame:
    """Page ``number`` (from 0) of ``size`` rows of ``df`` in ``order``, with 1-based ranks.

    Only the first (number + 1) * size rows in order are kept by the
    distributed top-k, however large ``df`` is.
    """
    ranked = rank_top(df, order, (number + 1) * size, rank_name)
    return ranked.where(F.col(rank_name) > number * size)


def ranked_table(df: DataFrame, order: list[Column], size: int) -> DataFrame:
    """All rows of ``df`` with row_rank (from 1) and page (from 0, ``size`` rows each), laid out in ``order``.

    Every task holds a range of the order, and the counts of the tasks before it
    (a row per task) give its first rank. Written as Parquet, a page lies in one
    or two files, and a filter on page skips all others by their statistics.
    ``order`` must leave no ties.
    """
    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # the range limits come from a sample, so the rows are placed once for the counts and the ranks
    placed = placed.withColumn("_task", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    starts = tasks.select("_task", (before - F.col("_first")).alias("_shift"))
    rank = F.col("_place") + F.col("_shift") + 1
    ranked = placed.join(F.broadcast(starts), "_task").withColumn("row_rank", rank)
    return ranked.select("row_rank", F.floor((F.col("row_rank") - 1) / size).alias("page"), *df.columns)


def ranked_donors(donor_stats_df: DataFrame, size: int = 15) -> DataFrame:
    """The donor table by total (compared to the cent, descending) and user id, in pages of ``size`` rows."""
    return ranked_table(donor_stats_df, [F.desc(cents("total_donations")), F.asc("user_id")], size)


def top_donors_by_total(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` donors with the largest totals; ties to the smaller user_id."""
    totals = donor_totals(payments).select(
        "user_id", (F.coalesce(F.col("total_cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_donations")
    )
    ranked = rank_top(totals, [F.desc("total_donations"), F.asc("user_id")], k, "donor_rank")
    return ranked.select("donor_rank", "user_id", "total_donations")


def donor_table_page(donor_stats_df: DataFrame, page_number: int = 2, size: int = 15) -> DataFrame:
    """One page of the donor table by total (descending), counted from 0."""
    order = [F.desc("total_donations"), F.asc("user_id")]
    return page(donor_stats_df, order, size, page_number).select(
        F.col("row_rank").cast("bigint").alias("row_rank"),
        "user_id",
        "total_donations",
        "transaction_count",
        "avg_donation",
        "user_role",
        "tenure_days",
    )


def explore_donors(donor_stats_df: DataFrame, roles: list[str], tenure_range: tuple[int, int]) -> DataFrame:
    """Donors whose role is one of ``roles`` (exact match) and tenure is in range."""
    if not roles:
        return donor_stats_df.where(F.lit(False))
    lo, hi = tenure_range
    return donor_stats_df.where(F.col("user_role").isin(list(roles)) & F.col("tenure_days").between(lo, hi))


def giving_spells(payments: DataFrame, lapse_days: int = 90) -> DataFrame:
    """Donors' dated payments grouped into spells; a gap of more than ``lapse_days`` whole days starts a new one.

    Payments are first summed per donor and day-long stretch of time, so a very
    busy donor is at most one row a day in the window. Gaps are measured
    between the exact times, which lie at the ends of these stretches.
    Columns: user_id, spell (from 1), first_date, last_date, payments,
    total_amount, lapse_days (whole days since the spell before, null for the first).
    """
    dated = distinct_payments(payments.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull()))
    days = dated.groupBy("user_id", F.to_date("create_date").alias("day")).agg(
        F.min("create_date").alias("first"), F.max("create_date").alias("last"), F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("c")
    )
    in_time = Window.partitionBy("user_id").orderBy("day")
    gap = F.timestamp_diff("DAY", F.lag("last").over(in_time), F.col("first"))
    lapses = days.withColumn("gap", gap).withColumn("lapse", F.when(F.col("gap") > lapse_days, F.col("gap")))
    spells = lapses.withColumn("spell", (F.count("lapse").over(in_time) + 1).cast("int"))
    return spells.groupBy("user_id", "spell").agg(
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.sum("n").alias("payments"),
        (F.coalesce(F.sum("c"), F.lit(0)).cast("double") / 100.0).alias("total_amount"),
        F.max("lapse").cast("int").alias("lapse_days"),
    )


def donation_cube(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payments, money and distinct donors for every subset of payer role, registration year and payment month.

    ``grouped_by`` names the subset, so a subtotal differs from a missing
    value. Payments are summed per payer and month before they meet the users
    and before the cube multiplies rows.
    """
    monthly = distinct_payments(payments).groupBy("user_id", month_of("create_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("c")
    )
    payers = users.dropDuplicates(["id"]).select(
        F.col("id").alias("user_id"), "user_role", F.year("create_date").alias("registration_year")
    )
    names = ["user_role", "registration_year", "month"]
    outside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in names]
    return monthly.join(payers, "user_id", "left").cube(*names).agg(
        F.concat_ws(",", *outside).alias("grouped_by"),
        F.sum("n").alias("payments"),
        (F.coalesce(F.sum("c"), F.lit(0)).cast("double") / 100.0).alias("total_amount"),
        F.count_distinct("user_id").alias("donors"),
    ).select("grouped_by", *names, "payments", "total_amount", "donors")

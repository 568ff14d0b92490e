"""Data-quality checks on the platform exports.

Checks aggregate first and join after: payment ids are counted per payer before
the payer ids meet the users table, so a payer with a huge number of payments
is one row in that join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import timestamp_literal
from donorlens.operators.skew import join_splitting_hot_keys

SPAN_START = "2022-03-01 00:00:00"
SPAN_END = "2027-01-01 00:00:00"

PAYMENT_CHECKS = (
    "total_rows", "repeated_rows", "distinct_ids", "null_user", "unknown_user",
    "null_amount", "zero_amount", "negative_amount", "null_date", "out_of_span",
)


def _row_flags(span_start, span_end) -> dict[str, F.Column]:
    ts = F.col("create_date")
    return {
        "null_user": F.col("user_id").isNull(),
        "null_amount": F.col("amount").isNull(),
        "zero_amount": F.coalesce(F.col("amount") == 0, F.lit(False)),
        "negative_amount": F.coalesce(F.col("amount") < 0, F.lit(False)),
        "null_date": ts.isNull(),
        "out_of_span": F.coalesce((ts < timestamp_literal(span_start)) | (ts >= timestamp_literal(span_end)), F.lit(False)),
    }


def payment_quality_report(
    payments: DataFrame,
    users: DataFrame,
    span_start: str | dt.datetime = SPAN_START,
    span_end: str | dt.datetime = SPAN_END,
) -> DataFrame:
    """One row per check (check_name, rows); checks past the first three count distinct ids."""
    per_id = payments.groupBy("id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("user_id").alias("user_id"),
        F.first("amount").alias("amount"),
        F.first("create_date").alias("create_date"),
    )
    flags = _row_flags(span_start, span_end)
    # counts per payer meet the users, so the payments are read once and a heavy payer is one row in the join
    per_payer = per_id.groupBy("user_id").agg(
        F.sum("_copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        *[F.count_if(c).alias(name) for name, c in flags.items()],
    )
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    unknown = F.col("user_id").isNotNull() & F.col("_known").isNull()
    totals = per_payer.join(known, "user_id", "left").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("total_rows", "distinct_ids", *flags)],
        F.coalesce(F.sum(F.when(unknown, F.col("distinct_ids"))), F.lit(0)).alias("unknown_user"),
    )
    values = {
        "total_rows": F.col("total_rows"),
        "repeated_rows": F.col("total_rows") - F.col("distinct_ids"),
        "distinct_ids": F.col("distinct_ids"),
        "unknown_user": F.col("unknown_user"),
        **{name: F.col(name) for name in flags},
    }
    cells = [F.struct(F.lit(name).alias("check_name"), values[name].cast("bigint").alias("rows")) for name in PAYMENT_CHECKS]
    return totals.select(F.inline(F.array(*cells)))


def payment_quarantine(
    payments: DataFrame,
    users: DataFrame,
    span_start: str | dt.datetime = SPAN_START,
    span_end: str | dt.datetime = SPAN_END,
) -> DataFrame:
    """Payment rows failing any check, with the names of the failed checks.

    A re-delivered copy (every row of an id after its first) is flagged as
    ``repeated``; the first copy carries only its own failures.
    """
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    flags = _row_flags(span_start, span_end)
    # payer status is decided once per payer, then joined back without a hot task
    payers = (
        payments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(known, "user_id", "left")
    )
    named = join_splitting_hot_keys(payments.where(F.col("user_id").isNotNull()), payers, "user_id", "_n")
    anonymous = payments.where(F.col("user_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    copy_no = F.row_number().over(Window.partitionBy("id").orderBy("user_id", "create_date", "amount"))
    rows = named.unionByName(anonymous).withColumn("_copy", copy_no)
    checks = {
        "repeated": F.col("_copy") > 1,
        "unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
        **flags,
    }
    failed = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull()
    )
    return rows.select("id", "user_id", "create_date", "amount", failed.alias("failed_checks")).where(
        F.size("failed_checks") > 0
    )


# (link name, child table, child column, parent table)
LINKS = (
    ("payments.user_id", "payments", "user_id", "users"),
    ("requests.user_id", "requests", "user_id", "users"),
    ("feedback.volunteer_id", "feedback", "volunteer_id", "users"),
    ("requests.military_personnel_id", "requests", "military_personnel_id", "personnel"),
    ("personnel.brigade_id", "personnel", "brigade_id", "brigades"),
    ("requests.brigade_id", "requests", "brigade_id", "brigades"),
    ("campaigns.request_id", "campaigns", "request_id", "requests"),
    ("reports.levy_id", "reports", "levy_id", "campaigns"),
)


def link_integrity(link: str, child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """child_rows, null_refs, dangling_refs, distinct_dangling for one link.

    Child references are counted per distinct value before they meet the
    parent keys, so the join sees each referenced value once.
    """
    refs = child.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col("id").alias("_ref"), F.lit(True).alias("_hit")).dropDuplicates(["_ref"])
    joined = refs.join(parents, "_ref", "left")
    dangling = F.col("_ref").isNotNull() & F.col("_hit").isNull()
    return joined.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling_refs"),
        F.count_if(dangling).cast("bigint").alias("distinct_dangling"),
    )


def orphan_reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Referential integrity of every link between the platform tables."""
    parts = [link_integrity(name, tables[child], column, tables[parent]) for name, child, column, parent in LINKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

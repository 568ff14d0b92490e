"""Incremental maintenance of the payments table and of per-donor totals.

Batches are applied in order; each one becomes a part of the target table
(see ``sources/parts.py``) and costs no more than its own rows. A batch that is
already applied is skipped, so re-running a batch, or resuming a stopped run
from the start, leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import cents
from donorlens.sources.parts import add_part, finished_parts, newest, read_parts

PAYMENTS_DDL = "id bigint, user_id bigint, create_date timestamp_ntz, amount double"
CHANGES_DDL = "user_id bigint, cents bigint, gifts bigint, first_date timestamp_ntz, last_date timestamp_ntz"


def _is_new(spark: SparkSession, root: str, batch_no: int) -> bool:
    """Whether the batch must still be applied; batches can't be left out."""
    applied = finished_parts(spark, root)
    if batch_no > 0 and batch_no - 1 not in applied:
        raise ValueError(f"batch {batch_no - 1} must be applied before batch {batch_no}")
    return batch_no not in applied


def apply_payment_batch(spark: SparkSession, target: str, batch_no: int, batch: DataFrame) -> bool:
    """Upsert one batch (keyed by payment id) into the payments table at ``target``.

    Returns False when the batch was already applied.
    """
    if not _is_new(spark, target, batch_no):
        return False
    add_part(batch.select("id", "user_id", "create_date", "amount").dropDuplicates(["id"]), target, batch_no)
    return True


def payments_table(spark: SparkSession, target: str) -> DataFrame:
    """The payments table after all applied batches: the newest values of every payment id."""
    return newest(read_parts(spark, target, PAYMENTS_DDL), ["id"]).drop("part")


def apply_donor_batch(spark: SparkSession, target: str, batch_no: int, batch: DataFrame) -> bool:
    """Add one payment batch to the per-donor totals, counting each payment id once.

    The ids already counted are kept beside the totals, so a payment
    re-delivered in a later batch (or twice in one) adds nothing. A stop
    between the two writes leaves a batch that is simply applied again.
    """
    changes, counted = f"{target}/changes", f"{target}/counted"
    if not _is_new(spark, changes, batch_no):
        return False
    known = read_parts(spark, counted, "id bigint", before=batch_no).select("id")
    fresh = batch.select("id", "user_id", "create_date", "amount").dropDuplicates(["id"]).join(known, "id", "left_anti")
    if batch_no not in finished_parts(spark, counted):
        add_part(fresh.select("id"), counted, batch_no)
    per_donor = fresh.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(cents("amount")).alias("cents"),
        F.count("amount").alias("gifts"),
        F.min("create_date").alias("first_date"),
        F.max("create_date").alias("last_date"),
    )
    add_part(per_donor, changes, batch_no)
    return True


def donor_totals_table(spark: SparkSession, target: str) -> DataFrame:
    """Current per-donor totals: total_donations, transaction_count, first and last date."""
    return read_parts(spark, f"{target}/changes", CHANGES_DDL).groupBy("user_id").agg(
        (F.coalesce(F.sum("cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_donations"),
        F.sum("gifts").alias("transaction_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )

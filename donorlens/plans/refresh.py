"""Results that are kept up to date in a fixed folder.

Each run compares its input with what earlier runs stored and writes only what
changed, as a new part of every table (see ``sources/parts.py``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import DEFAULT_AS_OF, cents, month_of
from donorlens.operators import donors, kpi
from donorlens.session import checkpoint_root, scratch_path
from donorlens.sources.parts import add_part, newest, next_part, read_parts, store_rows
from donorlens.sources.tables import read_table

MONTHS = "month date, payments bigint, checksum decimal(38,0), cents bigint, gifts bigint, donors bigint"
DONOR_MONTHS = "month date, user_id bigint, cents bigint, gifts bigint"
DAYS = "month date, ds date, cents bigint"


def kpi_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seven KPIs at every month's start, kept in ``<out_dir>/kpi_history``; a later run adds only rows that changed."""
    out = out_dir or scratch_path(spark, "kpi-history")
    history = kpi.kpi_history(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users"))
    return store_rows(history, f"{out.rstrip('/')}/kpi_history", ["as_of"])


class MonthlyTotals:
    """Donation figures by month at ``root``, refreshed from payment exports.

    Three tables grow together: sums by donor and month, sums by day, and one
    row per month with a checksum of its payments. That row is written last and names
    the part that holds, so a run that was stopped leaves the old figures in
    place. Payments without a date form a month of their own, null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        checkpoint_root(spark)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def months(self) -> DataFrame:
        """The current row of every month that has payments; part names the run that wrote it."""
        return newest(read_parts(self.spark, self._path("months"), MONTHS), ["month"]).where("payments > 0")

    def _details(self, name: str, ddl: str) -> DataFrame:
        current = self.months().select(F.col("month").alias("_month"), F.col("part").alias("_part"))
        rows = read_parts(self.spark, self._path(name), ddl)
        return rows.join(current, rows.month.eqNullSafe(F.col("_month")) & (F.col("part") == F.col("_part")), "left_semi")

    def refresh(self, payments: DataFrame) -> list[dt.date | None]:
        """Take over a complete export; returns the months whose distinct payments differ from the last one.

        All payments are read for the checksums, but only those of changed
        months are summed and written. Re-delivered copies change nothing.
        """
        columns = ["id", "user_id", "create_date", "amount"]
        each = donors.distinct_payments(payments.select("id", month_of("create_date").alias("month"), F.xxhash64(*columns).alias("h")))
        now = each.groupBy("month").agg(F.count(F.lit(1)).alias("payments"), F.sum(F.col("h").cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum")).checkpoint()
        old = self.months().select("month", F.col("payments").alias("old_payments"), F.col("checksum").alias("old_checksum"))
        both = now.join(old.withColumnRenamed("month", "old_month"), now.month.eqNullSafe(F.col("old_month")) & F.col("old_payments").isNotNull(), "full_outer")
        differs = ~(F.col("payments").eqNullSafe(F.col("old_payments")) & F.col("checksum").eqNullSafe(F.col("old_checksum")))
        # a row per calendar month
        changed = [r.month if r.payments else r.old_month for r in both.where(differs).select("month", "old_month", "payments").collect()]
        if not changed:
            return []

        dates = [m for m in changed if m]
        month = month_of("create_date")
        wanted = month.isin(dates) & (F.col("create_date") >= F.lit(min(dates)).cast("timestamp_ntz")) if dates else F.lit(False)
        if None in changed:
            wanted = wanted | F.col("create_date").isNull()
        rows = donors.distinct_payments(payments.select(*columns).where(wanted)).withColumn("month", month)
        part = max(next_part(self.spark, self._path(name)) for name in ("donor_months", "days", "months"))
        sums = F.sum(cents("amount")).alias("cents"), F.count("amount").alias("gifts")
        add_part(rows.groupBy("month", "user_id").agg(*sums), self._path("donor_months"), part)
        add_part(rows.where(F.col("month").isNotNull()).groupBy("month", F.to_date("create_date").alias("ds")).agg(sums[0]), self._path("days"), part)

        written = read_parts(self.spark, self._path("donor_months"), DONOR_MONTHS).where(F.col("part") == part)
        totals = written.groupBy(F.col("month").alias("_month")).agg(F.sum("cents").alias("cents"), F.sum("gifts").alias("gifts"), F.count("user_id").alias("donors"))
        fresh = now.join(totals, now.month.eqNullSafe(F.col("_month"))).drop("_month")
        gone = both.where(F.col("payments").isNull()).select(F.col("old_month").alias("month"), F.lit(0).cast("bigint").alias("payments"))
        add_part(fresh.unionByName(gone, allowMissingColumns=True), self._path("months"), part)
        return changed

    def monthly_summary(self) -> DataFrame:
        """Per month with dated payments: total, distinct donors and mean payment."""
        total = F.coalesce(F.col("cents"), F.lit(0)).cast("double") / 100.0
        return self.months().where(F.col("month").isNotNull()).select(
            "month", total.alias("total_amount"), "donors", F.try_divide(total, F.col("gifts").cast("double")).alias("avg_payment")
        )

    def daily_donation_totals(self) -> DataFrame:
        """Sum of donations per calendar day with payments."""
        return self._details("days", DAYS).select("ds", (F.coalesce("cents", F.lit(0)).cast("double") / 100.0).alias("y"))

    def donor_stats(self, users: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        """Donor statistics from the sums by donor and month, without reading payments."""
        by_donor = self._details("donor_months", DONOR_MONTHS).where(F.col("user_id").isNotNull()).groupBy("user_id")
        return donors.stats_of_totals(by_donor.agg(F.sum("cents").alias("total_cents"), F.sum("gifts").alias("transaction_count")), users, as_of)


def monthly_refresh(spark: SparkSession, payments: DataFrame, users: DataFrame, out_dir: str) -> DataFrame:
    """Bring the monthly, daily and donor figures in ``out_dir`` up to date with a payment export.

    Returns the monthly summary with ``changed``: whether the month's payments
    differ from those of the export before. Donor statistics are stored in
    ``<out_dir>/donor_stats``, where only changed donors are written.
    """
    totals = MonthlyTotals(spark, out_dir)
    changed = totals.refresh(payments)
    store_rows(totals.donor_stats(users), f"{totals.root}/donor_stats", ["user_id"])
    is_changed = F.col("month").isin([m for m in changed if m]) if any(changed) else F.lit(False)
    return totals.monthly_summary().withColumn("changed", is_changed)

"""Streaming roll-ups of payments arriving in export order.

Payments arrive out of time order (up to 20 days late) and some are delivered
twice. Each job de-duplicates by payment id in the stream's state, aggregates
in update mode, and adds every micro-batch's changed rows to the result as a
part of its own (see ``sources/parts.py``). These rows are totals, not
differences. So a batch that is processed again after a restart adds the same
totals again, and readers take, for every key, the row from the newest part. A
result belongs to one checkpoint: totals of a stream that starts anew would hide
the old ones, so a stream with another checkpoint is refused.

Lateness is never used to drop a row: a payment may arrive any time after its
event time and still counts, and a re-delivered copy is recognised however
late it comes. The de-duplication state therefore holds every payment id seen,
and the aggregation state a row per day, per month and donor, or per donor.
Both grow with the payments, so they lie in RocksDB on the executors' disks and
not in their heaps.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.columns import cents, day_of, month_of
from donorlens.session import file_stamps, path_exists, read_text
from donorlens.sources.parts import add_part, newest, next_part, read_parts

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PAYMENTS_DDL = "id bigint, user_id bigint, create_date timestamp_ntz, amount double"


def payment_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Payments read as a stream of Parquet files, oldest first; by default all new files at once."""
    reader = spark.readStream.schema(PAYMENTS_DDL).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _dated_unique(stream: DataFrame) -> DataFrame:
    """Dated payments, each payment id once however late a copy arrives."""
    return stream.where(F.col("create_date").isNotNull()).dropDuplicates(["id"])


def daily_totals_updates(stream: DataFrame) -> DataFrame:
    """Per calendar day: total cents and distinct payments (update mode)."""
    return _dated_unique(stream).groupBy(day_of("create_date").alias("day")).agg(
        F.sum(cents("amount")).alias("total_cents"), F.count(F.lit(1)).alias("payment_count")
    )


def donor_totals_updates(stream: DataFrame) -> DataFrame:
    """Per donor: total cents, non-null amounts and last dated payment (update mode)."""
    unique = stream.dropDuplicates(["id"])
    return (
        unique.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum(cents("amount")).alias("total_cents"),
            F.count("amount").alias("transaction_count"),
            F.max("create_date").alias("last_date"),
        )
    )


def month_donor_updates(stream: DataFrame) -> DataFrame:
    """Per (month, donor) cell: cents and non-null amounts (update mode).

    Anonymous payments form the cell with a null donor. The monthly summary,
    including its exact distinct-donor count, is a small aggregate of these
    cells (see ``monthly_summary_from_cells``).
    """
    return _dated_unique(stream).groupBy(month_of("create_date").alias("month"), "user_id").agg(
        F.sum(cents("amount")).alias("c"), F.count("amount").alias("n")
    )


class UpdateLog:
    """Rows that an update-mode query has changed, one part for each micro-batch, keyed by ``keys``.

    The parts lie in a folder named after the stream, whose id is in its checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _streams(self) -> list[str]:
        return [name for name, _, _ in file_stamps(self.spark, self.root)] if path_exists(self.spark, self.root) else []

    def claim(self, checkpoint_dir: str) -> None:
        """Check that the log is new or was written from ``checkpoint_dir``."""
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        if self._streams() not in ([], [self._stream_id()]):
            raise ValueError(f"{self.root} belongs to another checkpoint than {checkpoint_dir}; give the stream a new log")

    def _stream_id(self) -> str | None:
        text = read_text(self.spark, f"{self.checkpoint_dir}/metadata")
        return json.loads(text)["id"] if text else None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's rows. A repeated batch comes as a newer part with the same totals."""
        folder = f"{self.root}/{self._stream_id()}"
        add_part(batch, folder, next_part(self.spark, folder))

    def current(self, ddl: str) -> DataFrame:
        """For each key, the row from the newest batch."""
        rows = [read_parts(self.spark, f"{self.root}/{s}", ddl) for s in self._streams()]
        return newest(rows[0], self.keys).drop("part") if rows else self.spark.createDataFrame([], ddl)


def run_update_stream(
    updates: DataFrame,
    log: UpdateLog,
    checkpoint_dir: str,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run an update-mode query until the source has no more data, then stop.

    Restarting with the same ``checkpoint_dir`` resumes after the last
    processed micro-batch. ``state_partitions`` sets how many partitions the
    query's state is split into when it first starts (later starts keep the
    number recorded in the checkpoint); by default the session's shuffle
    partition setting applies. The checkpoint also records the kind of state store.
    """
    spark = updates.sparkSession
    log.claim(checkpoint_dir)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(log.write_batch)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def daily_totals_result(log: UpdateLog) -> DataFrame:
    """Current daily totals from the update log: day, total_amount, payment_count."""
    t = log.current("day date, total_cents bigint, payment_count bigint")
    return t.select(
        "day",
        (F.coalesce(F.col("total_cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_amount"),
        F.col("payment_count").cast("bigint").alias("payment_count"),
    )


def donor_totals_result(log: UpdateLog) -> DataFrame:
    """Current per-donor totals from the update log."""
    t = log.current("user_id bigint, total_cents bigint, transaction_count bigint, last_date timestamp_ntz")
    return t.select(
        "user_id",
        (F.coalesce(F.col("total_cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_donations"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        "last_date",
    )


def monthly_summary_from_cells(log: UpdateLog) -> DataFrame:
    """Monthly total, exact distinct donors and mean payment from the (month, donor) cells."""
    cells = log.current("month date, user_id bigint, c bigint, n bigint")
    total = F.coalesce(F.sum("c"), F.lit(0)).cast("double") / F.lit(100.0)
    return cells.groupBy("month").agg(
        total.alias("total_amount"),
        F.count("user_id").cast("bigint").alias("donors"),
        F.try_divide(F.sum("c").cast("double") / F.lit(100.0), F.sum("n").cast("double")).alias("avg_payment"),
    )

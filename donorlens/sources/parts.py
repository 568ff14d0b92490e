"""Tables that grow by parts, so that a refresh writes only what changed.

Every run adds one folder of plain Parquet files below the table's folder and
changes no earlier one. A part counts once Spark has marked it as finished,
so what a stopped run leaves behind is never read. Of rows with the same key,
the one from the newest part holds; a Spark aggregation picks it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.session import checkpoint_root, file_stamps, path_exists


def finished_parts(spark: SparkSession, root: str) -> dict[int, str]:
    """Number and folder of every finished part of the table at ``root``."""
    if not path_exists(spark, root):
        return {}
    folders = sorted(name for name, _, _ in file_stamps(spark, root) if name.split("-")[0].isdigit())
    return {int(f.split("-")[0]): f"{root}/{f}" for f in folders if path_exists(spark, f"{root}/{f}/_SUCCESS")}


def next_part(spark: SparkSession, root: str) -> int:
    """The number after the newest finished part, from 0."""
    return max(finished_parts(spark, root), default=-1) + 1


def add_part(df: DataFrame, root: str, number: int) -> None:
    """Write ``df`` as part ``number`` of the table at ``root``; its rows get the column part."""
    df.withColumn("part", F.lit(number)).write.parquet(f"{root}/{number:09d}-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, root: str, ddl: str, before: int | None = None) -> DataFrame:
    """Rows of all finished parts (those below ``before``, if given) with the columns of ``ddl`` and part."""
    folders = [f for n, f in finished_parts(spark, root).items() if before is None or n < before]
    schema = f"{ddl}, part int"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For every key, its row from the newest part; null is a key like others."""
    values = [c for c in rows.columns if c not in [*keys, "part"]]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "part"), "part").alias("_row"))
    return picked.select(*keys, "_row.*")


def store_rows(rows: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Bring the table at ``root`` to hold just ``rows``, one for each key; returns the stored table.

    Only rows that are new, changed or gone are written, the last with a mark.
    Without a difference nothing is written.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.checkpoint()
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

    def stored() -> DataFrame:
        return newest(read_parts(spark, root, f"{ddl}, gone boolean"), keys).where("not gone").select(rows.columns)

    before = stored()
    same_key = [before[k].eqNullSafe(rows[k]) for k in keys]
    changes = rows.subtract(before).withColumn("gone", F.lit(False)).unionByName(before.join(rows, same_key, "left_anti").withColumn("gone", F.lit(True)))
    changes = changes.checkpoint()
    if not changes.isEmpty():
        add_part(changes, root, next_part(spark, root))
    return stored()

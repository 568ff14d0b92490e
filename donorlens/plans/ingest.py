"""Ingest of the platform's CSV exports into typed Parquet tables.

Each export ``<csv_dir>/<table>.csv`` (a file or a folder of part files) is
read by header name into the declared schema. Rows whose key (first declared
column) is missing or unparseable are quarantined with their raw text; the
rest are written as ``<out_dir>/<table>``. Row counts are gathered with an
observation during the write itself, so the data is not scanned again to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from donorlens.sources.csv import read_csv_raw
from donorlens.sources.tables import TABLES, typed_columns

PLATFORM_TABLES = ["users", "payments", "personnel", "brigades", "requests", "campaigns", "reports", "feedback"]


def ingest_table(spark: SparkSession, csv_path: str, table: str, out_dir: str, multi_line: bool | None = None) -> dict:
    """Ingest one export; returns its row counts (read, written, quarantined).

    Unless ``multi_line`` says otherwise, only tables with text columns may hold
    line breaks in quoted fields; the files of all others are split over tasks.
    """
    if multi_line is None:
        multi_line = any(kind == "string" for _, kind in TABLES[table])
    raw = read_csv_raw(spark, csv_path, multi_line)
    typed = raw.select(*typed_columns(table, raw.columns))
    key = TABLES[table][0][0]
    obs = Observation(f"ingest_{table}")
    observed = typed.observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col(key).isNull()).alias("rows_quarantined")
    )
    observed.where(F.col(key).isNotNull()).write.parquet(f"{out_dir}/{table}")
    counts = obs.get
    lookup = {c.lower(): c for c in raw.columns}
    key_raw = F.col(f"`{lookup[key.lower()]}`") if key.lower() in lookup else F.lit(None).cast("string")
    bad = raw.where(key_raw.try_cast(dict(TABLES[table])[key]).isNull())
    if counts["rows_quarantined"]:
        bad.write.parquet(f"{out_dir}/_quarantine/{table}")
    read, quarantined = int(counts["rows_read"]), int(counts["rows_quarantined"])
    return {"table_name": table, "rows_read": read, "rows_written": read - quarantined, "rows_quarantined": quarantined}


def ingest_exports(
    spark: SparkSession, csv_dir: str, out_dir: str, tables: list[str] | None = None, multi_line: bool | None = None
) -> DataFrame:
    """Ingest every export; one row per table with rows read, written and quarantined."""
    rows = [
        ingest_table(spark, f"{csv_dir.rstrip('/')}/{t}.csv", t, out_dir, multi_line) for t in (tables or PLATFORM_TABLES)
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"
    )

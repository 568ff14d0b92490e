"""Headered CSV exchange: typed reads by column name and lossless writes.

Quotes are doubled inside quoted fields, text may hold commas, quotes and
newlines, an empty unquoted field is null and a quoted empty field is an empty
string. Leading and trailing spaces are kept on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.sources.tables import typed_columns

# Microseconds are always written so zone-less timestamps survive the trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``df`` as a headered CSV folder with exactly ``columns`` in that order.

    The folder must not exist yet; nothing is ever overwritten.
    """
    out = df.select(*columns) if columns else df
    (
        out.write.mode("errorifexists")
        .options(**_COMMON)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every column as text, named by the header. ``multi_line`` allows newlines in
    quoted fields (a file is then read by one task, so split big exports into files)."""
    return (
        spark.read.options(**_COMMON)
        .option("emptyValue", "")
        # the parser already gives null for an unquoted empty field; a marker
        # no text contains keeps a quoted empty field as an empty string
        .option("nullValue", "\u0000")
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read a platform export by column name into the declared schema.

    Extra columns are ignored; values that do not parse as their type are null.
    """
    raw = read_csv_raw(spark, path, multi_line)
    return raw.select(*typed_columns(table, raw.columns))


def read_csv_with_schema(spark: SparkSession, path: str, ddl: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back into the given schema, by name."""
    schema = StructType.fromDDL(ddl)
    raw = read_csv_raw(spark, path, multi_line)
    lookup = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[F.col(f"`{lookup[f.name.lower()]}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )

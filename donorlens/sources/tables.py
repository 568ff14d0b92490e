"""Declared schemas of the platform tables and a typed Parquet reader.

Every table is read by column name and cast to its declared type, so a file
with extra columns, another column order or looser types yields the same
DataFrame. Column selection happens before anything else, which lets the
Parquet scan prune to the columns a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# table -> ordered (column, Spark SQL type); the first column is the key.
TABLES: dict[str, list[tuple[str, str]]] = {
    "users": [("id", "bigint"), ("create_date", "timestamp_ntz"), ("user_role", "string")],
    "payments": [
        ("id", "bigint"),
        ("user_id", "bigint"),
        ("create_date", "timestamp_ntz"),
        ("amount", "double"),
    ],
    "personnel": [("id", "bigint"), ("brigade_id", "bigint"), ("name", "string")],
    "brigades": [("id", "bigint"), ("name", "string")],
    "requests": [
        ("id", "bigint"),
        ("user_id", "bigint"),
        ("military_personnel_id", "bigint"),
        ("brigade_id", "bigint"),
        ("amount", "double"),
        ("description", "string"),
    ],
    "campaigns": [
        ("id", "bigint"),
        ("request_id", "bigint"),
        ("accumulated", "double"),
        ("create_date", "timestamp_ntz"),
    ],
    "reports": [
        ("id", "bigint"),
        ("levy_id", "bigint"),
        ("report_date", "timestamp_ntz"),
        ("details", "string"),
    ],
    "feedback": [
        ("id", "bigint"),
        ("volunteer_id", "bigint"),
        ("reputation_score", "double"),
        ("text", "string"),
    ],
    "lexicon": [("word", "string"), ("valence", "double")],
}

# Columns some exports lack; they are filled with typed nulls when absent.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "users": {"user_role"},
    "requests": {"user_id", "brigade_id", "description"},
    "personnel": {"brigade_id", "name"},
    "reports": {"report_date", "details"},
}

# Other names a column goes by in some exports.
ALIASES: dict[str, dict[str, str]] = {"campaigns": {"create_date": "create_date_levy"}}


def typed_columns(table: str, present: list[str]) -> list[Column]:
    """Select expressions that give the declared schema from the present columns."""
    lookup = {c.lower(): c for c in present}
    out = []
    for name, sql_type in TABLES[table]:
        source = lookup.get(name.lower())
        if source is None:
            alias = ALIASES.get(table, {}).get(name)
            source = lookup.get(alias.lower()) if alias else None
        if source is None:
            if name in OPTIONAL_COLUMNS.get(table, set()):
                out.append(F.lit(None).cast(sql_type).alias(name))
                continue
            raise ValueError(f"{table}: column {name!r} missing (have {present})")
        out.append(F.col(f"`{source}`").try_cast(sql_type).alias(name))
    return out


def table_path(data_dir: str, table: str) -> str:
    """Path of a table's Parquet file in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the declared schema."""
    raw = spark.read.parquet(table_path(data_dir, table))
    return raw.select(*typed_columns(table, raw.columns))


def load_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Lazily read several tables; nothing is scanned until a result is used."""
    return {name: read_table(spark, data_dir, name) for name in (names or list(TABLES))}

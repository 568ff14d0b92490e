"""Data-quality reports over the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import quality
from donorlens.sources.tables import TABLES, read_table


def payment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the payments export, one row per check."""
    return quality.payment_quality_report(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "users"))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and dangling references of every link between the tables."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES if name != "lexicon"}
    return quality.orphan_reference_report(tables)

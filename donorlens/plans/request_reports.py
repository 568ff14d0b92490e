"""Equipment-request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.operators import requests as req
from donorlens.sources.tables import read_table

DEMAND_TOPIC = "генератор|generator"
SEARCH_TOPIC = "дрон|DRONE"


def _brigade_tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, t) for t in ("requests", "personnel", "brigades"))


def request_brigade_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's brigade id and name, via the request or the requesting person."""
    return req.request_brigade_lookup(*_brigade_tables(spark, data_dir)).select(
        "request_id", "military_personnel_id", "brigade_id", "brigade_name"
    )


def requests_by_brigade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean requested amount per brigade name."""
    return req.requests_by_brigade(*_brigade_tables(spark, data_dir))


def request_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quoted item named in each request description."""
    return req.request_products(read_table(spark, data_dir, "requests"))


def requests_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean requested amount per extracted product."""
    return req.requests_by_product(read_table(spark, data_dir, "requests"))


def request_topic_filter(spark: SparkSession, data_dir: str, topic: str = SEARCH_TOPIC) -> DataFrame:
    """Requests whose description matches ``topic`` (case-insensitive regex)."""
    return req.request_topic_filter(read_table(spark, data_dir, "requests"), topic)


def product_demand_by_topic(spark: SparkSession, data_dir: str, topic: str = DEMAND_TOPIC) -> DataFrame:
    """Per-product demand among requests matching ``topic``."""
    return req.product_demand_by_topic(read_table(spark, data_dir, "requests"), topic)


def request_amount_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Requested amounts in ``bins`` equal-width bins."""
    return req.request_amount_histogram(read_table(spark, data_dir, "requests"), bins)

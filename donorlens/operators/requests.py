"""Equipment requests: brigade resolution, product extraction, demand roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import money_mean, money_sum, percent
from donorlens.functions.text import extract_product, matches_topic
from donorlens.operators.stats import equal_width_histogram


def _with_brigade(requests: DataFrame, personnel: DataFrame, brigades: DataFrame) -> DataFrame:
    """``requests`` with _brigade, the request's own brigade or else the requesting person's, and brigade_name."""
    people = personnel.select(F.col("id").alias("_pid"), F.col("brigade_id").alias("_person_brigade"))
    names = brigades.select(F.col("id").alias("_bid"), F.col("name").alias("brigade_name"))
    with_person = requests.join(people, requests["military_personnel_id"] == people["_pid"], "left")
    resolved = with_person.withColumn("_brigade", F.coalesce(F.col("brigade_id"), F.col("_person_brigade")))
    return resolved.join(names, resolved["_brigade"] == names["_bid"], "left")


def request_brigade_lookup(requests: DataFrame, personnel: DataFrame, brigades: DataFrame) -> DataFrame:
    """Each request's brigade: its own brigade_id, else the requesting person's.

    Every request is kept; brigade_name is the brigade's stored name (never
    the person's name), null when no brigade matches.
    """
    return _with_brigade(requests, personnel, brigades).select(
        F.col("id").alias("request_id"),
        "military_personnel_id",
        F.col("_brigade").alias("brigade_id"),
        "brigade_name",
        "amount",
    )


def requests_by_brigade(requests: DataFrame, personnel: DataFrame, brigades: DataFrame) -> DataFrame:
    """Count, total and mean requested amount per brigade name as stored."""
    return (
        request_brigade_lookup(requests, personnel, brigades)
        .where(F.col("brigade_name").isNotNull())
        .groupBy("brigade_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("request_count"),
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
        )
    )


def request_products(requests: DataFrame) -> DataFrame:
    """The quoted item named in each request description."""
    return requests.select(F.col("id").alias("request_id"), extract_product("description").alias("product"))


def product_rollup(requests: DataFrame) -> DataFrame:
    """Count, total and mean requested amount per extracted product."""
    return (
        requests.select(extract_product("description").alias("product"), "amount")
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("request_count"),
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
        )
    )


def requests_by_product(requests: DataFrame) -> DataFrame:
    """Count, total and mean requested amount per extracted product."""
    return product_rollup(requests)


def request_topic_filter(requests: DataFrame, topic: str) -> DataFrame:
    """Requests whose description matches ``topic`` (case-insensitive regex)."""
    return requests.where(matches_topic("description", topic)).select(
        F.col("id").alias("request_id"), "description"
    )


def product_demand_by_topic(requests: DataFrame, topic: str) -> DataFrame:
    """Per-product demand among the requests that match ``topic``."""
    return product_rollup(requests.where(matches_topic("description", topic)))


def request_amount_histogram(requests: DataFrame, bins: int = 30) -> DataFrame:
    """Requested amounts in ``bins`` equal-width bins."""
    return equal_width_histogram(requests, "amount", bins)


def request_fulfilment(requests: DataFrame, personnel: DataFrame, brigades: DataFrame, campaigns: DataFrame, reports: DataFrame) -> DataFrame:
    """Every request with its brigade, item, campaigns, money raised, shortfall and reports.

    Campaigns and reports are summed per request before they meet the
    requests, so several reports on a campaign do not multiply its money.
    funded_pct is not capped; shortfall is never negative.
    """
    funding = campaigns.where(F.col("request_id").isNotNull())
    raised = funding.groupBy("request_id").agg(F.count(F.lit(1)).alias("_campaigns"), money_sum("accumulated").alias("_raised"))
    links = funding.select(F.col("id").alias("levy_id"), "request_id")
    filed = reports.join(links, "levy_id").groupBy("request_id").agg(
        F.count_distinct(reports["id"]).alias("_reports"), F.max("report_date").alias("last_report_date")
    )
    asked = _with_brigade(requests, personnel, brigades).select(
        F.col("id").alias("request_id"), "brigade_name", extract_product("description").alias("product"), F.col("amount").alias("requested_amount")
    )
    out = asked.join(raised, "request_id", "left").join(filed, "request_id", "left").withColumn("raised_amount", F.coalesce("_raised", F.lit(0.0)))
    short = F.greatest(F.round(F.col("requested_amount") - F.col("raised_amount"), 2), F.lit(0.0))
    return out.select(
        "request_id",
        "brigade_name",
        "product",
        "requested_amount",
        F.coalesce("_campaigns", F.lit(0)).cast("bigint").alias("campaigns"),
        "raised_amount",
        percent("raised_amount", "requested_amount").alias("funded_pct"),
        F.when(F.col("requested_amount").isNotNull(), short).alias("shortfall"),
        F.coalesce("_reports", F.lit(0)).cast("bigint").alias("reports"),
        "last_report_date",
    )

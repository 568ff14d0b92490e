"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node in ``edges`` (a long, b long): columns id, component.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest neighbour, then its smaller ones are. Both keep
    the components as they are and flatten them to stars, within a number of
    steps that grows with the logarithm of the longest path. Self-loops and
    edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)

    def tie(pairs: DataFrame) -> DataFrame:
        """For pairs (node, other): tie every ``other`` to the node's smallest neighbour, itself included."""
        least = pairs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        return pairs.join(least, "node").select("node", "other", "least")

    def tidy(low: str, high: str, df: DataFrame) -> DataFrame:
        return df.select(F.col(low).alias("low"), F.col(high).alias("high")).where("low < high").distinct()

    state = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("a is not null and b is not null and low < high").distinct().checkpoint()
    seen = None
    while True:
        both = state.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(state.select(F.col("high").alias("node"), F.col("low").alias("other")))
        large = tidy("least", "other", tie(both).where("other > node"))
        small = tie(large.select(F.col("high").alias("node"), F.col("low").alias("other")))
        state = tidy("least", "other", small.unionAll(small.select("node", F.col("node").alias("other"), "least"))).checkpoint()
        now = state.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return state.select(F.col("high").alias("id"), F.col("low").alias("component")).unionAll(state.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())

"""Joins where a few keys may hold a large share of the fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than 1 / MAX_HOT_KEYS of all fact rows, so
# there are never more than MAX_HOT_KEYS hot keys.
MAX_HOT_KEYS = 1024


def join_splitting_hot_keys(
    facts: DataFrame, per_key: DataFrame, key: str, count_col: str, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner-join ``facts`` to ``per_key`` (one row per key) without a hot task.

    ``per_key`` carries ``count_col``, the number of fact rows of each key.
    Keys above total / ``max_hot_keys`` fact rows are hot; by construction
    there are at most ``max_hot_keys`` of them, so their rows of ``per_key``
    are broadcast and their facts are joined where they lie, with no
    shuffle. All other facts (hot ones removed by a broadcast anti-join) take
    an ordinary shuffle join, where every key is small.
    """
    total = per_key.select(F.coalesce(F.sum(count_col), F.lit(0))).scalar()
    is_hot = F.col(count_col) > total / F.lit(float(max_hot_keys))
    hot = per_key.where(is_hot).drop(count_col)
    cold = per_key.where(~is_hot).drop(count_col)
    hot_part = facts.join(F.broadcast(hot), key)
    cold_facts = facts.join(F.broadcast(hot.select(key)), key, "left_anti")
    return hot_part.unionByName(cold_facts.join(cold, key))


def salted_join(facts: DataFrame, few: DataFrame, keys: list[str], spread: str | Column, how: str = "inner") -> DataFrame:
    """Join ``facts`` to a table with ``few`` distinct keys without giving a key's facts to one task.

    Every row of ``few`` is copied once per shuffle partition, and each fact
    meets one of the copies, chosen by a hash of ``spread``. That must differ
    between the facts of a key and stay the same when a task runs again, as an
    id or a column of a written table does. ``how`` may be inner or left.
    """
    salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")

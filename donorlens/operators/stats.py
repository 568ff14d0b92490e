"""Statistics operators: correlation, histograms, exact and approximate quantiles.

Global bounds (min, max) enter as scalar subqueries, which Spark evaluates once
and inlines as constants, so binning needs no join. Exact quantiles rank values
with a range-partitioned sort, so even a group holding a third of all rows is
spread over many tasks instead of being collected into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.functions.columns import col
from donorlens.operators.skew import salted_join
from donorlens.session import checkpoint_root


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null (not an error) when fewer than two such rows or a side is constant.
    Built from Spark's stable co-moment aggregates.
    """
    sxy = F.regr_sxy(col(y), col(x))
    sxx = F.regr_sxx(col(y), col(x))
    syy = F.regr_syy(col(y), col(x))
    den = F.sqrt(sxx) * F.sqrt(syy)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, den))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every ordered pair of ``columns``: rows used (pairwise deletion) and Pearson r.

    All pair statistics come from one aggregation pass; the matrix is symmetric
    by construction and the diagonal is exactly 1 unless undefined.
    """
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            n = F.regr_count(y, x)
            r = F.when(F.regr_sxx(y, x) > 0, F.lit(1.0)) if a == b else pearson(x, y)
            aggs.append(F.struct(n.cast("bigint").alias("n"), r.alias("corr")).alias(f"{i}_{columns.index(b)}"))
    one = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            key = f"{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(key).getField("n").alias("n"), F.col(key).getField("corr").alias("corr")))
    return one.select(F.inline(F.array(*cells)))


def equal_width_histogram(df: DataFrame, value: str | Column, n: int) -> DataFrame:
    """``n`` equal-width bins from min to max of the non-null values.

    Bins include their lower edge and the last one also its upper edge; empty
    bins appear with count 0. All-equal values give one bin with lo = hi.
    Columns: bin INT, lo DOUBLE, hi DOUBLE, count BIGINT.
    """
    spark = df.sparkSession
    vals = df.select(col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = vals.select(F.struct(F.min("x").alias("mn"), F.max("x").alias("mx")).alias("b")).scalar()
    mn, mx = bounds.getField("mn"), bounds.getField("mx")
    width = mx - mn
    raw_bin = F.floor(F.try_divide(F.lit(float(n)) * (F.col("x") - mn), width)) + F.lit(1)
    binned = vals.select(
        F.when(width == 0, F.lit(1)).otherwise(F.least(F.lit(n), raw_bin).cast("int")).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    grid = bins.where(mn.isNotNull() & ((width > 0) | (F.col("bin") == 1)))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        F.when(width == 0, mn).otherwise(mn + (F.col("bin") - 1).cast("double") * width / F.lit(float(n))).alias("lo"),
        F.when(width == 0, mn).otherwise(mn + F.col("bin").cast("double") * width / F.lit(float(n))).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def exact_quantiles(vals: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles of column ``v`` per group, by linear interpolation.

    The p-quantile sits at 0-based position p * (n - 1) of the sorted values.
    Values are range-partitioned on (keys, v) and sorted inside each task, so
    one huge group spans many tasks. Per-task counts (at most tasks + groups
    rows) give each task's first rank; from them the task and in-task position
    of every needed rank are found, and only those few rows (two per quantile
    and group) are fetched back by task and position. Rows with a null key
    or value are ignored. Columns: keys..., n, q0, q1, ... in ``probs`` order.
    """
    spark = vals.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = vals.where(F.col("v").isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    # A per-row tiebreak lets the range partitioner split a value shared by
    # very many rows; equal values are interchangeable, so ranks are unaffected.
    # Range boundaries come from sampling, so the placed rows are written once:
    # the positions found below and the lookup must see the same layout.
    placed = (
        clean.withColumn("_tb", F.monotonically_increasing_id())
        .repartitionByRange(parts, *keys, "v", "_tb")
        .sortWithinPartitions(*keys, "v", "_tb")
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = placed.groupBy("_task", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    sizes = per_task.groupBy(*keys).agg(F.sum("_n").alias("n"))
    ranks = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        ranks += [F.floor(pos), F.least(F.floor(pos) + 1, F.col("n") - 1)]
    wanted = sizes.select(*keys, "n", F.explode(F.array_distinct(F.array(*ranks))).alias("_rank"))
    # a few rows per group, written once
    located = (
        wanted.join(offsets, keys)
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_n")))
        .select("_task", (F.col("_first") + F.col("_rank") - F.col("_before")).alias("_pos"), "_rank", "n")
        .checkpoint(eager=True)
    )
    # ``located`` holds at most 2 * len(probs) rows per group
    fetched = placed.join(located, ["_task", "_pos"]).select(
        *keys, "n", "_rank", "v"
    )
    outs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        lo_rank = F.floor(pos)
        frac = pos - lo_rank
        v_lo = F.max(F.when(F.col("_rank") == lo_rank, F.col("v")))
        v_hi = F.max(F.when(F.col("_rank") == F.least(lo_rank + 1, F.col("n") - 1), F.col("v")))
        outs.append(F.struct(v_lo.alias("lo"), v_hi.alias("hi"), F.first(frac).alias("f")).alias(f"_q{i}"))
    agg = fetched.groupBy(*keys, "n").agg(*outs)
    cols = []
    for i in range(len(probs)):
        q = F.col(f"_q{i}")
        lo, hi, f = q.getField("lo"), q.getField("hi"), q.getField("f")
        cols.append(F.when(f == 0, lo).otherwise(lo + f * (hi - lo)).alias(f"q{i}"))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"), *cols)


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group, with exact linear quantiles.

    iqr = q3 - q1; whiskers are the most extreme values within
    [q1 - 1.5 iqr, q3 + 1.5 iqr]; outliers counts the values outside.
    Columns: keys..., n, q1, median, q3, lower_whisker, upper_whisker, outliers.

    The (group, value) input is read by several passes, so it is written once
    as a checkpoint (which also cuts its lineage) and every pass reads that.
    There may be only two or three groups, so the values meet salted copies of
    their group's limits.
    """
    checkpoint_root(df.sparkSession)
    vals = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    for k in keys:
        vals = vals.where(F.col(k).isNotNull())
    vals = vals.checkpoint(eager=True)
    qs = exact_quantiles(vals, keys, [0.25, 0.5, 0.75]).select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).checkpoint(eager=True)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, (F.col("q1") - F.lit(1.5) * iqr).alias("_lo"), (F.col("q3") + F.lit(1.5) * iqr).alias("_hi"))
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    spread = (
        salted_join(vals, fences, keys, F.monotonically_increasing_id())
        .groupBy(*keys)
        .agg(
            F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
            F.count_if(~inside).cast("bigint").alias("outliers"),
        )
    )
    return qs.join(spread, keys).select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_quantiles(df: DataFrame, value: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch with bounded memory per task.

    Rank error is at most n / accuracy; each returned value is a data value.
    """
    one = df.agg(F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("qs"))
    cells = [
        F.struct(F.lit(float(p)).alias("quantile"), F.col("qs")[i].alias("value")) for i, p in enumerate(probs)
    ]
    return one.select(F.inline(F.array(*cells)))

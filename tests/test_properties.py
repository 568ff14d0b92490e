"""Properties that must hold for any input, and behaviour under skew."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from donorlens.operators import cohorts, stats

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=40)


@SETTINGS
@given(xs=values, bins=st.integers(1, 12))
def test_histogram_counts_add_up(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = stats.equal_width_histogram(df, "x", bins).collect()
    present = [x for x in xs if x is not None]
    assert sum(r["count"] for r in rows) == len(present)
    if present:
        assert len(rows) == (1 if min(present) == max(present) else bins)
        assert all(r.lo <= r.hi for r in rows)


@SETTINGS
@given(rows=st.lists(st.tuples(*[st.one_of(st.none(), st.integers(-50, 50)) for _ in range(3)]), max_size=30))
def test_correlation_matrix_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, c int")
    m = {(r.col_a, r.col_b): (r.n, r.corr) for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    for (a, b), (n, r) in m.items():
        assert (n, r) == m[(b, a)]
        if r is not None:
            assert -1 - 1e-12 <= r <= 1 + 1e-12
        if a == b:
            assert r in (None, 1.0)


@SETTINGS
@given(xs=st.lists(st.integers(0, 5), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_box_stats_match_numpy_and_ignore_partitioning(spark, xs, parts):
    df = spark.createDataFrame([("g", float(x)) for x in xs], "g string, v double").repartition(parts)
    b = stats.box_stats(df, ["g"], "v").first()
    arr = np.array(xs, dtype=float)
    q1, med, q3 = np.quantile(arr, [0.25, 0.5, 0.75])
    assert (b.n, b.q1, b.median, b.q3) == (len(xs), q1, med, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = arr[(arr >= lo) & (arr <= hi)]
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (inside.min(), inside.max(), int(len(arr) - len(inside)))


def test_retention_offset_zero_is_full_and_stable(spark):
    # made-up payments of 40 donors over one year
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(1, 40)), f"2024-{int(rng.integers(1, 13)):02d}-{int(rng.integers(1, 28)):02d} 10:00:00", 1.0)
            for i in range(400)]
    pays = spark.createDataFrame(rows, "id bigint, user_id bigint, create_date string, amount double").withColumn(
        "create_date", F.col("create_date").cast("timestamp_ntz")
    )
    a = cohorts.retention_matrix(pays, 12, 1)
    assert {r.retention_pct for r in a.where("period_offset = 0").collect()} == {100.0}
    b = cohorts.retention_matrix(pays.repartition(5, "id"), 12, 1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_quantiles_spread_a_hot_value(spark):
    n = 60_000
    df = spark.range(n).select(
        F.lit("g").alias("g"), F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(F.col("id").cast("double")).alias("v")
    )
    b = stats.box_stats(df, ["g"], "v").first()
    vals = np.where(np.arange(n) % 3 == 0, 0.0, np.arange(n, dtype=float))
    assert (b.q1, b.median, b.q3) == tuple(np.quantile(vals, [0.25, 0.5, 0.75]))
    placed = df.withColumn("_tb", F.monotonically_increasing_id()).repartitionByRange(8, "g", "v", "_tb")
    sizes = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 2 * n / 8


def test_heavy_donor_is_joined_without_a_hot_task(spark):
    """A donor with a third of all payments is joined by broadcast, and the result is exact."""
    # made-up payments: donor 1 makes every third payment
    n = 30_000
    user = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2)
    pays = spark.range(n).select(
        "id", user.cast("bigint").alias("user_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 600).cast("timestamp_ntz").alias("create_date"),
        F.lit(1.0).alias("amount"),
    )
    tags = cohorts.payment_cohort_tags(pays)
    got = {r.id: (r.user_id, r.cohort, r.period_offset) for r in tags.collect()}
    pdf = pays.toPandas()
    pdf["month"] = pdf.create_date.dt.to_period("M")
    first = pdf.groupby("user_id").month.min()
    assert len(got) == n
    for row in pdf.sample(500, random_state=1).itertuples():
        c = first[row.user_id]
        offset = (row.month.year - c.year) * 12 + row.month.month - c.month
        assert got[row.id] == (row.user_id, c.to_timestamp().date(), offset)
    nodes = tags._jdf.queryExecution().sparkPlan().toString()
    assert "LeftAnti" in nodes and "BroadcastHashJoin" in nodes

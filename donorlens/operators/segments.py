"""K-means segmentation of donors and volunteers on unscaled features.

Points are first placed in a grid whose lines follow the values' distribution,
and every cell is summed up. A step of the method then needs the points of few
cells only: a cell that lies wholly nearer to one center than to all others
joins it with its sums, and only cells that a border between clusters crosses
have their points read. The outcome is the same as with all points, but the
number of passes over them doesn't grow with the number of steps.

The first centers come from the cells' mean points alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.session import scratch_path

GRID_CELLS = 1 << 12  # at most; their sums are held by the driver
HELD_POINTS = 200_000  # of crossed cells, that the driver may keep; more of them are read again in every step


def _squared_distance(features: list[str], center: np.ndarray) -> Column:
    return sum((F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(features, center))


def _nearest(features: list[str], centers: np.ndarray) -> Column:
    """Index of the nearest center (first one on exact ties)."""
    best, best_d = F.lit(0), _squared_distance(features, centers[0])
    for idx, c in enumerate(centers[1:], 1):
        d = _squared_distance(features, c)
        closer = d < best_d
        best = F.when(closer, F.lit(idx)).otherwise(best)
        best_d = F.when(closer, d).otherwise(best_d)
    return best


def _interval(value: str, edges: list[float], first: int = 0) -> Column:
    """Which interval between the sorted ``edges`` holds the value, by halving."""
    if not edges:
        return F.lit(first)
    middle = len(edges) // 2
    return F.when(F.col(value) <= edges[middle], _interval(value, edges[:middle], first)).otherwise(
        _interval(value, edges[middle + 1 :], first + middle + 1)
    )


def _with_cell(points: DataFrame, features: list[str]) -> DataFrame:
    """``points`` with the number of their grid cell; lines lie at quantiles of each feature."""
    steps = int(GRID_CELLS ** (1 / len(features)))
    shares = [k / steps for k in range(1, steps)]
    lines = points.agg(*[F.percentile_approx(f, shares).alias(f) for f in features]).first()
    cell = F.lit(0)
    for f in features:
        cell = cell * steps + _interval(f, sorted(set(lines[f] or [])))
    return points.withColumn("_cell", cell)


def _whole_cells(low: np.ndarray, high: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For boxes from ``low`` to ``high``: their nearest center, and whether all their points share it.

    A box lies on one side of the border between two centers if its corner
    farthest towards the other center does.
    """
    middle = (low + high) / 2
    near = ((middle[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    own = centers[near][:, None]
    corner = np.where(centers > own, high[:, None], low[:, None])
    apart = ((corner - centers) ** 2).sum(axis=2) > ((corner - own) ** 2).sum(axis=2)
    apart[np.arange(len(near)), near] = True
    return near, apart.all(axis=1) | (low == high).all(axis=1)


def kmeans_segments(
    df: DataFrame, key: str, features: list[str], k: int, seed: int = 42, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Cluster rows of ``df`` on ``features`` (nulls as 0) into ``k`` segments.

    Returns ``key``, the ``keep`` columns as stored and ``cluster`` (INT),
    clusters numbered by ascending mean point compared feature by feature in
    the order given. No point is farther from its own cluster's mean than from another's.
    """
    spark = df.sparkSession
    kept = [F.col(c).alias(f"_keep_{c}") for c in keep]
    raw_path, path = scratch_path(spark, "points"), scratch_path(spark, "points-by-cell")
    df.select(key, *kept, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]).write.parquet(raw_path)
    # in order of cells, so that a filter on them skips most of the files
    _with_cell(spark.read.parquet(raw_path), features).repartitionByRange("_cell", key).sortWithinPartitions("_cell").write.parquet(path)
    points = spark.read.parquet(path)

    cells = points.groupBy("_cell").agg(
        F.count(F.lit(1)).cast("double").alias("_n"), *[g(f).alias(f"{g.__name__}_{f}") for g in (F.sum, F.min, F.max) for f in features]
    ).orderBy("_cell").toPandas()
    if cells.empty:
        return df.select(key, *keep, F.lit(0).alias("cluster"))
    count, numbers = cells["_n"].to_numpy(), cells["_cell"].to_numpy()
    sums, low, high = (cells[[f"{g}_{f}" for f in features]].to_numpy() for g in ("sum", "min", "max"))
    k = min(k, points.select(*features).distinct().limit(k).count())
    means = sums / count[:, None]
    table = spark.createDataFrame([(n, *m) for n, m in zip(count.tolist(), means.tolist())], ["_n", *features])
    centers = _first_centers(VectorAssembler(inputCols=features, outputCol="_features").transform(table), means, count, k, seed)

    fetched, held_cells, held = np.zeros(len(count), dtype=bool), np.zeros(0, np.int64), np.zeros((0, len(features)))
    while True:  # every step lowers the squared distances, so the means settle
        near, whole = _whole_cells(low, high, centers)
        total, size = np.zeros_like(centers), np.zeros(len(centers))
        np.add.at(total, near[whole], sums[whole])
        np.add.at(size, near[whole], count[whole])
        missing = ~whole & ~fetched
        if count[fetched | missing].sum() <= HELD_POINTS:
            if missing.any():
                rows = points.where(F.col("_cell").isin(numbers[missing].tolist())).select("_cell", *features).toPandas()
                held_cells, held = np.append(held_cells, rows["_cell"]), np.vstack([held, rows[features].to_numpy()])
                fetched |= missing
            border = held[np.isin(held_cells, numbers[~whole])]
            own = ((border[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            np.add.at(total, own, border)
            np.add.at(size, own, 1)
        else:
            crossed = points.where(F.col("_cell").isin(numbers[~whole].tolist()))
            for r in crossed.groupBy(_nearest(features, centers).alias("c")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in features]).collect():
                total[r.c] += [r[f] for f in features]
                size[r.c] += r.n
        if not size.all():  # an empty cluster starts again at the point farthest from all centers
            centers[size.argmin()] = _farthest_point(points, features, centers)
            continue
        moved = total / size[:, None]
        settled = np.allclose(moved, centers, rtol=1e-12, atol=1e-12)
        centers = moved
        if settled:
            break
    centers = centers[np.lexsort(centers.T[::-1])]
    return points.select(key, *[F.col(f"_keep_{c}").alias(c) for c in keep], _nearest(features, centers).alias("cluster"))


def _first_centers(cells: DataFrame, means: np.ndarray, count: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centers for cells taken as single points: MLlib's seeding, then steps until they settle."""
    model = KMeans(k=k, seed=seed, featuresCol="_features", weightCol="_n", maxIter=1).fit(cells)
    centers = np.array(model.clusterCenters())
    while True:
        near = ((means[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        size = np.bincount(near, count, len(centers))
        moved = np.column_stack([np.bincount(near, count * m, len(centers)) for m in means.T]) / np.maximum(size, 1)[:, None]
        moved[size == 0] = centers[size == 0]
        if np.allclose(moved, centers, rtol=1e-9, atol=1e-9):
            # with fewer cells than clusters, the rest start at one place and are moved as empty ones
            return np.vstack([centers, np.repeat(centers[:1], k - len(centers), axis=0)])
        centers = moved


def _farthest_point(points: DataFrame, features: list[str], centers: np.ndarray) -> list[float]:
    nearest = F.least(*[_squared_distance(features, c) for c in centers]) if len(centers) > 1 else _squared_distance(features, centers[0])
    row = points.select(F.max_by(F.struct(*features), nearest).alias("p")).first()
    return [float(row.p[f]) for f in features]


def donor_segments(donor_stats_df: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Donor clusters on (tenure_days, total_donations); output keeps nulls as stored."""
    return kmeans_segments(
        donor_stats_df, "user_id", ["tenure_days", "total_donations"], k, seed, keep=("tenure_days", "total_donations")
    )


def volunteer_segments(profile: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Volunteer clusters on (avg_reputation, avg_sentiment, feedback_count)."""
    return kmeans_segments(profile, "volunteer_id", ["avg_reputation", "avg_sentiment", "feedback_count"], k, seed)

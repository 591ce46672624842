"""Market segmentation: k-means clustering on household spending shares.

Multiple restarts make k-means reliable but expensive. To reduce the cost, households are first
aggregated into a coarse grid and the restarts run on its cells. The best result is then iterated
to convergence on the full data, with one aggregation per iteration.
Results do not depend on the partitioning, so a rerun gives the same segments.
"""

import logging
import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns, stable_sum
from hearthledger.functions.sql_text import literal
from hearthledger.method import CATEGORIES
from hearthledger.schema import KEY
from hearthledger.sources.scratch import collect_small, prepare_lookup

log = logging.getLogger(__name__)

Centroid = Sequence[float]

# Feature columns of a spending profile, one per category.
SHARE_COLUMNS = tuple(category.share_column for category in CATEGORIES)

GRID_CELLS = 50_000
MAX_ITERATIONS = 100
# Stop when a centroid update reduces the sum of squared distances by less than this fraction.
TOLERANCE = 5e-4
# Squared distances below this are floating-point error between identical profiles.
EPSILON = 1e-18


def build_spending_profiles(
    lines: DataFrame, share_cols: Sequence[str] = SHARE_COLUMNS
) -> DataFrame:
    """Compute each household's spending share per category, clipping negative totals to zero."""
    category_totals = {
        name: F.greatest(
            stable_sum(f"IF(category_no = {i}, monthly_value, 0)"), F.lit(0)
        )
        for i, name in enumerate(share_cols)
    }
    return (
        lines.groupBy(*KEY)
        .agg(*alias_columns(category_totals))
        .withColumn("budget", F.expr(" + ".join(share_cols)))
        .filter("budget > 0")
        .selectExpr(
            *KEY, *(f"try_divide({name}, budget) AS {name}" for name in share_cols)
        )
    )


def fit_centroids(
    profiles: DataFrame,
    share_cols: Sequence[str] = SHARE_COLUMNS,
    segments: int = 6,
    num_starts: int = 10,
) -> list[Centroid]:
    """Fit k-means centroids to materialized profiles.

    Returns fewer than `segments` centroids only if there are fewer distinct profiles. Logs a
    warning if the centroids have not converged after `MAX_ITERATIONS`.
    """
    centroids = _initialize_centroids(profiles, share_cols, segments, num_starts)
    for _ in range(MAX_ITERATIONS if centroids else 0):
        stats = collect_small(
            compute_segment_means(
                assign_segments(profiles, centroids, share_cols), share_cols
            )
        )
        used_centroids = [centroids[row.segment - 1] for row in stats]
        means = [_row_to_point(row, share_cols) for row in stats]
        cost = sum(row.squared_distances for row in stats)
        gain = sum(
            row.households * math.dist(a, b) ** 2
            for row, a, b in zip(stats, used_centroids, means)
        )
        has_missing_segments = len(stats) < segments
        if cost <= EPSILON or (gain <= TOLERANCE * cost and not has_missing_segments):
            return sorted(used_centroids)
        centroids = sorted(means)
        if has_missing_segments:
            # Seed a missing segment with the profile farthest from its centroid.
            assigned = assign_segments(profiles, centroids, share_cols)
            centroids.append(
                _row_to_point(
                    assigned.orderBy(F.desc("distance"), *share_cols).first(),
                    share_cols,
                )
            )
    if centroids:
        log.warning(
            "The segments have not converged after %d iterations", MAX_ITERATIONS
        )
    return centroids


def assign_segments(
    profiles: DataFrame,
    centroids: Sequence[Centroid],
    share_cols: Sequence[str] = SHARE_COLUMNS,
) -> DataFrame:
    """Add the nearest centroid's 1-based index as `segment`, and the `distance` to it."""
    distances = F.array(
        *(
            _euclidean_distance(share_cols, map(literal, centroid))
            for centroid in centroids
        )
    )
    return (
        profiles.withColumn("distances", distances.cast("array<double>"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("segment", F.expr("INT(array_position(distances, distance))"))
        .drop("distances")
    )


def compute_segment_means(
    assigned: DataFrame, share_cols: Sequence[str] = SHARE_COLUMNS
) -> DataFrame:
    """Compute each segment's household count, sum of squared distances and mean profile."""
    return assigned.groupBy("segment").agg(
        F.count("*").alias("households"),
        F.expr("sum(distance * distance) AS squared_distances"),
        *_mean_share_columns(share_cols),
    )


def compute_distances_to_means(
    assigned: DataFrame, means: DataFrame, share_cols: Sequence[str] = SHARE_COLUMNS
) -> DataFrame:
    """Return each household's segment and its distance from that segment's mean profile."""
    mean_cols = {name: f"mean_{name}" for name in share_cols}
    with_means = assigned.join(
        prepare_lookup(means.withColumnsRenamed(mean_cols)), "segment", "left"
    )
    return with_means.select(
        *KEY,
        "segment",
        _euclidean_distance(share_cols, mean_cols.values()).alias("distance"),
    )


def collect_centroids(
    means: DataFrame, share_cols: Sequence[str] = SHARE_COLUMNS
) -> list[Centroid]:
    """Collect the output of `compute_segment_means` as centroids for `assign_segments`."""
    return [_row_to_point(row, share_cols) for row in sorted(collect_small(means))]


def _row_to_point(row: Row, share_cols: Sequence[str]) -> Centroid:
    return [row[name] for name in share_cols]


def _mean_share_columns(share_cols: Sequence[str]) -> list[Column]:
    return alias_columns({name: F.avg(name) for name in share_cols})


def _euclidean_distance(share_cols: Sequence[str], centroid: Iterable[str]) -> Column:
    squared_diffs = (
        f"pow({name} - {value}, 2)" for name, value in zip(share_cols, centroid)
    )
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def _initialize_centroids(
    profiles: DataFrame, share_cols: Sequence[str], segments: int, num_starts: int
) -> list[Centroid]:
    """Bin the profiles into a grid and return the centroids of the best k-means run on its cells.

    A profile's d shares sum to 1, so a grid with n bins per axis uses at most C(n + d, n) cells.
    """
    num_bins = max(
        n for n in range(1, 1000) if math.comb(n + len(share_cols), n) <= GRID_CELLS
    )
    cell_key = [
        F.expr(f"INT({name} * {num_bins}) AS {name}_step") for name in share_cols
    ]
    summary = profiles.groupBy(*cell_key).agg(
        F.count("*").alias("households"), *_mean_share_columns(share_cols)
    )
    cells = sorted(collect_small(summary))
    if not cells:
        return []
    points = np.array([_row_to_point(row, share_cols) for row in cells]).round(12)
    weights = np.array([row.households for row in cells], dtype=float)
    _, centroids = min(
        _cluster_cells(points, weights, segments, seed) for seed in range(num_starts)
    )
    return centroids


def _cluster_cells(
    points: np.ndarray, weights: np.ndarray, segments: int, seed: int
) -> tuple[float, list[Centroid]]:
    """Run weighted k-means once with k-means++ seeding and return the cost and centroids."""
    rng, sampling_weights, centroids = np.random.default_rng(seed), weights, []
    while len(centroids) < segments and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sq_distances = [
            ((points - centroid) ** 2).sum(axis=1) for centroid in centroids
        ]
        sampling_weights = weights * np.min(sq_distances, axis=0)
    centroids, cost, norms = np.array(centroids), math.inf, (points**2).sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        sq_distances = (
            (centroids**2).sum(axis=1, keepdims=True) - 2 * centroids @ points.T + norms
        )
        membership = weights * (
            sq_distances.argmin(axis=0) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        previous_cost = cost
        cost = sq_distances.min(axis=0) @ weights
        if previous_cost - cost <= TOLERANCE * abs(cost) / 10:
            break
    return cost, sorted(centroids.tolist())

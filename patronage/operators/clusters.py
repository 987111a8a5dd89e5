"""K-means clustering of customers by purchase behavior.

Centroids are initialized from the rule-based segments instead of random points. This makes the
result deterministic, and since k-means never increases within-cluster variance, the clusters end
up at least as compact as the segments. Spark's KMeans estimator does not accept initial centroids,
so each iteration is implemented here as one aggregation.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.sql_text import literal
from patronage.operators.rfm import METRIC_COLUMNS
from patronage.operators.shaping import filter_without_pushdown
from patronage.sources.scratch import materialize

Centroids = Sequence[Sequence[float]]

_FEATURE_COLUMNS = tuple(f"_{metric}" for metric in METRIC_COLUMNS)
_MAX_STEPS = 200
_DISTANCE_EPSILON = 1e-20

# Initialization grid: steps of 0.25 standard deviations, up to four on either side of the mean.
_GRID_STEP = 0.25
_GRID_EXTENT = 16


def with_clusters(
    segmented_df: DataFrame, clusters: int = 10, tolerance: float = 0.01
) -> DataFrame:
    """Return the customers whose three RFM metrics are all non-negative, with a ``cluster_id``.

    Features are the standardized ``ln(1 + metric)`` values. The fit converges when the fraction of
    customers closer to another cluster's mean than to their own is at most ``tolerance``. Raises
    ``RuntimeError`` rather than returning unconverged clusters.
    """
    eligible_df = filter_without_pushdown(
        segmented_df, " AND ".join(f"{metric} >= 0" for metric in METRIC_COLUMNS)
    )
    scaled_df = _standardise_metrics(eligible_df)
    points = materialize(scaled_df.select("segment", *_FEATURE_COLUMNS))
    centroids = _init_centroids(points, clusters)
    if not centroids:
        return eligible_df.selectExpr("*", "0 AS cluster_id")
    centroids = _fit_centroids(points, centroids, clusters, tolerance)
    return _assign_nearest_centroid(scaled_df, centroids, "cluster_id").drop(
        *_FEATURE_COLUMNS, "_distance"
    )


def _standardise_metrics(customers: DataFrame) -> DataFrame:
    log_metrics = [f"log1p({metric})" for metric in METRIC_COLUMNS]
    moments = customers.selectExpr(
        *(
            f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), NULL))"
            for x in log_metrics
        )
    ).first()
    return customers.selectExpr(
        "*",
        *(
            f"coalesce(({x} - {literal(mean)}) / {literal(stddev)}, 0) AS {feature}"
            for x, (mean, stddev), feature in zip(
                log_metrics, moments, _FEATURE_COLUMNS
            )
        ),
    )


def _init_centroids(points: DataFrame, clusters: int) -> Centroids:
    """Compute initial centroids by running weighted k-means on the driver from the segment means.

    Points are pre-aggregated to a fixed-size grid. The warm start avoids most full scans.
    """
    grid = [
        F.expr(
            f"greatest(-{_GRID_EXTENT}, least({_GRID_EXTENT}, floor({feature} / {_GRID_STEP}D)))"
        )
        for feature in _FEATURE_COLUMNS
    ]
    cells = points.groupBy("segment", *grid).agg(*_centroid_aggregates()).collect()
    if not cells:
        return []
    cell_means = np.array([cell.centre for cell in cells])
    weights = np.array([cell.size for cell in cells])
    labels = (
        np.unique([str(cell.segment) for cell in cells], return_inverse=True)[1]
        % clusters
    )
    for _ in range(_MAX_STEPS):
        centroids = np.array(
            [
                np.average(cell_means, 0, weights * (labels == i))
                for i in np.unique(labels)
            ]
        )
        prev_labels, labels = labels, ((cell_means[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (labels == prev_labels).all():
            break
    return centroids.tolist()


def _fit_centroids(
    points: DataFrame, centroids: Centroids, clusters: int, tolerance: float
) -> Centroids:
    """Run k-means until the fraction of reassigned points is at most ``tolerance``.

    Empty clusters are reseeded with the farthest point where possible.
    """
    candidate_centroids = None
    for _ in range(_MAX_STEPS):
        means, reassigned_fraction = _run_kmeans_step(
            points, candidate_centroids or centroids, centroids
        )
        if candidate_centroids and reassigned_fraction <= tolerance:
            return candidate_centroids
        if len(means) < clusters and (
            farthest_point := _find_farthest_point(points, means)
        ):
            candidate_centroids = None
            centroids = [*means, farthest_point]
        else:
            candidate_centroids = centroids if len(means) == len(centroids) else None
            centroids = means
    raise RuntimeError(f"The clusters had not settled after {_MAX_STEPS} steps")


def _run_kmeans_step(
    points: DataFrame, prev_centroids: Centroids, centroids: Centroids
) -> tuple[list[list[float]], float]:
    """Return the cluster means under ``centroids`` and the fraction of points reassigned.

    Reassignments are counted relative to ``prev_centroids``.
    """
    cluster_stats = (
        _assign_nearest_centroid(
            _assign_nearest_centroid(points, prev_centroids, "earlier"),
            centroids,
            "later",
        )
        .groupBy("later")
        .agg(*_centroid_aggregates(), F.expr("count_if(earlier != later) AS arrivals"))
        .collect()
    )
    reassigned_fraction = sum(cluster.arrivals for cluster in cluster_stats) / sum(
        cluster.size for cluster in cluster_stats
    )
    return [cluster.centre for cluster in sorted(cluster_stats)], reassigned_fraction


def _find_farthest_point(points: DataFrame, centroids: Centroids) -> list[float] | None:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster.

    Returns None if every point coincides with a centroid.
    """
    point = f"array({', '.join(_FEATURE_COLUMNS)})"
    candidates = _assign_nearest_centroid(points, centroids, "cluster_id").filter(
        f"_distance > {literal(_DISTANCE_EPSILON)}"
    )
    return candidates.selectExpr(
        f"max_by({point}, struct(_distance, {point}))"
    ).first()[0]


def _assign_nearest_centroid(
    points: DataFrame, centroids: Centroids, name: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``name``, and the squared ``_distance`` to it."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        diffs = [
            f"({feature} - {literal(x)})"
            for feature, x in zip(_FEATURE_COLUMNS, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances_df = points.selectExpr(
        "*", f"array({', '.join(map(squared_distance_sql, centroids))}) AS _distances"
    )
    assignment_columns = {
        "_distance": F.expr("array_min(_distances)"),
        name: F.expr("int(array_position(_distances, array_min(_distances))) - 1"),
    }
    return distances_df.withColumns(assignment_columns).drop("_distances")


def _centroid_aggregates() -> list[Column]:
    means = ", ".join(f"avg({feature})" for feature in _FEATURE_COLUMNS)
    return [F.expr(f"array({means}) AS centre"), F.expr("count(*) AS size")]

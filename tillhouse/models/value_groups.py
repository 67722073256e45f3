"""Customer clustering by recency, frequency and monetary value (RFM).

Uses k-means with well-chosen initial centroids to reduce the number of passes over the data. They
come from the best of several runs on a customer histogram whose size does not grow with the data.
Results are independent of row order and partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import totals

FEATURES = ("recency_days", "facts", "net_revenue")

# Columns holding the log-transformed features, scaled to unit standard deviation.
_SCALED_FEATURES = tuple(f"_{name}" for name in FEATURES)

_BINS_PER_FEATURE = 12
_MAX_REFINEMENTS = 12
_NUM_INITIALIZATIONS = 20

# Stop iterating over the full data once no centroid moves by this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def build_rfm_profiles(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute the RFM features of each known customer across all their dimension versions.

    Recency is measured from the latest transaction date in ``facts``.
    """
    last_day = facts.agg(F.max(truncate_to_day("transaction_date"))).scalar()
    version_totals = facts.groupBy("customer_key").agg(
        F.max("transaction_date").alias("last_sale"),
        F.count("*").alias("facts"),
        *totals("net_revenue"),
    )
    return (
        version_totals.join(
            dim_customer.select("customer_key", "customer_id"), "customer_key"
        )
        .groupBy("customer_id")
        .agg(
            F.max("last_sale").alias("last_sale"),
            F.sum("facts").alias("facts"),
            *totals("net_revenue"),
        )
        .withColumn("recency_days", F.datediff(last_day, truncate_to_day("last_sale")))
        .select("customer_id", *FEATURES)
    )


def assign_value_groups(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``group_id``, numbered from 1 by ascending mean spend. Scans ``profiles`` repeatedly."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in FEATURES
    ]
    feature_stats = profiles.agg(
        *[F.array(F.min(x), F.max(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    if feature_stats[0][0] is None:
        return profiles.withColumn("group_id", F.lit(1))
    scaled_features, feature_ranges = {}, []
    for feature, log_value, (low, high, stddev) in zip(
        _SCALED_FEATURES, log_features, feature_stats
    ):
        scaled_features[feature] = (
            (log_value - low) / stddev if high > low else F.lit(0.0)
        )
        feature_ranges.append((high - low) / stddev if high > low else 1.0)
    points = profiles.withColumns(scaled_features)

    centroids = _initialize_centroids(points, feature_ranges, num_clusters)
    while True:
        cluster_label = _nearest_centroid(centroids)
        clusters = _summarize_clusters(points, cluster_label)
        new_centroids = centroids.copy()
        new_centroids[[row.label - 1 for row in clusters]] = [
            row.centre for row in clusters
        ]
        if np.abs(new_centroids - centroids).max() < _CONVERGENCE_TOLERANCE:
            break
        centroids = new_centroids

    labels_by_spend = [row.label for row in sorted(clusters, key=lambda row: row.spend)]
    group_id = F.array_position(F.lit(labels_by_spend), cluster_label).cast("int")
    return points.select(*profiles.columns, group_id.alias("group_id"))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to each customer."""
    distances = ", ".join(
        " + ".join(
            f"power({feature} - {value!r}D, 2)"
            for feature, value in zip(_SCALED_FEATURES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(f"array_position(array({distances}), array_min(array({distances})))")


def _summarize_clusters(points: DataFrame, label: Column) -> list[Row]:
    """Collect each cluster's size, centroid, mean spend and whether its points differ.

    Rows are sorted by label.
    """
    summary = points.groupBy(label.alias("label")).agg(
        F.count("*").alias("customers"),
        F.array(*map(F.avg, _SCALED_FEATURES)).alias("centre"),
        F.avg("net_revenue").alias("spend"),
        F.greatest(
            *[F.max(feature) > F.min(feature) for feature in _SCALED_FEATURES]
        ).alias("mixed"),
    )
    return sorted(summary.collect())


def _initialize_centroids(
    points: DataFrame, feature_ranges: list[float], num_clusters: int
) -> np.ndarray:
    """Choose initial centroids from a histogram of at most 13^3 bins.

    The histogram is refined only while too few bins are populated.
    """
    for refinement in range(1, _MAX_REFINEMENTS + 1):
        num_bins = _BINS_PER_FEATURE**refinement
        bin_indices = [
            F.floor(F.col(feature) * (num_bins / span))
            for feature, span in zip(_SCALED_FEATURES, feature_ranges)
        ]
        bins = _summarize_clusters(points, F.array(*bin_indices))
        if len(bins) >= num_clusters or not any(row.mixed for row in bins):
            break
    bin_means = np.array([row.centre for row in bins])
    weights = np.array([row.customers for row in bins], dtype=float)
    rng = np.random.default_rng(0)
    candidates = [
        _kmeans(bin_means, weights, min(num_clusters, len(bins)), rng)
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(bin_means, centroids).min(axis=1),
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ once on distinct, weighted points until the centroids converge."""
    seed_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[seed_indices]
        ).min(axis=1)
    centroids = points[seed_indices]
    while True:
        member_weights = (
            np.eye(num_clusters)[_squared_distances(points, centroids).argmin(axis=1)]
            * weights[:, None]
        )
        if not member_weights.any(axis=0).all():
            return centroids
        previous_centroids = centroids
        centroids = member_weights.T @ points / member_weights.sum(axis=0)[:, None]
        if np.allclose(previous_centroids, centroids):
            return centroids

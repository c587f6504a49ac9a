"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillstream.functions.casts import is_finite
from tillstream.functions.times import DAY, seconds_between
from tillstream.models.points import quantize, weighted_points
from tillstream.operators.spans import time_span
from tillstream.session import materialize

SEGMENTS = 5

_FEATURE_COLUMNS = ("spend_axis", "frequency_axis", "recency_axis")
_MAX_ITERATIONS = 100
# K-means has converged once no centroid moves more than this many standard deviations.
_TOLERANCE = 5e-3
_GRID_STEP = 0.05

Point = tuple[float, ...]


def segment_customers(
    orders: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each customer's order count, spend, recency and segment (0 is the lowest spend)."""
    customers = materialize(
        orders.groupBy("customer_name").agg(
            count("*").alias("order_count"),
            coalesce(F.sum("total_amount"), lit(0.0)).alias("spend"),
            F.max("order_timestamp").alias("last_order"),
        )
    )
    _, latest = time_span(customers, "last_order")
    rfm_df = customers.withColumn(
        "recency_days", seconds_between("last_order", latest) / DAY
    )
    features_df = _standardise_features(rfm_df)
    segment = _nearest_centroid(_fit_centroids(features_df, num_segments, seed))[
        "segment"
    ]
    return features_df.select(
        "customer_name",
        "order_count",
        "spend",
        "recency_days",
        segment.alias("segment"),
    )


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add the three features, scaled to zero mean and unit variance. Constant features become 0."""
    spend = col("spend")
    features = (
        log1p(when(is_finite(spend) & (spend > 0), spend).otherwise(0)),
        log1p("order_count"),
        col("recency_days"),
    )
    stats = customers.agg(
        *(struct(avg(c), when(F.min(c) < F.max(c), stddev_pop(c))) for c in features)
    ).first()
    return customers.withColumns(
        {
            name: (feature - mean) / stddev if stddev else lit(0.0)
            for name, feature, (mean, stddev) in zip(_FEATURE_COLUMNS, features, stats)
        }
    )


def _fit_centroids(df: DataFrame, num_segments: int, seed: int) -> list[Point]:
    if df.isEmpty():
        return [(0.0,) * len(_FEATURE_COLUMNS)]
    # Run most iterations on weighted grid cells, and only the final refinement on the full data.
    grid_df = weighted_points(
        df, [quantize(col(name), _GRID_STEP) for name in _FEATURE_COLUMNS]
    )
    model = KMeans(
        weightCol="count",
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE / 2,
    ).fit(grid_df)
    centroids = _refine_centroids(
        df, [tuple(c.tolist()) for c in model.clusterCenters()]
    )
    # With few distinct points, k-means can return fewer than k centroids. Seed each missing one
    # from the point farthest from its nearest centroid.
    while len(centroids) < num_segments:
        farthest_point = F.max(
            struct(_nearest_centroid(centroids)["distance"], *_FEATURE_COLUMNS)
        )
        distance, *point = df.agg(farthest_point).first()[0]
        if distance < 1e-20:
            break
        centroids = _refine_centroids(df, [*centroids, tuple(point)])
    return centroids


def _refine_centroids(df: DataFrame, centroids: list[Point]) -> list[Point]:
    """Run Lloyd's algorithm until the centroids converge, dropping empty clusters."""
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            df.groupBy(_nearest_centroid(centroids)["segment"])
            .avg(*_FEATURE_COLUMNS)
            .collect()
        )
        max_shift = max(
            math.dist(centroids[segment], mean) for segment, *mean in clusters
        )
        centroids = sorted(tuple(mean) for _, *mean in clusters)
        if max_shift <= _TOLERANCE:
            break
    return centroids


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""

    def squared_dist(centroid: Point) -> Column:
        diffs = [col(name) - value for name, value in zip(_FEATURE_COLUMNS, centroid)]
        return sum(diff * diff for diff in diffs).alias("distance")

    candidates = (
        struct(squared_dist(c), lit(i).alias("segment"))
        for i, c in enumerate(centroids)
    )
    return array_min(array(*candidates))

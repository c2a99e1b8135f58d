"""Repeatable k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_min, lit, struct, transform, zip_with

Centre = list[float]

_ROWS_PER_TASK = 500_000
_MIN_PARTITIONS = 4


def fit_centres(points: DataFrame, key: str, features: Column, k: int) -> list[Centre]:
    """Up to ``k`` centres of the array column ``features``, in sorted order; none without points.

    MLlib seeds its centres by sampling each partition in order. Laying the points out by ``key`` first
    makes the result independent of how the input was split and of the size of the cluster.
    """
    n_points = points.count()
    if n_points == 0:
        return []
    laid_out = points.repartition(
        _MIN_PARTITIONS + n_points // _ROWS_PER_TASK, key
    ).sortWithinPartitions(key)
    model = KMeans(k=k, seed=7, maxIter=40, tol=0.005).fit(
        laid_out.select(array_to_vector(features).alias("features"))
    )
    return sorted(centre.tolist() for centre in model.clusterCenters())


def nearest_centre(features: Column, centres: Sequence[Centre]) -> Column:
    """A struct of the squared ``distance`` to the closest of ``centres`` and its ``number`` among them."""
    table = lit(list(centres)).cast("array<array<double>>")

    def candidate(centre: Column, number: Column) -> Column:
        squares = zip_with(
            features, centre, lambda value, mean: (value - mean) * (value - mean)
        )
        distance = aggregate(squares, lit(0.0), lambda total, square: total + square)
        return struct(distance.alias("distance"), number.alias("number"))

    return array_min(transform(table, candidate))

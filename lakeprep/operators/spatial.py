"""Radius search and clustering for points with ``latitude`` and ``longitude`` columns."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    cos,
    count,
    desc,
    explode,
    floor,
    lit,
    radians,
    sin,
    struct,
    zip_with,
)

from lakeprep.functions.names import column
from lakeprep.sources.rows import from_rows
from lakeprep.storage import checkpoint

EARTH_RADIUS_KM = 6371.0

Position = tuple[float, float]


def neighbours_within(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Return (``key``, ``neighbour``) pairs within a great-circle distance of ``radius_km``.

    Self-pairs are included. Points are bucketed into a 3D Cartesian grid, which avoids special
    cases at the poles and the antimeridian. Only points in the same or adjacent cells are compared.
    """
    max_chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    latitude = radians("latitude")
    longitude = radians("longitude")
    axes = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    points_xyz = points.select(
        column(key), *(coord.alias(axis) for axis, coord in axes.items())
    )
    # Cells are twice as wide as the search radius, so each search spans two cells per axis.
    cell_size = 2.001 * max(max_chord, 1e-9)
    cell_offsets = lit([list(offset) for offset in itertools.product((0, 1), repeat=3)])
    search_cell = [
        floor(col(axis) / cell_size - 0.5) + col("corner")[i]
        for i, axis in enumerate(axes)
    ]
    queries = points_xyz.withColumn("corner", explode(cell_offsets)).withColumn(
        "cell", array(*search_cell)
    )
    candidates = points_xyz.select(
        column(key).alias("neighbour"),
        struct(*axes).alias("other"),
        array(*(floor(col(axis) / cell_size) for axis in axes)).alias("cell"),
    )
    chord_squared = sum((col(axis) - col("other")[axis]) ** 2 for axis in axes)
    neighbours = queries.join(candidates, "cell").filter(chord_squared <= max_chord**2)
    return neighbours.select(column(key), "neighbour")


def weighted_kmeans(
    points: DataFrame, key: str, k: int, max_iterations: int
) -> DataFrame:
    """Run k-means (Lloyd's algorithm) weighted by ``weight``, using Euclidean distance in degrees.

    Centroids are initialized to the ``k`` highest-weight points, with ties broken by ``key``, and
    are numbered from 1 in that order. Empty clusters keep their previous centroid. Returns each
    ``cluster`` with its centroid and the ``n_points`` and ``total_weight`` of the last assignment.
    Only the centroids and their totals are collected to the driver.
    """
    points = checkpoint(points.select(column(key), "latitude", "longitude", "weight"))
    # An explicit coalesce lets Spark skip each iteration's shuffle if there is only one partition.
    points = points.coalesce(max(1, points.rdd.getNumPartitions()))
    initial_points = points.orderBy(desc("weight"), column(key)).take(k)
    centroids = [(point.latitude, point.longitude) for point in initial_points]
    sizes = {}
    agg_exprs = [
        *(
            (F.sum(col(axis) * col("weight")) / F.sum("weight")).alias(axis)
            for axis in ("latitude", "longitude")
        ),
        array(count("*"), F.sum("weight")).alias("size"),
    ]
    for _ in range(max_iterations if centroids else 0):
        clusters = (
            points.groupBy(_nearest_centroid(centroids).alias("centre"))
            .agg(*agg_exprs)
            .collect()
        )
        means = {
            cluster.centre: (cluster.latitude, cluster.longitude)
            for cluster in clusters
        }
        sizes = {cluster.centre: cluster.size for cluster in clusters}
        prev_centroids, centroids = centroids, [
            means.get(i, centroid) for i, centroid in enumerate(centroids)
        ]
        if centroids == prev_centroids:
            break
    return from_rows(
        points.sparkSession,
        "cluster int, latitude double, longitude double, n_points bigint, total_weight bigint",
        [
            (i + 1, *centroid, *sizes.get(i, (0, 0)))
            for i, centroid in enumerate(centroids)
        ],
    )


def _nearest_centroid(centroids: Sequence[Position]) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(latitude: Column, longitude: Column) -> Column:
        delta_lat = col("latitude") - latitude
        delta_lon = col("longitude") - longitude
        return delta_lat * delta_lat + delta_lon * delta_lon

    latitudes, longitudes = (
        lit(list(coords)) for coords in zip(*centroids, strict=True)
    )
    distances = zip_with(latitudes, longitudes, squared_distance)
    return array_position(distances, array_min(distances)) - 1

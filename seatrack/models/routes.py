"""Clustering voyages into typical routes by their start and end positions."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast

from seatrack.functions.sql import all_of, exprs, literal
from seatrack.models.training import SEED, repartition_deterministically
from seatrack.operators.filters import in_study_area
from seatrack.settings import DEFAULT_SETTINGS, SearchSettings
from seatrack.sources.scratch import materialize

_VOYAGE_KEY = ("mmsi", "voyage_no")
_AXES = ("start_y", "start_x", "end_y", "end_x")


def cluster_routes(
    voyages: DataFrame,
    settings: SearchSettings = DEFAULT_SETTINGS,
    n_clusters: int = 12,
) -> DataFrame:
    """Cluster the voyages in the study area with k-means, returning their ``cluster_id`` and ``centre_distance``.

    Distances are in degrees of latitude; longitudes are scaled to match at the centre of the study area.
    """
    scale = literal(math.cos(math.radians(settings.center_lat)))
    endpoints_in_area = (
        in_study_area(settings, f"{end}_lat", f"{end}_lon") for end in ("start", "end")
    )
    points = materialize(
        voyages.filter(all_of("n_fixes >= 2", *endpoints_in_area))
        .selectExpr(
            *_VOYAGE_KEY,
            "start_lat",
            f"start_lon * {scale}",
            "end_lat",
            f"end_lon * {scale}",
        )
        .toDF(*_VOYAGE_KEY, *_AXES)
    )
    n_points = points.count()
    points = points.withColumn("features", array_to_vector(array(*_AXES)))
    if n_points == 0:
        clustered = points.selectExpr("*", "0 AS cluster_id")
    else:
        # The block solver fails if fewer than k initial centroids are found.
        k_means = KMeans(
            k=n_clusters,
            predictionCol="cluster_id",
            solver="row",
            maxIter=100,
            tol=1e-3,
            seed=SEED,
        )
        # The default two initialisation steps can find too few centroids on small or heavily skewed data.
        k_means.setInitSteps(n_clusters)
        clustered = k_means.fit(
            repartition_deterministically(points, _VOYAGE_KEY, n_points)
        ).transform(points)

    centroids = clustered.groupBy("cluster_id").agg(
        *exprs(*(f"avg({axis}) AS centre_{axis}" for axis in _AXES))
    )
    squared_distance = " + ".join(f"pow({axis} - centre_{axis}, 2)" for axis in _AXES)
    # Safe to broadcast: there are at most n_clusters centroids.
    return clustered.join(broadcast(centroids), "cluster_id").selectExpr(
        *_VOYAGE_KEY, "cluster_id", f"sqrt({squared_distance}) AS centre_distance"
    )

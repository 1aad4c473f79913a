"""Nearest neighbours and peer groups of hospitals, based on the four category indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from wardlight.analytics.index import INDEXES, direction_adjusted_index
from wardlight.model.warehouse import Warehouse
from wardlight.operators.clustering import assign_clusters, fit_centroids
from wardlight.operators.neighbours import find_nearest_neighbours
from wardlight.sources.scratch import checkpoint


def _profiles(warehouse: Warehouse) -> DataFrame:
    """Checkpoint hospitals with all four category indexes and add a `point` feature vector."""
    complete = direction_adjusted_index(warehouse).dropna(subset=list(INDEXES))
    return checkpoint(complete.drop("quality_index")).withColumn(
        "point", array(*INDEXES)
    )


def similar_hospitals(warehouse: Warehouse, count: int = 5) -> DataFrame:
    """Find each hospital's `count` exact nearest neighbours by Euclidean profile distance."""
    points = _profiles(warehouse).selectExpr("facility_id AS id", "point")
    neighbours = find_nearest_neighbours(points, count)
    return neighbours.toDF("facility_id", "neighbour_rank", "neighbour_id", "distance")


def hospital_peer_groups(
    warehouse: Warehouse, groups: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster hospital profiles with k-means, adding `peer_group`, `centre` and `distance`."""
    profiles = _profiles(warehouse)
    clustered = assign_clusters(profiles, fit_centroids(profiles, groups, seed))
    return clustered.withColumnRenamed("cluster", "peer_group").drop("point")

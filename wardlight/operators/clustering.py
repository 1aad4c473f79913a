"""K-means clustering that reinitialises empty clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

Centroid = list[float]


def fit_centroids(
    points: DataFrame, k: int, seed: int, max_iter: int = 10
) -> list[Centroid]:
    """Fit `k` centroids to the `point` column, or one per distinct point if there are fewer.

    Every cluster is non-empty: the centroid of an empty cluster is moved to the point farthest from
    its assigned centroid. `points` is scanned repeatedly, so pass a checkpointed DataFrame.
    """
    if points.isEmpty():
        return []
    features = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        farthest_expr = F.max(struct("distance", "point"))
        farthest_by_cluster = dict(
            assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(farthest_expr)
            .collect()
        )
        centroids = sorted(centroids[cluster] for cluster in farthest_by_cluster)
        farthest = max(farthest_by_cluster.values())
        if len(centroids) == k or farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)


def assign_clusters(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add each point's nearest `cluster` (zero-based), its `centre` and the `distance` to it."""
    candidates = [
        "CAST(NULL AS struct<distance: double, cluster: int, centre: array<double>>)"
    ]
    for cluster, centroid in enumerate(centroids):
        squared_diffs = [
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        ]
        candidates.append(
            f"struct(sqrt({' + '.join(squared_diffs)}) AS distance, {cluster} AS cluster, "
            f"array({', '.join(f'{value!r}D' for value in centroid)}) AS centre)"
        )
    assignments = points.withColumn(
        "_best", expr(f"array_min(array({', '.join(candidates)}))")
    )
    return assignments.select(
        *points.columns, "_best.cluster", "_best.centre", "_best.distance"
    )

"""K-means on the dense `vector` column: fit centroids and assign each row to the nearest one."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.vectors import to_matrix
from quirelake.operators.neighbours import find_nearest_neighbours, negative_distance
from quirelake.operators.ranking import SCORE_DECIMALS
from quirelake.sources.scratch import materialize_with_count

N_CLUSTERS = 20
MAX_BROADCAST_CENTROIDS = 10_000

_DISTANCES_PER_STEP = 2_000_000


def fit_centroids(
    points: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = 42,
    max_iterations: int = 20,
    init_mode: str = "k-means||",
) -> np.ndarray:
    """Fit k-means and return k centroids, one per row, or fewer if there are fewer distinct points."""
    if points.isEmpty():
        return np.zeros((0, 0))
    # The block solver, MLlib's default for dense data, fails if initialization finds fewer than k
    # points.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=max_iterations, initMode=init_mode, solver="row"
    )
    model = kmeans.fit(
        points.select(array_to_vector(F.col("vector")).alias("features"))
    )
    return np.array(model.clusterCenters())


def with_nearest_centroid(
    points: DataFrame, centroids: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    """Set `cluster` to the nearest centroid's label, by default its index, and add `distance`.

    Ties are broken by the lowest centroid index.
    """
    labels = np.arange(len(centroids)) if labels is None else labels
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        (centroids, labels.astype(np.int32))
    )

    @F.arrow_udf("cluster int, distance double")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        (centres, cluster_labels), matrix = broadcast_centroids.value, to_matrix(
            vectors
        )
        batches = np.array_split(
            matrix, 1 + len(matrix) * len(centres) // _DISTANCES_PER_STEP
        )
        batch_scores = (
            negative_distance(batch, centres).round(SCORE_DECIMALS) for batch in batches
        )
        nearest_idx = np.concatenate([scores.argmax(axis=1) for scores in batch_scores])
        distance = np.linalg.norm(matrix - centres[nearest_idx], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_labels[nearest_idx], distance], ["cluster", "distance"]
        )

    other_columns = [name for name in points.columns if name != "cluster"]
    return points.withColumn("_nearest", assign_clusters("vector")).select(
        *other_columns, "_nearest.*"
    )


def cluster_means(points: DataFrame) -> DataFrame:
    """Return (cluster, vector) with the component-wise mean of each existing cluster."""
    components = (
        points.filter(F.col("cluster").isNotNull())
        .select("cluster", F.posexplode("vector").alias("position", "value"))
        .groupBy("cluster", "position")
        .agg(F.avg("value").alias("value"))
    )
    sorted_components = F.sort_array(F.collect_list(F.struct("position", "value")))
    return components.groupBy("cluster").agg(sorted_components["value"].alias("vector"))


def reassign_clusters(
    points: DataFrame, id_column: str, max_broadcast: int = MAX_BROADCAST_CENTROIDS
) -> DataFrame:
    """Reassign each point to the existing cluster with the nearest mean.

    Returns (id, new_cluster, distance, moved). The number of clusters is unbounded, so it is
    checked against `max_broadcast` before the means are broadcast.
    """
    means, n_means = materialize_with_count(cluster_means(points))
    current = points.select(id_column, "vector", F.col("cluster").alias("old_cluster"))
    if 0 < n_means <= max_broadcast:
        means_table = means.toArrow().sort_by("cluster")
        labels = means_table["cluster"].to_numpy()
        assigned = with_nearest_centroid(
            current, to_matrix(means_table["vector"]), labels
        )
    else:
        queries = current.withColumnRenamed(id_column, "query_id")
        items = means.withColumnRenamed("cluster", "item_id")
        nearest = find_nearest_neighbours(queries, items, 1, negative_distance)
        assignments = nearest.select("query_id", "item_id", F.abs("score"))
        assigned = current.join(
            assignments.toDF(id_column, "cluster", "distance"), id_column
        )
    return assigned.select(
        id_column,
        F.col("cluster").alias("new_cluster"),
        "distance",
        (~F.col("cluster").eqNullSafe(F.col("old_cluster"))).alias("moved"),
    )

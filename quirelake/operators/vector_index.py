"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). Similarities
are exact, but are only computed for items in the k-means cells whose centroids are most similar to
the query. The number of cells to probe depends on the data; `calibrated` tunes it on sample queries.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.vectors import from_matrix, to_matrix, normalize_rows
from quirelake.operators.clustering import fit_centroids, with_nearest_centroid
from quirelake.operators.neighbours import find_nearest_neighbours
from quirelake.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index of materialized (item_id, vector, cell) rows, with each cell's centroid and size.

    A query probes cells in descending order of similarity until they cover `n_candidates` items.
    """

    items: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    n_candidates: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        probe_depth: float = 1.5,
        iterations: int = 10,
        seed: int = 42,
    ) -> "VectorIndex":
        """Index n valid (item_id, vector) rows into about sqrt(n) cells.

        Centroids are fitted on all items, in up to `iterations` k-means iterations. With c cells, a
        query probes the equivalent of `probe_depth * sqrt(c)` average-sized cells. Files are sorted
        by cell, so that a search can skip the cells it does not probe.
        """
        unit_vector = F.arrow_udf(_normalize_vectors, "array<double>")("vector").alias(
            "vector"
        )
        normalized_items, n_items = materialize_with_count(
            items.select("item_id", unit_vector)
        )
        n_cells = max(math.isqrt(n_items), 2)
        # Random initialization follows the data's density, which produces cells of similar size.
        centroids = fit_centroids(normalized_items, n_cells, seed, iterations, "random")

        assignments = with_nearest_centroid(
            normalized_items, centroids
        ).withColumnRenamed("cluster", "cell")
        assignments = materialize(
            assignments.drop("distance").sortWithinPartitions("cell")
        )
        cell_counts = assignments.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(centroids), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(
            assignments,
            centroids,
            sizes,
            math.ceil(probe_depth * n_items / math.sqrt(n_cells)),
        )

    def calibrated(
        self, sample_queries: DataFrame, k: int, recall: float = 0.95
    ) -> "VectorIndex":
        """Return a copy with the smallest probe depth that reaches `recall` at k on sample queries.

        This runs an exact search for `sample_queries`, which should be a few hundred rows of
        query_id and vector. Run it once and save the result.
        """
        query_table = sample_queries.toArrow()
        neighbours = find_nearest_neighbours(
            sample_queries, self.items.drop("cell"), k
        ).join(self.items, "item_id")
        query_ids, cell_ids = neighbours.select("query_id", "cell").toArrow().columns
        items_before = _count_items_probed_before(
            to_matrix(query_table["vector"]), self.centroids, self.sizes
        )
        depths = items_before[
            pc.index_in(query_ids, query_table["query_id"]).to_numpy(),
            cell_ids.to_numpy(),
        ]
        return replace(self, n_candidates=int(np.quantile(depths, recall)) + 1)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run `find_nearest_neighbours` within the probed cells.

        Each query gets k items unless the index contains fewer.
        """
        min_candidates = max(k, self.n_candidates)
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(
            (self.centroids, self.sizes)
        )

        @F.arrow_udf("array<int>")
        def select_cells(vectors: pa.Array) -> pa.Array:
            probe_mask = (
                _count_items_probed_before(to_matrix(vectors), *broadcast_cells.value)
                < min_candidates
            )
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, probe_mask.nonzero()[1].astype(np.int32)
            )

        return find_nearest_neighbours(
            queries.withColumn("cell", F.explode(select_cells("vector"))), self.items, k
        )


def _count_items_probed_before(
    queries: np.ndarray, centroids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each query and cell, count the items in all cells earlier in the probe order."""
    similarities = normalize_rows(queries) @ centroids.reshape(-1, queries.shape[1]).T
    probe_order = np.argsort(-similarities, axis=1)
    items_before = np.empty_like(probe_order)
    np.put_along_axis(
        items_before,
        probe_order,
        sizes[probe_order].cumsum(axis=1) - sizes[probe_order],
        axis=1,
    )
    return items_before


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    return from_matrix(normalize_rows(to_matrix(vectors)))

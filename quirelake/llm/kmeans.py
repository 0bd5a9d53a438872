"""Spherical k-means: clusters vectors by direction, iterating over a materialized sample."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quirelake.llm import arrays

MAX_PRODUCT_ELEMENTS = 2**22


def to_normalized_matrix(vectors: arrays.Values) -> np.ndarray:
    """Stack non-zero vectors of equal dimension into a matrix with L2-normalized rows."""
    values = arrays.combine_chunks(vectors).flatten().to_numpy().astype(np.float64)
    matrix = values.reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_batches(
    batches: Iterator[pa.RecordBatch], n_centroids: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of their matrix product with the centroids."""
    max_rows = max(MAX_PRODUCT_ELEMENTS // n_centroids, 1)
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def spherical_kmeans(
    sample: DataFrame, k: int, iterations: int, max_cosine: float
) -> np.ndarray:
    """Fit up to k unit centroids on a materialized, non-empty sample of `embedding` and random `draw`.

    Centroids with cosine similarity of at least `max_cosine` are deduplicated, so a group of near
    duplicates maps to a single cell.
    """
    seeds = sample.orderBy("draw").limit(k).toArrow()["embedding"]
    centroids = _deduplicate_centroids(to_normalized_matrix(seeds), max_cosine)
    for _ in range(iterations):
        sums = _sum_by_cell(sample, centroids)
        totals = (
            arrays.combine_chunks(sums["total"])
            .flatten()
            .to_numpy()
            .reshape(len(sums), -1)
        )
        norms = np.linalg.norm(totals, axis=1)
        is_nonzero = norms > 0
        centroids[sums["cell"].to_numpy()[is_nonzero]] = (
            totals[is_nonzero] / norms[is_nonzero, None]
        )
    return _deduplicate_centroids(centroids, max_cosine)


def _sum_by_cell(sample: DataFrame, centroids: np.ndarray) -> pa.Table:
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)
    n_centroids = len(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centroids_bc.value)
        for batch in split_batches(batches, n_centroids):
            embeddings = to_normalized_matrix(batch["embedding"])
            np.add.at(
                totals, (embeddings @ centroids_bc.value.T).argmax(axis=1), embeddings
            )
        cells = np.flatnonzero(totals.any(axis=1))
        offsets = np.arange(len(cells) + 1) * totals.shape[1]
        sums = arrays.to_list_array(totals[cells].ravel(), offsets)
        yield pa.record_batch({"cell": cells, "total": sums})

    def merge_sums(sums: pa.Table) -> pa.Table:
        total = (
            arrays.combine_chunks(sums["total"])
            .flatten()
            .to_numpy()
            .reshape(len(sums), -1)
            .sum(axis=0)
        )
        return pa.table({"cell": sums["cell"][:1], "total": [total]})

    schema = "cell bigint, total array<double>"
    try:
        partial_sums = sample.select("embedding").mapInArrow(sum_partition, schema)
        return partial_sums.groupBy("cell").applyInArrow(merge_sums, schema).toArrow()
    finally:
        centroids_bc.destroy()


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    max_rows = max(MAX_PRODUCT_ELEMENTS // len(centroids), 1)
    duplicate_masks = [
        np.tril(
            centroids[start : start + max_rows] @ centroids.T >= max_cosine, start - 1
        ).any(axis=1)
        for start in range(0, len(centroids), max_rows)
    ]
    return centroids[~np.concatenate(duplicate_masks)]

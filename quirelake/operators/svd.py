"""Truncated singular value decomposition of a tall, sparse feature matrix A, without centring.

This is the randomized subspace iteration of Halko, Martinsson and Tropp, "Finding structure with
randomness" (2011). Each pass scans the rows once to multiply a thin basis by the Gram matrix A'A,
which is never materialized. Only features-by-components matrices are broadcast or collected:
16 MB for 32,768 features, regardless of the row count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.vectors import from_matrix

N_COMPONENTS = 100

_N_OVERSAMPLES = 28
# The relative error of the matrix products, which tasks compute in single precision.
_NOISE_THRESHOLD = 1e-7
_FEATURES_PER_BLOCK = 256
_ENTRIES_PER_BATCH = 8192


def fit_components(
    features_df: DataFrame,
    num_features: int,
    n_components: int = N_COMPONENTS,
    seed: int = 42,
    tolerance: float = 0.025,
    max_passes: int = 100,
) -> np.ndarray:
    """Return the top right singular vectors of `features` as rows, by descending singular value.

    Rows beyond the rank of the data are zero. Iteration stops once the next pass's relative gain
    in energy (the sum of squared singular values) is below `tolerance` and decreasing; a rising
    gain means that dominant components are still separating from the noise. Raises LinAlgError
    if it does not converge within `max_passes`. `features_df` should be materialized.
    """
    # Each task emits a full partial product, so use one task per core regardless of data size.
    n_cores = features_df.sparkSession.sparkContext.defaultParallelism
    sparse_df = features_df.select(*_sparse_columns()).coalesce(n_cores)
    shape = (num_features, n_components + _N_OVERSAMPLES)
    basis, _ = _orthonormalize(
        np.random.default_rng(seed).standard_normal(shape, np.float32)
    )
    top_vectors, previous_gain = basis[:, :0], 0.0
    for _ in range(max_passes):
        product = _gram_product(sparse_df, basis)
        energy, rotation = _eigendecompose(
            basis.T @ product, precision=_NOISE_THRESHOLD
        )
        top_vectors = basis @ rotation[:, :n_components]
        basis, next_energy = _orthonormalize(product @ (rotation / np.sqrt(energy)))
        captured_energy = energy[:n_components].sum()
        gain = (
            next_energy[:n_components].sum() / captured_energy - 1
            if captured_energy
            else 0.0
        )
        if gain <= min(tolerance, previous_gain + _NOISE_THRESHOLD):
            break
        previous_gain = gain
    else:
        raise np.linalg.LinAlgError(
            f"the directions did not converge in {max_passes} passes"
        )
    components = np.zeros((n_components, num_features))
    components[: top_vectors.shape[1]] = top_vectors.T
    max_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return components * np.where(max_loadings < 0, -1.0, 1.0)


def project(features_df: DataFrame, components: np.ndarray) -> DataFrame:
    """Replace `features` with `vector`, its projection onto the components."""
    basis_bc = features_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(components.T)
    )

    @F.arrow_udf("array<double>")
    def project_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        return from_matrix(
            _sparse_dense_matmul(*_flatten_sparse_rows(indices, values), basis_bc.value)
        )

    return features_df.withColumn("vector", project_batch(*_sparse_columns())).drop(
        "features"
    )


def _sparse_columns() -> list[Column]:
    vector = F.unwrap_udt(F.col("features"))
    dense_indices = F.transform(vector["values"], lambda _, index: index)
    indices = F.coalesce(vector["indices"], dense_indices)
    return [indices.alias("indices"), vector["values"].alias("values")]


def _gram_product(sparse_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute A'A @ basis, summing the per-task partial products by block after a shuffle."""
    basis_bc = sparse_df.sparkSession.sparkContext.broadcast(basis.astype(np.float32))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis_bc.value)
        for batch in batches:
            lengths, columns, values = _flatten_sparse_rows(
                batch["indices"], batch["values"]
            )
            projected = _sparse_dense_matmul(lengths, columns, values, basis_bc.value)
            column_order = np.argsort(columns, kind="stable")
            row_idx = np.repeat(np.arange(len(lengths)), lengths)
            column_lengths = np.bincount(columns, minlength=len(total))
            total += _sparse_dense_matmul(
                column_lengths, row_idx[column_order], values[column_order], projected
            )
        starts = range(0, len(total), _FEATURES_PER_BLOCK)
        partials = {
            start: total[start : start + _FEATURES_PER_BLOCK] for start in starts
        }
        yield _serialize_blocks(
            {start: block for start, block in partials.items() if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in _deserialize_blocks(batch):
                sums[start] = sums.get(start, 0.0) + block.astype(np.float64)
        yield _serialize_blocks(sums)

    schema = "start int, block binary"
    partial_products = sparse_df.mapInArrow(
        compute_partial_product, schema
    ).repartition("start")
    blocks = partial_products.mapInArrow(sum_blocks, schema).toArrow()
    basis_bc.destroy()
    product = np.zeros(basis.shape, np.float32)
    for start, block in _deserialize_blocks(blocks):
        product[start : start + _FEATURES_PER_BLOCK] = block.reshape(-1, basis.shape[1])
    return product


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = [
        block.astype(np.float32, copy=False).tobytes() for block in blocks.values()
    ]
    return pa.record_batch(
        {
            "start": pa.array(list(blocks), pa.int32()),
            "block": pa.array(serialized, pa.binary()),
        }
    )


def _deserialize_blocks(
    table: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for start, block in zip(table["start"].to_pylist(), table["block"]):
        yield start, np.frombuffer(block.as_buffer(), np.float32)


def _flatten_sparse_rows(indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row lengths, flattened indices and flattened values as NumPy arrays."""
    arrays = (indices.value_lengths().fill_null(0), indices.flatten(), values.flatten())
    return tuple(array.to_numpy() for array in arrays)


def _sparse_dense_matmul(
    lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, batching rows of equal length together."""
    product = np.zeros((len(lengths), dense.shape[1]), dense.dtype)
    values = values.astype(dense.dtype, copy=False)
    row_offsets = lengths.cumsum() - lengths
    for length in np.unique(lengths[lengths > 0]):
        row_idx = np.flatnonzero(lengths == length)
        batch_size = max(1, _ENTRIES_PER_BATCH // length)
        for start in range(0, len(row_idx), batch_size):
            batch_rows = row_idx[start : start + batch_size]
            entry_idx = row_offsets[batch_rows, None] + np.arange(length)
            product[batch_rows] = (
                values[entry_idx][:, None, :] @ dense[indices[entry_idx]]
            )[:, 0]
    return product


def _eigendecompose(
    matrix: np.ndarray, precision: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of a symmetric matrix, largest first.

    Eigenvalues at or below `precision` times the largest are dropped as rounding noise.
    """
    eigenvalues, eigenvectors = np.linalg.eigh((matrix + matrix.T) / 2)
    significant_idx = np.flatnonzero(
        eigenvalues > eigenvalues.max(initial=0.0) * precision
    )[::-1]
    return eigenvalues[significant_idx], eigenvectors[:, significant_idx]


def _orthonormalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left singular vectors and squared singular values of a tall matrix."""
    matrix = matrix.astype(np.float64, copy=False)
    eigenvalues, rotation = _eigendecompose(matrix.T @ matrix, precision=1e-9)
    return matrix @ (rotation / np.sqrt(eigenvalues)), eigenvalues

"""Exact k-nearest-neighbour search between large sets of query and item vectors.

Each task computes scores as matrix products and emits only its top-k candidates, so the full
(query, item) cross join is never materialized. If the query count is small, the queries are
broadcast and the items are not shuffled. Otherwise both sides are split into bounded-size tiles.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.vectors import to_matrix, normalize_rows
from quirelake.operators.frames import MAX_LITERAL_VALUES, join_summary
from quirelake.operators.ranking import SCORE_DECIMALS, top_k_per_group
from quirelake.sources.scratch import materialize_with_count

Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Broadcast limit, and the approximate limit per side of a tile: 40 MB at 100 dimensions.
MAX_VECTORS_PER_TASK = 50_000
_ITEM_BATCH_SIZE = 8192
_QUERY_BATCH_SIZE = 256


def cosine(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarity between queries and items."""
    return normalize_rows(queries) @ normalize_rows(items).T


def shifted_cosine(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return 1 + cosine similarity, in the range [0, 2]."""
    return 1 + cosine(queries, items)


def cosine_score(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return (1 + cosine similarity) / 2, in the range [0, 1]."""
    return shifted_cosine(queries, items) / 2


def negative_distance(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the negated Euclidean distance, so higher is better as with the other measures."""
    queries = queries - items[0]
    items = items - items[0]
    squared = (
        (queries**2).sum(axis=1)[:, None]
        - 2 * queries @ items.T
        + (items**2).sum(axis=1)
    )
    return -np.sqrt(squared.clip(0))


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    measure: Measure = cosine_score,
    max_vectors: int = MAX_VECTORS_PER_TASK,
) -> DataFrame:
    """Return (query_id, rank, item_id, score) for each query's top k items; lower ids win ties.

    `queries` has query_id and vector, `items` has item_id and vector, and all vectors must be
    valid. If both also have a non-null integer `cell`, a query is compared only with items in
    the same cell, and may appear once per cell to search several cells.
    """
    cell = F.col("cell") if "cell" in queries.columns else F.lit(0).alias("cell")
    queries, n_queries = materialize_with_count(
        queries.select("query_id", "vector", cell)
    )
    items = items.select("item_id", "vector", cell)
    schema = (
        f"query_id {dict(queries.dtypes)['query_id']}, item_id {dict(items.dtypes)['item_id']}, "
        "score double, grade double"
    )
    if n_queries <= max_vectors:
        candidates = _broadcast_knn(queries, items, k, measure, schema)
    else:
        candidates = _blockwise_knn(queries, items, k, measure, schema, max_vectors)
    top_k = top_k_per_group(candidates, ["query_id"], [F.desc("grade"), "item_id"], k)
    return top_k.select("query_id", "rank", "item_id", "score")


def find_similar_items(
    seeds: DataFrame, items: DataFrame, k: int = 5, measure: Measure = cosine_score
) -> DataFrame:
    """Return a `similar` array for each distinct seed found in `items`.

    Both inputs are keyed by item_id. The array holds (item_id, score) for the seed's k nearest
    neighbours, best first, with the seed itself then removed.
    """
    queries = items.join(seeds.select("item_id").distinct(), "item_id", "left_semi")
    neighbours = find_nearest_neighbours(
        queries.withColumnRenamed("item_id", "query_id"), items, k, measure
    )
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("rank", "item_id", "score")))
    return (
        neighbours.filter(F.col("item_id") != F.col("query_id"))
        .groupBy("query_id")
        .agg(
            F.transform(sorted_by_rank, lambda x: x.dropFields("rank")).alias("similar")
        )
        .withColumnRenamed("query_id", "item_id")
    )


def _broadcast_knn(
    queries: DataFrame, items: DataFrame, k: int, measure: Measure, schema: str
) -> DataFrame:
    query_table = queries.toArrow()
    queries_bc = queries.sparkSession.sparkContext.broadcast(query_table)
    if len(cells := query_table["cell"].unique()) <= MAX_LITERAL_VALUES:
        items = items.filter(F.col("cell").isin(cells.to_pylist()))
    return items.mapInArrow(
        lambda batches: _top_k_candidates(queries_bc.value, batches, k, measure), schema
    )


def _blockwise_knn(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    measure: Measure,
    schema: str,
    tile_size: int,
) -> DataFrame:
    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias(name))

    grid = count_buckets(queries, "n_rows").join(
        count_buckets(items, "n_columns"), "cell"
    )

    def group_by_tile(df: DataFrame, id_column: str, hash_axis: str, replica_axis: str):
        tiled = join_summary(df, grid, ["cell"]).withColumns(
            {
                hash_axis: F.pmod(F.xxhash64(id_column), F.col(f"n_{hash_axis}s")),
                replica_axis: F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1)
                ),
            }
        )
        return tiled.drop("n_rows", "n_columns").groupBy("cell", "row", "column")

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        pairs = _top_k_candidates(tile_queries, tile_items.to_batches(), k, measure)
        return pa.Table.from_batches(pairs, _pair_schema(tile_queries, tile_items))

    query_tiles = group_by_tile(queries, "query_id", "row", "column")
    item_tiles = group_by_tile(items, "item_id", "column", "row")
    return query_tiles.cogroup(item_tiles).applyInArrow(search_tile, schema)


def _top_k_candidates(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], k: int, measure: Measure
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each query's top k pairs in the batches. `grade` is the rounded score."""
    query_vectors = to_matrix(queries["vector"])
    query_cells = _group_indices_by_cell(queries)
    query_ids = queries["query_id"].combine_chunks()
    thresholds = np.full(len(query_ids), -math.inf)
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, _ITEM_BATCH_SIZE):
            batch = input_batch.slice(start, _ITEM_BATCH_SIZE).sort_by("item_id")
            item_vectors = to_matrix(batch["vector"])
            for query_idx, item_idx in _iter_cell_batches(
                query_cells, _group_indices_by_cell(batch)
            ):
                scores = measure(query_vectors[query_idx], item_vectors[item_idx])
                rounded = scores.round(SCORE_DECIMALS)
                mask, thresholds[query_idx] = _select_top_k(
                    rounded, thresholds[query_idx], k
                )
                row, column = np.nonzero(mask)
                ids = [
                    query_ids.take(query_idx[row]),
                    batch["item_id"].take(item_idx[column]),
                ]
                pairs = [*ids, pa.array(scores[mask]), pa.array(rounded[mask])]
                yield pa.record_batch(pairs, schema=_pair_schema(queries, batch))


def _group_indices_by_cell(table: pa.Table | pa.RecordBatch) -> dict[int, np.ndarray]:
    cells = table["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(order, starts[1:])))


def _iter_cell_batches(
    query_cells: dict, item_cells: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of query indices, each with the item indices of the same cell."""
    for cell in query_cells.keys() & item_cells.keys():
        query_idx = query_cells[cell]
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            yield query_idx[start : start + _QUERY_BATCH_SIZE], item_cells[cell]


def _select_top_k(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each row's top k scores (leftmost wins ties) and the updated thresholds.

    A threshold is a score that k earlier items have reached, so lower scores can be pruned.
    """
    if scores.shape[1] >= k:
        thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
    above = scores > thresholds[:, None]
    tied = scores == thresholds[:, None]
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return (
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)),
        thresholds,
    )


def _pair_schema(queries: pa.Table, items: pa.Table | pa.RecordBatch) -> pa.Schema:
    id_types = {"query_id": queries["query_id"].type, "item_id": items["item_id"].type}
    return pa.schema({**id_types, "score": pa.float64(), "grade": pa.float64()})

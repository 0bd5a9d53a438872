"""Near-duplicate detection for embeddings, using tiled cosine similarity within k-means cells.

Each vector is assigned to the cell of its nearest centroid (its home cell) and replicated as a
guest to every cell with a nearby boundary. Vectors within half the threshold angle of their
centroid (the core) form a clique, so the links within a large group of near duplicates are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.llm import arrays, kmeans, tiles
from quirelake.llm.components import connected_components, local_connected_components
from quirelake.llm.stored import store, store_result
from quirelake.operators.frames import join_summary
from quirelake.operators.sampling import uniform_draw

MAX_CENTROID_BYTES = 64 * 2**20
# Each vector is replicated to several tiles. Tiles are processed in waves that each shuffle about
# this many copies of the table. A wave's shuffle files are released before the next one starts.
WAVE_COPIES = 2
_CELL_KEYS = ["label", "width", "cell"]


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    reach: float = 3.0,
    sample_per_cell: int = 64,
    iterations: int = 3,
    chunk_rows: int = 1024,
) -> DataFrame:
    """Cluster rows of `vec_id`, `embedding` and `label` with cosine similarity >= `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the component) and `kept` (true
    for the component's representative) for each row. Only vectors with the same label and
    dimension are compared, in double precision. A row has no links if its id or label is null, or
    if its vector is null, zero or contains a null or non-finite element. Rows with the same id are
    deduplicated to the vector that sorts first.

    Centroids are fitted on about `sample_per_cell` vectors each. A pair is missed only if it
    straddles a cell boundary by more than `reach` times the distance expected for a random
    direction. At 3, fewer than 3 in 1,000 of the weakest links are missed. With `reach=math.inf`,
    the result is exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    ids = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    is_first = F.col("vec_id") == F.col("first")

    def deduplicate_and_assign() -> DataFrame:
        """Group exact duplicates (`first` id, number of `copies`); assign only the first to cells."""
        valid_vectors = _prepare_vectors(vectors)
        duplicate_groups = valid_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("first"), F.count("*").alias("copies")
        )
        members = store(
            join_summary(valid_vectors, duplicate_groups, ["digest"]).drop("digest")
        )
        distinct = members.filter(is_first)
        centroids = _fit_centroids(distinct, threshold, sample_per_cell, iterations)
        duplicates = members.filter(~is_first).select("vec_id", "first", "copies")
        assigned = _assign_cells(distinct, centroids, threshold, reach)
        return assigned.unionByName(duplicates, allowMissingColumns=True)

    def build_clusters() -> DataFrame:
        members = store_result(deduplicate_and_assign)
        assigned = members.filter(is_first)
        links = _find_tile_links(assigned, threshold, chunk_rows).union(
            _find_core_links(assigned)
        )
        link_counts = (
            links.groupBy("vec_id").agg(F.sum("n_links")).toDF("first", "n_links")
        )
        components = connected_components(links.select("vec_id", "parent")).toDF(
            "first", "parent"
        )
        return join_summary(
            members, link_counts.join(components, "first", "left"), ["first"], "left"
        ).select(
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "first").alias("component_id"),
        )

    component_id = F.coalesce("component_id", "vec_id")
    return ids.join(store_result(build_clusters), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    valid_rows = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid
    )
    min_record = F.min(
        F.struct(F.col("label").cast("string").alias("label"), "embedding")
    )
    content_cols = [F.col("least.label"), F.col("least.embedding")]
    return (
        valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(min_record.alias("least"))
        .select(
            "vec_id",
            *content_cols,
            F.size("least.embedding").alias("width"),
            F.array(
                F.xxhash64(*content_cols), F.xxhash64(F.lit(1), *content_cols)
            ).alias("digest"),
        )
    )


def _fit_centroids(
    vectors: DataFrame, threshold: float, sample_per_cell: int, iterations: int
) -> np.ndarray:
    """Fit centroids for the most common dimension. k balances assignment and comparison costs."""
    most_common = (
        vectors.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if most_common is None:
        return np.ones((1, 1))
    dim, n_vectors = most_common
    k = max(min(math.isqrt(n_vectors) // 2, MAX_CENTROID_BYTES // (8 * dim)), 1)
    draw = uniform_draw(F.col("vec_id"), seed=0)
    sampled_rows = vectors.filter(
        (F.col("width") == dim) & (draw < sample_per_cell * k / n_vectors)
    )
    sample = store(sampled_rows.select("embedding", draw.alias("draw")))
    if sample.isEmpty():
        return np.eye(1, dim)
    return kmeans.spherical_kmeans(sample, k, iterations, threshold)


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, threshold: float, reach: float
) -> DataFrame:
    """Add `home` (nearest cell), `cells` (all assigned cells) and `core` (in its home's core)."""
    n_cells, dim = centroids.shape
    # If a boundary separates two linked vectors, one of them is within half their distance of it.
    margin = min(reach / math.sqrt(dim), 1) * math.sqrt(2 - 2 * threshold) / 2
    core_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in kmeans.split_batches(batches, n_cells):
            cosines = (
                kmeans.to_normalized_matrix(batch["embedding"]) @ centroids_bc.value.T
            )
            home_cell = cosines.argmax(axis=1)
            max_cosine = cosines.max(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(
                    2 - 2 * centroids_bc.value[home_cell] @ centroids_bc.value.T, 0
                )
            )
            is_near = (
                max_cosine[:, None] - cosines <= margin * centroid_distances + 1e-9
            )
            cells = arrays.to_list_array(
                np.nonzero(is_near)[1], arrays.sizes_to_offsets(is_near.sum(axis=1))
            )
            columns = [
                *batch.columns,
                pa.array(home_cell),
                cells,
                pa.array(max_cosine >= core_cosine),
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, "home", "cells", "core"]
            )

    default_cell = F.lit(0).cast("bigint")
    other_dim_vectors = vectors.filter(F.col("width") != dim).withColumns(
        {"home": default_cell, "cells": F.array(default_cell), "core": F.lit(False)}
    )
    schema = other_dim_vectors.schema.toNullable()
    return (
        vectors.filter(F.col("width") == dim)
        .mapInArrow(assign_partition, schema)
        .union(other_dim_vectors)
    )


def _find_core_links(assigned: DataFrame) -> DataFrame:
    core_vectors = assigned.filter("core")
    core_stats = core_vectors.groupBy("label", "home").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("parent")
    )
    joined = join_summary(core_vectors, core_stats, ["label", "home"])
    return joined.select(
        "vec_id", (F.col("size") - F.col("copies")).alias("n_links"), "parent"
    )


def _find_tile_links(
    assigned: DataFrame, threshold: float, chunk_rows: int
) -> DataFrame:
    """Return the link count and minimum connected id of each linked vector, per tile."""
    role = (
        F.when(F.col("cell") != F.col("home"), tiles.GUEST)
        .when(F.col("core"), tiles.CORE)
        .otherwise(tiles.FRINGE)
    )
    memberships = assigned.withColumn("cell", F.explode("cells")).withColumn(
        "role", role
    )
    n_chunks = store(tiles.chunk_counts(memberships, _CELL_KEYS, F.lit(1), chunk_rows))
    tiled = tiles.replicate_to_tiles(
        memberships.drop("first", "core"), n_chunks, _CELL_KEYS, "vec_id"
    )
    n_waves = math.ceil(tiled.count() / max(WAVE_COPIES * assigned.count(), 1)) or 1
    wave = F.pmod(F.xxhash64(*_CELL_KEYS, *tiles.TILE_KEYS), F.lit(n_waves))

    def compare_wave(wave_id: int) -> DataFrame:
        grouped = tiled.filter(wave == wave_id).groupBy(*_CELL_KEYS, *tiles.TILE_KEYS)
        return grouped.applyInArrow(
            lambda tile: _compare_tile(tile.sort_by("vec_id"), threshold),
            "vec_id bigint, n_links bigint, parent bigint",
        )

    return reduce(
        DataFrame.union, (store(compare_wave(wave_id)) for wave_id in range(n_waves))
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = tiles.get_chunk_indices(tile)
    embeddings = kmeans.to_normalized_matrix(tile["embedding"])
    src, dst = np.nonzero(embeddings[left] @ embeddings[right].T >= threshold)
    src, dst = left[src], right[dst]
    ids, home_cell, chunk, copies = (
        tile[c].to_numpy() for c in ("vec_id", "home", "chunk", "copies")
    )

    # Vectors replicated to each other's home cell are compared twice. Count only the lower cell.
    cells = arrays.combine_chunks(tile["cells"])
    memberships = (
        cells.flatten().to_numpy() * len(tile) + cells.value_parent_indices().to_numpy()
    )
    already_counted = (home_cell[dst] < home_cell[src]) & np.isin(
        home_cell[dst] * len(tile) + src, memberships
    )
    is_new_pair = ~already_counted & ((chunk[src] != chunk[dst]) | (src < dst))
    src, dst = src[is_new_pair], dst[is_new_pair]

    n_links = np.bincount(np.append(src, dst), copies[np.append(dst, src)], len(tile))
    parents = ids[local_connected_components(len(tile), src, dst)]
    links = pa.table(
        {"vec_id": ids, "n_links": n_links.astype(np.int64), "parent": parents}
    )
    return links.filter(n_links > 0)

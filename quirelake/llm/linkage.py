"""Cluster documents with similar shingle sets, using index keys to find candidates.

Two documents are linked if they share a key and their Jaccard similarity meets a threshold.
Clusters are the connected components of these links, computed without enumerating every pair of
documents for a key:

1. Deduplicate identical sets.
2. Verify each key's documents against a single pivot, which links most near duplicates.
3. For keys that still span multiple clusters, compare documents by tiled matrix multiplication.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.llm import arrays, tiles
from quirelake.llm.components import (
    LINKS,
    connected_components,
    local_connected_components,
)
from quirelake.llm.stored import store
from quirelake.operators.frames import join_summary, with_column_computed_once

KEYED = "doc_id bigint, digest binary, size bigint, n_shared bigint, keys array<bigint>"
CHUNK_SHINGLES = 2**19
CHUNK_DOCUMENTS = 1024
SLAB_SHINGLES = 2048


def exact_ratio(threshold: float) -> Fraction:
    """Convert a threshold to a fraction to avoid rounding errors, so that 9/10 meets 0.9."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def cluster_similar_sets(
    keyed_docs: DataFrame,
    load_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `keyed_docs`.

    `keyed_docs` must be materialized and have the KEYED schema. `digest` identifies a shingle set,
    and `n_shared` is an upper bound on its overlap with any other set. Rows with no keys or a null
    id are never linked. `load_shingle_sets` takes a DataFrame of ids and returns a materialized
    DataFrame of (`doc_id`, `shingles`).
    """
    indexed_docs = keyed_docs.filter((F.size("keys") > 0) & F.col("doc_id").isNotNull())
    canonical_ids = indexed_docs.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicate_links = join_summary(indexed_docs, canonical_ids, ["digest"]).select(
        "doc_id", "first"
    )
    unique_docs = indexed_docs.join(
        canonical_ids.toDF("digest", "doc_id"), ["digest", "doc_id"], "left_semi"
    )
    postings = store(_build_shared_postings(unique_docs))
    shingle_sets = load_shingle_sets(postings.select("doc_id").distinct())

    components = connected_components(
        _find_pivot_links(postings, shingle_sets, threshold).union(duplicate_links)
    )
    unresolved = store(
        _find_unresolved_members(_with_component_id(postings, components), threshold)
    )
    if not unresolved.isEmpty():
        components = connected_components(
            components.union(_find_tile_links(unresolved, shingle_sets, threshold))
        )
    return _with_component_id(
        keyed_docs.select("doc_id", F.col("size").alias("n_shingles")), components
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _meets_threshold[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_shared_postings(unique_docs: DataFrame) -> DataFrame:
    """Return one row per (key, document) for keys that occur in multiple documents.

    Each key's pivot is the document with the smallest fraction of unshared shingles.
    """
    postings = unique_docs.select(
        "doc_id", "size", "n_shared", F.explode("keys").alias("key")
    )
    uniqueness = F.floor((1 - F.col("n_shared") / F.col("size")) * 1023)
    rank = F.shiftleft(uniqueness, 52) + F.shiftrightunsigned(F.xxhash64("doc_id"), 12)
    pivots = postings.groupBy("key").agg(
        F.min_by("doc_id", rank).alias("pivot"),
        F.min("size").alias("least_size"),
        F.count("*").alias("holders"),
    )
    return join_summary(
        postings, pivots.filter(F.col("holders") > 1).drop("holders"), ["key"]
    )


def _prune_postings(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop postings with too few shared shingles to match even the key's smallest set."""
    size_sum = F.col("size") + F.greatest("least_size", "n_shared")
    return postings.filter(_meets_threshold(F.col("n_shared"), size_sum, threshold))


def _find_pivot_links(
    postings: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    candidates = _prune_postings(postings, threshold).filter(
        F.col("doc_id") != F.col("pivot")
    )
    pairs = candidates.select("doc_id", "pivot").distinct().join(shingle_sets, "doc_id")
    pairs = pairs.join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    size_sum = F.size("shingles").cast("bigint") + F.size("pivot_shingles")
    scored_pairs = with_column_computed_once(
        pairs.withColumn("both", size_sum), "overlap", overlap
    )
    matches = scored_pairs.filter(
        _meets_threshold(F.col("overlap"), F.col("both"), threshold)
    )
    return matches.select("doc_id", "pivot")


def _find_unresolved_members(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the documents whose keys span multiple components, deduplicated per pivot."""
    candidates = _prune_postings(postings, threshold).select(
        "key", "pivot", "doc_id", "size", "component_id"
    )
    spans_components = F.min("component_id") != F.max("component_id")
    unresolved_keys = (
        candidates.groupBy("key").agg(spans_components.alias("open")).filter("open")
    )
    return (
        join_summary(candidates, unresolved_keys, ["key"], "left_semi")
        .drop("key")
        .distinct()
    )


def _find_tile_links(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links between the components in each pivot group, using the largest as the core."""
    component_sizes = members.groupBy("pivot", "component_id").count()
    largest_component = F.max(F.struct("count", "component_id"))["component_id"]
    cores = component_sizes.groupBy("pivot").agg(largest_component.alias("core"))
    role = F.when(F.col("component_id") == F.col("core"), tiles.CORE).otherwise(
        tiles.FRINGE
    )
    weight = F.greatest("size", F.lit(CHUNK_SHINGLES // CHUNK_DOCUMENTS))
    member_roles = store(
        join_summary(members, cores, ["pivot"]).withColumn("role", role)
    )
    n_chunks = tiles.chunk_counts(member_roles, ["pivot"], weight, CHUNK_SHINGLES)
    tiled = tiles.replicate_to_tiles(member_roles, n_chunks, ["pivot"], "doc_id").drop(
        "size"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = tiles.get_chunk_indices(tile)
        shingles = arrays.combine_chunks(tile["shingles"])
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(
            shingles.flatten().to_numpy(), sizes, left, right
        )
        left_matches, right_matches = np.nonzero(
            _meets_threshold(overlaps, sizes[left, None] + sizes[right], threshold)
        )
        component_ids = tile["component_id"].to_numpy()
        parents = component_ids[
            local_connected_components(
                len(tile), left[left_matches], right[right_matches]
            )
        ]
        return pa.table({"node": component_ids, "parent": parents}).filter(
            component_ids != parents
        )

    return (
        tiled.join(shingle_sets, "doc_id")
        .groupBy("pivot", *tiles.TILE_KEYS)
        .applyInArrow(compare_tile, LINKS)
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the `left` and `right` sets.

    Only shingles that occur in at least two sets are counted.
    """
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[order]))
    doc_indices = arrays.owners(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.sizes_to_offsets(doc_freqs)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(doc_freqs), SLAB_SHINGLES):
        counts = doc_freqs[start : start + SLAB_SHINGLES]
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[
            doc_indices[offsets[start] : offsets[start + len(counts)]],
            arrays.owners(counts),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps

"""Betweenness centrality of an undirected, unweighted graph.

Implements Brandes, "A faster algorithm for betweenness centrality" (2001): a breadth-first search
(BFS) from each root counts shortest paths, and a backward pass over the BFS levels accumulates
the root's dependency on each vertex. Sampling the roots gives the approximation of Brandes and
Pich, "Centrality estimation in large networks" (2007).

The graph remains a DataFrame, partitioned into vertex blocks, and each BFS level takes one shuffle
for all concurrent searches. Searches are batched using bitmasks as in Then et al., "The more the
merrier: efficient multi-source graph traversal" (2014). Authors with the same closed neighbourhood
(true twins) are merged into one vertex. This keeps the result exact and reduces a paper with
thousands of authors to roughly the few who also appear on other papers.
"""

import math
from collections.abc import Callable
from contextvars import copy_context
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quirelake.operators import path_counts
from quirelake.operators.coauthors import with_degree_centrality
from quirelake.operators.frames import join_summary
from quirelake.operators.path_counts import BITMASK_WIDTH, Step
from quirelake.operators.ranking import rank_rows
from quirelake.sources.scratch import (
    materialize,
    materialize_with_count,
    rolling_scratch,
    scratch_scope,
)

# Target number of path counts sent per sweep (one per root and arc), which bounds disk usage.
# Each sweep processes at least one batch of roots; sweeps repeat until all roots are searched.
ROWS_PER_SWEEP = 1_500_000_000
# Each task holds one block. Block size is reduced, down to the minimum, so every core gets one.
ARCS_PER_BLOCK = 400_000
MIN_ARCS_PER_BLOCK = 10_000

_ROW = from_arrow_schema(path_counts.ROW_SCHEMA)
_ADDRESS = ["block", "batch", "sender"]

Store = Callable[[DataFrame], DataFrame]


class Graph(NamedTuple):
    """A partitioned graph with one materialized row per vertex block, holding its outgoing arcs."""

    blocks: DataFrame
    n_blocks: int


def centrality(edges: DataFrame, max_roots: int | None = None) -> DataFrame:
    """Compute degree and betweenness centrality for each author with at least one edge.

    Returns the columns author, degree, degree_centrality, is_root, path_share and betweenness.

    `path_share` sums, over ordered pairs of other authors, the fraction of their shortest paths
    that pass through the author; `betweenness` normalizes it by the number of such pairs. Both are
    exact unless the author count exceeds `max_roots`. In that case the authors with the smallest
    MD5 digests are sampled as roots, so the estimate is deterministic for a given graph.

    `edges` is read several times and should be materialized and deduplicated.
    """
    symmetric_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    authors, n_authors = materialize_with_count(
        _group_equivalent_authors(symmetric_edges)
    )
    n_roots = n_authors if max_roots is None else min(max_roots, n_authors)
    has_arcs = (F.col("degree") >= F.col("n_twins")).alias("has_arcs")
    roots = authors.select("author", "vertex", has_arcs)
    if n_roots < n_authors:
        roots = materialize(roots.orderBy(F.md5("author"), "author").limit(n_roots))

    representatives = authors.where("is_first").select("author", "vertex", "n_twins")
    arcs, n_arcs = materialize_with_count(
        symmetric_edges.join(
            representatives.withColumnRenamed("author", "source"), "source"
        )
        .join(
            representatives.select("author", "vertex").toDF("target", "neighbour"),
            "target",
        )
        .select("vertex", "n_twins", "neighbour")
    )
    dependencies = _compute_dependencies(arcs, n_arcs, roots.where("has_arcs"))
    path_share = F.coalesce("dependency", F.lit(0.0)) * (n_authors / max(n_roots, 1))
    n_pairs = float(max((n_authors - 1) * (n_authors - 2), 1))
    return (
        join_summary(
            with_degree_centrality(authors, n_authors), dependencies, ["vertex"], "left"
        )
        .join(roots.select("author", F.lit(True).alias("is_root")), "author", "left")
        .select(
            "author",
            "degree",
            "degree_centrality",
            F.col("is_root").isNotNull().alias("is_root"),
            path_share.alias("path_share"),
            (path_share / n_pairs).alias("betweenness"),
        )
    )


def _group_equivalent_authors(symmetric_edges: DataFrame) -> DataFrame:
    """Return each author's `degree` and `vertex`, grouping authors by closed neighbourhood.

    `n_twins` is the number of authors that share the vertex.
    """

    def hash_neighbourhood(seed: int) -> Column:
        coauthors_hash = F.bit_xor(F.xxhash64(F.lit(seed), "target"))
        return coauthors_hash.bitwiseXOR(F.xxhash64(F.lit(seed), "source"))

    group_key = F.array(hash_neighbourhood(1), hash_neighbourhood(2)).alias("circle")
    authors = symmetric_edges.groupBy("source").agg(
        F.count("*").alias("degree"), group_key
    )
    authors = materialize(authors.withColumn("number", F.monotonically_increasing_id()))
    groups = authors.groupBy("circle").agg(
        F.min("number").alias("vertex"), F.count("*").alias("n_twins")
    )
    is_representative = (F.col("number") == F.col("vertex")).alias("is_first")
    return join_summary(authors, groups, ["circle"]).select(
        F.col("source").alias("author"),
        "degree",
        "vertex",
        "n_twins",
        is_representative,
    )


def _compute_dependencies(arcs: DataFrame, n_arcs: int, roots: DataFrame) -> DataFrame:
    """Return (vertex, dependency) summed over all roots, processing batches of roots in sweeps.

    The first sweep is sized for the worst case, where each root reaches every arc. Later sweeps
    are sized from the average number of path counts sent per batch so far.
    """
    graph = _partition_graph(arcs, n_arcs)
    root_index = F.col("rank") - 1
    searches, n_searches = materialize_with_count(
        rank_rows(roots.select("vertex"), [], [F.hash("vertex")]).select(
            _block_id("vertex", graph.n_blocks).alias("block"),
            F.floor(root_index / BITMASK_WIDTH).alias("batch"),
            (root_index % BITMASK_WIDTH).alias("lane"),
            F.col("vertex").alias("root"),
        )
    )
    sweep_results = [arcs.select("vertex", F.lit(0.0).alias("dependency")).limit(0)]
    start = 0
    total_sent = 0
    rows_per_batch = BITMASK_WIDTH * n_arcs
    while start * BITMASK_WIDTH < n_searches:
        end = start + math.ceil(ROWS_PER_SWEEP / rows_per_batch)
        result, n_sent = _run_sweep(
            graph, searches.where(F.col("batch").between(start, end - 1))
        )
        sweep_results.append(result)
        start, total_sent = end, total_sent + n_sent
        rows_per_batch = total_sent / start
    by_vertex = reduce(DataFrame.union, sweep_results).groupBy("vertex")
    return by_vertex.agg(F.sum("dependency").alias("dependency"))


def _block_id(vertex: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(n_blocks)).cast("int")


def _partition_graph(arcs: DataFrame, n_arcs: int) -> Graph:
    n_cores = arcs.sparkSession.sparkContext.defaultParallelism
    blocks_per_core = math.ceil(n_arcs / ARCS_PER_BLOCK / n_cores)
    n_blocks = (
        min(blocks_per_core * n_cores, math.ceil(n_arcs / MIN_ARCS_PER_BLOCK)) or 1
    )
    blocks = (
        arcs.withColumn("block", _block_id("vertex", n_blocks))
        .withColumn("neighbour_block", _block_id("neighbour", n_blocks))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block_arcs: path_counts.pack_block(block_arcs, n_blocks), _ROW
        )
    )
    return Graph(_select_messages(materialize(blocks)), n_blocks)


def _run_sweep(graph: Graph, searches: DataFrame) -> tuple[DataFrame, int]:
    """Run the searches; return materialized (vertex, dependency) and the number of counts sent.

    Each level's messages are deleted once the next level has read them. The levels themselves are
    deleted when the sweep ends.
    """
    outer_ctx = copy_context()
    with scratch_scope(), rolling_scratch(searches.sparkSession) as store:
        levels, n_sent = _count_paths(graph, store, searches)
        return (
            outer_ctx.run(materialize, _accumulate_dependencies(graph, store, levels)),
            n_sent,
        )


def _count_paths(
    graph: Graph, store: Store, searches: DataFrame
) -> tuple[list[DataFrame], int]:
    """Return the non-root BFS levels in depth order and the number of path counts sent."""
    output, n_sent = _run_superstep(graph, store, path_counts.leave_roots, searches)
    levels, total_sent = [], 0
    while n_sent:
        total_sent += n_sent
        output, n_sent = _run_superstep(
            graph, store, path_counts.advance, _select_messages(output)
        )
        level = output.where("kept IS NOT NULL").select(
            *_ADDRESS, F.col("kept").alias("arrays")
        )
        levels.append(materialize(level))
    return levels, total_sent


def _accumulate_dependencies(
    graph: Graph, store: Store, levels: list[DataFrame]
) -> DataFrame:
    """Run the backward pass, summing the roots' `dependency` per vertex on their shortest paths."""
    output, _ = _run_superstep(graph, store, path_counts.settle, levels[-1])
    for level in reversed(levels[:-1]):
        output, _ = _run_superstep(
            graph, store, path_counts.settle, level.union(_select_messages(output))
        )
    return output.select(F.inline(F.arrays_zip("vertex", "dependency")))


def _run_superstep(
    graph: Graph, store: Store, step: Step, df: DataFrame
) -> tuple[DataFrame, int]:
    """Shuffle rows by block and apply `step`; return the materialized output and total `n_sent`."""
    output = (
        graph.blocks.unionByName(df, allowMissingColumns=True)
        .repartitionById(graph.n_blocks, "block")
        .sortWithinPartitions(*_ADDRESS)
        .mapInArrow(partial(path_counts.run_step, step), _ROW)
    )
    observation = Observation()
    materialized = store(output.observe(observation, F.sum("n_sent").alias("n_sent")))
    return materialized, observation.get["n_sent"] or 0


def _select_messages(df: DataFrame) -> DataFrame:
    return df.where("arrays IS NOT NULL").select(*_ADDRESS, "arrays")

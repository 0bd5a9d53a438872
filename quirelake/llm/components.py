"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.llm.stored import store
from quirelake.operators.frames import join_summary

LINKS = "node bigint, parent bigint"
MAX_LINKS_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `parent`, the minimum id in its component.

    The minimum node of each component is omitted. Each task first contracts its edges locally.
    Every iteration then connects a node's parents to each other and applies path halving.
    """
    stars = _contract_edges(edges.toDF("node", "parent"))
    while not _are_disjoint_stars(stars):
        min_parents = stars.groupBy("node").agg(F.min("parent").alias("least"))
        grandparents = min_parents.toDF("parent", "above")
        joined = join_summary(
            join_summary(stars, min_parents, ["node"]), grandparents, ["parent"], "left"
        )
        new_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        stars = _contract_edges(
            joined.select(new_node, F.coalesce("above", "parent")).toDF(
                "node", "parent"
            )
        )
    return stars


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return True if no child node has multiple parents or is itself a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            endpoints = np.stack([table["node"].to_numpy(), table["parent"].to_numpy()])
            nodes, indices = np.unique(endpoints, return_inverse=True)
            parents = nodes[
                local_connected_components(
                    len(nodes), *indices.reshape(endpoints.shape)
                )
            ]
            yield pa.record_batch({"node": nodes, "parent": parents}).filter(
                nodes != parents
            )

    non_loop_edges = edges.filter(F.col("node") != F.col("parent"))
    return store(
        non_loop_edges.hint("rebalance", "node").mapInArrow(contract_partition, LINKS)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= MAX_LINKS_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, in memory. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return root

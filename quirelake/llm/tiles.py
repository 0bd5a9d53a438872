"""Partition the pairwise comparisons within arbitrarily large groups into task-sized tiles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.operators.frames import join_summary

# Row roles within a group. Core rows are already known to belong together and guest rows are
# compared elsewhere, so core-core and guest-guest pairs are skipped.
CORE, FRINGE, GUEST = 0, 1, 2
TILE_KEYS = ("left_chunk", "right_chunk")


def chunk_counts(
    df: DataFrame, keys: Sequence[str], weight: Column, chunk_weight: int
) -> DataFrame:
    """Compute `n_chunks` per group: how many chunks of about `chunk_weight` each `role` needs."""
    n_chunks = [
        F.ceil(
            F.sum(F.when(F.col("role") == role_id, weight).otherwise(0)) / chunk_weight
        )
        for role_id in (CORE, FRINGE, GUEST)
    ]
    return df.groupBy(*keys).agg(F.array(*n_chunks).alias("n_chunks"))


def replicate_to_tiles(
    df: DataFrame, counts: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Replicate each row to every tile in its group that needs it, based on its `role` column.

    `counts` is the output of `chunk_counts`. Each role's rows are hashed into that many chunks, and
    a tile is a pair of chunks. Group the result by `keys` and TILE_KEYS; any two rows are compared
    in at most one tile.
    """
    role = F.col("role")
    n_core, n_fringe, n_guest = (
        F.col("n_chunks")[role_id] for role_id in (CORE, FRINGE, GUEST)
    )
    role_offset = F.array(F.lit(0), n_core, n_core + n_fringe)[role]
    chunk = role_offset + F.pmod(F.xxhash64(id_column), F.col("n_chunks")[role])
    first_paired = F.when(role == CORE, n_core).otherwise(0)
    last_paired = n_core + n_fringe + F.when(role == GUEST, 0).otherwise(n_guest) - 1
    paired_chunk = F.explode(
        F.when(first_paired <= last_paired, F.sequence(first_paired, last_paired))
    )
    return (
        join_summary(df, counts, keys)
        .select(*df.columns, chunk.alias("chunk"), paired_chunk.alias("met"))
        .withColumn("left_chunk", F.least("chunk", "met"))
        .withColumn("right_chunk", F.greatest("chunk", "met"))
        .drop("met")
    )


def get_chunk_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two chunks, which may be the same. Runs inside a task."""
    chunk = tile["chunk"].to_numpy()
    left, right = (np.flatnonzero(chunk == tile[side][0].as_py()) for side in TILE_KEYS)
    return left, right

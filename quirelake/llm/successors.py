"""Process each document with its successor by id, without sorting the corpus in a single task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.llm import blocks
from quirelake.operators.sampling import uniform_draw

SAMPLES_PER_RANGE = 32
# Every task holds all range bounds, so cap them at 128 MB. Beyond that, the ranges get larger.
MAX_RANGES = 2**24
_MAX_ID = np.iinfo(np.int64).max


def map_document_ranges(
    docs: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, block_bytes: int
) -> DataFrame:
    """Apply `func` to each sorted range of documents plus the first document of the next range.

    The last range wraps around to the first document. Null ids sort last; ties are broken by text.
    """
    keyed = docs.withColumn("place", F.coalesce("doc_id", F.lit(_MAX_ID)))
    bounds = _sample_range_bounds(keyed, block_bytes)
    route = blocks.Route.to(len(bounds))

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch)
            sort_keys = batch["place"].to_numpy()
            range_ids = np.searchsorted(bounds, sort_keys, "right") - 1
            is_range_start = sort_keys == bounds[range_ids]
            primary = rows.append_column("lent", pa.repeat(False, len(rows)))
            overlap = rows.append_column("lent", pa.repeat(True, len(rows))).filter(
                is_range_start
            )
            yield from route.pack(primary, range_ids).to_batches()
            yield from route.pack(
                overlap, (range_ids[is_range_start] - 1) % len(bounds)
            ).to_batches()

    def map_range(packed: pa.Table) -> pa.Table:
        sort_order = [(column, "ascending") for column in ("lent", "place", "text")]
        rows = blocks.deserialize_records(packed).sort_by(sort_order)
        return func(rows[: np.count_nonzero(~rows["lent"].to_numpy()) + 1])

    return route.deliver(keyed.mapInArrow(route_rows, blocks.PARCELS)).applyInArrow(
        map_range, schema
    )


def _sample_range_bounds(docs: DataFrame, block_bytes: int) -> np.ndarray:
    """Return one starting id per block of text, using a sample weighted by document size."""
    n_bytes, min_id = docs.agg(
        F.sum(blocks.estimate_row_bytes()), F.min("place")
    ).first()
    if min_id is None:
        return np.array([_MAX_ID])
    n_ranges = min(blocks.estimate_block_count(docs, n_bytes, block_bytes), MAX_RANGES)
    samples_per_byte = SAMPLES_PER_RANGE * n_ranges / n_bytes
    draw = uniform_draw(F.col("place"), seed=0)
    n_samples = F.floor(blocks.estimate_row_bytes() * samples_per_byte + draw)
    sampled = (
        docs.filter(n_samples > 0).groupBy("place").agg(F.sum(n_samples).alias("n"))
    )
    repeated_ids = F.array_repeat(
        "place", F.least("n", F.lit(SAMPLES_PER_RANGE)).cast("int")
    )
    sorted_samples = sampled.orderBy("place").select(
        F.explode(repeated_ids).alias("place")
    )
    bounds = sorted_samples.filter(
        (F.monotonically_increasing_id() + 1) % SAMPLES_PER_RANGE == 0
    )
    return np.unique(np.append(bounds.toArrow()["place"].to_numpy(), min_id))

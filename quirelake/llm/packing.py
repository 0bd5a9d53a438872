"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The plan is built from the length histogram alone, so its size depends on the sequence length and
not on the corpus (Krell et al. 2021, "Efficient sequence packing without cross-contamination").
"""

import heapq
import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quirelake.llm import arrays
from quirelake.llm.stored import store
from quirelake.operators.frames import get_parallelism

SLICES_PER_TASK = 4
MAX_BROADCAST_ROWS = 1_000_000


class Placement(NamedTuple):
    """An assignment of `n_pieces` consecutively ranked pieces to consecutive sequences.

    Each sequence receives `per_pack` pieces, starting at `offset`.
    """

    first_rank: int
    n_pieces: int
    per_pack: int
    first_sequence: int
    offset: int


def plan_packs(histogram: Mapping[int, int], max_length: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest packs they fit in, adding packs as needed.

    Pieces are ranked from 0 by descending length. Packs with the same composition form a pattern,
    which covers a contiguous range of sequence ids and is extended or split in bulk.
    """
    patterns: list[tuple[int, int, int]] = []
    placements, rank, n_sequences = [], 0, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= max_length:
                used_length, first_sequence, n_packs = heapq.heappop(patterns)
                per_pack, n_selected = 1, min(n_packs, remaining)
                if n_selected < n_packs:
                    heapq.heappush(
                        patterns,
                        (
                            used_length,
                            first_sequence + n_selected,
                            n_packs - n_selected,
                        ),
                    )
            else:
                per_pack = min(max_length // length, remaining)
                used_length = 0
                first_sequence = n_sequences
                n_selected = remaining // per_pack
                n_sequences += n_selected
            heapq.heappush(
                patterns, (used_length + per_pack * length, first_sequence, n_selected)
            )
            placements.append(
                Placement(
                    rank, n_selected * per_pack, per_pack, first_sequence, used_length
                )
            )
            rank += n_selected * per_pack
            remaining -= n_selected * per_pack
    return placements


def pack(pieces: DataFrame, max_length: int = 4096) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are placed in a
    deterministic order based on id and start, nulls first. Duplicate rows are placed separately.
    Other columns pass through, but existing `sequence_id` and `offset` columns are replaced.

    Raises ValueError if any length is null or outside the range 1 to `max_length`.
    """
    spark = pieces.sparkSession
    piece_struct = F.struct("*").alias("piece")
    stored_pieces = store(pieces.drop("sequence_id", "offset")).select(
        "doc_id", "start", "length", piece_struct
    )
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(stored_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )

    placements = plan_packs(histogram, max_length)
    # Bucket ranks to turn the range join into an equi-join, averaging two placements per bucket.
    bucket_size = F.lit(
        math.ceil(sum(histogram.values()) / len(placements)) if placements else 1
    )
    first_rank = F.col("first_rank")
    last_rank = F.col("first_rank") + F.col("n_pieces") - 1
    bucket = F.explode(
        F.sequence(
            _integer_divide(first_rank, bucket_size),
            _integer_divide(last_rank, bucket_size),
        )
    )
    plan = _build_plan_table(spark, Placement._fields, placements).withColumn(
        "bucket", bucket
    )
    rank = F.col("rank")
    relative_rank = F.col("rank") - first_rank
    in_placement = (
        _integer_divide(rank, bucket_size) == F.col("bucket")
    ) & rank.between(first_rank, last_rank)
    return (
        _rank_pieces(stored_pieces, histogram)
        .join(plan, in_placement)
        .select(
            "piece.*",
            (
                F.col("first_sequence")
                + _integer_divide(relative_rank, F.col("per_pack"))
            ).alias("sequence_id"),
            (
                F.col("offset") + relative_rank % F.col("per_pack") * F.col("length")
            ).alias("offset"),
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces from 0 by descending length, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    rows_per_slice = sum(histogram.values()) / (
        SLICES_PER_TASK * get_parallelism(pieces)
    )
    n_slices = [
        (length, math.ceil(count / rows_per_slice))
        for length, count in histogram.items()
    ]
    salted = pieces.join(
        _build_plan_table(spark, ("length", "n_slices"), n_slices), "length"
    ).withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.col("n_slices")))
    slice_sizes = sorted(
        salted.groupBy("length", "slice").count().collect(), reverse=True
    )
    rank_offsets = arrays.sizes_to_offsets(
        [row["count"] for row in slice_sizes]
    ).tolist()
    slice_starts = [
        (row["length"], row["slice"], rank)
        for row, rank in zip(slice_sizes, rank_offsets)
    ]
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "start")
    )
    return (
        salted.withColumn("within", rank_in_slice)
        .join(
            _build_plan_table(spark, ("length", "slice", "before"), slice_starts),
            ["length", "slice"],
        )
        .withColumn("rank", F.col("before") + F.col("within") - 1)
    )


def _build_plan_table(
    spark: SparkSession, column_names: tuple[str, ...], rows: list[tuple]
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    df = spark.createDataFrame(pa.table(columns, names=list(column_names)))
    return F.broadcast(df) if len(rows) <= MAX_BROADCAST_ROWS else df


def build_sequences(
    packed: DataFrame, pad_id: int, max_length: int = 4096
) -> DataFrame:
    """Concatenate the binary `ids` of packed pieces into one row per sequence.

    `starts` holds the offset of each piece, and `n_tokens` is the length before padding. A
    sequence is padded to `max_length` unless its length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.sum("length").alias("n_tokens")
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"), n_tokens)
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_length
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("starts"),
        padded_ids.alias("ids"),
    )

"""Batched shuffles for operators that emit a record for every few bytes of text.

Documents are hash-partitioned into blocks that fit in task memory. Each block pre-aggregates its
records, so even a hot key is shuffled only once per block. Records with the same destination are
serialized into one compressed row (a parcel), because one Spark row per record would be many times
larger than the text. Results are routed back to the source block, and Spark reuses the blocks'
shuffle output for every pass over the text.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quirelake.llm import arrays
from quirelake.operators.frames import get_parallelism

PARCELS = "address int, lane int, payload binary"
BLOCK_BYTES = 8 * 2**20
MIN_BLOCK_BYTES = 2**18
ROW_OVERHEAD_BYTES = 64
MAX_DIRECT_ADDRESSES = 4096


@dataclass(frozen=True)
class Route:
    """Shuffles Arrow table rows to destination addresses 0 through `n_addresses` - 1.

    With many addresses, each payload would contain very few records. In that case, records are
    first shuffled to groups of `span` addresses and then rebatched. This two-stage shuffle limits
    the fan-out per task to about the square root of `n_addresses`.
    """

    n_addresses: int
    span: int

    @classmethod
    def to(cls, n_addresses: int) -> "Route":
        """Create a direct or two-stage route, depending on the number of addresses."""
        is_direct = n_addresses <= MAX_DIRECT_ADDRESSES
        return cls(n_addresses, 1 if is_direct else math.isqrt(n_addresses))

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map uint64 hashes to addresses using their upper 32 bits."""
        return ((hashes >> 32) * np.uint64(self.n_addresses)) >> 32

    def pack(self, records: pa.Table, addresses: np.ndarray) -> pa.Table:
        """Serialize records by destination into the PARCELS schema. Call from within a task."""
        addresses = addresses.astype(np.int32)
        if self.span == 1:
            return _serialize_records(records, addresses)
        with_address = records.append_column("_address", pa.array(addresses))
        return _serialize_records(
            with_address,
            addresses // self.span,
            TaskContext.get().partitionId() % self.span,
        )

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Group serialized payloads by address. Read each group with `deserialize_records`."""
        if self.span > 1:
            parcels = parcels.groupBy("address", "lane").applyInArrow(
                _merge_payloads, PARCELS
            )
        return parcels.groupBy("address")

    def send(self, df: DataFrame, address: Column) -> GroupedData:
        """Serialize a DataFrame's rows and group them by destination address."""

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = pa.table(batch).drop_columns("_to")
                yield from self.pack(records, batch["_to"].to_numpy()).to_batches()

        return self.deliver(
            df.withColumn("_to", address).mapInArrow(serialize_batches, PARCELS)
        )


def _serialize_records(
    records: pa.Table, addresses: np.ndarray, lane: int = 0
) -> pa.Table:
    order = np.argsort(addresses, kind="stable")
    records = records.combine_chunks()
    addresses = addresses[order]
    offsets = arrays.run_offsets(addresses)
    compressor = zstandard.ZstdCompressor()
    payloads = []
    for start, end in pairwise(offsets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema) as writer:
            writer.write_table(records.take(order[start:end]))
        payloads.append(compressor.compress(sink.getvalue()))
    arrays.release_freed_memory()
    return pa.table(
        {
            "address": addresses[offsets[:-1]],
            "lane": np.full(len(payloads), lane, np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _merge_payloads(parcels: pa.Table) -> pa.Table:
    records = deserialize_records(parcels)
    return _serialize_records(
        records.drop_columns("_address"), records["_address"].to_numpy()
    )


def deserialize_records(parcels: pa.Table) -> pa.Table:
    """Deserialize one or more compressed payloads into a table. Row order is not guaranteed."""
    decompressor = zstandard.ZstdDecompressor()
    streams = (
        decompressor.decompress(payload.as_buffer()) for payload in parcels["payload"]
    )
    records = pa.concat_tables(
        pa.ipc.open_stream(s).read_all() for s in streams
    ).combine_chunks()
    arrays.release_freed_memory()
    return records


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *extra_cols
    )


def estimate_row_bytes() -> Column:
    """Estimate a document's in-memory size in bytes."""
    return F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES


def estimate_block_count(docs: DataFrame, n_bytes: int, block_bytes: int) -> int:
    """Estimate the number of blocks needed for `n_bytes`.

    Uses at least one block per task, unless blocks would be smaller than MIN_BLOCK_BYTES.
    """
    min_blocks = min(get_parallelism(docs), n_bytes // MIN_BLOCK_BYTES)
    return max(math.ceil(n_bytes / block_bytes), min_blocks, 1)


def partition_into_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[GroupedData, Route]:
    """Hash-partition `select_id_and_text` output into blocks. Read each one with `read_block`."""
    n_bytes = docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    route = Route.to(estimate_block_count(docs, n_bytes, block_bytes))
    return (
        route.send(
            docs, block_address(F.coalesce("doc_id", F.xxhash64("text")), route)
        ),
        route,
    )


def block_address(doc_id: Column, route: Route) -> Column:
    """Compute a document's block address by hashing its ID."""
    return (
        F.pmod(F.xxhash64(doc_id), F.lit(route.n_addresses))
        .cast("int")
        .alias("address")
    )


def read_block(parcels: pa.Table) -> pa.Table:
    """Deserialize a block's documents, sorted by ID (nulls last) and then by text.

    The order is deterministic across passes and task retries.
    """
    return deserialize_records(parcels).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )


def count_keys(
    blocks: GroupedData, route: Route, extract_keys: Callable[[pa.Table], np.ndarray]
) -> GroupedData:
    """Count 64-bit keys globally and send duplicate keys' counts back to their source blocks.

    Cogroup the blocks with the result and read it with `look_up_counts`. Keys are truncated to
    32-bit tags within a shard, so collisions may cause overcounting. Keys are never undercounted,
    and all blocks get the same count for a key.
    """

    def count_block_keys(key, parcels):
        encoded_keys, counts = np.unique(
            _encode_keys(extract_keys(deserialize_records(parcels)), route),
            return_counts=True,
        )
        return route.pack(
            _build_count_table(encoded_keys.astype(np.uint32), counts, key),
            encoded_keys >> 32,
        )

    def merge_counts(key, parcels):
        partial_counts = deserialize_records(parcels)
        tags = partial_counts["tag"].to_numpy()
        senders = partial_counts["sender"].to_numpy()
        tag_indices = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(tag_indices, partial_counts["count"].to_numpy())[
            tag_indices
        ]
        is_duplicate = totals > 1
        return route.pack(
            _build_count_table(tags[is_duplicate], totals[is_duplicate], key),
            senders[is_duplicate],
        )

    shards = route.deliver(blocks.applyInArrow(count_block_keys, PARCELS))
    return route.deliver(shards.applyInArrow(merge_counts, PARCELS))


def look_up_counts(
    keys: np.ndarray, serialized_counts: pa.Table, route: Route
) -> np.ndarray:
    """Look up the corpus-wide count for each of a block's keys, defaulting to 1."""
    if not serialized_counts.num_rows:
        return np.ones(len(keys), np.uint32)
    totals = deserialize_records(serialized_counts)
    duplicate_keys = (totals["sender"].to_numpy().astype(np.uint64) << 32) | totals[
        "tag"
    ].to_numpy()
    match_indices = pc.index_in(
        pa.array(_encode_keys(keys, route)), pa.array(duplicate_keys)
    )
    return totals["count"].take(match_indices).fill_null(1).to_numpy()


def _encode_keys(keys: np.ndarray, route: Route) -> np.ndarray:
    return (route.address_of(keys) << 32) | (keys & 0xFFFFFFFF)


def _build_count_table(tags: np.ndarray, counts: np.ndarray, key: tuple) -> pa.Table:
    clamped_counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table(
        {"tag": tags, "count": clamped_counts, "sender": pa.repeat(key[0], len(tags))}
    )

"""Remove lines that occur in many documents, using an index with incremental inserts and deletes.

Texts are split on line feeds. A line's key is its 128-bit hash after ASCII whitespace trimming
and ASCII lowercasing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quirelake.llm import arrays, blocks
from quirelake.llm.cuckoo import CuckooFilter
from quirelake.llm.stored import store
from quirelake.operators.frames import join_summary, get_parallelism
from quirelake.sources import storage

_TABLES = {
    "references": "doc_id bigint, key binary",
    "counts": "key binary, n_documents bigint",
    "filters": "shard int, tags binary",
}
_SETTINGS = ("min_documents", "min_chars", "n_shards")


@dataclass(frozen=True)
class LineIndex:
    """Index of frequent lines: at least `min_chars` code points, in at least `min_documents` documents.

    `references` lists each document's keys and `counts` holds their exact document frequencies.
    `filters` has one cuckoo filter of frequent keys per shard; a key is added or removed when its
    count crosses the threshold. Choose `n_shards` so that each shard holds at most about ten
    million frequent keys.

    The index is immutable: `insert` and `delete` return a new one, and deleting the inserted
    documents restores the previous results.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_documents: int
    min_chars: int
    n_shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = 10,
        min_chars: int = 1,
        n_shards: int | None = None,
    ) -> "LineIndex":
        """Create an empty index, by default with one shard per shuffle partition."""
        if min_documents < 1:
            raise ValueError("min_documents must be at least 1")
        tables = [
            spark.createDataFrame([], schema).limit(0) for schema in _TABLES.values()
        ]
        return cls(
            *tables, min_documents, min_chars, n_shards or get_parallelism(tables[0])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by `save`."""
        tables = [
            spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in _TABLES.items()
        ]
        return cls(*tables, **storage.read_json(spark, f"{path}/settings.json"))

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last as the commit marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {name: getattr(self, name) for name in _SETTINGS}
        storage.create_json(self.counts.sparkSession, f"{path}/settings.json", settings)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of `docs` to the index. Inserts are idempotent.

        Rows with the same id, including null, count as one document. To replace a document's text,
        delete it first.
        """
        min_chars = self.min_chars

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = _split_lines(batch["text"])
                doc_ids = batch["doc_id"].take(lines.value_parent_indices())
                keys = _hash_lines(lines.flatten(), min_chars)
                yield pa.record_batch({"doc_id": doc_ids, "key": keys}).filter(
                    keys.is_valid()
                )

        doc_keys = (
            blocks.select_id_and_text(docs)
            .mapInArrow(extract_keys, _TABLES["references"])
            .distinct()
        )
        new_refs = store(
            join_summary(doc_keys, self.references, ["doc_id", "key"], "left_anti")
        )
        return self._recount(new_refs, 1, self.references.union(new_refs))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by `doc_id`. Unknown ids are ignored."""
        ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
        deleted_refs = join_summary(self.references, ids, ["doc_id"], "left_semi")
        return self._recount(
            deleted_refs,
            -1,
            store(join_summary(self.references, ids, ["doc_id"], "left_anti")),
        )

    def frequent_keys(self) -> DataFrame:
        """Return the keys of the lines that `clean` removes."""
        return self.counts.filter(F.col("n_documents") >= self.min_documents).select(
            "key"
        )

    def _recount(
        self, changed_refs: DataFrame, sign: int, references: DataFrame
    ) -> "LineIndex":
        previous_counts = self.counts.select(
            "key", "n_documents", F.col("n_documents").alias("before")
        )
        counts = store(
            previous_counts.union(changed_refs.select("key", F.lit(sign), F.lit(0)))
            .groupBy("key")
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("before").alias("before"),
            )
        )
        is_frequent, was_frequent = (
            F.col(name) >= self.min_documents for name in ("n_documents", "before")
        )
        crossings = counts.filter(is_frequent != was_frequent).select(
            "key", is_frequent.alias("enters")
        )
        counts = counts.filter(F.col("n_documents") > 0).drop("before")
        index = replace(self, references=references, counts=counts)
        return replace(
            index, filters=index._regrown(self._applied(self.filters, crossings))
        )

    def _applied(self, filters: DataFrame, crossings: DataFrame) -> DataFrame:
        by_shard = crossings.withColumn("shard", _shard_id(self.n_shards)).groupBy(
            "shard"
        )
        cogrouped = filters.groupBy("shard").cogroup(by_shard)
        return store(cogrouped.applyInArrow(_update_filter, _TABLES["filters"]))

    def _regrown(self, filters: DataFrame) -> DataFrame:
        """Rebuild overflowed filters from the exact counts."""
        full_shards = filters.filter(F.col("tags").isNull()).select("shard")
        if full_shards.isEmpty():
            return filters
        keys = self.frequent_keys().join(
            full_shards, _shard_id(self.n_shards) == F.col("shard"), "left_semi"
        )
        return self._applied(filters.dropna(), keys.withColumn("enters", F.lit(True)))

    def clean(
        self, docs: DataFrame, block_bytes: int = blocks.BLOCK_BYTES
    ) -> DataFrame:
        """Remove frequent lines from `text`, and add `n_lines` and the `dropped` line numbers.

        The documents need not be in the index. A null or empty text counts as one empty line, and
        a text with all lines removed becomes empty. No rows are dropped. Other columns pass
        through unless their name collides with an added column.
        """
        min_chars = self.min_chars
        added_cols = {"n_lines": "bigint", "dropped": "array<int>"}
        retained_cols = [
            name for name in docs.columns if name.lower() not in added_cols
        ]
        alias_to_name = {
            f"carried_{i}": name
            for i, name in enumerate(retained_cols)
            if name.lower() != "text"
        }
        passthrough_cols = (
            _quoted_column(name).alias(alias) for alias, name in alias_to_name.items()
        )
        rows = blocks.select_id_and_text(docs, *passthrough_cols)
        corpus, route = blocks.partition_into_blocks(rows, block_bytes)
        frequent_keys = self._suspects(corpus, route).join(
            self.frequent_keys(), "key", "left_semi"
        )

        def drop_lines(payloads: pa.Table, keys: pa.Table) -> pa.Table:
            return _remove_frequent_lines(
                blocks.deserialize_records(payloads), keys["key"], min_chars
            )

        schema = rows.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in added_cols.items()}
        ).schema
        cleaned = corpus.cogroup(frequent_keys.groupBy("block")).applyInArrow(
            drop_lines, schema
        )
        name_to_alias = {name: alias for alias, name in alias_to_name.items()}
        restored_cols = (
            F.col(name_to_alias.get(name, "text")).alias(name) for name in retained_cols
        )
        return cleaned.select(*restored_cols, *added_cols)

    def _suspects(self, corpus: GroupedData, block_route: blocks.Route) -> DataFrame:
        """Return each block's candidate keys: the distinct keys that match their shard's filter.

        Filters are replicated across enough tasks that each probes about one block's worth of keys.
        """
        min_chars = self.min_chars
        n_shards = self.n_shards
        n_replicas = math.ceil(block_route.n_addresses / n_shards)
        route = blocks.Route.to(n_shards * n_replicas)

        def build_requests(key, payloads):
            lines = _split_lines(blocks.deserialize_records(payloads)["text"])
            keys = _hash_lines(lines.flatten(), min_chars).drop_null().unique()
            shards = arrays.flatten_bytes(keys)[0].view(">u4")[::4] % n_shards
            records = pa.table({"block": pa.repeat(key[0], len(keys)), "key": keys})
            return route.pack(
                records, shards * n_replicas + key[0].as_py() % n_replicas
            )

        def probe_filter(payloads: pa.Table, filters: pa.Table) -> pa.Table:
            if not payloads.num_rows or not filters.num_rows:
                return pa.schema(
                    {"block": pa.int32(), "key": pa.binary()}
                ).empty_table()
            records = blocks.deserialize_records(payloads)
            cuckoo_filter = CuckooFilter.from_bytes(filters["tags"][0].as_py())
            return records.filter(
                cuckoo_filter.contains(_to_filter_keys(records["key"]))
            )

        first_replica = F.col("shard") * n_replicas
        replicas = self.filters.withColumn(
            "copy", F.explode(F.sequence(first_replica, first_replica + n_replicas - 1))
        )
        requests = route.deliver(corpus.applyInArrow(build_requests, blocks.PARCELS))
        with_filters = requests.cogroup(replicas.groupBy("copy"))
        return with_filters.applyInArrow(probe_filter, "block int, key binary")


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _split_lines(texts: arrays.Values) -> pa.ListArray:
    return pc.split_pattern(arrays.combine_chunks(texts), "\n")


def _hash_lines(lines: pa.Array, min_chars: int) -> pa.Array:
    """Return each line's key, or null if the normalized line is shorter than `min_chars`."""
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    digests = [
        xxhash.xxh3_128_digest(line)
        for line in normalized.cast(pa.binary()).to_pylist()
    ]
    return pa.array(
        digests, pa.binary(), mask=pc.utf8_length(normalized).to_numpy() < min_chars
    )


def _shard_id(n_shards: int) -> Column:
    """Compute the shard id from the first four bytes of `key`."""
    return (
        F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("bigint") % n_shards
    ).cast("int")


def _to_filter_keys(keys: arrays.Values) -> np.ndarray:
    """Extract the last eight bytes of each line key as its cuckoo filter key."""
    return arrays.flatten_bytes(keys)[0].view("<u8")[1::2]


def _update_filter(key, stored, crossings):
    """Apply key inserts and deletes to a shard's filter. `tags` is null if the filter overflows."""
    keys = _to_filter_keys(crossings["key"])
    is_insert = crossings["enters"].to_numpy().astype(bool)
    if stored.num_rows:
        cuckoo_filter = CuckooFilter.from_bytes(stored["tags"][0].as_py())
        cuckoo_filter.remove(keys[~is_insert])
        tags = cuckoo_filter.to_bytes() if cuckoo_filter.add(keys[is_insert]) else None
    else:
        tags = CuckooFilter.of(keys[is_insert]).to_bytes()
    return pa.table(
        {"shard": pa.repeat(key[0], 1), "tags": pa.array([tags], pa.binary())}
    )


def _remove_frequent_lines(
    docs: pa.Table, frequent_keys: arrays.Values, min_chars: int
) -> pa.Table:
    doc_lines = _split_lines(docs["text"])
    lines = doc_lines.flatten()
    n_lines = doc_lines.value_lengths().to_numpy().astype(np.int64)
    is_frequent = pc.is_in(
        _hash_lines(lines, min_chars), arrays.combine_chunks(frequent_keys)
    ).to_numpy(zero_copy_only=False)
    offsets = arrays.sizes_to_offsets(n_lines)
    dropped_offsets = arrays.sizes_to_offsets(is_frequent)[offsets]
    text = pc.binary_join(
        arrays.to_list_array(lines.filter(~is_frequent), offsets - dropped_offsets),
        "\n",
    )
    dropped = arrays.to_list_array(
        arrays.concat_ranges(0, n_lines)[is_frequent].astype(np.int32), dropped_offsets
    )
    docs = docs.set_column(docs.column_names.index("text"), "text", text)
    return docs.append_column("n_lines", pa.array(n_lines)).append_column(
        "dropped", dropped
    )

"""Apply micro-batches to keyed lake tables exactly once, at a cost proportional to batch size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quirelake.functions import variants
from quirelake.sources.inputs import repartition_small_scan
from quirelake.sources.lake import Lake, Table
from quirelake.sources.scratch import scratch_scope

# Compact after MIN_APPENDS appends only if they have at least doubled the row count, which limits
# write amplification. Always compact after MAX_APPENDS appends to keep reads fast.
MIN_APPENDS = 8
MAX_APPENDS = 256


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one logical row per key, where `fold` merges rows that share a key.

    Merging on write would rewrite the whole table, so each batch's pre-aggregated rows are
    appended instead. Readers merge the appends, and the table is periodically compacted.
    `fold` must therefore be associative and commutative; it is None if no key is ever added
    twice. State is kept in the table rather than in Spark's state store, so late data is never
    dropped.
    """

    table: Table
    schema: str
    fold: Callable[[DataFrame], DataFrame] | None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch was committed, as when a stream stops before checkpointing."""
        last_batch_id = self.table.version().properties.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.table.path} is ahead of the checkpoint of its stream"
            )
        return batch_id == last_batch_id

    def add(self, aggregated_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's pre-aggregated rows atomically with its id, then compact if needed."""
        if self.has_batch(batch_id):
            return
        self.table.append(aggregated_df, batch_id=batch_id)
        base_write, *appends = self.table.version().writes
        has_doubled = sum(write.n_rows for write in appends) >= base_write.n_rows
        if len(appends) >= (MIN_APPENDS if has_doubled else MAX_APPENDS):
            self.table.overwrite(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self.table.read_or_empty(self.schema).select(
            *StructType.fromDDL(self.schema).names
        )
        return self.fold(df) if self.fold else df


def start_batch_consumer(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, resuming from the named consumer's checkpoint.

    Progress is checkpointed only after `process_batch` returns, so a failed write fails its batch.
    Without an `interval`, this blocks until all available data is processed. With one, such as
    '5 seconds', it returns the running query.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(repartition_small_scan(batch_df), batch_id)

    variants.allow_duplicate_json_keys(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(run_batch)
    writer = writer.option("checkpointLocation", lake.path(f"checkpoints/{name}"))
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query

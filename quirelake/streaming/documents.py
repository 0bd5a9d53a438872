"""Update search document tables from change data capture (CDC) topics.

Each document stores the ordering columns of its latest change, and deletes leave tombstones.
An older message that arrives late or is redelivered therefore cannot overwrite a document or
restore a deleted one, regardless of batch boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quirelake.operators import changes
from quirelake.operators.changes import CHANGE_ORDER, MESSAGE_KEY
from quirelake.operators.embedding import Encoder, HashingEncoder, with_embeddings
from quirelake.operators.merge import last_per_key
from quirelake.plans.runs import run_concurrently
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize
from quirelake.streaming.sinks import MergeOnReadTable, start_batch_consumer

_MESSAGE_SCHEMA = "topic string, partition int, offset bigint"
_CHANGE_SCHEMA = (
    "timestamp timestamp_ntz, partition int, offset bigint, deleted boolean"
)


@dataclass(frozen=True)
class DocumentIndex:
    """A document table, its source topic, and its {text column: embedding column} mapping."""

    name: str
    topic: str
    key: str
    columns: str
    read_changes: Callable[[DataFrame], DataFrame]
    embedded: Mapping[str, str] = field(default_factory=dict)

    def state(self, lake: Lake) -> MergeOnReadTable:
        """Return the table of the latest change per key, including tombstones."""
        schema = f"{_CHANGE_SCHEMA}, {self.columns}"
        keep_latest = partial(last_per_key, keys=[self.key], order=CHANGE_ORDER)
        return MergeOnReadTable(lake[f"indexes/{self.name}"], schema, keep_latest)

    def rejects(self, lake: Lake) -> MergeOnReadTable:
        """Return the dead-letter table that references messages with a null document key."""
        table = lake[f"rejected_changes/{self.name}"]
        return MergeOnReadTable(table, _MESSAGE_SCHEMA, _deduplicate_messages)

    def documents(self, lake: Lake) -> DataFrame:
        """Return the current documents, excluding deleted ones."""
        return (
            self.state(lake)
            .read()
            .filter(~F.col("deleted"))
            .drop("deleted", *CHANGE_ORDER)
        )

    def apply(
        self, lake: Lake, messages: DataFrame, batch_id: int, encoder: Encoder
    ) -> None:
        """Apply one micro-batch, embedding and writing only its latest change per key."""
        parsed_df = self.read_changes(messages.filter(F.col("topic") == self.topic))
        # Group null-key changes by message, so none are dropped and they do not form a hot key.
        fallback_key = F.when(F.col(self.key).isNull(), F.struct(*MESSAGE_KEY))
        tagged_df = parsed_df.withColumn("keyless", fallback_key).drop("topic")
        latest_df = materialize(
            last_per_key(tagged_df, [self.key, "keyless"], CHANGE_ORDER)
        )

        def write_documents() -> None:
            valid_df = latest_df.filter(F.col(self.key).isNotNull()).drop("keyless")
            if self.embedded:
                valid_df = with_embeddings(valid_df, self.embedded, encoder)
            self.state(lake).add(valid_df, batch_id)

        rejected_df = latest_df.filter(F.col(self.key).isNull()).select("keyless.*")
        write_rejects = partial(self.rejects(lake).add, rejected_df, batch_id)
        run_concurrently(messages.sparkSession, write_documents, write_rejects)


def file_index(fields: Mapping[str, str] = changes.FILE_FIELDS) -> DocumentIndex:
    """Build the file index from {column: type} `fields`, which must include id, title, content."""
    columns = ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
    return DocumentIndex(
        name="files",
        topic=changes.FILES_TOPIC,
        key="id",
        columns=f"{columns}, vector_title array<float>, vector_content array<float>",
        read_changes=partial(changes.file_changes, fields=fields),
        embedded={"title": "vector_title", "content": "vector_content"},
    )


FILES = file_index()
QUERIES = DocumentIndex(
    name="queries",
    topic=changes.LOGS_TOPIC,
    key="id",
    columns="""
        id string, owner_id bigint, query string, created_at string, accepted boolean,
        recommendation string, query_vector array<float>""",
    read_changes=changes.query_changes,
    embedded={"query": "query_vector"},
)
COMPANIES = DocumentIndex(
    name="companies",
    topic=changes.COMPANIES_TOPIC,
    key="company_id",
    columns="company_id string, name string, capital double, city string, category string",
    read_changes=changes.company_changes,
)
INDEXES = {index.name: index for index in (FILES, QUERIES, COMPANIES)}


def consume_changes(
    messages: DataFrame,
    lake: Lake,
    indexes: Sequence[DocumentIndex] = (FILES, QUERIES),
    encoder: Encoder = HashingEncoder(),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of CDC messages to the given indexes. Other topics are ignored."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tasks = (
            partial(index.apply, lake, batch_df, batch_id, encoder) for index in indexes
        )
        run_concurrently(batch_df.sparkSession, *tasks)

    filtered_df = messages.filter(
        F.col("topic").isin([index.topic for index in indexes])
    )
    return start_batch_consumer(
        filtered_df,
        lake,
        "_".join(sorted(index.name for index in indexes)),
        process_batch,
        interval,
    )


def route_log(lake: Lake) -> MergeOnReadTable:
    """Return the audit table, with one row per delivered message: its route or skip reason."""
    schema = f"{_MESSAGE_SCHEMA}, index_name string, op string, outcome string"
    return MergeOnReadTable(lake["change_routes"], schema, _deduplicate_messages)


def audit_routes(
    messages: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write routing outcomes to `route_log`. Malformed messages are recorded and never raise."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        route_log(lake).add(
            _deduplicate_messages(changes.route_messages(batch_df)), batch_id
        )

    return start_batch_consumer(
        messages, lake, "change_routes", process_batch, interval
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop exact duplicates. This suffices because redelivered messages yield identical rows."""
    return messages.distinct()

"""Parse change data capture (CDC) messages into keyed document changes, in batch or streaming mode.

A message's value is a JSON envelope whose payload has `op`, `before` and `after`. Each
`*_changes` function returns the message metadata, the document key, `deleted`, and the document
columns. The key is null if the change does not identify a document.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions import variants
from quirelake.operators.frames import with_column_computed_once

FILES_TOPIC = "postgres.public.files"
LOGS_TOPIC = "postgres.public.logs"
COMPANIES_TOPIC = "mysql.registry.companies"
INDEX_OF_TOPIC = {FILES_TOPIC: "files", LOGS_TOPIC: "queries"}

MESSAGE_KEY = ("topic", "partition", "offset")
CHANGE_ORDER = ("timestamp", "partition", "offset")
RECOMMENDATION_ACTION = "ai_recommendation"

_CHANGE_COLUMNS = ("topic", *CHANGE_ORDER, "deleted")
FILE_FIELDS = {
    "id": "bigint",
    "title": "string",
    "file_path": "string",
    "file_type": "string",
    "file_size": "bigint",
    "topic_id": "int",
    "owner_id": "bigint",
    "content": "string",
    "created_at": "string",
}
_COMPANY_FIELDS = {
    "name": "string",
    "capital": "double",
    "city": "string",
    "category": "string",
}


def decode(messages: DataFrame) -> DataFrame:
    """Add `envelope` (null unless the value is valid JSON), `op`, `deleted` and `row`.

    `row` is the row image: `before` for a delete, otherwise `after`.
    """
    variants.allow_duplicate_json_keys(messages.sparkSession)
    envelope = F.col("envelope")
    before, after = (
        variants.at(envelope, f"$.payload.{image}") for image in ("before", "after")
    )
    return (
        with_column_computed_once(
            messages, "envelope", _parse_json_bytes(F.col("value"))
        )
        .withColumn("op", variants.extract_as_text(envelope, "$.payload.op"))
        .withColumn("deleted", F.col("op").eqNullSafe("d"))
        .withColumn("row", F.when(F.col("deleted"), before).otherwise(after))
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Return the target search index, operation and routing outcome for each message."""
    index_by_topic = F.create_map(
        *(F.lit(name) for pair in INDEX_OF_TOPIC.items() for name in pair)
    )
    index_name = F.try_element_at(index_by_topic, F.col("topic"))
    outcome = (
        F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "empty")
        .when(F.col("envelope").isNull(), "not_json")
        .when(index_name.isNull(), "other_topic")
        .when(F.col("deleted"), "delete")
        .when(variants.has_fields(F.col("row")), "upsert")
        .otherwise("no_after")
    )
    return decode(messages).select(
        *MESSAGE_KEY, index_name.alias("index_name"), "op", outcome.alias("outcome")
    )


def file_changes(
    messages: DataFrame, fields: Mapping[str, str] = FILE_FIELDS
) -> DataFrame:
    """Extract file document changes, keyed by `id`. `fields` maps source columns to their types."""
    changes = _decode_row_changes(messages).select(*_CHANGE_COLUMNS, *_fields(fields))
    return changes.fillna({"content": ""})


def query_changes(messages: DataFrame) -> DataFrame:
    """Extract changes to AI recommendation query documents, keyed by `id`.

    The id is the `hash_id` in the log row's details, falling back to the row's own `hash_id`.
    Upserts without details are dropped.
    """
    row, details = F.col("row"), F.col("details")
    action = variants.extract_as_text(row, "$.action")
    recommendation_logs = _decode_row_changes(messages).filter(
        action == RECOMMENDATION_ACTION
    )
    with_details = with_column_computed_once(
        recommendation_logs, "details", variants.extract_nested_json(row, "$.details")
    )
    with_response = with_column_computed_once(
        with_details, "response", variants.extract_nested_json(details, "$.ml_response")
    )
    is_object = variants.field_count(F.col("response")).isNotNull()
    segment = variants.at(details, "$.segment_name")
    return with_response.filter(F.col("deleted") | variants.has_fields(details)).select(
        *_CHANGE_COLUMNS,
        F.coalesce(
            *(
                variants.extract_as_text(source, "$.hash_id")
                for source in (details, row)
            )
        ).alias("id"),
        variants.at(row, "$.user_id", "bigint").alias("owner_id"),
        F.when(segment.isNull(), "")
        .otherwise(segment.try_cast("string"))
        .alias("query"),
        variants.extract_as_text(row, "$.created_at").alias("created_at"),
        F.lit(False).alias("accepted"),
        F.when(is_object, F.to_json("response")).alias("recommendation"),
    )


def company_changes(messages: DataFrame) -> DataFrame:
    """Extract company registry changes, keyed by the `company_id` in the message key.

    A tombstone (a message with a null value) is treated as a delete.
    """
    decoded = decode(messages).withColumn(
        "deleted", F.col("deleted") | F.col("value").isNull()
    )
    return decoded.filter(F.col("deleted") | variants.has_fields(F.col("row"))).select(
        *_CHANGE_COLUMNS,
        variants.extract_as_text(
            _parse_json_bytes(F.col("key")), "$.payload.company_id"
        ).alias("company_id"),
        *_fields(_COMPANY_FIELDS),
    )


def _decode_row_changes(messages: DataFrame) -> DataFrame:
    return decode(messages).filter(F.col("deleted") | variants.has_fields(F.col("row")))


def _fields(field_types: dict[str, str]) -> list[Column]:
    row = F.col("row")
    return [
        variants.at(row, f"$.{name}", dtype).alias(name)
        for name, dtype in field_types.items()
    ]


def _parse_json_bytes(content: Column) -> Column:
    return variants.parse_json(variants.decode_utf8(content))

"""Helpers for reading semi-structured JSON with Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quirelake.functions.arrays import let


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure `parse_json` to accept duplicate object keys, keeping the last value.

    Spark only exposes this as a session config, so every operator that parses JSON calls this.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """Parse a string containing exactly one JSON value, returning null for any other input.

    Spark ignores content after the first value, so it would parse '503 retry later' as a number.
    Wrapping the input in a two-element array forces Spark to consume all of it. The second element
    is a sentinel: the input's own digest, which the input cannot feasibly contain.
    """

    def parse_with_sentinel(raw_json: Column, digest: Column) -> Column:
        wrapped = F.try_parse_json(
            F.concat(F.lit("["), raw_json, F.lit(',"'), digest, F.lit('"]'))
        )
        return let(
            wrapped,
            lambda arr: F.when(extract_as_text(arr, "$[1]") == digest, at(arr, "$[0]")),
        )

    return let(
        text,
        lambda raw_json: let(
            F.md5(raw_json), lambda digest: parse_with_sentinel(raw_json, digest)
        ),
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if invalid."""
    return F.try_validate_utf8(content.cast("string"))


def at(value: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at `path`, or null if it is missing or cannot be cast to `data_type`."""
    return F.try_variant_get(value, path, data_type)


def extract_as_text(value: Column, path: str) -> Column:
    """Return the value at `path` as a string.

    JSON strings are decoded, nulls stay null, and other values are serialized as JSON.
    """
    return at(value, path, "string")


def extract_string(value: Column, path: str) -> Column:
    """Return the value at `path` if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(at(value, path)) == "STRING", extract_as_text(value, path)
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for other types, even numeric strings or booleans."""
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, value.try_cast("double"))


def extract_nested_json(value: Column, path: str) -> Column:
    """Parse the JSON at `path`, whether it is nested directly or encoded as a string."""
    return parse_json(extract_as_text(value, path))


def field_count(value: Column) -> Column:
    """Return the number of fields in a JSON object, or null for any other value."""
    return F.array_size(F.map_keys(value.try_cast("map<string,variant>")))


def has_fields(value: Column) -> Column:
    """Check whether a value is a non-empty JSON object. Never returns null."""
    return F.coalesce(field_count(value), F.lit(0)) > 0

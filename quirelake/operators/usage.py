"""Usage reports over the file catalog, the application logs and disk readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions import variants
from quirelake.functions.dates import truncate_to_seconds
from quirelake.functions.text import hash_key
from quirelake.operators.frames import with_column_computed_once

KEYWORD_SEARCH = "full_search"
AI_SEARCH = "full_search_ai"
PREVIEW = "preview_file"

# Report display labels: local storage, used space and free space.
LOCAL_LABEL = "本地"
USED_LABEL = "已使用"
FREE_LABEL = "未使用"

_SMALL_INT_PATTERN = r"^(0|[1-9][0-9]{0,3})\z"


def parse_searches(logs: DataFrame, action: str = KEYWORD_SEARCH) -> DataFrame:
    """Parse the logs into one (keyword, failed, created_at) row per search.

    The keyword is the first element of the query array, or the query itself if it is a string, and
    null if neither is a string. An empty query id marks a failed search.
    """
    details = F.col("details")
    keyword = F.coalesce(
        variants.extract_string(details, "$.search_query[0]"),
        variants.extract_string(details, "$.search_query"),
    )
    return (
        parse_log_events(logs, action)
        .filter(variants.extract_as_text(details, "$.search_query").isNotNull())
        .select(
            keyword.alias("keyword"),
            variants.extract_as_text(details, "$.query_id")
            .eqNullSafe("")
            .alias("failed"),
            "created_at",
        )
    )


def to_search_counts(logs: DataFrame, action: str = KEYWORD_SEARCH) -> DataFrame:
    """Convert each search to a row with a count of 1, in the schema `fold_tallies` aggregates."""
    return parse_searches(logs, action).select(
        "keyword",
        F.lit(1).cast("bigint").alias("n_searches"),
        F.col("failed").cast("bigint").alias("n_failed"),
        F.col("created_at").alias("last_searched"),
    )


def fold_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate search counts by keyword. Partial results can be re-aggregated in any order."""
    return tallies.groupBy("keyword").agg(
        F.sum("n_searches").alias("n_searches"),
        F.sum("n_failed").alias("n_failed"),
        F.max("last_searched").alias("last_searched"),
    )


def top_keywords(tallies: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most searched keywords, excluding plain integers from 0 to 9999."""
    return (
        tallies.groupBy("keyword")
        .agg(F.sum("n_searches").alias("n"))
        .filter(~F.col("keyword").rlike(_SMALL_INT_PATTERN))
        .orderBy(F.desc("n"), "keyword")
        .limit(k)
    )


def search_outcomes(tallies: DataFrame) -> DataFrame:
    """Count successful and failed searches."""
    totals = tallies.agg(
        F.sum(F.col("n_searches") - F.col("n_failed")).alias("found"),
        F.sum("n_failed").alias("failed"),
    )
    return totals.unpivot([], None, "outcome", "n").filter(F.col("n") > 0)


def get_failed_keywords(tallies: DataFrame) -> DataFrame:
    """Return the distinct keywords with at least one search that had no results."""
    failed = tallies.filter((F.col("n_failed") > 0) & F.col("keyword").isNotNull())
    return failed.select("keyword").distinct()


def parse_ai_searches(logs: DataFrame) -> DataFrame:
    """Return one row per AI search with the user, the query if it is a string, and the result title."""
    details = F.col("details")
    return parse_log_events(logs, AI_SEARCH).select(
        "user_id",
        variants.extract_string(details, "$.search_query").alias("keyword"),
        variants.extract_as_text(details, "$.search_query")
        .isNotNull()
        .alias("has_query"),
        variants.extract_as_text(
            variants.extract_nested_json(details, "$.ml_response"), "$.title"
        ).alias("title"),
    )


def count_ai_queries(ai_searches: DataFrame) -> DataFrame:
    """Count occurrences of each full query in the output of `parse_ai_searches`."""
    return (
        ai_searches.filter(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count("*").alias("n"))
    )


def count_ai_results(ai_searches: DataFrame) -> DataFrame:
    """Count `parse_ai_searches` results per user and title, and add a hashed report key."""
    counts = (
        ai_searches.filter(F.col("title").isNotNull())
        .groupBy("user_id", "title")
        .agg(F.count_if("has_query").alias("n_results"))
    )
    return counts.select(
        hash_key(F.col("user_id"), F.col("title")).alias("hash_id"), "*"
    )


def parse_preview_events(logs: DataFrame) -> DataFrame:
    """Parse each preview's user, file, origin and time. Malformed details give null file columns."""
    details = F.col("details")
    bucket = variants.extract_as_text(details, "$.bucket")
    return parse_log_events(logs, PREVIEW).select(
        F.col("id").alias("log_id"),
        F.col("user_id").cast("string"),
        "action",
        variants.extract_as_text(details, "$.file_name").alias("file_name"),
        variants.extract_as_text(details, "$.file_type").alias("file_type"),
        F.when(bucket == "raw", LOCAL_LABEL).otherwise(bucket).alias("origin"),
        "created_at",
    )


def file_type_usage(files: DataFrame) -> DataFrame:
    """Return the file count and total size in whole kilobytes for each file type."""
    return _aggregate_usage(files.filter(F.col("file_type").isNotNull()), "file_type")


def compute_catalog_totals(files: DataFrame) -> DataFrame:
    """Return a single row with the total file count and size in whole kilobytes."""
    return _aggregate_usage(files)


def build_file_facts(files: DataFrame) -> DataFrame:
    """Build a fact table with one row per file and a count of 1 for reporting tools to sum."""
    return files.select(
        F.col("id").alias("file_id"),
        "file_type",
        "file_size",
        F.col("title").alias("file_name"),
        truncate_to_seconds(F.col("created_at")).alias("created_at"),
        F.lit(1).alias("n"),
    )


def unpivot_storage_readings(readings: DataFrame) -> DataFrame:
    """Unpivot each disk reading into used and free rows; `is_latest` flags the latest reading."""
    sort_key = F.struct("read_at", "file_name")
    value_columns = [
        F.col("used_disk_gb").alias(USED_LABEL),
        F.col("free_disk_gb").alias(FREE_LABEL),
    ]
    return (
        readings.withColumn(
            "is_latest", sort_key == readings.agg(F.max(sort_key)).scalar()
        )
        .unpivot(["file_name", "read_at", "is_latest"], value_columns, "label", "gb")
        .select("file_name", "label", "gb", "read_at", "is_latest")
    )


def parse_log_events(logs: DataFrame, *actions: str) -> DataFrame:
    """Filter logs to the given actions and parse `details` as a variant (null for invalid JSON)."""
    variants.allow_duplicate_json_keys(logs.sparkSession)
    events = logs.filter(F.col("action").isin(*actions))
    return with_column_computed_once(
        events, "details", variants.parse_json(F.col("details"))
    )


def _aggregate_usage(files: DataFrame, *keys: str) -> DataFrame:
    total_bytes = F.coalesce(F.sum(F.col("file_size").cast("decimal(19,0)")), F.lit(0))
    size_kb = F.floor(total_bytes / 1024).cast("bigint")
    return files.groupBy(*keys).agg(F.count("*").alias("n"), size_kb.alias("size_kb"))

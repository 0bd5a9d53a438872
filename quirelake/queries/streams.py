"""Queries that run a streaming job over all available input and return its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.operators.bronze import current_papers
from quirelake.operators.embedding import Encoder, HashingEncoder
from quirelake.operators.usage import KEYWORD_SEARCH
from quirelake.queries.network import COAUTHOR_EDGES_SQL
from quirelake.queries.usage import SEARCHES
from quirelake.sources.inputs import read_input
from quirelake.sources.lake import Lake
from quirelake.sources.pages import HARVEST_FOLDER
from quirelake.streaming import aggregates, documents
from quirelake.streaming.documents import COMPANIES, FILES, QUERIES, DocumentIndex
from quirelake.streaming.sources import create_backfill_stream, read_input_stream

BACKFILL_BATCHES = 3

# SQL fragments: deduplicated, decoded CDC messages, and a filter for the latest change per key.
MESSAGES = """(
    SELECT *, envelope ->> '$.payload.op' AS op, op IS NOT DISTINCT FROM 'd' AS deleted,
           json_extract(envelope, if(deleted, '$.payload.before', '$.payload.after')) AS changed
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS envelope
          FROM (SELECT DISTINCT * FROM change_messages)))"""
_IS_LATEST_NOT_DELETED = """NOT deleted AND 1 = row_number() OVER (
    PARTITION BY topic, doc_id ORDER BY timestamp DESC, partition DESC, "offset" DESC)"""


def change_decode_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CDC message with its routing destination or skip reason."""
    lake = Lake.fresh(spark)
    documents.audit_routes(read_input_stream(spark, data_dir, "change_messages"), lake)
    return documents.route_log(lake).read()


CHANGE_DECODE_ROUTE_SQL = f"""
    SELECT topic, partition, "offset",
           CASE topic WHEN 'postgres.public.files' THEN 'files'
                      WHEN 'postgres.public.logs' THEN 'queries' END AS index_name,
           op,
           CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN envelope IS NULL THEN 'not_json' WHEN index_name IS NULL THEN 'other_topic'
                WHEN deleted THEN 'delete' WHEN len(json_keys(changed)) > 0 THEN 'upsert'
                ELSE 'no_after' END AS outcome
    FROM {MESSAGES}"""


def change_file_documents(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Return the search document for each non-deleted file, with title and content embeddings."""
    return FILES.documents(_run_change_consumer(spark, data_dir, [FILES], encoder))


def change_query_documents(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Return the search document for each AI recommendation query, with its embedding."""
    return QUERIES.documents(_run_change_consumer(spark, data_dir, [QUERIES], encoder))


def change_consumer_run(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Update both search indexes from one CDC stream and list each document's latest offset."""
    lake = _run_change_consumer(spark, data_dir, [FILES, QUERIES], encoder)

    def list_documents(index: DocumentIndex, text_col: str) -> DataFrame:
        active_docs = index.state(lake).read().filter(~F.col("deleted"))
        projected = active_docs.select(
            F.lit(index.name), F.col(index.key).cast("string"), text_col, "offset"
        )
        return projected.toDF("index_name", "doc_id", "text", "last_offset")

    return list_documents(FILES, "title").union(list_documents(QUERIES, "query"))


CHANGE_CONSUMER_RUN_SQL = f"""
    SELECT index_name, doc_id, text, "offset" AS last_offset
    FROM (
        SELECT *, 'files' AS index_name, changed ->> '$.id' AS doc_id, changed ->> '$.title' AS text
        FROM {MESSAGES} WHERE topic = 'postgres.public.files'
        UNION ALL
        SELECT * EXCLUDE (details), 'queries',
               coalesce(details ->> '$.hash_id', changed ->> '$.hash_id'),
               if(json_exists(details, '$.segment_name'), details ->> '$.segment_name', '')
        FROM (SELECT *, try_cast(changed ->> '$.details' AS JSON) AS details FROM {MESSAGES})
        WHERE topic = 'postgres.public.logs' AND (changed ->> '$.action') = 'ai_recommendation'
          AND (deleted OR len(json_keys(details)) > 0))
    WHERE doc_id IS NOT NULL QUALIFY {_IS_LATEST_NOT_DELETED}"""


def company_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company registry replicated from its CDC topic."""
    return COMPANIES.documents(
        _run_change_consumer(spark, data_dir, [COMPANIES], HashingEncoder())
    )


COMPANY_MIRROR_STREAM_SQL = f"""
    SELECT doc_id AS company_id, changed ->> '$.name' AS name,
           try_cast(changed ->> '$.capital' AS DOUBLE) AS capital, changed ->> '$.city' AS city,
           changed ->> '$.category' AS category
    FROM (
        SELECT * REPLACE (deleted OR value IS NULL AS deleted),
               try_cast(try(decode(key)) AS JSON) ->> '$.payload.company_id' AS doc_id
        FROM {MESSAGES} WHERE topic = 'mysql.registry.companies')
    WHERE doc_id IS NOT NULL AND (deleted OR len(json_keys(changed)) > 0)
    QUALIFY {_IS_LATEST_NOT_DELETED}"""


def harvest_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert papers from an unordered stream of all harvest pages and return the paper table."""
    lake = Lake.fresh(spark)
    pages = read_input(spark, data_dir, "landed_files").filter(
        F.col("folder") == HARVEST_FOLDER
    )
    aggregates.stream_harvest(_create_backfill_stream(pages, lake, "file_name"), lake)
    return current_papers(aggregates.paper_histories(lake).read()).select(
        "id",
        "title",
        "categories",
        "comments",
        "updated",
        "published",
        "submitter",
        "n_records",
    )


def search_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and failures per keyword from a stream of all keyword search logs."""
    lake = Lake.fresh(spark)
    logs = read_input(spark, data_dir, "activity_logs")
    searches = logs.filter(F.col("action") == KEYWORD_SEARCH)
    searches = searches.select("id", "action", "details", "created_at")
    aggregates.stream_search_counts(_create_backfill_stream(searches, lake, "id"), lake)
    return aggregates.search_counts(lake).read()


SEARCH_COUNTS_STREAM_SQL = f"""
    SELECT keyword, count(*) AS n_searches, count(*) FILTER (failed) AS n_failed,
           max(created_at) AS last_searched
    FROM {SEARCHES} WHERE keyword IS NOT NULL GROUP BY keyword"""


def coauthor_edges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build co-authorship edges incrementally from a stream of all author rows."""
    lake = Lake.fresh(spark)
    authors = read_input(spark, data_dir, "paper_authors")
    aggregates.stream_coauthor_edges(
        _create_backfill_stream(authors.drop("affiliation"), lake, "id"), lake
    )
    return aggregates.coauthor_edges(lake).read()


COAUTHOR_EDGES_STREAM_SQL = COAUTHOR_EDGES_SQL


def _run_change_consumer(
    spark: SparkSession, data_dir: str, indexes: list[DocumentIndex], encoder: Encoder
) -> Lake:
    lake = Lake.fresh(spark)
    messages = read_input_stream(spark, data_dir, "change_messages")
    documents.consume_changes(messages, lake, indexes, encoder)
    return lake


def _create_backfill_stream(
    source_df: DataFrame, lake: Lake, key_col: str
) -> DataFrame:
    return create_backfill_stream(
        source_df, lake.path("inbox"), key_col, BACKFILL_BATCHES
    )

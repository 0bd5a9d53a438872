"""Input table schemas and readers. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "papers": """
        id string, title string, abstract string, updated date, published date, categories string,
        submitter string, comments string, journal_ref string, report_no string""",
    "paper_authors": "id bigint, paper_id string, name string, affiliation string",
    "paper_versions": "id bigint, paper_id string, version string, created timestamp_ntz",
    "landed_files": """
        folder string, file_name string, modified_at timestamp_ntz, size_bytes bigint,
        content binary""",
    "user_accounts": """
        id bigint, realm string, external_uid bigint, user_name string, email string,
        is_active boolean""",
    "forum_posts": """
        post_id bigint, image string, external_uid bigint, life_circle_id bigint,
        original_name string""",
    "stored_files": """
        id bigint, title string, file_path string, file_type string, file_size bigint,
        topic_id int, owner_id bigint, external_uid bigint, life_circle_id bigint, content string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "activity_logs": """
        id bigint, user_id bigint, action string, details string, created_at timestamp_ntz,
        hash_id string, source_db string""",
    "stage_runs": """
        id bigint, run_id string, stage_name string, component string, processed_records int,
        duration_sec double, status string, note string, created_at timestamp_ntz""",
    "change_messages": """
        topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary,
        value binary""",
    "companies": """
        company_id string, name string, owner string, address string, city string,
        district string, capital double, founded timestamp_ntz, category string, tax_items string,
        business_codes string, website string, phone string, cluster int, vector array<double>""",
    "search_requests": """
        request_id bigint, endpoint string, query_text string, page_number int, location string,
        min_year int, max_year int, min_capital double, max_capital double,
        vector array<double>""",
    "impact_measures": """
        id bigint, paper_id string, conference string, n_citations bigint,
        counted_at timestamp_ntz, venue string, kind string, weight double""",
    "word_lexicon": "id bigint, word string, frequency bigint, is_stop boolean",
    "search_phrases": "id bigint, query_text string, created_at timestamp_ntz",
    "mail_events": """
        id bigint, campaign_id bigint, subject string, email string, status string,
        metadata struct<target: string, device: string>, created_at timestamp_ntz""",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A small file is read by a single task, which would otherwise do all the parsing. Scans with
    enough splits or files for all cores are returned unchanged, so large tables are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism)

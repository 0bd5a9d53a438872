"""Usage analytics queries for the file store and its search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal
from quirelake.operators import cleaning, keywords, usage
from quirelake.plans import reports, retention
from quirelake.sources.inputs import read_input, repartition_small_scan
from quirelake.sources.lake import Lake
from quirelake.sources.pages import parse_storage_readings

_EVENTS = "(SELECT * REPLACE (try_cast(details AS JSON) AS details) FROM activity_logs)"
SEARCHES = f"""(
    SELECT created_at, (details ->> '$.query_id') IS NOT DISTINCT FROM '' AS failed,
           CASE 'VARCHAR'
               WHEN json_type(details, '$.search_query') THEN details ->> '$.search_query'
               WHEN json_type(details, '$.search_query[0]') THEN details ->> '$.search_query[0]'
           END AS keyword
    FROM {_EVENTS}
    WHERE action = 'full_search' AND json_type(details, '$.search_query') <> 'NULL')"""
_TOP_KEYWORDS = f"""
    SELECT keyword, count(*) AS n FROM {SEARCHES}
    WHERE {{seen}} AND keyword NOT IN (SELECT range::VARCHAR FROM range(10000))
    GROUP BY keyword ORDER BY n DESC, keyword LIMIT 10"""
_AI_QUERY_COUNTS = f"""
    SELECT details ->> '$.search_query' AS keyword, count(*) AS n FROM {_EVENTS}
    WHERE {{seen}} AND action = 'full_search_ai'
      AND json_type(details, '$.search_query') = 'VARCHAR'
    GROUP BY keyword"""


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most searched keywords, excluding the integers 0 to 9999."""
    return usage.top_keywords(usage.to_search_counts(_read_logs(spark, data_dir)))


TOP_KEYWORDS_SQL = _TOP_KEYWORDS.format(seen="true")


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed keyword searches."""
    return usage.search_outcomes(usage.to_search_counts(_read_logs(spark, data_dir)))


SEARCH_OUTCOMES_SQL = f"""
    SELECT if(failed, 'failed', 'found') AS outcome, count(*) AS n FROM {SEARCHES} GROUP BY ALL"""


def failed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords with no search results, which indicate content gaps."""
    return usage.get_failed_keywords(
        usage.to_search_counts(_read_logs(spark, data_dir))
    )


FAILED_KEYWORDS_SQL = f"""
    SELECT DISTINCT keyword FROM {SEARCHES} WHERE failed AND keyword IS NOT NULL"""


def ai_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count AI searches by full query text."""
    return usage.count_ai_queries(usage.parse_ai_searches(_read_logs(spark, data_dir)))


AI_QUERY_COUNTS_SQL = _AI_QUERY_COUNTS.format(seen="true")


def ai_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count AI search results by user and title."""
    return usage.count_ai_results(usage.parse_ai_searches(_read_logs(spark, data_dir)))


AI_RESULT_COUNTS_SQL = f"""
    SELECT sha256(concat(user_id, '_', title)) AS hash_id, user_id, title, count(query) AS n_results
    FROM (
        SELECT user_id, details ->> '$.search_query' AS query,
               try_cast(details ->> '$.ml_response' AS JSON) ->> '$.title' AS title
        FROM {_EVENTS} WHERE action = 'full_search_ai')
    WHERE title IS NOT NULL GROUP BY user_id, title"""


def keyword_report_upsert(
    spark: SparkSession, data_dir: str, first_run_at: date = date(2025, 2, 1)
) -> DataFrame:
    """Return the keyword report after upserting from logs before `first_run_at`, then all logs."""
    lake = Lake.fresh(spark)
    logs = _read_logs(spark, data_dir)
    initial_logs = logs.filter(F.col("created_at") < timestamp_literal(first_run_at))
    for run_number, batch in enumerate([initial_logs, logs], start=1):
        search_counts = usage.to_search_counts(batch)
        ai_searches = usage.parse_ai_searches(batch)
        reports.upsert_keywords(lake, search_counts, ai_searches, run_number)
    return reports.get_report_table(lake, "keywords").read()


# Expected output of `keyword_report_upsert`, excluding the generated IDs.
KEYWORD_REPORT_WITHOUT_IDS = f"""
    SELECT keyword, arg_max(n, turn) AS n, min(run) AS first_run
    FROM (
        SELECT 1 AS run, 1 AS turn, * FROM ({_TOP_KEYWORDS})
        UNION ALL SELECT 1, 2, * FROM ({_AI_QUERY_COUNTS})
        UNION ALL SELECT 2, 3, * FROM ({TOP_KEYWORDS_SQL})
        UNION ALL SELECT 2, 4, * FROM ({AI_QUERY_COUNTS_SQL}))
    GROUP BY keyword""".format(seen="created_at < DATE '2025-02-01'")


def search_keyword_extraction(
    spark: SparkSession, data_dir: str, k: int = 200
) -> DataFrame:
    """Return the top k word cloud terms by TF-IDF from Chinese and Latin-script queries."""
    return keywords.cloud_keywords(
        keywords.count_logged_queries(_read_logs(spark, data_dir)), k
    )


def search_phrase_keywords(
    spark: SparkSession, data_dir: str, k: int = 200
) -> DataFrame:
    """Tokenize forum searches using a dictionary and return the top k terms by TF-IDF."""
    phrases, lexicon = (
        read_input(spark, data_dir, t) for t in ("search_phrases", "word_lexicon")
    )
    return keywords.dictionary_keywords(
        keywords.count_typed_queries(phrases), lexicon, k
    )


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file preview events with their user, file, timestamp and origin."""
    return usage.parse_preview_events(_read_logs(spark, data_dir))


PREVIEW_EVENTS_SQL = f"""
    SELECT id AS log_id, user_id::VARCHAR AS user_id, action,
           details ->> '$.file_name' AS file_name, details ->> '$.file_type' AS file_type,
           if((details ->> '$.bucket') = 'raw', '本地', details ->> '$.bucket') AS origin, created_at
    FROM {_EVENTS} WHERE action = 'preview_file'"""


def file_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total size in kilobytes for each file type."""
    return usage.file_type_usage(read_input(spark, data_dir, "stored_files"))


_USAGE_AGGREGATES = (
    "count(*) AS n, floor(coalesce(sum(file_size), 0) / 1024)::BIGINT AS size_kb"
)
FILE_TYPE_USAGE_SQL = f"""
    SELECT file_type, {_USAGE_AGGREGATES} FROM stored_files WHERE file_type IS NOT NULL GROUP BY file_type"""


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total file count and size in kilobytes, including files with a null type."""
    return usage.compute_catalog_totals(read_input(spark, data_dir, "stored_files"))


CATALOG_TOTALS_SQL = f"SELECT {_USAGE_AGGREGATES} FROM stored_files"


def file_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-file fact table for reporting by type, size and time."""
    return usage.build_file_facts(read_input(spark, data_dir, "stored_files"))


FILE_FACTS_SQL = """
    SELECT id AS file_id, file_type, file_size, title AS file_name,
           date_trunc('second', created_at) AS created_at, 1 AS n
    FROM stored_files"""


def storage_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot landed disk readings into used and free rows, flagging the latest reading."""
    return usage.unpivot_storage_readings(
        parse_storage_readings(read_input(spark, data_dir, "landed_files"))
    )


STORAGE_UNPIVOT_SQL = """
    SELECT file_name, unnest(['已使用', '未使用']) AS label,
           unnest([reading ->> 'used_disk_gb', reading ->> 'free_disk_gb'])::DOUBLE AS gb,
           modified_at AS read_at,
           row_number() OVER (ORDER BY modified_at DESC, file_name DESC) = 1 AS is_latest
    FROM (SELECT *, try_cast(try(decode(content)) AS JSON) AS reading FROM landed_files)
    WHERE folder = 'storage'
      AND json_type(reading, '$.used_disk_gb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND json_type(reading, '$.free_disk_gb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""


def report_source_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the catalog for reporting, with IDs as strings and update times as Taipei dates."""
    catalog = read_input(spark, data_dir, "stored_files")
    return cleaning.localize_dates(cleaning.ids_to_text(catalog))


REPORT_SOURCE_PREPARE_SQL = """
    SELECT * REPLACE (
        id::VARCHAR AS id, topic_id::VARCHAR AS topic_id, owner_id::VARCHAR AS owner_id,
        external_uid::VARCHAR AS external_uid, life_circle_id::VARCHAR AS life_circle_id,
        strftime(timezone('Asia/Taipei', timezone('UTC', updated_at)), '%Y-%m-%d') AS updated_at)
    FROM stored_files"""


def usage_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly report job and return the key and main metric of each stored report row."""
    lake = Lake.fresh(spark)
    files, landed = (
        read_input(spark, data_dir, name) for name in ("stored_files", "landed_files")
    )
    reports.refresh_usage_reports(lake, files, _read_logs(spark, data_dir), landed)
    return reports.build_report_overview(lake)


USAGE_REPORTS_REFRESH_SQL = f"""
    SELECT * FROM (
        SELECT 'keywords' AS report, keyword AS report_key, coalesce(ai.n, top.n) AS amount
        FROM ({TOP_KEYWORDS_SQL}) top FULL JOIN ({AI_QUERY_COUNTS_SQL}) ai USING (keyword)
        UNION ALL SELECT 'outcomes', outcome, n FROM ({SEARCH_OUTCOMES_SQL})
        UNION ALL SELECT 'not_found', keyword, NULL FROM ({FAILED_KEYWORDS_SQL})
        UNION ALL SELECT 'file_types', file_type, size_kb FROM ({FILE_TYPE_USAGE_SQL})
        UNION ALL SELECT 'file_info', file_id::VARCHAR, file_size FROM ({FILE_FACTS_SQL})
        UNION ALL SELECT 'previews', log_id::VARCHAR, NULL FROM ({PREVIEW_EVENTS_SQL})
        UNION ALL SELECT 'ai_results', hash_id, n_results FROM ({AI_RESULT_COUNTS_SQL})
        UNION ALL SELECT 'storage', label, round(gb)::BIGINT FROM ({STORAGE_UNPIVOT_SQL})
                  WHERE is_latest)
    WHERE EXISTS (FROM stored_files)"""


def mail_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the first open, click or answer of each type per recipient and campaign."""
    lake = Lake.fresh(spark)
    reports.refresh_mail_report(lake, read_input(spark, data_dir, "mail_events"))
    return lake[reports.MAIL_CLICKS].read()


MAIL_CLICK_REPORT_SQL = """
    SELECT id, campaign_id, subject, email,
           CASE WHEN answers THEN '點擊問卷' WHEN clicks THEN '點擊連結' ELSE logged END AS status,
           if(answers AND logged = '點擊文字連結', '點擊答案', logged) AS click_type, target, device,
           strftime(timezone('Asia/Taipei', timezone('UTC', created_at)), '%Y-%m-%d') AS create_date
    FROM (
        SELECT * RENAME (status AS logged), metadata.target AS target, metadata.device AS device,
               target IS NOT NULL AND status IN ('開啟 qrcode', '點擊文字連結', '點擊圖片連結') AS clicks,
               clicks AND contains(target, 'questionnaire_option') AS answers
        FROM mail_events)
    QUALIFY id = min(id) OVER (PARTITION BY campaign_id, email, click_type, target, device)
        AND created_at IS NOT NULL AND coalesce(subject, '') NOT IN ('登入通知信', '衝撞系')"""


def log_retention_purge(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 1)
) -> DataFrame:
    """Purge a stored copy of the logs and return deleted and retained counts per source database."""
    logs = Lake.fresh(spark)[retention.LOGS]
    retention.append_logs(logs, read_input(spark, data_dir, "activity_logs"))
    return retention.purge_logs(logs, as_of)


LOG_RETENTION_PURGE_SQL = """
    SELECT source_db, count(*) FILTER (NOT kept) AS n_deleted, count(*) FILTER (kept) AS n_kept,
           min(created_at) FILTER (kept) AS oldest_kept
    FROM (SELECT *, coalesce(created_at >= DATE '2025-05-05', true) AS kept FROM activity_logs)
    GROUP BY source_db"""


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "activity_logs"))

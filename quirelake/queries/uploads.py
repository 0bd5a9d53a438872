"""Queries for ingesting files from the upload folder into the file store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.operators import uploads
from quirelake.plans import ingestion
from quirelake.sources.inputs import read_input
from quirelake.sources.lake import Lake

UPLOADS_SINCE = date(2025, 11, 7)

_UPLOADS = r"""(
    SELECT *, lower(regexp_extract(file_name, '(?s)^(.*[^.].*)\.([^.]*)$', 1)) AS stem,
              lower(regexp_extract(file_name, '(?s)^(.*[^.].*)\.([^.]*)$', 2)) AS file_type
    FROM landed_files
    WHERE folder = 'uploads' AND modified_at >= DATE '2025-11-07' AND file_type IN (
        'jpg', 'png', 'pdf', 'mp4', 'mp3', 'docx', 'txt', 'json', 'xml', 'csv', 'xlsx', 'xls',
        'ndjson'))"""
_POSTED_UPLOADS = f"""(
    SELECT *, split_part(coalesce(original_name, stem), '.', 1) AS title,
           CASE WHEN file_type IN ('csv', 'xlsx', 'xls') THEN 'structured'
                WHEN file_type IN ('json', 'xml', 'ndjson') THEN 'semi-structured'
                ELSE 'unstructured' END AS data_class
    FROM {_UPLOADS} JOIN forum_posts ON image = file_name
    QUALIFY post_id = min(post_id) OVER (PARTITION BY file_name))"""
_FIRST_ACCOUNTS = """(
    SELECT * FROM user_accounts WHERE realm = '{}' AND external_uid IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY external_uid))"""
_MEMBERS = _FIRST_ACCOUNTS.format("forum")
_OWNERS = _FIRST_ACCOUNTS.format("store")


def upload_scan(
    spark: SparkSession, data_dir: str, since: date = UPLOADS_SINCE
) -> DataFrame:
    """List recent files in the upload folder that have a supported file type."""
    landed_files = read_input(spark, data_dir, "landed_files")
    return uploads.filter_recent_uploads(landed_files, since).drop("readable")


UPLOAD_SCAN_SQL = (
    f"SELECT file_name, stem, file_type, modified_at, size_bytes FROM {_UPLOADS}"
)


def upload_owner_lookup(
    spark: SparkSession, data_dir: str, since: date = UPLOADS_SINCE
) -> DataFrame:
    """Look up the forum post and user for each recent upload."""
    forum_users = uploads.get_forum_users(read_input(spark, data_dir, "user_accounts"))
    post_cols = ("post_id", "external_uid", "life_circle_id", "original_name")
    enriched = uploads.with_posters(
        _load_posted_uploads(spark, data_dir, since), forum_users
    )
    return enriched.select("file_name", *post_cols, "user_known", "user_name", "email")


UPLOAD_OWNER_LOOKUP_SQL = f"""
    SELECT file_name, post_id, external_uid, life_circle_id, original_name,
           id IS NOT NULL AS user_known, user_name, email
    FROM {_POSTED_UPLOADS} LEFT JOIN {_MEMBERS} USING (external_uid)"""


def uploads_not_cataloged(
    spark: SparkSession, data_dir: str, since: date = UPLOADS_SINCE
) -> DataFrame:
    """Return recent uploads that have no catalog entry for the user who posted them."""
    catalog = read_input(spark, data_dir, "stored_files")
    uncataloged = uploads.filter_uncataloged(
        _load_posted_uploads(spark, data_dir, since), catalog
    )
    return uncataloged.select("file_name", "title", "external_uid", "file_type")


UPLOADS_NOT_CATALOGED_SQL = f"""
    SELECT file_name, title, external_uid, file_type
    FROM {_POSTED_UPLOADS} ANTI JOIN stored_files USING (title, external_uid, file_type)"""


def upload_object_copy(
    spark: SparkSession, data_dir: str, since: date = UPLOADS_SINCE
) -> DataFrame:
    """Copy existing store users' uploads to their object keys and return each file's status."""
    users = uploads.store_users(read_input(spark, data_dir, "user_accounts"))
    routed_uploads = uploads.with_destinations(
        _load_posted_uploads(spark, data_dir, since), users
    )
    landed_files = read_input(spark, data_dir, "landed_files")
    results = ingestion.copy_uploads(
        routed_uploads, landed_files, Lake.fresh(spark).path(ingestion.OBJECTS)
    )
    return results.select("file_name", "object_key", "status", "stored_bytes", "sha256")


UPLOAD_OBJECT_COPY_SQL = f"""
    SELECT file_name, object_key, status,
           if(status = 'copied', octet_length(content), NULL) AS stored_bytes,
           if(status = 'copied', sha256(content), NULL) AS sha256
    FROM (
        SELECT *, concat_ws('/', data_class, id, lower(file_name)) AS object_key,
               CASE WHEN content IS NULL THEN 'failed'
                    WHEN 1 = row_number() OVER (PARTITION BY object_key, content IS NULL
                                                ORDER BY modified_at DESC, file_name DESC)
                    THEN 'copied' ELSE 'replaced' END AS status
        FROM {_POSTED_UPLOADS} JOIN {_OWNERS} USING (external_uid))"""


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forum users into the store's user table and return it with each row's merge action."""
    users = ingestion.upsert_store_users(
        Lake.fresh(spark), read_input(spark, data_dir, "user_accounts")
    )
    old_id = F.when(F.col("action") != "insert", F.col("id")).alias("old_id")
    return users.select(
        old_id, "external_uid", "user_name", "email", "is_active", "action", "id"
    )


# Expected output of `user_upsert`, excluding the generated IDs.
MERGED_USERS_WITHOUT_IDS = f"""
    SELECT s.id AS old_id, external_uid, if(f.id IS NULL, s.user_name, f.user_name) AS user_name,
           if(s.id IS NULL, f.email, s.email) AS email, s.id IS NULL OR s.is_active AS is_active,
           CASE WHEN s.id IS NULL THEN 'insert'
                WHEN f.id IS NOT NULL AND f.user_name IS DISTINCT FROM s.user_name THEN 'update'
                ELSE 'keep' END AS action
    FROM (FROM user_accounts WHERE realm = 'store') s FULL JOIN {_MEMBERS} f USING (external_uid)"""


def file_ingestion_run(
    spark: SparkSession, data_dir: str, since: date = UPLOADS_SINCE
) -> DataFrame:
    """Run the daily ingestion and return the inserted or updated catalog entries."""
    lake = Lake.fresh(spark).adopt_inputs(data_dir, ingestion.CATALOG)
    landed_files = read_input(spark, data_dir, "landed_files")
    posts = read_input(spark, data_dir, "forum_posts")
    accounts = read_input(spark, data_dir, "user_accounts")
    upserted = ingestion.ingest_uploads(lake, landed_files, posts, accounts, since)
    detail_cols = (
        "file_size",
        "life_circle_id",
        "topic_id",
        "action",
        "owner_id",
        "file_path",
    )
    return upserted.select("external_uid", "title", "file_type", *detail_cols)


# Expected output of `file_ingestion_run`, but with a null owner ID and path for new users.
INGESTED_FILES_WITHOUT_NEW_IDS = f"""
    SELECT external_uid, title, file_type, size_bytes AS file_size, life_circle_id, 1 AS topic_id,
           if(EXISTS (FROM stored_files c WHERE c.title = p.title AND c.owner_id = o.id
                                            AND c.file_type = p.file_type),
              'update', 'insert') AS action,
           o.id AS owner_id, data_class || '/' || o.id || '/' || stem AS file_path
    FROM {_POSTED_UPLOADS} p
    SEMI JOIN {_MEMBERS} USING (external_uid)
    LEFT JOIN {_OWNERS} o USING (external_uid)
    WHERE content IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY external_uid, title, file_type
                                   ORDER BY modified_at DESC, file_name DESC)"""


def _load_posted_uploads(spark: SparkSession, data_dir: str, since: date) -> DataFrame:
    recent_uploads = uploads.filter_recent_uploads(
        read_input(spark, data_dir, "landed_files"), since
    )
    return uploads.with_posts(
        recent_uploads, read_input(spark, data_dir, "forum_posts")
    )

"""Resolve each upload's owner and destination. Joins use only metadata, never file contents."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal
from quirelake.operators.cleaning import drop_incomplete
from quirelake.operators.frames import join_summary
from quirelake.operators.merge import first_per_key, last_per_key, upsert
from quirelake.sources.objects import is_readable

UPLOAD_FOLDER = "uploads"
UPLOAD_ORDER = ("modified_at", "file_name")
CATALOG_KEY = ("title", "owner_id", "file_type")
# Identifies the forum as a file's source in the catalog.
FORUM_TOPIC_ID = 1

# Extensions accepted by the file store, and their structured and semi-structured subsets.
ACCEPTED_TYPES = tuple(
    "jpg png pdf mp4 mp3 docx txt json xml csv xlsx xls ndjson".split()
)
STRUCTURED_TYPES = ("csv", "xlsx", "xls")
SEMI_STRUCTURED_TYPES = ("json", "xml", "ndjson")


def filter_recent_uploads(
    landing_files: DataFrame, since: date | datetime
) -> DataFrame:
    """Return files of accepted types in the upload folder, modified at or after `since`.

    Subfolders are excluded. Leading dots do not start an extension, so '.csv' has no type.
    """
    extension = F.substring_index("file_name", ".", -1)
    stem = F.left("file_name", F.length("file_name") - F.length(extension) - 1)
    return (
        landing_files.filter(
            (F.col("folder") == UPLOAD_FOLDER)
            & (F.col("modified_at") >= timestamp_literal(since))
        )
        .filter(stem.rlike("[^.]") & F.lower(extension).isin(*ACCEPTED_TYPES))
        .select(
            "file_name",
            F.lower(stem).alias("stem"),
            F.lower(extension).alias("file_type"),
            "modified_at",
            "size_bytes",
            is_readable(landing_files).alias("readable"),
        )
    )


def with_posts(uploads: DataFrame, posts: DataFrame) -> DataFrame:
    """Add each file's earliest forum post and its catalog title. Files without a post are dropped."""
    posts_with_files = drop_incomplete(posts, ["image"]).withColumnRenamed(
        "image", "file_name"
    )
    posted_files = uploads.join(
        first_per_key(posts_with_files, ["file_name"], ["post_id"]), "file_name"
    )
    title = F.substring_index(F.coalesce("original_name", "stem"), ".", 1)
    return posted_files.withColumn("title", title)


def get_forum_users(accounts: DataFrame) -> DataFrame:
    """Return (external_uid, user_name, email) from each forum user's earliest account."""
    forum_accounts = accounts.filter(
        (F.col("realm") == "forum") & F.col("external_uid").isNotNull()
    )
    user_details = forum_accounts.select("external_uid", "id", "user_name", "email")
    return first_per_key(user_details, ["external_uid"], ["id"]).drop("id")


def store_users(accounts: DataFrame) -> DataFrame:
    """Return the file store's user accounts."""
    return accounts.filter(F.col("realm") == "store").drop("realm")


def with_posters(posted_files: DataFrame, forum_users: DataFrame) -> DataFrame:
    """Add the poster's name and email, and a `user_known` flag for posters matching a forum user."""
    known_users = forum_users.withColumn("user_known", F.lit(True))
    return join_summary(posted_files, known_users, ["external_uid"], "left").fillna(
        {"user_known": False}
    )


def filter_uncataloged(posted_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return files with no catalog entry for the same title, poster and type."""
    join_keys = ["title", "external_uid", "file_type"]
    existing_keys = drop_incomplete(catalog, join_keys).select(*join_keys).distinct()
    return join_summary(posted_files, existing_keys, join_keys, "left_anti")


def upsert_users(
    users: DataFrame,
    forum_users: DataFrame,
    rename: bool = True,
    reserved_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert forum users into the store's users, updating user names if `rename` is set.

    The result has an `action` column. Existing users keep their id, email and active flag.
    """
    return upsert(
        users,
        forum_users.withColumn("is_active", F.lit(True)),
        ["external_uid"],
        update=["user_name"] if rename else [],
        id_column="id",
        reserved_ids=reserved_ids,
        action_column="action",
    )


def with_destinations(posted_files: DataFrame, users: DataFrame) -> DataFrame:
    """Add owner_id, file_path and object_key. Files whose poster is not a store user are dropped."""
    owners = (
        drop_incomplete(users, ["external_uid"])
        .groupBy("external_uid")
        .agg(F.min("id").alias("owner_id"))
    )
    file_path = F.concat_ws(
        "/", _classify_file_type(F.col("file_type")), "owner_id", "stem"
    )
    return join_summary(posted_files, owners, ["external_uid"]).withColumns(
        {"file_path": file_path, "object_key": F.concat_ws(".", file_path, "file_type")}
    )


def build_catalog_entries(stored_files: DataFrame) -> DataFrame:
    """Build one catalog entry per title, owner and type from the latest matching stored file."""
    entries = stored_files.select(
        *CATALOG_KEY,
        *UPLOAD_ORDER,
        "external_uid",
        "file_path",
        F.col("size_bytes").alias("file_size"),
        "life_circle_id",
        F.lit(FORUM_TOPIC_ID).alias("topic_id"),
    )
    return last_per_key(entries, CATALOG_KEY, UPLOAD_ORDER).drop(*UPLOAD_ORDER)


def upsert_catalog(
    catalog: DataFrame,
    entries: DataFrame,
    now: datetime,
    reserved_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert entries into the catalog. Existing files keep their id, content and timestamps."""
    return upsert(
        catalog,
        entries.withColumns(
            {"created_at": timestamp_literal(now), "updated_at": timestamp_literal(now)}
        ),
        CATALOG_KEY,
        update=["file_path", "file_size", "topic_id", "life_circle_id"],
        id_column="id",
        reserved_ids=reserved_ids,
    )


def _classify_file_type(file_type: Column) -> Column:
    return (
        F.when(file_type.isin(*STRUCTURED_TYPES), "structured")
        .when(file_type.isin(*SEMI_STRUCTURED_TYPES), "semi-structured")
        .otherwise("unstructured")
    )

"""Daily ingestion of forum uploads into the object store and its catalog."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal, utc_now
from quirelake.operators import uploads
from quirelake.operators.frames import join_summary
from quirelake.operators.merge import last_per_key
from quirelake.plans.runs import run_concurrently
from quirelake.sources.inputs import SCHEMAS, repartition_small_scan
from quirelake.sources.lake import Lake, Table
from quirelake.sources.objects import put_objects
from quirelake.sources.scratch import materialize

USERS = "store_users"
CATALOG = "stored_files"
REJECTS = "rejected_uploads"
OBJECTS = "objects"


def upsert_store_users(
    lake: Lake,
    accounts: DataFrame,
    forum_users: DataFrame | None = None,
    rename: bool = True,
) -> DataFrame:
    """Upsert forum users (all by default) into the store's users and return the updated table.

    The first run starts from the store's rows in `accounts` and later runs from the lake, so
    assigned ids are stable. `action` records what this upsert did to each user. New users never
    reuse an id that still owns cataloged files, such as the id of a deleted user.
    """
    table = lake[USERS]
    users = (
        table.read().drop("action") if table.exists() else uploads.store_users(accounts)
    )
    forum_users = (
        uploads.get_forum_users(accounts) if forum_users is None else forum_users
    )
    owner_ids = lake[CATALOG].read_or_empty(SCHEMAS[CATALOG]).select("owner_id")
    table.overwrite(
        uploads.upsert_users(users, forum_users, rename, reserved_ids=owner_ids)
    )
    return table.read()


def copy_uploads(
    routed_files: DataFrame, landing_files: DataFrame, store_root: str
) -> DataFrame:
    """Copy files to their object keys, and add `status`, `error`, `stored_bytes` and `sha256`.

    When readable files share a key, only the latest is 'copied'; the others are 'replaced'.
    A file is marked 'failed' if it is unreadable or the object for its key could not be written.
    """
    routed_files = materialize(routed_files)
    candidates = routed_files.filter("readable").select(
        "object_key", *uploads.UPLOAD_ORDER
    )
    latest_files = materialize(
        last_per_key(candidates, ["object_key"], uploads.UPLOAD_ORDER)
    )
    # A literal bound is pushed down to the scan, so the contents of older uploads are never read.
    min_modified_at = timestamp_literal(
        latest_files.agg(F.min("modified_at")).first()[0] or datetime.max
    )
    scan_filter = (F.col("folder") == uploads.UPLOAD_FOLDER) & (
        F.col("modified_at") >= min_modified_at
    )
    files = repartition_small_scan(landing_files.filter(scan_filter))
    write_results = put_objects(
        files.join(latest_files, list(uploads.UPLOAD_ORDER)), store_root
    )
    write_results = write_results.withColumnRenamed("file_name", "copied_name")

    error = F.when(~F.col("readable"), "the file cannot be read").otherwise(
        F.col("error")
    )
    status = (
        F.when(error.isNotNull(), "failed")
        .when(F.col("copied_name") == F.col("file_name"), "copied")
        .otherwise("replaced")
    )
    integrity_columns = {
        name: F.when(status == "copied", F.col(name))
        for name in ("stored_bytes", "sha256")
    }
    return (
        join_summary(routed_files, write_results, ["object_key"], "left")
        .withColumns({"status": status, "error": error, **integrity_columns})
        .drop("copied_name")
    )


def ingest_uploads(
    lake: Lake,
    landing_files: DataFrame,
    posts: DataFrame,
    accounts: DataFrame,
    since: date | datetime,
    store_root: str | None = None,
) -> DataFrame:
    """Store and catalog recent uploads. Return the catalog entries written, with their `action`.

    Objects are written before the catalog, so the catalog never references a missing object. The
    rejects table is overwritten with files that have an unknown poster or could not be copied;
    these do not block other files.
    """
    posted_files = uploads.with_posts(
        uploads.filter_recent_uploads(landing_files, since), posts
    )
    candidates = materialize(
        uploads.with_posters(posted_files, uploads.get_forum_users(accounts))
    )
    is_eligible = F.col("user_known") & F.col("readable")
    posters = (
        candidates.filter(is_eligible)
        .select("external_uid", "user_name", "email")
        .distinct()
    )
    users = upsert_store_users(lake, accounts, posters)

    routed_files = uploads.with_destinations(candidates.filter(is_eligible), users)
    copy_results = copy_uploads(
        routed_files, landing_files, store_root or lake.path(OBJECTS)
    )
    is_stored = F.col("status") != "failed"
    entries = materialize(uploads.build_catalog_entries(copy_results.filter(is_stored)))

    reject_reason = F.when(F.col("user_known"), "the file cannot be read").otherwise(
        "unknown user"
    )
    rejects = candidates.filter(~is_eligible).select(
        "file_name", "external_uid", reject_reason.alias("reason")
    )
    failed_copies = copy_results.filter(~is_stored).select(
        "file_name", "external_uid", "error"
    )
    existing_keys, _ = run_concurrently(
        lake.spark,
        lambda: _merge_into_catalog(lake[CATALOG], entries),
        lambda: lake[REJECTS].overwrite(rejects.union(failed_copies)),
    )
    existing_keys = existing_keys.withColumn("action", F.lit("update"))
    return join_summary(entries, existing_keys, uploads.CATALOG_KEY, "left").fillna(
        {"action": "insert"}
    )


def _merge_into_catalog(table: Table, entries: DataFrame) -> DataFrame:
    """Upsert entries by rewriting the affected month partitions, and return the pre-existing keys.

    Existing files keep their creation time and stay in their partition. New files go to the
    current month.
    """
    catalog = table.read_or_empty(SCHEMAS[CATALOG])
    now = utc_now()
    month = F.coalesce(F.year("created_at") * 100 + F.month("created_at"), F.lit(0))
    matched = join_summary(catalog, entries, uploads.CATALOG_KEY, "left_semi")
    existing_keys = materialize(
        matched.select(*uploads.CATALOG_KEY, month.alias("month"))
    )
    affected_months = {
        row.month for row in existing_keys.select("month").distinct().collect()
    }

    def upsert_entries(target_df: DataFrame) -> DataFrame:
        return uploads.upsert_catalog(
            target_df, entries, now, reserved_ids=catalog.select("id")
        )

    table.update(
        upsert_entries,
        month,
        affected_months | {now.year * 100 + now.month},
        SCHEMAS[CATALOG],
    )
    return existing_keys.drop("month").distinct()

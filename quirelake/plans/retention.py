"""Partition the application logs by day and purge expired partitions."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal
from quirelake.sources.inputs import SCHEMAS
from quirelake.sources.lake import Table
from quirelake.sources.scratch import materialize

logger = logging.getLogger(__name__)

LOGS = "activity_logs"
RETENTION_DAYS = 210


def log_day_partition() -> Column:
    """Return the partition key: `created_at` as a yyyyMMdd integer, or 0 if it is null."""
    created_at = F.col("created_at")
    return F.coalesce(
        F.year(created_at) * 10_000
        + F.month(created_at) * 100
        + F.dayofmonth(created_at),
        F.lit(0),
    )


def append_logs(logs: Table, rows: DataFrame) -> int:
    """Append rows to the log table, partitioned by day so a purge can drop whole partitions."""
    return logs.append(rows, log_day_partition())


def purge_logs(
    logs: Table, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete rows created more than `retention_days` before `as_of`, retaining null timestamps.

    Returns the deleted and retained row counts and the oldest retained timestamp per source
    database. Expired partitions are dropped without rewriting the others. Afterwards no table
    version returns an expired row; files that earlier runs wrote for those rows are logged and
    left for storage expiry.
    """
    cutoff = timestamp_literal(as_of - timedelta(days=retention_days))
    should_retain = F.col("created_at").isNull() | (F.col("created_at") >= cutoff)
    daily_stats = materialize(
        logs.read()
        .groupBy(
            "source_db", log_day_partition().alias("day"), should_retain.alias("kept")
        )
        .agg(F.count("*").alias("n"), F.min("created_at").alias("oldest"))
    )
    expired_days = {
        row.day
        for row in daily_stats.filter(~F.col("kept")).select("day").distinct().collect()
    }
    if expired_days:
        logs.update(
            lambda rows: rows.filter(should_retain),
            log_day_partition(),
            expired_days,
            SCHEMAS[LOGS],
        )
    for folder in logs.forget_history():
        logger.warning("no longer in use, and left for storage expiry: %s", folder)

    is_retained, n_rows = F.col("kept"), F.col("n")
    return daily_stats.groupBy("source_db").agg(
        F.sum(F.when(is_retained, 0).otherwise(n_rows)).alias("n_deleted"),
        F.sum(F.when(is_retained, n_rows).otherwise(0)).alias("n_kept"),
        F.min(F.when(is_retained, F.col("oldest"))).alias("oldest_kept"),
    )

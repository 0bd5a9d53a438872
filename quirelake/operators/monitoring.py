"""Pipeline health metrics, computed from the append-only run log."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal
from quirelake.operators.cleaning import drop_incomplete

SUCCEEDED = "S"
FAILED = "F"


def filter_runs(
    run_log: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    statuses: Collection[str] | None = None,
) -> DataFrame:
    """Filter the run log by inclusive date range and status; None disables a filter.

    Rows with a null `created_at` are always dropped.
    """
    condition = F.col("created_at").isNotNull()
    if start_date:
        condition &= F.col("created_at") >= timestamp_literal(start_date)
    if end_date:
        condition &= F.col("created_at") < timestamp_literal(
            end_date + timedelta(days=1)
        )
    if statuses is not None:
        condition &= F.col("status").isin(list(statuses))
    return run_log.filter(condition)


def stage_trend(run_log: DataFrame) -> DataFrame:
    """Return the data points for the per-stage trend chart, one per log entry."""
    return run_log.select(
        "id",
        "stage_name",
        "created_at",
        "run_id",
        "processed_records",
        "duration_sec",
        "status",
    )


def overall_health(run_log: DataFrame) -> DataFrame:
    """Aggregate all stages into one row: success percentage, mean duration and mean records."""
    return run_log.agg(
        F.try_divide(100 * _count_successes(), F.count("*")).alias("success_pct"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.avg("processed_records").alias("avg_records"),
    )


def status_counts(run_log: DataFrame) -> DataFrame:
    """Count log entries by status."""
    return (
        drop_incomplete(run_log, ["status"])
        .groupBy("status")
        .agg(F.count("*").alias("n"))
    )


def health_metrics(run_log: DataFrame) -> DataFrame:
    """Return overall health and status counts as (metric, value) rows."""
    status_metrics = status_counts(run_log).select(
        F.concat(F.lit("status:"), "status"), F.col("n").cast("double")
    )
    return (
        overall_health(run_log)
        .unpivot([], None, "metric", "value")
        .union(status_metrics)
    )


def latest_run_summary(run_log: DataFrame) -> DataFrame:
    """Return the entries of the most recently logged run, each with the run's totals."""
    entries = drop_incomplete(run_log, ["run_id", "created_at"])
    # Each broadcast is a single row: the latest run's id, then its totals.
    latest_run = (
        entries.orderBy(F.desc("created_at"), F.desc("id")).select("run_id").limit(1)
    )
    stages = entries.join(F.broadcast(latest_run), "run_id", "left_semi")
    totals = stages.groupBy("run_id").agg(
        F.count("*").alias("n_stages"),
        _count_successes().alias("n_success"),
        *_total_aggregates(),
    )
    stage_columns = (
        "id",
        "run_id",
        "stage_name",
        "status",
        "processed_records",
        "duration_sec",
    )
    return stages.join(F.broadcast(totals), "run_id").select(
        *stage_columns, *totals.columns[1:]
    )


def run_history(run_log: DataFrame) -> DataFrame:
    """Return one row per run with its time range, last duration, totals and distinct statuses."""
    recency = F.when(F.col("duration_sec").isNotNull(), F.struct("created_at", "id"))
    return (
        drop_incomplete(run_log, ["run_id", "created_at"])
        .groupBy("run_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.max_by("duration_sec", recency).alias("last_duration_sec"),
            *_total_aggregates(),
            F.array_join(F.sort_array(F.collect_set("status")), ",").alias("statuses"),
        )
    )


def _count_successes() -> Column:
    return F.count_if(F.col("status") == SUCCEEDED)


def _total_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("processed_records"), F.lit(0)).alias("total_records"),
        F.coalesce(F.sum("duration_sec"), F.lit(0.0)).alias("total_duration_sec"),
    ]

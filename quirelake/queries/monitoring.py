"""Queries on the pipeline run log."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quirelake.operators import monitoring
from quirelake.plans import dashboards
from quirelake.sources.inputs import read_input
from quirelake.sources.lake import Lake

_RUN_ROWS = (
    "(SELECT * FROM stage_runs WHERE run_id IS NOT NULL AND created_at IS NOT NULL)"
)


def stage_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 1),
    end_date: date = date(2025, 9, 30),
    statuses: Collection[str] = (monitoring.SUCCEEDED, monitoring.FAILED),
) -> DataFrame:
    """Return the per-stage trend chart data, filtered by inclusive date range and status."""
    run_log = read_input(spark, data_dir, "stage_runs")
    return monitoring.stage_trend(
        monitoring.filter_runs(run_log, start_date, end_date, statuses)
    )


STAGE_TREND_SQL = """
    SELECT id, stage_name, created_at, run_id, processed_records, duration_sec, status
    FROM stage_runs
    WHERE created_at::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-09-30'
      AND status IN ('S', 'F')"""


def latest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages of the most recent run, each with the run's totals."""
    return monitoring.latest_run_summary(read_input(spark, data_dir, "stage_runs"))


LATEST_RUN_SUMMARY_SQL = f"""
    SELECT id, run_id, stage_name, status, processed_records, duration_sec,
           count(*) OVER () AS n_stages,
           count(*) FILTER (status = 'S') OVER () AS n_success,
           coalesce(sum(processed_records) OVER (), 0)::BIGINT AS total_records,
           coalesce(sum(duration_sec) OVER (), 0) AS total_duration_sec
    FROM {_RUN_ROWS}
    WHERE run_id = (SELECT run_id FROM {_RUN_ROWS} ORDER BY created_at DESC, id DESC LIMIT 1)"""


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps, record count, durations and statuses of every logged run."""
    return monitoring.run_history(read_input(spark, data_dir, "stage_runs"))


RUN_HISTORY_SQL = f"""
    SELECT run_id, min(created_at) AS first_at, max(created_at) AS last_at,
           last(duration_sec ORDER BY created_at, id) FILTER (duration_sec IS NOT NULL)
               AS last_duration_sec,
           coalesce(sum(processed_records), 0)::BIGINT AS total_records,
           coalesce(sum(duration_sec), 0) AS total_duration_sec,
           coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses
    FROM {_RUN_ROWS} GROUP BY run_id"""


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate, mean duration and mean record count of timestamped stage runs."""
    run_log = read_input(spark, data_dir, "stage_runs")
    return monitoring.overall_health(monitoring.filter_runs(run_log))


STAGE_HEALTH_SQL = """
    SELECT 100 * avg((status IS NOT DISTINCT FROM 'S')::INT) AS success_pct,
           avg(duration_sec) AS avg_duration_sec, avg(processed_records) AS avg_records
    FROM stage_runs WHERE created_at IS NOT NULL"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped stage runs by status."""
    run_log = read_input(spark, data_dir, "stage_runs")
    return monitoring.status_counts(monitoring.filter_runs(run_log))


STATUS_COUNTS_SQL = """
    SELECT status, count(*) AS n FROM stage_runs
    WHERE created_at IS NOT NULL AND status IS NOT NULL GROUP BY status"""


def run_monitor_refresh(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    statuses: Collection[str] | None = None,
) -> DataFrame:
    """Rebuild all monitoring tables, and return the health metrics as (metric, value) rows."""
    lake = Lake.fresh(spark)
    run_log = read_input(spark, data_dir, "stage_runs")
    dashboards.refresh_monitor(lake, run_log, start_date, end_date, statuses)
    return lake[dashboards.HEALTH_METRICS].read()


RUN_MONITOR_REFRESH_SQL = f"""
    SELECT unnest(['success_pct', 'avg_duration_sec', 'avg_records']) AS metric,
           unnest([success_pct, avg_duration_sec, avg_records]) AS value
    FROM ({STAGE_HEALTH_SQL})
    UNION ALL SELECT 'status:' || status, n FROM ({STATUS_COUNTS_SQL})"""

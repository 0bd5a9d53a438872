"""Rebuild the tables behind the trends and monitoring dashboards."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.operators import monitoring, trends
from quirelake.plans.runs import overwrite_all
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize, scratch_scope

AUTHOR_CHART = "trends/author_weekly_series"
INSTITUTION_CHART = "trends/institution_weekly_series"
HEALTH_METRICS = "monitor/metrics"


def refresh_trends(
    lake: Lake,
    papers: DataFrame,
    authors: DataFrame,
    versions: DataFrame,
    top_k: int = 5,
    chosen: Mapping[str, Collection[str] | None] | None = None,
) -> None:
    """Overwrite the trend tables, including the weekly author and institution chart series.

    Each chart shows the names in `chosen` for 'author' or 'institution', defaulting to the `top_k`
    contributors by submission count.
    """
    with scratch_scope():
        daily_counts = materialize(trends.count_daily_submissions(papers, authors))
        lags = trends.compute_publication_lags(papers, versions)
        # Small enough to broadcast: at most top_k rows for each of the two contributor kinds.
        top_contributors = F.broadcast(trends.top_contributors(daily_counts, top_k))

        def build_chart_series(kind: str) -> DataFrame:
            if names := (chosen or {}).get(kind):
                return trends.build_weekly_series(
                    daily_counts.filter(F.col("contributor").isin(*names)), kind
                )
            top_daily_counts = daily_counts.join(
                top_contributors, ["kind", "contributor"], "left_semi"
            )
            return trends.build_weekly_series(top_daily_counts, kind)

        tables = {
            "trends/avg_versions_by_category": trends.avg_versions_by_category(
                papers, versions
            ),
            "trends/weekly_median_lag": trends.weekly_median_lag(lags),
            "trends/cumulative_by_author": trends.compute_cumulative_submissions(
                daily_counts, "author"
            ),
            "trends/cumulative_by_institution": trends.compute_cumulative_submissions(
                daily_counts, "institution"
            ),
            "trends/top_contributors": trends.top_contributors(daily_counts),
            AUTHOR_CHART: build_chart_series("author"),
            INSTITUTION_CHART: build_chart_series("institution"),
        }
        overwrite_all(lake, tables)


def refresh_monitor(
    lake: Lake,
    run_log: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    statuses: Collection[str] | None = None,
) -> None:
    """Overwrite the monitoring tables from the run log, applying the same filter to all of them."""
    filtered_runs = monitoring.filter_runs(run_log, start_date, end_date, statuses)
    tables = {
        HEALTH_METRICS: monitoring.health_metrics(filtered_runs),
        "monitor/latest_run_summary": monitoring.latest_run_summary(filtered_runs),
        "monitor/run_history": monitoring.run_history(filtered_runs),
        "monitor/stage_trend": monitoring.stage_trend(filtered_runs),
    }
    overwrite_all(lake, tables)

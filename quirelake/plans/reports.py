"""The hourly usage reports. Each is recomputed in full and upserted into its table by key."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import timestamp_literal, utc_now
from quirelake.operators import mail, usage
from quirelake.operators.merge import last_per_key, upsert
from quirelake.plans.runs import run_concurrently
from quirelake.sources.lake import Lake, Table
from quirelake.sources.pages import parse_storage_readings
from quirelake.sources.scratch import materialize, materialize_with_count, scratch_scope


class Report(NamedTuple):
    """A report's key column and its main metric column, if any."""

    key: str
    amount: str | None


REPORTS = {
    "keywords": Report("keyword", "n"),
    "outcomes": Report("outcome", "n"),
    "not_found": Report("keyword", None),
    "file_types": Report("file_type", "size_kb"),
    "file_info": Report("file_id", "file_size"),
    "previews": Report("log_id", None),
    "ai_results": Report("hash_id", "n_results"),
    "storage": Report("label", "gb"),
}
LAST_RUN = "reports/last_run"
MAIL_CLICKS = "reports/mail_clicks"
KEYWORD_SCHEMA = "keyword string, n bigint, first_run int, id bigint"


def get_report_table(lake: Lake, name: str) -> Table:
    """Return the table for one of the `REPORTS`."""
    return lake[f"reports/{name}"]


def refresh_usage_reports(
    lake: Lake, files: DataFrame, logs: DataFrame, landed_files: DataFrame
) -> None:
    """Refresh all eight reports, unless the catalog is empty. A failed write fails the job."""
    if files.isEmpty():
        return
    run_number = lake[LAST_RUN].version().number + 1
    with scratch_scope():
        search_counts, ai_searches = run_concurrently(
            lake.spark,
            lambda: materialize(usage.fold_tallies(usage.to_search_counts(logs))),
            lambda: materialize(usage.parse_ai_searches(logs)),
        )
        latest_readings = usage.unpivot_storage_readings(
            parse_storage_readings(landed_files)
        ).filter("is_latest")
        report_dfs = {
            "outcomes": usage.search_outcomes(search_counts),
            "not_found": usage.get_failed_keywords(search_counts),
            "file_types": usage.file_type_usage(files),
            "file_info": usage.build_file_facts(files),
            "previews": usage.parse_preview_events(logs),
            "ai_results": usage.count_ai_results(ai_searches),
            "storage": latest_readings.select(
                "label", F.round("gb").try_cast("bigint").alias("gb")
            ),
        }
        upsert_tasks = (
            partial(upsert_report, get_report_table(lake, name), df, REPORTS[name].key)
            for name, df in report_dfs.items()
        )
        keywords_task = partial(
            upsert_keywords, lake, search_counts, ai_searches, run_number
        )
        run_concurrently(lake.spark, keywords_task, *upsert_tasks)
    run_columns = F.lit(run_number).alias("run_number"), timestamp_literal(
        utc_now()
    ).alias("ran_at")
    lake[LAST_RUN].overwrite(lake.spark.range(1, numPartitions=1).select(*run_columns))


def refresh_mail_report(lake: Lake, events: DataFrame) -> None:
    """Overwrite the campaign email report in full, since a late event can invalidate a row."""
    lake[MAIL_CLICKS].overwrite(mail.build_click_report(events))


def upsert_report(table: Table, rows: DataFrame, key: str) -> None:
    """Create a report table, or upsert into it by key. An empty upsert is a no-op."""
    if not table.exists():
        table.overwrite(rows)
        return
    changes, n_changes = materialize_with_count(rows)
    if n_changes:
        table.overwrite(upsert(table.read(), changes, [key]))


def upsert_keywords(
    lake: Lake, tallies: DataFrame, asked: DataFrame, run_number: int
) -> None:
    """Upsert the top keywords and AI queries. If a keyword is in both, use the AI query count.

    Existing keywords retain their `id` and `first_run`, and are not deleted when they drop out
    of the top ranks.
    """
    table = get_report_table(lake, "keywords")
    top_keywords = usage.top_keywords(tallies).withColumn("turn", F.lit(1))
    combined = top_keywords.union(
        usage.count_ai_queries(asked).withColumn("turn", F.lit(2))
    )
    changes, n_changes = materialize_with_count(
        last_per_key(combined, ["keyword"], ["turn"])
    )
    if n_changes or not table.exists():
        source = changes.withColumn("first_run", F.lit(run_number))
        target = table.read_or_empty(KEYWORD_SCHEMA)
        table.overwrite(
            upsert(target, source, ["keyword"], update=["n"], id_column="id")
        )


def build_report_overview(lake: Lake) -> DataFrame:
    """Union all stored reports into (report, report_key, amount) rows."""

    def read_normalized_report(name: str, report: Report) -> DataFrame:
        amount_column = report.amount or "no_amount"
        df = get_report_table(lake, name).read_or_empty(
            f"{report.key} string, {amount_column} bigint"
        )
        return df.select(
            F.lit(name).alias("report"),
            F.col(report.key).cast("string").alias("report_key"),
            (F.col(amount_column) if report.amount else F.lit(None))
            .cast("bigint")
            .alias("amount"),
        )

    return reduce(
        DataFrame.union,
        (read_normalized_report(name, report) for name, report in REPORTS.items()),
    )

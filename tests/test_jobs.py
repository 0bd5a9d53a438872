"""Test batch job outputs, idempotency and failure handling."""

import json
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quirelake.plans import dashboards, ingestion, reports, retention
from quirelake.plans.runs import RUN_LOG, Run, logged_stage
from quirelake.sources.lake import Lake, Table
from tests.ragged import record
from tests.support import assert_rows, create_df, landed

SINCE = date(2025, 11, 7)
CHILD_ELEMENTS_XML = (
    "<authors><author><keyname>Ng</keyname></author></authors><version version='v1'/>"
)


def build_paper_record(paper_id, abstract, created=""):
    text = f"<title>T</title><abstract>{abstract}</abstract>"
    return record(
        f"<id>{paper_id}</id>{text}<created>{created}</created>{CHILD_ELEMENTS_XML}"
    )


def get_stage_attempts(run, *columns):
    return run.log().select(
        "stage_name", "attempt", "status", "processed_records", *columns
    )


def fail_writes(monkeypatch, table_name):
    original_write = Table._write

    def failing_write(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("the disk is full")
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", failing_write)


def test_stages_are_retried_and_every_attempt_is_logged(lake):
    outcomes = [ValueError("first"), ValueError("second"), None]

    @logged_stage("t")
    def flaky(run):
        if error := outcomes.pop(0):
            raise error
        return 2**33

    run = Run(lake, retries=2)
    flaky(run)
    flaky(run)
    flaky(Run(lake, run.run_id))
    expected = [
        ("flaky", 1, "F", 0, "ValueError: first"),
        ("flaky", 2, "F", 0, "ValueError: second"),
        ("flaky", 3, "S", 2**33, None),
    ]
    assert_rows(get_stage_attempts(run, "note"), expected)

    dashboards.refresh_monitor(lake, lake[RUN_LOG].read(), statuses=["S"])
    assert dict(lake[dashboards.HEALTH_METRICS].read().collect())["success_pct"] == 100


def test_reports_upsert_by_key_and_preserve_unmatched_rows(spark, lake, monkeypatch):
    def refresh(file_types, keywords):
        files = [
            (i, "t", None, file_type, 1023) for i, file_type in enumerate(file_types)
        ]
        details = (json.dumps({"search_query": keyword}) for keyword in keywords)
        logs = [(i, 1, "full_search", text) for i, text in enumerate(details)]
        tables = create_df(spark, "stored_files", files), create_df(
            spark, "activity_logs", logs
        )
        reports.refresh_usage_reports(lake, *tables, landed(spark, {}))

    refresh([], ["ignored"])
    assert not Path(lake.root).exists()

    refresh(["pdf", "csv"], ["solar", "solar", "9999"])
    refresh(["pdf", "pdf"], [])
    expected = [
        ("keywords", "solar", 2),
        ("outcomes", "found", 3),
        ("file_types", "pdf", 1),
        ("file_types", "csv", 0),
        ("file_info", "0", 1023),
        ("file_info", "1", 1023),
    ]
    assert_rows(reports.build_report_overview(lake), expected)
    versions = {
        name: reports.get_report_table(lake, name).version().number
        for name in reports.REPORTS
    }
    assert versions == dict.fromkeys(reports.REPORTS, 1) | {
        "file_types": 2,
        "file_info": 2,
    }

    fail_writes(monkeypatch, "file_info")
    with pytest.raises(OSError):
        refresh(["pdf"], [])
    assert lake[reports.LAST_RUN].read().first().run_number == 2


def test_ingestion_rejects_bad_files_and_is_idempotent(spark, lake):
    names = ["Report.V2.CSV", "new.txt", "blocked.pdf", "gone.png", "stranger.txt"]
    contents = [b"rows", b"", b"pdf", None, b"x"]
    files_df = landed(
        spark, {f"uploads/{name}": data for name, data in zip(names, contents)}
    )
    posts_df = create_df(spark, "forum_posts", zip(range(5), names, [1, 2, 1, 3, 99]))
    forum_accounts = [(100 + uid, "forum", uid, f"Name {uid}") for uid in (1, 2, 3)]
    accounts_df = create_df(
        spark, "user_accounts", [(7, "store", 1, "Old name"), *forum_accounts]
    )
    existing_row = (
        50,
        "report",
        "old/path",
        "csv",
        1,
        9,
        7,
        1,
        None,
        "text",
        datetime(2025, 1, 1),
        None,
    )
    lake[ingestion.CATALOG].overwrite(create_df(spark, "stored_files", [existing_row]))
    store = Path(lake.path(ingestion.OBJECTS))
    (store / "unstructured/7/blocked.pdf").mkdir(parents=True)

    ingested_df = ingestion.ingest_uploads(lake, files_df, posts_df, accounts_df, SINCE)
    assert_rows(
        ingested_df.select("title", "action"), [("report", "update"), ("new", "insert")]
    )
    old_user, new_user = sorted(lake[ingestion.USERS].read().collect())
    assert (old_user.id, old_user.user_name, new_user.user_name) == (
        7,
        "Name 1",
        "Name 2",
    )
    assert {path: path.read_bytes() for path in store.rglob("*") if path.is_file()} == {
        store / "structured/7/report.v2.csv": b"rows",
        store / f"unstructured/{new_user.id}/new.txt": b"",
    }
    rejected_df = (
        lake[ingestion.REJECTS].read().filter("reason <> ''").select("file_name")
    )
    assert_rows(rejected_df, zip(names[2:]))
    catalog = sorted(lake[ingestion.CATALOG].read().collect())
    assert catalog[0] == (
        50,
        "report",
        "structured/7/report.v2",
        "csv",
        4,
        1,
        *existing_row[6:],
    )

    ingestion.ingest_uploads(lake, files_df, posts_df, accounts_df, SINCE)
    assert_rows(lake[ingestion.CATALOG].read(), catalog)

    january_files = {
        file
        for file in lake[ingestion.CATALOG].read().inputFiles()
        if "=202501/" in file
    }
    ingestion.ingest_uploads(
        lake, files_df.filter("file_name = 'new.txt'"), posts_df, accounts_df, SINCE
    )
    assert january_files and january_files < set(
        lake[ingestion.CATALOG].read().inputFiles()
    )
    assert_rows(lake[ingestion.CATALOG].read(), catalog)


def test_new_user_does_not_reuse_deleted_file_owner_id(spark, lake):
    lake[ingestion.CATALOG].overwrite(
        create_df(spark, "stored_files", [{"id": 1, "owner_id": 10**6}])
    )
    accounts = [
        (1, "store", 5, "Old"),
        (2, "forum", 5, "Renamed"),
        (3, "forum", 6, "New"),
    ]
    users_df = ingestion.upsert_store_users(
        lake, create_df(spark, "user_accounts", accounts), rename=False
    )
    assert_rows(
        users_df.select("user_name", F.col("id") > 10**6),
        [("Old", False), ("New", True)],
    )


LOG_TIMES = [datetime(2025, 5, 4, 23, 59, 59), datetime(2025, 5, 5), None]
LOG_ROWS = [
    (i, 1, "login", "{}", time, None, "storage") for i, time in enumerate(LOG_TIMES)
]


@pytest.mark.parametrize(
    "append", [retention.append_logs, Table.append], ids=["by day", "plain"]
)
def test_purge_physically_deletes_expired_rows(spark, lake, append):
    logs = lake[retention.LOGS]
    append(logs, create_df(spark, "activity_logs", LOG_ROWS))
    for n_deleted in (1, 0):
        report_df = retention.purge_logs(logs, date(2025, 12, 1))
        assert_rows(report_df, [("storage", n_deleted, 2, LOG_TIMES[1])])
    assert_rows(logs.read(), LOG_ROWS[1:])
    assert_rows(
        spark.read.parquet(*map(str, Path(logs.path).rglob("*.parquet"))), LOG_ROWS[1:]
    )


def test_time_travel_cannot_read_rows_purged_by_later_run(spark, lake, caplog):
    for _ in range(2):
        lake[retention.LOGS].overwrite(
            create_df(spark, "activity_logs", LOG_ROWS), retention.log_day_partition()
        )
    reopened_table = Lake(spark, lake.root)[retention.LOGS]
    files_before = set(reopened_table.read().inputFiles())
    retention.purge_logs(reopened_table, date(2025, 12, 1))
    assert_rows(reopened_table.read(version=2), LOG_ROWS[1:])
    assert (
        reopened_table.version().number == 2
        and set(reopened_table.read().inputFiles()) < files_before
    )
    assert "=20250504" in caplog.text
    with pytest.raises(FileNotFoundError):
        reopened_table.read(version=1)

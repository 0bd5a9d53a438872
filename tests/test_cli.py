"""CLI tests, run against the smallest dataset."""

import pytest

from quirelake import cli
from quirelake.queries import lakehouse, search, streams
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, read_table_rows


@pytest.fixture
def command(spark, lake, small_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main([*args, "--lake", lake.root, "--input", small_dir])


def test_stage_runs_standalone_and_is_skipped_on_resume(command, lake, small_dir):
    command("bronze-to-silver", "--run-id", "nightly")
    command("bronze-to-silver", "--run-id", "nightly")
    assert lake["silver"].version().number == 1
    assert_matches_sql(lake["silver"].read(), lakehouse.BRONZE_TO_SILVER_SQL, small_dir)


def test_ingest_uploads_extends_input_catalog(command, lake, small_dir):
    command("ingest-uploads", "--since", "2025-11-07")
    catalog_ids = {row.id for row in lake["stored_files"].read().collect()}
    assert catalog_ids > {
        row["id"] for row in read_table_rows(small_dir, "stored_files")
    }


def test_persisted_indexes_match_reference_results(command, lake, small_dir):
    command("build-indexes", "--pages")
    command("answer-requests", "--pages")
    papers_df, companies_df = (
        lake[f"results/{name}"].read() for name in ("papers", "companies")
    )
    assert_rows(
        papers_df.select(papers_df.columns[:5]), brute_force.search_papers(small_dir)
    )
    hits_df = companies_df.select(
        "request_id", "rank", "company_id", "score", "total_hits"
    )
    assert_matches_sql(hits_df, search.COMPANY_SEARCH_FILTERED_SQL, small_dir)
    assert_matches_sql(
        lake["results/recommend"].read(), search.COMPANY_RECOMMEND_SQL, small_dir
    )
    assert not lake["results/rejected"].read().filter("error = 'wrong_width'").isEmpty()


def test_sql_reads_live_documents_from_cdc_index(command, spark, tmp_path, small_dir):
    command("consume-changes", "companies")
    command(
        "sql", "SELECT * FROM {indexes/companies}", "--output", str(tmp_path / "out")
    )
    mirror_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(mirror_df, streams.COMPANY_MIRROR_STREAM_SQL, small_dir)


def test_query_prints_or_writes_result(command, spark, tmp_path, capsys):
    command("query", "search_outcomes")
    assert "found" in capsys.readouterr().out
    command("query", "search_outcomes", "--output", str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_error_message_names_missing_option(command):
    with pytest.raises(SystemExit, match="trends needs --lake"):
        cli.main(["trends"])

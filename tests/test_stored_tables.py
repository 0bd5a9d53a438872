"""Test the tables that queries persist in addition to the DataFrame they return."""

from datetime import timedelta

import numpy as np
import pytest

from quirelake.functions.dates import utc_now
from quirelake.operators import usage
from quirelake.plans import serving
from quirelake.plans import network as network_tables
from quirelake.queries import features, monitoring, network, search, trends
from quirelake.sources.inputs import input_path, read_input
from quirelake.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
    read_table_rows,
)


@pytest.fixture(autouse=True)
def queries_use_the_tests_lake(lake, monkeypatch):
    monkeypatch.setattr(Lake, "fresh", lambda _: lake)


def test_trends_refresh_writes_all_tables(spark, lake, small_dir):
    trends.trends_dashboard_refresh(spark, small_dir)
    leaders = (
        f"FROM ({trends.TOP_CONTRIBUTORS_SQL}) WHERE kind = 'institution' AND rank <= 5"
    )
    sql_by_table = {
        "avg_versions_by_category": trends.AVG_VERSIONS_BY_CATEGORY_SQL,
        "weekly_median_lag": trends.WEEKLY_MEDIAN_LAG_SQL,
        "cumulative_by_author": trends.CUMULATIVE_BY_AUTHOR_SQL,
        "cumulative_by_institution": trends.CUMULATIVE_BY_INSTITUTION_SQL,
        "top_contributors": trends.TOP_CONTRIBUTORS_SQL,
        "institution_weekly_series": f"""
            FROM ({trends.INSTITUTION_WEEKLY_SERIES_SQL})
            WHERE institution IN (SELECT contributor {leaders})""",
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(lake[f"trends/{name}"].read(), sql, small_dir)


def test_missing_affiliation_column_yields_no_institutions(spark, small_dir, tmp_path):
    for name in ("papers", "paper_authors"):
        df = read_input(spark, small_dir, name).drop("affiliation")
        df.write.parquet(input_path(tmp_path, name))
    assert trends.cumulative_by_institution(spark, tmp_path).isEmpty()
    assert not trends.cumulative_by_author(spark, tmp_path).isEmpty()


def test_monitor_refresh_writes_all_tables(spark, lake, small_dir):
    monitoring.run_monitor_refresh(spark, small_dir)
    latest_df = lake["monitor/latest_run_summary"].read()
    history_df = lake["monitor/run_history"].read()
    assert_matches_sql(latest_df, monitoring.LATEST_RUN_SUMMARY_SQL, small_dir)
    assert_matches_sql(history_df, monitoring.RUN_HISTORY_SQL, small_dir)
    trend_df = lake["monitor/stage_trend"].read().filter("status IN ('S', 'F')")
    in_range_df = trend_df.filter(
        "created_at::DATE BETWEEN '2025-03-01' AND '2025-09-30'"
    )
    assert_matches_sql(in_range_df, monitoring.STAGE_TREND_SQL, small_dir)


def test_network_tables_share_refresh_timestamp(spark, lake, small_dir):
    started_at = utc_now()
    network.coauthor_network_refresh(spark, small_dir)
    edges_df = lake[network_tables.EDGES].read()
    stats_df = lake[network_tables.AUTHOR_STATS].read()
    assert_matches_sql(
        edges_df.drop("updated_at"), network.COAUTHOR_EDGES_SQL, small_dir
    )
    ((updated_at,),) = (
        edges_df.select("updated_at")
        .union(stats_df.select("updated_at"))
        .distinct()
        .collect()
    )
    assert started_at <= updated_at < started_at + timedelta(minutes=1)


def test_vector_search_reports_requests_with_wrong_dimension(
    spark, lake, small_dir, caplog
):
    search.knn_exact(spark, small_dir, Lake(spark, lake.path("own")))
    rejected_table = lake[f"own/{serving.REJECTED_REQUESTS}"]
    expected = [
        (row["request_id"], len(row["vector"]), "wrong_width")
        for row in read_table_rows(small_dir, "search_requests")
        if row["endpoint"] == "knn"
        and row["vector"] is not None
        and len(row["vector"]) != 100
    ]
    assert expected and rejected_table.path in caplog.text
    assert_rows(rejected_table.read().filter("error = 'wrong_width'"), expected)


def test_new_requests_are_served_from_persisted_indexes(spark, lake):
    papers_df = create_df(spark, "papers", [("p", "Dark matter", "halo")])
    company = {"company_id": "c", "name": "Acme", "cluster": 1, "vector": [1.0] * 100}
    serving.build_indexes(lake, papers_df, create_df(spark, "companies", [company]))
    requests_df = create_df(
        spark, "search_requests", [(1, "papers", "halos"), (2, "recommend", "acme")]
    )
    serving.answer_requests(Lake(spark, lake.root), requests_df)
    hits_df = lake[serving.HITS].read().select("request_id", "label")
    assert_rows(hits_df, [(1, "Dark matter"), (2, "Acme")])
    assert lake["paper_index/postings"].version().number == 1


def test_json_parsing_is_consistent_under_default_spark_config(spark):
    # Synthetic payloads: a valid object with a duplicate key, and one with trailing text.
    payloads = [
        '{"search_query":["dup"],"x":1,"x":2}',
        '{"search_query":["inj"]},"end of document"',
    ]
    logs_df = create_df(
        spark, "activity_logs", [(1, 1, "full_search", payload) for payload in payloads]
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert_rows(usage.top_keywords(usage.to_search_counts(logs_df)), [("dup", 1)])

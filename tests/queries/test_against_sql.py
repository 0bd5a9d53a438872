"""Check every query that can be expressed in SQL against its reference SQL."""

import sys

import pytest
from pyspark.sql import functions as F

from quirelake.queries import all_queries, trends, uploads, usage
from quirelake.queries.lakehouse import CLEAN_AUTHORS, CATEGORY_CODES
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    run_sql,
    read_table_rows,
)

STATEMENTS = {
    query: sql
    for name, query in all_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@parametrize_queries(*STATEMENTS)
def test_query_matches_reference_sql(query, result, data_dir):
    assert_matches_sql(result, STATEMENTS[query], data_dir)


@parametrize_queries(usage.keyword_report_upsert)
def test_keyword_report_upsert_retains_dropped_keywords_with_unique_ids(
    result, data_dir
):
    assert_matches_sql(result.drop("id"), usage.KEYWORD_REPORT_WITHOUT_IDS, data_dir)
    ids = [row.id for row in result.collect()]
    assert len(set(ids) - {None}) == len(ids)


def get_max_store_account_id(data_dir):
    accounts = read_table_rows(data_dir, "user_accounts")
    return max((row["id"] for row in accounts if row["realm"] == "store"), default=0)


@parametrize_queries(uploads.user_upsert)
def test_upsert_assigns_new_users_unique_ids_above_existing_max(result, data_dir):
    assert_matches_sql(result.drop("id"), uploads.MERGED_USERS_WITHOUT_IDS, data_dir)
    rows = result.collect()
    max_id = get_max_store_account_id(data_dir)
    assert len({row.id for row in rows}) == len(rows)
    assert all(
        row.id > max_id if row.old_id is None else row.id == row.old_id for row in rows
    )


@parametrize_queries(uploads.file_ingestion_run)
def test_ingestion_writes_one_entry_per_catalog_key(result, data_dir):
    is_existing_owner = F.col("owner_id") <= get_max_store_account_id(data_dir)
    masked_df = result.withColumns(
        {
            name: F.when(is_existing_owner, F.col(name))
            for name in ("owner_id", "file_path")
        }
    )
    assert_matches_sql(masked_df, uploads.INGESTED_FILES_WITHOUT_NEW_IDS, data_dir)


@parametrize_queries(trends.weekly_median_lag_approx)
def test_approximate_median_is_within_one_percent_in_rank(result, data_dir):
    sql = f"SELECT category, week_start, list(days) FROM {trends.PUBLICATION_LAGS} GROUP BY ALL"
    groups = {
        (category, week): sorted(lags)
        for category, week, lags in run_sql(sql, data_dir)[1]
    }
    rows = result.collect()
    assert len(rows) == len(groups)
    for category, week, n_papers, median in rows:
        lags = groups[category, week]
        median_range = lags[max(0, int(0.49 * n_papers) - 1) : int(0.51 * n_papers) + 1]
        assert n_papers == len(lags) and median_range[0] <= median <= median_range[-1]


@parametrize_queries(trends.category_authors_approx)
def test_approximate_author_counts_are_within_five_percent(result, data_dir):
    sql = f"""
        SELECT code, count(DISTINCT p.id), count(DISTINCT name)
        FROM (SELECT id, unnest({CATEGORY_CODES}) AS code FROM papers) p
        LEFT JOIN {CLEAN_AUTHORS} ON paper_id = p.id GROUP BY code"""
    exact = sorted(run_sql(sql, data_dir)[1])
    estimated = sorted(result.collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )

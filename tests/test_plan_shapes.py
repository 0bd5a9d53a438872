"""Test predicate pushdown, column pruning and single evaluation of expensive expressions."""

import re

import pytest
from pyspark.sql import functions as F

from quirelake.functions.analysis import english_terms
from quirelake.queries import all_queries
from tests.support import assert_rows, executed_plan, create_df, settings


@pytest.fixture
def plan_of(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: executed_plan(all_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_keywords", "EqualTo(action,full_search)"),
        ("harvest_versions", "EqualTo(folder,harvest)"),
        ("feed_recent_entries", "StringStartsWith(folder,feed/)"),
        ("upload_scan", "GreaterThanOrEqual(modified_at,2025-11-07T00:00)"),
        ("stage_trend", "LessThan(created_at,2025-10-01T00:00)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("upload_owner_lookup", "content"),
        ("file_type_usage", "content"),
        ("weekly_median_lag", "abstract"),
        ("cumulative_by_author", "affiliation"),
        ("company_display_fields", "vector"),
    ],
)
def test_wide_columns_are_pruned(plan_of, name, unread):
    assert not re.search(rf"ReadSchema: .*\b{unread}:", plan_of(name))


@pytest.mark.parametrize(
    ("name", "parser"),
    [("top_keywords", "parseJson"), ("harvest_window_scan", "from_xml")],
)
def test_each_row_is_parsed_once(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


def test_stemming_uses_one_arrow_eval_for_all_columns(spark):
    texts_df = create_df(
        spark, "a string, b string, c string", [("Running dogs", "the ponies", None)]
    )
    terms_df = texts_df.select(
        *(english_terms(F.col(name)) for name in texts_df.columns)
    )
    assert executed_plan(terms_df).count("ArrowEvalPython") == 1
    assert_rows(terms_df, [(["run", "dog"], ["poni"], [])])

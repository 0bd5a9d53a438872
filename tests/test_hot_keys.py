"""Test that operators return exact results and distribute their work under key skew."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quirelake.operators import coauthors, frames, ranking, trends
from quirelake.operators.merge import upsert
from quirelake.sources.scratch import materialize
from tests.support import assert_rows, executed_plan, create_df, settings

# Disable broadcast joins and lower the AQE skew thresholds so that tables of a few megabytes
# are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which share one hot key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997)
    return (
        spark.range(60_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "n")
    )


def test_join_summary_uses_skew_join_before_window_on_join_key(skewed):
    joined_df = frames.join_summary(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        ranking.top_k_per_group(joined_df, ["key"], ["n"], 1)
    )


def test_upsert_uses_skew_join_for_hot_target_key(spark, skewed):
    changes_df = spark.range(5).select(F.col("id").alias("key"), F.col("id").alias("n"))
    assert "skew=true" in executed_plan(
        upsert(skewed, changes_df, ["key"], order=["n"])
    )


@pytest.mark.parametrize(
    ("n_keys", "step"), [(3, "PushedFilters: [In(id"), (2000, "LeftSemi")]
)
def test_restrict_chooses_pushdown_or_semi_join_by_key_count(spark, n_keys, step):
    filtered_df = frames.restrict(
        materialize(spark.range(3000)), spark.range(n_keys), "id"
    )
    assert step in executed_plan(filtered_df)
    assert_rows(filtered_df, spark.range(n_keys))


def test_frequencies_are_exact_for_common_and_rare_keys(skewed, monkeypatch):
    monkeypatch.setattr(frames, "MAX_COMMON_KEYS", 10)
    expected = skewed.withColumn("df", F.count("*").over(Window.partitionBy("key")))
    assert_rows(frames.with_frequency(skewed, ["key"], "df"), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(ranking.top_k_per_group(skewed, ["key"], ["n"], 1000))
    assert "row_number(), 1000, Partial" in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_rows_matches_row_number(skewed, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("n"))
    expected = skewed.withColumn("rank", F.row_number().over(window))
    assert_rows(ranking.rank_rows(skewed, keys, [F.desc("n")]), expected)


def test_deep_pagination_is_exact(spark):
    hits_df = spark.range(30_000).select((F.col("id") % 5).alias("request"), "id")
    pages = [(0, 500), (1, None), (2, 0), (3, 601), (4, 600)]
    pages = create_df(spark, "request bigint, page_number int", pages)
    expected = [
        (request, (rank - 1) * 5 + request, rank, 6000)
        for request, first_rank in ((0, 4991), (1, 1), (2, 1), (4, 5991))
        for rank in range(first_rank, first_rank + 10)
    ]
    assert_rows(ranking.paginate(hits_df, pages, "request", ["id"], 10), expected)


def test_cumulative_submissions_splits_skewed_day_across_partitions(spark):
    daily_counts = [
        ("author", "a", date(2025, 1, 1), 2),
        ("author", "a", date(2025, 1, 2), 95_000),
    ]
    schema = "kind string, contributor string, published date, n_submissions bigint"
    cumulative_df = trends.compute_cumulative_submissions(
        create_df(spark, schema, daily_counts), "author"
    )
    rows = cumulative_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.cum_submissions for row in rows) == list(range(1, 95_003))
    assert {row.cum_submissions for row in rows if row.published.day == 1} == {1, 2}
    assert len({row.task for row in rows}) > 5


def test_degrees_and_repeated_edges_avoid_pair_explosion_on_large_paper(spark):
    # A paper with 200,000 authors would expand to 20 billion pairs.
    large_paper_df = spark.range(200_000).select(
        F.lit("giant"), F.col("id").cast("string")
    )
    small_paper_df = create_df(
        spark,
        "paper_id string, author string",
        [("p", "1"), ("p", "2"), ("p", "guest")],
    )
    members_df = small_paper_df.union(large_paper_df)
    assert_rows(coauthors.coauthor_edges(members_df, min_weight=2), [("1", "2", 2)])
    degree_counts_df = coauthors.degrees(members_df).groupBy("degree").count()
    assert_rows(degree_counts_df, [(2, 1), (199_999, 199_998), (200_000, 2)])

"""Test upserts, insert deduplication and surrogate key generation."""

from pyspark.sql import functions as F

from quirelake.operators.merge import prepare_inserts, upsert, with_new_ids
from tests.support import assert_rows, create_df

TARGET_SCHEMA = "id bigint, key string, n int, note string"


def test_upsert_applies_latest_change_and_preserves_unmatched_rows(spark):
    target_df = create_df(spark, "key string, n int", [("a", 1), ("b", 2), (None, 3)])
    changes = [("a", 7, 1), ("a", None, 2), ("c", 4, 1), (None, 5, 1)]
    changes = create_df(spark, "key string, n int, turn int", changes)
    merged_df = upsert(target_df, changes, ["key"], order=["turn"])
    expected = [("a", None), ("b", 2), ("c", 4), (None, 5)]
    assert_rows(merged_df, expected)
    assert_rows(upsert(merged_df, changes, ["key"], order=["turn"]), expected)


def test_partial_update_preserves_ids_and_other_columns(spark):
    target_df = create_df(
        spark,
        TARGET_SCHEMA,
        [(5, "a", 1, "old"), (9, "a", 2, "twin"), (7, "b", None, "old")],
    )
    changes_df = create_df(
        spark,
        TARGET_SCHEMA,
        [(1, "a", 2, "new"), (1, "b", None, "new"), (1, "c", 3, "new")],
    )
    merged_df = upsert(
        target_df,
        changes_df,
        ["key"],
        update=["n"],
        id_column="id",
        action_column="action",
    )
    *existing_rows, inserted_row = sorted(merged_df.collect())
    assert existing_rows == [
        (5, "a", 2, "old", "update"),
        (7, "b", None, "old", "keep"),
        (9, "a", 2, "twin", "keep"),
    ]
    assert inserted_row.id > 9 and inserted_row[1:] == ("c", 3, "new", "insert")


def test_insert_only_and_empty_changes(spark):
    target_df = create_df(spark, "key string, n int", [("a", 1)])
    changes_df = create_df(spark, "key string, n int", [("a", 2), ("b", 3)])
    assert_rows(upsert(target_df, changes_df, ["key"], update=[]), [("a", 1), ("b", 3)])
    assert_rows(upsert(target_df, changes_df.limit(0), ["key"]), target_df)


def test_collation_matches_keys_ignoring_case_and_accents(spark):
    target_df = create_df(spark, "key string, n int", [("Café", 1)])
    changes_df = create_df(
        spark, "key string, n int", [("CAFE", 2), ("tea", 3), ("Tea", 4)]
    )
    merged_df = upsert(
        target_df, changes_df, ["key"], order=["n"], collation="UNICODE_CI_AI"
    )
    assert merged_df.dtypes == target_df.dtypes
    assert_rows(merged_df, [("Café", 2), ("Tea", 4)])


def test_prepare_inserts_uses_null_safe_key_equality(spark):
    target_df = create_df(spark, TARGET_SCHEMA, [(1, "a", None, "x")])
    candidates_df = create_df(
        spark, TARGET_SCHEMA, [(None, "a", None, "y"), (None, "a", 1, "z")]
    ).drop("id")
    assert_rows(
        prepare_inserts(candidates_df, target_df, ["key", "n"], "id").drop("id"),
        [("a", 1, "z")],
    )


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    target_df = create_df(spark, "id bigint", [(2**40,)])
    keys_df = spark.range(20_000).toDF("key")
    single_part_df, multi_part_df = (
        with_new_ids(keys_df.repartition(n), target_df, ["key"], "id") for n in (1, 7)
    )
    n_distinct, min_id = single_part_df.agg(F.count_distinct("id"), F.min("id")).first()
    assert n_distinct == 20_000 and min_id > 2**40
    assert single_part_df.exceptAll(multi_part_df).isEmpty()

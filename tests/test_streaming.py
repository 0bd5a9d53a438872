"""Test streaming restarts, replays, late data and failed batches using synthetic messages."""

import json
from collections import Counter
from datetime import UTC, datetime
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from quirelake.operators.changes import FILE_FIELDS
from quirelake.queries import streams
from quirelake.sources.inputs import input_path, read_input
from quirelake.streaming import aggregates, documents
from quirelake.streaming.documents import COMPANIES, FILES, QUERIES
from quirelake.streaming.sinks import MergeOnReadTable
from quirelake.streaming.sources import (
    as_change_messages,
    create_backfill_stream,
    read_input_stream,
)
from tests.ragged import envelope, record
from tests.support import assert_rows, create_df


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a file to an input table and returns a stream over the whole table."""

    def append_and_stream(table, rows):
        writer = create_df(spark, table, rows).coalesce(1).write.mode("append")
        writer.parquet(input_path(tmp_path, table))
        return read_input_stream(spark, tmp_path, table)

    return append_and_stream


def build_change_message(index, offset, value, key=None):
    key = key and json.dumps({"payload": {"company_id": key}}).encode()
    return index.topic, 0, offset, datetime(2025, 12, 1), key, value


def crash_after_first_write(patch):
    original_add = MergeOnReadTable.add

    def add_then_crash(table, batch_df, batch_id):
        original_add(table, batch_df, batch_id)
        raise OSError("the process is gone")

    patch.setattr(MergeOnReadTable, "add", add_then_crash)


def test_late_and_replayed_changes_do_not_revert_deletes_or_updates(lake, deliver):
    def build_change(offset, op, **row):
        return build_change_message(FILES, offset, envelope(op, row))

    missing_key_row = {"action": "ai_recommendation", "details": {"segment_name": "x"}}
    first_batch = [
        build_change(1, "c", id=1, title="doomed"),
        build_change(2, "c", id=2, title="old"),
    ]
    first_batch += [
        build_change(3, "c", title="keyless"),
        build_change_message(QUERIES, 3, envelope("c", missing_key_row)),
    ]
    second_batch = [build_change(5, "d", id=1), build_change(6, "u", id=2, title="new")]
    for batch in (
        first_batch,
        second_batch,
        [*first_batch, build_change(4, "u", id=1, title="late")],
    ):
        query = documents.consume_changes(deliver("change_messages", batch), lake)
    assert [progress.batchId for progress in query.recentProgress] == [2]
    assert_rows(FILES.documents(lake).select("id", "title"), [(2, "new")])
    for index in (FILES, QUERIES):
        assert_rows(index.rejects(lake).read(), [(index.topic, 0, 3)])


def test_documents_are_independent_of_batching_and_order(spark, lake, small_dir):
    messages_df = read_input(spark, small_dir, "change_messages")
    out_of_order_stream = create_backfill_stream(
        messages_df, lake.path("inbox"), "offset", n_batches=3
    )
    documents.consume_changes(out_of_order_stream, lake, [FILES, QUERIES, COMPANIES])
    assert_rows(FILES.documents(lake), streams.change_file_documents(spark, small_dir))
    assert_rows(
        QUERIES.documents(lake), streams.change_query_documents(spark, small_dir)
    )
    assert_rows(
        COMPANIES.documents(lake), streams.company_mirror_stream(spark, small_dir)
    )


def test_failed_batch_is_reprocessed_after_restart(lake, deliver):
    def failing_encoder(texts):
        raise OSError("no model")

    stream = deliver(
        "change_messages",
        [build_change_message(FILES, 1, envelope("c", {"id": 1, "title": "a"}))],
    )
    with pytest.raises(StreamingQueryException):
        documents.consume_changes(stream, lake, [FILES], failing_encoder)
    assert FILES.documents(lake).isEmpty()
    documents.consume_changes(stream, lake, [FILES])
    assert FILES.documents(lake).count() == 1


def test_running_cdc_stream_applies_tombstones_and_reinserts(lake, deliver):
    def build_insert(offset, key, name):
        return build_change_message(
            COMPANIES, offset, envelope("c", {"name": name}), key
        )

    stream = deliver(
        "change_messages", [build_insert(1, "007", "a"), build_insert(2, "008", "b")]
    )
    query = documents.consume_changes(
        stream, lake, [COMPANIES], interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        tombstones = [
            build_change_message(COMPANIES, 3, None, "007"),
            build_change_message(COMPANIES, 4, None, "008"),
        ]
        empty_message = build_change_message(COMPANIES, 6, b"", "008")
        deliver(
            "change_messages",
            [*tombstones, build_insert(5, "008", "again"), empty_message],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        COMPANIES.documents(lake).select("company_id", "name"), [("008", "again")]
    )


def test_batch_written_before_crash_is_counted_exactly_once(lake, deliver, monkeypatch):
    details = '{"search_query": ["solar"], "query_id": ""}'
    stream = deliver(
        "activity_logs", [(1, 1, "full_search", details, datetime(2025, 6, 1))]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_first_write(patch)
        aggregates.stream_search_counts(stream, lake)
    late_stream = deliver(
        "activity_logs", [(2, 1, "full_search", details, datetime(2020, 1, 1))]
    )
    aggregates.stream_search_counts(late_stream, lake)
    assert_rows(
        aggregates.search_counts(lake).read(), [("solar", 2, 2, datetime(2025, 6, 1))]
    )


def test_edge_stream_recovers_from_crash_between_table_writes(
    lake, deliver, monkeypatch
):
    stream = deliver("paper_authors", [(1, "p", "a"), (2, "p", "b")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_first_write(patch)
        aggregates.stream_coauthor_edges(stream, lake)
    resumed_stream = deliver(
        "paper_authors", [(3, "p", " a\n"), (4, "p", "c"), (5, "p", "d")]
    )
    aggregates.stream_coauthor_edges(resumed_stream, lake)
    expected = [(*pair, 1) for pair in combinations("abcd", 2)]
    assert_rows(aggregates.coauthor_edges(lake).read(), expected)


def test_totals_are_correct_before_and_after_compaction(spark, lake):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(lake["t"], "id bigint, n bigint", sum_by_id)
    totals = Counter()
    for batch_id, keys in enumerate(
        [range(30), *([i, 7, 30 + i] for i in range(10, 21))]
    ):
        table.add(create_df(spark, table.schema, [(key, 1) for key in keys]), batch_id)
        totals.update(keys)
        assert_rows(table.read(), totals.items())
        # Compaction runs only once appends have doubled the table's size.
        assert lake["t"].version().number == (1 if batch_id < 10 else 2)
    assert len(lake["t"].version().writes) == 2


def test_file_documents_include_configured_columns(lake, deliver):
    index = documents.file_index({**FILE_FIELDS, "tags": "array<string>"})
    insert_message = build_change_message(
        FILES, 1, envelope("c", {"id": 1, "title": "a", "tags": ["x"]})
    )
    documents.consume_changes(
        deliver("change_messages", [insert_message]), lake, [index]
    )
    assert_rows(index.documents(lake).select("id", "tags"), [(1, ["x"])])


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, lake):
    table = MergeOnReadTable(lake["t"], "id bigint", fold=None)
    table.add(spark.range(1), batch_id=5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.add(spark.range(1), batch_id=0)


def test_backfill_is_split_into_micro_batches(spark, lake):
    logs_df = create_df(spark, "activity_logs", [(i, 1, "login") for i in range(60)])
    query = aggregates.stream_search_counts(
        create_backfill_stream(logs_df, lake.path("in"), "id", 3), lake
    )
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]


def test_broker_timestamps_convert_to_utc_regardless_of_session_timezone(spark):
    records_df = create_df(spark, "change_messages", [("topic", 0, 1)])
    sent_at = F.lit(datetime(2025, 12, 1, tzinfo=UTC))
    converted_df = as_change_messages(records_df.withColumn("timestamp", sent_at))
    assert converted_df.dtypes == records_df.dtypes
    assert converted_df.first().timestamp == datetime(2025, 12, 1)

"""Compare the streamed document tables with a sequential in-memory replay of the CDC events."""

import json

from quirelake.operators.changes import FILES_TOPIC, LOGS_TOPIC
from quirelake.queries import streams
from tests import brute_force
from tests.support import assert_embeddings, assert_rows, parametrize_queries


@parametrize_queries(streams.change_file_documents)
def test_change_file_documents(result, data_dir):
    files = {}
    for is_delete, row in brute_force.read_ordered_changes(data_dir, FILES_TOPIC):
        files[row.get("id")] = (
            None if is_delete else row | {"content": row.get("content") or ""}
        )
    columns = result.columns[:-2]
    documents = result.collect()
    active_files = [file for key, file in files.items() if file and key is not None]
    assert_rows(
        [row[:-2] for row in documents],
        [map(file.get, columns) for file in active_files],
    )
    assert_embeddings(
        (row[field], row[f"vector_{field}"])
        for row in documents
        for field in ("title", "content")
    )


@parametrize_queries(streams.change_query_documents)
def test_change_query_documents(result, data_dir):
    expected = {}
    for is_delete, row in brute_force.read_ordered_changes(data_dir, LOGS_TOPIC):
        details = brute_force.parse_json_object(row.get("details")) or {}
        key = details.get("hash_id") or row.get("hash_id")
        if key is None or row.get("action") != "ai_recommendation":
            continue
        if is_delete:
            expected.pop(key, None)
        elif details:
            query = details.get("segment_name", "")
            response = brute_force.parse_json_object(details.get("ml_response"))
            expected[key] = (
                row.get("user_id"),
                query,
                row.get("created_at"),
                False,
                response,
            )
    documents = result.collect()
    actual = {
        row.id: (*row[1:5], json.loads(row.recommendation or "null"))
        for row in documents
    }
    assert actual == expected and len(documents) == len(expected)
    assert_embeddings((row.query, row.query_vector) for row in documents)

"""Check that line deduplication with an incrementally updated index matches a full recount."""

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from quirelake.llm import queries
from quirelake.llm.cuckoo import CuckooFilter
from quirelake.llm.line_dedup import LineIndex
from quirelake.sources.inputs import input_path
from tests.llm import corpus
from tests.support import assert_rows


def key(line):
    return corpus.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def expected_line_dedup(rows, indexed_rows, min_documents, min_chars=1):
    docs_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                docs_by_line[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = {
            n
            for n, line in enumerate(lines)
            if len(docs_by_line[key(line)]) >= min_documents
        }
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )
        yield doc_id, cleaned_text, len(lines), sorted(dropped), "given"


def assert_deduplicates_lines(spark, index, rows, indexed_rows):
    actual = index.clean(corpus.documents(spark, rows), block_bytes=50_000)
    expected = expected_line_dedup(
        rows, indexed_rows, index.min_documents, index.min_chars
    )
    assert_rows(
        actual.select("doc_id", "text", "n_lines", "dropped", "address"), expected
    )


def count_filter_tags(index):
    return sum(
        np.count_nonzero(np.frombuffer(row.tags, "u2"))
        for row in index.filters.collect()
    )


def test_cuckoo_filter_removal_preserves_other_keys():
    keys = np.arange(200_000, dtype=np.uint64)
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.of(keys[:5000]).to_bytes())
    assert cuckoo.add(keys[5000:7500])
    cuckoo.remove(keys[:2000])
    assert cuckoo.contains(keys[2000:7500]).all()
    assert (
        cuckoo.contains(keys[:2000]).sum() <= 3
        and cuckoo.contains(keys[7500:]).mean() < 2e-4
    )
    assert not cuckoo.add(keys[7500:20_000])


@pytest.mark.parametrize(("min_documents", "min_chars"), [(3, 1), (10, 30)])
def test_removes_frequent_lines_from_every_document(spark, min_documents, min_chars):
    variants = [
        (700, " Menu\r\nÉ\n\nonly\nonly\nonly"),
        (701, "MENU\né\n"),
        (702, "menu\x0b\né"),
    ]
    rows = corpus.generate_ragged_corpus() + variants
    index = LineIndex.empty(spark, min_documents, min_chars, n_shards=3)
    assert_deduplicates_lines(
        spark, index.insert(corpus.documents(spark, rows)), rows, rows
    )


def test_deleting_documents_restores_previous_index_state(spark, tmp_path):
    common = "\n".join(f"line {n}" for n in range(300))
    first = [(1, f"a\nb\n{common}"), (2, "a\nc")]
    second = [(3, f"b\n{common}"), (None, "c")]
    rows = first + second
    initial_index = LineIndex.empty(spark, 2, n_shards=2).insert(
        corpus.documents(spark, first)
    )
    initial_index.save(f"{tmp_path}/i")
    loaded = LineIndex.load(spark, f"{tmp_path}/i")
    after_insert = loaded.insert(corpus.documents(spark, rows))
    assert_deduplicates_lines(spark, after_insert, rows, rows)

    after_delete = after_insert.delete(
        corpus.documents(spark, [(3, None), (3, None), (None, None), (99, "a")])
    )
    assert_deduplicates_lines(spark, after_delete, rows, first)
    assert_rows(after_delete.counts, loaded.counts)
    assert_rows(after_delete.references, loaded.references)
    assert [
        count_filter_tags(index) for index in (loaded, after_insert, after_delete)
    ] == [1, 303, 1]


def test_filter_false_positives_do_not_drop_lines(spark):
    rows = [(1, "a\nb"), (2, "a\nc")]
    index = LineIndex.empty(spark, 2, n_shards=1).insert(corpus.documents(spark, rows))
    all_line_filters = (
        LineIndex.empty(spark, 1, n_shards=1)
        .insert(corpus.documents(spark, rows))
        .filters
    )
    assert_deduplicates_lines(
        spark, LineIndex(**vars(index) | {"filters": all_line_filters}), rows, rows
    )


def test_empty_input(spark):
    index = LineIndex.empty(spark).insert(corpus.documents(spark, []))
    assert_deduplicates_lines(spark, index, corpus.EDGE_CASE_ROWS, [])
    assert_deduplicates_lines(spark, index, [], [])


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{input_path(data_dir, 'documents')}'"
        )
        expected = conn.sql(queries.FREQUENT_LINE_REMOVAL_SQL).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows(queries.frequent_line_removal(spark, data_dir), expected)

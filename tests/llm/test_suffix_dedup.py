"""Compare duplicate substrings found by prefix-free parsing with a brute-force search."""

import random
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from quirelake.llm import arrays, queries
from quirelake.llm.prefix_free import Parsing
from quirelake.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import corpus
from tests.support import assert_rows
from tests.test_lost_tasks import fail_first_task_attempt

BYTES = st.sampled_from([b"a", b"ab", b"\x00\x01", bytes(range(256))]).flatmap(
    lambda alphabet: st.lists(st.sampled_from(alphabet), min_size=60, max_size=200).map(
        bytes
    )
)


def expected_suffix_dedup(rows, min_bytes):
    seen = set()
    for doc_id, group in groupby(
        sorted(rows, key=corpus.nulls_last), lambda row: row[0]
    ):
        doc_substrings = set()
        for data in ((text or "").encode() for _, text in group):
            is_duplicate = np.zeros(len(data), bool)
            for pos in range(len(data) - min_bytes + 1):
                doc_substrings.add(substring := data[pos : pos + min_bytes])
                if substring in seen:
                    is_duplicate[pos : pos + min_bytes] = True
            boundaries = np.flatnonzero(
                np.diff(is_duplicate, prepend=False, append=False)
            ).tolist()
            cleaned = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
            yield doc_id, len(data), list(
                zip(boundaries[::2], boundaries[1::2])
            ), cleaned
        seen |= doc_substrings


@given(BYTES, st.sampled_from([12, 13, 50, 51]))
@trials(max_examples=60, deadline=None, derandomize=True, database=None)
def test_prefix_free_suffix_order_matches_naive_sort(text, depth):
    text, parsing = text + text[7:], Parsing(depth)
    triggers = parsing.triggers(*arrays.flatten_bytes(pa.array([text]))).tolist()
    last_start = len(text) - depth
    phrases = [
        (prev + 1, pos) for prev, pos in pairwise([-1, *triggers]) if prev < last_start
    ]
    assert phrases[-1][1] >= last_start
    assert all(pos - start + parsing.window <= depth for start, pos in phrases)

    contexts = pa.array([text[start : pos + depth] for start, pos in phrases])
    order, runs = parsing.suffix_order(
        contexts, np.array([pos - start for start, pos in phrases])
    )
    substrings = [text[pos : pos + depth] for pos in order]
    assert substrings == sorted(
        text[pos : pos + depth] for pos in range(last_start + 1)
    )
    assert np.diff(runs).tolist() == [
        len(list(group)) for _, group in groupby(substrings)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"hot_trigger": 5, "block_bytes": 40_000},
        {"min_bytes": 13, "block_bytes": 90_000},
    ],
    ids=["default", "hot triggers", "short strings"],
)
def test_duplicate_substrings_match_brute_force(spark, options):
    rng = random.Random(1)
    repetitive_rows = [
        (500 + n, "".join(rng.choices(["a" * 9, "b\0"], k=80))) for n in range(40)
    ]
    rows = corpus.generate_ragged_corpus() + repetitive_rows
    actual = remove_duplicate_substrings(corpus.documents(spark, rows), **options)
    assert_rows(actual, expected_suffix_dedup(rows, options.get("min_bytes", 50)))


def test_ignores_matches_below_min_bytes_or_spanning_document_boundaries(spark):
    text = corpus.LONG_LINE
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:49]),
        (4, text[:60]),
        (5, f"<{text[:50]}>"),
    ]
    actual = remove_duplicate_substrings(
        fail_first_task_attempt(corpus.documents(spark, rows))
    ).filter("size(removed) > 0")
    assert_rows(actual, [(5, 52, [(1, 51)], b"<>")])


def test_empty_input(spark):
    assert remove_duplicate_substrings(corpus.documents(spark, [])).isEmpty()


def test_repeated_passages_query(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in expected_suffix_dedup(
            corpus.read_documents(small_dir), 50
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_dir), expected)

"""Tests for MinHash Jaccard estimates and clustering by LSH banding with verification."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from quirelake.llm import queries
from quirelake.llm.minhash import (
    MinHash,
    cluster_by_minhash,
    evaluate_splice_similarity,
)
from tests.llm import corpus
from tests.support import assert_rows


def signature(text):
    return MinHash().signatures(pa.array([text], pa.string()))[0]


def expected_splice_results(rows):
    sorted_rows = [
        (doc_id, text or "") for doc_id, text in sorted(rows, key=corpus.nulls_last)
    ]
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        half = len(text) // 2
        spliced = text[: len(text) - half] + next_text[:half]
        sig, spliced_sig, next_sig = map(signature, (text, spliced, next_text))
        similarities = float((sig == spliced_sig).mean()), float(
            (sig == next_sig).mean()
        )
        digests = (
            sha256(spliced.encode()).digest(),
            sig.tobytes(),
            spliced_sig.tobytes(),
        )
        yield doc_id, len(text), *digests, *similarities


def test_signature_agreement_is_an_unbiased_jaccard_estimate():
    rng, errors = random.Random(0), []
    for mutation_rate in np.linspace(0, 0.5, 60):
        original = corpus.generate_text(rng, 400)
        mutated = corpus.mutate_text(rng, original, mutation_rate)
        a = corpus.shingle_set(original, 5)
        b = corpus.shingle_set(mutated, 5)
        errors.append(
            (signature(original) == signature(mutated)).mean() - len(a & b) / len(a | b)
        )
    assert abs(np.mean(errors)) < 0.015 and np.abs(errors).max() < 0.15


def test_fingerprint_depends_only_on_text(spark):
    rows = corpus.generate_ragged_corpus()
    actual = corpus.documents(spark, rows).select(
        "doc_id", MinHash().fingerprint("text")
    )
    assert_rows(actual, [(doc_id, signature(text).tobytes()) for doc_id, text in rows])


def test_verified_lsh_clusters_match_brute_force(spark):
    rows = corpus.generate_ragged_corpus()
    actual = cluster_by_minhash(corpus.documents(spark, rows))
    assert_rows(actual, corpus.jaccard_components(rows, 5, "0.8"))


@pytest.mark.parametrize(
    "rows",
    [corpus.generate_ragged_corpus(), [(7, "alone in the table")], []],
    ids=["ragged", "one", "none"],
)
def test_splices_each_document_with_the_next_across_blocks(spark, rows):
    actual = evaluate_splice_similarity(
        corpus.documents(spark, rows), block_bytes=20_000
    )
    assert_rows(actual, expected_splice_results(rows))


def test_empty_input_has_no_clusters(spark):
    assert cluster_by_minhash(corpus.documents(spark, [])).isEmpty()


def test_document_fingerprints_query(spark, small_dir):
    rows = corpus.read_documents(small_dir)
    component = {row[0]: row[2] for row in corpus.jaccard_components(rows, 5, "0.8")}
    expected = [
        (*row[:2], *(digest.hex() for digest in row[2:5]), *row[5:], component[row[0]])
        for row in expected_splice_results(rows)
    ]
    assert_rows(queries.document_fingerprints(spark, small_dir), expected)
    assert np.mean([row[5] > row[6] for row in expected]) > 0.9

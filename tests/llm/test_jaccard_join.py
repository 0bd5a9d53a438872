"""Check that the prefix-filtered join yields the same clusters as an all-pairs comparison."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from quirelake.llm import arrays, linkage, queries
from quirelake.llm.jaccard_join import cluster_by_jaccard, prefix_keys
from tests.llm import corpus
from tests.support import assert_rows


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), 1]
)
@pytest.mark.parametrize("class_limits", [(), (2, 2), (3, 6), (2, 3, 4)])
def test_sets_at_the_threshold_share_a_prefix_key(threshold, class_limits):
    rng = np.random.default_rng(0)
    for n_union in [*range(1, 60), 300, 2000]:
        tokens = np.sort(
            arrays.mix(rng.choice(10**9, n_union, False).astype(np.uint64))
        )
        frequency = rng.integers(2, 9, n_union)
        # Worst case: the tokens unique to each set are the rarest, so they fill its prefix.
        unshared = np.argsort(frequency)[: n_union - math.ceil(threshold * n_union)]
        sets = [
            np.setdiff1d(range(n_union), part)
            for part in np.split(unshared, [rng.integers(9)])
        ]
        left, right = (
            prefix_keys(tokens[s], frequency[s], threshold, class_limits) for s in sets
        )
        assert np.intersect1d(left, right).size


def test_frequent_tokens_use_a_linear_number_of_composite_keys():
    tokens = np.sort(arrays.mix(np.arange(1, 20_001, dtype=np.uint64)))
    single_keys, pair_keys = (
        prefix_keys(tokens, np.full(len(tokens), n), Fraction(9, 10), (64, 999))
        for n in (2, 99)
    )
    assert single_keys.tolist() == tokens[:2001].tolist()
    assert not np.isin(pair_keys, tokens).any() and len(pair_keys) < len(tokens)


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [(3, "0.9", {}), (5, "0.8", {"class_limits": (3, 20), "block_bytes": 60_000})],
)
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold, options):
    monkeypatch.setattr(linkage, "CHUNK_DOCUMENTS", 16)
    monkeypatch.setattr(linkage, "SLAB_SHINGLES", 32)
    rows = corpus.generate_ragged_corpus(width)
    actual = cluster_by_jaccard(
        corpus.documents(spark, rows), width, float(threshold), **options
    )
    assert_rows(actual, corpus.jaccard_components(rows, width, threshold))


def test_finds_edges_between_non_pivot_documents(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", 9 + n % 2))) for n in range(300)
    ]
    expected = corpus.jaccard_components(rows, 1, "0.9")
    assert 5 < sum(row[0] != row[2] for row in expected) < 100
    assert_rows(cluster_by_jaccard(corpus.documents(spark, rows), 1, 0.9), expected)


def test_empty_input(spark):
    assert cluster_by_jaccard(corpus.documents(spark, [])).isEmpty()


def test_jaccard_components_query(spark, small_dir):
    expected = corpus.jaccard_components(corpus.read_documents(small_dir), 3, "0.9")
    assert_rows(queries.jaccard_components(spark, small_dir), expected)

"""Check that pieces match the tokenizer's token IDs and are each packed exactly once."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quirelake.llm import packing, queries
from quirelake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm import corpus
from tests.support import assert_rows, create_df

EDGE_CASE_TEXT = "It's <|endoftext|>x é ́ ΟΔΟΣ İ a\x1cb\x85c d 1,5 don't!! 'll"


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def validated_sequence_lengths(rows, max_length):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return sorted(lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = [*corpus.generate_ragged_corpus(), (800, EDGE_CASE_TEXT), (801, "a " * 63)]
    actual = tokenize_into_pieces(
        corpus.documents(spark, rows), resolve_tokenizer_path(name), 2, 64
    )
    assert_rows(actual, expected_pieces(rows, name, 64))


def test_packing_matches_sequential_worst_fit_decreasing(spark):
    rng = random.Random(0)
    lengths = [
        min(int(rng.lognormvariate(3, 1)) + 1, 64) if n % 3 else 7 for n in range(5000)
    ]
    bins = [0]
    for length in sorted(lengths, reverse=True):
        heapq.heappush(
            bins, length + (heapq.heappop(bins) if bins[0] + length <= 64 else 0)
        )

    rows = [
        (n // 2 or None, 0, length, "given", "given")
        for n, length in enumerate(lengths)
    ]
    schema = "doc_id bigint, start bigint, length int, rank string, offset string"
    packed = packing.pack(create_df(spark, schema, rows), 64).collect()
    assert Counter(row[:4] for row in packed) == Counter(row[:4] for row in rows)
    assert validated_sequence_lengths(packed, 64) == sorted(bins)


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    placements = packing.plan_packs(histogram, 512)
    assert sum(placement.n_pieces for placement in placements) == sum(
        histogram.values()
    )
    assert len(placements) < 20_000


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    rows = [
        (0, 2, 1, b"\3\0\0\0"),
        (0, 0, 2, b"\1\0\0\0\2\0\0\0"),
        (1, 0, 2, b"\4\0\0\0\5\0\0\0"),
    ]
    packed_df = create_df(
        spark, "sequence_id int, offset int, length int, ids binary", rows
    )
    expected = [(0, 3, [0, 2], [1, 2, 3, 9, 9, 9]), (1, 2, [0], [4, 5])]
    expected = [(*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected]
    assert_rows(packing.build_sequences(packed_df, pad_id=9, max_length=6), expected)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack(
            create_df(spark, "doc_id int, start int, length int", [(1, 0, length)]), 64
        )


def test_empty_input(spark):
    assert packing.pack(
        queries.tokenize_documents(corpus.documents(spark, []))
    ).isEmpty()


def test_packed_pieces_query(spark, small_dir):
    packed = queries.packed_pieces(spark, small_dir).collect()
    pieces = expected_pieces(
        corpus.read_documents(small_dir), "word_bpe_49k.json", 4096
    )
    expected = [(*piece[:3], zlib.crc32(piece[4]), piece[3]) for piece in pieces]
    assert_rows([row[:5] for row in packed], expected)
    lengths = validated_sequence_lengths(packed, 4096)
    assert len(lengths) <= sum(lengths) // 4096 + 2

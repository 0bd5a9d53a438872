"""Vectorized 64-bit hashing of words and word shingles.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Only the letters A to Z are lower-cased.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

from quirelake.llm import arrays
from quirelake.llm.arrays import GOLDEN_GAMMA, Values, mix

# Process text in batches small enough for their arrays to stay in the CPU cache.
BATCH_BYTES = 512 * 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The hash and byte range of each word in a batch, plus each text's offset into those arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_text_batches(texts: Values) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for each batch of texts, never splitting a text across batches."""
    data, offsets = arrays.flatten_bytes(texts)
    for batch in arrays.batch_slices(offsets, BATCH_BYTES):
        bounds = offsets[batch.start : batch.stop + 1]
        yield data[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts, given as a byte buffer and offsets, into words and hash each word."""
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowercased = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    hashes = hash_spans(arrays.load_unaligned(lowercased), starts, ends - starts)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, salted with the remaining length."""

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (uint64_view[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * arrays.concat_ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, sizes[span_idx] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, arrays.sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def hash_ngrams(tokens: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each token, truncated at the end of its text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(tokens))
    hashes = tokens.copy()
    for step in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += tokens[step:] * (remaining[:-step] > step)
    return mix(hashes)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word shingle hashes and offsets. A shorter, non-empty text is one shingle."""
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hash_ngrams(words.hashes, words.offsets, width)
    return hashes[
        arrays.concat_ranges(words.offsets[:-1], counts)
    ], arrays.sizes_to_offsets(counts)


def shingle_sets(texts: Values, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with offsets."""
    sets = [np.zeros(0, np.uint64)]
    sizes = [np.zeros(0, np.int64)]
    for batch in iter_text_batches(texts):
        hashes, offsets = shingles(split_words(*batch), width)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        first_indices = arrays.run_offsets(hashes, arrays.owners(np.diff(offsets)))[:-1]
        sets.append(hashes[first_indices])
        sizes.append(np.diff(np.searchsorted(first_indices, offsets)))
    return np.concatenate(sets), arrays.sizes_to_offsets(np.concatenate(sizes))


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 16-byte digest of each sorted set. Equal sets have equal digests."""
    return [
        xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)
    ]

"""Prefix-free parsing, and suffix sorting based on the resulting dictionary and parse.

A rolling hash selects some windows of the text as triggers. A phrase runs from just after the start
of one trigger to the end of the next, so no phrase suffix that contains its trigger is a proper
prefix of another. Text suffixes can therefore be sorted by their phrase suffixes, with ties broken
by the rest of the parse (Boucher et al. 2019, "Prefix-free parsing for building big BWTs").
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quirelake.llm import arrays
from quirelake.llm.arrays import GOLDEN_GAMMA, mix

ROLLING_BYTES = 4
SCAN_BYTES = 2**17


@dataclass(frozen=True)
class Parsing:
    """A prefix-free parsing scheme for comparing suffixes by their first `depth` bytes.

    A window is a trigger if its minimum rolling hash is at the first or last position. Unlike a
    modulo test on the hash, this guarantees that every span of `depth` bytes contains a complete
    trigger. Identical spans then have the same first trigger, which can serve as the shard key for
    suffixes.
    """

    depth: int

    @property
    def window(self) -> int:
        """The largest trigger size that guarantees a trigger in every span of `depth` bytes."""
        return (self.depth + ROLLING_BYTES + 1) // 2

    def triggers(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start positions of the triggers that do not cross a text boundary."""
        hashes_per_window = self.window - ROLLING_BYTES + 1
        trigger_batches = [np.zeros(0, np.int32)]
        for start in range(0, len(data) - self.window + 1, SCAN_BYTES):
            chunk = data[start : start + SCAN_BYTES + self.window - 1]
            hashes = arrays.load_unaligned(chunk, "<u4")[
                : 1 - ROLLING_BYTES
            ] * np.uint32(GOLDEN_GAMMA >> 32)
            window_min, width = hashes, 1
            while width < hashes_per_window:
                shift = min(width, hashes_per_window - width)
                window_min = np.minimum(window_min[:-shift], window_min[shift:])
                width = width + shift
            is_trigger = (window_min == hashes[: len(window_min)]) | (
                window_min == hashes[hashes_per_window - 1 :]
            )
            positions = np.flatnonzero(is_trigger) + start
            text_ends = offsets[np.searchsorted(offsets, positions, "right")]
            trigger_batches.append(
                positions[positions + self.window <= text_ends].astype(np.int32)
            )
        return np.concatenate(trigger_batches)

    def suffix_order(
        self, contexts: pa.Array, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of `contexts` that are at least `depth` bytes long.

        A context is a phrase plus as much of the following phrases as `depth` requires.
        `trigger_offsets` gives the start of the trigger within each phrase. Suffixes are indexed
        left to right. Returns the sort order and the offsets of the runs of suffixes whose first
        `depth` bytes are equal.
        """
        data, offsets = arrays.flatten_bytes(contexts)
        extractor = SubstringExtractor(data, self.depth)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        phrase_sizes = trigger_offsets + self.window

        # Build the dictionary of distinct phrases and rank its suffixes.
        phrase_ids = _dense_ranks(extractor.cut(starts, phrase_sizes))
        unique_indices = np.unique(phrase_ids, return_index=True)[1]
        n_suffixes = trigger_offsets[unique_indices] + 1
        source_indices = np.repeat(unique_indices, n_suffixes)
        suffix_offsets = arrays.concat_ranges(0, n_suffixes)
        dictionary_ranks = _dense_ranks(
            extractor.cut(
                starts[source_indices] + suffix_offsets,
                phrase_sizes[source_indices] - suffix_offsets,
            )
        )

        # Rank the suffixes of the parse and find the runs that share a prefix at each depth.
        parse_suffixes = extractor.padded(starts + phrase_sizes, sizes - phrase_sizes)
        parse_ranks = _dense_ranks(
            extractor.cut(starts + phrase_sizes, sizes - phrase_sizes)
        )
        sorted_suffixes = parse_suffixes[np.unique(parse_ranks, return_index=True)[1]]
        prefix_differs = np.zeros((len(sorted_suffixes), self.depth + 1), bool)
        prefix_differs[1:, 1:] = np.logical_or.accumulate(
            sorted_suffixes[1:] != sorted_suffixes[:-1], axis=1
        )
        parse_run_ids = np.cumsum(prefix_differs, axis=0, dtype=np.int32)

        counts = sizes - self.depth + 1
        context_indices = arrays.owners(counts)
        suffix_offsets = arrays.concat_ranges(0, counts)
        primary_ranks = dictionary_ranks[
            arrays.sizes_to_offsets(n_suffixes)[phrase_ids][context_indices]
            + suffix_offsets
        ]
        secondary_ranks = parse_ranks[context_indices]
        order = np.argsort((primary_ranks << 32) | secondary_ranks)
        tail_run_ids = parse_run_ids[
            secondary_ranks, self.depth - phrase_sizes[context_indices] + suffix_offsets
        ]
        return order, arrays.run_offsets(primary_ranks[order], tail_run_ids[order])


class SubstringExtractor:
    """Extracts substrings of at most `width` bytes from a byte array in bulk."""

    def __init__(self, data: np.ndarray, width: int):
        self._windows = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )
        self._within = np.tri(width + 1, width, -1, dtype=bool)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return the substrings as an Arrow binary array."""
        return arrays.to_binary_array(
            self._windows[starts][self._within[sizes]], arrays.sizes_to_offsets(sizes)
        )

    def padded(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the substrings as the rows of a zero-padded matrix."""
        return self._windows[starts] * self._within[sizes]


def window_hashes(uint64_view: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash fixed-size windows of at least eight bytes.

    `uint64_view` is the result of calling `arrays.load_unaligned` on the text.
    """
    hashes = np.zeros(len(starts), np.uint64)
    for batch_start in range(0, len(starts), SCAN_BYTES):
        batch_slice = slice(batch_start, batch_start + SCAN_BYTES)
        for offset in [*range(0, size - 8, 8), size - 8]:
            hashes[batch_slice] = mix(
                hashes[batch_slice] + uint64_view[starts[batch_slice] + offset]
            )
    return hashes


def _dense_ranks(strings: pa.Array) -> np.ndarray:
    """Return the zero-based dense rank of each string in byte order."""
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64) - 1

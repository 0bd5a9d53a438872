"""Remove substrings duplicated from earlier documents, using suffix arrays of a prefix-free parse.

1. Parse blocks of documents into phrases and count their triggers. A phrase whose trigger occurs
   only once in the corpus cannot start a duplicate, so it is not shuffled.
2. Deduplicate the remaining phrases within each block and shuffle them to shards by trigger.
3. Sort the suffixes in each shard. Among suffixes that match to the full depth, all except those
   from the earliest document are duplicates.
4. Shuffle the duplicate positions back to their blocks and remove the matching spans.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quirelake.llm import arrays, blocks
from quirelake.llm.prefix_free import Parsing, SubstringExtractor, window_hashes

RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"""
HOT_TRIGGER_THRESHOLD = 4096
PHRASE_BATCH_SIZE = 2**14
# Sentinel `source` for suffixes known to be duplicates. Any other value is the position of
# identical suffixes in the same document, whose duplicate status they inherit.
EARLIER_DOCUMENT = -1


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    hot_trigger: int = HOT_TRIGGER_THRESHOLD,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Each output row has `doc_id`, `n_bytes`, the maximal `removed` UTF-8 byte ranges, and the
    `kept` bytes, which may be split mid-character. Matches are exact and never span documents.
    Null text is treated as empty, null ids sort last, and rows with equal ids are not deduplicated
    against each other. Other columns are ignored.

    To limit skew, suffixes whose trigger occurs at least `hot_trigger` times are spread across all
    shards.
    """
    if not 12 <= min_bytes <= 500:
        raise ValueError(f"min_bytes must be from 12 to 500, not {min_bytes}")
    parsing = Parsing(min_bytes)
    corpus, route = blocks.partition_into_blocks(
        blocks.select_id_and_text(docs), block_bytes
    )

    def hash_triggers(block: pa.Table) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(block["text"])
        return window_hashes(
            arrays.load_unaligned(data), parsing.triggers(data, offsets), parsing.window
        )

    def emit_phrases(key, packed_docs, counts):
        block = _Block(blocks.read_block(packed_docs), parsing)
        records, hashes = block.records(counts, route, hot_trigger)
        records = records.append_column("block", pa.repeat(key[0], len(records)))
        return route.pack(records, route.address_of(hashes))

    def find_duplicates(packed_phrases: pa.Table) -> pa.Table:
        duplicates = _find_duplicate_runs(
            blocks.deserialize_records(packed_phrases), parsing
        )
        return route.pack(
            duplicates.drop_columns("block"), duplicates["block"].to_numpy()
        )

    def remove_duplicates(
        packed_docs: pa.Table, packed_duplicates: pa.Table
    ) -> pa.Table:
        return _remove_duplicate_spans(
            blocks.read_block(packed_docs), packed_duplicates, min_bytes
        )

    trigger_counts = blocks.count_keys(corpus, route, hash_triggers)
    phrases = corpus.cogroup(trigger_counts).applyInArrow(emit_phrases, blocks.PARCELS)
    shards = route.deliver(phrases)
    duplicates_by_block = route.deliver(
        shards.applyInArrow(find_duplicates, blocks.PARCELS)
    )
    return corpus.cogroup(duplicates_by_block).applyInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


class _Stretches(NamedTuple):
    """Runs of `length` consecutive suffixes in a block that share the same first trigger."""

    start: np.ndarray
    length: np.ndarray
    trigger: np.ndarray

    def take(self, indices: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[indices] for column in self))

    def one_by_one(self) -> "_Stretches":
        starts = arrays.concat_ranges(self.start, self.length).astype(np.int32)
        return _Stretches(
            starts, np.ones_like(starts), np.repeat(self.trigger, self.length)
        )


class _Block:
    """The text of a block's documents, concatenated in id order."""

    def __init__(self, docs: pa.Table, parsing: Parsing):
        self.parsing = parsing
        self.data, self.offsets = arrays.flatten_bytes(docs["text"])
        self.eights = arrays.load_unaligned(self.data)
        self.ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def records(
        self, counts: pa.Table, route: blocks.Route, hot_trigger: int
    ) -> tuple[pa.Table, np.ndarray]:
        """Return the records to shuffle and the hash that assigns each record to a shard."""
        depth = self.parsing.depth
        window = self.parsing.window
        phrases = self._phrases()
        hashes = window_hashes(self.eights, phrases.trigger, window)
        frequency = blocks.look_up_counts(hashes, counts, route)
        is_hot = frequency >= hot_trigger

        regular, regular_text, regular_dups = self._distinct(
            phrases.take((frequency > 1) & ~is_hot)
        )
        hot_phrases, _, hot_dups = self._distinct(phrases.take(is_hot))
        suffixes, suffix_text, suffix_dups = self._distinct(hot_phrases.one_by_one())
        trigger_hashes = window_hashes(self.eights, regular.trigger, window)
        suffix_hashes = window_hashes(self.eights, suffixes.start, depth)

        # Duplicates within the block need no sorting, so they pass through an arbitrary shard.
        local_dups = pa.concat_tables([regular_dups, hot_dups, suffix_dups])
        position_hashes = arrays.mix(local_dups["start"].to_numpy().astype(np.uint64))
        to_sort = [
            self._with_text(regular, regular_text, trigger_hashes),
            self._with_text(suffixes, suffix_text, suffix_hashes),
        ]
        records = pa.concat_tables([*to_sort, local_dups], promote_options="default")
        return records, np.concatenate([trigger_hashes, suffix_hashes, position_hashes])

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _phrases(self) -> _Stretches:
        """Return each phrase's suffixes that have at least `depth` bytes left in their document."""
        triggers = self.parsing.triggers(self.data, self.offsets)
        triggers_per_doc = np.diff(np.searchsorted(triggers, self.offsets))
        offsets = self.offsets.astype(np.int32)
        starts = np.repeat(offsets[:-1], triggers_per_doc)
        np.maximum(starts[1:], triggers[:-1] + 1, out=starts[1:])
        last_starts = np.minimum(
            triggers, np.repeat(offsets[1:], triggers_per_doc) - self.parsing.depth
        )
        return _Stretches(starts, last_starts - starts + 1, triggers).take(
            last_starts >= starts
        )

    def _distinct(
        self, suffix_runs: _Stretches
    ) -> tuple[_Stretches, pa.Array, pa.Table]:
        """Deduplicate runs by text into (first occurrences, their text, duplicates with `source`)."""
        start, length, _ = suffix_runs
        extractor = SubstringExtractor(self.data, 2 * self.parsing.depth)
        sizes = length + self.parsing.depth - 1
        batch_starts = range(0, len(start) + 1, PHRASE_BATCH_SIZE)
        batches = (slice(offset, offset + PHRASE_BATCH_SIZE) for offset in batch_starts)
        encoded = [
            extractor.cut(start[batch], sizes[batch]).dictionary_encode()
            for batch in batches
        ]
        unified = pa.chunked_array(encoded).unify_dictionaries()
        codes = np.concatenate([chunk.indices.to_numpy() for chunk in unified.chunks])
        first_indices = np.unique(codes, return_index=True)[1]

        source = start[first_indices][codes]
        start, length, source = (
            column[source != start] for column in (start, length, source)
        )
        in_later_doc = self.ids[self._row_at(start)] > self.ids[self._row_at(source)]
        gaps = start - arrays.sizes_to_offsets(length)[:-1]
        shift = np.where(in_later_doc, 0, start - source)
        run_starts = arrays.run_offsets(gaps, shift)[:-1]
        duplicates = {
            "start": start[run_starts],
            "length": np.add.reduceat(length, run_starts, dtype=np.int32),
            "source": np.where(in_later_doc, EARLIER_DOCUMENT, source)[run_starts],
        }
        return (
            suffix_runs.take(first_indices),
            unified.chunk(0).dictionary,
            pa.table(duplicates),
        )

    def _with_text(
        self, suffix_runs: _Stretches, text: pa.Array, hashes: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "start": suffix_runs.start,
                "doc_id": self.ids[self._row_at(suffix_runs.start)],
                "lead": (suffix_runs.trigger - suffix_runs.start).astype(np.uint8),
                "bin": hashes.astype(np.uint8),
                "context": text,
            }
        )


def _find_duplicate_runs(records: pa.Table, parsing: Parsing) -> pa.Table:
    """Sort a shard's suffixes in batches of bins and return the runs of duplicates."""
    has_text = pc.is_valid(records["context"])
    results = [
        records.select(["block", "start", "length", "source"]).filter(
            pc.invert(has_text)
        )
    ]
    rows = np.flatnonzero(has_text.to_numpy())
    bins = records["bin"].take(rows).to_numpy()
    rows = rows[np.argsort(bins, kind="stable")]
    offsets = arrays.sizes_to_offsets(np.bincount(bins))
    for batch in arrays.batch_slices(offsets, PHRASE_BATCH_SIZE):
        if len(batch_rows := rows[offsets[batch.start] : offsets[batch.stop]]):
            results.append(_find_duplicate_suffixes(records.take(batch_rows), parsing))
    return pa.concat_tables(results).combine_chunks()


def _find_duplicate_suffixes(phrases: pa.Table, parsing: Parsing) -> pa.Table:
    contexts = arrays.combine_chunks(phrases["context"])
    order, runs = parsing.suffix_order(
        contexts, phrases["lead"].to_numpy().astype(np.int64)
    )
    suffix_counts = pc.binary_length(contexts).to_numpy() - parsing.depth + 1
    phrase_idx = arrays.owners(suffix_counts)
    doc_ids = phrases["doc_id"].to_numpy()[phrase_idx[order]]
    is_dup = np.empty(len(order), bool)
    is_dup[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
    )

    phrase_idx = phrase_idx[is_dup]
    position = arrays.concat_ranges(phrases["start"].to_numpy(), suffix_counts)[is_dup]
    runs = arrays.run_offsets(phrase_idx, position - np.arange(len(position)))
    return pa.table(
        {
            "block": phrases["block"].take(phrase_idx[runs[:-1]]),
            "start": position[runs[:-1]].astype(np.int32),
            "length": np.diff(runs).astype(np.int32),
            "source": np.full(len(runs) - 1, EARLIER_DOCUMENT, np.int32),
        }
    )


def _remove_duplicate_spans(
    docs: pa.Table, packed_duplicates: pa.Table, depth: int
) -> pa.Table:
    data, offsets = arrays.flatten_bytes(docs["text"])
    is_dup_start = _duplicate_start_mask(len(data), packed_duplicates)
    boundaries = np.flatnonzero(np.diff(is_dup_start, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] + depth - 1
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    spans = arrays.run_offsets(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[spans[:-1]]
    ends = ends[spans[1:] - 1]
    doc_idx = doc_idx[spans[:-1]]

    first_span = np.searchsorted(doc_idx, np.arange(len(offsets)))
    removed = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    kept_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[first_span]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_list_array(removed, first_span),
            "kept": arrays.to_binary_array(
                data[~_range_mask(len(data), starts, ends)], kept_offsets
            ),
        }
    )


def _duplicate_start_mask(n_bytes: int, packed_duplicates: pa.Table) -> np.ndarray:
    """Return a boolean mask of the byte positions in a block where a duplicate starts."""
    if not packed_duplicates.num_rows:
        return np.zeros(n_bytes, bool)
    runs = blocks.deserialize_records(packed_duplicates).sort_by("start")
    start, length, source = (
        runs[name].to_numpy() for name in ("start", "length", "source")
    )
    is_known_dup = source == EARLIER_DOCUMENT
    mask = _range_mask(
        n_bytes, start[is_known_dup], start[is_known_dup] + length[is_known_dup]
    )
    copies, sources = (
        arrays.concat_ranges(pos[~is_known_dup], length[~is_known_dup])
        for pos in (start, source)
    )
    # Propagate twice: a hot phrase's source was split into individual suffixes, which may
    # themselves be copies.
    for _ in range(2):
        mask[copies] = mask[sources]
    return mask


def _range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask covering the given ranges, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))

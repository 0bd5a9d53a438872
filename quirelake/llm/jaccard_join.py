"""Exact Jaccard self-join on word shingles, using prefix filtering over token combinations.

Similar sets can differ in only a bounded number of tokens, so with tokens globally ordered by
ascending frequency, their prefixes must overlap. Rare tokens are indexed individually. A frequent
token would generate many false candidates, so frequent tokens are partitioned into groups and only
k-token combinations within a group are indexed. Up to k - 1 shared tokens per group can go
undetected, and the prefix is extended to compensate (Wang et al. 2016, "Local similarity search
for unstructured text").
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quirelake.llm import arrays, blocks, linkage, words
from quirelake.llm.stored import store, store_result

# Minimum document frequencies at which tokens are indexed in pairs and in triples, respectively.
FREQUENCY_CLASS_LIMITS = (64, 65_536)


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the component's minimum id).

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    No link is missed, regardless of `class_limits`; shingles are compared by 64-bit hash. A text
    shorter than a shingle yields one shingle. Null texts and texts without words have no shingles
    and no links. Rows with a null id have no links and a null component. Rows with the same id
    share a component. Other columns are ignored.
    """
    ratio = linkage.exact_ratio(threshold)
    corpus, route = blocks.partition_into_blocks(
        blocks.select_id_and_text(docs), block_bytes
    )
    frequencies = blocks.count_keys(
        corpus, route, lambda block: words.shingle_sets(block["text"], shingle_words)[0]
    )

    def index_block(payloads: pa.Table, token_counts: pa.Table) -> pa.Table:
        block = blocks.deserialize_records(payloads)
        tokens, offsets = words.shingle_sets(block["text"], shingle_words)
        frequency = blocks.look_up_counts(tokens, token_counts, route)
        return _index(block["doc_id"], tokens, offsets, frequency, ratio, class_limits)

    def build_clusters() -> DataFrame:
        schema = f"{linkage.KEYED}, shingles array<bigint>"
        indexed = store(corpus.cogroup(frequencies).applyInArrow(index_block, schema))
        return linkage.cluster_similar_sets(
            indexed, lambda _: indexed.select("doc_id", "shingles"), ratio
        )

    return store_result(build_clusters)


def _index(
    doc_ids: arrays.Values,
    tokens: np.ndarray,
    offsets: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> pa.Table:
    """Build one index row per set. Sets with too few shared tokens get empty keys and shingles."""
    sizes = np.diff(offsets)
    n_shared = np.diff(np.searchsorted(np.flatnonzero(frequency > 1), offsets))
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    keys = [np.zeros(0, np.uint64)] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        keys[row] = prefix_keys(
            tokens[row_slice], frequency[row_slice], threshold, class_limits
        )
    key_offsets = arrays.sizes_to_offsets(
        np.array([len(row_keys) for row_keys in keys])
    )
    candidate_tokens = tokens[np.repeat(is_candidate, sizes)].view(np.int64)
    return pa.table(
        {
            "doc_id": doc_ids,
            "digest": words.set_digests(tokens, offsets),
            "size": sizes,
            "n_shared": n_shared,
            "keys": arrays.to_list_array(
                np.concatenate(keys).view(np.int64), key_offsets
            ),
            "shingles": arrays.to_list_array(
                candidate_tokens, arrays.sizes_to_offsets(sizes * is_candidate)
            ),
        }
    )


def prefix_keys(
    tokens: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> np.ndarray:
    """Return the index keys of a sorted set. Any two similar sets share at least one key.

    Larger sets use more groups to limit the combinations per group. A pair is matched using the
    smaller set's group count, so each set is also indexed at the group counts of the smaller sets
    it could match.
    """
    slack_per_group = sum(range(len(class_limits) + 1)) or 1

    def get_level(size: int) -> int:
        return ((math.ceil(threshold * size) - 1) // slack_per_group).bit_length()

    min_overlap = math.ceil(threshold * len(tokens))
    coverage = len(tokens) - min_overlap + 1
    keys = [
        _hash_prefix_combinations(
            tokens,
            frequency,
            class_limits if level else (),
            2 ** max(level - 1, 0),
            coverage,
        )
        for level in range(get_level(min_overlap), get_level(len(tokens)) + 1)
    ]
    return np.unique(np.concatenate(keys))


def _hash_prefix_combinations(
    tokens: np.ndarray,
    frequency: np.ndarray,
    class_limits: Sequence[int],
    n_groups: int,
    coverage: int,
) -> np.ndarray:
    """Hash the token combinations in the shortest prefix with the given `coverage`.

    Coverage is the minimum number of tokens that must be removed to eliminate every combination.
    """
    frequency_class = np.searchsorted(class_limits, frequency, "right")
    group = (frequency_class * n_groups + (tokens % n_groups).view(np.int64)) * (
        frequency_class > 0
    )
    order = np.lexsort((frequency, group))
    tokens = tokens[order]
    frequency = frequency[order]
    frequency_class = frequency_class[order]
    group = group[order]
    group_start = np.searchsorted(group, group)

    # Build each combination backwards from its last token, adding `frequency_class` earlier tokens
    # from the same group.
    positions = np.flatnonzero(np.arange(len(tokens)) - group_start >= frequency_class)[
        :coverage
    ]
    positions = positions[frequency[positions] > 1]
    sums = tokens[positions]
    n_remaining = frequency_class[positions]
    keys = [np.zeros(0, np.uint64)]
    while len(positions):
        keys.append(sums[n_remaining == 0])
        n_choices = (positions - group_start[positions]) * (n_remaining > 0)
        positions = arrays.concat_ranges(group_start[positions], n_choices)
        sums = np.repeat(sums, n_choices) + tokens[positions]
        n_remaining = np.repeat(n_remaining, n_choices) - 1
    return np.concatenate(keys)

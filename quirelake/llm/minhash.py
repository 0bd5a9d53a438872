"""MinHash fingerprints of documents, and near duplicates found through their bands."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.llm import arrays, blocks, linkage, words
from quirelake.llm.arrays import GOLDEN_GAMMA, Values, mix
from quirelake.llm.stored import store, store_result
from quirelake.llm.successors import map_document_ranges


@dataclass(frozen=True)
class MinHash:
    """Signatures of `n_hashes` values that agree about as often as the texts' shingles do.

    Each value is the least shingle under one permutation a * x + b of the 32-bit numbers, cut to
    16 bits. Null and wordless texts share one signature.
    """

    shingle_words: int = 5
    n_hashes: int = 128
    band_size: int = 6
    seed: int = 1

    def signatures(self, texts: Values) -> np.ndarray:
        """Inside a task: a matrix with the signature of each text as a row."""
        rows = [
            self._least(
                *words.shingles(words.split_words(*portion), self.shingle_words)
            )
            for portion in words.iter_text_batches(texts)
        ]
        return np.concatenate([np.zeros((0, self.n_hashes), np.uint16), *rows])

    def fingerprint(self, text: Column | str) -> Column:
        """A text's signature as bytes."""
        return F.arrow_udf(
            lambda texts: _serialize_signatures(self.signatures(texts)), "binary"
        )(text)

    def band_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Inside a task: for each set of shingles, a hash of each whole band of its signature."""
        n_bands = self.n_hashes // self.band_size
        keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(offsets) - 1, 1))
        for part in arrays.batch_slices(offsets, words.BATCH_BYTES // 8):
            own = offsets[part.start : part.stop + 1]
            signatures = self._least(shingles[own[0] : own[-1]], own - own[0])
            for row in range(self.band_size):
                values = signatures[:, row : n_bands * self.band_size : self.band_size]
                keys[part] = mix(keys[part] * GOLDEN_GAMMA + values)
        return keys.view(np.int64)

    def _least(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        draws = mix(
            (np.arange(self.n_hashes, dtype=np.uint64) + (self.seed << 32))
            * GOLDEN_GAMMA
        )
        factors = (draws >> 32).astype(np.uint32) | 1
        addends = draws.astype(np.uint32)
        filled = np.diff(offsets) > 0
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][filled]
        permuted = np.empty_like(values)
        least = np.empty((self.n_hashes, len(starts)), np.uint32)
        for factor, addend, row in zip(factors, addends, least):
            np.multiply(values, factor, out=permuted)
            permuted += addend
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.full((len(filled), self.n_hashes), 0xFFFF, np.uint16)
        signatures[filled] = least.T.astype(np.uint16)
        return signatures


def _serialize_signatures(signatures: np.ndarray) -> pa.Array:
    n_rows, width = signatures.shape
    return arrays.to_binary_array(
        signatures.astype("<u2").ravel(), np.arange(n_rows + 1) * width
    )


def cluster_by_minhash(
    docs: DataFrame, minhash: MinHash = MinHash(), threshold: float = 0.8
) -> DataFrame:
    """Give each row its `doc_id`, `n_shingles` and `component_id`: the smallest id it reaches.

    Documents link if a band of their signatures is equal and the true Jaccard similarity of their
    shingles is at least `threshold`. The default bands find a pair at 0.8 with probability 0.998.
    Null and wordless texts link with nothing, nor does a row with a null id, whose component is
    null. Rows with the same id share a component. Other columns are ignored.
    """
    ratio, docs = linkage.exact_ratio(threshold), blocks.select_id_and_text(docs)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.batch_slices(
                arrays.flatten_bytes(batch["text"])[1], blocks.BLOCK_BYTES // 2
            ):
                yield _compute_band_keys(batch[part], minhash)

    def link() -> DataFrame:
        keyed = store(docs.mapInArrow(band, linkage.KEYED))
        return linkage.cluster_similar_sets(
            keyed, lambda ids: _build_candidate_shingle_sets(docs, ids, minhash), ratio
        )

    return store_result(link)


def _compute_band_keys(docs: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    shingles, offsets = words.shingle_sets(docs["text"], minhash.shingle_words)
    sizes = np.diff(offsets)
    keys = minhash.band_keys(shingles, offsets)
    key_offsets = arrays.sizes_to_offsets((sizes > 0) * keys.shape[1])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "digest": words.set_digests(shingles, offsets),
            "size": sizes,
            "n_shared": sizes,
            "keys": arrays.to_list_array(keys[sizes > 0].ravel(), key_offsets),
        }
    )


def _build_candidate_shingle_sets(
    docs: DataFrame, ids: DataFrame, minhash: MinHash
) -> DataFrame:
    """The shingle sets of the documents that need verifying."""
    corpus, route = blocks.partition_into_blocks(docs)
    wanted = ids.select("doc_id", blocks.block_address(F.col("doc_id"), route)).groupBy(
        "address"
    )

    def shingle(parcels: pa.Table, own: pa.Table) -> pa.Table:
        block = blocks.deserialize_records(parcels)
        block = block.filter(
            pc.is_in(block["doc_id"], arrays.combine_chunks(own["doc_id"]))
        )
        hashes, offsets = words.shingle_sets(block["text"], minhash.shingle_words)
        shingles = arrays.to_list_array(hashes.view(np.int64), offsets)
        return pa.table({"doc_id": block["doc_id"], "shingles": shingles})

    schema = "doc_id bigint, shingles array<bigint>"
    return store(corpus.cogroup(wanted).applyInArrow(shingle, schema))


def evaluate_splice_similarity(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Show how well fingerprints tell a half-rewritten document from an unrelated one.

    A document's edited text has its last half, in code points rounded down, replaced by as much of
    the start of the next document by id; the first follows the last. Each row gets `doc_id`,
    `n_chars`, `edited_digest` (SHA-256), `fingerprint`, `edited_fingerprint`, and the share of its
    signature that agrees with the edited text's (`near_edited`) and the next's (`near_next`).
    A null text is empty, null ids come last, and equal ids are ordered by text.
    """

    def compare(run: pa.Table) -> pa.Table:
        n_chars, edited = [], []
        for text, following in pairwise(value.as_py() for value in run["text"]):
            half = len(text) // 2
            n_chars.append(len(text))
            edited.append((text[: len(text) - half] + following[:half]).encode())
        signatures = minhash.signatures(run["text"])
        own = signatures[:-1]
        after_edit = minhash.signatures(pa.array(edited, pa.binary()))
        return pa.table(
            {
                "doc_id": run["doc_id"][:-1],
                "n_chars": n_chars,
                "edited_digest": [hashlib.sha256(text).digest() for text in edited],
                "fingerprint": _serialize_signatures(own),
                "edited_fingerprint": _serialize_signatures(after_edit),
                "near_edited": (own == after_edit).mean(axis=1),
                "near_next": (own == signatures[1:]).mean(axis=1),
            }
        )

    schema = """
        doc_id bigint, n_chars bigint, edited_digest binary, fingerprint binary,
        edited_fingerprint binary, near_edited double, near_next double"""
    return map_document_ranges(
        blocks.select_id_and_text(docs), compare, schema, block_bytes
    )

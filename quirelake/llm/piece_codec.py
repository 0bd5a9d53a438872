"""SentencePiece encoding and decoding of a corpus.

Texts are split into words at boundaries that no piece can span. Each distinct word in the corpus is
tokenized once by the relational lattice, and its token ids are shuffled back to the document blocks
that contain it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.llm import arrays, blocks, lattice
from quirelake.llm.piece_model import SPACE_MARK, PieceModel, joinable_bytes
from quirelake.llm.words import hash_spans

MAX_LATTICE_BYTES = 256
# Words are deduplicated per block, so larger blocks need fewer lookups overall.
BLOCK_BYTES = 16 * 2**20
# Sentinels: a byte that never occurs in UTF-8, and a character that is in no vocabulary.
_WORD_SEPARATOR = b"\xff"
_BARRIER = "\U0010ffff"


def encode(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `text` and `ids` matching the sentencepiece library.

    Null texts are treated as empty and produce no ids. Invalid UTF-8 is replaced. Each row is
    encoded independently, regardless of its id. Other columns are ignored.

    The lattice fold copies its path at every step, so the rare words longer than MAX_LATTICE_BYTES
    are encoded directly by the library instead.
    """
    pieces = model.pieces()
    joinable = joinable_bytes(pieces)
    docs = blocks.select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    corpus, route = blocks.partition_into_blocks(docs, block_bytes)

    def build_requests(key, payloads):
        words = (
            _split_words(blocks.deserialize_records(payloads)["text"], joinable)
            .flatten()
            .unique()
        )
        word_indices, offsets, shards = _group_by_shard(words, route)
        joined_words = pc.binary_join(
            arrays.to_list_array(words.take(word_indices), offsets), _WORD_SEPARATOR
        )
        requests = pa.table(
            {"block": pa.repeat(key[0], len(joined_words)), "words": joined_words}
        )
        return route.pack(requests, shards)

    def list_distinct_words(key, payloads):
        words = (
            _parse_requested_words(blocks.deserialize_records(payloads))
            .flatten()
            .unique()
            .cast(pa.string())
        )
        return pa.table({"shard": pa.repeat(key[0], len(words)), "word": words})

    def build_responses(key, payloads, segmented):
        requests = blocks.deserialize_records(payloads)
        ids = _mark_word_starts(_parse_requested_words(requests), segmented)
        responses = pa.table({"shard": pa.repeat(key[0], len(ids)), "ids": ids})
        return route.pack(responses, requests["block"].to_numpy())

    def encode_block(payloads: pa.Table, responses: pa.Table) -> pa.Table:
        block = blocks.deserialize_records(payloads)
        words = _split_words(block["text"], joinable)
        dict_encoded = words.flatten().dictionary_encode()
        ids = _resolve_word_ids(dict_encoded.dictionary, responses, route, model).take(
            dict_encoded.indices
        )
        return block.append_column(
            "ids", arrays.concat_lists(ids, words.offsets.to_numpy())
        )

    requests_by_shard = route.deliver(
        corpus.applyInArrow(build_requests, blocks.PARCELS)
    )
    words = requests_by_shard.applyInArrow(
        list_distinct_words, "shard int, word string"
    )
    words = words.repartition(2 * route.n_addresses, "word")
    segmented = lattice.segment(words, pieces, model.first_byte_id()).groupBy("shard")
    responses = route.deliver(
        requests_by_shard.cogroup(segmented).applyInArrow(
            build_responses, blocks.PARCELS
        )
    )
    schema = "doc_id bigint, text string, ids array<int>"
    return corpus.cogroup(responses).applyInArrow(encode_block, schema)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an id array to text, skipping control, null and unknown ids. Null decodes to null."""
    vocab_hex = ",".join(piece_bytes.hex() for piece_bytes in model.spellings())
    hex_by_id = F.split(F.lit(vocab_hex), ",")
    text_hex = F.array_join(
        F.transform(ids, lambda piece_id: F.get(hex_by_id, piece_id)), ""
    )
    return F.regexp_replace(
        F.make_valid_utf8(F.unhex(text_hex).cast("string")), r"\A ", ""
    )


def _split_words(texts: arrays.Values, joinable: np.ndarray) -> pa.ListArray:
    """Prepend SentencePiece's leading space, then split each text into words as bytes."""
    data, offsets = arrays.flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + arrays.sizes_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable.ravel()[arrays.load_unaligned(data, ">u2")[:-1]]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return arrays.to_list_array(
        arrays.to_binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def _group_by_shard(
    words: pa.Array, route: blocks.Route
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group words by shard, excluding those too long for the lattice.

    Returns the word indices sorted by shard and word, the group offsets, and each group's shard.
    """
    data, offsets = arrays.flatten_bytes(words)
    sizes = np.diff(offsets)
    shards = route.address_of(
        hash_spans(arrays.load_unaligned(data), offsets[:-1], sizes)
    )
    order = pc.sort_indices(words).to_numpy()
    order = order[sizes[order] <= MAX_LATTICE_BYTES]
    order = order[np.argsort(shards[order], kind="stable")].astype(np.int64)
    group_offsets = arrays.run_offsets(shards[order])
    return order, group_offsets, shards[order[group_offsets[:-1]]]


def _parse_requested_words(requests: pa.Table) -> pa.ListArray:
    return pc.split_pattern(arrays.combine_chunks(requests["words"]), _WORD_SEPARATOR)


def _mark_word_starts(
    requested_words: pa.ListArray, segmented: pa.Table
) -> pa.ListArray:
    """Return each word list's token ids shifted left by one, with the low bit set at word starts."""
    segmented_words = arrays.combine_chunks(segmented["word"]).cast(pa.binary())
    ids = arrays.combine_chunks(segmented["ids"]).take(
        pc.index_in(requested_words.flatten(), segmented_words)
    )
    offsets = ids.offsets.to_numpy()
    marked_ids = ids.flatten().to_numpy() << 1
    marked_ids[offsets[:-1]] |= 1
    return arrays.to_list_array(marked_ids, offsets[requested_words.offsets.to_numpy()])


def _resolve_word_ids(
    words: pa.Array, responses: pa.Table, route: blocks.Route, model: PieceModel
) -> pa.Array:
    """Return the token ids of a block's distinct words. Responses preserve the request order."""
    marked_ids = np.zeros(0, np.int32)
    if responses.num_rows:
        marked_ids = (
            arrays.combine_chunks(
                blocks.deserialize_records(responses).sort_by("shard")["ids"]
            )
            .flatten()
            .to_numpy()
        )
    ids = [
        arrays.to_list_array(
            marked_ids >> 1, np.append(np.flatnonzero(marked_ids & 1), len(marked_ids))
        )
    ]
    long_word_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > MAX_LATTICE_BYTES
    )
    if len(long_word_indices):
        processor = model.processor()
        n_prefix_ids = len(processor.encode(_BARRIER))
        encoded = [
            processor.encode(_BARRIER + words[i].as_py().decode())[n_prefix_ids:]
            for i in long_word_indices
        ]
        ids.append(pa.array(encoded, ids[0].type))
    return pa.concat_arrays(ids).take(
        np.argsort(np.append(_group_by_shard(words, route)[0], long_word_indices))
    )

"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quirelake.llm import arrays, blocks, words

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
SHARED_WORDS_BYTES = 40 * 2**20
OUTPUT_WORDS = 2**18
TEXT_BATCH_SIZE = 512
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split into pieces of `max_length` tokens.

    The last piece may be shorter. Each piece has `doc_id`, its `start` offset within the document's
    `doc_tokens` tokens, its `length`, and its `ids` as little-endian uint32. Null or empty text
    yields only `eos_token_id`. Each row is treated as a separate document, regardless of its id.
    Other columns are ignored.

    `tokenizer_path` is a `tokenizers` JSON file on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for sub_batch in arrays.batch_slices(
                arrays.flatten_bytes(batch["text"])[1], SHARED_WORDS_BYTES
            ):
                for rows, ids in _encode(tokenizer, batch["text"][sub_batch]):
                    yield _split_into_pieces(
                        batch["doc_id"][sub_batch][rows], ids, eos_token_id, max_length
                    )
        arrays.release_freed_memory()

    utf8_docs = blocks.select_id_and_text(docs).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return utf8_docs.mapInArrow(tokenize, PIECES_SCHEMA)


def _encode(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield token ids in batches, encoding each distinct word once if the tokenizer allows it."""
    letter_map = _get_letter_normalization(tokenizer)
    if letter_map is None:
        for rows in arrays.batch_slices(
            arrays.flatten_bytes(texts)[1], words.BATCH_BYTES
        ):
            yield rows, _encode_full_texts(tokenizer, texts[rows])
        return
    text_words = pc.ascii_split_whitespace(texts)
    offsets = text_words.offsets.to_numpy()
    text_words = text_words.flatten().dictionary_encode()
    arrays.release_freed_memory()
    word_tokens = _encode_words(tokenizer, text_words.dictionary, letter_map)
    for rows in arrays.batch_slices(offsets, OUTPUT_WORDS):
        bounds = offsets[rows.start : rows.stop + 1]
        yield rows, arrays.concat_lists(
            word_tokens.take(text_words.indices[bounds[0] : bounds[-1]]),
            bounds - bounds[0],
        )


def _get_letter_normalization(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map LETTERS to their normalized forms, or return None if words cannot be encoded separately.

    Encoding words separately requires a tokenizer that ignores case, drops whitespace and ends a
    word at any ASCII non-letter.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    added_tokens_safe = all(
        token.split() == [token] and token[0] not in LETTERS for token in added_tokens
    )
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (
        word_suffix
        and added_tokens_safe
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letter_map = {
        ord(letter): "".join(pre_tokenize(letter.lower())) for letter in LETTERS
    }
    expected_word = LETTERS.translate(letter_map)
    suffixes = [f"{char}s" for char in map(chr, range(128)) if char not in LETTERS]
    splits_words = all(
        pre_tokenize(LETTERS + suffix) == [expected_word, *pre_tokenize(suffix)]
        for suffix in suffixes
    )
    return (
        letter_map if splits_words and pre_tokenize(f"{whitespace}a") == ["a"] else None
    )


def _encode_words(
    tokenizer: Tokenizer, distinct_words: pa.Array, letter_map: dict[int, str]
) -> pa.ListArray:
    """Encode leading letters directly with the model; only distinct suffixes use the full tokenizer."""
    pattern = rf"(?s)^(?P<stem>[{LETTERS}]*)(?P<rest>[^A-Za-z[:^ascii:]].*)?$"
    parts = pc.extract_regex(distinct_words, pattern)
    stems = pc.ascii_lower(
        pc.struct_field(parts, "stem").fill_null("")
    ).dictionary_encode()
    suffixes = pc.coalesce(
        pc.struct_field(parts, "rest"), distinct_words
    ).dictionary_encode()
    tokenize = tokenizer.model.tokenize

    def encode_stems(texts: list[str]) -> list[list[int]]:
        normalized = (
            text if text.isascii() else text.translate(letter_map) for text in texts
        )
        return [[token.id for token in tokenize(text)] for text in normalized]

    stem_ids = _encode_in_batches(encode_stems, stems.dictionary)
    encoded = [stem_ids, _encode_full_texts(tokenizer, suffixes.dictionary)]
    index_pairs = np.column_stack(
        [stems.indices, suffixes.indices.to_numpy() + len(stems.dictionary)]
    )
    return arrays.concat_lists(
        pa.concat_arrays(encoded).take(index_pairs.ravel()),
        np.arange(0, index_pairs.size + 1, 2),
    )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    def encode(batch: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return _encode_in_batches(encode, texts)


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.ListArray:
    batches = (
        texts[offset : offset + TEXT_BATCH_SIZE]
        for offset in range(0, len(texts) + 1, TEXT_BATCH_SIZE)
    )
    encoded = (encode(batch.to_pylist()) for batch in batches)
    return pa.concat_arrays(pa.array(ids, pa.list_(pa.uint32())) for ids in encoded)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_token_id: int, max_length: int
) -> pa.RecordBatch:
    ids = encoded.flatten().to_numpy().astype("<u4")
    offsets = encoded.offsets.to_numpy()
    n_tokens = np.diff(offsets).astype(np.int64) + 1
    n_pieces = (n_tokens - 1) // max_length + 1
    doc_idx = arrays.owners(n_pieces)
    start = arrays.concat_ranges(0, n_pieces) * max_length
    length = np.minimum(n_tokens[doc_idx] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": n_tokens[doc_idx],
            "ids": arrays.to_binary_array(
                np.insert(ids, offsets[1:], eos_token_id),
                arrays.sizes_to_offsets(length),
            ),
        }
    )

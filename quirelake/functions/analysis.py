"""Text analyzers that tokenize a text column into an array of search terms."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quirelake.functions.arrays import remove_elements
from quirelake.functions.stemming import stem

# Standard short list of English stop words for full-text search.
ENGLISH_STOP_WORDS = frozenset(
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with".split()
)
# Browsers send 'undefined' for an unset search box, so treat it as a stop word in queries.
QUERY_STOP_WORDS = ENGLISH_STOP_WORDS | {"undefined"}

WORD = r"[\p{L}\p{Nd}]+"

# The lookahead captures a term. The rest consumes a whole Latin word or the final bigram of a
# Han run, but otherwise only one Han character, so that the bigrams overlap.
_LATIN_WORD_OR_HAN_PAIR = (
    r"(?=([a-z0-9]+|\p{IsHan}{1,2}))(?:[a-z0-9]+|\p{IsHan}{2}(?!\p{IsHan})|.)"
)
_STEM_CACHE_SIZE = 500_000
_stem_cache: dict[str, str] = {}


def english_terms(
    text: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Lowercase, tokenize, drop possessives and stop words, and stem. Null text yields no terms."""
    normalized = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"'s(?![\p{L}\p{Nd}])", ""
    )
    words = remove_elements(
        F.regexp_extract_all(normalized, F.lit(WORD), 0), stop_words
    )
    return F.arrow_udf(_stem_word_lists, "array<string>")(words)


def han_latin_terms(text: Column) -> Column:
    """Tokenize into lowercase ASCII words, overlapping Han bigrams and isolated Han characters."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_LATIN_WORD_OR_HAN_PAIR), 1)


def _stem_word_lists(lists: pa.Array) -> pa.Array:
    """Stem a batch of word lists, using dictionary encoding to stem each distinct word once.

    A scalar UDF lets all analyzed columns share one Python worker per task. With an iterator
    UDF, Spark would start one worker per column.
    """
    # Release memory freed from earlier batches, which the worker would otherwise retain.
    pa.default_memory_pool().release_unused()
    encoded_words = lists.values.dictionary_encode()
    stems = pa.array(
        map(_cached_stem, encoded_words.dictionary.to_pylist()), pa.string()
    )
    return pa.ListArray.from_arrays(lists.offsets, stems.take(encoded_words.indices))


def _cached_stem(word: str) -> str:
    if word not in _stem_cache:
        if len(_stem_cache) >= _STEM_CACHE_SIZE:
            _stem_cache.clear()
        _stem_cache[word] = stem(word)
    return _stem_cache[word]

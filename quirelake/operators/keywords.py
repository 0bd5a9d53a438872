"""Extract keywords from logged search queries for a word cloud.

Chinese is written without spaces, and a general dictionary lacks site-specific vocabulary. The
dictionary is therefore learned from the logs: a short Han run that users repeatedly search for
on its own is treated as a word. Runs are then segmented by forward maximum matching. When a
frequency dictionary is available, maximum-likelihood segmentation is used instead.
"""

import math
import string
from collections.abc import Callable, Collection
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions import variants
from quirelake.functions.analysis import QUERY_STOP_WORDS
from quirelake.functions.text import strip
from quirelake.operators.frames import join_summary
from quirelake.operators.ranking import order_by_score_desc, top_k_rows
from quirelake.operators.tfidf import smoothed_idf
from quirelake.operators.usage import AI_SEARCH, KEYWORD_SEARCH, parse_log_events
from quirelake.sources.scratch import materialize

# Common Chinese particles, conjunctions and question words.
HAN_STOP_WORDS = frozenset(
    "的 了 和 與 及 或 是 在 嗎 呢 如何 什麼 怎麼 哪些 請問".split()
)
STOP_WORDS = QUERY_STOP_WORDS | HAN_STOP_WORDS
MAX_WORD_LENGTH = 4
# Code point offset from a printable ASCII character to its full-width form.
FULL_WIDTH_SHIFT = 0xFEE0

_RUN_PATTERN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def count_logged_queries(logs: DataFrame) -> DataFrame:
    """Return (query, n_searches) per distinct lowercased query across keyword and AI searches."""
    details = F.col("details")
    joined_words = F.array_join(
        variants.at(details, "$.search_query", "array<string>"), " "
    )
    text = F.coalesce(joined_words, variants.extract_string(details, "$.search_query"))
    return (
        parse_log_events(logs, KEYWORD_SEARCH, AI_SEARCH)
        .groupBy(F.lower(text).alias("query"))
        .agg(F.count("*").alias("n_searches"))
        .filter(F.col("query") != "")
    )


def count_typed_queries(phrases: DataFrame) -> DataFrame:
    """Return (query, n_searches) per `query_text`, normalized to lowercase and half-width."""
    half_width = string.ascii_lowercase + string.digits
    full_width = "".join(chr(ord(char) + FULL_WIDTH_SHIFT) for char in half_width)
    query = F.translate(F.lower("query_text"), full_width, half_width).alias("query")
    return (
        phrases.groupBy(query)
        .agg(F.count("*").alias("n_searches"))
        .filter(F.col("query") != "")
    )


def tokenize_queries(
    queries: DataFrame, known_words: Collection[str] = (), min_searches: int = 2
) -> DataFrame:
    """Return one (query_id, n_searches, word) row per token. `query_id` is the query's digest."""
    runs, han_runs = _extract_script_runs(queries)
    learned_words = han_runs.filter(
        F.length("run").between(2, MAX_WORD_LENGTH)
        & (F.col("n_searches") >= min_searches)
    ).select(F.col("run").alias("word"))
    return _expand_runs_to_words(runs, _segment(han_runs, learned_words, known_words))


def tokenize_with_dictionary(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Like `tokenize_queries`, but segment Han runs to maximize their unigram likelihood.

    `dictionary` has distinct rows of `word` and a positive `frequency`. Out-of-vocabulary
    characters get a frequency of 0.5, and adjacent ones are merged into a single token.
    """
    runs, han_runs = _extract_script_runs(queries)
    total_frequency, max_length = dictionary.agg(
        F.sum("frequency"), F.max(F.length("word"))
    ).first()
    # Use integer costs so that equally likely segmentations tie exactly.
    cost = F.round(F.log((total_frequency or 1) / F.col("frequency")) * 1e6).cast(
        "bigint"
    )
    unknown_cost = round(math.log(2 * (total_frequency or 1)) * 1e6)
    matched_spans = (
        join_summary(
            _candidate_substrings(han_runs, max_length or 1), dictionary, ["word"]
        )
        .groupBy("digest")
        .agg(F.collect_list(F.array("start", "length", cost)).alias("spans"))
    )
    return _expand_runs_to_words(
        runs,
        _apply_segmenter(
            han_runs, matched_spans, partial(_segment_min_cost, unknown_cost)
        ),
    )


def cloud_keywords(
    queries: DataFrame, k: int = 200, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return the top k words by total TF-IDF, treating each search as a document.

    Stop words and purely numeric tokens are excluded.
    """
    queries = materialize(queries)
    words = tokenize_queries(queries, known_words=stop_words)
    return _top_words(words.filter(~F.col("word").isin(sorted(stop_words))), queries, k)


def dictionary_keywords(
    queries: DataFrame, lexicon: DataFrame, k: int = 200
) -> DataFrame:
    """Like `cloud_keywords`, but use a lexicon of (word, frequency, is_stop) rows.

    Duplicate words take their maximum frequency, at least 1, and are stop words if any is flagged.
    """
    queries = materialize(queries)
    dictionary = materialize(
        lexicon.groupBy(F.lower(strip(F.col("word"))).alias("word"))
        .agg(
            F.greatest(F.max("frequency"), F.lit(1)).alias("frequency"),
            F.bool_or("is_stop").alias("is_stop"),
        )
        .filter(F.col("word") != "")
    )
    words = tokenize_with_dictionary(
        queries, dictionary.filter(F.col("word").rlike(r"\p{IsHan}"))
    )
    return _top_words(
        join_summary(words, dictionary.filter("is_stop"), ["word"], "left_anti"),
        queries,
        k,
    )


def _top_words(words: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    total_searches = queries.agg(F.sum("n_searches")).scalar()
    totals = (
        words.filter(F.col("word").rlike(r"\P{Nd}"))
        .groupBy("word", "query_id", "n_searches")
        .count()
        .groupBy(F.col("word").alias("keyword"))
        .agg(
            F.sum("n_searches").alias("n_searches"),
            F.sum(F.col("count") * F.col("n_searches")).alias("n_occurrences"),
        )
    )
    tfidf = F.col("n_occurrences") * smoothed_idf(F.col("n_searches"), total_searches)
    ranked = top_k_rows(
        totals.withColumn("tfidf", tfidf), order_by_score_desc("tfidf", "keyword"), k
    )
    return ranked.select("rank", "keyword", "n_searches", "n_occurrences", "tfidf")


def _extract_script_runs(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each query's Han and non-Han alphanumeric runs, and the distinct Han runs."""
    run = F.explode(F.regexp_extract_all("query", F.lit(_RUN_PATTERN), 0)).alias("run")
    runs = queries.withColumn("query_id", F.md5("query")).select(
        "query_id", "n_searches", run
    )
    han_runs = runs.filter(F.col("run").rlike(r"\p{IsHan}")).groupBy("run")
    return runs, materialize(han_runs.agg(F.sum("n_searches").alias("n_searches")))


def _expand_runs_to_words(runs: DataFrame, segmented: DataFrame) -> DataFrame:
    word = F.explode(F.coalesce("words", F.array("run"))).alias("word")
    return join_summary(runs, segmented, ["run"], "left").select(
        "query_id", "n_searches", word
    )


def _candidate_substrings(runs: DataFrame, max_length: int) -> DataFrame:
    """Return (digest, start, length, word) for each run's substrings up to `max_length`."""
    windows = F.regexp_extract_all("run", F.lit(f"(?=(.{{1,{max_length}}}))."), 1)
    return (
        runs.withColumn("digest", F.md5("run"))
        .select("digest", F.posexplode(windows).alias("start", "window"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("window"))))
        .select("digest", "start", "length", F.left("window", "length").alias("word"))
    )


def _segment(
    runs: DataFrame, learned_words: DataFrame, known_words: Collection[str]
) -> DataFrame:
    """Return (run, words) for runs with a match. The dictionary is joined, never collected."""
    flagged = learned_words.withColumn("learnt", F.lit(True))
    matched_spans = (
        join_summary(
            _candidate_substrings(runs, MAX_WORD_LENGTH), flagged, ["word"], "left"
        )
        .filter(F.col("learnt") | F.col("word").isin(sorted(known_words)))
        .groupBy("digest")
        .agg(F.collect_list(F.array("start", "length")).alias("spans"))
    )
    return _apply_segmenter(runs, matched_spans, _segment_longest_match)


def _apply_segmenter(
    runs: DataFrame, matched_spans: DataFrame, segmenter: Callable[..., list[str]]
) -> DataFrame:
    @F.arrow_udf("array<string>")
    def segment_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(segmenter, texts.to_pylist(), spans.to_pylist()), pa.list_(pa.string())
        )

    with_spans = runs.join(matched_spans, F.md5("run") == F.col("digest"))
    return with_spans.select("run", segment_batch("run", "spans").alias("words"))


def _segment_min_cost(unknown_cost: int, run: str, spans: list[list[int]]) -> list[str]:
    """Minimize cost over (start, length, cost) spans by backward DP. Ties prefer longer words."""
    candidates = [[(unknown_cost, 0)] for _ in run]
    for start, length, cost in spans:
        candidates[start].append((cost, length))
    best = [(0, 0)] * (len(run) + 1)
    for start in reversed(range(len(run))):
        best[start] = min(
            (cost + best[start + (n or 1)][0], -n) for cost, n in candidates[start]
        )
    return _segment_longest_match(
        run,
        [
            [start, -neg_length]
            for start, (_, neg_length) in enumerate(best)
            if neg_length
        ],
    )


def _segment_longest_match(run: str, spans: list[list[int]]) -> list[str]:
    """Segment a run by forward maximum matching over (start, length) spans.

    Each stretch of unmatched text is kept as a single token.
    """
    boundaries = [0]
    for start, length in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= boundaries[-1]:
            boundaries += [start, start + length]
    return [
        run[start:end]
        for start, end in pairwise([*boundaries, len(run)])
        if start < end
    ]

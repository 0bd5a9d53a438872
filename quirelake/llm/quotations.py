"""Reconstruct message threads from quoted text, using only DataFrame operations.

Email and forum archives often lack reply metadata but quote the parent message, with one ">" per
level. Quoted sentences are hashed and joined to the message where they first appeared. Threads are
built from hashes and ids; unquoted text is shuffled once, at the end, and quoted text never is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.llm.stored import store, store_result
from quirelake.operators.frames import join_summary
from quirelake.operators.ranking import rank_rows

# Attribution line endings used by email clients, in English, German, French and Spanish.
ATTRIBUTION = r"(?:wrote|writes|said|schrieb[^:\n]{0,80}|a écrit|escribió) ?:"
SENTENCE_END = r" (?<=[.!?。！？] )"

_QUOTE_MARK = r"(?md)(?:^|\G)[ \t]*+>[ \t]*+"
_BLANK = r"[^\S\n]*+"
_INTRODUCTION = rf"(?md)^(>*+)(?=.*+\n(?:>*+{_BLANK}\n)?\1>).*{ATTRIBUTION}{_BLANK}\n"
# Consecutive non-blank lines at one quote level. Possessive quantifiers avoid a stack overflow.
_PARAGRAPH = rf"(?md)^(>*+){_BLANK}.++(?:\n\1(?!>){_BLANK}.++)*+"


def link_quotations(messages: DataFrame, min_chars: int = 8) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into reply-ordered threads without quotes.

    `conv_id` identifies the mailing list or topic within which quotes are matched, and `turn` is
    the arrival order. A message's parent is the earlier message it quotes most at the shallowest
    level that has a match, with ties going to the latest. Case, line wrapping and sentences under
    `min_chars` are ignored. A message with no matching quotes starts a new thread.

    Each message keeps its columns, with quotes stripped from `text`, and gains a `message_id`, the
    `parent_id` and `quote_level` of its link, a `thread_id` (the root message's id), a `depth` and
    a zero-based `position` ordered by depth and arrival, so that replies follow their parents.

    Rows are deduplicated. A null `conv_id` is treated as its own topic, null turns sort last, ties
    on turn are broken by role and row digest, and null text is treated as empty. Other columns are
    ignored. `messages` is read twice and must be deterministic.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row_key = F.to_json(
        F.struct("conv_id", "turn", "role", F.sha2(text, 256).alias("text"))
    )
    normalized = messages.select(
        *("conv_id", "turn", "role"),
        F.unhex(F.sha2(row_key, 256).substr(1, 32)).alias("digest"),
        _normalize_quote_markers(text).alias("text"),
    )
    thread_positions = store_result(lambda: _places(normalized, min_chars))
    unquoted = normalized.withColumn(
        "text", _strip_quoted_lines(F.col("text"))
    ).dropDuplicates(["digest"])
    return unquoted.join(thread_positions, "digest").select(
        *("thread_id", "position", "depth", "message_id", "parent_id", "quote_level"),
        *("conv_id", "turn", "role", "text"),
    )


def _normalize_quote_markers(text: Column) -> Column:
    """Normalize each line's quote prefix to one bare ">" per level and remove attribution lines."""
    normalized = F.regexp_replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), _QUOTE_MARK, ">"
    )
    return F.regexp_replace(normalized, _INTRODUCTION, "")


def _strip_quoted_lines(normalized_text: Column) -> Column:
    unquoted = F.regexp_replace(normalized_text, r"(?md)^>.*+\n?", "")
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit("\n"))


def _parse_paragraphs(normalized_text: Column, min_chars: int) -> Column:
    """Return each paragraph's quote `level` and its normalized `sentences` as `hash` and `size`."""

    def fingerprint(sentence: Column) -> Column:
        return F.struct(
            F.xxhash64(sentence).alias("hash"), F.length(sentence).alias("size")
        )

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.length(F.regexp_extract(paragraph, "^>*", 0))
        lowercased = F.lower(F.regexp_replace(paragraph, "(?md)^>++", ""))
        cleaned = F.trim(F.regexp_replace(lowercased, r"(?U)\s(?:\s++|(?<! ))", " "))
        sentences = F.filter(
            F.split(cleaned, SENTENCE_END), lambda s: F.length(s) >= min_chars
        )
        return F.struct(
            level.alias("level"), F.transform(sentences, fingerprint).alias("sentences")
        )

    return F.transform(
        F.regexp_extract_all(normalized_text, F.lit(_PARAGRAPH), 0), parse_paragraph
    )


def _places(messages: DataFrame, min_chars: int) -> DataFrame:
    """Return the message id, parent link and thread position for each `digest`."""
    paragraphs = _parse_paragraphs(F.col("text"), min_chars)
    parsed = store(messages.withColumn("paragraphs", paragraphs).drop("text"))
    arrival_order = ["conv_id", F.asc_nulls_last("turn"), "role", "digest"]
    ranked = rank_rows(parsed.drop("paragraphs").distinct(), [], arrival_order)
    message_ids = ranked.select("digest", F.col("rank").alias("message_id"))
    replies = store(_find_reply_parents(parsed.join(message_ids, "digest")))
    threaded = (
        message_ids.join(replies, "message_id", "left")
        .join(_find_thread_roots(replies), "message_id", "left")
        .withColumn("thread_id", F.coalesce("thread_id", "message_id"))
        .fillna({"depth": 0})
    )
    ordered = rank_rows(threaded, ["thread_id"], ["depth", "message_id"])
    return ordered.withColumn("position", F.col("rank") - 1).drop("rank")


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Find each message's parent. A sentence has one source, so common ones cause no join fan-out."""
    paragraphs = parsed.select("message_id", "conv_id", F.inline("paragraphs"))
    sentences = paragraphs.select(
        "message_id", "conv_id", "level", F.inline("sentences")
    )
    unquoted_by_hash = sentences.filter(F.col("level") == 0).groupBy("conv_id", "hash")
    sources = unquoted_by_hash.agg(F.min("message_id").alias("parent_id"))
    quoted = join_summary(
        sentences.filter(F.col("level") > 0), sources, ["conv_id", "hash"]
    )
    candidate_parents = (
        quoted.filter(F.col("parent_id") < F.col("message_id"))
        .groupBy("message_id", "parent_id", "level")
        .agg(F.sum("size").alias("size"))
    )
    best_match = F.max(
        F.struct((-F.col("level")).alias("nearness"), "size", "parent_id")
    )
    return (
        candidate_parents.groupBy("message_id")
        .agg(best_match.alias("best"))
        .select(
            "message_id",
            "best.parent_id",
            (-F.col("best.nearness")).alias("quote_level"),
        )
    )


def _find_thread_roots(replies: DataFrame) -> DataFrame:
    """Find each reply's `thread_id` and `depth` by pointer jumping, doubling paths each round."""
    initial_depth = F.lit(1).cast("bigint")
    is_active = F.lit(True)
    paths = replies.select("message_id", "parent_id", initial_depth, is_active)
    paths = paths.toDF("message_id", "thread_id", "depth", "climbing")
    while not paths.filter("climbing").isEmpty():
        ancestor_paths = paths.toDF("thread_id", "top", "height", "goes_on")
        extended_paths = paths.filter("climbing").join(
            ancestor_paths, "thread_id", "left"
        )
        extended_paths = extended_paths.select(
            "message_id",
            F.coalesce("top", "thread_id"),
            F.col("depth") + F.coalesce("height", F.lit(0)),
            F.coalesce("goes_on", F.lit(False)),
        )
        paths = store(paths.filter(~F.col("climbing")).union(extended_paths))
    return paths.drop("climbing")

"""Batch keyword retrieval as joins between query terms and postings.

Scores are BM25 as in Robertson and Zaragoza, "The probabilistic relevance framework" (2009).
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.arrays import term_counts
from quirelake.operators.frames import (
    collect_distinct_if_small,
    restrict,
    with_column_computed_once,
    with_frequency,
)
from quirelake.sources.scratch import materialize

K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class QueryTerms:
    """A batch of requests, tokenized once.

    rows: one per request and distinct term, with term frequency (`repeats`) and `n_terms`.
    few: the collected distinct terms, or None if there are too many for an IN filter.
    """

    requests: DataFrame
    rows: DataFrame
    few: list[str] | None

    @classmethod
    def of(
        cls, requests: DataFrame, tokenize: Callable[[Column], Column]
    ) -> "QueryTerms":
        """Tokenize each request's `query_text`."""
        with_counts = with_column_computed_once(
            requests, "counts", term_counts(tokenize(F.col("query_text")))
        )
        n_terms = F.size("counts").alias("n_terms")
        terms = F.inline("counts").alias("term", "repeats")
        term_rows = materialize(with_counts.select("request_id", n_terms, terms))
        return cls(
            requests, term_rows, collect_distinct_if_small(term_rows.select("term"))
        )

    def restrict(self, postings: DataFrame) -> DataFrame:
        """Filter postings to the query terms. Small term sets allow predicate pushdown."""
        if self.few is None:
            return restrict(postings, self.rows, "term")
        return postings.filter(F.col("term").isin(self.few))


@dataclass(frozen=True)
class TextIndex:
    """An inverted index as two tables.

    postings: (field, term, doc_id, tf, field_length), plus `df` if precomputed.
    field_stats: (field, n_docs, mean_length), over documents with at least one term in the field.
    """

    postings: DataFrame
    field_stats: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        id_column: str,
        fields: Mapping[str, Column],
        query_terms: QueryTerms | None = None,
    ) -> "TextIndex":
        """Build an index from {field name: term array}, tokenizing once and without a shuffle.

        To index for a single batch of requests, pass its `query_terms`. If that set is small, only
        its postings are stored. Field lengths still cover the full text, so scores are unchanged.
        """
        indexed_terms = F.col("terms")
        if query_terms and query_terms.few is not None:
            indexed_terms = F.filter(
                indexed_terms, lambda term: term.isin(query_terms.few)
            )
        tokenized = documents.select(
            F.col(id_column).alias("doc_id"),
            *(terms.alias(name) for name, terms in fields.items())
        ).unpivot("doc_id", list(fields), "field", "terms")
        with_counts = materialize(
            tokenized.select(
                "doc_id",
                "field",
                F.size("terms").alias("field_length"),
                term_counts(indexed_terms).alias("counts"),
            )
        ).filter(F.col("field_length") > 0)
        postings = with_counts.select(
            "field", "doc_id", "field_length", F.inline("counts")
        )
        field_stats = with_counts.groupBy("field").agg(
            F.count("*").alias("n_docs"), F.avg("field_length").alias("mean_length")
        )
        return cls(
            postings.select("field", "term", "doc_id", "tf", "field_length"),
            field_stats,
        )

    def scores(self, terms: QueryTerms, boosts: Mapping[str, float]) -> DataFrame:
        """Return (term, doc_id, score) with the boosted BM25 score per term and matching field."""
        postings = terms.restrict(self.postings).filter(
            F.col("field").isin(list(boosts))
        )
        boost_map = F.create_map(
            *(F.lit(item) for pair in boosts.items() for item in pair)
        )
        tf, doc_freq = F.col("tf"), F.col("df")
        idf = F.log1p((F.col("n_docs") - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * F.col("field_length") / F.col("mean_length"))
        score = boost_map[F.col("field")] * idf * tf * (K1 + 1) / (tf + length_norm)
        # Safe to broadcast: the statistics have one row per field.
        with_stats = with_document_frequency(postings).join(
            F.broadcast(self.field_stats), "field"
        )
        return with_stats.select("term", "doc_id", score.alias("score"))


def with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add `df`, the document frequency per field and term, unless the column already exists."""
    if "df" in postings.columns:
        return postings
    return with_frequency(postings, ["field", "term"], "df")


def match_documents(
    terms: QueryTerms, scores: DataFrame, require_all: bool = True
) -> DataFrame:
    """Return (request_id, doc_id, score) for documents matching all, or any, request terms.

    When the terms are small enough to broadcast, both aggregations reuse one shuffle by document,
    so each posting is shuffled once regardless of how many requests contain its term.
    """
    by_document = scores.repartition("doc_id")
    term_scores = by_document.groupBy("term", "doc_id").agg(
        F.sum("score").alias("score")
    )
    matches = (
        term_scores.join(terms.rows, "term")
        .groupBy("request_id", "n_terms", "doc_id")
        .agg(
            F.sum(F.col("score") * F.col("repeats")).alias("score"),
            F.count("*").alias("n_found"),
        )
    )
    if require_all:
        matches = matches.filter(F.col("n_found") == F.col("n_terms"))
    return matches.select("request_id", "doc_id", "score")

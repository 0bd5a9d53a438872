"""Keyword search over papers, with similar-paper recommendations for each hit."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.analysis import QUERY_STOP_WORDS, WORD, english_terms
from quirelake.operators.fulltext import QueryTerms, TextIndex, match_documents
from quirelake.operators.neighbours import cosine, find_similar_items
from quirelake.operators.ranking import order_by_score_desc, top_k_per_group
from quirelake.sources.scratch import materialize

BOOSTS = {"title": 3.0, "abstract": 2.0, "categories": 1.0}
TITLE_PREFIX_SCORE = 1.0
INDEXED_FIELDS = ("title", "abstract", "categories", "comments", "paper_id")


def build_paper_index(
    papers: DataFrame,
    fields: Sequence[str] = INDEXED_FIELDS,
    only_for: QueryTerms | None = None,
) -> TextIndex:
    """Index text fields as English and paper_id as a single exact-match term.

    If given, `only_for` restricts the index to those query terms.
    """
    analysed_fields = {
        name: F.array(name) if name == "paper_id" else english_terms(F.col(name))
        for name in fields
    }
    return TextIndex.build(papers, "paper_id", analysed_fields, only_for)


def extract_request_terms(requests: DataFrame) -> QueryTerms:
    """Extract the English index terms from a batch of requests."""
    return QueryTerms.of(requests, lambda text: english_terms(text, QUERY_STOP_WORDS))


def analyse_queries(
    requests: DataFrame, stop_words: Collection[str] = QUERY_STOP_WORDS
) -> DataFrame:
    """Tokenize each query into index terms, returned as (request_id, position, term) rows."""
    terms = english_terms(F.col("query_text"), stop_words)
    return requests.select("request_id", F.posexplode(terms).alias("position", "term"))


def search_papers(index: TextIndex, papers: DataFrame, terms: QueryTerms) -> DataFrame:
    """Return (request_id, paper_id, score) for all papers that match every term of a request.

    A term matches if it occurs in a boosted field or is a prefix of the title.
    """
    scores = index.scores(terms, BOOSTS).unionByName(
        _title_prefix_scores(papers, terms)
    )
    return match_documents(terms, scores).withColumnRenamed("doc_id", "paper_id")


def filter_by_publication_year(
    hits: DataFrame, papers: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Filter hits to an inclusive range of publication years, leaving scores unchanged."""
    papers_in_range = papers.filter(F.year("published").between(start_year, end_year))
    return hits.join(papers_in_range, "paper_id", "left_semi")


def get_top_hits(hits: DataFrame, k: int = 10) -> DataFrame:
    """Return each request's top k hits with their rank and the request's total hit count."""
    hits = materialize(hits)
    totals = hits.groupBy("request_id").agg(F.count("*").alias("total_hits"))
    top_hits = top_k_per_group(
        hits, ["request_id"], order_by_score_desc("score", "paper_id"), k
    )
    return top_hits.select("request_id", "rank", "paper_id", "score").join(
        totals, "request_id"
    )


def with_similar_papers(hits: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Add each hit's vector and the ids and scores of its k nearest papers, minus the hit itself.

    Papers are ranked by rounded cosine similarity and scored as (1 + cosine) / 2.
    """
    is_nonzero = F.exists("vector", lambda value: value != 0)
    items = vectors.filter(is_nonzero).withColumnRenamed("paper_id", "item_id")
    similar = find_similar_items(
        hits.withColumnRenamed("paper_id", "item_id"), items, k, cosine
    )
    scores = F.transform("similar.score", lambda value: (1 + value) / 2)
    return (
        hits.join(vectors, "paper_id")
        .join(similar.withColumnRenamed("item_id", "paper_id"), "paper_id", "left")
        .select(
            *hits.columns,
            "vector",
            F.coalesce("similar.item_id", F.array()).alias("similar_ids"),
            F.coalesce(scores, F.array()).alias("similar_scores"),
        )
    )


def _title_prefix_scores(papers: DataFrame, terms: QueryTerms) -> DataFrame:
    """Score the papers whose title starts with a query term.

    A term is a single word, so only the title's first word needs checking. Exploding that word
    into prefixes, up to the longest term's length, turns the prefix match into an equi-join.
    """
    if terms.few is None:
        max_term_length = terms.rows.agg(F.max(F.length("term"))).scalar()
    else:
        max_term_length = F.lit(max(map(len, terms.few), default=0))
    first_word = F.regexp_extract(F.lower(F.trim("title")), f"^{WORD}", 0)
    prefixes = (
        papers.select(F.col("paper_id").alias("doc_id"), first_word.alias("word"))
        .withColumn("reach", F.least(F.length("word"), max_term_length))
        .withColumn("length", F.explode(F.sequence(F.lit(0), "reach")))
        .select(F.left("word", "length").alias("term"), "doc_id")
    )
    return terms.restrict(prefixes).withColumn("score", F.lit(TITLE_PREFIX_SCORE))

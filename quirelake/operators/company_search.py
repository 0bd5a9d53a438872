"""Batch search and recommendation over the company register."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelake.functions.analysis import han_latin_terms
from quirelake.functions.dates import date_text
from quirelake.functions.text import currency
from quirelake.functions.vectors import is_valid_vector
from quirelake.operators.frames import join_summary
from quirelake.operators.fulltext import QueryTerms, TextIndex, match_documents
from quirelake.operators.neighbours import (
    find_nearest_neighbours,
    shifted_cosine,
    find_similar_items,
)
from quirelake.operators.ranking import order_by_score_desc, paginate, top_k_per_group
from quirelake.sources.scratch import materialize

BOOSTS = {"name": 5.0, "category": 3.0, "tax_items": 2.0, "business_codes": 1.0}
EXACT_NAME_SCORE = 1.0
PAGE_SIZE = 10
VECTOR_WIDTH = 100


def index_companies(
    companies: DataFrame,
    fields: Iterable[str] = tuple(BOOSTS),
    only_for: QueryTerms | None = None,
) -> TextIndex:
    """Index mixed Han and Latin text fields, optionally limited to the terms in `only_for`."""
    field_terms = {name: han_latin_terms(F.col(name)) for name in fields}
    return TextIndex.build(companies, "company_id", field_terms, only_for)


def request_terms(requests: DataFrame) -> QueryTerms:
    """Tokenize a batch of requests into Han and Latin index terms."""
    return QueryTerms.of(requests, han_latin_terms)


def search_companies(
    index: TextIndex, companies: DataFrame, terms: QueryTerms, filtered: bool = False
) -> DataFrame:
    """Return (request_id, company_id, score, cluster) for companies matching all request terms.

    Companies without a vector are excluded. With `filtered`, hits must also pass the request's
    location, founding year and capital filters, which do not affect scores.
    """
    matches = match_documents(terms, index.scores(terms, BOOSTS)).withColumnRenamed(
        "doc_id", "company_id"
    )
    searchable = companies.filter(F.col("vector").isNotNull()).drop("vector")
    hits = join_summary(
        matches.join(searchable, "company_id"), terms.requests, ["request_id"]
    )
    if filtered:
        hits = hits.filter(_passes_filters())
    exact_match_bonus = F.when(
        F.col("name") == F.col("query_text"), EXACT_NAME_SCORE
    ).otherwise(0.0)
    score = (F.col("score") + exact_match_bonus).alias("score")
    return hits.select("request_id", "company_id", score, "cluster")


def paginate_hits(
    hits: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the requested page of ranked hits and the total hit count for each request."""
    order = order_by_score_desc("score", "company_id")
    page = paginate(hits.drop("cluster"), requests, "request_id", order, page_size)
    return page.select("request_id", "rank", "company_id", "score", "total_hits")


def cluster_coverage(
    hits: DataFrame, companies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return hit count, cluster count and cluster coverage per request, even with no hits."""
    searchable = companies.filter(F.col("vector").isNotNull())
    total_clusters = searchable.agg(
        F.greatest(F.count_distinct("cluster"), F.lit(1))
    ).scalar()
    hit_stats = hits.groupBy("request_id").agg(
        F.count("*").alias("total_hits"),
        F.count_distinct("cluster").alias("n_clusters"),
    )
    return (
        requests.select("request_id")
        .join(hit_stats, "request_id", "left")
        .fillna(0, ["total_hits", "n_clusters"])
        .withColumn("coverage", F.col("n_clusters") / total_clusters)
    )


def best_name_matches(index: TextIndex, terms: QueryTerms) -> DataFrame:
    """Return (request_id, company_id, score) for each request's best name match on any term."""
    candidates = match_documents(
        terms, index.scores(terms, {"name": 1.0}), require_all=False
    )
    top_matches = top_k_per_group(
        candidates, ["request_id"], order_by_score_desc("score", "doc_id"), 1
    )
    return top_matches.select(
        "request_id", F.col("doc_id").alias("company_id"), "score"
    )


def recommend_companies(
    name_matches: DataFrame, companies: DataFrame, k: int = 30
) -> DataFrame:
    """Return the k nearest companies in each seed company's cluster, including the seed."""
    candidates = company_vectors(companies).filter(F.col("cluster").isNotNull())
    candidates = candidates.withColumnRenamed("cluster", "cell")
    seeds = materialize(
        name_matches.select(
            F.col("request_id").alias("query_id"), F.col("company_id").alias("item_id")
        )
        .join(candidates, "item_id")
        .withColumnRenamed("item_id", "seed_id")
    )
    cluster_sizes = candidates.groupBy("cell").agg(F.count("*").alias("total_hits"))
    return (
        find_nearest_neighbours(seeds, candidates, k, shifted_cosine)
        .join(join_summary(seeds, cluster_sizes, ["cell"]), "query_id")
        .select("query_id", "rank", "seed_id", "item_id", "score", "total_hits")
        .withColumnsRenamed({"query_id": "request_id", "item_id": "company_id"})
    )


def similar_to_hits(page: DataFrame, companies: DataFrame, k: int = 5) -> DataFrame:
    """Find each hit's k nearest companies and return a row for each, except the hit itself."""
    hits = materialize(page.select("request_id", F.col("company_id").alias("item_id")))
    return (
        join_summary(
            hits, find_similar_items(hits, company_vectors(companies), k), ["item_id"]
        )
        .select(
            "request_id", "item_id", F.posexplode("similar").alias("place", "neighbour")
        )
        .select(
            "request_id",
            "item_id",
            F.col("place") + 1,
            "neighbour.item_id",
            "neighbour.score",
        )
        .toDF("request_id", "hit_id", "rank", "company_id", "score")
    )


def company_vectors(companies: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Return (item_id, vector, cluster) for companies with a valid vector."""
    valid_companies = companies.filter(is_valid_vector(F.col("vector"), width))
    return valid_companies.select(
        F.col("company_id").alias("item_id"), "vector", "cluster"
    )


def query_vectors(requests: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Return (query_id, vector) for requests with a valid vector."""
    valid_requests = requests.filter(is_valid_vector(F.col("vector"), width))
    return valid_requests.select(F.col("request_id").alias("query_id"), "vector")


def vector_errors(
    df: DataFrame, id_column: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Return (id, width, error) for each row with an invalid vector."""
    vector = F.col("vector")
    error = (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != width, "wrong_width")
        .when(F.forall(vector, lambda value: value == 0), "all_zero")
        .otherwise("not_finite")
    )
    invalid_rows = df.filter(~is_valid_vector(vector, width))
    return invalid_rows.select(
        id_column, F.array_size(vector).alias("width"), error.alias("error")
    )


def format_vector_results(neighbours: DataFrame) -> DataFrame:
    """Format each query's few neighbours as a result page, with their count as `total_hits`."""
    total_hits = F.count("*").over(Window.partitionBy("query_id"))
    column_mapping = {"query_id": "request_id", "item_id": "company_id"}
    return neighbours.withColumn("total_hits", total_hits).withColumnsRenamed(
        column_mapping
    )


def with_display_fields(companies: DataFrame) -> DataFrame:
    """Add capital_text, main_category and founded_date where their source columns exist."""
    formats = {
        "capital": ("capital_text", currency),
        "category": (
            "main_category",
            lambda category: F.substring_index(category, ",", 1),
        ),
        "founded": ("founded_date", date_text),
    }
    applicable_formats = {
        source: formats[source] for source in formats if source in companies.columns
    }
    return companies.withColumns(
        {
            name: formatter(F.col(source))
            for source, (name, formatter) in applicable_formats.items()
        }
    )


def field_bounds(companies: DataFrame) -> DataFrame:
    """Return one row of min and max founding date and capital, for the search form's sliders."""
    capital = F.when(~F.isnan("capital"), F.col("capital"))
    return companies.agg(
        F.min("founded").alias("min_founded"),
        F.max("founded").alias("max_founded"),
        F.min(capital).alias("min_capital"),
        F.max(capital).alias("max_capital"),
    )


def _passes_filters() -> Column:
    """Build the predicate, ignoring null, zero or empty filters. Nulls fail an active filter."""

    def is_unset(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)) == 0

    def in_range(value: Column, low: str, high: str) -> Column:
        return (is_unset(low) | (value >= F.col(low))) & (
            is_unset(high) | (value <= F.col(high))
        )

    locations = F.split("location", ",")
    matches_location = F.exists(
        locations, lambda prefix: F.col("address").startswith(F.trim(prefix))
    )
    return (
        in_range(F.year("founded"), "min_year", "max_year")
        & in_range(
            F.when(~F.isnan("capital"), F.col("capital")), "min_capital", "max_capital"
        )
        & ((F.coalesce("location", F.lit("")) == "") | matches_location)
    )

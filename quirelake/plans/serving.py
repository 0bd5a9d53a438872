"""The search service as two jobs: index the documents once, then serve batches of requests.

Serving reads only the requests and the output of the indexing job.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.operators import company_search, paper_search
from quirelake.operators.neighbours import find_nearest_neighbours
from quirelake.operators.silver import filter_papers_with_text
from quirelake.operators.vector_index import VectorIndex
from quirelake.plans import indexes
from quirelake.plans.runs import run_concurrently, overwrite_all
from quirelake.sources.inputs import repartition_small_scan
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

N_NEIGHBOURS = 10
PAPER_DOCUMENTS = f"{indexes.PAPER_INDEX}/documents"
COMPANY_DOCUMENTS = f"{indexes.COMPANY_INDEX}/documents"
HITS = "results/hits"
REJECTED_REQUESTS = "results/rejected"
DISPLAY_FIELDS = ("capital_text", "main_category", "founded_date")


def filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests for one endpoint: 'papers', 'companies', 'recommend' or 'knn'."""
    return requests.filter(F.col("endpoint") == endpoint)


def build_indexes(lake: Lake, papers: DataFrame, companies: DataFrame) -> None:
    """Write both keyword indexes, the company vectors and clusters, and the display fields."""
    papers, companies = repartition_small_scan(
        filter_papers_with_text(papers)
    ), repartition_small_scan(companies)
    document_tables = {
        PAPER_DOCUMENTS: papers.select("paper_id", "title"),
        COMPANY_DOCUMENTS: company_search.with_display_fields(companies),
    }
    save_index = partial(indexes.save_text_index, lake)
    with scratch_scope():
        run_concurrently(
            lake.spark,
            lambda: save_index(
                indexes.PAPER_INDEX, paper_search.build_paper_index(papers)
            ),
            lambda: save_index(
                indexes.COMPANY_INDEX, company_search.index_companies(companies)
            ),
            partial(overwrite_all, lake, document_tables),
        )


def build_vector_indexes(lake: Lake, papers: DataFrame, companies: DataFrame) -> None:
    """Write the paper vectors and company vector index that `write_result_pages` also requires."""
    with scratch_scope():
        vector_index = VectorIndex.build(
            company_search.company_vectors(repartition_small_scan(companies))
        )
        indexes.save_vector_index(lake, indexes.COMPANY_VECTOR_INDEX, vector_index)
    indexes.build_paper_vectors(
        lake, repartition_small_scan(filter_papers_with_text(papers))
    )


def answer_requests(lake: Lake, requests: DataFrame) -> None:
    """Overwrite HITS with one row per request and hit, across all endpoints."""
    titles = lake[PAPER_DOCUMENTS].read().toDF("hit_id", "label")
    companies = (
        lake[COMPANY_DOCUMENTS].read().select("company_id", "name", *DISPLAY_FIELDS)
    )
    companies = companies.toDF("hit_id", "label", *DISPLAY_FIELDS)
    display_lookups = {"papers": titles, "knn": companies.drop(*DISPLAY_FIELDS)}

    def enrich_hits(endpoint: str, hits: DataFrame) -> DataFrame:
        hit_id = F.col("paper_id" if endpoint == "papers" else "company_id").alias(
            "hit_id"
        )
        ranked_hits = hits.select("request_id", "rank", hit_id, "score", "total_hits")
        return ranked_hits.join(
            display_lookups.get(endpoint, companies), "hit_id"
        ).withColumn("endpoint", F.lit(endpoint))

    with scratch_scope():
        hit_dfs = (
            enrich_hits(*item) for item in _get_hits_by_endpoint(lake, requests).items()
        )
        hits = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), hit_dfs)
        columns = (
            "request_id",
            "rank",
            "endpoint",
            "hit_id",
            "label",
            "score",
            "total_hits",
        )
        lake[HITS].overwrite(hits.select(*columns, *DISPLAY_FIELDS))


def write_result_pages(lake: Lake, requests: DataFrame) -> None:
    """Overwrite `results/<endpoint>` with full result pages for a search front end.

    Paper hits include similar papers, company searches apply the request filters and return
    every field, and vector searches probe only a subset of the index cells.
    """
    vector_index = indexes.load_vector_index(lake, indexes.COMPANY_VECTOR_INDEX)
    paper_vectors = lake[indexes.PAPER_VECTORS].read()
    companies = lake[COMPANY_DOCUMENTS].read()
    with scratch_scope():
        pages = _get_hits_by_endpoint(lake, requests, filtered=True, cells=vector_index)
        paper_hits = materialize(pages["papers"])
        pages["papers"] = paper_search.with_similar_papers(paper_hits, paper_vectors)
        pages["companies"] = pages["companies"].join(
            companies.drop("vector"), "company_id"
        )
        overwrite_all(
            lake, {f"results/{endpoint}": page for endpoint, page in pages.items()}
        )


def reject_invalid_vectors(lake: Lake, requests: DataFrame) -> None:
    """Overwrite REJECTED_REQUESTS with the invalid vector requests, and warn if there are any."""
    table = lake[REJECTED_REQUESTS]
    errors = company_search.vector_errors(
        filter_by_endpoint(requests, "knn"), "request_id"
    )
    if n_rejected := table.overwrite(errors):
        logger.warning(
            "%d requests have no usable vector; see %s", n_rejected, table.path
        )


def _get_hits_by_endpoint(
    lake: Lake,
    requests: DataFrame,
    filtered: bool = False,
    cells: VectorIndex | None = None,
) -> dict[str, DataFrame]:
    """Return the ranked hits for each endpoint."""
    company_index = indexes.load_text_index(lake, indexes.COMPANY_INDEX)
    companies = lake[COMPANY_DOCUMENTS].read()

    def handle_papers(batch: DataFrame) -> DataFrame:
        paper_index = indexes.load_text_index(lake, indexes.PAPER_INDEX)
        titles = lake[PAPER_DOCUMENTS].read()
        terms = paper_search.extract_request_terms(batch)
        return paper_search.get_top_hits(
            paper_search.search_papers(paper_index, titles, terms)
        )

    def handle_companies(batch: DataFrame) -> DataFrame:
        terms = company_search.request_terms(batch)
        hits = company_search.search_companies(
            company_index, companies, terms, filtered
        )
        return company_search.paginate_hits(hits, batch)

    def handle_recommend(batch: DataFrame) -> DataFrame:
        name_matches = company_search.best_name_matches(
            company_index, company_search.request_terms(batch)
        )
        return company_search.recommend_companies(name_matches, companies)

    def handle_knn(batch: DataFrame) -> DataFrame:
        reject_invalid_vectors(lake, batch)
        queries = company_search.query_vectors(batch)
        items = company_search.company_vectors(companies)
        neighbours = (
            cells.search(queries, N_NEIGHBOURS)
            if cells
            else find_nearest_neighbours(queries, items, N_NEIGHBOURS)
        )
        return company_search.format_vector_results(neighbours)

    handlers = {
        "papers": handle_papers,
        "companies": handle_companies,
        "recommend": handle_recommend,
        "knn": handle_knn,
    }
    tasks = (
        partial(handler, filter_by_endpoint(requests, endpoint))
        for endpoint, handler in handlers.items()
    )
    return dict(zip(handlers, run_concurrently(lake.spark, *tasks)))

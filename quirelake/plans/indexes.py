"""Build the search service's indexes: postings, paper vectors and company vectors."""

from functools import partial

import numpy as np
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.analysis import han_latin_terms
from quirelake.operators import clustering, svd, tfidf
from quirelake.operators.fulltext import TextIndex, with_document_frequency
from quirelake.operators.merge import upsert
from quirelake.operators.vector_index import VectorIndex
from quirelake.plans.runs import run_concurrently, overwrite_all
from quirelake.sources import models
from quirelake.sources.inputs import repartition_small_scan
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize, scratch_scope

PAPER_INDEX = "paper_index"
COMPANY_INDEX = "company_index"
COMPANY_VECTOR_INDEX = "company_vector_index"
PAPER_VECTORS = "paper_vectors"
COMPANIES = "companies"
STAGED_COMPANY_VECTORS = "staged_company_vectors"

BUSINESS_FIELDS = ("category", "tax_items", "business_codes")
COMPANY_CLUSTERS = 48


def save_text_index(lake: Lake, name: str, index: TextIndex) -> None:
    """Save the postings with their document frequencies, and the per-field statistics.

    Each file is sorted by term, which compresses well and lets a lookup skip row groups. Files
    are not partitioned by term, as a common term would then produce one oversized file.
    """
    postings = with_document_frequency(index.postings).sortWithinPartitions(
        "term", "field"
    )
    overwrite_all(
        lake, {f"{name}/postings": postings, f"{name}/field_stats": index.field_stats}
    )


def load_text_index(lake: Lake, name: str) -> TextIndex:
    """Load an index written by `save_text_index`."""
    return TextIndex(
        lake[f"{name}/postings"].read(), lake[f"{name}/field_stats"].read()
    )


def save_vector_index(lake: Lake, name: str, index: VectorIndex) -> None:
    """Save the items with their cell assignments, and each cell's centroid and size."""
    lake[f"{name}/items"].overwrite(index.items)
    parameters = {"sizes": index.sizes.tolist(), "n_candidates": index.n_candidates}
    models.save_matrix(lake[f"{name}/cells"], index.centroids, parameters)


def load_vector_index(lake: Lake, name: str) -> VectorIndex:
    """Load an index written by `save_vector_index`."""
    items = lake[f"{name}/items"].read()
    cells_table = lake[f"{name}/cells"]
    parameters = models.load_parameters(cells_table)
    sizes = np.array(parameters["sizes"], np.int64)
    return VectorIndex(
        items, models.load_matrix(cells_table), sizes, parameters["n_candidates"]
    )


def build_paper_vectors(
    lake: Lake, papers: DataFrame, n_components: int = svd.N_COMPONENTS
) -> None:
    """Save (paper_id, vector) for all papers, and the TF-IDF and SVD models to project new ones."""
    with scratch_scope():
        counts_df = materialize(
            tfidf.count_paper_terms(papers).select("paper_id", "counts")
        )
        model = tfidf.TfIdfModel.fit(counts_df)
        features_df = model.weigh(counts_df).drop("counts")
        components = svd.fit_components(features_df, model.num_features, n_components)
        run_concurrently(
            lake.spark,
            partial(
                lake[PAPER_VECTORS].overwrite, svd.project(features_df, components)
            ),
            partial(model.save, lake[f"models/{PAPER_VECTORS}/text"]),
            partial(
                models.save_matrix,
                lake[f"models/{PAPER_VECTORS}/directions"],
                components,
            ),
        )


def project_papers(lake: Lake, papers: DataFrame) -> DataFrame:
    """Add `vector` to any papers, using the models saved by `build_paper_vectors`."""
    model = tfidf.TfIdfModel.load(lake[f"models/{PAPER_VECTORS}/text"])
    components = models.load_matrix(lake[f"models/{PAPER_VECTORS}/directions"])
    return svd.project(model.transform(papers), components)


def build_company_vectors(
    lake: Lake, n_components: int = svd.N_COMPONENTS, n_clusters: int = COMPANY_CLUSTERS
) -> None:
    """Compute a vector and a cluster assignment from each company's business descriptions.

    Results are written to a staging table and then upserted into the companies table by company_id.
    A company without a description gets nulls for both, since a stale vector would not be
    comparable with the new ones. Features are L2-normalized first, so that clusters reflect
    business activity rather than description length.
    """
    companies = lake[COMPANIES].read()
    terms = han_latin_terms(F.concat_ws(" ", *BUSINESS_FIELDS)).alias("tokens")
    with scratch_scope():
        hashed_df = tfidf.with_hashed_counts(
            repartition_small_scan(companies).select("company_id", terms)
        )
        counts_df = materialize(
            hashed_df.select("company_id", "counts", F.size("tokens").alias("n"))
        )
        non_empty_df = counts_df.filter(F.col("n") > 0)
        model = tfidf.TfIdfModel.fit(non_empty_df, with_std=False)
        normalized_df = Normalizer(inputCol="features", outputCol="unit").transform(
            model.weigh(non_empty_df)
        )
        features_df = normalized_df.select(
            "company_id", F.col("unit").alias("features")
        )
        components = svd.fit_components(features_df, model.num_features, n_components)
        projected_df = materialize(svd.project(features_df, components))
        centroids = clustering.fit_centroids(projected_df, n_clusters)
        clustered_df = clustering.with_nearest_centroid(projected_df, centroids).drop(
            "distance"
        )
        company_vectors = companies.select("company_id").join(
            clustered_df, "company_id", "left"
        )
        lake[STAGED_COMPANY_VECTORS].overwrite(company_vectors)
    staged_vectors = lake[STAGED_COMPANY_VECTORS].read()
    lake[COMPANIES].overwrite(upsert(companies, staged_vectors, ["company_id"]))

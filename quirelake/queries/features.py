"""Queries for text feature extraction, embeddings and clustering."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.functions import vectors
from quirelake.operators import clustering, embedding, sampling, tfidf
from quirelake.operators.company_search import company_vectors
from quirelake.operators.silver import filter_papers_with_text
from quirelake.plans import indexes, lakehouse
from quirelake.sources import models
from quirelake.sources.inputs import read_input, repartition_small_scan
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize

# SQL fragment: whether `vector` has 100 finite components that are not all zero.
VALID_VECTOR_PREDICATE = """(len(vector) = 100 AND len(list_filter(vector, lambda x: isfinite(x))) = 100
             AND len(list_filter(vector, lambda x: x <> 0)) > 0)"""


def paper_tokens(
    spark: SparkSession,
    data_dir: str,
    extra_stop_words: Collection[str] = ("comp", "set"),
) -> DataFrame:
    """Return each paper's lowercase tokens without stop words, and the number removed."""
    tokenized = tfidf.with_tokens(
        _read_papers(spark, data_dir), extra_stop_words=extra_stop_words
    )
    return tokenized.select("paper_id", "tokens", "n_removed")


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's hashed term counts and their unscaled TF-IDF weights."""
    term_counts = tfidf.count_paper_terms(_read_papers(spark, data_dir))
    term_counts = materialize(term_counts.select("paper_id", "counts"))
    features = tfidf.TfIdfModel.fit(term_counts, with_std=False).weigh(term_counts)
    entries = tfidf.explode_sparse_vectors(
        features, ["paper_id"], tf="counts", tfidf="features"
    )
    return entries.withColumn("tf", F.col("tf").cast("int"))


def paper_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's five most distinctive keywords."""
    return tfidf.get_top_terms(
        tfidf.with_tokens(_read_papers(spark, data_dir)), "paper_id"
    )


def score_new_papers(
    spark: SparkSession, data_dir: str, fitted_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Fit and save a TF-IDF model on papers before `fitted_before`; reload it to score the rest."""
    papers = _read_papers(spark, data_dir)
    model_table = Lake.fresh(spark)[lakehouse.TEXT_MODEL]
    is_training = F.col("published") < fitted_before
    tfidf.TfIdfModel.fit(tfidf.count_paper_terms(papers.filter(is_training))).save(
        model_table
    )
    unseen_papers = papers.filter(~is_training | F.col("published").isNull())
    return tfidf.explode_feature_weights(
        tfidf.TfIdfModel.load(model_table).transform(unseen_papers), "paper_id"
    )


def training_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.01,
    cap: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Return every paper with text, flagging those in the deterministic training sample."""
    papers = filter_papers_with_text(read_input(spark, data_dir, "papers")).select(
        "paper_id"
    )
    return sampling.with_sample_flag(papers, "paper_id", fraction, cap, seed)


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 100-component truncated SVD, and return each paper's projection."""
    lake = Lake.fresh(spark)
    indexes.build_paper_vectors(lake, _read_papers(spark, data_dir))
    return lake[indexes.PAPER_VECTORS].read()


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 20 k-means centroids, then reload them to assign each company a cluster."""
    points = materialize(
        company_vectors(
            repartition_small_scan(read_input(spark, data_dir, "companies"))
        )
    )
    centroids_table = Lake.fresh(spark)[lakehouse.CENTROIDS]
    models.save_matrix(centroids_table, clustering.fit_centroids(points))
    assignments = clustering.with_nearest_centroid(
        points, models.load_matrix(centroids_table)
    )
    return assignments.select(
        F.col("item_id").alias("company_id"), "cluster", "distance"
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix stale and missing cluster labels by assigning each company to the nearest centroid."""
    points = company_vectors(
        repartition_small_scan(read_input(spark, data_dir, "companies"))
    )
    assignments = clustering.reassign_clusters(points, "item_id")
    return assignments.withColumnRenamed("item_id", "company_id")


ASSIGN_CLUSTERS_SQL = f"""
    WITH points AS MATERIALIZED (FROM companies WHERE {VALID_VECTOR_PREDICATE}),
    means AS (
        SELECT cluster AS new_cluster, list(mean ORDER BY i) AS centroid
        FROM (SELECT cluster, i, avg(vector[i]) AS mean
              FROM points, range(1, 101) t(i) GROUP BY ALL)
        WHERE cluster IS NOT NULL GROUP BY cluster)
    SELECT company_id, new_cluster, list_distance(vector, centroid) AS distance,
           cluster IS DISTINCT FROM new_cluster AS moved
    FROM points, means
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company_id ORDER BY round(distance, 6), new_cluster)"""


def sanitize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero out null and non-finite company vector components, which a search index rejects."""
    return read_input(spark, data_dir, "companies").select(
        "company_id",
        vectors.sanitize(F.col("vector")).alias("vector"),
        vectors.count_non_finite(F.col("vector")).alias("n_replaced"),
    )


SANITIZE_VECTORS_SQL = """
    SELECT company_id, list_transform(c.vector, lambda x: if(isfinite(x), x, 0)) AS vector,
           coalesce(len(list_filter(c.vector, lambda x: isfinite(x) IS NOT TRUE)), 0)::INT
               AS n_replaced
    FROM companies c"""


def embed_file_texts(
    spark: SparkSession,
    data_dir: str,
    encoder: embedding.Encoder = embedding.HashingEncoder(),
) -> DataFrame:
    """Compute unit-length embeddings of the title and content of every cataloged file."""
    files = read_input(spark, data_dir, "stored_files").withColumnRenamed(
        "id", "file_id"
    )
    return embedding.embed_fields(files, "file_id", ["title", "content"], encoder)


def company_vector_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vectors and clusters from business descriptions and merge them into `companies`."""
    lake = Lake.fresh(spark).adopt_inputs(data_dir, indexes.COMPANIES)
    indexes.build_company_vectors(lake)
    return lake[indexes.COMPANIES].read().select("company_id", "cluster", "vector")


def _read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_papers_with_text(
        repartition_small_scan(read_input(spark, data_dir, "papers"))
    )

"""Queries on the co-authorship graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.operators import coauthors
from quirelake.operators.betweenness import centrality
from quirelake.operators.ranking import order_by_score_desc, rank_rows
from quirelake.plans import network
from quirelake.plans.runs import Run
from quirelake.queries.lakehouse import CLEAN_AUTHORS
from quirelake.sources.inputs import read_input
from quirelake.sources.lake import Lake
from quirelake.sources.scratch import materialize


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per coauthor pair, weighted by the number of shared papers."""
    return coauthors.coauthor_edges(_read_memberships(spark, data_dir))


COAUTHOR_EDGES_SQL = f"""
    SELECT a.name AS source, b.name AS target, count(DISTINCT paper_id) AS weight
    FROM {CLEAN_AUTHORS} a JOIN {CLEAN_AUTHORS} b USING (paper_id)
    WHERE a.name < b.name GROUP BY ALL"""
_EDGE_ENDPOINTS = (
    f"(SELECT unnest([source, target]) AS author, weight FROM ({COAUTHOR_EDGES_SQL}))"
)


def heaviest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 edges of the full graph by weight."""
    return coauthors.top_edges_by_weight(_read_memberships(spark, data_dir))


HEAVIEST_EDGES_SQL = f"""
    SELECT row_number() OVER (ORDER BY weight DESC, source, target)::INT AS rank, *
    FROM ({COAUTHOR_EDGES_SQL}) QUALIFY rank <= 200"""


def threshold_subgraph(
    spark: SparkSession, data_dir: str, min_weight: int = 2
) -> DataFrame:
    """Write the subgraph of edges with weight >= `min_weight`, and return its vertices."""
    lake = Lake.fresh(spark)
    network.refresh_subgraph(
        lake, read_input(spark, data_dir, "paper_authors"), min_weight
    )
    return lake[network.SUBGRAPH_VERTICES].read().withColumnRenamed("degree", "n_edges")


THRESHOLD_SUBGRAPH_SQL = f"""
    SELECT author, count(*) AS n_edges, sum(weight)::BIGINT AS total_weight
    FROM {_EDGE_ENDPOINTS} WHERE weight >= 2 GROUP BY author"""


def top_central_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by degree (number of coauthors)."""
    return coauthors.top_central_authors(_read_memberships(spark, data_dir))


TOP_CENTRAL_AUTHORS_SQL = f"""
    SELECT row_number() OVER (ORDER BY degree DESC, author)::INT AS rank, author, degree,
           degree / (count(*) OVER () - 1) AS degree_centrality
    FROM (SELECT author, count(*) AS degree FROM {_EDGE_ENDPOINTS} GROUP BY author)
    QUALIFY rank <= 20"""


def betweenness_exact(
    spark: SparkSession, data_dir: str, min_weight: int = 3
) -> DataFrame:
    """Compute exact betweenness centrality over edges with weight >= `min_weight`.

    Authors are ranked by degree, then by betweenness.
    """
    edges = materialize(
        coauthors.coauthor_edges(_read_memberships(spark, data_dir), min_weight)
    )
    sort_order = [F.desc("degree"), *order_by_score_desc("path_share", "author")]
    ranked_authors = rank_rows(centrality(edges), [], sort_order)
    return ranked_authors.select("author", "degree", "betweenness", "rank")


def betweenness_sampled(
    spark: SparkSession, data_dir: str, max_roots: int = network.SAMPLED_ROOTS
) -> DataFrame:
    """Estimate each author's betweenness in the full graph from a deterministic sample of roots."""
    edges = materialize(coauthors.coauthor_edges(_read_memberships(spark, data_dir)))
    return centrality(edges, max_roots).select("author", "is_root", "betweenness")


def coauthor_network_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the edge table and the author statistics, and return the statistics."""
    run = Run(Lake.fresh(spark))
    network.coauthor_network_refresh(run, read_input(spark, data_dir, "paper_authors"))
    return run.lake[network.AUTHOR_STATS].read().drop("updated_at")


def _read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return coauthors.build_memberships(read_input(spark, data_dir, "paper_authors"))

"""Rebuild the co-authorship network tables."""

from pyspark.sql import DataFrame

from quirelake.functions.dates import timestamp_literal, utc_now
from quirelake.operators import coauthors
from quirelake.operators.betweenness import centrality
from quirelake.plans.runs import Run, logged_stage
from quirelake.sources.lake import Lake

EDGES = "coauthor_edges"
AUTHOR_STATS = "author_stats"
SUBGRAPH_EDGES = "subgraph_edges"
SUBGRAPH_VERTICES = "subgraph_vertices"

SAMPLED_ROOTS = 1000


@logged_stage(EDGES)
def coauthor_network_refresh(
    run: Run, authors: DataFrame, max_roots: int = SAMPLED_ROOTS
) -> int:
    """Overwrite the edge table and recompute each author's degree and estimated betweenness."""
    lake = run.lake
    updated_at = timestamp_literal(utc_now()).alias("updated_at")
    edges = coauthors.coauthor_edges(coauthors.build_memberships(authors))
    n_edges = lake[EDGES].overwrite(edges.select("*", updated_at))
    stats = centrality(lake[EDGES].read(), max_roots)
    lake[AUTHOR_STATS].overwrite(
        stats.select("author", "degree", "degree_centrality", "betweenness", updated_at)
    )
    return n_edges


def refresh_subgraph(lake: Lake, authors: DataFrame, min_weight: int) -> None:
    """Overwrite the subgraph tables with edges of at least `min_weight` and their vertices."""
    edges = coauthors.coauthor_edges(coauthors.build_memberships(authors), min_weight)
    lake[SUBGRAPH_EDGES].overwrite(edges)
    lake[SUBGRAPH_VERTICES].overwrite(coauthors.vertices(lake[SUBGRAPH_EDGES].read()))

"""The co-authorship graph: authors are vertices, and edge weights count shared papers.

A paper with m authors produces m(m-1)/2 edges. Only the full edge table has to enumerate them,
and it distributes a large paper across many tasks. Degrees and repeated collaborations are
computed exactly without generating the author pairs of a single very large paper.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.operators.cleaning import clean_authors
from quirelake.operators.frames import join_summary, get_parallelism
from quirelake.operators.ranking import top_k_rows
from quirelake.sources.scratch import materialize, materialize_with_count

# A paper's authors are hashed into blocks of roughly this size for the self-join.
AUTHORS_PER_BLOCK = 128


def build_memberships(authors: DataFrame) -> DataFrame:
    """Clean raw author rows and return the distinct (paper_id, author) pairs."""
    return (
        clean_authors(authors)
        .select("paper_id", F.col("name").alias("author"))
        .distinct()
    )


def coauthor_edges(memberships: DataFrame, min_weight: int = 1) -> DataFrame:
    """Return (source, target, weight) edges with source < target and weight >= `min_weight`."""
    with_sizes = _with_paper_sizes(memberships)
    if min_weight > 1:
        return _repeated_edges(with_sizes, min_weight)
    pairs = _join_on_paper(with_sizes, with_sizes).filter(
        F.col("author") < F.col("coauthor")
    )
    return _count_edges(pairs)


def get_affected_memberships(authors: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return all memberships of the papers in `authors`; `is_new` if not in `memberships`."""
    incoming = clean_authors(authors).select("paper_id", F.col("name").alias("author"))
    existing = join_summary(
        memberships, incoming.select("paper_id").distinct(), ["paper_id"], "left_semi"
    )
    return (
        incoming.withColumn("is_new", F.lit(True))
        .unionByName(existing.withColumn("is_new", F.lit(False)))
        .groupBy("paper_id", "author")
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def compute_edge_deltas(affected_memberships: DataFrame) -> DataFrame:
    """Compute each edge's weight increment from the new rows of `get_affected_memberships`."""
    with_sizes = _with_paper_sizes(affected_memberships)
    pairs = _join_on_paper(with_sizes.filter("is_new").drop("is_new"), with_sizes)
    return _count_edges(
        pairs.filter(~F.col("is_new") | (F.col("author") < F.col("coauthor")))
    )


def fold_edges(edges: DataFrame) -> DataFrame:
    """Merge duplicate edges by summing their weights."""
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def top_edges_by_weight(memberships: DataFrame, k: int = 200) -> DataFrame:
    """Return the top k edges by weight. Edges of weight one are built only if needed."""
    order = [F.desc("weight"), "source", "target"]
    top_repeated, n_repeated = materialize_with_count(
        top_k_rows(coauthor_edges(memberships, 2), order, k)
    )
    ranked = (
        top_repeated
        if n_repeated == k
        else top_k_rows(coauthor_edges(memberships), order, k)
    )
    return ranked.select("rank", "source", "target", "weight")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the degree and total edge weight of each author in the edge table."""
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("author"), "weight"
    )
    return endpoints.groupBy("author").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("total_weight")
    )


def degrees(memberships: DataFrame) -> DataFrame:
    """Return (author, degree) for every author with a coauthor, without building the edge table.

    The degree is the size of the author's largest paper minus one, plus the number of coauthors
    who appear only on their other papers.
    """
    with_sizes = _with_paper_sizes(memberships)
    largest_papers = _largest_papers(with_sizes)
    other_coauthors = _coauthors_outside_largest_paper(
        with_sizes, largest_papers
    ).filter(~F.col("on_largest"))
    return (
        largest_papers.select("author", (F.col("largest_size") - 1).alias("degree"))
        .union(other_coauthors.select("author", F.lit(1)))
        .groupBy("author")
        .agg(F.sum("degree").alias("degree"))
    )


def with_degree_centrality(authors: DataFrame, n_authors: int) -> DataFrame:
    """Add `degree_centrality`, each author's degree divided by the number of other authors."""
    return authors.withColumn(
        "degree_centrality", F.col("degree") / max(n_authors - 1, 1)
    )


def top_central_authors(memberships: DataFrame, k: int = 20) -> DataFrame:
    """Return the k authors with the most distinct coauthors."""
    author_degrees, n_authors = materialize_with_count(degrees(memberships))
    ranked = top_k_rows(author_degrees, [F.desc("degree"), "author"], k).select(
        "rank", "author", "degree"
    )
    return with_degree_centrality(ranked, n_authors)


def _with_paper_sizes(memberships: DataFrame) -> DataFrame:
    """Keep multi-author papers and add `size`. Materialized because callers join it twice."""
    sizes = (
        memberships.groupBy("paper_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize(join_summary(memberships, sizes, ["paper_id"]))


def _join_on_paper(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each left `author` with each right author of the same paper, as `coauthor`.

    The join is salted: right rows are hashed to one block and left rows are replicated to all
    blocks, so a large paper spans many join keys. The output far exceeds the input, so the
    partition count and join strategy are set explicitly: based on input size, Spark might
    generate all pairs in one task.
    """
    n_blocks = F.ceil(F.col("size") / AUTHORS_PER_BLOCK)
    replicated_left = left.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    salted_right = right.withColumn("block", F.pmod(F.xxhash64("author"), n_blocks))
    salted_right = salted_right.withColumnRenamed("author", "coauthor").drop("size")
    join_keys = ["paper_id", "block"]
    return replicated_left.repartition(get_parallelism(left), *join_keys).join(
        salted_right.hint("merge"), join_keys
    )


def _count_edges(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(
        F.least("author", "coauthor").alias("source"),
        F.greatest("author", "coauthor").alias("target"),
    ).agg(F.count("*").alias("weight"))


def _largest_papers(with_sizes: DataFrame) -> DataFrame:
    size_and_id = F.struct(
        F.col("size").alias("largest_size"), F.col("paper_id").alias("largest_id")
    )
    by_author = with_sizes.groupBy("author")
    summary = by_author.agg(
        F.max(size_and_id).alias("largest"), F.count("*").alias("n_papers")
    )
    return summary.select("author", "largest.*", "n_papers")


def _coauthors_outside_largest_paper(
    with_sizes: DataFrame, largest_papers: DataFrame
) -> DataFrame:
    """Count shared papers per (author, coauthor), excluding the author's largest (`n_other`),
    and flag whether the coauthor is also on that largest paper (`on_largest`)."""
    other_memberships = join_summary(with_sizes, largest_papers, ["author"]).filter(
        F.col("paper_id") != F.col("largest_id")
    )
    pair_counts = (
        _join_on_paper(other_memberships, with_sizes)
        .filter(F.col("author") != F.col("coauthor"))
        .groupBy("author", "largest_id", "coauthor")
        .agg(F.count("*").alias("n_other"))
    )
    lookup = with_sizes.select("paper_id", "author", F.lit(True))
    lookup = lookup.toDF("largest_id", "coauthor", "on_largest")
    return join_summary(pair_counts, lookup, ["largest_id", "coauthor"], "left").fillna(
        {"on_largest": False}
    )


def _repeated_edges(with_sizes: DataFrame, min_weight: int) -> DataFrame:
    """Build edges for `min_weight` > 1. Such pairs always share a paper besides the source's largest."""
    eligible_authors = _largest_papers(with_sizes).filter(
        F.col("n_papers") >= min_weight
    )
    return (
        _coauthors_outside_largest_paper(with_sizes, eligible_authors)
        .select(
            "author", "coauthor", F.col("n_other") + F.col("on_largest").cast("int")
        )
        .toDF("source", "target", "weight")
        .filter((F.col("source") < F.col("target")) & (F.col("weight") >= min_weight))
    )

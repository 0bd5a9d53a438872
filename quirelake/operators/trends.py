"""Publication trends: revision counts, publication lag and submissions per contributor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quirelake.functions.dates import week_end, week_start, whole_days_until
from quirelake.functions.text import category_codes, primary_category
from quirelake.operators.cleaning import clean_authors
from quirelake.operators.frames import get_parallelism
from quirelake.operators.ranking import top_k_per_group

CONTRIBUTOR_KINDS = ("author", "institution")

# A contributor's daily submissions are numbered in chunks of at most this size.
_SEQUENCE_CHUNK_SIZE = 10_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def avg_versions_by_category(papers: DataFrame, versions: DataFrame) -> DataFrame:
    """Average the version rows per paper by primary category. Papers without any count as 0."""
    version_counts = versions.groupBy(F.col("paper_id").alias("id")).count()
    return (
        papers.join(version_counts, "id", "left")
        .groupBy(primary_category(F.col("categories")).alias("category"))
        .agg(
            F.count("*").alias("n_papers"),
            F.avg(F.zeroifnull("count")).alias("avg_versions"),
        )
    )


def compute_publication_lags(
    papers: DataFrame, versions: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return each paper's primary category, submission week and days to publication.

    The submission time is the `submitted` column if it exists, and otherwise the creation time of
    the earliest version. Papers missing a submission or publication date are dropped.
    """
    if "submitted" not in papers.columns:
        versions_by_paper = versions.groupBy(F.col("paper_id").alias("id"))
        papers = papers.join(
            versions_by_paper.agg(F.min("created").alias("submitted")), "id"
        )
    lags = papers.filter(
        F.col("submitted").isNotNull() & F.col("published").isNotNull()
    ).select(
        primary_category(F.col("categories")).alias("category"),
        week_start(F.col("submitted").cast("date")).alias("week_start"),
        whole_days_until(F.col("submitted"), F.col("published")).alias("days"),
    )
    return (
        lags
        if categories is None
        else lags.filter(F.col("category").isin(list(categories)))
    )


def weekly_median_lag(lags: DataFrame) -> DataFrame:
    """Compute the exact median lag per category and week.

    The median comes from a histogram of whole days, so memory use per group does not depend on
    the number of papers.
    """
    group_window = Window.partitionBy("category", "week_start")
    histogram = (
        lags.groupBy("category", "week_start", "days")
        .count()
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("days")))
        .withColumn("size", F.sum("count").over(group_window))
    )
    lower_median = F.min(F.when(F.col("up_to") * 2 >= F.col("size"), F.col("days")))
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("size"), F.col("days")))
    return histogram.groupBy("category", "week_start").agg(
        F.sum("count").alias("n_papers"),
        ((lower_median + upper_median) / 2).alias("median_days"),
    )


def approximate_weekly_median_lag(
    lags: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median lag per category and week in one pass, within `rank_error` in rank."""
    median = F.percentile_approx("days", 0.5, round(1 / rank_error))
    return lags.groupBy("category", "week_start").agg(
        F.count("*").alias("n_papers"), median.cast("double").alias("median_days")
    )


def count_daily_submissions(
    papers: DataFrame, authors: DataFrame, kinds: Sequence[str] = CONTRIBUTOR_KINDS
) -> DataFrame:
    """Count author rows per (kind, contributor, published), excluding undated papers.

    Downstream operators use these counts, so their windows run over daily aggregates rather than
    raw rows. An author table without affiliations produces no institution rows.
    """
    affiliation = (
        F.col("affiliation") if "affiliation" in authors.columns else F.lit(None)
    )
    contributors = authors.select(
        F.col("paper_id").alias("id"),
        F.col("name").alias("author"),
        affiliation.cast("string").alias("institution"),
    ).filter(F.coalesce(*kinds).isNotNull())
    return (
        contributors.join(papers.filter(F.col("published").isNotNull()), "id")
        .unpivot("published", list(kinds), "kind", "contributor")
        .filter(F.col("contributor").isNotNull())
        .groupBy("kind", "contributor", "published")
        .agg(F.count("*").alias("n_submissions"))
    )


def compute_cumulative_submissions(daily_counts: DataFrame, kind: str) -> DataFrame:
    """Return one row per submission, numbered from 1 per contributor in publication order."""
    running_total = F.sum("n_submissions").over(
        Window.partitionBy("contributor").orderBy("published")
    )
    first_number = F.col("last") - F.col("n_submissions") + 1
    last_number = F.col("last")
    chunks = (
        daily_counts.filter(F.col("kind") == kind)
        .withColumn("last", running_total)
        .withColumn(
            "start",
            F.explode(
                F.sequence(first_number, last_number, F.lit(_SEQUENCE_CHUNK_SIZE))
            ),
        )
    )
    sequence_numbers = F.sequence(
        "start", F.least(last_number, F.col("start") + _SEQUENCE_CHUNK_SIZE - 1)
    )
    # The chunks are tiny before the explode, so an explicit partition count stops Spark from
    # coalescing them. It also avoids skew by spreading a prolific contributor across all tasks.
    return chunks.repartition(get_parallelism(chunks), "contributor", "start").select(
        F.col("contributor").alias(kind),
        F.explode(sequence_numbers).alias("cum_submissions"),
        "published",
    )


def build_weekly_series(daily_counts: DataFrame, kind: str) -> DataFrame:
    """Return each contributor's running total for every Sunday from first to last active week."""
    contributor_window = Window.partitionBy(kind).orderBy("week")
    active_weeks = (
        daily_counts.filter(F.col("kind") == kind)
        .groupBy(
            F.col("contributor").alias(kind), week_end(F.col("published")).alias("week")
        )
        .agg(F.sum("n_submissions").alias("n_submissions"))
        .withColumn("cum_submissions", F.sum("n_submissions").over(contributor_window))
        .withColumn(
            "holds_until",
            F.coalesce(F.date_sub(F.lead("week").over(contributor_window), 7), "week"),
        )
    )
    sundays = F.sequence("week", "holds_until", F.expr("INTERVAL 7 DAYS"))
    return active_weeks.select(
        kind, F.explode(sundays).alias("week_end"), "cum_submissions"
    )


def top_contributors(daily_counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top k contributors of each kind by submission count."""
    totals = daily_counts.groupBy("kind", "contributor").agg(
        F.sum("n_submissions").alias("n_submissions")
    )
    ranked = top_k_per_group(
        totals, ["kind"], [F.desc("n_submissions"), "contributor"], k
    )
    return ranked.select("kind", "rank", "contributor", "n_submissions")


def compute_corpus_metrics(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute exact counts of papers, distinct categories and distinct authors, per year and for 'all'."""
    year = F.coalesce(
        F.lpad(F.year("published").cast("string"), 4, "0"), F.lit("unknown")
    )
    papers_with_year = papers.select(
        F.col("id").alias("paper_id"), year.alias("year"), "categories"
    )
    codes = papers_with_year.select(
        "year", F.explode(category_codes(F.col("categories"))).alias("code")
    )
    authors_with_year = clean_authors(authors).join(papers_with_year, "paper_id")

    period = F.explode(F.array("year", F.lit("all"))).alias("period")
    rows_by_measure = {
        "n_papers": papers_with_year.select(period),
        "n_categories": codes.select(period, "code").distinct(),
        "n_authors": authors_with_year.select(period, "name").distinct(),
    }
    # This placeholder row is not counted, but ensures 'all' appears even if there are no papers.
    measure_rows = papers.sparkSession.sql("SELECT 'all' AS period, '' AS measure")
    for measure, df in rows_by_measure.items():
        measure_rows = measure_rows.union(df.select("period", F.lit(measure)))
    totals = (
        F.count_if(F.col("measure") == measure).alias(measure)
        for measure in rows_by_measure
    )
    return measure_rows.groupBy("period").agg(*totals)


def approximate_category_authors(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Count papers and estimate distinct authors per category, including cross-listings."""
    paper_categories = papers.select(
        F.col("id").alias("paper_id"),
        F.array_distinct(category_codes(F.col("categories"))).alias("codes"),
    )
    category = F.explode("codes").alias("category")
    paper_counts = (
        paper_categories.select(category)
        .groupBy("category")
        .agg(F.count("*").alias("n_papers"))
    )
    author_estimates = (
        clean_authors(authors)
        .join(paper_categories, "paper_id")
        .select(category, "name")
        .groupBy("category")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("name", _SKETCH_BITS)).alias(
                "n_authors"
            )
        )
    )
    return paper_counts.join(author_estimates, "category", "left").fillna(
        {"n_authors": 0}
    )

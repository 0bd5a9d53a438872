"""Rank institutions within each subject by their papers' venues and citations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.text import primary_category, squeeze
from quirelake.functions.vectors import is_finite
from quirelake.operators.cleaning import clean_authors
from quirelake.operators.frames import join_summary
from quirelake.operators.ranking import order_by_score_desc, rank_rows
from quirelake.sources.scratch import materialize


def extract_venue_name(journal_ref: Column) -> Column:
    """Extract the journal or conference name, e.g. 'J. Phys. 28 (2021)' -> 'j. phys.'."""
    name = F.regexp_extract(journal_ref, r"^[^0-9(,]*", 0)
    return F.nullif(F.lower(squeeze(name)), F.lit(""))


def venue_ratings(metrics: DataFrame) -> DataFrame:
    """Return (venue, weight) for finite, positive impact factors and conference grades."""
    weight = F.col("weight")
    return metrics.filter(is_finite(weight) & (weight > 0)).select("venue", "weight")


def latest_citations(metrics: DataFrame) -> DataFrame:
    """Return (paper_id, n_citations, conference) using each column's latest non-null value.

    Source corrections can lower a count, so the latest is used rather than the maximum. Negative
    counts are treated as null, and ties on export time are broken by the greatest value.
    """

    def latest_non_null(value: Column) -> Column:
        return F.max(
            F.when(value.isNotNull(), F.struct("counted_at", value.alias("it")))
        )["it"]

    valid_count = F.when(F.col("n_citations") >= 0, F.col("n_citations"))
    conference = F.nullif(F.lower(squeeze(F.col("conference"))), F.lit(""))
    return (
        metrics.filter(F.col("paper_id").isNotNull())
        .groupBy(F.trim("paper_id").alias("paper_id"))
        .agg(
            latest_non_null(valid_count).alias("n_citations"),
            latest_non_null(conference).alias("conference"),
        )
    )


def institution_shares(authors: DataFrame) -> DataFrame:
    """Return (paper_id, institution_key, institution, share), by share of distinct authors.

    Fractional counting keeps a paper with hundreds of authors from counting in full for each of
    their institutions. Institution names are grouped after normalizing case and whitespace.
    """
    affiliations = (
        clean_authors(authors)
        .groupBy("paper_id", "name")
        .agg(
            F.max(F.nullif(squeeze(F.col("affiliation")), F.lit(""))).alias(
                "institution"
            )
        )
    )
    institution_counts = materialize(
        affiliations.groupBy(
            "paper_id", F.lower("institution").alias("institution_key")
        ).agg(
            F.max("institution").alias("institution"), F.count("*").alias("n_members")
        )
    )
    paper_sizes = institution_counts.groupBy("paper_id").agg(
        F.sum("n_members").alias("n_authors")
    )
    share = (F.col("n_members") / F.col("n_authors")).alias("share")
    affiliated = join_summary(
        institution_counts.filter(F.col("institution").isNotNull()),
        paper_sizes,
        ["paper_id"],
    )
    return affiliated.select("paper_id", "institution_key", "institution", share)


def rank_institutions(
    papers: DataFrame, authors: DataFrame, venues: DataFrame, citations: DataFrame
) -> DataFrame:
    """Rank institutions in each primary category by paper scores weighted by author share.

    `venues` has (venue, weight), such as impact factors or conference grades on a common scale.
    `citations` has (paper_id, n_citations) and an optional lowercase `conference` column. A
    paper's score is 1 + journal weight + conference weight + ln(1 + citations).
    Missing metrics default to zero, and duplicates resolve to the maximum.
    """
    weights = (
        venues.filter(F.col("venue").isNotNull())
        .groupBy(F.lower(squeeze(F.col("venue"))).alias("venue"))
        .agg(F.max("weight").alias("weight"))
    )
    conference = (
        F.col("conference") if "conference" in citations.columns else F.lit(None)
    )
    paper_citations = citations.groupBy("paper_id").agg(
        F.max("n_citations").alias("n_citations"),
        F.max(conference.cast("string")).alias("conference"),
    )
    paper_metadata = papers.select(
        F.col("id").alias("paper_id"),
        primary_category(F.col("categories")).alias("subject"),
        extract_venue_name(F.col("journal_ref")).alias("venue"),
    )
    paper_metrics = join_summary(paper_metadata, weights, ["venue"], "left").join(
        paper_citations, "paper_id", "left"
    )
    paper_metrics = join_summary(
        paper_metrics, weights.toDF("conference", "grade"), ["conference"], "left"
    )
    contributions = join_summary(
        institution_shares(authors), paper_metrics.fillna(0), ["paper_id"]
    )

    share = F.col("share")
    totals = contributions.groupBy("subject", "institution_key").agg(
        F.max("institution").alias("institution"),
        F.count("*").alias("n_papers"),
        F.sum(share).alias("paper_credit"),
        F.sum(share * (F.col("weight") + F.col("grade"))).alias("venue_credit"),
        F.sum(share * F.log1p("n_citations")).alias("citation_credit"),
    )
    score = F.col("paper_credit") + F.col("venue_credit") + F.col("citation_credit")
    scored = totals.drop("institution_key").withColumn("score", score)
    ranked = rank_rows(scored, ["subject"], order_by_score_desc("score", "institution"))
    return ranked.select("subject", "rank", *scored.columns[1:])

"""The silver layer: one clean row per paper, at its latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.operators.cleaning import (
    check_completeness,
    drop_incomplete,
    trim_strings,
)

PAPER_REQUIRED_COLUMNS = ("id", "title")
AUTHOR_REQUIRED_COLUMNS = ("paper_id", "name")
VERSION_REQUIRED_COLUMNS = ("paper_id", "version")
TEXT_REQUIRED_COLUMNS = ("title", "abstract")

SILVER_COLUMNS = (
    "paper_id",
    "title",
    "abstract",
    "updated",
    "published",
    "categories",
    "author_name",
    "version",
    "version_created",
    "comments",
    "journal_ref",
    "report_no",
)


def build_silver_papers(
    papers: DataFrame, authors: DataFrame, versions: DataFrame
) -> DataFrame:
    """Clean and join the bronze tables.

    Each table is first reduced to one narrow row per paper, which avoids join fan-out across
    authors and versions and limits the text columns to a single join. If ids collide after
    trimming, the paper with the smallest untrimmed id is kept.
    """
    valid_papers = drop_incomplete(papers, PAPER_REQUIRED_COLUMNS)
    metadata = (
        valid_papers.groupBy(F.trim("id").alias("paper_id"))
        .agg(F.min("id").alias("id"))
        .join(get_first_authors(authors), "paper_id", "left")
        .join(get_latest_versions(versions), "paper_id", "left")
    )
    return (
        trim_strings(valid_papers, keep=["id"])
        .join(metadata, "id")
        .select(*SILVER_COLUMNS)
    )


def get_first_authors(authors: DataFrame) -> DataFrame:
    """Return the alphabetically first author name for each paper."""
    valid_authors = trim_strings(drop_incomplete(authors, AUTHOR_REQUIRED_COLUMNS))
    return valid_authors.groupBy("paper_id").agg(
        F.min(F.translate("name", "\n", " ")).alias("author_name")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each paper's most recently created version, treating null dates as oldest."""
    created = F.col("created").alias("version_created")
    return (
        trim_strings(drop_incomplete(versions, VERSION_REQUIRED_COLUMNS))
        .groupBy("paper_id")
        .agg(
            F.max(F.struct(created, F.upper("version").alias("version"))).alias(
                "latest"
            )
        )
        .select("paper_id", "latest.*")
    )


def filter_papers_with_text(papers: DataFrame) -> DataFrame:
    """Return the bronze or silver papers that have the text required for features and search."""
    return drop_incomplete(papers, TEXT_REQUIRED_COLUMNS).withColumnRenamed(
        "id", "paper_id"
    )


def check_bronze_completeness(
    papers: DataFrame, authors: DataFrame, versions: DataFrame
) -> DataFrame:
    """Count the rows with all required values in each bronze table and in the gold input."""
    return check_completeness(
        {
            "papers": (papers, PAPER_REQUIRED_COLUMNS),
            "paper_authors": (authors, AUTHOR_REQUIRED_COLUMNS),
            "paper_versions": (versions, VERSION_REQUIRED_COLUMNS),
            "gold_input": (papers, TEXT_REQUIRED_COLUMNS),
        }
    )

"""Queries for the lakehouse pipeline, from landed XML to search documents."""

from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.functions.text import category_labels, primary_category
from quirelake.operators import bronze, cleaning, silver, tfidf
from quirelake.plans import lakehouse
from quirelake.plans.runs import Run
from quirelake.sources import bulk, pages
from quirelake.sources.inputs import SCHEMAS, read_input, repartition_small_scan
from quirelake.sources.lake import Lake

HARVEST_WINDOW = (date(2025, 10, 22), date(2025, 10, 23))
FEED_CUTOFF = date(2025, 10, 20)
# The subject codes that have a display label.
CATEGORY_LABELS = {
    "comp.LN": "Learning Systems",
    "quanta": "Quantum Studies",
    "sky.GX": "Galaxies",
}

# SQL fragments: Unicode whitespace, a paper's category codes, and authors with normalized names.
WHITESPACE_CHARS = r"\s\v\x85\p{Z}"
CATEGORY_CODES = f"regexp_extract_all(categories, '[^{WHITESPACE_CHARS}]+')"
CLEAN_AUTHORS = f"""(
    SELECT * FROM (
        SELECT * REPLACE (trim(regexp_replace(name, '[{WHITESPACE_CHARS}]+', ' ', 'g')) AS name)
        FROM paper_authors)
    WHERE paper_id IS NOT NULL AND name <> '')"""


def harvest_window_scan(
    spark: SparkSession, data_dir: str, window: tuple[date, date] = HARVEST_WINDOW
) -> DataFrame:
    """Return the harvested records within a date range, flattened into paper rows."""
    return bronze.records_in_window(
        pages.parse_harvest_records(_read_landed_files(spark, data_dir)), *window
    )


def harvest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct authors of each harvested paper."""
    return bronze.harvested_authors(
        pages.parse_harvest_records(_read_landed_files(spark, data_dir))
    )


def harvest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each harvested paper."""
    return bronze.harvested_versions(
        pages.parse_harvest_records(_read_landed_files(spark, data_dir))
    )


def harvest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the harvest into the three bronze tables, and return the merged papers."""
    run = Run(_create_bronze_lake(spark, data_dir))
    lakehouse.harvest_to_bronze(run, _read_landed_files(spark, data_dir))
    return lakehouse.read_bronze(run.lake, lakehouse.PAPERS)


def harvest_incremental_load(
    spark: SparkSession, data_dir: str, late_day: date = date(2025, 10, 25)
) -> DataFrame:
    """Load the harvest in four incremental runs, and return each run's paper change log.

    The first run loads the pages from before `late_day`, the second those after it, and the third
    the late-arriving remainder. The fourth finds no new pages.
    """
    lake = _create_bronze_lake(spark, data_dir)
    landed_files = _read_landed_files(spark, data_dir)
    day = F.col("modified_at").cast("date")
    match_all = F.lit(True)
    for run_number, has_arrived in enumerate(
        [day < late_day, day != late_day, match_all, match_all], 1
    ):
        run = Run(lake, str(run_number))
        lakehouse.harvest_to_bronze(
            run, landed_files.filter(has_arrived), list_changes=True
        )
    paper_columns = SCHEMAS[lakehouse.PAPERS].partition(",")[2]
    schema = (
        f"run_id string, id string, action string, n_records bigint, {paper_columns}"
    )
    changes = lake[lakehouse.HARVEST_CHANGES].read_or_empty(schema)
    return changes.select(
        F.col("run_id").cast("int").alias("run"), *changes.columns[1:]
    )


def feed_recent_entries(
    spark: SparkSession, data_dir: str, after: date = FEED_CUTOFF
) -> DataFrame:
    """Return the 1,000 most recently updated feed entries per category."""
    return bronze.newest_announcements(
        pages.parse_feed_entries(_read_landed_files(spark, data_dir)), after
    )


def feed_to_versions(
    spark: SparkSession, data_dir: str, after: date = FEED_CUTOFF
) -> DataFrame:
    """Append paper versions from the feeds to bronze, and return the appended rows."""
    run = Run(_create_bronze_lake(spark, data_dir))
    table = run.lake[lakehouse.VERSIONS]
    previous_max_id = table.read().agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    lakehouse.feed_to_versions(run, _read_landed_files(spark, data_dir), after)
    return table.read().filter(F.col("id") > previous_max_id).drop("id")


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed pages and readings that are unreadable, empty or malformed."""
    return pages.find_failed_fetches(_read_landed_files(spark, data_dir))


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows missing a required value, and check whether any layer would be empty."""
    return silver.check_bronze_completeness(
        *(read_input(spark, data_dir, name) for name in lakehouse.BRONZE)
    )


BRONZE_VALIDATION_SQL = """
    SELECT check_name, n_rows, n_rows - n_kept AS n_incomplete, n_kept, n_kept > 0 AS passed
    FROM (
        SELECT 'papers' AS check_name, count(*) AS n_rows, count(id || title) AS n_kept FROM papers
        UNION ALL SELECT 'paper_authors', count(*), count(paper_id || name) FROM paper_authors
        UNION ALL SELECT 'paper_versions', count(*), count(paper_id || version) FROM paper_versions
        UNION ALL SELECT 'gold_input', count(*), count(title || abstract) FROM papers)"""


def bronze_author_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize author names and remove the duplicate rows appended by repeated harvests."""
    return cleaning.dedupe_authors(read_input(spark, data_dir, "paper_authors"))


BRONZE_AUTHOR_DEDUPE_SQL = f"""
    SELECT paper_id, name, id, affiliation, count(*) OVER copies AS n_copies
    FROM {CLEAN_AUTHORS}
    WINDOW copies AS (PARTITION BY paper_id, name)
    QUALIFY id = min(id) OVER copies"""


def paper_category_labels(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = CATEGORY_LABELS
) -> DataFrame:
    """Return each paper's primary category and the display labels of its categories."""
    return read_input(spark, data_dir, "papers").select(
        F.col("id").alias("paper_id"),
        primary_category(F.col("categories")).alias("primary_category"),
        category_labels(F.col("categories"), labels).alias("labels"),
    )


PAPER_CATEGORY_LABELS_SQL = f"""
    SELECT id AS paper_id, coalesce({CATEGORY_CODES}[1], '(unknown)') AS primary_category,
           array_to_string(list_transform({CATEGORY_CODES}, lambda code: CASE code
               WHEN 'comp.LN' THEN 'Learning Systems' WHEN 'quanta' THEN 'Quantum Studies'
               WHEN 'sky.GX' THEN 'Galaxies' ELSE code END), '/') AS labels
    FROM papers"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver layer: one clean row per paper at its latest version."""
    run = Run(_create_bronze_lake(spark, data_dir))
    lakehouse.bronze_to_silver(run)
    return run.lake[lakehouse.SILVER].read()


BRONZE_TO_SILVER_SQL = """
    SELECT trim(p.id, ' ') AS paper_id, trim(title, ' ') AS title, trim(abstract, ' ') AS abstract,
           updated, published, trim(categories, ' ') AS categories,
           replace(trim(a.name, ' '), chr(10), ' ') AS author_name,
           upper(trim(v.version, ' ')) AS version, v.created AS version_created,
           trim(comments, ' ') AS comments, trim(journal_ref, ' ') AS journal_ref,
           trim(report_no, ' ') AS report_no
    FROM papers p
    LEFT JOIN paper_authors a ON trim(a.paper_id, ' ') = trim(p.id, ' ') AND a.name IS NOT NULL
    LEFT JOIN paper_versions v ON trim(v.paper_id, ' ') = trim(p.id, ' ') AND v.version IS NOT NULL
    WHERE p.title IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(p.id, ' ')
        ORDER BY p.id, v.created DESC NULLS LAST, upper(trim(v.version, ' ')) DESC, author_name)"""


def layer_version_read(
    spark: SparkSession, data_dir: str, first_load_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Write a table of older papers, overwrite it with a wider schema, and read both versions."""
    papers = read_input(spark, data_dir, "papers")
    table = Lake.fresh(spark)["layer"]
    columns = ["id", "title", "updated"]
    table.overwrite(
        papers.filter(F.col("updated") < first_load_before).select(*columns)
    )
    table.overwrite(
        papers.filter(F.col("title").isNotNull()).select(*columns, "categories")
    )
    first_snapshot = table.read(version=1).select(F.lit(1).alias("layer_version"), "*")
    current_snapshot = table.read().select(
        F.lit(table.version().number).alias("layer_version"), "*"
    )
    return first_snapshot.unionByName(current_snapshot, allowMissingColumns=True)


LAYER_VERSION_READ_SQL = """
    SELECT 1 AS layer_version, id, title, updated, NULL::VARCHAR AS categories
    FROM papers WHERE updated < DATE '2025-01-01'
    UNION ALL SELECT 2, id, title, updated, categories FROM papers WHERE title IS NOT NULL"""


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, and return the gold features as (paper_id, bucket, weight) rows."""
    run = Run(_create_bronze_lake(spark, data_dir))
    lakehouse.bronze_to_silver(run)
    lakehouse.silver_to_gold(run)
    return tfidf.explode_feature_weights(run.lake[lakehouse.GOLD].read(), "paper_id")


def cluster_and_publish(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = CATEGORY_LABELS
) -> DataFrame:
    """Build all layers from bronze, and return the search documents with cluster and vector."""
    run = Run(_create_bronze_lake(spark, data_dir))
    lakehouse.bronze_to_silver(run)
    lakehouse.silver_to_gold(run)
    lakehouse.cluster_and_publish(run, labels)
    return run.lake[lakehouse.DOCUMENTS].read()


def lakehouse_daily_run(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = CATEGORY_LABELS
) -> DataFrame:
    """Run the daily pipeline and return one row per stage. An empty gold layer gives status 'F'."""
    run = Run(_create_bronze_lake(spark, data_dir), retries=lakehouse.DAILY_RETRIES)
    with suppress(lakehouse.EmptyLayerError):
        lakehouse.daily_run(run, _read_landed_files(spark, data_dir), labels)
    stages = run.summary()
    return stages.select(
        "stage_name", "processed_records", "status", "run_id", "duration_sec"
    )


def paper_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two-line bulk indexing request for each searchable silver paper."""
    bronze_tables = (read_input(spark, data_dir, name) for name in lakehouse.BRONZE)
    searchable_papers = silver.filter_papers_with_text(
        silver.build_silver_papers(*bronze_tables)
    )
    return bulk.build_bulk_requests(searchable_papers, "papers", "paper_id")


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "landed_files"))


def _create_bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.fresh(spark).adopt_inputs(data_dir, *lakehouse.BRONZE)

"""Queries on publication trends."""

from pyspark.sql import DataFrame, SparkSession

from quirelake.operators import institutions, trends
from quirelake.plans import dashboards
from quirelake.queries.lakehouse import CLEAN_AUTHORS, CATEGORY_CODES, WHITESPACE_CHARS
from quirelake.sources import storage
from quirelake.sources.inputs import SCHEMAS, input_path, read_input
from quirelake.sources.lake import Lake

_SUBMISSIONS = """(
    SELECT name AS author, affiliation AS institution, published
    FROM paper_authors JOIN papers ON papers.id = paper_id WHERE published IS NOT NULL)"""

_CUMULATIVE = f"""
    SELECT {{kind}},
           row_number() OVER (PARTITION BY {{kind}} ORDER BY published) AS cum_submissions,
           published
    FROM {_SUBMISSIONS} WHERE {{kind}} IS NOT NULL"""

_WEEKLY_SERIES = f"""
    SELECT {{kind}}, week_end::DATE AS week_end, count(*) AS cum_submissions
    FROM (
        SELECT {{kind}}, INTERVAL 6 DAYS + unnest(generate_series(
            date_trunc('week', min(published)), max(published)::TIMESTAMP, INTERVAL 7 DAYS
        )) AS week_end
        FROM {_SUBMISSIONS} GROUP BY {{kind}})
    JOIN {_SUBMISSIONS} USING ({{kind}})
    WHERE published <= week_end
    GROUP BY ALL"""


def avg_versions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of version rows per paper for each category."""
    return trends.avg_versions_by_category(
        *_read_paper_tables(spark, data_dir, "paper_versions")
    )


AVG_VERSIONS_BY_CATEGORY_SQL = f"""
    SELECT coalesce({CATEGORY_CODES}[1], '(unknown)') AS category, count(DISTINCT p.id) AS n_papers,
           count(v.id) / n_papers AS avg_versions
    FROM papers p LEFT JOIN paper_versions v ON v.paper_id = p.id
    GROUP BY category"""


def weekly_median_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median days from submission to publication per category and week."""
    lags = trends.compute_publication_lags(
        *_read_paper_tables(spark, data_dir, "paper_versions")
    )
    return trends.weekly_median_lag(lags)


PUBLICATION_LAGS = f"""(
    SELECT coalesce({CATEGORY_CODES}[1], '(unknown)') AS category,
           date_trunc('week', submitted)::DATE AS week_start,
           floor((epoch_us(published::TIMESTAMP) - epoch_us(submitted)) / 86400e6) AS days
    FROM papers
    JOIN (SELECT paper_id, min(created) AS submitted FROM paper_versions GROUP BY paper_id)
      ON paper_id = id
    WHERE published IS NOT NULL AND submitted IS NOT NULL)"""

WEEKLY_MEDIAN_LAG_SQL = f"""
    SELECT category, week_start, count(*) AS n_papers, median(days) AS median_days
    FROM {PUBLICATION_LAGS} GROUP BY ALL"""


def weekly_median_lag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `weekly_median_lag` using one mergeable sketch per group."""
    lags = trends.compute_publication_lags(
        *_read_paper_tables(spark, data_dir, "paper_versions")
    )
    return trends.approximate_weekly_median_lag(lags)


def cumulative_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative submission count for each author."""
    return trends.compute_cumulative_submissions(
        _load_daily_submissions(spark, data_dir, "author"), "author"
    )


CUMULATIVE_BY_AUTHOR_SQL = _CUMULATIVE.format(kind="author")


def cumulative_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of author submissions for each institution."""
    return trends.compute_cumulative_submissions(
        _load_daily_submissions(spark, data_dir, "institution"), "institution"
    )


CUMULATIVE_BY_INSTITUTION_SQL = _CUMULATIVE.format(kind="institution")


def institution_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's end-of-week cumulative submissions, forward-filling any gaps."""
    return trends.build_weekly_series(
        _load_daily_submissions(spark, data_dir, "institution"), "institution"
    )


INSTITUTION_WEEKLY_SERIES_SQL = _WEEKLY_SERIES.format(kind="institution")


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors and top 20 institutions by submissions with a publication date."""
    return trends.top_contributors(
        _load_daily_submissions(spark, data_dir, *trends.CONTRIBUTOR_KINDS)
    )


TOP_CONTRIBUTORS_SQL = f"""
    SELECT kind,
           row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, contributor)::INT AS rank,
           contributor, count(*) AS n_submissions
    FROM (UNPIVOT {_SUBMISSIONS} ON author, institution INTO NAME kind VALUE contributor)
    GROUP BY kind, contributor
    QUALIFY rank <= 20"""


def trends_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all trend tables and return the weekly chart data for the top five authors."""
    lake = Lake.fresh(spark)
    bronze_tables = _read_paper_tables(
        spark, data_dir, "paper_authors", "paper_versions"
    )
    dashboards.refresh_trends(lake, *bronze_tables)
    return lake[dashboards.AUTHOR_CHART].read()


TRENDS_DASHBOARD_REFRESH_SQL = f"""
    SELECT * FROM ({_WEEKLY_SERIES.format(kind="author")})
    WHERE author IN (
        SELECT contributor FROM ({TOP_CONTRIBUTORS_SQL}) WHERE kind = 'author' AND rank <= 5)"""


def corpus_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct papers, categories and authors per publication year and overall."""
    return trends.compute_corpus_metrics(
        *_read_paper_tables(spark, data_dir, "paper_authors")
    )


CORPUS_METRICS_SQL = f"""
    WITH dated AS (
        SELECT id, categories,
               unnest(['all', coalesce(strftime(published, '%Y'), 'unknown')]) AS period
        FROM papers),
    coded AS (SELECT period, unnest({CATEGORY_CODES}) AS code FROM dated),
    written AS (SELECT period, name FROM dated JOIN {CLEAN_AUTHORS} ON paper_id = dated.id)
    SELECT period,
           (SELECT count(*) FROM dated WHERE period = p.period) AS n_papers,
           (SELECT count(DISTINCT code) FROM coded WHERE period = p.period) AS n_categories,
           (SELECT count(DISTINCT name) FROM written WHERE period = p.period) AS n_authors
    FROM (SELECT period FROM dated UNION SELECT 'all') p"""


def category_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paper count and approximate distinct author count for each category."""
    return trends.approximate_category_authors(
        *_read_paper_tables(spark, data_dir, "paper_authors")
    )


def institution_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions within each subject by paper output, venue ratings and citations.

    Venue ratings and citation counts come from `impact_measures`. If that table is missing,
    rankings are based on paper output alone.
    """
    measures = spark.createDataFrame([], SCHEMAS["impact_measures"])
    if storage.exists(spark, input_path(data_dir, "impact_measures")):
        measures = read_input(spark, data_dir, "impact_measures")
    return institutions.rank_institutions(
        *_read_paper_tables(spark, data_dir, "paper_authors"),
        institutions.venue_ratings(measures),
        institutions.latest_citations(measures),
    )


def _normalize_whitespace_sql(column: str) -> str:
    return (
        f"nullif(trim(regexp_replace({column}, '[{WHITESPACE_CHARS}]+', ' ', 'g')), '')"
    )


INSTITUTION_RANKINGS_SQL = f"""
    WITH ratings AS (
        SELECT lower({_normalize_whitespace_sql("venue")}) AS name, max(weight) AS weight FROM impact_measures
        WHERE isfinite(weight) AND weight > 0 GROUP BY ALL),
    exports AS (
        SELECT trim(paper_id, ' ') AS id, counted_at, n_citations,
               lower({_normalize_whitespace_sql("conference")}) AS conference
        FROM impact_measures),
    cited AS (
        SELECT id,
               first(n_citations ORDER BY counted_at DESC NULLS LAST, n_citations DESC)
                   FILTER (n_citations >= 0) AS n_citations,
               first(conference ORDER BY counted_at DESC NULLS LAST, conference DESC)
                   FILTER (conference IS NOT NULL) AS conference
        FROM exports GROUP BY id),
    merits AS (
        SELECT id, coalesce({CATEGORY_CODES}[1], '(unknown)') AS subject,
               coalesce(journal.weight, 0) + coalesce(meeting.weight, 0) AS weight,
               ln(1 + coalesce(n_citations, 0)) AS citations
        FROM papers LEFT JOIN cited USING (id)
        LEFT JOIN ratings meeting ON meeting.name = conference
        LEFT JOIN ratings journal
            ON journal.name = lower({_normalize_whitespace_sql("regexp_extract(journal_ref, '^[^0-9(,]*')")})),
    people AS (
        SELECT paper_id AS id, max({_normalize_whitespace_sql("affiliation")}) AS spelling,
               1 / count(*) OVER (PARTITION BY paper_id) AS share
        FROM {CLEAN_AUTHORS} GROUP BY paper_id, name)
    SELECT subject,
           row_number() OVER (PARTITION BY subject ORDER BY round(score, 6) DESC, institution)
               AS rank,
           * EXCLUDE (subject)
    FROM (
        SELECT subject, max(spelling) AS institution, count(DISTINCT id) AS n_papers,
               sum(share) AS paper_credit, sum(share * weight) AS venue_credit,
               sum(share * citations) AS citation_credit,
               paper_credit + venue_credit + citation_credit AS score
        FROM people JOIN merits USING (id) WHERE spelling IS NOT NULL
        GROUP BY subject, lower(spelling))"""


def _read_paper_tables(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in ("papers", *extra_tables)]


def _load_daily_submissions(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    return trends.count_daily_submissions(
        *_read_paper_tables(spark, data_dir, "paper_authors"), kinds
    )

"""Table-level cleaning steps and data quality checks that report what they would drop."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.functions.dates import date_text
from quirelake.functions.text import squeeze

REPORT_ZONE = "Asia/Taipei"
REPORT_DATE_COLUMNS = ("create_date", "updated_at")


def trim_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim spaces, but no other whitespace, from all string columns not listed in `keep`."""
    string_columns = (
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    )
    return df.withColumns({name: F.trim(name) for name in string_columns})


def drop_incomplete(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column, using filters that allow predicate pushdown."""
    return reduce(
        lambda acc, name: acc.filter(F.col(name).isNotNull()), required_columns, df
    )


def check_completeness(
    checks: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count complete and incomplete rows for each named (table, required columns) check.

    A check passes if at least one row is complete.
    """

    def run_check(
        name: str, df: DataFrame, required_columns: Sequence[str]
    ) -> DataFrame:
        is_complete = reduce(
            lambda a, b: a & b,
            (F.col(column).isNotNull() for column in required_columns),
        )
        return df.agg(
            F.lit(name).alias("check_name"),
            F.count("*").alias("n_rows"),
            F.count_if(~is_complete).alias("n_incomplete"),
            F.count_if(is_complete).alias("n_kept"),
        )

    results = reduce(
        DataFrame.unionByName, (run_check(name, *spec) for name, spec in checks.items())
    )
    return results.withColumn("passed", F.col("n_kept") > 0)


def clean_authors(authors: DataFrame) -> DataFrame:
    """Normalize whitespace in names and drop rows with a null `paper_id` or a null or blank name."""
    is_valid = F.col("paper_id").isNotNull() & F.col("name").rlike(r"(?U)\S")
    return authors.filter(is_valid).withColumn("name", squeeze(F.col("name")))


def dedupe_authors(authors: DataFrame) -> DataFrame:
    """Deduplicate by paper and cleaned name, keeping the lowest `id` and adding `n_copies`."""
    return (
        clean_authors(authors)
        .groupBy("paper_id", "name")
        .agg(
            F.min(F.struct("id", "affiliation")).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select("paper_id", "name", "first.*", "n_copies")
    )


def ids_to_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast id columns to strings so that reporting tools do not sum them.

    Defaults to every column whose name contains 'id'.
    """
    if columns is None:
        columns = [name for name in df.columns if "id" in name]
    return df.withColumns({name: F.col(name).cast("string") for name in columns})


def localize_dates(
    df: DataFrame,
    columns: Sequence[str] = REPORT_DATE_COLUMNS,
    timezone: str = REPORT_ZONE,
) -> DataFrame:
    """Format UTC timestamp columns as yyyy-MM-dd dates in `timezone`, skipping missing columns."""
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: date_text(F.col(name), timezone) for name in existing_columns}
    )

"""Shared DataFrame helpers that control the query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.sources.scratch import materialize, materialize_with_count

MAX_LITERAL_VALUES = 1000
MAX_COMMON_KEYS = 500_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary with one row per key, using null-safe equality.

    A plain join would reuse the summary's partitioning, which prevents adaptive query execution
    from splitting skewed partitions. The null-safe comparison forces separate shuffles for the
    join, so a hot key is distributed across many tasks.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_frequency(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the row count per key as column `name`. `df` should be cheap to re-read.

    Designed for skewed keys such as words. A key is common if it accounts for at least
    1 / MAX_COMMON_KEYS of the rows, which bounds the number of such keys. Their counts are
    materialized separately so Spark can broadcast them and shuffle only the rows with rare keys.
    """
    counts, n_keys = materialize_with_count(
        df.groupBy(*keys).agg(F.count("*").alias(name))
    )
    if n_keys <= MAX_COMMON_KEYS:
        return join_summary(df, counts, keys)
    n_rows = counts.agg(F.sum(name)).scalar()
    common_counts = materialize(
        counts.filter(F.col(name) >= n_rows / MAX_COMMON_KEYS).hint("rebalance")
    )
    rare_rows = join_summary(df, common_counts, keys, "left_anti")
    return join_summary(df, common_counts, keys).union(
        join_summary(rare_rows, counts, keys)
    )


def restrict(df: DataFrame, allowed_keys: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose non-null key is in `allowed_keys`, which should be cheap to read.

    A small key set becomes an IN filter, enabling predicate pushdown and data skipping. Larger
    sets fall back to a semi-join.
    """
    keys = allowed_keys.select(key).dropna()
    if (key_values := collect_distinct_if_small(keys)) is not None:
        return df.filter(F.col(key).isin(key_values))
    return join_summary(df, keys.distinct(), [key], "left_semi")


def collect_distinct_if_small(df: DataFrame) -> list | None:
    """Collect a single column's distinct values, or None if there are over MAX_LITERAL_VALUES."""
    values = [value for (value,) in df.distinct().take(MAX_LITERAL_VALUES + 1)]
    return values if len(values) <= MAX_LITERAL_VALUES else None


def get_parallelism(df: DataFrame) -> int:
    """Return the partition count for a stage whose cost Spark cannot estimate from input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Spark would inline an ordinary column's expression into every downstream filter that uses it.
    """
    return df.withColumn(name, F.explode(F.array(value)))

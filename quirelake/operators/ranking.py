"""Ranking and pagination without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelake.operators.frames import join_summary
from quirelake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Scores are compared at this precision so that floating-point summation order does not break ties.
SCORE_DECIMALS = 6


def order_by_score_desc(score_column: str, tie_breaker: str) -> SortOrder:
    """Return a sort order by descending rounded score, with ties broken by a unique column."""
    return [F.rint(F.col(score_column) * 10**SCORE_DECIMALS).desc(), tie_breaker]


def top_k_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top k rows with their `rank`. The window is applied to those k rows only."""
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top k rows of each group with their `rank`.

    Up to `windowGroupLimitThreshold`, Spark limits each group to k rows per task before the
    shuffle. That optimization does not apply to a larger k, so a distributed sort is used instead.
    """
    if k <= _top_k_limit(df):
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
    top_k = rank_rows(df, keys, order).filter(F.col("rank") <= k)
    return top_k.withColumn("rank", F.col("rank").cast("int"))


def rank_rows(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add each row's `rank` within its group, or within the whole table if there are no keys.

    A distributed sort range-partitions the rows. The window runs only over the per-partition row
    counts, to compute each partition's rank offset.
    """
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order).withColumns(position_columns))
    partition_sizes = sorted_df.groupBy(*keys, "_slice").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_sizes.select(
        *keys, "_slice", (last_rank - F.col("last_serial")).alias("_shift")
    )
    return join_summary(sorted_df, offsets, [*keys, "_slice"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("rank")
    )


def paginate(
    hits: DataFrame, pages: DataFrame, key: str, order: SortOrder, page_size: int
) -> DataFrame:
    """Return each group's requested page of hits, with `rank` and the group's exact `total_hits`.

    `pages` has one `page_number` per key; a null or non-positive number means the first page.
    """
    hits = materialize(hits)
    offset = (F.greatest("page_number", F.lit(1)).cast("bigint") - 1) * page_size
    page_offsets = (
        hits.groupBy(key)
        .agg(F.count("*").alias("total_hits"))
        .join(pages.select(key, offset.alias("_skipped")), key)
        .filter(F.col("_skipped") < F.col("total_hits"))
    )
    # Rank pages beyond the per-task top-k limit separately, so only their hits need a full sort.
    is_deep = F.col("_skipped") + page_size > _top_k_limit(hits)
    max_rank = F.max(F.when(~is_deep, F.col("_skipped")).otherwise(0)) + page_size
    k, n_deep = page_offsets.agg(max_rank, F.count_if(is_deep)).first()
    ranked = top_k_per_group(hits, [key], order, k or page_size).join(
        page_offsets.filter(~is_deep), key
    )
    if n_deep:
        deep_hits = rank_rows(
            hits.join(page_offsets.filter(is_deep), key), [key], order
        )
        ranked = ranked.unionByName(
            deep_hits.withColumn("rank", F.col("rank").try_cast("int"))
        )
    return ranked.filter(
        (F.col("rank") - F.col("_skipped")).between(1, page_size)
    ).drop("_skipped")


def _top_k_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )

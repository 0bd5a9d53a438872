"""Keyed merge operations as pure functions from (target, changes) to the updated target."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quirelake.operators.frames import join_summary

# New rows are numbered independently in this many hash buckets, each with a disjoint set of ids.
_ID_BUCKETS = 4096


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order` per key. Map-side aggregation limits key skew."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` per key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduped = rows.groupBy(*keys).agg(agg_func(values, F.struct(*order)).alias("_row"))
    return deduped.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def with_new_ids(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Assign unique surrogate ids, greater than all existing ids, to rows with distinct keys.

    The ids are derived from the keys, so a retried task assigns the same ones. Gaps are allowed
    to avoid a global sort.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    max_id = existing.agg(F.greatest(F.max(id_column), F.lit(0))).scalar()
    numbered = rows.withColumn(id_column, (row_number - 1) * _ID_BUCKETS + bucket + 1)
    return numbered.withColumn(id_column, F.col(id_column) + max_id)


def prepare_inserts(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the candidates whose keys do not exist yet, with new ids and ready to append."""
    new_rows = join_summary(
        candidates, existing.select(*keys).distinct(), keys, "left_anti"
    )
    return with_new_ids(new_rows, existing, keys, id_column).select(*existing.columns)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str] = (),
    update: Sequence[str] | None = None,
    id_column: str | None = None,
    reserved_ids: DataFrame | None = None,
    action_column: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Merge changes into the target, updating matched keys and inserting new ones.

    Args:
        order: columns that determine the latest change per key. If omitted, keys must be unique
            in `changes`.
        update: columns to overwrite in matched rows, even if the new value is null. Defaults to
            all shared columns; an empty list makes the merge insert-only.
        id_column: a surrogate key, preserved for matched rows and generated for inserted ones.
        reserved_ids: one column of ids in use elsewhere, which generated ids must also exceed.
        action_column: optional output column that labels each row as insert, update or keep.
        collation: Spark collation for comparing string keys, such as 'UNICODE_CI_AI'.

    Columns missing from `changes` are null in inserted rows. A left join and an anti join are
    used instead of a full outer join, which could neither broadcast a small batch of changes nor
    split a skewed key.
    """
    shared_columns = [
        name for name in target.columns if name in changes.columns and name != id_column
    ]
    if update is None:
        update = [name for name in shared_columns if name not in keys]
    key_exprs = {
        f"_match_{key}": _comparison_key(target, key, collation) for key in keys
    }
    join_keys = list(key_exprs)
    existing, changes = target.withColumns(key_exprs), changes.withColumns(key_exprs)
    if order:
        changes = last_per_key(changes, join_keys, order)

    change_structs = changes.select(
        *join_keys, F.struct(*shared_columns).alias("_change")
    )
    change = F.col("_change")
    is_matched = change.isNotNull()
    has_changed = F.lit(False)
    for name in update:
        has_changed |= ~F.col(name).eqNullSafe(change[name])
    update_exprs = {
        name: F.when(is_matched, change[name]).otherwise(F.col(name)) for name in update
    }
    updated_target = (
        join_summary(existing, change_structs, join_keys, "left")
        .withColumn(
            "_action", F.when(is_matched & has_changed, "update").otherwise("keep")
        )
        .withColumns(update_exprs)
    )

    inserts = join_summary(
        changes, existing.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    inserts = inserts.select(*shared_columns, F.lit("insert").alias("_action"))
    if id_column:
        used_ids = target.select(id_column)
        used_ids = used_ids if reserved_ids is None else used_ids.union(reserved_ids)
        inserts = with_new_ids(inserts, used_ids, keys, id_column)

    merged = updated_target.select(*target.columns, "_action").unionByName(
        inserts, allowMissingColumns=True
    )
    if action_column:
        return merged.withColumnRenamed("_action", action_column)
    return merged.drop("_action")


def _comparison_key(target: DataFrame, key: str, collation: str | None) -> Column:
    if collation and dict(target.dtypes)[key] == "string":
        return F.collate(key, collation)
    return F.col(key)

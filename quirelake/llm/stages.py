"""Building blocks for pipelines whose stages take documents and return documents."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quirelake.llm.stored import store_result

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

log = logging.getLogger(__name__)


def run_stages(stages: Sequence[Stage], docs: DataFrame, data_dir: str) -> DataFrame:
    """Run stages in order, materializing each output and deleting it once the next is written."""
    if not stages:
        return docs
    *upstream_stages, (name, stage) = stages

    def run_last_stage() -> DataFrame:
        input_docs = run_stages(upstream_stages, docs, data_dir)
        log.info("running stage %s", name)
        return stage(docs.sparkSession, input_docs, data_dir)

    return store_result(run_last_stage)


def rewrite_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator, taking only its new `text` and updating `n_chars` if present.

    The other columns pass through in a struct to avoid name collisions with the operator's columns.
    """
    other_cols = [name for name in docs.columns if name != "text"]
    passthrough = F.struct(*(docs[docs.columns.index(name)] for name in other_cols))
    inputs = docs.select(
        "doc_id", "text", F.isnull("text").alias("was_null"), passthrough.alias("rest")
    )
    text = F.when(~F.col("was_null"), F.col("text"))
    columns = {name: F.col("rest").getField(name) for name in docs.columns} | {
        "text": text
    }
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return operator(inputs).select(
        *(expr.alias(name) for name, expr in columns.items())
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row per component: the one whose `doc_id` equals its `component_id`.

    If several rows share that id, keep the first in text order. All rows with a null id are kept.
    """
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).filter(
        F.col("doc_id").isNotNull()
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduped = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("nth", row_num)
        .filter("nth = 1")
    )
    return deduped.select("row.*").union(docs.filter(F.col("doc_id").isNull()))

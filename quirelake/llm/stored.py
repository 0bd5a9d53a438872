"""Materialize intermediate tables for jobs whose shuffles are about as large as the corpus."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame

from quirelake.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage with shuffle file cleanup enabled, and read them back.

    Spark would otherwise keep shuffle files until garbage collection, and a job would need disk
    space for all its steps at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def store_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store, job())

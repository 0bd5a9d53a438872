"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quirelake.sources.storage import ManagedDirectory

_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch", default=None
)
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if it is not set."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory shared by all executors: the checkpoint directory, else the warehouse."""
    return (
        get_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def write_counted(
    rows: DataFrame, path: str, file_format: str = "parquet", *by: str
) -> int:
    """Write rows to a new directory, partitioned `by` any columns, and count them in one pass."""
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("rows")).write
    writer.save(path, file_format, partitionBy=list(by) or None)
    return observation.get["rows"]


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    planner accurate size statistics, so Spark broadcasts the table only if it really is small.
    """
    return materialize_with_count(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    spark = rows.sparkSession
    scratch_dir = ManagedDirectory(spark, f"{get_shared_dir(spark)}/quirelake-scratch")
    n_rows = write_counted(rows, scratch_dir.path)
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path), n_rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block when it exits, rather than at application exit."""
    scoped_dirs: list[ManagedDirectory] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


@contextmanager
def rolling_scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function for iterative jobs; each call deletes the previous table.

    The last table is deleted when the block exits. Inside the block, Spark also cleans up each
    step's shuffle files, which it would otherwise keep until garbage collection.
    """
    scratch_dirs: list[ManagedDirectory] = []

    def materialize_step(rows: DataFrame) -> DataFrame:
        scratch_dirs.append(
            scratch_dir := ManagedDirectory(
                spark, f"{get_shared_dir(spark)}/quirelake-scratch"
            )
        )
        write_counted(rows, scratch_dir.path)
        while len(scratch_dirs) > 1:
            scratch_dirs.pop(0).remove()
        return spark.read.schema(rows.schema).parquet(scratch_dir.path)

    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield materialize_step
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()

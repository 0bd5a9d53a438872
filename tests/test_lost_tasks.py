"""Test that retrying a partially completed task does not affect counts, rows or stored objects."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from quirelake.operators.merge import with_new_ids
from quirelake.sources.objects import put_objects
from tests.support import assert_rows, settings


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted most of them."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retry_preserves_row_count_and_generated_ids(spark, lake):
    with_ids_df = with_new_ids(
        spark.range(5000).toDF("key"), spark.range(7), ["key"], "id"
    )
    assert lake["t"].overwrite(fail_first_task_attempt(with_ids_df)) == 5000
    assert_rows(lake["t"].read(), with_ids_df)


def test_task_retry_writes_complete_objects_and_reports_each_once(spark, tmp_path):
    name = F.col("id").cast("string")
    files_df = spark.range(200).select(
        F.concat(F.lit("a/"), name), name, name.cast("binary")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        manifest_df = fail_first_task_attempt(
            files_df.toDF("object_key", "file_name", "content")
        )
        results_df = put_objects(manifest_df, str(tmp_path))
    assert_rows(
        results_df.select("file_name", "error"), [(str(i), None) for i in range(200)]
    )
    stored_objects = {
        path.name: path.read_text() for path in (tmp_path / "a").iterdir()
    }
    assert stored_objects == {str(i): str(i) for i in range(200)}

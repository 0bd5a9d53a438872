"""Test lake tables, scratch storage, the landing zone, object storage and bulk exports."""

import json
import os
import uuid
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from quirelake.plans.runs import run_concurrently
from quirelake.sources import objects, scratch
from quirelake.sources.bulk import export_bulk
from quirelake.sources.lake import Lake
from tests.support import assert_rows, create_df, landed


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_can_read_from_target_table(spark, tmp_path, file_format):
    table = Lake(spark, tmp_path, file_format)["t"]
    assert not table.exists() and table.read_or_empty("id bigint").isEmpty()
    assert table.overwrite(spark.range(3)) == 3
    assert (
        table.overwrite(table.read().filter("id > 0").withColumn("x", F.lit("new")))
        == 2
    )
    assert_rows(table.read(), [(1, "new"), (2, "new")])
    assert_rows(table.read(version=1), [(0,), (1,), (2,)])
    with pytest.raises(FileNotFoundError):
        table.read(version=3)


def test_failed_write_is_not_committed(spark, lake):
    lake["t"].overwrite(spark.range(3))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(SparkRuntimeException):
        lake["t"].overwrite(failing_df)
    assert lake["t"].version().number == 1 and ids(lake["t"].read()) == [0, 1, 2]


def test_update_rewrites_only_affected_partitions(spark, lake):
    table = lake["t"]
    partition_expr = F.floor(F.col("id") / 10)
    table.append(spark.range(40))
    table.update(lambda df: df.filter("id <> 5"), partition_expr, [0], "id bigint")
    files_before = set(table.read().inputFiles())
    table.update(
        lambda df: df.filter("id = 25").union(spark.range(50, 51)),
        partition_expr,
        [1, 2, 5],
        "",
    )
    assert ids(table.read()) == [*range(5), *range(6, 10), 25, *range(30, 40), 50]
    assert (
        len(files_before) == 4
        and len(files_before & set(table.read().inputFiles())) == 2
    )
    assert ids(table.read(version=1)) == list(range(40))


def test_concurrent_appends_are_all_committed(spark, lake):
    def append(row_id):
        Lake(spark, lake.root)["t"].append(spark.range(row_id, row_id + 1))

    run_concurrently(spark, *(partial(append, row_id) for row_id in range(8)))
    assert ids(lake["t"].read()) == list(range(8))


def test_history_cleanup_deletes_only_directories_from_current_run(
    spark, lake, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    lake["t"].adopt(str(tmp_path / "input"), "id bigint")
    lake["t"].append(spark.range(3, 6))
    reopened_table = Lake(spark, lake.root)["t"]
    reopened_table.append(spark.range(6, 9))
    current_run_dir, previous_run_dir, _ = reopened_table.version().folders()

    reopened_table.overwrite(reopened_table.read().filter("id % 3 > 0"))
    assert (
        reopened_table.forget_history() == [previous_run_dir]
        and not Path(current_run_dir).exists()
    )
    assert ids(reopened_table.read()) == [1, 2, 4, 5, 7, 8]
    assert ids(spark.read.parquet(str(tmp_path / "input"))) == [0, 1, 2]
    with pytest.raises(FileNotFoundError):
        reopened_table.read(version=1)


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        (df,) = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(scratch.get_shared_dir(spark)).path)
            and file.exists()
        )
    assert not file.parent.exists()


@pytest.mark.parametrize("named", ["hdfs:///checkpoints", None])
def test_scratch_uses_checkpoint_dir_with_warehouse_fallback(named):
    conf = {
        "spark.checkpoint.dir": named,
        "spark.sql.warehouse.dir": "hdfs:///warehouse/",
    }
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=conf, sparkContext=context)
    assert scratch.get_shared_dir(session) == (named or "hdfs:///warehouse")


def test_listing_is_non_recursive_and_reads_are_chunked_by_size(tmp_path, monkeypatch):
    (tmp_path / "top" / "deep").mkdir(parents=True)
    (tmp_path / "top" / "deep" / "file").touch()
    (listing,) = objects._list_folders(
        f"file:{tmp_path}", [pa.record_batch({"folder": ["top"]})]
    )
    assert listing["file_name"].to_pylist() == ["deep"]
    monkeypatch.setattr(objects, "CHUNK_BYTES", 4)
    chunks = objects._iter_binary_chunks(iter([b"12", None, b"34", b"too long", b"5"]))
    assert [chunk.to_pylist() for chunk in chunks] == [
        [b"12", None, b"34"],
        [b"too long"],
        [b"5"],
    ]


def test_landing_lists_and_copies_hidden_and_empty_files(spark, tmp_path):
    large_content = os.urandom(1000) * 9000
    contents = {
        "uploads/_a b.txt": b"a",
        "uploads/.empty": b"",
        "uploads/deep/圖.gz": large_content,
    }
    modified_at = datetime(2025, 11, 7, 1, 2, 3)
    for name, content in {**contents, "other/x": b"x"}.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    files_df = objects.read_landing(spark, tmp_path / "landing", ["uploads", "absent"])
    expected = [
        (*key.rsplit("/", 1), modified_at, len(data), data)
        for key, data in contents.items()
    ]
    assert_rows(files_df.select(files_df.columns[:5]), expected)
    manifest_df = files_df.withColumn(
        "object_key", F.concat_ws("/", "folder", "file_name")
    )
    objects.put_objects(manifest_df, str(tmp_path / "store"))
    assert {
        name: (tmp_path / "store" / name).read_bytes() for name in contents
    } == contents


def test_failed_copy_leaves_no_partial_files_and_does_not_abort_batch(spark, tmp_path):
    store = tmp_path / "store"
    (store / "taken" / "b").mkdir(parents=True)
    files_df = landed(spark, {"fine/a": b"1", "taken/b": b"2", "../c": b"3"})
    manifest_df = files_df.withColumn(
        "object_key", F.concat_ws("/", "folder", "file_name")
    ).coalesce(1)
    results_df = objects.put_objects(manifest_df, str(store))
    status_df = results_df.select("file_name", "sha256", F.col("error").isNull())
    expected = [
        ("a", sha256(b"1").hexdigest(), True),
        ("b", None, False),
        ("c", None, False),
    ]
    assert_rows(status_df, expected)
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        store / "fine" / "a"
    ]


def test_bulk_files_pair_each_action_with_its_document(spark, tmp_path):
    documents_df = create_df(
        spark, "id int, text string", [(1, "a\nb"), (2, None), (3, "漢")]
    )
    export_bulk(
        documents_df.coalesce(1), str(tmp_path / "bulk"), "things", "id", per_file=2
    )
    files = sorted((tmp_path / "bulk").glob("part-*"))
    lines = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) == 2
    assert lines[::2] == [{"index": {"_index": "things", "_id": key}} for key in "123"]
    assert lines[1::2] == [row.asDict() for row in documents_df.collect()]

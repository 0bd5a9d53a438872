"""List files in a landing zone and copy them to an object store, running both on executors."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quirelake.sources import storage
from quirelake.sources.scratch import materialize

CHUNK_BYTES = 8 * 1024 * 1024
BYTES_PER_TASK = 256 * 1024 * 1024

_LISTING = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_RECEIPTS = pa.schema(
    {
        "object_key": pa.string(),
        "file_name": pa.string(),
        "stored_bytes": pa.int64(),
        "sha256": pa.string(),
        "error": pa.string(),
    }
)


def read_landing(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Recursively list `folders` under `root`, returning rows compatible with `landed_files`.

    Spark's binary file source skips empty files and names starting with '_' or '.'. Users do
    upload such files, so they are included here. Traversal is breadth-first, with directories
    distributed across tasks. `content` is loaded only if the query needs it and is null for
    unreadable files. Each task buffers about CHUNK_BYTES of content at a time.
    """
    root = storage.qualify_path(spark, str(root))
    n_tasks = spark.sparkContext.defaultParallelism
    schema = from_arrow_schema(_LISTING, prefer_timestamp_ntz=True)
    relative_path = F.concat_ws("/", "folder", "file_name")
    levels, n_bytes, n_folders = [], 0, len(folders)
    top_folders = F.explode(F.lit(list(folders))).alias("folder")
    pending_df = spark.range(1, numPartitions=1).select(top_folders)
    while n_folders:
        partitioned_df = pending_df.repartition(min(n_folders, 4 * n_tasks))
        levels.append(
            materialize(partitioned_df.mapInArrow(partial(_list_folders, root), schema))
        )
        n_folders, size = (
            levels[-1].agg(F.count_if("is_folder"), F.sum("size_bytes")).first()
        )
        pending_df = levels[-1].where("is_folder").select(relative_path.alias("folder"))
        n_bytes += size or 0
    listing = (
        reduce(DataFrame.union, levels).where(~F.col("is_folder")).drop("is_folder")
    )

    def load(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            yield from _iter_binary_chunks(_read_files(root, paths, n_bytes=None))

    def check_readable(paths: pa.Array) -> pa.Array:
        return pa.array(_read_files(root, paths, n_bytes=0), pa.binary()).is_valid()

    return listing.repartition(max(n_tasks, n_bytes // BYTES_PER_TASK)).withColumns(
        {
            "content": F.arrow_udf(load, "binary")(relative_path),
            "readable": F.arrow_udf(check_readable, "boolean")(relative_path),
            "landing_root": F.lit(root),
        }
    )


def is_readable(landed_df: DataFrame) -> Column:
    """Return a predicate for readable files that avoids loading their content where possible."""
    return (
        F.col("readable")
        if "readable" in landed_df.columns
        else F.col("content").isNotNull()
    )


def put_objects(files: DataFrame, store_root: str) -> DataFrame:
    """Copy each landed file to its unique `object_key` and return one result row per file.

    Each result holds the size and SHA-256 read back from the store, or the error if that copy
    failed. Objects are written to a temporary key and renamed once complete, so failed or retried
    tasks never publish partial objects. Files listed by `read_landing` are streamed in chunks.
    """
    root = storage.qualify_path(files.sparkSession, store_root)
    source_cols = (
        ["landing_root", "folder"] if "landing_root" in files.columns else ["content"]
    )
    manifest = files.select("object_key", "file_name", *source_cols)
    return materialize(
        manifest.mapInArrow(partial(_copy_files, root), from_arrow_schema(_RECEIPTS))
    )


def _open_filesystem(root: str) -> fs.SubTreeFileSystem:
    """Return an Arrow filesystem rooted at a Hadoop-style URI."""
    if root.startswith("file:"):
        return fs.SubTreeFileSystem(root.removeprefix("file:"), fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    landing_fs = _open_filesystem(root)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            listing = landing_fs.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            supported = (
                e
                for e in listing
                if e.type in (fs.FileType.File, fs.FileType.Directory)
            )
            for entries in batched(supported, 10_000):
                columns = {
                    "folder": [folder] * len(entries),
                    "file_name": [e.base_name for e in entries],
                    "modified_at": [e.mtime_ns and e.mtime_ns // 1000 for e in entries],
                    "size_bytes": [e.size for e in entries],
                    "is_folder": [not e.is_file for e in entries],
                }
                yield pa.record_batch(columns, schema=_LISTING)


def _iter_binary_chunks(contents: Iterator[bytes | None]) -> Iterator[pa.Array]:
    chunk, n_bytes = [], 0
    for content in contents:
        if chunk and n_bytes + len(content or b"") > CHUNK_BYTES:
            yield pa.array(chunk, pa.binary())
            chunk, n_bytes = [], 0
        chunk.append(content)
        n_bytes += len(content or b"")
    yield pa.array(chunk, pa.binary())


def _read_files(
    root: str, paths: pa.Array, n_bytes: int | None
) -> Iterator[bytes | None]:
    landing_fs = _open_filesystem(root)
    for path in paths.to_pylist():
        content = None
        with suppress(OSError), landing_fs.open_input_file(path) as file:
            content = file.read(n_bytes)
        yield content


def _copy_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = _open_filesystem(root)
    store.create_dir("_drafts")
    fs_cache: dict[str, fs.FileSystem] = {}

    def open_source(file: dict) -> pa.NativeFile:
        if "content" in file:
            return pa.BufferReader(file["content"])
        if file["landing_root"] not in fs_cache:
            fs_cache[file["landing_root"]] = _open_filesystem(file["landing_root"])
        path = f"{file['folder']}/{file['file_name']}"
        return fs_cache[file["landing_root"]].open_input_file(path)

    for batch in batches:
        results = []
        for file in batch.to_pylist():
            key = file["object_key"]
            try:
                with open_source(file) as source:
                    _put_object(store, key, source)
                result = _get_size_and_checksum(store, key)
            except (OSError, ValueError) as error:
                result = {"error": f"{type(error).__name__}: {error}"}
            results.append(
                {"object_key": key, "file_name": file["file_name"], **result}
            )
        yield pa.RecordBatch.from_pylist(results, _RECEIPTS)


def _put_object(store: fs.FileSystem, key: str, source: pa.NativeFile) -> None:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(f"the key {key!r} does not name an object inside the store")
    temp_key = f"_drafts/{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(temp_key) as sink:
            while chunk := source.read(min(CHUNK_BYTES, source.size())):
                sink.write(chunk)
        store.create_dir(key.rpartition("/")[0])
        store.move(temp_key, key)
    except (OSError, ValueError):
        with suppress(OSError):
            store.delete_file(temp_key)
        raise


def _get_size_and_checksum(store: fs.FileSystem, key: str) -> dict:
    digest = hashlib.sha256()
    with store.open_input_file(key) as file:
        while chunk := file.read(min(CHUNK_BYTES, file.size())):
            digest.update(chunk)
        return {"stored_bytes": file.size(), "sha256": digest.hexdigest()}

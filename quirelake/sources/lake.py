"""Versioned tables that can be safely overwritten while the same or another job reads them.

Spark's overwrite mode deletes the target directory before writing. Here, an overwrite creates a
new version directory instead, and an append adds to the latest version:

    <table>/v<n>/<name>/         immutable data files written by Spark
    <table>/v<n>/<i>-<name>.json commit marker for the version's i-th write

Readers ignore writes without a commit marker. Concurrent appends are supported; all other writes
require exclusive write access to the table.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quirelake.sources import storage
from quirelake.sources.inputs import SCHEMAS, input_path
from quirelake.sources.scratch import get_checkpoint_dir, get_shared_dir, write_counted

logger = logging.getLogger(__name__)

_PARTITION = "_partition"


@dataclass(frozen=True)
class WriteMetadata:
    """Contents of a commit marker. For external files, `folder` is absolute and `n_rows` is None."""

    folder: str
    schema: Mapping[str, Any]
    n_rows: int | None
    properties: Mapping[str, Any]
    partitions: list[int] | None = None
    replaces: list[int] = field(default_factory=list)


class TableVersion:
    """The committed writes in one table version. Version 0 represents an unwritten table."""

    def __init__(self, spark: SparkSession, table_path: str, number: int):
        self.number = number
        self.path = f"{table_path}/v{number}"
        self.markers = storage.list_names(spark, self.path, "*.json")
        self._spark = spark

    @cached_property
    def writes(self) -> list[WriteMetadata]:
        """Metadata for each committed write, oldest first."""
        return [self._read(marker) for marker in self.markers]

    @property
    def schema(self) -> StructType:
        """The schema shared by all writes in this version."""
        return StructType.fromJson(self._last.schema).toNullable()

    @property
    def properties(self) -> Mapping[str, Any]:
        """Table properties as of this version's latest commit."""
        return self._last.properties if self.markers else {}

    def folders(
        self, only: Collection[int] | None = None, replaced: bool = False
    ) -> list[str]:
        """List active data directories, or superseded ones if `replaced`. `only` prunes partitions."""
        paths, superseded = [], set()
        for write in reversed(self.writes):
            path = (
                write.folder if write.n_rows is None else f"{self.path}/{write.folder}"
            )
            if write.partitions is not None:
                requested = (p for p in write.partitions if only is None or p in only)
                matching = (p for p in requested if (p in superseded) == replaced)
                paths += [f"{path}/{_PARTITION}={p}" for p in matching]
            elif write.n_rows != 0 and not replaced:
                paths.append(path)
            superseded.update(write.replaces)
        return paths

    @cached_property
    def _last(self) -> WriteMetadata:
        return self._read(self.markers[-1])

    def _read(self, marker: str) -> WriteMetadata:
        return WriteMetadata(**storage.read_json(self._spark, f"{self.path}/{marker}"))


class Table:
    """A versioned table under one path, in any file format that Spark can write.

    To partition a table, pass the same `partition` expression to every write. It must evaluate to
    a non-null integer that never changes for a given row.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._written: list[storage.ManagedDirectory] = []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(TableVersion(self.spark, self.path, 1).markers)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given or latest version. Contiguous numbering allows an exponential search."""
        latest = TableVersion(self.spark, self.path, 0)
        step = 1
        while step:
            if (
                candidate := TableVersion(self.spark, self.path, latest.number + step)
            ).markers:
                latest, step = candidate, step * 2
            else:
                step //= 2
        if number is None:
            return latest
        if not latest.properties.get("first_version", 1) <= number <= latest.number:
            raise FileNotFoundError(f"{self.path} has no version {number}")
        return TableVersion(self.spark, self.path, number)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        snapshot = self.version(version)
        if not snapshot.markers:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return self._scan(snapshot.folders(), snapshot.schema)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with `schema` if none exists."""
        if self.exists():
            return self.read()
        return self._scan(
            [], StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def overwrite(
        self, df: DataFrame, partition: Column | None = None, **properties: Any
    ) -> int:
        """Overwrite the data and schema, and return the number of rows written."""
        latest = self.version()
        next_version = TableVersion(self.spark, self.path, latest.number + 1)
        return self._write(
            df, next_version, partition, {**latest.properties, **properties}
        )

    def append(
        self, df: DataFrame, partition: Column | None = None, **properties: Any
    ) -> int:
        """Append rows without rewriting existing data, and return the number of rows added."""
        latest = self.version()
        if not latest.markers:
            return self._write(
                df, TableVersion(self.spark, self.path, 1), partition, properties
            )
        df = df.select(*latest.schema.names).to(latest.schema)
        return self._write(df, latest, partition, {**latest.properties, **properties})

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partition: Column,
        affected_partitions: Collection[int],
        schema: str,
    ) -> None:
        """Rewrite `affected_partitions` by applying `transform`, leaving other partitions intact.

        If the table is missing or not yet fully partitioned, transform and overwrite all of it.
        """
        latest = self.version()
        if latest.markers and all(
            write.partitions is not None for write in latest.writes
        ):
            df = transform(
                self._scan(latest.folders(only=affected_partitions), latest.schema)
            )
            self._write(df, latest, partition, latest.properties, affected_partitions)
        else:
            self.overwrite(transform(self.read_or_empty(schema)), partition)

    def adopt(self, path: str, schema: str) -> None:
        """Register external files as a new table version. They are never copied or modified."""
        schema_json = StructType.fromDDL(schema).jsonValue()
        write = WriteMetadata(
            storage.qualify_path(self.spark, path), schema_json, None, {}
        )
        self._mark(
            TableVersion(self.spark, self.path, self.version().number + 1),
            "adopted",
            write,
        )

    def forget_history(self) -> list[str]:
        """Expire earlier versions and delete unreferenced directories written by this instance.

        Return unreferenced directories from earlier runs, which are left to storage lifecycle rules.
        """
        latest = self.version()
        if latest.properties.get("first_version", 1) < latest.number:
            properties = {**latest.properties, "first_version": latest.number}
            self._mark(
                latest,
                "retired",
                WriteMetadata("", latest.schema.jsonValue(), 0, properties, []),
            )
        unreferenced = latest.folders(replaced=True)
        for version in (
            TableVersion(self.spark, self.path, n) for n in range(1, latest.number)
        ):
            unreferenced += version.folders() + version.folders(replaced=True)
        for directory in self._written:
            directory.remove_among(unreferenced)
        managed_paths = (
            path for path in unreferenced if path.startswith(f"{self.path}/")
        )
        return sorted(
            path for path in managed_paths if storage.exists(self.spark, path)
        )

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            null_cols = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.format(self.file_format).schema(schema).load(paths)

    def _write(
        self,
        df: DataFrame,
        version: TableVersion,
        partition: Column | None,
        properties: Mapping[str, Any],
        replaces: Collection[int] = (),
    ) -> int:
        directory = storage.ManagedDirectory(self.spark, version.path)
        partitions = None
        if partition is None:
            n_rows = write_counted(df, directory.path, self.file_format)
        else:
            rebalanced_df = df.withColumn(_PARTITION, partition).hint(
                "rebalance", _PARTITION
            )
            n_rows = write_counted(
                rebalanced_df, directory.path, self.file_format, _PARTITION
            )
            partition_dirs = storage.list_names(
                self.spark, directory.path, f"{_PARTITION}=*"
            )
            partitions = [int(name.partition("=")[2]) for name in partition_dirs]
        self._written.append(directory)
        schema = df.schema.jsonValue()
        write = WriteMetadata(
            directory.name, schema, n_rows, properties, partitions, sorted(replaces)
        )
        self._mark(version, directory.name, write)
        return n_rows

    def _mark(self, version: TableVersion, name: str, write: WriteMetadata) -> None:
        marker_path = f"{version.path}/{len(version.markers):08d}-{name}.json"
        storage.create_json(self.spark, marker_path, asdict(write))
        logger.info("wrote to version %d of %s", version.number, self.path)


class Lake:
    """A directory of tables. `lake["silver"]` returns the table in the `silver` subdirectory."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self._tables: dict[str, Table] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared directory, temporary if no checkpoint dir is set."""
        directory = storage.ManagedDirectory(
            spark, f"{get_shared_dir(spark)}/quirelake"
        )
        if not get_checkpoint_dir(spark):
            directory.remove_at_exit()
        return cls(spark, directory.path)

    def __getitem__(self, name: str) -> Table:
        return self._tables.setdefault(
            name, Table(self.spark, self.path(name), self.file_format)
        )

    def path(self, name: str) -> str:
        """Return the path of a table or other directory in the lake."""
        return f"{self.root}/{name}"

    def adopt_inputs(self, data_dir: str, *names: str) -> "Lake":
        """Register the named input tables in the lake, skipping tables that already exist."""
        for name in names:
            if not self[name].exists():
                self[name].adopt(input_path(data_dir, name), SCHEMAS[name])
        return self

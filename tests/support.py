"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import zip_longest

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quirelake.queries import Query
from quirelake.sources.inputs import SCHEMAS, input_path

_SPARK_TYPE_OF = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Run a test once per query. The `result` fixture provides the query's output."""
    return pytest.mark.parametrize("query", queries)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame given a DDL schema or an input table name. Omitted values are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def landed(spark: SparkSession, files: dict[str, str | bytes | None]) -> DataFrame:
    """Build `landed_files` from {'folder/name': content}, each one second newer than the last."""
    rows = []
    for second, (path, content) in enumerate(files.items()):
        data = content.encode() if isinstance(content, str) else content
        modified_at = datetime(2025, 11, 10, 0, 0, second)
        rows.append((*path.rsplit("/", 1), modified_at, len(data or b""), data))
    return create_df(spark, "landed_files", rows)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
        result = conn.sql(sql)
        types = (
            _SPARK_TYPE_OF.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_rows(actual, rows)


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to about eight significant digits."""
    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in collected
    )
    for left, right in zip_longest(actual_rows, expected_rows):
        assert _is_close(
            left, right
        ), f"{left} != {right}, in {len(actual_rows)} and {len(expected_rows)} rows"


def assert_embeddings(pairs: Iterable[tuple[str | None, list[float] | None]]) -> None:
    """Assert that embeddings are null for blank text and deterministic unit vectors otherwise."""
    embeddings_by_text = {}
    for text, embedding in pairs:
        stripped = (text or "").strip()
        assert (embedding is None) == (not stripped)
        if stripped:
            assert math.isclose(math.hypot(*embedding), 1, abs_tol=1e-4)
            assert embeddings_by_text.setdefault(stripped, tuple(embedding)) == tuple(
                embedding
            )
    assert len(set(map(len, embeddings_by_text.values()))) <= 1
    assert len(set(embeddings_by_text.values())) >= 0.9 * len(embeddings_by_text)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [repr(value) for value in row]


def _is_close(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-9)
    return one == other

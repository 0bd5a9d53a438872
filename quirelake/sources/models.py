"""Persist fitted models as lake tables. Model size depends on hyperparameters, not data volume."""

import uuid
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa

from quirelake.functions.vectors import from_matrix, to_matrix
from quirelake.sources import storage
from quirelake.sources.lake import Table


def save_matrix(
    table: Table, matrix: np.ndarray, parameters: Mapping[str, Any] | None = None
) -> None:
    """Save a matrix as (position, values) rows, with its parameters in a JSON sidecar file."""
    parameters_file = f"parameters-{uuid.uuid4().hex}.json"
    storage.create_json(
        table.spark, f"{table.path}/{parameters_file}", dict(parameters or {})
    )
    arrow_table = pa.table(
        {"position": np.arange(len(matrix)), "values": from_matrix(matrix)}
    )
    table.overwrite(
        table.spark.createDataFrame(arrow_table), parameters_file=parameters_file
    )


def load_matrix(table: Table, version: int | None = None) -> np.ndarray:
    """Load a matrix written by `save_matrix`."""
    return to_matrix(table.read(version).toArrow().sort_by("position")["values"])


def load_parameters(table: Table, version: int | None = None) -> dict[str, Any]:
    """Load the parameters written by `save_matrix` for the given version of the matrix."""
    parameters_file = table.version(version).properties["parameters_file"]
    return storage.read_json(table.spark, f"{table.path}/{parameters_file}")

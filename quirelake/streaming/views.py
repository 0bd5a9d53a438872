"""Snapshot views of the tables maintained by streaming jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from quirelake.operators.bronze import current_papers
from quirelake.sources.lake import Lake
from quirelake.streaming import aggregates, documents


def get_snapshot_readers(lake: Lake) -> dict[str, Callable[[], DataFrame]]:
    """Map each table name to a function that reads the current row per key.

    Reading these tables directly would also return superseded rows and tombstones.
    """
    readers = {
        "live/papers": lambda: current_papers(aggregates.paper_histories(lake).read()),
        "live/search_counts": aggregates.search_counts(lake).read,
        "live/coauthor_edges": aggregates.coauthor_edges(lake).read,
        "change_routes": documents.route_log(lake).read,
    }
    for name, index in documents.INDEXES.items():
        readers[f"indexes/{name}"] = partial(index.documents, lake)
        readers[f"rejected_changes/{name}"] = index.rejects(lake).read
    return readers

"""Update aggregates incrementally instead of recomputing them from the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quirelake.operators import bronze, coauthors, usage
from quirelake.sources.lake import Lake
from quirelake.sources.pages import parse_harvest_records
from quirelake.sources.scratch import materialize
from quirelake.streaming.sinks import MergeOnReadTable, start_batch_consumer

_RECORD_ORDER = "modified_at: timestamp_ntz, file_name: string, position: int"
_HISTORY_SCHEMA = f"""
    id string,
    first struct<{_RECORD_ORDER}, published: date, submitter: string>,
    last struct<{_RECORD_ORDER}, title: string, abstract: string, updated: date,
        categories: string, comments: string, journal_ref: string, report_no: string>,
    n_records bigint"""


def paper_histories(lake: Lake) -> MergeOnReadTable:
    """Return the table of first and last harvest records per paper; see `bronze.current_papers`."""
    return MergeOnReadTable(lake["live/papers"], _HISTORY_SCHEMA, bronze.fold_histories)


def stream_harvest(
    landed: DataFrame,
    lake: Lake,
    interval: str | None = None,
    element: str = "preprint",
) -> StreamingQuery:
    """Merge harvest pages into `paper_histories`. Pages may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        histories = bronze.paper_histories(
            parse_harvest_records(batch_df, element=element)
        )
        paper_histories(lake).add(bronze.fold_histories(histories), batch_id)

    return start_batch_consumer(landed, lake, "live_papers", process_batch, interval)


def search_counts(lake: Lake) -> MergeOnReadTable:
    """Return the table of search count, failure count and last search time per keyword."""
    schema = "keyword string, n_searches bigint, n_failed bigint, last_searched timestamp_ntz"
    return MergeOnReadTable(lake["live/search_counts"], schema, usage.fold_tallies)


def stream_search_counts(
    logs: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Aggregate incoming keyword search logs into `search_counts`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = usage.to_search_counts(batch_df).filter(F.col("keyword").isNotNull())
        search_counts(lake).add(usage.fold_tallies(counts), batch_id)

    searches = logs.filter(F.col("action") == usage.KEYWORD_SEARCH)
    return start_batch_consumer(
        searches, lake, "live_search_counts", process_batch, interval
    )


def coauthor_edges(lake: Lake) -> MergeOnReadTable:
    """Return the table of co-authorship edges for all author rows processed so far."""
    schema = "source string, target string, weight bigint"
    return MergeOnReadTable(lake["live/coauthor_edges"], schema, coauthors.fold_edges)


def stream_coauthor_edges(
    authors: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Add edges between each new author of a paper and its other authors to `coauthor_edges`."""
    memberships = MergeOnReadTable(
        lake["live/memberships"], "paper_id string, author string", fold=None
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = materialize(
            coauthors.get_affected_memberships(batch_df, memberships.read())
        )
        # Commit edges first: until memberships are committed, a retry sees the same ones as new.
        coauthor_edges(lake).add(coauthors.compute_edge_deltas(affected_df), batch_id)
        memberships.add(affected_df.filter("is_new").drop("is_new"), batch_id)

    return start_batch_consumer(
        authors, lake, "live_coauthor_edges", process_batch, interval
    )

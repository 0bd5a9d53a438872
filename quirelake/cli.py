"""Run a job against a data lake. Each command is designed to run as a separate scheduler task."""

import argparse
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quirelake.functions.dates import utc_now
from quirelake.operators.embedding import HashingEncoder, PretrainedEncoder
from quirelake.plans import (
    dashboards,
    extract,
    indexes,
    ingestion,
    lakehouse,
    network,
    reports,
    retention,
    serving,
)
from quirelake.plans.runs import RUN_LOG, Run
from quirelake.queries import all_queries
from quirelake.session import build_session
from quirelake.sources import storage
from quirelake.sources.bulk import export_bulk
from quirelake.sources.inputs import input_path, read_input, repartition_small_scan
from quirelake.sources.jdbc import Database
from quirelake.sources.lake import Lake
from quirelake.sources.objects import read_landing
from quirelake.streaming import aggregates, documents
from quirelake.streaming.sources import read_input_stream, read_kafka_stream
from quirelake.streaming.views import get_snapshot_readers


@dataclass
class Invocation:
    """Execution context for a command: the Spark session, parsed arguments and I/O helpers."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def lake(self) -> Lake:
        """The lake that the command writes to."""
        return Lake(self.spark, self.required("lake"))

    @cached_property
    def run(self) -> Run:
        """The logged pipeline run: resumed if --run-id is set, otherwise new."""
        return Run(
            self.lake, self.args.run_id, self.args.retries, self.args.retry_delay
        )

    def required(self, option_name: str) -> str:
        """Return the value of an option this command requires, or exit if it is missing."""
        if not (value := getattr(self.args, option_name)):
            raise SystemExit(f"{self.args.command} needs --{option_name}")
        return value

    def table(self, name: str) -> DataFrame:
        """Read a table from the lake, falling back to the input directory."""
        if self.lake[name].exists():
            return self.lake[name].read()
        return read_input(self.spark, self.required("input"), name)

    def start_from_input(self, name: str) -> None:
        """Seed a missing lake table from the input directory, if it exists there."""
        if self.args.input and storage.exists(
            self.spark, input_path(self.args.input, name)
        ):
            self.lake.adopt_inputs(self.args.input, name)

    def landed(self, folder: str) -> DataFrame:
        """Read files from --landing if set, otherwise read the `landed_files` table."""
        if self.args.landing:
            return read_landing(self.spark, self.args.landing, [folder])
        return repartition_small_scan(self.table("landed_files"))

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return read_input_stream(self.spark, self.required("input"), name)

    def deliver(self, result_df: DataFrame) -> None:
        """Write the result to --output as Parquet if set, otherwise print its first rows."""
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show()


Option = tuple[str, dict]


class Command(NamedTuple):
    """A job, its command-specific options, and the lake tables it requires and may modify."""

    job: Callable[[Invocation], None]
    options: Sequence[Option]
    continues: Sequence[str]


COMMANDS: dict[str, Command] = {}


def option(name: str, description: str, **kwargs) -> Option:
    """Define a command-line argument. Extra keyword arguments are passed to argparse."""
    return name, {"help": description, **kwargs}


def command(*options: Option, continues: Sequence[str] = ()) -> Callable:
    """Register the decorated function as a subcommand named after it."""

    def register(job: Callable[[Invocation], None]) -> Callable:
        COMMANDS[job.__name__.replace("_", "-")] = Command(job, options, continues)
        return job

    return register


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _date_option(name: str, description: str, days_ago: int | None = None) -> Option:
    default = None if days_ago is None else utc_now().date() - timedelta(days=days_ago)
    return option(
        name, description, type=date.fromisoformat, default=default, metavar="DATE"
    )


SHARED_OPTIONS = (
    option("--lake", "folder of the tables that jobs keep"),
    option("--input", "folder of input tables, each named <table>.parquet"),
    option(
        "--landing", "folder of landed files, used instead of the landed_files table"
    ),
    option("--run-id", "resume this run, skipping its finished stages"),
    option(
        "--retries",
        "extra attempts per stage",
        type=int,
        default=lakehouse.DAILY_RETRIES,
    ),
    option("--retry-delay", "seconds between attempts", type=float, default=0.0),
)
LABELS = option(
    "--labels", "JSON file of {category code: label}", type=_json_file, default={}
)
ELEMENT = option(
    "--element", "XML element that holds a record's metadata", default="preprint"
)
OUTPUT = option(
    "--output", "new folder for the result as Parquet; default is to print some rows"
)
PAGES = option(
    "--pages", "full result pages, with similar papers and filters", action="store_true"
)
INTERVAL = option(
    "--interval", "keep running, with a batch this often, such as '5 seconds'"
)


@command(
    option("connection", "JSON file with url, and optionally options", type=_json_file),
    option(
        "tables",
        "tables to copy, each with its key column",
        nargs="+",
        metavar="TABLE=KEY",
    ),
)
def extract_tables(call: Invocation) -> None:
    """Run a full load of database tables into the lake."""
    key_columns = dict(table_spec.split("=", 1) for table_spec in call.args.tables)
    extract.extract_tables(call.run, Database(**call.args.connection), key_columns)


@command(ELEMENT, continues=lakehouse.BRONZE)
def harvest_to_bronze(call: Invocation) -> None:
    """Load harvest pages from the landing zone into the bronze tables."""
    lakehouse.harvest_to_bronze(call.run, call.landed("harvest"), call.args.element)


@command(
    _date_option(
        "--after", "take entries updated after this day; default yesterday", 1
    ),
    continues=lakehouse.BRONZE,
)
def feed_to_versions(call: Invocation) -> None:
    """Append paper versions from feeds in the landing zone."""
    lakehouse.feed_to_versions(call.run, call.landed("feed"), call.args.after)


@command(continues=lakehouse.BRONZE)
def bronze_to_silver(call: Invocation) -> None:
    """Clean and join the bronze tables into the silver layer."""
    lakehouse.bronze_to_silver(call.run)


@command(
    option(
        "--stop-words", "words to drop besides the English ones", nargs="*", default=[]
    )
)
def silver_to_gold(call: Invocation) -> None:
    """Fit text features on the silver layer and write them to the gold layer."""
    lakehouse.silver_to_gold(call.run, extra_stop_words=call.args.stop_words)


@command(LABELS)
def cluster_and_publish(call: Invocation) -> None:
    """Run dimensionality reduction and clustering on gold, then publish the search documents."""
    lakehouse.cluster_and_publish(call.run, call.args.labels)


@command(LABELS, ELEMENT, continues=lakehouse.BRONZE)
def daily_run(call: Invocation) -> None:
    """Run all stages from the landing zone to search documents, and validate the output."""
    lakehouse.daily_run(
        call.run, call.landed("harvest"), call.args.labels, call.args.element
    )


@command(
    option("output", "new folder"), option("--index", "index name", default="papers")
)
def export_documents(call: Invocation) -> None:
    """Export the search documents as bulk-load files for a search engine."""
    documents_df = call.lake[lakehouse.DOCUMENTS].read()
    export_bulk(documents_df, call.args.output, call.args.index, "paper_id")


@command(
    option("--min-weight", "also store the subgraph of edges this heavy", type=int)
)
def coauthor_network(call: Invocation) -> None:
    """Rebuild the co-authorship edges and the author statistics."""
    authors_df = call.table("paper_authors")
    network.coauthor_network_refresh(call.run, authors_df)
    if call.args.min_weight:
        network.refresh_subgraph(call.lake, authors_df, call.args.min_weight)


@command(
    option("--authors", "authors to chart; default the five most prolific", nargs="+"),
    option(
        "--institutions",
        "institutions to chart; default the five most prolific",
        nargs="+",
    ),
)
def trends(call: Invocation) -> None:
    """Rebuild the tables for the publication trends dashboard."""
    selections = {"author": call.args.authors, "institution": call.args.institutions}
    dashboards.refresh_trends(
        call.lake, *map(call.table, lakehouse.BRONZE), chosen=selections
    )


@command(
    _date_option("--first-day", "first day to show"),
    _date_option("--last-day", "last day to show"),
    option("--statuses", "statuses to show", nargs="+"),
)
def monitor(call: Invocation) -> None:
    """Rebuild the monitoring tables from the lake's run log, or from stage_runs in --input."""
    args = call.args
    log_df = call.table("stage_runs") if args.input else call.lake[RUN_LOG].read()
    dashboards.refresh_monitor(
        call.lake, log_df, args.first_day, args.last_day, args.statuses
    )


@command()
def usage_reports(call: Invocation) -> None:
    """Refresh the eight usage reports."""
    files_df = call.table("stored_files")
    logs_df = repartition_small_scan(call.table("activity_logs"))
    reports.refresh_usage_reports(call.lake, files_df, logs_df, call.landed("storage"))


@command()
def mail_report(call: Invocation) -> None:
    """Rebuild the email campaign engagement report."""
    reports.refresh_mail_report(call.lake, call.table("mail_events"))


@command(
    _date_option(
        "--since", "take files modified on or after this day; default yesterday", 1
    ),
    option("--store", "root of the object store; default a folder in the lake"),
    continues=[ingestion.CATALOG],
)
def ingest_uploads(call: Invocation) -> None:
    """Copy new uploads to the object store and catalog them."""
    inputs = (
        call.landed("uploads"),
        call.table("forum_posts"),
        call.table("user_accounts"),
    )
    result_df = ingestion.ingest_uploads(
        call.lake, *inputs, call.args.since, call.args.store
    )
    result_df.groupBy("action").count().show()


@command(
    _date_option("--as-of", "day to count back from; default today", 0),
    option("--days", "days to keep", type=int, default=retention.RETENTION_DAYS),
    continues=[retention.LOGS],
)
def purge_logs(call: Invocation) -> None:
    """Delete expired rows from the lake's log table."""
    log_table = call.lake[retention.LOGS]
    retention.purge_logs(log_table, call.args.as_of, call.args.days).show(
        truncate=False
    )


@command(continues=[indexes.COMPANIES])
def company_vectors(call: Invocation) -> None:
    """Build embeddings and clusters for the lake's company registry."""
    indexes.build_company_vectors(call.lake)


@command(PAGES)
def build_indexes(call: Invocation) -> None:
    """Build the indexes that answer-requests reads."""
    tables = call.table("papers"), call.table("companies")
    serving.build_indexes(call.lake, *tables)
    if call.args.pages:
        serving.build_vector_indexes(call.lake, *tables)


@command(PAGES)
def answer_requests(call: Invocation) -> None:
    """Serve a batch of search requests from the stored indexes."""
    handler = serving.write_result_pages if call.args.pages else serving.answer_requests
    handler(call.lake, call.table("search_requests"))


@command(
    option("indexes", "document tables to feed", nargs="+", choices=documents.INDEXES),
    option(
        "--brokers", "Kafka brokers; default is to stream change_messages from --input"
    ),
    option("--model", "sentence-transformers model; default is the hashing encoder"),
    INTERVAL,
)
def consume_changes(call: Invocation) -> None:
    """Apply change data capture (CDC) messages to document tables."""
    args = call.args
    targets = [documents.INDEXES[name] for name in dict.fromkeys(args.indexes)]
    if args.brokers:
        messages_df = read_kafka_stream(
            call.spark, args.brokers, [index.topic for index in targets]
        )
    else:
        messages_df = call.stream("change_messages")
    encoder = PretrainedEncoder(args.model) if args.model else HashingEncoder()
    consumer = documents.consume_changes(
        messages_df, call.lake, targets, encoder, args.interval
    )
    consumer.awaitTermination()


LIVE_TABLES = {
    "papers": (aggregates.stream_harvest, "landed_files"),
    "search-counts": (aggregates.stream_search_counts, "activity_logs"),
    "coauthor-edges": (aggregates.stream_coauthor_edges, "paper_authors"),
    "change-routes": (documents.audit_routes, "change_messages"),
}


@command(option("table", "table to keep current", choices=LIVE_TABLES), INTERVAL)
def keep_current(call: Invocation) -> None:
    """Incrementally update a live table from new files in its source table."""
    start_stream, source_table = LIVE_TABLES[call.args.table]
    start_stream(
        call.stream(source_table), call.lake, call.args.interval
    ).awaitTermination()


@command(
    option("name", "%(choices)s", choices=sorted(all_queries()), metavar="NAME"), OUTPUT
)
def query(call: Invocation) -> None:
    """Run a predefined query on the input tables."""
    call.deliver(all_queries()[call.args.name](call.spark, call.required("input")))


@command(option("statement", "such as 'SELECT * FROM {reports/keywords}'"), OUTPUT)
def sql(call: Invocation) -> None:
    """Run Spark SQL, resolving each {table} placeholder to that lake table's latest version."""
    readers = get_snapshot_readers(call.lake)

    def register_view(match: re.Match) -> str:
        name, view = match[1], match[1].replace("/", "__")
        (
            readers[name]() if name in readers else call.lake[name].read()
        ).createOrReplaceTempView(view)
        return view

    call.deliver(
        call.spark.sql(
            re.sub(r"(?<=\s)\{([a-z][\w/]*)\}", register_view, call.args.statement)
        )
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="quirelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options, _) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, kwargs in (*options, *SHARED_OPTIONS):
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quirelake").setLevel(logging.INFO)
    selected_command = COMMANDS[args.command]
    call = Invocation(build_session(f"quirelake {args.command}"), args)
    for table in selected_command.continues:
        call.start_from_input(table)
    selected_command.job(call)

"""Check the XML queries against a reference that parses each page with ElementTree."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime
from xml.etree import ElementTree

from quirelake.queries import lakehouse, streams
from tests import brute_force
from tests.support import assert_rows, parametrize_queries, read_table_rows


@parametrize_queries(lakehouse.harvest_window_scan)
def test_harvest_window_scan(result, data_dir):
    expected = [
        (*location, *paper.values())
        for location, paper, _ in brute_force.read_harvest_records(data_dir)
        if paper["updated"] in lakehouse.HARVEST_WINDOW
    ]
    assert_rows(result, expected)


@parametrize_queries(lakehouse.harvest_authors)
def test_harvest_authors(result, data_dir):
    author_affiliations = defaultdict(list)
    for _, paper, xml in brute_force.read_harvest_records(data_dir):
        for author in xml.iterfind("{*}authors/{*}author"):
            parts = (
                author.findtext(tag, "").strip()
                for tag in ("{*}keyname", "{*}forenames")
            )
            texts = (
                element.text or "" for element in author.iterfind("{*}affiliation")
            )
            author_affiliations[paper["id"], " ".join(parts).strip()].append(
                min(texts, default=None)
            )
    expected = [
        (*key, min(set(affiliations) - {None}, default=None), len(affiliations))
        for key, affiliations in author_affiliations.items()
        if all(key)
    ]
    assert_rows(result, expected)


@parametrize_queries(lakehouse.harvest_versions)
def test_harvest_versions(result, data_dir):
    expected = {
        (
            paper["id"],
            element.get("version"),
            brute_force.parse_instant(element.findtext("{*}date")),
        )
        for _, paper, xml in brute_force.read_harvest_records(data_dir)
        for element in xml.iterfind("{*}version")
        if paper["id"]
    }
    assert_rows(result, expected)


@parametrize_queries(lakehouse.harvest_to_bronze)
def test_harvest_to_bronze(result, data_dir):
    merged = brute_force.apply_harvest(data_dir, read_table_rows(data_dir, "papers"))
    expected = [paper.values() for paper in merged.values()]
    assert_rows(result, expected)


@parametrize_queries(lakehouse.harvest_incremental_load)
def test_harvest_incremental_load(result, data_dir):
    def assign_run(file):
        day = file["modified_at"].date()
        return 1 if day < date(2025, 10, 25) else 2 if day > date(2025, 10, 25) else 3

    initial_rows = read_table_rows(data_dir, "papers")
    expected = []
    existing_ids = {paper["id"] for paper in initial_rows}
    for run in (1, 2, 3):
        batch = brute_force.read_harvest_records(
            data_dir, lambda file: assign_run(file) == run
        )
        merged = brute_force.apply_harvest(
            data_dir, initial_rows, lambda file: assign_run(file) <= run
        )
        for key, n_records in Counter(
            paper["id"] for _, paper, _ in batch if paper["id"]
        ).items():
            action = "update" if key in existing_ids else "insert"
            expected.append(
                (run, key, action, n_records, *list(merged[key].values())[1:])
            )
        existing_ids = set(merged)
    assert_rows(result, expected)


@parametrize_queries(streams.harvest_stream_upsert)
def test_harvest_stream_upsert(result, data_dir):
    record_counts = Counter(
        paper["id"] for _, paper, _ in brute_force.read_harvest_records(data_dir)
    )
    expected = [
        (*(paper[name] for name in result.columns[:-1]), record_counts[paper_id])
        for paper_id, paper in brute_force.apply_harvest(data_dir, []).items()
    ]
    assert_rows(result, expected)


@parametrize_queries(lakehouse.feed_recent_entries)
def test_feed_recent_entries(result, data_dir):
    entries_by_category = defaultdict(dict)
    for category, link, *entry in brute_force.read_feed_entries(
        data_dir, lakehouse.FEED_CUTOFF
    ):
        age = datetime.max - entry[2]
        entries_by_category[category].setdefault((age, link), entry)
    expected = [
        (category, rank, *entries[key])
        for category, entries in entries_by_category.items()
        for rank, key in enumerate(sorted(entries)[:1000], 1)
    ]
    assert_rows(result, expected)


@parametrize_queries(lakehouse.feed_to_versions)
def test_feed_to_versions(result, data_dir):
    paper_ids = {paper["id"] for paper in read_table_rows(data_dir, "papers")}
    existing_versions = {
        tuple(row.values())[1:] for row in read_table_rows(data_dir, "paper_versions")
    }
    entries = brute_force.read_feed_entries(data_dir, lakehouse.FEED_CUTOFF)
    expected = {
        entry[2:5] for entry in entries if entry[2] in paper_ids
    } - existing_versions
    assert_rows(result, expected)


@parametrize_queries(lakehouse.failed_fetches)
def test_failed_fetches(result, data_dir):
    parsers = {
        "harvest": ElementTree.XML,
        "feed": ElementTree.XML,
        "storage": json.loads,
    }
    expected = []
    for file in read_table_rows(data_dir, "landed_files"):
        try:
            parsers.get(file["folder"].split("/")[0], bytes)(file["content"] or b"")
        except (ValueError, ElementTree.ParseError):
            reason = {None: "unreadable", b"": "empty"}.get(
                file["content"], "malformed"
            )
            expected.append(
                (file["folder"], file["file_name"], file["modified_at"], reason)
            )
    assert_rows(result, expected)

"""Edge-case variants of the input tables. All malformed content here is synthetic test data."""

import json
import math
import random
import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from quirelake.sources.inputs import SCHEMAS, input_path

NULL_RATE = 0.04
NON_NULLABLE_COLUMNS = {
    "landed_files": ("folder", "file_name", "modified_at", "size_bytes", "content"),
    "user_accounts": ("id", "realm"),
    "activity_logs": ("id", "source_db"),
    "change_messages": ("topic", "partition", "offset", "timestamp", "key", "value"),
    "search_requests": ("request_id", "endpoint"),
}
# To simulate skew, about a third of the rows get the first row's value in each of these columns.
SKEWED_COLUMNS = {
    "papers": ("categories", "published", "abstract"),
    "paper_authors": ("paper_id", "name", "affiliation"),
    "paper_versions": ("paper_id", "created"),
    "user_accounts": ("external_uid",),
    "forum_posts": ("external_uid", "original_name"),
    "stored_files": ("content", "owner_id"),
    "activity_logs": ("user_id",),
    "stage_runs": ("run_id", "created_at"),
    "companies": ("name", "cluster", "vector"),
    "impact_measures": ("paper_id",),
    "search_phrases": ("query_text",),
    "mail_events": ("campaign_id", "email"),
}
NOON = datetime(2025, 11, 20, 12)
# 02:30 does not exist on this date in time zones that observe US daylight saving time.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 999_999)


def build_harvest_page(*records: str) -> bytes:
    body = f"<ListRecords>{''.join(records)}</ListRecords>"
    return f'<?xml version="1.0"?>\n<OAI-PMH xmlns="urn:example">{body}</OAI-PMH>\n'.encode()


def record(preprint: str, datestamp: str = "2025-10-22") -> str:
    header = f"<header><datestamp>{datestamp}</datestamp></header>"
    return (
        f"<record>{header}<metadata><preprint>{preprint}</preprint></metadata></record>"
    )


def build_feed_page(*entries: tuple[str, str]) -> bytes:
    body = "".join(
        f"<entry><id>{id_}</id><updated>{ts}</updated></entry>" for id_, ts in entries
    )
    return f"<feed><id>own</id>{body}</feed>".encode()


def envelope(op: str, row: dict | None) -> bytes:
    return json.dumps(
        {"payload": {"op": op, "before" if op == "d" else "after": row}}
    ).encode()


_HARVEST_PAGE = build_harvest_page(
    "<record><header status='deleted'><datestamp>2025-10-22</datestamp></header></record>",
    record("<id>0704.0010</id><title> a &lt;b&gt; <![CDATA[&c]]>\n</title><comments/>"),
    record(
        "<id>0704.0010</id><created>2025-02-30</created><submitter>Late</submitter>"
    ),
    record("<id></id><title>No id</title>", "2025-10-23T23:59:59Z"),
    record(""),
    record(
        "<id>odd </id><title>T</title><abstract> </abstract><authors><author/>"
        "<author><keyname>\u3000Ng\n</keyname><forenames> </forenames><affiliation/></author>"
        "<author><forenames>Ng</forenames><affiliation>B</affiliation></author>"
        "<author><keyname>Two</keyname><affiliation>A</affiliation><affiliation>Z</affiliation>"
        "</author></authors>"
        "<version/><version version=''><date>2025-03-09T02:30:00Z</date></version>"
        "<version version='v2'><date>2025-10-21 08:00:00</date></version>",
        "2025-1-22",
    ),
)
_ACCENTED_PAGE = build_harvest_page(
    record("<id>accented</id><title>Café</title>")
).decode()
_FEED_PAGE = build_feed_page(
    ("http://x.example/abs/odd", "2025-10-21T00:00:00Z"),
    ("http://x.example/abs/oddv07", "2025-10-21T00:00:00Z"),
    ("http://x.example/abs/oddv07", "2025-10-21T00:00:00Z"),
    ("http://x.example/abs/oddv1", "2025-10-20T23:59:59Z"),
    ("http://x.example/abs/solv-int/abs/9v", "2025-10-22T00:00:00Z"),
    ("http://x.example/pdf/oddv1", "2025-10-22T00:00:00Z"),
    ("http://x.example/abs/oddv3", "2025-10-22T24:00:00Z"),
)
_FILES = {
    "harvest/odd.xml": _HARVEST_PAGE,
    "harvest/cut.xml": _HARVEST_PAGE[:-30],
    "harvest/trailing.xml": _HARVEST_PAGE + b"503",
    "harvest/twice.xml": _HARVEST_PAGE + _HARVEST_PAGE,
    "harvest/bytes.xml": _HARVEST_PAGE.replace(b"Late", b"L\xfft"),
    "harvest/unreadable.xml": None,
    **{
        f"harvest/{encoding}.xml": _ACCENTED_PAGE.replace(
            '"1.0"', f'"1.0" encoding="{encoding}"'
        ).encode(encoding)
        for encoding in ("ISO-8859-1", "windows-1252", "UTF-16")
    },
    "harvest/marked.xml": _ACCENTED_PAGE.encode("utf-8-sig"),
    "harvest/half-character.xml": _ACCENTED_PAGE.encode("utf-16")[:-21],
    "harvest/quoted-end.xml": build_harvest_page(
        record(
            "<id>quoted</id><!-- </OAI-PMH> --><title><![CDATA[</OAI-PMH> <a:b>]]></title>"
        )
    )
    + b"<!-- done -->",
    "harvest/trailing-data.xml": _HARVEST_PAGE + b"<![CDATA[]]>",
    "harvest/prefixed.xml": re.sub(
        rb"<(/?)(?=\w)", rb"<\1oai:", _ACCENTED_PAGE.encode()
    ).replace(b"xmlns=", b"xmlns:oai="),
    "feed/odd/deeper/a.xml": _FEED_PAGE,
    "storage/quoted.json": b'{"used_disk_gb": "1", "free_disk_gb": 2}',
    "storage/list.json": b'[{"used_disk_gb": 1, "free_disk_gb": 2}]',
    "storage/trailing.json": b'{"used_disk_gb": 1, "free_disk_gb": 2} oops',
    "storage/halves.json": b'{"used_disk_gb": 2.5, "free_disk_gb": 1e2}',
    **{
        f"uploads/{name}": b"\x00\xff"
        for name in ("A.V2.CSV", "a.v2.csv", "..csv", "csv", "x.")
    },
    "uploads/.hidden.json": b"",
    "uploads/_a b%20#?.txt": b"odd name",
    "uploads/gone.pdf": None,
}
_DETAILS = (
    '{"search_query": [7], "query_id": ""}',
    '{"search_query": {"0": "a"}, "query_id": 0}',
    '{"search_query": [["a"]]}',
    '{"search_query": "9999\\n", "query_id": "", "ml_response": {"title": ""}}',
    '{"search_query": ["a"], "query_id": ""} trailing',
    '[{"search_query": ["a"]}]',
    '{"search_query":["dup"],"x":1,"x":2}',
    '{"search_query":["inj"]},"end of document"',
    '"search_query"',
    '{"ml_response": "{\\"title\\": \\"t\\"} trailing", "bucket": "RAW"}',
)
_RECOMMENDATION_EVENT = {"action": "ai_recommendation", "hash_id": "outer"}
_CHANGES = (
    ("postgres.public.files", b"503 retry"),
    ("postgres.public.files", b"null"),
    (
        "postgres.public.files",
        b'{"payload": {"op": "c", "after": {"id": 1, "title": "\xff"}}}',
    ),
    ("postgres.public.files", b'{"payload": {"after": [1]}}'),
    (
        "postgres.public.files",
        envelope("D", {"id": 900, "title": "\u3000", "content": None}),
    ),
    ("postgres.public.files", envelope("d", None)),
    (
        "postgres.public.logs",
        envelope("c", {**_RECOMMENDATION_EVENT, "details": {"ml_response": "[1]"}}),
    ),
    ("postgres.public.logs", envelope("u", {**_RECOMMENDATION_EVENT, "details": "{}"})),
)
_RAMP = [float(i) for i in range(100)]
_VECTORS = (
    _RAMP,
    [x * 1e-3 for x in _RAMP],
    [0.0] * 100,
    [None, *_RAMP[1:]],
    [math.nan, *_RAMP[1:]],
    [-math.inf, *_RAMP[1:]],
    [],
)
_CAPITAL_AMOUNTS = (1234566.5, 1234567.5, -1500.0, 0.0, math.nan, math.inf, 1e15)

EDGE_CASE_ROWS = {
    "papers": [
        (
            "odd",
            "  Café's ÉLAN_2 the\n",
            "漢字",
            None,
            date(2025, 3, 9),
            "\u00a0quanta\tquanta x",
        ),
        ("odd ", "Collides once trimmed", "", None, date(2024, 1, 7), " "),
        (" odd", None, "Untitled"),
        ("blank", "", " of the "),
    ],
    "paper_authors": [
        (900_001, "odd", "Ng\u00a0\nWei ", ""),
        (900_002, "odd", "Ng Wei", None),
        (900_003, "odd", "\u3000", "B"),
        (900_004, "odd", "\U00020000", "B"),
        (900_005, "odd", "Ａ", "b"),
        (900_006, "odd ", "\nAa", "B"),
    ],
    "paper_versions": [
        (900_001, "odd", " v9", DST_GAP_TIMESTAMP),
        (900_002, "odd", "v10", DST_GAP_TIMESTAMP),
        (900_003, "odd ", "v11", None),
        (900_004, "odd ", None, datetime(2024, 1, 7)),
    ],
    "landed_files": [
        (*path.rsplit("/", 1), NOON, len(content or b""), content)
        for path, content in _FILES.items()
    ],
    "user_accounts": [
        (900_001, "forum", 77, None, "first@mail.example"),
        (900_002, "forum", 77, "Second", "second@mail.example"),
        (900_003, "store", 77, "Old", None, False),
        (900_004, "store", 77, None, None, None),
    ],
    "forum_posts": [
        (900_000 + i, path.removeprefix("uploads/"), 77)
        for i, path in enumerate(_FILES)
    ],
    "stored_files": [
        (
            900_001,
            "a",
            None,
            "csv",
            2**40,
            3,
            900_003,
            77,
            None,
            "\u2003",
            DST_GAP_TIMESTAMP,
            NOON,
        ),
        (
            900_002,
            "a",
            None,
            "csv",
            1023,
            3,
            900_003,
            77,
            None,
            " a ",
            None,
            DST_GAP_TIMESTAMP,
        ),
    ],
    "activity_logs": [
        (
            900_000 + 100 * i + j,
            None,
            action,
            details,
            datetime(2025, 5, 5),
            None,
            "odd",
        )
        for i, action in enumerate(("full_search", "full_search_ai", "preview_file"))
        for j, details in enumerate(_DETAILS)
    ],
    "stage_runs": [
        (
            900_001,
            "odd",
            "a",
            None,
            2**31 - 1,
            1.5,
            "s",
            None,
            datetime(2025, 9, 30, 23, 59, 59),
        ),
        (900_002, "odd", "b", None, 2**31 - 1, None, "S", None, datetime(2026, 1, 1)),
    ],
    "change_messages": [
        (topic, 99, offset, datetime(2025, 12, 8), None, value)
        for offset, (topic, value) in enumerate(_CHANGES)
    ],
    "companies": [
        {
            "company_id": f"odd{i}",
            "name": "Odd一Co 二三",
            "capital": capital,
            "vector": vector,
        }
        for i, (capital, vector) in enumerate(zip(_CAPITAL_AMOUNTS, _VECTORS))
    ],
    "search_requests": [
        (900_001, "papers", "CAFÉ'S caf"),
        (900_002, "companies", "Odd一Co 二三", -1, None, 0, 0, 1.0),
        (900_003, "companies", "odd", 2**31 - 1),
        (900_004, "recommend", "一 nothing"),
        *(
            {"request_id": -i, "endpoint": "knn", "vector": v}
            for i, v in enumerate(_VECTORS, 1)
        ),
    ],
}


def write_ragged_tables(source_dir: str, target_dir: str) -> None:
    """Copy the input tables, injecting skewed values, random nulls and `EDGE_CASE_ROWS`."""
    rand = random.Random(7).random
    for name in SCHEMAS:
        table = pq.read_table(input_path(source_dir, name))
        rows = table.to_pylist()
        columns = table.column_names
        for row in rows[1:]:
            for column in columns:
                if column in SKEWED_COLUMNS.get(name, ()) and rand() < 1 / 3:
                    row[column] = rows[0][column]
                elif (
                    column not in NON_NULLABLE_COLUMNS.get(name, columns[:1])
                    and rand() < NULL_RATE
                ):
                    row[column] = None
        for row in EDGE_CASE_ROWS.get(name, ()):
            rows.append(row if isinstance(row, dict) else dict(zip(columns, row)))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), input_path(target_dir, name)
        )


def write_empty_tables(source_dir: str, target_dir: str) -> None:
    """Write an empty copy of each input table, preserving its schema."""
    for name in SCHEMAS:
        schema = pq.read_schema(input_path(source_dir, name))
        pq.write_table(schema.empty_table(), input_path(target_dir, name))

"""Parse landed files: OAI-PMH harvest pages, Atom feeds and JSON disk readings.

Each parser takes a batch or streaming DataFrame with one row per landed file. Files are parsed
in full against a declared schema, because a truncated download must produce no rows rather than
a partial set of records.
"""

import codecs
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions import variants
from quirelake.functions.arrays import let
from quirelake.functions.dates import leading_date, utc_instant

HARVEST_FOLDER = "harvest"
FEED_FOLDER = "feed"
STORAGE_FOLDER = "storage"

HARVEST_PAGE_SCHEMA = """
    ListRecords struct<record: array<struct<
        header: struct<datestamp: string>,
        metadata: struct<`{element}`: struct<
            id: string, title: string, abstract: string, created: string, categories: string,
            submitter: string, comments: string, `journal-ref`: string, `report-no`: string,
            authors: struct<author: array<struct<
                keyname: string, forenames: string, affiliation: array<string>>>>,
            version: array<struct<_version: string, date: string>>>>>>>"""
FEED_PAGE_SCHEMA = """
    entry array<struct<id: string, updated: string, author: array<struct<name: string>>>>"""
READING_SCHEMA = "struct<used_disk_gb: variant, free_disk_gb: variant>"

# CDATA sections, comments and processing instructions, whose contents must not be parsed as tags.
_NON_ELEMENT_MARKUP_PATTERN = r"!\[CDATA\[.*?\]\]>|!--.*?-->|\?.*?\?>"
_XML_ENCODING_PATTERN = r"""\A<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
_UTF16_BOMS = (codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)


def parse_harvest_records(landed_df: DataFrame, element: str = "preprint") -> DataFrame:
    """Return one row per harvested record that has metadata in the format named by `element`.

    Sorting by (modified_at, file_name, position) gives the harvest order. Text is preserved
    verbatim; `authors` and `versions` remain nested.
    """
    schema = HARVEST_PAGE_SCHEMA.format(element=element)
    records = _parse_xml_page(
        "OAI-PMH", schema, lambda page: page["ListRecords"]["record"]
    )
    paper = F.col("record")["metadata"][element]
    return (
        landed_df.filter(F.col("folder") == HARVEST_FOLDER)
        .select(
            "modified_at",
            "file_name",
            F.posexplode(records).alias("position", "record"),
        )
        .filter(paper.isNotNull())
        .select(
            "modified_at",
            "file_name",
            "position",
            paper["id"].alias("id"),
            paper["title"].alias("title"),
            paper["abstract"].alias("abstract"),
            leading_date(F.col("record.header.datestamp")).alias("updated"),
            leading_date(paper["created"]).alias("published"),
            paper["categories"].alias("categories"),
            paper["submitter"].alias("submitter"),
            paper["comments"].alias("comments"),
            paper["journal-ref"].alias("journal_ref"),
            paper["report-no"].alias("report_no"),
            paper["authors"]["author"].alias("authors"),
            paper["version"].alias("versions"),
        )
    )


def parse_feed_entries(landed_df: DataFrame) -> DataFrame:
    """Return one row per feed entry, using the page's feed subdirectory as its category."""
    entries = _parse_xml_page("feed", FEED_PAGE_SCHEMA, lambda page: page["entry"])
    return (
        landed_df.filter(F.col("folder").startswith(f"{FEED_FOLDER}/"))
        .select("folder", "file_name", F.posexplode(entries).alias("position", "entry"))
        .select(
            F.substr("folder", F.lit(len(FEED_FOLDER) + 2)).alias("category"),
            "file_name",
            "position",
            F.col("entry.id").alias("entry_id"),
            utc_instant(F.col("entry.updated")).alias("updated"),
            F.coalesce(F.array_compact("entry.author.name"), F.array()).alias(
                "authors"
            ),
        )
    )


def parse_storage_readings(landed_df: DataFrame) -> DataFrame:
    """Return one row per disk reading with numeric values for both used and free gigabytes."""
    variants.allow_duplicate_json_keys(landed_df.sparkSession)
    reading = variants.parse_json(variants.decode_utf8(F.col("content"))).try_cast(
        READING_SCHEMA
    )
    return (
        landed_df.filter(F.col("folder") == STORAGE_FOLDER)
        .select("file_name", "modified_at", F.inline(F.array(reading)))
        .select(
            "file_name",
            F.col("modified_at").alias("read_at"),
            variants.as_number(F.col("used_disk_gb")).alias("used_disk_gb"),
            variants.as_number(F.col("free_disk_gb")).alias("free_disk_gb"),
        )
        .dropna(subset=["used_disk_gb", "free_disk_gb"])
    )


def find_failed_fetches(landed_df: DataFrame) -> DataFrame:
    """Return unparseable pages and readings with a failure reason, so they can be refetched."""
    variants.allow_duplicate_json_keys(landed_df.sparkSession)
    folder = F.col("folder")
    content = F.col("content")
    is_harvest = folder == HARVEST_FOLDER
    is_feed = folder.startswith(f"{FEED_FOLDER}/")

    def is_well_formed_xml(root: str) -> Column:
        return _parse_xml_page(root, "unused string", lambda _: F.lit(True)).isNotNull()

    is_well_formed = (
        F.when(is_harvest, is_well_formed_xml("OAI-PMH"))
        .when(is_feed, is_well_formed_xml("feed"))
        .otherwise(variants.parse_json(variants.decode_utf8(content)).isNotNull())
    )
    reason = (
        F.when(content.isNull(), "unreadable")
        .when(F.length(content) == 0, "empty")
        .when(~is_well_formed, "malformed")
    )
    fetched_df = landed_df.filter(is_harvest | is_feed | (folder == STORAGE_FOLDER))
    reasons = F.explode(F.array_compact(F.array(reason))).alias("reason")
    return fetched_df.select("folder", "file_name", "modified_at", reasons)


def _parse_xml_page(
    root: str, schema: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse a file's XML and apply `extract`, returning null if the XML is malformed.

    Namespace prefixes are stripped so that elements are matched by local name.
    """

    def parse(text: Column) -> Column:
        options = {
            "ignoreSurroundingSpaces": "false",
            "columnNameOfCorruptRecord": "_malformed",
        }
        page = F.from_xml(text, f"{schema}, _malformed string", options)
        extracted = let(
            page, lambda parsed: F.when(parsed["_malformed"].isNull(), extract(parsed))
        )
        return F.when(_ends_with_root(text, root), extracted)

    prefix_pattern = rf"(?s)<(?:({_NON_ELEMENT_MARKUP_PATTERN})|(/?)[^\s<>/:!?]++:)"
    return let(
        F.regexp_replace(_decode_xml(F.col("content")), prefix_pattern, "<$1$2"), parse
    )


def _ends_with_root(text: Column, root: str) -> Column:
    """Check that no significant content follows the root element, as Spark's parser stops there."""

    def check(markup: Column) -> Column:
        tags = F.regexp_extract_all(
            markup, F.lit(rf"<(/?){root}(?:\s[^>]*)?(?<!/)>"), 1
        )
        # The depth becomes null if any matched tag follows the root's closing tag.
        depth = F.aggregate(
            F.slice(tags, 2, 2**30),
            F.lit(1),
            lambda depth, slash: F.when(
                depth > 0, depth + F.when(slash == "/", -1).otherwise(1)
            ),
        )
        ends_with_closing_tag = markup.rlike(rf"</{root}\s*>[ \t\r\n]*\z")
        return depth + ends_with_closing_tag.cast("int") > 0

    return let(
        F.regexp_replace(
            text, rf"(?s)<(?=!(\[)|)(?:{_NON_ELEMENT_MARKUP_PATTERN})", "$1"
        ),
        check,
    )


def _decode_xml(content: Column) -> Column:
    """Decode XML using its BOM or declared encoding (default UTF-8), returning null on failure."""
    header = F.make_valid_utf8(F.substring(content, 1, 200).cast("string"))
    declared = F.upper(F.regexp_extract(header, _XML_ENCODING_PATTERN, 1))
    encoding = F.when(
        F.substring(content, 1, 2).isin(*_UTF16_BOMS), "UTF-16"
    ).otherwise(declared)
    is_utf8 = encoding.isin("", "UTF-8")

    def decode(data: bytes | None, encoding_name: str | None) -> str | None:
        with suppress(LookupError, ValueError):
            return data and data.decode(encoding_name)

    @F.arrow_udf("string")
    def transcode(contents: pa.Array, encodings: pa.Array) -> pa.Array:
        return pa.array(
            map(decode, contents.to_pylist(), encodings.to_pylist()), pa.string()
        )

    utf8_text = F.ltrim(variants.decode_utf8(content), F.lit(codecs.BOM_UTF8.decode()))
    return F.when(is_utf8, utf8_text).otherwise(
        transcode(F.when(~is_utf8, content), encoding)
    )

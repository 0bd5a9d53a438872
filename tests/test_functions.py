"""Edge-case tests for the column functions."""

import math
import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date, datetime

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quirelake.functions import analysis, arrays, dates, text, variants, vectors
from quirelake.functions.stemming import stem
from tests.support import create_df

# Examples from Porter's paper, each followed by its stem after all five steps.
PAPER_EXAMPLES = """
    caresses caress  ponies poni  ties ti  cats cat  feed feed  agreed agre  plastered plaster
    bled bled  motoring motor  sing sing  conflated conflat  troubled troubl  sized size
    hopping hop  tanned tan  falling fall  hissing hiss  fizzed fizz  failing fail  filing file
    happy happi  sky sky  relational relat  rational ration  digitizer digit  predication predic
    hopefulness hope  triplicate triplic  formative form  revival reviv  adoption adopt
    replacement replac  probate probat  rate rate  cease ceas  controll control  roll roll
    generalizations gener  oscillators oscil
""".split()
SUFFIXES = """
    s es ed ing y e l ational tional enci anci izer alli entli eli ousli ization ation ator alism
    iveness fulness aliti iviti biliti icate ative alize iciti ical ful ness al ance er ic able
    ant ement ent sion ion ou ism ate iti ive ize
""".split()


def check(spark, dtype, column_fn, cases):
    """Assert that `column_fn` maps each case's input, of type `dtype`, to its expected value."""
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    df = create_df(spark, f"value {dtype}", [(value,) for value, _ in cases])
    results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
    assert results == [expected for _, expected in cases]


def test_stemmer_matches_published_examples():
    assert [stem(word) for word in PAPER_EXAMPLES[::2]] == PAPER_EXAMPLES[1::2]


@pytest.mark.parametrize("word", ["is", "cafés", "3ds", "Cats", ""])
def test_stemmer_leaves_unsupported_words_unchanged(word):
    assert stem(word) == word


# Porter's rules match a suffix even when it is the entire word; SQLite's stemmer does not.
BARE_ENDINGS = {"eed": "eed", "ies": "i", "sses": "ss"}


def test_stemmer_follows_porter_rules_for_suffix_only_words():
    assert {word: stem(word) for word in BARE_ENDINGS} == BARE_ENDINGS


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    root=st.text("aeioucdlnrstwz", min_size=3, max_size=8),
    suffixes=st.lists(st.sampled_from(SUFFIXES), max_size=3),
)
def test_stemmer_matches_sqlite(root, suffixes):
    word = root + "".join(suffixes)
    assume(word not in BARE_ENDINGS)
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE VIRTUAL TABLE texts USING fts5(text, tokenize = porter)")
        conn.execute("CREATE VIRTUAL TABLE terms USING fts5vocab(texts, row)")
        conn.execute("INSERT INTO texts VALUES (?)", [word])
        assert conn.execute("SELECT term FROM terms").fetchall() == [(stem(word),)]


def test_english_terms(spark):
    cases = {
        "The Galaxy's RINGS, o'shea's": ["galaxi", "ring", "o", "shea"],
        "Élodrins 3D x_y undefined": ["élodrins", "3d", "x", "y", "undefin"],
        "of the": [],
        None: [],
    }
    check(spark, "string", analysis.english_terms, cases)


def test_han_latin_terms(spark):
    cases = {
        "台灣電力、水 ACME-3d公司": [
            "台灣",
            "灣電",
            "電力",
            "水",
            "acme",
            "3d",
            "公司",
        ],
        "\U00020000一 café": ["\U00020000一", "caf"],
        None: [],
    }
    check(spark, "string", analysis.han_latin_terms, cases)


def test_term_counts(spark):
    term_lists = [[], ["a"], list("banana"), ["", "", "b"]]
    cases = [(terms, sorted(Counter(terms).items())) for terms in term_lists]
    check(spark, "array<string>", arrays.term_counts, cases)


def test_whitespace_normalization(spark):
    check(
        spark,
        "string",
        text.squeeze,
        {"\u3000Ng \n\xa0Wei\t": "Ng Wei", " ": "", None: None},
    )
    check(
        spark,
        "string",
        text.strip,
        {"\u2003a \n b\x85": "a \n b", "\u200ba": "\u200ba"},
    )


def test_categories(spark):
    check(spark, "string", text.primary_category, {"\nb a": "b", " ": "(unknown)"})
    cases = {"a\txx.YY a A": "Alpha/xx.YY/Alpha/A", " ": "", None: None}
    check(
        spark,
        "string",
        lambda codes: text.category_labels(codes, {"a": "Alpha"}),
        cases,
    )
    check(
        spark, "string", lambda codes: text.category_labels(codes, {}), {"a b": "a/b"}
    )


def test_currency(spark):
    cases = {1234566.5: "NT$1,234,566", 1.5: "NT$2", -1500.0: "NT$-1,500", -0.4: "NT$0"}
    check(
        spark,
        "double",
        text.currency,
        cases | {math.nan: None, math.inf: None, None: None},
    )


def test_date_parsing_is_strict(spark):
    invalid_cases = dict.fromkeys(
        ["2025-02-30", "2025-1-2", " 2025-01-02", "0000-01-01", "", None]
    )
    check(
        spark,
        "string",
        dates.leading_date,
        {"2025-01-02junk": date(2025, 1, 2), **invalid_cases},
    )
    timestamp_cases = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00Z\n": None,
        "2025-03-09T02:30:60Z": None,
        "2025-03-09T02:30:00+01:00": None,
    }
    check(spark, "string", dates.utc_instant, timestamp_cases | invalid_cases)


def test_lag_rounds_down(spark):
    cases = {
        datetime(2024, 1, 1, 10): -1,
        datetime(2024, 1, 1): 0,
        datetime(2023, 12, 30, 1): 1,
    }
    published = F.lit(date(2024, 1, 1))
    check(
        spark, "timestamp_ntz", lambda ts: dates.whole_days_until(ts, published), cases
    )


def test_weeks_run_from_monday_to_sunday(spark):
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    check(spark, "date", dates.week_start, {sunday: date(2024, 1, 1), monday: monday})
    check(spark, "date", dates.week_end, {sunday: sunday, monday: date(2024, 1, 14)})


def test_local_date_rolls_over_at_local_midnight(spark):
    cases = {
        datetime(2024, 1, 1, 16): "2024-01-02",
        datetime(2024, 1, 1, 15, 59): "2024-01-01",
    }
    check(spark, "timestamp_ntz", lambda ts: dates.date_text(ts, "Asia/Taipei"), cases)


def test_parse_json_requires_single_complete_value(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        "not-json",
        "503 retry",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a":',
        "",
        " ",
        None,
    ]
    cases = {
        ' {"event": "ok"}\n': '{"event":"ok"}',
        "null": "null",
        **dict.fromkeys(malformed),
    }
    check(spark, "string", lambda value: F.to_json(variants.parse_json(value)), cases)


def test_is_valid_vector(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    cases = [
        ([0.0, -1e-300], True),
        ([1e300, 1e300], True),
        *((v, False) for v in invalid_vectors),
    ]
    check(
        spark, "array<double>", lambda vector: vectors.is_valid_vector(vector, 2), cases
    )

"""Pseudonymize PII with keyed, format-preserving permutations.

Spark extracts the candidate matches and substitutes their replacements, so only the matches are
sent to Python. The mapping is deterministic across documents and needs no lookup table.
"""

import re
from collections.abc import Callable, Collection
from datetime import date
from string import ascii_lowercase, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelake.llm.feistel import Permutation

ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
# Key names that indicate a credential, and prefixes of common access token formats.
SECRET_NAMES = (
    "token",
    "secret",
    "password",
    "passwd",
    "api[_-]?key",
    "access[_-]?key",
)
SECRET_PREFIXES = ("AKIA", "ASIA", "gh[pousr]_", "sk-", "[sr]k_live_", "xox[abps]-")

_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_START = "(?<![0-9A-Za-z])(?<![0-9][.])"
_END = "(?![0-9A-Za-z])(?![.][0-9])"
_SECRET_PREFIX_PATTERN = (
    f"""(?:(?i:{"|".join(SECRET_NAMES)})["']? {{0,3}}[:=] {{0,3}}["']?"""
    f"|(?<![0-9A-Za-z])(?:{'|'.join(SECRET_PREFIXES)}))"
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _permute_email(value: str, cycle: Permutation) -> str:
    """Permute the local part and domain separately, so equal domains get equal pseudonyms."""
    local_part, domain = value.split("@")
    domain, tld = domain.rsplit(".", 1)
    alphabets = (digits, ascii_lowercase, ACCENTED)
    local_part = cycle.characters(local_part, alphabets, "name")
    return f"{local_part}@{cycle.characters(domain, alphabets, 'host')}.{tld}"


def _luhn_sum(number: str) -> int:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _permute_card(value: str, cycle: Permutation) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the check digit."""
    if _luhn_sum(_extract_digits(value)):
        return None
    payload = value[0] + cycle.characters(value[1:-1], [digits], f"card {value[0]}")
    return payload + str(-_luhn_sum(_extract_digits(payload) + "0") % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in account.replace(" ", "") + country)
    return f"{98 - int(number) * 100 % 97:02d}"


def _permute_iban(value: str, cycle: Permutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = cycle.characters(account, (digits, ascii_lowercase), f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_ssn(value: str, cycle: Permutation) -> str | None:
    if not _is_ssn(value):
        return None
    while not _is_ssn(value := cycle.characters(value, [digits], "ssn")):
        pass
    return value


def _permute_phone(value: str, cycle: Permutation) -> str | None:
    """Permute a phone number, keeping a leading "+" and the world zone digit that follows it."""
    if not 8 <= len(_extract_digits(value)) <= 15:
        return None
    prefix_len = 2 if value.startswith("+") else 0
    return value[:prefix_len] + cycle.characters(value[prefix_len:], [digits], "phone")


def _permute_ipv4(value: str, cycle: Permutation) -> str | None:
    octets = value.split(".")
    ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(int(octet) not in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(map(str, cycle.choices(list(map(int, octets)), ranges, "ipv4")))


def _permute_date(value: str, cycle: Permutation) -> str | None:
    separator = re.search("[^0-9]", value)[0]
    field_order = {"-": "Ymd", ".": "dmY", "/": "mdY"}[separator]
    parts = dict(zip(field_order, map(int, value.split(separator))))
    try:
        ordinal = date(parts["Y"], parts["m"], parts["d"]).toordinal()
    except ValueError:
        return None
    ordinal_range = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
    (ordinal,) = cycle.choices([ordinal], [ordinal_range], "date")
    return date.fromordinal(ordinal).strftime(
        separator.join(f"%{part}" for part in field_order)
    )


def _permute_secret(value: str, cycle: Permutation) -> str | None:
    """Permute a secret, preserving hex format. Values with no digits are skipped as identifiers."""
    prefix_len = re.match(_SECRET_PREFIX_PATTERN, value).end()
    if not _extract_digits(value[prefix_len:]):
        return None
    alphabets = (digits, ascii_lowercase[:6], ascii_lowercase[6:])
    return value[:prefix_len] + cycle.characters(
        value[prefix_len:], alphabets, "secret"
    )


class PiiType(NamedTuple):
    """A Java- and Python-compatible regex, and a pseudonym function (None for invalid matches)."""

    pattern: str
    pseudonym: Callable[[str, Permutation], str | None]


def _build_number_pattern(*patterns: str) -> str:
    return f"{_START}(?:{'|'.join(patterns)}){_END}".replace(r"\d", "[0-9]")


PII_TYPES = {
    "email": PiiType(
        f"(?<![0-9{_LETTER}])[0-9{_LETTER}][0-9{_LETTER}._%+-]{{0,63}}+"
        f"@(?:[0-9{_LETTER}-]{{1,63}}[.]){{1,8}}[A-Za-z]{{2,24}}",
        _permute_email,
    ),
    "secret": PiiType(
        f"{_SECRET_PREFIX_PATTERN}[0-9A-Za-z_+/-]{{16,2048}}", _permute_secret
    ),
    "iban": PiiType(
        _build_number_pattern(
            r"[A-Z]{2}\d{2}[0-9A-Z]{11,30}",
            r"[A-Z]{2}\d{2}(?: [0-9A-Z]{4}){2}(?: \d{4}){1,5}(?: \d{1,3})?",
        ),
        _permute_iban,
    ),
    "card": PiiType(
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        _permute_card,
    ),
    "ssn": PiiType(_build_number_pattern(r"\d{3}-\d{2}-\d{4}"), _permute_ssn),
    "ipv4": PiiType(_build_number_pattern(r"\d{1,3}(?:[.]\d{1,3}){3}"), _permute_ipv4),
    "date": PiiType(
        _build_number_pattern(
            r"(?:19|20)\d\d-\d\d-\d\d", r"(?:\d\d[.]\d\d[.]|\d\d/\d\d/)(?:19|20)\d\d"
        ),
        _permute_date,
    ),
    "phone": PiiType(
        _build_number_pattern(
            r"(?:[+]1[ .-]?)?(?:[(]\d{3}[)] ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"[+]1 \d{3} \d{3} \d{4}",
            r"[+][1-9](?:[ -]?[(]?\d[)]?){7,14}(?<=\d)",
        ),
        _permute_phone,
    ),
}


def pseudonymize(
    docs: DataFrame, key: bytes, pii_types: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Pseudonymize the PII in `text`, and list the type of each replacement in `replaced`.

    A pseudonym keeps the length and punctuation of the original and passes the same validation:
    card and IBAN check digits, SSN and IPv4 ranges, and calendar dates from 1900 to 2099. Dates
    are year-month-day, day.month.year or month/day/year. Invalid matches and null text are left
    unchanged. Rows are processed independently. Other columns pass through, except that an
    existing `replaced` column is overwritten.
    """
    return _permute_pii(docs, Permutation(key), pii_types)


def reidentify(
    docs: DataFrame, key: bytes, pii_types: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and PII types."""
    return _permute_pii(docs, Permutation(key, steps=-1), pii_types)


def _permute_pii(
    docs: DataFrame, cycle: Permutation, pii_types: Collection[str]
) -> DataFrame:
    if not cycle.key or not pii_types or set(pii_types) - set(PII_TYPES):
        raise ValueError(f"pass a key and some of the kinds {', '.join(PII_TYPES)}")
    selected_types = {
        name: spec for name, spec in PII_TYPES.items() if name in pii_types
    }
    pattern = "|".join(spec.pattern for spec in selected_types.values())

    def get_replacement(value: str) -> tuple[str | None, str]:
        for name, spec in selected_types.items():
            if re.fullmatch(spec.pattern, value) and (
                pseudonym := spec.pseudonym(value, cycle)
            ):
                return name, pseudonym
        return None, value

    def replace_all(matches: pa.Array) -> pa.Array:
        lookup = {
            value: get_replacement(value)
            for value in matches.flatten().unique().to_pylist()
        }
        rows = [
            [lookup[value] for value in values or ()] for values in matches.to_pylist()
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
        )

    text = F.col("text").cast("string")
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    replace_udf = F.arrow_udf(replace_all, "array<struct<kind: string, value: string>>")
    segments = F.zip_with(
        F.split(text, pattern),
        F.col("replaced.value"),
        lambda a, b: F.concat_ws("", a, b),
    )
    replaced_text = F.when(
        F.size("replaced") > 0, F.array_join(segments, "")
    ).otherwise(text)
    return docs.withColumn("replaced", replace_udf(candidates)).withColumns(
        {"text": replaced_text, "replaced": F.array_compact("replaced.kind")}
    )

"""String helpers for whitespace, category codes, hash keys and display formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quirelake.functions.vectors import is_finite

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN_CATEGORY = "(unknown)"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def category_codes(categories: Column) -> Column:
    """Split a whitespace-separated category list into codes, preserving order."""
    return F.regexp_extract_all(categories, F.lit(r"(?U)\S+"), 0)


def primary_category(categories: Column) -> Column:
    """Return the first category code, or '(unknown)' if there is none."""
    return F.coalesce(
        F.regexp_substr(categories, F.lit(r"(?U)\S+")), F.lit(UNKNOWN_CATEGORY)
    )


def category_labels(categories: Column, labels: Mapping[str, str]) -> Column:
    """Map category codes to labels and join them with '/'. Unmapped codes are kept as is."""
    codes = category_codes(categories)
    if labels:
        lookup = F.create_map(
            *(F.lit(text) for pair in labels.items() for text in pair)
        )
        codes = F.transform(
            codes, lambda code: F.coalesce(F.try_element_at(lookup, code), code)
        )
    return F.array_join(codes, "/")


def hash_key(*values: Column) -> Column:
    """Return the SHA-256 hex digest of the values joined by '_'. Nulls become empty strings."""
    parts = (F.coalesce(value.cast("string"), F.lit("")) for value in values)
    return F.sha2(F.concat_ws("_", *parts), 256)


def currency(amount: Column, symbol: str = "NT$") -> Column:
    """Format an amount as whole currency units with thousands separators.

    Rounds half to even and returns null for non-finite amounts.
    """
    return F.when(
        is_finite(amount), F.concat(F.lit(symbol), F.format_number(F.bround(amount), 0))
    )

"""Column functions for whitespace cleanup, name normalization, number parsing and charset decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    try_validate_utf8,
    upper,
    when,
)

# Unicode whitespace. Java's \s and Spark's trim both miss the non-breaking space, which is common in the source pages.
WHITE_SPACE = (
    r"[ \t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def collapse_white_space(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # Single spaces between words need no replacement, and skipping them avoids most of the work.
    return trim(
        regexp_replace(
            text, rf"(?: (?![!-~])|[^ -~](?<={WHITE_SPACE})){WHITE_SPACE}*+", " "
        )
    )


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive ASCII spaces into a single space and trim both ends."""
    return trim(regexp_replace(text, "  +", " "))


def last_characters(text: Column, n: int) -> Column:
    """Return the last ``n`` characters. Slicing bytes first (four per character) avoids scanning the whole string."""
    suffix = substring(text.cast("binary"), -4 * n, 4 * n).cast("string")
    return substring(suffix, -n, n)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``, or null if there is no match."""
    return null_if_empty(regexp_extract(text, pattern, group))


def normalize_station_name(name: Column | str) -> Column:
    """Normalize a station name for comparison by uppercasing it and collapsing spaces."""
    return upper(collapse_spaces(name))


def normalize_train_no(train_no: Column | str = "train_no") -> Column:
    """Strip leading zeros from a train number so that 0042 matches 42; 000 becomes 0."""
    return regexp_replace(train_no, r"(?s)\A0+(?=.)", "")


def to_integer(text: Column | str) -> Column:
    """Parse ``text`` as a 64-bit integer, or null if invalid."""
    return regexp_extract(text, _INTEGER_PATTERN, 0).try_cast("long")


def to_number(text: Column | str) -> Column:
    """Parse ``text`` as a double, or null if invalid. A plain cast would also accept 'nan' and '1d'."""
    return regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")


def detect_charset(body: Column) -> Column:
    """Return 'utf-8' for valid UTF-8, otherwise 'iso-8859-1', which accepts any byte sequence."""
    is_utf8 = is_valid_utf8(body.cast("string"))
    return when(is_utf8, "utf-8").when(body.isNotNull(), "iso-8859-1")


def decode_body(body: Column) -> Column:
    """Decode bytes using the charset :func:`detect_charset` reports. Decoding is lossless and never fails."""
    return coalesce(try_validate_utf8(body.cast("string")), decode(body, "ISO-8859-1"))

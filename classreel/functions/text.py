"""Normalization and parsing of free text from exports and search queries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x{FEFF}]"


def is_filled(text: Column) -> Column:
    """Return true if the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def tidy_whitespace(text: Column) -> Column:
    """Collapse runs of spaces, tabs and line breaks to one space, then trim. Other whitespace is preserved."""
    return trim(regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def strip_blanks(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace and byte order marks, which are common in pasted text."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_digits(text: Column) -> Column:
    """Return true if the text consists only of ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def normalize_digits(text: Column) -> Column:
    """Normalize a numeric id by converting full-width digits to ASCII and stripping leading zeros."""
    return regexp_replace(
        translate(text, "０１２３４５６７８９", "0123456789"), r"\A0+(?=[0-9])", ""
    )


def duration_seconds(duration: Column) -> Column:
    """Parse one to nine digits as seconds. Return null for other formats such as ``12:30``, ``-1`` or ``840.0``."""
    return when(duration.rlike(r"\A[0-9]{1,9}\z"), duration.try_cast("bigint"))


def publication_year(published_at: Column) -> Column:
    """Extract the leading year of an ISO date as a string. Return null for other formats."""
    return when(published_at.rlike(r"\A[0-9]{4}-"), substring(published_at, 1, 4))


def fold_case(text: Column) -> Column:
    """Case-fold text for comparison, including where lowercasing alone is not enough (``ß`` and ``SS``)."""
    return lower(upper(text))


def extract_words(text: Column) -> Column:
    """Tokenize text into words (runs of Unicode letters), preserving their order."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def distinct_words(text: Column) -> Column:
    """Return the distinct case-folded words in the text."""
    return array_distinct(extract_words(fold_case(text)))

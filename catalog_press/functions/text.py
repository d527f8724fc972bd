"""Column expressions for normalizing, checking and tokenizing names and descriptions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    translate,
)

# Placeholder for null values in published output.
NULL_TEXT = "NULL"

# Matches common Chinese characters (CJK Unified Ideographs).
HAN_PATTERN = r"[\u4e00-\u9fff]"


def fill_null_text(value: Column | str) -> Column:
    """Replace null with the string ``NULL`` used in published output."""
    return coalesce(value, lit(NULL_TEXT))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only; ``lower`` would also map letters such as the Kelvin sign to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_missing(text: Column | str) -> Column:
    """Return true for null, the empty string and the string ``NULL``. Whitespace does not count as missing."""
    return fill_null_text(text).isin("", NULL_TEXT)


def is_description(comment: Column | str) -> Column:
    """Return true unless the comment is null, blank or the string ``NULL``."""
    text = fill_null_text(comment)
    return (text != NULL_TEXT) & text.rlike(r"[^ \t\r\n]")


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric terms and single Han characters, preserving order."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(f"[a-z0-9]+|{HAN_PATTERN}"), 0
    )


def words(text: Column | str) -> Column:
    """Tokenize text for ML features into lowercase ASCII words of two or more letters and Han character bigrams."""
    lowercased = ascii_lower(coalesce(text, lit("")))
    return concat(
        regexp_extract_all(lowercased, lit("[a-z]{2,}"), 0),
        regexp_extract_all(lowercased, lit(f"(?=({HAN_PATTERN}{{2}}))"), 1),
    )

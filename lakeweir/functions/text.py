"""Column functions for trimming, cleaning and extracting text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"

# Control, zero-width and separator characters, for use inside a regex character class.
INVISIBLE_CHARS = (
    r"\u0000-\u001F\u007F\u200B-\u200F\u2028\u2029\u202F\u205F\u2060\uFEFF"
)

# Regex matching the characters that each cleaning policy removes.
CLEANING_POLICIES = {
    "non_printable": f"[{INVISIBLE_CHARS}]",
    "word_only": f"[^A-Za-z0-9_ {INVISIBLE_CHARS}]",
}


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def normal_name(text: Column) -> Column:
    """Normalize a column name for comparison by trimming and uppercasing it."""
    return F.upper(trim_whitespace(text))


def is_printable_ascii(text: Column) -> Column:
    """Check whether text contains only printable ASCII. Much faster than searching for invisible characters."""
    return text.rlike(r"\A[ -~]*+\z")


def clean_text(text: Column, policy: str = "non_printable") -> Column:
    """Trim leading and trailing spaces, then remove the characters that ``policy`` disallows.

    ``non_printable`` removes only invisible characters. ``word_only`` keeps those and removes symbols,
    punctuation and non-ASCII letters instead, so it turns ``-12.50`` into ``1250``.
    """
    if policy not in CLEANING_POLICIES:
        raise ValueError(
            f"Unknown cleaning policy {policy!r}; choose from {sorted(CLEANING_POLICIES)}"
        )
    cleaned = F.regexp_replace(F.trim(text), CLEANING_POLICIES[policy], "")
    return (
        F.when(is_printable_ascii(text), F.trim(text)).otherwise(cleaned)
        if policy == "non_printable"
        else cleaned
    )


def extract_after_label(text: Column, label: str) -> Column:
    """Return the trimmed rest of the line after the first ``label``, or null if the label is not found."""
    return F.when(
        text.contains(label),
        trim_whitespace(F.regexp_extract(text, re.escape(label) + r"([^\n]*)", 1)),
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def to_lower_hex(data: Column) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return F.lower(F.hex(data))

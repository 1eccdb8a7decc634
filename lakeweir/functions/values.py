"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim, accept ``2025-1`` as a date and ``yes`` as a boolean. Validation
must be strict, so a string has to match its type's pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

# Maps column contract field types to Spark types.
SPARK_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "bigint": "bigint",
    "decimal": "decimal(18,2)",
    "date": "date",
    "timestamp": "timestamp",
}

# Accepted text format for each non-string field type.
TEXT_PATTERNS = {
    "boolean": r"true|false",
    "bigint": r"-?\d+",
    "decimal": r"-?\d{1,16}(?:\.\d\d?)?",
    "date": _DATE,
    "timestamp": _DATE + r"T\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)",
}

# Types for which a value can match the pattern and still be out of range, such as 30 February.
_RANGE_CHECKED = ("bigint", "date", "timestamp")

_FAST_PATH_DATE = r"[1-9]\d\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"

# Stricter patterns that match only valid values. They exclude rare valid ones such as leap days.
_FAST_PATH_PATTERNS = {
    **TEXT_PATTERNS,
    "bigint": r"-?\d{1,18}+",
    "date": _FAST_PATH_DATE,
    "timestamp": _FAST_PATH_DATE
    + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?(?:Z|[+-]0\d:[0-5]\d)",
}


def _matches_type_pattern(text: Column, field_type: str) -> Column:
    return text.rlike(rf"\A(?:{TEXT_PATTERNS[field_type]})\z")


def try_parse_as(text: Column, field_type: str) -> Column:
    """Parse text as ``field_type``, returning null if it is invalid. Timestamps are truncated to microseconds."""
    if field_type == "string":
        return text
    return F.when(
        _matches_type_pattern(text, field_type), text.try_cast(SPARK_TYPES[field_type])
    )


def is_valid_for_type(text: Column, field_type: str) -> Column:
    """Check whether text can be parsed as ``field_type``. Null is invalid for every type."""
    if field_type == "string" or field_type in _RANGE_CHECKED:
        return try_parse_as(text, field_type).isNotNull()
    return text.isNotNull() & _matches_type_pattern(text, field_type)


def is_valid_for_declared_type(text: Column, field_type: Column) -> Column:
    """Like ``is_valid_for_type``, with the type read from a column. Null, string and unknown types accept any value."""
    is_valid = F.when(field_type.isNull() | (field_type == "string"), True)
    for type_name in TEXT_PATTERNS:
        is_valid = is_valid.when(
            field_type == type_name, is_valid_for_type(text, type_name)
        )
    return is_valid.otherwise(True)


def build_row_pattern(field_types: Column) -> Column:
    """Build the regex for ``matches_row_pattern`` from an array of field types."""
    patterns = F.create_map(
        *[
            F.lit(part)
            for name, regex in _FAST_PATH_PATTERNS.items()
            for part in (name, f"(?>{regex}|)")
        ]
    )
    field_patterns = F.transform(
        field_types,
        lambda name: F.coalesce(F.try_element_at(patterns, name), F.lit(".*+")),
    )
    return F.concat(F.lit(r"(?d)\A"), F.array_join(field_patterns, "\n"), F.lit(r"\z"))


def matches_row_pattern(values: Column, pattern: Column) -> Column:
    """Check with a single regex match that every value in an array is null or valid for its type.

    This fast path accepts most rows at a fraction of the cost of per-field validation. False only means that the
    row still needs per-field validation.
    """
    return (F.regexp_instr(F.array_join(values, "\n", ""), pattern) > 0) & (
        F.array_position(values, "") == 0
    )

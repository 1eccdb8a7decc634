"""Strict JSON parsing and inspection on top of Spark's variant type.

Variants distinguish between a missing field (SQL null), a JSON null and each JSON type. ``from_json``
with a fixed schema cannot: it reads the number ``1`` as the string ``"1"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeweir.functions.columns import bind

# Maps the first three letters of a variant's Spark type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "ARR": "array",
}

# Spark's parser rejects keys over 50,000 bytes and numbers over 1,000 digits (integer, fraction and exponent combined).
_MAX_KEY_LENGTH = 10_000
_MAX_NUMBER_DIGITS = 300

# Matches a string (with its colon if it is a key), the text between two strings, or an unterminated string.
_SEGMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:[ \t\r\n]*+:)?|[^"]++|".*'


def shorten_oversized_tokens(text: Column) -> Column:
    """Shorten keys and numbers that could exceed the length limits of Spark's parser.

    Oversized keys are replaced with their hash, and oversized numbers are truncated. JSON validity, value types
    and string values are all preserved.
    """
    long_number_pattern = rf"(\d{{{_MAX_NUMBER_DIGITS}}})\d++"

    def exceeds_key_limit(token: Column) -> Column:
        return F.octet_length(token) > _MAX_KEY_LENGTH

    def shorten_segment(segment: Column) -> Column:
        key = F.get(
            F.from_json(
                F.concat(F.lit("["), F.btrim(segment, F.lit(":")), F.lit("]")),
                "array<string>",
            ),
            0,
        )
        is_long_key = (
            segment.endswith(":") & exceeds_key_limit(segment) & exceeds_key_limit(key)
        )
        return (
            F.when(
                ~segment.startswith('"'),
                F.regexp_replace(segment, long_number_pattern, "$1"),
            )
            .when(is_long_key, F.concat(F.lit('"'), F.sha2(key, 256), F.lit('":')))
            .otherwise(segment)
        )

    may_exceed_limits = exceeds_key_limit(text) | text.rlike(long_number_pattern)
    segments = F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0)
    return F.when(
        may_exceed_limits, F.array_join(F.transform(segments, shorten_segment), "")
    ).otherwise(text)


def parse_strict(text: Column) -> Column:
    """Parse text containing exactly one JSON value with no duplicate keys; null otherwise.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore parsed
    as ``[text, checksum]``: the checksum is the second element only if there is no trailing content.
    The parser also rejects nesting depths of 1,000 or more; see ``shorten_oversized_tokens`` for its other limits.
    """
    checksum = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    return bind(
        pair,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == checksum,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def get_at_path(value: Column, *path: str) -> Column:
    """Return the nested value at a case-sensitive key path; SQL null if any key is missing."""
    json_path = "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in path)
    return F.try_variant_get(value, "$" + json_path, "variant")


def is_object(value: Column) -> Column:
    """Check whether a variant is an object, without inspecting its members."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object; SQL null if it is missing."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    non_object_type = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    return F.when(is_object(value), "object").otherwise(non_object_type)


def string_value(value: Column) -> Column:
    """Return the content of a JSON string; null for every other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_empty_value(value: Column) -> Column:
    """Check whether a variant is missing, null, ``""``, zero, false, ``[]`` or ``{}``."""
    text = value.try_cast("string")
    is_falsy_literal = text.isin("0", "0.0", "-0.0", "false", "[]", "{}")
    return (
        text.isNull()
        | (text == "")
        | (is_falsy_literal & (F.schema_of_variant(value) != "STRING"))
    )


def to_json_object(fields: Sequence[Column]) -> Column:
    """Serialize named columns as a compact JSON object, preserving field order and null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

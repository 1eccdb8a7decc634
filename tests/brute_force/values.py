"""Helpers for grouping rows, casting strings, and parsing JSON and tags."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal

WHITESPACE = " \t\r\n"
UNPARSEABLE = object()
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def key_by(*columns):
    return lambda row: tuple(row[column] for column in columns)


def try_cast(text, dtype):
    if text is None or dtype == "string":
        return text
    try:
        if (
            dtype == "bigint"
            and re.fullmatch("-?[0-9]+", text)
            and -(2**63) <= int(text) < 2**63
        ):
            return int(text)
        if dtype == "decimal" and re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text):
            return Decimal(text)
        if dtype == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return date.fromisoformat(text)
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
        )
        if dtype == "timestamp" and re.fullmatch(timestamp_pattern, text, re.ASCII):
            return datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None
    return {"true": True, "false": False}.get(text) if dtype == "boolean" else None


def is_castable(text, dtype):
    return try_cast(text, dtype) is not None


def parse_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) != len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=int,
        )
    except (ValueError, TypeError):
        return UNPARSEABLE


def json_type(value):
    type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "number")


def to_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def walk_json(obj, prefix=""):
    for key, value in obj.items():
        yield prefix + key, value
        if isinstance(value, dict):
            yield from walk_json(value, f"{prefix}{key}.")


def parse_tags(text):
    pairs = [tag.split(":", 1) for tag in text.split(",") if ":" in tag]
    return {key.strip(WHITESPACE): value.strip(WHITESPACE) for key, value in pairs}
